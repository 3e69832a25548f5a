"""Cleaning of raw incident exports into space-time points.

The steps are column expressions over one scan; nothing here shuffles.  A
city's export is mapped onto five roles (latitude, longitude, date, time,
category) by name, coordinates are coerced to numbers, the occurrence date is
parsed from a list of layouts and an event time is built in local time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexwatch.functions import timefn
from hexwatch.functions.geo import is_finite

# Column-name pools per role, in priority order (first match wins, ignoring case).
NAME_POOLS = {
    "latitude": ("lat_wgs84", "latitude", "lat", "y", "latitude_wgs84"),
    "longitude": ("long_wgs84", "longitude", "long", "lon", "x", "longitude_wgs84"),
    "date": ("occ_date", "occurrencedate", "occurrence_date", "report_date", "date"),
    "time": (
        "occ_hour", "occurrencetime", "occurrence_time", "occ_time", "occurrencehour",
        "report_time", "report_hour", "time", "hour",
    ),
    "category": ("mci_category", "offence", "offense", "mci"),
}
ROLES = tuple(NAME_POOLS)
REQUIRED_ROLES = ("latitude", "longitude", "date")


def resolve_columns(columns: list[str], pools: dict | None = None, **explicit: str | None) -> dict[str, str | None]:
    """Map roles to a table's own column names.

    An explicit name wins; otherwise the first pool name matching a column
    ignoring case.  Raises ``ValueError`` when latitude, longitude or date has
    no column.
    """
    pools = pools or NAME_POOLS
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    chosen: dict[str, str | None] = {}
    for role, pool in pools.items():
        name = explicit.get(role)
        if name is not None:
            if name.lower() not in by_lower:
                raise ValueError(f"column {name!r} given for {role} is not in the table")
            chosen[role] = by_lower[name.lower()]
            continue
        chosen[role] = next((by_lower[p] for p in pool if p in by_lower), None)
    missing = [r for r in REQUIRED_ROLES if chosen.get(r) is None]
    if missing:
        raise ValueError(f"table has no column for: {', '.join(missing)}")
    return chosen


# Digits with an optional sign, point and exponent; a cast alone also takes "43.6f" and "0x1p3".
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_coordinate(c: Column, dtype: str) -> Column:
    """Text or number to double; text that is not a decimal number becomes null."""
    if dtype == "string":
        return F.when(F.trim(c).rlike(DECIMAL), F.trim(c).try_cast("double"))
    return c.cast("double")


def filter_category(df: DataFrame, pattern: str | None, col: str = "category") -> DataFrame:
    """Keep rows whose category contains a match of a regular expression.

    Case-insensitive and Unicode-aware (Java regex).  An empty or missing
    pattern keeps every row; a null category never matches a real pattern.
    """
    if not pattern or col not in df.columns:
        return df
    return df.filter(category_matches(F.col(col), F.lit(pattern)))


def category_matches(category: Column, pattern: Column) -> Column:
    """Row-wise regex test; empty pattern matches all rows, null category only then."""
    return F.when((pattern == "") | pattern.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.regexp_like(category, F.concat(F.lit("(?iu)"), pattern)), F.lit(False))
    )


@dataclass
class Prepared:
    """A raw export with typed role columns and row-quality flags added."""

    df: DataFrame
    roles: dict


def prepare(raw: DataFrame, tz: str = timefn.DEFAULT_TZ, id_col: str | None = "EVENT_UNIQUE_ID", **explicit) -> Prepared:
    """Add typed columns ``_lat, _lon, _wall, _zoned, _date, _hour`` and flags.

    ``_coord_ok``: both coordinates finite numbers.  ``_date_ok``: the date
    parsed in one of the accepted layouts.  ``_wall`` is the naive local wall
    time of the date text, ``_zoned`` the exact instant of an offset-bearing
    one, ``_date`` the local calendar date.
    """
    roles = resolve_columns(raw.columns, **explicit)
    types = dict(raw.dtypes)
    lat = parse_coordinate(F.col(roles["latitude"]), types[roles["latitude"]])
    lon = parse_coordinate(F.col(roles["longitude"]), types[roles["longitude"]])
    dcol = roles["date"]
    dtype = types[dcol]
    if dtype == "string":
        naive = timefn.parse_first(F.col(dcol), timefn.NAIVE_DATE_FORMATS)
        zoned = timefn.parse_first(F.col(dcol), timefn.ZONED_DATE_FORMATS)
    elif dtype == "date":
        naive = F.col(dcol).cast("timestamp")
        zoned = F.lit(None).cast("timestamp")
    elif dtype == "timestamp_ntz":
        naive = F.col(dcol).cast("timestamp")
        zoned = F.lit(None).cast("timestamp")
    else:
        naive = F.lit(None).cast("timestamp")
        zoned = F.col(dcol).cast("timestamp")
    cols = {
        "_lat": lat,
        "_lon": lon,
        "_naive": naive,
        "_zoned": zoned,
    }
    df = raw.withColumns(cols)
    df = df.withColumns({"_wall": F.coalesce(F.col("_naive"), timefn.to_local_wall(F.col("_zoned"), tz))})
    df = df.withColumns(
        {
            "_date": F.to_date(F.col("_wall")),
            "_coord_ok": is_finite(F.col("_lat")) & is_finite(F.col("_lon")),
            "_date_ok": F.col("_wall").isNotNull(),
        }
    )
    df = df.withColumn("_event_id", F.col(id_col).cast("string") if id_col and id_col in raw.columns else F.lit(None).cast("string"))
    df = df.withColumn(
        "_category", F.col(roles["category"]).cast("string") if roles.get("category") else F.lit(None).cast("string")
    )
    return Prepared(df, roles)


def with_event_time(p: Prepared, tz: str = timefn.DEFAULT_TZ, floor: str = "day", out: str = "_dt") -> DataFrame:
    """The prepared rows with the event instant added as column ``out``.

    * numeric time: elapsed hours after local midnight (clipped 0..23);
    * text time: joined to the date by a space and parsed as a local clock;
    * no time column: the parsed date floored to ``floor`` ('day' or 'minute').
    """
    tcol = p.roles.get("time")
    if hour_based(p):
        return p.df.withColumn(out, timefn.elapsed_hours_after_midnight(F.col("_date"), F.col(tcol), tz))
    if tcol is not None:
        text = F.concat(F.date_format(F.col("_date"), "yyyy-MM-dd"), F.lit(" "), F.col(tcol).cast("string"))
        return timefn.with_wall_instant(p.df, timefn.parse_first(text, timefn.DATE_CLOCK_FORMATS), tz, out)
    return with_date_only_time(p.df, tz, floor, out)


def with_date_only_time(df: DataFrame, tz: str, floor: str = "day", out: str = "_dt") -> DataFrame:
    """Add the event instant from the date alone: local midnight, or the value floored to the minute."""
    if floor == "day":
        return df.withColumn(out, timefn.local_midnight(F.col("_date"), tz))
    if floor != "minute":
        raise ValueError("floor must be 'day' or 'minute'")
    df = timefn.with_wall_instant(df, F.date_trunc("minute", F.col("_naive")), tz, "_naive_minute")
    zoned_min = F.date_trunc("minute", F.col("_zoned"))
    return df.withColumn(out, F.when(F.col("_zoned").isNotNull(), zoned_min).otherwise(F.col("_naive_minute"))).drop(
        "_naive_minute"
    )


CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("dt", T.TimestampType()),
        T.StructField("category", T.StringType()),
    ]
)


def clean_incidents(
    raw: DataFrame,
    tz: str = timefn.DEFAULT_TZ,
    floor: str = "day",
    pattern: str | None = None,
    observation: Observation | None = None,
    id_col: str | None = "EVENT_UNIQUE_ID",
    keep: tuple[str, ...] = (),
    **explicit,
) -> DataFrame:
    """Clean points ``event_id, lat, lon, dt, category`` from a raw export.

    Rows without finite coordinates or a parseable date are dropped (exact
    copies are kept).  When an ``Observation`` is given, the numbers of rows
    dropped for coordinates and for dates are recorded on the first action,
    without an extra pass.  ``keep`` names raw columns to carry along.
    """
    p = prepare(raw, tz, id_col=id_col, **explicit)
    df = p.df
    if observation is not None:
        df = df.observe(
            observation,
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~F.col("_coord_ok")).alias("dropped_coordinates"),
            F.count_if(F.col("_coord_ok") & ~F.col("_date_ok")).alias("dropped_date"),
        )
    kept = Prepared(df.filter(F.col("_coord_ok") & F.col("_date_ok")), p.roles)
    out = with_event_time(kept, tz, floor).select(
        F.col("_event_id").alias("event_id"),
        F.col("_lat").alias("lat"),
        F.col("_lon").alias("lon"),
        F.col("_dt").alias("dt"),
        F.col("_category").alias("category"),
        *keep,
    )
    if not hour_based(p):
        # Clock text and minute floors can fail (invalid or ambiguous times).
        out = out.filter(F.col("dt").isNotNull())
    return filter_category(out, pattern)


def hour_based(p: Prepared) -> bool:
    """Whether the event time comes from a numeric hour (never null once the date parsed)."""
    tcol = p.roles.get("time")
    if tcol is None:
        return False
    t = dict(p.df.dtypes)[tcol]
    return t in ("double", "float", "int", "bigint", "smallint", "tinyint") or t.startswith("decimal")


def quarantine_reasons(raw: DataFrame, tz: str = timefn.DEFAULT_TZ, id_col: str | None = "EVENT_UNIQUE_ID", **explicit) -> DataFrame:
    """Every raw row with the first quality reason that applies.

    Order: 'coordinates', 'date', 'hour_out_of_range' (NaN, negative, above
    23 or fractional; kept), 'placeholder' (0, 0; kept), else 'ok'.
    """
    p = prepare(raw, tz, id_col=id_col, **explicit)
    tcol = p.roles.get("time")
    types = dict(p.df.dtypes)
    if tcol is not None and types[tcol] in ("double", "float", "int", "bigint"):
        h = F.col(tcol).cast("double")
        bad_hour = h.isNotNull() & (F.isnan(h) | (h < 0) | (h > 23) | (h != F.floor(h)))
    else:
        bad_hour = F.lit(False)
    reason = (
        F.when(~F.col("_coord_ok"), "coordinates")
        .when(~F.col("_date_ok"), "date")
        .when(bad_hour, "hour_out_of_range")
        .when((F.col("_lat") == 0) & (F.col("_lon") == 0), "placeholder")
        .otherwise("ok")
    )
    return p.df.withColumn("reason", reason).select(*raw.columns, "reason")


def quarantine_summary(flagged: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Rows and exact-copy duplicates per reason.

    Copies are grouped on every raw column (nulls equal), with map-side
    partial aggregation, then summed per reason.
    """
    groups = flagged.groupBy("reason", *raw_columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("reason").agg(
        F.sum("n").cast("long").alias("rows"), F.sum(F.col("n") - 1).cast("long").alias("duplicates")
    )
