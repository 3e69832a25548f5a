"""Local-time handling as Column expressions.

Timestamps are UTC instants; the session time zone must be UTC (see
``hexwatch.session.ensure_utc``) so that a parsed naive value carries its wall
clock unchanged.  Wall times are turned into instants of a named zone with
explicit handling of daylight-saving transitions:

* a wall time inside the spring gap moves to the instant the gap ends;
* a wall time that occurs twice in autumn is ambiguous and gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Toronto"

# Date layouts accepted for naive (local wall-clock) occurrence dates.
NAIVE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy h:mm:ss a")
# Date layouts that carry an explicit UTC offset.
ZONED_DATE_FORMATS = ("yyyy-MM-dd'T'HH:mm:ssXXX",)
# Layouts of a date joined to a clock time by one space.
DATE_CLOCK_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm")

WEEKDAYS = {"monday": 0, "tuesday": 1, "wednesday": 2, "thursday": 3, "friday": 4, "saturday": 5, "sunday": 6}
DAY_S = 86400


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_first(text, formats) -> Column:
    """First successful strict parse of text over a list of layouts, else null."""
    text = _c(text)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def utc_offset_s(instant: Column, tz: str) -> Column:
    """Offset of zone tz from UTC at an instant, in seconds."""
    return F.unix_seconds(F.from_utc_timestamp(instant, tz)) - F.unix_seconds(instant)


def to_local_wall(instant, tz: str) -> Column:
    """Wall clock of zone tz at an instant, as a naive value."""
    return F.from_utc_timestamp(_c(instant), tz)


def local_date(instant, tz: str) -> Column:
    """Calendar date in zone tz of an instant."""
    return F.to_date(to_local_wall(instant, tz))


def local_midnight(date, tz: str) -> Column:
    """Instant of local midnight starting a date in zone tz."""
    return F.to_utc_timestamp(_c(date).cast("timestamp"), tz)


def add_seconds(instant, seconds) -> Column:
    """Instant plus elapsed seconds (independent of the session zone)."""
    return F.timestamp_seconds(F.unix_seconds(_c(instant)) + seconds)


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` once (a lambda over a one-element array).

    Catalyst inlines a projected column into every expression that uses it,
    including filters pushed below the projection; a lambda variable is never
    inlined, so an expression that uses a costly value many times stays
    linear in size.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def resolve_wall(wall, tz: str) -> Column:
    """Struct ``(instant, status)`` for a naive wall time in zone tz.

    status is ``'ok'``, ``'shifted'`` (spring gap: the instant the gap ends) or
    ``'ambiguous'`` (autumn repeat: instant null); null input gives a null
    struct.  The two offsets in force a day either side decide: when they are
    equal there is no transition nearby; otherwise each candidate instant is
    checked by converting it back.  A gap end is found by flooring the
    earlier-offset candidate to the gap length, which is exact for zones whose
    transitions fall on whole multiples of their gap (all North American zones).
    """

    def on_wall(w: Column) -> Column:
        ws = F.unix_seconds(w)
        gs = F.unix_seconds(F.to_utc_timestamp(w, tz))
        parts = F.struct(
            ws.alias("ws"),
            gs.alias("gs"),
            (F.unix_micros(w) - ws * 1000000).alias("frac"),
            utc_offset_s(F.timestamp_seconds(gs - DAY_S), tz).alias("ob"),
            utc_offset_s(F.timestamp_seconds(gs + DAY_S), tz).alias("oa"),
        )
        return F.when(w.isNotNull(), let(parts, on_parts))

    def on_parts(v: Column) -> Column:
        ws, gs, ob, oa = v["ws"], v["gs"], v["ob"], v["oa"]
        c1, c2 = ws - ob, ws - oa
        back1 = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(c1), tz)) == ws
        back2 = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(c2), tz)) == ws
        gap = F.abs(oa - ob)
        same = ob == oa
        inst_s = (
            F.when(same, gs)
            .when(back1 & back2, F.lit(None).cast("long"))
            .when(back1, c1)
            .when(back2, c2)
            .otherwise(F.floor(c1 / gap) * gap)
        )
        exact = same | back1 | back2
        instant = F.timestamp_micros(inst_s * 1000000 + F.when(exact, v["frac"]).otherwise(F.lit(0)))
        status = (
            F.when(same, "ok")
            .when(back1 & back2, "ambiguous")
            .when(back1 | back2, "ok")
            .otherwise("shifted")
        )
        return F.struct(F.when(inst_s.isNotNull(), instant).alias("instant"), status.alias("status"))

    return let(_c(wall), on_wall)


def with_wall_instant(df, wall, tz: str, instant: str, status: str | None = None):
    """Add the instant (and optionally the status) of ``resolve_wall`` as columns."""
    df = df.withColumn(f"_rw_{instant}", resolve_wall(wall, tz))
    cols = {instant: F.col(f"_rw_{instant}.instant")}
    if status is not None:
        cols[status] = F.col(f"_rw_{instant}.status")
    return df.withColumns(cols).drop(f"_rw_{instant}")


def wall_to_instant(wall, tz: str) -> Column:
    """Instant of a naive wall time in zone tz (gap shifted, ambiguous null)."""
    return resolve_wall(wall, tz)["instant"]


def week_start_date(date, start_day: str = "monday") -> Column:
    """Date of the first day of the week containing a date."""
    s = WEEKDAYS[start_day.lower()]
    d = _c(date)
    return F.date_sub(d, F.pmod(F.weekday(d) - F.lit(s), F.lit(7)))


def week_start(instant, tz: str, start_day: str = "monday") -> Column:
    """Instant of local midnight starting the week of an instant."""
    return local_midnight(week_start_date(local_date(instant, tz), start_day), tz)


def elapsed_hours_after_midnight(date, hour, tz: str) -> Column:
    """Local midnight of a date plus a number of elapsed hours.

    The hour is taken as 0 when null or NaN, clipped to 0..23 and truncated.
    Elapsed hours, not wall hours: on a clock-change day hour 23 lands an hour
    off the wall clock.
    """
    h = _c(hour).cast("double")
    h = F.when(h.isNull() | F.isnan(h), F.lit(0.0)).otherwise(h)
    h = F.floor(F.least(F.greatest(h, F.lit(0.0)), F.lit(23.0)))
    return add_seconds(local_midnight(date, tz), h * 3600)


def to_micros(value) -> int:
    """Epoch microseconds of an int (already micros) or a datetime (naive means UTC)."""
    import datetime as _dt

    if isinstance(value, int):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1000000 + delta.microseconds
    raise TypeError(f"cannot use {value!r} as an instant")


def instant_literal(value, shift_us: int = 0) -> Column:
    """Timestamp literal of an instant shifted by microseconds; folds to a constant."""
    return F.timestamp_micros(F.lit(to_micros(value) + shift_us))


def latest_micros(df, col: str) -> int | None:
    """Largest instant of a column as epoch microseconds, independent of the driver's zone."""
    return df.agg(F.max(F.unix_micros(F.col(col))).alias("m")).first()["m"]
