"""Time slices and neighbourhood coverage of recent incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions.timefn import instant_literal, latest_micros

DAY_US = 86400 * 1000000


def time_extent(df: DataFrame, col: str = "dt") -> DataFrame:
    """Earliest time, latest time (the anchor) and row count, one row."""
    return df.agg(F.min(col).alias("first_dt"), F.max(col).alias("last_dt"), F.count(F.lit(1)).alias("incidents"))


def lookback(df: DataFrame, days: float, anchor=None, col: str = "dt") -> DataFrame:
    """Rows with ``anchor - days <= dt <= anchor`` in elapsed time, both ends included.

    The anchor defaults to the latest time of the frame itself (after any
    category filter already applied) and is used as a literal.
    """
    if anchor is None:
        anchor = latest_micros(df, col)
    if anchor is None:
        return df.limit(0)
    lo = instant_literal(anchor, -int(days * DAY_US))
    hi = instant_literal(anchor)
    return df.filter((F.col(col) >= lo) & (F.col(col) <= hi))


def expand_disk(df: DataFrame, k: int = 1, q: str = "q", r: str = "r") -> DataFrame:
    """One row per cell within k steps of each row's cell, centre included (1 + 3k(k+1) rows)."""
    off = G.disk_offsets(k)
    return df.withColumn("_off", F.explode(off)).withColumns(
        {q: F.col(q) + F.col("_off.dq"), r: F.col(r) + F.col("_off.dr")}
    ).drop("_off")


def coverage_counts(recent: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID, k: int = 1,
                    by: list[str] | None = None) -> DataFrame:
    """Per cell, the number of rows whose k-disk contains it.

    Rows are first counted per own cell (map-side partial aggregation), so
    the disk explosion works on distinct cells, not incidents, and a hot cell
    costs one row.
    """
    by = list(by or [])
    a = G.axial(F.col("lat"), F.col("lon"), grid)
    own = recent.select(*by, a["q"].alias("q"), a["r"].alias("r")).groupBy(*by, "q", "r").agg(
        F.count(F.lit(1)).alias("n")
    )
    spread = expand_disk(own, k)
    cov = spread.groupBy(*by, "q", "r").agg(F.sum("n").cast("long").alias("coverage"))
    return cov.select(*by, G.cell_id(F.col("q"), F.col("r"), grid).alias("cell"), "coverage")


WEEK_S = 7 * 86400


def attention_backtest(clean: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID, tz: str = "America/Toronto",
                       weeks: int = 52, recent_days: int = 14, next_days: int = 7, k: int = 1,
                       groups: list[str] | None = None, last: int | None = None) -> DataFrame:
    """How well the attention cells of the days before each week anticipate that week.

    For each local Monday week start W of the ``weeks`` weeks ending with the
    week of the latest incident: cells covered (k-disk) by the incidents of
    ``[W - recent_days, W)``, the incidents of ``[W, W + next_days)`` and how
    many of those fall in a covered cell.  Returns ``week_start,
    next_incidents, hits, covered_cells`` with one row per week.

    Each point is matched to its few candidate weeks by index arithmetic and
    an equi-join with the small week table (``weeks`` rows), never a range
    join; copies at one place and time are counted once with a weight, so a
    hot intersection costs one row per distinct time.

    With ``groups``, the values of a ``segment`` column, each segment is
    judged by its own incidents and has a row for every week. ``last`` gives
    the latest incident in microseconds when ``clean`` may lack it.
    """
    from hexwatch.functions import timefn

    spark = clean.sparkSession
    last = latest_micros(clean, "dt") if last is None else last
    by = [] if groups is None else ["segment"]
    schema = ("segment string, " if by else "") + "week_start timestamp, next_incidents bigint, hits bigint, covered_cells bigint"
    if last is None:
        return spark.createDataFrame([], schema)
    monday = timefn.week_start_date(timefn.local_date(instant_literal(last), tz))
    week_table = spark.range(weeks).select(
        F.col("id").cast("int").alias("j"),
        timefn.local_midnight(F.date_sub(monday, F.col("id").cast("int") * 7), tz).alias("week_start"),
    ).withColumn("w", F.unix_seconds("week_start"))
    w0 = week_table.filter(F.col("j") == 0).select("w").first()["w"]
    a = G.axial(F.col("lat"), F.col("lon"), grid)
    span = recent_days // 7 + 2
    judged = clean.filter(F.unix_seconds("dt") >= F.lit(w0 - (weeks + span) * WEEK_S))
    pts = judged.select(*by, F.unix_seconds("dt").alias("t"), a["q"].alias("q"), a["r"].alias("r"))
    pts = pts.groupBy(*by, "q", "r", "t").agg(F.count(F.lit(1)).alias("n"))
    base = F.floor((F.lit(w0) - F.col("t")) / F.lit(WEEK_S)).cast("int")
    cand = pts.withColumn("j", F.explode(F.sequence(base - span, base + 2))).filter(
        (F.col("j") >= 0) & (F.col("j") < weeks)
    )
    tagged = cand.join(F.broadcast(week_table.select("j", "w")), "j")
    t, w = F.col("t"), F.col("w")
    prior = tagged.filter((t >= w - recent_days * 86400) & (t < w))
    nxt = tagged.filter((t >= w) & (t < w + next_days * 86400)).groupBy(*by, "j", "q", "r").agg(F.sum("n").alias("n"))
    own = prior.groupBy(*by, "j", "q", "r").agg(F.sum("n").alias("n"))
    covered = expand_disk(own, k).select(*by, "j", "q", "r").distinct()
    hits = nxt.join(covered, [*by, "j", "q", "r"]).groupBy(*by, "j").agg(F.sum("n").alias("hits"))
    next_counts = nxt.groupBy(*by, "j").agg(F.sum("n").alias("next_incidents"))
    cells = covered.groupBy(*by, "j").agg(F.count(F.lit(1)).alias("covered_cells"))
    if groups is not None:
        week_table = week_table.withColumn("segment", F.explode(F.array(*map(F.lit, groups)).cast("array<string>")))
    out = week_table.join(next_counts, [*by, "j"], "left").join(hits, [*by, "j"], "left").join(cells, [*by, "j"], "left")
    return out.select(
        *by, "week_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("next_incidents", "hits", "covered_cells")],
    )
