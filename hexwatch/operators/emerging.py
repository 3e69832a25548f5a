"""Emerging hotspots: compare each cell's recent weeks with its baseline weeks.

For an anchor week A the recent window is the ``recent_weeks`` weeks ending
at A and the baseline the ``baseline_weeks`` before them.  Statistics are
computed from sparse rows: a missing week counts as zero because the divisor
is the window length, not the number of rows.  Labels, first match wins:

* New: no baseline incident and at least ``new_min_recent`` recent ones;
* Intensifying: at least ``new_min_recent`` recent and z >= ``z_thresh``;
* Persistent: baseline mean at or above the citywide 75th percentile and the
  recent mean at or above max(q75, 0.9 x baseline mean);
* otherwise the text ``'None'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexwatch.functions import timefn
from hexwatch.functions.timefn import DEFAULT_TZ
from hexwatch.session import cut_lineage

LABELS = ("New", "Intensifying", "Persistent", "None")
EPS = 1e-6
DAY_S = 86400

STATS_COLUMNS = (
    "baseline_sum", "baseline_weeks", "baseline_mean", "baseline_std",
    "recent_sum", "recent_weeks", "recent_mean", "delta", "z",
)


def _anchored(panel: DataFrame, anchors, by: list[str]) -> DataFrame:
    """Attach ``_anchor``: a literal (epoch micros) or a per-group anchor frame."""
    if isinstance(anchors, DataFrame):
        return panel.join(anchors.select(*by, F.col("anchor").alias("_anchor")), by)
    return panel.withColumn("_anchor", timefn.instant_literal(anchors))


def period(ws: Column, anchor: Column, baseline_weeks: int, recent_weeks: int, bounds: str, tz: str) -> Column:
    """'recent', 'baseline' or null for a week start relative to the anchor.

    ``bounds='calendar'`` counts local calendar days between the local dates,
    so clock changes never move a week across a boundary.  ``'elapsed'``
    uses 24-hour days: recent is (A - 7r days, A], baseline
    (A - 7(r + b) days, A - 7r days], which can gain a week next to a clock
    change.
    """
    if bounds == "calendar":
        age = F.datediff(timefn.local_date(anchor, tz), timefn.local_date(ws, tz))
        return (
            F.when((age >= 0) & (age < 7 * recent_weeks), "recent")
            .when((age >= 7 * recent_weeks) & (age < 7 * (recent_weeks + baseline_weeks)), "baseline")
        )
    if bounds == "elapsed":
        a, w = F.unix_micros(anchor), F.unix_micros(ws)
        r_us = 7 * recent_weeks * DAY_S * 1000000
        b_us = 7 * (recent_weeks + baseline_weeks) * DAY_S * 1000000
        return (
            F.when((w > a - r_us) & (w <= a), "recent")
            .when((w > a - b_us) & (w <= a - r_us), "baseline")
        )
    raise ValueError("bounds must be 'calendar' or 'elapsed'")


def window_stats(
    panel: DataFrame,
    anchors,
    baseline_weeks: int = 12,
    recent_weeks: int = 4,
    bounds: str = "calendar",
    tz: str = DEFAULT_TZ,
    by: list[str] | None = None,
) -> DataFrame:
    """Per (by..., cell) window statistics over every cell of the panel.

    Two aggregates: the first merges split cell-weeks inside the windows and
    folds all out-of-window rows of a cell into one row (map-side partial
    sums keep this cheap); the second, over at most
    ``baseline_weeks + recent_weeks + 1`` rows per cell, takes conditional
    sums, sums of squares and week counts.  Cells whose rows all lie outside
    both windows get zeros.
    """
    by = list(by or [])
    df = _anchored(panel, anchors, by)
    df = df.withColumn("_period", period(F.col("week_start"), F.col("_anchor"), baseline_weeks, recent_weeks, bounds, tz))
    df = df.withColumn("_week", F.when(F.col("_period").isNotNull(), F.col("week_start")))
    merged = df.groupBy(*by, "cell", "_period", "_week").agg(F.sum("count").alias("_c"))
    is_b = F.col("_period") == "baseline"
    is_r = F.col("_period") == "recent"
    c = F.col("_c")
    stats = merged.groupBy(*by, "cell").agg(
        F.coalesce(F.sum(F.when(is_b, c)), F.lit(0)).cast("long").alias("baseline_sum"),
        F.coalesce(F.sum(F.when(is_b, c * c)), F.lit(0)).cast("double").alias("_sumsq"),
        F.count_if(is_b).cast("int").alias("baseline_weeks"),
        F.coalesce(F.sum(F.when(is_r, c)), F.lit(0)).cast("long").alias("recent_sum"),
        F.count_if(is_r).cast("int").alias("recent_weeks"),
    )
    bw, rw = float(baseline_weeks), float(recent_weeks)
    bmean = F.col("baseline_sum") / F.lit(bw)
    stats = stats.withColumns(
        {
            "baseline_mean": bmean,
            "baseline_std": F.sqrt(F.greatest(F.col("_sumsq") / F.lit(bw) - bmean * bmean, F.lit(0.0))),
            "recent_mean": F.col("recent_sum") / F.lit(rw),
        }
    )
    stats = stats.withColumn("delta", F.col("recent_mean") - F.col("baseline_mean"))
    stats = stats.withColumn("z", F.col("delta") / (F.col("baseline_std") + F.lit(EPS)))
    return stats.select(*by, "cell", *STATS_COLUMNS)


def baseline_q75(stats: DataFrame, by: list[str] | None = None, q: float = 0.75) -> DataFrame:
    """Linearly interpolated quantile of baseline means per group, zeros included.

    Spark's exact ``percentile`` keeps one counter per distinct value; baseline
    means are window sums over a fixed divisor, so the distinct values are few
    whatever the number of cells.
    """
    by = list(by or [])
    agg = [F.percentile(F.col("baseline_mean"), F.lit(q)).alias("q75"), F.count(F.lit(1)).alias("cells")]
    return (stats.groupBy(*by).agg(*agg) if by else stats.agg(*agg))


def label_of(q: Column, z_thresh: float, new_min_recent: int, require_activity: bool = True) -> Column:
    """The label of unrounded statistics, given the citywide threshold ``q``."""
    b_sum, r_sum = F.col("baseline_sum"), F.col("recent_sum")
    b_mean, r_mean, z = F.col("baseline_mean"), F.col("recent_mean"), F.col("z")
    persistent = (b_mean >= q) & (r_mean >= F.greatest(q, F.lit(0.9) * b_mean))
    if require_activity:
        persistent = persistent & (b_sum > 0)
    return (
        F.when((b_sum <= 0) & (r_sum >= new_min_recent), "New")
        .when((r_sum >= new_min_recent) & (z >= z_thresh), "Intensifying")
        .when(persistent, "Persistent")
        .otherwise("None")
    )


def threshold_sweep(panel: DataFrame, anchor: int, baseline_weeks: int, recent_weeks: int, z_thresholds: list[float],
                    new_minimums: list[int], tz: str = DEFAULT_TZ) -> DataFrame:
    """Cells per label under every pair of thresholds, for one pair of window lengths.

    One pass over the cells counts all pairs. The counts are null if a window
    holds no rows.
    """
    pairs = [(float(z), int(k)) for z in z_thresholds for k in new_minimums]
    present = window_presence(panel, anchor, baseline_weeks, recent_weeks, "calendar", tz)
    names = {"New": "new_cells", "Intensifying": "intensifying_cells", "Persistent": "persistent_cells", "None": "unlabelled_cells"}
    stats = window_stats(panel, anchor, baseline_weeks, recent_weeks, "calendar", tz)
    q75 = F.lit(baseline_q75(stats).first()["q75"]).cast("double")
    labels = stats.select(*(label_of(q75, z, k).alias(f"l{i}") for i, (z, k) in enumerate(pairs)))

    def cells(i: int, label: str) -> Column:
        n = F.count_if(F.col(f"l{i}") == label)
        return n if all(present.values()) else F.when(n < 0, n)

    rows = F.array(*(
        F.struct(F.lit(baseline_weeks).alias("baseline_weeks"), F.lit(recent_weeks).alias("recent_weeks"), F.lit(z).alias("z_thresh"),
                 F.lit(k).alias("new_min_recent"), *(cells(i, label).alias(name) for label, name in names.items()))
        for i, (z, k) in enumerate(pairs)
    ))
    return labels.agg(rows.alias("rows")).select(F.inline("rows"))


def classify(
    stats: DataFrame,
    q75: DataFrame | float | None,
    by: list[str] | None = None,
    z_thresh: float = 1.0,
    new_min_recent: int = 2,
    require_activity: bool = True,
) -> DataFrame:
    """Add ``label`` (first match wins) on unrounded statistics.

    Per group (``by``) the threshold frame has one row per group and is
    joined by broadcast, bounded by the number of groups.  Without groups the
    citywide threshold is one number: a frame is reduced to that scalar and
    used as a literal.
    """
    by = list(by or [])
    if by:
        thr = q75.select(*by, F.col("q75").alias("_q75"))
        df = stats.join(F.broadcast(thr), by)
    else:
        value = q75.select("q75").first()["q75"] if isinstance(q75, DataFrame) else q75
        df = stats.withColumn("_q75", F.lit(value).cast("double"))
    return df.withColumn("label", label_of(F.col("_q75"), z_thresh, new_min_recent, require_activity)).drop("_q75")


def filter_labels(layer: DataFrame, include_unlabeled: bool = False, only_rising: bool = False) -> DataFrame:
    """Drop the 'None' label unless asked to keep it; optionally keep only New and Intensifying."""
    if only_rising:
        return layer.filter(F.col("label").isin("New", "Intensifying"))
    if include_unlabeled:
        return layer
    return layer.filter(F.col("label") != "None")


def round_output(df: DataFrame) -> DataFrame:
    """Half-even rounding: z to 3 places, the other doubles to 4."""
    return df.withColumns(
        {
            "z": F.bround("z", 3),
            **{c: F.bround(c, 4) for c in ("baseline_mean", "recent_mean", "delta", "baseline_std")},
        }
    )


def label_counts(layer: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cells per label."""
    return layer.groupBy(*(by or []), "label").agg(F.count(F.lit(1)).alias("cells"))


def window_presence(panel: DataFrame, anchor_us: int, baseline_weeks: int, recent_weeks: int, bounds: str, tz: str) -> dict:
    """Whether each window holds any row (one small aggregate)."""
    p = period(F.col("week_start"), timefn.instant_literal(anchor_us), baseline_weeks, recent_weeks, bounds, tz)
    row = panel.agg(
        F.count_if(p == "recent").alias("recent"), F.count_if(p == "baseline").alias("baseline")
    ).first()
    return {"recent": row["recent"], "baseline": row["baseline"]}


def replay(
    panel: DataFrame,
    latest_us: int,
    weeks: int = 52,
    baseline_weeks: int = 12,
    recent_weeks: int = 4,
    tz: str = DEFAULT_TZ,
    z_thresh: float = 1.0,
    new_min_recent: int = 2,
    require_activity: bool = True,
    shown: str | None = None,
) -> DataFrame:
    """Labels for ``weeks`` weekly anchors ending at ``latest_us`` in one job.

    Each panel row is tagged, by date arithmetic and ``explode``, with the
    anchors whose windows contain it (at most ``baseline_weeks +
    recent_weeks``), so the work grows with the window length, not with the
    number of anchors times the history.  A cell belongs to an anchor's
    population once it has any row up to that anchor; such cells without
    window rows have all-zero statistics and enter the 75th percentile as one
    weighted zero per anchor.  Anchors with an empty recent or baseline window
    are skipped.  Returns ``anchor_week, cell, label`` plus the statistics.

    ``shown`` names a column with the week from which a row was known, its own
    week or a later one; earlier anchors are then labelled without the row.
    """
    span_days = 7 * (baseline_weeks + recent_weeks)
    last_date = timefn.local_date(timefn.instant_literal(latest_us), tz)

    def anchor_of(j: Column) -> Column:
        return timefn.local_midnight(F.date_sub(last_date, j * 7), tz)

    age = F.datediff(last_date, timefn.local_date(F.col("week_start"), tz))
    shown_week = F.col(shown or "week_start")
    shown_age = F.datediff(last_date, timefn.local_date(shown_week, tz))
    lo = F.greatest(F.ceil((age - F.lit(span_days - 1)) / 7.0).cast("int"), F.lit(0))
    hi = F.least(F.floor(shown_age / 7.0).cast("int"), F.lit(weeks - 1))
    rows = panel.filter(shown_age >= 0)
    tagged = rows.withColumn("_j", F.explode(F.sequence(lo, F.greatest(hi, lo - 1)))).filter(F.col("_j") <= hi)
    tagged = tagged.withColumn("anchor_week", anchor_of(F.col("_j"))).drop("_j")
    anchors = tagged.sparkSession.range(weeks).select(anchor_of(F.col("id").cast("int")).alias("anchor_week"))
    # Populations, thresholds and labels all need the statistics, which are added up once.
    stats = cut_lineage(window_stats(
        tagged, anchors.select("anchor_week", F.col("anchor_week").alias("anchor")),
        baseline_weeks, recent_weeks, "calendar", tz, by=["anchor_week"],
    ))
    # Population per anchor: cells whose first week is not after it.
    first = rows.groupBy("cell").agg(F.min(shown_week).alias("first_week"))
    first_age = F.datediff(last_date, timefn.local_date(F.col("first_week"), tz))
    population = (
        first.withColumn("_j", F.explode(F.sequence(F.lit(0), F.least(F.floor(first_age / 7.0).cast("int"), F.lit(weeks - 1)))))
        .groupBy("_j").agg(F.count(F.lit(1)).alias("population"))
        .select(anchor_of(F.col("_j")).alias("anchor_week"), "population")
    )
    windowed = stats.groupBy("anchor_week").agg(
        F.count(F.lit(1)).alias("windowed"),
        F.max("recent_weeks").alias("_r"),
        F.max("baseline_weeks").alias("_b"),
    )
    live = windowed.filter((F.col("_r") > 0) & (F.col("_b") > 0)).join(population, "anchor_week")
    values = stats.join(live.select("anchor_week"), "anchor_week").select(
        "anchor_week", "baseline_mean", F.lit(1).cast("long").alias("freq")
    ).unionByName(
        live.select(
            "anchor_week", F.lit(0.0).alias("baseline_mean"),
            (F.col("population") - F.col("windowed")).cast("long").alias("freq"),
        ).filter(F.col("freq") > 0)
    )
    q75 = values.groupBy("anchor_week").agg(
        F.percentile(F.col("baseline_mean"), F.lit(0.75), F.col("freq")).alias("q75")
    )
    return classify(stats, q75, by=["anchor_week"], z_thresh=z_thresh, new_min_recent=new_min_recent,
                    require_activity=require_activity)


def label_history(panel: DataFrame, baseline_weeks: int = 12, recent_weeks: int = 4, tz: str = DEFAULT_TZ,
                  since: int | None = None) -> DataFrame:
    """``anchor_week, cell, label`` of each week that has whole windows before it, for cells with a label.

    Those are the panel's weeks but for the first ``baseline_weeks + recent_weeks - 1``;
    a shorter panel has no labels yet. ``since`` leaves out weeks before an
    instant in microseconds.
    """
    first, last = panel.agg(F.min(F.unix_micros("week_start")), F.max(F.unix_micros("week_start"))).first()
    weeks = 0 if first is None else round((last - first) / (7 * 86400e6)) + 2 - baseline_weeks - recent_weeks
    if since is not None:
        weeks = min(weeks, round((last or since) / (7 * 86400e6) - since / (7 * 86400e6)) + 1)
    if weeks <= 0:
        return panel.sparkSession.createDataFrame([], "anchor_week timestamp, cell string, label string")
    return filter_labels(replay(panel, last, weeks, baseline_weeks, recent_weeks, tz)).select("anchor_week", "cell", "label")


def hindsight(incidents: DataFrame, latest_us: int, weeks: int = 52, tz: str = DEFAULT_TZ) -> DataFrame:
    """How late reports revise the labels of the ``weeks`` weeks up to ``latest_us``.

    ``incidents`` has ``cell, week_start`` and ``report_week``, one row an
    incident. A week's map knew an incident from the week of its report on. For
    each week and label: ``cells_then`` with the label as known at the week's
    end, ``cells_now`` with it as known today, and ``cells_both``.
    """
    shown = F.greatest("week_start", "report_week").alias("shown")
    # Both sides start from these counts, so the incidents are read and counted once.
    counts = cut_lineage(incidents.groupBy("cell", "week_start", shown).agg(F.count(F.lit(1)).alias("count")))
    sides = {}
    for side, known in (("then", "shown"), ("now", None)):
        found = filter_labels(replay(counts, latest_us, weeks, tz=tz, shown=known))
        sides[side] = found.select("anchor_week", "cell", F.col("label").alias(f"{side}_label"))
    both = sides["then"].join(sides["now"], ["anchor_week", "cell"], "full")
    label = F.explode(F.array(*map(F.lit, LABELS[:3]))).alias("label")
    last = timefn.local_date(timefn.instant_literal(latest_us), tz)
    anchors = incidents.sparkSession.range(weeks).select(timefn.local_midnight(F.date_sub(last, F.col("id").cast("int") * 7), tz).alias("anchor_week"), label)
    then, now = (F.coalesce(F.col(c) == F.col("label"), F.lit(False)) for c in ("then_label", "now_label"))
    tagged = both.withColumn("label", F.explode(F.array_distinct(F.array_compact(F.array("then_label", "now_label")))))
    n = tagged.groupBy("anchor_week", "label").agg(F.count_if(then).alias("cells_then"), F.count_if(now).alias("cells_now"), F.count_if(then & now).alias("cells_both"))
    return anchors.join(n, ["anchor_week", "label"], "left").fillna(0, ["cells_then", "cells_now", "cells_both"])
