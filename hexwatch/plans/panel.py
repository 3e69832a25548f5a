"""Jobs over a stored cell-week panel: validation, geometry, heat and emerging hotspots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions import timefn
from hexwatch.operators import emerging as E
from hexwatch.operators import heat as H
from hexwatch.operators.panel import assign_week, drop_incomplete, merge_cell_weeks, panel_drop_counts, validate_panel
from hexwatch.operators.private_heat import private_cells
from hexwatch.plans import setup as S
from hexwatch.session import cut_lineage
from hexwatch.sources.tables import write_geojson, write_table


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Stored panel read by name in any letter case, incomplete rows dropped, ids untouched."""
    return drop_incomplete(S.legacy_panel(spark, folder))


def panel_read_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Merged cell-weeks of the stored panel with a grid-validity flag.

    The rows dropped per cause are counted through an ``Observation`` exposed
    as ``df.dropped``.
    """
    from pyspark.sql import Observation

    raw = S.legacy_panel(spark, folder)
    obs = Observation("panel_read_validate")
    observed = raw.observe(
        obs,
        F.count_if(F.col("cell").isNull()).alias("null_cell"),
        F.count_if(F.col("week_start").isNull()).alias("null_week"),
        F.count_if(F.col("count").isNull()).alias("null_count"),
    )
    out = validate_panel(observed, S.GRID)
    out.dropped = obs
    return out


def panel_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored panel with a null cell, week or count, as one row."""
    return panel_drop_counts(S.legacy_panel(spark, folder))


def cell_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct grid cell of the panel with its closed boundary ring."""
    cells = S.legacy_panel(spark, folder).select("cell").filter(G.is_grid_cell(F.col("cell"), S.GRID)).distinct()
    return cells.select("cell", G.cell_ring(F.col("cell"), S.GRID).alias("ring"))


def heat_layer(spark: SparkSession, folder: str, days: int = S.LOOKBACK_DAYS, min_count: int = 1) -> DataFrame:
    """The heat layer of the stored panel, published as a GeoJSON FeatureCollection."""
    layer = H.heat_layer(clean_panel(spark, folder), days=days, min_count=min_count, grid=S.GRID)
    return publish_layer(spark, layer, "heat_layer", ["cell", "count_90d"], [F.col("cell")], {"cell": "h3"}, folder)


def publish_layer(spark: SparkSession, layer: DataFrame, name: str, props: list[str], order, props_rename=None,
                  folder: str | None = None) -> DataFrame:
    """Store a layer under the job outputs of ``folder``, see ``store_layer``."""
    return store_layer(layer, S.out_path(spark, name, folder), props, order, props_rename)


def store_layer(layer: DataFrame, path: str, props: list[str], order, props_rename=None) -> DataFrame:
    """Store a layer as Parquet at ``<path>_table``, write its GeoJSON to ``path`` from the stored copy, and return that."""
    spark = layer.sparkSession
    version = write_table(layer, path + "_table")
    stored = spark.read.parquet(version)
    feats = stored
    names = list(props)
    if props_rename:
        feats = stored.withColumns({new: F.col(old) for old, new in props_rename.items()})
        names = [props_rename.get(p, p) for p in props]
    write_geojson(feats, path, names, order_by=order)
    return stored


def private_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The last 90 days' heat in cells of at least five events each, published as GeoJSON."""
    placed = assign_week(S.incidents(spark, folder), S.TZ)
    recent = H.since(placed, H.latest_week(placed), S.LOOKBACK_DAYS)
    layer = private_cells(recent.select("event_id", "lat", "lon"), S.GRID)
    return publish_layer(spark, layer, "private_heat_layer", ["cell", "resolution", "incidents", "events"], [F.col("cell")], {"cell": "h3"}, folder)


def heat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Heat counts for 30, 90 and 365-day windows in one aggregate."""
    return H.heat_windows(clean_panel(spark, folder), (30, 90, 365))


def panel_stats(spark: SparkSession, folder: str, bounds: str = "calendar", baseline_weeks: int = 12, recent_weeks: int = 4):
    """Window statistics of every cell of the stored panel, with the anchor."""
    panel = clean_panel(spark, folder).cache()
    anchor = H.latest_week(panel)
    if anchor is None:
        raise ValueError("the panel has no complete rows")
    present = E.window_presence(panel, anchor, baseline_weeks, recent_weeks, bounds, S.TZ)
    if not present["recent"] or not present["baseline"]:
        raise ValueError("a comparison window of the panel is empty")
    return E.window_stats(panel, anchor, baseline_weeks, recent_weeks, bounds, S.TZ), anchor


def baseline_recent_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded per-cell baseline and recent statistics, missing weeks as zero."""
    stats, _ = panel_stats(spark, folder)
    return stats.select(
        "cell", "baseline_sum", "baseline_weeks", "baseline_mean", "baseline_std",
        "recent_sum", "recent_weeks", "recent_mean", "delta", "z",
    )


def baseline_q75(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated 75th percentile of baseline means over all cells."""
    stats, _ = panel_stats(spark, folder)
    return E.baseline_q75(stats).select(F.col("q75").cast("double"), F.col("cells").cast("long"))


def approx_baseline_q75(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 75th percentile (rank error about 1/accuracy) and the exact cell count."""
    stats, _ = panel_stats(spark, folder)
    return stats.agg(
        F.percentile_approx("baseline_mean", 0.75, accuracy).cast("double").alias("q75"),
        F.count(F.lit(1)).cast("long").alias("cells"),
    )


def labelled(spark: SparkSession, folder: str, bounds: str = "calendar", require_activity: bool = True, baseline_weeks: int = 12,
             recent_weeks: int = 4, z_thresh: float = 1.0, new_min_recent: int = 2):
    stats, anchor = panel_stats(spark, folder, bounds, baseline_weeks, recent_weeks)
    return E.classify(stats, E.baseline_q75(stats), None, z_thresh, new_min_recent, require_activity), anchor


def emerging_threshold_sweep(spark: SparkSession, folder: str, baseline_weeks=(12, 26), recent_weeks=(4, 8), z_thresholds=(0.5, 1.0, 2.0),
                             new_minimums=(1, 2, 3)) -> DataFrame:
    """Cells per emerging label under every combination of settings, to choose those of :func:`emerging_layer`."""
    panel = cut_lineage(merge_cell_weeks(clean_panel(spark, folder)))
    anchor = H.latest_week(panel)
    if anchor is None:
        raise ValueError("the panel has no complete rows")
    windows = [(b, r) for b in baseline_weeks for r in recent_weeks]
    return reduce(DataFrame.unionByName, (E.threshold_sweep(panel, anchor, b, r, list(z_thresholds), list(new_minimums), S.TZ) for b, r in windows))


def hotspot_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per label, unlabelled cells counted as 'None'."""
    out, _ = labelled(spark, folder)
    return E.label_counts(out)


EMERGING_COLUMNS = (
    "cell", "label", "baseline_mean", "recent_mean", "delta", "z", "baseline_std",
    "baseline_sum", "recent_sum", "baseline_weeks", "recent_weeks", "anchor_date", "geometry",
)


def emerging_layer_frame(stats_labelled: DataFrame, anchor_us: int) -> DataFrame:
    """Labelled, rounded, grid-valid rows with anchor date and polygon."""
    anchor_date = F.date_format(timefn.local_date(timefn.instant_literal(anchor_us), S.TZ), "yyyy-MM-dd")
    out = E.round_output(E.filter_labels(stats_labelled)).withColumn("anchor_date", anchor_date)
    out = H.with_geometry(out, S.GRID)
    return out.select(*EMERGING_COLUMNS)


def emerging_layer(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Emerging-hotspot layer of the stored panel, published as GeoJSON with label counts.

    ``settings`` are window lengths and thresholds as in :func:`labelled`.
    """
    lab, anchor = labelled(spark, folder, **settings)
    layer = emerging_layer_frame(lab, anchor)
    props = [c for c in EMERGING_COLUMNS if c != "geometry"]
    stored = publish_layer(spark, layer, "emerging_layer", props, [F.col("cell")], {"cell": "h3"}, folder)
    write_table(E.label_counts(stored), S.out_path(spark, "emerging_label_counts", folder))
    return stored


def emerging_layer_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Labels with 24-hour-day window bounds and no activity requirement for Persistent, rounded as published."""
    lab, _ = labelled(spark, folder, bounds="elapsed", require_activity=False)
    return E.round_output(E.filter_labels(lab)).select(
        "cell", "label", "baseline_mean", "recent_mean", "z", "baseline_sum", "recent_sum"
    )


def emerging_history(spark: SparkSession, folder: str, weeks: int = 52) -> DataFrame:
    """Labels replayed for the latest week and the 51 weeks before it, in one job."""
    panel = clean_panel(spark, folder).cache()
    latest = H.latest_week(panel)
    if latest is None:
        return spark.createDataFrame([], "anchor_week timestamp, cell string, label string, z double")
    out = E.filter_labels(E.replay(panel, latest, weeks, tz=S.TZ))
    out = out.filter(G.is_grid_cell(F.col("cell"), S.GRID))
    return out.select("anchor_week", "cell", "label", F.bround("z", 3).alias("z"))


def label_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive anchor weeks with the same label per cell (gaps and islands)."""
    hist = emerging_history(spark, folder)
    return streaks(hist)


def streaks(hist: DataFrame) -> DataFrame:
    """Maximal runs of weekly anchors with one label per cell.

    The week number minus the row number within (cell, label) is constant
    along a run; each window partition holds at most one row per anchor.
    """
    week_no = F.floor(F.datediff(timefn.local_date(F.col("anchor_week"), S.TZ), F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("cell", "label").orderBy("anchor_week")
    runs = hist.withColumn("_run", week_no - F.row_number().over(w))
    return runs.groupBy("cell", "label", "_run").agg(
        F.min("anchor_week").alias("first_week"),
        F.max("anchor_week").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    ).drop("_run")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables registered as views, stating what
# the jobs above return; tests compare them with the jobs.

# Complete rows of the stored panel, columns found by name in any letter case.
PANEL_CTE = """
panel AS (
  SELECT H3 AS cell, Week_Start AS ws, "Count" AS c FROM hex_week_panel
  WHERE H3 IS NOT NULL AND Week_Start IS NOT NULL AND "Count" IS NOT NULL
)"""

# Merged cell-weeks with a flag for ids of the regional grid.
PANEL_READ_VALIDATE_SQL = f"""WITH {PANEL_CTE}
SELECT cell, timezone('UTC', ws) AS week_start, CAST(sum(c) AS BIGINT) AS count,
       regexp_full_match(cell, '9:-?[0-9]+:-?[0-9]+') AS valid
FROM panel GROUP BY cell, ws"""

# Counts per cell over the 30, 90 and 365 days before the latest week start.
HEAT_WINDOWS_SQL = f"""WITH {PANEL_CTE}, latest AS (SELECT max(ws) AS as_of FROM panel),
windows(days) AS (VALUES (30), (90), (365))
SELECT CAST(days AS INTEGER) AS days, cell, CAST(sum(c) AS BIGINT) AS count
FROM panel, latest, windows
WHERE epoch_us(ws) >= epoch_us(as_of) - days * 86400000000
GROUP BY days, cell HAVING sum(c) >= 1"""

# Per-cell statistics of the 4 recent and 12 baseline weeks (by local calendar days
# before the latest week), missing weeks counted as zero.
WINDOW_STATS_CTE = f"""{PANEL_CTE}, merged AS (
  SELECT cell, ws, sum(c) AS c FROM panel GROUP BY cell, ws
), aged AS (
  SELECT merged.*, date_diff('day', CAST(timezone('America/Toronto', ws) AS DATE),
                             CAST(timezone('America/Toronto', (SELECT max(ws) FROM panel)) AS DATE)) AS age
  FROM merged
), sums AS (
  SELECT cell,
         CAST(coalesce(sum(c) FILTER (WHERE age >= 28 AND age < 112), 0) AS BIGINT) AS baseline_sum,
         CAST(count(*) FILTER (WHERE age >= 28 AND age < 112) AS INTEGER) AS baseline_weeks,
         CAST(coalesce(sum(c * c) FILTER (WHERE age >= 28 AND age < 112), 0) AS DOUBLE) AS sumsq,
         CAST(coalesce(sum(c) FILTER (WHERE age >= 0 AND age < 28), 0) AS BIGINT) AS recent_sum,
         CAST(count(*) FILTER (WHERE age >= 0 AND age < 28) AS INTEGER) AS recent_weeks
  FROM aged GROUP BY cell
), means AS (
  SELECT *, baseline_sum / 12.0 AS baseline_mean, recent_sum / 4.0 AS recent_mean FROM sums
), stats AS (
  SELECT cell, baseline_sum, baseline_weeks, baseline_mean,
         sqrt(greatest(sumsq / 12.0 - baseline_mean * baseline_mean, 0.0)) AS baseline_std,
         recent_sum, recent_weeks, recent_mean, recent_mean - baseline_mean AS delta
  FROM means
), scored AS (
  SELECT *, delta / (baseline_std + 1e-6) AS z FROM stats
)"""

BASELINE_RECENT_STATS_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT cell, baseline_sum, baseline_weeks, baseline_mean, baseline_std,
       recent_sum, recent_weeks, recent_mean, delta, z
FROM scored"""

# Linearly interpolated 75th percentile of baseline means over all cells.
BASELINE_Q75_SQL = f"""WITH {WINDOW_STATS_CTE}
SELECT quantile_cont(baseline_mean, 0.75) AS q75, count(*) AS cells FROM scored"""

# Cells per emerging label, first matching rule wins, unlabelled cells as 'None'.
HOTSPOT_LABEL_COUNTS_SQL = f"""WITH {WINDOW_STATS_CTE},
threshold AS (SELECT quantile_cont(baseline_mean, 0.75) AS q75 FROM scored),
labelled AS (
  SELECT CASE
    WHEN baseline_sum <= 0 AND recent_sum >= 2 THEN 'New'
    WHEN recent_sum >= 2 AND z >= 1.0 THEN 'Intensifying'
    WHEN baseline_sum > 0 AND baseline_mean >= q75 AND recent_mean >= greatest(q75, 0.9 * baseline_mean)
      THEN 'Persistent'
    ELSE 'None' END AS label
  FROM scored, threshold
)
SELECT label, count(*) AS cells FROM labelled GROUP BY label"""

# Heat counts of the stored panel: the 90 days before the latest week, grid cells only
# (the layer adds each cell's polygon).
HEAT_LAYER_COUNTS_SQL = f"""WITH {PANEL_CTE}
SELECT cell, CAST(sum(c) AS BIGINT) AS count_90d FROM panel
WHERE epoch_us(ws) >= epoch_us((SELECT max(ws) FROM panel)) - 90 * 86400000000
  AND regexp_full_match(cell, '9:-?[0-9]+:-?[0-9]+')
GROUP BY cell HAVING sum(c) >= 1"""

# Labelled grid cells of the emerging layer, rounded half-even (the layer adds polygons).
EMERGING_LAYER_ROWS_SQL = f"""WITH {WINDOW_STATS_CTE},
threshold AS (SELECT quantile_cont(baseline_mean, 0.75) AS q75 FROM scored),
labelled AS (
  SELECT scored.*, CASE
    WHEN baseline_sum <= 0 AND recent_sum >= 2 THEN 'New'
    WHEN recent_sum >= 2 AND z >= 1.0 THEN 'Intensifying'
    WHEN baseline_sum > 0 AND baseline_mean >= q75 AND recent_mean >= greatest(q75, 0.9 * baseline_mean)
      THEN 'Persistent'
    ELSE 'None' END AS label
  FROM scored, threshold
)
SELECT cell, label, round_even(baseline_mean, 4) AS baseline_mean, round_even(recent_mean, 4) AS recent_mean,
       round_even(delta, 4) AS delta, round_even(z, 3) AS z, round_even(baseline_std, 4) AS baseline_std,
       baseline_sum, recent_sum, baseline_weeks, recent_weeks,
       strftime(CAST(timezone('America/Toronto', (SELECT max(ws) FROM panel)) AS DATE), '%Y-%m-%d') AS anchor_date
FROM labelled
WHERE label <> 'None' AND regexp_full_match(cell, '9:-?[0-9]+:-?[0-9]+')"""

# Labels replayed at the latest week and the 51 Monday weeks before it, each anchor
# seeing only rows up to itself; anchors with an empty window are skipped.
EMERGING_HISTORY_SQL = f"""WITH {PANEL_CTE}, merged AS (
  SELECT cell, ws, sum(c) AS c FROM panel GROUP BY cell, ws
), latest AS (
  SELECT CAST(timezone('America/Toronto', max(ws)) AS DATE) AS d FROM panel
), anchors AS (
  SELECT d - CAST(7 * j AS INTEGER) AS ad,
         timezone('America/Toronto', CAST(d - CAST(7 * j AS INTEGER) AS TIMESTAMP)) AS a
  FROM latest, range(52) AS steps(j)
), aged AS (
  SELECT anchors.a, merged.cell, merged.c,
         date_diff('day', CAST(timezone('America/Toronto', merged.ws) AS DATE), anchors.ad) AS age
  FROM anchors JOIN merged ON merged.ws <= anchors.a
), sums AS (
  SELECT a, cell,
         coalesce(sum(c) FILTER (WHERE age >= 28 AND age < 112), 0) AS baseline_sum,
         CAST(coalesce(sum(c * c) FILTER (WHERE age >= 28 AND age < 112), 0) AS DOUBLE) AS sumsq,
         coalesce(sum(c) FILTER (WHERE age >= 0 AND age < 28), 0) AS recent_sum,
         count(*) FILTER (WHERE age >= 0 AND age < 28) AS recent_rows,
         count(*) FILTER (WHERE age >= 28 AND age < 112) AS baseline_rows
  FROM aged GROUP BY a, cell
), live AS (
  SELECT a FROM sums GROUP BY a HAVING sum(recent_rows) > 0 AND sum(baseline_rows) > 0
), stats AS (
  SELECT sums.*, baseline_sum / 12.0 AS baseline_mean, recent_sum / 4.0 AS recent_mean
  FROM sums JOIN live USING (a)
), scored AS (
  SELECT *, (recent_mean - baseline_mean)
            / (sqrt(greatest(sumsq / 12.0 - baseline_mean * baseline_mean, 0.0)) + 1e-6) AS z
  FROM stats
), threshold AS (
  SELECT a, quantile_cont(baseline_mean, 0.75) AS q75 FROM scored GROUP BY a
), labelled AS (
  SELECT scored.a, cell, z, CASE
    WHEN baseline_sum <= 0 AND recent_sum >= 2 THEN 'New'
    WHEN recent_sum >= 2 AND z >= 1.0 THEN 'Intensifying'
    WHEN baseline_sum > 0 AND baseline_mean >= q75 AND recent_mean >= greatest(q75, 0.9 * baseline_mean)
      THEN 'Persistent'
    ELSE 'None' END AS label
  FROM scored JOIN threshold USING (a)
)
SELECT timezone('UTC', a) AS anchor_week, cell, label, round_even(z, 3) AS z
FROM labelled WHERE label <> 'None' AND regexp_full_match(cell, '9:-?[0-9]+:-?[0-9]+')"""

# Maximal runs of consecutive weekly anchors carrying one label per cell.
LABEL_STREAKS_SQL = f"""WITH history AS ({EMERGING_HISTORY_SQL}), numbered AS (
  SELECT *, date_diff('week', DATE '1970-01-05',
                      CAST(timezone('America/Toronto', timezone('UTC', anchor_week)) AS DATE))
            - row_number() OVER (PARTITION BY cell, label ORDER BY anchor_week) AS run
  FROM history
)
SELECT cell, label, min(anchor_week) AS first_week, max(anchor_week) AS last_week,
       CAST(count(*) AS INTEGER) AS weeks
FROM numbered GROUP BY cell, label, run"""

# Labels with windows in elapsed 24-hour days before the latest week, no activity rule
# for Persistent, every cell kept whatever its id, rounded half-even.
EMERGING_LAYER_ELAPSED_SQL = f"""WITH {PANEL_CTE}, merged AS (
  SELECT cell, ws, sum(c) AS c FROM panel GROUP BY cell, ws
), aged AS (
  SELECT merged.*, (epoch_us((SELECT max(ws) FROM panel)) - epoch_us(ws)) / 86400000000.0 AS age FROM merged
), sums AS (
  SELECT cell,
         CAST(coalesce(sum(c) FILTER (WHERE age >= 28 AND age < 112), 0) AS BIGINT) AS baseline_sum,
         CAST(coalesce(sum(c * c) FILTER (WHERE age >= 28 AND age < 112), 0) AS DOUBLE) AS sumsq,
         CAST(coalesce(sum(c) FILTER (WHERE age >= 0 AND age < 28), 0) AS BIGINT) AS recent_sum
  FROM aged GROUP BY cell
), means AS (
  SELECT *, baseline_sum / 12.0 AS baseline_mean, recent_sum / 4.0 AS recent_mean FROM sums
), scored AS (
  SELECT *, (recent_mean - baseline_mean)
            / (sqrt(greatest(sumsq / 12.0 - baseline_mean * baseline_mean, 0.0)) + 1e-6) AS z
  FROM means
), threshold AS (SELECT quantile_cont(baseline_mean, 0.75) AS q75 FROM scored),
labelled AS (
  SELECT scored.*, CASE
    WHEN baseline_sum <= 0 AND recent_sum >= 2 THEN 'New'
    WHEN recent_sum >= 2 AND z >= 1.0 THEN 'Intensifying'
    WHEN baseline_mean >= q75 AND recent_mean >= greatest(q75, 0.9 * baseline_mean) THEN 'Persistent'
    ELSE 'None' END AS label
  FROM scored, threshold
)
SELECT cell, label, round_even(baseline_mean, 4) AS baseline_mean, round_even(recent_mean, 4) AS recent_mean,
       round_even(z, 3) AS z, baseline_sum, recent_sum
FROM labelled WHERE label <> 'None'"""

# Closed boundary of every grid cell id of the stored panel: corners at 30 + 60 i degrees
# around the hexagon centre, mapped back from the regional projection, first repeated last.
CELL_BOUNDARIES_SQL = """WITH cells AS (
  SELECT DISTINCT H3 AS cell FROM hex_week_panel WHERE regexp_full_match(H3, '9:-?[0-9]+:-?[0-9]+')
), centres AS (
  SELECT cell, 201.0 * sqrt(3.0) * (CAST(split_part(cell, ':', 2) AS DOUBLE) + CAST(split_part(cell, ':', 3) AS DOUBLE) / 2.0)
           AS cx,
         1.5 * 201.0 * CAST(split_part(cell, ':', 3) AS DOUBLE) AS cy
  FROM cells
)
SELECT cell, list_transform(range(0, 7), lambda i: [
         -79.4 + degrees((cx + 201.0 * cos(radians(30.0 + 60.0 * (i % 6)))) / (6371000.0 * cos(radians(43.7)))),
         degrees(asin(sin(radians(43.7))
                      + (cy + 201.0 * sin(radians(30.0 + 60.0 * (i % 6)))) * cos(radians(43.7)) / 6371000.0))
       ]) AS ring
FROM centres"""
