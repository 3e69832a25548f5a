"""Jobs over the raw incident export: cleaning, cells, panel, heat and emerging.

Every function takes a SparkSession and the folder holding the input tables
and returns a DataFrame.  Jobs that publish something (panel, quarantine,
layers) write a new committed version of their output first and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hexwatch.operators import clean as C
from hexwatch.operators import emerging as E
from hexwatch.operators import heat as H
from hexwatch.functions import timefn
from hexwatch.operators.clusters import space_time_clusters as find_clusters
from hexwatch.operators.coverage import coverage_counts as coverage_op
from hexwatch.operators.coverage import lookback
from hexwatch.operators.forecast import risk_forecast as forecast_risk
from hexwatch.operators.gi_star import gi_star
from hexwatch.operators.panel import assign_cell, assign_week, cell_week
from hexwatch.plans import setup as S
from hexwatch.sources.incidents import read_any, table_path
from hexwatch.sources.tables import read_table, write_table


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents: rows with finite coordinates and a parseable date, with local event time.

    Rows dropped for coordinates and for dates are counted through an
    ``Observation`` available as ``df.dropped`` after the first action.
    """
    obs = Observation("clean_incidents")
    df = C.clean_incidents(S.incidents_raw(spark, folder), S.TZ, observation=obs)
    df.dropped = obs
    return df


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per hexagon cell over all time."""
    cells = assign_cell(S.incidents(spark, folder), S.GRID)
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("incidents"))


def build_panel(spark: SparkSession, folder: str, week_start_day: str = "monday", pattern: str | None = None) -> DataFrame:
    return cell_week(S.incidents(spark, folder, pattern=pattern), S.GRID, S.TZ, week_start_day)


def cell_week_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Monday-week panel and publish it as a new version of the panel table."""
    path = S.out_path(spark, "cell_week_panel", folder)
    version = write_table(build_panel(spark, folder), path)
    return spark.read.parquet(version)


def cell_week_panel_tuesday(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with weeks starting on Tuesday, for comparison with outputs made that way."""
    return build_panel(spark, folder, week_start_day="tuesday")


def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The published panel, building it first when none is stored yet."""
    path = S.out_path(spark, "cell_week_panel", folder)
    try:
        return read_table(spark, path)
    except FileNotFoundError:
        return cell_week_panel(spark, folder)


def incidents_to_heat(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Raw export to the 90-day heat layer with a minimum count."""
    panel = build_panel(spark, folder).cache()
    return H.heat_layer(panel, days=S.LOOKBACK_DAYS, min_count=min_count, grid=S.GRID)


def emerging_from_panel(panel: DataFrame, include_unlabeled: bool, bounds: str = "calendar",
                        require_activity: bool = True, anchor=None) -> DataFrame | None:
    """Labelled statistics of a panel's cells; None when a window is empty."""
    if anchor is None:
        anchor = H.latest_week(panel)
    if anchor is None:
        return None
    present = E.window_presence(panel, anchor, 12, 4, bounds, S.TZ)
    if not present["recent"] or not present["baseline"]:
        return None
    stats = E.window_stats(panel, anchor, 12, 4, bounds, S.TZ)
    labelled = E.classify(stats, E.baseline_q75(stats), require_activity=require_activity)
    return E.filter_labels(labelled, include_unlabeled=include_unlabeled)


def incidents_to_emerging(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export to emerging labels for every cell, unlabelled cells kept as 'None'."""
    panel = build_panel(spark, folder).cache()
    out = emerging_from_panel(panel, include_unlabeled=True)
    if out is None:
        raise ValueError("a comparison window of the panel is empty")
    return out.select("cell", "label", "z", "baseline_sum", "recent_sum")


def gi_star_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* of every cell in the latest week, its hot weeks and its trend over the last 16."""
    return gi_star(build_panel(spark, folder), grid=S.GRID, tz=S.TZ)


def space_time_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's strongest cluster of the last weeks, with its chance under random weeks."""
    return find_clusters(build_panel(spark, folder), replicates=S.PERMUTATIONS, seed=S.SEED, grid=S.GRID, tz=S.TZ)


def risk_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected incidents of each cell in the coming week, and in eight past ones beside what happened."""
    return forecast_risk(build_panel(spark, folder), grid=S.GRID, tz=S.TZ)


def emerging_hindsight(spark: SparkSession, folder: str, weeks: int = 52) -> DataFrame:
    """Emerging labels of the last weeks as their maps showed them against what they would show now."""
    clean = C.clean_incidents(S.incidents_raw(spark, folder), S.TZ, keep=("REPORT_DATE",))
    placed = assign_week(assign_cell(clean, S.GRID), S.TZ)
    rows = placed.select("cell", "week_start", timefn.week_start(F.col("REPORT_DATE"), S.TZ).alias("report_week"))
    latest = H.latest_week(rows)
    if latest is None:
        return spark.createDataFrame([], "anchor_week timestamp, label string, cells_then bigint, cells_now bigint, cells_both bigint")
    return E.hindsight(rows, latest, weeks, S.TZ)


def category_filter(spark: SparkSession, folder: str, pattern: str = "theft") -> DataFrame:
    """Clean incidents matching a category pattern, counted per category text."""
    kept = C.filter_category(S.incidents(spark, folder), pattern)
    return kept.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def event_time_date_only(spark: SparkSession, folder: str) -> DataFrame:
    """Event times from the date alone: day floor (panel) and minute floor (near-repeat)."""
    p = C.prepare(S.incidents_raw(spark, folder), S.TZ)
    df = p.df.filter(F.col("_coord_ok") & F.col("_date_ok"))
    df = C.with_date_only_time(C.with_date_only_time(df, S.TZ, "day", "day_dt"), S.TZ, "minute", "minute_dt")
    return df.select(F.col("_event_id").alias("event_id"), "day_dt", "minute_dt").filter(F.col("minute_dt").isNotNull())


def incident_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per cleaning reason; the rejected and flagged rows are written with their reason."""
    raw = S.incidents_raw(spark, folder)
    flagged = C.quarantine_reasons(raw, S.TZ).cache()
    write_table(flagged.filter(F.col("reason") != "ok"), S.out_path(spark, "incident_quarantine", folder))
    return C.quarantine_summary(flagged, raw.columns)


def incident_time_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest event time and the number of clean incidents."""
    return S.incidents(spark, folder).agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("incidents")
    )


def lookback_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents of the 90-day lookback per category text (null its own group)."""
    recent = lookback(S.incidents(spark, folder), S.LOOKBACK_DAYS)
    return recent.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def top_heat_cells(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n cells with the most incidents in the 90-day heat window (a top-k report)."""
    counts = H.heat_layer(build_panel(spark, folder), days=S.LOOKBACK_DAYS, min_count=1, geometry=False)
    top = counts.orderBy(F.desc("count_90d"), F.asc("cell")).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "cell", "count_90d"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("count_90d"), F.asc("cell"))


def approx_active_cells(spark: SparkSession, folder: str, bits: int = 14) -> DataFrame:
    """Approximate distinct cells per week, from sketches of ``2**bits`` slots (under 1% standard error)."""
    df = assign_week(assign_cell(S.incidents(spark, folder), S.GRID), S.TZ)
    return df.groupBy("week_start").agg(F.hll_sketch_estimate(F.hll_sketch_agg("cell", bits)).cast("long").alias("cells"))


def map_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell of the heat, emerging and attention layers for the hover card."""
    clean = S.incidents(spark, folder).cache()
    panel = cell_week(clean, S.GRID, S.TZ).cache()
    heat = H.heat_layer(panel, days=S.LOOKBACK_DAYS, min_count=1, geometry=False)
    emerging = emerging_from_panel(panel, include_unlabeled=False)
    cov = coverage_op(lookback(clean, S.RECENT_DAYS), S.GRID, k=1)
    out = heat.join(cov, "cell", "full_outer")
    if emerging is not None:
        out = out.join(emerging.select("cell", "label"), "cell", "full_outer")
    else:
        out = out.withColumn("label", F.lit(None).cast("string"))
    return out.select("cell", "count_90d", "label", "coverage")


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Role-to-column mapping of each raw table by the name pools."""
    rows = []
    for name in (S.INCIDENTS, S.FEED):
        chosen = C.resolve_columns(read_any(spark, table_path(folder, name)).columns)
        rows += [(name, role, chosen[role]) for role in C.ROLES]
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")



# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the input tables registered as views, stating what
# the jobs above return.  Tests run them beside the Spark jobs and compare the
# results; times are returned as naive UTC timestamps.


# Clean incidents: trimmed numeric coordinates, the date parsed in one of the
# accepted layouts (an offset-bearing one converted to local time), and the
# event instant as local midnight plus the clipped, truncated elapsed hour.
CLEAN_INCIDENTS_CTE = """
clean_incidents AS (
  WITH typed AS (
    SELECT EVENT_UNIQUE_ID AS event_id,
           TRY_CAST(trim(LAT_WGS84) AS DOUBLE) AS lat,
           TRY_CAST(trim(LONG_WGS84) AS DOUBLE) AS lon,
           coalesce(
             try_strptime(OCC_DATE, '%Y-%m-%d'), try_strptime(OCC_DATE, '%Y/%m/%d'),
             try_strptime(OCC_DATE, '%Y-%m-%d %H:%M:%S'), try_strptime(OCC_DATE, '%m/%d/%Y %I:%M:%S %p')
           ) AS naive,
           try_strptime(OCC_DATE, '%Y-%m-%dT%H:%M:%S%z') AS zoned,
           OCC_HOUR AS hour,
           MCI_CATEGORY AS category
    FROM mci_incidents
  ), dated AS (
    SELECT *, coalesce(CAST(naive AS DATE), CAST(timezone('America/Toronto', zoned) AS DATE)) AS local_date,
           CASE WHEN hour IS NULL OR isnan(hour) THEN 0
                ELSE CAST(floor(least(greatest(hour, 0.0), 23.0)) AS BIGINT) END AS h
    FROM typed
  )
  SELECT event_id, lat, lon,
         timezone('UTC', timezone('America/Toronto', CAST(local_date AS TIMESTAMP)) + to_hours(h)) AS dt,
         category
  FROM dated
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND local_date IS NOT NULL
)"""

# Axial cell coordinates (q, r) of clean incidents on the regional grid.
CELLS_CTE = """
planar AS (
  SELECT *, 6371000.0 * radians(lon - (-79.4)) * cos(radians(43.7)) AS x,
         6371000.0 * (sin(radians(lat)) - sin(radians(43.7))) / cos(radians(43.7)) AS y
  FROM clean_incidents
), frac AS (
  SELECT *, (sqrt(3.0) * x - y) / (3.0 * 201.0) AS qf, 2.0 * y / (3.0 * 201.0) AS rf FROM planar
), rounded AS (
  SELECT *, floor(qf + 0.5) AS rq, floor(rf + 0.5) AS rr, floor(-qf - rf + 0.5) AS rw FROM frac
), errs AS (
  SELECT *, abs(rq - qf) AS dq, abs(rr - rf) AS dr, abs(rw - (-qf - rf)) AS dw FROM rounded
), cells AS (
  SELECT event_id, lat, lon, dt, category,
         CAST(CASE WHEN dq >= dr AND dq >= dw THEN -rr - rw ELSE rq END AS BIGINT) AS q,
         CAST(CASE WHEN NOT (dq >= dr AND dq >= dw) AND dr >= dw THEN -rq - rw ELSE rr END AS BIGINT) AS r
  FROM errs
), celled AS (
  SELECT *, '9:' || CAST(q AS VARCHAR) || ':' || CAST(r AS VARCHAR) AS cell FROM cells
)"""

CLEAN_INCIDENTS_SQL = f"WITH {CLEAN_INCIDENTS_CTE}\nSELECT event_id, lat, lon, dt, category FROM clean_incidents"

INCIDENTS_PER_CELL_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}, {CELLS_CTE}
SELECT cell, count(*) AS incidents FROM celled GROUP BY cell"""


def _weekly_panel_sql(days_back_from_monday: int) -> str:
    week_first = f"local_date - CAST((isodow(local_date) - 1 - {days_back_from_monday} + 7) % 7 AS INTEGER)"
    return f"""WITH {CLEAN_INCIDENTS_CTE}, {CELLS_CTE}, weeks AS (
  SELECT cell, CAST(timezone('America/Toronto', timezone('UTC', dt)) AS DATE) AS local_date FROM celled
)
SELECT cell, timezone('UTC', timezone('America/Toronto', CAST({week_first} AS TIMESTAMP))) AS week_start,
       count(*) AS count
FROM weeks GROUP BY ALL"""


# Incidents per cell and Monday week (local midnight of the Monday as an instant).
CELL_WEEK_PANEL_SQL = _weekly_panel_sql(0)
# The same with weeks starting on Tuesday.
CELL_WEEK_PANEL_TUESDAY_SQL = _weekly_panel_sql(1)

INCIDENT_TIME_EXTENT_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}
SELECT min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS incidents FROM clean_incidents"""

# Clean incidents of the 90 days ending at the latest one, per category text.
LOOKBACK_SLICE_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}
SELECT category, count(*) AS rows FROM clean_incidents
WHERE dt >= (SELECT max(dt) FROM clean_incidents) - INTERVAL 90 DAY
GROUP BY category"""

# Clean incidents whose category matches 'theft' ignoring case, per category text.
CATEGORY_FILTER_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}
SELECT category, count(*) AS rows FROM clean_incidents
WHERE category IS NOT NULL AND regexp_matches(category, 'theft', 'i')
GROUP BY category"""

# The 20 cells with most incidents in the 90 days of weeks ending at the latest week.
TOP_HEAT_CELLS_SQL = f"""WITH panel AS ({CELL_WEEK_PANEL_SQL}), counts AS (
  SELECT cell, sum(count) AS count_90d FROM panel
  WHERE week_start >= (SELECT max(week_start) FROM panel) - INTERVAL 90 DAY GROUP BY cell
)
SELECT CAST(row_number() OVER (ORDER BY count_90d DESC, cell) AS INTEGER) AS rank, cell,
       CAST(count_90d AS BIGINT) AS count_90d
FROM counts WHERE count_90d >= 1 ORDER BY count_90d DESC, cell LIMIT 20"""


def _panel_from_incidents_sql() -> str:
    """The panel-based statements, reading the cell-week panel built from clean incidents."""
    from hexwatch.plans.panel import PANEL_CTE, WINDOW_STATS_CTE

    incident_panel = f"""
panel AS (
  SELECT cell, timezone('UTC', week_start) AS ws, count AS c FROM ({CELL_WEEK_PANEL_SQL})
)"""
    return WINDOW_STATS_CTE.replace(PANEL_CTE, incident_panel)


# Emerging labels of every cell of the panel built from the export, 'None' kept.
INCIDENTS_TO_EMERGING_SQL = f"""WITH {_panel_from_incidents_sql()},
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
SELECT cell, label, z, baseline_sum, recent_sum FROM labelled"""

# Heat counts of the panel built from the export, at least 2 (the layer adds polygons).
INCIDENTS_TO_HEAT_COUNTS_SQL = f"""WITH panel AS ({CELL_WEEK_PANEL_SQL})
SELECT cell, CAST(sum(count) AS BIGINT) AS count_90d FROM panel
WHERE week_start >= (SELECT max(week_start) FROM panel) - INTERVAL 90 DAY
GROUP BY cell HAVING sum(count) >= 2"""

# Per cell, the incidents of the last 14 days whose one-step disk contains it.
RECENT_COVERAGE_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}, {CELLS_CTE},
recent_cells AS (
  SELECT q, r FROM celled WHERE dt >= (SELECT max(dt) FROM clean_incidents) - INTERVAL 14 DAY
),
disk(a, b) AS (VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1))
SELECT '9:' || CAST(q + a AS VARCHAR) || ':' || CAST(r + b AS VARCHAR) AS cell, count(*) AS coverage
FROM recent_cells, disk GROUP BY 1"""

# Heat count, emerging label (labelled cells) and 14-day coverage per cell, full outer joined.
MAP_CELL_PROFILE_SQL = f"""WITH heat AS (
  SELECT cell, count_90d FROM (
    WITH panel AS ({CELL_WEEK_PANEL_SQL})
    SELECT cell, CAST(sum(count) AS BIGINT) AS count_90d FROM panel
    WHERE week_start >= (SELECT max(week_start) FROM panel) - INTERVAL 90 DAY
    GROUP BY cell HAVING sum(count) >= 1)
), labels AS (
  SELECT cell, label FROM ({INCIDENTS_TO_EMERGING_SQL}) WHERE label <> 'None'
), coverage AS (
  SELECT cell, coverage FROM ({RECENT_COVERAGE_SQL})
)
SELECT coalesce(heat.cell, labels.cell, coverage.cell) AS cell, heat.count_90d, labels.label, coverage.coverage
FROM heat FULL OUTER JOIN labels ON heat.cell = labels.cell
FULL OUTER JOIN coverage ON coalesce(heat.cell, labels.cell) = coverage.cell"""

# Every raw row's first quality reason (unusable coordinates, unparseable date, odd hour,
# the 0, 0 placeholder, else ok), with rows and exact-copy duplicates per reason.
INCIDENT_QUARANTINE_SQL = """WITH typed AS (
  SELECT *, TRY_CAST(trim(LAT_WGS84) AS DOUBLE) AS lat, TRY_CAST(trim(LONG_WGS84) AS DOUBLE) AS lon,
         coalesce(
           try_strptime(OCC_DATE, '%Y-%m-%d'), try_strptime(OCC_DATE, '%Y/%m/%d'),
           try_strptime(OCC_DATE, '%Y-%m-%d %H:%M:%S'), try_strptime(OCC_DATE, '%m/%d/%Y %I:%M:%S %p'),
           try_strptime(OCC_DATE, '%Y-%m-%dT%H:%M:%S%z')
         ) AS parsed
  FROM mci_incidents
), flagged AS (
  SELECT *, CASE
    WHEN NOT coalesce(isfinite(lat) AND isfinite(lon), false) THEN 'coordinates'
    WHEN parsed IS NULL THEN 'date'
    WHEN OCC_HOUR IS NOT NULL AND (isnan(OCC_HOUR) OR OCC_HOUR < 0 OR OCC_HOUR > 23 OR OCC_HOUR <> floor(OCC_HOUR))
      THEN 'hour_out_of_range'
    WHEN lat = 0 AND lon = 0 THEN 'placeholder'
    ELSE 'ok' END AS reason
  FROM typed
), copies AS (
  SELECT reason, count(*) AS n FROM flagged
  GROUP BY reason, EVENT_UNIQUE_ID, REPORT_DATE, OCC_DATE, OCC_HOUR, MCI_CATEGORY, OFFENCE, PREMISES_TYPE,
           DIVISION, HOOD_ID, LAT_WGS84, LONG_WGS84
)
SELECT reason, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicates FROM copies GROUP BY reason"""

# Event times from the date alone: local midnight of the local date, and the parsed value
# floored to the minute (an offset-bearing value exactly; a naive one as local wall time,
# moved to the end of a spring gap, dropped when it falls in the repeated autumn hour).
EVENT_TIME_DATE_ONLY_SQL = """WITH typed AS (
  SELECT EVENT_UNIQUE_ID AS event_id,
         TRY_CAST(trim(LAT_WGS84) AS DOUBLE) AS lat, TRY_CAST(trim(LONG_WGS84) AS DOUBLE) AS lon,
         coalesce(
           try_strptime(OCC_DATE, '%Y-%m-%d'), try_strptime(OCC_DATE, '%Y/%m/%d'),
           try_strptime(OCC_DATE, '%Y-%m-%d %H:%M:%S'), try_strptime(OCC_DATE, '%m/%d/%Y %I:%M:%S %p')
         ) AS naive,
         try_strptime(OCC_DATE, '%Y-%m-%dT%H:%M:%S%z') AS zoned
  FROM mci_incidents
), kept AS (
  SELECT *, coalesce(CAST(naive AS DATE), CAST(timezone('America/Toronto', zoned) AS DATE)) AS local_date,
         CAST(epoch(date_trunc('minute', naive)) AS BIGINT) AS ws
  FROM typed
  WHERE isfinite(lat) AND isfinite(lon) AND (naive IS NOT NULL OR zoned IS NOT NULL)
), offsets AS (
  SELECT *,
         CAST(epoch(timezone('America/Toronto', to_timestamp(ws - 86400))) AS BIGINT) - (ws - 86400) AS ob,
         CAST(epoch(timezone('America/Toronto', to_timestamp(ws + 86400))) AS BIGINT) - (ws + 86400) AS oa
  FROM kept
), candidates AS (
  SELECT *,
         CAST(epoch(timezone('America/Toronto', to_timestamp(ws - ob))) AS BIGINT) = ws AS b1,
         CAST(epoch(timezone('America/Toronto', to_timestamp(ws - oa))) AS BIGINT) = ws AS b2
  FROM offsets
), timed AS (
  SELECT event_id, local_date, zoned,
         CASE WHEN ob = oa THEN ws - ob WHEN b1 AND b2 THEN NULL WHEN b1 THEN ws - ob WHEN b2 THEN ws - oa
              ELSE CAST(floor((ws - ob) / abs(oa - ob)) * abs(oa - ob) AS BIGINT) END AS naive_s
  FROM candidates
)
SELECT event_id,
       timezone('UTC', timezone('America/Toronto', CAST(local_date AS TIMESTAMP))) AS day_dt,
       CASE WHEN zoned IS NOT NULL THEN timezone('UTC', date_trunc('minute', zoned))
            ELSE timezone('UTC', to_timestamp(naive_s)) END AS minute_dt
FROM timed
WHERE zoned IS NOT NULL OR naive_s IS NOT NULL"""
