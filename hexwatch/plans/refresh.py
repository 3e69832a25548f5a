"""The whole publishing chain in one job: panel, heat, emerging, Knox and attention.

All outputs of a run go into one release folder, which readers see only once
every one of them is complete. A run that fails part way leaves the release
before it in place, as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.operators import emerging as E
from hexwatch.operators import heat as H
from hexwatch.operators.panel import cell_week
from hexwatch.plans import knox as KN
from hexwatch.plans import panel as P
from hexwatch.plans import setup as S
from hexwatch.sources.tables import latest_version, new_release, publish_release, read_table, write_table


def released(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the newest complete release: panel, heat_table, emerging_table, attention_table or knox."""
    release = latest_version(spark, S.out_path(spark, "refresh", folder))
    if release is None:
        raise FileNotFoundError(f"no release for {folder}")
    return read_table(spark, f"{release}/{name}")


def map_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish all layers from the raw export; features written per layer."""
    release = new_release(S.out_path(spark, "refresh", folder))
    clean = S.incidents(spark, folder).cache()
    panel = spark.read.parquet(write_table(cell_week(clean, S.GRID, S.TZ), f"{release}/panel"))
    heat = H.heat_layer(panel, days=S.LOOKBACK_DAYS, min_count=1, grid=S.GRID)
    heat = P.store_layer(heat, f"{release}/heat", ["cell", "count_90d"], [F.col("cell")], {"cell": "h3"})
    anchor = H.latest_week(panel)
    present = E.window_presence(panel, anchor, 12, 4, "calendar", S.TZ)
    if not present["recent"] or not present["baseline"]:
        raise ValueError("a comparison window of the panel is empty")
    stats = E.window_stats(panel, anchor, 12, 4, "calendar", S.TZ)
    layer = P.emerging_layer_frame(E.classify(stats, E.baseline_q75(stats)), anchor)
    props = [c for c in P.EMERGING_COLUMNS if c != "geometry"]
    emerging = P.store_layer(layer, f"{release}/emerging", props, [F.col("cell")], {"cell": "h3"})
    report = spark.read.parquet(write_table(KN.knox_report(KN.lookback_rows(clean)), f"{release}/knox"))
    attention = P.store_layer(
        KN.attention_from(clean, report.first()["p_value"]), f"{release}/attention",
        ["cell", "coverage", "window_days", "k", "p_value"], [-F.col("coverage"), F.col("cell")], {"cell": "h3"},
    )
    counts = [("panel", panel.count()), ("heat", heat.count()), ("emerging", emerging.count()), ("attention", attention.count())]
    publish_release(spark, release)
    clean.unpersist()
    return spark.createDataFrame(counts, "layer string, features long")
