"""Cell-week panel reader: columns found by name in any letter case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.sources.incidents import read_any

CELL_NAMES = ("h3", "cell")
WEEK_NAMES = ("week_start",)
COUNT_NAMES = ("count",)


def find_column(columns: list[str], names) -> str | None:
    """First column whose lower-cased name is in ``names``, in ``names`` order."""
    lowered = {}
    for c in columns:
        lowered.setdefault(c.lower(), c)
    for n in names:
        if n in lowered:
            return lowered[n]
    return None


def panel_columns(df: DataFrame) -> DataFrame:
    """Select and type the panel's three columns: cell, week_start, count.

    Fails when a required column is missing.  Values that cannot be typed
    become null (and are dropped by ``drop_incomplete``).
    """
    cols = df.columns
    cell = find_column(cols, CELL_NAMES)
    week = find_column(cols, WEEK_NAMES)
    count = find_column(cols, COUNT_NAMES)
    missing = [n for n, c in (("h3/cell", cell), ("week_start", week), ("count", count)) if c is None]
    if missing:
        raise ValueError(f"cell-week panel lacks columns: {', '.join(missing)}")
    types = dict(df.dtypes)
    wk = F.col(week)
    if types[week] not in ("timestamp", "timestamp_ntz"):
        wk = wk.cast("string").try_cast("timestamp")
    cnt = F.col(count)
    if types[count] not in ("bigint", "int", "smallint", "tinyint"):
        cnt = cnt.cast("string").try_cast("bigint")
    return df.select(
        F.col(cell).cast("string").alias("cell"),
        wk.cast("timestamp").alias("week_start"),
        cnt.cast("long").alias("count"),
    )


def read_cell_week(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel (Parquet or CSV by suffix) as typed cell, week_start, count."""
    return panel_columns(read_any(spark, path))
