"""Raw incident exports: declared schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The police export: one row per offence of a reported event.
INCIDENT_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("EVENT_UNIQUE_ID", T.StringType()),
        T.StructField("REPORT_DATE", T.TimestampType()),
        T.StructField("OCC_DATE", T.StringType()),
        T.StructField("OCC_HOUR", T.DoubleType()),
        T.StructField("MCI_CATEGORY", T.StringType()),
        T.StructField("OFFENCE", T.StringType()),
        T.StructField("PREMISES_TYPE", T.StringType()),
        T.StructField("DIVISION", T.StringType()),
        T.StructField("HOOD_ID", T.StringType()),
        T.StructField("LAT_WGS84", T.StringType()),
        T.StructField("LONG_WGS84", T.StringType()),
    ]
)

# The second agency's message feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("incident_ref", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("occurrence_date", T.DateType()),
        T.StructField("occurrence_time", T.StringType()),
        T.StructField("offense", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

SEGMENTS_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

LAYER_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("feature", T.StringType()),
    ]
)


def read_any(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet or CSV chosen by the path suffix.

    A CSV file's columns are found by its header, in any order and case, and
    then take the types of ``schema``; text that doesn't fit a type, and a
    column that the file lacks, are null. Without a schema all CSV columns are
    text, and a Parquet table keeps its own columns.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv") or lower.endswith(".csv.gz"):
        table = spark.read.option("header", "true").option("escape", '"').csv(path)
        if schema is None:
            return table
        own = {c.lower(): c for c in reversed(table.columns)}
        return table.select(
            *((F.col(f"`{own[f.name.lower()]}`") if f.name.lower() in own else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema)
        )
    if lower.endswith(".parquet") or lower.endswith(".pq"):
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    raise ValueError(f"unsupported table format for {path}: expected .parquet or .csv")


def read_csv_columns(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Columns of a CSV file or folder as text, found by header: ``columns`` gives each new name its header.

    Commas, quotes and line breaks may stand in a quoted field. A file is then
    read by one task, so a large export should come in several files. A header
    that is missing is an error.
    """
    table = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(path)
    missing = [c for c in columns.values() if c not in table.columns]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in {path}; it has {', '.join(table.columns)}")
    return table.select(*(F.col(f"`{header}`").alias(name) for name, header in columns.items()))


def read_incidents(spark: SparkSession, path: str, schema: T.StructType | None = INCIDENT_EXPORT_SCHEMA) -> DataFrame:
    """Read the incident export with its declared schema."""
    return read_any(spark, path, schema)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the message feed with its declared schema."""
    return read_any(spark, path, FEED_SCHEMA)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the named category filters."""
    return read_any(spark, path, SEGMENTS_SCHEMA)


def read_layer_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read published map features, one GeoJSON Feature text per row."""
    return read_any(spark, path, LAYER_FEATURES_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
