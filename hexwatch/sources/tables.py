"""Versioned table storage and GeoJSON sinks.

A table path holds one folder per committed write (``v<millis>-<id>``).  A
write goes to a fresh version folder and is visible only once Spark's commit
protocol has written ``_SUCCESS`` there, so a rerun replaces the table whole
and a failed write leaves the previous version readable.  Older versions are
not removed here: retention is the operator's policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _new_version() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> str:
    """Write a new committed version of a table; returns the version folder."""
    target = f"{path.rstrip('/')}/{_new_version()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def new_release(path: str) -> str:
    """A folder for several outputs that appear together, as one version of ``path``.

    Outputs written inside it are not seen by readers of ``path`` until
    ``publish_release`` marks it as complete.
    """
    return f"{path.rstrip('/')}/{_new_version()}"


def publish_release(spark: SparkSession, release: str) -> None:
    """Make a release the newest version of its path, in one step."""
    fs, done, _ = _fs(spark, f"{release}/_SUCCESS")
    fs.create(done, False).close()


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a table, newest first."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1], reverse=True)


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = list_versions(spark, path)
    return versions[0] if versions else None


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest committed version of a table."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def finite_or_null(c: Column) -> Column:
    """Non-finite doubles become null so that JSON output stays standard."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clean_coordinates_json(coords: Column) -> Column:
    """Polygon coordinates with non-finite numbers replaced by null."""
    return F.transform(coords, lambda ring: F.transform(ring, lambda pos: F.transform(pos, finite_or_null)))


def feature_json(layer: DataFrame, property_cols: list[str], geometry_col: str = "geometry") -> DataFrame:
    """One GeoJSON Feature text per row, in a column named ``feature``."""
    props = []
    for name in property_cols:
        dtype = dict(layer.dtypes)[name]
        c = F.col(name)
        if dtype in ("double", "float"):
            c = finite_or_null(c)
        props.append(c.alias(name))
    geom = F.col(geometry_col)
    geometry = F.when(
        geom.isNotNull(),
        F.struct(geom["type"].alias("type"), clean_coordinates_json(geom["coordinates"]).alias("coordinates")),
    )
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(*props).alias("properties"), geometry.alias("geometry"))
    return layer.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"), *layer.columns)


COLLECTION_HEAD = '{"type":"FeatureCollection","crs":{"type":"name","properties":{"name":"EPSG:4326"}},"features":['
COLLECTION_TAIL = "]}"


def write_feature_collection(
    features: DataFrame,
    path: str,
    order_by: list[Column],
    group_by: list[str] | None = None,
) -> str:
    """Write ``feature`` texts as FeatureCollection files, in parallel and in order.

    The output is a folder (one sub-folder per ``group_by`` value) of part
    files; concatenated in name order they form one FeatureCollection, with one
    feature per line.  A range sort on ``(group, order_by)`` spreads the
    features over tasks in key order, so no task, group or driver ever holds a
    whole layer.  Only the first feature of a collection (the smallest key,
    found by a grouped minimum, or one scalar for a single collection) goes
    without a leading comma.  ``order_by``
    should identify a feature; the feature text breaks remaining ties.
    """
    group_by = list(group_by or [])
    keys = [k.alias(f"k{i}") for i, k in enumerate(order_by)] + [F.col("feature").alias("kf")]
    keyed = features.select(*group_by, F.struct(*keys).alias("_key"), "feature")
    if group_by:
        first = keyed.groupBy(*group_by).agg(F.min("_key").alias("_first"))
        body = keyed.join(first, group_by)
        ends = first.select(*group_by)
    else:
        # One collection: its first key is one value, attached as a literal.
        smallest = keyed.agg(F.min("_key").alias("m")).first()["m"]
        key_type = keyed.schema["_key"].dataType
        first_key = (
            F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(smallest, key_type.fields)])
            if smallest is not None else F.lit(None).cast(key_type)
        )
        body = keyed.withColumn("_first", first_key)
        ends = keyed.sparkSession.range(1).select()
    line = F.when(F.col("_key") == F.col("_first"), F.col("feature")).otherwise(F.concat(F.lit(","), F.col("feature")))
    null_key = F.lit(None).cast(keyed.schema["_key"].dataType)
    rows = body.select(*group_by, F.lit(1).alias("_part"), "_key", line.alias("value")).unionByName(
        ends.select(*group_by, F.lit(0).alias("_part"), null_key.alias("_key"), F.lit(COLLECTION_HEAD).alias("value"))
    ).unionByName(
        ends.select(*group_by, F.lit(2).alias("_part"), null_key.alias("_key"), F.lit(COLLECTION_TAIL).alias("value"))
    )
    ordered = rows.orderBy(*group_by, "_part", "_key").select(*group_by, "value")
    return write_table(ordered, path, fmt="text", partition_by=group_by or None)


def write_geojson(
    layer: DataFrame,
    path: str,
    property_cols: list[str],
    order_by: list[Column] | None = None,
    geometry_col: str = "geometry",
) -> str:
    """Write a layer as an EPSG:4326 GeoJSON FeatureCollection (see ``write_feature_collection``).

    ``order_by`` lists ascending sort keys (negate a number for descending);
    returns the committed version folder.
    """
    feats = feature_json(layer, property_cols, geometry_col)
    return write_feature_collection(feats, path, order_by or [F.col("feature")])


GEOJSON_FEATURE_TYPE = (
    "struct<type:string,properties:map<string,string>,"
    "geometry:struct<type:string,coordinates:array<array<array<double>>>>>"
)


def read_geojson(spark: SparkSession, path: str, single_document: bool = False) -> DataFrame:
    """Read FeatureCollections into one row per feature.

    By default the folder layout of ``write_feature_collection`` is read line
    by line, in parallel.  ``single_document=True`` reads files that each hold
    one whole FeatureCollection in any layout (one task per file).
    """
    if single_document:
        schema = f"type string, features array<{GEOJSON_FEATURE_TYPE}>"
        doc = spark.read.schema(schema).option("multiLine", "true").json(path)
        return doc.select(F.explode("features").alias("f")).select("f.*")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    text = F.regexp_replace(F.trim(F.col("value")), "^,", "")
    feats = lines.select(text.alias("t")).filter(F.col("t").startswith('{"type":"Feature"'))
    return feats.select(F.from_json("t", GEOJSON_FEATURE_TYPE, {"allowNonNumericNumbers": "false"}).alias("f")).select("f.*")
