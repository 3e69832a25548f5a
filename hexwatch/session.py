"""Session helpers: time zone, storage root and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.hexwatch.output.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all local-time logic is explicit."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context).  Only when neither is
    set and the session runs in local mode, as in tests, a fresh folder is
    made and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder of the cluster")
        configured = tempfile.mkdtemp(prefix="hexwatch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables and layers the jobs write.

    ``spark.hexwatch.output.dir`` when set, else a folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/hexwatch-output"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and cut its lineage.

    Used before self-joins and iterative loops so that a lost executor
    recomputes from the checkpoint, not from the raw scan, and so that
    nondeterministic ids stay fixed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Write a frame to Parquet files in the shared checkpoint folder and read it back.

    For loops with joins. A checkpoint keeps its plan's estimated size, which a join
    multiplies, so each round's estimate has more digits than the last two together
    and planning soon takes all the time and memory. A stored copy has its files' size.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/copy-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI (for local helpers only)."""
    return path[5:] if path.startswith("file:") else path


def env_flag(name: str) -> bool:
    return os.environ.get(name, "").lower() in ("1", "true", "yes")
