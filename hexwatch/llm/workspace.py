"""Intermediate tables of one run, kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hexwatch.session import checkpoint_dir


class Workspace:
    """Writes frames as Parquet into a new folder of its own and reads them back.

    A stored table cuts the lineage: a lost executor rereads it and repeats no
    earlier stage. ``drop`` deletes a table that this workspace wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._paths: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A path in the folder for a table of this name; nothing is there yet."""
        return self._paths.setdefault(name, f"{self._folder}/{name}")

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self._spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
