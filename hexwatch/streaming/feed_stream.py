"""Structured Streaming jobs over the incident feed.

The feed arrives as Parquet files in a landing folder.  Every job has a
checkpoint folder, so a restart resumes after the last committed micro-batch
and a replayed batch is absorbed without loss or repeats:

* append-style outputs (deduplicated messages, quarantine) use Spark's
  streaming deduplication and the exactly-once file sink;
* state-style outputs (current incidents, panel, coverage, audit) are kept in
  buckets. A micro-batch writes only the buckets that it touches, into a folder
  of its own, and commits them together with its batch id in a list of where each
  bucket's newest rows are, so a batch seen again after a crash is skipped.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hexwatch.functions import grid as G
from hexwatch.functions.timefn import DEFAULT_TZ, latest_micros
from hexwatch.operators import feed as FD
from hexwatch.operators.coverage import coverage_counts, lookback
from hexwatch.operators.emerging import label_history
from hexwatch.operators.pairs import weight_before
from hexwatch.operators.panel import cell_week
from hexwatch.sources.incidents import FEED_SCHEMA
from hexwatch.sources.tables import _fs

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Buckets of the incident state (by reference) and of the panel (by week).
BUCKETS = 64

WEEK_US = 7 * 86400 * 10**6

#: Replaced buckets stay readable for so many further micro-batches.
KEPT_BATCHES = 3

#: The tables that the jobs below keep, and their columns.
PARTS = {
    "state": "message_id long, incident_ref string, version int, status string, received_at timestamp, occurrence_date date, "
             "occurrence_time string, offense string, latitude double, longitude double",
    "panel": "cell string, week_start timestamp, count long",
    "labels": "anchor_week timestamp, cell string, label string",
    "recent": "ref string, lat double, lon double, dt timestamp, category string",
    "coverage": "cell string, coverage long",
    "audit": "week_start timestamp, messages long, late long",
    "index": "ref string, lat double, lon double, dt timestamp, t long, prior long",
    "alerts": "incident_ref string, dt timestamp, prior long, alert boolean, batch long",
}


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """The feed's landing folder as a stream with the declared message schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(landing)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap, and write only what a micro-batch changes in it."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start_with_partitions(writer: DataStreamWriter, spark: SparkSession, most: int) -> StreamingQuery:
    """Start a stream whose state has at most ``most`` partitions.

    Each partition is opened and committed in every micro-batch, however few rows
    it gets. A checkpoint keeps the number that it was begun with.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), most)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, usual)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (a batch-style run of a stream)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ---------------------------------------------------------------- bucketed tables


def latest_commit(spark: SparkSession, path: str) -> tuple[int, dict[tuple[str, int], str]]:
    """Newest committed batch id (-1 when none), and the folder under ``path`` of each part's buckets."""
    fs, p, jvm = _fs(spark, path)
    names = sorted((st.getPath().getName() for st in fs.listStatus(p)), reverse=True) if fs.exists(p) else []
    for name in names:
        if name.startswith("b") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, f"{name}/commit/_SUCCESS")):
            rows = spark.read.schema("part string, bucket int, folder string").json(f"{path}/{name}/commit").collect()
            return int(name[1:].split("-")[0]), {(r["part"], r["bucket"]): r["folder"] for r in rows}
    return -1, {}


def _read(spark: SparkSession, path: str, folders: dict[tuple[str, int], str], part: str, buckets: list[int] | None = None) -> DataFrame:
    """A part's rows, or those of some of its buckets."""
    found = [f"{path}/{f}" for (name, b), f in folders.items() if name == part and (buckets is None or b in buckets)]
    return spark.read.schema(PARTS[part]).parquet(*found) if found else spark.createDataFrame([], PARTS[part])


def read_part(spark: SparkSession, path: str, part: str) -> DataFrame:
    """A table of the state job (see ``PARTS``) as of its newest committed batch."""
    return _read(spark, path, latest_commit(spark, path)[1], part)


def read_appended(spark: SparkSession, path: str, part: str) -> DataFrame:
    """All rows that committed batches appended to a part."""
    fs, p, jvm = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    done = [n for n in names if all(fs.exists(jvm.org.apache.hadoop.fs.Path(p, f"{n}/{x}/_SUCCESS")) for x in ("commit", part))]
    return spark.read.schema(PARTS[part]).parquet(*(f"{path}/{n}/{part}" for n in done)) if done else spark.createDataFrame([], PARTS[part])


def _ref_bucket(buckets: int) -> Column:
    return F.pmod(F.hash("incident_ref"), F.lit(buckets))


def _week_bucket(buckets: int, week: str = "week_start") -> Column:
    """Weeks take turns, so a batch of recent incidents touches few buckets."""
    return F.pmod(F.round(F.unix_micros(week) / WEEK_US).cast("int"), F.lit(buckets))


def _buckets_between(first: int, last: int, buckets: int) -> list[int]:
    """The buckets of all weeks from one week's start to another's, in microseconds."""
    return sorted({i % buckets for i in range(round(first / WEEK_US), round(last / WEEK_US) + 1)})


def _distinct(df: DataFrame, bucket: Column) -> list[int]:
    """The buckets of some rows: at most as many values as there are buckets."""
    return [r[0] for r in df.select(bucket).distinct().collect()]


class _Batch:
    """The tables during one micro-batch: rows written here replace those of the buckets touched."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int, folders: dict[tuple[str, int], str]):
        self.spark, self.path, self.batch_id = spark, path, batch_id
        self.folders = dict(folders)
        self.name = f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def read(self, part: str, buckets: list[int] | None = None) -> DataFrame:
        return _read(self.spark, self.path, self.folders, part, buckets)

    def write(self, part: str, df: DataFrame) -> None:
        """Replace a whole part."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{self.name}/{part}")
        self.folders[part, 0] = f"{self.name}/{part}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Rows from which several steps of this batch start, computed once. They are removed after the commit."""
        path = f"{self.path}/{self.name}/work/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, part: str, df: DataFrame) -> None:
        """Add rows to a part that only grows (see ``read_appended``)."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{self.name}/{part}")

    def write_buckets(self, part: str, df: DataFrame, bucket: Column, touched: list[int]) -> None:
        """Replace the touched buckets of a part; one without rows is left out."""
        target = f"{self.path}/{self.name}/{part}"
        df.withColumn("bucket", bucket).repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(target)
        fs, p, _ = _fs(self.spark, target)
        written = {st.getPath().getName() for st in fs.listStatus(p)}
        for b in touched:
            self.folders.pop((part, b), None)
            if f"bucket={b}" in written:
                self.folders[part, b] = f"{self.name}/{part}/bucket={b}"

    def commit(self) -> None:
        """Make this batch's tables the newest ones, in one step."""
        rows = [(part, b, folder) for (part, b), folder in self.folders.items()]
        listed = self.spark.createDataFrame(rows, "part string, bucket int, folder string")
        listed.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{self.name}/commit")


# ---------------------------------------------------------------- jobs


def feed_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None,
               glob: str | None = None) -> None:
    """Append each distinct message once to a Parquet table, however late its copy arrives.

    Deduplication state holds every message id seen (RocksDB-backed); the file
    sink with its checkpoint makes the appends exactly-once across restarts.
    """
    _use_rocksdb(spark)
    stream = read_feed_stream(spark, landing, files_per_batch, glob).dropDuplicates(["message_id"])
    q = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").start(out)
    run_to_end(q)


def feed_quarantine(spark: SparkSession, landing: str, out: str, checkpoint: str, tz: str = DEFAULT_TZ,
                    files_per_batch: int | None = None, glob: str | None = None) -> None:
    """Append messages that cannot be placed in space or time, once each, with the reason."""
    _use_rocksdb(spark)
    stream = FD.quarantine(read_feed_stream(spark, landing, files_per_batch, glob), tz).dropDuplicates(["message_id"])
    q = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").start(out)
    run_to_end(q)


def fold_batches(stream: DataFrame, out: str, checkpoint: str, buckets: int,
                 derive: Callable[[_Batch, DataFrame, DataFrame, DataFrame], None]) -> None:
    """Fold a stream of distinct messages into ``state`` and let ``derive`` renew the tables that follow from it.

    ``derive`` gets the batch, its messages, and the winning messages of their
    references before and after it. All that it writes commits together with the
    batch id. Folders that this run wrote are removed some batches after they
    were replaced; those of earlier runs stay.
    """
    spark = stream.sparkSession
    written: set[str] = set()
    replaced: deque[set[str]] = deque()

    def remove(folders: set[str]) -> None:
        for folder in folders:
            fs, p, _ = _fs(spark, f"{out}/{folder}")
            fs.delete(p, True)

    def apply(arrived: DataFrame, batch_id: int) -> None:
        last, before = latest_commit(spark, out)
        if batch_id <= last:
            # Committed before a restart. Reading the rows renews the deduplication state of this batch.
            arrived.write.format("noop").mode("overwrite").save()
            return
        batch = _Batch(spark, out, batch_id, before)
        # The stream's rows are read once; all steps below start from this copy.
        messages = batch.keep("messages", arrived.drop("description"))
        refs = messages.select("incident_ref").distinct()

        touched = _distinct(messages, _ref_bucket(buckets))
        earlier = batch.read("state", touched)
        batch.write_buckets("state", FD.merge_state(earlier, messages), _ref_bucket(buckets), touched)
        derive(batch, messages, earlier.join(refs, "incident_ref", "left_semi"),
               batch.read("state", touched).join(refs, "incident_ref", "left_semi"))
        batch.commit()

        remove({f"{batch.name}/work"})
        replaced.append(written & (set(before.values()) - set(batch.folders.values())))
        written.update(set(batch.folders.values()) - set(before.values()))
        if len(replaced) > KEPT_BATCHES:
            remove(replaced.popleft())

    run_to_end(start_with_partitions(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), spark, buckets))


def placed_before_and_after(batch: _Batch, earlier: DataFrame, winners: DataFrame, tz: str) -> DataFrame:
    """The incidents that a batch's references placed before it, with ``n`` -1, and those after it, with ``n`` 1."""
    was, now = (FD.placed_incidents(FD.current_incidents(x), tz) for x in (earlier, winners))
    return batch.keep("placed", now.withColumn("n", F.lit(1)).unionByName(was.withColumn("n", F.lit(-1))))


def feed_state(spark: SparkSession, landing: str, out: str, checkpoint: str, tz: str = DEFAULT_TZ,
               grid: G.HexGrid = G.DEFAULT_GRID, recent_days: int = 14, k: int = 1,
               files_per_batch: int | None = None, glob: str | None = None, buckets: int = BUCKETS) -> None:
    """Fold each micro-batch into current incidents and keep derived tables current.

    Re-sent messages are dropped by Spark's streaming deduplication. Per batch:

    * ``state``: the winning messages of the touched reference buckets are renewed;
    * ``panel``: the touched references' old counts are taken away and their new
      ones added, in the buckets of those weeks only (corrections move,
      withdrawals leave, zero counts are dropped);
    * ``labels`` has each week's emerging cells as soon as the week is there. A change
      can alter the labels of its own week and all later ones, which are renewed;
    * ``recent`` holds the incidents of the last ``recent_days``, from which
      ``coverage`` follows. Older ones are evicted. If a correction moves the
      latest incident back in time, the window is filled again from ``state``;
    * ``audit`` counts each message once, and the late ones.

    All parts commit together with the batch id (see ``fold_batches``).
    """
    _use_rocksdb(spark)

    def placed(winners: DataFrame) -> DataFrame:
        return FD.placed_incidents(FD.current_incidents(winners), tz)

    def added(df: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums])

    def relabel(batch: _Batch, first: int, last: int) -> None:
        panel = batch.read("panel")
        weeks = _buckets_between(first, max(last, latest_micros(panel, "week_start") or last), buckets)
        settled = batch.read("labels", weeks).where(F.unix_micros("anchor_week") < first)
        batch.write_buckets("labels", settled.unionByName(label_history(panel, tz=tz, since=first)), _week_bucket(buckets, "anchor_week"), weeks)

    def derive(batch: _Batch, messages: DataFrame, earlier: DataFrame, winners: DataFrame) -> None:
        points = placed_before_and_after(batch, earlier, winners, tz)
        counts = cell_week(points, grid, tz, by=["n"]).withColumn("count", F.col("count") * F.col("n"))
        moved = batch.keep("moved", added(counts, ["cell", "week_start"], ["count"]).filter("count != 0"))
        weeks = _distinct(moved, _week_bucket(buckets))
        panel = added(batch.read("panel", weeks).unionByName(moved), ["cell", "week_start"], ["count"]).filter("count != 0")
        batch.write_buckets("panel", panel, _week_bucket(buckets), weeks)
        first, last = moved.agg(F.min(F.unix_micros("week_start")), F.max(F.unix_micros("week_start"))).first()
        if first is not None:
            relabel(batch, first, last)

        window = batch.read("recent")
        refs = messages.select(F.col("incident_ref").alias("ref")).distinct()
        recent = window.join(refs, "ref", "left_anti").unionByName(points.where("n = 1").drop("n"))
        was, now = latest_micros(window, "dt"), latest_micros(recent, "dt")
        if was is not None and (now is None or now < was):
            recent = placed(batch.read("state"))
            now = latest_micros(recent, "dt")
        batch.write("recent", lookback(recent, recent_days, now))
        batch.write("coverage", coverage_counts(batch.read("recent"), grid, k))
        audit = batch.read("audit").unionByName(FD.late_after_publication(messages, tz))
        batch.write("audit", added(audit, ["week_start"], ["messages", "late"]))

    stream = read_feed_stream(spark, landing, files_per_batch, glob).dropDuplicates(["message_id"])
    fold_batches(stream, out, checkpoint, buckets, derive)


def near_repeat_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, tz: str = DEFAULT_TZ,
                       distance_m: float = 250.0, time_days: int = 14, alert_from: int = 2,
                       files_per_batch: int | None = None, glob: str | None = None, buckets: int = BUCKETS) -> None:
    """Append, as incidents arrive, how many others happened near each one in the days before it.

    ``index`` holds the placed incidents with their counts, in buckets by time
    block of ``time_days``. A batch reads the blocks around its changes only, so
    old ones rest until a late report falls into them. New and moved incidents are
    counted; those already known get the difference that the changes near them
    make. Each count that is new or differs is appended to ``alerts``, with
    the number of its batch; one without a count says that the incident was withdrawn or
    can no longer be placed. ``current_alerts`` gives the latest of each incident.
    """
    _use_rocksdb(spark)
    time_s = time_days * 86400
    block = F.floor(F.col("t") / time_s)

    def bucket_of(b: Column) -> Column:
        return F.pmod(b, F.lit(buckets)).cast("int")

    def derive(batch: _Batch, messages: DataFrame, earlier: DataFrame, winners: DataFrame) -> None:
        # An incident that stayed as it was adds up to nothing.
        points = placed_before_and_after(batch, earlier, winners, tz).groupBy("ref", "lat", "lon", "dt").agg(F.sum("n").alias("w"))
        changes = batch.keep("changes", points.where("w != 0").select("ref", "lat", "lon", "dt", F.unix_seconds("dt").alias("t"), "w"))
        come, gone = (changes.where(F.col("w") == w).drop("w") for w in (1, -1))
        # A change counts for incidents up to one block later; theirs and its own counts start one block earlier.
        touched = _distinct(changes.select("t", F.explode(F.array(block, block + 1)).alias("b")), bucket_of(F.col("b")))
        around = _distinct(changes.select("t", F.explode(F.array(block - 1, block, block + 1)).alias("b")), bucket_of(F.col("b")))
        known = batch.read("index", around).join(gone.select("ref"), "ref", "left_anti")

        others = known.select("ref", "lat", "lon", "dt", "t").unionByName(come).withColumn("w", F.lit(1))
        counted = come.join(weight_before(come, others, distance_m, time_s), "ref", "left").select(
            *come.columns, F.coalesce("weight", F.lit(0)).cast("long").alias("prior"), F.lit(True).alias("changed"))
        differ = weight_before(known, changes, distance_m, time_s).where("weight != 0")
        renewed = known.join(differ, "ref", "left").select(
            *come.columns, (F.col("prior") + F.coalesce("weight", F.lit(0))).alias("prior"), F.col("weight").isNotNull().alias("changed"))
        index = batch.keep("index", counted.unionByName(renewed))
        batch.write_buckets("index", index.where(bucket_of(block).isin(touched)).drop("changed"), bucket_of(block), touched)

        lost = gone.join(come.select("ref"), "ref", "left_anti").select("ref", "dt", F.lit(None).cast("long").alias("prior"))
        news = index.where("changed").select("ref", "dt", "prior").unionByName(lost)
        batch.append("alerts", news.select(
            F.col("ref").alias("incident_ref"), "dt", "prior", (F.col("prior") >= alert_from).alias("alert"), F.lit(batch.batch_id).cast("long").alias("batch")))

    stream = read_feed_stream(spark, landing, files_per_batch, glob).dropDuplicates(["message_id"])
    fold_batches(stream, out, checkpoint, buckets, derive)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """``incident_ref, dt, prior, alert`` as last appended for each incident that still stands."""
    last = F.max_by(F.struct("dt", "prior", "alert"), "batch").alias("last")
    return read_appended(spark, path, "alerts").groupBy("incident_ref").agg(last).select("incident_ref", "last.*").where("prior IS NOT NULL")
