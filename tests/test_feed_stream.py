"""The feed's state job: small batches touch few buckets, and every batch leaves the tables right."""

from datetime import date, datetime, timedelta

from hexwatch.functions.grid import DEFAULT_GRID
from hexwatch.functions.timefn import DEFAULT_TZ
from hexwatch.operators.emerging import label_history
from hexwatch.sources.incidents import FEED_SCHEMA
from hexwatch.streaming.feed_stream import current_alerts, feed_state, latest_commit, near_repeat_alerts, read_part


def message(i, ref, version, day, status="new"):
    """A made-up message: incident ``ref`` on a day of 2024, reported in order of ``i``."""
    when = date(2024, 1, 1) + timedelta(days=day)
    return (i, ref, version, status, datetime(2024, 6, 1) + timedelta(hours=i), when, "12:30", "Theft", 43.7 + 0.003 * (i % 5), -79.4, "made up")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_weeks_are_labelled_as_they_come(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    batches = [
        # 18 weeks, with more incidents in the last ones.
        [message(i, f"r{i}", 1, i % 126) for i in range(0, 300, 2)] + [message(1000 + i, f"s{i}", 1, 105 + i) for i in range(20)],
        # Two more weeks, and a late report for a week that had labels.
        [message(2000 + i, f"t{i}", 1, 126 + i) for i in range(12)] + [message(2100, "late", 1, 122)],
        # The last week's incidents are withdrawn.
        [message(3000 + i, f"t{i}", 2, 126 + i, "withdrawn") for i in range(7, 12)],
    ]
    weeks, folders = [], []
    for batch in batches:
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed_state(spark, landing, out, checkpoint, glob="*.parquet")
        labels = read_part(spark, out, "labels")
        assert rows(labels) == rows(label_history(read_part(spark, out, "panel")))
        weeks.append({r.anchor_week for r in labels.collect()})
        folders.append({k: v for k, v in latest_commit(spark, out)[1].items() if k[0] == "labels"})
    assert len(weeks[0]) == 3 and len(weeks[1]) == 5 and len(weeks[2]) == 4
    # Labels of weeks before the late report stay where they were.
    assert sum(folders[1].get(k) == v for k, v in folders[0].items()) == 2


def test_a_batch_opens_no_more_state_than_there_are_buckets(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    spark.createDataFrame([message(i, f"r{i}", 1, i) for i in range(10)], FEED_SCHEMA).coalesce(1).write.parquet(landing)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        near_repeat_alerts(spark, landing, out, checkpoint, glob="*.parquet", buckets=3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(p.name.isdigit() for p in (tmp_path / "checkpoint/state/0").iterdir()) == 3
    # What the batch's steps shared is gone after the commit.
    assert current_alerts(spark, out).count() == 10 and not list((tmp_path / "out").glob("*/work"))
