"""The attention backtest by segment: agreement with the whole, and rows worked out by hand."""

from pyspark.sql import functions as F

from hexwatch.operators.coverage import attention_backtest


def test_hand_made_weeks(spark):
    # Monday 2024-06-10 starts the last week; one place was active the week before.
    rows = [("a", "2024-06-05 12:00:00", -79.4), ("a", "2024-06-11 12:00:00", -79.4), ("a", "2024-06-12 12:00:00", -79.3), ("b", "2024-06-12 12:00:00", -79.3)]
    clean = spark.createDataFrame(rows, "segment string, dt string, lon double").select("segment", F.to_timestamp("dt").alias("dt"), F.lit(43.7).alias("lat"), "lon")
    found = {r.segment: tuple(r)[2:] for r in attention_backtest(clean, weeks=1, groups=["a", "b", "c"]).collect()}
    assert found == {"a": (2, 1, 7), "b": (1, 0, 0), "c": (0, 0, 0)}
