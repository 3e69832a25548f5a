"""Local time: clock changes, week starts and elapsed hours (America/Toronto)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from hexwatch.functions import timefn

TZ = "America/Toronto"


def test_gap_moves_to_gap_end_and_repeated_hour_is_ambiguous(spark):
    walls = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-06-10 12:00:00", "2024-03-10 03:00:00", None]
    df = spark.createDataFrame([(w,) for w in walls], "w string").withColumn("w", F.col("w").cast("timestamp"))
    res = df.select(timefn.resolve_wall(F.col("w"), TZ).alias("r")).collect()
    assert res[0].r.instant == datetime(2024, 3, 10, 7, 0) and res[0].r.status == "shifted"
    assert res[1].r.instant is None and res[1].r.status == "ambiguous"
    assert res[2].r.instant == datetime(2024, 6, 10, 16, 0) and res[2].r.status == "ok"
    assert res[3].r.instant == datetime(2024, 3, 10, 7, 0) and res[3].r.status == "ok"
    assert res[4].r is None


def test_week_start_monday_and_tuesday(spark):
    df = spark.createDataFrame([("2024-06-10",), ("2024-06-16",), ("2024-06-11",)], "d string").select(
        F.col("d").cast("date").alias("d")
    )
    mon = [str(r.w) for r in df.select(timefn.week_start_date(F.col("d")).alias("w")).collect()]
    tue = [str(r.w) for r in df.select(timefn.week_start_date(F.col("d"), "tuesday").alias("w")).collect()]
    assert mon == ["2024-06-10", "2024-06-10", "2024-06-10"]
    assert tue == ["2024-06-04", "2024-06-11", "2024-06-11"]


def test_hours_are_elapsed_after_local_midnight(spark):
    rows = [("2024-03-10", 23.0), ("2024-06-10", None), ("2024-06-10", float("nan")), ("2024-06-10", 30.0),
            ("2024-06-10", -2.0), ("2024-06-10", 7.9)]
    df = spark.createDataFrame(rows, "d string, h double").withColumn("d", F.col("d").cast("date"))
    got = [r.t for r in df.select(timefn.elapsed_hours_after_midnight(F.col("d"), F.col("h"), TZ).alias("t")).collect()]
    assert got == [
        datetime(2024, 3, 11, 4, 0),
        datetime(2024, 6, 10, 4, 0),
        datetime(2024, 6, 10, 4, 0),
        datetime(2024, 6, 11, 3, 0),
        datetime(2024, 6, 10, 4, 0),
        datetime(2024, 6, 10, 11, 0),
    ]
