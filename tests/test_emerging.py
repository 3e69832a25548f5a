"""Emerging labels on a hand-worked panel (anchor week starting Monday 2025-06-30)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hexwatch.functions import timefn
from hexwatch.operators import emerging as E
from hexwatch.operators.heat import latest_week

TZ = "America/Toronto"
ANCHOR = date(2025, 6, 30)


def _panel(spark):
    rows = []

    def weeks(cell, ages, count):
        for a in ages:
            rows.append((cell, str(ANCHOR - timedelta(weeks=a)), count))

    weeks("9:0:0", range(0, 3), 1)            # New: nothing before, 3 recent
    weeks("9:0:1", range(4, 16), 1)           # Intensifying: flat 1 a week, then 3 a week
    weeks("9:0:1", range(0, 4), 3)
    weeks("9:0:2", range(0, 16), 5)           # Persistent: steady 5 a week
    weeks("9:0:3", [30, 40], 9)               # only outside both windows
    weeks("9:0:4", [6], 2)                    # a little baseline, one recent
    weeks("9:0:4", [0], 1)
    rows.append(("9:0:2", str(ANCHOR - timedelta(weeks=5)), 0))   # split cell-week adds nothing
    df = spark.createDataFrame(rows, "cell string, d string, count long")
    return df.select("cell", timefn.local_midnight(F.col("d").cast("date"), TZ).alias("week_start"), "count")


def test_six_cell_case(spark):
    panel = _panel(spark)
    anchor = latest_week(panel)
    stats = E.window_stats(panel, anchor, 12, 4, "calendar", TZ)
    q75 = E.baseline_q75(stats).first()
    assert q75.cells == 5
    # Baseline means 0, 1, 5, 0, 1/6: position 3 of 0..4 is 1.
    assert q75.q75 == pytest.approx(1.0)
    labelled = {r.cell: r for r in E.classify(stats, E.baseline_q75(stats)).collect()}
    assert labelled["9:0:0"].label == "New"
    assert labelled["9:0:1"].label == "Intensifying"
    assert labelled["9:0:2"].label == "Persistent"
    assert labelled["9:0:3"].label == "None"
    assert labelled["9:0:4"].label == "None"
    s = labelled["9:0:1"]
    assert (s.baseline_sum, s.baseline_weeks, s.recent_sum, s.recent_weeks) == (12, 12, 12, 4)
    assert s.baseline_std == pytest.approx(0.0) and s.delta == pytest.approx(2.0)
    s = labelled["9:0:4"]
    assert s.baseline_mean == pytest.approx(2 / 12) and s.baseline_std == pytest.approx((4 / 12 - (2 / 12) ** 2) ** 0.5)


def test_dormant_cells_are_persistent_only_without_the_activity_rule(spark):
    # Four of five cells have only old rows, so the 75th percentile of baseline means is 0.
    rows = [("9:1:0", str(ANCHOR - timedelta(weeks=a)), 1) for a in (0, 5)]
    rows += [(f"9:1:{i}", str(ANCHOR - timedelta(weeks=40)), 1) for i in range(1, 5)]
    panel = spark.createDataFrame(rows, "cell string, d string, count long").select(
        "cell", timefn.local_midnight(F.col("d").cast("date"), TZ).alias("week_start"), "count"
    )
    stats = E.window_stats(panel, latest_week(panel), 12, 4, "calendar", TZ)
    strict = {r.cell: r.label for r in E.classify(stats, E.baseline_q75(stats)).collect()}
    loose = {r.cell: r.label for r in E.classify(stats, E.baseline_q75(stats), require_activity=False).collect()}
    assert E.baseline_q75(stats).first().q75 == 0.0
    assert strict["9:1:1"] == "None"
    assert loose["9:1:1"] == "Persistent"
    assert strict["9:1:0"] == loose["9:1:0"] == "Persistent"


def test_labels_of_many_weeks_add_up_their_statistics_once(spark, tmp_path):
    weeks = [datetime(2024, 1, 1, 5) + timedelta(days=7 * i) for i in range(0, 9)]
    rows = [(f"9:{i % 4}:0", w, w) for i in range(12) for w in weeks]
    spark.createDataFrame(rows, "cell string, week_start timestamp, report_week timestamp").write.parquet(str(tmp_path / "incidents"))
    incidents = spark.read.parquet(str(tmp_path / "incidents"))
    latest = timefn.latest_micros(incidents, "week_start")

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    panel = incidents.groupBy("cell", "week_start").count()
    assert "_sumsq" not in plan(E.replay(panel, latest, 3))
    # Both maps of a week start from one count of the incidents.
    assert "parquet" not in plan(E.hindsight(incidents, latest, 3))
