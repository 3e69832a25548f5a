"""Labels under other settings, and labels as they were known at the time."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hexwatch.functions import timefn
from hexwatch.operators import emerging as E
from hexwatch.operators import heat as H
from hexwatch.operators.clean import clean_incidents
from hexwatch.operators.panel import cell_week
from hexwatch.plans import incidents, panel
from hexwatch.plans import setup as S


def test_sweep_counts_what_each_setting_labels(spark, sf001):
    sweep = {tuple(r[:4]): tuple(r[4:]) for r in panel.emerging_threshold_sweep(spark, sf001).collect()}
    assert len(sweep) == 36
    cells = panel.clean_panel(spark, sf001).select("cell").distinct().count()
    assert {sum(v) for v in sweep.values()} == {cells}
    for setting in [(12, 4, 1.0, 2), (26, 8, 0.5, 1)]:
        labels, _ = panel.labelled(spark, sf001, baseline_weeks=setting[0], recent_weeks=setting[1], z_thresh=setting[2], new_min_recent=setting[3])
        n = {r.label: r.cells for r in E.label_counts(labels).collect()}
        assert sweep[setting] == tuple(n.get(label, 0) for label in E.LABELS)


def test_sweep_without_baseline(spark):
    rows = spark.sql("SELECT '9:0:0' cell, timestamp'2024-06-03 04:00:00' week_start, 3L count")
    got = E.threshold_sweep(rows, H.latest_week(rows), 12, 4, [1.0], [2]).collect()
    assert [tuple(r) for r in got] == [(12, 4, 1.0, 2, None, None, None, None)]


def test_hindsight_equals_each_week_alone(spark, sf001):
    rows = incidents.emerging_hindsight(spark, sf001).collect()
    assert len(rows) == 3 * 52
    got = {(r.anchor_week, r.label): (r.cells_then, r.cells_now, r.cells_both) for r in rows}
    assert any(a != b for a, b, _ in got.values())
    clean = clean_incidents(S.incidents_raw(spark, sf001), S.TZ, keep=("REPORT_DATE",)).cache()
    weeks = sorted({w for w, _ in got})
    for week in (weeks[-1], weeks[20]):
        anchor = int(week.timestamp() * 1_000_000)
        end = timefn.local_midnight(F.date_add(timefn.local_date(timefn.instant_literal(anchor), S.TZ), 7), S.TZ)
        sides = []
        for known in (clean.where(F.col("dt") < end).where(F.col("REPORT_DATE") < end), clean.where(F.col("dt") < end)):
            found = incidents.emerging_from_panel(cell_week(known, S.GRID, S.TZ), include_unlabeled=False, anchor=anchor)
            sides.append(set() if found is None else {(r.cell, r.label) for r in found.collect()})
        then, now, both = (Counter(label for _, label in s) for s in (*sides, sides[0] & sides[1]))
        assert {label: got[week, label] for label in E.LABELS[:3]} == {label: (then[label], now[label], both[label]) for label in E.LABELS[:3]}


def test_label_history_starts_with_the_first_whole_window(spark):
    # A made-up panel: one busy cell whose counts rise, over 18 weeks of summer and autumn.
    weeks = "timestamp'2024-07-01 04:00:00' + make_dt_interval(7 * id)"
    panel = spark.range(18).selectExpr("'9:0:0' as cell", f"{weeks} as week_start", "cast(1 + id * id as long) as count")
    found = E.label_history(panel).collect()
    assert len({r.anchor_week for r in found}) == 3 and {r.label for r in found} <= {"New", "Intensifying", "Persistent"}
    assert E.label_history(panel.limit(15)).collect() == E.label_history(panel.limit(0)).collect() == []
