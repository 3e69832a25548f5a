"""Laws on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F
from hexwatch.plans import incidents as I


def test_panel_counts_sum_to_clean_incidents(spark, odd):
    clean = I.clean_incidents(spark, odd).count()
    panel = I.cell_week_panel(spark, odd)
    assert panel.agg(F.sum("count")).first()[0] == clean
    assert panel.filter("count = 0").count() == 0
    assert panel.select("cell", "week_start").distinct().count() == panel.count()
