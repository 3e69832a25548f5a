"""Jobs against reference SQL run by DuckDB over the same tables (sf0.01)."""

from __future__ import annotations

import pytest
from hexwatch.plans import incidents as I
from hexwatch.plans import panel as P

from .compare import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (P.heat_layer, P.HEAT_LAYER_COUNTS_SQL),
        (P.emerging_layer, P.EMERGING_LAYER_ROWS_SQL),
        (I.incidents_to_heat, I.INCIDENTS_TO_HEAT_COUNTS_SQL),
    ],
    ids=["heat_layer", "emerging_layer", "incidents_to_heat"],
)
def test_layer_rows_match_reference_sql(spark, sf01, job, sql):
    layer = job(spark, sf01)
    assert layer.filter("geometry is null").count() == 0
    assert_same(layer.drop("geometry"), sf01, sql)
