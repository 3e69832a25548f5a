"""Single bad values, foreign headers and large settings, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from hexwatch.functions.grid import cell_of, is_grid_cell
from hexwatch.operators.clean import parse_coordinate, resolve_columns
from hexwatch.plans import incidents
from hexwatch.sources.incidents import read_incidents


def test_coordinates_are_decimal_numbers(spark):
    texts = ["43.6", " -79.4 ", "+1.", ".5", "4e1", "43.6f", "0x1p3", "NaN", "1.0d", "", "1\n", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.v for r in df.select("i", parse_coordinate(F.col("t"), "string").alias("v")).collect()}
    assert [found[i] for i in range(len(texts))] == [43.6, -79.4, 1.0, 0.5, 40.0, *[None] * 7]


def test_cells_of_far_points_and_ids_with_a_line_break(spark):
    far = spark.range(1).select(cell_of(F.lit(43.7), F.lit(1e18)).alias("c"), cell_of(F.lit(43.7), F.lit(-79.4)).alias("here")).first()
    assert far.c.startswith("9:") and len(far.c) > 20 and far.here == "9:0:0"
    ids = spark.createDataFrame([("9:1:2",), ("9:1:2\n",), (" 9:1:2",)], "c string")
    assert [r[0] for r in ids.select(is_grid_cell("c")).collect()] == [True, False, False]


def test_csv_columns_are_found_by_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text("OCC_DATE,long_wgs84,Extra,LAT_WGS84,OCC_HOUR\n2024-06-10,-79.4,x,43.7,noon\n")
    row = read_incidents(spark, str(tmp_path / "export.csv")).first()
    assert (row.OCC_DATE, row.LONG_WGS84, row.LAT_WGS84, row.OCC_HOUR, row.OFFENCE) == ("2024-06-10", "-79.4", "43.7", None, None)


def test_roles_come_from_the_tables_own_columns(spark, tmp_path):
    for name in ("mci_incidents", "incident_feed"):
        spark.sql("select 1 Lat, 2 `X`, 3 Report_Date").write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {(r.table_name, r.role): r.column_name for r in incidents.resolve_columns(spark, str(tmp_path)).collect()}
    assert [found["mci_incidents", r] for r in ("latitude", "longitude", "date", "time", "category")] == ["Lat", "X", "Report_Date", None, None]
    with pytest.raises(ValueError):
        resolve_columns(["lat", "lon"])


def test_active_cells_within_five_percent(spark, sf01):
    exact = incidents.S.incidents(spark, sf01).transform(lambda d: incidents.assign_week(incidents.assign_cell(d, incidents.S.GRID), incidents.S.TZ))
    counts = {r.week_start: r.n for r in exact.groupBy("week_start").agg(F.count_distinct("cell").alias("n")).collect()}
    found = incidents.approx_active_cells(spark, sf01).collect()
    assert len(found) == len(counts) and all(abs(r.cells - counts[r.week_start]) <= 0.05 * counts[r.week_start] for r in found)
