"""Reports on ten hand-made rows, compared with results worked out by hand, in order."""

import os
import tempfile

import pytest

from delayscope.plans import kpis, reports
from delayscope.schema import FLAT_SCHEMA

COLS = ["airport_code", "airport_name", "year", "month", "flights_total", "flights_delayed", "flights_cancelled",
        "minutes_total", "minutes_weather", "minutes_carrier", "minutes_late_aircraft", "minutes_national_system",
        "carriers_names"]
ROWS = [
    ("AAA", "Alpha", 2003, 6, 200, 50, 4, 2500, 300, 900, 800, 500, "Red Air,Blue Air"),
    ("AAA", "Alpha", 2003, 6, 100, 20, 1, 1000, 100, 400, 300, 200, " Red Air , Green Air"),
    ("BBB", "Bravo", 2003, 6, 20000, 201, 0, 1000, 0, 500, 300, 200, "Blue Air,,"),
    ("CCC", "Charlie", 2003, 7, 0, 0, 0, 0, 0, 0, 0, 0, ""),
    ("DDD", "Dune", 2003, 7, None, None, None, None, None, None, None, None, None),
    ("AAA", "Alpha", 2006, 2, 400, 100, 8, 4500, 500, 2000, 1000, 1000, "Red Air"),
    ("BBB", "Bravo", 2006, 2, 100, 0, 2, 0, 0, 0, 0, 0, None),
    ("CCC", "Charlie", 2006, 10, 300, 90, 0, 4500, 0, 1500, 1500, 1500, "Green Air"),
    ("AAA", "Alpha", 2008, 12, 800, 200, 3, 201, 1, 100, 50, 50, "Red Air"),
    ("AAA", "Alpha Intl", 2008, 12, 50, 10, 1, 900, 700, 100, 50, 50, "Blue Air"),
]

# code, name, year, month, flights, delayed, cancelled, minutes, weather, carrier, late, nas, summary pct,
# kpi pct, avg minutes
EXPECTED_KPI = [
    ("AAA", "Alpha", 2003, 6, 300, 70, 5, 3500, 400, 1300, 1100, 700, 23.33, 23.33, 50.00),
    ("BBB", "Bravo", 2003, 6, 20000, 201, 0, 1000, 0, 500, 300, 200, 1.01, 1.01, 4.98),
    ("CCC", "Charlie", 2003, 7, 0, 0, 0, 0, 0, 0, 0, 0, None, 0.00, None),
    ("DDD", "Dune", 2003, 7, None, None, None, None, None, None, None, None, None, None, None),
    ("AAA", "Alpha", 2006, 2, 400, 100, 8, 4500, 500, 2000, 1000, 1000, 25.00, 25.00, 45.00),
    ("BBB", "Bravo", 2006, 2, 100, 0, 2, 0, 0, 0, 0, 0, 0.00, 0.00, None),
    ("CCC", "Charlie", 2006, 10, 300, 90, 0, 4500, 0, 1500, 1500, 1500, 30.00, 30.00, 50.00),
    ("AAA", "Alpha", 2008, 12, 800, 200, 3, 201, 1, 100, 50, 50, 25.00, 25.00, 1.01),
    ("AAA", "Alpha Intl", 2008, 12, 50, 10, 1, 900, 700, 100, 50, 50, 20.00, 20.00, 90.00),
]


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    full = [tuple(dict(zip(COLS, r)).get(c) for c in FLAT_SCHEMA.fieldNames()) for r in ROWS]
    spark.createDataFrame(full, FLAT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "delay_stats.parquet"))
    return folder


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r[:4]))


def test_summary_and_kpi(spark, golden):
    summary = _sorted(tuple(r) for r in kpis.airport_monthly_summary(spark, golden).collect())
    kpi = _sorted(tuple(r) for r in kpis.airport_kpi(spark, golden).collect())
    want = _sorted(EXPECTED_KPI)
    assert summary == [w[:12] + (w[12], w[14]) for w in want]
    assert kpi == [w[:7] + (w[7], w[13], w[14]) for w in want]


def test_reports_in_order(spark, golden):
    assert [tuple(r) for r in reports.top_delay_minutes(spark, golden).collect()] == [
        ("AAA", "Alpha", 4500), ("CCC", "Charlie", 4500), ("BBB", "Bravo", 0)]
    carriers = sorted(r.carrier_name for r in reports.carrier_rows(spark, golden).collect())
    assert carriers == sorted(["Red Air"] * 4 + ["Blue Air"] * 3 + ["Green Air"] * 2 + [""] * 3)
    assert [tuple(r) for r in reports.monthly_trend(spark, golden).collect()] == [
        (2003, 6, 20300, 271, 4500), (2003, 7, 0, 0, 0), (2006, 2, 500, 100, 4500), (2006, 10, 300, 90, 4500),
        (2008, 12, 850, 210, 1101)]
    assert [tuple(r) for r in reports.top_weather_minutes(spark, golden).collect()] == [
        ("AAA", "Alpha Intl", 700), ("AAA", "Alpha", 1)]
    assert [tuple(r) for r in reports.top_delay_rate(spark, golden).collect()] == [
        ("AAA", "Alpha", 300, 70, 23.33), ("BBB", "Bravo", 20000, 201, 1.01), ("CCC", "Charlie", 0, 0, None),
        ("DDD", "Dune", None, None, None)]
    assert [tuple(r) for r in reports.partition_row_count(spark, golden).collect()] == [(3,)]
    assert [tuple(r) for r in reports.partition_row_count(spark, golden, 1999, 1).collect()] == [(0,)]
