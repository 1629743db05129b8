"""Physical plans: period filters reach the scan, rankings avoid a full sort, nothing runs in Python."""

import uuid

import pytest
from pyspark.sql import functions as F

from delayscope.plans import airports, ingest, kpis, landing, quality, reports, tables, trends
from delayscope.plans.kpis import kpi_frame
from delayscope.plans.reports import top_by_sum
from delayscope.session import fresh_dir
from delayscope.sources.tables import read_delay_stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table(spark, sf001):
    work = fresh_dir(spark, "plans")
    return ingest.load_existing(spark, read_delay_stats(spark, sf001), "airport_db", f"p_{uuid.uuid4().hex[:8]}",
                                f"{work}/airport_delays")


def test_year_filter_prunes_partitions(spark, table):
    plan = _plan(top_by_sum(spark.table(table), 2006, 35, "minutes_total", "total_delay_minutes"))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2006)" in plan
    assert "TakeOrderedAndProject" in plan


def test_month_filter_reads_one_partition(spark, table):
    df = kpi_frame(spark.table(table).where((F.col("year") == 2003) & (F.col("month") == 6)))
    plan = _plan(df)
    assert "PartitionFilters" in plan and "= 6)" in plan
    files = df.inputFiles()
    assert files and all("/year=2003/month=06/" in f for f in files)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.top_delay_minutes(spark, sf001))
    assert "ReadSchema: struct<airport_code:string,airport_name:string,year:int,minutes_total:bigint>" in plan


@pytest.mark.parametrize("query", [
    kpis.airport_kpi, reports.carrier_rows, reports.top_delay_rate, trends.month_over_month_trend,
    airports.rolling_12_month_delay_rate, airports.year_over_year_delay_rate,
    quality.column_profile, quality.partition_quality_summary, landing.file_outcomes, landing.coercion_audit,
])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_carrier_rows_needs_no_shuffle(spark, sf001):
    assert "Exchange" not in _plan(reports.carrier_rows(spark, sf001))


def test_unregistered_partition_is_invisible_until_repair(spark, sf001):
    from delayscope.plans import maintenance

    work = fresh_dir(spark, "repair")
    root = f"{work}/airport_delays"
    stored = read_delay_stats(spark, sf001).where(F.col("year") == 2005)
    name = tables.ensure_table(spark, "airport_db", f"r_{uuid.uuid4().hex[:8]}", root)
    tables.write_partitioned(stored, root)
    assert spark.table(name).count() == 0
    added = maintenance.repair(spark, name, root, stored).count()
    assert added == stored.select("month").distinct().count()
    assert spark.table(name).count() == stored.count()
    assert maintenance.repair(spark, name, root, stored).count() == 0
    assert spark.table(name).count() == stored.count()


def test_airport_correlations_do_not_depend_on_blocks(spark, odd, monkeypatch):
    from delayscope.plans import drivers
    from tests.compare import assert_same

    monkeypatch.setattr(drivers, "BLOCK", 8)
    assert_same(drivers.airport_delay_correlations(spark, odd), odd, drivers.AIRPORT_DELAY_CORRELATIONS_SQL)
