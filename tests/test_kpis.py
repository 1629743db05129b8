from delayscope.plans import kpis
from tests.compare import assert_same


def test_airport_kpi_matches_sql(spark, sf001):
    assert_same(kpis.airport_kpi(spark, sf001), sf001, kpis.AIRPORT_KPI_SQL)
    assert spark.catalog.tableExists("airport_kpi")


def test_monthly_summary_matches_sql(spark, sf001):
    assert_same(kpis.airport_monthly_summary(spark, sf001), sf001, kpis.AIRPORT_MONTHLY_SUMMARY_SQL)


def test_kpi_for_month_reads_one_partition(spark, odd):
    df = kpis.airport_kpi_for_month(spark, odd)
    assert_same(df, odd, kpis.AIRPORT_KPI_FOR_MONTH_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(year,2003)" in plan


def test_catalog_views_equal_dataframe_views(spark, odd):
    import uuid

    from delayscope.plans import ingest
    from delayscope.session import fresh_dir
    from delayscope.sources.tables import read_delay_stats

    work = fresh_dir(spark, "views")
    db = f"views_{uuid.uuid4().hex[:8]}"
    name = ingest.load_existing(spark, read_delay_stats(spark, odd), db, "airport_delays", f"{work}/t")
    summary, kpi = kpis.create_catalog_views(spark, name, db)
    flat = read_delay_stats(spark, odd)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(spark.table(summary)) == rows(kpis.monthly_summary_frame(flat))
    assert rows(spark.table(kpi)) == rows(kpis.kpi_frame(flat))
