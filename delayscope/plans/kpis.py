"""The two KPI views over the delay table, and their derived jobs.

* ``airport_monthly_summary``: eight sums per airport and month, the delay rate
  and minutes per delayed flight.
* ``airport_kpi``: the main KPI, where a month without flights has rate 0.

An airport is the stored ``(airport_code, airport_name)`` pair, so a code with
two spellings of its name forms two groups, and NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.ratios import duckdb_rounded_ratio, kpi_pct, pct, per_unit, sql_rounded_ratio
from delayscope.operators.aggregate import AIRPORT_MONTH, grouped_sums
from delayscope.sources.tables import read_delay_stats

SUMMARY_MEASURES = {
    "total_flights": "flights_total",
    "total_delayed": "flights_delayed",
    "total_cancelled": "flights_cancelled",
    "total_delay_minutes": "minutes_total",
    "total_weather_minutes": "minutes_weather",
    "total_carrier_minutes": "minutes_carrier",
    "total_late_aircraft_minutes": "minutes_late_aircraft",
    "total_nas_minutes": "minutes_national_system",
}

KPI_MEASURES = {k: SUMMARY_MEASURES[k] for k in ("total_flights", "total_delayed", "total_cancelled", "total_delay_minutes")}


def monthly_summary_frame(flat: DataFrame) -> DataFrame:
    """Per airport and month: eight sums, delay rate (NULL for no flights) and minutes per delay."""
    sums = grouped_sums(flat, AIRPORT_MONTH, SUMMARY_MEASURES)
    return sums.select(
        *AIRPORT_MONTH,
        *SUMMARY_MEASURES.keys(),
        pct("total_delayed", "total_flights").alias("pct_delayed"),
        per_unit("total_delay_minutes", "total_delayed").alias("avg_minutes_per_delayed_flight"),
    )


def kpi_frame(flat: DataFrame) -> DataFrame:
    """The main KPI per airport and month: rate 0 for a month without flights."""
    sums = grouped_sums(flat, AIRPORT_MONTH, KPI_MEASURES)
    return sums.select(
        *AIRPORT_MONTH,
        *KPI_MEASURES.keys(),
        kpi_pct("total_delayed", "total_flights").alias("pct_delayed"),
        per_unit("total_delay_minutes", "total_delayed").alias("avg_minutes_per_delayed_flight"),
    )


def publish_views(flat: DataFrame, prefix: str = "") -> dict[str, str]:
    """Create or replace both views over ``flat``; returns view name per query.

    The views are not materialised: every read sees the table's current rows.
    """
    names = {"airport_monthly_summary": f"{prefix}airport_monthly_summary", "airport_kpi": f"{prefix}airport_kpi"}
    monthly_summary_frame(flat).createOrReplaceTempView(names["airport_monthly_summary"])
    kpi_frame(flat).createOrReplaceTempView(names["airport_kpi"])
    return names


def create_catalog_views(spark: SparkSession, table: str, database: str) -> list[str]:
    """Creates or replaces both views in the catalog, defined over ``table`` by SQL statements.

    Unlike session views these persist in the catalog and are read by other
    sessions; like them, every read sees the table's current rows.
    """
    pct_sql = sql_rounded_ratio("sum(flights_delayed)", "sum(flights_total)")
    avg_sql = sql_rounded_ratio("sum(minutes_total)", "sum(flights_delayed)", 1)
    sums = {**SUMMARY_MEASURES}
    summary_cols = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {alias}" for alias, c in sums.items())
    kpi_cols = ", ".join(f"CAST(sum({KPI_MEASURES[a]}) AS BIGINT) AS {a}" for a in KPI_MEASURES)
    keys = "airport_code, airport_name, year, month"
    kpi_rate = f"CASE WHEN sum(flights_total) = 0 THEN CAST(0 AS DOUBLE) ELSE {pct_sql} END"
    statements = {
        "airport_monthly_summary": f"SELECT {keys}, {summary_cols}, {pct_sql} AS pct_delayed, "
        f"{avg_sql} AS avg_minutes_per_delayed_flight FROM {table} GROUP BY {keys}",
        "airport_kpi": f"SELECT {keys}, {kpi_cols}, {kpi_rate} AS pct_delayed, "
        f"{avg_sql} AS avg_minutes_per_delayed_flight FROM {table} GROUP BY {keys}",
    }
    names = []
    for view, body in statements.items():
        name = f"`{database}`.`{view}`"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body}")
        names.append(name)
    return names


def airport_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly summary per airport, published as the view ``airport_monthly_summary``."""
    monthly_summary_frame(read_delay_stats(spark, folder)).createOrReplaceTempView("airport_monthly_summary")
    return spark.table("airport_monthly_summary")


def airport_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Main KPI per airport and month, published as the view ``airport_kpi``."""
    kpi_frame(read_delay_stats(spark, folder)).createOrReplaceTempView("airport_kpi")
    return spark.table("airport_kpi")


def airport_kpi_for_month(spark: SparkSession, folder: str, year: int = 2003, month: int = 6) -> DataFrame:
    """The KPI rows of one month; the period filter is pushed to the scan."""
    flat = read_delay_stats(spark, folder).where((F.col("year") == year) & (F.col("month") == month))
    return kpi_frame(flat)


# DuckDB statements computing the same results, used to test the queries.
_PCT = duckdb_rounded_ratio("sum(flights_delayed)", "sum(flights_total)")
_AVG = duckdb_rounded_ratio("sum(minutes_total)", "sum(flights_delayed)", 1)

AIRPORT_MONTHLY_SUMMARY_SQL = f"""
SELECT airport_code, airport_name, year, month,
  sum(flights_total)::BIGINT AS total_flights,
  sum(flights_delayed)::BIGINT AS total_delayed,
  sum(flights_cancelled)::BIGINT AS total_cancelled,
  sum(minutes_total)::BIGINT AS total_delay_minutes,
  sum(minutes_weather)::BIGINT AS total_weather_minutes,
  sum(minutes_carrier)::BIGINT AS total_carrier_minutes,
  sum(minutes_late_aircraft)::BIGINT AS total_late_aircraft_minutes,
  sum(minutes_national_system)::BIGINT AS total_nas_minutes,
  {_PCT} AS pct_delayed,
  {_AVG} AS avg_minutes_per_delayed_flight
FROM delay_stats
GROUP BY airport_code, airport_name, year, month
"""

AIRPORT_KPI_SQL = f"""
SELECT airport_code, airport_name, year, month,
  sum(flights_total)::BIGINT AS total_flights,
  sum(flights_delayed)::BIGINT AS total_delayed,
  sum(flights_cancelled)::BIGINT AS total_cancelled,
  sum(minutes_total)::BIGINT AS total_delay_minutes,
  CASE WHEN sum(flights_total) = 0 THEN 0.0 ELSE {_PCT} END AS pct_delayed,
  {_AVG} AS avg_minutes_per_delayed_flight
FROM delay_stats
GROUP BY airport_code, airport_name, year, month
"""

AIRPORT_KPI_FOR_MONTH_SQL = f"""
SELECT * FROM ({AIRPORT_KPI_SQL}) WHERE year = 2003 AND month = 6
"""
