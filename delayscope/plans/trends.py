"""Nationwide trends: per month, per year and per calendar month over all airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.periods import period_index
from delayscope.functions.ratios import duckdb_rounded_ratio, pct, per_unit
from delayscope.operators.aggregate import grouped_sums, month_range
from delayscope.sources.tables import read_delay_stats

PERIOD = ["year", "month"]


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, delay rate and reporting airports per year, all month values included."""
    flat = read_delay_stats(spark, folder)
    sums = grouped_sums(
        flat,
        ["year"],
        {"total_flights": "flights_total", "total_delays": "flights_delayed", "total_delay_minutes": "minutes_total"},
        F.countDistinct("airport_code").alias("airports"),
    )
    return sums.select(
        "year", "total_flights", "total_delays", "total_delay_minutes",
        pct("total_delays", "total_flights").alias("pct_delayed"), "airports",
    ).orderBy("year")


def national_monthly_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Nationwide KPIs per month: totals, three rates, minutes per delay and airport count."""
    flat = read_delay_stats(spark, folder)
    sums = grouped_sums(
        flat,
        PERIOD,
        {
            "total_flights": "flights_total",
            "total_delayed": "flights_delayed",
            "total_cancelled": "flights_cancelled",
            "total_diverted": "flights_diverted",
            "total_delay_minutes": "minutes_total",
        },
        F.countDistinct("airport_code").alias("airports"),
    )
    return sums.select(
        *PERIOD, "total_flights", "total_delayed", "total_cancelled", "total_diverted", "total_delay_minutes",
        pct("total_delayed", "total_flights").alias("pct_delayed"),
        pct("total_cancelled", "total_flights").alias("pct_cancelled"),
        pct("total_diverted", "total_flights").alias("pct_diverted"),
        per_unit("total_delay_minutes", "total_delayed").alias("avg_minutes_per_delayed_flight"),
        "airports",
    )


def cancellation_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation and diversion rates per month, in time order."""
    flat = read_delay_stats(spark, folder)
    sums = grouped_sums(
        flat, PERIOD,
        {"total_flights": "flights_total", "total_cancelled": "flights_cancelled", "total_diverted": "flights_diverted"},
    )
    return sums.select(
        *PERIOD, "total_flights", "total_cancelled", "total_diverted",
        pct("total_cancelled", "total_flights").alias("pct_cancelled"),
        pct("total_diverted", "total_flights").alias("pct_diverted"),
    ).orderBy(*PERIOD)


CAUSE_COUNTS = {
    "carrier_count": "delay_carrier_count",
    "late_aircraft_count": "delay_late_aircraft_count",
    "nas_count": "delay_national_system_count",
    "security_count": "delay_security_count",
    "weather_count": "delay_weather_count",
}
CAUSE_MINUTES = {
    "carrier_minutes": "minutes_carrier",
    "late_aircraft_minutes": "minutes_late_aircraft",
    "nas_minutes": "minutes_national_system",
    "security_minutes": "minutes_security",
    "weather_minutes": "minutes_weather",
}


def monthly_cause_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed-flight counts and delay minutes by cause per month, in time order."""
    flat = read_delay_stats(spark, folder)
    return grouped_sums(flat, PERIOD, {**CAUSE_COUNTS, **CAUSE_MINUTES}).orderBy(*PERIOD)


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delay rate by calendar month over all years and airports."""
    flat = month_range(read_delay_stats(spark, folder))
    sums = grouped_sums(
        flat, ["month"], {"total_flights": "flights_total", "total_delayed": "flights_delayed"},
        F.countDistinct("year").alias("years"),
    )
    return sums.select(
        "month", "total_flights", "total_delayed", pct("total_delayed", "total_flights").alias("pct_delayed"), "years"
    ).orderBy("month")


def month_over_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """National totals and rate per month with the change from the previous calendar month.

    The table is scanned and aggregated once; the look-back then runs on the
    monthly aggregate, which holds at most twelve rows per year, and is kept
    only when the previous row is exactly the previous calendar month.
    """
    flat = month_range(read_delay_stats(spark, folder))
    monthly = grouped_sums(flat, PERIOD, {"total_flights": "flights_total", "total_delays": "flights_delayed"})
    monthly = monthly.withColumn("pct_delayed", pct("total_delays", "total_flights")).withColumn(
        "period", period_index()
    )
    w = Window.orderBy("period")
    stepped = monthly.select(
        "*",
        F.lag("period").over(w).alias("prev_period"),
        F.lag("total_flights").over(w).alias("prev_flights"),
        F.lag("total_delays").over(w).alias("prev_delays"),
        F.lag("pct_delayed").over(w).alias("prev_pct"),
    )
    adjacent = F.col("prev_period") == F.col("period") - 1

    def change(cur: str, prev: str):
        return F.when(adjacent, F.col(cur) - F.col(prev))

    return stepped.select(
        *PERIOD, "total_flights", "total_delays", "pct_delayed",
        change("total_flights", "prev_flights").alias("flights_change"),
        change("total_delays", "prev_delays").alias("delays_change"),
        F.round(change("pct_delayed", "prev_pct"), 2).alias("pct_delayed_change"),
    ).orderBy(*PERIOD)


# DuckDB statements computing the same results, used to test the queries.
def _r(n: str, d: str, scale: int = 100) -> str:
    return duckdb_rounded_ratio(n, d, scale)


YEARLY_TREND_SQL = f"""
SELECT year, sum(flights_total)::BIGINT AS total_flights, sum(flights_delayed)::BIGINT AS total_delays,
  sum(minutes_total)::BIGINT AS total_delay_minutes,
  {_r("sum(flights_delayed)", "sum(flights_total)")} AS pct_delayed,
  count(DISTINCT airport_code)::BIGINT AS airports
FROM delay_stats GROUP BY year ORDER BY year
"""

NATIONAL_MONTHLY_KPI_SQL = f"""
SELECT year, month, sum(flights_total)::BIGINT AS total_flights, sum(flights_delayed)::BIGINT AS total_delayed,
  sum(flights_cancelled)::BIGINT AS total_cancelled, sum(flights_diverted)::BIGINT AS total_diverted,
  sum(minutes_total)::BIGINT AS total_delay_minutes,
  {_r("sum(flights_delayed)", "sum(flights_total)")} AS pct_delayed,
  {_r("sum(flights_cancelled)", "sum(flights_total)")} AS pct_cancelled,
  {_r("sum(flights_diverted)", "sum(flights_total)")} AS pct_diverted,
  {_r("sum(minutes_total)", "sum(flights_delayed)", 1)} AS avg_minutes_per_delayed_flight,
  count(DISTINCT airport_code)::BIGINT AS airports
FROM delay_stats GROUP BY year, month
"""

CANCELLATION_RATE_TREND_SQL = f"""
SELECT year, month, sum(flights_total)::BIGINT AS total_flights, sum(flights_cancelled)::BIGINT AS total_cancelled,
  sum(flights_diverted)::BIGINT AS total_diverted,
  {_r("sum(flights_cancelled)", "sum(flights_total)")} AS pct_cancelled,
  {_r("sum(flights_diverted)", "sum(flights_total)")} AS pct_diverted
FROM delay_stats GROUP BY year, month ORDER BY year, month
"""

MONTHLY_CAUSE_TREND_SQL = """
SELECT year, month,
  sum(delay_carrier_count)::BIGINT AS carrier_count, sum(delay_late_aircraft_count)::BIGINT AS late_aircraft_count,
  sum(delay_national_system_count)::BIGINT AS nas_count, sum(delay_security_count)::BIGINT AS security_count,
  sum(delay_weather_count)::BIGINT AS weather_count,
  sum(minutes_carrier)::BIGINT AS carrier_minutes, sum(minutes_late_aircraft)::BIGINT AS late_aircraft_minutes,
  sum(minutes_national_system)::BIGINT AS nas_minutes, sum(minutes_security)::BIGINT AS security_minutes,
  sum(minutes_weather)::BIGINT AS weather_minutes
FROM delay_stats GROUP BY year, month ORDER BY year, month
"""

SEASONAL_PROFILE_SQL = f"""
SELECT month, sum(flights_total)::BIGINT AS total_flights, sum(flights_delayed)::BIGINT AS total_delayed,
  {_r("sum(flights_delayed)", "sum(flights_total)")} AS pct_delayed, count(DISTINCT year)::BIGINT AS years
FROM delay_stats WHERE month BETWEEN 1 AND 12 GROUP BY month ORDER BY month
"""

MONTH_OVER_MONTH_TREND_SQL = f"""
WITH m AS (
  SELECT year, month, year * 12 + month AS period, sum(flights_total)::BIGINT AS total_flights,
    sum(flights_delayed)::BIGINT AS total_delays,
    {_r("sum(flights_delayed)", "sum(flights_total)")} AS pct_delayed
  FROM delay_stats WHERE month BETWEEN 1 AND 12 GROUP BY year, month)
SELECT c.year, c.month, c.total_flights, c.total_delays, c.pct_delayed,
  c.total_flights - p.total_flights AS flights_change, c.total_delays - p.total_delays AS delays_change,
  round(c.pct_delayed - p.pct_delayed, 2) AS pct_delayed_change
FROM m c LEFT JOIN m p ON p.period = c.period - 1
ORDER BY c.year, c.month
"""
