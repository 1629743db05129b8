"""Ad-hoc reports over the delay table: rankings, carrier rows, trend, load check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.carriers import split_items, trim_spaces
from delayscope.functions.ratios import duckdb_rounded_ratio, pct
from delayscope.operators.aggregate import AIRPORT, grouped_sums
from delayscope.operators.ranking import top_k
from delayscope.sources.tables import read_delay_stats


def top_by_sum(flat: DataFrame, year: int, k: int, column: str, alias: str) -> DataFrame:
    """Airports of one year ranked by the sum of one column."""
    sums = grouped_sums(flat.where(F.col("year") == year), AIRPORT, {alias: column})
    return top_k(sums, alias, k, AIRPORT)


def top_delay_minutes(spark: SparkSession, folder: str, year: int = 2006, k: int = 35) -> DataFrame:
    """Airports with the most delay minutes in one year."""
    return top_by_sum(read_delay_stats(spark, folder), year, k, "minutes_total", "total_delay_minutes")


def top_weather_minutes(spark: SparkSession, folder: str, year: int = 2008, k: int = 20) -> DataFrame:
    """Airports with the most weather delay minutes in one year."""
    return top_by_sum(read_delay_stats(spark, folder), year, k, "minutes_weather", "weather_minutes")


def top_delay_rate_frame(flat: DataFrame, year: int, k: int) -> DataFrame:
    sums = grouped_sums(
        flat.where(F.col("year") == year), AIRPORT, {"total_flights": "flights_total", "total_delayed": "flights_delayed"}
    ).withColumn("pct_delayed", pct("total_delayed", "total_flights"))
    # Ranked on the rounded rate, with no minimum volume.
    return top_k(sums, "pct_delayed", k, AIRPORT)


def top_delay_rate(spark: SparkSession, folder: str, year: int = 2003, k: int = 10) -> DataFrame:
    """Airports with the highest share of delayed flights in one year."""
    return top_delay_rate_frame(read_delay_stats(spark, folder), year, k)


def carrier_rows_frame(flat: DataFrame) -> DataFrame:
    """One row per listed carrier item, trimmed of spaces, empty items and repeats kept."""
    listed = flat.where(F.col("carriers_names").isNotNull()).select(
        "airport_code", "airport_name", "year", "month", F.explode(split_items("carriers_names")).alias("item")
    )
    return listed.select("airport_code", "airport_name", "year", "month", trim_spaces(F.col("item")).alias("carrier_name"))


def carrier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per carrier listed for an airport and month; no shuffle."""
    return carrier_rows_frame(read_delay_stats(spark, folder))


def monthly_trend_frame(flat: DataFrame) -> DataFrame:
    sums = grouped_sums(
        flat,
        ["year", "month"],
        {"total_flights": "flights_total", "total_delays": "flights_delayed", "total_delay_minutes": "minutes_total"},
    )
    return sums.orderBy("year", "month")


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, delayed flights and delay minutes per month over all airports, in time order."""
    return monthly_trend_frame(read_delay_stats(spark, folder))


def partition_row_count(spark: SparkSession, folder: str, year: int = 2003, month: int = 6) -> DataFrame:
    """Rows stored in one month: exactly one row, 0 when the month is empty."""
    flat = read_delay_stats(spark, folder)
    return flat.where((F.col("year") == year) & (F.col("month") == month)).agg(F.count(F.lit(1)).alias("row_count"))


# DuckDB statements computing the same results, used to test the queries.
TOP_DELAY_MINUTES_SQL = """
SELECT airport_code, airport_name, sum(minutes_total)::BIGINT AS total_delay_minutes
FROM delay_stats WHERE year = 2006
GROUP BY airport_code, airport_name
ORDER BY total_delay_minutes DESC NULLS LAST, airport_code ASC NULLS FIRST, airport_name ASC NULLS FIRST
LIMIT 35
"""

TOP_WEATHER_MINUTES_SQL = """
SELECT airport_code, airport_name, sum(minutes_weather)::BIGINT AS weather_minutes
FROM delay_stats WHERE year = 2008
GROUP BY airport_code, airport_name
ORDER BY weather_minutes DESC NULLS LAST, airport_code ASC NULLS FIRST, airport_name ASC NULLS FIRST
LIMIT 20
"""

TOP_DELAY_RATE_SQL = f"""
SELECT airport_code, airport_name, sum(flights_total)::BIGINT AS total_flights,
  sum(flights_delayed)::BIGINT AS total_delayed,
  {duckdb_rounded_ratio("sum(flights_delayed)", "sum(flights_total)")} AS pct_delayed
FROM delay_stats WHERE year = 2003
GROUP BY airport_code, airport_name
ORDER BY pct_delayed DESC NULLS LAST, airport_code ASC NULLS FIRST, airport_name ASC NULLS FIRST
LIMIT 10
"""

CARRIER_ROWS_SQL = """
SELECT airport_code, airport_name, year, month, trim(item, ' ') AS carrier_name
FROM (SELECT airport_code, airport_name, year, month, unnest(string_split(carriers_names, ',')) AS item
      FROM delay_stats WHERE carriers_names IS NOT NULL)
"""

MONTHLY_TREND_SQL = """
SELECT year, month, sum(flights_total)::BIGINT AS total_flights, sum(flights_delayed)::BIGINT AS total_delays,
  sum(minutes_total)::BIGINT AS total_delay_minutes
FROM delay_stats GROUP BY year, month ORDER BY year, month
"""

PARTITION_ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS row_count FROM delay_stats WHERE year = 2003 AND month = 6
"""
