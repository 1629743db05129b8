"""The catalog's view of the delay table: registered partitions and what readers see.

Registered partition values are text such as ``year=2011/month=4``; they are
read as base-10 integers, so ``04`` and ``4`` name the same month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.periods import partition_directory
from delayscope.plans.quality import LIST_REGISTERED_SQL, registered_months
from delayscope.schema import FLAT_COLUMNS
from delayscope.sources.tables import read_delay_stats, read_registered_partitions


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Registered (year, month) pairs in time order, with how many registrations name each."""
    months = registered_months(read_registered_partitions(spark, folder))
    return months.groupBy("year", "month").agg(F.count(F.lit(1)).alias("registrations")).orderBy("year", "month")


def visible_rows(stored: DataFrame, registered: DataFrame) -> DataFrame:
    """Stored rows of registered months, each once: a semi join never repeats a row."""
    return stored.join(registered.select("year", "month"), ["year", "month"], "left_semi").select(*FLAT_COLUMNS)


def scan_registered(spark: SparkSession, folder: str) -> DataFrame:
    """The delay table as catalog readers see it: only registered months, each stored row once."""
    registered = registered_months(read_registered_partitions(spark, folder))
    return visible_rows(read_delay_stats(spark, folder), registered)


def missing_partitions(stored: DataFrame, registered: DataFrame, root: str) -> DataFrame:
    """Stored months without a registration: (year, month, location, stored_rows)."""
    counts = stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("stored_rows"))
    missing = counts.join(registered.select("year", "month"), ["year", "month"], "left_anti")
    location = F.concat(F.lit(root.rstrip("/") + "/"), partition_directory(), F.lit("/"))
    return missing.select("year", "month", location.alias("location"), "stored_rows")


def repair_listing(spark: SparkSession, folder: str, root: str = "warehouse/airport_delays") -> DataFrame:
    """The partitions a repair adds, for the stored table and catalog list in ``folder``."""
    registered = registered_months(read_registered_partitions(spark, folder))
    return missing_partitions(read_delay_stats(spark, folder), registered, root)


# DuckDB statements computing the same results, used to test the queries.
LIST_PARTITIONS_SQL = f"""
SELECT year, month, count(*)::BIGINT AS registrations FROM ({LIST_REGISTERED_SQL})
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month ORDER BY year, month
"""

SCAN_REGISTERED_SQL = f"""
SELECT {", ".join(FLAT_COLUMNS)} FROM delay_stats
WHERE (year, month) IN (SELECT (year, month) FROM ({LIST_REGISTERED_SQL}))
"""

REPAIR_PARTITIONS_SQL = f"""
SELECT year, month,
  'warehouse/airport_delays/year=' || printf('%04d', year) || '/month=' || printf('%02d', month) || '/' AS location,
  count(*)::BIGINT AS stored_rows
FROM delay_stats
WHERE (year, month) NOT IN (SELECT (year, month) FROM ({LIST_REGISTERED_SQL}) WHERE year IS NOT NULL)
GROUP BY year, month
"""
