"""The cleaned delay table: one spelling per airport, no repeated rows, unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.periods import english_month_name
from delayscope.plans import tables
from delayscope.plans.ingest import DATABASE, load_existing
from delayscope.schema import FLAT_COLUMNS
from delayscope.session import fresh_dir, fresh_name
from delayscope.sources.tables import read_delay_stats


def upper_code(code: str = "airport_code"):
    """The code without spaces around it and with ASCII letters in upper case."""
    return F.translate(F.trim(code), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def clean_code(code: str = "airport_code"):
    """The same, but NULL if nothing is left."""
    return F.nullif(upper_code(code), F.lit(""))


def unusable(rows: DataFrame) -> DataFrame:
    """Adds ``reason``: why a row can't be published, NULL for usable rows."""
    reason = F.when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("the month is not between 1 and 12")).when(
        clean_code().isNull(), F.lit("the row names no airport")
    )
    return rows.withColumn("reason", reason)


def cleaned(usable: DataFrame) -> DataFrame:
    """Usable rows with clean codes, the code's most frequent name and English month names, each once.

    Names are counted per code and name before a code's best one is chosen, so
    a hub with a large share of the rows costs a few rows. Of names that occur
    equally often the smallest is taken.
    """
    coded = usable.withColumn("airport_code", clean_code())
    counts = coded.where(F.col("airport_name").isNotNull()).groupBy("airport_code", "airport_name").count()
    best = counts.groupBy("airport_code").agg(
        F.min_by("airport_name", F.struct((-F.col("count")).alias("rarity"), "airport_name")).alias("airport_name")
    )
    named = coded.drop("airport_name").join(best, "airport_code", "left")
    return named.withColumn("month_name", english_month_name()).select(*FLAT_COLUMNS).distinct()


def publish_clean(spark: SparkSession, source: DataFrame, database: str, table: str, root: str, quarantine_dir: str) -> str:
    """Writes the cleaned table, and the rows set aside with a reason to ``quarantine_dir``; returns the table's name."""
    judged = unusable(source)
    judged.where("reason IS NOT NULL").select(*FLAT_COLUMNS, "reason").write.mode("append").parquet(quarantine_dir)
    return load_existing(spark, cleaned(judged.where("reason IS NULL")), database, table, root)


def publish_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table as dashboards should read it."""
    work = fresh_dir(spark, "publish_clean_table")
    name = publish_clean(
        spark, read_delay_stats(spark, folder), DATABASE, fresh_name("clean_delays"), f"{work}/airport_delays", f"{work}/quarantine"
    )
    return tables.read_table(spark, name)


# DuckDB statement computing the same result, used to test the job.
PUBLISH_CLEAN_TABLE_SQL = f"""
WITH usable AS (
  SELECT * REPLACE (translate(trim(airport_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS airport_code)
  FROM delay_stats WHERE month BETWEEN 1 AND 12 AND trim(airport_code, ' ') <> ''),
names AS (
  SELECT airport_code AS code, airport_name AS name,
    row_number() OVER (PARTITION BY airport_code ORDER BY count(*) DESC, airport_name) AS place
  FROM usable WHERE airport_name IS NOT NULL GROUP BY airport_code, airport_name)
SELECT DISTINCT {", ".join(
    {"airport_name": "name AS airport_name",
     "month_name": "['January','February','March','April','May','June','July','August','September','October',"
                   "'November','December'][month] AS month_name"}.get(c, c) for c in FLAT_COLUMNS)}
FROM usable LEFT JOIN names ON code = airport_code AND place = 1
"""
