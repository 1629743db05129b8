"""Data-quality audits of the stored delay table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.carriers import clean_items
from delayscope.functions.periods import english_month_name
from delayscope.schema import FLAT_COLUMNS, FLAT_FIELDS, STATISTICS_COLUMNS
from delayscope.sources.tables import read_delay_stats, read_registered_partitions

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def duplicate_rows_frame(flat: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies (NULL equals NULL)."""
    return flat.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that occur two or more times."""
    return duplicate_rows_frame(read_delay_stats(spark, folder))


def _sum_equals(parts: list[str], whole: str) -> Column:
    total = sum((F.col(p).cast("bigint") for p in parts[1:]), F.col(parts[0]).cast("bigint"))
    return total == F.col(whole).cast("bigint")


def _strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose parts don't add up, or whose month name or carrier count contradicts the row."""
    flat = read_delay_stats(spark, folder)
    checked = flat.select(
        "airport_code", "airport_name", "year", "month",
        _sum_equals(["flights_cancelled", "flights_delayed", "flights_diverted", "flights_on_time"], "flights_total")
        .alias("flights_ok"),
        _sum_equals(
            ["minutes_carrier", "minutes_late_aircraft", "minutes_national_system", "minutes_security",
             "minutes_weather"],
            "minutes_total",
        ).alias("minutes_ok"),
        _sum_equals(
            ["delay_carrier_count", "delay_late_aircraft_count", "delay_national_system_count",
             "delay_security_count", "delay_weather_count"],
            "flights_delayed",
        ).alias("delays_ok"),
        (F.col("carriers_total") == F.size(clean_items("carriers_names"))).alias("carriers_ok"),
        (F.lower(_strip_whitespace(F.col("month_name"))) == F.lower(english_month_name("month"))).alias(
            "month_name_ok"
        ),
    )
    checks = ["flights_ok", "minutes_ok", "delays_ok", "carriers_ok", "month_name_ok"]
    # A NULL check is unknown, not failed: only an explicit false selects the row.
    failed = F.lit(False)
    for c in checks:
        failed = failed | F.coalesce(~F.col(c), F.lit(False))
    return checked.where(failed)


def invalid_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (year, month) with a month outside 1-12."""
    flat = read_delay_stats(spark, folder).where((F.col("month") < 1) | (F.col("month") > 12))
    return flat.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("airport_code").alias("airports")
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, minimum and maximum of every column.

    The table is unpivoted into (column, value) pairs and aggregated by column,
    so one pass with a single shuffle profiles all 24 columns. Numbers carry a
    numeric copy for ordering and are written back in plain base-10.
    """
    flat = read_delay_stats(spark, folder)
    kinds = {name: kind for name, _, kind in FLAT_FIELDS}
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("text"),
                (F.col(name).cast("bigint") if kinds[name] != "string" else F.lit(None).cast("bigint")).alias("num"),
            )
            for name in FLAT_COLUMNS
        ]
    )
    long = flat.select(F.inline(cells))
    # Distinct values per column first (map-side combined), then one small aggregate per column.
    values = long.groupBy("column_name", "text", "num").agg(F.count(F.lit(1)).alias("n"))
    prof = values.groupBy("column_name").agg(
        F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.min("num").alias("min_num"),
        F.max("num").alias("max_num"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    numeric = F.col("column_name").isin([c for c in FLAT_COLUMNS if kinds[c] != "string"])
    return prof.select(
        "column_name", "nulls", "distinct_values",
        F.when(numeric, F.col("min_num").cast("string")).otherwise(F.col("min_text")).alias("min_value"),
        F.when(numeric, F.col("max_num").cast("string")).otherwise(F.col("max_text")).alias("max_value"),
    )


def registered_months(registrations: DataFrame) -> DataFrame:
    """Integer (year, month) of each registration row; rows that don't parse are dropped."""
    pattern = r"^year=([+-]?[0-9]+)/month=([+-]?[0-9]+)$"
    parsed = registrations.select(
        F.regexp_extract("partition_values", pattern, 1).try_cast("int").alias("year"),
        F.regexp_extract("partition_values", pattern, 2).try_cast("int").alias("month"),
    )
    return parsed.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def partition_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: rows, rows without statistics, zero-flight rows, rows without airport, repeats, registration."""
    flat = read_delay_stats(spark, folder)
    no_stats = F.coalesce(*[F.col(c).cast("string") for c in STATISTICS_COLUMNS]).isNull()
    # Collapse exact repeats first: the per-partition counts are then weighted sums.
    distinct_rows = flat.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_part = distinct_rows.groupBy("year", "month").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.when(no_stats, F.col("copies")).otherwise(0)).cast("bigint").alias("no_statistics_rows"),
        F.sum(F.when(F.col("flights_total") == 0, F.col("copies")).otherwise(0)).cast("bigint").alias(
            "zero_flight_rows"
        ),
        F.sum(F.when(F.col("airport_code").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias(
            "no_airport_rows"
        ),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
    registered = registered_months(read_registered_partitions(spark, folder)).distinct().withColumn(
        "registered", F.lit(True)
    )
    joined = per_part.join(registered, ["year", "month"], "left")
    return joined.select(
        "year", "month", "rows", "no_statistics_rows", "zero_flight_rows", "no_airport_rows", "repeated_rows",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def airport_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose raw spelling or name varies once spaces are trimmed and ASCII letters upper-cased."""
    flat = read_delay_stats(spark, folder).where(F.col("airport_code").isNotNull())
    normalized = F.translate(F.trim(F.col("airport_code"), F.lit(" ")), _LOWER, _UPPER)
    grouped = flat.groupBy(normalized.alias("code_normalized")).agg(
        F.countDistinct("airport_code").alias("spellings"),
        F.countDistinct("airport_name").alias("names"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("airport_name")).alias("name_list"),
    )
    return grouped.where((F.col("spellings") > 1) | (F.col("names") > 1))


# DuckDB statements computing the same results, used to test the queries.
_ALL = ", ".join(FLAT_COLUMNS)

DUPLICATE_ROWS_AUDIT_SQL = f"""
SELECT {_ALL}, count(*)::BIGINT AS copies FROM delay_stats GROUP BY ALL HAVING count(*) > 1
"""

_MONTHS = ", ".join(
    f"'{m.lower()}'" for m in ["January", "February", "March", "April", "May", "June", "July", "August",
                               "September", "October", "November", "December"]
)

CONSISTENCY_CHECK_SQL = f"""
WITH c AS (
SELECT airport_code, airport_name, year, month,
  flights_cancelled::BIGINT + flights_delayed + flights_diverted + flights_on_time = flights_total AS flights_ok,
  minutes_carrier::BIGINT + minutes_late_aircraft + minutes_national_system + minutes_security + minutes_weather
    = minutes_total AS minutes_ok,
  delay_carrier_count::BIGINT + delay_late_aircraft_count + delay_national_system_count + delay_security_count
    + delay_weather_count = flights_delayed AS delays_ok,
  carriers_total = len(list_filter(list_transform(string_split(carriers_names, ','), lambda x: trim(x, ' ')),
                                   lambda x: x <> '')) AS carriers_ok,
  CASE WHEN month BETWEEN 1 AND 12 THEN
    lower(regexp_replace(month_name, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
      = [{_MONTHS}][month] END AS month_name_ok
FROM delay_stats)
SELECT * FROM c WHERE NOT flights_ok OR NOT minutes_ok OR NOT delays_ok OR NOT carriers_ok OR NOT month_name_ok
"""

INVALID_PERIOD_ROWS_SQL = """
SELECT year, month, count(*)::BIGINT AS rows, count(DISTINCT airport_code)::BIGINT AS airports
FROM delay_stats WHERE month < 1 OR month > 12 GROUP BY year, month
"""

LIST_REGISTERED_SQL = """
SELECT TRY_CAST(regexp_extract(partition_values, '^year=([+-]?[0-9]+)/month=([+-]?[0-9]+)$', 1) AS INT) AS year,
       TRY_CAST(regexp_extract(partition_values, '^year=([+-]?[0-9]+)/month=([+-]?[0-9]+)$', 2) AS INT) AS month
FROM registered_partitions
"""

PARTITION_QUALITY_SUMMARY_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS copies FROM delay_stats GROUP BY ALL),
p AS (SELECT year, month, sum(copies)::BIGINT AS rows,
        sum(CASE WHEN coalesce({", ".join(f"{c}::VARCHAR" for c in STATISTICS_COLUMNS)}) IS NULL
            THEN copies ELSE 0 END)::BIGINT AS no_statistics_rows,
        sum(CASE WHEN flights_total = 0 THEN copies ELSE 0 END)::BIGINT AS zero_flight_rows,
        sum(CASE WHEN airport_code IS NULL THEN copies ELSE 0 END)::BIGINT AS no_airport_rows,
        (sum(copies) - count(*))::BIGINT AS repeated_rows
      FROM d GROUP BY year, month),
r AS (SELECT DISTINCT year, month FROM ({LIST_REGISTERED_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT p.*, r.year IS NOT NULL AS registered FROM p LEFT JOIN r USING (year, month)
"""

AIRPORT_CODE_CONFLICTS_SQL = """
SELECT code_normalized, count(DISTINCT airport_code)::BIGINT AS spellings,
  count(DISTINCT airport_name)::BIGINT AS names, count(*)::BIGINT AS rows,
  list_sort(list_distinct(list(airport_name) FILTER (WHERE airport_name IS NOT NULL))) AS name_list
FROM (SELECT *, translate(trim(airport_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS code_normalized FROM delay_stats WHERE airport_code IS NOT NULL)
GROUP BY code_normalized HAVING count(DISTINCT airport_code) > 1 OR count(DISTINCT airport_name) > 1
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, "
    f"count(DISTINCT {name})::BIGINT AS distinct_values, min({name})::VARCHAR AS min_value, "
    f"max({name})::VARCHAR AS max_value FROM delay_stats"
    for name, _, _kind in FLAT_FIELDS
)
