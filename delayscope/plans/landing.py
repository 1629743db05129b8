"""Monitoring and audits of the landing folder, computed from the landed file versions.

Every job parses the files with ``parse_landed_files``; the classification and
the records stay inside each file's row until they are exploded, so the only
shuffles are those of each report's own aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.periods import month_start_utc, period_index, utc_date
from delayscope.functions.ratios import pct
from delayscope.operators.aggregate import grouped_sums
from delayscope.operators.prefix import max_before
from delayscope.schema import FLAT_FIELDS, json_path
from delayscope.sources.landed import (
    BLANK_LINE,
    BOM_HEX,
    LINE_BREAK,
    single_json_value,
    enable_parsing,
    exploded_records,
    file_outcomes_frame,
    flatten_records,
    is_object,
    kind,
    loaded_rows,
    parse_landed_files,
    spread_files,
)
from delayscope.sources.tables import read_landed_files

VERSION = ["path", "modification_time"]


def parsed_landing(spark: SparkSession, folder: str, layout: str = "auto") -> DataFrame:
    enable_parsing(spark)
    return parse_landed_files(read_landed_files(spark, folder), layout)


def file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome and status code of every landed file version."""
    return file_outcomes_frame(parsed_landing(spark, folder))


def flatten_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every readable file, flattened, including records without a period."""
    return flatten_records(parsed_landing(spark, folder), *VERSION)


def landing_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes, outcomes and rows loaded per UTC upload day."""
    parsed = parsed_landing(spark, folder)
    counted = [F.count_if(F.col("outcome") == o).alias(o) for o in ("loaded", "empty", "no_valid_period", "failed")]
    return parsed.groupBy(utc_date("modification_time").alias("upload_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        *counted,
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
    )


def _leaf_audit(record: Column, name: str, keys: tuple[str, ...], kind_name: str) -> Column:
    v = F.try_variant_get(record, json_path(keys), "variant")
    k = kind(v)
    present = v.isNotNull() & ~F.is_variant_null(v)
    coerced = F.try_variant_get(v, "$", kind_name)
    as_double = F.try_variant_get(v, "$", "double")
    fractional = (
        F.when(k.startswith("DECIMAL"), F.to_json(v).rlike(r"\.[0-9]*[1-9]"))
        .when(k.isin("DOUBLE", "FLOAT"), as_double != F.floor(as_double))
        .otherwise(F.lit(False))
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.coalesce(present, F.lit(False)).alias("present"),
        F.coalesce(present & coerced.isNull(), F.lit(False)).alias("lost"),
        F.coalesce(present & fractional, F.lit(False)).alias("truncated"),
        F.coalesce(present & (k == "STRING") & coerced.isNotNull(), F.lit(False)).alias("from_text"),
    )


def coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per integer column: values present, lost, truncated and parsed from text by the coercion."""
    records = exploded_records(parsed_landing(spark, folder))
    audits = F.array(
        *[_leaf_audit(F.col("record"), name, keys, kind_name) for name, keys, kind_name in FLAT_FIELDS
          if kind_name != "string"]
    )
    cells = records.select(F.inline(audits))
    return cells.groupBy("column_name").agg(
        *[F.count_if(F.col(c)).alias(c) for c in ("present", "lost", "truncated", "from_text")]
    )


def ndjson_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Each bad line of files that are read line by line, with its number and length."""
    enable_parsing(spark)
    files = spread_files(read_landed_files(spark, folder))
    content = F.col("content")
    text = content.cast("string")
    readable = F.coalesce(F.is_valid_utf8(text) & (F.hex(F.substring(content, 1, 3)) != BOM_HEX), F.lit(False))
    sentinel = F.sha2(content, 256)
    staged = files.select(*VERSION, text.alias("text"), sentinel.alias("sentinel"), readable.alias("readable"))
    staged = staged.withColumn("doc", F.when(F.col("readable"), single_json_value(F.col("text"), F.col("sentinel"))))
    numbered = F.transform(
        F.split("text", LINE_BREAK, -1), lambda line, i: F.struct((i + 1).alias("line_number"), line.alias("line"))
    )
    # Lines exist only for readable files that are not one JSON document.
    lines_of = F.when(F.col("readable") & F.col("doc").isNull(), numbered)
    lines = staged.select(*VERSION, "sentinel", F.inline(lines_of))
    lines = lines.where(~F.regexp_like("line", F.lit(BLANK_LINE)))
    value = single_json_value(F.col("line"), F.col("sentinel"))
    judged = lines.select(
        *VERSION, "line_number", "line",
        F.when(value.isNull(), F.lit("not_json")).when(~is_object(value), F.lit("not_object")).alias("reason"),
    )
    return judged.where(F.col("reason").isNotNull()).select(
        *VERSION, F.col("line_number").cast("bigint"), "reason", F.length("line").cast("bigint").alias("line_length")
    )


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """File versions whose bytes repeat another version, under the same or another path.

    Versions are grouped by length and SHA-256 of the content; the group
    aggregate is joined back to its members, so a very common content (such
    as empty files) is never gathered by a window in one task.
    """
    # Contents are read and hashed once; the rest works on the small (version, digest) table.
    files = read_landed_files(spark, folder).select(
        *VERSION, "length", F.sha2("content", 256).alias("digest")
    ).checkpoint()
    groups = files.groupBy("length", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("modification_time", "path")).alias("first"),
        F.countDistinct("path").alias("paths"),
    ).where(F.col("copies") >= 2)
    members = files.select(*VERSION, "length", "digest").join(groups, ["length", "digest"])
    return members.select(
        *VERSION, "length", "copies",
        F.col("first.path").alias("first_path"),
        F.col("first.modification_time").alias("first_modification_time"),
        (F.col("paths") == 1).alias("same_path"),
    )


def restated_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Airport-months delivered by two or more file versions, with how much the deliveries disagree."""
    rows = loaded_rows(parsed_landing(spark, folder), *VERSION)
    grouped = rows.groupBy("airport_code", "airport_name", "year", "month").agg(
        F.countDistinct(*VERSION).alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("flights_total").alias("distinct_flight_totals"),
    )
    return grouped.where(F.col("files") >= 2)


def _loaded_months(spark: SparkSession, folder: str) -> DataFrame:
    rows = loaded_rows(parsed_landing(spark, folder), *VERSION)
    return rows.where(F.col("month").between(1, 12)).select(*VERSION, "year", "month")


def late_arrivals_frame(rows: DataFrame) -> DataFrame:
    """Rows ``(path, modification_time, year, month)`` → months older than those delivered earlier."""
    per_month = rows.groupBy(*VERSION, "year", "month").agg(F.count(F.lit(1)).alias("late_rows"))
    # One row per file and month; materialised so the files are parsed once for both uses below.
    per_month = per_month.withColumn("period", period_index()).checkpoint()
    per_file = per_month.groupBy(*VERSION).agg(F.max("period").alias("file_max"))
    horizon = max_before(per_file, "modification_time", "file_max", "horizon").select(*VERSION, "horizon")
    joined = per_month.join(horizon, VERSION).where(F.col("period") < F.col("horizon"))
    return joined.select(
        *VERSION, "year", "month", F.col("late_rows").cast("bigint"),
        (F.col("horizon") - F.col("period")).cast("int").alias("months_behind"),
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded months older than the newest month delivered by strictly earlier uploads."""
    return late_arrivals_frame(_loaded_months(spark, folder))


def publication_lag(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per month: delivering file versions and their minimum, maximum and approximate median lag in days."""
    versions = _loaded_months(spark, folder).distinct()
    following = F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1)
    following_year = F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year"))
    start = month_start_utc(following_year, following)
    lag = (F.unix_micros("modification_time") - F.unix_micros(start)) / F.lit(86_400_000_000.0)
    lags = versions.withColumn("lag", lag.cast("double"))
    return lags.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.percentile_approx("lag", 0.5, accuracy).alias("median_lag_days"),
    )


def figure_revisions(rows: DataFrame) -> DataFrame:
    """Nationwide figures of each month as known at the end of every month in which rows for it arrived.

    ``rows`` are loaded rows with ``modification_time``. They are added up per
    month of arrival first, so the running sums go over a few rows each.
    """
    sums = grouped_sums(
        rows.where(F.col("month").between(1, 12)).withColumn("as_of", F.trunc(utc_date("modification_time"), "month")),
        ["year", "month", "as_of"], {"total_flights": "flights_total", "total_delayed": "flights_delayed"},
        F.count(F.lit(1)).alias("new_rows"),
    )
    so_far = Window.partitionBy("year", "month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = sums.select(
        "year", "month", "as_of", "new_rows", *[F.sum(c).over(so_far).alias(c) for c in ("total_flights", "total_delayed")]
    )
    return known.withColumn("pct_delayed", pct("total_delayed", "total_flights"))


def monthly_figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's nationwide delay rate changed as further files for it arrived."""
    return figure_revisions(loaded_rows(parsed_landing(spark, folder), "modification_time"))
