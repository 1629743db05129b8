"""Line-per-record loading where one large file is spread over many tasks.

Each line is its own row: lines are parsed and checked in parallel, and a file
is rejected whole when any of its lines fails. The per-file verdict is a
partial aggregate (combined on each task before the shuffle, so a file of
billions of lines costs one small row per task), and the loaded records are
joined to it.

Sources:

* ``lines_of_files``: the landed-file rows ``(path, modification_time,
  length, content)``, split at LF, CR or CRLF and spread by line.
* ``lines_of_folder``: a folder read with Spark's text source, which splits
  large files across tasks as it reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.schema import FLAT_COLUMNS
from delayscope.sources.landed import BLANK_LINE, LINE_BREAK, single_json_value, flatten_record, has_period, record_ok

VERSION = ["path", "modification_time"]


def lines_of_files(files: DataFrame) -> DataFrame:
    """``(path, modification_time, line)`` for every line of every file, blank lines included.

    A file that is not UTF-8 has one NULL line, which fails it. The bytes are
    checked before the split, because splitting replaces bad ones.
    """
    text = F.col("content").cast("string")
    split = F.when(F.is_valid_utf8(text), F.split(text, LINE_BREAK, -1)).otherwise(F.array(F.lit(None).cast("string")))
    numbered = F.transform(split, lambda line, i: F.struct(i.alias("line_number"), line.alias("line")))
    lines = files.select(*VERSION, F.inline(numbered))
    return lines.repartition("path", "modification_time", "line_number").drop("line_number")


def lines_of_folder(spark: SparkSession, folder: str, extensions: tuple[str, ...] = ("ndjson", "jsonl")) -> DataFrame:
    """Lines of the files under ``folder`` whose extension is one of ``extensions``, in any case."""
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    pattern = r"\.(" + "|".join(extensions) + r")$"
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias("line"),
    )
    return lines.where(F.lower("path").rlike(pattern))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Adds ``blank``, ``record`` (variant, NULL for blank or bad lines) and ``ok`` to each line."""
    line = F.col("line")
    blank = F.regexp_like(line, F.lit(BLANK_LINE))
    readable = F.coalesce(F.is_valid_utf8(line), F.lit(False))
    staged = lines.withColumn("blank", readable & F.coalesce(blank, F.lit(False))).withColumn(
        "record", F.when(readable & ~F.col("blank"), single_json_value(line, F.sha2(line.cast("binary"), 256)))
    )
    ok = F.col("blank") | (F.col("record").isNotNull() & record_ok(F.col("record")))
    return staged.withColumn("ok", F.coalesce(ok, F.lit(False)))


def line_file_outcomes(judged: DataFrame) -> DataFrame:
    """One row per file: status code, outcome, records and rows loaded, as for whole files."""
    per_file = judged.groupBy(*VERSION).agg(
        F.bool_and("ok").alias("valid"),
        F.count_if(~F.col("blank")).alias("n_records"),
        F.count_if(F.coalesce(~F.col("blank") & has_period(F.col("record")), F.lit(False))).alias("n_periods"),
    )
    outcome = (
        F.when(~F.col("valid"), F.lit("failed"))
        .when(F.col("n_records") == 0, F.lit("empty"))
        .when(F.col("n_periods") == 0, F.lit("no_valid_period"))
        .otherwise(F.lit("loaded"))
    )
    staged = per_file.withColumn("outcome", outcome)
    code = F.when(F.col("outcome") == "no_valid_period", 400).when(F.col("outcome") == "failed", 500).otherwise(200)
    return staged.select(
        *VERSION,
        code.cast("int").alias("status_code"),
        "outcome",
        F.when(F.col("valid"), F.col("n_records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        F.when(F.col("outcome") == "loaded", F.col("n_periods")).otherwise(F.lit(0)).cast("bigint").alias(
            "rows_loaded"
        ),
    )


def loaded_line_rows(judged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Flat rows of records with a year and month, from files whose every line is fine."""
    good = outcomes.where(F.col("outcome") == "loaded").select(*VERSION)
    records = judged.where(~F.col("blank")).join(good, VERSION, "left_semi")
    flat = records.select(*VERSION, *flatten_record(F.col("record")))
    return flat.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, flat rows) of line-per-record files given as line rows."""
    judged = judge_lines(lines)
    outcomes = line_file_outcomes(judged)
    return outcomes, loaded_line_rows(judged, outcomes).select(*VERSION, *FLAT_COLUMNS)
