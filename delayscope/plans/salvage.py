"""Loading the good records of uploads that were rejected whole.

A load rejects a file for one bad record. Here the rejected files are taken
apart: good records are appended to the table, and everything else goes to a
quarantine table with its file, its line and the reason, so that it can be
corrected and sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import tables
from delayscope.plans.ingest import DATABASE, VERSION
from delayscope.schema import FLAT_COLUMNS
from delayscope.session import apply_job_conf, fresh_dir, fresh_name
from delayscope.sources.landed import (
    BLANK_LINE, BOM_HEX, LINE_BREAK, enable_parsing, flatten_record, has_period, is_object, json_array, parse_landed_files,
    record_ok, single_json_value,
)
from delayscope.sources.tables import read_landed_files


def _elements(value: Column) -> Column:
    """The records of one JSON value: an array's elements, or the value itself."""
    null = F.parse_json(F.lit("null"))
    return F.transform(F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value)), lambda v: F.coalesce(v, null))


def _piece(line: Column, text: Column, record: Column) -> Column:
    return F.struct(line.cast("int").alias("line"), text.cast("string").alias("text"), record.alias("record"))


def rejected_pieces(files: DataFrame) -> DataFrame:
    """The files taken apart: file version, line (from 1; NULL for a whole text), text, record and reason.

    ``record`` is NULL and ``text`` filled for a line that is not one JSON value
    and for a file that is not UTF-8. ``reason`` is NULL for records that load.
    """
    content = F.col("content")
    marked = F.hex(F.substring(content, 1, 3)) == BOM_HEX
    body = F.when(marked, F.substring(content, F.lit(4), F.length(content) - 3)).otherwise(content)
    staged = files.select(*VERSION, body.alias("content"), F.sha2(body, 256).alias("digest"))
    text, digest = F.col("content").cast("string"), F.col("digest")
    none = F.lit(None).cast("int")
    whole = F.coalesce(json_array(text, digest), F.array(single_json_value(text, digest)))
    staged = staged.withColumn("utf8", F.is_valid_utf8(text)).withColumn("whole", F.when(F.col("utf8"), whole))
    lines = F.filter(
        F.transform(F.split(text, LINE_BREAK, -1), lambda line, i: F.struct((i + 1).alias("line"), line.alias("text"))),
        lambda x: ~F.regexp_like(x["text"], F.lit(BLANK_LINE)),
    )
    by_line = F.flatten(
        F.transform(
            F.transform(lines, lambda x: F.struct(x["line"].alias("line"), x["text"].alias("text"), single_json_value(x["text"], digest).alias("value"))),
            lambda x: F.when(x["value"].isNull(), F.array(_piece(x["line"], x["text"], F.lit(None).cast("variant")))).otherwise(
                F.transform(_elements(x["value"]), lambda r: _piece(x["line"], F.lit(None), r))
            ),
        )
    )
    pieces = (
        F.when(~F.col("utf8"), F.array(_piece(none, F.lit(None), F.lit(None).cast("variant"))))
        .when(F.size(F.filter("whole", lambda v: v.isNotNull())) == F.size("whole"), F.transform("whole", lambda r: _piece(none, F.lit(None), r)))
        .otherwise(by_line)
    )
    found = staged.select(*VERSION, "utf8", F.inline(pieces))
    record = F.col("record")
    reason = (
        F.when(~F.col("utf8"), F.lit("the file is not UTF-8 text"))
        .when(record.isNull(), F.lit("the line is not one JSON value"))
        .when(~F.coalesce(is_object(record), F.lit(False)), F.lit("the record is not an object"))
        .when(~record_ok(record), F.lit("a group of the record is not an object"))
        .when(~has_period(record), F.lit("the record has no year or month"))
    )
    return found.select(*VERSION, "line", "text", "record", reason.alias("reason"))


def salvage(
    spark: SparkSession, files: DataFrame, database: str, table: str, root: str, quarantine_dir: str
) -> DataFrame:
    """Loads what can be loaded of the files that a load rejects; returns those rows with their file version.

    Rejected pieces are added to the Parquet table at ``quarantine_dir``:
    ``path, modification_time, line, text, reason``. Files that load as a whole
    are left alone.
    """
    enable_parsing(spark)
    apply_job_conf(spark)
    outcomes = parse_landed_files(files).select(*VERSION, F.when(F.col("outcome") == "failed", True).alias("failed"))
    failed = outcomes.checkpoint().where("failed").select(*VERSION).distinct()
    pieces = rejected_pieces(files.join(failed, VERSION, "left_semi")).checkpoint()
    bad = pieces.where("reason IS NOT NULL")
    bad.select(*VERSION, "line", F.coalesce("text", F.to_json("record")).alias("text"), "reason").write.mode("append").parquet(quarantine_dir)
    good = pieces.where("reason IS NULL").select(*VERSION, *flatten_record(F.col("record")))
    tables.append_rows(spark, good.select(*FLAT_COLUMNS), database, table, root)
    return good


def salvage_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """The good records of all landed files that a load rejects, loaded into a table of their own."""
    work = fresh_dir(spark, "salvage_rejected_files")
    return salvage(
        spark, read_landed_files(spark, folder), DATABASE, fresh_name("salvaged"), f"{work}/airport_delays", f"{work}/quarantine"
    )
