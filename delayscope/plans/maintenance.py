"""Maintenance of the partitioned delay table: de-duplicate, compact, materialise, repair.

Rewrites go to fresh directories and are swapped in per partition with
``ALTER TABLE ... SET LOCATION`` (see ``tables.swap_partitions``), so readers
never see a partition half rewritten, and the set of registered months stays
the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import cleanup, tables
from delayscope.plans.catalog import missing_partitions
from delayscope.plans.ingest import DATABASE, load_existing
from delayscope.plans.kpis import kpi_frame
from delayscope.plans.quality import registered_months
from delayscope.schema import FLAT_COLUMNS
from delayscope.session import apply_job_conf, fresh_dir, fresh_name
from delayscope.sources.tables import read_delay_stats, read_registered_partitions


def dedupe(spark: SparkSession, name: str, root: str) -> list[tuple[int, int]]:
    """Keeps one copy of each distinct row, rewriting only months that held repeats; returns those months.

    A table that keeps origins keeps one copy per file version, so that each file can still be retracted.
    """
    apply_job_conf(spark)
    columns = tables.stored_columns(spark, name)
    current = spark.table(name).select(*columns)
    # Only the month and a hash of each row are shuffled to find the months with repeats.
    hashed = current.select("year", "month", F.xxhash64(*columns).alias("row_hash"))
    repeated = hashed.groupBy("year", "month", "row_hash").count().where("count > 1")
    keys = tables.partition_keys(repeated)
    if keys:
        affected = current.join(spark.createDataFrame(keys, "year int, month int"), ["year", "month"], "left_semi")
        tables.swap_partitions(spark, name, affected.select(*columns).distinct(), keys, tables.new_directory(root))
    return keys


def compact(
    spark: SparkSession, name: str, root: str, target_bytes: int = tables.TARGET_FILE_BYTES
) -> list[tuple[int, int]]:
    """Rewrites every partition holding more files than its size needs, one file per ``target_bytes``."""
    apply_job_conf(spark)
    stats = tables.file_stats(spark, name)
    targets = tables.file_targets(stats, target_bytes)
    crowded = stats.join(targets, ["year", "month"]).where(F.col("data_files") > F.col("files"))
    crowded = crowded.select("year", "month", "files").checkpoint()
    keys = tables.partition_keys(crowded)
    if not keys:
        return []
    # The place of a row in its old file spreads repeated rows over the new files.
    placed = spark.table(name).select(
        *tables.stored_columns(spark, name), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row")
    )
    rows = placed.join(crowded.select("year", "month"), ["year", "month"], "left_semi")
    tables.swap_partitions(spark, name, rows, keys, tables.new_directory(root), crowded)
    return keys


def materialize(spark: SparkSession, source: DataFrame, name: str) -> DataFrame:
    """Stores the main KPI of ``source`` as a Parquet table; a rebuild replaces the whole result."""
    kpi_frame(source).write.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name)


def repair(spark: SparkSession, name: str, root: str, stored: DataFrame) -> DataFrame:
    """Registers months that hold stored rows but are missing from the catalog; idempotent.

    Partitions are added one statement per batch with integer values and the
    padded directory as location; a month already registered is never added
    again, whatever its spelling.
    """
    registered = tables.registered_keys(spark, name)
    missing = missing_partitions(stored, registered, root).checkpoint()
    keys = tables.partition_keys(missing)
    tables.register_partitions(spark, name, root, keys)
    return missing


def _stored_table(spark: SparkSession, folder: str, job: str, appends: int = 1):
    """A new table holding the stored rows, loaded by ``appends`` runs of one share of the rows each.

    Every run adds its own files to the months it touches, as repeated loads do.
    """
    work = fresh_dir(spark, job)
    root = f"{work}/airport_delays"
    stored = read_delay_stats(spark, folder)
    table = fresh_name(job)
    if appends == 1:
        return load_existing(spark, stored, DATABASE, table, root), root
    share = F.pmod(F.xxhash64(*FLAT_COLUMNS), F.lit(appends))
    for i in range(appends):
        name = load_existing(spark, stored.where(share == i), DATABASE, table, root)
    return name, root


def dedupe_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with exact repeated rows removed, one copy of each distinct row kept."""
    name, root = _stored_table(spark, folder, "dedupe_table")
    dedupe(spark, name, root)
    return tables.read_table(spark, name)


def compact_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after rewriting each partition's files into one."""
    name, root = _stored_table(spark, folder, "compact_partitions", appends=4)
    compact(spark, name, root)
    return tables.read_table(spark, name)


def remove_replaced_files(spark: SparkSession, folder: str, retention_hours: float = 0) -> DataFrame:
    """Per month of the stored table: rows before and after the files that de-duplication replaced were deleted."""
    name, root = _stored_table(spark, folder, "remove_replaced_files")
    dedupe(spark, name, root)
    month = ["year", "month"]
    before = spark.table(name).groupBy(*month).agg(F.count(F.lit(1)).alias("rows_before")).checkpoint()
    removed = cleanup.remove_replaced(spark, name, root, retention_hours).groupBy(*month).agg(
        F.count(F.lit(1)).alias("files_removed"), F.sum("bytes").alias("bytes_removed")
    )
    spark.catalog.refreshTable(name)
    after = spark.table(name).groupBy(*month).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, month, "left").join(removed, month, "left").select(
        *month, "rows_before", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_after", "files_removed", "bytes_removed")]
    )


def partition_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and rows per registered month of the stored table, loaded by four runs."""
    name, _ = _stored_table(spark, folder, "partition_file_stats", appends=4)
    return tables.file_stats(spark, name)


def materialize_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """The main KPI stored as a named Parquet table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    return materialize(spark, read_delay_stats(spark, folder), f"`{DATABASE}`.`{fresh_name('airport_kpi')}`")


def repair_partitions(spark: SparkSession, folder: str, root: str = "warehouse/airport_delays") -> DataFrame:
    """Registers stored months the catalog lacks; lists them with locations under ``root``.

    The stored rows are written to a new table whose catalog holds the months
    of the registration list; the repair then adds the missing ones, and a
    second run adds nothing.
    """
    work = fresh_dir(spark, "repair_partitions")
    physical = f"{work}/{root.strip('/')}"
    stored = read_delay_stats(spark, folder)
    name = tables.ensure_table(spark, DATABASE, fresh_name("repair_partitions"), physical)
    tables.write_partitioned(stored, physical)
    listed = [(int(r.year), int(r.month)) for r in
              registered_months(read_registered_partitions(spark, folder)).distinct().collect()]
    tables.register_partitions(spark, name, physical, sorted(listed))
    added = repair(spark, name, physical, stored)
    again = repair(spark, name, physical, stored)
    if again.limit(1).count():
        raise RuntimeError("a second repair found partitions to add")
    prefix = work.rstrip("/") + "/"
    return added.select("year", "month", F.replace("location", F.lit(prefix), F.lit("")).alias("location"),
                        "stored_rows")


# DuckDB statements computing the same results, used to test the jobs.
DEDUPE_TABLE_SQL = f"SELECT DISTINCT {', '.join(FLAT_COLUMNS)} FROM delay_stats"

COMPACT_PARTITIONS_SQL = f"SELECT {', '.join(FLAT_COLUMNS)} FROM delay_stats"
