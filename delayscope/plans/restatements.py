"""Loading restated figures: an airport's new figures for a month replace its old ones.

Uploads restate some airports of a month, so neither appending them nor
replacing the whole month is right. Here an airport's rows of a month come from
the latest file version that holds any, and the month's other airports stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import tables
from delayscope.plans.cleaning import clean_code
from delayscope.plans.ingest import DATABASE, load_existing, rows_with_origin
from delayscope.schema import FLAT_COLUMNS, ORIGIN_COLUMNS, PARTITION_COLUMNS
from delayscope.session import apply_job_conf, fresh_dir, fresh_name
from delayscope.sources.landed import enable_parsing, parse_landed_files
from delayscope.sources.tables import read_delay_stats, read_landed_files

AIRPORT_MONTH = ["code", *PARTITION_COLUMNS]


def latest_figures(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of rows with ``code`` and their origin: those of each airport-month's latest file version, and the airport-months.

    Versions of the same time are told apart by the greatest path.
    """
    version = F.struct(F.col("source_time"), F.col("source_file"))
    latest = rows.groupBy(*AIRPORT_MONTH).agg(F.max(version).alias("latest"))
    return rows.join(latest, AIRPORT_MONTH).where(version == F.col("latest")).drop("latest"), latest.select(*AIRPORT_MONTH)


def set_aside(rows: DataFrame, quarantine_dir: str) -> None:
    """Adds rows that name no airport to the quarantine table, unless those of their file version are there already."""
    kept = rows.select(*FLAT_COLUMNS, *ORIGIN_COLUMNS)
    kept.limit(0).write.mode("append").parquet(quarantine_dir)
    held = rows.sparkSession.read.schema(kept.schema).parquet(quarantine_dir).select(*ORIGIN_COLUMNS).distinct()
    kept.join(held, [*ORIGIN_COLUMNS], "left_anti").select(*kept.columns).write.mode("append").parquet(quarantine_dir)


def merge(spark: SparkSession, name: str, root: str, files: DataFrame, quarantine_dir: str) -> list[tuple[int, int]]:
    """Loads files so that their figures replace those of the same airport and month; returns the rewritten months.

    Airports are matched by code without regard to case or spaces around it.
    Only months with new figures are rewritten, into a fresh directory that
    readers are pointed to once it is complete. Loading the same files again
    gives the same table.
    """
    enable_parsing(spark)
    apply_job_conf(spark)
    loaded = rows_with_origin(parse_landed_files(files)).withColumn("code", clean_code()).checkpoint()
    set_aside(loaded.where("code IS NULL"), quarantine_dir)
    figures, replaced = latest_figures(loaded.where("code IS NOT NULL"))
    months = tables.partition_keys(replaced)
    if not months:
        return []
    columns = tables.stored_columns(spark, name)
    touched = spark.createDataFrame(months, "year int, month int")
    stored = spark.table(name).select(*columns).join(touched, [*PARTITION_COLUMNS], "left_semi")
    others = stored.withColumn("code", clean_code()).join(replaced, AIRPORT_MONTH, "left_anti")
    staging = tables.new_directory(root)
    tables.write_partitioned(others.select(*columns).unionByName(figures.select(*columns)), staging)
    held = {(int(r.year), int(r.month)) for r in tables.registered_keys(spark, name).collect()}
    tables.point_partitions(spark, name, [key for key in months if key in held], staging)
    tables.register_partitions(spark, name, staging, months)
    return months


def merge_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after every landed file version was merged into it."""
    work = fresh_dir(spark, "merge_restatements")
    root = f"{work}/airport_delays"
    name = load_existing(spark, read_delay_stats(spark, folder), DATABASE, fresh_name("merge_restatements"), root)
    merge(spark, name, root, read_landed_files(spark, folder), f"{work}/quarantine")
    return tables.read_table(spark, name)
