"""Bringing Parquet files of the former per-upload loader into the typed table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from delayscope.plans import tables
from delayscope.schema import FLAT_SCHEMA
from delayscope.sources.drifted import read_drifted_files


def migrate_files(spark: SparkSession, folder: str, database: str, table: str, root: str) -> str:
    """Appends the rows of all files under ``folder`` to the table with its declared types; returns its name.

    Year and month are taken from inside the files. Each month is registered
    once. The old files are read only, and reading them twice loads them twice.
    """
    kept = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(kept)
    rows = read_drifted_files(spark, folder, FLAT_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = tables.append_rows(spark, rows, database, table, root)
    finally:
        rows.unpersist()
        spark.conf.set(kept, before)
    return result.name if result else tables.ensure_table(spark, database, table, root)
