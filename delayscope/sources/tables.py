"""Readers for the stored tables of the delay pipeline.

Each table lives at ``<folder>/<name>.parquet``. Readers select the declared
columns with their declared types, so a scan reads only the columns a query
uses (Catalyst prunes the rest) and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.schema import FLAT_FIELDS

LANDED_COLUMNS = {
    "path": "string",
    "modification_time": "timestamp",
    "length": "bigint",
    "content": "binary",
}

EVENT_COLUMNS = {"message_id": "string", "received_at": "timestamp", "records": "string"}

REGISTRATION_COLUMNS = {"location": "string", "partition_values": "string", "registered_at": "timestamp"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored flat table: 24 typed columns, one row per loaded record."""
    df = spark.read.parquet(table_path(folder, "delay_stats"))
    return _typed(df, {name: kind for name, _, kind in FLAT_FIELDS})


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file version, as a binary-file listing gives it."""
    return _typed(spark.read.parquet(table_path(folder, "landed_files")), LANDED_COLUMNS)


def read_upload_events(spark: SparkSession, folder: str) -> DataFrame:
    """Object-store notifications for the landing folder, one row per delivery."""
    return _typed(spark.read.parquet(table_path(folder, "upload_events")), EVENT_COLUMNS)


def read_registered_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's partition list for the delay table."""
    return _typed(spark.read.parquet(table_path(folder, "registered_partitions")), REGISTRATION_COLUMNS)


def read_landing_folder(spark: SparkSession, landing_dir: str, glob: str = "*") -> DataFrame:
    """Raw uploads straight from a landing folder, in the landed-files layout.

    Spark's binary-file source lists and reads each file as one row; the
    modification time is the upload time.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(landing_dir)
    )
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )
