"""Removal of data files that no registered partition reads any more.

Rewrites and resets write new files and point readers to them, and a load that
fails can leave files behind. ``unreferenced_files`` lists what is left over,
with the time since when each file has been of no use. ``remove_replaced``
deletes those that are old enough, but only files that this process wrote
itself: files of earlier runs are listed, and whoever runs the storage decides
about them.

Files are compared by their month directories and name. A writer puts a random
id into each name, so a file is never taken for another one; a copy of a file
that is still read counts as read and stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import tables
from delayscope.session import is_own

RETENTION_HOURS = 7 * 24

_DIRECTORY = r"((?:_rewrite-[0-9a-f]+/)?year=([+-]?[0-9]+)/month=([+-]?[0-9]+))/[^/]*$"


def _data_files(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file under the table's root and its rewrite folders. File contents are not read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_rewrite-*")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Names that start with an underscore are hidden from a recursive listing, so these folders are named.
    rewrites = [s.getPath().toString() for s in files.globStatus(path) or []]
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return listing.load([root, *rewrites]).select(
        "path", F.col("modificationTime").alias("written_at"), F.col("length").alias("bytes"),
        F.regexp_extract("path", _DIRECTORY, 1).alias("directory"),
        F.regexp_extract("path", _DIRECTORY, 2).cast("int").alias("year"),
        F.regexp_extract("path", _DIRECTORY, 3).cast("int").alias("month"),
    )


def unreferenced_files(spark: SparkSession, name: str, root: str, retention_hours: float = RETENTION_HOURS) -> DataFrame:
    """Data files under ``root`` that no registered partition of the table reads: year, month, path, bytes, unused_since.

    A file counts from when its directory was replaced, or else from when it was
    written. Files unused for less than ``retention_hours`` are left out: slow
    readers may still read them, and a load under way has not registered its own.
    """
    spark.catalog.refreshTable(name)
    read = [(tables.file_key(p),) for p in tables.table_files(spark, name)]
    in_use = spark.createDataFrame(read, "key string")
    files = _data_files(spark, root).where(F.col("year").isNotNull())
    files = files.withColumn("key", F.concat_ws("/", "directory", F.substring_index("path", "/", -1)))
    unused = files.join(in_use, "key", "left_anti")
    try:
        noted = spark.read.schema("directory string, replaced_at timestamp").parquet(f"{root.rstrip('/')}/{tables.REPLACED_DIR}")
        replaced = noted.groupBy("directory").agg(F.max("replaced_at").alias("replaced_at"))
        unused = unused.join(replaced, "directory", "left")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        unused = unused.withColumn("replaced_at", F.lit(None).cast("timestamp"))
    since = F.greatest("replaced_at", "written_at")
    old = F.unix_micros(since) + F.lit(int(retention_hours * 3_600_000_000)) <= F.unix_micros(F.current_timestamp())
    return unused.where(old).select("year", "month", "path", "bytes", since.alias("unused_since"))


def remove_replaced(spark: SparkSession, name: str, root: str, retention_hours: float = RETENTION_HOURS) -> DataFrame:
    """Deletes unreferenced files that this process wrote; returns them as ``unreferenced_files`` does.

    Registrations are left as they are. File names pass through the driver one
    after the other, as Spark has no distributed way to delete files.
    """
    found = unreferenced_files(spark, name, root, retention_hours).checkpoint()
    removed = []
    for row in found.toLocalIterator():
        path = spark._jvm.org.apache.hadoop.fs.Path(row.path)
        if is_own(row.path) and path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, False):
            removed.append((row.path,))
    return found.join(spark.createDataFrame(removed, "path string"), "path", "left_semi").select(*found.columns)
