"""The partitioned Parquet table: create, append, register, list files, replace, compact.

Layout: Snappy Parquet under ``<root>/year=YYYY/month=MM/``, zero-padded and
never cut, with one catalog partition per month holding integer values and the
directory as its location. Spark's writer cannot pad integer partition
values, so rows are written with padded text keys and registered with integer
values explicitly; the catalog, not directory discovery, decides what readers
see. ``MSCK REPAIR TABLE`` and ``recoverPartitions`` would register the padded
directories a second time and must not be used on this table;
``register_partitions`` and ``repair`` are idempotent instead.

Replacing rows (de-duplication, compaction) writes each new partition to a
fresh directory and then points the partition at it with one ``ALTER TABLE``
statement, so a reader sees either the old or the new files of a partition,
never a mix. Old files stay until ``plans.cleanup`` removes them; the folder
``_replaced`` beside the months notes when each was replaced. A rewritten month gets one file
per ``TARGET_FILE_BYTES`` of its data and never more files than it held, so a
hot month is written by several tasks rather than one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.schema import FLAT_COLUMNS, ORIGIN_COLUMNS, PARTITION_COLUMNS, TABLE_DATA_COLUMNS, table_ddl_columns
from delayscope.session import apply_job_conf, own_dir

TABLE_COMMENT = "Monthly delay statistics of airports, one directory of Parquet files a month"
REPLACED_DIR = "_replaced"
DDL_CHUNK = 500
TARGET_FILE_BYTES = 128 * 1024 * 1024


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_table(spark: SparkSession, database: str, table: str, location: str, origin: bool = False) -> str:
    """Creates the database and the external partitioned table unless they exist; returns its name.

    With ``origin`` a new table also stores which file version each row came from.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = qualified(database, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table_ddl_columns(origin)}) USING parquet "
        f"PARTITIONED BY (year, month) LOCATION '{location}' "
        f"COMMENT '{TABLE_COMMENT}' TBLPROPERTIES ('classification' = 'parquet')"
    )
    return name


def with_directory_keys(rows: DataFrame) -> DataFrame:
    """Data columns (and the origin, if given) plus the partition keys as zero-padded text, as the directories name them."""
    return rows.select(
        *TABLE_DATA_COLUMNS,
        *[c for c in ORIGIN_COLUMNS if c in rows.columns],
        F.format_string("%04d", "year").alias("year"),
        F.format_string("%02d", "month").alias("month"),
    )


def write_partitioned(rows: DataFrame, root: str, mode: str = "append", overwrite: str = "static") -> None:
    """Writes flat rows as Snappy Parquet under padded year/month directories.

    The ``rebalance`` hint lets adaptive execution split a hot month over
    several tasks and merge small ones, instead of one task per month.
    """
    out = with_directory_keys(rows).hint("rebalance", "year", "month")
    writer = out.write.mode(mode).option("compression", "snappy").partitionBy(*PARTITION_COLUMNS)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", overwrite)
    writer.parquet(root)


def partition_keys(rows: DataFrame) -> list[tuple[int, int]]:
    """Distinct (year, month) of a batch. One row per month reaches the driver, never data rows."""
    keys = rows.select("year", "month").distinct().collect()
    return sorted((int(r.year), int(r.month)) for r in keys)


def directory_of(root: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/year={year:04d}/month={month:02d}"


def register_partitions(
    spark: SparkSession, name: str, root: str, keys: list[tuple[int, int]], locations: dict | None = None
) -> None:
    """Adds each (year, month) with integer values and its directory.

    Months registered already keep their location, which a rewrite may have moved.
    """
    held = {(r.year, r.month) for r in registered_keys(spark, name).collect()}
    keys = [key for key in keys if key not in held]
    for i in range(0, len(keys), DDL_CHUNK):
        specs = " ".join(
            f"PARTITION (year={y}, month={m}) LOCATION '{(locations or {}).get((y, m), directory_of(root, y, m))}'"
            for y, m in keys[i : i + DDL_CHUNK]
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)


def registered_keys(spark: SparkSession, name: str) -> DataFrame:
    """Registered partitions of a table as integer (year, month)."""
    parts = spark.sql(f"SHOW PARTITIONS {name}")
    pattern = r"^year=([+-]?[0-9]+)/month=([+-]?[0-9]+)$"
    return parts.select(
        F.regexp_extract("partition", pattern, 1).cast("int").alias("year"),
        F.regexp_extract("partition", pattern, 2).cast("int").alias("month"),
    )


def drop_partitions(spark: SparkSession, name: str, keys: list[tuple[int, int]]) -> None:
    for i in range(0, len(keys), DDL_CHUNK):
        specs = ", ".join(f"PARTITION (year={y}, month={m})" for y, m in keys[i : i + DDL_CHUNK])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(name)


def table_files(spark: SparkSession, name: str, keys: list[tuple[int, int]] | None = None) -> list[str]:
    """Data files of registered partitions (all, or the given months), from the table's file index.

    Only file names reach the driver, as they do when Spark plans a scan.
    """
    df = spark.table(name)
    if keys is not None:
        if not keys:
            return []
        wanted = F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in keys])
        df = df.where(wanted)
    return sorted(df.inputFiles())


def manifest_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(year, month, directory, path) for data file paths under padded partition directories."""
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    pattern = r"/(year=([+-]?[0-9]+)/month=([+-]?[0-9]+))/[^/]*$"
    return listing.select(
        F.regexp_extract("path", pattern, 2).cast("int").alias("year"),
        F.regexp_extract("path", pattern, 3).cast("int").alias("month"),
        F.regexp_extract("path", pattern, 1).alias("directory"),
        "path",
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows in flatten column order."""
    return spark.table(name).select(*FLAT_COLUMNS)


@dataclass
class AppendResult:
    name: str
    keys: list[tuple[int, int]]
    manifest: DataFrame


def append_rows(spark: SparkSession, rows: DataFrame, database: str, table: str, root: str) -> AppendResult | None:
    """Ensures the table, appends rows, registers touched partitions and lists the new files.

    A new table keeps the rows' origin if they have one. Returns None when there
    is nothing to append; the table is then not created.
    """
    apply_job_conf(spark)
    keys = partition_keys(rows)
    if not keys:
        return None
    name = ensure_table(spark, database, table, root, origin=set(ORIGIN_COLUMNS) <= set(rows.columns))
    register_partitions(spark, name, root, keys)
    before = set(table_files(spark, name, keys))
    insert_rows(rows, name)
    written = [p for p in table_files(spark, name, keys) if p not in before]
    return AppendResult(name, keys, manifest_frame(spark, written))


def insert_rows(rows: DataFrame, name: str, overwrite: bool = False) -> None:
    """Writes rows to where each of their months is registered; with ``overwrite`` they replace those months.

    A table that keeps origins stores NULL for rows without one.
    """
    kinds = rows.sparkSession.table(name).dtypes
    out = rows.select(*[c if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds])
    out = out.hint("rebalance", *PARTITION_COLUMNS)
    out.write.insertInto(name, overwrite=overwrite)
    rows.sparkSession.catalog.refreshTable(name)


def stored_columns(spark: SparkSession, name: str) -> list[str]:
    """The flat columns, and those of the rows' origin if the table keeps it."""
    return [*FLAT_COLUMNS, *[c for c in ORIGIN_COLUMNS if c in spark.table(name).columns]]


def new_directory(root: str) -> str:
    """A fresh directory beside the table's partitions, for rewritten files."""
    return own_dir(root, "_rewrite")


def file_stats(spark: SparkSession, name: str) -> DataFrame:
    """Data files, bytes and rows of each registered partition of a table.

    Counted from the scan's file metadata: no data column is read, and each
    file is reduced to one row inside its task before the shuffle. A file
    holding no rows is not seen by the scan and is not counted; a registered
    month whose directory holds no rows shows zeros.
    """
    scanned = spark.table(name).select(
        "year", "month", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    )
    per_file = scanned.groupBy("year", "month", "path").agg(
        F.max("size").alias("bytes"), F.count(F.lit(1)).alias("rows")
    )
    per_month = per_file.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    return registered_keys(spark, name).join(per_month, ["year", "month"], "left").select(
        "year", "month",
        F.coalesce("data_files", F.lit(0)).alias("data_files"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    )


def file_targets(stats: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Files each month should hold after a rewrite: one per ``target_bytes``, at least one, at most as now."""
    wanted = F.ceil(F.col("bytes") / F.lit(target_bytes)).cast("int")
    files = F.greatest(F.lit(1), F.least(F.col("data_files").cast("int"), wanted))
    return stats.select("year", "month", files.alias("files"))


def stage_partitions(spark: SparkSession, name: str, rows: DataFrame, staging: str, targets: DataFrame | None = None) -> None:
    """Writes ``rows`` under ``staging``, dealt over as many files a month as ``targets`` says.

    ``file_targets`` of the table is the default. Each row goes to one of its
    month's files by a hash of all its columns, so a retried task places it
    alike; columns that the table does not have take part in the hash only.
    """
    if targets is None:
        targets = file_targets(file_stats(spark, name))
    placed = rows.join(targets, ["year", "month"], "left")
    spread = F.pmod(F.xxhash64(*rows.columns), F.coalesce("files", F.lit(1)))
    out = with_directory_keys(placed.withColumn("_file", spread).repartition("year", "month", "_file"))
    out.write.option("compression", "snappy").partitionBy(*PARTITION_COLUMNS).parquet(staging)


def note_replaced(spark: SparkSession, name: str, keys: list[tuple[int, int]], root: str) -> None:
    """Notes that the directories which the given months now read are about to be replaced."""
    directories = sorted({file_key(p).rsplit("/", 1)[0] for p in table_files(spark, name, keys)})
    if directories:
        noted = spark.createDataFrame([(d,) for d in directories], "directory string")
        noted.coalesce(1).withColumn("replaced_at", F.current_timestamp()).write.mode("append").parquet(
            f"{root.rstrip('/')}/{REPLACED_DIR}"
        )


def file_key(path: str) -> str:
    """What tells a data file of a table from its others: its rewrite folder if any, month directories and name."""
    parts = path.split("/")
    return "/".join(parts[-4:] if parts[-4:-3] and parts[-4].startswith("_rewrite-") else parts[-3:])


def point_partitions(spark: SparkSession, name: str, keys: list[tuple[int, int]], staging: str) -> None:
    """Makes readers of the given months read the files under ``staging``, a folder of ``new_directory``."""
    note_replaced(spark, name, keys, staging.rsplit("/", 1)[0])
    for y, m in keys:
        spark.sql(
            f"ALTER TABLE {name} PARTITION (year={y}, month={m}) SET LOCATION '{directory_of(staging, y, m)}'"
        )
    spark.catalog.refreshTable(name)


def swap_partitions(
    spark: SparkSession, name: str, rows: DataFrame, keys: list[tuple[int, int]], staging: str,
    targets: DataFrame | None = None,
) -> None:
    """Writes ``rows`` of the given months under ``staging``, then points each partition there.

    ``rows`` may be read from the months themselves: their present files stay
    in place.
    """
    if keys:
        stage_partitions(spark, name, rows, staging, targets)
        point_partitions(spark, name, keys, staging)


def months_of(spark: SparkSession, name: str, keys: list[tuple[int, int]]) -> DataFrame:
    """The rows of the given months, with the data file of each as ``file``."""
    months = spark.createDataFrame(keys, "year int, month int")
    stored = spark.table(name).select(*FLAT_COLUMNS, F.col("_metadata.file_path").alias("file"))
    return stored.join(months, ["year", "month"], "left_semi").select(*FLAT_COLUMNS, "file")


def undo_append(
    spark: SparkSession, name: str, root: str, keys: list[tuple[int, int]], rows: DataFrame, known_dir: str
) -> None:
    """Takes out of the given months what an interrupted append of ``rows`` left in them.

    ``known_dir`` lists the data files (``file``) from before that append. A
    file not listed there was left by it if it holds nothing but its rows, so
    files of other loads stay. The other rows of such a month are written to a
    fresh directory, whose files are listed before readers are pointed there.
    """
    known = spark.read.schema("file string").parquet(known_dir)
    row_hash = F.xxhash64(*FLAT_COLUMNS).alias("row_hash")
    stored = months_of(spark, name, keys)
    added = stored.join(known, "file", "left_anti").select("file", "year", "month", row_hash)
    others = added.join(rows.select(row_hash), "row_hash", "left_anti").select("file")
    left = added.select("file", "year", "month").distinct().join(others, "file", "left_anti").checkpoint()
    months = partition_keys(left)
    if not months:
        return
    staging = new_directory(root)
    stage_partitions(spark, name, months_of(spark, name, months).join(left, "file", "left_anti").select(*FLAT_COLUMNS), staging)
    written = spark.read.schema(spark.table(name).schema).parquet(staging)
    written.select(F.col("_metadata.file_path").alias("file")).distinct().write.mode("append").parquet(known_dir)
    point_partitions(spark, name, months, staging)
