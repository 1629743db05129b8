"""Loading landed files into the partitioned delay table.

``ingest`` is the batch job: parse and classify every file (one row per file,
no shuffle), keep the records with a year and month from files that don't
fail, create the table if needed, append the rows under padded partition
directories, register each touched month once with integer values, and record
every file's outcome and every data file written.

The other jobs reuse it: a back-fill of line-per-record exports, a load driven
by upload notifications, a full reset and reload, and a reload of only the
months present in newly landed files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import cleanup, tables
from delayscope.plans.notifications import LANDING_BUCKET
from delayscope.schema import FLAT_COLUMNS, FLAT_SCHEMA, ORIGIN_COLUMNS
from delayscope.session import apply_job_conf, fresh_dir, fresh_name
from delayscope.sources.events import event_elements, is_created
from delayscope.sources.landed import enable_parsing, file_outcomes_frame, loaded_rows, parse_landed_files
from delayscope.sources.lines import lines_of_files, lines_of_folder, load_lines
from delayscope.sources.tables import read_delay_stats, read_landed_files, read_upload_events

DATABASE = "airport_db"
VERSION = ["path", "modification_time"]


@dataclass
class IngestRun:
    """What one load did: the table, file outcomes, appended rows and the data files written."""

    table: str | None
    outcomes: DataFrame
    rows: DataFrame
    manifest: DataFrame | None


def ingest(
    spark: SparkSession,
    files: DataFrame,
    database: str,
    table: str,
    root: str,
    layout: str = "auto",
    outcome_dir: str | None = None,
    manifest_dir: str | None = None,
    keep_origin: bool = False,
) -> IngestRun:
    """Loads landed file rows ``(path, modification_time, length, content)`` into the table at ``root``.

    Failed files load nothing and don't affect other files. The parsed batch
    is persisted because outcomes, partition keys and the write all read it.
    ``outcome_dir`` and ``manifest_dir`` are folders to which the run adds its
    file outcomes and its list of written data files. With ``keep_origin`` a new
    table stores which file version each row came from.
    """
    enable_parsing(spark)
    apply_job_conf(spark)
    parsed = parse_landed_files(files, layout).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = file_outcomes_frame(parsed)
    if outcome_dir:
        outcomes.write.mode("append").parquet(outcome_dir)
        outcomes = spark.read.parquet(outcome_dir)
    rows = rows_with_origin(parsed) if keep_origin else loaded_rows(parsed)
    result = tables.append_rows(spark, rows, database, table, root)
    parsed.unpersist()
    if result is None:
        return IngestRun(None, outcomes, rows, None)
    if manifest_dir:
        result.manifest.write.mode("append").parquet(manifest_dir)
    return IngestRun(result.name, outcomes, rows, result.manifest)


def rows_with_origin(parsed: DataFrame) -> DataFrame:
    """The rows a load appends, each with the file version it came from."""
    return loaded_rows(parsed, *VERSION).withColumnsRenamed(dict(zip(VERSION, ORIGIN_COLUMNS)))


def _fresh_target(spark: SparkSession, job: str) -> tuple[str, str, str]:
    work = fresh_dir(spark, job)
    return work, fresh_name(job), f"{work}/airport_delays"


def _table_rows(spark: SparkSession, run: IngestRun) -> DataFrame:
    if run.table is None:
        return spark.createDataFrame([], FLAT_SCHEMA)
    return tables.read_table(spark, run.table)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every landed file version into a new table; returns the table's rows."""
    work, table, root = _fresh_target(spark, "ingest_batch")
    run = ingest(
        spark, read_landed_files(spark, folder), DATABASE, table, root,
        outcome_dir=f"{work}/outcomes", manifest_dir=f"{work}/manifest",
    )
    return _table_rows(spark, run)


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every landed file into an empty table; per written partition, rows and data files written."""
    work, table, root = _fresh_target(spark, "ingest_manifest")
    run = ingest(spark, read_landed_files(spark, folder), DATABASE, table, root)
    if run.manifest is None:
        return spark.createDataFrame([], "year int, month int, directory string, rows_written bigint, files_written bigint")
    files = run.manifest.groupBy("year", "month", "directory").agg(F.count(F.lit(1)).alias("files_written"))
    counted = tables.read_table(spark, run.table).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    return files.join(counted, ["year", "month"]).select("year", "month", "directory", "rows_written", "files_written")


def backfill_files(files: DataFrame) -> DataFrame:
    """Landed versions whose name ends in .ndjson or .jsonl, in any case."""
    return files.where(F.lower(F.col("path")).rlike(r"\.(ndjson|jsonl)$"))


def backfill_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-loads line-per-record exports, each line parsed as one record on its own task slot."""
    work, table, root = _fresh_target(spark, "backfill_ndjson")
    enable_parsing(spark)
    lines = lines_of_files(backfill_files(read_landed_files(spark, folder)))
    return _load_line_rows(spark, lines, table, root, f"{work}/outcomes")


def backfill_folder(spark: SparkSession, landing_dir: str, database: str, table: str, root: str,
                    outcome_dir: str) -> DataFrame:
    """Bulk-loads the .ndjson and .jsonl files of a folder, read with the splittable text source."""
    enable_parsing(spark)
    return _load_line_rows(spark, lines_of_folder(spark, landing_dir), table, root, outcome_dir, database)


def _load_line_rows(spark: SparkSession, lines: DataFrame, table: str, root: str, outcome_dir: str,
                    database: str = DATABASE) -> DataFrame:
    apply_job_conf(spark)
    outcomes, rows = load_lines(lines)
    outcomes.write.mode("append").parquet(outcome_dir)
    rows = rows.drop("path", "modification_time").persist(StorageLevel.MEMORY_AND_DISK)
    result = tables.append_rows(spark, rows, database, table, root)
    rows.unpersist()
    if result is None:
        return spark.createDataFrame([], FLAT_SCHEMA)
    return tables.read_table(spark, result.name)


def latest_versions(files: DataFrame) -> DataFrame:
    """For each path, only the version with the latest modification time.

    The latest time per path is found without moving file contents, then the
    versions are semi-joined to it.
    """
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return files.join(latest, VERSION, "left_semi")


def earliest_versions(files: DataFrame) -> DataFrame:
    """For each path, only its first version."""
    first = files.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
    return files.join(first, VERSION, "left_semi")


def load_existing(spark: SparkSession, stored: DataFrame, database: str, table: str, root: str) -> str:
    """Creates the table over ``root`` holding ``stored`` rows, every month registered."""
    result = tables.append_rows(spark, stored, database, table, root)
    return result.name if result else tables.ensure_table(spark, database, table, root)


def reset_table(spark: SparkSession, name: str, root: str, files: DataFrame) -> DataFrame:
    """Rebuilds the table from ``files``, each loaded once, and discards the files it held.

    The new rows are written to a fresh directory first, so a load that fails
    leaves the table as it was. Readers are then pointed there month by month,
    and months that no file holds are dropped last. Old data files that this
    process wrote are deleted (see ``cleanup.remove_replaced``); those of
    earlier runs stay in storage, where no reader of the table sees them. A
    stream that fed the table has to go on with a new checkpoint and
    ``LandingSink.after_reset``.
    """
    enable_parsing(spark)
    apply_job_conf(spark)
    parsed = parse_landed_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    keeps_origin = len(tables.stored_columns(spark, name)) > len(FLAT_COLUMNS)
    rows = rows_with_origin(parsed) if keeps_origin else loaded_rows(parsed)
    keys = tables.partition_keys(rows)
    fresh = tables.new_directory(root)
    tables.write_partitioned(rows, fresh)
    held = {(int(r.year), int(r.month)) for r in tables.registered_keys(spark, name).collect()}
    tables.point_partitions(spark, name, [key for key in keys if key in held], fresh)
    tables.register_partitions(spark, name, fresh, keys)
    gone = sorted(held - set(keys))
    tables.note_replaced(spark, name, gone, root)
    tables.drop_partitions(spark, name, gone)
    parsed.unpersist()
    cleanup.remove_replaced(spark, name, root, retention_hours=0)
    return tables.read_table(spark, name)


def reset_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds a doubled table from the landing folder's current files (latest version per path)."""
    work, table, root = _fresh_target(spark, "reset_and_reload")
    name = load_existing(spark, read_delay_stats(spark, folder), DATABASE, table, root)
    return reset_table(spark, name, root, latest_versions(read_landed_files(spark, folder)))


def reload_months(spark: SparkSession, name: str, root: str, files: DataFrame) -> DataFrame:
    """Replaces only the months present in ``files``; other months keep their files.

    New months are registered first. Spark's dynamic partition overwrite then
    replaces exactly the months the new rows fall in, wherever they are stored.
    """
    enable_parsing(spark)
    apply_job_conf(spark)
    parsed = parse_landed_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    rows = loaded_rows(parsed)
    keys = tables.partition_keys(rows)
    if keys:
        tables.register_partitions(spark, name, root, keys)
        tables.insert_rows(rows, name, overwrite=True)
    parsed.unpersist()
    return tables.read_table(spark, name)


def reload_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the months present in the latest landed versions, leaving other months as they were."""
    work, table, root = _fresh_target(spark, "reload_partitions")
    name = load_existing(spark, read_delay_stats(spark, folder), DATABASE, table, root)
    return reload_months(spark, name, root, latest_versions(read_landed_files(spark, folder)))


def matched_deliveries(deliveries: DataFrame, files: DataFrame, landing_bucket: str) -> tuple[DataFrame, DataFrame]:
    """Elements naming a landed version by path, size and MD5 etag, and the distinct versions they name.

    Each named version is parsed once, however many deliveries name it.
    """
    elements = event_elements(deliveries).where(is_created() & (F.col("bucket") == landing_bucket))
    wanted = elements.select("message_id", "received_at", "path", "size", "etag")
    keyed = files.withColumn("etag", F.md5("content")).withColumnRenamed("length", "size")
    first = keyed.groupBy("path", "size", "etag").agg(F.min("modification_time").alias("modification_time"))
    versions = keyed.join(first, ["path", "size", "etag", "modification_time"], "left_semi")
    named = versions.join(wanted.select("path", "size", "etag").distinct(), ["path", "size", "etag"], "left_semi")
    return wanted, named.withColumnRenamed("size", "length")


def ingest_from_events(
    spark: SparkSession, folder: str, landing_bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Loads the files named by each delivered notification, once per matched element.

    Appends the rows to a new partitioned table, registers the months, and
    writes the status of every delivery beside it (see ``statuses_of``).
    """
    work, table, root = _fresh_target(spark, "ingest_from_events")
    enable_parsing(spark)
    deliveries = read_upload_events(spark, folder)
    wanted, named = matched_deliveries(deliveries, read_landed_files(spark, folder), landing_bucket)
    parsed = parse_landed_files(named).persist(StorageLevel.MEMORY_AND_DISK)
    rows = loaded_rows(parsed, "path", "length", "etag")
    per_element = rows.withColumnRenamed("length", "size").join(wanted, ["path", "size", "etag"])
    out = per_element.select("message_id", "path", *FLAT_COLUMNS).checkpoint()
    tables.append_rows(spark, out.select(*FLAT_COLUMNS), DATABASE, table, root)
    statuses_of(deliveries, wanted, parsed).write.mode("overwrite").parquet(f"{work}/delivery_status")
    parsed.unpersist()
    return out


def statuses_of(deliveries: DataFrame, wanted: DataFrame, parsed: DataFrame) -> DataFrame:
    """Status per delivery: the worst status of the files it names (500 over 400 over 200).

    A created element naming no landed version counts as 500, since the file
    could not be read; a delivery naming no created object in the landing
    bucket is 200 with nothing to load.
    """
    outcomes = parsed.select("path", F.col("length").alias("size"), "etag", "status_code")
    per_element = wanted.join(outcomes, ["path", "size", "etag"], "left").select(
        "message_id", "received_at", F.coalesce("status_code", F.lit(500)).alias("status_code")
    )
    worst = per_element.groupBy("message_id", "received_at").agg(F.max("status_code").alias("status_code"))
    every = deliveries.select("message_id", "received_at").distinct()
    return every.join(worst, ["message_id", "received_at"], "left").select(
        "message_id", "received_at", F.coalesce("status_code", F.lit(200)).cast("int").alias("status_code")
    )


def delivery_status(spark: SparkSession, folder: str, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """The status code each delivered notification gets from the per-upload handler."""
    enable_parsing(spark)
    deliveries = read_upload_events(spark, folder)
    wanted, named = matched_deliveries(deliveries, read_landed_files(spark, folder), landing_bucket)
    return statuses_of(deliveries, wanted, parse_landed_files(named))
