"""Taking back the rows of uploads that were removed, or replaced at the same path.

The table must have been loaded with ``keep_origin``: each row then stores the
file version it came from. Only months that hold withdrawn rows are rewritten,
and equal rows that came from another file stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import tables
from delayscope.plans.ingest import DATABASE, VERSION, ingest
from delayscope.plans.notifications import LANDING_BUCKET, hex_order
from delayscope.schema import FLAT_SCHEMA, ORIGIN_COLUMNS
from delayscope.session import apply_job_conf, fresh_dir, fresh_name
from delayscope.sources.events import event_elements
from delayscope.sources.tables import read_landed_files, read_upload_events


def removed_paths(deliveries: DataFrame, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """Paths of the landing bucket whose latest event is a removal; of events that tie, a removal counts."""
    elements = event_elements(deliveries).where(F.col("bucket") == landing_bucket)
    removal = F.coalesce(F.col("event_name").startswith("ObjectRemoved:"), F.lit(False))
    last = elements.groupBy("path").agg(F.max(F.struct(hex_order().alias("at"), removal.alias("removed"))).alias("last"))
    return last.where("last.removed").select("path")


def withdrawn_versions(files: DataFrame, deliveries: DataFrame, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """File versions that a later version of their path replaced, or whose path was removed."""
    listed = files.select(*VERSION)
    latest = listed.groupBy("path").agg(F.max("modification_time").alias("latest"))
    gone = removed_paths(deliveries, landing_bucket).withColumn("removed", F.lit(True))
    judged = listed.join(latest, "path").join(gone, "path", "left")
    return judged.where(F.col("removed") | (F.col("modification_time") < F.col("latest"))).select(*VERSION).distinct()


def retract(spark: SparkSession, name: str, root: str, versions: DataFrame) -> list[tuple[int, int]]:
    """Removes the rows that came from the given file versions; returns the months that held some.

    A month left without rows is no longer registered. Running it again changes nothing.
    """
    apply_job_conf(spark)
    columns = tables.stored_columns(spark, name)
    if not set(ORIGIN_COLUMNS) <= set(columns):
        raise ValueError(f"{name} does not store where its rows came from; load it with keep_origin")
    withdrawn = versions.select(*[F.col(v).alias(c) for v, c in zip(VERSION, ORIGIN_COLUMNS)]).distinct().checkpoint()
    stored = spark.table(name).select(*columns)
    touched = tables.partition_keys(stored.join(withdrawn, [*ORIGIN_COLUMNS], "left_semi"))
    if not touched:
        return []
    months = spark.createDataFrame(touched, "year int, month int")
    kept = stored.join(months, ["year", "month"], "left_semi").join(withdrawn, [*ORIGIN_COLUMNS], "left_anti").select(*columns)
    left = set(tables.partition_keys(kept))
    tables.swap_partitions(spark, name, kept, sorted(left), tables.new_directory(root))
    emptied = [key for key in touched if key not in left]
    tables.note_replaced(spark, name, emptied, root)
    tables.drop_partitions(spark, name, emptied)
    return touched


def retract_withdrawn_files(spark: SparkSession, folder: str, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """The table loaded from every landed file version, after withdrawn versions were taken back."""
    files = read_landed_files(spark, folder)
    root = f"{fresh_dir(spark, 'retract_withdrawn_files')}/airport_delays"
    run = ingest(spark, files, DATABASE, fresh_name("retract_withdrawn_files"), root, keep_origin=True)
    if run.table is None:
        return spark.createDataFrame([], FLAT_SCHEMA)
    retract(spark, run.table, root, withdrawn_versions(files, read_upload_events(spark, folder), landing_bucket))
    return tables.read_table(spark, run.table)
