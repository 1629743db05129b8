"""Continuous ingestion of the landing folder with Structured Streaming.

The stream reads landed file rows ``(path, modification_time, length, content)``
(``read_landing_stream`` gives them from a folder with the binary-file
source) and hands each micro-batch to ``LandingSink``, which:

1. keeps, per path, only its earliest version and drops paths already taken
   by an earlier micro-batch;
2. parses and classifies the files once, appends the loaded rows to the
   partitioned table and registers the months they touch;
3. writes one outcome row per path, the batch's sums for the monthly trend and
   the KPI, and late-arrival alerts: files carrying months older than the
   newest month loaded from strictly earlier files;
4. records the paths it took.

A batch that fails runs again from the start, so every step can be repeated.
What a batch writes beside the table has a folder of its own, which a repeated
batch overwrites; readers add up the sums of all batches. Before it appends
rows, a batch notes the data files of the months it touches, and a repeated
batch takes out of them what its failed attempt left.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from delayscope.functions.periods import period_index
from delayscope.operators.prefix import max_before
from delayscope.plans import tables
from delayscope.functions.ratios import kpi_pct, per_unit
from delayscope.plans.kpis import KPI_MEASURES
from delayscope.operators.aggregate import AIRPORT_MONTH, PERIOD, grouped_sums
from delayscope.session import apply_job_conf, shared_root
from delayscope.sources.landed import enable_parsing, file_outcomes_frame, loaded_rows, parse_landed_files

VERSION = ["path", "modification_time"]
LANDED_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


TAKEN_BUCKETS = 256


def path_bucket():
    """Hash bucket of a path, the first partition key of the taken-path table."""
    return F.pmod(F.xxhash64("path"), F.lit(TAKEN_BUCKETS)).cast("int")


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed files as a stream, oldest first, from a landing folder."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
    )
    return stream.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


@dataclass
class LandingSink:
    """The micro-batch handler and the locations of everything it maintains."""

    database: str
    table: str
    root: str
    state_dir: str
    outputs: set[str] = field(default_factory=lambda: {"outcomes", "trend", "kpi", "late"})

    @property
    def seen_dir(self) -> str:
        return f"{self.state_dir}/taken_paths"

    @property
    def outcomes_dir(self) -> str:
        return f"{self.state_dir}/file_outcomes"

    @property
    def trend_dir(self) -> str:
        return f"{self.state_dir}/monthly_trend"

    @property
    def kpi_dir(self) -> str:
        return f"{self.state_dir}/airport_kpi"

    @property
    def late_dir(self) -> str:
        return f"{self.state_dir}/late_arrivals"

    @property
    def horizon_dir(self) -> str:
        return f"{self.state_dir}/loaded_horizon"

    def _read_or_none(self, spark: SparkSession, path: str, schema: str) -> DataFrame | None:
        """The table at ``path``, or None before its first write."""
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def after_reset(self, state_dir: str) -> LandingSink:
        """The sink to go on with after the table was reset: the same table, with nothing taken or summed yet."""
        return replace(self, state_dir=state_dir)

    def _write(self, rows: DataFrame, folder: str, batch_id: int) -> None:
        """Writes a batch's rows into its own folder, in place of those of a failed attempt."""
        rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    def new_files(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Earliest version of each path in the batch, minus paths taken by earlier batches.

        The taken-path table is partitioned by a hash bucket of the path, and
        only the buckets of the batch's own paths are read (at most
        ``TAKEN_BUCKETS`` numbers reach the driver).
        """
        spark = batch.sparkSession
        first = batch.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
        files = batch.join(first, VERSION, "left_semi")
        seen = self._read_or_none(spark, self.seen_dir, "path string, bucket int, batch_id bigint")
        if seen is not None:
            buckets = [r[0] for r in first.select(path_bucket()).distinct().collect()]
            taken = seen.where(F.col("bucket").isin(buckets))
            if batch_id is not None:
                taken = taken.where(F.col("batch_id") < batch_id)
            files = files.join(taken.select("path"), "path", "left_anti")
        return files

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        enable_parsing(spark)
        apply_job_conf(spark)
        shared_root(spark)
        parsed = parse_landed_files(self.new_files(batch, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        rows = loaded_rows(parsed, *VERSION).persist(StorageLevel.MEMORY_AND_DISK)
        self._load(spark, rows.drop(*VERSION), batch_id)
        if "outcomes" in self.outputs:
            self._write(file_outcomes_frame(parsed), self.outcomes_dir, batch_id)
        if "trend" in self.outputs:
            self._write(grouped_sums(rows, PERIOD, TREND_MEASURES), self.trend_dir, batch_id)
        if "kpi" in self.outputs:
            self._write(grouped_sums(rows, AIRPORT_MONTH, KPI_MEASURES), self.kpi_dir, batch_id)
        if "late" in self.outputs:
            self._late_arrivals(spark, rows, batch_id)
        taken = parsed.select("path", path_bucket().alias("bucket"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        taken.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(self.seen_dir)
        rows.unpersist()
        parsed.unpersist()

    def _load(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Appends the batch's rows to the table, once however often the batch is repeated."""
        keys = tables.partition_keys(rows)
        if not keys:
            return
        name = tables.ensure_table(spark, self.database, self.table, self.root)
        tables.register_partitions(spark, name, self.root, keys)
        known_dir = f"{self.state_dir}/files_before/batch_id={batch_id}"
        known = self._read_or_none(spark, known_dir, "file string")
        if known is None or known.isEmpty():
            # The empty name tells a finished list without files from one that was never finished.
            files = tables.months_of(spark, name, keys).select("file").distinct()
            files.union(spark.createDataFrame([("",)], "file string")).coalesce(1).write.mode("overwrite").parquet(known_dir)
        else:
            tables.undo_append(spark, name, self.root, keys, rows, known_dir)
        tables.insert_rows(rows, name)

    def _late_arrivals(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        months = rows.where(F.col("month").between(1, 12)).select(*VERSION, "year", "month")
        per_month = months.groupBy(*VERSION, "year", "month").agg(F.count(F.lit(1)).alias("late_rows"))
        per_month = per_month.withColumn("period", period_index()).persist(StorageLevel.MEMORY_AND_DISK)
        loaded = per_month.groupBy(*VERSION).agg(F.max("period").alias("newest"))
        earlier = self._read_or_none(
            spark, self.horizon_dir, "period int, modification_time timestamp, batch_id bigint"
        )
        if earlier is not None:
            # When each month was first loaded by earlier batches: one row a month.
            firsts = earlier.where(F.col("batch_id") < batch_id).groupBy("period").agg(
                F.min("modification_time").alias("modification_time")
            )
            loaded = loaded.union(firsts.select(F.lit(None).cast("string"), "modification_time", "period"))
        horizon = max_before(loaded, "modification_time", "newest", "horizon").select(*VERSION, "horizon")
        late = per_month.join(horizon, VERSION).where(F.col("period") < F.col("horizon"))
        alerts = late.select(
            *VERSION, "year", "month", F.col("late_rows").cast("bigint"),
            (F.col("horizon") - F.col("period")).cast("int").alias("months_behind"),
        )
        self._write(alerts, self.late_dir, batch_id)
        firsts = per_month.groupBy(F.col("period").cast("int").alias("period")).agg(
            F.min("modification_time").alias("modification_time")
        )
        self._write(firsts, self.horizon_dir, batch_id)
        per_month.unpersist()


TREND_MEASURES = {"total_flights": "flights_total", "total_delays": "flights_delayed", "total_delay_minutes": "minutes_total"}


def start_landing_stream(
    source: DataFrame, sink: LandingSink, checkpoint_dir: str, available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the ingestion stream; with ``available_now`` it processes what has landed, then stops."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_outcomes(spark: SparkSession, sink: LandingSink) -> DataFrame:
    return spark.read.parquet(sink.outcomes_dir).select(
        "path", "modification_time", "status_code", "outcome", "records", "rows_loaded"
    )


def stream_trend(spark: SparkSession, sink: LandingSink) -> DataFrame:
    sums = grouped_sums(spark.read.parquet(sink.trend_dir), PERIOD, {m: m for m in TREND_MEASURES})
    return sums.select("year", "month", "total_flights", "total_delays", "total_delay_minutes")


def stream_kpi(spark: SparkSession, sink: LandingSink) -> DataFrame:
    sums = grouped_sums(spark.read.parquet(sink.kpi_dir), AIRPORT_MONTH, {m: m for m in KPI_MEASURES})
    return sums.select(
        "airport_code", "airport_name", "year", "month", "total_flights", "total_delayed", "total_cancelled",
        "total_delay_minutes", kpi_pct("total_delayed", "total_flights").alias("pct_delayed"),
        per_unit("total_delay_minutes", "total_delayed").alias("avg_minutes_per_delayed_flight"),
    )


def stream_late(spark: SparkSession, sink: LandingSink) -> DataFrame:
    schema = "path string, modification_time timestamp, year int, month int, late_rows bigint, months_behind int"
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(sink.late_dir).drop("batch_id")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
