"""The building steps of the load and the reports, each as a job over the stored tables.

These expose single steps for inspection: the records each file layout yields,
records the load drops or reads with empty groups, the stored rows a period or
list filter keeps, and the partitions a load registers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.plans import kpis, tables
from delayscope.plans.ingest import DATABASE, ingest, load_existing
from delayscope.plans.landing import VERSION, parsed_landing
from delayscope.schema import RECORD_GROUPS, json_path
from delayscope.session import fresh_dir, fresh_name
from delayscope.sources.landed import exploded_records, flatten_record, records_in_layout
from delayscope.sources.tables import read_delay_stats, read_landed_files


def read_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Records of files whose whole text is one JSON array: one per element."""
    return records_in_layout(parsed_landing(spark, folder), "array", *VERSION)


def read_json_object(spark: SparkSession, folder: str) -> DataFrame:
    """Records of files whose whole text is one JSON object."""
    return records_in_layout(parsed_landing(spark, folder), "object", *VERSION)


def read_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every file read line by line, whatever its name or layout."""
    return records_in_layout(parsed_landing(spark, folder, layout="lines"), "lines", *VERSION)


def read_json_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every file that loads, with the layout detected for it."""
    found = records_in_layout(parsed_landing(spark, folder), None, *VERSION, "layout")
    return found.select(*VERSION, "record_index", "record", "layout")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The partitioned table read by name: the rows of the months its catalog entry lists."""
    root = f"{fresh_dir(spark, 'scan_table')}/airport_delays"
    name = load_existing(spark, read_delay_stats(spark, folder), DATABASE, fresh_name("scan_table"), root)
    return tables.read_table(spark, name)


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes both KPI views over the stored table and reads them: each summary row with its KPI rate."""
    names = kpis.publish_views(read_delay_stats(spark, folder))
    keys = " AND ".join(f"s.{c} <=> k.{c}" for c in ("airport_code", "airport_name", "year", "month"))
    return spark.sql(
        f"SELECT s.*, k.pct_delayed AS kpi_pct_delayed FROM {names['airport_monthly_summary']} s JOIN {names['airport_kpi']} k ON {keys}"
    )


def _empty_group(record, keys) -> F.Column:
    g = F.try_variant_get(record, json_path(keys), "variant")
    k = F.schema_of_variant(g)
    # An object without keys has the schema OBJECT<>.
    return g.isNull() | F.is_variant_null(g) | ~k.startswith("OBJECT") | (k == "OBJECT<>")


def flatten_missing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened records of loading files where some group is missing, null or empty, with those groups named."""
    rows = exploded_records(parsed_landing(spark, folder), *VERSION)
    names = F.array(*[F.when(_empty_group(F.col("record"), keys), F.lit(".".join(keys))) for keys in RECORD_GROUPS])
    flagged = rows.select(
        *VERSION, "record_index", F.array_compact(names).alias("empty_groups"), *flatten_record(F.col("record"))
    )
    return flagged.where(F.size("empty_groups") > 0)


def drop_unpartitionable(spark: SparkSession, folder: str) -> DataFrame:
    """Records of loading files that the load drops because year or month is NULL after coercion."""
    rows = exploded_records(parsed_landing(spark, folder), *VERSION)
    flat = rows.select(*VERSION, "record_index", *flatten_record(F.col("record")))
    return flat.where(F.col("year").isNull() | F.col("month").isNull())


def filter_period(spark: SparkSession, folder: str, year: int = 2003, month: int | None = 6) -> DataFrame:
    """Stored rows of one year, or one year and month; the equality reaches the scan."""
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    return read_delay_stats(spark, folder).where(cond)


def filter_not_null(spark: SparkSession, folder: str, column: str = "carriers_names") -> DataFrame:
    """Stored rows whose column is not NULL; the empty string passes."""
    return read_delay_stats(spark, folder).where(F.col(column).isNotNull())


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The airport, period and carrier list of rows that have a list, as the carrier report starts."""
    return filter_not_null(spark, folder).select("airport_code", "airport_name", "year", "month", "carriers_names")


def register_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed files into a new table and lists the partitions registered, as integers."""
    work = fresh_dir(spark, "register_partitions")
    run = ingest(spark, read_landed_files(spark, folder), DATABASE, fresh_name("register_partitions"),
                 f"{work}/airport_delays")
    if run.table is None:
        return spark.createDataFrame([], "year int, month int")
    return tables.registered_keys(spark, run.table).orderBy("year", "month")


def write_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed files into an empty table and lists every data file written, per partition."""
    work = fresh_dir(spark, "write_manifest")
    run = ingest(spark, read_landed_files(spark, folder), DATABASE, fresh_name("write_manifest"),
                 f"{work}/airport_delays")
    if run.manifest is None:
        return spark.createDataFrame([], "year int, month int, directory string, file string")
    return run.manifest.select(
        "year", "month", "directory", F.regexp_extract("path", r"([^/]+)$", 1).alias("file")
    ).orderBy("year", "month", "file")


