"""Loads, de-duplication, compaction and reloads of the same months, one after the other."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from delayscope.operators.components import connected_components
from delayscope.plans import forecast, ingest, maintenance, tables
from delayscope.schema import FLAT_COLUMNS, FLAT_SCHEMA
from delayscope.session import fresh_dir, fresh_name
from delayscope.sources.landed import enable_parsing, file_outcomes_frame, parse_landed_files
from delayscope.sources.lines import lines_of_files, load_lines

DATABASE = "airport_db"


def rows(spark, *names, month=1, delayed=None):
    given = [{"airport_code": n, "year": 2010, "month": month, "flights_delayed": delayed} for n in names]
    return spark.createDataFrame([tuple(g.get(c) for c in FLAT_COLUMNS) for g in given], FLAT_SCHEMA)


def codes(spark, name):
    return sorted(r.airport_code for r in spark.table(name).select("airport_code").collect())


@pytest.mark.parametrize("rewrite", ["dedupe", "compact"])
def test_load_after_rewrite_keeps_the_rewritten_rows(spark, rewrite):
    table, root = fresh_name("rewritten"), f"{fresh_dir(spark, 'rewritten')}/t"
    name = tables.append_rows(spark, rows(spark, "A", "A", "B"), DATABASE, table, root).name
    tables.append_rows(spark, rows(spark, "B"), DATABASE, table, root)
    if rewrite == "dedupe":
        maintenance.dedupe(spark, name, root)
        assert codes(spark, name) == ["A", "B"]
    else:
        maintenance.compact(spark, name, root)
        assert codes(spark, name) == ["A", "A", "B", "B"]
    held = codes(spark, name)
    added = tables.append_rows(spark, rows(spark, "C"), DATABASE, table, root)
    assert codes(spark, name) == held + ["C"]
    assert added.manifest.count() == 1

    record = {"Airport": {"Code": "Z"}, "Time": {"Year": 2010, "Month": 1}}
    ingest.reload_months(spark, name, root, files(spark, json.dumps([record]).encode()))
    tables.append_rows(spark, rows(spark, "Q", month=2), DATABASE, table, root)
    assert codes(spark, name) == ["Q", "Z"]


def files(spark, *contents):
    at = datetime.datetime(2020, 1, 1)
    listed = [(f"raw/f{i}.ndjson", at, len(c), bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(listed, "path string, modification_time timestamp, length long, content binary")


def test_array_above_the_variant_size_limit(spark):
    """A variant holds 128 MB at most; the array is larger, its records are not."""
    enable_parsing(spark)
    record = F.concat(F.lit('{"Airport":{"Code":"A"},"Time":{"Year":2010,"Month":1},"note":"'), F.repeat(F.col("id").cast("string"), 14_000_000), F.lit('"}'))
    text = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 10), ","), F.lit("]"))
    big = spark.range(1).select(
        F.lit("raw/big.json").alias("path"), F.lit("2020-01-01").cast("timestamp").alias("modification_time"), text.cast("binary").alias("content")
    )
    found = file_outcomes_frame(parse_landed_files(big.withColumn("length", F.lit(1)))).first()
    assert (found.outcome, found.records) == ("loaded", 10)


def test_line_files_with_bad_bytes_fail(spark):
    enable_parsing(spark)
    good = b'{"Airport":{"Code":"A"},"Time":{"Year":2010,"Month":1}}\n'
    bad = good.replace(b'"A"', b'"A\xe9"')  # a Latin-1 byte, corrupted for this test
    outcomes, loaded = load_lines(lines_of_files(files(spark, good, bad)))
    assert {r.path: r.outcome for r in outcomes.collect()} == {"raw/f0.ndjson": "loaded", "raw/f1.ndjson": "failed"}
    assert loaded.count() == 1


def test_planning_starts_no_job(spark):
    enable_parsing(spark)
    given = files(spark, b"[]").repartition(3)
    spark.sparkContext.setJobGroup("planning", "")
    parse_landed_files(given)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == []


def test_forecast_of_a_line_and_of_a_short_history(spark):
    flat = rows(spark, "S", month=3, delayed=40)
    for month in range(1, 13):
        flat = flat.union(rows(spark, "L", month=month, delayed=100))
    got = {(r.airport_code, r.horizon): r.forecast_delayed for r in forecast.forecast_frame(flat).collect()}
    assert got == {("S", h): 40.0 for h in (1, 2, 3)} | {("L", h): 100.0 for h in (1, 2, 3)}


def test_components_of_a_long_chain(spark):
    chain = [(i * 7919 % 301, (i + 1) * 7919 % 301) for i in range(300)]
    edges = spark.createDataFrame([*chain, (900, 901)], "src long, dst long")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {n: 0 for n in range(301)} | {900: 900, 901: 900}
