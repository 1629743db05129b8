"""Table jobs: batch ingest, manifest, reload, reset, de-duplication, compaction, repair, materialisation."""

import collections
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from delayscope.plans import ingest, maintenance, tables
from delayscope.plans.kpis import kpi_frame
from delayscope.schema import FLAT_COLUMNS
from delayscope.session import fresh_dir
from delayscope.sources.tables import read_delay_stats, read_landed_files, table_path
from tests import brute_force


def _landed(folder):
    return duckdb.sql(
        f"SELECT path, modification_time, content FROM read_parquet('{table_path(folder, 'landed_files')}')"
    ).fetchall()


def _expected_rows(files):
    rows = []
    for _path, _mtime, content in files:
        try:
            recs = brute_force.records_of(bytes(content))
        except brute_force.Bad:
            continue
        rows += [r for r in map(brute_force.flatten, recs) if r[3] is not None and r[4] is not None]
    return collections.Counter(rows)


def _rows(df):
    return collections.Counter(tuple(r) for r in df.select(*FLAT_COLUMNS).collect())


@pytest.fixture()
def target(spark):
    work = fresh_dir(spark, "test")
    return work, f"t_{uuid.uuid4().hex[:8]}", f"{work}/airport_delays"


def test_ingest_twice_doubles_rows_keeps_partitions(spark, sf001, target):
    work, table, root = target
    files = read_landed_files(spark, sf001)
    run = ingest.ingest(spark, files, "airport_db", table, root, outcome_dir=f"{work}/outcomes")
    want = _expected_rows(_landed(sf001))
    assert _rows(tables.read_table(spark, run.table)) == want
    parts = [r.partition for r in spark.sql(f"SHOW PARTITIONS {run.table}").collect()]
    months = {(r[3], r[4]) for r in want}
    assert sorted(parts) == sorted(f"year={y}/month={m}" for y, m in months)
    assert os.path.isdir(os.path.join(root, "year=2003", "month=06")) or not any(m == (2003, 6) for m in months)
    written = run.manifest.collect()
    assert written and all(r.path.endswith(".snappy.parquet") for r in written)
    assert {(r.year, r.month) for r in written} == months
    assert spark.read.parquet(f"{work}/outcomes").count() == files.count()

    again = ingest.ingest(spark, files, "airport_db", table, root)
    doubled = _rows(tables.read_table(spark, again.table))
    assert doubled == collections.Counter({k: 2 * v for k, v in want.items()})
    assert sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {run.table}").collect()) == sorted(parts)
    new_files = {r.path for r in again.manifest.collect()}
    assert new_files and not (new_files & {r.path for r in written})


def test_ingest_manifest_directories(spark, sf001):
    out = ingest.ingest_manifest(spark, sf001).collect()
    want = _expected_rows(_landed(sf001))
    per_month = collections.Counter()
    for row, n in want.items():
        per_month[(row[3], row[4])] += n
    assert {(r.year, r.month): r.rows_written for r in out} == dict(per_month)
    assert all(r.directory == f"year={r.year:04d}/month={r.month:02d}" and r.files_written >= 1 for r in out)


def test_reset_and_reload_keeps_latest_versions_once(spark, sf001):
    files = _landed(sf001)
    latest = {}
    for path, mtime, content in files:
        if path not in latest or mtime > latest[path][1]:
            latest[path] = (path, mtime, content)
    assert _rows(ingest.reset_and_reload(spark, sf001)) == _expected_rows(latest.values())


def test_reload_partitions_replaces_only_new_months(spark, sf001):
    files = _landed(sf001)
    latest = {}
    for path, mtime, content in files:
        if path not in latest or mtime > latest[path][1]:
            latest[path] = (path, mtime, content)
    new = _expected_rows(latest.values())
    months = {(r[3], r[4]) for r in new}
    kept = collections.Counter(
        r for r in (tuple(x) for x in read_delay_stats(spark, sf001).collect()) if (r[3], r[4]) not in months
    )
    assert _rows(ingest.reload_partitions(spark, sf001)) == kept + new


def test_backfill_reads_line_files_only(spark, sf001):
    files = [f for f in _landed(sf001) if f[0].lower().endswith((".ndjson", ".jsonl"))]
    want = collections.Counter()
    for _p, _m, content in files:
        try:
            recs = brute_force.records_of(bytes(content), layout="lines")
        except brute_force.Bad:
            continue
        want.update(r for r in map(brute_force.flatten, recs) if r[3] is not None and r[4] is not None)
    assert _rows(ingest.backfill_ndjson(spark, sf001)) == want


def test_dedupe_and_compact(spark, odd):
    stored = _rows(read_delay_stats(spark, odd))
    assert _rows(maintenance.dedupe_table(spark, odd)) == collections.Counter(set(stored))
    assert _rows(maintenance.compact_partitions(spark, odd)) == stored


def test_compact_reduces_files_and_keeps_registrations(spark, odd, target):
    work, table, root = target
    name = ingest.load_existing(spark, read_delay_stats(spark, odd).repartition(6), "airport_db", table, root)
    before_parts = sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    before = collections.Counter((r.year, r.month) for r in tables.manifest_frame(
        spark, tables.table_files(spark, name)).collect())
    maintenance.compact(spark, name, root)
    after = collections.Counter((r.year, r.month) for r in tables.manifest_frame(
        spark, tables.table_files(spark, name)).collect())
    assert all(after[k] <= before[k] for k in before) and max(after.values()) == 1
    assert sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()) == before_parts


def test_file_stats_match_listing_and_compaction(spark, odd, target):
    work, table, root = target
    name = ingest.load_existing(spark, read_delay_stats(spark, odd).repartition(5), "airport_db", table, root)
    files = tables.table_files(spark, name)
    listed = collections.Counter((r.year, r.month) for r in tables.manifest_frame(spark, files).collect())
    sizes = collections.Counter()
    for r in tables.manifest_frame(spark, files).collect():
        sizes[(r.year, r.month)] += os.path.getsize(r.path.removeprefix("file:"))
    rows = collections.Counter((r.year, r.month) for r in spark.table(name).select("year", "month").collect())
    stats = {(r.year, r.month): (r.data_files, r.bytes, r.rows) for r in tables.file_stats(spark, name).collect()}
    registered = {(r.year, r.month) for r in tables.registered_keys(spark, name).collect()}
    assert set(stats) == registered
    assert stats == {k: (listed[k], sizes[k], rows[k]) for k in registered}
    maintenance.compact(spark, name, root)
    after = {(r.year, r.month): (r.data_files, r.rows) for r in tables.file_stats(spark, name).collect()}
    assert after == {k: (1 if rows[k] else 0, rows[k]) for k in registered}


def test_compact_to_target_size_keeps_rows_and_never_adds_files(spark, sf001, target):
    work, table, root = target
    name = ingest.load_existing(spark, read_delay_stats(spark, sf001).repartition(6), "airport_db", table, root)
    before = {(r.year, r.month): r for r in tables.file_stats(spark, name).collect()}
    stored = _rows(tables.read_table(spark, name))
    target_bytes = max(r.bytes for r in before.values()) // 3
    rewritten = maintenance.compact(spark, name, root, target_bytes=target_bytes)
    want = {k: max(1, min(r.data_files, -(-r.bytes // target_bytes))) for k, r in before.items()}
    assert sorted(rewritten) == sorted(k for k, r in before.items() if r.data_files > want[k])
    after = {(r.year, r.month): r for r in tables.file_stats(spark, name).collect()}
    assert set(after) == set(before)
    assert all(1 <= after[k].data_files <= want[k] for k in rewritten)
    assert all(after[k].data_files == before[k].data_files for k in before if k not in rewritten)
    assert _rows(tables.read_table(spark, name)) == stored


def test_repair_registers_missing_months_once(spark, sf001):
    listed = maintenance.repair_partitions(spark, sf001).collect()
    assert listed and all(r.location == f"warehouse/airport_delays/year={r.year:04d}/month={r.month:02d}/"
                          for r in listed)


def test_materialized_kpi_is_a_snapshot(spark, sf001, target):
    work, table, root = target
    name = ingest.load_existing(spark, read_delay_stats(spark, sf001), "airport_db", table, root)
    stored = maintenance.materialize(spark, spark.table(name), f"airport_db.kpi_{uuid.uuid4().hex[:8]}")
    first = sorted(map(tuple, stored.collect()), key=repr)
    assert first == sorted(map(tuple, kpi_frame(read_delay_stats(spark, sf001)).collect()), key=repr)
    tables.append_rows(spark, read_delay_stats(spark, sf001).where(F.col("year") == 2003), "airport_db", table, root)
    assert sorted(map(tuple, stored.collect()), key=repr) == first
    view = kpi_frame(spark.table(name)).where("year = 2003").agg(F.sum("total_flights")).first()[0]
    base = kpi_frame(read_delay_stats(spark, sf001)).where("year = 2003").agg(F.sum("total_flights")).first()[0]
    assert view == 2 * base
