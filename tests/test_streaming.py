"""The landing stream over a real folder of files equals a batch load of each path's first version."""

import collections
import os
import tempfile
import uuid

import duckdb
import pytest

from delayscope.plans import tables
from delayscope.plans.kpis import kpi_frame
from delayscope.plans.landing import late_arrivals_frame
from delayscope.plans.reports import monthly_trend_frame
from delayscope.sources.tables import table_path
from delayscope.streaming import landing as stream
from tests import brute_force


def _first_versions(folder):
    rows = duckdb.sql(
        f"SELECT path, modification_time, content FROM read_parquet('{table_path(folder, 'landed_files')}') "
        "ORDER BY modification_time, path"
    ).fetchall()
    first = {}
    for path, mtime, content in rows:
        first.setdefault(path, (path, mtime, bytes(content)))
    return sorted(first.values(), key=lambda v: (v[1], v[0]))


def _land(landing, versions):
    for path, mtime, content in versions:
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
        stamp = mtime.timestamp()
        os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module")
def streamed(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    versions = _first_versions(sf001)
    sink = stream.LandingSink("airport_db", f"s_{uuid.uuid4().hex[:8]}", f"{work}/airport_delays", f"{work}/state")
    half = len(versions) // 2
    for part in (versions[:half], versions[half:]):
        _land(landing, part)
        source = stream.read_landing_stream(spark, landing, max_files_per_trigger=7)
        stream.start_landing_stream(source, sink, f"{work}/checkpoint").awaitTermination()
    return sink, versions, landing


def _expected(versions):
    rows = []
    for path, mtime, content in versions:
        try:
            recs = brute_force.records_of(content)
        except brute_force.Bad:
            continue
        rows += [(path, mtime, r) for r in map(brute_force.flatten, recs) if r[3] is not None and r[4] is not None]
    return rows


def test_table_equals_batch_of_first_versions(spark, streamed):
    sink, versions, _ = streamed
    got = collections.Counter(tuple(r) for r in tables.read_table(spark, f"airport_db.{sink.table}").collect())
    assert got == collections.Counter(r for _, _, r in _expected(versions))


def test_one_outcome_per_path(spark, streamed):
    sink, versions, landing = streamed
    out = stream.stream_outcomes(spark, sink).collect()
    assert len(out) == len(versions)
    want = {os.path.join(landing, p): brute_force.outcome(c) for p, _m, c in versions}
    got = {r.path.removeprefix("file:"): (r.status_code, r.outcome, r.records, r.rows_loaded) for r in out}
    assert got == want


def test_incremental_trend_and_kpi_equal_batch(spark, streamed):
    sink, _, _ = streamed
    table = tables.read_table(spark, f"airport_db.{sink.table}")
    assert sorted(map(tuple, stream.stream_trend(spark, sink).collect())) == sorted(
        map(tuple, monthly_trend_frame(table).collect())
    )
    assert sorted(map(tuple, stream.stream_kpi(spark, sink).collect()), key=repr) == sorted(
        map(tuple, kpi_frame(table).collect()), key=repr
    )


def test_late_alerts_equal_batch(spark, streamed):
    sink, versions, landing = streamed
    rows = [
        (os.path.join(landing, p), m.replace(tzinfo=None), r[3], r[4]) for p, m, r in _expected(versions)
        if 1 <= r[4] <= 12
    ]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, year int, month int")
    want = sorted(tuple(r) for r in late_arrivals_frame(df).collect())
    got = sorted(
        (r.path.removeprefix("file:"), *tuple(r)[1:]) for r in stream.stream_late(spark, sink).collect()
    )
    assert [g[2:] for g in got] == [w[2:] for w in want]


def test_taken_path_lookup_reads_only_batch_buckets(spark, streamed):
    import datetime as dt

    sink, versions, landing = streamed
    batch = spark.createDataFrame(
        [("file:" + os.path.join(landing, versions[0][0]), dt.datetime(2030, 1, 1), 1, bytearray(b"{}"))],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    fresh = sink.new_files(batch)
    assert fresh.count() == 0
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        fresh.explain("formatted")
    plan = buffer.getvalue()
    import re

    # One bucket is read: the filter shows as an equality on the bucket partition column.
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (= |IN \()", plan), plan
