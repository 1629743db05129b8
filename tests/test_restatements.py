"""Restated figures replace an airport's old ones; held against a plain-Python statement of the rule."""

import collections
import datetime
import json

import duckdb
import pytest

from delayscope.plans import ingest, restatements, tables
from delayscope.schema import FLAT_COLUMNS
from delayscope.session import fresh_dir, fresh_name
from delayscope.sources.tables import table_path
from tests import brute_force

DATABASE = "airport_db"


def spelled(code):
    # Only ASCII letters and the plain space count.
    return "".join(c.upper() if c.isascii() else c for c in code.strip(" ")) if code else code


def loaded(content):
    try:
        records = brute_force.records_of(content)
    except brute_force.Bad:
        return []
    return [r for r in map(brute_force.flatten, records) if r[3] is not None and r[4] is not None]


def merged(stored, versions):
    best = {}
    for path, at, content in versions:
        for r in loaded(content):
            if spelled(r[0]):
                key = spelled(r[0]), r[3], r[4]
                best[key] = max(best.get(key, (at, path.encode())), (at, path.encode()))
    out = collections.Counter(r for r in stored if (spelled(r[0]), r[3], r[4]) not in best)
    for path, at, content in versions:
        out.update(r for r in loaded(content) if best.get((spelled(r[0]), r[3], r[4])) == (at, path.encode()))
    return out


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_merged_table(spark, request, name):
    folder = request.getfixturevalue(name)

    def read(table, columns):
        return duckdb.sql(f"SELECT {columns} FROM read_parquet('{table_path(folder, table)}')").fetchall()

    versions = [(p, t, bytes(c)) for p, t, c in read("landed_files", "path, modification_time, content")]
    want = merged(read("delay_stats", ", ".join(FLAT_COLUMNS)), versions)
    got = collections.Counter(tuple(r) for r in restatements.merge_restatements(spark, folder).collect())
    assert got == want


def upload(spark, *files):
    rows = [(path, datetime.datetime(2020, 1, day), 1, bytearray(json.dumps(records).encode())) for path, day, records in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def record(code, month, flights):
    return {"Airport": {"Code": code}, "Time": {"Year": 2010, "Month": month}, "Statistics": {"Flights": {"Total": flights}}}


def test_merging_twice_changes_nothing_and_leaves_other_months(spark):
    work = fresh_dir(spark, "merge")
    root, quarantine = f"{work}/t", f"{work}/q"
    old = upload(spark, ("old", 1, [record("A", 1, 1), record("B", 1, 2), record("A", 2, 3), record(None, 1, 4)]))
    name = ingest.ingest(spark, old, DATABASE, fresh_name("merge"), root).table
    untouched = [p for p in tables.table_files(spark, name) if "month=02" in p]
    new = upload(spark, ("a", 3, [record(" a", 1, 10), record(" a", 1, 10)]), ("b", 2, [record("A", 1, 11), record("C", 3, 12), record(" ", 4, 13)]))
    want = sorted([(" a", 1, 10), (" a", 1, 10), ("B", 1, 2), ("A", 2, 3), ("C", 3, 12), ("", 1, 4)])
    for _ in range(2):
        assert restatements.merge(spark, name, root, new, quarantine) == [(2010, 1), (2010, 3)]
        rows = spark.table(name).select("airport_code", "month", "flights_total").collect()
        assert sorted((r[0] or "", r[1], r[2]) for r in rows) == want
        aside = spark.read.parquet(quarantine).select("source_file", "flights_total").collect()
        assert [tuple(r) for r in aside] == [("b", 13)]
    assert [p for p in tables.table_files(spark, name) if "month=02" in p] == untouched
    assert [tuple(r) for r in tables.registered_keys(spark, name).orderBy("month").collect()] == [(2010, 1), (2010, 2), (2010, 3)]


def test_merging_nothing(spark):
    work = fresh_dir(spark, "merge")
    name = tables.ensure_table(spark, DATABASE, fresh_name("merge"), f"{work}/t")
    assert restatements.merge(spark, name, f"{work}/t", upload(spark, ("a", 1, [])), f"{work}/q") == []
    assert spark.table(name).count() == 0
