"""Jobs that keep the table right after loads: withdrawals, salvage, clean-up, audits; against plain-Python rules."""

import collections
import datetime
import json
import re
import urllib.parse

import duckdb
import pytest
from pyspark.sql import functions as F

from delayscope.plans import cleaning, cleanup, ingest, kpis, landing, maintenance, migration, salvage, steps, tables, withdrawals
from delayscope.schema import FLAT_COLUMNS, FLAT_SCHEMA, RECORD_GROUPS
from delayscope.session import fresh_dir, fresh_name
from delayscope.sources.tables import read_landed_files, table_path
from tests import brute_force
from tests.compare import assert_same

DATABASE = "airport_db"
BUCKET = "delaystats-landing-q7"


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{table_path(folder, name)}')").fetchall()


def landed(folder):
    return [(p, m.replace(tzinfo=None), bytes(c)) for p, m, c in table(folder, "landed_files", "path, modification_time, content")]


def flat_rows(content):
    try:
        records = brute_force.records_of(content)
    except brute_force.Bad:
        return []
    return [r for r in map(brute_force.flatten, records) if r[3] is not None and r[4] is not None]


def counted(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*(columns or FLAT_COLUMNS)).collect())


def withdrawn(folder, files):
    last = {}
    for (records,) in table(folder, "upload_events", "records"):
        for e in json.loads(records) or []:
            if e["bucket"] == BUCKET:
                path = urllib.parse.unquote_plus(e["key"])
                removal = (e["event_name"] or "").startswith("ObjectRemoved:")
                last[path] = max(last.get(path, (-1, False)), (int(e["sequencer"], 16), removal))
    newest = {}
    for path, at, _ in files:
        newest[path] = max(newest.get(path, at), at)
    return {(p, at) for p, at, _ in files if at < newest[p] or last.get(p, (0, False))[1]}


def test_withdrawn_files_are_taken_back(spark, folder):
    files = landed(folder)
    gone = withdrawn(folder, files)
    assert gone
    want = collections.Counter(r for p, at, c in files if (p, at) not in gone for r in flat_rows(c))
    assert counted(withdrawals.retract_withdrawn_files(spark, folder)) == want


def uploads(spark, *files):
    rows = [(path, datetime.datetime(2020, 1, day), len(text), bytearray(text.encode())) for path, day, text in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def record(code, month, **more):
    return {"Airport": {"Code": code}, "Time": {"Year": 2010, "Month": month}} | more


def locations(spark, name):
    return {re.sub(".*(year=.*)/[^/]*$", r"\1", p): p.rsplit("/", 1)[0] for p in tables.table_files(spark, name)}


def test_retraction_leaves_equal_rows_of_other_files_and_other_months(spark):
    root = f"{fresh_dir(spark, 'retract')}/t"
    files = uploads(
        spark, ("a", 1, json.dumps([record("A", 1), record("A", 3)])), ("b", 1, json.dumps(record("A", 1))), ("c", 1, json.dumps(record("C", 2)))
    )
    name = ingest.ingest(spark, files, DATABASE, fresh_name("retract"), root, keep_origin=True).table
    before = locations(spark, name)
    versions = files.where("path = 'a'").select("path", "modification_time")
    assert withdrawals.retract(spark, name, root, versions) == [(2010, 1), (2010, 3)]
    assert counted(spark.table(name), "airport_code", "month") == {("A", 1): 1, ("C", 2): 1}
    after = locations(spark, name)
    month = "year=2010/month=02"
    assert after[month] == before[month] and set(after) == {"year=2010/month=01", month}
    assert withdrawals.retract(spark, name, root, versions) == []
    maintenance.dedupe(spark, name, root)
    maintenance.compact(spark, name, root)
    assert counted(spark.table(name), "source_file", "month") == {("b", 1): 1, ("c", 2): 1}


def test_a_table_without_origins_cannot_be_retracted(spark):
    root = f"{fresh_dir(spark, 'plain')}/t"
    files = uploads(spark, ("a", 1, json.dumps(record("A", 1))))
    name = ingest.ingest(spark, files, DATABASE, fresh_name("plain"), root).table
    with pytest.raises(ValueError, match="keep_origin"):
        withdrawals.retract(spark, name, root, files)


def test_replaced_files_are_removed(spark, folder):
    stored = table(folder, "delay_stats", ", ".join(FLAT_COLUMNS))
    rows, distinct = collections.Counter(r[3:5] for r in stored), collections.Counter(r[3:5] for r in set(stored))
    got = maintenance.remove_replaced_files(spark, folder).collect()
    assert {(r.year, r.month) for r in got} == set(rows)
    for r in got:
        month = (r.year, r.month)
        assert r.rows_before == r.rows_after == distinct[month]
        assert (r.files_removed > 0) == (r.bytes_removed > 0) == (distinct[month] < rows[month])


def test_young_files_and_files_in_use_stay(spark):
    root = f"{fresh_dir(spark, 'keep')}/t"
    twice = uploads(spark, ("a", 1, json.dumps([record("A", 1)] * 2)))
    name = ingest.ingest(spark, twice, DATABASE, fresh_name("keep"), root).table
    assert cleanup.unreferenced_files(spark, name, root, 0).count() == 0
    maintenance.dedupe(spark, name, root)
    assert cleanup.remove_replaced(spark, name, root, retention_hours=1).count() == 0
    assert cleanup.unreferenced_files(spark, name, root, 0).count() == 1
    assert cleanup.remove_replaced(spark, name, root, retention_hours=0).count() == 1
    assert cleanup.unreferenced_files(spark, name, root, 0).count() == 0
    assert spark.table(name).count() == 1


def test_reset_discards_old_files(spark):
    root = f"{fresh_dir(spark, 'reset')}/t"
    first = uploads(spark, ("a", 1, json.dumps([record("A", 1), record("A", 2)])))
    name = ingest.ingest(spark, first, DATABASE, fresh_name("reset"), root).table
    ingest.reset_table(spark, name, root, uploads(spark, ("b", 2, json.dumps([record("B", 2), record("B", 3)]))))
    assert counted(spark.table(name), "airport_code", "month") == {("B", 2): 1, ("B", 3): 1}
    assert [tuple(r) for r in tables.registered_keys(spark, name).orderBy("month").collect()] == [(2010, 2), (2010, 3)]
    assert cleanup.unreferenced_files(spark, name, root, 0).count() == 0


def test_batch_load_writes_its_manifest(spark):
    work = fresh_dir(spark, "manifest")
    files = uploads(spark, ("a", 1, json.dumps([record("A", 1), record("A", 2)])))
    ingest.ingest(spark, files, DATABASE, fresh_name("manifest"), f"{work}/t", manifest_dir=f"{work}/manifest")
    assert counted(spark.read.parquet(f"{work}/manifest"), "year", "month") == {(2010, 1): 1, (2010, 2): 1}


def salvaged(content):
    """Good records and the number of bad pieces of a file that a load rejects."""
    content = content.removeprefix(b"\xef\xbb\xbf")
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return [], 1
    ok, value = brute_force._one_value(text)
    values, bad = ([value], 0) if ok else ([], 0)
    for line in [] if ok else re.split(r"\r\n|\r|\n", text):
        if line.strip():
            ok, value = brute_force._one_value(line)
            values, bad = (values + [value], bad) if ok else (values, bad + 1)
    good = []
    for r in [r for v in values for r in (v if isinstance(v, list) else [v])]:
        try:
            good += brute_force.records_of(json.dumps([r]).encode())
        except brute_force.Bad:
            bad += 1
    rows = [brute_force.flatten(r) for r in good]
    loaded = [r for r in rows if r[3] is not None and r[4] is not None]
    return loaded, bad + len(rows) - len(loaded)


def test_good_records_of_rejected_files_are_loaded(spark, folder):
    work, want, bad = fresh_dir(spark, "salvage"), collections.Counter(), collections.Counter()
    for path, at, content in landed(folder):
        if brute_force.outcome(content)[1] == "failed":
            rows, pieces = salvaged(content)
            want.update((path, at, *r) for r in rows)
            bad[path] += pieces
    name = fresh_name("salvage")
    got = salvage.salvage(spark, read_landed_files(spark, folder), DATABASE, name, f"{work}/t", f"{work}/quarantine")
    assert counted(got, "path", "modification_time", *FLAT_COLUMNS) == want
    assert spark.table(f"{DATABASE}.{name}").count() == want.total()
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert counted(quarantined, "path") == {(p,): n for p, n in bad.items() if n}
    assert quarantined.where("reason IS NULL OR text IS NULL AND reason NOT LIKE '%UTF-8%'").count() == 0


def test_clean_table(spark, folder):
    assert_same(cleaning.publish_clean_table(spark, folder), folder, cleaning.PUBLISH_CLEAN_TABLE_SQL)


def test_rows_set_aside_have_a_reason(spark):
    rows = [("a1 ", "X", 1), ("A1", "X", 1), ("A1", "Y", 2), ("A1", "Y", 3), ("  ", "Z", 1), ("B", "Q", 13), ("c", None, 1)]
    given = spark.createDataFrame([(c, n, None, 2010, m, None, *[None] * 18) for c, n, m in rows], FLAT_SCHEMA)
    work = fresh_dir(spark, "clean")
    name = cleaning.publish_clean(spark, given, DATABASE, fresh_name("clean"), f"{work}/t", f"{work}/aside")
    assert counted(spark.table(name), "airport_code", "airport_name", "month", "month_name") == {
        ("A1", "X", 1, "January"): 1, ("A1", "X", 2, "February"): 1, ("A1", "X", 3, "March"): 1, ("C", None, 1, "January"): 1
    }
    assert counted(spark.read.parquet(f"{work}/aside"), "airport_code", "reason") == {
        ("  ", "the row names no airport"): 1, ("B", "the month is not between 1 and 12"): 1
    }


def test_figure_revisions(spark, folder):
    arrived = collections.defaultdict(list)
    for _, at, content in landed(folder):
        for r in flat_rows(content):
            if 1 <= r[4] <= 12:
                arrived[r[3:5]].append((at.date().replace(day=1), *[r[FLAT_COLUMNS.index(c)] for c in ("flights_total", "flights_delayed")]))
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    want = set()
    for month, rows in arrived.items():
        for as_of in {r[0] for r in rows}:
            known = [r for r in rows if r[0] <= as_of]
            want.add((*month, as_of, sum(r[0] == as_of for r in rows), total([r[1] for r in known]), total([r[2] for r in known])))
    got = landing.monthly_figure_revisions(spark, folder).collect()
    assert {tuple(r)[:6] for r in got} == want and len(got) == len(want)
    for r in got:
        if r.total_flights and r.total_delayed is not None:
            assert abs(r.pct_delayed - 100 * r.total_delayed / r.total_flights) <= 0.005001
        else:
            assert r.pct_delayed is None


def test_files_with_drifting_types(spark):
    folder = fresh_dir(spark, "drifted")
    base = "'A' AS airport_code, 2010L AS year, 3L AS month"
    for i, more in enumerate(["5L AS flights_total", "CAST(6 AS DOUBLE) AS flights_total", "CAST(NULL AS STRING) AS flights_total", "7L AS other"]):
        spark.sql(f"SELECT {base}, {more}").coalesce(1).write.parquet(f"{folder}/year=2010/month=03/{i}")
    name = migration.migrate_files(spark, folder, DATABASE, fresh_name("drifted"), f"{fresh_dir(spark, 'typed')}/t")
    assert counted(spark.table(name), "year", "month", "flights_total") == {(2010, 3, 5): 1, (2010, 3, 6): 1, (2010, 3, None): 2}
    assert dict(spark.table(name).dtypes)["flights_total"] == "int"


def test_no_flights_give_a_rate_of_zero_everywhere(spark):
    given = [("A", 0, None), ("B", 0, 0), ("C", None, 1), ("D", 4, None), ("E", 4, 1)]
    flat = spark.createDataFrame(given, "airport_code string, flights_total int, flights_delayed int")
    flat = flat.select(*[F.col(f.name) if f.name in flat.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FLAT_SCHEMA])
    want = {("A", 0.0): 1, ("B", 0.0): 1, ("C", None): 1, ("D", None): 1, ("E", 25.0): 1}
    database = fresh_name("zero")
    spark.sql(f"CREATE DATABASE {database}")
    flat.write.saveAsTable(f"{database}.flat")
    stored = kpis.create_catalog_views(spark, f"{database}.flat", database)[1]
    for df in (kpis.kpi_frame(flat), spark.table(kpis.publish_views(flat, "zero_")["airport_kpi"]), spark.table(stored),
               maintenance.materialize(spark, flat, f"{database}.kpi")):
        assert counted(df, "airport_code", "pct_delayed") == want


def test_records_of_files_read_by_line(spark, folder):
    want = collections.Counter()
    for path, at, content in landed(folder):
        try:
            records = brute_force.records_of(content, "lines")
        except brute_force.Bad:
            continue
        want.update((path, at, i, json.dumps(r, sort_keys=True)) for i, r in enumerate(records))
    got = steps.read_ndjson(spark, folder).collect()
    assert collections.Counter((r.path, r.modification_time, r.record_index, json.dumps(json.loads(r.record), sort_keys=True)) for r in got) == want


def test_records_with_empty_groups(spark, folder):
    want = collections.Counter()
    for path, at, content in landed(folder):
        try:
            records = brute_force.records_of(content)
        except brute_force.Bad:
            continue
        for i, r in enumerate(records):
            groups = {keys: brute_force._get(r, keys) for keys in RECORD_GROUPS}
            empty = tuple(".".join(k) for k, g in groups.items() if not isinstance(g, dict) or not g)
            if empty:
                want[path, at, i, empty, *brute_force.flatten(r)] += 1
    got = steps.flatten_missing_groups(spark, folder).collect()
    assert collections.Counter((r.path, r.modification_time, r.record_index, tuple(r.empty_groups), *r[4:]) for r in got) == want
