"""Landing-folder reports checked against plain-Python computations over the same files."""

import collections
import datetime as dt
import math
import re

import duckdb
import pytest

from delayscope.plans import landing
from delayscope.sources.tables import table_path
from tests import brute_force


def _files(folder):
    return [
        (p, m.replace(tzinfo=None), n, bytes(c))
        for p, m, n, c in duckdb.sql(
            f"SELECT path, modification_time, length, content FROM "
            f"read_parquet('{table_path(folder, 'landed_files')}')"
        ).fetchall()
    ]


def _loaded(files):
    out = []
    for p, m, _n, c in files:
        try:
            recs = brute_force.records_of(c)
        except brute_force.Bad:
            continue
        out += [(p, m, r) for r in map(brute_force.flatten, recs) if r[3] is not None and r[4] is not None]
    return out


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_daily_summary(spark, folder):
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0])
    for p, m, n, c in _files(folder):
        code, outcome, _records, rows = brute_force.outcome(c)
        w = want[m.date()]
        w[0] += 1
        w[1] += n
        w[2 + ["loaded", "empty", "no_valid_period", "failed"].index(outcome)] += 1
        w[6] += rows
    got = {r.upload_date: list(r)[1:] for r in landing.landing_daily_summary(spark, folder).collect()}
    assert got == dict(want)


def test_duplicate_uploads(spark, folder):
    groups = collections.defaultdict(list)
    for p, m, n, c in _files(folder):
        groups[c].append((m, p, n))
    want = set()
    for members in groups.values():
        if len(members) < 2:
            continue
        first_m, first_p, _ = min(members)
        same = len({p for _m, p, _n in members}) == 1
        want |= {(p, m, n, len(members), first_p, first_m, same) for m, p, n in members}
    got = {tuple(r) for r in landing.duplicate_uploads(spark, folder).collect()}
    assert got == want


def test_restated_periods(spark, folder):
    per = collections.defaultdict(lambda: [set(), 0, set()])
    for p, m, r in _loaded(_files(folder)):
        g = per[(r[0], r[1], r[3], r[4])]
        g[0].add((p, m))
        g[1] += 1
        if r[17] is not None:
            g[2].add(r[17])
    want = {(*k, len(v[0]), v[1], len(v[2])) for k, v in per.items() if len(v[0]) >= 2}
    assert {tuple(r) for r in landing.restated_periods(spark, folder).collect()} == want


def test_late_arrivals(spark, folder):
    rows = [(p, m, r[3] * 12 + r[4]) for p, m, r in _loaded(_files(folder)) if 1 <= r[4] <= 12]
    file_max = collections.defaultdict(int)
    for p, m, period in rows:
        file_max[(p, m)] = max(file_max[(p, m)], period)
    counts = collections.Counter(rows)
    want = set()
    for (p, m, period), n in counts.items():
        earlier = [v for (fp, fm), v in file_max.items() if fm < m]
        if earlier and period < max(earlier):
            want.add((p, m, (period - 1) // 12, (period - 1) % 12 + 1, n, max(earlier) - period))
    assert {tuple(r) for r in landing.late_arrivals(spark, folder).collect()} == want


def test_publication_lag(spark, folder):
    lags = collections.defaultdict(set)
    for p, m, r in _loaded(_files(folder)):
        y, mo = r[3], r[4]
        if not 1 <= mo <= 12:
            continue
        start = dt.datetime(y + (mo == 12), mo % 12 + 1, 1)
        lags[(y, mo)].add((p, m, (m - start) / dt.timedelta(days=1)))
    got = {(r.year, r.month): r for r in landing.publication_lag(spark, folder).collect()}
    assert set(got) == set(lags)
    for key, versions in lags.items():
        values = sorted(v for _p, _m, v in versions)
        r = got[key]
        assert r.files == len(values)
        assert math.isclose(r.min_lag_days, values[0], abs_tol=1e-6)
        assert math.isclose(r.max_lag_days, values[-1], abs_tol=1e-6)
        target = math.ceil(len(values) / 2)
        slack = max(1, 0.01 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r.median_lag_days, abs_tol=1e-6)]
        assert any(abs(k - target) <= slack for k in ranks)


def test_ndjson_line_errors(spark, folder):
    want = set()
    for p, m, _n, c in _files(folder):
        if c.startswith(b"\xef\xbb\xbf"):
            continue
        try:
            text = c.decode("utf-8")
        except UnicodeDecodeError:
            continue
        whole, _ = brute_force._one_value(text)
        if whole:
            continue
        for i, line in enumerate(re.split(r"\r\n|\r|\n", text), start=1):
            if line.strip() == "" or all(ch.isspace() or "\x1c" <= ch <= "\x1f" for ch in line):
                continue
            ok, v = brute_force._one_value(line)
            if not ok:
                want.add((p, m, i, "not_json", len(line)))
            elif not isinstance(v, dict):
                want.add((p, m, i, "not_object", len(line)))
    assert {tuple(r) for r in landing.ndjson_line_errors(spark, folder).collect()} == want


def test_coercion_audit(spark, folder):
    from delayscope.schema import FLAT_FIELDS

    want = {name: [0, 0, 0, 0] for name, _k, kind in FLAT_FIELDS if kind != "string"}
    for _p, _m, _n, c in _files(folder):
        try:
            recs = brute_force.records_of(c)
        except brute_force.Bad:
            continue
        for rec in recs:
            for name, keys, kind in FLAT_FIELDS:
                if kind == "string":
                    continue
                v = brute_force._get(rec, keys)
                if v is None:
                    continue
                out = brute_force.coerce_int(v, kind)
                w = want[name]
                w[0] += 1
                w[1] += out is None
                w[2] += isinstance(v, float) and v == v and abs(v) != float("inf") and v != int(v)
                w[3] += isinstance(v, str) and out is not None
    got = {r.column_name: list(r)[1:] for r in landing.coercion_audit(spark, folder).collect()}
    assert got == want


def test_delivery_status(spark, folder):
    import hashlib
    import json
    import urllib.parse

    from delayscope.plans import ingest

    versions = collections.defaultdict(list)
    for p, m, n, c in _files(folder):
        versions[(p, n, hashlib.md5(c).hexdigest())].append(c)
    events = duckdb.sql(
        f"SELECT message_id, received_at, records FROM read_parquet('{table_path(folder, 'upload_events')}')"
    ).fetchall()
    want = {}
    for mid, received, records in events:
        status = 200
        for e in json.loads(records):
            if not (e.get("event_name") or "").startswith("ObjectCreated:") or e.get("bucket") != "delaystats-landing-q7":
                continue
            key = (urllib.parse.unquote_plus(e["key"]), e.get("size"), e.get("etag"))
            code = brute_force.outcome(versions[key][0])[0] if key in versions else 500
            status = max(status, code)
        want[(mid, received.replace(tzinfo=None))] = status
    got = {(r.message_id, r.received_at): r.status_code for r in ingest.delivery_status(spark, folder).collect()}
    assert got == want


def test_ingest_from_events(spark, folder):
    import hashlib
    import json
    import urllib.parse

    from delayscope.plans import ingest

    versions = {}
    for p, m, n, c in _files(folder):
        versions.setdefault((p, n, hashlib.md5(c).hexdigest()), c)
    events = duckdb.sql(
        f"SELECT message_id, records FROM read_parquet('{table_path(folder, 'upload_events')}')"
    ).fetchall()
    want = collections.Counter()
    for mid, records in events:
        for e in json.loads(records):
            if not (e.get("event_name") or "").startswith("ObjectCreated:") or e.get("bucket") != "delaystats-landing-q7":
                continue
            path = urllib.parse.unquote_plus(e["key"])
            content = versions.get((path, e.get("size"), e.get("etag")))
            if content is None:
                continue
            for _p, _m, row in _loaded([(path, None, 0, content)]):
                want[(mid, path, *row)] += 1
    got = collections.Counter(tuple(r) for r in ingest.ingest_from_events(spark, folder).collect())
    assert got == want


def test_line_outcomes_match_rules(spark, folder):
    from delayscope.sources.lines import judge_lines, line_file_outcomes, lines_of_files
    from delayscope.sources.tables import read_landed_files

    got = {(r.path, r.modification_time): tuple(r)[2:]
           for r in line_file_outcomes(judge_lines(lines_of_files(read_landed_files(spark, folder)))).collect()}
    want = {(p, m): brute_force.outcome(c, layout="lines") for p, m, _n, c in _files(folder)}
    assert got == want


def test_folder_backfill_reads_lines_with_text_source(spark, sf001):
    import os
    import tempfile
    import uuid

    from delayscope.plans import ingest
    from delayscope.session import fresh_dir

    landing = tempfile.mkdtemp(prefix="backfill-")
    chosen = {}
    for p, _m, _n, c in _files(sf001):
        if p.lower().endswith((".ndjson", ".jsonl", ".json")):
            chosen[p] = c
    # A made-up export with CR line ends, a blank line and an upper-case extension, plus one bad file.
    chosen["raw/extra/upper.NDJSON"] = b'{"Time":{"Year":2004,"Month":2}}\r\r{"Time":{"Year":2004,"Month":3}}\r'
    chosen["raw/extra/bad.jsonl"] = b'{"Time":{"Year":2004,"Month":2}}\n{oops\n'
    for p, c in chosen.items():
        target = os.path.join(landing, p)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(c)
    work = fresh_dir(spark, "backfill-folder")
    got = collections.Counter(tuple(r) for r in ingest.backfill_folder(
        spark, landing, "airport_db", f"b_{uuid.uuid4().hex[:8]}", f"{work}/t", f"{work}/outcomes").collect())
    want = collections.Counter()
    for p, c in chosen.items():
        if not p.lower().endswith((".ndjson", ".jsonl")) or not c:
            continue
        try:
            recs = brute_force.records_of(c, layout="lines")
        except brute_force.Bad:
            continue
        want.update(r for r in map(brute_force.flatten, recs) if r[3] is not None and r[4] is not None)
    assert got == want
