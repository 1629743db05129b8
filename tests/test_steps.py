"""Single steps of the load, checked against the plain-Python rules."""

import collections
import json

import duckdb
import pytest

from delayscope.plans import steps
from delayscope.sources.tables import table_path
from tests import brute_force


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _files(folder):
    return [
        (p, m.replace(tzinfo=None), bytes(c))
        for p, m, c in duckdb.sql(
            f"SELECT path, modification_time, content FROM read_parquet('{table_path(folder, 'landed_files')}')"
        ).fetchall()
    ]


def _layout(content):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    ok, doc = brute_force._one_value(text)
    if not ok:
        return "lines"
    return "array" if isinstance(doc, list) else "object" if isinstance(doc, dict) else "scalar"


def test_records_by_layout(spark, folder):
    want = collections.Counter()
    for p, m, c in _files(folder):
        try:
            recs = brute_force.records_of(c)
        except brute_force.Bad:
            continue
        want.update((_layout(c), p, m, i, json.dumps(r, sort_keys=True)) for i, r in enumerate(recs))
    got = collections.Counter(
        (r.layout, r.path, r.modification_time, r.record_index, json.dumps(json.loads(r.record), sort_keys=True))
        for r in steps.read_json_auto(spark, folder).collect()
    )
    assert got == want
    assert steps.read_json_array(spark, folder).count() == sum(v for k, v in want.items() if k[0] == "array")


def test_dropped_records_are_those_without_period(spark, folder):
    want = 0
    for _p, _m, c in _files(folder):
        try:
            recs = brute_force.records_of(c)
        except brute_force.Bad:
            continue
        want += sum(1 for r in map(brute_force.flatten, recs) if r[3] is None or r[4] is None)
    assert steps.drop_unpartitionable(spark, folder).count() == want


def test_files_of_all_layouts_are_parsed_in_one_pass(spark, sf001):
    plan = steps.read_json_auto(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Union" not in plan
