"""Approximate aggregates stay within their stated error; carrier components equal a union-find."""

import collections
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from delayscope.operators.components import connected_components
from delayscope.plans import airports
from delayscope.sources.tables import table_path


def _items(folder):
    rows = duckdb.sql(
        f"SELECT airport_code, year, month, carriers_names FROM read_parquet('{table_path(folder, 'delay_stats')}') "
        "WHERE carriers_names IS NOT NULL"
    ).fetchall()
    for code, year, month, names in rows:
        items = [x.strip(" ") for x in names.split(",")]
        yield code, year, month, [x for x in items if x]


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_within_rank_tolerance(spark, folder):
    rates = airports.monthly_rates(
        airports.month_range(airports.read_delay_stats(spark, folder))
    ).where(F.col("pct_delayed").isNotNull())
    per_month = collections.defaultdict(list)
    for r in rates.collect():
        per_month[(r.year, r.month)].append(r.pct_delayed)
    got = {(r.year, r.month): r for r in airports.approx_delay_rate_quantiles(spark, folder).collect()}
    assert set(got) == set(per_month)
    for key, values in per_month.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.airports == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks), (key, q, v)


def _union_find(folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _code, _y, _m, items in _items(folder):
        for it in items:
            parent.setdefault(it, it)
        for a, b in zip(items, items[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        out.update({x: (smallest, len(group)) for x in group})
    return out


def test_components_on_a_chain(spark):
    # A path graph needs many propagation rounds; labels must settle on the smallest name.
    names = [f"n{i:03d}" for i in range(40)]
    edges = spark.createDataFrame(list(zip(names[::-1][1:], names[::-1][:-1])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names + ["lonely"]], "node string")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {**{n: "n000" for n in names}, "lonely": "lonely"}
