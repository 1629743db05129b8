"""Properties: the three file layouts give the same rows, and nesting then flattening returns the input."""

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from delayscope.schema import FLAT_FIELDS
from delayscope.sources.landed import enable_parsing, flatten_records, parse_landed_files

INT_BOUNDS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _leaf(kind):
    if kind == "string":
        return st.none() | st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
    lo, hi = INT_BOUNDS[kind]
    return st.none() | st.integers(min_value=lo, max_value=hi)


ROW = st.fixed_dictionaries({name: _leaf(kind) for name, _keys, kind in FLAT_FIELDS})


def _nest(row):
    record = {}
    for name, keys, _kind in FLAT_FIELDS:
        value = row[name]
        if value is None:
            continue
        node = record
        for k in keys[:-1]:
            node = node.setdefault(k, {})
        node[keys[-1]] = value
    return record


def _files(rows):
    records = [_nest(r) for r in rows]
    compact = json.dumps(records, separators=(",", ":"), ensure_ascii=False)
    pretty = json.dumps(records, indent=2)
    lines = "\r\n".join(json.dumps(r) for r in records) + "\n\n"
    singles = [json.dumps(r, indent=4) for r in records]
    out = {"array": [compact.encode()], "pretty": [pretty.encode()], "lines": [lines.encode()],
           "objects": [s.encode() for s in singles]}
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=6))
def test_layouts_round_trip(spark, rows):
    enable_parsing(spark)
    t = dt.datetime(2020, 1, 1)
    data = []
    for layout, contents in _files(rows).items():
        data += [(f"{layout}/{i}", t, len(c), bytearray(c)) for i, c in enumerate(contents)]
    files = spark.createDataFrame(data, "path string, modification_time timestamp, length bigint, content binary")
    flat = flatten_records(parse_landed_files(files), "path").collect()
    names = [n for n, _k, _t in FLAT_FIELDS]
    by_layout = collections.defaultdict(collections.Counter)
    for r in flat:
        by_layout[r.path.split("/")[0]][tuple(r[n] for n in names)] += 1
    want = collections.Counter(tuple(row[n] for n in names) for row in rows)
    assert set(by_layout) == {"array", "pretty", "lines", "objects"}
    for layout, got in by_layout.items():
        assert got == want, layout
