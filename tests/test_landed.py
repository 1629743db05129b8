"""File layouts, outcomes and integer coercion of the landed-file parser."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from delayscope.sources.landed import enable_parsing, file_outcomes_frame, flatten_records, parse_landed_files

RECORD = {
    "Airport": {"Code": "AAA", "Name": "Alpha"},
    "Time": {"Label": "2003/06", "Year": 2003, "Month": 6, "Month Name": "June"},
    "Statistics": {
        "# of Delays": {"Carrier": 18, "Late Aircraft": 16, "National Aviation System": 10, "Security": 0,
                        "Weather": 6},
        "Carriers": {"Names": "Red Air,Blue Air", "Total": 2},
        "Flights": {"Cancelled": 4, "Delayed": 50, "Diverted": 1, "On Time": 145, "Total": 200},
        "Minutes Delayed": {"Carrier": 900, "Late Aircraft": 800, "National Aviation System": 500, "Security": 0,
                            "Total": 2500, "Weather": 300},
    },
}
R = json.dumps(RECORD, separators=(",", ":")).encode()
P = json.dumps(RECORD, indent=2).encode()

# File contents made up for the test, deliberately corrupted ones included, and the expected
# (status code, outcome, rows loaded).
CASES = {
    "compact_array": (b"[" + R + b"," + R + b"]", 200, "loaded", 2),
    "multiline_array": (b"[\n" + P + b",\n" + P + b"\n]", 200, "loaded", 2),
    "single_object": (P, 200, "loaded", 1),
    "ndjson_blank_lines": (R + b"\r\n\n  \n" + R + b"\n", 200, "loaded", 2),
    "missing_groups": (b'{"Time":{"Year":2003,"Month":6},"x":1}', 200, "loaded", 1),
    "null_and_empty_groups": (b'{"Airport":null,"Time":{"Year":2003,"Month":6},"Statistics":[]}', 200, "loaded", 1),
    "coerced_keys": (b'{"Time":{"Year":"2003","Month":13.5}}', 200, "loaded", 1),
    "one_lacks_month": (b"[" + R + b',{"Time":{"Year":2003}}]', 200, "loaded", 1),
    "zero_bytes": (b"", 200, "empty", 0),
    "whitespace": (b"\n  \n", 200, "empty", 0),
    "empty_array": (b"[]", 200, "empty", 0),
    "empty_object": (b"{}", 400, "no_valid_period", 0),
    "wrong_case": (b'{"time":{"year":2003,"month":6}}', 400, "no_valid_period", 0),
    "bad_line": (R + b"\n{oops\n" + R, 500, "failed", 0),
    "trailing_junk": (R + b" junk", 500, "failed", 0),
    "ndjson_of_arrays": (b"[" + R + b"]\n[" + R + b"]", 500, "failed", 0),
    "null_record": (b"[" + R + b",null]", 500, "failed", 0),
    "number": (b"5", 500, "failed", 0),
    "empty_string": (b'""', 500, "failed", 0),
    "group_string": (b'{"Airport":"AAA","Time":{"Year":2003,"Month":6}}', 500, "failed", 0),
    "group_zero_string": (b'{"Airport":"0","Time":{"Year":2003,"Month":6}}', 500, "failed", 0),
    "falsy_groups": (b'{"Airport":0,"Time":{"Year":2003,"Month":6},"Statistics":{"Flights":false,"Carriers":""}}',
                     200, "loaded", 1),
    "subgroup_list": (b'{"Time":{"Year":2003,"Month":6},"Statistics":{"Flights":[1]}}', 500, "failed", 0),
    "bom": (b"\xef\xbb\xbf" + R, 500, "failed", 0),
    "latin1": (b'{"Airport":{"Name":"\xe9"}}', 500, "failed", 0),
    "crafted_tail": (b'{"a":1},2]x', 500, "failed", 0),
}


@pytest.fixture(scope="module")
def parsed(spark):
    enable_parsing(spark)
    t = dt.datetime(2020, 1, 1)
    rows = [(name, t, len(c), bytearray(c)) for name, (c, *_rest) in CASES.items()]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    return parse_landed_files(files).cache()


def test_outcomes(parsed):
    got = {r.path: (r.status_code, r.outcome, r.rows_loaded) for r in file_outcomes_frame(parsed).collect()}
    want = {name: tuple(v[1:]) for name, v in CASES.items()}
    assert got == want


def test_flattened_values(parsed):
    flat = flatten_records(parsed, "path").where(F.col("path") == "coerced_keys").collect()
    assert [(r.year, r.month) for r in flat] == [(2003, 13)]
    rows = flatten_records(parsed, "path").where(F.col("path") == "compact_array").collect()
    assert len(rows) == 2 and rows[1].record_index == 1
    r = rows[0]
    assert (r.airport_code, r.flights_total, r.minutes_total, r.carriers_names) == ("AAA", 200, 2500, "Red Air,Blue Air")


def test_integer_coercion(spark):
    enable_parsing(spark)
    values = {
        "7": 7, "7.9": 7, "-7.9": -7, "1e3": 1000, "true": 1, "false": 0, '"7"': 7, '" 7 "': 7, '"+7"': 7,
        '"007"': 7, '"7.9"': None, '"1e3"': None, '"true"': None, '""': None, "null": None, "[1]": None,
        '{"a":1}': None, '"1_000"': None, '"٧"': None, "3000000000": None,
    }
    docs = [
        ('{"Time":{"Year":2003,"Month":6},"Statistics":{"Flights":{"Total":%s}}}' % v).encode() for v in values
    ]
    files = spark.createDataFrame(
        [(str(i), dt.datetime(2020, 1, 1), len(d), bytearray(d)) for i, d in enumerate(docs)],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    got = {int(r.path): r.flights_total for r in flatten_records(parse_landed_files(files), "path").collect()}
    assert [got[i] for i in range(len(values))] == list(values.values())


def test_text_leaves_render_json(spark):
    enable_parsing(spark)
    doc = b'{"Airport":{"Code":123,"Name":{"x":[1,2]}},"Time":{"Year":2003,"Month":6,"Label":null,"Label":"L"}}'
    files = spark.createDataFrame(
        [("f", dt.datetime(2020, 1, 1), len(doc), bytearray(doc))],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    r = flatten_records(parse_landed_files(files), "path").collect()[0]
    assert (r.airport_code, r.airport_name, r.time_label) == ("123", '{"x":[1,2]}', "L")


@pytest.mark.parametrize("layout", ["auto", "lines"])
def test_file_is_hashed_once_and_not_for_each_line(spark, layout):
    enable_parsing(spark)
    files = spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary")
    plan = flatten_records(parse_landed_files(files.repartition(2), layout), "path")._jdf.queryExecution().analyzed().toString()
    hashing = [line for line in plan.splitlines() if "sha2(" in line]
    assert len(hashing) == 1 and hashing[0].count("sha2(") == 1 and "lambda" not in hashing[0]
