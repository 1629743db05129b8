"""The Spark parser agrees with the plain-Python rules on every landed file of the test tables."""

import duckdb
import pytest

from delayscope.sources.landed import enable_parsing, file_outcomes_frame, flatten_records, parse_landed_files
from delayscope.sources.tables import read_landed_files, table_path
from tests import brute_force


def _files(folder):
    return duckdb.sql(
        f"SELECT path, modification_time, content FROM read_parquet('{table_path(folder, 'landed_files')}')"
    ).fetchall()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_outcomes_and_rows_match_rules(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    enable_parsing(spark)
    parsed = parse_landed_files(read_landed_files(spark, folder))
    got = sorted(
        (r.path, r.modification_time.replace(tzinfo=None), r.status_code, r.outcome, r.records, r.rows_loaded)
        for r in file_outcomes_frame(parsed).collect()
    )
    want, want_rows = [], []
    for path, mtime, content in _files(folder):
        want.append((path, mtime.replace(tzinfo=None), *brute_force.outcome(bytes(content))))
        try:
            recs = brute_force.records_of(bytes(content))
        except brute_force.Bad:
            continue
        want_rows += [(path, i, *brute_force.flatten(r)) for i, r in enumerate(recs)]
    assert got == sorted(want)
    rows = flatten_records(parsed, "path").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(want_rows, key=repr)
