"""A stream batch that fails part way and runs again leaves what one clean run leaves."""

import datetime
import json

import pytest

from delayscope.plans import tables
from delayscope.session import fresh_dir, fresh_name
from delayscope.streaming import landing as stream
from tests.test_rewritten_months import DATABASE, codes, rows


class StoppedSink(stream.LandingSink):
    """Stops right after its n-th write, as a lost driver would."""

    writes_left = 0

    def _write(self, *args):
        super()._write(*args)
        self.writes_left -= 1
        if self.writes_left == 0:
            raise InterruptedError


def landed(spark, *files):
    """One file per ``(name, day, months)``, with one record of five flights for each month of 2010."""
    out = []
    for name, day, months in files:
        records = [
            {"Airport": {"Code": name}, "Time": {"Year": 2010, "Month": m}, "Statistics": {"Flights": {"Total": 5}}}
            for m in months
        ]
        content = json.dumps(records).encode()
        out.append((f"raw/{name}.json", datetime.datetime(2020, 1, day), len(content), bytearray(content)))
    return spark.createDataFrame(out, stream.LANDED_SCHEMA)


def test_repeated_batch(spark):
    work = fresh_dir(spark, "repeated")
    sink = StoppedSink(DATABASE, fresh_name("repeated"), f"{work}/t", f"{work}/state")
    name = tables.qualified(DATABASE, sink.table)
    sink(landed(spark, ("A", 10, [3])), 0)
    second = landed(spark, ("B", 10, [1]), ("C", 11, [1, 3]), ("A", 12, [3]))
    for stop in (1, 3, 5):
        sink.writes_left = stop
        with pytest.raises(InterruptedError):
            sink(second, 1)
        if stop == 1:  # another job's load between the failure and the restart stays
            tables.append_rows(spark, rows(spark, "X", month=3), DATABASE, sink.table, sink.root)
    sink(second, 1)
    sink(second, 1)  # the whole batch again, as after a failure before the stream notes its progress

    assert codes(spark, name) == ["A", "B", "C", "C", "X"]
    assert sorted(r.path for r in stream.stream_outcomes(spark, sink).collect()) == ["raw/A.json", "raw/B.json", "raw/C.json"]
    trend = {(r.month, r.total_flights) for r in stream.stream_trend(spark, sink).collect()}
    assert trend == {(1, 10), (3, 10)}
    assert {(r.airport_code, r.month, r.total_flights) for r in stream.stream_kpi(spark, sink).collect()} == {
        ("A", 3, 5), ("B", 1, 5), ("C", 1, 5), ("C", 3, 5),
    }
    # B came at the same time as A, not after it.
    assert [(r.path, r.month, r.months_behind) for r in stream.stream_late(spark, sink).collect()] == [("raw/C.json", 1, 2)]
