"""Removal of repeated strings against a count of all strings of that length."""

import collections
import random

import numpy as np

from delayscope.llm import repeats


def restated(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for (doc_id, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = [k for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1])]
        yield doc_id, len(t), len(spans), bytes(c for c, g in zip(t, gone) if not g)


def made_up_rows():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh é京") for _ in range(n))
    shared = [text(n) for n in (199, 200, 201, 700)]
    rows = [(i, text(rng.randint(0, 300)) + rng.choice(shared) + text(rng.randint(0, 200))) for i in range(60)]
    rows += [(60 + i, text(50) + shared[3][i * 9 : i * 9 + 260] + text(40)) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "x" * 200), (103, "ab" * 4000), (None, rows[3][1]), rows[5], rows[5], (104, text(900)), (105, "a" * 201)]
    return rows


def check(spark, rows, most):
    given = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(4)
    got = collections.Counter((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(given, 200, most).collect())
    assert got == collections.Counter(restated(rows, 200))


def test_repeats_equal_a_count_of_all_strings(spark):
    check(spark, made_up_rows(), repeats.MOST_STRETCHES)


def test_crowded_anchors_are_split(spark):
    check(spark, made_up_rows(), 3)


def test_repeats_in_an_empty_table(spark):
    check(spark, [], 3)


def test_parts_of_a_long_text_hold_each_window_once(monkeypatch, spark):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 500)
    data = np.random.default_rng(1).integers(97, 123, 3000).astype(np.uint8)
    import pyarrow as pa

    batch = pa.record_batch({"text": [data.tobytes().decode()]})
    starts = [s + offset for _, part, at, offset in repeats._parts(iter([batch]), 200) for a, b, *_ in zip(*repeats.anchors(part, at, 200)) for s in range(a, b + 1)]
    assert starts == list(range(2801))


def test_match_lengths_equal_a_plain_search():
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("ab"), 30)) for _ in range(8)]
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    index = repeats.RunLengthIndex(np.frombuffer("".join(texts).encode(), np.uint8), at)
    found = index.match_lengths()
    suffixes = [(i, k, t[k:]) for i, t in enumerate(texts) for k in range(len(t))]
    for i, k, s in suffixes:
        longest = max(next((n for n, (a, b) in enumerate(zip(s, o)) if a != b), min(len(s), len(o))) for j, m, o in suffixes if (j, m) != (i, k))
        assert found[index.begins[i] + k] == longest
