"""Training of the field that labels words by language."""

import tracemalloc

import numpy as np
import pyarrow as pa

from delayscope.llm import crf


def test_word_table_in_pieces_equals_that_of_the_whole_text(monkeypatch):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcñ京"), rng.integers(1, 7))) for _ in range(200)]
    texts = pa.array([None, "", *[" ".join(rng.choice(words, rng.integers(0, 3000))) for _ in range(90)], "12"])
    whole, pieced = crf.WordTable(texts), crf.WordTable.in_pieces(texts)
    for name in ("at", "distinct", "which", "feature_at", "features"):
        assert np.array_equal(getattr(whole, name), getattr(pieced, name)), name
    weights = rng.random((crf.FEATURES, 3))
    monkeypatch.setattr(crf, "SLICE_WORDS", 7)
    assert np.array_equal(pieced.distinct_scores(weights), np.add.reduceat(weights[whole.features], whole.feature_at[:-1]))


def test_memory_for_training_texts_stays_a_few_times_their_size():
    texts = ["some words that come again " * 400, "andere woorden telkens weer " * 400] * 200
    tracemalloc.start()
    crf.train(texts, ["en", "nl"] * 200, rounds=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))
