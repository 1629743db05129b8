"""All stages of the pipeline on rows with nulls, repeated ids and clashing columns."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from delayscope.llm import queries
from delayscope.session import fresh_dir

CLASHING = ["row", "score", "lang_pred", "n_hit", "ref", "unsure", "size", "taken", "copy", "key", "id"]


def prose(seed, words=60):
    return " ".join(f"{w}{(seed * 7 + i * i) % 97}" if i % 3 else w for i, w in zip(range(words), ["river", "stone", "bridge", "window", "garden"] * words))


def run(spark, rows):
    folder = fresh_dir(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    spark.createDataFrame([(*r, *CLASHING) for r in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(8)[:200]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, left = queries.read(spark, folder, "documents"), {}
    columns = docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        left[name] = docs
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    return left


def test_stages_keep_rows_and_columns(spark):
    rows = [(i, prose(i), ("aa", "bb")[i % 2], f"s{i % 2}") for i in range(12)]
    rows += [(3, prose(50), None, None), (None, prose(51), "aa", None), (20, prose(3), "aa", "s0"), rows[5], (21, None, "aa", "s0"), (22, "12 - 3", "aa", "s0"), (23, "", None, "s1")]
    left = run(spark, rows)
    ids = lambda name: sorted((r.doc_id is None, r.doc_id or 0) for r in left[name].select("doc_id").collect())
    known = sorted((r[0] is None, r[0] or 0) for r in rows if r[0] not in (21, 22, 23))
    assert ids("known_language") == known
    # The copy of text 3 and the repeated row 5 go; the other text under id 3 stays.
    assert ids("without_near_copies") == sorted([(False, i) for i in range(12)] + [(False, 3), (True, 0)])
    assert ids("without_benchmark") == [x for x in ids("without_near_copies") if x[1] != 8]
    assert {r.score for r in left["mixed"].collect()} == {"score"}
    assert left["token_ids"].count() == left["mixed"].count() > 0


def test_stages_on_an_empty_table(spark):
    assert all(df.count() == 0 for df in run(spark, []).values())
