"""Language of whole documents, from a conditional random field that labels each word.

The field is fitted on a bounded sample of documents with a known language and
then labels the words of every document, so text that switches languages keeps
a label for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.crf import Model, train
from delayscope.llm.words import bounded_batches, pieces, saved

#: Training documents per language, about; the sample on the driver has no more than twice that per language.
PER_LANGUAGE = 250
UNKNOWN = "und"


def fit(documents: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """A model from the ``text`` and ``lang`` of a hash sample of the distinct texts; rows without either are left out."""
    known = documents.select("text", F.col("lang").cast("string").alias("lang")).where(r"lang is not null and text rlike '\\p{L}'")
    # Written, so that its size is known when the join is planned.
    # Copies count once, as they are one text of the sample.
    counts = saved(known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("count")), "language-counts")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    rows = (
        known.join(counts, "lang")
        .where(place * F.col("count") < per_language)
        .groupBy("lang", "text")
        .agg(F.lit(1))
        .select("lang", "text")
        .toArrow().to_pandas()
        .sort_values(["lang", "text"])
    )
    rows = rows.groupby("lang").head(2 * per_language)
    return train(rows["text"].tolist(), rows["lang"].tolist())


def _label(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: Model = model.value
        names = np.array([*fitted.labels, UNKNOWN], dtype=object)
        for batch in pieces(batches, "text"):
            at, p = fitted.posteriors(batch.column("text"))
            has = batch.column("has_letter").to_numpy(zero_copy_only=False) & (np.diff(at) > 0) & (len(fitted.labels) > 0)
            running = np.concatenate([np.zeros((1, len(fitted.labels))), np.cumsum(p, axis=0)]) if len(fitted.labels) else np.zeros((len(p) + 1, 1))
            share = (running[at[1:]] - running[at[:-1]]) / np.maximum(np.diff(at), 1)[:, None]
            best = np.where(has, share.argmax(axis=1), len(fitted.labels))
            score = np.where(has, np.clip(share.max(axis=1), 0, 1), 0.0)
            # Runs of words with the same label.
            word = p.argmax(axis=1) if p.size else np.zeros(len(p), np.int64)
            begins = np.ones(len(word), bool)
            begins[1:] = word[1:] != word[:-1]
            begins[at[:-1][at[:-1] < len(word)]] = True
            first = np.flatnonzero(begins)
            runs = pa.StructArray.from_arrays(
                [pa.array(names[word[first]], pa.string()), pa.array(np.diff(np.append(first, len(word))))], names=["lang", "n_words"]
            )
            run_at = pa.array(np.searchsorted(first, at).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(run_at, runs)],
                names=["row", "lang_pred", "score", "runs"],
            )

    return run


def predict(documents: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (``doc_id`` if not given) of every document row, with ``lang_pred``, ``score`` and ``runs``.

    ``score`` is the share of the text that the predicted language holds, by the
    words' probabilities. ``runs`` lists the word runs of one language in text
    order. A text that is null or has no letter gets ``und`` and a score of 0,
    as does every text when the training rows named no language.
    """
    bounded_batches(documents.sparkSession)
    keep = keep or ["doc_id"]
    text = F.col("text").cast("string")
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    )
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, runs array<struct<lang:string,n_words:bigint>>"
    labelled = rows.mapInArrow(_label(shared), schema)
    return labelled.select("row.*", "lang_pred", "score", "runs")
