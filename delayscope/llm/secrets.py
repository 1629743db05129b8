"""Secrets in documents: patterns find candidates, a random forest removes false positives.

Candidates are whole private-key blocks, passwords in addresses, bearer tokens,
values assigned to a name such as ``db_password``, and long runs of key
characters anywhere.

The forest learns from findings that people have reviewed. It looks at a
candidate's length, the changes between its character kinds, how much of it
dictionary words cover, whether it looks like a path, the name it is assigned
to and the words around it.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.words import pieces, saved, spread

#: First and last line of a private key.
KEY_LINE = re.compile(r"-----(?:(BEGIN)|END) [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----", re.I)
#: The password of ``scheme://user:password@host``.
ADDRESS = re.compile(r"://[^\s:/@\"']*+:(?P<value>[^\s@\"']++)@(?=[^\s@])")
BEARER = re.compile(r"\bbearer\s++[\"']?(?P<value>[^\s\"']++)", re.I)
#: A name with its assignment sign. Names are read whole, so a long one costs no more than its length.
NAME = re.compile(r"(?<![\w.-])(?P<name>[\w.-]++)[\"']?\s*+(?:=>|:=|[=:])\s*+")
CREDENTIAL = re.compile(r"pass(?:word|wd|phrase|code)|pwd|secret|token|key|credential", re.I)
#: A value in quotes, or up to white space; a quote that is not closed on its line counts as neither.
VALUE = re.compile(r"\"(?P<double>[^\"\r\n]+)\"|'(?P<single>[^'\r\n]+)'|[\"']?(?P<bare>[^\s\"']\S*)")
#: Unbroken runs of key characters with a digit or a capital after a small letter. ``=`` only ends a run, so names before it stay out;
#: what follows ``@`` is a host.
RUN = re.compile(r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.-]*?(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_.-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_.=\"'-]))?(?!=)")
#: Characters read on each side, neighbour buckets, and dictionary words.
AROUND, NEIGHBOURS, DICTIONARY = 80, 128, 2000
#: Reviewed findings the forest is fitted on, at most.
TRAINING_ROWS = 8000
#: ``api_key`` names a credential; ``key_id`` and ``keyword`` only speak of one.
_CREDENTIAL_LAST = re.compile(f"(?:{CREDENTIAL.pattern})s?$", re.I)
_WORD = re.compile(r"[^\W\d_]+")
#: What stands between the name and the value it is assigned to.
_ASSIGNED = re.compile(r"([\w.-]+)[\"']?\s*(?:=>|:=|[=:])\s*[\"']?$")


def _key_blocks(text: str) -> Iterator[tuple[int, int]]:
    begin = None
    for line in KEY_LINE.finditer(text):
        if line[1]:
            begin = line.start()
        elif begin is not None:
            yield begin, line.end()
            begin = None


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    for name in NAME.finditer(text):
        if CREDENTIAL.search(name["name"]) and (value := VALUE.match(text, name.end())):
            yield value.span(value.lastgroup)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order.

    Candidates never overlap: the more specific kind wins, in the order of this
    module's description, and of one kind the first.
    """
    found: list[tuple[int, int]] = []
    kinds = (
        _key_blocks(text),
        (m.span("value") for m in ADDRESS.finditer(text)),
        (m.span("value") for m in BEARER.finditer(text)),
        _assigned(text),
        (m.span() for m in RUN.finditer(text)),
    )
    for kind in kinds:
        added: list[tuple[int, int]] = []
        for a, b in kind:
            k = bisect_left(found, (b,))
            if (not k or found[k - 1][1] <= a) and (not added or added[-1][1] <= a):
                added.append((a, b))
        found = sorted(found + added)
    return found


def features(before: str, candidate: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The forest's view of one candidate and the text around it."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in candidate]
    n = len(candidate)
    counts = np.unique(list(candidate), return_counts=True)[1] / n
    covered = sum(len(w) for w in re.findall(r"[a-z]{3,}", candidate.lower()) if w in dictionary)
    values = [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        kinds.count("l") / n,
        float(-(counts * np.log2(counts)).sum()),
        covered / n,
        candidate.count("/"),
        candidate.count("-"),
        float(bool(re.search(r"\.[a-z]{2,4}$", candidate))),
        float(bool(re.fullmatch(r"[0-9a-fA-F]+", candidate))),
    ]
    name = _ASSIGNED.search(before)
    values.append(float(bool(name and _CREDENTIAL_LAST.search(name[1]))))
    near = np.zeros(2 * NEIGHBOURS)
    words = _WORD.findall(before[: name.start()] if name else before)[-1:] + _WORD.findall(after)[:1]
    for side, found in enumerate((_WORD.findall(name[1]) if name else [], words)):
        for word in found:
            near[side * NEIGHBOURS + zlib.crc32(word.lower().encode()) % NEIGHBOURS] = 1
    return [*values, *near.tolist()]


def _scan(dictionary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for a, b in candidates(text or ""):
                    around = text[max(0, a - AROUND) : a], text[a:b], text[b : b + AROUND]
                    rows.append((doc_id, a, text[a:b], features(*around, dictionary.value)))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "value", "values"]
            )

    return run


def _finding_features(dictionary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for r in batch.to_pylist():
                a, b = r["start"], r["start"] + len(r["value"])
                values.append(features(r["excerpt"][max(0, a - AROUND) : a], r["value"], r["excerpt"][b : b + AROUND], dictionary.value))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.list_(pa.float64())), batch.column("is_secret")], names=["values", "is_secret"]
            )

    return run


def _judged(findings: DataFrame) -> DataFrame:
    known = findings.where("length(value) > 0 AND start >= 0 AND excerpt IS NOT NULL AND is_secret IS NOT NULL")
    return known.select("excerpt", F.col("start").cast("int").alias("start"), "value", F.col("is_secret").cast("boolean").alias("is_secret"))


def held_out() -> Column:
    """Whether a reviewed finding is kept from training: one excerpt in five, copies together."""
    return F.pmod(F.xxhash64("excerpt"), F.lit(5)) == 0


#: A forest, or one score for everything where the verdicts cannot tell secrets apart; and the dictionary.
Model = tuple[RandomForestClassificationModel | float, Broadcast]


def fit(findings: DataFrame, seed: int = 3) -> Model:
    """A forest and its dictionary from reviewed findings: ``excerpt``, ``start``, ``value`` and ``is_secret``.

    ``start`` is the value's position in the excerpt, in code points. Findings
    without a verdict do not count. At most ``TRAINING_ROWS`` are used, chosen
    by hash. The dictionary holds the most frequent words of their excerpts,
    values left out. If all verdicts agree, every candidate gets that verdict;
    without any, every candidate counts as a secret.
    """
    known = _judged(findings)
    rows = saved(known.orderBy(F.xxhash64("excerpt", "start"), "excerpt", "start", "value", "is_secret").limit(TRAINING_ROWS), "findings")
    around = F.concat_ws(" ", F.expr("left(excerpt, start)"), F.expr("substring(excerpt, start + length(value) + 1)"))
    words = rows.select(F.explode(F.split(F.lower(around), r"[^a-z]+")).alias("w")).where("length(w) > 2")
    common = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(DICTIONARY).collect()
    dictionary = findings.sparkSession.sparkContext.broadcast(frozenset(r.w for r in common))
    seen = rows.agg(F.min(F.col("is_secret").cast("double")).alias("low"), F.max(F.col("is_secret").cast("double")).alias("high")).first()
    if seen.low == seen.high:
        return (1.0 if seen.low is None else seen.low), dictionary
    vectors = rows.mapInArrow(_finding_features(dictionary), "values array<double>, is_secret boolean")
    forest = RandomForestClassifier(numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=seed)
    return forest.fit(vectors.select(array_to_vector("values").alias("features"), F.col("is_secret").cast("double").alias("label"))), dictionary


def _scored(rows: DataFrame, forest: RandomForestClassificationModel | float) -> DataFrame:
    if isinstance(forest, float):
        scored = rows.withColumn("score", F.lit(forest))
    else:
        scored = forest.transform(rows.withColumn("features", array_to_vector("values")))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.withColumn("false_positive", F.col("score") < 0.5)


def agreement(findings: DataFrame, model: Model) -> DataFrame:
    """One row: how many reviewed findings the forest judged, and the share of verdicts it agrees with (null for none)."""
    forest, dictionary = model
    vectors = _judged(findings).mapInArrow(_finding_features(dictionary), "values array<double>, is_secret boolean")
    agrees = (F.col("is_secret") != F.col("false_positive")).cast("double")
    return _scored(vectors, forest).agg(F.count(F.lit(1)).alias("findings"), F.avg(agrees).alias("agreement"))


def scan(documents: DataFrame, model: Model) -> DataFrame:
    """Every candidate in every whole text: ``doc_id``, ``start``, ``value``, ``score`` and ``false_positive``.

    ``start`` counts code points from 0. Rows below a score of 0.5 are marked as
    false positives and stay. Documents without candidates, null and empty texts
    give no rows; repeated documents give repeated findings.
    """
    forest, dictionary = model
    found = spread(documents, "doc_id", "text").mapInArrow(_scan(dictionary), "doc_id bigint, start int, value string, values array<double>")
    return _scored(found, forest).select("doc_id", "start", "value", "score", "false_positive")
