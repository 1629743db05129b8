"""Text quality by a factorisation machine over hashed words and text structure.

Word counts and binned structure statistics form one sparse vector. The
machine scores it with a weight per feature and low-rank interactions of all
feature pairs, which the sum-of-squares identity evaluates in linear time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.words import saved

#: Labelled documents the machine is fitted on, at most.
TRAINING_ROWS = 6000
WORD_FEATURES, STRUCTURE_FEATURES = 1 << 12, 1 << 9
BINS = 12


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole.cast("double"), F.lit(0.0)), F.lit(0.0))


def _without(text: Column, characters: str) -> Column:
    """How many of the given characters the text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_features(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``words`` and ``structure``, the two token lists that are hashed to features."""
    df = documents.withColumn("body", F.coalesce(F.col(text).cast("string"), F.lit("")))
    df = df.withColumn("words", F.filter(F.split(F.lower("body"), r"[\x00-\x20]+"), lambda w: w != ""))
    body, n = F.col("body"), F.length("body")
    statistics = {
        "distinct": _share(F.size(F.array_distinct("words")), F.size("words")),
        "symbols": F.sqrt(_share(_without(body, "#$%&*+/<=>@\\^_{|}~!"), n)),
        "digits": F.sqrt(_share(_without(body, "0123456789"), n)),
        "capitals": F.sqrt(_share(_without(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), n)),
        "stops": F.sqrt(_share(_without(body, ".,;:?"), n)),
        "lines": F.sqrt(_share(_without(body, "\n"), n)),
        "length": F.least(F.log10(n + 1) / 6, F.lit(1.0)),
        "word_length": F.least(_share(n, F.size("words")) / 20, F.lit(1.0)),
    }
    bins = [F.concat(F.lit(name + "="), F.floor(value * BINS).cast("string")) for name, value in statistics.items()]
    return df.withColumn("structure", F.array(*bins)).drop("body")


def fit(labelled: DataFrame, rounds: int = 60, seed: int = 5) -> PipelineModel:
    """Fits the machine to rows with ``text`` and a 0/1 ``label``; the rows are expected to be a bounded sample."""
    stages = [
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
        HashingTF(inputCol="structure", outputCol="bins", numFeatures=STRUCTURE_FEATURES, binary=True),
        VectorAssembler(inputCols=["word_shares", "bins"], outputCol="features"),
    ]
    features = PipelineModel(stages)
    rows = saved(features.transform(with_features(labelled)).select("features", F.col("label").cast("double").alias("label")), "quality-rows")
    machine = FMClassifier(factorSize=4, maxIter=rounds, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=seed)
    return PipelineModel([*stages, machine.fit(rows.coalesce(4).cache())])


def sample_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by hash: ``doc_id`` and ``label``. Ids with unclear labels are left out."""
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
    return known.where("label = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")


def score(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row; a null text counts as empty."""
    rows = with_features(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    scored = model.transform(rows.drop("text"))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
