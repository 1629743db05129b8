"""The operators applied to the stored tables of a folder, with the settings used in production."""

from __future__ import annotations

import logging
import os

import numpy as np
import pyarrow as pa
import zlib
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm import class_lm, decontaminate, divergence, fingerprints, jaccard_join, language, mixture, page_text, quality, repeats, secrets, token_files, whitening
from delayscope.llm.words import saved
from delayscope.session import fresh_dir
from delayscope.sources.tables import table_path

LOG = logging.getLogger(__name__)
TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(parts: int) -> Column:
    """The part of a document, from a checksum of its id; null ids are part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, to see how much an edit changes them."""
    return fingerprints.fingerprint_edits(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labelled ones is held out from training."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(fold(4) != 2)
    labels = saved(quality.sample_labels(labels.select("doc_id", F.col("quality").alias("label"))), "quality-labels")
    model = quality.fit(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = quality.score(documents, model)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and private keys in all documents, judged by a forest learnt from reviewed findings.

    A fifth of the reviewed findings is left out of training. How often the
    forest agrees with them is written to a table in the shared folder and logged.
    """
    reviewed = read(spark, folder, "reviewed_findings")
    model = secrets.fit(reviewed.where(~secrets.held_out()))
    measured = saved(secrets.agreement(reviewed.where(secrets.held_out()), model), "secret-agreement").first()
    LOG.info("agrees with %s of %d reviewed findings left out of training", measured.agreement, measured.findings)
    return secrets.scan(read(spark, folder, "documents"), model)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a class model learnt from four fifths of them."""
    documents = read(spark, folder, "documents")
    scored = class_lm.score_texts(documents, documents.where(fold(5) != 1))
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return page_text.extract_text(read(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mixture.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents; a fifth of them is held out from training."""
    documents = read(spark, folder, "documents")
    predicted = language.predict(documents, language.fit(documents.where(fold(5) != 0)))
    return predicted.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def _checksums(batches):
    for batch in batches:
        sums = np.array([zlib.crc32(ids) for ids in batch.column("ids").to_pylist()], np.int64)
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "start", "n_tokens")], pa.array(sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids and reads them back: place, length and checksum of each document's ids."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer_file(), path)
    return token_files.read_token_files(spark, path).mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_groups(read(spark, folder, "documents"), width=3, percent=90)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item, and which items."""
    found = decontaminate.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"), width=10)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source differs from the other sources of its language, and by which words."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur more than once."""
    cut = repeats.remove_repeats(read(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the 32 directions of largest variance, each scaled to variance one."""
    return whitening.whiten(read(spark, folder, "embeddings"), most=32)
