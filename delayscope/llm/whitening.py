"""Whitening of embeddings: directions without correlation, each scaled to variance one.

Entries are turned into whole numbers, so that sums over any number of rows are
exact. The centred rows are never multiplied with each other: each task reduces
its rows to a triangular factor by QR, factors are merged in steps, and the
directions come from the singular vectors of the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.singular import right_singular
from delayscope.llm.words import owners, saved

SCALE, SHIFT = 64, 1_000_000
BLOCK_ROWS = 4096
#: Factors that one task merges.
MERGED = 16
RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_rows(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, x)``: which vectors hold only finite entries (and ``size`` of them), and their whole numbers, flat."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    lengths = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    at = np.concatenate([[0], np.cumsum(lengths)])
    bad = np.bincount(owners(at)[~np.isfinite(entries)], minlength=len(lengths)) > 0
    good = (lengths > 0) & ~bad & ((lengths == size) if size else True)
    kept = entries[np.repeat(good, lengths)]
    return np.flatnonzero(good), np.floor(SCALE * kept).astype(np.int64) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        rows, x = whole_rows(batch.column(0))
        lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)[rows].astype(np.int64)
        for size in np.unique(lengths):
            own = x[np.repeat(lengths == size, lengths)].reshape(-1, size)
            sums[size] = sums.get(size, 0) + np.append(own.sum(axis=0), len(own))
    for size, total in sums.items():
        n = np.full(size, total[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(total[:-1]), pa.array(n)], names=["size", "place", "s", "n"])


def _blocks(batches: Iterator[pa.RecordBatch], column: int, n: int, sums: np.ndarray):
    """``(batch, rows, centred)`` where ``centred`` is n times each row less the sums, exactly."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            rows, x = whole_rows(part.column(column), len(sums))
            yield part, rows, n * x.reshape(-1, len(sums)) - sums


def _factor(r: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.astype("<f8").tobytes()], pa.binary())], names=["r"])


def _merge(factors: list[bytes], size: int) -> np.ndarray:
    return np.linalg.qr(np.vstack([np.frombuffer(f, "<f8").reshape(-1, size) for f in factors]), mode="r")


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """``R`` of the QR factorisation of all centred rows, merged from one factor per task in steps of ``MERGED``."""
    size = len(sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for _, _, centred in _blocks(batches, 0, n, sums):
            r = np.linalg.qr(np.vstack([r, centred / n]), mode="r")
        if len(r):
            yield _factor(r)

    def merge(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_factor(_merge(table.column("r").to_pylist(), size))])

    factors = saved(vectors.mapInArrow(reduce, "r binary"), "qr-factors")
    while (count := factors.count()) > MERGED:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-count // MERGED)))
        factors = saved(factors.groupBy(group.alias("task")).applyInArrow(merge, "r binary"), "qr-factors")
    found = _merge(sorted(bytes(row.r) for row in factors.collect()), size)
    return np.vstack([found, np.zeros((size - len(found), size))])


def whiten(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """Each vector along the ``most`` directions of largest variance, scaled to variance one.

    Reads ``vec_id`` and ``embedding``. A vector that is null or empty or holds
    a null or an entry that is not finite is left out, and so is one of another
    length than most have (the longer of equally frequent lengths counts).
    Returns a row per remaining vector and component: ``n`` vectors were used,
    ``deviation`` is the exact square of n times the vector's distance from the
    mean, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the result's covariance is from the identity at
    most. Directions without variance give no component, so equal vectors and an
    empty table give no rows.
    """
    spark = embeddings.sparkSession
    given = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = given.select("embedding").where("embedding IS NOT NULL")
    total = vectors.mapInArrow(_sums, "size bigint, place bigint, s bigint, n bigint").groupBy("size", "place").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    total = saved(total, "embedding-sums")
    usual = total.where("place = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    n, sums = usual.n, np.array([r.s for r in total.where(F.col("size") == usual["size"]).orderBy("place").collect()])

    r = triangular_factor(vectors, n, sums)
    squares, directions = right_singular(r, most)
    if not len(squares):
        return spark.createDataFrame([], RESULT)
    explained = squares / (r * r).sum()
    scaled = directions / np.sqrt(squares / n)
    pairs = np.triu_indices(len(squares))

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, added = np.zeros((len(squares),) * 2), np.zeros(len(squares))
        for _, _, centred in _blocks(batches, 0, n, sums):
            w = centred / n @ scaled
            products, added = products + w.T @ w, added + w.sum(axis=0)
        cells = np.concatenate([products[pairs], added])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

    cells = vectors.mapInArrow(covariance, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell")
    cells = np.array([c.value for c in cells.collect()])
    products, means = cells[: len(pairs[0])] / n, cells[len(pairs[0]) :] / n
    error = float(np.abs(products - means[pairs[0]] * means[pairs[1]] - (pairs[0] == pairs[1])).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(squares)
        for part, rows, centred in _blocks(batches, 1, n, sums):
            if np.abs(centred).max(initial=0) ** 2.0 * len(sums) >= 2.0**63:
                raise OverflowError("squared deviations of so many vectors exceed 64 bits")
            deviation = (centred * centred).sum(axis=1)
            columns = [
                np.repeat(deviation, k), (centred / n @ scaled).ravel(), np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)), np.tile(explained, len(rows)),
            ]
            ids = part.column("vec_id").take(pa.array(np.repeat(rows, k)))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["vec_id", "deviation", "whitened", "component", "explained"])

    rows = given.where("embedding IS NOT NULL").mapInArrow(project, "vec_id bigint, deviation bigint, whitened double, component int, explained double")
    return rows.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
