"""Rankings: top-k by a metric, globally or within each group.

Ties go by airport code, then name, ascending with NULL first, and NULL
metrics sort last. A global top-k is planned as ``TakeOrderedAndProject`` (each
task keeps its k best, no full sort); per-group ranks use a window over an
already aggregated frame, so each window partition holds one group's airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric: str, tie_keys: list[str]) -> list[Column]:
    return [F.col(metric).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in tie_keys]


def top_k(df: DataFrame, metric: str, k: int, tie_keys: list[str]) -> DataFrame:
    """The k rows with the largest metric, in ranking order."""
    return df.orderBy(*ranking_order(metric, tie_keys)).limit(k)


def rank_within(df: DataFrame, group: list[str], metric: str, tie_keys: list[str], name: str = "rank") -> DataFrame:
    """Adds a 1-based position, unique within each group."""
    w = Window.partitionBy(*group).orderBy(*ranking_order(metric, tie_keys))
    return df.withColumn(name, F.row_number().over(w).cast("int"))
