"""Grouped sums over the flat table.

Sums skip NULLs and are NULL when every value is NULL, as SQL SUM is. Spark
plans them as a partial aggregate before the shuffle, so a hub airport holding
a large share of the rows is pre-summed on each task and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AIRPORT = ["airport_code", "airport_name"]
PERIOD = ["year", "month"]
AIRPORT_MONTH = AIRPORT + PERIOD


def total(column: str, alias: str) -> Column:
    """SUM as bigint."""
    return F.sum(F.col(column)).cast("bigint").alias(alias)


def grouped_sums(df: DataFrame, keys: list[str], measures: dict[str, str], *extra: Column) -> DataFrame:
    """``groupBy(keys)`` with ``alias = SUM(column)`` for each measure, plus extra aggregates."""
    aggs = [total(col, alias) for alias, col in measures.items()] + list(extra)
    return df.groupBy(*keys).agg(*aggs)


def month_range(df: DataFrame, lo: int = 1, hi: int = 12) -> DataFrame:
    """Rows whose month lies in ``lo..hi``."""
    return df.where(F.col("month").between(lo, hi))
