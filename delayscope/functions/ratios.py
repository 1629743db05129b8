"""Exact ratios of sums, rounded to two places half away from zero.

Dividing in Spark decimal limits the quotient's scale (a second rounding) and
dividing in double rounds in binary, so an exact half such as 1.005 could go
either way. The rounding is therefore done in integer arithmetic:

    round(scale * n / d, 2) = sign(n) * sign(d) * floor((200 * scale * |n| + |d|) / (2 * |d|)) / 100

The floor is taken exactly as ``(a - a % b) / b`` on decimal(38,0) values and
the result is returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 100) -> Column:
    """``scale * numerator / denominator`` rounded to 2 places, as double.

    NULL when either side is NULL or the denominator is 0.
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    a = (F.abs(n) * F.lit(200 * scale).cast(_WIDE) + F.abs(d)).cast(_WIDE)
    b = (F.abs(d) * F.lit(2).cast(_WIDE)).cast(_WIDE)
    safe_b = F.when(b == 0, F.lit(None).cast(_WIDE)).otherwise(b)
    hundredths = ((a - a % safe_b) / safe_b).cast("bigint")
    signed = hundredths * (F.signum(n) * F.signum(d)).cast("bigint")
    return (signed / F.lit(100.0)).cast("double")


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Percentage ``100 * n / d``, exact and rounded to two places; NULL for d = 0."""
    return rounded_ratio(numerator, denominator, 100)


def per_unit(numerator: Column | str, denominator: Column | str) -> Column:
    """Plain ratio ``n / d`` rounded to two places; NULL for d = 0."""
    return rounded_ratio(numerator, denominator, 1)


def kpi_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """The main KPI's rate: 0 when the denominator is 0, whatever the numerator; else NULL when either side is NULL."""
    return F.when(_col(denominator) == 0, F.lit(0.0)).otherwise(pct(numerator, denominator))


def sql_rounded_ratio(numerator: str, denominator: str, scale: int = 100) -> str:
    """The same rounding as Spark SQL text, for catalog views defined by a statement."""
    n, d = f"CAST({numerator} AS DECIMAL(38,0))", f"CAST({denominator} AS DECIMAL(38,0))"
    a = f"(abs({n}) * {200 * scale} + abs({d}))"
    b = f"(2 * abs({d}))"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) AS BIGINT) * "
        f"CAST(({a} - {a} % {b}) / {b} AS BIGINT) / 100.0 AS DOUBLE) END"
    )


def duckdb_rounded_ratio(numerator: str, denominator: str, scale: int = 100) -> str:
    """The same rounding as a DuckDB expression, for the SQL used to test queries."""
    n, d = f"CAST({numerator} AS HUGEINT)", f"CAST({denominator} AS HUGEINT)"
    return (
        f"(sign({n}) * sign({d}) * ((abs({n}) * {200 * scale} + abs({d})) // "
        f"(2 * nullif(abs({d}), 0))))::DOUBLE / 100"
    )
