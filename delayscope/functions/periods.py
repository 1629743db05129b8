"""Year and month helpers: period index, partition directory names, UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; month_name is checked against these.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def period_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: ``year * 12 + month``, so consecutive months differ by 1."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m


def period_year(index: Column) -> Column:
    """Year of a period index built from months 1-12."""
    return F.floor((index - 1) / 12).cast("int")


def period_month(index: Column) -> Column:
    """Month 1-12 of a period index."""
    return ((index - 1) % 12 + 1).cast("int")


def _padded(value: Column, width: int) -> Column:
    # format_string pads without cutting wider or negative values.
    return F.format_string(f"%0{width}d", value)


def partition_directory(year: Column | str = "year", month: Column | str = "month") -> Column:
    """``year=YYYY/month=MM``: zero-padded, never truncated."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lit("year="), _padded(y, 4), F.lit("/month="), _padded(m, 2))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def month_start_utc(year: Column, month: Column) -> Column:
    """First instant of a month, UTC, as a timestamp."""
    return F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def english_month_name(month: Column | str = "month") -> Column:
    """English name of months 1-12, NULL otherwise."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m))
