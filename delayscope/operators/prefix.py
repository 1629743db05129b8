"""Running maximum over strictly earlier times, computed without a global sort.

Rows are cut into coarse time buckets. Each bucket's maximum is taken, the
(small) list of bucket maxima gives every bucket the maximum of all earlier
buckets, and a window inside each bucket adds the running maximum of earlier
rows of the same bucket. No step gathers all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Hours since 1970 of a timestamp: fine enough that a bulk upload spreads over many buckets."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


def max_before(df: DataFrame, time_col: str, value_col: str, out_col: str, bucket: Column | None = None) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` among rows with a strictly smaller ``time_col``.

    NULL when no earlier row exists. ``df`` should hold one row per time point
    or per item (for example one per file), not raw data rows.
    """
    b = bucket if bucket is not None else hour_bucket(F.col(time_col))
    staged = df.withColumn("_bucket", b).withColumn("_t", F.unix_micros(F.col(time_col)))
    per_bucket = staged.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    # One row per bucket: a running maximum over earlier buckets is cheap here.
    carry = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    inside = Window.partitionBy("_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.max(value_col).over(inside))
    joined = local.join(carry, "_bucket", "left")
    result = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out_col, result).drop("_bucket", "_t", "_local", "_carry")
