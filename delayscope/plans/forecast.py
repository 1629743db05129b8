"""Forecast of each airport's delayed flights for the coming months.

Per airport, a least-squares line over the month index is fitted to the delayed
flights of all months. A month's weight halves with every ``half_life`` months
of age. A seasonal factor per calendar month (that month's average over all
years divided by the airport's overall monthly average) scales the trend.
Forecasts are never negative. An airport with fewer than ``trend_months`` months
of data is forecast at its average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.periods import period_index, period_month, period_year
from delayscope.operators.aggregate import AIRPORT, AIRPORT_MONTH, grouped_sums, month_range
from delayscope.sources.tables import read_delay_stats


def forecast_frame(flat: DataFrame, horizon: int = 3, half_life: int = 24, trend_months: int = 6) -> DataFrame:
    monthly = grouped_sums(month_range(flat), AIRPORT_MONTH, {"delayed": "flights_delayed"})
    monthly = monthly.where(F.col("delayed").isNotNull()).withColumn("period", period_index())
    last = F.max("period").over(Window.partitionBy(*AIRPORT))
    # The per-airport-month aggregate feeds three aggregates below; it is materialised once.
    monthly = monthly.withColumn("age", last - F.col("period")).checkpoint()
    w, x, y = F.pow(F.lit(0.5), F.col("age") / half_life), -F.col("age"), F.col("delayed")
    sums = monthly.groupBy(*AIRPORT).agg(
        F.sum(w).alias("w"),
        F.sum(w * x).alias("wx"),
        F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"),
        F.avg("delayed").alias("level"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("history_months"),
    )
    slope = F.expr("(w * wxy - wx * wy) / (w * wxx - wx * wx)")
    trended = F.col("history_months") >= trend_months
    fit = sums.withColumn("slope", F.when(trended, slope).otherwise(F.lit(0.0)))
    at_last = F.when(trended, F.expr("(wy - slope * wx) / w")).otherwise(F.col("level"))
    fit = fit.withColumn("at_last", at_last)
    seasonal = monthly.groupBy(*AIRPORT, "month").agg(F.avg("delayed").alias("month_avg"))
    overall = monthly.groupBy(*AIRPORT).agg(F.avg("delayed").alias("overall_avg"))
    factors = seasonal.join(overall, AIRPORT).select(
        *AIRPORT, "month",
        F.when(F.col("overall_avg") > 0, F.col("month_avg") / F.col("overall_avg")).otherwise(F.lit(1.0)).alias("factor"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ahead = fit.withColumn("horizon", steps)
    ahead = ahead.withColumn("target", F.col("last_period") + F.col("horizon"))
    ahead = ahead.withColumn("year", period_year(F.col("target"))).withColumn("month", period_month(F.col("target")))
    trend = F.col("at_last") + F.col("slope") * F.col("horizon")
    same_airport = [ahead[c].eqNullSafe(factors[c]) for c in AIRPORT] + [ahead["month"] == factors["month"]]
    joined = ahead.join(factors, same_airport, "left")
    seasonal_factor = F.when(F.col("history_months") >= trend_months, F.col("factor"))
    forecast = F.greatest(F.lit(0.0), trend * F.coalesce(seasonal_factor, F.lit(1.0)))
    return joined.select(
        *[ahead[c] for c in AIRPORT], ahead["year"], ahead["month"], ahead["horizon"].cast("int"),
        F.round(forecast, 1).alias("forecast_delayed"), ahead["history_months"],
    )


def forecast_monthly_delays(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Delayed flights forecast for each airport's next ``horizon`` months."""
    return forecast_frame(read_delay_stats(spark, folder), horizon)
