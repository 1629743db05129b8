"""Per-airport reports: yearly and lifetime totals, shares, rankings, rates over time.

Every job first aggregates the raw rows to one row per airport and period
(partial aggregation before the shuffle, so a hub airport is never gathered
in one task). Windows then run on that aggregate, where one airport has at most
one row per month, and joins to an earlier period are null-safe equi-joins on
the airport key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.periods import period_index, period_month, period_year
from delayscope.functions.ratios import duckdb_rounded_ratio, pct, per_unit, rounded_ratio
from delayscope.operators.aggregate import AIRPORT, AIRPORT_MONTH, grouped_sums, month_range
from delayscope.operators.ranking import rank_within
from delayscope.sources.tables import read_delay_stats


def monthly_rates(flat: DataFrame) -> DataFrame:
    """Per airport and month: flight and delayed sums and the rounded delay rate."""
    sums = grouped_sums(flat, AIRPORT_MONTH, {"total_flights": "flights_total", "total_delayed": "flights_delayed"})
    return sums.withColumn("pct_delayed", pct("total_delayed", "total_flights"))


def airport_yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals and rates per airport, all month values included."""
    flat = read_delay_stats(spark, folder)
    sums = grouped_sums(
        flat,
        AIRPORT + ["year"],
        {
            "total_flights": "flights_total",
            "total_delayed": "flights_delayed",
            "total_cancelled": "flights_cancelled",
            "total_delay_minutes": "minutes_total",
        },
        F.countDistinct("month").alias("months"),
    )
    return sums.select(
        *AIRPORT, "year", "total_flights", "total_delayed", "total_cancelled", "total_delay_minutes",
        pct("total_delayed", "total_flights").alias("pct_delayed"),
        per_unit("total_delay_minutes", "total_delayed").alias("avg_minutes_per_delayed_flight"),
        "months",
    )


def airport_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One line per airport over all time: first and last month, months with data, totals, rate."""
    flat = month_range(read_delay_stats(spark, folder)).withColumn("period", period_index())
    sums = grouped_sums(
        flat,
        AIRPORT,
        {"total_flights": "flights_total", "total_delayed": "flights_delayed", "total_delay_minutes": "minutes_total"},
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").alias("months"),
    )
    return sums.select(
        *AIRPORT,
        period_year(F.col("first_period")).alias("first_year"),
        period_month(F.col("first_period")).alias("first_month"),
        period_year(F.col("last_period")).alias("last_year"),
        period_month(F.col("last_period")).alias("last_month"),
        "months", "total_flights", "total_delayed", "total_delay_minutes",
        pct("total_delayed", "total_flights").alias("pct_delayed"),
    )


def airport_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport's share of all flights in its month."""
    flat = read_delay_stats(spark, folder)
    per_airport = grouped_sums(flat, AIRPORT_MONTH, {"total_flights": "flights_total"})
    month_total = F.sum("total_flights").over(Window.partitionBy("year", "month"))
    return per_airport.withColumn("month_flights", month_total.cast("bigint")).select(
        *AIRPORT_MONTH, "total_flights", "month_flights", pct("total_flights", "month_flights").alias("share_pct")
    )


CAUSES = {
    "carrier_minutes": "minutes_carrier",
    "late_aircraft_minutes": "minutes_late_aircraft",
    "nas_minutes": "minutes_national_system",
    "security_minutes": "minutes_security",
    "weather_minutes": "minutes_weather",
}
CAUSE_SHARE_NAMES = {
    "carrier_minutes": "pct_carrier",
    "late_aircraft_minutes": "pct_late_aircraft",
    "nas_minutes": "pct_nas",
    "security_minutes": "pct_security",
    "weather_minutes": "pct_weather",
}


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport-month's delay minutes split into five causes, with each cause's share."""
    flat = read_delay_stats(spark, folder)
    sums = grouped_sums(flat, AIRPORT_MONTH, CAUSES)
    cols = [F.col(c) for c in CAUSES]
    all_null = F.coalesce(*cols).isNull()
    cause_total = F.when(~all_null, sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0).cast("bigint")))
    sums = sums.withColumn("cause_total", cause_total.cast("bigint"))
    return sums.select(
        *AIRPORT_MONTH, *CAUSES.keys(), "cause_total",
        *[pct(c, "cause_total").alias(name) for c, name in CAUSE_SHARE_NAMES.items()],
    )


def worst_month_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """For each airport, the month or months with its highest rounded delay rate."""
    rates = monthly_rates(read_delay_stats(spark, folder)).where(F.col("pct_delayed").isNotNull())
    best = F.max("pct_delayed").over(Window.partitionBy(*AIRPORT))
    return (
        rates.withColumn("worst", best)
        .where(F.col("pct_delayed") == F.col("worst"))
        .select(*AIRPORT_MONTH, "pct_delayed", "total_flights")
    )


def year_over_year_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport-month's rate next to the same month a year earlier.

    One scan: on the per-airport-month aggregate, a window per airport and
    calendar month (at most one row per year) looks back one row and keeps it
    only when it is exactly the previous year.
    """
    rates = monthly_rates(month_range(read_delay_stats(spark, folder))).select(*AIRPORT_MONTH, "pct_delayed")
    w = Window.partitionBy(*AIRPORT, "month").orderBy("year")
    stepped = rates.select(
        "*", F.lag("year").over(w).alias("prev_year"), F.lag("pct_delayed").over(w).alias("prev_pct_delayed")
    )
    return stepped.where(F.col("prev_year") == F.col("year") - 1).select(
        *AIRPORT_MONTH, "pct_delayed", "prev_pct_delayed",
        F.round(F.col("pct_delayed") - F.col("prev_pct_delayed"), 2).alias("change_pct_points"),
    )


def rolling_12_month_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-calendar-month delay rate per airport, for each month with data."""
    monthly = grouped_sums(
        month_range(read_delay_stats(spark, folder)),
        AIRPORT_MONTH,
        {"flights": "flights_total", "delayed": "flights_delayed"},
    ).withColumn("period", period_index())
    w = Window.partitionBy(*AIRPORT).orderBy("period").rangeBetween(-11, 0)
    rolled = monthly.select(
        *AIRPORT_MONTH,
        F.sum("flights").over(w).cast("bigint").alias("window_flights"),
        F.sum("delayed").over(w).cast("bigint").alias("window_delayed"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_with_data"),
    )
    return rolled.withColumn("pct_delayed", pct("window_delayed", "window_flights"))


def yearly_minutes(flat: DataFrame) -> DataFrame:
    return grouped_sums(flat, AIRPORT + ["year"], {"total_delay_minutes": "minutes_total"})


def airport_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank airports by yearly delay minutes and show the move from the previous year.

    One scan: ranks are a window per year on the yearly aggregate, and the
    previous year's rank is a look-back in a window per airport, kept only when
    it is exactly the year before.
    """
    sums = yearly_minutes(read_delay_stats(spark, folder)).where(F.col("total_delay_minutes").isNotNull())
    ranked = rank_within(sums, ["year"], "total_delay_minutes", AIRPORT)
    w = Window.partitionBy(*AIRPORT).orderBy("year")
    stepped = ranked.select("*", F.lag("year").over(w).alias("py"), F.lag("rank").over(w).alias("pr"))
    prev_rank = F.when(F.col("py") == F.col("year") - 1, F.col("pr")).cast("int")
    return stepped.select(
        "year", *AIRPORT, "total_delay_minutes", "rank", prev_rank.alias("prev_rank"),
        (prev_rank - F.col("rank")).cast("int").alias("rank_change"),
    )


def top_delay_minutes_by_year(spark: SparkSession, folder: str, k: int = 35) -> DataFrame:
    """For every year, the k airports with the most delay minutes, ranked within the year."""
    ranked = rank_within(yearly_minutes(read_delay_stats(spark, folder)), ["year"], "total_delay_minutes", AIRPORT)
    return ranked.where(F.col("rank") <= k).select("year", "rank", *AIRPORT, "total_delay_minutes")


def top_delay_rate_by_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every year, the k airports with the highest rounded delay rate."""
    flat = read_delay_stats(spark, folder)
    sums = grouped_sums(
        flat, AIRPORT + ["year"], {"total_flights": "flights_total", "total_delayed": "flights_delayed"}
    ).withColumn("pct_delayed", pct("total_delayed", "total_flights"))
    ranked = rank_within(sums, ["year"], "pct_delayed", AIRPORT)
    return ranked.where(F.col("rank") <= k).select(
        "year", "rank", *AIRPORT, "total_flights", "total_delayed", "pct_delayed"
    )


def airport_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport's rounded monthly rate as a percentile among that month's airports."""
    rates = monthly_rates(month_range(read_delay_stats(spark, folder))).where(F.col("pct_delayed").isNotNull())
    w = Window.partitionBy("year", "month").orderBy("pct_delayed")
    return rates.select(*AIRPORT_MONTH, "pct_delayed", F.percent_rank().over(w).alias("percentile"))


def approx_delay_rate_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of airport rates per month.

    ``percentile_approx`` keeps a bounded sketch per month and merges sketches
    across tasks, so the cost does not grow with the number of airports.
    """
    rates = monthly_rates(month_range(read_delay_stats(spark, folder))).where(F.col("pct_delayed").isNotNull())
    q = F.percentile_approx("pct_delayed", [0.5, 0.9, 0.99], accuracy)
    agg = rates.groupBy("year", "month").agg(F.count(F.lit(1)).alias("airports"), q.alias("q"))
    return agg.select(
        "year", "month", "airports",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def delay_rate_anomalies(spark: SparkSession, folder: str, z: float = 3.0, min_months: int = 12) -> DataFrame:
    """Airport-months whose unrounded delay rate lies more than z standard deviations from the airport's mean."""
    sums = grouped_sums(
        month_range(read_delay_stats(spark, folder)), AIRPORT_MONTH,
        {"flights": "flights_total", "delayed": "flights_delayed"},
    )
    usable = sums.where((F.col("flights") != 0) & F.col("delayed").isNotNull())
    rated = usable.withColumn("delay_rate", F.col("delayed").cast("double") / F.col("flights").cast("double"))
    w = Window.partitionBy(*AIRPORT)
    stats = rated.select(
        *AIRPORT_MONTH, "delay_rate",
        F.avg("delay_rate").over(w).alias("mean_rate"),
        F.stddev_pop("delay_rate").over(w).alias("std_rate"),
        F.count(F.lit(1)).over(w).alias("n"),
    )
    flagged = stats.where(
        (F.col("n") >= min_months)
        & (F.col("std_rate") > 0)
        & (F.abs(F.col("delay_rate") - F.col("mean_rate")) > F.lit(z) * F.col("std_rate"))
    )
    return flagged.select(
        *AIRPORT_MONTH, "delay_rate", "mean_rate", "std_rate",
        ((F.col("delay_rate") - F.col("mean_rate")) / F.col("std_rate")).alias("z_score"),
    )


def period_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing months between each airport's first and last reported month."""
    months = month_range(read_delay_stats(spark, folder)).select(*AIRPORT, period_index().alias("period")).distinct()
    w = Window.partitionBy(*AIRPORT).orderBy("period")
    stepped = months.withColumn("next_period", F.lead("period").over(w))
    gaps = stepped.where(F.col("next_period") - F.col("period") > 1)
    start = F.col("period") + 1
    end = F.col("next_period") - 1
    return gaps.select(
        *AIRPORT,
        period_year(start).alias("gap_start_year"),
        period_month(start).alias("gap_start_month"),
        period_year(end).alias("gap_end_year"),
        period_month(end).alias("gap_end_month"),
        (F.col("next_period") - F.col("period") - 1).cast("int").alias("missing_months"),
    )



def below_national_delay_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive calendar months in which an airport's delay rate was at or below the nation's.

    Rates are sums of delayed over sums of flights for the month (months
    1-12); the nationwide sums take every row of the month. A month counts
    when both totals are positive and the delayed sums are known; the
    comparison is exact, by cross-multiplying the sums in decimal(38,0).
    Each maximal run is one row, so an airport may have several.
    """
    flat = month_range(read_delay_stats(spark, folder)).where(F.col("year").isNotNull())
    measures = {"total": "flights_total", "delayed": "flights_delayed"}
    airport = grouped_sums(flat.where(F.col("airport_code").isNotNull()), AIRPORT_MONTH, measures)
    national = grouped_sums(flat, ["year", "month"], {"n_total": "flights_total", "n_delayed": "flights_delayed"})
    # One row per month, bounded by the calendar.
    both = airport.join(F.broadcast(national), ["year", "month"])

    def exact(c: str):
        return F.col(c).cast("decimal(38,0)")

    at_or_below = (F.col("total") > 0) & (F.col("n_total") > 0) & (
        exact("delayed") * exact("n_total") <= exact("n_delayed") * exact("total")
    )
    good = both.where(at_or_below).select(*AIRPORT, period_index().alias("period"))
    # Consecutive periods share period minus their position within the airport.
    order = Window.partitionBy(*AIRPORT).orderBy("period")
    islands = good.withColumn("island", F.col("period") - F.row_number().over(order))
    runs = islands.groupBy(*AIRPORT, "island").agg(
        F.min("period").alias("first"), F.max("period").alias("last"), F.count(F.lit(1)).alias("months")
    )
    return runs.select(
        *AIRPORT,
        period_year(F.col("first")).alias("first_year"), period_month(F.col("first")).alias("first_month"),
        period_year(F.col("last")).alias("last_year"), period_month(F.col("last")).alias("last_month"),
        "months",
    )


def traffic_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated each month's flights are on a few airports.

    ``hhi`` is the Herfindahl index of airport traffic shares on the 0-10000
    scale (10000 when one airport has all flights), computed exactly as
    ``10000 * sum(f^2) / (sum f)^2`` over per-airport flight sums.
    ``top_share_pct`` is the busiest airport's share. Airports whose flight
    sum is NULL add nothing; ``airports`` counts those with flights above 0.
    Two aggregations: per airport-month (combined before the shuffle), then
    per month on that small aggregate.
    """
    flat = read_delay_stats(spark, folder)
    per_airport = grouped_sums(flat, AIRPORT_MONTH, {"f": "flights_total"})
    wide = F.col("f").cast("decimal(38,0)")
    months = per_airport.groupBy("year", "month").agg(
        F.count(F.when(F.col("f") > 0, True)).alias("airports"),
        F.sum("f").cast("bigint").alias("month_flights"),
        F.sum(wide * wide).cast("decimal(38,0)").alias("sum_sq"),
        F.max("f").alias("top_flights"),
    )
    squared_total = (F.col("month_flights").cast("decimal(38,0)") * F.col("month_flights").cast("decimal(38,0)"))
    return months.select(
        "year", "month", "airports", "month_flights",
        rounded_ratio(F.col("sum_sq"), squared_total.cast("decimal(38,0)"), 10000).alias("hhi"),
        pct("top_flights", "month_flights").alias("top_share_pct"),
    )


def airport_diversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Diverted flights per airport and year, and their share of all flights.

    Only valid months (1-12) count. ``pct_diverted`` is the exact, rounded
    percentage of summed diverted over summed flights; NULL when the flight
    sum is 0 or NULL. One aggregation, combined per task before the shuffle.
    """
    flat = month_range(read_delay_stats(spark, folder))
    sums = grouped_sums(
        flat, AIRPORT + ["year"], {"total_flights": "flights_total", "total_diverted": "flights_diverted"}
    )
    return sums.withColumn("pct_diverted", pct("total_diverted", "total_flights"))


# DuckDB statements computing the same results, used to test the queries.
def _r(n: str, d: str, scale: int = 100) -> str:
    return duckdb_rounded_ratio(n, d, scale)


_RATE = _r("sum(flights_delayed)", "sum(flights_total)")

AIRPORT_YEARLY_SUMMARY_SQL = f"""
SELECT airport_code, airport_name, year, sum(flights_total)::BIGINT AS total_flights,
  sum(flights_delayed)::BIGINT AS total_delayed, sum(flights_cancelled)::BIGINT AS total_cancelled,
  sum(minutes_total)::BIGINT AS total_delay_minutes, {_RATE} AS pct_delayed,
  {_r("sum(minutes_total)", "sum(flights_delayed)", 1)} AS avg_minutes_per_delayed_flight,
  count(DISTINCT month)::BIGINT AS months
FROM delay_stats GROUP BY airport_code, airport_name, year
"""

AIRPORT_LIFETIME_TOTALS_SQL = f"""
SELECT airport_code, airport_name,
  (min(year * 12 + month) - 1) // 12 AS first_year, (min(year * 12 + month) - 1) % 12 + 1 AS first_month,
  (max(year * 12 + month) - 1) // 12 AS last_year, (max(year * 12 + month) - 1) % 12 + 1 AS last_month,
  count(DISTINCT year * 12 + month)::BIGINT AS months,
  sum(flights_total)::BIGINT AS total_flights, sum(flights_delayed)::BIGINT AS total_delayed,
  sum(minutes_total)::BIGINT AS total_delay_minutes, {_RATE} AS pct_delayed
FROM delay_stats WHERE month BETWEEN 1 AND 12 GROUP BY airport_code, airport_name
"""

AIRPORT_TRAFFIC_SHARE_SQL = f"""
WITH a AS (SELECT airport_code, airport_name, year, month, sum(flights_total)::BIGINT AS total_flights
           FROM delay_stats GROUP BY ALL),
m AS (SELECT *, (sum(total_flights) OVER (PARTITION BY year, month))::BIGINT AS month_flights FROM a)
SELECT airport_code, airport_name, year, month, total_flights, month_flights,
  {_r("total_flights", "month_flights")} AS share_pct FROM m
"""

DELAY_CAUSE_SHARES_SQL = f"""
WITH s AS (
  SELECT airport_code, airport_name, year, month,
    sum(minutes_carrier)::BIGINT AS carrier_minutes, sum(minutes_late_aircraft)::BIGINT AS late_aircraft_minutes,
    sum(minutes_national_system)::BIGINT AS nas_minutes, sum(minutes_security)::BIGINT AS security_minutes,
    sum(minutes_weather)::BIGINT AS weather_minutes
  FROM delay_stats GROUP BY ALL),
t AS (SELECT *, CASE WHEN coalesce(carrier_minutes, late_aircraft_minutes, nas_minutes, security_minutes,
                                   weather_minutes) IS NULL THEN NULL
       ELSE (coalesce(carrier_minutes, 0) + coalesce(late_aircraft_minutes, 0) + coalesce(nas_minutes, 0)
             + coalesce(security_minutes, 0) + coalesce(weather_minutes, 0)) END::BIGINT AS cause_total FROM s)
SELECT airport_code, airport_name, year, month, carrier_minutes, late_aircraft_minutes, nas_minutes,
  security_minutes, weather_minutes, cause_total,
  {_r("carrier_minutes", "cause_total")} AS pct_carrier,
  {_r("late_aircraft_minutes", "cause_total")} AS pct_late_aircraft,
  {_r("nas_minutes", "cause_total")} AS pct_nas,
  {_r("security_minutes", "cause_total")} AS pct_security,
  {_r("weather_minutes", "cause_total")} AS pct_weather
FROM t
"""

_MONTHLY_RATES = f"""
SELECT airport_code, airport_name, year, month, sum(flights_total)::BIGINT AS total_flights,
  sum(flights_delayed)::BIGINT AS total_delayed, {_RATE} AS pct_delayed
FROM delay_stats {{where}} GROUP BY airport_code, airport_name, year, month
"""

WORST_MONTH_PER_AIRPORT_SQL = f"""
WITH r AS ({_MONTHLY_RATES.format(where="")}),
m AS (SELECT *, max(pct_delayed) OVER (PARTITION BY airport_code, airport_name) AS worst
      FROM r WHERE pct_delayed IS NOT NULL)
SELECT airport_code, airport_name, year, month, pct_delayed, total_flights FROM m WHERE pct_delayed = worst
"""

YEAR_OVER_YEAR_DELAY_RATE_SQL = f"""
WITH r AS ({_MONTHLY_RATES.format(where="WHERE month BETWEEN 1 AND 12")})
SELECT c.airport_code, c.airport_name, c.year, c.month, c.pct_delayed, p.pct_delayed AS prev_pct_delayed,
  round(c.pct_delayed - p.pct_delayed, 2) AS change_pct_points
FROM r c JOIN r p ON c.airport_code IS NOT DISTINCT FROM p.airport_code
  AND c.airport_name IS NOT DISTINCT FROM p.airport_name AND p.year = c.year - 1 AND p.month = c.month
"""

ROLLING_12_MONTH_DELAY_RATE_SQL = f"""
WITH m AS (SELECT airport_code, airport_name, year, month, year * 12 + month AS period,
             sum(flights_total) AS flights, sum(flights_delayed) AS delayed
           FROM delay_stats WHERE month BETWEEN 1 AND 12 GROUP BY ALL),
w AS (SELECT c.airport_code, c.airport_name, c.year, c.month, sum(p.flights)::BIGINT AS window_flights,
        sum(p.delayed)::BIGINT AS window_delayed, count(*)::INT AS months_with_data
      FROM m c JOIN m p ON c.airport_code IS NOT DISTINCT FROM p.airport_code
        AND c.airport_name IS NOT DISTINCT FROM p.airport_name AND p.period BETWEEN c.period - 11 AND c.period
      GROUP BY ALL)
SELECT *, {_r("window_delayed", "window_flights")} AS pct_delayed FROM w
"""

_YEARLY_RANKED = """
SELECT year, airport_code, airport_name, total_delay_minutes,
  row_number() OVER (PARTITION BY year ORDER BY total_delay_minutes DESC NULLS LAST,
                     airport_code ASC NULLS FIRST, airport_name ASC NULLS FIRST)::INT AS rank
FROM (SELECT year, airport_code, airport_name, sum(minutes_total)::BIGINT AS total_delay_minutes
      FROM delay_stats GROUP BY ALL) {where}
"""

AIRPORT_RANK_CHANGES_SQL = f"""
WITH r AS ({_YEARLY_RANKED.format(where="WHERE total_delay_minutes IS NOT NULL")})
SELECT c.year, c.airport_code, c.airport_name, c.total_delay_minutes, c.rank, p.rank AS prev_rank,
  (p.rank - c.rank)::INT AS rank_change
FROM r c LEFT JOIN r p ON c.airport_code IS NOT DISTINCT FROM p.airport_code
  AND c.airport_name IS NOT DISTINCT FROM p.airport_name AND p.year = c.year - 1
"""

TOP_DELAY_MINUTES_BY_YEAR_SQL = f"""
SELECT year, rank, airport_code, airport_name, total_delay_minutes
FROM ({_YEARLY_RANKED.format(where="")}) WHERE rank <= 35
"""

TOP_DELAY_RATE_BY_YEAR_SQL = f"""
SELECT year, rank, airport_code, airport_name, total_flights, total_delayed, pct_delayed FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY pct_delayed DESC NULLS LAST,
                               airport_code ASC NULLS FIRST, airport_name ASC NULLS FIRST)::INT AS rank
  FROM (SELECT year, airport_code, airport_name, sum(flights_total)::BIGINT AS total_flights,
          sum(flights_delayed)::BIGINT AS total_delayed, {_RATE} AS pct_delayed
        FROM delay_stats GROUP BY ALL))
WHERE rank <= 10
"""

AIRPORT_PERCENTILE_RANK_SQL = f"""
WITH r AS ({_MONTHLY_RATES.format(where="WHERE month BETWEEN 1 AND 12")})
SELECT airport_code, airport_name, year, month, pct_delayed,
  CASE WHEN count(*) OVER (PARTITION BY year, month) = 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY year, month ORDER BY pct_delayed) - 1)::DOUBLE
            / (count(*) OVER (PARTITION BY year, month) - 1) END AS percentile
FROM r WHERE pct_delayed IS NOT NULL
"""

DELAY_RATE_ANOMALIES_SQL = """
WITH m AS (SELECT airport_code, airport_name, year, month,
             sum(flights_delayed)::DOUBLE / sum(flights_total)::DOUBLE AS delay_rate
           FROM delay_stats WHERE month BETWEEN 1 AND 12 GROUP BY ALL
           HAVING sum(flights_total) <> 0 AND sum(flights_delayed) IS NOT NULL),
s AS (SELECT *, avg(delay_rate) OVER a AS mean_rate, stddev_pop(delay_rate) OVER a AS std_rate,
        count(*) OVER a AS n FROM m WINDOW a AS (PARTITION BY airport_code, airport_name))
SELECT airport_code, airport_name, year, month, delay_rate, mean_rate, std_rate,
  (delay_rate - mean_rate) / std_rate AS z_score
FROM s WHERE n >= 12 AND std_rate > 0 AND abs(delay_rate - mean_rate) > 3 * std_rate
"""

PERIOD_COVERAGE_GAPS_SQL = """
WITH p AS (SELECT DISTINCT airport_code, airport_name, year * 12 + month AS period
           FROM delay_stats WHERE month BETWEEN 1 AND 12),
n AS (SELECT *, lead(period) OVER (PARTITION BY airport_code, airport_name ORDER BY period) AS next_period FROM p)
SELECT airport_code, airport_name, (period) // 12 AS gap_start_year, (period) % 12 + 1 AS gap_start_month,
  (next_period - 2) // 12 AS gap_end_year, (next_period - 2) % 12 + 1 AS gap_end_month,
  (next_period - period - 1)::INT AS missing_months
FROM n WHERE next_period - period > 1
"""

BELOW_NATIONAL_DELAY_STREAKS_SQL = """
WITH flat AS (SELECT * FROM delay_stats WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL),
a AS (SELECT airport_code, airport_name, year, month, sum(flights_total) AS total, sum(flights_delayed) AS delayed
      FROM flat WHERE airport_code IS NOT NULL GROUP BY ALL),
n AS (SELECT year, month, sum(flights_total) AS n_total, sum(flights_delayed) AS n_delayed FROM flat GROUP BY ALL),
good AS (SELECT a.airport_code, a.airport_name, a.year * 12 + a.month AS period, a.year, a.month
         FROM a JOIN n USING (year, month)
         WHERE a.total > 0 AND n.n_total > 0 AND a.delayed * n.n_total <= n.n_delayed * a.total),
isl AS (SELECT *, period - row_number() OVER (PARTITION BY airport_code, airport_name ORDER BY period) AS island
        FROM good)
SELECT airport_code, airport_name, arg_min(year, period) AS first_year, arg_min(month, period) AS first_month,
  arg_max(year, period) AS last_year, arg_max(month, period) AS last_month, count(*)::BIGINT AS months
FROM isl GROUP BY airport_code, airport_name, island
"""

TRAFFIC_CONCENTRATION_SQL = f"""
WITH a AS (SELECT airport_code, airport_name, year, month, sum(flights_total)::HUGEINT AS f
           FROM delay_stats GROUP BY ALL),
m AS (SELECT year, month, count(*) FILTER (WHERE f > 0) AS airports, sum(f)::BIGINT AS month_flights,
        sum(f * f)::HUGEINT AS sum_sq, max(f)::BIGINT AS top_flights FROM a GROUP BY ALL)
SELECT year, month, airports, month_flights,
  {_r("sum_sq", "(month_flights::HUGEINT * month_flights::HUGEINT)", 10000)} AS hhi,
  {_r("top_flights", "month_flights")} AS top_share_pct
FROM m
"""

AIRPORT_DIVERSION_RATE_SQL = f"""
SELECT airport_code, airport_name, year, sum(flights_total)::BIGINT AS total_flights,
  sum(flights_diverted)::BIGINT AS total_diverted,
  {_r("sum(flights_diverted)", "sum(flights_total)")} AS pct_diverted
FROM delay_stats WHERE month BETWEEN 1 AND 12 GROUP BY airport_code, airport_name, year
"""
