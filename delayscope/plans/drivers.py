"""What moves delay rates: airports behind the nationwide change, and airports whose rates move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.operators.aggregate import grouped_sums
from delayscope.plans.cleaning import clean_code, upper_code
from delayscope.sources.tables import read_delay_stats

#: Airports compared with each other in one task.
BLOCK = 256
#: Excesses closer than this are the same but for rounding in the division.
SAME = 1e-12


def rated(rows: DataFrame) -> DataFrame:
    """Rows that have a delay rate."""
    return rows.where("flights_total > 0 AND flights_delayed IS NOT NULL")


def change_drivers(rows: DataFrame) -> DataFrame:
    """Splits each year's change in the nationwide delay rate into every airport's own rate and its share of traffic.

    Each airport-year counts once as this year and once as the year before the
    next, so the two years meet in one grouping instead of an outer join. An
    airport missing in one of them has no traffic there and the other year's rate.
    """
    sums = grouped_sums(
        rated(rows).withColumn("airport_code", upper_code()), ["airport_code", "year"], {"flights": "flights_total", "delayed": "flights_delayed"}
    )
    nation = sums.groupBy("year").agg(F.sum("flights").alias("all_flights"), F.sum("delayed").alias("all_delayed"))
    nation = nation.select("year", "all_flights", (100 * F.col("all_delayed") / F.col("all_flights")).alias("national"))
    airports = sums.join(nation, "year").select(
        "airport_code", "year", (F.col("flights") / F.col("all_flights")).alias("share"), (100 * F.col("delayed") / F.col("flights")).alias("rate")
    )
    now = airports.select("airport_code", "year", F.col("share").alias("s1"), F.col("rate").alias("r1"), *[F.lit(None).cast("double").alias(c) for c in ("s0", "r0")])
    before = airports.select(
        "airport_code", (F.col("year") + 1).alias("year"), *[F.lit(None).cast("double").alias(c) for c in ("s1", "r1")], F.col("share").alias("s0"), F.col("rate").alias("r0")
    )
    both = now.unionByName(before).groupBy("airport_code", "year").agg(*[F.max(c).alias(c) for c in ("s0", "s1", "r0", "r1")])
    years = nation.select("year", F.col("national").alias("n1")).join(
        nation.select((F.col("year") + 1).alias("year"), F.col("national").alias("n0")), "year"
    )
    s0, s1 = (F.coalesce(c, F.lit(0.0)) for c in ("s0", "s1"))
    r0, r1 = F.coalesce("r0", "r1"), F.coalesce("r1", "r0")
    n0, n1 = F.col("n0"), F.col("n1")
    return both.join(years, "year").select(
        "airport_code",
        "year",
        ((s0 + s1) / 2 * (r1 - r0)).alias("rate_effect"),
        ((s1 - s0) * ((r0 + r1) / 2 - (n0 + n1) / 2)).alias("share_effect"),
        (n1 - n0).alias("national_change"),
    )


def delay_rate_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which airports drove each year's change in the nationwide delay rate."""
    return change_drivers(read_delay_stats(spark, folder))


def monthly_excess(rows: DataFrame) -> DataFrame:
    """Each airport's delay rate minus the nationwide one, per month; rows without a code count nationwide only."""
    usable = rated(rows).where("month BETWEEN 1 AND 12").withColumn("airport_code", clean_code())
    sums = grouped_sums(usable, ["airport_code", "year", "month"], {"flights": "flights_total", "delayed": "flights_delayed"})
    nation = sums.groupBy("year", "month").agg((F.sum("delayed") / F.sum("flights")).alias("national"))
    named = sums.where("airport_code IS NOT NULL").join(nation, ["year", "month"])
    return named.select(
        "airport_code", (F.col("year") * 12 + F.col("month") - 1).alias("period"), (F.col("delayed") / F.col("flights") - F.col("national")).alias("excess")
    )


def _matrix(rows: pd.DataFrame, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Airport codes in order, and one row of excesses each; NaN where a month is missing."""
    codes, at = np.unique(rows["airport_code"].to_numpy(dtype=object), return_inverse=True)
    values = np.full((len(codes), len(periods)), np.nan)
    values[at, np.searchsorted(periods, rows["period"])] = rows["excess"]
    return codes, values


def _correlate(min_months: int, k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["own"]], rows[~rows["own"]]
        found: list[pd.DataFrame] = []
        if len(left) and len(right):
            periods = np.unique(np.concatenate([left["period"], right["period"]]))
            codes, own = _matrix(left, periods)
            peers, others = _matrix(right, periods)
            found = list(_best(codes, own, peers, others, min_months, k))
        return pd.concat(found) if found else pd.DataFrame({"airport_code": [], "peer_code": [], "months": [], "correlation": []})

    return run


def _best(codes, own, peers, others, min_months: int, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best peers of each airport among the given ones, and all that tie with the last."""
    for code, excess in zip(codes, own):
        shared = ~np.isnan(excess) & ~np.isnan(others)
        months = shared.sum(axis=1)
        use = (months >= max(min_months, 2)) & (peers != code)
        shared, months, y = shared[use], months[use, None], others[use]
        x = np.broadcast_to(excess, y.shape)
        varies = np.ones(len(y), bool)
        centred = []
        for v in (x, y):
            varies &= np.where(shared, v, -np.inf).max(axis=1, initial=-np.inf) - np.where(shared, v, np.inf).min(axis=1, initial=np.inf) > SAME
            v = np.where(shared, v, 0.0)
            centred.append(np.where(shared, v - v.sum(axis=1, keepdims=True) / months, 0.0))
        a, b = (c[varies] for c in centred)
        r = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        out = pd.DataFrame({"airport_code": code, "peer_code": peers[use][varies], "months": months[varies, 0], "correlation": np.clip(r, -1, 1)})
        if len(out) > k:
            out = out[out["correlation"] >= np.sort(r)[-k] - SAME]
        yield out


def correlated_airports(rows: DataFrame, min_months: int = 24, k: int = 10) -> DataFrame:
    """For each airport the ``k`` others whose excess delay rates correlate best with its own.

    Airports are dealt into blocks, and each pair of blocks is one small matrix
    job that returns only the best peers, so pairs of airports times months are
    never laid out as rows. Correlations equal to 12 digits tie; the smaller code comes first.
    """
    excess = monthly_excess(rows).checkpoint()
    blocks = max(1, -(-excess.select("airport_code").distinct().count() // BLOCK))
    dealt = excess.withColumn("block", F.pmod(F.xxhash64("airport_code"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    values = ["airport_code", "period", "excess"]
    left = dealt.select(*values, F.lit(True).alias("own"), F.col("block").alias("a"), every.alias("b"))
    right = dealt.select(*values, F.lit(False).alias("own"), every.alias("a"), F.col("block").alias("b"))
    found = left.unionByName(right).groupBy("a", "b").applyInPandas(
        _correlate(min_months, k), "airport_code string, peer_code string, months bigint, correlation double"
    )
    order = Window.partitionBy("airport_code").orderBy(F.round("correlation", 12).desc(), "peer_code")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("airport_code", "rank", "peer_code", "months", "correlation")


def airport_delay_correlations(spark: SparkSession, folder: str, min_months: int = 24, k: int = 10) -> DataFrame:
    """Airports whose delay rates rise and fall together beyond the nationwide pattern."""
    return correlated_airports(read_delay_stats(spark, folder), min_months, k)


_UPPER = "translate(trim(airport_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

# DuckDB statements computing the same results, used to test the queries.
DELAY_RATE_CHANGE_DRIVERS_SQL = f"""
WITH a AS (
  SELECT {_UPPER} AS code, year, sum(flights_total) AS f, sum(flights_delayed) AS d
  FROM delay_stats WHERE flights_total > 0 AND flights_delayed IS NOT NULL GROUP BY ALL),
n AS (SELECT year, sum(f) AS f, 100.0 * sum(d) / sum(f) AS r FROM a GROUP BY year),
spans AS (SELECT n1.year, n0.r AS n0, n1.r AS n1, n0.f AS f0, n1.f AS f1 FROM n n1 JOIN n n0 ON n0.year = n1.year - 1),
pairs AS (SELECT DISTINCT s.*, a.code FROM spans s JOIN a ON a.year IN (s.year, s.year - 1)),
both_years AS (
  SELECT p.*, coalesce(x.f / p.f0, 0) AS s0, coalesce(y.f / p.f1, 0) AS s1,
    coalesce(100.0 * x.d / x.f, 100.0 * y.d / y.f) AS r0, coalesce(100.0 * y.d / y.f, 100.0 * x.d / x.f) AS r1
  FROM pairs p LEFT JOIN a x ON x.code IS NOT DISTINCT FROM p.code AND x.year = p.year - 1
  LEFT JOIN a y ON y.code IS NOT DISTINCT FROM p.code AND y.year = p.year)
SELECT code, year, (s0 + s1) / 2 * (r1 - r0), (s1 - s0) * ((r0 + r1) / 2 - (n0 + n1) / 2), n1 - n0 FROM both_years
"""

AIRPORT_DELAY_CORRELATIONS_SQL = f"""
WITH sums AS (
  SELECT nullif({_UPPER}, '') AS code, year, month, sum(flights_total) AS f, sum(flights_delayed) AS d
  FROM delay_stats WHERE month BETWEEN 1 AND 12 AND flights_total > 0 AND flights_delayed IS NOT NULL GROUP BY ALL),
nation AS (SELECT year, month, sum(d) / sum(f) AS r FROM sums GROUP BY ALL),
excess AS (SELECT code, year, month, d / f - r AS e FROM sums JOIN nation USING (year, month) WHERE code IS NOT NULL),
pairs AS (
  SELECT a.code, b.code AS peer, count(*) AS months, corr(a.e, b.e) AS r
  FROM excess a JOIN excess b ON a.year = b.year AND a.month = b.month AND a.code <> b.code
  GROUP BY ALL HAVING count(*) >= 24 AND max(a.e) - min(a.e) > 1e-12 AND max(b.e) - min(b.e) > 1e-12)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY round(r, 12) DESC, peer) AS place, peer, months, r
FROM pairs QUALIFY place <= 10
"""
