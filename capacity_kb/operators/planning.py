"""Planning inputs and the seasonal model: week spine, keyed capacity and
forecast draws, least-squares season fit and projection.

Draws are keyed hashes (see ``functions.draws``), so outputs do not depend
on partitioning. Sites are expanded by weeks with ``explode(sequence)``
rather than a join, and the fit is a single grouped aggregate per site.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.functions import draws
from capacity_kb.functions.calendar import iso_week, iso_year, monday_of
from capacity_kb.functions.classify import normalized_tier, ratio, status_of

# Inclusive capacity ranges per tier, in units per week.
TIER_RANGES = {"large": (110_000, 140_000), "medium": (90_000, 110_000), "default": (70_000, 95_000)}
# Seasonal forecast model: base range, season amplitude, noise deviation, floor, season length in weeks.
BASE_RANGE = (60_000, 100_000)
SEASON_AMPLITUDE = 15_000.0
NOISE_STDDEV = 8_000.0
FORECAST_FLOOR = 20_000
SEASON_WEEKS = 52


def week_spine(spark: SparkSession, as_of: date | str, n_weeks: int = 10) -> DataFrame:
    """The ``n_weeks`` consecutive weeks ending with the ISO week of ``as_of``."""
    end = monday_of(F.lit(str(as_of)).cast("date"))
    return (spark.range(n_weeks)
            .select(F.date_sub(end, ((F.lit(n_weeks - 1) - F.col("id")) * 7).cast("int")).alias("week_start"))
            .select("week_start", iso_year("week_start").alias("iso_year"), iso_week("week_start").alias("week")))


def tiered_capacity_assignment(sites: DataFrame, seed: int = 42, ranges: dict | None = None) -> DataFrame:
    """A reproducible uniform capacity per site from its tier's inclusive range."""
    r = {**TIER_RANGES, **(ranges or {})}
    tier = normalized_tier("tier")
    u = draws.uniform(seed, "capacity", F.col("site_id"))
    cap = None
    for name, (lo, hi) in r.items():
        v = draws.uniform_int(lo, hi, u)
        cap = F.when(F.col("tier") == name, v) if cap is None else cap.when(F.col("tier") == name, v)
    return (sites.select("site_id", tier.alias("tier"))
            .select("site_id", "tier", cap.cast("long").alias("capacity")))


def season(week: F.Column, weeks: int = SEASON_WEEKS) -> F.Column:
    return F.sin(F.lit(2.0 * math.pi) * week.cast("double") / F.lit(float(weeks)))


def seasonal_forecast_expansion(sites: DataFrame, as_of: date | str, n_weeks: int = 10, seed: int = 42) -> DataFrame:
    """Synthetic seasonal forecast per site and spine week, with noise and a floor."""
    end = monday_of(F.lit(str(as_of)).cast("date"))
    grid = (sites.select("site_id")
            .select("site_id", F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1))).alias("i"))
            .select("site_id", F.date_sub(end, ((F.lit(n_weeks - 1) - F.col("i")) * 7).cast("int"))
                    .alias("week_start")))
    base = draws.uniform_int(BASE_RANGE[0], BASE_RANGE[1], draws.uniform(seed, "base", F.col("site_id")))
    noise = draws.normal(seed, "noise", F.col("site_id"), F.col("week_start"), stddev=NOISE_STDDEV)
    week = iso_week("week_start")
    value = F.greatest(F.lit(float(FORECAST_FLOOR)),
                       base.cast("double") + F.lit(SEASON_AMPLITUDE) * season(week) + noise)
    return grid.select("site_id", "week_start", week.alias("week"), F.floor(value).cast("long").alias("forecast"))


def seasonal_profile_fit(facts: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Least-squares base + amplitude * sin(2 pi week / 52) per site, with the fit's RMSE.

    Sums of x, y, xx, xy give the normal equations; residuals are centred on
    the site means before squaring so large volumes do not cancel digits.
    """
    f = facts.select("site_id", "capacity", F.col("forecast").cast("double").alias("y"),
                     season(F.col("week")).alias("x"))
    w = Window.partitionBy("site_id")
    f = f.select("*", F.avg("x").over(w).alias("mx"), F.avg("y").over(w).alias("my"))
    g = (f.groupBy("site_id")
         .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
              F.first("mx").alias("mx"), F.first("my").alias("my"),
              F.sum((F.col("x") - F.col("mx")) * (F.col("x") - F.col("mx"))).alias("sxx"),
              F.sum((F.col("x") - F.col("mx")) * (F.col("y") - F.col("my"))).alias("sxy"),
              F.sum((F.col("y") - F.col("my")) * (F.col("y") - F.col("my"))).alias("syy"),
              F.max("capacity").alias("capacity")))
    g = g.where((F.col("n") >= min_weeks) & (F.col("x_lo") < F.col("x_hi")))
    amp = F.col("sxy") / F.col("sxx")
    sse = F.greatest(F.lit(0.0), F.col("syy") - amp * F.col("sxy"))
    return g.select("site_id", "n", (F.col("my") - amp * F.col("mx")).alias("base"), amp.alias("amplitude"),
                    F.sqrt(sse / F.col("n")).alias("rmse"), "capacity")


def forecast_next_weeks(fit: DataFrame, facts: DataFrame, horizon: int = 10) -> DataFrame:
    """Project fitted sites ``horizon`` weeks past the last fact week and classify them."""
    last_week = facts.select(F.max("week_start")).scalar()
    g = fit.select("site_id", "base", "amplitude", "capacity",
                   F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    g = g.withColumn("week_start", F.date_add(last_week, F.col("h") * 7)).withColumn("week", iso_week("week_start"))
    value = F.greatest(F.lit(float(FORECAST_FLOOR)), F.col("base") + F.col("amplitude") * season(F.col("week")))
    g = g.withColumn("forecast", F.floor(value).cast("long"))
    util = ratio("forecast", "capacity")
    return g.select("site_id", "week_start", "week", "forecast", "capacity", util.alias("utilization"),
                    status_of(util).alias("status"))


def _fit_sql() -> str:
    from capacity_kb.operators.facts import FACTS_CTE_SQL
    return FACTS_CTE_SQL + """
, xs AS (SELECT site_id, forecast::DOUBLE AS y, sin(2 * pi() * week / 52) AS x, capacity FROM ff),
fit AS (SELECT site_id, count(*)::BIGINT AS n, regr_intercept(y, x) AS base, regr_slope(y, x) AS amplitude,
          max(capacity) AS capacity
        FROM xs GROUP BY site_id HAVING count(*) >= 3 AND min(x) < max(x)),
res AS (SELECT fit.site_id, sqrt(avg((y - base - amplitude * x) * (y - base - amplitude * x))) AS rmse
        FROM xs JOIN fit USING (site_id) GROUP BY 1)
"""


SEASONAL_PROFILE_FIT_SQL = _fit_sql() + "SELECT site_id, n, base, amplitude, rmse FROM fit JOIN res USING (site_id)"

FORECAST_NEXT_WEEKS_SQL = _fit_sql() + """
, g AS (SELECT site_id, base, amplitude, capacity,
          ((SELECT max(week_start) FROM ff) + (7 * h)::INT)::DATE AS week_start FROM fit, range(1, 11) t(h)),
p AS (SELECT site_id, week_start, week(week_start)::INT AS week, capacity,
        floor(greatest(20000, base + amplitude * sin(2 * pi() * week(week_start) / 52)))::BIGINT AS forecast FROM g)
SELECT site_id, week_start, week, forecast, capacity,
  CASE WHEN capacity = 0 THEN NULL ELSE forecast::DOUBLE / capacity END AS utilization,
  CASE WHEN forecast::DOUBLE / nullif(capacity, 0) > 1.1::DOUBLE THEN 'critical_overflow'
       WHEN forecast::DOUBLE / nullif(capacity, 0) > 1.0::DOUBLE THEN 'overflow'
       WHEN forecast::DOUBLE / nullif(capacity, 0) > 0.9::DOUBLE THEN 'high'
       WHEN capacity <> 0 THEN 'normal' END AS status
FROM p
"""


def capacity_gap_next_weeks(projection: DataFrame, high: float = 0.9) -> DataFrame:
    """Extra weekly capacity each projected site-week needs to stay at or below the ``high`` band.

    ``extra_capacity`` is the smallest whole number of units that brings the
    projected utilization to ``high`` or below (0 when it already is).
    """
    needed = F.ceil(F.col("forecast").cast("double") / F.lit(float(high))).cast("long")
    return projection.select("site_id", "week_start", "week", "forecast", "capacity", "utilization", "status",
                             F.greatest(needed - F.col("capacity"), F.lit(0)).cast("long").alias("extra_capacity"))


CAPACITY_GAP_NEXT_WEEKS_SQL = FORECAST_NEXT_WEEKS_SQL.replace(
    """SELECT site_id, week_start, week, forecast, capacity,
  CASE WHEN capacity = 0""", """, nw AS (SELECT site_id, week_start, week, forecast, capacity,
  CASE WHEN capacity = 0""", 1).rstrip() + """)
SELECT *, greatest(ceil(forecast::DOUBLE / 0.9::DOUBLE)::BIGINT - capacity, 0)::BIGINT AS extra_capacity FROM nw
"""
