"""Reports over forecast facts: bands, trends, streaks, rolling and yearly views.

All windows are partitioned by site (a site has one fact per week) or are
per-week top-k limits that Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import iso_year, week_index
from capacity_kb.functions.classify import band_of, ratio, trend_of
from capacity_kb.operators.facts import FACTS_CTE_SQL

_STATUS_SQL = """CASE WHEN {u} > 1.1::DOUBLE THEN 'critical_overflow' WHEN {u} > 1.0::DOUBLE THEN 'overflow'
  WHEN {u} > 0.9::DOUBLE THEN 'high' WHEN {u} IS NOT NULL THEN 'normal' END"""


def volume_trend(facts: DataFrame) -> DataFrame:
    return facts.select("site_id", "week_start", "change_pct", trend_of("change_pct").alias("trend"))


VOLUME_TREND_SQL = FACTS_CTE_SQL + """
SELECT site_id, week_start, change_pct,
  CASE WHEN change_pct > 0.2::DOUBLE THEN 'increase' WHEN change_pct < -0.2::DOUBLE THEN 'decrease'
       WHEN change_pct IS NOT NULL THEN 'stable' END AS trend
FROM ff
"""


def capacity_bands(facts: DataFrame) -> DataFrame:
    return (facts.select("site_id", "warehouse", "week_start", "utilization",
                         band_of("utilization").alias("band"))
            .where(F.col("band").isNotNull()))


CAPACITY_BANDS_SQL = FACTS_CTE_SQL + """
SELECT * FROM (
  SELECT site_id, warehouse, week_start, utilization,
    CASE WHEN utilization > 1.0::DOUBLE THEN 'over' WHEN utilization > 0.9::DOUBLE THEN 'near'
         WHEN utilization < 0.7::DOUBLE THEN 'under' END AS band
  FROM ff) WHERE band IS NOT NULL
"""


def overflow_sites_by_week(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("utilization") > F.lit(1.0))
            .select("site_id", "warehouse", "week_start", "week", "forecast", "capacity", "utilization", "status"))


OVERFLOW_SITES_BY_WEEK_SQL = FACTS_CTE_SQL + """
SELECT site_id, warehouse, week_start, week, forecast, capacity, utilization, status
FROM ff WHERE utilization > 1.0::DOUBLE
"""


def weekly_status_counts(facts: DataFrame) -> DataFrame:
    s = F.col("status")
    return (facts.groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("sites"),
                 F.count_if(s == "critical_overflow").alias("critical_overflow"),
                 F.count_if(s == "overflow").alias("overflow"),
                 F.count_if(s == "high").alias("high"),
                 F.count_if(s == "normal").alias("normal"),
                 F.count_if(s.isNull()).alias("unknown")))


WEEKLY_STATUS_COUNTS_SQL = FACTS_CTE_SQL + """
SELECT week_start, count(*)::BIGINT AS sites,
  count(*) FILTER (WHERE status = 'critical_overflow')::BIGINT AS critical_overflow,
  count(*) FILTER (WHERE status = 'overflow')::BIGINT AS overflow,
  count(*) FILTER (WHERE status = 'high')::BIGINT AS high,
  count(*) FILTER (WHERE status = 'normal')::BIGINT AS normal,
  count(*) FILTER (WHERE status IS NULL)::BIGINT AS unknown
FROM ff GROUP BY week_start
"""


def network_weekly_utilization(facts: DataFrame) -> DataFrame:
    agg = (facts.groupBy("week_start")
           .agg(F.sum("forecast").alias("total_forecast"), F.sum("capacity").alias("total_capacity"),
                F.count_if(F.col("utilization") > F.lit(1.0)).alias("sites_over")))
    return agg.select("week_start", "total_forecast", "total_capacity",
                      ratio("total_forecast", "total_capacity").alias("network_utilization"),
                      (F.col("total_capacity") - F.col("total_forecast")).alias("headroom"), "sites_over")


NETWORK_WEEKLY_UTILIZATION_SQL = FACTS_CTE_SQL + """
SELECT week_start, sum(forecast)::BIGINT AS total_forecast, sum(capacity)::BIGINT AS total_capacity,
  CASE WHEN sum(capacity) = 0 THEN NULL ELSE sum(forecast)::DOUBLE / sum(capacity) END AS network_utilization,
  (sum(capacity) - sum(forecast))::BIGINT AS headroom,
  count(*) FILTER (WHERE utilization > 1.0::DOUBLE)::BIGINT AS sites_over
FROM ff GROUP BY week_start
"""


def top_utilized_sites_per_week(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most utilized sites of each week (a per-week group limit)."""
    w = Window.partitionBy("week_start").orderBy(F.desc("utilization"), F.asc("site_id"))
    return (facts.where(F.col("utilization").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int").alias("rank"), "site_id", "warehouse",
                    "utilization", "status"))


TOP_UTILIZED_SITES_PER_WEEK_SQL = FACTS_CTE_SQL + """
SELECT week_start, rank::INT AS rank, site_id, warehouse, utilization, status FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY utilization DESC, site_id) AS rank
  FROM ff WHERE utilization IS NOT NULL) WHERE rank <= 5
"""


def overflow_streaks(facts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive over-capacity weeks per site (gaps and islands)."""
    over = (facts.where(F.col("utilization") > F.lit(1.0))
            .select("site_id", "week_start", "utilization", week_index("week_start").alias("wi")))
    w = Window.partitionBy("site_id").orderBy("week_start")
    runs = over.withColumn("run", F.col("wi") - F.row_number().over(w))
    return (runs.groupBy("site_id", "run")
            .agg(F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
                 F.count(F.lit(1)).cast("int").alias("weeks"), F.max("utilization").alias("peak_utilization"))
            .drop("run"))


OVERFLOW_STREAKS_SQL = FACTS_CTE_SQL + """
, o AS (
  SELECT site_id, week_start, utilization,
    (week_start - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY site_id ORDER BY week_start) AS run
  FROM ff WHERE utilization > 1.0::DOUBLE)
SELECT site_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INT AS weeks,
       max(utilization) AS peak_utilization
FROM o GROUP BY site_id, run
"""


def rolling_four_week_utilization(facts: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing calendar window of ``weeks`` weeks per site (missing weeks add nothing)."""
    w = (Window.partitionBy("site_id").orderBy(week_index("week_start"))
         .rangeBetween(-(weeks - 1), Window.currentRow))
    r = facts.select("site_id", "week_start", "capacity",
                     F.sum("forecast").over(w).alias("rolling_forecast"),
                     F.count(F.lit(1)).over(w).cast("int").alias("weeks_present"))
    return r.select("site_id", "week_start", "rolling_forecast", "weeks_present",
                    ratio("rolling_forecast", F.col("capacity") * F.col("weeks_present"))
                    .alias("rolling_utilization"))


ROLLING_FOUR_WEEK_UTILIZATION_SQL = FACTS_CTE_SQL + """
, r AS (
  SELECT site_id, week_start, capacity,
    sum(forecast) OVER w AS rolling_forecast, count(*) OVER w AS weeks_present
  FROM ff WINDOW w AS (PARTITION BY site_id ORDER BY week_start
                       RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW))
SELECT site_id, week_start, rolling_forecast::BIGINT AS rolling_forecast, weeks_present::INT AS weeks_present,
  CASE WHEN capacity = 0 THEN NULL ELSE rolling_forecast::DOUBLE / (capacity * weeks_present) END
    AS rolling_utilization
FROM r
"""


def year_over_year_change(facts: DataFrame) -> DataFrame:
    """Volume against the same site exactly 52 weeks (364 days) earlier."""
    w = Window.partitionBy("site_id").orderBy(week_index("week_start")).rangeBetween(-52, -52)
    r = facts.select("site_id", "week_start", "forecast", F.max("forecast").over(w).alias("prior_forecast"))
    return r.select("site_id", "week_start", "forecast", "prior_forecast",
                    ratio(F.col("forecast") - F.col("prior_forecast"), "prior_forecast").alias("yoy_change"))


YEAR_OVER_YEAR_CHANGE_SQL = FACTS_CTE_SQL + """
SELECT a.site_id, a.week_start, a.forecast, b.forecast AS prior_forecast,
  CASE WHEN b.forecast IS NULL OR b.forecast = 0 THEN NULL
       ELSE (a.forecast - b.forecast)::DOUBLE / b.forecast END AS yoy_change
FROM ff a LEFT JOIN ff b ON a.site_id = b.site_id AND b.week_start = a.week_start - 364
"""


def status_transitions(facts: DataFrame) -> DataFrame:
    w = Window.partitionBy("site_id").orderBy("week_start")
    r = facts.select("site_id", "week_start", F.lag("week_start").over(w).alias("previous_week"),
                     F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
    return r.where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
                   & (F.col("from_status") != F.col("to_status")))


STATUS_TRANSITIONS_SQL = FACTS_CTE_SQL + """
SELECT * FROM (
  SELECT site_id, week_start, lag(week_start) OVER w AS previous_week, lag(status) OVER w AS from_status,
         status AS to_status
  FROM ff WINDOW w AS (PARTITION BY site_id ORDER BY week_start))
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND from_status <> to_status
"""


def volume_spikes(facts: DataFrame, z_limit: float = 3.0, min_weeks: int = 3) -> DataFrame:
    """Site-weeks more than ``z_limit`` sample standard deviations from the site mean."""
    w = Window.partitionBy("site_id")
    r = facts.select("site_id", "week_start", "forecast",
                     F.avg(F.col("forecast").cast("double")).over(w).alias("site_mean"),
                     F.stddev_samp(F.col("forecast").cast("double")).over(w).alias("site_stddev"),
                     F.count(F.lit(1)).over(w).alias("n"))
    r = r.where((F.col("n") >= min_weeks) & (F.col("site_stddev") > 0))
    r = r.withColumn("z", (F.col("forecast") - F.col("site_mean")) / F.col("site_stddev"))
    return r.where(F.abs("z") > F.lit(float(z_limit))).drop("n")


VOLUME_SPIKES_SQL = FACTS_CTE_SQL + """
, s AS (
  SELECT site_id, week_start, forecast, avg(forecast::DOUBLE) OVER w AS site_mean,
         stddev_samp(forecast::DOUBLE) OVER w AS site_stddev, count(*) OVER w AS n
  FROM ff WINDOW w AS (PARTITION BY site_id))
SELECT site_id, week_start, forecast, site_mean, site_stddev, (forecast - site_mean) / site_stddev AS z
FROM s WHERE n >= 3 AND site_stddev > 0 AND abs((forecast - site_mean) / site_stddev) > 3
"""


def missing_site_weeks(volumes: DataFrame, sites: DataFrame) -> DataFrame:
    """Mondays without volume between a known site's first and last volume week."""
    known = volumes.join(sites.select("site_id"), "site_id", "left_semi")
    following = F.lead("week_start").over(Window.partitionBy("site_id").orderBy("week_start"))
    gaps = known.select("site_id", "week_start", following.alias("following")).where("datediff(following, week_start) > 7")
    missing = F.sequence(F.date_add("week_start", 7), F.date_sub("following", 7), F.expr("INTERVAL 7 DAYS"))
    return gaps.select("site_id", F.explode(missing).alias("week_start"))


MISSING_SITE_WEEKS_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
vol AS (SELECT DISTINCT site_id, date_trunc('week', expected_on)::DATE AS week_start FROM clean
        WHERE site_id IN (SELECT site_id FROM sites)),
span AS (SELECT site_id, min(week_start) AS lo, max(week_start) AS hi FROM vol GROUP BY 1),
every AS (SELECT site_id, unnest(generate_series(lo, hi, INTERVAL 7 DAYS))::DATE AS week_start FROM span)
SELECT site_id, week_start FROM every EXCEPT SELECT site_id, week_start FROM vol
"""


def with_tier(facts: DataFrame, dimension: DataFrame, columns: tuple[str, ...] = ("tier",)) -> DataFrame:
    return facts.join(dimension.select("site_id", *columns), "site_id", "left").fillna({"tier": "default"})


def tier_country_rollup(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Yearly volume and over-capacity weeks by tier and country, with subtotals."""
    f = with_tier(facts, dimension, ("tier", "country")).withColumn("iso_year", iso_year("week_start"))
    agg = (f.rollup("iso_year", "tier", "country")
           .agg(F.sum("forecast").alias("forecast"), F.count(F.lit(1)).alias("site_weeks"),
                F.count_if(F.col("utilization") > F.lit(1.0)).alias("over_weeks"),
                F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "tier_country").when(F.col("gid") == 1, "tier")
             .when(F.col("gid") == 3, "all"))
    return (agg.where(F.col("gid") != 7)
            .select(F.col("iso_year").cast("int").alias("iso_year"), level.alias("level"), "tier", "country",
                    "forecast", "site_weeks", "over_weeks"))


_TIER_SQL = ("CASE WHEN lower(trim(s.tier)) IN ('large', 'medium') THEN lower(trim(s.tier)) "
             "ELSE 'default' END")

TIER_COUNTRY_ROLLUP_SQL = FACTS_CTE_SQL + f"""
, t AS (SELECT ff.*, isoyear(ff.week_start)::INT AS iso_year, {_TIER_SQL} AS tier, s.country
        FROM ff LEFT JOIN sites s USING (site_id))
SELECT iso_year, CASE GROUPING(tier, country) WHEN 0 THEN 'tier_country' WHEN 1 THEN 'tier' ELSE 'all' END
         AS level,
       tier, country, sum(forecast)::BIGINT AS forecast, count(*)::BIGINT AS site_weeks,
       count(*) FILTER (WHERE utilization > 1.0::DOUBLE)::BIGINT AS over_weeks
FROM t GROUP BY GROUPING SETS ((iso_year, tier, country), (iso_year, tier), (iso_year))
"""


def approx_weekly_volume_quantiles(facts: DataFrame, dimension: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of weekly volume per tier (one sketch per tier)."""
    f = with_tier(facts, dimension)
    agg = (f.groupBy("tier")
           .agg(F.count(F.lit(1)).alias("site_weeks"),
                F.percentile_approx("forecast", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return agg.select("tier", "site_weeks", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                      F.col("q")[2].alias("q99"))


def utilization_median_by_tier(facts: DataFrame, dimension: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact median utilization per tier and ISO year without gathering a whole group.

    A quantile sketch per group brackets the median between two values whose
    ranks are guaranteed to lie on either side of the middle; a second pass
    counts the values below the bracket and keeps only the values inside it
    (about 4/accuracy of the group), which are enough to pick the exact middle.
    Groups whose bracket misses (not expected) fall back to Spark's exact median.
    """
    f = (with_tier(facts, dimension).where(F.col("utilization").isNotNull())
         .select("tier", iso_year("week_start").alias("iso_year"), "utilization"))
    margin = 2.0 / accuracy
    bounds = (f.groupBy("tier", "iso_year")
              .agg(F.count(F.lit(1)).alias("site_weeks"),
                   F.percentile_approx("utilization", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                                       accuracy).alias("b")))
    u = F.col("utilization")
    lo, hi = F.col("b")[0], F.col("b")[1]
    inner = (f.join(bounds, ["tier", "iso_year"])
             .groupBy("tier", "iso_year", "site_weeks")
             .agg(F.count_if(u < lo).alias("below"),
                  F.array_sort(F.collect_list(F.when((u >= lo) & (u <= hi), u))).alias("mid")))
    n = F.col("site_weeks")
    i1 = F.floor((n - 1) / 2) - F.col("below")
    i2 = F.floor(n / 2) - F.col("below")
    ok = (i1 >= 0) & (i2 < F.size("mid"))
    median = (F.get(F.col("mid"), i1.cast("int")) + F.get(F.col("mid"), i2.cast("int"))) / 2.0
    picked = inner.select("tier", "iso_year", "site_weeks", F.when(ok, median).alias("median_utilization"))
    missed = picked.where(F.col("median_utilization").isNull()).select("tier", "iso_year")
    exact = (f.join(missed, ["tier", "iso_year"], "left_semi").groupBy("tier", "iso_year")
             .agg(F.median("utilization").alias("exact")))
    return (picked.join(exact, ["tier", "iso_year"], "left")
            .select("tier", F.col("iso_year").cast("int").alias("iso_year"), "site_weeks",
                    F.coalesce("median_utilization", "exact").alias("median_utilization")))


UTILIZATION_MEDIAN_BY_TIER_SQL = FACTS_CTE_SQL + f"""
SELECT {_TIER_SQL} AS tier, isoyear(ff.week_start)::INT AS iso_year, count(*)::BIGINT AS site_weeks,
       median(utilization) AS median_utilization
FROM ff LEFT JOIN sites s USING (site_id) WHERE utilization IS NOT NULL GROUP BY 1, 2
"""


def preview_forecast_data(facts: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` facts by name, week and site id (a bounded top-n, ranked after the limit)."""
    order = [F.asc_nulls_last("warehouse"), F.asc("week_start"), F.asc("site_id")]
    top = facts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "site_id", "warehouse", "week_start",
                      "forecast", "capacity", "utilization", "status")


PREVIEW_FORECAST_DATA_SQL = FACTS_CTE_SQL + """
SELECT row_number() OVER (ORDER BY warehouse ASC NULLS LAST, week_start, site_id)::INT AS rank,
       site_id, warehouse, week_start, forecast, capacity, utilization, status
FROM ff ORDER BY warehouse ASC NULLS LAST, week_start, site_id LIMIT 20
"""
