"""Site dimension and weekly forecast facts.

Facts are one row per (site_id, week_start): the weekly volume joined to the
site's capacity, the previous existing week's volume (a lag over the site's
own weeks, so it reaches across gaps), utilization and status. The window is
partitioned by site; a site holds one row per week, so no partition grows
with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import iso_week
from capacity_kb.functions.classify import normalized_tier, ratio, status_of, trimmed_name
from capacity_kb.operators.lines import weekly_site_volume

FACT_COLUMNS = ["site_id", "warehouse", "week_start", "week", "forecast", "capacity", "prev_forecast",
                "change_pct", "utilization", "status"]


def site_capacity(capacities: DataFrame) -> DataFrame:
    """One capacity per site; copies of a site are identical, NULL values kept."""
    return capacities.groupBy("site_id").agg(F.max("capacity").alias("capacity"))


def site_dimension(sites: DataFrame, capacities: DataFrame) -> DataFrame:
    """One cleaned row per site with normalized tier and its capacity."""
    cap = site_capacity(capacities)
    return (sites.join(cap, "site_id", "left")
            .select("site_id", trimmed_name("warehouse").alias("warehouse"),
                    normalized_tier("tier").alias("tier"), "country", "opened_on", "capacity",
                    (F.col("capacity").isNotNull() & (F.col("capacity") > 0)).alias("has_capacity")))


SITE_DIMENSION_SQL = """
WITH cap AS (SELECT site_id, max(capacity) AS capacity FROM capacities GROUP BY 1)
SELECT s.site_id, regexp_replace(warehouse, '^\\s+|\\s+$', '', 'g') AS warehouse,
       CASE WHEN lower(trim(tier)) IN ('large', 'medium') THEN lower(trim(tier)) ELSE 'default' END AS tier,
       country, opened_on, capacity, coalesce(capacity > 0, false) AS has_capacity
FROM sites s LEFT JOIN cap USING (site_id)
"""


def site_names(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", trimmed_name("warehouse").alias("warehouse"))


def capacity_features(volumes: DataFrame, capacities: DataFrame, sites: DataFrame) -> DataFrame:
    """Facts from weekly volumes ``(site_id, week_start, forecast)``.

    Sites without a capacity row or with a NULL capacity are dropped; a site
    missing from ``sites`` keeps a NULL name.
    """
    cap = site_capacity(capacities).where(F.col("capacity").isNotNull())
    w = Window.partitionBy("site_id").orderBy("week_start")
    base = (volumes.select("site_id", "week_start", "forecast")
            .join(cap, "site_id")
            .join(site_names(sites), "site_id", "left")
            .withColumn("prev_forecast", F.lag("forecast").over(w)))
    util = ratio("forecast", "capacity")
    return base.select(
        "site_id", "warehouse", "week_start", iso_week("week_start").alias("week"), "forecast", "capacity",
        "prev_forecast",
        ratio(F.col("forecast") - F.col("prev_forecast"), "prev_forecast").alias("change_pct"),
        util.alias("utilization"),
        status_of(util).alias("status"))


def forecast_facts(lines: DataFrame, capacities: DataFrame, sites: DataFrame) -> DataFrame:
    """Weekly volume, capacity, change, utilization and status per site and week."""
    return capacity_features(weekly_site_volume(lines), capacities, sites)


# Facts in SQL over a relation ``vol(site_id, week_start, forecast)``.
FACTS_FROM_VOLUME_SQL = """
cap AS (SELECT site_id, max(capacity) AS capacity FROM capacities GROUP BY 1),
nm AS (SELECT site_id, regexp_replace(warehouse, '^\\s+|\\s+$', '', 'g') AS warehouse FROM sites),
j AS (
  SELECT v.site_id, nm.warehouse, v.week_start, v.forecast, cap.capacity,
         lag(v.forecast) OVER (PARTITION BY v.site_id ORDER BY v.week_start) AS prev_forecast
  FROM vol v JOIN cap ON v.site_id = cap.site_id AND cap.capacity IS NOT NULL
  LEFT JOIN nm ON v.site_id = nm.site_id),
facts AS (
  SELECT site_id, warehouse, week_start, week(week_start)::INT AS week, forecast::BIGINT AS forecast,
         capacity, prev_forecast::BIGINT AS prev_forecast,
         CASE WHEN prev_forecast IS NULL OR prev_forecast = 0 THEN NULL
              ELSE (forecast - prev_forecast)::DOUBLE / prev_forecast END AS change_pct,
         CASE WHEN capacity = 0 THEN NULL ELSE forecast::DOUBLE / capacity END AS utilization
  FROM j),
ff AS (
  SELECT *, CASE WHEN utilization > 1.1::DOUBLE THEN 'critical_overflow'
                 WHEN utilization > 1.0::DOUBLE THEN 'overflow'
                 WHEN utilization > 0.9::DOUBLE THEN 'high'
                 WHEN utilization IS NOT NULL THEN 'normal' END AS status
  FROM facts)
"""

CLEAN_VOLUME_SQL = """
clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
vol AS (
  SELECT site_id, date_trunc('week', expected_on)::DATE AS week_start, sum(units) AS forecast
  FROM clean GROUP BY 1, 2)
"""

# Prefix that defines ``ff`` (forecast facts) for queries built on them.
FACTS_CTE_SQL = "WITH " + CLEAN_VOLUME_SQL.strip() + ",\n" + FACTS_FROM_VOLUME_SQL.strip() + "\n"

FORECAST_FACTS_SQL = FACTS_CTE_SQL + """
SELECT site_id, warehouse, week_start, week, forecast, capacity, prev_forecast, change_pct, utilization, status
FROM ff
"""
