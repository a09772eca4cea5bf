"""What planners do about sites over capacity: where volume can go, who caused it, and when it clears.

All reports start from weekly facts, so their windows hold one row per site and week, or per site of a country in one
week, and never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_kb.functions.classify import BAND_LIMITS
from capacity_kb.operators.facts import FACTS_CTE_SQL, capacity_features
from capacity_kb.operators.lines import clean_lines


def overflow_relief_plan(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Which under-used sites take the volume that over-capacity sites of their country can't receive, week by week.

    Givers queue by excess and takers by room, the largest first. Both queues are laid along one line of units, so
    each site holds a stretch of it; every stretch between two neighbouring ends then has one giver and one taker. That
    takes a few sorts per week and country instead of comparing every giver with every taker. Excess beyond all room has
    a NULL taker.
    """
    u = F.col("utilization")
    role = F.when(u > F.lit(BAND_LIMITS["over"]), "from").when(u < F.lit(BAND_LIMITS["under"]), "to")
    amount = F.abs(F.col("forecast") - F.col("capacity"))
    queued = (facts.where("capacity > 0").join(sites.select("site_id", "country"), "site_id")
              .select("week_start", "country", "site_id", role.alias("role"), amount.alias("amount")).where("role IS NOT NULL"))
    queue = Window.partitionBy("week_start", "country", "role").orderBy(F.desc("amount"), "site_id")
    ends = queued.select("week_start", "country", F.sum("amount").over(queue.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
                         F.when(F.col("role") == "from", F.col("site_id")).alias("giver"),
                         F.when(F.col("role") == "to", F.col("site_id")).alias("taker"))
    stretch = Window.partitionBy("week_start", "country")
    line = stretch.orderBy("end", "giver")
    onward = stretch.orderBy(F.desc("end"), F.desc("giver"))  # from the far end, each row needs only the row before
    onward = onward.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select("week_start", F.last("giver", ignorenulls=True).over(onward).alias("from_site_id"),
                       F.last("taker", ignorenulls=True).over(onward).alias("to_site_id"),
                       (F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))).alias("units")).where(
                           "units > 0 AND from_site_id IS NOT NULL")


OVERFLOW_RELIEF_PLAN_SQL = FACTS_CTE_SQL + """
, q AS (SELECT f.week_start, s.country, f.site_id, f.utilization > 1.0::DOUBLE AS gives, abs(f.forecast - f.capacity) AS amount
        FROM ff f JOIN sites s USING (site_id)
        WHERE f.capacity > 0 AND (f.utilization > 1.0::DOUBLE OR f.utilization < 0.7::DOUBLE)),
r AS (SELECT *, sum(amount) OVER (PARTITION BY week_start, country, gives ORDER BY amount DESC, site_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stop FROM q),
room AS (SELECT week_start, country, sum(amount) AS room FROM q WHERE NOT gives GROUP BY 1, 2)
SELECT g.week_start, g.site_id AS from_site_id, t.site_id AS to_site_id,
       (least(g.stop, t.stop) - greatest(g.stop - g.amount, t.stop - t.amount))::BIGINT AS units
FROM r g JOIN r t ON g.gives AND NOT t.gives AND g.week_start = t.week_start AND g.country = t.country
  AND g.stop - g.amount < t.stop AND t.stop - t.amount < g.stop
UNION ALL
SELECT g.week_start, g.site_id, NULL, (g.stop - greatest(g.stop - g.amount, coalesce(room, 0)))::BIGINT
FROM r g LEFT JOIN room USING (week_start, country) WHERE gives AND g.stop > coalesce(room, 0)
"""


def overflow_drivers(lines: DataFrame, capacities: DataFrame, sites: DataFrame) -> DataFrame:
    """For each over-capacity week, every supplier's units in it and in the site's previous week.

    The previous week is the last one that the site has lines for, across gaps. Lines are first added up by site, week
    and supplier; each such sum then counts for at most two over-capacity weeks, its own and the next one. Lines
    without a supplier form a group of their own.
    """
    by_supplier = (clean_lines(lines, ["supplier_ref"]).groupBy("site_id", "week_start", "supplier_ref")
                   .agg(F.sum("units").alias("units")))
    volumes = by_supplier.groupBy("site_id", "week_start").agg(F.sum("units").alias("forecast"))
    before = F.lag("week_start").over(Window.partitionBy("site_id").orderBy("week_start"))
    over = (capacity_features(volumes, capacities, sites).withColumn("before", before)
            .where(F.col("utilization") > F.lit(BAND_LIMITS["over"])))
    roles = F.array(F.struct(F.col("week_start").alias("week"), F.lit(True).alias("own")),
                    F.struct(F.col("before").alias("week"), F.lit(False).alias("own")))
    wanted = (over.select("site_id", F.col("week_start").alias("over_week"), F.inline(roles)).where("week IS NOT NULL")
              .withColumnRenamed("week", "week_start"))
    units = F.coalesce(F.sum(F.when(F.col("own"), F.col("units"))), F.lit(0))
    prev_units = F.coalesce(F.sum(F.when(~F.col("own"), F.col("units"))), F.lit(0))
    return (by_supplier.join(wanted, ["site_id", "week_start"]).groupBy("site_id", "over_week", "supplier_ref")
            .agg(units.alias("units"), prev_units.alias("prev_units"))
            .select("site_id", F.col("over_week").alias("week_start"), "supplier_ref", "units", "prev_units",
                    (F.col("units") - F.col("prev_units")).alias("change")))


OVERFLOW_DRIVERS_SQL = FACTS_CTE_SQL + """
, s AS (SELECT site_id, date_trunc('week', expected_on)::DATE AS week_start, supplier_ref, sum(units)::BIGINT AS units
        FROM (SELECT DISTINCT line_id, site_id, expected_on, units, supplier_ref FROM volume_lines
              WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL) GROUP BY 1, 2, 3),
w AS (SELECT site_id, week_start, utilization, lag(week_start) OVER (PARTITION BY site_id ORDER BY week_start) AS before FROM ff),
o AS (SELECT * FROM w WHERE utilization > 1.0::DOUBLE),
k AS (SELECT o.site_id, o.week_start, s.supplier_ref FROM o JOIN s USING (site_id, week_start)
      UNION SELECT o.site_id, o.week_start, s.supplier_ref FROM o JOIN s ON s.site_id = o.site_id AND s.week_start = o.before)
SELECT k.site_id, k.week_start, k.supplier_ref, coalesce(a.units, 0) AS units, coalesce(b.units, 0) AS prev_units,
       coalesce(a.units, 0) - coalesce(b.units, 0) AS change
FROM k JOIN o USING (site_id, week_start)
LEFT JOIN s a ON a.site_id = k.site_id AND a.week_start = k.week_start AND a.supplier_ref IS NOT DISTINCT FROM k.supplier_ref
LEFT JOIN s b ON b.site_id = k.site_id AND b.week_start = o.before AND b.supplier_ref IS NOT DISTINCT FROM k.supplier_ref
"""


def overflow_backlog(facts: DataFrame) -> DataFrame:
    """How far volume that a site can't receive piles up over its following weeks, and when it clears.

    The backlog is what running arrivals exceed running capacity by, counted from their lowest point so far, so one
    pass over a site's weeks gives it without going from week to week. Weeks without a fact bring nothing.
    """
    site = Window.partitionBy("site_id").orderBy("week_start")
    so_far = site.rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("site_id").orderBy(F.desc("week_start")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.coalesce(F.date_sub(F.lead("week_start").over(site), 7), F.col("week_start"))
    weeks = facts.where("capacity > 0").withColumn("following", following)
    weeks = weeks.select("site_id", "forecast", "capacity", F.col("week_start").alias("fact_week"), F.explode(
        F.sequence("week_start", "following", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    forecast = F.when(F.col("week_start") == F.col("fact_week"), F.col("forecast")).otherwise(F.lit(0))
    weeks = weeks.select("site_id", "week_start", forecast.alias("forecast"), "capacity")
    weeks = weeks.withColumn("surplus", F.sum(F.col("forecast") - F.col("capacity")).over(so_far))
    weeks = weeks.withColumn("backlog", F.col("surplus") - F.least(F.lit(0), F.min("surplus").over(so_far)))
    before = F.coalesce(F.lag("backlog").over(site), F.lit(0))
    clear = F.min(F.when(F.col("backlog") == 0, F.col("week_start"))).over(later)
    return weeks.select("site_id", "week_start", "forecast", "capacity", (before + F.col("forecast") - F.col("backlog")).alias("received"),
                        "backlog", F.when(F.col("backlog") > 0, clear).alias("clears_on"))


OVERFLOW_BACKLOG_SQL = FACTS_CTE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, span AS (SELECT site_id, max(capacity) AS capacity, min(week_start) AS a, max(week_start) AS b FROM ff WHERE capacity > 0 GROUP BY 1),
wk AS (SELECT site_id, capacity, unnest(generate_series(a, b, INTERVAL 7 DAYS))::DATE AS week_start FROM span),
n AS (SELECT wk.site_id, wk.week_start, coalesce(ff.forecast, 0) AS forecast, wk.capacity,
        row_number() OVER (PARTITION BY wk.site_id ORDER BY wk.week_start) AS i
      FROM wk LEFT JOIN ff USING (site_id, week_start)),
b AS (SELECT n.*, greatest(forecast - capacity, 0) AS backlog, 0::BIGINT AS before FROM n WHERE i = 1
      UNION ALL SELECT n.*, greatest(b.backlog + n.forecast - n.capacity, 0), b.backlog FROM n JOIN b ON n.site_id = b.site_id AND n.i = b.i + 1)
SELECT site_id, week_start, forecast::BIGINT AS forecast, capacity, (before + forecast - backlog)::BIGINT AS received, backlog::BIGINT AS backlog,
  CASE WHEN backlog > 0 THEN min(CASE WHEN backlog = 0 THEN week_start END) OVER (
    PARTITION BY site_id ORDER BY week_start ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END AS clears_on FROM b
"""
