"""Judging projections: how complete coming weeks are, and how wrong the seasonal projection was in the past."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import day_start, monday_of
from capacity_kb.functions.classify import ratio, status_of
from capacity_kb.operators.facts import FACTS_CTE_SQL, site_capacity
from capacity_kb.operators.lines import clean_lines, is_valid_line
from capacity_kb.operators.planning import FORECAST_FLOOR, FORECAST_NEXT_WEEKS_SQL, season

#: Days before the latest week at which an outlook without a date of its own is taken.
OUTLOOK_DAYS = 49
#: Facts that a site needs before its projection is tested.
LEAST_FACTS = 52


def open_week_outlook(lines: DataFrame, capacities: DataFrame, as_of: date | None = None) -> DataFrame:
    """Final volume of weeks whose lines are still arriving, from how complete the site's weeks were that far ahead.

    ``as_of`` is a Monday; only lines loaded before it count. A line of a closed week was known up to some number of
    weeks ahead. So closed weeks are added up once by site and that number, and the share known at a lead is
    the sum of those known at least as early. ``expected`` is NULL for sites without closed weeks.
    """
    if as_of is None:
        latest = lines.where(is_valid_line()).select(F.max(monday_of("expected_on"))).first()[0]
        as_of = (latest or date(1970, 1, 5)) - timedelta(days=OUTLOOK_DAYS)
    now = F.lit(as_of)
    known = clean_lines(lines.where(F.col("loaded_at") < now.cast("timestamp")), ["loaded_at"])
    lead = (F.datediff("week_start", now) / 7).cast("int")
    coming = (known.where(F.col("week_start") >= now).groupBy("site_id", "week_start").agg(F.sum("units").alias("known"))
              .withColumn("lead", lead))
    week = F.lit(7 * 86_400_000_000)
    ahead = F.unix_micros(day_start("week_start")) - F.unix_micros("loaded_at")
    known_at = F.ceil(ahead / week).cast("int") - 1  # the longest lead at which the line was known
    closed = (known.where(F.date_add("week_start", 7) <= now).groupBy("site_id", known_at.alias("known_at"))
              .agg(F.sum("units").alias("units")))
    early = F.sum(F.when(F.col("known_at") >= F.col("lead"), F.col("units")).otherwise(F.lit(0)))
    leads = coming.select("site_id", "lead").distinct()
    shares = leads.join(closed, "site_id").groupBy("site_id", "lead").agg(ratio(early, F.sum("units")).alias("share_known"))
    capacity = site_capacity(capacities).where("capacity IS NOT NULL")
    rows = coming.join(capacity, "site_id").join(shares, ["site_id", "lead"], "left")
    rows = rows.withColumn("expected", F.when(F.col("share_known") > 0, F.col("known") / F.col("share_known")))
    rows = rows.withColumn("utilization", ratio("expected", "capacity"))
    return rows.select("site_id", "week_start", "lead", "known", "share_known", "expected", "capacity", "utilization",
                       status_of("utilization").alias("status"))


OPEN_WEEK_OUTLOOK_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units, loaded_at, date_trunc('week', expected_on)::DATE AS week_start
  FROM volume_lines WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
p AS (SELECT (max(week_start) - 49)::DATE AS as_of FROM clean),
k AS (SELECT clean.*, as_of FROM clean, p WHERE loaded_at < as_of::TIMESTAMP),
o AS (SELECT site_id, week_start, ((week_start - as_of) // 7)::INT AS lead, sum(units)::BIGINT AS known
      FROM k WHERE week_start >= as_of GROUP BY 1, 2, 3),
s AS (SELECT o.site_id, o.week_start, sum(k.units) AS total,
        coalesce(sum(k.units) FILTER (WHERE k.loaded_at < (k.week_start - 7 * o.lead)::TIMESTAMP), 0) AS early
      FROM o JOIN k ON k.site_id = o.site_id AND k.week_start + 7 <= k.as_of GROUP BY 1, 2),
cap AS (SELECT site_id, max(capacity) AS capacity FROM capacities GROUP BY 1 HAVING max(capacity) IS NOT NULL),
r AS (SELECT o.*, CASE WHEN total <> 0 THEN early::DOUBLE / total END AS share_known, capacity
      FROM o JOIN cap USING (site_id) LEFT JOIN s USING (site_id, week_start)),
e AS (SELECT *, CASE WHEN share_known > 0 THEN known / share_known END AS expected FROM r),
u AS (SELECT *, CASE WHEN capacity <> 0 THEN expected / capacity END AS utilization FROM e)
SELECT site_id, week_start, lead, known, share_known, expected, capacity, utilization,
  CASE WHEN utilization > 1.1::DOUBLE THEN 'critical_overflow' WHEN utilization > 1.0::DOUBLE THEN 'overflow'
       WHEN utilization > 0.9::DOUBLE THEN 'high' WHEN utilization IS NOT NULL THEN 'normal' END AS status
FROM u
"""


def past_projections(facts: DataFrame, horizon: int = 10, least_facts: int = LEAST_FACTS) -> DataFrame:
    """Seasonal projections from every past week of a site, beside what its later weeks became:
    (site_id, h, projection, forecast, last_known).

    The fit of each origin follows from sums that run over the site's weeks up to it, so nothing is fitted again and
    no later fact counts. The weeks that a projection is compared with lie among the next ``horizon`` rows.
    """
    site = Window.partitionBy("site_id").orderBy("week_start")
    so_far = site.rowsBetween(Window.unboundedPreceding, 0)
    x, y = season(F.col("week")), F.col("forecast").cast("double")
    # Volumes are taken from the site's first one, so that the sums keep their digits.
    y = y - F.first("forecast").over(so_far)
    rows = facts.select("site_id", "week_start", "forecast", x.alias("x"), y.alias("y"), F.first("forecast").over(so_far).alias("first"))
    sums = [F.sum(c).over(so_far).alias(n) for n, c in {"sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"),
                                                       "sxy": F.col("x") * F.col("y")}.items()]
    later = F.collect_list(F.struct("week_start", "forecast", "x")).over(site.rowsBetween(1, horizon))
    rows = rows.select("*", F.count(F.lit(1)).over(so_far).alias("n"), *sums, (F.min("x").over(so_far) < F.max("x").over(so_far)).alias("varies"),
                       later.alias("later")).where((F.col("n") >= least_facts) & F.col("varies"))
    n = F.col("n")
    amplitude = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / (F.col("sxx") - F.col("sx") * F.col("sx") / n)
    rows = rows.withColumn("amplitude", amplitude).withColumn("base", F.col("first") + (F.col("sy") - F.col("amplitude") * F.col("sx")) / n)
    pairs = rows.select("site_id", F.col("week_start").alias("origin"), "base", "amplitude", F.col("forecast").alias("last_known"),
                        F.inline("later"))
    h = (F.datediff("week_start", "origin") / 7).cast("int")
    projection = F.greatest(F.lit(float(FORECAST_FLOOR)), F.col("base") + F.col("amplitude") * F.col("x"))
    return pairs.select("site_id", h.alias("h"), projection.alias("projection"), "forecast", "last_known").where(F.col("h") <= horizon)


def forecast_backtest(facts: DataFrame, horizon: int = 10) -> DataFrame:
    """Error of the seasonal projection by site and weeks ahead, beside that of repeating the last known week."""
    error = F.col("projection") - F.col("forecast")
    return (past_projections(facts, horizon).groupBy("site_id", "h")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
                 F.avg(F.abs(F.col("last_known") - F.col("forecast"))).alias("naive_mae")))


_PAST_SQL = """
, f AS (SELECT *, sin(2 * pi() * week / 52) AS x, row_number() OVER (PARTITION BY site_id ORDER BY week_start) AS i FROM ff),
o AS (SELECT a.site_id, a.week_start, a.forecast, regr_intercept(b.forecast::DOUBLE, b.x) AS base, regr_slope(b.forecast::DOUBLE, b.x) AS amplitude
      FROM f a JOIN f b ON b.site_id = a.site_id AND b.i <= a.i WHERE a.i >= 52 GROUP BY 1, 2, 3 HAVING min(b.x) < max(b.x)),
past AS (SELECT o.site_id, ((f.week_start - o.week_start) // 7)::INT AS h, greatest(20000, base + amplitude * x) AS projection, f.forecast,
        o.forecast AS last_known
      FROM o JOIN f ON f.site_id = o.site_id AND f.week_start > o.week_start AND f.week_start <= o.week_start + 70)
"""

FORECAST_BACKTEST_SQL = FACTS_CTE_SQL + _PAST_SQL + """
SELECT site_id, h, count(*)::BIGINT AS n, avg(abs(projection - forecast)) AS mae, avg(projection - forecast) AS bias,
       avg(abs(last_known - forecast))::DOUBLE AS naive_mae FROM past GROUP BY 1, 2
"""


def overflow_risk_next_weeks(projection: DataFrame, facts: DataFrame, horizon: int = 10) -> DataFrame:
    """How likely each projected week exceeds its site's capacity, judged by past errors that far ahead.

    ``projection`` has the coming weeks (site_id, week_start, forecast, capacity). A past error added to the projected
    volume is one way that the week may turn out; ``risk`` is the share of these above capacity.
    """
    last = facts.select(F.max("week_start")).scalar()
    rows = projection.select("site_id", "week_start", (F.datediff("week_start", last) / 7).cast("int").alias("h"), "forecast", "capacity")
    errors = past_projections(facts, horizon).select("site_id", "h", (F.col("forecast") - F.col("projection")).alias("error"))
    excess = F.col("forecast") + F.col("error") - F.col("capacity")
    found = (rows.join(errors, ["site_id", "h"], "left").groupBy("site_id", "week_start", "h", "forecast", "capacity")
             .agg(F.count("error").alias("n"), F.avg(F.when(excess.isNotNull(), (excess > 0).cast("double"))).alias("risk"),
                  F.avg(F.greatest(excess, F.lit(0.0))).alias("expected_excess")))
    judged = (F.col("n") > 0) & (F.col("capacity") != 0)
    return found.select("site_id", "week_start", "h", "forecast", "capacity", "n", F.when(judged, F.col("risk")).alias("risk"),
                        F.when(judged, F.col("expected_excess")).alias("expected_excess"))


OVERFLOW_RISK_NEXT_WEEKS_SQL = f"""
WITH nw AS ({FORECAST_NEXT_WEEKS_SQL}),
past AS ({FACTS_CTE_SQL + _PAST_SQL} SELECT site_id, h, forecast - projection AS error FROM past),
r AS (SELECT site_id, week_start, (row_number() OVER (PARTITION BY site_id ORDER BY week_start))::INT AS h, forecast, capacity FROM nw)
SELECT r.site_id, r.week_start, r.h, r.forecast, r.capacity, count(error)::BIGINT AS n,
  CASE WHEN r.capacity <> 0 THEN avg(CASE WHEN error IS NULL THEN NULL WHEN r.forecast + error > r.capacity THEN 1 ELSE 0 END) END::DOUBLE AS risk,
  CASE WHEN r.capacity <> 0 AND count(error) > 0 THEN avg(greatest(r.forecast + error - r.capacity, 0)) END::DOUBLE AS expected_excess
FROM r LEFT JOIN past USING (site_id, h) GROUP BY 1, 2, 3, 4, 5
"""
