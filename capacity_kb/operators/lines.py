"""Forecast-line hygiene and per-line reports.

Lines are delivered with repeated copies (same ``line_id``, identical
values) and with missing keys. Every operator here first removes copies by a
shuffle on ``line_id``, which is evenly spread even when one site holds a large
share of the lines; site-level aggregates then combine map-side before their
own shuffle, so a hot site never reaches one task as raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import day_start, iso_week, iso_year, monday_of


def is_valid_line() -> F.Column:
    return F.col("site_id").isNotNull() & F.col("expected_on").isNotNull() & F.col("units").isNotNull()


def clean_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable lines once per ``line_id`` with their ``week_start``.

    ``columns`` prunes the scan to what the caller needs (plus the keys).
    """
    keep = ["line_id", "site_id", "expected_on", "units"] + [c for c in (columns or []) if c not in
                                                             ("line_id", "site_id", "expected_on", "units")]
    # Copies of a line are identical rows, so DISTINCT over the kept columns keeps one per line_id;
    # unlike a first-value aggregate it stays a hash aggregate when string columns are kept.
    return (lines.select(*keep).where(is_valid_line())
            .distinct()
            .withColumn("week_start", monday_of("expected_on")))


def last_week(lines: DataFrame) -> F.Column:
    """The latest week that usable lines expect volume in; reads no more than the columns that say so."""
    return lines.where(is_valid_line()).select(F.max(monday_of("expected_on"))).scalar()


def weekly_site_volume(lines: DataFrame) -> DataFrame:
    """One inbound volume per site and week from the clean lines, any site id."""
    return (clean_lines(lines)
            .groupBy("site_id", "week_start")
            .agg(F.sum("units").alias("forecast"), F.count(F.lit(1)).alias("lines"))
            .select("site_id", "week_start", iso_year("week_start").alias("iso_year"),
                    iso_week("week_start").alias("week"), "forecast", "lines"))


WEEKLY_SITE_VOLUME_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL)
SELECT site_id, date_trunc('week', expected_on)::DATE AS week_start,
       isoyear(date_trunc('week', expected_on))::INT AS iso_year,
       week(date_trunc('week', expected_on))::INT AS week,
       sum(units)::BIGINT AS forecast, count(*)::BIGINT AS lines
FROM clean GROUP BY 1, 2, 3, 4
"""


def quarantine_volume_lines(lines: DataFrame) -> DataFrame:
    """Unusable lines once per ``line_id`` with the first failing reason."""
    reason = (F.when(F.col("site_id").isNull(), "missing_site")
              .when(F.col("expected_on").isNull(), "missing_date")
              .otherwise("missing_units"))
    return (lines.select("line_id", "site_id", "expected_on", "units", "batch_ref", "loaded_at")
            .where(~is_valid_line())
            .distinct()
            .select("line_id", reason.alias("reason"), "batch_ref", "loaded_at"))


QUARANTINE_VOLUME_LINES_SQL = """
SELECT DISTINCT line_id,
  CASE WHEN site_id IS NULL THEN 'missing_site' WHEN expected_on IS NULL THEN 'missing_date'
       ELSE 'missing_units' END AS reason, batch_ref, loaded_at
FROM volume_lines
WHERE site_id IS NULL OR expected_on IS NULL OR units IS NULL
"""


def load_audit(lines: DataFrame) -> DataFrame:
    """Per source file: rows, distinct lines, repeats, invalid and after-expected lines.

    Copies of a line are identical, so they share their ``batch_ref``; the
    per-line facts are derived once per (batch_ref, line_id) and then counted,
    both steps combining map-side.
    """
    per_line = (lines.select("batch_ref", "line_id", "site_id", "expected_on", "units", "loaded_at")
                .groupBy("batch_ref", "line_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(F.when(~is_valid_line(), 1).otherwise(0)).alias("invalid"),
                     F.max(F.when(is_valid_line() & (F.col("loaded_at") >= day_start("expected_on", 1)), 1)
                           .otherwise(0)).alias("after"),
                     F.min("loaded_at").alias("first_loaded_at"),
                     F.max("loaded_at").alias("last_loaded_at")))
    return (per_line.groupBy("batch_ref")
            .agg(F.sum("copies").alias("row_count"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("invalid").cast("long").alias("invalid"),
                 F.sum("after").cast("long").alias("after_expected"),
                 F.min("first_loaded_at").alias("first_loaded_at"),
                 F.max("last_loaded_at").alias("last_loaded_at"))
            .select("batch_ref", "row_count", "lines", (F.col("row_count") - F.col("lines")).alias("repeated"),
                    "invalid", "after_expected", "first_loaded_at", "last_loaded_at"))


LOAD_AUDIT_SQL = """
WITH v AS (
  SELECT *, (site_id IS NULL OR expected_on IS NULL OR units IS NULL) AS bad FROM volume_lines)
SELECT batch_ref, count(*)::BIGINT AS row_count, count(DISTINCT line_id)::BIGINT AS lines,
       (count(*) - count(DISTINCT line_id))::BIGINT AS repeated,
       count(DISTINCT CASE WHEN bad THEN line_id END)::BIGINT AS invalid,
       count(DISTINCT CASE WHEN NOT bad AND loaded_at >= (expected_on + 1)::TIMESTAMP THEN line_id END)::BIGINT
         AS after_expected,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM v GROUP BY batch_ref
"""


def normalized_flow(flow: F.Column, empty_as: str | None) -> F.Column:
    f = F.lower(F.trim(flow))
    return F.when(f.isNull() | (f == ""), F.lit(empty_as)).otherwise(f)


def flow_mix_by_site_week(lines: DataFrame) -> DataFrame:
    """Units, lines and share of each handling flow within a site-week."""
    per_flow = (clean_lines(lines, ["flow"])
                .withColumn("flow", normalized_flow(F.col("flow"), "unknown"))
                .groupBy("site_id", "week_start", "flow")
                .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")))
    # The flows of one site-week are few, so the total is a window over them.
    total = F.sum("units").over(Window.partitionBy("site_id", "week_start"))
    return per_flow.select("site_id", "week_start", "flow", "units", "lines",
                           F.try_divide(F.col("units").cast("double"), total.cast("double")).alias("share"))


FLOW_MIX_BY_SITE_WEEK_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units, flow FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
f AS (
  SELECT site_id, date_trunc('week', expected_on)::DATE AS week_start,
         CASE WHEN flow IS NULL OR trim(flow) = '' THEN 'unknown' ELSE lower(trim(flow)) END AS flow,
         sum(units)::BIGINT AS units, count(*)::BIGINT AS lines
  FROM clean GROUP BY 1, 2, 3)
SELECT site_id, week_start, flow, units, lines,
       CASE WHEN sum(units) OVER (PARTITION BY site_id, week_start) = 0 THEN NULL
            ELSE units::DOUBLE / sum(units) OVER (PARTITION BY site_id, week_start) END AS share
FROM f
"""


def late_line_report(lines: DataFrame) -> DataFrame:
    """Per site-week, lines loaded only after their week ended."""
    c = clean_lines(lines, ["loaded_at"])
    week_end = day_start("week_start", 7)
    late = c.where(F.col("loaded_at") >= week_end)
    agg = (late.groupBy("site_id", "week_start")
           .agg(F.count(F.lit(1)).alias("late_lines"), F.sum("units").alias("late_units"),
                F.max("loaded_at").alias("latest_loaded_at")))
    days = F.floor((F.unix_micros("latest_loaded_at") - F.unix_micros(day_start("week_start", 7)))
                   / F.lit(86_400_000_000)).cast("int")
    return agg.select("site_id", "week_start", "late_lines", "late_units", "latest_loaded_at",
                      days.alias("max_days_late"))


LATE_LINE_REPORT_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units, loaded_at FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
w AS (SELECT *, date_trunc('week', expected_on)::DATE AS week_start FROM clean),
late AS (SELECT * FROM w WHERE loaded_at >= (week_start + 7)::TIMESTAMP)
SELECT site_id, week_start, count(*)::BIGINT AS late_lines, sum(units)::BIGINT AS late_units,
       max(loaded_at) AS latest_loaded_at,
       floor((epoch_us(max(loaded_at)) - epoch_us((week_start + 7)::TIMESTAMP)) / 86400000000)::INT
         AS max_days_late
FROM late GROUP BY site_id, week_start
"""


def supplier_concentration(lines: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` suppliers by units per site and their share of the site total.

    Lines without a supplier count for the total alone; their sum takes the last rank.
    """
    per_supplier = clean_lines(lines, ["supplier_ref"]).groupBy("site_id", "supplier_ref").agg(F.sum("units").alias("units"))
    site = Window.partitionBy("site_id")
    order = site.orderBy(F.col("supplier_ref").isNull(), F.desc("units"), F.asc("supplier_ref"))
    ranked = per_supplier.select("*", F.sum("units").over(site).alias("total"), F.row_number().over(order).alias("rank"))
    return (ranked.where((F.col("rank") <= top) & F.col("supplier_ref").isNotNull())
            .select("site_id", F.col("rank").cast("int").alias("rank"), "supplier_ref", "units",
                    F.try_divide(F.col("units").cast("double"), F.col("total").cast("double")).alias("share")))


SUPPLIER_CONCENTRATION_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units, supplier_ref FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
t AS (SELECT site_id, sum(units) AS total FROM clean GROUP BY 1),
s AS (SELECT site_id, supplier_ref, sum(units)::BIGINT AS units FROM clean
      WHERE supplier_ref IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY units DESC, supplier_ref) AS rank FROM s)
SELECT r.site_id, rank::INT AS rank, supplier_ref, units,
       CASE WHEN total = 0 THEN NULL ELSE units::DOUBLE / total END AS share
FROM r JOIN t USING (site_id) WHERE rank <= 3
"""


def approx_distinct_suppliers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct suppliers per site, and the exact line count."""
    c = clean_lines(lines, ["supplier_ref"]).where(F.col("supplier_ref").isNotNull())
    return (c.groupBy("site_id")
            .agg(F.approx_count_distinct("supplier_ref", rsd).cast("long").alias("suppliers_estimate"),
                 F.count(F.lit(1)).alias("lines")))
