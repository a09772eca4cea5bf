"""Weekly site volumes kept current from the forecast-line stream.

Clean lines are de-duplicated by ``line_id`` with state bounded by a
watermark on ``loaded_at`` (copies are identical, so they share it). A line
counts when it was loaded before its week's end plus the allowed lateness;
later lines are counted as dropped. Each micro-batch appends its per
site-week increments to a folder of its own. A replayed batch writes another
one, and only the last complete folder of a batch counts, so a stop at any
point neither loses nor doubles lines. The current volumes are the sums of the
increments. A new checkpoint starts from the first file again and needs a new
result folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import monday_of
from capacity_kb.operators.lines import is_valid_line
from capacity_kb.sources.tables import stream_table
from capacity_kb.streaming.runner import complete_batches, run_available_now


INCREMENTS = "site_id long, week_start date, forecast long, lines long, last_loaded_at timestamp, dropped_lines long"


def accepted(lateness_days: int) -> F.Column:
    deadline = F.date_add(F.col("week_start"), 7 + lateness_days).cast("timestamp")
    return F.col("loaded_at") < deadline


def _write_increments(path: str, lateness_days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is computed again too, since its state is committed only with it.
        ok = accepted(lateness_days)
        inc = (batch.groupBy("site_id", "week_start")
               .agg(F.sum(F.when(ok, F.col("units"))).alias("forecast"),
                    F.count_if(ok).alias("lines"),
                    F.max(F.when(ok, F.col("loaded_at"))).alias("last_loaded_at"),
                    F.count_if(~ok).alias("dropped_lines")))
        inc.write.parquet(f"{path}/increments/{batch_id:012d}-{time.time_ns():020d}")
    return write


def stream_weekly_volume(spark: SparkSession, source: str, path: str, checkpoint: str, lateness_days: int = 28,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over pending files until caught up; return the current volumes."""
    lines = (stream_table(spark, source, "volume_lines", max_files_per_trigger)
             .select("line_id", "site_id", "expected_on", "units", "loaded_at")
             .where(is_valid_line())
             .withWatermark("loaded_at", f"{lateness_days} days")
             .dropDuplicatesWithinWatermark(["line_id"])
             .withColumn("week_start", monday_of("expected_on")))
    run_available_now(spark, lines.writeStream.foreachBatch(_write_increments(path, lateness_days))
                      .option("checkpointLocation", checkpoint))
    return current_weekly_volume(spark, path)


def current_weekly_volume(spark: SparkSession, path: str) -> DataFrame:
    inc = spark.read.schema(INCREMENTS).parquet(*complete_batches(spark, f"{path}/increments"))
    return (inc.groupBy("site_id", "week_start")
            .agg(F.sum("forecast").cast("long").alias("forecast"), F.sum("lines").cast("long").alias("lines"),
                 F.max("last_loaded_at").alias("last_loaded_at"),
                 F.sum("dropped_lines").cast("long").alias("dropped_lines"))
            .where(F.col("lines") > 0))


def streaming_weekly_volume_sql(lateness_days: int = 28) -> str:
    """DuckDB check over the whole table (what the stream converges to)."""
    return f"""
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units, loaded_at FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
w AS (SELECT *, date_trunc('week', expected_on)::DATE AS week_start FROM clean),
a AS (SELECT *, loaded_at < (week_start + {7 + lateness_days})::TIMESTAMP AS ok FROM w)
SELECT site_id, week_start, sum(units) FILTER (WHERE ok)::BIGINT AS forecast,
  count(*) FILTER (WHERE ok)::BIGINT AS lines, max(loaded_at) FILTER (WHERE ok) AS last_loaded_at,
  count(*) FILTER (WHERE NOT ok)::BIGINT AS dropped_lines
FROM a GROUP BY 1, 2 HAVING count(*) FILTER (WHERE ok) > 0
"""
