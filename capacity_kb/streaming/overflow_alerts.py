"""One alert per site-week when its running volume first exceeds capacity.

Lines are de-duplicated within a watermark. Each micro-batch adds its lines to
the running volumes that the batch before it stored, in (loaded_at, line_id)
order, and stores the new volumes beside its alerts. Spark's own functions do
that, so a batch costs as much as sorting its lines and volumes. The stored
volumes remember whether the alert was already raised, so a later crossing
after a dip raises nothing. A batch writes a folder of its own, with a marker
at the end. A replayed batch starts from the same volumes and writes another
folder, and only the last complete folder of a batch counts, so each alert is
there exactly once, also across restarts. A new checkpoint needs a new path.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import day_start, monday_of
from capacity_kb.operators.facts import site_capacity
from capacity_kb.operators.lines import is_valid_line
from capacity_kb.plans import storage
from capacity_kb.session import materialize
from capacity_kb.sources.tables import stream_table
from capacity_kb.streaming.runner import complete_batches, run_available_now

ALERT_SCHEMA = ("site_id long, week_start date, alert_line_id long, alert_loaded_at timestamp, "
                "running_volume long, capacity long")
VOLUMES = ("site_id long, week_start date, running long, alerted boolean, last_loaded_at timestamp, "
           "alert struct<loaded_at:timestamp,line_id:long,running:long,capacity:long>")
_DONE = "_done.json"


def _write_alerts(path: str, capacities: DataFrame, dedupe_horizon: str, horizon_days: int | None):
    made = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, closed = batch.sparkSession, F.lit(False)
        earlier = complete_batches(spark, path, _DONE, before=batch_id)
        volumes, seen = spark.createDataFrame([], VOLUMES), None
        if earlier:
            volumes = spark.read.schema(VOLUMES).parquet(f"{earlier[-1]}/volumes")
            seen = storage.read_json(spark, f"{earlier[-1]}/{_DONE}")["seen"]
        if horizon_days is not None and seen:
            watermark = F.lit(_dt.datetime.fromisoformat(seen)) - F.expr(f"INTERVAL {dedupe_horizon}")
            closed = day_start(F.col("week_start"), 8 + horizon_days) <= watermark
        # What a week has so far comes before its new lines, like a line without a time.
        key, none = ["site_id", "week_start"], F.lit(None)
        so_far = volumes.where(~closed).select(*key, none.cast("long").alias("line_id"), none.cast("timestamp").alias("loaded_at"),
                                               F.col("running").alias("units"), "alerted")
        lines = so_far.unionByName(batch.select(*key, "line_id", "loaded_at", "units", F.lit(False).alias("alerted")))
        order = Window.partitionBy(*key).orderBy("loaded_at", "line_id")
        lines = lines.withColumn("running", F.sum("units").over(order)).join(capacities, "site_id", "left")
        over = F.col("line_id").isNotNull() & (F.col("running") > F.col("capacity")) & ~closed
        sums = lines.groupBy(*key).agg(
            F.sum("units").alias("running"), F.max("alerted").alias("before"), F.max("loaded_at").alias("last_loaded_at"),
            F.min(F.when(over, F.struct("loaded_at", "line_id", "running", "capacity"))).alias("first"))
        folder = f"{path}/{batch_id:012d}-{time.time_ns():020d}"
        sums.select(*key, "running", (F.col("before") | F.col("first").isNotNull()).alias("alerted"), "last_loaded_at",
                    F.when(~F.col("before"), F.col("first")).alias("alert")).write.parquet(f"{folder}/volumes")

        written = spark.read.schema(VOLUMES).parquet(f"{folder}/volumes")
        written.where("alert IS NOT NULL").select(
            *key, F.col("alert.line_id").alias("alert_line_id"), F.col("alert.loaded_at").alias("alert_loaded_at"),
            F.col("alert.running").alias("running_volume"), "alert.capacity").write.parquet(f"{folder}/alerts")
        if horizon_days is not None:
            last = written.agg(F.max("last_loaded_at")).first()[0]
            seen = max(filter(None, [seen, last and last.isoformat(timespec="microseconds")]), default=None)
        storage.write_json(spark, f"{folder}/{_DONE}", {"seen": seen})
        made.append(folder)
        if len(made) > 2:  # the batch after it is committed, so nothing reads these volumes again
            storage.delete_own(spark, f"{made[-3]}/volumes")
    return write


def stream_overflow_alerts(spark: SparkSession, source: str, capacities: DataFrame, path: str, checkpoint: str,
                           dedupe_horizon: str = "28 days", max_files_per_trigger: int | None = None,
                           state_horizon_days: int | None = None) -> DataFrame:
    """Run the alert stream over pending files until caught up; return all alerts written so far.

    By default every site-week keeps its running volume, which is exact for
    lines arriving any time later. With ``state_horizon_days`` a week is
    closed once the watermark is that many days past its end: its state is
    dropped and later lines for it are ignored, so state stays bounded and
    no week can alert twice.
    """
    # The static side is joined in every micro-batch; compute it once.
    cap = materialize(site_capacity(capacities).where(F.col("capacity") > 0))
    lines = (stream_table(spark, source, "volume_lines", max_files_per_trigger)
             .select("line_id", "site_id", "expected_on", "units", "loaded_at")
             .where(is_valid_line())
             .withWatermark("loaded_at", dedupe_horizon)
             .dropDuplicatesWithinWatermark(["line_id"])
             .withColumn("week_start", monday_of("expected_on")))
    run_available_now(spark, lines.writeStream.foreachBatch(_write_alerts(path, cap, dedupe_horizon, state_horizon_days))
                      .option("checkpointLocation", checkpoint))
    folders = [f"{folder}/alerts" for folder in complete_batches(spark, path, _DONE)]
    return spark.read.schema(ALERT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ALERT_SCHEMA)


STREAMING_OVERFLOW_ALERTS_SQL = """
WITH clean AS (
  SELECT DISTINCT line_id, site_id, expected_on, units, loaded_at FROM volume_lines
  WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),
cap AS (SELECT site_id, max(capacity) AS capacity FROM capacities GROUP BY 1 HAVING max(capacity) > 0),
r AS (SELECT c.site_id, date_trunc('week', expected_on)::DATE AS week_start, line_id, loaded_at, capacity,
        sum(units) OVER (PARTITION BY c.site_id, date_trunc('week', expected_on) ORDER BY loaded_at, line_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM clean c JOIN cap USING (site_id)),
f AS (SELECT *, row_number() OVER (PARTITION BY site_id, week_start ORDER BY loaded_at, line_id) AS rn
      FROM r WHERE running > capacity)
SELECT site_id, week_start, line_id AS alert_line_id, loaded_at AS alert_loaded_at, running::BIGINT AS running_volume,
       capacity FROM f WHERE rn = 1
"""
