"""Streams restarted half-way over arriving files end where one pass over all rows ends."""

import datetime as dt
import os
import shutil
import tempfile
import time

from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from capacity_kb.operators import kb
from capacity_kb.sources import read_table
from capacity_kb.sources.tables import SCHEMAS
from capacity_kb.streaming.overflow_alerts import STREAMING_OVERFLOW_ALERTS_SQL, stream_overflow_alerts
from capacity_kb.streaming.weekly_volume import stream_weekly_volume, streaming_weekly_volume_sql
from tests.oracle import assert_same, data_dir

ROOT = data_dir("sf0.01")


def _arrivals(df, key, folder):
    """Write rows as one file per key value (test input), returning the values in order."""
    keyed = df.withColumn("_k", key).cache()
    values = [r[0] for r in keyed.select("_k").distinct().orderBy("_k").collect()]
    return keyed, values


def _deliver(keyed, values, folder, start):
    for i, v in enumerate(values):
        keyed.where(F.col("_k") == v).drop("_k").coalesce(1).write.parquet(f"{folder}/part{start + i:05d}")


def test_weekly_volume_resumes_after_restart(spark):
    work = tempfile.mkdtemp(prefix="capacity-kb-stream-")
    lines = read_table(spark, ROOT, "volume_lines")
    keyed, halves = _arrivals(lines, F.date_format("loaded_at", "yyyy"), f"{work}/feed")
    _deliver(keyed, halves[:2], f"{work}/feed", 0)
    stream_weekly_volume(spark, f"{work}/feed/part*", f"{work}/out", f"{work}/ckpt", 28, 1)
    _deliver(keyed, halves[2:], f"{work}/feed", 2)
    out = stream_weekly_volume(spark, f"{work}/feed/part*", f"{work}/out", f"{work}/ckpt", 28, 1)
    assert_same(out, ROOT, streaming_weekly_volume_sql(28), digits=6)


def test_weekly_volume_resumes_after_a_stop_within_a_batch(spark):
    work = tempfile.mkdtemp(prefix="capacity-kb-stream-")
    lines = read_table(spark, ROOT, "volume_lines")
    keyed, years = _arrivals(lines, F.date_format("loaded_at", "yyyy"), f"{work}/feed")
    _deliver(keyed, years, f"{work}/feed", 0)
    stream_weekly_volume(spark, f"{work}/feed/part*", f"{work}/out", f"{work}/ckpt", 28, 1)
    # As a stop leaves it: the last batch is written but not committed, and another attempt is half written.
    last = max(int(name) for name in os.listdir(f"{work}/ckpt/commits") if name.isdigit())
    leave_out = shutil.ignore_patterns(str(last), f".{last}.crc")
    shutil.copytree(f"{work}/ckpt", f"{work}/stopped", ignore=lambda at, names: leave_out(at, names) if at.endswith("commits") else [])
    os.makedirs(f"{work}/out/increments/{last:012d}-{time.time_ns():020d}")
    out = stream_weekly_volume(spark, f"{work}/feed/part*", f"{work}/out", f"{work}/stopped", 28, 1)
    assert_same(out, ROOT, streaming_weekly_volume_sql(28), digits=6)


def test_overflow_alerts_resume_after_restart(spark):
    work = tempfile.mkdtemp(prefix="capacity-kb-stream-")
    lines = read_table(spark, ROOT, "volume_lines")
    caps = read_table(spark, ROOT, "capacities")
    keyed, years = _arrivals(lines, F.date_format("loaded_at", "yyyy"), f"{work}/feed")
    _deliver(keyed, years[:2], f"{work}/feed", 0)
    stream_overflow_alerts(spark, f"{work}/feed/part*", caps, f"{work}/alerts", f"{work}/ckpt", max_files_per_trigger=1)
    _deliver(keyed, years[2:], f"{work}/feed", 2)
    out = stream_overflow_alerts(spark, f"{work}/feed/part*", caps, f"{work}/alerts", f"{work}/ckpt",
                                 max_files_per_trigger=1)
    assert_same(out, ROOT, STREAMING_OVERFLOW_ALERTS_SQL, digits=6)


def test_overflow_alerts_with_state_horizon_alert_once(spark):
    work = tempfile.mkdtemp(prefix="capacity-kb-stream-")
    lines = read_table(spark, ROOT, "volume_lines")
    caps = read_table(spark, ROOT, "capacities")
    keyed, years = _arrivals(lines, F.date_format("loaded_at", "yyyy"), f"{work}/feed")
    _deliver(keyed, years, f"{work}/feed", 0)
    out = stream_overflow_alerts(spark, f"{work}/feed/part*", caps, f"{work}/alerts", f"{work}/ckpt",
                                 max_files_per_trigger=1, state_horizon_days=3650).collect()
    keys = [(r.site_id, r.week_start) for r in out]
    assert len(keys) == len(set(keys))
    bounded = stream_overflow_alerts(spark, f"{work}/feed/part*", caps, f"{work}/alerts2", f"{work}/ckpt2",
                                     max_files_per_trigger=1, state_horizon_days=14).collect()
    short = [(r.site_id, r.week_start) for r in bounded]
    assert len(short) == len(set(short)) and set(short) <= set(keys)


def test_overflow_alerts_need_no_python_worker_per_site_and_week(spark, tmp_path, monkeypatch):
    # Made-up lines: the second file takes week 1 of site 1 over its capacity again after a dip, and site 2 for the first time.
    day, loaded = dt.date(2026, 1, 7), dt.datetime(2026, 1, 1)
    files = [[(1, 1, 60), (2, 1, 50), (3, 1, -80), (4, 2, 90)], [(5, 1, 90), (2, 1, 50), (6, 2, 11), (7, 2, 5), (8, 3, 999)]]
    for i, rows in enumerate(files):
        lines = [(n, site, day, units, None, None, loaded + dt.timedelta(hours=n), "b", None) for n, site, units in rows]
        spark.createDataFrame(lines, SCHEMAS["volume_lines"]).coalesce(1).write.parquet(f"{tmp_path}/feed/part{i}")
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    caps = spark.createDataFrame([(1, 100, loaded), (2, 100, loaded), (3, None, loaded)], SCHEMAS["capacities"])
    out = stream_overflow_alerts(spark, f"{tmp_path}/feed/part*", caps, f"{tmp_path}/out", f"{tmp_path}/ckpt", max_files_per_trigger=1)
    assert sorted((r.site_id, r.alert_line_id, r.running_volume, r.capacity) for r in out.collect()) == [(1, 2, 110, 100), (2, 6, 101, 100)]
