"""Merge a load window of forecast lines into stored weekly facts.

The store keeps weekly volumes and facts as complete versions plus a log of
merged windows. Merging ``[t1, t2)`` adds the window's clean lines to the
volumes, recomputes the facts of the affected site-weeks and of the next
existing week of each (whose previous volume changed), and upserts exactly
those rows; all other rows are carried over unchanged. A window starts where
the last merged one ended, so lines that are merged already never count again,
however a rerun or a restart words its window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.operators.facts import FACT_COLUMNS, capacity_features
from capacity_kb.operators.lines import clean_lines
from capacity_kb.plans import storage


class FactStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> list[dict]:
        """The merged windows in order; each is a file of its own, so none is ever rewritten."""
        names = [n for n in storage.list_names(self.spark, f"{self.path}/windows") if n.endswith(".json") and n[0] != "."]
        return [storage.read_json(self.spark, f"{self.path}/windows/{n}") for n in names]

    def version(self) -> int:
        return len(self.log())

    def folder(self) -> str:
        log = self.log()
        return log[-1]["folder"] if log else ""

    def volumes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/volumes/{self.folder()}")

    def facts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/facts/{self.folder()}")

    def commit(self, volumes: DataFrame, facts: DataFrame, window: dict) -> None:
        """Write both tables into new folders, then record the window (the commit point)."""
        used = (set(storage.list_names(self.spark, f"{self.path}/facts"))
                | set(storage.list_names(self.spark, f"{self.path}/volumes")))
        v = self.version() + 1
        while f"v{v:08d}" in used:
            v += 1
        name = f"v{v:08d}"
        volumes.write.mode("errorifexists").parquet(f"{self.path}/volumes/{name}")
        facts.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(f"{self.path}/facts/{name}")
        storage.write_json(self.spark, f"{self.path}/windows/{name}.json", {**window, "folder": name})


def _window_volumes(lines: DataFrame, start, end) -> DataFrame:
    c = clean_lines(lines, ["loaded_at"])
    if start is not None:
        c = c.where(F.col("loaded_at") >= F.lit(start).cast("timestamp"))
    c = c.where(F.col("loaded_at") < F.lit(end).cast("timestamp"))
    return c.groupBy("site_id", "week_start").agg(F.sum("units").alias("forecast"))


def _time(t) -> str | None:
    """One spelling for each point in time, which also sorts."""
    return None if t is None else _dt.datetime.fromisoformat(str(t)).isoformat(" ", "microseconds")


def merge_window(store: FactStore, lines: DataFrame, capacities: DataFrame, sites: DataFrame,
                 start, end) -> DataFrame:
    """Merge lines loaded in ``[start, end)`` (``start`` None: the initial load before ``end``).

    What is merged already is left out. Raises ValueError if lines between the last merged window and
    this one would be missed.
    """
    start, end = _time(start), _time(end)
    if log := store.log():
        merged = log[-1]["end"]
        if end <= merged:
            return store.facts()
        if start is not None and start > merged:
            raise ValueError(f"lines loaded from {merged} to {start} are not merged yet")
        start = merged
    window = {"start": start, "end": end}
    delta = _window_volumes(lines, start, end)
    if store.version() == 0:
        facts = capacity_features(delta, capacities, sites)
        store.commit(delta, facts, {**window, "merged_at": _dt.datetime.now(_dt.UTC).isoformat()})
        return store.facts()
    old_vol = store.volumes()
    new_vol = (old_vol.unionByName(delta).groupBy("site_id", "week_start").agg(F.sum("forecast").alias("forecast")))
    # Affected: the window's site-weeks and, per site, the next existing week after each of them.
    w = Window.partitionBy("site_id").orderBy("week_start")
    marked = (new_vol.join(delta.select("site_id", "week_start", F.lit(True).alias("hit")),
                           ["site_id", "week_start"], "left")
              .withColumn("prev_hit", F.lag("hit").over(w)))
    affected_sites = delta.select("site_id").distinct()
    site_vol = new_vol.join(affected_sites, "site_id", "left_semi")
    recomputed = capacity_features(site_vol, capacities, sites)
    keys = (marked.where(F.col("hit") | F.col("prev_hit")).select("site_id", "week_start")
            .join(affected_sites, "site_id", "left_semi"))
    upserts = recomputed.join(keys, ["site_id", "week_start"], "left_semi")
    facts = store.facts().join(keys, ["site_id", "week_start"], "left_anti").unionByName(upserts.select(*FACT_COLUMNS))
    store.commit(new_vol, facts, {**window, "merged_at": _dt.datetime.now(_dt.UTC).isoformat()})
    return store.facts()


def incremental_facts_upsert(spark: SparkSession, lines: DataFrame, capacities: DataFrame, sites: DataFrame,
                             t1, t2, path: str) -> DataFrame:
    """Facts over lines loaded before ``t1``, then the window ``[t1, t2)`` merged in."""
    store = FactStore(spark, path)
    if store.version() == 0:
        merge_window(store, lines, capacities, sites, None, t1)
    return merge_window(store, lines, capacities, sites, t1, t2)


def incremental_facts_sql(t1: str, t2: str) -> str:
    """DuckDB check: the merged store equals the facts over all lines loaded before ``t2``."""
    from capacity_kb.operators.facts import FORECAST_FACTS_SQL
    return FORECAST_FACTS_SQL.replace(
        "WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL),",
        f"WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL "
        f"AND loaded_at < TIMESTAMP '{t2}'),", 1)
