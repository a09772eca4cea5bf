"""Bring the stored knowledge base up to date after a load window, touching only weeks whose documents change."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.operators.documents import knowledge_base_documents
from capacity_kb.operators.facts import capacity_features
from capacity_kb.operators.lines import clean_lines, is_valid_line
from capacity_kb.functions.calendar import monday_of
from capacity_kb.plans import storage
from capacity_kb.plans.refresh import KB_COLUMNS, append_changes
from capacity_kb.session import fresh_dir

_SCHEMA = "id string, doc_type string, site_id long, warehouse string, week int, text string, week_start date"


def last_load_window(lines: DataFrame) -> tuple[datetime, datetime]:
    """The seven days up to the latest week of the lines."""
    latest = lines.where(is_valid_line()).select(F.max(monday_of("expected_on"))).first()[0]
    end = datetime.combine(latest, time()) if latest else datetime(1970, 1, 5)
    return end - timedelta(days=7), end


def documents_around(lines: DataFrame, capacities: DataFrame, sites: DataFrame, t1: datetime, t2: datetime) -> tuple[DataFrame, DataFrame]:
    """The knowledge base documents from lines loaded before ``t1``, and from those loaded before ``t2``.

    Lines are read and added up once; both sets follow from the same weekly sums.
    """
    spark = lines.sparkSession
    early = F.col("loaded_at") < F.lit(t1)
    sums = (clean_lines(lines.where(F.col("loaded_at") < F.lit(t2)), ["loaded_at"]).groupBy("site_id", "week_start")
            .agg(F.sum("units").alias("after"), F.sum(F.when(early, F.col("units"))).alias("before")))
    folder = fresh_dir(spark, "weekly-sums")
    sums.write.parquet(folder)
    sums = spark.read.parquet(folder)

    def documents(column: str) -> DataFrame:
        volumes = sums.where(F.col(column).isNotNull()).select("site_id", "week_start", F.col(column).alias("forecast"))
        return knowledge_base_documents(capacity_features(volumes, capacities, sites)).select(*KB_COLUMNS)

    return documents("before"), documents("after")


def knowledge_base_upsert(spark: SparkSession, lines: DataFrame, capacities: DataFrame, sites: DataFrame, path: str,
                          t1: datetime | None = None, t2: datetime | None = None) -> DataFrame:
    """Apply a load window [t1, t2) to the knowledge base under ``path`` and return the changed documents:
    (id, doc_type, site_id, week_start, change_type, text).

    ``path/knowledge_base`` holds a folder for each week; a first run fills it with the documents before the window.
    Weeks with a changed document are rewritten whole from their stored and changed documents, all others stay as
    they are. The changes first become the next version of ``path/knowledge_base_changes``, so an interrupted run is made
    up for by the next one, and the index sync picks up only these documents. Repeating a window writes nothing.
    """
    if t1 is None or t2 is None:
        t1, t2 = last_load_window(lines)
    table, feed, work = f"{path}/knowledge_base", f"{path}/knowledge_base_changes", fresh_dir(spark, "upsert")
    before, after = documents_around(lines, capacities, sites, t1, t2)
    old = before.select("id", F.col("text").alias("old_text"))
    kind = F.when(F.col("old_text").isNull(), "insert").otherwise("update")
    after.join(old, "id", "left").where("NOT text <=> old_text").select(*KB_COLUMNS, kind.alias("change_type")).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    def replace_weeks(documents: DataFrame) -> None:
        (documents.repartition("week_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start").parquet(table))

    if not any(name.startswith("week_start=") for name in storage.list_names(spark, table)):
        append_changes(spark, before.limit(0), before, feed)
        replace_weeks(before)
    stored = spark.read.schema(_SCHEMA).parquet(table).select(*KB_COLUMNS)
    pending = changes.drop("change_type").join(stored.select("id", "text"), ["id", "text"], "left_anti")
    weeks = pending.select("week_start").distinct()
    kept = stored.join(weeks, "week_start", "left_semi").join(pending.select("id"), "id", "left_anti").select(*KB_COLUMNS)
    kept.unionByName(pending).write.parquet(f"{work}/weeks")  # complete before any stored week is replaced
    rewritten = spark.read.parquet(f"{work}/weeks")
    if not rewritten.isEmpty():
        append_changes(spark, stored.join(pending.select("id"), "id", "left_semi"), pending, feed)
        replace_weeks(rewritten)
    return changes.select("id", "doc_type", "site_id", "week_start", "change_type", "text")


def _upsert_sql() -> str:
    from capacity_kb.operators.documents import (NETWORK_ROLLUP_FROM_FACTS_SQL, NETWORK_SUMMARY_FROM_ROLLUP_SQL,
                                                 SITE_DOCUMENTS_FROM_FACTS_SQL)
    from capacity_kb.operators.facts import FACTS_CTE_SQL

    def documents(before: str) -> str:
        facts = FACTS_CTE_SQL.replace("FROM volume_lines\n  WHERE", f"FROM volume_lines\n  WHERE loaded_at < {before} AND", 1)
        return (facts + "," + SITE_DOCUMENTS_FROM_FACTS_SQL + "," + NETWORK_ROLLUP_FROM_FACTS_SQL + "," + NETWORK_SUMMARY_FROM_ROLLUP_SQL
                + "SELECT 'warehouse' AS doc_type, site_id, week_start, text FROM sd "
                  "UNION ALL SELECT 'network_summary', NULL, week_start, text FROM ns")

    end = """(SELECT max(date_trunc('week', expected_on)) FROM volume_lines
              WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL)"""
    return f"""
SELECT a.doc_type, a.site_id, a.week_start, CASE WHEN b.text IS NULL THEN 'insert' ELSE 'update' END AS change_type, a.text
FROM ({documents(end)}) a LEFT JOIN ({documents(end + " - INTERVAL 7 DAYS")}) b
  ON a.doc_type = b.doc_type AND a.site_id IS NOT DISTINCT FROM b.site_id AND a.week_start = b.week_start
WHERE a.text IS DISTINCT FROM b.text
"""


#: The changes without their ids, which are digests of the other keys.
KNOWLEDGE_BASE_UPSERT_SQL = _upsert_sql()
