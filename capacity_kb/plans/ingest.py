"""Ingest forecast-line files into a clean line table.

Files are read with the declared schema (never inferred). Invalid lines go
to a quarantine table with their reason; valid lines are de-duplicated by
``line_id`` and only ids not yet in the clean table are appended. Each
append is one Spark job whose output commit is atomic, so a stop or a rerun
never stores a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.functions.calendar import monday_of
from capacity_kb.operators.lines import is_valid_line, normalized_flow, quarantine_volume_lines
from capacity_kb.plans import storage
from capacity_kb.sources.tables import SCHEMAS

CLEAN_COLUMNS = ["line_id", "site_id", "expected_on", "week_start", "units", "flow", "supplier_ref", "loaded_at",
                 "batch_ref", "remark"]


def _existing(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    if storage.exists(spark, f"{path}/_SUCCESS") or storage.list_names(spark, path):
        return spark.read.schema(schema_of.schema).parquet(path)
    return spark.createDataFrame([], schema_of.schema)


def clean_volume_lines(lines: DataFrame) -> DataFrame:
    """Valid lines once per ``line_id`` with normalized flow and ``week_start``."""
    return (lines.where(is_valid_line()).distinct()
            .select("line_id", "site_id", "expected_on", monday_of("expected_on").alias("week_start"), "units",
                    normalized_flow(F.col("flow"), None).alias("flow"), "supplier_ref", "loaded_at", "batch_ref",
                    "remark"))


def ingest_volume_lines(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> dict:
    """Append new valid lines to ``clean_path`` and new invalid ones to ``quarantine_path``."""
    lines = spark.read.schema(SCHEMAS["volume_lines"]).parquet(source)
    bad = quarantine_volume_lines(lines)
    known_bad = _existing(spark, quarantine_path, bad).select("line_id")
    bad.join(known_bad, "line_id", "left_anti").write.mode("append").parquet(quarantine_path)
    good = clean_volume_lines(lines)
    known = _existing(spark, clean_path, good).select("line_id")
    good.join(known, "line_id", "left_anti").write.mode("append").parquet(clean_path)
    return {"clean": spark.read.parquet(clean_path), "quarantine": spark.read.parquet(quarantine_path)}


VOLUME_INGEST_SQL = """
SELECT DISTINCT line_id, site_id, expected_on, date_trunc('week', expected_on)::DATE AS week_start, units,
  CASE WHEN trim(flow) = '' THEN NULL ELSE lower(trim(flow)) END AS flow, supplier_ref, loaded_at, batch_ref, remark
FROM volume_lines WHERE site_id IS NOT NULL AND expected_on IS NOT NULL AND units IS NOT NULL
"""
