"""Declared schemas of the input tables and readers that enforce them.

Every reader passes the declared schema, so Parquet files are never
inferred; column pruning and filter pushdown reach the scan because the
operators only select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "sites": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]),
    "capacities": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("updated_at", _TS),
    ]),
    "volume_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("expected_on", T.DateType()),
        T.StructField("units", T.LongType()),
        T.StructField("flow", T.StringType()),
        T.StructField("supplier_ref", T.StringType()),
        T.StructField("loaded_at", _TS),
        T.StructField("batch_ref", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]),
    "scenario_rules": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("weeks_before_end", T.IntegerType()),
        T.StructField("factor", T.DoubleType()),
        T.StructField("created_at", _TS),
    ]),
    "kb_changes": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("commit_version", T.LongType()),
        T.StructField("commit_ts", _TS),
    ]),
    "doc_vectors": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("embedded_at", _TS),
    ]),
    "questions": T.StructType([
        T.StructField("question_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("num_docs", T.IntegerType()),
        T.StructField("filters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("query_vector", T.ArrayType(T.FloatType())),
        T.StructField("asked_at", _TS),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder holding one Parquet file per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema (tables without one are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of one table as a stream with the declared schema.

    ``path`` is a folder or a glob; new files that appear there are picked up
    by later triggers, and the checkpoint of the consuming query records which
    files were already processed.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def single_file_glob(root: str, name: str) -> str:
    """A glob that matches exactly one table file, usable as a stream source path."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
