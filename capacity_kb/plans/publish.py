"""Publish tables under a declared schema; rows that don't fit go to a quarantine table instead of being damaged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.operators.documents import knowledge_base_documents
from capacity_kb.plans import storage
from capacity_kb.plans.refresh import refreshed_facts
from capacity_kb.session import fresh_dir
from capacity_kb.sources.conform import conform_schema

#: Declared schemas; a field that is not nullable must have a value in every published row.
FORECAST_DATA = T.StructType([
    T.StructField("site_id", T.LongType(), False),
    T.StructField("week_start", T.DateType(), False),
    T.StructField("week", T.IntegerType(), False),
    T.StructField("warehouse", T.StringType(), False),
    T.StructField("forecast", T.IntegerType(), False),
    T.StructField("capacity", T.IntegerType(), False),
    T.StructField("prev_forecast", T.IntegerType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("utilization", T.DoubleType(), False),
    T.StructField("status", T.StringType(), False),
])
KNOWLEDGE_BASE = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("week", T.IntegerType(), False),
    T.StructField("warehouse", T.StringType()),
    T.StructField("doc_type", T.StringType(), False),
    T.StructField("text", T.StringType(), False),
])


def misfit(df: DataFrame, schema: T.StructType) -> Column:
    """Name of the first declared column that a row can't fill: a value is missing, or its type can't hold it whole.

    NULL for rows that fit. A declared column that ``df`` lacks raises ValueError.
    """
    if missing := [f.name for f in schema.fields if f.name not in df.columns]:
        raise ValueError(f"no such input column: {', '.join(missing)}")

    def problem(field: T.StructField) -> Column:
        value, given = F.col(f"`{field.name}`"), df.schema[field.name].dataType
        typed = value.try_cast(field.dataType)
        damaged = value.isNotNull() & typed.isNull()
        if isinstance(given, T.NumericType) and isinstance(field.dataType, T.NumericType):
            damaged = damaged | (value.isNotNull() & ~typed.cast(given).eqNullSafe(value))  # a fraction would be cut off
        if not field.nullable:
            damaged = damaged | value.isNull()
            if isinstance(given, (T.DoubleType, T.FloatType)):
                damaged = damaged | F.isnan(value)
        return F.when(damaged, F.lit(field.name))

    return F.coalesce(*[problem(f) for f in schema.fields])


def publish_table(df: DataFrame, table: str, schema: T.StructType) -> dict[str, int]:
    """Replace ``table``, rows and schema, by the rows of ``df`` that fit; the others replace ``<table>_quarantine``.

    Columns are matched by name. Quarantined rows keep all input columns and name the offending one in
    ``misfit_column``. Returns the rows written: published and quarantined.
    """
    spark = df.sparkSession
    staged = fresh_dir(spark, "publish")
    df.withColumn("misfit_column", misfit(df, schema)).write.parquet(staged)  # computed once for both tables
    checked = spark.read.parquet(staged)

    def replace(rows: DataFrame, name: str) -> int:
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("n")).write.format("parquet").mode("overwrite").saveAsTable(name)
        return int(seen.get["n"])

    fits = F.col("misfit_column").isNull()
    counts = {"published": replace(conform_schema(checked.where(fits), schema), table),
              "quarantined": replace(checked.where(~fits), f"{table}_quarantine")}
    storage.delete_own(spark, staged)
    return counts


def publish_forecast_data(spark: SparkSession, lines: DataFrame, capacities: DataFrame, sites: DataFrame, rules: DataFrame,
                          database: str, location: str | None = None) -> dict[str, dict[str, int]]:
    """Publish the refreshed facts and their documents as ``forecast_data`` and ``knowledge_base`` of a schema.

    The schema is created if absent, at ``location`` if given. Returns the rows written for each table.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
    staged = fresh_dir(spark, "publish-facts")
    refreshed_facts(lines, capacities, sites, rules).write.parquet(staged)  # both tables come from these facts
    facts = spark.read.parquet(staged)
    counts = {"forecast_data": publish_table(facts, f"{database}.forecast_data", FORECAST_DATA),
              "knowledge_base": publish_table(knowledge_base_documents(facts), f"{database}.knowledge_base", KNOWLEDGE_BASE)}
    storage.delete_own(spark, staged)
    return counts


def _publish_sql() -> str:
    from capacity_kb.plans.refresh import FORECAST_REFRESH_SQL
    return f"""
SELECT site_id, week_start, week, warehouse, forecast::INT AS forecast, capacity::INT AS capacity, prev_forecast::INT AS prev_forecast,
       change_pct, utilization, status
FROM ({FORECAST_REFRESH_SQL})
WHERE warehouse IS NOT NULL AND utilization IS NOT NULL AND abs(forecast) < 2147483648 AND capacity < 2147483648
  AND coalesce(abs(prev_forecast), 0) < 2147483648
"""


PUBLISH_FORECAST_DATA_SQL = _publish_sql()
