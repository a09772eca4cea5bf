"""Schema conformance and projected table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType, required: list[str] | None = None) -> DataFrame:
    """Select, order and cast columns to ``schema``.

    Values that cannot be cast become NULL (``try_cast``), floating NaN becomes
    NULL, and a NULL in a ``required`` column fails the job with the column name.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).try_cast(field.dataType) if field.name in df.columns else F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        if field.name in (required or []):
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {field.name}"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, name: str, columns: list[str] | None = None, order_by: list | None = None,
               limit: int | None = None) -> DataFrame:
    """A catalog table (or a Parquet path) with projection, optional order and limit.

    With an order and a limit this is a distributed top-n; a limit without an
    order returns any ``limit`` rows, as SQL does.
    """
    df = spark.read.parquet(name) if "/" in name else spark.table(name)
    if columns:
        df = df.select(*columns)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df
