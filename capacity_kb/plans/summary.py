"""Summarise a whole knowledge base that no single prompt can hold: groups of documents, then their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.operators.rag import BLOCK_SEPARATOR, Completion, answer_with, extractive_answer
from capacity_kb.plans import storage
from capacity_kb.session import fresh_dir, ship_package

SYSTEM_PROMPT = "You summarise inbound planning documents for people who plan warehouse capacity."
INTRO = "Summarise the trend across the following documents, naming warehouses and weeks that stand out."

LEVEL = ("position long, inputs int, documents long, first_week date, last_week date, system_message string, user_message string, "
         "answer string, error string")


def in_order(spark: SparkSession, rows: DataFrame, *columns: str) -> DataFrame:
    """Number rows from 0 in order of the columns, as ``position``. Ranges of rows are sorted apart."""
    folder = fresh_dir(spark, "ranges")
    rows.repartitionByRange(*columns).withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    before = ranges.groupBy("range").count().withColumn("before", F.sum("count").over(Window.orderBy("range")) - F.col("count"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*columns))
    return ranges.join(before, "range").withColumn("position", F.col("before") + place - 1).drop("range", "count", "before")


def knowledge_base_summary(snapshot: DataFrame, path: str, complete: Completion = extractive_answer, group_size: int = 50,
                           concurrency: int = 8) -> DataFrame:
    """Summaries of consecutive groups of documents, of groups of those, and so on until one is left:
    (level, position, inputs, documents, first_week, last_week, summary, error).

    Documents are ordered by week and id. Every level is stored once in a folder under ``path`` before the next begins, so a
    repeated run goes on after the last whole level. A failed call keeps its place with its ``error`` but passes on no
    text. ``concurrency`` bounds how many calls run at once.
    """
    if group_size < 2:
        raise ValueError("a group needs at least two members")
    spark = snapshot.sparkSession
    ship_package(spark)
    rows = snapshot.select("week_start", "id", "text")
    rows = in_order(spark, rows, "week_start", "id").select("position", "text", F.lit(1).cast("long").alias("documents"),
                                                            F.col("week_start").alias("first_week"), F.col("week_start").alias("last_week"))
    level, n, levels = 0, rows.count(), []
    while n > 1 or (n and not level):
        level += 1
        folder = f"{path}/level{level:02d}"
        if not storage.exists(spark, f"{folder}/_SUCCESS"):
            texts = F.array_sort(F.collect_list(F.struct("position", "text")))  # at most group_size
            groups = rows.groupBy(F.floor(F.col("position") / group_size).alias("group")).agg(
                F.count(F.lit(1)).cast("int").alias("inputs"), F.sum("documents").alias("documents"), F.min("first_week").alias("first_week"),
                F.max("last_week").alias("last_week"), texts.alias("texts"))
            body = F.array_join(F.filter(F.col("texts.text"), lambda x: x.isNotNull()), BLOCK_SEPARATOR)
            prompts = groups.select((F.col("group") + 1).alias("position"), "inputs", "documents", "first_week", "last_week",
                                    F.lit(SYSTEM_PROMPT).alias("system_message"),
                                    F.concat(F.lit(INTRO + "\n\nCONTEXT:\n"), body).alias("user_message"))
            (prompts.repartition(concurrency, "position").mapInPandas(answer_with(complete), LEVEL).drop("system_message", "user_message")
             .write.mode("overwrite").parquet(folder))
        stored = spark.read.parquet(folder)
        levels.append(stored.select(F.lit(level).alias("level"), "position", "inputs", "documents", "first_week", "last_week",
                                    F.col("answer").alias("summary"), "error"))
        rows = stored.select((F.col("position") - 1).alias("position"), F.col("answer").alias("text"), "documents", "first_week", "last_week")
        n = -(-n // group_size)
    if not levels:
        return spark.createDataFrame([], "level int, position long, inputs int, documents long, first_week date, last_week date, summary string, error string")
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out
