"""Store model answers once.

Answers are written by one Spark job whose output commit is atomic: tasks
that are retried or speculated write to temporary attempt folders and only
one attempt per partition is committed, so no question is stored twice.
Downstream reads use the written table and never call the model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from capacity_kb.operators.rag import Completion, answer_with
from capacity_kb.plans import storage
from capacity_kb.session import ship_package


def write_answers(answers: DataFrame, path: str) -> DataFrame:
    answers.write.mode("errorifexists").parquet(path)
    return answers.sparkSession.read.parquet(path)


def answer_pending(prompts: DataFrame, complete: Completion, path: str, concurrency: int = 8) -> DataFrame:
    """Call the model for the questions that ``path`` has no answer of, add their answers, and return all stored ones.

    ``prompts`` has question_id, system_message, user_message and any further columns, which are stored as well.
    ``concurrency`` bounds how many calls run at once. A run that stopped halfway is taken up where it stopped. A
    failed call is stored with its ``error``.
    """
    spark = prompts.sparkSession
    ship_package(spark)
    schema = T.StructType(prompts.schema.fields + [T.StructField(c, T.StringType()) for c in ("answer", "error")])
    if any(name.startswith("part-") for name in storage.list_names(spark, path)):
        prompts = prompts.join(spark.read.schema(schema).parquet(path).select("question_id"), "question_id", "left_anti")
    prompts.repartition(concurrency, "question_id").mapInPandas(answer_with(complete), schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
