"""Answer questions as they arrive.

Each micro-batch of new questions is searched against a fixed index, turned
into prompts and sent to the caller's completion function with bounded
concurrency. Questions already answered are skipped (anti-join against the
answer table) and a replayed batch id is ignored, so every question is
stored exactly once across retries and restarts; each append is one atomic
Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_kb.operators.rag import ANSWER_SCHEMA, extractive_answer, rag_answers
from capacity_kb.operators.search import question_top_k_search
from capacity_kb.plans import storage
from capacity_kb.sources.tables import stream_table
from capacity_kb.streaming.runner import run_available_now


def stream_question_answers(spark: SparkSession, source: str, index: DataFrame, path: str, checkpoint: str,
                            complete=extractive_answer, dim: int = 32, concurrency: int = 8,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    questions = stream_table(spark, source, "questions", max_files_per_trigger)

    def answer(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        marker = f"{path}/_batches/{batch_id:012d}"
        if storage.exists(s, marker):
            return
        new = batch.dropDuplicates(["question_id"])
        if storage.exists(s, f"{path}/answers"):
            done = s.read.schema(ANSWER_SCHEMA).parquet(f"{path}/answers").select("question_id")
            new = new.join(done, "question_id", "left_anti")
        hits = question_top_k_search(new, index, dim)
        rag_answers(new, hits, complete, concurrency=concurrency).write.mode("append").parquet(f"{path}/answers")
        storage.write_text(s, marker, "done")

    run_available_now(spark, questions.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint))
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{path}/answers")
