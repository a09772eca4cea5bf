"""Run a streaming query over everything pending, then stop."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from capacity_kb.plans import storage

_NO_DATA = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_available_now(spark, writer: DataStreamWriter) -> None:
    """Start with ``availableNow`` and wait for it to finish.

    Batches without new data only advance watermarks, which a run that stops
    when caught up does not need, so they are skipped for its duration (the
    session setting is restored afterwards); state past the watermark is
    still evicted on the next batch with data.
    """
    previous = spark.conf.get(_NO_DATA, "true")
    spark.conf.set(_NO_DATA, "false")
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(_NO_DATA, previous)


def complete_batches(spark, path: str, marker: str = "_SUCCESS", before: int | None = None) -> list[str]:
    """Of each batch, up to the one ``before``, the last folder that was written to its end. Names begin with the batch's number."""
    last = {}
    for name in storage.list_names(spark, path):
        batch = name.partition("-")[0]
        if (before is None or int(batch) < before) and storage.exists(spark, f"{path}/{name}/{marker}"):
            last[batch] = f"{path}/{name}"
    return list(last.values())
