"""Find passages that repeat across documents, by cutting texts where their content says so.

A gear hash rolls over the bytes, and a text is cut where the hash is lowest among its neighbours. Cuts depend on
the bytes around them alone, so an insertion moves no cut but those near it, and equal passages get equal chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.llm.text import mix, packed, slices, unpacked, utf8
from capacity_kb.session import ship_package
from capacity_kb.sources import read_table

#: Bytes on either side among which a cut's hash is the lowest: about the least length of a chunk, and half the usual one.
REACH = 16

#: Least length in bytes of a run of repeated chunks that counts as a repeated passage.
MIN_PASSAGE = 100

_DRAW = np.random.default_rng(16)
_GEAR = _DRAW.integers(0, 1 << 16, 256, dtype=np.uint16)
_CODE = _DRAW.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after every byte: shifted by a bit for each byte, so it covers the last 16."""
    rolled = _GEAR[data]
    for width in (1, 2, 4, 8):
        before = rolled[:-width] << np.uint16(width)
        rolled = rolled.copy()
        rolled[width:] += before
    return rolled


def cuts(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where chunks end: after bytes whose hash is the lowest among those of ``reach`` bytes before and after it.

    Text that repeats itself within that reach has a row of equally low hashes. It is cut at the first and last of them
    and about every two reaches from the first on, so that equal repetitions of any length share chunks. Cuts
    within a character move behind it.
    """
    if len(data) <= 2 * reach:
        return np.zeros(0, np.int64)
    rolled = gear_hashes(data)
    low, width = rolled, 1  # the lowest of as many hashes from each place on
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    middle = rolled[reach:len(rolled) - reach]
    lowest = np.flatnonzero((middle <= low[:len(middle)]) & (middle <= low[reach + 1:reach + 1 + len(middle)]))
    if not len(lowest):
        return lowest
    first = np.append(True, np.diff(lowest) > reach)
    steps = (lowest - lowest[first][np.cumsum(first) - 1]) // (2 * reach)
    ends = lowest[first | np.append(first[1:], True) | np.append(True, np.diff(steps) > 0)] + reach + 1
    for _ in range(3):
        ends = ends + ((data[ends] & 0xC0) == 0x80)
    return np.unique(ends)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's chunks: digest and place, in code points."""
    for batch in batches:
        for part in slices(batch):
            data, bounds = utf8(part["text"])
            if not len(data):
                continue
            ends = np.concatenate([np.append(cuts(data[a:b]), b - a) + a for a, b in zip(bounds, bounds[1:]) if b > a])
            first = np.concatenate([[0], ends[:-1]])
            lengths = ends - first
            powers = np.full(int(lengths.max()), _STEP)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            place = np.arange(len(data)) - np.repeat(first, lengths)
            digests = mix(np.add.reduceat(_CODE[data] * powers[place], first))
            row = np.searchsorted(bounds, first, side="right") - 1
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            start, end = (characters[x] - characters[bounds[row]] for x in (first, ends))
            ids = part["doc_id"].take(pa.array(row))
            yield pa.record_batch([pa.array(digests.view(np.int64)), ids, pa.array(start.astype(np.int32)),
                                   pa.array(end.astype(np.int32)), pa.array(lengths.astype(np.int32))],
                                  names=["digest", "doc_id", "start", "end", "size"])


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """Passages that a document with a smaller id has too: (doc_id, start, end, first_doc_id).

    Places count code points. A passage is a run of chunks that earlier documents have, of ``min_bytes`` bytes or
    more together; ``first_doc_id`` is the earliest of them. Repeats within one document don't count, nor do
    documents without an id or text.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL AND text != ''").select(F.col("doc_id").cast("long"), "text")
    chunks = docs.mapInArrow(_chunks, "digest long, doc_id long, start int, end int, size int")
    firsts = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where("first < last").select("digest", "first")
    repeats = chunks.join(firsts, "digest").where("doc_id > first").select("doc_id", "start", "end", "size", "first").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    begins = F.coalesce(F.lag("end").over(in_order) != F.col("start"), F.lit(True))
    runs = repeats.withColumn("run", begins.cast("int")).withColumn("run", F.sum("run").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    found = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("size").alias("size"),
                                              F.min("first").alias("first_doc_id"))
    return found.where(F.col("size") >= min_bytes).select("doc_id", "start", "end", "first_doc_id")


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """The documents, with all their columns, without the passages that an earlier document has."""
    spans = repeated_passages(docs, min_bytes).groupBy(F.col("doc_id").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rows = packed(docs).join(spans, F.col("doc_id") == F.col("of"), "left")
    begins = F.concat(F.array(F.lit(0)), F.transform("spans", lambda x: x["end"]))
    ends = F.concat(F.transform("spans", lambda x: x["start"]), F.array(F.length("text")))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    return unpacked(rows.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))), docs)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    return repeated_passages(read_table(spark, root, "documents"))
