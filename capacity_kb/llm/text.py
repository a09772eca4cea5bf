"""Vectorized word and byte handling of whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.session import fresh_dir

#: Bytes of text worked on at once; hashing their words takes some 60 times as much. A longer single text is taken alone.
SLICE_BYTES = 1 << 18

WHITE_SPACE = b" \t\n\v\f\r"

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    It is computed once, and a lost executor costs no more than the read.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text each."""
    _, bounds = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()  # or a worker keeps hundreds of MB between batches and tasks


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and the bounds of its rows; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_table(extra_separators: bytes = b"") -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(WHITE_SPACE + extra_separators)] = False
    return table


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word, A-Z lower-cased.

    Returns the hashes, each word's first byte and end, and for each row the bounds of its words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]] if len(edges) else edges
    begins[edges] = True
    ends[edges] = True
    first, end = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(first):
        return np.zeros(0, np.uint64), first, end, np.zeros(len(bounds), np.int64)
    lengths = end - first
    own = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(own, lengths)
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    codes = _BYTE_CODE[data[inside[1:-1]]] * powers[place]
    return mix(np.add.reduceat(codes, own)), first, end, np.searchsorted(first, bounds)


def packed(docs: DataFrame) -> DataFrame:
    """Documents as (doc_id, text, rest): their other columns travel under names that can't clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(F.lit(True).alias("row"), *[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)])
    return docs.select("doc_id", "text", rest.alias("rest"))


def unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with the text in ``found``, a text length that fits it and ``changed`` columns."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    of = {c: F.length("text").cast(docs.schema[c].dataType) if c == "n_chars" else F.col(f"rest.c{i}")
          for i, c in enumerate(others)}
    of |= {c: value for c, value in changed.items() if c in others}
    return found.select(*[of[c].alias(c) if c in of else F.col(c) for c in docs.columns])


#: Bits that mark wanted ids; as a table of bitmaps they take 8 MB at most.
MARK_BITS = 1 << 26


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``.

    The ids' hashes first mark bits of a fixed number, and documents without a mark are left out before their
    texts are shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARK_BITS)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return marked.select(*docs.columns).join(ids, "doc_id", "left_semi")
