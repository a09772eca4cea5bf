"""Remove lines that repeat across documents, keeping the first document's copy."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.llm.text import WHITE_SPACE, packed, slices, stored, unpacked
from capacity_kb.session import ship_package
from capacity_kb.sources import read_table

MIN_LINE_CHARS = 10

DROP, PENDING, TAIL = 0, 1, 2


def line_key(line: bytes) -> bytes:
    """What two copies of a line share: white space stripped at both ends, A-Z lower-cased."""
    return line.strip(WHITE_SPACE).lower()


def _long_enough(key: bytes, least: int) -> bool:
    return len(key) >= 4 * least or len(key) >= least and len(key.decode("utf-8", "replace")) >= least


def _line_hashes(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for part in (part for batch in batches for part in slices(batch)):
            keys, ids, lines = [], [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                for i, line in enumerate(text.as_buffer().to_pybytes().split(b"\n")):
                    if _long_enough(key := line_key(line), least):
                        keys.append(digest(key))
                        ids.append(doc_id)
                        lines.append(i)
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(lines, pa.int32())],
                                  names=["key", "doc_id", "line"])

    return run


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the sorted lines of one range; remember only the current key and its first document.

    A range may begin within a key's run. Whether the document it begins with is the key's first is known only
    to the range before, so its lines are pending, and each range reports the key it ends with.
    """
    names = ["kind", "key", "doc_id", "line"]
    key = first = None
    opening = True  # still in the run that the range begins with
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, 16)
        ids = batch.column(1).to_numpy()
        new = np.ones(len(ids), bool)
        new[1:] = (keys[1:] != keys[:-1]).any(1)
        new[0] = key != keys[0].tobytes()
        starts = np.flatnonzero(new)
        run = np.cumsum(new)  # 0: the run carried over from the batch before
        firsts = np.concatenate([[-1 if first is None else first], ids[starts]])[run]
        kind = np.where(ids > firsts, DROP, -1)
        if opening:
            in_opening = run == (1 if key is None else 0)
            kind[in_opening & (kind < 0)] = PENDING
            opening = bool(in_opening.all())
        key, first = keys[-1].tobytes(), int(firsts[-1])
        keep = np.flatnonzero(kind >= 0)
        yield pa.record_batch([pa.array(kind[keep].astype("int32")), batch.column(0).take(pa.array(keep)),
                               pa.array(ids[keep]), batch.column(2).take(pa.array(keep))], names=names)
    if key is not None:
        yield pa.record_batch([pa.array([TAIL], pa.int32()), pa.array([key], pa.binary()), pa.array([first], pa.int64()),
                               pa.array([None], pa.int32())], names=names)


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped):
    """Compressed bits, one per line: 1 keeps the line, as does a missing one at the end."""
    def one(lines):
        keep = np.ones((max(lines) // 8 + 1) * 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(one)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Per document that loses lines, a compressed bitmap of the lines it keeps.

    A line that is found in several documents stays only in the one with the smallest doc_id, where all its
    copies stay. Lines shorter than ``min_chars`` are never dropped. Documents without an id or text take no
    part. Rows that share an id count as one document.

    The lines' hashes are dealt by ranges of (hash, document), so a very common line spreads over many tasks,
    and sorted within each; one pass then finds first occurrences. Returns (doc_id, keep).
    """
    spark = docs.sparkSession
    ship_package(spark)
    lines = docs.where("doc_id IS NOT NULL AND text != ''").select(F.col("doc_id").cast("long"), "text")
    lines = stored(spark, lines.mapInArrow(_line_hashes(min_chars), "key binary, doc_id long, line int"), "lines")
    found = lines.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "line")
    found = stored(spark, found.mapInArrow(_first_occurrences, "kind int, key binary, doc_id long, line int"), "found")
    ends = found.where(F.col("kind") == TAIL).groupBy("key").agg(F.min("doc_id").alias("first"))
    open_ = found.where(F.col("kind") == PENDING).join(ends, "key").where("doc_id > first")
    dropped = found.where(F.col("kind") == DROP).select("doc_id", "line").union(open_.select("doc_id", "line"))
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines")).select("doc_id", _bitmap("lines").alias("keep"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of a text that its bitmap keeps, and how many lines it had."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    return [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]], len(lines)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch)):
        texts, before, dropped = [], [], []
        for text, keep in zip(part["text"].to_pylist(), part["keep"].to_pylist(), strict=True):
            kept, n = kept_lines(text, keep)
            texts.append("\n".join(kept))
            before.append(n)
            dropped.append(n - len(kept))
        yield pa.record_batch([part["doc_id"], pa.array(texts, pa.string()), part["rest"], pa.array(before, pa.int64()),
                               pa.array(dropped, pa.int64())], names=["doc_id", "text", "rest", "n_lines", "n_dropped"])


def _kept(docs: DataFrame, min_chars: int) -> DataFrame:
    rows = packed(docs)
    rows = rows.join(keep_bitmaps(docs, min_chars).withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left")
    schema = T.StructType([rows.schema["doc_id"], rows.schema["text"], rows.schema["rest"],
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return rows.drop("of").mapInArrow(_apply, schema)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """The documents, with all their columns, without the lines that an earlier document has.

    A null text becomes an empty one. See ``keep_bitmaps`` for what repeats.
    """
    return unpacked(_kept(docs, min_chars), docs)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document has, and the digest of the rest.

    A null or empty text has one empty line.
    """
    kept = _kept(read_table(spark, root, "documents").select("doc_id", "text"), MIN_LINE_CHARS)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
