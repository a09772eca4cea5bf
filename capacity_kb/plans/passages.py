"""Index long documents as overlapping passages, so that text beyond an embedding model's input limit can be found."""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.plans.embedders import Embedder
from capacity_kb.plans.index import VectorIndex
from capacity_kb.session import ship_package

#: Tokens of a passage, tokens that it shares with the one before, and where a text is cut if possible.
CHUNK_SIZE, CHUNK_OVERLAP, SEPARATOR = 512, 50, "\n\n"

_TOKEN = re.compile(r"[^ \t\n\r]+")

PASSAGES = "id string, text_hash string, passage_no int, tokens int, passage string, embedding array<float>"
_ARROW = pa.schema([("id", pa.string()), ("text_hash", pa.string()), ("passage_no", pa.int32()), ("tokens", pa.int32()),
                    ("passage", pa.string()), ("embedding", pa.list_(pa.float32()))])


def cut_text(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, separator: str = SEPARATOR) -> list[tuple[int, int, str]]:
    """Passages of a text: (number from 1, tokens, text from the first to the last token).

    A passage ends before the last separator that leaves it more than ``overlap`` and at most ``size`` tokens, without
    one after ``size`` tokens; the next begins with its last ``overlap`` tokens.
    """
    spans = [m.span() for m in _TOKEN.finditer(text or "")]
    breaks = [i for i, (_, end) in enumerate(spans, 1) if text.startswith(separator, end)]  # tokens before each separator
    passages, first = [], 0
    while first < len(spans):
        last = min(first + size, len(spans))
        if last < len(spans):
            place = bisect_right(breaks, last) - 1
            if place >= 0 and breaks[place] > first + overlap:
                last = breaks[place]
        passages.append((len(passages) + 1, last - first, text[spans[first][0]:spans[last - 1][1]]))
        if last == len(spans):
            break
        first = last - overlap
    return passages


def embedded_passages(texts: DataFrame, embedder: Embedder, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                      separator: str = SEPARATOR) -> DataFrame:
    """The passages of documents (id, text_hash, text) with their vectors: (id, text_hash, passage_no, tokens, passage, embedding)."""
    if not 0 <= overlap < size or not separator:
        raise ValueError("passages need a separator and an overlap below their size")
    return texts.select("id", "text_hash", "text").mapInArrow(_cut_and_embed(embedder.encode, size, overlap, separator), PASSAGES)


def _cut_and_embed(encode, size: int, overlap: int, separator: str, together: int = 512):
    """A ``mapInArrow`` function that holds ``together`` passages and their vectors at a time."""
    def run(batches):
        rows = ((key.as_py(), text_hash.as_py(), *passage) for batch in batches for key, text_hash, text in zip(*batch.columns)
                for passage in cut_text(text.as_py(), size, overlap, separator))
        while some := list(islice(rows, together)):
            vectors = [np.asarray(v, dtype=np.float32) for v in encode(pd.Series([r[-1] for r in some], dtype=object))]
            columns = [pa.array(c, t) for c, t in zip([*zip(*some), vectors], _ARROW.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=_ARROW)
    return run


class PassageIndex(VectorIndex):
    schema = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("text_hash", T.StringType()),
        T.StructField("passage_no", T.IntegerType()),
        T.StructField("tokens", T.IntegerType()),
        T.StructField("passage", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("embedded", T.BooleanType()),
    ])
    key = ("id", "passage_no")

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_all(version)


def sync_passages(index: PassageIndex, snapshot: DataFrame, embedder: Embedder, size: int = CHUNK_SIZE,
                  overlap: int = CHUNK_OVERLAP, separator: str = SEPARATOR) -> DataFrame:
    """Bring the passages to ``snapshot`` (id, text); embed only those of new or changed documents.

    Returns (id, passage_no, tokens, passage, embedding, embedded); ``embedded`` marks what the last writing run
    embedded. Without changes nothing is written. An index keeps its embedder and its way of cutting.
    """
    spark = snapshot.sparkSession
    ship_package(spark)
    index.ensure_meta(embedder.name, embedder.dim, chunk_size=size, chunk_overlap=overlap, separator=separator)
    texts = snapshot.where(F.col("text").rlike("[^ \t\n\r]")).select("id", "text", F.sha2("text", 256).alias("text_hash"))
    current, same = index.read(), ["id", "text_hash"]
    fresh = texts.join(current.select(*same).distinct(), same, "left_anti")
    if not index.exists() or not fresh.isEmpty() or not current.join(texts.select(*same), same, "left_anti").isEmpty():
        kept = current.join(texts.select(*same), same, "left_semi").withColumn("embedded", F.lit(False))
        new = embedded_passages(fresh, embedder, size, overlap, separator).withColumn("embedded", F.lit(True))
        index.write_version(kept.unionByName(new))
    return index.read().select("id", "passage_no", "tokens", "passage", "embedding", "embedded")
