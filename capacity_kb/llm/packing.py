"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.llm.text import stored
from capacity_kb.session import ship_package
from capacity_kb.sources import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT_ID = 0

PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]

#: Pieces that one task packs. Each such group leaves about one sequence with room.
GROUP_PIECES = 8192

#: How the vocabulary splits a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The vocabulary's special tokens.
SPECIAL = {"<|endoftext|>": 50256}

_JOINED_SPACES = re.compile(r"\s (?:\s|\Z)")
_CACHE_WORDS = 1 << 20


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit values; each word between single spaces is encoded once.

    A space before other characters always begins a token, so ids of the words follow each other unchanged.
    Texts with a space between other white space are encoded whole.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        if _JOINED_SPACES.search(text) or "<|" in text:
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


def _pieces(folder: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every task has its own: kept in the worker, vocabulary and words would take memory from all later work.
        encode = WordEncoder(folder or os.environ["TOKENIZER_DIR"]).encode
        end = np.array([END_OF_TEXT_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                cuts = [0, *range((len(ids) // 4 - 1) % size + 1, len(ids) // 4 + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 5, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                names=PIECE)

    return run


def tokenized_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer_dir: str = "") -> DataFrame:
    """Tokenize whole documents, end each with id 0, and cut those longer than ``size``.

    Every piece but a document's first is full. A null text is empty and has the end alone.
    Returns (doc_id, piece, start, length, ids_crc32).
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer_dir, size), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put each length, the longest first, into the fullest bin that has room for it."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # a bit for each room that some bin has
    bins: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = open_rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(i)
        room -= lengths[i]
        if room:
            by_room[room].append(at)
            open_rooms |= 1 << room
    return bins


def _least_pair(members: list[int], lengths: list[int], least: int) -> tuple[int, int] | None:
    """The two of a bin that are shortest together, but not below ``least``."""
    own = sorted(members, key=lengths.__getitem__)
    best, i, j = None, 0, len(own) - 1
    while i < j:
        both = lengths[own[i]] + lengths[own[j]]
        if both < least:
            i += 1
            continue
        if best is None or both < lengths[best[0]] + lengths[best[1]]:
            best = own[i], own[j]
        j -= 1
    return best


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Local search: empty bins into the room that others have, until there are as few as can be or no step helps.

    Bins with room are taken from the emptiest on. Each of their documents moves to a bin that is at least as full, or
    is exchanged for a shorter one there, or for two that are shorter together; of all such steps it takes the one
    that leaves the other bin fullest. Every step raises the sum of squared fills, so the search ends. Bins left
    empty disappear.
    """
    fewest = -(-sum(lengths) // size)
    bins, own = [list(b) for b in bins], np.array(lengths, np.int64)
    where = np.zeros(len(lengths), np.int64)
    for b, members in enumerate(bins):
        where[members] = b
    fill = np.array([own[b].sum() for b in bins], np.int64)
    pairs = np.array([np.sort(own[b])[:2].sum() if len(b) > 1 else size for b in bins], np.int64)  # the two shortest

    def step(i: int, low: int) -> tuple[int, int, tuple[int, ...]] | None:
        """The best step for a document: (fill of the other bin afterwards, that bin, documents that come back)."""
        length, steps = lengths[i], []
        room = np.where((fill >= fill[low]) & (np.arange(len(bins)) != low), size - fill, 0)
        most = np.where(room >= length, fill, -1)
        if len(most) and most.max() >= 0:
            steps.append((int(most.max()) + length, int(most.argmax()), ()))
        gain = length - own
        after = np.where((gain > 0) & (gain <= room[where]), fill[where] + gain, -1)
        if after.max() >= 0:
            j = int(after.argmax())
            steps.append((int(after[j]), int(where[j]), (j,)))
        if not steps or max(steps)[0] < size:
            for high in np.flatnonzero((room > 0) & (pairs < length)).tolist():
                back = _least_pair(bins[high], lengths, length - int(room[high]))
                if back and lengths[back[0]] + lengths[back[1]] < length:
                    steps.append((int(fill[high]) + length - lengths[back[0]] - lengths[back[1]], high, back))
        return max(steps, default=None)

    changed = True
    while changed:
        changed = False
        for low in np.argsort(fill, kind="stable").tolist():
            for i in sorted(bins[low], key=lengths.__getitem__, reverse=True) if fill[low] < size else ():
                if np.count_nonzero(fill) <= fewest:
                    return [b for b in bins if b]
                found = step(i, low)
                if found is None:
                    continue
                after, high, back = found
                fill[low] += fill[high] - after
                fill[high] = after
                bins[low] = [j for j in bins[low] if j != i] + list(back)
                bins[high] = [j for j in bins[high] if j not in back] + [i]
                where[[i, *back]] = high, *[low] * len(back)
                for b in (low, high):
                    pairs[b] = np.sort(own[bins[b]])[:2].sum() if len(bins[b]) > 1 else size
                changed = True
    return [b for b in bins if b]


def _packed(size: int):
    def run(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("doc_id", "piece", "start", "ids_crc32")])
        lengths = pieces["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(improve(best_fit(lengths, size), lengths, size)):
            at = 0
            for i in members:
                sequence[i], offset[i] = (key[0].as_py() << 32) + number, at
                at += lengths[i]
        return pieces.select(PIECE).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack_sequences(docs: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
                   tokenizer_dir: str = "") -> DataFrame:
    """Place all documents' pieces into as few sequences of at most ``size`` tokens as it can.

    Pieces are dealt evenly by a hash into groups of about ``group_pieces``; each is packed by best fit and then
    improved by local search. Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    """
    spark = docs.sparkSession
    pieces = stored(spark, tokenized_pieces(docs, size, tokenizer_dir), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInArrow(
        _packed(size), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its tokens' digest and its place in a training sequence."""
    return pack_sequences(read_table(spark, root, "documents"))
