"""Find passages of documents that nearly equal a benchmark item.

Edits leave runs of characters whole between them. A passage that nearly equals an item therefore shares many short
runs with it, and all of them at about the same distance from its start. Where enough runs of an item, from any part of
it, agree on a start, the exact edit distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.llm.text import slices, utf8
from capacity_kb.session import ship_package
from capacity_kb.sources import read_table

#: Edits allowed for each character of an item.
MAX_EDITS = 0.2

#: By the least length of an item: the length of its runs, the step from one run of a document to the next, and the share
#: of the item's length, less a number, that must agree. Up to 23 characters, edits can't leave fewer whole runs; of longer
#: items with random edits of the full 20%, at least 99.5% have so many. Items too short for any edit are one run.
RUNS = {5: (2, 1, 3 / 5, 1), 10: (3, 1, 2 / 5, 2), 24: (4, 1, 1 / 4, 2), 48: (5, 1, 1 / 6, 2), 80: (6, 2, 1 / 24, -1),
        160: (6, 4, 1 / 50, -2)}
#: Items below this length also occur within other words by chance, so only whole words count.
WHOLE_WORDS = 24

#: Items searched for in one pass over the documents; bounds what tasks are sent.
ITEMS_PER_PASS = 20_000
#: Runs compared at once, to bound memory where a text repeats itself.
HITS_AT_ONCE = 1 << 22

_SEPARATOR = np.zeros(0x2081, bool)
_SEPARATOR[[c for c in range(128) if not chr(c).isalnum()]] = True
_SEPARATOR[0x80:0xC0] = _SEPARATOR[0x2000:0x2080] = True
#: Thai, Lao, Burmese, Khmer, Chinese and Japanese have no spaces between words.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\U0003FFFF]")
_FACTOR, _LAST_FACTOR = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased code points with one space for all white space and punctuation between two words.

    Returns those of all rows, the place of each in the given texts, and the bounds of the rows in both. Lower-casing
    keeps the number of characters.
    """
    lower = pc.utf8_lower(texts.fill_null(""))
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(lower).to_numpy(zero_copy_only=False), dtype=np.int64)])
    codes = np.frombuffer(utf8(lower)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    inside = ~_SEPARATOR[np.minimum(codes, len(_SEPARATOR) - 1)]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    place = np.flatnonzero(kept)
    return np.where(inside[place], codes[place], np.uint32(ord(" "))), place, np.searchsorted(place, bounds), bounds


def _text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def run_hashes(codes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, in order, a hash of the run that begins at every character."""
    padded = np.concatenate([codes, np.zeros(max(sizes, default=0), np.uint32)])
    key = np.zeros(len(codes), np.uint32)
    for i in range(max(sizes, default=0)):
        key *= _FACTOR
        key += padded[i:i + len(codes)]
        if i + 1 in sizes:
            yield i + 1, key * _LAST_FACTOR


def distances(item: str, text: str, anywhere: bool = False) -> Iterator[int]:
    """For each end in a text, the edit distance between an item and the text up to there.

    With ``anywhere``, the text may begin at any character. A column of the distance matrix is kept as two integers with a bit for each character of the item.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = every, 0
    now = len(item)
    for c in text:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & every
        right_down = up & diagonal
        now += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 | (not anywhere)
        right_down <<= 1
        up = (right_down | ~(diagonal | right_up)) & every
        down = right_up & diagonal & every
        yield now


def prefix_distance(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between an item and any beginning of a text, and where that beginning ends."""
    return min(((d, end) for end, d in enumerate(distances(item, text), 1)), default=(len(item), 0), key=lambda x: x[0])


def passages(item: str, text: str, most: int) -> list[tuple[int, int, int]]:
    """(distance, start, end) of the passages within ``most`` edits of an item; of those that overlap, the nearest."""
    ends: list[tuple[int, int]] = []
    for end, distance in enumerate(distances(item, text, anywhere=True), 1):
        if distance > most:
            continue
        if not ends or end - ends[-1][1] >= len(item) - most:
            ends.append((distance, end))
        elif distance < ends[-1][0]:
            ends[-1] = distance, end
    return [(d, end - prefix_distance(item[::-1], text[max(end - len(item) - d, 0):end][::-1])[1], end) for d, end in ends]


def word_passages(item: str, text: str, most: int) -> list[tuple[int, int, int]]:
    """Like ``passages``, but only those that begin and end between words."""
    edges = {i for i in range(len(text) + 1) if i in (0, len(text)) or any(c == " " or _UNSPACED.match(c) for c in text[i - 1:i + 1])}
    found: list[tuple[int, int, int]] = []
    for start in sorted(edges):
        if text[start:start + 1] == " ":
            continue
        for end, distance in enumerate(distances(item, text[start:start + len(item) + most]), start + 1):
            if distance > most or end not in edges or text[end - 1] == " ":
                continue
            if not found or start >= found[-1][2]:
                found.append((distance, start, end))
            elif distance < found[-1][0]:
                found[-1] = distance, start, end
    return found


class BenchmarkIndex:
    """Items by the hashes of their runs."""

    def __init__(self, items: list[tuple], max_edits: float = MAX_EDITS):
        """``items``: (item_id, text)."""
        codes, _, rows, _ = _plain(pa.array([t for _, t in items], pa.string()))
        texts = [(i, _text(codes[a:b]).strip()) for (i, _), a, b in zip(items, rows, rows[1:])]
        self.ids, self.texts = [i for i, t in texts if t], [t for _, t in texts if t]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.most = (max_edits * self.lengths).astype(np.int64)
        self.spread = np.where(self.most > 0, self.most // 2 + 2, 0)
        self.least = np.ones(len(self.texts), np.int64)
        runs: dict[tuple[int, int], list] = {}
        for item, text in enumerate(self.texts):
            size, step, n = len(text), 1, 1
            for length, (run, apart, share, less) in RUNS.items():
                if len(text) >= length:
                    size, step, n, self.least[item] = run, apart, len(text) - run + 1, int(share * len(text)) - less
            own = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            runs.setdefault((size, step), []).append((next(run_hashes(own, [size]))[1][:n], (item << 40) - np.arange(n)))
        self.tables = {}
        for kind, found in runs.items():
            keys, starts = map(np.concatenate, zip(*found))
            shift = np.uint32(32 - min(max((16 * len(keys)).bit_length(), 12), 24))
            keys >>= shift
            order = np.argsort(keys, kind="stable")
            first = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=1 << 32 - int(shift)))]).astype(np.int32)
            self.tables[kind] = shift, first, starts[order]

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and the first and last place where enough of their runs say that they start."""
        reach = 2 * int(self.lengths.max(initial=0))
        keys = []
        hashes = dict(run_hashes(codes, [size for size, _ in self.tables]))
        for (size, step), (shift, first, own_starts) in self.tables.items():
            key = hashes[size][::step] >> shift
            low = first[key]
            n = first[1:][key] - low
            at = np.flatnonzero(n)
            low, n = low[at].astype(np.int64), n[at].astype(np.int64)
            at *= step
            total, begin = np.cumsum(n), 0
            while begin < len(at):
                stop = int(np.searchsorted(total, total[begin] + HITS_AT_ONCE))
                stop = max(stop, int(np.searchsorted(at, at[begin] + 2 * reach)))
                part = slice(begin, stop)
                hit = np.repeat(low[part] - total[part] + n[part] + total[begin] - n[begin], n[part])
                hit += np.arange(len(hit))
                starts = own_starts[hit]
                starts += np.repeat(at[part] + reach, n[part])
                starts.sort()
                items = starts >> 40
                last = np.arange(len(starts)) + self.least[items] - 1
                far = starts.take(last, mode="clip") - starts > self.spread[items]
                keys.append(starts[~far & (last < len(starts))])
                begin = stop if stop >= len(at) else int(np.searchsorted(at, at[stop] - reach))
        found = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]))
        items = found >> 40
        new = np.flatnonzero(np.diff(found) > self.lengths[items[1:]]) + 1 if len(found) else found
        for group in np.split(found, new) if len(found) else ():
            item = int(group[0] >> 40)
            yield item, *(int(x) - (item << 40) - reach for x in (group[0], group[-1]))

    def leaks(self, codes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, start, end, distance) of every passage, its places among all code points."""
        for item, low, high in self.candidates(codes):
            text, most = self.texts[item], int(self.most[item])
            low, high = max(low - most - 1, 0), high + int(self.spread[item]) + len(text) + most + 1
            row = int(np.searchsorted(rows, low, side="right")) - 1
            while row < len(rows) - 1 and rows[row] < high:
                a, b = max(low, int(rows[row])), min(high, int(rows[row + 1]))
                window = _text(codes[a:b])
                if len(text) < WHOLE_WORDS:
                    found = word_passages(text, window, most)
                else:
                    found = passages(text, window, most) if self._alike(item, codes[a:b]) else []
                for distance, start, end in found:
                    yield row, item, a + start, a + end, distance
                row += 1

    def _alike(self, item: int, window: np.ndarray) -> bool:
        """Whether a window is worth the exact check: edits at every fifth character leave more runs of four whole."""
        length = int(self.lengths[item])
        if length < 80 or len(window) > 4 * length:
            return True
        own = np.frombuffer(self.texts[item].encode("utf-32-le"), np.uint32)
        (_, a), (_, b) = (next(run_hashes(x, [4])) for x in (own, window))
        same, more = a[:, None] == b, length // 8 - 1
        if same.any(axis=1).sum() <= more:
            return False
        place, at = np.nonzero(same)
        starts = np.sort(at - place)
        return bool((starts[more:] - starts[:len(starts) - more] <= self.spread[item]).any())


def _leaks(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in slices(batch):
                codes, place, rows, bounds = _plain(part["text"])
                ids = part["doc_id"].to_pylist()
                out = [(ids[row], index.ids[item], int(place[start] - bounds[row]), int(place[end - 1] + 1 - bounds[row]), distance)
                       for row, item, start, end, distance in index.leaks(codes, rows)]
                types = (part["doc_id"].type, pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out) if out else [()] * 5, types, strict=True)],
                                      names=["doc_id", "item_id", "start", "end", "distance"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Passages of documents (doc_id, text) that nearly equal an item (item_id, text) of a benchmark.

    Letter case, white space and punctuation don't count. Returns (doc_id, item_id, start, end, distance): the passage in
    code points and its edits. Each occurrence is a row. Items of fewer than 24 characters must occur as whole words.
    Texts without letters and digits match nothing. Documents without an id are searched too. A benchmark beyond ITEMS_PER_PASS items takes
    several passes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    found = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in own], max_edits))
        found.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _leaks(shared), "doc_id long, item_id long, start long, end long, distance long"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the documents that nearly equals a benchmark item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
