"""Link documents whose word shingles largely agree, by a grouped prefix join.

Shingles have one order for all documents, the frequent ones last. Of two documents that are similar enough, the
first shingles of each in that order (the prefix) share one at least. Documents with equal prefixes and sizes form
a group; groups that share a prefix shingle are candidates, and their members' whole sets decide.

Only connected documents matter to the result, so a hot shingle's documents are first compared with one of them.
What that leaves apart is then compared pair by pair, as far as the prefixes allow a link at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.llm.components import connected_components
from capacity_kb.llm.text import mix, rows_of, slices, stored, utf8, word_table, words
from capacity_kb.session import ship_package
from capacity_kb.sources import read_table

SHINGLE_WORDS = 5
#: Least intersection, in hundredths of the union.
PERCENT = 80

#: Shingles that are compared for repeats at once when frequent ones are sought.
COUNT_CHUNK = 1 << 21
#: Frequent shingles that are ordered by their count; all others come before them. Bounds what tasks are sent.
FREQUENT = 1 << 19

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    Words end at white space, A-Z are lower-cased. A text with fewer words than a shingle is one shingle; a null
    text and one without words have none.
    """
    data, bounds = utf8(texts)
    hashes, _, _, rows = words(data, bounds, word_table())
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * _FACTOR + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            yield np.frombuffer(xxhash.xxh3_64_digest(hashes[a:b].tobytes()), np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _repeated(size: int):
    """Shingles that several documents of a chunk have, with their number there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.record_batch([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])

        total = 0
        for batch in batches:
            for part in slices(batch):
                held += shingle_sets(part["text"], size)
                total += sum(map(len, held[-part.num_rows:]))
                if total >= COUNT_CHUNK:
                    yield counted()
                    total = 0
        yield counted()

    return run


class ShingleOrder:
    """The order of all shingles: by hash, but the frequent ones last, by how many documents have them."""

    def __init__(self, frequent: np.ndarray):
        """``frequent``: shingles by rising count."""
        by_hash = np.argsort(frequent)
        self.frequent, self.rank = frequent[by_hash], by_hash
        self.marks = np.zeros(1 << 24, bool)
        self.marks[frequent >> np.uint64(40)] = True

    def __reduce__(self):
        return ShingleOrder, (self.frequent[np.argsort(self.rank)],)

    def first(self, shingles: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` first of a sorted set."""
        maybe = np.flatnonzero(self.marks[shingles >> np.uint64(40)])
        if len(maybe):
            at = np.searchsorted(self.frequent, shingles[maybe])
            hit = self.frequent[np.minimum(at, len(self.frequent) - 1)] == shingles[maybe]
            maybe, at = maybe[hit], at[hit]
            late = shingles[maybe][np.argsort(self.rank[at])]
            return np.concatenate([np.delete(shingles, maybe), late])[:n]
        return shingles[:n]


def shingle_order(docs: DataFrame, size: int = SHINGLE_WORDS) -> ShingleOrder:
    """Find the frequent shingles of all documents.

    Every document counts; a shingle's repeats within a chunk of documents are added up. Results don't depend on
    the order, so it need not tell shingles that are about equally frequent apart. The driver gets ``FREQUENT``
    hashes at most.
    """
    repeated = docs.select("text").mapInArrow(_repeated(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = repeated.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    return ShingleOrder(top["shingle"].to_numpy()[::-1].astype(np.int64).view(np.uint64))


def least_shared(n: int, percent: int = PERCENT) -> int:
    """The least number of shingles that a document of ``n`` shares with any document it links to."""
    return -(-percent * n // 100)


def _prefixes(shared, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        order = shared.value
        for batch in batches:
            for part in slices(batch):
                n, sets, heads, first = [], [], [], []
                for shingles in shingle_sets(part["text"], size):
                    head = order.first(shingles, len(shingles) - least_shared(len(shingles), percent) + 1) if len(shingles) else shingles
                    n.append(len(shingles))
                    sets.append(digest(shingles.tobytes()))
                    heads.append(digest(head.tobytes()))
                    first.append(head.view(np.int64))
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in first])]).astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*first, np.zeros(0, np.int64)])))
                yield pa.record_batch([part["doc_id"], pa.array(n, pa.int64()), pa.array(sets, pa.binary()),
                                       pa.array(heads, pa.binary()), prefix], names=["doc_id", "n", "whole", "head", "prefix"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part["doc_id"], pa.array([x.tobytes() for x in shingle_sets(part["text"], size)], pa.binary())],
                                      names=["id", "shingles"])

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) of documents whose whole shingle sets are similar enough."""
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = rows_of(docs, involved).mapInArrow(_sets(size), "id long, shingles binary")
    sets = stored(docs.sparkSession, sets, "sets")
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        _linked(percent), "a long, b long")


def _may_link(percent: int) -> str:
    """Whether two documents are of similar size and, sharing ``n`` prefix shingles, can still share enough of all.

    Beyond the prefix of the one whose prefix ends first, no more than the rest of that document can be shared.
    """
    def rest(size: str) -> str:
        return f"(ceil({percent} * {size} / 100) - 1)"

    return (f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b) AND "
            f"n + greatest({rest('size_a')}, {rest('size_b')}) >= {percent} * (size_a + size_b) / {100 + percent}")


def linked_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For each document (doc_id, text) its number of shingles and its component.

    Two documents link if their sets' intersection is ``percent`` hundredths of the union or more; a component is
    named by its smallest doc_id. Documents without words link with nothing. Rows without an id have no
    component. Of rows that repeat an id, each has its own number of shingles, and one links for all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    order = spark.sparkContext.broadcast(shingle_order(docs, size))
    every = stored(spark, docs.mapInArrow(_prefixes(order, size, percent), "doc_id long, n long, whole binary, head binary, prefix array<long>"), "prefixes")

    # Documents with equal sets are one; those with equal prefixes and sizes are one group.
    named = every.where("n > 0 AND doc_id IS NOT NULL")
    group = F.xxhash64("head", "n").alias("group")
    members = stored(spark, named.groupBy("whole", group, F.col("n").alias("size")).agg(F.min("doc_id").alias("id")), "members")
    heads = named.select(group, "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = heads.groupBy("shingle").agg(F.min("group").alias("first"), F.max("group").alias("last")).where("first < last").select("shingle")
    # ``most``: how many shingles a document can share with another if this is the first that they share.
    met = heads.join(shared, "shingle").distinct().select("shingle", "group", (F.col("n") - F.col("place")).alias("most"))
    met = stored(spark, met, "met")

    # Each document is first compared with its group's first, and with that of the group that most of its shared
    # shingles point to.
    leaders = stored(spark, members.groupBy("group").agg(F.min_by(F.struct("id", "size"), "id").alias("leader"), F.count("id").alias("n")), "leaders")
    # Copies of one text differ in shingles of their own; the text with the most shared ones is the likeliest original.
    central = met.groupBy("group").agg(F.count("shingle").alias("n"))
    pivots = met.join(central, "group").groupBy("shingle").agg(F.max_by("group", F.struct("n", "group")).alias("pivot"))
    pointed = met.join(pivots, "shingle").where("group != pivot").groupBy("group", "pivot").agg(F.count("shingle").alias("n"))
    pointed = pointed.groupBy("group").agg(F.max_by(F.struct("pivot", "n"), F.struct("n", "pivot")).alias("to")).select(
        "group", F.col("to.pivot").alias("pivot"), F.col("to.n").alias("n"))
    first = leaders.select(F.col("group").alias("pivot"), F.col("leader.id").alias("b"), F.col("leader.size").alias("size_b"))
    near = members.join(pointed, "group").join(first, "pivot").withColumnRenamed("size", "size_a").where(_may_link(percent))
    own = members.join(leaders.where("n > 1"), "group").where("id != leader.id").select(F.col("id").alias("a"), F.col("leader.id").alias("b"))
    near = stored(spark, own.union(near.select(F.col("id").alias("a"), "b")), "near")
    links = stored(spark, similar_pairs(near, docs, size, percent), "links")
    joined = connected_components(links)

    # What a shingle's documents have not been joined to yet: all but its largest component, against all. Two documents
    # meet only at shingles that can be the first they share; what their prefixes share then tells most pairs apart.
    placed = members.join(joined, F.col("id") == F.col("node"), "left").select(
        "id", "size", "group", F.coalesce("component", "id").alias("component"))
    alone = leaders.where("n > 1").select(F.col("group").alias("shingle"), "group", F.col("leader.size").alias("most"), F.lit(True).alias("same"))
    rows = met.select("shingle", "group", "most", F.lit(False).alias("same")).union(alone).join(placed, "group")
    rows = stored(spark, rows.select("shingle", "same", "id", "size", "group", "component", "most"), "rows")
    parts = rows.groupBy("shingle", "same", "component").agg(F.count("id").alias("count"), F.min("size").alias("least"))
    largest = parts.groupBy("shingle", "same").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                                   F.count("component").alias("n"), F.min("least").alias("least")).where("n > 1").drop("n")
    apart = stored(spark, rows.join(largest, ["shingle", "same"]).where(f"{100 + percent} * most >= {percent} * (size + least)"), "apart")
    document = F.struct("id", "size", "group")
    few = apart.where("component != largest").select("shingle", "same", document.alias("x"), F.col("component").alias("of_x"), F.col("most").alias("most_x"))
    all_ = apart.select("shingle", "same", document.alias("y"), F.col("component").alias("of_y"), F.col("most").alias("most_y"), "largest")
    pairs = few.join(all_, ["shingle", "same"]).where(
        f"of_x != of_y AND (of_y = largest OR x.id < y.id) AND 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) "
        f"AND {100 + percent} * least(most_x, most_y) >= {percent} * (x.size + y.size)")
    pairs = pairs.groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(F.max("same").alias("same")).select(
        "same", *(F.col(f"{c}.{name}").alias(to) for c, end in (("x", "a"), ("y", "b"))
                  for name, to in (("id", end), ("size", f"size_{end}"), ("group", f"group_{end}"))))
    common = met.groupBy("group").agg(F.collect_list("shingle").alias("common"))
    ends = [common.select(F.col("group").alias(f"group_{c}"), F.col("common").alias(f"common_{c}")) for c in "ab"]
    counted = pairs.where("NOT same").join(ends[0], "group_a").join(ends[1], "group_b").withColumn(
        "n", F.size(F.array_intersect("common_a", "common_b"))).where(_may_link(percent))
    pairs = stored(spark, pairs.where("same").select("a", "b").union(counted.select("a", "b")), "pairs")
    links = links.union(similar_pairs(pairs, docs, size, percent))
    joined = connected_components(links)

    classes = members.join(joined, F.col("id") == F.col("node"), "left").select("whole", F.coalesce("component", "id").alias("component_id"))
    every = every.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("whole")).alias("whole"))
    return every.join(classes, "whole", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
        "component_id", "doc_id")).alias("component_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of distinct five-word shingles, and the smallest doc_id it is linked to."""
    return linked_documents(read_table(spark, root, "documents"))
