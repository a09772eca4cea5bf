"""Mine hard negatives: rows of other labels that score nearly as high for an anchor as its positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.llm.text import stored
from capacity_kb.llm.vector_grid import exactly, first_copies, matrix, search_cells, whole_vectors
from capacity_kb.sources import read_table

SCALE = 256
#: Every how many ids a row is an anchor, and every how many it carries the next label.
ANCHOR_EVERY, RELABEL_EVERY, LABELS = 50, 7, 10

POSITIVES, NEGATIVES = 5, 3
#: Least and most percent of the positive's score that a negative scores.
BAND = (50, 95)

#: Anchors of a cluster, and candidates that a walk looks at first.
CLUSTER, FIRST_STEP = 64, 256


def anchor_clusters(directions: np.ndarray, most: int = CLUSTER) -> Iterator[np.ndarray]:
    """Halve anchors between two distant directions until each part is a cluster of at most ``most``."""
    parts = [np.arange(len(directions))] if len(directions) else []
    while parts:
        rows = parts.pop()
        if len(rows) <= most:
            yield rows
            continue
        own = directions[rows]
        one = own[(own @ own[0]).argmin()]
        order = np.argsort(own @ (one - own[(own @ one).argmin()]), kind="stable")
        parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]


class SharedList:
    """Candidates in the order that all anchors of a cluster walk: by the highest score that one of them can give.

    An anchor lies within ``spread`` of the cluster's centre, so its angle to a candidate is at least the candidate's
    angle to the centre less the spread.
    """

    def __init__(self, anchors: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        centre = anchors.mean(0)
        centre /= np.sqrt(centre @ centre) or 1.0
        spread = np.arccos(np.clip(anchors @ centre, -1, 1).min())
        angles = np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))
        bounds = lengths * np.cos(np.maximum(angles - spread, 0)) + 1e-6 * lengths
        self.order = np.argsort(-bounds, kind="stable")
        self.bounds = bounds[self.order]

    def walk(self, anchor: np.ndarray, length: float, vectors: np.ndarray, certified: Callable[[np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates in order until ``certified(scores, highest score still possible)``: (rows, scores)."""
        at, step, scores = 0, FIRST_STEP, np.zeros(0, vectors.dtype)
        while at < len(self.order) and not certified(scores, length * self.bounds[at]):
            scores = np.concatenate([scores, vectors[self.order[at:at + step]] @ anchor])
            at, step = at + step, step * 2
        return self.order[:len(scores)], scores


def _highest(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties to smaller ids."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))


def _walks(rows: pa.Table, asked: pa.Table, same_label: bool) -> Iterator[tuple]:
    """For each anchor of a cell, a walk over the candidates that have, or don't have, its label:
    (place of the anchor, ids of the candidates, function that walks them)."""
    vectors, anchors = exactly(matrix(rows["vector"]), matrix(asked["vector"]))
    ids, labels = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist(), object)
    own_labels = np.array(asked["label"].to_pylist(), object)
    for label in dict.fromkeys(own_labels.tolist()):
        members = np.flatnonzero(own_labels == label)
        fitting = np.flatnonzero((labels == label) == same_label)
        if not len(fitting):
            continue
        places, candidates = anchors[members].astype(np.float64), vectors[fitting]
        lengths = np.sqrt((places * places).sum(1))
        directions = places / np.maximum(lengths, 1e-300)[:, None]
        there = candidates.astype(np.float64, copy=False)
        norms = np.sqrt((there * there).sum(1))
        for cluster in anchor_clusters(directions):
            listed = SharedList(directions[cluster], there, norms)
            for m in cluster:
                yield members[m], ids[fitting], lambda certified, m=m, c=candidates, listed=listed: listed.walk(anchors[members[m]], lengths[m], c, certified)


def nearest_positives(rows: DataFrame, anchors: DataFrame, n: int = POSITIVES) -> DataFrame:
    """For each anchor its ``n`` other rows of the same label with the highest inner products:
    (anchor_id, positive_id, positive_score), ties to smaller ids."""
    def search(candidates: pa.Table, asked: pa.Table) -> list[tuple]:
        found, anchor_ids = [], asked["vec_id"].to_pylist()

        def certified(scores: np.ndarray, possible: float) -> bool:  # one may be the anchor itself
            return len(scores) > n and np.partition(scores, -n - 1)[-n - 1] > possible

        for a, ids, walk in _walks(candidates, asked, True):
            near, scores = walk(certified)
            others = ids[near] != anchor_ids[a]
            near, scores = near[others], scores[others]
            found += [(anchor_ids[a], int(ids[near[i]]), int(scores[i])) for i in _highest(scores, ids[near], n)]
        return found

    found = search_cells(first_copies(rows, n + 1, "vector", "label"), anchors, search, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).drop("rank")


def hard_negatives(rows: DataFrame, anchors: DataFrame, n_positives: int = POSITIVES, n: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """For each anchor and each of its nearest positives, the ``n`` rows of other labels with the highest inner
    products between ``band`` percent of the positive's: (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), ties to smaller ids.

    Rows and anchors have whole-number vectors (vec_id, vector, label); those of unequal length never meet, and rows
    without a label take no part. Near anchors share one list of candidates, sorted once by the highest score that any
    of them can give, and each walks it until no later candidate can count. Rows are dealt into cells regardless of
    label, so a label that most rows have makes no task larger. Of equal rows of a label only as many smallest ids
    are searched as can be returned.
    """
    spark = rows.sparkSession
    columns = ["vec_id", "vector", "label"]
    rows, anchors = (x.select(*columns).where("label IS NOT NULL") for x in (rows, anchors))
    positives = stored(spark, nearest_positives(rows, anchors, n_positives), "positives")
    scores = positives.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))  # n_positives at most
    low, high = band

    def search(candidates: pa.Table, asked: pa.Table) -> list[tuple]:
        found, anchor_ids, wanted = [], asked["vec_id"].to_pylist(), asked["scores"].to_pylist()
        for a, ids, walk in _walks(candidates, asked, False):
            # Whole scores from the least to the most that the band allows.
            bands = [(p, -(-low * p // 100), high * p // 100) for p in wanted[a] if -(-low * p // 100) <= high * p // 100]

            def certified(scores: np.ndarray, possible: float, bands: list = bands) -> bool:
                for _, least, most in bands:
                    if possible < least:
                        continue
                    fitting = scores[(scores >= least) & (scores <= most)]
                    if len(fitting) < n or np.partition(fitting, -n)[-n] <= possible:
                        return False
                return True

            near, scores = walk(certified)
            for p, least, most in bands:
                fitting = np.flatnonzero((scores >= least) & (scores <= most))
                own = ids[near[fitting]]
                found += [(anchor_ids[a], p, int(own[i]), int(scores[fitting[i]])) for i in _highest(scores[fitting], own, n)]
        return found

    asked = anchors.distinct().join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = search_cells(first_copies(rows, n, "vector", "label"), asked, search,
                         "anchor_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return positives.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh carries the next label, as mislabelled rows do."""
    label = F.when(F.col("vec_id") % RELABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label")).alias("label")
    rows = whole_vectors(read_table(spark, root, "embeddings"), SCALE, "label").select("vec_id", "vector", label)
    return hard_negatives(rows, rows.where(F.col("vec_id") % ANCHOR_EVERY == 0))
