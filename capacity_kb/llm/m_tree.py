"""Exact search for the vectors with the highest inner products, best first in metric trees.

Vectors lie in pages of near ones. A page keeps its centre, the radius that covers its vectors, and each vector's
distance to the centre. By the triangle inequality these bound every inner product, so pages and vectors that
can't be among a query's best are never computed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capacity_kb.llm.vector_grid import exactly, first_copies, matrix, search_cells, whole_vectors
from capacity_kb.sources import read_table

TOP = 20
SCALE = 64

#: Every how many ids a row is a query as well.
QUERY_EVERY = 20

#: Vectors of a page, and pages under a node above them.
PAGE, FAN_OUT = 1024, 16


class MTree:
    """A tree over the rows of a matrix.

    Every node is (centre, radius, reach, first member, end). A member's reach is its distance to the centre, and for
    a page its own radius on top: how far from the centre the vectors beneath it can lie. Members of a node lie
    side by side: vectors in ``vectors`` and ``ids``, pages in ``leaves``.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, page: int = PAGE, fan_out: int = FAN_OUT):
        pages = self._pages(vectors.astype(np.float64, copy=False), page)
        centres = np.array([c for c, *_ in pages]).reshape(-1, vectors.shape[1])
        above = self._pages(centres, fan_out)
        pages = [pages[m] for *_, members in above for m in members]
        order = np.concatenate([members for *_, members in pages] or [np.zeros(0, np.int64)])
        self.vectors, self.ids = vectors[order], ids[order]
        self.leaves, at = [], 0
        for centre, distances, members in pages:
            self.leaves.append((centre, float(distances.max()), distances, at, at + len(members)))
            at += len(members)
        self.nodes, at = [], 0
        for centre, distances, members in above:
            reach = distances + [leaf[1] for leaf in self.leaves[at:at + len(members)]]
            self.nodes.append((centre, float(reach.max()), reach, at, at + len(members)))
            at += len(members)

    @staticmethod
    def _pages(vectors: np.ndarray, most: int) -> list[tuple]:
        """Halve the rows between two distant ones until each part fits a page."""
        pages, parts = [], [np.arange(len(vectors))] if len(vectors) else []
        while parts:
            rows = parts.pop()
            own = vectors[rows]
            if len(rows) > most:
                one = own[((own - own[0]) ** 2).sum(1).argmax()]
                other = own[((own - one) ** 2).sum(1).argmax()]
                order = np.argsort(own @ (one - other), kind="stable")
                parts += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
                continue
            centre = own.mean(0)
            distances = np.sqrt(((own - centre) ** 2).sum(1))
            pages.append((centre, distances, rows))
        return pages

    def search(self, query: np.ndarray, k: int, own: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, negative id) for a query, without the row ``own``; ties to smaller ids."""
        place = query.astype(np.float64, copy=False)
        length = float(np.sqrt(place @ place))
        slack = 1e-9 * (1 + length)  # bounds are rounded, scores are exact
        best: list[tuple[int, int]] = []
        queue = [(-(float(place @ c) + length * r), 0, i) for i, (c, r, *_) in enumerate(self.nodes)]
        heapq.heapify(queue)
        while queue:
            bound, leaf, i = heapq.heappop(queue)
            least = best[0][0] if len(best) == k else -np.inf
            if -bound + slack * (1 + abs(bound)) < least:
                break
            centre, _, reach, first, end = (self.leaves if leaf else self.nodes)[i]
            middle = float(place @ centre)
            # Stored distances alone show which members can't reach the best; those are never computed.
            near = np.flatnonzero(length * reach >= least - middle - slack * (1 + abs(middle)))
            if not leaf:
                for m in (near + first).tolist():
                    c, r, *_ = self.leaves[m]
                    heapq.heappush(queue, (-(float(place @ c) + length * r), 1, m))
                continue
            # A page of which most count is computed where it lies.
            rows = slice(first, end) if 2 * len(near) > end - first else near + first
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            if len(scores) > k:
                good = np.flatnonzero(scores >= (least if len(best) == k else np.partition(scores, -k - 1)[-k - 1]))
                scores, ids = scores[good], ids[good]
            for score, vec_id in zip(scores.tolist(), ids.tolist()):
                if vec_id != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -vec_id))
        return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """For each query (vec_id, vector) the ``k`` rows (vec_id, vector) with the highest inner product, but not
    itself: (query_id, rank, vec_id, score), ties to smaller ids.

    Vectors meet those of their own length alone, and components are whole numbers. Products beyond 64 bits raise
    OverflowError. Of equal vectors only the ``k + 1`` smallest ids can be among the best, so no more enter a tree.
    """
    def search(rows: pa.Table, asked: pa.Table) -> list[tuple]:
        own, places = exactly(matrix(rows["vector"]), matrix(asked["vector"]))
        tree = MTree(own, rows["vec_id"].to_numpy())
        return [(q, -i, s) for q, v in zip(asked["vec_id"].to_pylist(), places, strict=True) for s, i in tree.search(v, k, q)]

    found = search_cells(first_copies(vectors, k + 1, "vector"), queries.distinct(), search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner products in whole numbers."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), SCALE)
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
