"""Cluster whole-number vectors around centroids, keeping each vector's inner products from round to round."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.llm.vector_grid import exactly, matrix, whole_vectors
from capacity_kb.plans import storage
from capacity_kb.session import fresh_dir, ship_package
from capacity_kb.sources import read_table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS, ROUNDS, SEED = 8, 10, 3

STATE = "vec_id long, vector array<long>, products array<long>, cluster int, distance long"


def _assigned(before: np.ndarray, now: np.ndarray):
    """Bring products with the centroids ``before`` to those ``now``, and assign every vector to the nearest."""
    change = now - before

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"])
            exactly(vectors * 2.0, now * 2.0)  # no distance may go beyond 64 bits
            products = matrix(batch["products"])
            for c, own in enumerate(change):
                moved = np.flatnonzero(own)
                if len(moved):
                    x, by = exactly(vectors[:, moved], own[None, moved])
                    products[:, c] += (x @ by[0]).astype(np.int64)
            distances = (vectors * vectors).sum(1)[:, None] - 2 * products + (now * now).sum(1)
            nearest = distances.argmin(1)  # the first of equals
            flat = pa.array(products.reshape(-1))
            bounds = pa.array(np.arange(len(products) + 1, dtype=np.int32) * len(now))
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(bounds, flat), pa.array(nearest, pa.int32()),
                                   pa.array(distances[np.arange(len(nearest)), nearest])], names=["vec_id", "vector", "products", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, starts: list[list[int]], rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors (vec_id, vector) of equal length to the nearest of centroids that move ``rounds`` times.

    Distances are squared; of equally near centroids the first counts. A round moves every centroid to the mean of its
    vectors, each component rounded down, and leaves it where it has none. Returns (vec_id, vector, products, cluster,
    distance) after a last assignment, and the final centroids. Every vector keeps its exact inner product with each
    centroid in a table of the shared folder; a round changes it only by the components that moved. Only the
    centroids pass through the caller. Distances beyond 64 bits raise OverflowError.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    now = np.array(starts, np.int64).reshape(len(starts), len(starts[0]) if starts else 0)
    before = np.zeros_like(now)
    state = vectors.select("vec_id", "vector", F.array_repeat(F.lit(0).cast("long"), len(now)).alias("products"))
    folder = None
    for left in range(rounds, -1, -1):
        last, folder = folder, fresh_dir(spark, "assigned")
        state.mapInArrow(_assigned(before, now), STATE).write.parquet(folder)
        if last:
            storage.delete_own(spark, last)
        state = spark.read.schema(STATE).parquet(folder)
        if not left:
            break
        sums = [F.sum(F.col("vector")[i].cast("decimal(20,0)")) for i in range(now.shape[1])]
        before, now = now, now.copy()
        for cluster, n, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
            now[cluster] = [int(x) // n for x in total]
        if (now == before).all():  # further rounds change nothing
            break
    return state, now.tolist()


def drawn_starts(vectors: DataFrame, n: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """The ``n`` vectors whose digest of seed and id is smallest, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id IS NOT NULL").orderBy(digest, "vec_id", "vector").limit(n)
    return [r.vector for r in first.select("vector").collect()]


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance, and the spread and centroid of its cluster."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"), SCALE).where(F.size("vector") == DIMENSIONS)
    state, centroids = cluster_vectors(vectors, drawn_starts(vectors))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    spreads = {r[0]: r[1] for r in state.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame([(i, spreads.get(i, 0), sum(spreads.values()), d) for i, d in digests],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each of the few centroids.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
