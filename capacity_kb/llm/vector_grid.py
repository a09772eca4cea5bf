"""Whole-number vectors, and the search of all of them by many queries in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capacity_kb.llm.text import stored
from capacity_kb.session import ship_package

#: Vectors and queries of a cell; bound a task's memory.
CELL_VECTORS, CELL_QUERIES = 1 << 16, 1 << 12
#: Tasks that search cells; more cells than these share them.
MOST_TASKS = 1 << 14


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """Scale components and round them down: (vec_id, vector) and the named other columns.

    Vectors that are null or have a null or non-finite component are left out, and so are rows without an id.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        *others)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of whole numbers as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(flat), -1)


def exactly(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in the fastest type that keeps every inner product between their rows exact.

    Raises OverflowError where products may go beyond 64 bits.
    """
    most = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in matrices]
    product = max(most) ** 2 * matrices[0].shape[-1]
    if product >= 2.0 ** 63:
        raise OverflowError(f"inner products of components up to {max(most):.0f} don't fit 64 bits")
    return [m.astype(np.float64 if product < 2.0 ** 53 else np.int64) for m in matrices]


def search_cells(vectors: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Run ``search`` on every pair of a block of vectors and a block of queries, both with vec_id and vector.

    Vectors meet queries of their own length alone. Rows are dealt evenly, so no label or direction makes a cell
    large, and queries make at least as many blocks as keep all cores busy. ``search`` returns rows of whole numbers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = stored(spark, vectors, "vectors"), stored(spark, queries, "queries")
    n_vectors, n_queries = vectors.count(), queries.count()
    trees = -(-n_vectors // CELL_VECTORS) or 1
    blocks = max(-(-n_queries // CELL_QUERIES), min(-(-spark.sparkContext.defaultParallelism // trees), n_queries), 1)
    cell = ["size", "tree", "block"]
    tasks = min(trees * blocks, MOST_TASKS)
    names = [x.split()[0] for x in schema.split(",")]

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        rows = rows.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        return rows.repartition(tasks, *cell).groupBy(*cell)

    def run(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = search(rows, asked) if rows.num_rows and asked.num_rows and key[0].as_py() else []
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else [()] * len(names))], names=names)

    return dealt(vectors, "tree", trees, "block", blocks).cogroup(
        dealt(queries, "block", blocks, "tree", trees)).applyInArrow(run, schema)


def first_copies(vectors: DataFrame, n: int, *same: str) -> DataFrame:
    """Of rows that are equal in the columns ``same``, those with the ``n`` smallest ids."""
    by_id = Window.partitionBy(*same).orderBy("vec_id")
    return vectors.distinct().withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= n).drop("copy")
