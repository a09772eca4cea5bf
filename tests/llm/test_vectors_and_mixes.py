"""Source mixes, clusters and hard negatives against plain Python over small tables made up here."""

import hashlib
import random

import numpy as np
import pytest

from capacity_kb.llm import centroids, hard_negatives, m_tree, source_mix
from capacity_kb.llm.vector_grid import whole_vectors
from capacity_kb.sources import table_path


def filled(sizes, weights, most=3):
    """Targets by adding the excess of full sources to the others until none is above."""
    total, full = sum(sizes.values()), set()
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(most * sizes[s] for s in full)
        target = {s: left * w / sum(free.values()) for s, w in free.items()} | {s: most * sizes[s] for s in full}
        over = {s for s in free if target[s] >= most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_reaches_the_targets_of_all_sources(spark, tmp_path):
    rng = random.Random(4)
    sizes = {"a": 300, "b": 40, "c": 900, "Z": 60, "é": 200, None: 80, "tiny": 3}
    rows = [(i, s, int(rng.paretovariate(1.2) * 30) if rng.random() < 0.97 else 0)
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    spark.createDataFrame([r + (1,) for r in rows], "doc_id long, source string, size long, copies int").coalesce(1).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    mixed = source_mix.mix_sources(docs, source_mix.turn_weights(docs))
    got = {r.doc_id: r for r in mixed.collect()}
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"] and len(got) == len(rows)
    total = {s: sum(n for _, t, n in rows if t == s) for s in sizes}
    names = sorted(s for s in sizes if s is not None) + [None]
    targets = filled(total, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for s in sizes:
        own = [got[i] for i, t, _ in rows if t == s]
        assert {r.source_size for r in own} == {total[s]} and abs(own[0].target - targets[s]) < 1e-6 * targets[s] + 1e-9
        assert max(r.copies for r in own) <= 3 and max(r.copies for r in own if r.size) - min(r.copies for r in own if r.size) <= 1
        assert abs(sum(r.copies * r.size for r in own) - targets[s]) <= max(r.size for r in own) / 2 + 1
    again = {r.doc_id: r for r in source_mix.mix_sources(docs.repartition(7), source_mix.turn_weights(docs)).collect()}
    assert again == got
    other = {r.doc_id: r.copies for r in source_mix.mix_sources(docs, source_mix.turn_weights(docs), seed=1).collect()}
    assert other != {i: r.copies for i, r in got.items()}
    assert source_mix.repeated(mixed).count() == sum(r.copies for r in got.values())


def test_mix_of_odd_rows_and_no_rows(spark, tmp_path):
    schema = "doc_id long, text string, source string"
    rows = [(1, None, "a"), (2, "", None), (3, "one\x1ftwo\x0bthree", "b"), (3, "one\x1ftwo\x0bthree", "b"), (None, "x", "b")]
    for i, some in enumerate([rows, []]):
        spark.createDataFrame(some, schema).write.parquet(table_path(f"{tmp_path}/{i}", "documents"))
    got = source_mix.document_mix(spark, f"{tmp_path}/0").collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in got) == [(0, 1, 5), (1, 0, 0), (2, 0, 0), (3, 2, 5), (3, 2, 5)]
    assert all(r.taken == r.size for r in got)  # one source has all words, so it is taken once
    assert source_mix.document_mix(spark, f"{tmp_path}/1").count() == 0


def vectors_of(rng, n, dim, spread=0.3):
    middles = rng.normal(size=(6, dim))
    return [[float(x) for x in np.float32(middles[rng.integers(6)] + spread * rng.normal(size=dim))] for _ in range(n)]


def test_clusters_equal_rounds_that_compute_all_distances(spark, tmp_path):
    rows = list(enumerate(vectors_of(np.random.default_rng(2), 700, 64))) + [(i, [0.5] * 64) for i in range(700, 760)]
    odd = [(800, None), (801, [None] + [1.0] * 63), (802, [float("nan")] * 64), (803, [1.0] * 63), (804, [])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(table_path(str(tmp_path), "embeddings"))
    whole = {i: np.floor(np.float64(v) * 1024).astype(np.int64) for i, v in rows}
    x = np.array(list(whole.values()))
    now = np.array([whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]])
    for left in range(10, -1, -1):
        distances = ((x[:, None] - now) ** 2).sum(2)
        nearest = distances.argmin(1)
        if left:
            now = np.array([x[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else now[c] for c in range(8)])
    least = distances.min(1)
    wanted = {(i, c, d, least[nearest == c].sum(), least.sum(), hashlib.sha256(",".join(map(str, now[c])).encode()).hexdigest())
              for i, c, d in zip(whole, nearest, least)}
    assert set(map(tuple, centroids.embedding_clusters(spark, str(tmp_path)).collect())) == wanted


def test_clusters_of_few_vectors_and_of_none(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (2, [0, 0]), (3, [9, 9])], "vec_id long, vector array<long>")
    state, moved = centroids.cluster_vectors(rows, [[0, 0], [0, 0], [8, 9]])
    assert {(r.vec_id, r.cluster, r.distance) for r in state.collect()} == {(1, 0, 0), (2, 0, 0), (3, 2, 0)}
    assert moved == [[0, 0], [0, 0], [9, 9]]
    none = rows.where("vec_id > 9")
    assert centroids.cluster_vectors(none, centroids.drawn_starts(none))[0].count() == 0


@pytest.mark.parametrize("dim, scale", [(4, 20), (16, 256)])
def test_hard_negatives_equal_all_products(spark, dim, scale):
    rng = np.random.default_rng(dim)
    rows = [(i, v, None if i % 41 == 0 else int(rng.choice([0, 0, 0, 1, 2]))) for i, v in enumerate(vectors_of(rng, 900, dim))]
    rows += [(i, [1.0] * dim, i % 2) for i in range(900, 990)] + [(1000, [0.0] * dim, 1), (1050, [0.0] * dim, 7)]
    odd = [(1100, None, 1), (1150, [float("inf")] * dim, 1), (1200, [1.0], 0)]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), scale, "label")
    got = sorted(map(tuple, hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0")).collect()))
    whole = {i: (np.floor(np.float64(v) * scale).astype(int), k) for i, v, k in rows if k is not None}
    wanted = []
    for a in whole:
        if a % 50 == 0:
            ranked = sorted((-int(whole[a][0] @ v), i, k) for i, (v, k) in whole.items() if i != a)
            for s, p, _ in [x for x in ranked if x[2] == whole[a][1]][:5]:
                fitting = [x for x in ranked if x[2] != whole[a][1] and -50 * s <= -100 * x[0] <= -95 * s][:3]
                wanted += [(a, p, r, i, -s, -t) for r, (t, i, _) in enumerate(fitting, 1)]
    assert got == sorted(wanted) and len(got) > 50


def test_products_of_large_components_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-2**29, 2**29, 8)]) for i in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in m_tree.top_products(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()}
    for q, v in rows[::20]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:5]
        assert [got[q, r] for r in range(1, 6)] == [(i, -s) for s, i in best]
    with pytest.raises(Exception, match="don't fit 64 bits"):
        m_tree.top_products(spark.createDataFrame([(1, [2**40]), (20, [2**40])], vectors.schema), vectors.limit(0).union(
            spark.createDataFrame([(20, [2**40])], vectors.schema))).collect()
