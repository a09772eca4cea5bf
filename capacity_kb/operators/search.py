"""Exact cosine top-k search over the vector index.

Single query: the query vector is a literal in the plan, each document's
score is a JVM expression and ``orderBy(...).limit(k)`` runs as a
distributed top-k (``TakeOrderedAndProject``).

Many queries (a k-NN join): documents and queries are hash-split into blocks,
and every (document block, query block) cell is scored in
``cogroup(...).applyInArrow``. A cell compares its queries with one bounded
matrix of documents after the other and keeps the best ``k`` of each, so no
(query, document) pair table is ever materialized. Blocks are sized by rows and
by vector components, which bounds the memory of a cell; more rows make more
cells. Queries that filter meet only the documents that pass.

Ranking everywhere: score = cosine rounded to 6 decimals, descending, then id
ascending. Cells round and rank in the same way, so their best are enough for
the exact final ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.operators.vectors import hashed_token_vectors, usable_vector
from capacity_kb.session import materialize, ship_package

FILTER_KEYS = ("doc_type", "warehouse", "week")
DEFAULT_K = 5
# Documents and numbers in the matrix that a cell compares its queries with at a time.
TILE_ROWS, TILE_VALUES = 8192, 1 << 22
HIT_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("cosine", T.DoubleType()),
    T.StructField("k", T.IntegerType()),
])


# ---------------------------------------------------------------- filters

def filter_predicate(filters: dict | None) -> F.Column:
    """Column predicate for a filter dict: every entry must hold; unknown keys match nothing."""
    cond = F.lit(True)
    for key, value in (filters or {}).items():
        if key in ("doc_type", "warehouse"):
            cond = cond & F.coalesce(F.col(key) == F.lit(value), F.lit(False))
        elif key == "week":
            cond = cond & F.coalesce(F.col("week").cast("string") == F.lit(value), F.lit(False))
        else:
            cond = cond & F.lit(False)
    return cond


def query_filter_columns(filters: F.Column) -> list[F.Column]:
    """Per-query filter values as columns, plus whether the map has an unknown key."""
    unknown = F.coalesce(F.exists(F.map_keys(filters), lambda k: ~k.isin(*FILTER_KEYS)), F.lit(False))
    null_value = F.coalesce(F.exists(F.map_values(filters), lambda v: v.isNull()), F.lit(False))
    return ([F.element_at(filters, F.lit(k)).alias("f_" + k) for k in FILTER_KEYS]
            + [(unknown | null_value).alias("f_unmatchable")])


# ---------------------------------------------------------------- single query

def _literal_vector(v) -> F.Column:
    return F.array(*[F.lit(float(x)) for x in v])


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    order = [F.desc("score"), F.asc("id")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_k_search(index: DataFrame, query_vector, k: int = DEFAULT_K, filters: dict | F.Column | None = None,
                 dim: int = 32) -> DataFrame:
    """The ``k`` documents most similar to one query vector, filtered before ranking."""
    cols = ["rank", "id", "score", "doc_type", "warehouse", "week", "text"]
    vec = None if query_vector is None else [float(x) for x in query_vector]
    bad = (vec is None or len(vec) != dim or not all(math.isfinite(x) for x in vec)
           or all(x == 0 for x in vec) or k is None or k <= 0)
    if bad:
        return index.select(F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score"), "doc_type", "warehouse",
                            "week", "text").where(F.lit(False))
    qn = math.sqrt(sum(x * x for x in vec))
    q = _literal_vector(vec)
    dot = F.aggregate(F.zip_with(F.col("embedding"), q, lambda a, b: a.cast("double") * b), F.lit(0.0),
                      lambda acc, x: acc + x)
    pred = filters if isinstance(filters, F.Column) else filter_predicate(filters)
    scored = (index.where(pred & (F.col("norm") > 0))
              .select("id", F.round(dot / (F.col("norm") * F.lit(qn)), 6).alias("score"),
                      "doc_type", "warehouse", "week", "text"))
    return _ranked(scored, k).select(*cols)


def top_k_search_sql(query_sql: str, k: int = DEFAULT_K, where: str = "true") -> str:
    """DuckDB check: exact cosine ranking over the index CTE ``idx`` for the query vector of ``query_sql``."""
    from capacity_kb.operators.vectors import BUILD_VECTOR_INDEX_SQL
    return BUILD_VECTOR_INDEX_SQL.replace("SELECT * FROM idx", "") + f"""
, q AS ({query_sql}),
s AS (SELECT idx.id, round(list_dot_product([x::DOUBLE FOR x IN embedding], [x::DOUBLE FOR x IN q.v])
        / (norm * sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN q.v]))), 6) AS score,
        doc_type, warehouse, week, text FROM idx, q WHERE {where})
SELECT row_number() OVER (ORDER BY score DESC, id)::INT AS rank, id, score, doc_type, warehouse, week, text
FROM s ORDER BY score DESC, id LIMIT {k}
"""


# ---------------------------------------------------------------- many queries

def prepare_queries(questions: DataFrame, dim: int = 32, vector: str = "query_vector",
                    default_k: int = DEFAULT_K) -> DataFrame:
    """Searchable queries: usable vector, k >= 1 and filters that can match something."""
    k = F.coalesce(F.col("num_docs"), F.lit(default_k)).cast("int")
    q = questions.select("question_id", F.col(vector).alias("qvec"), k.alias("k"),
                         *query_filter_columns(F.col("filters")))
    return (q.where(usable_vector(F.col("qvec"), dim) & (F.col("k") > 0) & ~F.col("f_unmatchable"))
            .drop("f_unmatchable"))


def _unit_vectors(rows: pa.Table, column: str, sparse: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors scaled to length 1: how many components each has, their places, their values, and which vectors are usable."""
    lists = rows[column + "_val" if sparse else column].combine_chunks()
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if sparse:
        places = rows[column + "_idx"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    else:
        places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    norms = np.sqrt(np.bincount(owner, values * values, len(sizes)))
    usable = np.isfinite(norms) & (norms > 0)
    return sizes, places, values / np.where(usable, norms, 1)[owner], usable


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all components of the vectors that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _filter_groups(docs: pa.Table, queries: pa.Table, filters: tuple[str, ...]):
    """Queries with equal filters and the documents that pass them, both as ascending positions."""
    codes, wanted = [], []
    for name in filters:
        values = docs[name].cast(pa.string())
        known = values.unique().drop_null()
        asked = queries["f_" + name].cast(pa.string())
        codes.append(pc.index_in(values, value_set=known).fill_null(-1).to_numpy())
        found = pc.index_in(asked, value_set=known).fill_null(-2).to_numpy()
        wanted.append(np.where(asked.is_null().to_numpy(), -3, found))  # -3: any value will do
    order = [np.argsort(c, kind="stable") for c in codes]
    ranked = [c[o] for c, o in zip(codes, order)]
    groups, member = np.unique(np.stack(wanted, axis=1), axis=0, return_inverse=True)
    by_group = np.split(np.argsort(member.ravel(), kind="stable"), np.cumsum(np.bincount(member.ravel()))[:-1])
    for group, members in zip(groups, by_group):
        named = [(i, v) for i, v in enumerate(group) if v != -3]
        passing = np.arange(docs.num_rows)
        if named:
            passing = min((order[i][slice(*np.searchsorted(ranked[i], [v, v + 1]))] for i, v in named), key=len)
            for i, v in named:
                passing = passing[codes[i][passing] == v]
            passing = np.sort(passing)
        if passing.size:
            yield members, passing


def _millionths(cosines: np.ndarray) -> np.ndarray:
    """Cosines as whole millionths, halves away from 0 as Spark rounds them."""
    return np.copysign(np.floor(np.abs(cosines) * 1e6 + 0.5 + 1e-7), cosines) + 0.0


class _Best:
    """The best documents of one query so far. Documents come in the order of their ids, which decides between equal scores."""

    def __init__(self, k: int):
        self.k, self.least = k, -np.inf
        self.scores, self.docs = np.empty(0), np.empty(0, np.int64)

    def add(self, cosines: np.ndarray, docs: np.ndarray) -> None:
        near = np.flatnonzero(cosines >= self.least)
        if not near.size:
            return
        scores = np.concatenate([self.scores, _millionths(cosines[near])])
        places = np.concatenate([self.docs, docs[near]])
        if scores.size >= self.k:
            last = np.partition(scores, scores.size - self.k)[scores.size - self.k]
            above = np.flatnonzero(scores > last)
            keep = np.sort(np.concatenate([above, np.flatnonzero(scores == last)[:self.k - above.size]]))
            scores, places = scores[keep], places[keep]
            self.least = (last + 0.5 - 1e-6) / 1e6  # only higher scores can still enter
        self.scores, self.docs = scores, places


def score_cell(sparse: bool = False, filters: tuple[str, ...] = FILTER_KEYS):
    """A function that finds the best documents of a cell for each of its queries."""
    def score(docs: pa.Table, queries: pa.Table) -> pa.Table:
        docs = docs.sort_by("id")
        sizes, places, values, usable = _unit_vectors(docs, "vec", sparse)
        q_sizes, q_places, q_values, q_usable = _unit_vectors(queries, "qvec", sparse)
        ks = queries["k"].to_numpy()
        # Only components that some query has as well count.
        shared, q_places = np.unique(q_places, return_inverse=True)
        known = np.isin(places, shared)
        sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[known], minlength=len(sizes))
        places, values = np.searchsorted(shared, places[known]), values[known]
        starts, q_starts = np.cumsum(sizes) - sizes, np.cumsum(q_sizes) - q_sizes
        width = min(TILE_ROWS, max(1, TILE_VALUES // max(1, len(shared))))
        together = 1 if sparse else 64  # queries with few components each read only those

        found_q, found_d, found_s = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        for members, passing in _filter_groups(docs, queries, filters) if docs.num_rows and queries.num_rows else ():
            members, passing = members[q_usable[members]], passing[usable[passing]]
            best = [_Best(int(k)) for k in ks[members]]
            for first in range(0, len(passing), width):
                tile = passing[first:first + width]
                at = _slices(starts[tile], sizes[tile])
                matrix = np.zeros((len(shared), len(tile)))
                matrix[places[at], np.repeat(np.arange(len(tile)), sizes[tile])] = values[at]
                for i in range(0, len(members), together):
                    some = members[i:i + together]
                    at = _slices(q_starts[some], q_sizes[some])
                    if sparse:
                        cosines = (q_values[at] @ matrix[q_places[at]])[None]
                    else:
                        weights = np.zeros((len(some), len(shared)))
                        weights[np.repeat(np.arange(len(some)), q_sizes[some]), q_places[at]] = q_values[at]
                        cosines = weights @ matrix
                    for row, one in zip(cosines, best[i:i + together]):
                        one.add(row, tile)
            found_q += [np.repeat(members, [len(x.docs) for x in best])]
            found_d += [x.docs for x in best]
            found_s += [x.scores for x in best]
        q = np.concatenate(found_q)
        return pa.table({"question_id": queries["question_id"].take(pa.array(q)), "id": docs["id"].take(pa.array(np.concatenate(found_d))),
                         "cosine": np.concatenate(found_s) / 1e6, "k": ks[q].astype(np.int32)})
    return score


def _blocks(rows: DataFrame, weight: F.Column, block: int, least: int) -> int:
    """Number of blocks of at most about ``block`` rows and 32 times as much weight; up to ``least`` to share the work."""
    n, total = rows.agg(F.count(F.lit(1)), F.sum(weight)).first()
    return max(math.ceil(n / block), math.ceil((total or 0) / (32 * block)), min(least, math.ceil(n / 1000)))


def knn_candidates(docs: DataFrame, queries: DataFrame, doc_block: int = 65536, query_block: int = 65536,
                   sparse_dim: int | None = None, filters: tuple[str, ...] = FILTER_KEYS) -> DataFrame:
    """Per-cell candidates ``(question_id, id, cosine, k)`` of the blocked k-NN join.

    ``docs``: id, vec (or vec_idx/vec_val when ``sparse_dim``) and the columns named in ``filters``.
    ``queries``: question_id, qvec (or qvec_idx/qvec_val), k, and for each filter column its value after ``f_``,
    NULL for any.
    """
    ship_package(docs.sparkSession)
    suffix = "_val" if sparse_dim else ""
    nd = _blocks(docs, F.size("vec" + suffix), doc_block, 16)
    nq = _blocks(queries, F.size("qvec" + suffix) + F.least("k", F.lit(doc_block)), query_block, 4)
    if not nd or not nq:
        return docs.sparkSession.createDataFrame([], HIT_SCHEMA)
    d = (docs.withColumn("dblock", F.pmod(F.xxhash64("id"), F.lit(nd)).cast("int"))
         .withColumn("qblock", F.explode(F.sequence(F.lit(0), F.lit(nq - 1)))))
    q = (queries.withColumn("qblock", F.pmod(F.xxhash64("question_id"), F.lit(nq)).cast("int"))
         .withColumn("dblock", F.explode(F.sequence(F.lit(0), F.lit(nd - 1)))))
    return (d.groupBy("dblock", "qblock").cogroup(q.groupBy("dblock", "qblock"))
            .applyInArrow(score_cell(bool(sparse_dim), filters), HIT_SCHEMA))


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Exact per-query ranking of the cell candidates (a per-query group limit)."""
    scored = candidates.withColumn("score", F.round("cosine", 6))
    w = Window.partitionBy("question_id").orderBy(F.desc("score"), F.asc("id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))
            .select("question_id", F.col("rank").cast("int").alias("rank"), "id", "score"))


def index_docs(index: DataFrame) -> DataFrame:
    return index.select("id", F.col("embedding").alias("vec"), "doc_type", "warehouse", "week")


def question_top_k_search(questions: DataFrame, index: DataFrame, dim: int = 32, **blocks) -> DataFrame:
    """Top documents for every question, with its own k and filters."""
    hits = rank_candidates(knn_candidates(index_docs(index), prepare_queries(questions, dim), **blocks))
    meta = index.select("id", "doc_type", "warehouse", "week", "text")
    return (hits.join(meta, "id")
            .select("question_id", "rank", "id", "score", "doc_type", "warehouse", "week", "text"))


def retrieval_filter_coverage(questions: DataFrame, index: DataFrame, dim: int = 32) -> DataFrame:
    """Per question: documents passing its filters, hits wanted and hits it can get.

    Candidate counts come from a cube of the index over the filter columns:
    each question equi-joins the one grouping set that matches the keys it
    filters on, so no (question, document) pairs are formed.
    """
    week_s = F.col("week").cast("string")
    cube = (index.select("doc_type", "warehouse", week_s.alias("week_s"))
            .cube("doc_type", "warehouse", "week_s")
            .agg(F.count(F.lit(1)).alias("candidates"), F.grouping_id().alias("gid")))
    all_mark = F.lit("\u0000all")

    def key(col_name, bit, gid):
        return F.when((gid.bitwiseAND(F.lit(bit))) != 0, all_mark).otherwise(F.col(col_name))

    g = F.col("gid")
    cube = cube.select(g.alias("gid"), key("doc_type", 4, g).alias("k_doc_type"),
                       key("warehouse", 2, g).alias("k_warehouse"), key("week_s", 1, g).alias("k_week"),
                       "candidates")
    fc = query_filter_columns(F.col("filters"))
    q = questions.select("question_id", "num_docs", "query_vector", *fc)
    has = {k: F.col("f_" + k).isNotNull() for k in FILTER_KEYS}
    qgid = ((F.when(has["doc_type"], 0).otherwise(4)) + (F.when(has["warehouse"], 0).otherwise(2))
            + (F.when(has["week"], 0).otherwise(1)))
    q = q.select("*", qgid.alias("gid"),
                 F.when(has["doc_type"], F.col("f_doc_type")).otherwise(all_mark).alias("k_doc_type"),
                 F.when(has["warehouse"], F.col("f_warehouse")).otherwise(all_mark).alias("k_warehouse"),
                 F.when(has["week"], F.col("f_week")).otherwise(all_mark).alias("k_week"))
    j = q.join(cube, ["gid", "k_doc_type", "k_warehouse", "k_week"], "left")
    candidates = F.when(F.col("f_unmatchable"), F.lit(0)).otherwise(F.coalesce("candidates", F.lit(0))).cast("long")
    wanted = F.greatest(F.coalesce(F.col("num_docs"), F.lit(DEFAULT_K)), F.lit(0)).cast("int")
    usable = usable_vector(F.col("query_vector"), dim)
    r = j.select("question_id", candidates.alias("candidates"), wanted.alias("wanted"), usable.alias("usable_vector"))
    return r.select("*", F.when(F.col("usable_vector"), F.least(F.col("wanted").cast("long"), F.col("candidates")))
                    .otherwise(F.lit(0)).cast("long").alias("expected_hits"))


# ---------------------------------------------------------------- hashed text search

def sparse_vectors(texts: DataFrame, key: str, text: str, dim: int, prefix: str) -> DataFrame:
    """Hashed token counts of each text as index/value arrays per key."""
    return hashed_token_vectors(texts, key, text, dim).select(
        key, F.col("tokens.bucket").alias(prefix + "_idx"), F.col("tokens.value").alias(prefix + "_val"))


def hashed_text_search(questions: DataFrame, snapshot: DataFrame, dim: int = 1024, **blocks) -> DataFrame:
    """Top-k by cosine of hashed token counts between question text and documents."""
    doc_vecs = sparse_vectors(snapshot, "id", "text", dim, "vec")
    docs = doc_vecs.join(snapshot.select("id", "doc_type", "warehouse", "week"), "id")
    q_vecs = sparse_vectors(questions, "question_id", "question", dim, "qvec")
    k = F.coalesce(F.col("num_docs"), F.lit(DEFAULT_K)).cast("int")
    q = (questions.select("question_id", k.alias("k"), *query_filter_columns(F.col("filters")))
         .where((F.col("k") > 0) & ~F.col("f_unmatchable")).drop("f_unmatchable")
         .join(q_vecs, "question_id"))
    return rank_candidates(knn_candidates(materialize(docs), materialize(q), sparse_dim=dim, **blocks))


def _questions_sql(dim: int = 32) -> str:
    return f"""
qs AS (SELECT question_id, [x::DOUBLE FOR x IN query_vector] AS qv, coalesce(num_docs, 5) AS k,
         filters['doc_type'] AS f_doc_type, filters['warehouse'] AS f_warehouse, filters['week'] AS f_week
       FROM questions
       WHERE query_vector IS NOT NULL AND len(query_vector) = {dim}
         AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN query_vector])
         AND NOT list_bool_and([x = 0 FOR x IN query_vector]) AND coalesce(num_docs, 5) > 0
         AND (filters IS NULL OR (len(list_filter(map_keys(filters), lambda x: x NOT IN ('doc_type', 'warehouse', 'week'))) = 0
              AND len(list_filter(map_values(filters), lambda x: x IS NULL)) = 0)))
"""


def _batch_sql(columns: str) -> str:
    from capacity_kb.operators.vectors import BUILD_VECTOR_INDEX_SQL
    return BUILD_VECTOR_INDEX_SQL.replace("SELECT * FROM idx", "") + "," + _questions_sql() + f"""
, sc AS (SELECT qs.question_id, qs.k, idx.id, idx.doc_type, idx.warehouse, idx.week, idx.text,
           round(list_dot_product([x::DOUBLE FOR x IN idx.embedding], qs.qv)
                 / (idx.norm * sqrt(list_sum([x * x FOR x IN qs.qv]))), 6) AS score
         FROM qs, idx
         WHERE (f_doc_type IS NULL OR idx.doc_type = f_doc_type)
           AND (f_warehouse IS NULL OR idx.warehouse = f_warehouse)
           AND (f_week IS NULL OR idx.week::VARCHAR = f_week)),
hr AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, id) AS rank FROM sc)
SELECT {columns} FROM hr WHERE rank <= k
"""


QUESTION_TOP_K_SEARCH_SQL = _batch_sql(
    "question_id, rank::INT AS rank, id, score, doc_type, warehouse, week, text")


RETRIEVAL_FILTER_COVERAGE_SQL = """
WITH """ + """
dc AS (SELECT DISTINCT * FROM kb_changes),
rk AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_version DESC,
         CASE change_type WHEN 'update_postimage' THEN 3 WHEN 'insert' THEN 2 WHEN 'delete' THEN 1 ELSE 0 END DESC)
         AS rn FROM dc),
snap AS (SELECT * FROM rk WHERE rn = 1 AND change_type <> 'delete'),
vv AS (SELECT DISTINCT id FROM doc_vectors WHERE embedding IS NOT NULL AND len(embedding) = 32
         AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN embedding])
         AND NOT list_bool_and([x = 0 FOR x IN embedding])),
idx AS (SELECT s.* FROM snap s JOIN vv USING (id)),
q AS (SELECT question_id, num_docs, query_vector, filters['doc_type'] AS f_doc_type,
        filters['warehouse'] AS f_warehouse, filters['week'] AS f_week,
        coalesce(len(list_filter(map_keys(filters), lambda x: x NOT IN ('doc_type', 'warehouse', 'week'))) > 0
                 OR len(list_filter(map_values(filters), lambda x: x IS NULL)) > 0, false) AS bad
      FROM questions),
c AS (SELECT q.question_id, count(idx.id) AS n FROM q LEFT JOIN idx ON NOT q.bad
        AND (f_doc_type IS NULL OR idx.doc_type = f_doc_type)
        AND (f_warehouse IS NULL OR idx.warehouse = f_warehouse)
        AND (f_week IS NULL OR idx.week::VARCHAR = f_week) GROUP BY 1),
r AS (SELECT q.question_id, coalesce(c.n, 0)::BIGINT AS candidates,
        greatest(coalesce(num_docs, 5), 0)::INT AS wanted,
        coalesce(query_vector IS NOT NULL AND len(query_vector) = 32
          AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN query_vector])
          AND NOT list_bool_and([x = 0 FOR x IN query_vector]), false) AS usable_vector
      FROM q LEFT JOIN c USING (question_id))
SELECT question_id, candidates, wanted, usable_vector,
  CASE WHEN usable_vector THEN least(wanted, candidates) ELSE 0 END::BIGINT AS expected_hits FROM r
"""


def hashed_text_search_sql(dim: int = 1024) -> str:
    from capacity_kb.operators.kb import SNAPSHOT_CTE_SQL
    return SNAPSHOT_CTE_SQL + f"""
, dt AS (SELECT id, (('0x' || substr(md5(t), 1, 8))::UBIGINT % {dim})::INT AS b, count(*)::DOUBLE AS c
         FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS t FROM snap) GROUP BY 1, 2),
qt AS (SELECT question_id, (('0x' || substr(md5(t), 1, 8))::UBIGINT % {dim})::INT AS b, count(*)::DOUBLE AS c
       FROM (SELECT question_id, unnest(regexp_extract_all(lower(question), '[\\p{{L}}\\p{{N}}]+')) AS t
             FROM questions WHERE question IS NOT NULL) GROUP BY 1, 2),
dn AS (SELECT id, sqrt(sum(c * c)) AS n FROM dt GROUP BY 1),
qn AS (SELECT question_id, sqrt(sum(c * c)) AS n FROM qt GROUP BY 1),
dot AS (SELECT question_id, id, sum(qt.c * dt.c) AS d FROM qt JOIN dt USING (b) GROUP BY 1, 2),
q AS (SELECT question_id, coalesce(num_docs, 5) AS k, filters['doc_type'] AS f_doc_type,
        filters['warehouse'] AS f_warehouse, filters['week'] AS f_week FROM questions
      WHERE coalesce(num_docs, 5) > 0
        AND (filters IS NULL OR (len(list_filter(map_keys(filters), lambda x: x NOT IN ('doc_type', 'warehouse', 'week'))) = 0
             AND len(list_filter(map_values(filters), lambda x: x IS NULL)) = 0))),
sc AS (SELECT q.question_id, q.k, s.id, round(coalesce(dot.d, 0) / (dn.n * qn.n), 6) AS score
       FROM q JOIN qn USING (question_id), snap s JOIN dn USING (id)
       LEFT JOIN dot ON dot.question_id = q.question_id AND dot.id = s.id
       WHERE (f_doc_type IS NULL OR s.doc_type = f_doc_type) AND (f_warehouse IS NULL OR s.warehouse = f_warehouse)
         AND (f_week IS NULL OR s.week::VARCHAR = f_week)),
hr AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, id) AS rank FROM sc)
SELECT question_id, rank::INT AS rank, id, score FROM hr WHERE rank <= k
"""
