"""Document vectors: validation, index rows, staleness and the built-in hashed embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_kb.operators.kb import distinct_changes

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def vector_problem(v: F.Column, dim: int) -> F.Column:
    """First problem of a vector: null, wrong_length, not_finite or zero (NULL when usable)."""
    not_finite = F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    zero = F.forall(v, lambda x: x == 0)
    return (F.when(v.isNull(), "null").when(F.size(v) != dim, "wrong_length")
            .when(not_finite, "not_finite").when(zero, "zero"))


def usable_vector(v: F.Column, dim: int) -> F.Column:
    return F.coalesce(vector_problem(v, dim).isNull(), F.lit(False)) & v.isNotNull()


def vector_norm(v: F.Column) -> F.Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def validate_doc_vectors(vectors: DataFrame, dim: int = 32) -> DataFrame:
    """Unusable vectors with the first reason that applies."""
    return (vectors.select("id", "embedded_at", vector_problem(F.col("embedding"), dim).alias("problem"))
            .where(F.col("problem").isNotNull()))


def latest_valid_vectors(vectors: DataFrame, dim: int = 32) -> DataFrame:
    """Per id, its usable vector with the latest ``embedded_at`` (copies are identical)."""
    v = vectors.where(usable_vector(F.col("embedding"), dim))
    return (v.groupBy("id")
            .agg(F.max_by(F.struct("embedding", "embedded_at", "model"), F.col("embedded_at")).alias("v"))
            .select("id", "v.embedding", "v.embedded_at", "v.model"))


def index_rows(snapshot: DataFrame, vectors: DataFrame, dim: int = 32) -> DataFrame:
    """Live documents joined to their current usable vector, with its norm."""
    v = latest_valid_vectors(vectors, dim)
    return (snapshot.select("id", "week", "week_start", "warehouse", "doc_type", "text")
            .join(v, "id")
            .select("id", "week", "week_start", "warehouse", "doc_type", "text", "embedding", "embedded_at",
                    vector_norm(F.col("embedding")).alias("norm"), "model"))


def stale_vectors(changes: DataFrame, snapshot: DataFrame, vectors: DataFrame, dim: int = 32) -> DataFrame:
    """Live documents whose vector is missing or older than their current text."""
    c = distinct_changes(changes)
    per_version = (c.groupBy("id", "commit_version")
                   .agg(F.max("commit_ts").alias("commit_ts"),
                        F.max(F.when(F.col("change_type") == "insert", 1)).alias("ins"),
                        F.max(F.when(F.col("change_type") == "update_preimage", F.col("text"))).alias("pre"),
                        F.max(F.when(F.col("change_type") == "update_postimage", F.col("text"))).alias("post"),
                        F.count_if(F.col("change_type") == "update_postimage").alias("n_post")))
    text_change = (F.col("ins") == 1) | ((F.col("n_post") > 0) & ~F.col("pre").eqNullSafe(F.col("post")))
    live = snapshot.select("id", "as_of_version")
    since = (per_version.where(text_change).join(live, "id")
             .where(F.col("commit_version") <= F.col("as_of_version"))
             .groupBy("id").agg(F.max_by("commit_ts", "commit_version").alias("text_since")))
    emb = (vectors.where(usable_vector(F.col("embedding"), dim))
           .groupBy("id").agg(F.max("embedded_at").alias("embedded_at")))
    r = live.join(since, "id", "left").join(emb, "id", "left")
    reason = (F.when(F.col("embedded_at").isNull(), "missing")
              .when(F.col("embedded_at") < F.col("text_since"), "stale"))
    return r.select("id", "text_since", "embedded_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def token_bucket(token: F.Column, dim: int) -> F.Column:
    """First four bytes of the token's MD5 as a big-endian unsigned integer, modulo ``dim``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int")


def hashed_token_counts(df: DataFrame, key: str, text: str = "text", dim: int = 1024) -> DataFrame:
    """Feature-hashed token counts ``(key, bucket, token_count)`` of a text column."""
    tokens = df.select(key, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0))
                       .alias("token"))
    return (tokens.groupBy(key, token_bucket(F.col("token"), dim).alias("bucket"))
            .agg(F.count(F.lit(1)).cast("int").alias("token_count")))


def hashed_token_vectors(df: DataFrame, key: str, text: str = "text", dim: int = 1024) -> DataFrame:
    """The same counts with one row per key: (key, tokens), each bucket with its count as (bucket, value), in order.

    A text's tokens stay together as an array, so that a task needn't hold a row for each of them.
    """
    tokens = F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0)
    rows = (df.select(key, F.transform(tokens, lambda t: token_bucket(t, dim)).alias("all"))
            .groupBy(key).agg(F.sort_array(F.flatten(F.collect_list("all"))).alias("all")).where(F.size("all") > 0))
    places = F.transform("all", lambda bucket, i: F.struct(bucket.alias("bucket"), (i + 1).alias("end")))
    last = F.filter(places, lambda x: ~x["bucket"].eqNullSafe(F.get("all", x["end"])))  # of each bucket

    def counted(x: F.Column, i: F.Column) -> F.Column:
        before = F.coalesce(F.get("last", i - 1)["end"], F.lit(0))
        return F.struct(x["bucket"].alias("bucket"), (x["end"] - before).cast("double").alias("value"))

    return rows.select(key, last.alias("last")).select(key, F.transform("last", counted).alias("tokens"))


def hashed_text_embeddings(snapshot: DataFrame, dim: int = 1024) -> DataFrame:
    return hashed_token_counts(snapshot, "id", "text", dim)


_VALID_VEC_SQL = """(embedding IS NOT NULL AND len(embedding) = 32
  AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN embedding])
  AND NOT list_bool_and([x = 0 FOR x IN embedding]))"""

VALIDATE_DOC_VECTORS_SQL = """
SELECT id, embedded_at,
  CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 32 THEN 'wrong_length'
       WHEN list_bool_or([isnan(x) OR isinf(x) FOR x IN embedding]) THEN 'not_finite'
       WHEN list_bool_and([x = 0 FOR x IN embedding]) THEN 'zero' END AS problem
FROM doc_vectors
WHERE embedding IS NULL OR len(embedding) <> 32 OR list_bool_or([isnan(x) OR isinf(x) FOR x IN embedding])
   OR list_bool_and([x = 0 FOR x IN embedding])
"""


def _index_sql() -> str:
    from capacity_kb.operators.kb import SNAPSHOT_CTE_SQL
    return SNAPSHOT_CTE_SQL + f"""
, vv AS (SELECT * FROM (SELECT DISTINCT * FROM doc_vectors) WHERE {_VALID_VEC_SQL}),
lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY embedded_at DESC) AS rn FROM vv)
       WHERE rn = 1),
idx AS (SELECT s.id, s.week, s.week_start, s.warehouse, s.doc_type, s.text, lv.embedding, lv.embedded_at,
          sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN lv.embedding])) AS norm
        FROM snap s JOIN lv USING (id))
"""


BUILD_VECTOR_INDEX_SQL = _index_sql() + "SELECT * FROM idx"

STALE_VECTORS_SQL = """
WITH dc AS (SELECT DISTINCT * FROM kb_changes),
rk AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_version DESC,
         CASE change_type WHEN 'update_postimage' THEN 3 WHEN 'insert' THEN 2 WHEN 'delete' THEN 1 ELSE 0 END DESC)
         AS rn FROM dc),
snap AS (SELECT id, commit_version AS as_of_version FROM rk WHERE rn = 1 AND change_type <> 'delete'),
pv AS (SELECT id, commit_version, max(commit_ts) AS commit_ts,
         bool_or(change_type = 'insert') AS ins,
         max(text) FILTER (WHERE change_type = 'update_preimage') AS pre,
         max(text) FILTER (WHERE change_type = 'update_postimage') AS post,
         count(*) FILTER (WHERE change_type = 'update_postimage') AS n_post
       FROM dc GROUP BY 1, 2),
since AS (SELECT pv.id, arg_max(commit_ts, commit_version) AS text_since FROM pv JOIN snap USING (id)
          WHERE (ins OR (n_post > 0 AND pre IS DISTINCT FROM post)) AND commit_version <= as_of_version
          GROUP BY pv.id),
emb AS (SELECT id, max(embedded_at) AS embedded_at FROM doc_vectors WHERE """ + _VALID_VEC_SQL + """ GROUP BY 1)
SELECT * FROM (
  SELECT snap.id, text_since, embedded_at,
    CASE WHEN embedded_at IS NULL THEN 'missing' WHEN embedded_at < text_since THEN 'stale' END AS reason
  FROM snap LEFT JOIN since USING (id) LEFT JOIN emb USING (id)) WHERE reason IS NOT NULL
"""

HASHED_TEXT_EMBEDDINGS_SQL_TEMPLATE = """
, tok AS (SELECT id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS token FROM snap)
SELECT id, (('0x' || substr(md5(token), 1, 8))::UBIGINT % {dim})::INT AS bucket, count(*)::INT AS token_count
FROM tok GROUP BY 1, 2
"""


def hashed_text_embeddings_sql(dim: int = 1024) -> str:
    from capacity_kb.operators.kb import SNAPSHOT_CTE_SQL
    return SNAPSHOT_CTE_SQL + HASHED_TEXT_EMBEDDINGS_SQL_TEMPLATE.format(dim=dim)
