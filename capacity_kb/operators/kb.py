"""The knowledge base as seen through its change feed.

The change feed holds inserts, update pre/post images and deletes per commit
version. A snapshot keeps, per id, the decisive change at or below a version
(highest version; within a version the post-image wins), computed with
``max_by`` so each id's changes combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOC_COLUMNS = ["week", "week_start", "warehouse", "doc_type", "text"]
# Order of change kinds within one commit version: the post-image decides an update.
_CHANGE_RANK = {"update_preimage": 0, "delete": 1, "insert": 2, "update_postimage": 3}


def change_rank(change_type: F.Column) -> F.Column:
    expr = None
    for name, rank in _CHANGE_RANK.items():
        expr = (F.when(change_type == name, rank) if expr is None else expr.when(change_type == name, rank))
    return expr.otherwise(-1)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Identical repeated change rows count once (copies agree on every column)."""
    return changes.distinct()


def latest_changes(changes: DataFrame, version: int | F.Column | None = None) -> DataFrame:
    """The decisive change per id at or below ``version`` (all versions when None), deletes included."""
    c = changes
    if version is not None:
        c = c.where(F.col("commit_version") <= (version if isinstance(version, F.Column) else F.lit(version)))
    payload = F.struct("change_type", "commit_version", "commit_ts", *DOC_COLUMNS)
    order = F.struct("commit_version", change_rank(F.col("change_type")).alias("r"))
    return (c.groupBy("id").agg(F.max_by(payload, order).alias("d"))
            .select("id", "d.*"))


def knowledge_base_snapshot(changes: DataFrame, version: int | None = None) -> DataFrame:
    """Live documents as of ``version`` (default: the latest)."""
    last = latest_changes(changes, version)
    return (last.where(F.col("change_type") != "delete")
            .select("id", *DOC_COLUMNS, F.col("commit_version").alias("as_of_version")))


def _snapshot_of(changes: DataFrame, version: int) -> DataFrame:
    return knowledge_base_snapshot(changes, version).drop("as_of_version")


def table_changes(old: DataFrame, new: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Inserted, updated and deleted keys between two table states, NULLs compared as equal."""
    cols = columns or DOC_COLUMNS
    o = old.select(key, *[F.col(c).alias("o_" + c) for c in cols], F.lit(True).alias("o_present"))
    n = new.select(key, *[F.col(c).alias("n_" + c) for c in cols], F.lit(True).alias("n_present"))
    j = o.join(n, key, "full_outer")
    same = None
    for c in cols:
        eq = F.col("o_" + c).eqNullSafe(F.col("n_" + c))
        same = eq if same is None else same & eq
    kind = (F.when(F.col("o_present").isNull(), "insert").when(F.col("n_present").isNull(), "delete")
            .when(~same, "update"))
    text_changed = (F.when(kind == "insert", True).when(kind == "delete", False)
                    .otherwise(~F.col("o_text").eqNullSafe(F.col("n_text"))))
    return (j.select(key, kind.alias("change_type"), text_changed.alias("text_changed"),
                     *[F.col("n_" + c).alias(c) for c in cols])
            .where(F.col("change_type").isNotNull()))


def knowledge_base_changes(changes: DataFrame, from_version: int, to_version: int) -> DataFrame:
    c = distinct_changes(changes)
    return (table_changes(_snapshot_of(c, from_version), _snapshot_of(c, to_version))
            .select("id", "change_type", "text_changed"))


def kb_change_counts(changes: DataFrame) -> DataFrame:
    """Per version: inserts, updates, deletes and the number of live documents after it.

    Live counts come from per-id presence changes: for each (id, version) the
    decisive change says whether the id is present afterwards; the difference
    to the id's previous state is summed per version and accumulated over the
    (few) versions.
    """
    c = distinct_changes(changes)
    per_version = (c.groupBy("commit_version")
                   .agg(F.max("commit_ts").alias("commit_ts"),
                        F.count_distinct(F.when(F.col("change_type") == "insert", F.col("id"))).alias("inserts"),
                        F.count_distinct(F.when(F.col("change_type") == "update_postimage", F.col("id")))
                        .alias("updates"),
                        F.count_distinct(F.when(F.col("change_type") == "delete", F.col("id"))).alias("deletes")))
    state = (c.groupBy("id", "commit_version")
             .agg(F.max_by("change_type", change_rank(F.col("change_type"))).alias("change_type"))
             .withColumn("present", F.when(F.col("change_type") == "delete", 0).otherwise(1)))
    w = Window.partitionBy("id").orderBy("commit_version")
    delta = (state.withColumn("delta", F.col("present") - F.coalesce(F.lag("present").over(w), F.lit(0)))
             .groupBy("commit_version").agg(F.sum("delta").alias("delta")))
    running = Window.orderBy("commit_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_version.join(delta, "commit_version", "left")
            .select("commit_version", "commit_ts", "inserts", "updates", "deletes",
                    F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("docs_after")))


def week_context_prompts(snapshot: DataFrame, question: str = "Which warehouses exceed capacity?") -> DataFrame:
    """One prompt per week joining all of that week's documents as context."""
    is_site = F.col("doc_type") == "warehouse"
    key = F.struct(F.when(is_site, 0).otherwise(1).alias("g"),
                   F.when(is_site, F.coalesce("warehouse", F.lit(""))).otherwise(F.lit("")).alias("w"),
                   F.col("id").alias("i"), F.col("text").alias("t"))
    agg = (snapshot.groupBy("week_start")
           .agg(F.array_sort(F.collect_list(key)).alias("docs")))
    context = F.array_join(F.transform("docs", lambda d: d["t"]), "\n\n")
    prompt = F.concat_ws("\n", F.lit("Answer the question using the context below."), F.lit(""),
                         F.lit("Context:"), F.col("context"), F.lit(""), F.lit("Question:"), F.lit(question))
    return (agg.select("week_start", F.size("docs").cast("long").alias("documents"), context.alias("context"))
            .select("week_start", "documents", "context", prompt.alias("prompt")))


def duplicate_document_texts(snapshot: DataFrame) -> DataFrame:
    """Groups of live documents with byte-identical text.

    Grouping is on the SHA-256 digest and length of the text, so the shuffle
    carries 32 bytes per document rather than whole texts.
    """
    g = (snapshot.select("id", F.sha2("text", 256).alias("h"), F.length("text").alias("n"))
         .groupBy("h", "n")
         .agg(F.count(F.lit(1)).alias("docs"), F.array_sort(F.collect_list("id")).alias("ids")))
    return g.where(F.col("docs") >= 2).select(F.col("ids")[0].alias("first_id"), "docs", "ids")


SNAPSHOT_CTE_SQL = """
WITH dc AS (SELECT DISTINCT * FROM kb_changes),
rk AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_version DESC,
         CASE change_type WHEN 'update_postimage' THEN 3 WHEN 'insert' THEN 2 WHEN 'delete' THEN 1 ELSE 0 END DESC)
         AS rn FROM dc),
snap AS (SELECT id, week, week_start, warehouse, doc_type, text, commit_version AS as_of_version
         FROM rk WHERE rn = 1 AND change_type <> 'delete')
"""

KNOWLEDGE_BASE_SNAPSHOT_SQL = SNAPSHOT_CTE_SQL + "SELECT * FROM snap"

KB_CHANGE_COUNTS_SQL = """
WITH dc AS (SELECT DISTINCT * FROM kb_changes),
v AS (SELECT DISTINCT commit_version FROM dc),
pv AS (SELECT commit_version, max(commit_ts) AS commit_ts,
         count(DISTINCT id) FILTER (WHERE change_type = 'insert')::BIGINT AS inserts,
         count(DISTINCT id) FILTER (WHERE change_type = 'update_postimage')::BIGINT AS updates,
         count(DISTINCT id) FILTER (WHERE change_type = 'delete')::BIGINT AS deletes
       FROM dc GROUP BY 1),
la AS (SELECT v.commit_version AS at_v, dc.*, row_number() OVER (PARTITION BY v.commit_version, dc.id
         ORDER BY dc.commit_version DESC,
         CASE change_type WHEN 'update_postimage' THEN 3 WHEN 'insert' THEN 2 WHEN 'delete' THEN 1 ELSE 0 END DESC)
         AS rn
       FROM v JOIN dc ON dc.commit_version <= v.commit_version),
live AS (SELECT at_v, count(*) FILTER (WHERE change_type <> 'delete')::BIGINT AS docs_after
         FROM la WHERE rn = 1 GROUP BY 1)
SELECT pv.commit_version, commit_ts, inserts, updates, deletes, coalesce(docs_after, 0)::BIGINT AS docs_after
FROM pv LEFT JOIN live ON live.at_v = pv.commit_version
"""

WEEK_CONTEXT_PROMPTS_SQL = SNAPSHOT_CTE_SQL + """
, g AS (
  SELECT week_start, count(*)::BIGINT AS documents,
    string_agg(text, chr(10) || chr(10) ORDER BY CASE WHEN doc_type = 'warehouse' THEN 0 ELSE 1 END,
               CASE WHEN doc_type = 'warehouse' THEN coalesce(warehouse, '') ELSE '' END, id) AS context
  FROM snap GROUP BY week_start)
SELECT week_start, documents, context,
  'Answer the question using the context below.' || chr(10) || chr(10) || 'Context:' || chr(10) || context
  || chr(10) || chr(10) || 'Question:' || chr(10) || 'Which warehouses exceed capacity?' AS prompt
FROM g
"""

DUPLICATE_DOCUMENT_TEXTS_SQL = SNAPSHOT_CTE_SQL + """
SELECT min(id) AS first_id, count(*)::BIGINT AS docs, list_sort(list(id)) AS ids
FROM snap GROUP BY text HAVING count(*) >= 2
"""


def knowledge_base_changes_sql(from_version, to_version) -> str:
    def snap(v):
        return f"""(SELECT id, week, week_start, warehouse, doc_type, text FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_version DESC,
            CASE change_type WHEN 'update_postimage' THEN 3 WHEN 'insert' THEN 2 WHEN 'delete' THEN 1 ELSE 0 END
            DESC) AS rn
          FROM (SELECT DISTINCT * FROM kb_changes) WHERE commit_version <= {v}) WHERE rn = 1
          AND change_type <> 'delete')"""
    return f"""
SELECT coalesce(n.id, o.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  CASE WHEN o.id IS NULL THEN true WHEN n.id IS NULL THEN false ELSE o.text IS DISTINCT FROM n.text END
    AS text_changed
FROM {snap(from_version)} o FULL OUTER JOIN {snap(to_version)} n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.week IS DISTINCT FROM n.week OR o.week_start IS DISTINCT FROM n.week_start
   OR o.warehouse IS DISTINCT FROM n.warehouse OR o.doc_type IS DISTINCT FROM n.doc_type
   OR o.text IS DISTINCT FROM n.text
"""
