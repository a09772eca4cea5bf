"""Search documents by the tokens that they share with a question, and answer from what is found.

The index stores each document's token counts beside its text. A search compares blocks of them with blocks of
questions, so its memory and disk don't grow with the number of tokens that questions and documents share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.operators import rag
from capacity_kb.operators.kb import DOC_COLUMNS, table_changes
from capacity_kb.operators.naming import compared, named_sites
from capacity_kb.operators.search import DEFAULT_K, knn_candidates, query_filter_columns, rank_candidates
from capacity_kb.operators.vectors import hashed_token_vectors
from capacity_kb.plans.answers import answer_pending
from capacity_kb.plans.embedders import Embedder
from capacity_kb.plans.index import VectorIndex, embed_texts
from capacity_kb.session import fresh_dir, materialize

TOKENS = T.ArrayType(T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("value", T.DoubleType())]))


@dataclass(frozen=True)
class TokenCounts:
    """The built-in lexical embedding: hashed token counts, computed by Spark's own functions."""

    dim: int = 1024

    @property
    def name(self) -> str:
        return f"token-counts-{self.dim}"


def embedded_tokens(texts: DataFrame, key: str, text: str, embedder: TokenCounts | Embedder) -> DataFrame:
    """Components other than 0 of each text's vector, and its length: (key, tokens, norm). Texts without any have no row."""
    norm = F.sqrt(F.aggregate("tokens", F.lit(0.0), lambda total, x: total + x["value"] * x["value"]))
    if isinstance(embedder, TokenCounts):
        rows = hashed_token_vectors(texts, key, text, embedder.dim)
    else:
        vectors = texts.where(F.col(text).isNotNull()).select(key, embed_texts(embedder, F.col(text), texts.sparkSession).alias("v"))
        pairs = F.transform("v", lambda x, i: F.struct(i.alias("bucket"), x.cast("double").alias("value")))
        rows = vectors.select(key, F.filter(pairs, lambda x: x["value"] != 0).alias("tokens")).where(norm > 0)
    return rows.select(key, F.col("tokens").cast(TOKENS), norm.alias("norm"))


class TextIndex(VectorIndex):
    schema = T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("tokens", TOKENS),
        T.StructField("norm", T.DoubleType()),
        T.StructField("embedded", T.BooleanType()),
    ])

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_all(version)


def sync_text_index(index: TextIndex, snapshot: DataFrame, embedder: TokenCounts | Embedder | None = None) -> DataFrame:
    """Bring the index to ``snapshot``; embed only texts that are new or changed, which ``embedded`` marks."""
    embedder = embedder or TokenCounts()
    index.ensure_meta(embedder.name, embedder.dim)
    target, current = snapshot.select("id", *DOC_COLUMNS), index.read()
    if index.exists() and table_changes(current, target).isEmpty():
        return current
    same = target.join(current.select("id", "text", "tokens", "norm"), ["id", "text"])
    fresh = target.join(current.select("id", "text"), ["id", "text"], "left_anti")
    fresh = fresh.join(embedded_tokens(fresh, "id", "text", embedder), "id", "left")
    index.write_version(same.withColumn("embedded", F.lit(False)).unionByName(fresh.withColumn("embedded", F.lit(True))))
    return index.read()


def search_text_index(index: TextIndex, questions: DataFrame, embedder: TokenCounts | Embedder | None = None,
                      scopes: DataFrame | None = None, version: int | None = None) -> DataFrame:
    """The stored documents most similar to each question's text, with its own count and filters:
    (question_id, rank, id, score). Only the questions are embedded.

    ``scopes`` restricts questions to documents of certain sites or weeks: a row (question_id, site, scope_week) for
    each combination, NULL for any; questions without a row are left out. ``version`` reads an earlier index.

    Questions that share a token with too few documents are filled up with documents of score 0, the smallest ids first.
    """
    embedder = embedder or TokenCounts()
    if not index.exists():
        raise ValueError(f"no index at {index.path}")
    index.ensure_meta(embedder.name, embedder.dim)
    week = F.col("week").cast("string")
    columns = {"doc_type": F.col("doc_type"), "warehouse": F.col("warehouse"), "week": week}
    k = F.coalesce(F.col("num_docs"), F.lit(DEFAULT_K)).cast("int")
    asked = (questions.select("question_id", k.alias("k"), *query_filter_columns(F.col("filters")))
             .where((F.col("k") > 0) & ~F.col("f_unmatchable")).drop("f_unmatchable")
             .join(embedded_tokens(questions, "question_id", "question", embedder), "question_id"))
    if scopes is not None:
        columns |= {"site": compared("warehouse"), "scope_week": week}
        asked = asked.join(scopes.select("question_id", F.col("site").alias("f_site"), F.col("scope_week").cast("string").alias("f_scope_week")),
                           "question_id")
    asked = materialize(asked)  # questions are embedded once
    docs = index.read(version).where("norm > 0").select("id", F.col("tokens.bucket").alias("vec_idx"), F.col("tokens.value").alias("vec_val"),
                                                        *[v.alias(c) for c, v in columns.items()])
    asked = asked.withColumns({"qvec_idx": F.col("tokens.bucket"), "qvec_val": F.col("tokens.value")}).drop("tokens", "norm")
    return materialize(rank_candidates(knn_candidates(docs, asked, sparse_dim=embedder.dim, filters=tuple(columns))))


def text_prompts(index: TextIndex, questions: DataFrame, embedder: TokenCounts | Embedder | None = None,
                 scopes: DataFrame | None = None, version: int | None = None) -> DataFrame:
    """Per question its hits in the stored index and the prompt around them: (question_id, hit_ids, system_message, user_message)."""
    hits = search_text_index(index, questions, embedder, scopes, version)
    hits = hits.join(index.read(version).select("id", "doc_type", "warehouse", "week", "text"), "id")
    ids = hits.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("found"))
    prompts = rag.prompts(questions, rag.ranked_context(questions, hits)).join(ids, "question_id", "left")
    return prompts.select("question_id", F.coalesce(F.col("found.id"), F.array().cast("array<string>")).alias("hit_ids"),
                          "system_message", "user_message")


def text_question_answers(index: TextIndex, questions: DataFrame, path: str, complete: rag.Completion = rag.extractive_answer,
                          embedder: TokenCounts | Embedder | None = None, concurrency: int = 8) -> DataFrame:
    """Answer questions from their text alone, out of the stored index: (question_id, hit_ids, user_message, answer, error).

    Every question has one row, also without text or hits. Answers are stored under ``path``, and a repeated run calls
    the model only for questions that have none there.
    """
    return answer_pending(text_prompts(index, questions, embedder), complete, path, concurrency).drop("system_message")


def named_weeks(question: Column | str) -> Column:
    """Week numbers that a question names after the word "week", each once and in order."""
    numbers = F.regexp_extract_all(question, F.lit(r"(?iU)(?<![\p{L}\p{N}])week\s+([0-9]+)(?![\p{L}\p{N}])"), F.lit(1))
    weeks = F.filter(F.transform(numbers, lambda x: x.try_cast("int")), lambda x: x.between(1, 53))
    return F.coalesce(F.array_sort(F.array_distinct(weeks)), F.array().cast("array<int>"))


def scoped_question_answers(index: TextIndex, questions: DataFrame, path: str, complete: rag.Completion = rag.extractive_answer,
                            concurrency: int = 8) -> DataFrame:
    """Answer questions that name sites or weeks from the documents of just those:
    (question_id, sites, weeks, hit_ids, user_message, answer, error).

    Questions that name neither have no row. Answers are stored as by ``text_question_answers``.
    """
    names = index.read().select(compared("warehouse").alias("name")).where("name != ''")
    named = questions.select("question_id", named_weeks("question").alias("weeks")).join(
        named_sites(questions, "question_id", "question", names), "question_id", "left")
    named = named.withColumn("sites", F.coalesce("sites", F.array().cast("array<string>"))).where("size(sites) + size(weeks) > 0")
    # Each document lies in one combination of site and week at most.
    scopes = named.select("question_id", "weeks", F.explode_outer("sites").alias("site")).select(
        "question_id", "site", F.explode_outer("weeks").alias("scope_week"))
    prompts = text_prompts(index, questions.join(named, "question_id", "left_semi"), scopes=scopes).join(named, "question_id")
    answers = answer_pending(prompts, complete, path, concurrency)
    return answers.select("question_id", "sites", "weeks", "hit_ids", "user_message", "answer", "error")


class AnswerStore(VectorIndex):
    """The current answer of every question, with the message that it answers."""

    schema = T.StructType([T.StructField("question_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("user_message", "answer", "error")]])
    key = ("question_id",)

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_all(version)

    def bring_to(self, prompts: DataFrame, complete: rag.Completion, concurrency: int = 8) -> None:
        """Answer the questions whose message is not the one that was answered; all other answers stay as they are.

        New answers first go to a folder of their own, so a repeated write doesn't call the model again.
        """
        same = ["question_id", "user_message"]
        pending = prompts.join(self.read().select(*same), same, "left_anti").select("question_id", "system_message", "user_message")
        new = answer_pending(pending, complete, fresh_dir(self.spark, "new-answers"), concurrency).drop("system_message")
        if not new.isEmpty():
            self.write_version(self.read().join(new, "question_id", "left_anti").unionByName(new))


def answers_refresh(index: TextIndex, store: AnswerStore, questions: DataFrame, from_version: int, to_version: int,
                    complete: rag.Completion = rag.extractive_answer) -> DataFrame:
    """After a change of the index, answer again only the questions whose message changed:
    (question_id, old_hit_ids, new_hit_ids, user_message, answer, error).

    ``store`` holds the answers to the messages of ``from_version``, and afterwards those of ``to_version``.
    """
    folder = fresh_dir(index.spark, "prompts")
    for name, version in (("old", from_version), ("new", to_version)):
        text_prompts(index, questions, version=version).write.parquet(f"{folder}/{name}")
    old, new = (index.spark.read.parquet(f"{folder}/{name}") for name in ("old", "new"))
    store.bring_to(new, complete)
    changed = new.withColumnRenamed("hit_ids", "new_hit_ids").join(
        old.select("question_id", F.col("hit_ids").alias("old_hit_ids"), F.col("user_message").alias("old_message")), "question_id")
    return (changed.where("user_message != old_message").join(store.read().drop("user_message"), "question_id")
            .select("question_id", "old_hit_ids", "new_hit_ids", "user_message", "answer", "error"))
