"""Runnable jobs: each reads the input tables under ``root`` and returns its result.

``root`` is a folder holding one Parquet file per input table. Jobs that
write (refresh, index builds, answers) work in a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_kb.operators import (analytics, documents, facts, kb, lines, outlook, overflow, planning, rag, scenarios, search,
                                   vectors)
from capacity_kb.plans import index as vindex
from capacity_kb.plans.embedders import HashingEmbedder
from capacity_kb.session import fresh_dir, materialize
from capacity_kb.sources import read_table

# Date the planning spine is anchored to when a job runs without one.
SPINE_AS_OF = "2026-12-28"
VECTOR_DIM = 32


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _facts(spark, root):
    return facts.forecast_facts(_t(spark, root, "volume_lines"), _t(spark, root, "capacities"),
                                _t(spark, root, "sites"))


def _dimension(spark, root):
    return facts.site_dimension(_t(spark, root, "sites"), _t(spark, root, "capacities"))


def _snapshot(spark, root, version=None):
    return kb.knowledge_base_snapshot(_t(spark, root, "kb_changes"), version)


def _index(spark, root):
    return vectors.index_rows(_snapshot(spark, root), _t(spark, root, "doc_vectors"), VECTOR_DIM)


def _hits(spark, root):
    return search.question_top_k_search(_t(spark, root, "questions"), _index(spark, root), VECTOR_DIM)


def first_usable_query_vector(spark, root) -> list[float] | None:
    """The query vector of the lowest question id whose vector is usable."""
    q = _t(spark, root, "questions")
    row = (q.where(vectors.usable_vector(F.col("query_vector"), VECTOR_DIM))
           .orderBy("question_id").select("query_vector").first())
    return None if row is None else list(row[0])


# ---- lines and sites
def weekly_site_volume(spark, root):
    return lines.weekly_site_volume(_t(spark, root, "volume_lines"))


def quarantine_volume_lines(spark, root):
    return lines.quarantine_volume_lines(_t(spark, root, "volume_lines"))


def load_audit(spark, root):
    return lines.load_audit(_t(spark, root, "volume_lines"))


def flow_mix_by_site_week(spark, root):
    return lines.flow_mix_by_site_week(_t(spark, root, "volume_lines"))


def late_line_report(spark, root):
    return lines.late_line_report(_t(spark, root, "volume_lines"))


def supplier_concentration(spark, root):
    return lines.supplier_concentration(_t(spark, root, "volume_lines"))


def approx_distinct_suppliers(spark, root):
    return lines.approx_distinct_suppliers(_t(spark, root, "volume_lines"))


def site_dimension(spark, root):
    return _dimension(spark, root)


# ---- facts and reports
def forecast_facts(spark, root):
    return _facts(spark, root)


def volume_trend(spark, root):
    return analytics.volume_trend(_facts(spark, root))


def capacity_bands(spark, root):
    return analytics.capacity_bands(_facts(spark, root))


def overflow_sites_by_week(spark, root):
    return analytics.overflow_sites_by_week(_facts(spark, root))


def weekly_status_counts(spark, root):
    return analytics.weekly_status_counts(_facts(spark, root))


def network_weekly_utilization(spark, root):
    return analytics.network_weekly_utilization(_facts(spark, root))


def top_utilized_sites_per_week(spark, root):
    return analytics.top_utilized_sites_per_week(_facts(spark, root))


def overflow_streaks(spark, root):
    return analytics.overflow_streaks(_facts(spark, root))


def rolling_four_week_utilization(spark, root):
    return analytics.rolling_four_week_utilization(_facts(spark, root))


def year_over_year_change(spark, root):
    return analytics.year_over_year_change(_facts(spark, root))


def status_transitions(spark, root):
    return analytics.status_transitions(_facts(spark, root))


def volume_spikes(spark, root):
    return analytics.volume_spikes(_facts(spark, root))


def missing_site_weeks(spark, root):
    return analytics.missing_site_weeks(lines.weekly_site_volume(_t(spark, root, "volume_lines")),
                                        _t(spark, root, "sites"))


def tier_country_rollup(spark, root):
    return analytics.tier_country_rollup(_facts(spark, root), _dimension(spark, root))


def approx_weekly_volume_quantiles(spark, root):
    return analytics.approx_weekly_volume_quantiles(_facts(spark, root), _dimension(spark, root))


def utilization_median_by_tier(spark, root):
    return analytics.utilization_median_by_tier(_facts(spark, root), _dimension(spark, root))


def preview_forecast_data(spark, root):
    return analytics.preview_forecast_data(_facts(spark, root))


# ---- scenarios and planning
def apply_scenarios(spark, root):
    v = _t(spark, root, "volume_lines")
    return scenarios.apply_scenarios(lines.weekly_site_volume(v), _t(spark, root, "scenario_rules"), lines.last_week(v))


def scenario_impact(spark, root):
    v = _t(spark, root, "volume_lines")
    return scenarios.scenario_impact(lines.weekly_site_volume(v), _t(spark, root, "scenario_rules"),
                                     _t(spark, root, "capacities"), lines.last_week(v))


def tiered_capacity_assignment(spark, root):
    return planning.tiered_capacity_assignment(_t(spark, root, "sites"))


def seasonal_forecast_expansion(spark, root):
    return planning.seasonal_forecast_expansion(_t(spark, root, "sites"), SPINE_AS_OF)


def seasonal_profile_fit(spark, root):
    return planning.seasonal_profile_fit(_facts(spark, root)).drop("capacity")


def _projection(f):
    return planning.forecast_next_weeks(planning.seasonal_profile_fit(f), f)


def forecast_next_weeks(spark, root):
    return _projection(materialize(_facts(spark, root)))


def overflow_relief_plan(spark, root):
    return overflow.overflow_relief_plan(_facts(spark, root), _t(spark, root, "sites"))


def overflow_drivers(spark, root):
    return overflow.overflow_drivers(_t(spark, root, "volume_lines"), _t(spark, root, "capacities"), _t(spark, root, "sites"))


def overflow_backlog(spark, root):
    return overflow.overflow_backlog(_facts(spark, root))


def open_week_outlook(spark, root):
    return outlook.open_week_outlook(_t(spark, root, "volume_lines"), _t(spark, root, "capacities"))


def forecast_backtest(spark, root):
    return outlook.forecast_backtest(_facts(spark, root))


def overflow_risk_next_weeks(spark, root):
    f = materialize(_facts(spark, root))
    return outlook.overflow_risk_next_weeks(_projection(f), f)


# ---- documents and knowledge base
def site_documents(spark, root):
    return documents.site_documents(_facts(spark, root))


def network_rollup(spark, root):
    return documents.network_rollup(_facts(spark, root))


def network_summary_documents(spark, root):
    return documents.network_summary_documents(documents.network_rollup(_facts(spark, root)))


def knowledge_base_snapshot(spark, root):
    return _snapshot(spark, root)


def knowledge_base_changes(spark, root):
    ch = _t(spark, root, "kb_changes")
    return kb.knowledge_base_changes(ch, 1, ch.select(F.max("commit_version")).scalar())


def kb_change_counts(spark, root):
    return kb.kb_change_counts(_t(spark, root, "kb_changes"))


def week_context_prompts(spark, root):
    return kb.week_context_prompts(_snapshot(spark, root))


def duplicate_document_texts(spark, root):
    return kb.duplicate_document_texts(_snapshot(spark, root))


# ---- vectors and search
def validate_doc_vectors(spark, root):
    return vectors.validate_doc_vectors(_t(spark, root, "doc_vectors"), VECTOR_DIM)


def stale_vectors(spark, root):
    ch = _t(spark, root, "kb_changes")
    return vectors.stale_vectors(ch, kb.knowledge_base_snapshot(ch), _t(spark, root, "doc_vectors"), VECTOR_DIM)


def hashed_text_embeddings(spark, root):
    return vectors.hashed_text_embeddings(_snapshot(spark, root))


def build_vector_index(spark, root):
    rows = _index(spark, root)
    least, most = rows.agg(F.min("model"), F.max("model")).first()
    if least != most:
        raise ValueError(f"vectors of several models can't share an index: {least}, {most}")
    store = vindex.VectorIndex(spark, fresh_dir(spark, "vector-index"))
    out = vindex.build_vector_index(store, rows.drop("model"), least or "unknown", VECTOR_DIM)
    return out.select("id", "week", "week_start", "warehouse", "doc_type", "text", "embedding", "embedded_at", "norm")


def apply_index_changes(spark, root):
    ch = _t(spark, root, "kb_changes")
    last = ch.select(F.max("commit_version")).first()[0]
    store = vindex.VectorIndex(spark, fresh_dir(spark, "index-changes"))
    emb = HashingEmbedder(VECTOR_DIM)
    vindex.sync_to_snapshot(store, kb.knowledge_base_snapshot(ch, 1), emb, kb_version=1)
    return vindex.sync_to_snapshot(store, kb.knowledge_base_snapshot(ch, last), emb, kb_version=int(last))


def top_k_search(spark, root):
    return search.top_k_search(_index(spark, root), first_usable_query_vector(spark, root), 5)


def filtered_top_k_search(spark, root):
    return search.top_k_search(_index(spark, root), first_usable_query_vector(spark, root), 5,
                               {"doc_type": "network_summary"})


def question_top_k_search(spark, root):
    return _hits(spark, root)


def retrieval_filter_coverage(spark, root):
    return search.retrieval_filter_coverage(_t(spark, root, "questions"), _index(spark, root), VECTOR_DIM)


def hashed_text_search(spark, root):
    return search.hashed_text_search(_t(spark, root, "questions"), _snapshot(spark, root))


def model_text_search(spark, root):
    emb = HashingEmbedder(256)
    store = vindex.VectorIndex(spark, fresh_dir(spark, "text-index"))
    vindex.sync_to_snapshot(store, _snapshot(spark, root), emb)
    return vindex.text_search(store, _t(spark, root, "questions"), emb)


# ---- prompting
def hit_previews(spark, root):
    return rag.hit_previews(_hits(spark, root))


def ranked_context(spark, root):
    return rag.ranked_context(_t(spark, root, "questions"), _hits(spark, root))


def chat_messages(spark, root):
    q = _t(spark, root, "questions")
    return rag.chat_messages(q, rag.ranked_context(q, _hits(spark, root)))


def question_validation(spark, root):
    from capacity_kb.plans.questions import validate_questions
    work = fresh_dir(spark, "question-validation")
    return validate_questions(_t(spark, root, "questions"), f"{work}/report", f"{work}/quarantine", VECTOR_DIM)


# ---- writing jobs
def forecast_refresh(spark, root):
    from capacity_kb.plans.refresh import refresh
    out = refresh(spark, _t(spark, root, "volume_lines"), _t(spark, root, "capacities"), _t(spark, root, "sites"),
                  _t(spark, root, "scenario_rules"), fresh_dir(spark, "forecast-refresh"))
    return spark.table(f"{out['database']}.forecast_data")


def knowledge_base_refresh(spark, root):
    from capacity_kb.plans.refresh import refresh
    out = refresh(spark, _t(spark, root, "volume_lines"), _t(spark, root, "capacities"), _t(spark, root, "sites"),
                  _t(spark, root, "scenario_rules"), fresh_dir(spark, "knowledge-base-refresh"))
    return spark.table(f"{out['database']}.knowledge_base")


def rag_answers(spark, root):
    from capacity_kb.plans.answers import write_answers
    q = _t(spark, root, "questions")
    answers = rag.rag_answers(q, _hits(spark, root), rag.extractive_answer, concurrency=8)
    return write_answers(answers, fresh_dir(spark, "rag-answers"))


# Load window merged by the incremental job: lines loaded in [start, end).
INCREMENTAL_WINDOW = ("2026-01-01 00:00:00", "2026-10-01 00:00:00")


def volume_ingest(spark, root):
    from capacity_kb.plans.ingest import ingest_volume_lines
    from capacity_kb.sources.tables import table_path
    work = fresh_dir(spark, "volume-ingest")
    out = ingest_volume_lines(spark, table_path(root, "volume_lines"), f"{work}/clean", f"{work}/quarantine")
    return out["clean"]


def incremental_facts_upsert(spark, root):
    from capacity_kb.plans.incremental import incremental_facts_upsert as merge
    t1, t2 = INCREMENTAL_WINDOW
    return merge(spark, _t(spark, root, "volume_lines"), _t(spark, root, "capacities"), _t(spark, root, "sites"),
                 t1, t2, fresh_dir(spark, "incremental-facts"))


# ---- clusters
def vector_clusters(spark, root):
    from capacity_kb.operators.clusters import vector_clusters as clusters
    return clusters(_index(spark, root), 16)


def near_duplicate_documents(spark, root):
    from capacity_kb.operators.clusters import near_duplicate_documents as pairs
    return pairs(_index(spark, root), 0.98)


def approximate_top_k_search(spark, root):
    from capacity_kb.operators.clusters import approximate_top_k_search as approx
    return approx(_t(spark, root, "questions"), _index(spark, root), VECTOR_DIM)


def capacity_gap_next_weeks(spark, root):
    return planning.capacity_gap_next_weeks(forecast_next_weeks(spark, root))


def index_recall_report(spark, root):
    from capacity_kb.operators.clusters import approximate_top_k_search as approx
    from capacity_kb.operators.clusters import index_recall_report as report
    q, idx = _t(spark, root, "questions"), materialize(_index(spark, root))
    return report(search.question_top_k_search(q, idx, VECTOR_DIM), approx(q, idx, VECTOR_DIM))


def retrieval_relevance(spark, root):
    from capacity_kb.operators.naming import retrieval_relevance as relevance
    return relevance(_t(spark, root, "questions"), _hits(spark, root), _index(spark, root))


# ---- publishing, passages and answers from text
def publish_forecast_data(spark, root):
    from capacity_kb.plans.publish import publish_forecast_data as publish
    from capacity_kb.plans.refresh import database_name
    location = fresh_dir(spark, "published")
    database = database_name(location)
    publish(spark, _t(spark, root, "volume_lines"), _t(spark, root, "capacities"), _t(spark, root, "sites"),
            _t(spark, root, "scenario_rules"), database, location)
    return spark.table(f"{database}.forecast_data")


def knowledge_base_upsert(spark, root):
    from capacity_kb.plans.upsert import knowledge_base_upsert as upsert
    return upsert(spark, _t(spark, root, "volume_lines"), _t(spark, root, "capacities"), _t(spark, root, "sites"),
                  fresh_dir(spark, "knowledge-base"))


def passage_index(spark, root):
    from capacity_kb.plans.passages import PassageIndex, sync_passages
    index = PassageIndex(spark, fresh_dir(spark, "passage-index"))
    return sync_passages(index, _snapshot(spark, root), HashingEmbedder(256)).drop("embedded")


def text_question_answers(spark, root):
    from capacity_kb.plans.text_index import text_question_answers as answers
    work = fresh_dir(spark, "text-answers")
    return answers(_text_index(spark, root, work), _t(spark, root, "questions"), f"{work}/answers")


def _text_index(spark, root, work, *versions):
    from capacity_kb.plans.text_index import TextIndex, sync_text_index
    index = TextIndex(spark, f"{work}/index")
    for version in versions or (None,):
        sync_text_index(index, _snapshot(spark, root, version))
    return index


def scoped_question_answers(spark, root):
    from capacity_kb.plans.text_index import scoped_question_answers as answers
    work = fresh_dir(spark, "scoped-answers")
    return answers(_text_index(spark, root, work), _t(spark, root, "questions"), f"{work}/answers")


def answers_refresh(spark, root):
    from capacity_kb.plans.text_index import AnswerStore, text_prompts
    from capacity_kb.plans.text_index import answers_refresh as refresh_answers
    work = fresh_dir(spark, "answers-refresh")
    last = _t(spark, root, "kb_changes").select(F.max("commit_version")).first()[0]
    questions, store = _t(spark, root, "questions"), AnswerStore(spark, f"{work}/answers")
    index = _text_index(spark, root, work, last - 1)
    before = index.current_version()
    store.bring_to(text_prompts(index, questions), rag.extractive_answer)
    _text_index(spark, root, work, last)
    return refresh_answers(index, store, questions, before, index.current_version())


def answer_grounding(spark, root):
    from capacity_kb.operators.naming import answer_grounding as grounding
    from capacity_kb.operators.naming import compared
    names = _index(spark, root).select(compared("warehouse").alias("name")).where("name != ''").distinct()
    return grounding(_t(spark, root, "questions"), rag_answers(spark, root), names)


def knowledge_base_summary(spark, root):
    from capacity_kb.plans.summary import knowledge_base_summary as summary
    return summary(_snapshot(spark, root), fresh_dir(spark, "summaries"))
