"""Each job against its DuckDB statement over the same Parquet tables (sf0.01 and the odd tables)."""

import pytest

from capacity_kb.operators import (analytics, facts, kb, lines, outlook, overflow, planning, search,
                                   vectors)
from capacity_kb.plans import jobs
from tests.oracle import assert_same

FIRST_QUERY_SQL = ("SELECT query_vector AS v FROM questions WHERE query_vector IS NOT NULL "
                   "AND len(query_vector) = 32 AND NOT list_bool_or([isnan(x) OR isinf(x) FOR x IN query_vector]) "
                   "AND NOT list_bool_and([x = 0 FOR x IN query_vector]) ORDER BY question_id LIMIT 1")

CASES = {
    "weekly_site_volume": lines.WEEKLY_SITE_VOLUME_SQL,
    "quarantine_volume_lines": lines.QUARANTINE_VOLUME_LINES_SQL,
    "load_audit": lines.LOAD_AUDIT_SQL,
    "flow_mix_by_site_week": lines.FLOW_MIX_BY_SITE_WEEK_SQL,
    "late_line_report": lines.LATE_LINE_REPORT_SQL,
    "supplier_concentration": lines.SUPPLIER_CONCENTRATION_SQL,
    "site_dimension": facts.SITE_DIMENSION_SQL,
    "forecast_facts": facts.FORECAST_FACTS_SQL,
    "volume_trend": analytics.VOLUME_TREND_SQL,
    "capacity_bands": analytics.CAPACITY_BANDS_SQL,
    "overflow_sites_by_week": analytics.OVERFLOW_SITES_BY_WEEK_SQL,
    "weekly_status_counts": analytics.WEEKLY_STATUS_COUNTS_SQL,
    "network_weekly_utilization": analytics.NETWORK_WEEKLY_UTILIZATION_SQL,
    "top_utilized_sites_per_week": analytics.TOP_UTILIZED_SITES_PER_WEEK_SQL,
    "overflow_streaks": analytics.OVERFLOW_STREAKS_SQL,
    "rolling_four_week_utilization": analytics.ROLLING_FOUR_WEEK_UTILIZATION_SQL,
    "year_over_year_change": analytics.YEAR_OVER_YEAR_CHANGE_SQL,
    "status_transitions": analytics.STATUS_TRANSITIONS_SQL,
    "volume_spikes": analytics.VOLUME_SPIKES_SQL,
    "missing_site_weeks": analytics.MISSING_SITE_WEEKS_SQL,
    "tier_country_rollup": analytics.TIER_COUNTRY_ROLLUP_SQL,
    "utilization_median_by_tier": analytics.UTILIZATION_MEDIAN_BY_TIER_SQL,
    "preview_forecast_data": analytics.PREVIEW_FORECAST_DATA_SQL,
    "seasonal_profile_fit": planning.SEASONAL_PROFILE_FIT_SQL,
    "forecast_next_weeks": planning.FORECAST_NEXT_WEEKS_SQL,
    "knowledge_base_snapshot": kb.KNOWLEDGE_BASE_SNAPSHOT_SQL,
    "knowledge_base_changes": kb.knowledge_base_changes_sql(1, "(SELECT max(commit_version) FROM kb_changes)"),
    "kb_change_counts": kb.KB_CHANGE_COUNTS_SQL,
    "week_context_prompts": kb.WEEK_CONTEXT_PROMPTS_SQL,
    "duplicate_document_texts": kb.DUPLICATE_DOCUMENT_TEXTS_SQL,
    "validate_doc_vectors": vectors.VALIDATE_DOC_VECTORS_SQL,
    "stale_vectors": vectors.STALE_VECTORS_SQL,
    "hashed_text_embeddings": vectors.hashed_text_embeddings_sql(),
    "build_vector_index": vectors.BUILD_VECTOR_INDEX_SQL,
    "top_k_search": search.top_k_search_sql(FIRST_QUERY_SQL, 5),
    "filtered_top_k_search": search.top_k_search_sql(FIRST_QUERY_SQL, 5, "doc_type = 'network_summary'"),
    "question_top_k_search": search.QUESTION_TOP_K_SEARCH_SQL,
    "retrieval_filter_coverage": search.RETRIEVAL_FILTER_COVERAGE_SQL,
    "hashed_text_search": search.hashed_text_search_sql(),
    "capacity_gap_next_weeks": planning.CAPACITY_GAP_NEXT_WEEKS_SQL,
    "overflow_relief_plan": overflow.OVERFLOW_RELIEF_PLAN_SQL,
    "overflow_drivers": overflow.OVERFLOW_DRIVERS_SQL,
    "overflow_backlog": overflow.OVERFLOW_BACKLOG_SQL,
    "open_week_outlook": outlook.OPEN_WEEK_OUTLOOK_SQL,
    "forecast_backtest": outlook.FORECAST_BACKTEST_SQL,
    "overflow_risk_next_weeks": outlook.OVERFLOW_RISK_NEXT_WEEKS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    from tests.oracle import data_dir
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, CASES[name], digits=6)
