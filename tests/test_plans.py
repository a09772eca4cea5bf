"""Writing jobs: reruns change nothing, restarts resume, results equal a rebuild."""

import tempfile

import pytest
from pyspark.sql import functions as F

from capacity_kb.operators import facts, kb
from capacity_kb.plans import ingest, incremental, jobs
from capacity_kb.sources import read_table
from capacity_kb.sources.tables import table_path
from tests.oracle import data_dir


def _fresh():
    return tempfile.mkdtemp(prefix="capacity-kb-test-")


def test_ingest_rerun_appends_nothing(spark):
    root = data_dir("odd")
    work = _fresh()
    first = ingest.ingest_volume_lines(spark, table_path(root, "volume_lines"), f"{work}/c", f"{work}/q")
    n_clean, n_bad = first["clean"].count(), first["quarantine"].count()
    again = ingest.ingest_volume_lines(spark, table_path(root, "volume_lines"), f"{work}/c", f"{work}/q")
    assert (again["clean"].count(), again["quarantine"].count()) == (n_clean, n_bad)
    assert again["clean"].select("line_id").distinct().count() == n_clean
    assert again["quarantine"].where("reason = 'missing_site'").count() > 0


def test_incremental_merge_equals_full_facts_and_rerun_is_noop(spark):
    root = data_dir("odd")
    lines = read_table(spark, root, "volume_lines")
    caps, sites = read_table(spark, root, "capacities"), read_table(spark, root, "sites")
    t1, t2 = "2025-06-01 00:00:00", "2026-03-01 00:00:00"
    path = _fresh() + "/store"
    merged = incremental.incremental_facts_upsert(spark, lines, caps, sites, t1, t2, path)
    full = facts.forecast_facts(lines.where(F.col("loaded_at") < F.lit(t2).cast("timestamp")), caps, sites)
    assert sorted(merged.collect()) == sorted(full.select(*merged.columns).collect())
    store = incremental.FactStore(spark, path)
    before = store.version()
    incremental.incremental_facts_upsert(spark, lines, caps, sites, t1, t2, path)
    assert store.version() == before


def test_incremental_windows_that_overlap_count_lines_once(spark):
    root = data_dir("odd")
    lines = read_table(spark, root, "volume_lines")
    caps, sites = read_table(spark, root, "capacities"), read_table(spark, root, "sites")
    store = incremental.FactStore(spark, _fresh() + "/store")
    incremental.merge_window(store, lines, caps, sites, None, "2025-06-01")
    incremental.merge_window(store, lines, caps, sites, "2025-06-01 00:00:00", "2025-09-01")
    incremental.merge_window(store, lines, caps, sites, "2025-06-01", "2026-03-01")  # extends the one before
    merged = incremental.merge_window(store, lines, caps, sites, "2025-06-01T00:00:00", "2026-03-01 00:00:00.000")
    full = facts.forecast_facts(lines.where("loaded_at < TIMESTAMP '2026-03-01'"), caps, sites)
    assert sorted(merged.collect()) == sorted(full.select(*merged.columns).collect())
    assert store.version() == 3
    with pytest.raises(ValueError):
        incremental.merge_window(store, lines, caps, sites, "2026-04-01", "2026-05-01")


def test_rag_answers_one_row_per_question(spark):
    root = data_dir("sf0.01")
    out = jobs.rag_answers(spark, root)
    q = read_table(spark, root, "questions")
    assert out.count() == q.count() == out.select("question_id").distinct().count()
    assert out.where("error IS NOT NULL").count() == 0
