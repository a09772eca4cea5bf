"""Passages, answers from text, named sites, publishing and upserts; rows are made up here unless read from a table."""

import datetime as dt
import glob
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from capacity_kb.operators import kb, naming, search, vectors
from capacity_kb.plans import jobs, passages, publish, summary, text_index, upsert
from capacity_kb.sources import read_table
from capacity_kb.sources.tables import SCHEMAS
from tests.oracle import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_tokens_find_what_the_exact_search_finds(spark, tmp_path, scale):
    root = data_dir(scale)
    questions, snapshot = read_table(spark, root, "questions"), kb.knowledge_base_snapshot(read_table(spark, root, "kb_changes"))
    # Questions that share no token with most documents, and ask for more than they match.
    more = [(-1, "zzzz", 7, None), (-2, "xylophone 3", 40, {"doc_type": "network_summary"}), (-3, "qqq", 3, {"week": "1", "colour": "red"}), (-4, " ", 5, None)]
    schema = "question_id long, question string, num_docs int, filters map<string,string>"
    questions = questions.select("question_id", "question", "num_docs", "filters").unionByName(spark.createDataFrame(more, schema))
    index = text_index.TextIndex(spark, f"{tmp_path}/index")
    text_index.sync_text_index(index, snapshot)
    wanted = search.hashed_text_search(questions, snapshot)
    got = text_index.search_text_index(index, questions)
    assert sorted(got.collect()) == sorted(wanted.select(*got.columns).collect())
    assert got.where("question_id = -1").count() == 7


def test_a_text_search_passes_on_only_the_best_documents(spark, tmp_path, monkeypatch):
    # Made-up documents that all share tokens with all questions, some of them with equal texts.
    docs = [(f"d{i:03d}", i % 4, dt.date(2024, 1, 1), f"W{i % 3}", "warehouse", "week load " + "x " * (i % 50)) for i in range(300)]
    snapshot = spark.createDataFrame(docs, "id string, week int, week_start date, warehouse string, doc_type string, text string")
    asked = [(1, "load of the week", 3, None), (2, "week x x", 4, {"week": "1"}), (3, "load", 2, {"warehouse": "W2", "week": "3"})]
    questions = spark.createDataFrame(asked, "question_id long, question string, num_docs int, filters map<string,string>")
    wanted = search.hashed_text_search(questions, snapshot).collect()
    index = text_index.TextIndex(spark, f"{tmp_path}/index")
    text_index.sync_text_index(index, snapshot)
    ranked = []
    monkeypatch.setattr(text_index, "rank_candidates", lambda x: ranked.append(x.count()) or search.rank_candidates(x))
    got = text_index.search_text_index(index, questions)
    assert sorted(got.select("question_id", "rank", "id", "score").collect()) == sorted(wanted)
    assert [r.id for r in sorted(wanted) if r.question_id == 1] == ["d000", "d050", "d100"]
    assert ranked == [3 + 4 + 2]


def test_tokens_of_a_text_are_counted_without_a_row_for_each(spark):
    texts = spark.createDataFrame([("a", "Load 3, load"), ("a", "load"), ("b", None), ("c", "!"), ("d", "Łódź week łódź"), (None, "x")], "id string, text string")
    got = text_index.embedded_tokens(texts, "id", "text", text_index.TokenCounts(16))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan
    counts = vectors.hashed_token_counts(texts, "id", "text", 16).collect()
    wanted = {key: sorted((r.bucket, float(r.token_count)) for r in counts if r.id == key) for key in ("a", "d", None)}
    assert {r.id: [tuple(x) for x in r.tokens] for r in got.collect()} == wanted


def test_passages_end_at_separators_and_overlap():
    text = " a b\n\nc d e\tf\n\ng h i j k l m\n"
    assert passages.cut_text(text, 5, 1) == [(1, 2, "a b"), (2, 5, "b\n\nc d e\tf"), (3, 5, "f\n\ng h i j"), (4, 4, "j k l m")]
    assert passages.cut_text(text, 13, 2) == [(1, 13, text.strip())]
    assert passages.cut_text("x " * 7, 3, 2)[-1] == (5, 3, "x x x") and passages.cut_text(" \n", 3, 1) == passages.cut_text(None) == []


def test_longer_site_names_hide_those_within_them(spark):
    texts = ["How is BERLUND\n II doing?", "berlund, Berlund ii", "Berlunda or xBerlund", "Ås (Nord) and Ås", None, "St. Å"]
    names = spark.createDataFrame([(n,) for n in ["berlund", "berlund ii", "ås", "ås (nord)", "st. å"]], "name string")
    got = naming.named_sites(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), "i", "text", names)
    assert {r.i: r.sites for r in got.collect()} == {0: ["berlund ii"], 1: ["berlund", "berlund ii"], 3: ["ås", "ås (nord)"], 5: ["st. å"]}


def test_relevance_matches_sql(spark):
    root = data_dir("odd")
    assert assert_same(jobs.retrieval_relevance(spark, root), root, naming.RETRIEVAL_RELEVANCE_SQL, digits=6) > 10


def test_published_rows_fit_their_schema_and_others_name_their_column(spark):
    week = dt.date(2024, 1, 1)
    rows = [(1, "A", week, 1, 5, 9, None, None, 0.5, "normal"), (2, None, week, 1, 5, 9, None, None, 0.5, "normal"),
            (3, "C", week, 1, 2**31, 9, None, None, 0.5, "normal"), (4, "D", week, 1, 5, 9, -2**31 - 1, 0.1, 0.5, "normal"),
            (5, "E", week, 1, 5, 0, 7, 0.1, None, None), (6, "F", week, 1, 2**31 - 1, 9, -2**31, 0.1, 0.5, "normal")]
    facts = spark.createDataFrame(rows, "site_id long, warehouse string, week_start date, week int, forecast long, capacity long, "
                                        "prev_forecast long, change_pct double, utilization double, status string")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS published LOCATION '{jobs.fresh_dir(spark, 'published')}'")
    for some, counts in ((facts.limit(1), (1, 0)), (facts.withColumn("extra", F.lit(1)), (2, 4))):
        assert tuple(publish.publish_table(some, "published.forecast_data", publish.FORECAST_DATA).values()) == counts
    out = spark.table("published.forecast_data")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in publish.FORECAST_DATA]
    assert {tuple(r)[:1] + tuple(r)[4:7] for r in out.collect()} == {(1, 5, 9, None), (6, 2**31 - 1, 9, -2**31)}
    bad = {r.site_id: r.misfit_column for r in spark.table("published.forecast_data_quarantine").collect()}
    assert bad == {2: "warehouse", 3: "forecast", 4: "prev_forecast", 5: "utilization"}
    with pytest.raises(ValueError, match="capacity"):
        publish.publish_table(facts.drop("capacity"), "published.forecast_data", publish.FORECAST_DATA)


def test_publishing_matches_sql(spark):
    root = data_dir("odd")
    assert_same(jobs.publish_forecast_data(spark, root), root, publish.PUBLISH_FORECAST_DATA_SQL, digits=6)


def test_upsert_rewrites_only_weeks_whose_documents_change(spark, tmp_path):
    root, path = data_dir("odd"), str(tmp_path)
    tables = [read_table(spark, root, t) for t in ("volume_lines", "capacities", "sites")]
    t1, t2 = upsert.last_load_window(tables[0])
    earlier = t1 - dt.timedelta(days=7)
    upsert.knowledge_base_upsert(spark, *tables, path, earlier, t1)

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/knowledge_base/week_start=*/part-*")}

    before = files()
    changes = upsert.knowledge_base_upsert(spark, *tables, path)
    assert assert_same(changes.drop("id"), root, upsert.KNOWLEDGE_BASE_UPSERT_SQL) > 0
    weeks = {f"week_start={r[0]}" for r in changes.select("week_start").distinct().collect()}
    after = files()
    assert {f for f in before if f.split("/")[-2] not in weeks} == {f for f in after if f.split("/")[-2] not in weeks} != set()
    assert not set(before) & {f for f in after if f.split("/")[-2] in weeks}
    stored = spark.read.parquet(f"{path}/knowledge_base").select("id", "text")
    rebuilt = upsert.documents_around(*tables, t1, t2)[1].select("id", "text")
    assert sorted(stored.collect()) == sorted(rebuilt.collect())
    feed = sorted(os.listdir(f"{path}/knowledge_base_changes"))
    last = spark.read.parquet(f"{path}/knowledge_base_changes/{feed[-1]}").where("change_type != 'update_preimage'")
    assert {(r.id, r.text) for r in last.collect()} == {(r.id, r.text) for r in changes.collect()}
    upsert.knowledge_base_upsert(spark, *tables, path)
    assert files() == after and sorted(os.listdir(f"{path}/knowledge_base_changes")) == feed


def knowledge_base(spark, docs):
    """Documents from (id, week, site, text)."""
    return spark.createDataFrame([(i, w, dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), s, "warehouse" if s else "network_summary", t)
                                  for i, w, s, t in docs], "id string, week int, week_start date, warehouse string, doc_type string, text string")


def test_questions_that_name_sites_or_weeks_see_only_those(spark, tmp_path):
    docs = [("a", 1, " Lund ", "overflow overflow"), ("b", 2, "Lund", "room"), ("c", 1, "Lund II", "overflow"), ("d", 2, None, "overflow"), ("e", 2, "Oslo", "x")]
    index = text_index.TextIndex(spark, f"{tmp_path}/index")
    text_index.sync_text_index(index, knowledge_base(spark, docs))
    asked = [(1, "overflow at LUND?", None, None), (2, "overflow in Week  2", 5, None), (3, "overflow at lund ii or Oslo, week 1 or week 2", 5, None),
             (4, "overflow?", 5, None), (5, "midweek 2, week 54, week 2nd", 5, None), (6, "overflow at Lund, week 07 week 7", 5, None),
             (7, "week 2: room", 5, {"doc_type": "warehouse"}), (8, None, 5, None)]
    questions = spark.createDataFrame([(*q, None, None) for q in asked], SCHEMAS["questions"])
    got = {r.question_id: (r.sites, r.weeks, r.hit_ids) for r in text_index.scoped_question_answers(index, questions, f"{tmp_path}/answers").collect()}
    assert got == {1: (["lund"], [], ["a", "b"]), 2: ([], [2], ["d", "b", "e"]), 3: (["lund ii", "oslo"], [1, 2], ["c", "e"]),
                   6: (["lund"], [7], []), 7: ([], [2], ["b", "e"])}


def test_only_answers_whose_context_changed_are_renewed(spark, tmp_path):
    docs = [("a", 1, "Lund", "overflow"), ("b", 1, "Oslo", "room"), ("c", 1, "Rome", "closed")]
    index, store = text_index.TextIndex(spark, f"{tmp_path}/index"), text_index.AnswerStore(spark, f"{tmp_path}/answers")
    questions = spark.createDataFrame([(i, q, 1, None, None, None) for i, q in enumerate(["overflow", "room", "closed", None])], SCHEMAS["questions"])
    text_index.sync_text_index(index, knowledge_base(spark, docs))
    store.bring_to(text_index.text_prompts(index, questions), lambda system, user: "old")
    docs[1] = ("b", 1, "Oslo", "room for 5")
    docs[2] = ("f", 1, "Rome", "closed")
    text_index.sync_text_index(index, knowledge_base(spark, docs))

    def model(system, user):  # made up: fails on one question
        return {"room": "new"}[user.split("QUESTION: ")[1].split("\n")[0]]

    out = text_index.answers_refresh(index, store, questions, 1, 2, model)
    assert {(r.question_id, *r.old_hit_ids, *r.new_hit_ids, r.answer) for r in out.collect()} == {(1, "b", "b", "new")}
    assert {r.question_id: r.answer for r in store.read().collect()} == {0: "old", 1: "new", 2: "old", 3: "old"}
    assert text_index.answers_refresh(index, store, questions, 2, 2, model).count() == 0 and store.current_version() == 2


def test_answers_state_only_what_their_sources_do(spark):
    rows = [(1, "Lund in week 3?", "Lund II has 84,000 units, 1,2 and 3.5.", "Lund II and Lund: 84000, 2 and 3.5 in week 3"),
            (2, None, "Lund", "Oslo got 1,234,567 of 12,34 and 7"), (3, "7", "x", None), (4, "no 5", "", "")]
    questions = spark.createDataFrame([(i, q) for i, q, _, _ in rows], "question_id long, question string")
    answers = spark.createDataFrame([(i, c, a) for i, _, c, a in rows], "question_id long, context string, answer string")
    names = spark.createDataFrame([("lund",), ("lund ii",), ("oslo",)], "name string")
    got = {r.question_id: tuple(r)[2:] for r in naming.answer_grounding(questions, answers, names).collect()}
    assert got == {1: ([], [], True), 2: (["12", "1234567", "34", "7"], ["oslo"], False), 3: (None, None, None), 4: ([], [], True)}


def test_summaries_of_summaries_cover_all_documents(spark, tmp_path):
    docs = knowledge_base(spark, [(f"{i:02d}", i // 4, "A", f"<{i}>") for i in range(11)])
    calls = str(tmp_path / "calls")
    os.mkdir(calls)

    def model(system, user):  # made up: repeats the documents, and fails on one group
        open(f"{calls}/{os.urandom(8).hex()}", "w").close()
        text = user.split("CONTEXT:\n")[1].replace("\n\n---\n\n", "")
        if text.startswith("<3>"):
            raise RuntimeError("too long")
        return text

    for _ in range(2):
        out = summary.knowledge_base_summary(docs.repartition(3), f"{tmp_path}/out", model, group_size=3)
    got = {(r.level, r.position): (r.inputs, r.documents, r.summary) for r in out.collect()}
    assert got == {(1, 1): (3, 3, "<0><1><2>"), (1, 2): (3, 3, None), (1, 3): (3, 3, "<6><7><8>"), (1, 4): (2, 2, "<9><10>"),
                   (2, 1): (3, 9, "<0><1><2><6><7><8>"), (2, 2): (1, 2, "<9><10>"), (3, 1): (2, 11, "<0><1><2><6><7><8><9><10>")}
    assert len(os.listdir(calls)) == 7 and out.where("error IS NOT NULL").count() == 1
    assert summary.knowledge_base_summary(docs.limit(0), f"{tmp_path}/none", model).count() == 0
    assert summary.knowledge_base_summary(docs.limit(1), f"{tmp_path}/one", model).count() == 1


def test_parts_of_many_texts_are_passed_on_some_at_a_time():
    texts = ["in lund and malmö the load is high"] * 500  # made up
    batch = pa.RecordBatch.from_pydict({"question_id": list(range(500)), "text": texts})
    out = list(naming._parts_of(12, together=1000)([batch]))
    each = naming.bounded_parts(texts[0], 12)
    assert max(x.num_rows for x in out) < 1000 + len(each) and len(out) > 5
    assert sum((x.column(3).to_pylist() for x in out), []) == [x["name"] for x in each] * 500
    assert sum((x.column(0).to_pylist() for x in out), []) == [i for i in range(500) for _ in each]


def test_passages_are_embedded_some_at_a_time():
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (7, 0, 30, 12)]  # made up
    batch = pa.RecordBatch.from_pydict({"id": list("abcd"), "text_hash": list("efgh"), "text": texts})
    sizes = []
    run = passages._cut_and_embed(lambda x: sizes.append(len(x)) or [[float(len(t))] for t in x], 5, 1, "\n\n", together=4)
    rows = [r for out in run([batch, batch]) for r in out.to_pylist()]
    assert [(r["id"], r["passage_no"], r["tokens"], r["passage"]) for r in rows] == [(i, *p) for i, t in zip("abcdabcd", texts * 2) for p in passages.cut_text(t, 5, 1)]
    assert max(sizes) == 4 and all(r["embedding"] == [len(r["passage"])] for r in rows)
