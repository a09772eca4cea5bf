"""Boundary cases on small tables built here (all rows below are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.operators import facts, kb, planning, search
from capacity_kb.sources.tables import SCHEMAS

D = dt.date


def _volumes(spark, rows):
    return spark.createDataFrame(rows, "site_id long, week_start date, forecast long")


def _boundary_facts(spark):
    monday = D(2024, 1, 1)
    wk = lambda i: monday + dt.timedelta(days=7 * (i - 1))
    rows = [(1, wk(1), 70000), (1, wk(2), 84000), (1, wk(3), 90000), (1, wk(4), 100000), (1, wk(5), 110000),
            (1, wk(6), 88000), (1, wk(8), 110001), (2, wk(1), 69999), (2, wk(2), 50000),
            (3, wk(1), 12500), (3, wk(2), 37500)]
    sites = spark.createDataFrame([(1, " A ", "large", "DE", None), (2, "Munich", "x", "DE", None),
                                   (3, "Münster", None, "DE", None)], SCHEMAS["sites"])
    caps = spark.createDataFrame([(1, 100000, None), (2, 100000, None), (3, 100000, None), (3, 100000, None)],
                                 SCHEMAS["capacities"])
    return facts.capacity_features(_volumes(spark, rows), caps, sites)


def test_status_trend_band_boundaries(spark):
    f = _boundary_facts(spark)
    from capacity_kb.operators import analytics
    got = {(r.site_id, r.week_start.isoformat()): r for r in
           analytics.volume_trend(f).drop("change_pct").join(f, ["site_id", "week_start"]).collect()}
    bands = {(r.site_id, r.week_start.isoformat()): r.band for r in analytics.capacity_bands(f).collect()}
    expect = [  # site, week_start, trend, status, band
        (1, "2024-01-01", None, "normal", None), (1, "2024-01-08", "stable", "normal", None),
        (1, "2024-01-15", "stable", "normal", None), (1, "2024-01-22", "stable", "high", "near"),
        (1, "2024-01-29", "stable", "overflow", "over"), (1, "2024-02-05", "stable", "normal", None),
        (1, "2024-02-19", "increase", "critical_overflow", "over"), (2, "2024-01-01", None, "normal", "under"),
        (2, "2024-01-08", "decrease", "normal", "under"), (3, "2024-01-01", None, "normal", "under"),
        (3, "2024-01-08", "increase", "normal", "under")]
    for site, week, trend, status, band in expect:
        r = got[(site, week)]
        assert (r.trend, r.status, bands.get((site, week))) == (trend, status, band), (site, week)
    assert got[(1, "2024-02-19")].prev_forecast == 88000  # lag reaches across the missing week


def test_zero_capacity_and_missing_capacity(spark):
    sites = spark.createDataFrame([(1, "A", None, "DE", None), (2, "B", None, "DE", None)], SCHEMAS["sites"])
    caps = spark.createDataFrame([(1, 0, None)], SCHEMAS["capacities"])
    vol = _volumes(spark, [(1, D(2024, 1, 1), 0), (1, D(2024, 1, 8), 5), (2, D(2024, 1, 1), 7)])
    rows = {r.week_start.isoformat(): r for r in facts.capacity_features(vol, caps, sites).collect()}
    assert set(rows) == {"2024-01-01", "2024-01-08"}  # site 2 has no capacity
    assert rows["2024-01-08"].utilization is None and rows["2024-01-08"].status is None
    assert rows["2024-01-08"].change_pct is None  # previous volume of zero


def test_week_spine_crosses_year(spark):
    got = [(r.week_start, r.week) for r in planning.week_spine(spark, "2027-01-10", 3).orderBy("week_start").collect()]
    assert got == [(D(2026, 12, 21), 52), (D(2026, 12, 28), 53), (D(2027, 1, 4), 1)]


def _index(spark):
    rows = [("a", [1.0, 0.0, 0.0], "warehouse"), ("b", [2.0, 0.0, 0.0], "warehouse"),
            ("c", [1.0, 1.0, 0.0], "network_summary"), ("d", [0.0, 1.0, 0.0], "network_summary"),
            ("e", [-1.0, 0.0, 0.0], "warehouse"), ("z", [0.0, 0.0, 0.0], "warehouse")]
    df = spark.createDataFrame(rows, "id string, embedding array<float>, doc_type string")
    from capacity_kb.operators.vectors import usable_vector, vector_norm
    return (df.where(usable_vector(F.col("embedding"), 3))
            .select("id", F.lit(1).alias("week"), F.lit(None).cast("date").alias("week_start"),
                    F.lit("W").alias("warehouse"), "doc_type", F.col("id").alias("text"), "embedding",
                    vector_norm(F.col("embedding")).alias("norm")))


def test_single_query_search_fixture(spark):
    idx = _index(spark)
    assert [r.id for r in search.top_k_search(idx, [1, 0, 0], 3, dim=3).collect()] == ["a", "b", "c"]
    assert [r.id for r in search.top_k_search(idx, [1, 0, 0], 2, {"doc_type": "network_summary"}, dim=3)
            .collect()] == ["c", "d"]
    assert search.top_k_search(idx, [1, 0, 0], 50, dim=3).count() == 5
    assert search.top_k_search(idx, [0, 0, 0], 5, dim=3).count() == 0
    assert search.top_k_search(idx, [1, 0, 0], 5, {"colour": "x"}, dim=3).count() == 0


def test_batch_search_equals_single_search(spark):
    idx = _index(spark)
    qs = spark.createDataFrame(
        [(1, "q", 3, None, [1.0, 0.0, 0.0], None), (2, "q", 2, {"doc_type": "network_summary"}, [1.0, 0.0, 0.0], None),
         (3, "q", None, {"week": "1"}, [0.0, 1.0, 0.0], None), (4, "q", 0, None, [1.0, 0.0, 0.0], None),
         (5, "q", 5, {"shape": "x"}, [1.0, 0.0, 0.0], None), (6, "q", 5, None, [0.0, 0.0, 0.0], None)],
        SCHEMAS["questions"].simpleString().replace("array<float>", "array<float>"))
    hits = search.question_top_k_search(qs, idx, dim=3, doc_block=2, query_block=2)
    got = {}
    for r in hits.orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append(r.id)
    assert got == {1: ["a", "b", "c"], 2: ["c", "d"], 3: ["d", "c", "a", "b", "e"]}


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["kb_changes"])


def test_snapshot_and_changes(spark):
    ts = dt.datetime(2026, 1, 1)
    w = D(2026, 1, 5)
    c = _changes(spark, [
        ("a", 1, w, "A", "warehouse", "t1", "insert", 1, ts), ("b", 1, w, "A", "warehouse", "t2", "insert", 1, ts),
        ("c", 1, w, "A", "warehouse", "t3", "insert", 1, ts), ("e", 1, w, "A", "warehouse", "t5", "insert", 1, ts),
        ("b", 1, w, "A", "warehouse", "t2", "update_preimage", 2, ts),
        ("b", 1, w, "A", "warehouse", "t2 edited", "update_postimage", 2, ts),
        ("c", 1, w, "A", "warehouse", "t3", "delete", 2, ts), ("d", 2, w, "A", "warehouse", "t4", "insert", 2, ts),
        ("e", 1, w, "A", "warehouse", "t5", "update_preimage", 2, ts),
        ("e", 2, w, "A", "warehouse", "t5", "update_postimage", 2, ts),
        ("e", 2, w, "A", "warehouse", "t5", "update_postimage", 2, ts)])
    snap = {r.id: r.text for r in kb.knowledge_base_snapshot(c).collect()}
    assert snap == {"a": "t1", "b": "t2 edited", "d": "t4", "e": "t5"}
    ch = {r.id: (r.change_type, r.text_changed) for r in kb.knowledge_base_changes(c, 1, 2).collect()}
    assert ch == {"b": ("update", True), "c": ("delete", False), "d": ("insert", True), "e": ("update", False)}
    back = {r.id: r.change_type for r in kb.knowledge_base_changes(c, 2, 1).collect()}
    assert back["c"] == "insert" and back["d"] == "delete"
    counts = {r.commit_version: (r.inserts, r.updates, r.deletes, r.docs_after)
              for r in kb.kb_change_counts(c).collect()}
    assert counts == {1: (4, 0, 0, 4), 2: (1, 2, 1, 4)}


def test_keyed_draws_do_not_depend_on_partitioning(spark):
    sites = spark.createDataFrame([(i, f"S{i}", ["large", "Medium ", None][i % 3], "DE", None)
                                   for i in range(1, 400)], SCHEMAS["sites"])
    a = planning.tiered_capacity_assignment(sites).collect()
    b = planning.tiered_capacity_assignment(sites.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    for r in a:
        lo, hi = planning.TIER_RANGES[r.tier]
        assert lo <= r.capacity <= hi
    f1 = planning.seasonal_forecast_expansion(sites, "2027-01-10").collect()
    f2 = planning.seasonal_forecast_expansion(sites.repartition(5), "2027-01-10").collect()
    assert sorted(f1) == sorted(f2) and min(r.forecast for r in f1) >= 20000
    assert len(f1) == 399 * 10


def test_conform_schema_and_scan(spark, tmp_path):
    from capacity_kb.sources.conform import conform_schema, scan_table
    raw = spark.createDataFrame([("1", "2024-01-01", "5.5", "x"), ("oops", "not a date", "NaN", "y")],
                                "week string, day string, ratio string, extra string")
    schema = T.StructType([T.StructField("week", T.IntegerType()), T.StructField("day", T.DateType()),
                           T.StructField("ratio", T.DoubleType()), T.StructField("missing", T.StringType())])
    rows = conform_schema(raw, schema).collect()
    assert rows[0] == (1, D(2024, 1, 1), 5.5, None) and rows[1] == (None, None, None, None)
    raw.write.parquet(str(tmp_path / "t"))
    top = scan_table(spark, str(tmp_path / "t"), ["week", "extra"], ["extra"], 1).collect()
    assert [tuple(r) for r in top] == [("1", "x")]
