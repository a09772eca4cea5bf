"""Approximate and randomized queries against exact computations of the same inputs."""

import numpy as np
from pyspark.sql import functions as F

from capacity_kb.operators import analytics, lines, search
from capacity_kb.plans import jobs
from capacity_kb.sources import read_table
from tests.oracle import data_dir


def test_distinct_supplier_estimates_within_error(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        l = read_table(spark, root, "volume_lines")
        est = {r.site_id: (r.suppliers_estimate, r.lines) for r in lines.approx_distinct_suppliers(l).collect()}
        c = lines.clean_lines(l, ["supplier_ref"]).where(F.col("supplier_ref").isNotNull())
        exact = {r.site_id: (r.n, r.m) for r in c.groupBy("site_id")
                 .agg(F.count_distinct("supplier_ref").alias("n"), F.count(F.lit(1)).alias("m")).collect()}
        assert est.keys() == exact.keys()
        within = 0
        for s, (n, m) in exact.items():
            e, got_lines = est[s]
            assert got_lines == m
            assert abs(e - n) <= max(0.15 * n, 2)
            within += abs(e - n) <= 0.05 * n
        assert within >= 0.99 * len(exact)


def test_quantiles_are_actual_values_near_target_rank(spark):
    root = data_dir("sf0.01")
    f, dim = jobs._facts(spark, root), jobs._dimension(spark, root)
    got = analytics.approx_weekly_volume_quantiles(f, dim).collect()
    tiers = analytics.with_tier(f, dim).select("tier", "forecast").toPandas()
    for r in got:
        values = np.sort(tiers[tiers.tier == r.tier].forecast.to_numpy())
        n = len(values)
        assert r.site_weeks == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = np.nonzero(values == v)[0]
            assert ranks.size and np.min(np.abs(ranks + 1 - q * n)) <= 0.01 * n + 1
