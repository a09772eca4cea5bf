"""Reports on overflow and on projections, worked out by hand on small tables made up here."""

import datetime as dt

import pytest

from capacity_kb.operators import facts, outlook, overflow
from capacity_kb.sources.tables import SCHEMAS

MONDAY = dt.date(2024, 1, 1)


def week(i):
    return MONDAY + dt.timedelta(days=7 * i)


def facts_of(spark, volumes, capacities, countries=None):
    """Facts from (site, week number, volume) and a capacity for each site."""
    sites = spark.createDataFrame([(s, f"S{s}", None, (countries or {}).get(s, "DE"), None) for s in capacities], SCHEMAS["sites"])
    caps = spark.createDataFrame([(s, c, None) for s, c in capacities.items()], SCHEMAS["capacities"])
    rows = spark.createDataFrame([(s, week(w), v) for s, w, v in volumes], "site_id long, week_start date, forecast long")
    return facts.capacity_features(rows, caps, sites), sites


def lines_of(spark, rows):
    """Lines from (site, day, units, supplier, loaded_at)."""
    return spark.createDataFrame([(i, s, d, u, None, p, at, "b", None) for i, (s, d, u, p, at) in enumerate(rows)], SCHEMAS["volume_lines"])


def test_relief_serves_the_largest_first_within_a_country(spark):
    # Excess of 50 and 30 meets room of 60 and 10; ties go to smaller ids; another country has no room, a third no excess.
    volumes = [(1, 0, 150), (2, 0, 130), (3, 0, 40), (4, 0, 10), (5, 0, 120), (6, 0, 1), (1, 1, 110), (2, 1, 110), (3, 1, 60), (7, 1, 60), (4, 1, 15)]
    f, sites = facts_of(spark, volumes, {1: 100, 2: 100, 3: 100, 4: 20, 5: 100, 6: 100, 7: 100}, {5: "FR", 6: "PL"})
    got = {(r.week_start, r.from_site_id, r.to_site_id): r.units for r in overflow.overflow_relief_plan(f, sites).collect()}
    assert got == {(week(0), 1, 3): 50, (week(0), 2, 3): 10, (week(0), 2, 4): 10, (week(0), 2, None): 10, (week(0), 5, None): 20,
                   (week(1), 1, 3): 10, (week(1), 2, 3): 10}


def test_drivers_compare_suppliers_with_the_previous_week_across_a_gap(spark):
    at = dt.datetime(2023, 12, 1)
    rows = [(1, week(0), 40, "A", at), (1, week(0), 30, "B", at), (1, week(3), 40, "A", at), (1, week(3), 50, "C", at),
            (1, week(3), 20, None, at), (1, week(3), 5, None, at), (2, week(3), 500, "A", at), (3, week(3), 9, "A", at)]
    caps = spark.createDataFrame([(1, 100, None), (2, 100, None), (3, 100, None)], SCHEMAS["capacities"])
    sites = spark.createDataFrame([], SCHEMAS["sites"])
    got = {tuple(r) for r in overflow.overflow_drivers(lines_of(spark, rows), caps, sites).collect()}
    assert got == {(1, week(3), "A", 40, 40, 0), (1, week(3), "B", 0, 30, -30), (1, week(3), "C", 50, 0, 50), (1, week(3), None, 25, 0, 25),
                   (2, week(3), "A", 500, 0, 500)}


def test_backlog_waits_for_room_also_in_weeks_without_volume(spark):
    volumes = [(1, 0, 150), (1, 1, 120), (1, 3, 60), (2, 0, 300), (2, 1, 10), (3, 0, 5)]
    f, _ = facts_of(spark, volumes, {1: 100, 2: 100, 3: 0})
    got = [tuple(r)[:3] + tuple(r)[4:] for r in overflow.overflow_backlog(f).orderBy("site_id", "week_start").collect()]
    assert got == [(1, week(0), 150, 100, 50, week(2)), (1, week(1), 120, 100, 70, week(2)), (1, week(2), 0, 70, 0, None), (1, week(3), 60, 60, 0, None),
                   (2, week(0), 300, 100, 200, None), (2, week(1), 10, 100, 110, None)]


def test_outlook_scales_known_volume_by_how_much_was_known_that_early(spark):
    as_of = week(10)
    noon = dt.timedelta(hours=12)
    midnight = lambda day: dt.datetime.combine(day, dt.time())
    rows = [(1, week(5), 60, "A", midnight(week(4)) - noon),   # known a week and a half day ahead
            (1, week(5), 40, "A", midnight(week(5)) - noon),   # known before its week, but not a week ahead
            (1, week(6), 100, "A", midnight(week(6)) + noon),  # late
            (1, week(10), 30, "A", midnight(week(9))), (1, week(11), 30, "A", midnight(week(9))),
            (1, week(11), 99, "A", midnight(as_of)),           # not loaded yet
            (2, week(11), 7, "A", midnight(week(9))), (3, week(11), 7, "A", midnight(week(9)))]
    caps = spark.createDataFrame([(1, 100, None), (2, 0, None)], SCHEMAS["capacities"])
    got = {(r.site_id, r.lead): tuple(r)[3:] for r in outlook.open_week_outlook(lines_of(spark, rows), caps, as_of).collect()}
    assert got == {(1, 0): (30, 0.5, 60.0, 100, 0.6, "normal"), (1, 1): (30, 0.3, 100.0, 100, 1.0, "high"), (2, 1): (7, None, None, 0, None, None)}
    assert outlook.open_week_outlook(lines_of(spark, rows).limit(0), caps).count() == 0


def test_backtest_sees_no_later_facts_and_skips_missing_weeks(spark):
    volumes = [(1, i, 50_000 + 37 * (i * i % 101)) for i in range(60) if i != 55]
    f, _ = facts_of(spark, volumes, {1: 100_000})
    known = outlook.past_projections(f.where(f.week_start <= week(56)), 3)
    later = [(s, i, v + (10_000 if i > 56 else 0)) for s, i, v in volumes]
    changed = outlook.past_projections(facts_of(spark, later, {1: 100_000})[0], 3)
    assert set(known.collect()) <= set(changed.collect())
    got = {r.h: r.n for r in outlook.forecast_backtest(f, 3).collect()}
    # Origins are weeks 51 to 59 without 55; a comparison needs the fact of exactly that week.
    weeks = [i for i in range(60) if i != 55]
    assert got == {h: sum(i + h in weeks for i in weeks[51:]) for h in (1, 2, 3)}


def test_risk_counts_past_errors_of_the_same_site_and_lead(spark, monkeypatch):
    errors = [(1, 1, 100.0, 95), (1, 1, 100.0, 105), (1, 1, 100.0, 120), (1, 1, 100.0, 130), (1, 2, 0.0, 999), (2, 1, 0.0, 999)]
    past = spark.createDataFrame([(*e, 0) for e in errors], "site_id long, h int, projection double, forecast long, last_known long")
    monkeypatch.setattr(outlook, "past_projections", lambda facts, horizon: past)
    f, _ = facts_of(spark, [(1, 0, 5)], {1: 100})
    coming = spark.createDataFrame([(1, week(1), 90, 100), (1, week(3), 90, 100), (2, week(1), 90, 0)], "site_id long, week_start date, forecast long, capacity long")
    got = {(r.site_id, r.h): tuple(r)[5:] for r in outlook.overflow_risk_next_weeks(coming, f).collect()}
    assert got == {(1, 1): (4, 0.5, pytest.approx(7.5)), (1, 3): (0, None, None), (2, 1): (1, None, None)}
