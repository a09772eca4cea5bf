"""Capacity status, trend, band and tier rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Utilization above which a site-week is critical_overflow / overflow / high.
STATUS_THRESHOLDS = {"critical_overflow": 1.1, "overflow": 1.0, "high": 0.9}
# Relative week-over-week change beyond which volume is an increase / decrease.
TREND_THRESHOLD = 0.2
# Capacity bands of the network summary: over > 1.0, near in (0.9, 1.0], under < 0.7.
BAND_LIMITS = {"over": 1.0, "near_low": 0.9, "under": 0.7}
# Capacity tiers that are kept as typed; every other label counts as default.
KNOWN_TIERS = ("large", "medium")


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def status_of(utilization: Column | str, thresholds: dict | None = None) -> Column:
    t = {**STATUS_THRESHOLDS, **(thresholds or {})}
    u = _c(utilization)
    return (F.when(u > F.lit(float(t["critical_overflow"])), "critical_overflow")
            .when(u > F.lit(float(t["overflow"])), "overflow")
            .when(u > F.lit(float(t["high"])), "high")
            .when(u.isNotNull(), "normal"))


def trend_of(change_pct: Column | str, threshold: float = TREND_THRESHOLD) -> Column:
    c = _c(change_pct)
    return (F.when(c > F.lit(float(threshold)), "increase")
            .when(c < F.lit(-float(threshold)), "decrease")
            .when(c.isNotNull(), "stable"))


def band_of(utilization: Column | str, limits: dict | None = None) -> Column:
    b = {**BAND_LIMITS, **(limits or {})}
    u = _c(utilization)
    return (F.when(u > F.lit(float(b["over"])), "over")
            .when(u > F.lit(float(b["near_low"])), "near")
            .when(u < F.lit(float(b["under"])), "under"))


def normalized_tier(tier: Column | str) -> Column:
    t = F.lower(F.trim(_c(tier)))
    return F.when(t.isin(*KNOWN_TIERS), t).otherwise(F.lit("default"))


def trimmed_name(name: Column | str) -> Column:
    """Site name without surrounding white space; inner text kept as stored."""
    return F.regexp_replace(_c(name), r"^\s+|\s+$", "")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
