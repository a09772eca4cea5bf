"""Reproducible pseudo-random draws keyed by (seed, purpose, key).

``rand(seed)`` depends on partitioning, so draws are derived from an MD5
digest of the seed, a purpose label and the row key instead: the same
inputs give the same value on any cluster and in any row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2 ** 32)


def uniform(seed: int, purpose: str, *key: Column) -> Column:
    """A draw in the open interval (0, 1) from the first 32 bits of an MD5 digest."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in key])
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(_TWO_32)


def uniform_int(lo: int, hi: int, u: Column) -> Column:
    """Integer uniform on [lo, hi] inclusive from a (0, 1) draw."""
    return (F.lit(lo) + F.floor(u * F.lit(float(hi - lo + 1)))).cast("long")


def normal(seed: int, purpose: str, *key: Column, mean: float = 0.0, stddev: float = 1.0) -> Column:
    """Normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + ":u1", *key)
    u2 = uniform(seed, purpose + ":u2", *key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(stddev) * z
