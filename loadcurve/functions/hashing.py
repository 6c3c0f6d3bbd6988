"""Repeatable random draws keyed by data, not by partition.

``rand(seed)`` depends on how rows are split into partitions, so a rerun
after an executor loss or a repartition could draw differently. Instead a
draw is a 64-bit hash of (seed, purpose, keys) mapped to the open interval
(0, 1). Each use passes its own ``purpose`` so that, for example, the work
sample and the class balancing are independent draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed, purpose: str, *keys) -> Column:
    """A uniform draw in (0, 1), a pure function of seed, purpose and keys."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(seed_col, F.lit(purpose), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed, purpose: str, *keys) -> Column:
    """A standard normal draw by Box-Muller on two independent uniforms."""
    u1 = uniform(seed, purpose + ":1", *keys)
    u2 = uniform(seed, purpose + ":2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
