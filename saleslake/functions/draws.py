"""Seeded pseudo-random draws that do not depend on partitioning.

Each draw is a hash of the seed, a purpose label and the row's identity, so
the same seed gives the same rows at any parallelism and on any rerun.  The
draws use ``xxhash64``, which runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, purpose: str, *identity: Column) -> Column:
    """A uniform double in [0, 1) determined by seed, purpose and identity."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *identity)
    # Keep 53 bits so the value is exactly representable as a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def bernoulli(p: float, seed: int, purpose: str, *identity: Column) -> Column:
    """True with probability ``p``."""
    return uniform(seed, purpose, *identity) < F.lit(float(p))


def choice(options: list, seed: int, purpose: str, *identity: Column) -> Column:
    """One of ``options`` with equal probability."""
    idx = F.floor(uniform(seed, purpose, *identity) * F.lit(len(options))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)


def uniform_int(lo: int, hi: int, seed: int, purpose: str, *identity: Column) -> Column:
    """A uniform integer in [lo, hi]."""
    span = hi - lo + 1
    return (F.floor(uniform(seed, purpose, *identity) * F.lit(span)) + F.lit(lo)).cast("int")
