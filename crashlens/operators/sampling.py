"""Sampling whole groups.

A group (a crash, say) is chosen or not by a seeded hash of its key, so the
choice is a row filter: every row of a chosen group is kept, no shuffle or
join is needed to keep groups whole, and the same seed gives the same sample
on any cluster and any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 40


def group_chosen(key: str | list[str], fraction: float, seed: int) -> Column:
    """True for the keys chosen with probability ``fraction`` under ``seed``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    keys = [key] if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(_BUCKETS))
    return bucket < F.lit(int(round(fraction * _BUCKETS)))


def sample_groups(df: DataFrame, key: str | list[str], fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """Every row of each group chosen independently with probability ``fraction``."""
    return df.where(group_chosen(key, fraction, seed))
