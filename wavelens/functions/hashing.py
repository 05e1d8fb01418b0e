"""Seeded row hashes for reproducible samples and splits.

A sample or split that depends only on a hash of the row's own values gives the same rows for
the same input whatever the partitioning, and needs no count pass or driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(columns: Sequence[str], seed: int) -> Column:
    """64-bit hash of the seed and the listed columns (NULLs included)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def unit_interval(columns: Sequence[str], seed: int) -> Column:
    """A deterministic pseudo-uniform value in [0, 1) per row."""
    return F.pmod(seeded_hash(columns, seed), F.lit(1 << 30)).cast("double") / float(1 << 30)
