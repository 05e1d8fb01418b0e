"""Seeded, partition-independent samples and splits.

Both depend only on a hash of the seed and the row's own values, so the same input gives the
same rows however it is partitioned, with no count pass.  The bounded sample is a distributed
top-k: every task keeps its n smallest hashes and one merge picks the final n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.functions.hashing import seeded_hash, unit_interval


def bounded_sample(df: DataFrame, n: int = 5000, seed: int = 42,
                   by: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) input rows; all of them when there are at most n.

    Rows are ranked by a seeded hash of their values, or of the columns ``by`` alone, ties broken on
    the values themselves, so no row is taken more often than it occurs.
    """
    cols = by or df.columns
    return (df.orderBy(seeded_hash(cols, seed), *[F.col(c).asc_nulls_first() for c in cols])
            .limit(n))


# Copies of one row that are numbered in one array.
COPIES_TOGETHER = 10_000


def train_validation_split(df: DataFrame, validation_share: float = 0.2, seed: int = 42,
                           column: str = "split") -> DataFrame:
    """Tag each row 'train' or 'validation' by a seeded hash threshold on its values.

    Equal rows are counted and numbered, and the number goes into the hash: a row that makes up a third of
    the table is dealt to both sides like any others.
    """
    names = df.columns
    copies = df.groupBy(*names).agg(F.count("*").alias("_copies"))
    blocks = copies.withColumn("_block", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {COPIES_TOGETHER})")))
    rows = blocks.withColumn("_copy", F.explode(F.expr(
        f"sequence(_block * {COPIES_TOGETHER}, least(_copies, (_block + 1) * {COPIES_TOGETHER}) - 1)")))
    u = unit_interval([*names, "_copy"], seed)
    return rows.select(*names, F.when(u < validation_share, "validation").otherwise("train").alias(column))
