"""Filling missing values with those of the most similar rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_donor_values(recipients: DataFrame, donors: DataFrame, value: str, distance: str,
                         levels: Sequence[Sequence[str]]) -> DataFrame:
    """Recipients with ``value`` taken from the donor nearest in ``distance``, its ``gap`` and its ``level``.

    ``levels`` lists the columns on which a donor must agree, the strictest first; a looser level counts only
    where the ones before have no donor.  Without any, the value is NULL and the level one more than the last.
    Donors are reduced to one for each distance before they meet recipients, so a cell holds no more
    entries than there are different distances, whatever the number of donors.
    """
    found = recipients
    for number, keys in enumerate(levels, 1):
        # One value per distance, then one row per cell.
        cells = (donors.groupBy(*keys, distance).agg(F.min(value).alias("given"))
                 .groupBy(*(F.col(k).alias(f"_{k}") for k in keys))
                 .agg(F.collect_list(F.struct(F.col(distance).alias("at"), "given")).alias(f"_cell{number}")))
        same = [found[k].eqNullSafe(cells[f"_{k}"]) for k in keys]
        found = found.join(cells, same, "left").drop(*(f"_{k}" for k in keys))
    numbers = range(1, len(levels) + 1)
    level = F.coalesce(*(F.when(F.col(f"_cell{i}").isNotNull(), F.lit(i)) for i in numbers), F.lit(len(levels) + 1))
    cell = F.coalesce(*(F.col(f"_cell{i}") for i in numbers))
    nearest = F.array_min(F.transform(cell, lambda d: F.struct(F.abs(d["at"] - F.col(distance)).alias("gap"), d["given"].alias("given"))))
    return (found.withColumns({"level": level, "_nearest": nearest}).drop(*(f"_cell{i}" for i in numbers))
            .withColumns({value: F.col("_nearest.given"), "gap": F.col("_nearest.gap")}).drop("_nearest"))
