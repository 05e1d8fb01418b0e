"""Quantile expressions.

``exact_quantile`` is the discrete quantile: the smallest observed value v such that at least
ceil(p * n) of the group's values are <= v (for 1, 2, 3, 4 the median is 2).  Spark evaluates it
as a partial aggregate whose buffer holds one counter per distinct value, so a hot group costs
memory in proportion to its distinct values, not its rows.

``approx_quantile`` is the Greenwald-Khanna sketch behind ``percentile_approx``: the answer is an
observed value whose rank is within n / accuracy of the exact rank, with a buffer of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_quantile(column: str, p: float) -> Column:
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def approx_quantile(column: str, p: float | Sequence[float], accuracy: int = 10000) -> Column:
    if isinstance(p, (list, tuple)):
        return F.percentile_approx(F.col(column), F.array(*[F.lit(float(x)) for x in p]), accuracy)
    return F.percentile_approx(F.col(column), float(p), accuracy)


def quantiles(column: str, probs: Sequence[float], exact: bool, accuracy: int = 1000) -> list[Column]:
    """One quantile Column per probability, exact or sketched."""
    if exact:
        return [exact_quantile(column, p) for p in probs]
    sketch = approx_quantile(column, list(probs), accuracy)
    return [sketch[i] for i in range(len(probs))]
