"""Ridge regression from sums of products, which can be added up and taken apart.

One pass over the rows gives the sums of every group: a wave, a fold, one sex.  Models for any union or
difference of groups and any choice of predictors then cost no further pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENALTY = 0.1
# A variance below this share of the mean square is rounding.
CONSTANT = 1e-12


@dataclass(frozen=True)
class Design:
    """The columns of the sums: a constant, the numbers, one slot per category, the label."""

    numeric: tuple[str, ...]
    slots: tuple[tuple[str, str], ...]

    @property
    def features(self) -> tuple[str, ...]:
        """Which predictor each feature belongs to."""
        return self.numeric + tuple(name for name, _ in self.slots)


@dataclass(frozen=True)
class Moments:
    """Sums, over some rows, of the products of every two columns of a design."""

    design: Design
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.design, self.sums + other.sums)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.design, self.sums - other.sums)

    @property
    def n(self) -> int:
        return round(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        """Means of the features, and of the label at the end."""
        return self.sums[0, 1:] / self.sums[0, 0]

    @property
    def label_variance(self) -> float:
        variance = self.sums[-1, -1] / self.n - self.means[-1] ** 2
        return variance if variance > CONSTANT * self.means[-1] ** 2 else 0.0

    def ridge(self, predictors: Sequence[str] | None = None, penalty: float = PENALTY) -> np.ndarray:
        """Intercept and coefficients, with 0 for constant features and predictors that are left out.

        The penalty of a feature is its variance times ``penalty`` over the label's deviation.
        """
        means = self.means
        covariance = self.sums[1:, 1:] / self.n - np.outer(means, means)
        spread = np.diag(covariance)[:-1]
        used = np.array([predictors is None or name in predictors for name in self.design.features])
        used &= spread > CONSTANT * np.diag(self.sums)[1:-1] / self.n
        coefficients = np.zeros(len(used))
        if self.label_variance and used.any():
            matrix = covariance[:-1, :-1][np.ix_(used, used)] + np.diag(spread[used]) * penalty / self.label_variance ** 0.5
            coefficients[used] = np.linalg.solve(matrix, covariance[:-1, -1][used])
        return np.concatenate([[means[-1] - coefficients @ means[:-1]], coefficients])


def group_moments(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                  by: Sequence[str] = ()) -> dict[tuple, Moments]:
    """The moments of each group of ``rows``; NULL categories have no slot.

    Rows are first added up per group and combination of categories.  Only those sums come to the
    driver, so ``by`` and the categories must have few values.
    """
    columns = [F.lit(1.0), *map(F.col, numeric), F.col(label)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cells = (rows.groupBy(*by, *categorical)
             .agg(*(F.sum(columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in pairs)).collect())
    design = Design(tuple(numeric), tuple((name, code) for name in categorical
                                          for code in sorted({c[name] for c in cells if c[name] is not None})))
    place = {slot: 1 + len(numeric) + k for k, slot in enumerate(design.slots)}
    size = 2 + len(numeric) + len(place)
    numbers = [*range(1 + len(numeric)), size - 1]
    found: dict[tuple, np.ndarray] = {}
    for cell in cells:
        sums = found.setdefault(tuple(cell[b] for b in by), np.zeros((size, size)))
        part = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            part[i, j] = part[j, i] = cell[f"s{i}_{j}"]
        slots = [place[name, cell[name]] for name in categorical if cell[name] is not None]
        sums[np.ix_(numbers, numbers)] += part
        sums[np.ix_(slots, numbers)] += part[0]
        sums[np.ix_(numbers, slots)] += part[:, :1]
        sums[np.ix_(slots, slots)] += part[0, 0]
    return {group: Moments(design, sums) for group, sums in found.items()}


def linear_prediction(design: Design, model: np.ndarray) -> Column:
    """The prediction of ``Moments.ridge``'s result; unknown categories add nothing."""
    terms = [F.lit(float(model[0]))]
    terms += [F.col(name) * F.lit(float(b)) for name, b in zip(design.numeric, model[1:], strict=False)]
    slots = dict(zip(design.slots, model[1 + len(design.numeric):], strict=True))
    for name in dict.fromkeys(name for name, _ in slots):
        codes = [(code, b) for (n, code), b in slots.items() if n == name]
        value = reduce(lambda case, item: case.when(F.col(name) == item[0], F.lit(float(item[1]))), codes[1:],
                       F.when(F.col(name) == codes[0][0], F.lit(float(codes[0][1]))))
        terms.append(value.otherwise(0.0))
    return reduce(add, terms)


def errors_of_models(rows: DataFrame, label: str, design: Design, models: Mapping[str, np.ndarray]) -> DataFrame:
    """``mae``, ``rmse`` and ``r2`` of many linear models over the same rows, in one pass.

    Each task multiplies batches of rows by the matrix of all models and gives one sum per model.
    """
    names, matrix = list(models), np.column_stack(list(models.values()))
    columns = [*design.numeric, *dict.fromkeys(name for name, _ in design.slots)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(names)))
        for batch in batches:
            data = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            known = [np.ones(batch.num_rows), *(data[c] for c in design.numeric), *(data[c] == code for c, code in design.slots)]
            errors = data[label][:, None] - np.column_stack(known).astype(float) @ matrix
            total += np.abs(errors).sum(axis=0), (errors * errors).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, total)], ["model", "absolute", "squared"])

    whole = F.broadcast(rows.agg(F.count("*").alias("n"), F.var_pop(label).alias("variance")))
    mean_square = F.col("squared") / F.col("n")
    return (rows.select(*columns, label).mapInArrow(sums, "model string, absolute double, squared double")
            .groupBy("model").agg(F.sum("absolute").alias("absolute"), F.sum("squared").alias("squared"))
            .crossJoin(whole).where("n > 0")
            .select("model", "n", (F.col("absolute") / F.col("n")).alias("mae"), F.sqrt(mean_square).alias("rmse"),
                    (1 - F.try_divide(mean_square, F.col("variance"))).alias("r2")))
