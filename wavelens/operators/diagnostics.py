"""Error analysis of predictions: metrics, residuals, errors by group, tail bias and a bounded
residual sample for plots.  Every metric set is one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.quantiles import exact_quantile
from wavelens.operators.sampling import bounded_sample


def add_residuals(df: DataFrame, label: str = "salary", prediction: str = "prediction",
                  column: str = "residual") -> DataFrame:
    """Residual = actual - predicted; positive means the model under-predicted."""
    return df.withColumn(column, F.col(label) - F.col(prediction))


def regression_metrics(df: DataFrame, label: str = "salary", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - MSE / population variance of the label (NULL when 0)."""
    e = F.col(label) - F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(label))).alias("r2"))


def error_by_group(df: DataFrame, group: str, residual: str = "residual",
                   by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, mean absolute residual and mean residual; largest group first."""
    return (df.groupBy(*by, group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(residual)).alias("mae"),
                 F.avg(residual).alias("mean_error"))
            .orderBy(*by, F.col("n").desc(), F.col(group)))


def tail_bias(df: DataFrame, label: str = "salary", residual: str = "residual",
              p: float = 0.95) -> DataFrame:
    """Mean residual of rows whose label is at or above its exact p-quantile.

    The threshold is one aggregate read back as a scalar, then a filtered aggregate.
    """
    threshold = df.agg(exact_quantile(label, p).alias("t")).first()["t"]
    tail = df.filter(F.col(label) >= F.lit(threshold))
    return tail.agg(F.count(F.lit(1)).alias("n_tail"), F.avg(residual).alias("mean_residual")).select(
        F.lit(threshold).cast("double").alias("threshold"), "n_tail", "mean_residual")


def residual_sample(df: DataFrame, n: int = 5000, seed: int = 42, label: str = "salary",
                    prediction: str = "prediction") -> DataFrame:
    """A bounded seeded sample of (actual, predicted, residual) with plot limits spanning both.

    The limits are computed over the sample itself (at most ``n`` rows).  Which rows are taken does
    not depend on the predictions, whose last digits may differ between two fits.
    """
    given = [c for c in df.columns if c not in (prediction, "residual")]
    sample = bounded_sample(df, n, seed, by=given)
    everything = Window.partitionBy()
    return sample.select(
        label, prediction, (F.col(label) - F.col(prediction)).alias("residual"),
        F.least(F.min(label).over(everything), F.min(prediction).over(everything)).alias("axis_min"),
        F.greatest(F.max(label).over(everything), F.max(prediction).over(everything)).alias("axis_max"))
