"""Feature encoding: category indexes by training frequency, one-hot blocks and z-scores.

Encoders are fitted once on training rows and reused for every model and every later wave.
Unseen or NULL categories fall into one extra index whose one-hot slot is dropped, so they
encode as all zeros and scoring a new wave never fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, each category's row count and index (falling count, ties by category), plus
    a NULL row per column for the slot of unseen values.  The window runs over the aggregated
    categories only."""
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("category"))
                      for c in columns])
    counts = (df.select(F.inline(pairs)).filter(F.col("category").isNotNull())
              .groupBy("variable", "category").agg(F.count(F.lit(1)).alias("n")))
    by_var = Window.partitionBy("variable")
    ranked = counts.withColumn(
        "index", (F.row_number().over(by_var.orderBy(F.col("n").desc(), F.col("category"))) - 1).cast("int"))
    unseen = (ranked.groupBy("variable")
              .agg(F.lit(None).cast("string").alias("category"), F.lit(0).cast("bigint").alias("n"),
                   F.count(F.lit(1)).cast("int").alias("index")))
    return ranked.unionByName(unseen).orderBy("variable", "index")


def encoding_stages(numeric: Sequence[str], categorical: Sequence[str], output: str = "features"):
    """Indexer, one-hot encoder and assembler packing numbers then one block per category."""
    idx = [f"{c}__idx" for c in categorical]
    hot = [f"{c}__hot" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        # The indexer already maps unseen values to its extra last index; dropping the last
        # slot encodes them as all zeros.
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True),
        VectorAssembler(inputCols=list(numeric) + hot, outputCol=output, handleInvalid="error"),
    ]


def fit_encoder(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                output: str = "features"):
    """Fit the encoding stages on training rows; returns a PipelineModel."""
    return Pipeline(stages=encoding_stages(numeric, categorical, output)).fit(train)


def encoder_columns(categorical: Sequence[str]) -> list[str]:
    """Intermediate columns the encoder adds besides its output."""
    return [f"{c}__idx" for c in categorical] + [f"{c}__hot" for c in categorical]


def scales(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column, from one small aggregate."""
    found = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (found[f"m{i}"], found[f"s{i}"]) for i, c in enumerate(columns)}


def standardize(df: DataFrame, columns: Sequence[str], prefix: str = "z_",
                by: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Add z-scores (x - mean) / sample std; NULL where the std is 0.

    Means and deviations are those of all rows, or ``by``, the ``scales`` of other ones.
    """
    by = by or scales(df, columns)
    return df.withColumns({f"{prefix}{c}": (F.col(c) - F.lit(by[c][0])) / F.lit(by[c][1]) if by[c][1]
                           else F.lit(None).cast("double") for c in columns})
