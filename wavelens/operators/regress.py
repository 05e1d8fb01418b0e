"""Salary regression: penalised linear models and random forests over shared encodings.

The category encoding is fitted once on the training rows; every configuration then fits only its
regressor on encoded (persisted) rows.  Forests see numbers in bins only, so they train on one row for
each combination of bins and categories that occurs: see :func:`alike_rows`.  A fitted configuration is
packaged as one PipelineModel (encoder stages + regressor) so it scores raw-typed rows and saves as a unit.
Validation metrics of all configurations come from one aggregate over their tagged predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.operators.diagnostics import regression_metrics
from wavelens.operators.features import encoder_columns, encoding_stages, fit_encoder

# Bins of a number, for the candidate splits of a forest.
FOREST_BINS = 32
# How many training rows an aggregated row stands for.
WEIGHT = "n_alike"


@dataclass(frozen=True)
class ModelConfig:
    name: str
    family: str  # 'linear' or 'forest'
    reg_param: float | None = None
    elastic_net_param: float | None = None
    num_trees: int | None = None
    max_depth: int | None = None

    def estimator(self, label: str, seed: int = 42):
        if self.family == "linear":
            return LinearRegression(
                featuresCol="features", labelCol=label, predictionCol="prediction",
                regParam=self.reg_param, elasticNetParam=self.elastic_net_param,
                standardization=True, fitIntercept=True, maxIter=500, tol=1e-10)
        return RandomForestRegressor(
            featuresCol="features", labelCol=label, predictionCol="prediction",
            numTrees=self.num_trees, maxDepth=self.max_depth, seed=seed, maxBins=FOREST_BINS, weightCol=WEIGHT,
            featureSubsetStrategy="onethird", subsamplingRate=1.0, bootstrap=True,
            minInstancesPerNode=1, impurity="variance", cacheNodeIds=True)


# The grids compared on validation rows, in tie-breaking order.
LINEAR_GRID = (
    ModelConfig("lr_ridge", "linear", reg_param=0.1, elastic_net_param=0.0),
    ModelConfig("lr_elasticnet", "linear", reg_param=0.1, elastic_net_param=0.5),
    ModelConfig("lr_lasso", "linear", reg_param=0.05, elastic_net_param=1.0),
)
FOREST_GRID = (
    ModelConfig("rf_50_8", "forest", num_trees=50, max_depth=8),
    ModelConfig("rf_100_10", "forest", num_trees=100, max_depth=10),
)
MODEL_GRID = LINEAR_GRID + FOREST_GRID


@dataclass
class FittedModels:
    """Fitted configurations sharing one encoder."""

    encoder: PipelineModel
    models: dict[str, PipelineModel] = field(default_factory=dict)
    configs: dict[str, ModelConfig] = field(default_factory=dict)


def alike_rows(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """One row for each combination of ``columns``, with its number of rows and their mean label.

    Counts and means are all that the splits and leaves of a regression tree depend on, since the spread
    inside a combination is the same on both sides of a split's gain.
    """
    return rows.groupBy(*columns).agg(F.avg(label).alias(label), F.count("*").cast("double").alias(WEIGHT))


def _row_input(train: DataFrame, encoder: PipelineModel, numeric: Sequence[str], categorical: Sequence[str],
               label: str) -> tuple[list, DataFrame]:
    """Encoder stages and every training row encoded, sorted by its predictors within each task."""
    rows = encoder.transform(train.sortWithinPartitions(*categorical, *numeric))
    return list(encoder.stages), rows.select("features", label)


def _forest_input(train: DataFrame, encoder: PipelineModel, numeric: Sequence[str], categorical: Sequence[str],
                  label: str) -> tuple[list, DataFrame]:
    """Encoder stages with binned numbers, and the encoded combinations of bins and categories.

    Their number is bounded by bins and categories, however many rows there are.  So a forest can remember
    each one's node in every tree from level to level.  A tree's bootstrap draws combinations with all their
    rows.  Neighbours in a task's sorted rows take the same way down every tree and add to the same sums,
    which stay in the processor's cache.
    """
    bins = [f"{c}__bin" for c in numeric]
    binning = QuantileDiscretizer(inputCols=list(numeric), outputCols=bins, numBuckets=FOREST_BINS).fit(train)
    stages = [binning, *encoder.stages[:-1], encoding_stages(bins, categorical)[-1]]
    tasks = train.sparkSession.sparkContext.defaultParallelism
    # The cast drops the bins' description as categories, by which a forest would split them in any order.
    binned = binning.transform(train).withColumns({b: F.col(b).cast("int") for b in bins})
    alike = (alike_rows(binned, [*categorical, *bins], label)
             .repartition(tasks).sortWithinPartitions(*categorical, *bins))
    return stages, PipelineModel(stages[1:]).transform(alike).select("features", label, WEIGHT)


def fit_configs(train: DataFrame, configs: Sequence[ModelConfig], numeric: Sequence[str],
                categorical: Sequence[str], label: str, seed: int = 42) -> FittedModels:
    """Fit the encoder once, then every configuration's regressor on the encoded rows of its kind.

    Rows of one kind are held at a time, so list configurations of a kind together: forests need the memory
    that linear models took.
    """
    encoder = fit_encoder(train, numeric, categorical)
    fitted, held, rows = FittedModels(encoder), None, None
    try:
        for cfg in configs:
            estimator = cfg.estimator(label, seed)
            prepare = _forest_input if isinstance(estimator, RandomForestRegressor) else _row_input
            if prepare is not held:
                if rows is not None:
                    rows.unpersist()
                stages, rows = prepare(train, encoder, numeric, categorical, label)
                held, rows = prepare, rows.persist()
            fitted.models[cfg.name] = PipelineModel(stages=[*stages, estimator.fit(rows)])
            fitted.configs[cfg.name] = cfg
        return fitted
    finally:
        if rows is not None:
            rows.unpersist()


def predict(model: PipelineModel, df: DataFrame, categorical: Sequence[str],
            column: str = "prediction") -> DataFrame:
    """Score rows (unseen categories encode as zeros), keeping only the input columns and the
    prediction."""
    bins = [c for stage in model.stages if isinstance(stage, Bucketizer) for c in stage.getOutputCols()]
    out = model.transform(df).drop("features", *encoder_columns(categorical), *bins)
    return out.withColumnRenamed("prediction", column) if column != "prediction" else out


def leaderboard(fitted: FittedModels, validation: DataFrame, categorical: Sequence[str],
                label: str) -> DataFrame:
    """One row per configuration: name, family, parameters and validation MAE, RMSE, R^2.

    Each model scores the validation rows; the tagged predictions are unioned and reduced by one
    grouped aggregate.
    """
    scored = None
    for name, model in fitted.models.items():
        p = predict(model, validation, categorical).select(F.lit(name).alias("config"), label, "prediction")
        scored = p if scored is None else scored.unionByName(p)
    metrics = regression_metrics(scored, label, "prediction", by=("config",))
    spark = validation.sparkSession
    params = spark.createDataFrame(
        [(c.name, c.family, c.reg_param, c.elastic_net_param, c.num_trees, c.max_depth, i)
         for i, c in enumerate(fitted.configs.values())],
        "config string, family string, reg_param double, elastic_net_param double, "
        "num_trees int, max_depth int, _order int")
    return (F.broadcast(params).join(metrics, "config")
            .orderBy("_order")
            .select("config", "family", "reg_param", "elastic_net_param", "num_trees", "max_depth",
                    "mae", "rmse", "r2", "_order"))


def select_best(board_rows) -> dict[str, str]:
    """Family -> configuration with the lowest RMSE, the earlier listed on a tie."""
    best: dict[str, tuple[float, int, str]] = {}
    for r in board_rows:
        key = (r["rmse"] if r["rmse"] is not None else float("inf"), r["_order"], r["config"])
        if r["family"] not in best or key < best[r["family"]]:
            best[r["family"]] = key
    return {family: v[2] for family, v in best.items()}


def save_model(model: PipelineModel, path: str) -> None:
    """Write a fitted pipeline, overwriting an earlier copy."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
