"""Modelling jobs: encodings, segmentation, salary regressions, model selection and the holdout
evaluation on the later wave.

Inputs of iterative fits are first written to the shared folder and read back, which cuts the
lineage to the raw files (a lost executor recomputes from the written table, not from the raw
files) and lets every fit re-scan cheap columnar data.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wavelens.functions.hashing import seeded_hash
from wavelens.functions.parse import normalize_code
from wavelens.operators import diagnostics, features, regress, sampling, segment
from wavelens.operators.moments import Moments, errors_of_models, group_moments, linear_prediction
from wavelens.operators.stats import quantile_table
from wavelens.plans.population import SPEC, holdout_population, population, train_population
from wavelens.session import job_path

KEY = ("period", "household_id", "person_id")
SEGMENT_FEATURES = ("age", "tenure", "weekly_hours")
SEGMENT_KS = (2, 3, 4, 5)
NUMERIC = SPEC.numeric_predictors
CATEGORIES = SPEC.categorical_predictors
LABEL = SPEC.target


def _written(spark: SparkSession, df: DataFrame, job: str, data_dir: str, name: str) -> DataFrame:
    path = f"{job_path(spark, job, data_dir)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sampling and encodings

def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of at most 5,000 rows of the 2025 population, for plotting."""
    return sampling.bounded_sample(train_population(spark, data_dir), 5000, SPEC.seed)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2025 population with each row tagged 'train' (80%) or 'validation' (20%)."""
    return sampling.train_validation_split(train_population(spark, data_dir), 0.2, SPEC.seed)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each education, job category and domain value by falling 2025 frequency."""
    return features.category_index(train_population(spark, data_dir), CATEGORIES)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2026T1 rows as model feature vectors, with encodings fitted on 2025."""
    encoder = features.fit_encoder(train_population(spark, data_dir), NUMERIC, CATEGORIES)
    return (encoder.transform(holdout_population(spark, data_dir))
            .select(*KEY, LABEL, vector_to_array("features").alias("features")))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of age, tenure and weekly hours over the 2025 population."""
    rows = _written(spark, train_population(spark, data_dir).select(*KEY, *SEGMENT_FEATURES),
                    "standardize_features", data_dir, "rows")
    z = features.standardize(rows, SEGMENT_FEATURES)
    return z.select(*KEY, *[f"z_{c}" for c in SEGMENT_FEATURES])


# ---------------------------------------------------------------- segmentation

def _scaled_rows(rows: DataFrame) -> DataFrame:
    """Rows complete in the segment features and salary, standardised over those rows."""
    cols = SEGMENT_FEATURES + (LABEL,)
    complete = rows.select(*KEY, *cols).na.drop(subset=list(cols))
    # A constant feature has no spread to scale by; as 0 it plays no part in distances.
    return features.standardize(complete, cols).na.fill(0.0, _z(cols))


def _segment_rows(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _written(spark, _scaled_rows(train_population(spark, data_dir)), job, data_dir, "segment_rows")


def _z(cols) -> list[str]:
    return [f"z_{c}" for c in cols]


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2025 wage earner's k-means segment (k = 3) of standardised age, tenure and hours,
    numbered by ascending mean standardised age."""
    rows = _segment_rows(spark, data_dir, "kmeans_segments")
    model = segment.fit_kmeans(rows, _z(SEGMENT_FEATURES), 3, SPEC.seed)
    labelled = segment.assign_clusters(rows, _z(SEGMENT_FEATURES), model)
    return labelled.select(*KEY, *SEGMENT_FEATURES, "cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean age, tenure and hours (original units) of the three segments."""
    return segment.cluster_profile(kmeans_segments(spark, data_dir), SEGMENT_FEATURES)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the 2025 population grouped by survey domain, in standardised space."""
    rows = _written(spark, train_population(spark, data_dir).select("domain", *SEGMENT_FEATURES),
                    "segment_silhouette", data_dir, "rows")
    z = features.standardize(rows, SEGMENT_FEATURES)
    return segment.silhouette(z, _z(SEGMENT_FEATURES), "domain")


def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the k-means segmentation of age, tenure and hours for k = 2..5."""
    rows = _segment_rows(spark, data_dir, "sweep_k")
    scores, _ = segment.sweep_k(rows, _z(SEGMENT_FEATURES), SEGMENT_KS, SPEC.seed)
    return scores.orderBy("k")


def _feature_set_scores(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Silhouettes per feature set and k, and the fitted models by (feature set, k)."""
    sets = {"without_salary": SEGMENT_FEATURES, "with_salary": SEGMENT_FEATURES + (LABEL,)}
    out, models = None, {}
    for name, cols in sets.items():
        scores, fitted = segment.sweep_k(rows, _z(cols), SEGMENT_KS, SPEC.seed)
        scores = scores.select(F.lit(name).alias("feature_set"), "k", "silhouette")
        out = scores if out is None else out.unionByName(scores)
        models |= {(name, k): model for k, model in fitted.items()}
    return out.orderBy(F.col("feature_set").desc(), "k"), models


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means silhouettes for k = 2..5 with and without salary among the features."""
    return _feature_set_scores(_segment_rows(spark, data_dir, "compare_feature_sets"))[0]


def segment_workers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The segmentation report: silhouettes per feature set and k, plus the k = 3 labels
    (without salary) and their profile, written beside it."""
    return segment_report(train_population(spark, data_dir), out or job_path(spark, "segment_workers", data_dir))


def segment_report(population: DataFrame, out: str) -> DataFrame:
    """Writes silhouettes, labels and profile of the segments of ``population`` under ``out``."""
    spark = population.sparkSession
    _scaled_rows(population).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    scores, fitted = _feature_set_scores(rows)
    labelled = segment.assign_clusters(rows, _z(SEGMENT_FEATURES), fitted["without_salary", 3]).select(
        *KEY, *SEGMENT_FEATURES, "cluster")
    labelled.write.mode("overwrite").parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    segment.cluster_profile(labels, SEGMENT_FEATURES).write.mode("overwrite").parquet(f"{out}/profile")
    scores.write.mode("overwrite").parquet(f"{out}/silhouettes")
    return spark.read.parquet(f"{out}/silhouettes").orderBy(F.col("feature_set").desc(), "k")


def segment_new_wave(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The 2026T1 wage earners labelled with the three segments found on 2025.

    The model of every k of the sweep is saved under ``out/<k>``; the one for k = 3 labels the new wave,
    scaled by the 2025 means and deviations.  Each row also gets its segment's centre in original units.
    """
    out = out or job_path(spark, "segment_new_wave", data_dir)
    rows = _segment_rows(spark, data_dir, "segment_new_wave")
    _, fitted = segment.sweep_k(rows, _z(SEGMENT_FEATURES), SEGMENT_KS, SPEC.seed)
    for k, model in fitted.items():
        model.write().overwrite().save(f"{out}/{k}")
    model = KMeansModel.load(f"{out}/3")
    scales = features.scales(rows, SEGMENT_FEATURES)
    new = features.standardize(holdout_population(spark, data_dir), SEGMENT_FEATURES, by=scales)
    labelled = segment.assign_clusters(new.na.fill(0.0, _z(SEGMENT_FEATURES)), _z(SEGMENT_FEATURES), model)
    centres = [centre for _, centre in segment.ordered_centres(model)]
    original = {f"centre_{c}": F.array(*[F.lit(scales[c][0] + (scales[c][1] or 0.0) * centre[i]) for centre in centres])
                [F.col("cluster")] for i, c in enumerate(SEGMENT_FEATURES)}
    return labelled.withColumns(original).select(*KEY, *SEGMENT_FEATURES, "cluster", *original)


# ---------------------------------------------------------------- regressions on all of 2025

def _full_fit_predictions(spark: SparkSession, data_dir: str, config: regress.ModelConfig) -> DataFrame:
    job = f"fit_{config.name}"
    train = _written(spark, train_population(spark, data_dir), job, data_dir, "train")
    fitted = regress.fit_configs(train, [config], NUMERIC, CATEGORIES, LABEL, SPEC.seed)
    return regress.predict(fitted.models[config.name], holdout_population(spark, data_dir), CATEGORIES)


def _keyed(pred: DataFrame) -> DataFrame:
    return pred.select(*KEY, LABEL, "prediction")


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 0.1) fitted on all 2025 wage earners, predicting every 2026T1 row."""
    return _keyed(_full_fit_predictions(spark, data_dir, regress.LINEAR_GRID[0]))


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (penalty 0.1, L1 share 0.5) fitted on 2025, predicting 2026T1."""
    return _keyed(_full_fit_predictions(spark, data_dir, regress.LINEAR_GRID[1]))


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (penalty 0.05) fitted on 2025, predicting 2026T1."""
    return _keyed(_full_fit_predictions(spark, data_dir, regress.LINEAR_GRID[2]))


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree, depth-10 random forest fitted on 2025, predicting 2026T1."""
    return _keyed(_full_fit_predictions(spark, data_dir, regress.FOREST_GRID[1]))


def _ridge_residuals(spark: SparkSession, data_dir: str, passes: int = 1) -> DataFrame:
    pred = diagnostics.add_residuals(_full_fit_predictions(spark, data_dir, regress.LINEAR_GRID[0]), LABEL)
    return _written(spark, pred, "ridge_residuals", data_dir, "predictions") if passes > 1 else pred


def ridge_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals (actual - predicted) of the ridge predictions for every 2026T1 row."""
    return _ridge_residuals(spark, data_dir).select(*KEY, LABEL, "prediction", "residual")


def ridge_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of the ridge predictions on the 2026T1 wave."""
    return diagnostics.regression_metrics(_ridge_residuals(spark, data_dir), LABEL)


def ridge_error_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge errors on 2026T1 per education level, largest group first."""
    return diagnostics.error_by_group(_ridge_residuals(spark, data_dir), "education")


def ridge_error_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge errors on 2026T1 per survey domain, largest group first."""
    return diagnostics.error_by_group(_ridge_residuals(spark, data_dir), "domain")


def tail_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ridge residual among 2026T1 earners at or above the 95th salary percentile."""
    return diagnostics.tail_bias(_ridge_residuals(spark, data_dir, passes=2), LABEL)


def residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bounded seeded sample of ridge (actual, predicted, residual) with plot limits."""
    return diagnostics.residual_sample(_ridge_residuals(spark, data_dir), 5000, SPEC.seed, LABEL)


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on 2026T1 of always predicting the mean 2025 salary."""
    mean = train_population(spark, data_dir).agg(F.avg(LABEL)).first()[0]
    pred = holdout_population(spark, data_dir).withColumn("prediction", F.lit(mean).cast("double"))
    return diagnostics.regression_metrics(pred, LABEL).select(
        F.lit(mean).cast("double").alias("mean_prediction"), "n", "mae", "rmse", "r2")


# ---------------------------------------------------------------- ridge on rows it has not seen

def _sums(rows: DataFrame, by: tuple[str, ...]) -> dict[tuple, Moments]:
    return group_moments(rows, NUMERIC, CATEGORIES, LABEL, by)


def cross_validate_by_household(spark: SparkSession, data_dir: str, out: str | None = None,
                                folds: int = 5) -> DataFrame:
    """Every 2025 salary predicted by a ridge model that saw no row of the same household.

    Households are dealt to folds by a seeded hash; rows without a number are one household.  A fold's
    model comes from the sums of all rows less its own.  Writes the predictions, and the errors per fold
    and over all rows (fold NULL) to ``out/metrics``.
    """
    out = out or job_path(spark, "cross_validate_by_household", data_dir)
    fold = F.pmod(seeded_hash(["household_id"], SPEC.seed), F.lit(folds)).cast("int")
    rows = train_population(spark, data_dir).withColumn("fold", fold)
    sums = _sums(rows, ("fold",))
    prediction = F.lit(None).cast("double")
    if len(sums) > 1:
        whole = reduce(Moments.__add__, sums.values())
        for (k,), own in sums.items():
            prediction = F.when(F.col("fold") == k, linear_prediction(own.design, (whole - own).ridge())).otherwise(prediction)
    (rows.select(*KEY, LABEL, "fold", prediction.alias("prediction"))
     .write.mode("overwrite").parquet(f"{out}/predictions"))
    predicted = spark.read.parquet(f"{out}/predictions")
    whole = diagnostics.regression_metrics(predicted, LABEL).withColumn("fold", F.lit(None).cast("int"))
    (diagnostics.regression_metrics(predicted, LABEL, by=("fold",)).unionByName(whole)
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    return predicted


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on each wave of a ridge model fitted on all earlier waves, whose sums are added up wave by wave."""
    when = ("wave_year", "wave_quarter", "period")
    rows = population(spark, data_dir)
    waves = sorted(_sums(rows, when).items())
    sizes, prediction, known = [], F.lit(None).cast("double"), None
    for (*_, period), sums in waves:
        if known:
            sizes.append((period, known.n))
            prediction = F.when(F.col("period") == period, linear_prediction(sums.design, known.ridge())).otherwise(prediction)
        known = known + sums if known else sums
    trained = spark.createDataFrame(sizes, "period string, n_train bigint")
    predicted = rows.withColumn("prediction", prediction).where("prediction IS NOT NULL")
    return (diagnostics.regression_metrics(predicted, LABEL, by=("period",)).join(F.broadcast(trained), "period")
            .select("period", "n_train", "n", "mae", "rmse", "r2").orderBy("period"))


def compare_predictor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on 2026T1 of the ridge model with every combination of the predictors.

    All models come from one set of sums over the 2025 rows and score the new wave in one pass.
    """
    predictors = NUMERIC + CATEGORIES
    sums = _sums(train_population(spark, data_dir), ()).get(())
    subsets = [c for k in range(1, len(predictors) + 1) for c in combinations(predictors, k)]
    models = {"+".join(c): sums.ridge(c) for c in subsets} if sums else {}
    schema = "predictors string, n_predictors int, mae double, rmse double, r2 double"
    if not models:
        return spark.createDataFrame([], schema)
    errors = errors_of_models(holdout_population(spark, data_dir), LABEL, sums.design, models)
    return (errors.select(F.col("model").alias("predictors"), F.size(F.split("model", r"\+")).alias("n_predictors"),
                          "mae", "rmse", "r2").orderBy("n_predictors", "predictors"))


def wage_gap_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wave's gap between the mean salaries of sex codes 1 and 2, and what each predictor explains of it.

    A predictor explains its difference in means times the coefficients of a ridge model of code 1.
    """
    sex = normalize_code(F.col("sex"), StringType())
    rows = (population(spark, data_dir, extra=(("P02A02", "sex"),)).withColumn("sex", sex).where("sex IN ('1', '2')"))
    sums = _sums(rows, ("period", "sex"))
    out = []
    for period in sorted({p for p, _ in sums}):
        first, second = sums.get((period, "1")), sums.get((period, "2"))
        if first and second:
            *features, gap = first.means - second.means
            parts = first.ridge()[1:] * features
            amounts = {name: sum(x for n, x in zip(first.design.features, parts, strict=True) if n == name)
                       for name in NUMERIC + CATEGORIES}
            amounts |= {"gap": gap, "unexplained": gap - sum(amounts.values())}
            out += [(period, name, float(amount)) for name, amount in amounts.items()]
    return spark.createDataFrame(out, "period string, component string, amount double").orderBy("period", "component")


# ---------------------------------------------------------------- model selection

def _selection(split: DataFrame):
    """Fits both grids on the train rows of a stored split and compares them on its validation rows."""
    train = split.filter(F.col("split") == "train")
    validation = split.filter(F.col("split") == "validation")
    fitted = regress.fit_configs(train, regress.MODEL_GRID, NUMERIC, CATEGORIES, LABEL, SPEC.seed)
    board = regress.leaderboard(fitted, validation, CATEGORIES, LABEL)
    rows = board.collect()
    best = regress.select_best(rows)
    return fitted, rows, best, train, validation


def _split(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _written(spark, train_validation_split(spark, data_dir), job, data_dir, "split")


_BOARD_SCHEMA = ("config string, family string, reg_param double, elastic_net_param double, "
                 "num_trees int, max_depth int, mae double, rmse double, r2 double")


def _board_frame(spark: SparkSession, rows, best=None) -> DataFrame:
    if best is None:
        data = [tuple(r[c] for c in ("config", "family", "reg_param", "elastic_net_param",
                                     "num_trees", "max_depth", "mae", "rmse", "r2")) for r in rows]
        return spark.createDataFrame(data, _BOARD_SCHEMA)
    chosen = set(best.values())
    data = [tuple(r[c] for c in ("config", "family", "reg_param", "elastic_net_param", "num_trees",
                                 "max_depth", "mae", "rmse", "r2")) + (r["config"] in chosen,) for r in rows]
    return spark.createDataFrame(data, _BOARD_SCHEMA + ", selected boolean")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of every configuration of the linear and forest grids."""
    _, rows, _, _, _ = _selection(_split(spark, data_dir, "model_leaderboard"))
    return _board_frame(spark, rows)


def _save_selected(fitted: regress.FittedModels, best: dict[str, str], models_dir: str) -> None:
    for family, config in best.items():
        regress.save_model(fitted.models[config], f"{models_dir}/{family}")


def select_best_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The lowest-RMSE configuration of each family (the earlier listed on a tie).

    The fitted winners are saved under ``out/models`` for the scoring jobs.
    """
    out = out or job_path(spark, "select_best_model", data_dir)
    fitted, rows, best, _, _ = _selection(_split(spark, data_dir, "select_best_model"))
    _save_selected(fitted, best, f"{out}/models")
    rmse = {r["config"]: r["rmse"] for r in rows}
    return spark.createDataFrame([(family, cfg, rmse[cfg]) for family, cfg in sorted(best.items(), reverse=True)],
                                 "family string, config string, rmse double")


def train_salary_models(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train both grids on the 80% split, score them on validation, save each family's winner.

    Writes the winners to ``out/models``, the folder that the scoring jobs take, and the mean-baseline
    validation metrics beside it; returns the leaderboard with the selected flag.
    """
    return train_models(_split(spark, data_dir, "train_salary_models"), out or job_path(spark, "train_salary_models", data_dir))


def train_models(split: DataFrame, out: str) -> DataFrame:
    """Trains on the train rows of a stored split, saves each family's winner and writes the mean's errors."""
    fitted, rows, best, train, validation = _selection(split)
    _save_selected(fitted, best, f"{out}/models")
    mean = train.agg(F.avg(LABEL)).first()[0]
    (diagnostics.regression_metrics(validation.withColumn("prediction", F.lit(mean).cast("double")), LABEL)
     .withColumn("mean_prediction", F.lit(mean).cast("double"))
     .write.mode("overwrite").parquet(f"{out}/mean_baseline"))
    return _board_frame(split.sparkSession, rows, best)


# ---------------------------------------------------------------- scoring with saved models

FAMILIES = ("linear", "forest")


# Scoring tasks for each task slot, so that slots which finish early take over work of slower ones.
TASKS_PER_SLOT = 4


def _spread(rows: DataFrame) -> DataFrame:
    """The same rows dealt evenly to tasks.

    A forest takes long for a row of a few stored bytes, so one file of a wave would keep a single task busy.
    """
    return rows.repartition(TASKS_PER_SLOT * rows.sparkSession.sparkContext.defaultParallelism)


def score_rows(rows: DataFrame, models_dir: str) -> DataFrame:
    """``rows`` with prediction_linear and prediction_forest of the models saved in ``models_dir``."""
    return _predicted(_spread(rows), models_dir)


def _predicted(rows: DataFrame, models_dir: str) -> DataFrame:
    for family in FAMILIES:
        rows = regress.predict(regress.load_model(f"{models_dir}/{family}"), rows, CATEGORIES,
                               f"prediction_{family}")
    return rows


def score_new_wave(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Score the 2026T1 wave with the saved models; nothing is trained."""
    return score_rows(holdout_population(spark, data_dir), models_dir).select(
        *KEY, LABEL, *[f"prediction_{family}" for family in FAMILIES])


def model_predictions(rows: DataFrame, models_dir: str) -> DataFrame:
    """Predictions and residuals of both saved models, one row per model and row of ``rows``."""
    scored = score_rows(rows, models_dir)
    by_model = F.array(*[F.struct(F.lit(family).alias("model"), F.col(f"prediction_{family}").alias("prediction"))
                         for family in FAMILIES])
    return diagnostics.add_residuals(scored.select(*SPEC.prepared_columns, F.inline(by_model)), LABEL)


def _compared(preds: DataFrame) -> DataFrame:
    return (diagnostics.regression_metrics(preds, LABEL, by=("model",))
            .select("model", "mae", "rmse", "r2").orderBy(F.col("model").desc()))


def holdout_comparison(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """MAE, RMSE and R^2 of both saved models on the 2026T1 wave."""
    return _compared(model_predictions(holdout_population(spark, data_dir), models_dir))


def error_by_groupings(preds: DataFrame) -> DataFrame:
    tagged = preds.select("model", "residual", F.inline(F.array(
        F.struct(F.lit("education").alias("grouping"), F.col("education").alias("group")),
        F.struct(F.lit("domain").alias("grouping"), F.col("domain").alias("group")))))
    return diagnostics.error_by_group(tagged, "group", by=("model", "grouping"))


def holdout_error_by_group(spark: SparkSession, data_dir: str, models_dir: str) -> DataFrame:
    """Errors of both saved models on 2026T1 by education and by domain."""
    return error_by_groupings(model_predictions(holdout_population(spark, data_dir), models_dir))


def evaluate_holdout(spark: SparkSession, data_dir: str, models_dir: str, out: str | None = None) -> DataFrame:
    """Score 2026T1 with both saved models and compare their errors.

    Also writes the errors by education and domain, the tail bias of each model, the holdout
    salary quantiles and a bounded residual sample beside the comparison.
    """
    out = out or job_path(spark, "evaluate_holdout", data_dir)
    preds = _written(spark, model_predictions(holdout_population(spark, data_dir), models_dir),
                     "evaluate_holdout", data_dir, "predictions")
    error_by_groupings(preds).write.mode("overwrite").parquet(f"{out}/error_by_group")
    for family in FAMILIES:
        mine = preds.filter(F.col("model") == family)
        diagnostics.tail_bias(mine, LABEL).write.mode("overwrite").parquet(f"{out}/tail_bias/{family}")
        diagnostics.residual_sample(mine, 5000, SPEC.seed, LABEL).write.mode("overwrite").parquet(
            f"{out}/residual_sample/{family}")
    quantile_table(preds.filter(F.col("model") == "linear"), LABEL, (0.25, 0.5, 0.75, 0.9, 0.95, 0.99),
                   exact=True).write.mode("overwrite").parquet(f"{out}/salary_quantiles")
    return _compared(preds)


def saved_model_roundtrip(spark: SparkSession, data_dir: str, models_dir: str, out: str | None = None) -> DataFrame:
    """Write a copy of each saved model, read it back and count the 2026T1 rows whose predictions differ."""
    out = out or job_path(spark, "saved_model_roundtrip", data_dir)
    for family in FAMILIES:
        regress.save_model(regress.load_model(f"{models_dir}/{family}"), f"{out}/{family}")
    scored = score_rows(holdout_population(spark, data_dir), models_dir)
    scored = _predicted(scored.withColumnsRenamed({f"prediction_{f}": f"first_{f}" for f in FAMILIES}), out)
    differs = F.array(*[F.struct(F.lit(f).alias("model"),
                                 (~F.col(f"first_{f}").eqNullSafe(F.col(f"prediction_{f}"))).alias("differs"))
                        for f in FAMILIES])
    return (scored.select(F.inline(differs)).groupBy("model")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("differs").alias("n_mismatch")))
