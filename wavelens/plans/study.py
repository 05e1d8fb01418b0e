"""The whole study in one run: from raw files to the errors on the later wave, in stored stages.

Each stage reads what earlier ones stored.  A ledger records the finished stages, so a run that stopped
goes on with the first one missing, even where the raw files are gone by then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators import diagnostics, sampling
from wavelens.plans import describe, models
from wavelens.plans.population import HOLDOUT_PERIOD, SPEC, TRAIN_YEAR, prepare_population
from wavelens.session import job_path
from wavelens.sources.tables import write_parquet

MEAN = "mean"


class Study:
    """One run's stages and tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        write_parquet(rows, f"{self.folder}/{name}")
        return self.table(name)

    def finished(self) -> set[str]:
        """Stages in the ledger; it holds one row for each."""
        try:
            return {r.stage for r in self.table("ledger").collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()

    def stage(self, name: str, work: Callable[[], object]) -> None:
        """Runs ``work`` unless an earlier run finished it.  Stages overwrite what they left half done."""
        if name not in self.finished():
            work()
            entry = self.spark.range(1).select(F.lit(name).alias("stage"), F.current_timestamp().alias("finished_at"))
            entry.write.mode("append").parquet(f"{self.folder}/ledger")


def _train_models(study: Study) -> None:
    split = sampling.train_validation_split(study.table(f"populations/population_{TRAIN_YEAR}"), 0.2, SPEC.seed)
    study.store(models.train_models(study.store(split, "split"), f"{study.folder}/salary"), "leaderboard")


def _evaluate(study: Study) -> None:
    """Scores validation and holdout rows with the saved models and with the mean of the train rows."""
    split, columns = study.table("split"), SPEC.prepared_columns
    rows = (split.where("split = 'validation'").select(F.lit("validation").alias("source_file"),
                                                       *[c for c in columns if c != "source_file"])
            .unionByName(study.table(f"populations/population_{HOLDOUT_PERIOD}").withColumn("source_file", F.lit("holdout"))))
    train = split.where("split = 'train'").agg(F.avg(models.LABEL).alias("mean"), F.count("*").alias("n")).first()
    mean = rows.withColumns({"model": F.lit(MEAN), "prediction": F.lit(train.mean).cast("double")})
    scored = models.model_predictions(rows, f"{study.folder}/salary/models")
    predictions = study.store(scored.unionByName(diagnostics.add_residuals(mean, models.LABEL))
                              .withColumnRenamed("source_file", "evaluation"), "predictions")
    study.store(models.error_by_groupings(predictions.where(f"evaluation = 'holdout' AND model != '{MEAN}'")), "error_by_group")
    chosen = F.broadcast(study.table("leaderboard").where("selected").select(F.col("family").alias("model"), "config"))
    metrics = diagnostics.regression_metrics(predictions, models.LABEL, by=("evaluation", "model"))
    study.store(metrics.join(chosen, "model", "left")
                .select("evaluation", "model", "config", F.lit(train.n).cast("bigint").alias("n_train"), "n", "mae", "rmse", "r2"),
                "evaluation")


def run_study(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Errors of the mean and of each family's selected model, on validation rows and on the later wave.

    Writes everything under ``out``; called again with the same folder it goes on where it stopped.  There:
    ``populations`` with the audits before filtering, ``description``, ``segments``, ``split``, the saved
    models in ``salary/models``, ``leaderboard``, ``predictions``, ``error_by_group`` and ``evaluation``.
    """
    study = Study(spark, out or job_path(spark, "run_study", data_dir))
    population = f"populations/population_{TRAIN_YEAR}"
    study.stage("populations", lambda: prepare_population(spark, data_dir, f"{study.folder}/populations"))
    study.stage("description", lambda: describe.describe_rows(study.table(population), f"{study.folder}/description"))
    study.stage("segments", lambda: models.segment_report(study.table(population), f"{study.folder}/segments"))
    study.stage("models", lambda: _train_models(study))
    study.stage("evaluation", lambda: _evaluate(study))
    return study.table("evaluation").orderBy(F.col("evaluation").desc(), F.col("model").desc())
