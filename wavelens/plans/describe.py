"""Descriptive jobs over the analytic population: summaries, quantiles, distributions, group
medians, correlations, histograms and density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.operators import stats
from wavelens.session import job_path
from wavelens.plans.population import (
    HOLDOUT_PERIOD, MUNICIPALITY, TRAIN_YEAR, population, tables, train_population, written)

NUMERIC = ("salary", "age", "tenure", "weekly_hours")
CATEGORIES = ("education", "job_category", "domain")
QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and sketched quantiles of the numeric variables (2025)."""
    return stats.numeric_summary(train_population(spark, data_dir), NUMERIC)


def wage_median_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage earners and their exact median monthly salary per wave."""
    return stats.median_by_period(population(spark, data_dir), "salary", exact=True)


def median_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median salary per 2025 wave."""
    return stats.median_by_period(train_population(spark, data_dir), "salary", exact=False)


def median_change_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-over-wave change of the exact median salary.

    The medians are one row per wave, so the ordering window runs over a handful of rows.
    """
    pop = population(spark, data_dir)
    medians = (pop.groupBy("period", "wave_year", "wave_quarter")
               .agg(F.count(F.lit(1)).alias("n"), stats.exact_quantile("salary", 0.5).alias("median")))
    w = Window.orderBy("wave_year", "wave_quarter", "period")
    prev = F.lag("median").over(w)
    return (medians.select("period", "n", "median", prev.alias("previous_median"),
                           (F.col("median") - prev).alias("change"), "wave_year", "wave_quarter")
            .orderBy("wave_year", "wave_quarter", "period").drop("wave_year", "wave_quarter"))


def wage_median_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median salary per municipality with its dictionary label.

    The hot municipality (about a tenth of rows) is pre-combined per task by the partial
    aggregate; the dictionary never grows and is broadcast.
    """
    pop = population(spark, data_dir, extra=MUNICIPALITY)
    labels = F.broadcast(
        tables(spark, data_dir, with_labels=True).labels
        .filter(F.col("variable") == "MUNICIPIO")
        .groupBy(F.col("code").alias("municipality")).agg(F.min("label").alias("label")))
    medians = pop.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("n"), stats.exact_quantile("salary", 0.5).alias("median"))
    return (medians.join(labels, "municipality", "left")
            .select("municipality", "label", "n", "median").orderBy("municipality"))


def _quantile_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    pop = population(spark, data_dir)
    label = (F.when(F.col("wave_year") == TRAIN_YEAR, "train_2025")
             .when(F.col("period") == HOLDOUT_PERIOD, "holdout_2026T1"))
    return pop.select(label.alias("population"), "salary").filter(F.col("population").isNotNull())


def salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched salary quantiles of the 2025 population and of the 2026T1 holdout."""
    return stats.quantile_table(_quantile_populations(spark, data_dir), "salary", QUANTILE_PROBS,
                                by="population").orderBy("population", "p")


def salary_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact (discrete) salary quantiles of the 2025 population and of the 2026T1 holdout."""
    return stats.quantile_table(_quantile_populations(spark, data_dir), "salary", QUANTILE_PROBS,
                                by="population", exact=True).orderBy("population", "p")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each education, job category and domain value in 2025."""
    return stats.category_distribution(train_population(spark, data_dir), CATEGORIES)


def _median_by(spark, data_dir, group: str, exact: bool) -> DataFrame:
    return stats.median_by_group(train_population(spark, data_dir), group, "salary", exact=exact)


def median_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median and mean salary per education level, highest median first."""
    return _median_by(spark, data_dir, "education", exact=False)


def median_by_education_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean salary per education level, highest median first."""
    return _median_by(spark, data_dir, "education", exact=True)


def median_by_job_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median and mean salary per job category, highest median first."""
    return _median_by(spark, data_dir, "job_category", exact=False)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among salary, age, tenure and weekly hours (listwise deletion)."""
    return stats.correlation_matrix(train_population(spark, data_dir), NUMERIC)


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary histogram over all 2025 rows, 50 equal-width bins."""
    salaries = written(spark, train_population(spark, data_dir).select("salary"), "salary_histogram", data_dir, "salaries")
    return stats.histogram(salaries, "salary", bins=50)


def log_salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary histogram with 50 bins of equal width in log10(salary)."""
    salaries = written(spark, train_population(spark, data_dir).select("salary"), "log_salary_histogram",
                       data_dir, "salaries")
    return stats.histogram(salaries, "salary", bins=50, log=True)


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the 2025 salaries on a 200-point grid."""
    salaries = written(spark, train_population(spark, data_dir).select("salary"), "salary_density", data_dir, "salaries")
    return stats.density_curve(salaries, "salary", points=200)


def describe_population(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The descriptive report of the 2025 population.

    The population is written once (cutting the lineage back to the raw files), then the
    category distributions, group and wave medians, correlation matrix, histogram and density
    are computed from it and written as small tables beside the numeric summary, which is
    returned.
    """
    out = out or job_path(spark, "describe_population", data_dir)
    train_population(spark, data_dir).write.mode("overwrite").parquet(f"{out}/population")
    return describe_rows(spark.read.parquet(f"{out}/population"), out)


def describe_rows(pop: DataFrame, out: str) -> DataFrame:
    """Writes every descriptive report of a stored population under ``out``; returns the numeric summary."""
    reports = {
        "category_distribution": stats.category_distribution(pop, CATEGORIES),
        "median_by_education": stats.median_by_group(pop, "education", "salary"),
        "median_by_job_category": stats.median_by_group(pop, "job_category", "salary"),
        "median_by_period": stats.median_by_period(pop, "salary"),
        "correlation_matrix": stats.correlation_matrix(pop, NUMERIC),
        "salary_histogram": stats.histogram(pop, "salary", bins=50),
        "salary_density": stats.density_curve(pop, "salary", points=200),
        "numeric_summary": stats.numeric_summary(pop, NUMERIC),
    }
    for name, report in reports.items():
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    return pop.sparkSession.read.parquet(f"{out}/numeric_summary")
