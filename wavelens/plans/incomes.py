"""Jobs on single salaries and household incomes: missing and unusual salaries, and inequality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.operators.donors import nearest_donor_values
from wavelens.operators.moments import Moments, group_moments, linear_prediction
from wavelens.operators.population import passes_all
from wavelens.operators.stats import ranked_values
from wavelens.plans.models import CATEGORIES, KEY, LABEL, NUMERIC
from wavelens.plans.population import HOLDOUT_PERIOD, SPEC, TRAIN_YEAR, population, validated
from wavelens.session import job_path
from wavelens.sources.tables import write_parquet

CALIBRATION_PERIOD = "2025T4"
# On each side of the range lies one in so many comparable salaries.
TAIL = 20


def impute_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All wage earners, those without a salary with that of the donor nearest in age.

    Donors are the population.  Recipients pass every other rule.  A donor works in the same wave and job category, and
    in the same domain and with the same education where there is such a donor.  Nothing stored is changed.
    """
    rows = validated(spark, data_dir)
    columns = (*KEY, "age", "education", "job_category", "domain", "salary")
    donors = rows.where(passes_all(SPEC.rules))
    salary_rule = next(r for r in SPEC.rules if r.name == "positive_salary")
    missing = ~F.coalesce(F.expr(salary_rule.predicate), F.lit(False))
    recipients = rows.where(missing & passes_all([r for r in SPEC.rules if r != salary_rule])).select(*columns)
    levels = [("period", "job_category", "domain", "education"), ("period", "job_category", "domain"), ("period", "job_category")]
    filled = nearest_donor_values(recipients, donors, "salary", "age", levels)
    own = {"imputed": F.lit(False), "level": F.lit(0), "age_gap": F.lit(None).cast("double")}
    return (donors.select(*columns).withColumns(own)
            .unionByName(filled.withColumnRenamed("gap", "age_gap").withColumn("imputed", F.lit(True))))


def flag_unusual_salaries(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each 2026T1 wage earner's range of usual salaries, and whether the salary lies below, in or above it.

    A ridge model of the waves before 2025T4 predicts 2025T4.  The errors there, cut at one in twenty on either
    side per education level, give the range around later predictions.  Levels with fewer than 19
    rows use the errors of all.  ``out/coverage`` has the share of salaries inside their range.
    """
    out = out or job_path(spark, "flag_unusual_salaries", data_dir)
    rows = population(spark, data_dir)
    before = rows.where((F.col("wave_year") == TRAIN_YEAR) & (F.col("period") < CALIBRATION_PERIOD))
    sums = group_moments(before, NUMERIC, CATEGORIES, LABEL, ("period",))
    prediction = F.lit(None).cast("double")
    if sums:
        whole = reduce(Moments.__add__, sums.values())
        prediction = linear_prediction(whole.design, whole.ridge())
    predicted = rows.where(F.col("period").isin(CALIBRATION_PERIOD, HOLDOUT_PERIOD)).withColumn("prediction", prediction)
    write_parquet(predicted.select(*KEY, "education", LABEL, "prediction"), f"{out}/predictions")
    predicted = spark.read.parquet(f"{out}/predictions")
    errors = (predicted.where(f"period = '{CALIBRATION_PERIOD}' AND prediction IS NOT NULL")
              .select(F.explode(F.array("education", F.lit(None))).alias("education"), (F.col(LABEL) - F.col("prediction")).alias("error")))
    # One row per education level and one for all rows.
    sizes = {r.education: r.n for r in errors.groupBy("education").agg(F.count("*").alias("n")).collect()}
    ranks = {level: ((n + 1) // TAIL, n + 1 - (n + 1) // TAIL) for level, n in sizes.items() if n >= TAIL - 1}
    found = ranked_values(errors, "education", "error", ranks)
    new = predicted.where(f"period = '{HOLDOUT_PERIOD}'")
    low, high = F.lit(None).cast("double"), F.lit(None).cast("double")
    if None in found:
        low, high = (F.lit(x) for x in found[None])
    for level, (a, b) in found.items():
        if level is not None:
            low, high = (F.when(F.col("education") == level, F.lit(x)).otherwise(y) for x, y in ((a, low), (b, high)))
    flagged = (new.withColumns({"lower": F.col("prediction") + low, "upper": F.col("prediction") + high})
               .withColumn("flag", F.when(F.col(LABEL) < F.col("lower"), "low").when(F.col(LABEL) > F.col("upper"), "high")
                           .when(F.col("lower").isNotNull(), "usual")))
    write_parquet(flagged.groupBy("education").agg(F.count("*").alias("n"), F.avg((F.col("flag") == "usual").cast("int")).alias("inside")),
                  f"{out}/coverage")
    return flagged


def household_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave, how unequally labour income per head is spread over households.

    Households are counted per income first; the running sums then cover different incomes only.
    """
    member = ["person_id", "employed", "salary"]
    earned = F.when((F.col("employed") == 1) & (F.col("salary") > 0), F.col("salary")).otherwise(0.0)
    incomes = (validated(spark, data_dir).where("household_id IS NOT NULL").select("period", "household_id", *member).distinct()
               .groupBy("period", "household_id").agg(F.count("*").alias("members"), (F.sum(earned) / F.count("*")).alias("income"))
               .groupBy("period", "income").agg(F.count("*").alias("n"), F.sum("members").alias("members")))
    wave = Window.partitionBy("period")
    up_to = F.sum("n").over(wave.orderBy("income").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n, income, households = F.col("n"), F.col("income"), F.col("households")
    ranked = incomes.withColumns({"up_to": up_to, "households": F.sum("n").over(wave)})
    # Differences to poorer households less those to richer ones, added up in order.
    differences = F.sum(n * income * (2 * F.col("up_to") - n - households))
    return (ranked.groupBy("period", "households")
            .agg(F.sum("members").alias("members"), F.sum(F.when(income == 0, n).otherwise(0)).alias("without"),
                 F.sum(n * income).alias("total"), F.min(F.when(2 * F.col("up_to") >= households, income)).alias("median_income"),
                 differences.alias("differences"))
            .select("period", "households", "members", (F.col("without") / households).alias("share_without_income"),
                    (F.col("total") / households).alias("mean_income"), "median_income",
                    F.try_divide(F.col("differences"), F.col("total") * households).alias("gini"))
            .orderBy("period"))
