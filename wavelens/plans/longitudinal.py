"""Jobs over the rotating panel: linked interviews, moves between kinds of work, and estimates for the
whole population from the survey's expansion weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.operators.linkage import link_mistyped
from wavelens.operators.panel import linked_interviews, person_interviews
from wavelens.operators.population import passes_all
from wavelens.plans.population import SPEC, tables, validated, written
from wavelens.session import job_path
from wavelens.sources.tables import write_parquet

NOT_EMPLOYED = "not_employed"
WHOLE = "TOTAL"


def link_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each person's job and salary in one wave beside those in the next.

    Persons whose rows of one wave contradict each other get no link from or to it; those rows are
    written to ``out/conflicts`` for investigation, the links to ``out/links``.
    """
    out = out or job_path(spark, "link_panel", data_dir)
    rows = written(spark, validated(spark, data_dir), "link_panel", data_dir, "validated")
    interviews = person_interviews(rows)
    conflicts = interviews.where("conflict").select(*SPEC.key)
    write_parquet(rows.join(conflicts, list(SPEC.key), "left_semi"), f"{out}/conflicts")
    write_parquet(linked_interviews(interviews, tables(spark, data_dir).registry), f"{out}/links")
    return spark.read.parquet(f"{out}/links")


def labour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons who move between each two kinds of work, or in and out of work, from wave to wave.

    ``share`` is their part of all linked persons who started from the same state.
    """
    def state(when: str):
        working = F.col(f"employed_{when}") == 1
        return F.when(working, F.col(f"job_category_{when}")).otherwise(NOT_EMPLOYED).alias(f"state_{when}")

    flows = (link_panel(spark, data_dir).groupBy("period_from", "period_to", state("from"), state("to"))
             .agg(F.count("*").alias("persons")))
    start = Window.partitionBy("period_from", "state_from")
    return (flows.withColumn("share", F.col("persons") / F.sum("persons").over(start))
            .orderBy("period_from", "state_from", "state_to"))


def population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted persons, employed, wage earners and their mean and median salary, per wave and domain.

    Weights are first added up per distinct salary; the median is read from their running sum.
    """
    earner = passes_all(SPEC.rules)
    weight = F.col("weight")
    by_salary = (validated(spark, data_dir).where("weight > 0")
                 .select("period", "domain", "weight", "employed", F.when(earner, F.col("salary")).alias("salary"))
                 .groupBy("period", "domain", "salary")
                 .agg(F.sum(weight).alias("persons"),
                      F.sum(F.when(F.col("employed") == 1, weight).otherwise(0.0)).alias("employed"))
                 .withColumn("domain", F.explode(F.array("domain", F.lit(WHOLE))))
                 .groupBy("period", "domain", "salary")
                 .agg(F.sum("persons").alias("persons"), F.sum("employed").alias("employed")))
    earners = F.when(F.col("salary").isNotNull(), F.col("persons")).otherwise(0.0)
    group = Window.partitionBy("period", "domain")
    up_to = group.orderBy("salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sums in another order differ in the last digits, so half the weight is met within rounding.
    reached = F.sum("earners").over(up_to) >= F.sum("earners").over(group) * (0.5 - 1e-12)
    return (by_salary.withColumn("earners", earners).withColumn("reached", reached)
            .groupBy("period", "domain")
            .agg(F.sum("persons").alias("persons"), F.sum("employed").alias("employed"),
                 F.sum("earners").alias("wage_earners"),
                 F.try_divide(F.sum(F.col("earners") * F.col("salary")), F.sum("earners")).alias("mean_salary"),
                 F.min(F.when(F.col("reached"), F.col("salary"))).alias("median_salary"))
            .orderBy("period", "domain"))


def relink_households(rows: DataFrame, earlier: DataFrame, out: str) -> DataFrame:
    """``rows`` of a new wave with the household number under which the person was interviewed ``earlier``.

    Some household numbers of the new wave have two neighbouring digits swapped.  Municipality, sex, education and age
    tell who is who.  ``linked_household_id`` is NULL for persons without an earlier interview.
    """
    write_parquet(rows.withColumn("row", F.monotonically_increasing_id()), f"{out}/new_rows")
    rows = rows.sparkSession.read.parquet(f"{out}/new_rows")
    links = link_mistyped(rows, earlier, "row", ("municipality", "sex", "education"), growing=("age",))
    return rows.join(links, "row", "left").drop("row")
