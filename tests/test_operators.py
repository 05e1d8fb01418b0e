"""Edge cases of the harmonisation, validation, rule and report operators on small hand-built
rows (made up for the tests)."""

import math
import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelens.functions.parse import normalize_code, parse_number, strip_space
from wavelens.operators import diagnostics, features, harmonize, population, quality, sampling, stats
from wavelens.operators.validate import derive_tenure, filled_codes, known_codes
from wavelens.sources.store import KEPT
from wavelens.spec import LABOUR_SURVEY


def test_parse_number_text(spark):
    df = spark.createDataFrame([("12",), ("1.5",), ("n/a",), ("",), ("NaN",), (" 3 ",), ("3,500",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"), T.StringType())).collect()]
    assert got == [12.0, 1.5, None, None, None, 3.0, None, None]


def test_parse_number_double_and_int(spark):
    df = spark.createDataFrame([(1.9,), (float("nan"),), (None,), (2.0,)], "v double")
    got = [r[0] for r in df.select(parse_number(F.col("v"), T.DoubleType(), "int")).collect()]
    assert got == [1, None, None, 2]


def test_normalize_code(spark):
    df = spark.createDataFrame([("1.0",), (" 2 ",), ("1.00",), ("nan",), ("None",), ("",), ("\t3.0 ",), ("01",)], "v string")
    got = [r[0] for r in df.select(normalize_code(F.col("v"), T.StringType())).collect()]
    assert got == ["1", "2", "1.00", None, None, None, "3", "01"]
    dd = spark.createDataFrame([(3.0,), (float("nan"),), (99.0,)], "v double")
    assert [r[0] for r in dd.select(normalize_code(F.col("v"), T.DoubleType())).collect()] == ["3", None, "99"]


def test_missing_columns_named_together(spark):
    df = spark.createDataFrame([("1", "2")], "p05d01 string, OTHER string")
    with pytest.raises(harmonize.MissingColumnsError) as err:
        harmonize.select_required(df, ["P05D01", "P02A03", "DOMINIO"])
    assert "P02A03" in str(err.value) and "DOMINIO" in str(err.value)
    assert harmonize.select_required(df, ["P05D01"]).columns == ["P05D01"]


def test_validation_and_tenure(spark):
    df = spark.createDataFrame([("0", "7", 2.0, 6.0), ("8", "", 2.0, None), (None, None, None, 1.0)],
                               "e string, j string, tenure_years double, tenure_months double")
    coded = filled_codes(known_codes(df, {"e": tuple("01234567")}, "X"), ["j"], "X")
    out = derive_tenure(coded).select("e", "j", "tenure").collect()
    assert [tuple(r) for r in out] == [("0", "7", 2.5), ("X", "X", None), ("X", "X", None)]


ROW = dict(salary=1000.0, age=30.0, tenure_years=1.0, tenure_months=0.0, weekly_hours=40.0,
           education="2", job_category="1", domain="1", employed=1, tenure=1.0)
SCHEMA = ("salary double, age double, tenure_years double, tenure_months double, weekly_hours double, "
          "education string, job_category string, domain string, employed int, tenure double")


def _rows(spark, changes):
    rows = []
    for ch in changes:
        r = dict(ROW, **ch)
        rows.append(tuple(r[k] for k in ROW))
    return spark.createDataFrame(rows, SCHEMA)


def test_rules_keep_and_drop(spark):
    keep = [dict(age=15.0), dict(weekly_hours=168.0), dict(tenure_months=11.0), dict(tenure_months=5.5),
            dict(tenure=30.0)]
    drop = [dict(age=14.0), dict(weekly_hours=0.0), dict(weekly_hours=169.0), dict(tenure_months=12.0),
            dict(salary=0.0), dict(salary=None), dict(job_category="5"), dict(employed=None)]
    assert population.filter_population(_rows(spark, keep)).count() == len(keep)
    assert population.filter_population(_rows(spark, drop)).count() == 0


def test_funnel_counts_first_failure_and_adds_up(spark):
    df = _rows(spark, [dict(employed=0, salary=0.0), dict(), dict(age=10.0), dict(weekly_hours=200.0)])
    funnel = {r["step"]: r for r in population.filter_funnel(df).collect()}
    assert funnel[1]["excluded"] == 1 and funnel[3]["excluded"] == 0
    assert sum(r["excluded"] for r in funnel.values()) + funnel[8]["n_final"] == funnel[8]["n_initial"] == 4
    assert funnel[8]["n_final"] == 1
    excluded = population.excluded_rows(df).groupBy("failed_step").count().collect()
    assert {r[0]: r[1] for r in excluded} == {1: 1, 4: 1, 8: 1}


def test_missingness_empty_and_nan(spark):
    empty = spark.createDataFrame([], "age double, education string")
    r = quality.missingness_report(empty, ["age", "education"], "X").collect()
    assert all(x["n_total"] == 0 and x["pct_missing"] is None for x in r)
    df = spark.createDataFrame([(float("nan"), "X"), (None, "a"), (1.0, None)], "age double, education string")
    got = {x["variable"]: x for x in quality.missingness_report(df, ["age", "education"], "X").collect()}
    assert got["age"]["n_missing"] == 2 and got["age"]["pct_missing"] == 66.67
    assert got["education"]["n_missing"] == 1 and got["education"]["n_sentinel"] == 1


def test_uniqueness_formulas(spark):
    schema = "period string, household_id long, person_id long, v string"
    df = spark.createDataFrame([("p", 1, 1, "A"), ("p", 1, 1, "A"), ("p", 1, 1, "B"), ("p", 1, 1, "C"),
                                ("p", 2, 1, "A"), ("q", 2, 1, "A"), ("p", 3, None, "A"), ("p", 3, None, "A")],
                               schema)
    r = quality.uniqueness_report(df, ["period", "household_id", "person_id"]).first()
    assert tuple(r) == (2, 6, 2, 2)
    assert r["rows_involved"] == r["duplicate_keys"] + r["exact_duplicates"] + r["conflicts"]
    assert quality.duplicate_rows(df, ["period", "household_id", "person_id"]).count() == 6
    none = spark.createDataFrame([("p", 1, 1, "A"), ("q", 1, 1, "A")], schema)
    assert tuple(quality.uniqueness_report(none, ["period", "household_id", "person_id"]).first()) == (0, 0, 0, 0)


def test_medians_are_observed(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4)], "g string, v double")
    for exact in (True, False):
        r = stats.median_by_group(df, "g", "v", exact=exact).first()
        assert (r["n"], r["median"], r["mean"]) == (4, 2.0, 2.5)


def test_sketched_quantiles_within_rank_error(spark):
    values = [float((i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    srt = sorted(values)
    for r in stats.numeric_summary(df, ["v"]).collect():
        for p, key in ((0.5, "median"), (0.25, "p25"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(p * len(srt))
            lo = sum(1 for x in srt if x < r[key]) + 1
            hi = sum(1 for x in srt if x <= r[key])
            assert lo - 0.001 * len(srt) - 1 <= target <= hi + 0.001 * len(srt) + 1


def test_correlation_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, b double, c double")
    r = {(x["x"], x["y"]): x["r"] for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "a")] == 1.0 and r[("a", "b")] is None and r[("b", "c")] is None
    assert r[("a", "c")] == pytest.approx(r[("c", "a")]) and 0.9 < r[("a", "c")] <= 1.0


def test_histogram_counts_every_row(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3, 10, 10)], "v double")
    h = stats.histogram(df, "v", bins=3).collect()
    assert [r["count"] for r in h] == [4, 0, 2] and h[0]["lower"] == 1.0 and h[2]["upper"] == 10.0
    same = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    assert [r["count"] for r in stats.histogram(same, "v", bins=4).collect()] == [2, 0, 0, 0]


def test_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 4.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = stats.density_curve(df, "v", points=5).collect()
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** -0.2
    for r in got:
        x = 1.0 + r["point"] * 6.0 / 4
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, rel=1e-9)


def test_bounded_sample_and_split_are_stable(spark):
    df = spark.createDataFrame([(i % 50, float(i % 7)) for i in range(300)], "k long, v double")
    small = sampling.bounded_sample(df, 1000)
    assert small.count() == 300
    a = sorted(tuple(r) for r in sampling.bounded_sample(df, 40).collect())
    b = sorted(tuple(r) for r in sampling.bounded_sample(df.repartition(7), 40).collect())
    assert a == b and len(a) == 40
    s1 = sampling.train_validation_split(df)
    s2 = sampling.train_validation_split(df.repartition(5))
    assert sorted(tuple(r) for r in s1.collect()) == sorted(tuple(r) for r in s2.collect())
    assert s1.count() == 300


def test_category_index_and_one_hot(spark):
    train = spark.createDataFrame([("b",), ("c",), ("c",), ("a",)], "x string")
    idx = {r["category"]: (r["n"], r["index"]) for r in features.category_index(train, ["x"]).collect()}
    assert idx == {"c": (2, 0), "a": (1, 1), "b": (1, 2), None: (0, 3)}
    train = train.withColumn("num", F.lit(1.0))
    enc = features.fit_encoder(train, ["num"], ["x"])
    apply = spark.createDataFrame([("c", 1.0), ("a", 1.0), ("b", 1.0), ("z", 1.0)], "x string, num double")
    from pyspark.ml.functions import vector_to_array
    got = [r[0] for r in enc.transform(apply).select(vector_to_array("features")).collect()]
    assert got == [[1.0, 1.0, 0.0, 0.0], [1.0, 0.0, 1.0, 0.0], [1.0, 0.0, 0.0, 1.0], [1.0, 0.0, 0.0, 0.0]]


def test_metrics_and_residuals(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "salary double, prediction double")
    m = diagnostics.regression_metrics(df).first()
    assert m["mae"] == pytest.approx(0.6667, abs=1e-4) and m["rmse"] == pytest.approx(0.8165, abs=1e-4)
    assert m["r2"] == pytest.approx(0.0, abs=1e-12)
    one = spark.createDataFrame([(10.0, 8.0)], "salary double, prediction double")
    assert diagnostics.add_residuals(one).first()["residual"] == 2.0


def test_tail_bias_threshold_is_exact(spark):
    df = spark.createDataFrame([(float(v), float(v) - 1) for v in range(1, 21)], "salary double, prediction double")
    r = diagnostics.tail_bias(diagnostics.add_residuals(df)).first()
    assert r["threshold"] == 19.0 and r["n_tail"] == 2 and r["mean_residual"] == 1.0


def test_sketched_households_within_two_percent(spark, sf001):
    from wavelens.plans import quality as jobs
    exact = {r["period"]: r["households"] for r in jobs.exact_distinct_households(spark, sf001).collect()}
    approx = {r["period"]: r["households"] for r in jobs.approx_distinct_households(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.02 * exact[p] for p in exact)


def test_long_identifiers_keep_every_digit(spark):
    df = spark.createDataFrame([("9007199254740993",), ("12.0",), ("1e3",), ("x",), (None,)], "id string")
    got = [r[0] for r in df.select(parse_number(F.col("id"), df.schema["id"].dataType, "bigint")).collect()]
    assert got == [9007199254740993, 12, 1000, None, None]


def test_residual_sample_does_not_depend_on_predictions(spark):
    from wavelens.operators.diagnostics import residual_sample

    rows = spark.range(200).selectExpr("id", "double(id) AS salary", "double(id) + 1 AS prediction")
    moved = rows.withColumn("prediction", F.col("prediction") + 1e-9)
    first, second = ({r.salary for r in residual_sample(x, 20).collect()} for x in (rows, moved))
    assert first == second and len(first) == 20


def test_edge_white_space_goes_in_linear_time(spark):
    inner = "a" + " " * 400_000 + "b"  # made up: a run of spaces that a search for trailing ones would read again and again
    rows = spark.createDataFrame([(f" \t\r\n{inner}\x0b\f ",), (" \n",), ("\u00a01 ",), (None,)], "x string").repartition(1)
    began = time.monotonic()
    assert {r[0] for r in rows.select(strip_space(F.col("x"))).collect()} == {inner, "", "\u00a01", None}
    assert time.monotonic() - began < 10


def test_code_generated_for_a_text_row_is_short_enough_to_compile(spark, tmp_path, capsys):
    names = ["source_file", *LABOUR_SURVEY.required_raw, *[raw for raw, _ in KEPT]]
    spark.range(1).select(*[F.col("id").cast("string").alias(name) for name in names]).write.parquet(f"{tmp_path}/raw")
    harmonize.harmonise_source(spark.read.parquet(f"{tmp_path}/raw"), LABOUR_SURVEY, extra=KEPT).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_odd_text_numbers_and_codes_are_parsed(spark):
    # Made-up raw values.
    values = ["1e999", "-1e999", " 7.0 ", "nan", "Infinity", "1d", "", None, "12345678901234567890", "2.5"]
    raw = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select("i", *[
        F.col("v").alias(name) for name in ("source_file", *LABOUR_SURVEY.required_raw)])
    rows = harmonize.harmonise_source(raw, LABOUR_SURVEY).select("salary", "employed", "education").collect()
    assert [tuple(r) for r in rows] == [
        (None, None, "1e999"), (None, None, "-1e999"), (7.0, 7, "7"), (None, None, None), (None, None, "Infinity"),
        (None, None, "1d"), (None, None, None), (None, None, None), (12345678901234567890.0, None, "12345678901234567890"),
        (2.5, 2, "2.5")]
