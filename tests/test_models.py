"""Models checked against independent computations: closed-form ridge, a coordinate-descent
elastic net, brute-force silhouettes, and the laws k-means and forests must satisfy."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from wavelens.operators import features, regress, segment
from wavelens.plans import models
from wavelens.plans.population import holdout_population, train_population


@pytest.fixture(scope="module")
def design(spark, sf001):
    train = train_population(spark, sf001)
    holdout = holdout_population(spark, sf001)
    enc = features.fit_encoder(train, models.NUMERIC, models.CATEGORIES)

    def matrix(df):
        rows = enc.transform(df).select(vector_to_array("features").alias("f"), "salary").collect()
        return np.array([r["f"] for r in rows]), np.array([r["salary"] for r in rows])
    return matrix(train), matrix(holdout)


def test_ridge_solves_scaled_normal_equations(spark, sf001, design):
    (x, y), (xh, _) = design
    mx, my, sy = x.mean(axis=0), y.mean(), y.std()
    s = np.cov(x, rowvar=False, bias=True)
    c = ((x - mx) * (y - my)[:, None]).mean(axis=0)
    live = np.diag(s) > 1e-12
    b = np.zeros(x.shape[1])
    sub = s[np.ix_(live, live)]
    b[live] = np.linalg.solve(sub + (0.1 / sy) * np.diag(np.diag(sub)), c[live])
    want = my - b @ mx + xh @ b
    got = np.array([r["prediction"] for r in models.ridge_regression(spark, sf001).collect()])
    assert np.allclose(np.sort(got), np.sort(want), rtol=1e-6, atol=1e-6)


def _elastic_net(x, y, lam, alpha, iters=20000):
    sd = x.std(axis=0)
    live = sd > 1e-12
    z = (x[:, live] - x[:, live].mean(axis=0)) / sd[live]
    my, sy = y.mean(), y.std()
    w = (y - my) / sy
    l1, l2 = lam / sy * alpha, lam / sy * (1 - alpha)
    g = np.zeros(z.shape[1])
    r = w.copy()
    n = len(w)
    for _ in range(iters):
        delta = 0.0
        for j in range(z.shape[1]):
            rho = z[:, j] @ r / n + g[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (1.0 + l2)
            if new != g[j]:
                r -= z[:, j] * (new - g[j])
                delta = max(delta, abs(new - g[j]))
                g[j] = new
        if delta < 1e-13:
            break
    mean, scale = x[:, live].mean(axis=0), sd[live]
    return lambda xh: my + sy * (((xh[:, live] - mean) / scale) @ g)


@pytest.mark.parametrize("job,lam,alpha", [("elastic_net_regression", 0.1, 0.5), ("lasso_regression", 0.05, 1.0)])
def test_penalised_fits_reach_the_minimiser(spark, sf001, design, job, lam, alpha):
    (x, y), (xh, _) = design
    want = _elastic_net(x, y, lam, alpha)(xh)
    got = np.array([r["prediction"] for r in getattr(models, job)(spark, sf001).collect()])
    assert np.max(np.abs(np.sort(got) - np.sort(want))) < 1e-3 * y.std()


def test_forest_predicts_inside_training_range(spark, sf001):
    train = train_population(spark, sf001)
    lo, hi = train.agg(F.min("salary"), F.max("salary")).first()
    small = regress.ModelConfig("rf_small", "forest", num_trees=10, max_depth=5)
    fitted = regress.fit_configs(train, [small], models.NUMERIC, models.CATEGORIES, "salary")
    preds = regress.predict(fitted.models["rf_small"], holdout_population(spark, sf001), models.CATEGORIES)
    p_lo, p_hi, n = preds.agg(F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert lo <= p_lo and p_hi <= hi and n == holdout_population(spark, sf001).count()


def _brute_silhouette(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_closed_form_matches_pairs(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(4, 1, (25, 2)), [[10.0, 10.0]]])
    labels = np.array(["a"] * 30 + ["b"] * 25 + ["c"])
    df = spark.createDataFrame([(str(lab), float(p[0]), float(p[1])) for lab, p in zip(labels, x)],
                               "c string, x double, y double")
    got = segment.silhouette(df, ["x", "y"], "c").first()
    assert got["silhouette"] == pytest.approx(_brute_silhouette(x, labels), rel=1e-9)
    assert got["n_clusters"] == 3 and got["n"] == 56
    one = segment.silhouette(df.filter("c = 'a'"), ["x", "y"], "c").first()
    assert one["silhouette"] is None


def test_silhouette_computes_each_distance_once(spark):
    """Distances repeated in one expression make code that the JVM does not compile."""
    rows = spark.range(100).selectExpr("id % 5 AS c", "rand(1) AS x", "rand(2) AS y")
    plan = segment.silhouette(rows, ["x", "y"], "c")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("* 2.0") == 5


def test_kmeans_recovers_blobs_and_sweep_peaks(spark):
    rng = np.random.default_rng(3)
    centres = [(0, 0), (10, 0), (0, 10)]
    pts = [(float(cx + rng.normal(0, 0.5)), float(cy + rng.normal(0, 0.5)), i)
           for i, (cx, cy) in enumerate(centres) for _ in range(40)]
    df = spark.createDataFrame(pts, "x double, y double, blob int").cache()
    scores, _ = segment.sweep_k(df, ["x", "y"], [2, 3, 4, 5])
    best = max(scores.collect(), key=lambda r: r["silhouette"])
    assert best["k"] == 3
    model = segment.fit_kmeans(df, ["x", "y"], 3)
    labelled = segment.assign_clusters(df, ["x", "y"], model)
    pairs = labelled.groupBy("blob").agg(F.countDistinct("cluster").alias("c")).collect()
    assert all(r["c"] == 1 for r in pairs)
    df.unpersist()


def test_kmeans_segments_laws(spark, sf001):
    seg = models.kmeans_segments(spark, sf001)
    rows = seg.collect()
    x = np.array([[r["age"], r["tenure"], r["weekly_hours"]] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    lab = np.array([r["cluster"] for r in rows])
    assert set(lab) == {0, 1, 2}
    means = np.array([z[lab == k].mean(axis=0) for k in range(3)])
    assert list(np.argsort(means[:, 0])) == [0, 1, 2]
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), lab]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    profile = models.cluster_profile(spark, sf001).collect()
    assert sum(r["n"] for r in profile) == len(rows)


def test_regressors_get_rows_sorted_by_predictors(spark):
    class Keeps:
        name = "keeps"

        def estimator(self, label, seed):
            return self

        def fit(self, rows):
            self.labels = [r.y for r in rows.collect()]
            return self

    rows = [("a", 2.0, 4.0), ("b", 1.0, 5.0), ("a", 1.0, 2.0), ("b", 3.0, 7.0), ("a", 1.5, 3.0), ("a", 0.0, 1.0), ("b", 2.0, 6.0)]
    config = Keeps()
    regress.fit_configs(spark.createDataFrame(rows, "kind string, x double, y double").coalesce(1), [config], ["x"], ["kind"], "y")
    assert config.labels == sorted(config.labels) and len(config.labels) == len(rows)


def test_forests_train_on_one_row_for_each_combination_of_bins(spark, monkeypatch):
    """Copies of the rows change weights, not the number of rows that trees are grown on, nor what they predict."""
    seen = []
    fit = regress.RandomForestRegressor.fit

    def counted(self, rows):
        seen.append((rows.count(), rows.agg(F.sum(regress.WEIGHT)).first()[0]))
        return fit(self, rows)

    monkeypatch.setattr(regress.RandomForestRegressor, "fit", counted)
    rows = spark.createDataFrame([(kind, float(x), float(10 * (x > 20) + 5 * (kind == "b") + copy))
                                  for kind in "ab" for x in range(40) for copy in (0, 2)], "kind string, x double, y double")
    config = regress.ModelConfig("small", "forest", num_trees=30, max_depth=4)
    for times in (1, 20):
        many = rows.crossJoin(spark.range(times)).drop("id")
        model = regress.fit_configs(many, [config], ["x"], ["kind"], "y").models["small"]
        errors = regress.predict(model, rows, ["kind"]).agg(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0]
        assert errors < 3
    assert seen[0][0] == seen[1][0] <= 2 * regress.FOREST_BINS
    assert [weight for _, weight in seen] == [160, 3200]


def test_forests_split_bins_in_order(spark):
    """Bins are numbers to a forest: as categories they would be put together in any order."""
    rows = spark.createDataFrame([("a", float(x), float(x % 7)) for x in range(60)], "kind string, x double, y double")
    config = regress.ModelConfig("small", "forest", num_trees=5, max_depth=4)
    forest = regress.fit_configs(rows, [config], ["x"], ["kind"], "y").models["small"].stages[-1]
    assert " in {" not in forest.toDebugString.replace("in {0.0}", "").replace("in {1.0}", "")


def test_forests_remember_nodes_and_grow_the_same_trees(spark):
    rows = spark.range(300).selectExpr("id % 17 AS a", "id % 5 AS b", "pow(id % 23, 2) AS salary", f"1.0D + id % 3 AS {regress.WEIGHT}")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    estimator = regress.ModelConfig("small", "forest", num_trees=4, max_depth=5).estimator("salary")
    assert estimator.getCacheNodeIds()
    remembered, searched = estimator.fit(rows), estimator.copy({estimator.cacheNodeIds: False}).fit(rows)
    assert [t.toDebugString.split("\n", 1)[1] for t in remembered.trees] == [t.toDebugString.split("\n", 1)[1] for t in searched.trees]


def test_rows_of_linear_models_are_let_go_before_forests_grow(spark, monkeypatch):
    held = []
    fit = regress.RandomForestRegressor.fit

    def counted(self, rows):
        held.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return fit(self, rows)

    monkeypatch.setattr(regress.RandomForestRegressor, "fit", counted)
    rows = spark.createDataFrame([("ab"[x % 2], float(x), float(x % 7)) for x in range(60)], "kind string, x double, y double")
    forest = regress.ModelConfig("small", "forest", num_trees=2, max_depth=2)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    fitted = regress.fit_configs(rows, [regress.LINEAR_GRID[0], forest], ["x"], ["kind"], "y")
    assert list(fitted.models) == ["lr_ridge", "small"] and held == [before]
