"""The toxicity classifier on rows made up for the test: held-out accuracy and odd texts."""

import random

from pyspark.sql import functions as F

from wavelens.llm.toxicity import toxicity, train


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("aeioutnrs", k=rng.randint(2, 8))) for _ in range(400)]

    def text(label):
        words = rng.choices(vocabulary, k=rng.randint(5, 200))
        if label:
            words.insert(rng.randrange(len(words)), rng.choice(["grumblefoot", "Snagwort", "blötterkopf!"]))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    schema = "doc_id int, text string, toxic int"
    model = train(spark.createDataFrame(rows[:600] + [(-1, None, 0), (-2, "x", None)], schema))
    held = spark.createDataFrame(rows[600:] + [(-1, None, 0), (-2, "", 0), (-3, "a" * 100_000, 0)], schema)
    scored = held.withColumn("score", toxicity(F.col("text"), model, spark)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_without_both_labels(spark):
    schema = "text string, toxic int"
    assert train(spark.createDataFrame([], schema)).score("anything") < 0.01
    assert train(spark.createDataFrame([("a b", 0)], schema)).score(None) < 0.01
    assert train(spark.createDataFrame([("a b", 1)], schema)).score("a b") > 0.99
