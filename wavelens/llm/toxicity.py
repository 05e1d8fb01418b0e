"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = (3, 4, 5, 6)
HASH_BITS = 18
SLOTS = len(ORDERS) << HASH_BITS
THRESHOLD = 0.3


def gram_slots(text: str | None) -> list[np.ndarray]:
    """Hash slots of the text's byte n-grams, repeats included, one array per order.

    Letters are lower-cased and white space is one space, also before and after the text, so that
    n-grams see where words begin and end.
    """
    words = (text or "").lower().split()
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found, h = [], np.zeros(len(letters), np.uint32)
    for n in range(1, min(max(ORDERS), len(letters)) + 1):
        h = h[:len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1:]
        if n in ORDERS:
            slot = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
            found.append(slot.astype(np.int64) + (ORDERS.index(n) << HASH_BITS))
    return found


def _present(slots: list[np.ndarray], seen: np.ndarray) -> np.ndarray:
    for s in slots:
        seen[s] = True
    present = np.flatnonzero(seen)
    seen[present] = False
    return present


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per n-gram slot (0 for those not chosen) and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; an n-gram counts once however often it occurs."""
        held = [s[self.weights[s] != 0] for s in gram_slots(text)]
        total = self.intercept + sum(float(self.weights[np.unique(s)].sum()) for s in held)
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(texts: DataFrame, text: str = "text", label: str = "toxic", features: int = 1000,
          min_docs: int = 5) -> ToxicityModel:
    """Fits the classifier on labelled texts (``label`` 0 or 1; rows with a null label are left out).

    Per n-gram, the texts of each label that hold it are counted; the ratio of the smoothed logs
    scales the n-gram's feature.  The ``features`` n-grams whose counts depart most
    from the labels' shares enter a logistic regression.  If one label is missing, every text
    scores as the other, and as 0 without labelled rows.
    """
    sample = (texts.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
              .where("label IN (0, 1)").repartition(4))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = np.zeros(SLOTS, bool), np.zeros((2, SLOTS), np.int32)
        for batch in batches:
            for value, kind in zip(batch.column(0), batch.column(1), strict=True):
                held[kind.as_py(), _present(gram_slots(value.as_py()), seen)] += 1
        slots = np.flatnonzero(held.any(axis=0))
        for at in range(0, len(slots), 65_536):
            some = slots[at:at + 65_536]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), *(pa.array(x[some].astype(np.int64)) for x in held)], ["slot", "clean", "toxic"])

    rows = sample.groupBy("label").count().collect()
    clean, toxic = (sum(r["count"] for r in rows if r.label == kind) for kind in (0, 1))
    if not clean or not toxic:
        return ToxicityModel(np.zeros(SLOTS, np.float32), 500.0 if toxic else -500.0)
    share = toxic / (clean + toxic)
    docs = F.col("clean") + F.col("toxic")
    departure = (F.abs(F.col("toxic") - docs * share)
                 / F.sqrt(docs * share * (1 - docs / (clean + toxic + 1)) + 1e-9))
    best = (sample.mapInArrow(count, "slot bigint, clean bigint, toxic bigint")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(docs >= min(min_docs, clean, toxic))
            .orderBy(departure.desc(), "slot").limit(features).toPandas().sort_values("slot"))
    chosen = best["slot"].to_numpy()
    ratio = (np.log((best["toxic"].to_numpy() + 1) / (toxic + 2))
             - np.log((best["clean"].to_numpy() + 1) / (clean + 2)))

    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))

    @F.udf(VectorUDT())
    def scaled(value: str | None):
        at = np.unique(np.concatenate([place[s] for s in gram_slots(value)] or [[-1]]).astype(int))
        at = at[at >= 0]
        return Vectors.sparse(len(chosen), at, ratio[at])

    rows_in = sample.select("label", scaled("text").alias("features")).persist()
    fitted = LogisticRegression(regParam=1e-3, maxIter=40, standardization=False).fit(rows_in)
    rows_in.unpersist()
    weights = np.zeros(SLOTS, np.float32)
    weights[chosen] = fitted.coefficients.toArray() * ratio
    return ToxicityModel(weights, float(fitted.intercept))


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The model's score of a text column; a null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(model)  # a fixed number of slots

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def training_rows(spark: SparkSession, data_dir: str, max_rows: int = 20_000) -> DataFrame:
    """Labelled documents of the training folds: crc32 of the id as text is not 2 modulo 4.

    Of more than ``max_rows`` labels, those whose ids have the smallest hashes are taken, the same
    ones each time.  They are few enough to be sent to the documents, whose texts stay in place.
    """
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic IS NOT NULL")
              .where(~_held_out()).groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return docs.join(F.broadcast(labels), "doc_id")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model that never saw the held-out fold's labels."""
    model = train(training_rows(spark, data_dir))
    return (spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                    toxicity(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
