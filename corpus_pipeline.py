"""Turns raw documents into packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept, and its result is written before the
next one starts, so a failed stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm import decontamination, packing, simhash, surrogates, toxicity
from wavelens.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, does not reject.

    Repeated rows share their text's fate; a null text counts as an empty one.
    """
    model = toxicity.train(toxicity.training_rows(spark, sf_dir))
    return docs.where(toxicity.toxicity(F.col("text"), model, spark) < toxicity.THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, with its smallest id; rows without an id stay.

    An id can stand for several texts, so rows are told apart by id and text.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", digest.alias("digest")))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), "key")
    surplus = groups.where("doc_id != component_id").select("doc_id.*").distinct()
    kept = (docs.where("doc_id IS NOT NULL").select(F.struct("*").alias("doc"), "doc_id", digest.alias("digest"))
            .join(surplus, ["doc_id", "digest"], "left_anti").dropDuplicates(["doc_id", "digest"]))
    return kept.select("doc.*").unionByName(docs.where("doc_id IS NULL"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out; those that have no other words go.

    Null and empty texts have no passages and stay, as do repeated rows.
    """
    held = docs.select(F.struct("*").alias("doc"), "text")
    marked = decontamination.mark_benchmark(held, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    kept = marked.where("size(marks.items) = 0 OR marks.n_words > aggregate("
                        "arrays_zip(marks.starts, marks.ends), 0L, (n, s) -> n + s.ends - s.starts)")
    new = F.coalesce("marks.cleaned", "text")
    fields = {"text": new, "n_chars": F.length(new).cast("bigint")}
    return kept.select(*(fields.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, null texts and repeated rows included, with surrogates for personal data and secrets."""
    new = surrogates.replace_personal_data(docs, surrogates.session_key(spark))
    return new.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else new


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of at most 4096 tokens.

    ``ids`` holds a piece's token ids, four little-endian bytes each: those of one ``sequence_id``, joined by
    ``offset``, are what a model reads.  A null or empty text is a piece with the end token alone.  Only
    the lengths are dealt with while packing; the ids join at the end.
    """
    pieces = stored(packing.token_pieces(docs, with_ids=True).withColumn("piece", F.monotonically_increasing_id()))
    places = packing.pack_pieces(pieces.drop("ids"))
    return places.join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; returns one row per packed piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
