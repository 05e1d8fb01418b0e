"""Token totals of a corpus for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.llm.encoding import default_tokenizer, word_encoder


def encoded_lengths(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row ``n_tokens`` per row of ``docs``; a null or blank text has 0 tokens."""
    path = tokenizer or default_tokenizer()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path).encode
        for batch in batches:
            counts = [len(encode(t.as_py())) // 4 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text)).mapInArrow(lengths, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Exact histogram of ``n_tokens`` with what each length would give as a context limit.

    One row per length that occurs: ``n_docs`` of that length; ``docs_within`` and ``share_within``,
    the documents that fit whole (so the quantile of any share is the first length reaching it);
    ``docs_over``, those that are cut; ``total_tokens`` of the corpus; ``kept_tokens``, what is left
    when every document is truncated at that length, and ``lost_tokens``.  Between two lengths that
    occur, ``kept_tokens`` grows by ``docs_over`` per token, so the table answers every limit.
    An empty corpus gives no rows.

    Documents are counted per length before anything is brought together: the sums run over as
    many rows as there are different lengths, whatever the size of the corpus.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (counts
            .select("n_tokens", "n_docs",
                    F.sum("n_docs").over(up_to).alias("docs_within"),
                    F.sum("n_docs").over(every).alias("docs"),
                    F.sum(tokens).over(up_to).alias("tokens_within"),
                    F.sum(tokens).over(every).alias("total_tokens"))
            .withColumn("docs_over", F.col("docs") - F.col("docs_within"))
            .withColumn("kept_tokens", F.col("tokens_within") + F.col("docs_over") * F.col("n_tokens"))
            .select("n_tokens", "n_docs", "docs_within",
                    (F.col("docs_within") / F.col("docs")).alias("share_within"),
                    "docs_over", "total_tokens", "kept_tokens",
                    (F.col("total_tokens") - F.col("kept_tokens")).alias("lost_tokens")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length histogram of all documents under the word tokenizer."""
    return length_histogram(encoded_lengths(spark.read.parquet(f"{data_dir}/documents.parquet")))
