"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.storage import stored
from wavelens.llm.suffix_array import repeated_starts

LENGTH = 400
GRAM_STEPS = 5  # anchors are hashes of 2^5 bytes
# Context bytes sorted together in one suffix array; an anchor with more is split.
SORT_BYTES = 1 << 18
# Small anchors are sorted together up to this size, which fits a processor's cache.
TOGETHER_BYTES = 1 << 16


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(hash, first start, last start, place): the anchor of every string of ``length`` bytes.

    A string's anchor is its 32-byte piece with the smallest hash, the leftmost one of equals.  It
    depends on nothing but the string, so equal strings have equal anchors wherever they are.
    """
    n = len(text) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    h = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    for step in range(GRAM_STEPS):
        h = h[:-(1 << step)] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[1 << step:]
        h ^= h >> np.uint64(31)
    place = np.uint64((1 << 31) - 1)
    least = (h & ~place) | np.arange(len(h), dtype=np.uint64)
    window, span = length - (1 << GRAM_STEPS) + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[window - span:window - span + n])
    at = (least & place).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return h[at[first]], first, np.append(first[1:], n) - 1, at[first]


def _repeated_runs(length: int):
    """Task over rows (anchor, context, low, bytes) of different contexts, sorted by anchor: runs of starts
    whose strings occur more than once.  The bytes begin ``low`` after the context does."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sort(rows: list[tuple]) -> pa.RecordBatch:
            symbols = np.frombuffer(b"\0".join([row[3] for row in rows]) + b"\0", np.uint8).astype(np.int64) + 2
            sizes = np.array([len(row[3]) + 1 for row in rows])
            ends = np.cumsum(sizes)
            symbols[ends - 1] = 1
            inside = np.arange(len(symbols)) < np.repeat(ends - length, sizes)  # no string goes over a context's end
            repeated = np.concatenate([[False], repeated_starts(symbols, length) & inside, [False]])
            edges = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2)
            owner = np.searchsorted(ends, edges[:, 0], "right")
            edges += (np.array([row[2] for row in rows]) - ends + sizes)[owner, None]
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[i][1] for i in owner], pa.binary()), pa.array(edges[:, 0].copy(), pa.int64()),
                 pa.array(edges[:, 1].copy(), pa.int64())], ["context", "low", "high"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > TOGETHER_BYTES and row[0] != held[-1][0]:
                    yield sort(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield sort(held)

    return runs


def _split_contexts(length: int, width: int):
    """Task over rows (context, low, distance, bytes): every context cut by where the anchor lies in its strings.

    Strings of one part have their anchor within ``width`` places of each other, so all of them contain one long
    piece around it.  The part's key is that piece: equal strings meet again, and with fewer others than before.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            keys, digests, rows, lows, distances, parts = [], [], [], [], [], []
            for row, (low, distance, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                if distance is None:
                    distance = int(anchors(text, length)[3][0])
                end = len(text) - length + 1
                start = 0
                while start < end:  # distances fall from string to string
                    block = (distance - start) // width
                    stop = min(end, distance - block * width + 1)
                    anchor = distance - block * width
                    piece = text[anchor:anchor + length - width + 1]
                    part = text[start:stop + length - 1]
                    keys.append(digest(piece, seed=block))
                    digests.append(digest(part))
                    rows.append(row)
                    lows.append(low + start)
                    distances.append(distance - start)
                    parts.append(part)
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(digests, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(lows, pa.int64()), pa.array(distances, pa.int64()), pa.array(parts, pa.binary())],
                ["anchor", "part", "context", "low", "distance", "bytes"])

    return split


def _runs_of_contexts(differing: DataFrame, length: int) -> DataFrame:
    """Runs of repeated starts (context, low, high) among the different contexts of each anchor.

    ``differing`` has anchor, variants, context, low, distance and bytes.  Contexts of an anchor are sorted together.
    If they are too many for one task, as around a passage that many texts share, they are split into parts that
    have more than the anchor in common, again and again; parts that are equal take part once.  Parts of a single
    string are all equal, so this ends after a few rounds.
    """
    crowded = F.col("variants") > SORT_BYTES // (2 * length)  # no context is longer than two strings
    width = 1 << (length - 1).bit_length() - 1
    found = None
    while True:
        runs = (differing.where(~crowded).select("anchor", "context", "low", "bytes")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_repeated_runs(length), "context binary, low bigint, high bigint"))
        found = runs if found is None else found.unionByName(runs)
        rest = differing.where(crowded)
        if rest.isEmpty():
            return found
        parts = stored(rest.select("context", "low", "distance", "bytes").mapInArrow(
            _split_contexts(length, width),
            "anchor binary, part binary, context binary, low bigint, distance bigint, bytes binary"))
        different = stored(parts.groupBy("anchor", "part").agg(
            F.count("*").alias("n"), F.min(F.struct("context", "low", "distance", "bytes")).alias("first")))
        equal = parts.join(different.where("n > 1").select("anchor", "part"), ["anchor", "part"])
        found = found.unionByName(equal.select("context", "low", (F.col("low") + F.octet_length("bytes") - length + 1).alias("high")))
        several = different.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
        differing = stored(different.join(several, "anchor").select("anchor", "variants", "first.*"))
        width //= 2


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH,
                    column: str = "kept") -> DataFrame:
    """``docs`` with a struct ``column`` that tells what is left without repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere else too, in the same
    text or another; texts are UTF-8, null counts as empty, and no string spans two texts.  Fields:
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``rest``, the remaining bytes.

    Strings meet at their anchors.  The bytes around an anchor are its context; equal contexts are
    repeated throughout and take part once.  Only where an anchor has different contexts are they
    sent to a task, which sorts their suffixes and compares neighbours.  If they are too many for one
    task, they are split by longer pieces that their strings have in common.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    held = docs.select(F.struct("*").alias("row"), digest.alias("digest"),
                       F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("bytes"))
    copies = held.groupBy("digest").agg(F.count("*").alias("copies"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = xxhash.xxh3_128_digest
        for batch in batches:
            texts = [memoryview(t.as_py()) for t in batch.column(1)]
            found = [anchors(t, length) for t in texts]
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            hashes, first, last, _ = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [[]] * 4
            contexts = [context(t[a:b + length]) for t, (_, low, high, _) in zip(texts, found, strict=True)
                        for a, b in zip(low.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(hashes, np.uint64).view(np.int64)), pa.array(contexts, pa.binary()),
                 batch.column(0).take(pa.array(owner)), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                ["anchor", "context", "digest", "first", "last"])

    found = stored(held.select("digest", "bytes").mapInArrow(
        find, "anchor bigint, context binary, digest binary, first bigint, last bigint").distinct())
    contexts = stored(found.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("digest", "first", "last")).alias("place")))
    several = stored(contexts.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"))
    places = (contexts.join(several, "anchor").groupBy("place.digest")
              .agg(F.collect_list(F.struct("anchor", "variants", "context", "place.first", "place.last")).alias("places")))
    once = held.select("digest", "bytes").dropDuplicates(["digest"])
    differing = stored(once.join(places, "digest").select("bytes", F.explode("places").alias("p"))
                       .select("p.anchor", "p.variants", "p.context", F.lit(0).cast("bigint").alias("low"),
                               F.lit(None).cast("bigint").alias("distance"), F.substring(
                           "bytes", (F.col("p.first") + 1).cast("int"),
                           (F.col("p.last") - F.col("p.first") + length).cast("int")).alias("bytes")))
    whole = contexts.where("n > 1").select(
        "context", F.lit(0).cast("bigint").alias("low"), F.expr("place.last - place.first + 1").alias("high"))
    repeated = stored(whole.unionByName(_runs_of_contexts(differing, length))
                      .groupBy("context").agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    runs = (found.join(repeated, "context").select("digest", "first", F.explode("runs").alias("run"))
            .select("digest", (F.col("first") + F.col("run.low")).alias("low"),
                    (F.col("first") + F.col("run.high")).alias("high")))
    marked = stored(copies.join(runs.groupBy("digest").agg(F.collect_list(F.struct("low", "high")).alias("runs")),
                                "digest", "left").where("copies > 1 OR runs IS NOT NULL"))

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, rest binary")
    def cut(texts: pd.Series, copied: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, n, low, high in zip(texts, copied, lows, highs, strict=True):
            gone = np.zeros(len(value) + 1, np.int64)
            if n > 1 and len(value) >= length:
                gone[0], gone[-1] = 1, -1
            elif low is not None:
                np.add.at(gone, low, 1)
                np.add.at(gone, np.asarray(high) + length - 1, -1)
            gone = np.cumsum(gone[:-1]) > 0
            spans = int((np.diff(np.concatenate([[0], gone]).astype(np.int8)) == 1).sum())
            rest = value if not spans else np.frombuffer(value, np.uint8)[~gone].tobytes()
            rows.append((len(value), int(gone.sum()), spans, rest))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "rest"])

    return (held.join(marked, "digest", "left")
            .select("row", cut("bytes", F.coalesce("copies", F.lit(1)), "runs.low", "runs.high").alias("kept"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != column), F.col("kept").alias(column)))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans",
                                        F.sha2("kept.rest", 256).alias("kept_sha256"))
