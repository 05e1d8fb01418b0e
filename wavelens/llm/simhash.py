"""Near-duplicate groups of documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.components import connected_components
from wavelens.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
# Three segments cover the fingerprint; each fits a word of the 23-bit Golay code.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_GENERATOR = 0b101011100011
# Fingerprints of one bucket that are compared in one task; buckets beyond it are linked by a join.
BUCKET_LIMIT = 50_000
SMALL_BUCKET = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the text's shingles of ``words`` words, A-Z lower-cased, repeats counted.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.  A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    n = max(1, len(found) - words + 1)
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    stops = (ends[min(words, len(found)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column as signed 64-bit numbers."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


@cache
def golay_index() -> np.ndarray:
    """For each 23-bit word, the 12-bit index of the one Golay codeword within three errors."""
    remainder = np.zeros(1, np.int32)
    for bit in range(23):  # remainders of x^bit combine by exclusive or
        r = 1 << bit
        for shift in range(bit - 11, -1, -1):
            if r >> (shift + 11) & 1:
                r ^= GOLAY_GENERATOR << shift
        remainder = np.concatenate([remainder, remainder ^ r])
    errors = np.zeros(2048, np.int32)
    for n in (1, 2, 3):
        for flipped in combinations(range(23), n):
            error = sum(1 << b for b in flipped)
            errors[remainder[error]] = error
    return ((np.arange(1 << 23, dtype=np.int32) ^ errors[remainder]) >> 11).astype(np.int16)


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys such that any two fingerprints within two bits share a key.

    Of three segments, two differing bits leave one equal whose successor (in a ring) has at most
    one error.  So each segment's value is paired with the codeword indices of the next segment and
    of that segment's one-bit neighbours: one index where the segment lies within two errors of its
    codeword, six where it lies at three.
    """
    index = golay_index()
    rows, keys = [], []
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    flips = np.array([0, *(1 << b for b in range(23))])
    for k, exact in enumerate(parts):
        near = parts[(k + 1) % 3]
        codes = np.sort(index[near[:, None] ^ flips[:SEGMENTS[(k + 1) % 3][1] + 1]], axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((k << 34) | (exact[row] << 12) | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _groups_within(prints: np.ndarray) -> np.ndarray:
    """For distinct fingerprints, the position of the first one reachable by steps of up to two bits.

    Two fingerprints are within two bits exactly if they share a neighbour at one bit or none, so
    sorting everyone's neighbours finds all links without comparing pairs.
    """
    flips = np.array([0, *(1 << b for b in range(64))], np.uint64)
    near = (prints[:, None] ^ flips).ravel()
    order = np.argsort(near, kind="stable")
    owner = order // len(flips)
    first = np.flatnonzero(np.concatenate([[True], near[order][1:] != near[order][:-1]]))
    sizes = np.diff(np.append(first, len(owner)))
    labels = np.arange(len(prints))
    while True:
        lowest = np.repeat(np.minimum.reduceat(labels[owner], first), sizes)
        new = labels.copy()
        np.minimum.at(new, owner, lowest)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (key, print) sorted by key; a null partner marks members of a full bucket."""
    target = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(first, len(keys)))
        size = np.repeat(sizes, sizes)
        found = []
        small = size <= SMALL_BUCKET
        k, p = keys[small], prints[small]
        for d in range(1, SMALL_BUCKET):
            near = (k[d:] == k[:-d]) & (np.bitwise_count(p[d:] ^ p[:-d]) <= MAX_BITS)
            found.append((p[:-d][near], p[d:][near]))
        for at, n in zip(first[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
            members = prints[at:at + n]
            lowest = members[_groups_within(members)]
            found.append((lowest[lowest != members], members[lowest != members]))
        pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found, strict=True)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs.copy()], schema=target)

    keys, prints, full = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        while len(keys):
            last = np.searchsorted(keys, keys[-1])  # the bucket that may go on in the next batch
            if keys[0] == full or (last == 0 and len(keys) > BUCKET_LIMIT):
                full = keys[0]
                n = np.searchsorted(keys, full, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[:n].view(np.int64)), pa.nulls(n, pa.int64())], schema=target)
                keys, prints = keys[n:], prints[n:]
                continue
            if last:
                yield linked(keys[:last], prints[:last])
                keys, prints = keys[last:], prints[last:]
            break
    if len(keys):
        yield linked(keys, prints)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within two bits of each other.

    ``prints`` has one bigint column ``print``.  Not every pair is listed, but whoever is linked
    directly is connected through the links returned.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            rows, keys = bucket_keys(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[rows].view(np.int64))],
                                             ["key", "print"])

    found = stored(prints.distinct().mapInArrow(keyed, "key bigint, print bigint")
                   .repartition("key").sortWithinPartitions("key", "print")
                   .mapInArrow(_link_buckets, "a bigint, b bigint"))
    # Members of buckets too large for one task meet at the neighbours they share instead.
    flips = F.array(F.lit(0).cast("bigint"), *(F.shiftleft(F.lit(1).cast("bigint"), b) for b in range(64)))
    meeting = (found.where("b IS NULL").select("a").distinct()
               .withColumn("flip", F.explode(flips))
               .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("near")))
    lowest = meeting.groupBy("near").agg(F.min("a").alias("b"))
    return (found.where("b IS NOT NULL")
            .unionByName(meeting.join(lowest, "near").where("a != b").select("a", "b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``print``, ``component_id``) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most two bits; ``component_id`` is the
    smallest id reachable over links, the document itself included.  Copies share a fingerprint and
    are one node of the graph, however many there are.  Null and empty texts are copies of each
    other.  Rows that repeat an id stay separate rows.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text), words).alias("print")))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(prints.select("print")))
    member = (nodes.join(groups, nodes["print"] == groups["node"], "left")
              .select("print", "first", F.coalesce("component", "print").alias("component")))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = member.join(lowest, "component").select("print", "component_id")
    return prints.join(labelled, "print").select("doc_id", "print", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
