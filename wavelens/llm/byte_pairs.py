"""Byte-pair encoding of whole texts and back, for byte-level tokenizers."""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.encoding import byte_letters

# How byte-level tokenizers cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer words have too many ranks to look through for every merge.
SHORT_WORD = 64
NEVER = 1 << 60


def default_vocabulary() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BytePairs:
    """One tokenizer's merges and tokens.

    The ids of up to ``max_words`` short words are remembered, then the memory starts afresh.
    """

    def __init__(self, path: str, max_words: int = 200_000) -> None:
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        cut, special = steps["pre_tokenizer"], steps["added_tokens"]
        if (steps["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError(f"{path}: not a plain byte-level tokenizer")
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in special}
        self._bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in steps["model"]["vocab"].items()
                       if token not in self._special}
        self._ids = {token: i for i, token in self._bytes.items()}
        self._bytes |= {t["id"]: t["content"].encode() for t in special}
        self._ranks = {}
        for rank, merge in enumerate(steps["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks.setdefault(bytes(map(byte_of.__getitem__, left + right)), rank)
        self._words = regex.compile(WORDS).findall
        self._around_special = re.compile("|".join(f"({re.escape(t)})" for t in
                                                   sorted(self._special, key=len, reverse=True)) or "(?!)").split
        self._max_words = max_words
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; none for a null or empty text.

        The strings of special tokens are those tokens.
        """
        found = []
        for part in self._around_special(text or ""):
            if part in self._special:
                found.append(self._special[part])
            elif part:
                found += self._encoded_words(self._words(part))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of ids in the form that ``encode`` gives; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self._bytes.__getitem__, tokens)).decode("utf-8", "replace")

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        found = list(map(self._known.get, words))
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    found[at] = self._known.get(words[at]) or self._learn(words[at])
            if len(self._known) > self._max_words:
                self._known.clear()
        return found

    def _learn(self, word: str) -> bytes:
        data = word.encode()
        bounds = self._short_bounds(data) if len(data) <= SHORT_WORD else self._long_bounds(data)
        ids = np.array([self._ids[data[a:b]] for a, b in pairwise(bounds)], "<u4").tobytes()
        if len(data) <= SHORT_WORD:
            self._known[word] = ids
        return ids

    def _short_bounds(self, word: bytes) -> list[int]:
        """Where the tokens of a word begin and end.

        ``ranks[i]`` is the rank of merging part i with the next one.  The lowest is merged, the first on
        a tie: its inner boundary goes, and the ranks on both sides are looked up again.
        """
        rank_of = self._ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [rank_of(word[i:i + 2], NEVER) for i in range(len(word) - 1)]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            del ranks[at], bounds[at + 1]
            if at:
                ranks[at - 1] = rank_of(word[bounds[at - 1]:bounds[at + 1]], NEVER)
            if at < len(ranks):
                ranks[at] = rank_of(word[bounds[at]:bounds[at + 2]], NEVER)
        return bounds

    def _long_bounds(self, word: bytes) -> list[int]:
        """The same for words of any length, with the ranks in a heap.

        ``stop[i]`` and ``start[j]`` are the other end of the part that begins at i or ends at j.
        """
        size = len(word)
        stop, start = list(range(1, size + 1)), list(range(-1, size))
        rank_of = self._ranks.get
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, begin, end = heapq.heappop(heap)
            middle = stop[begin]
            if not begin < middle < end or stop[middle] != end:
                continue  # one of the two parts has been merged since
            stop[begin], start[end], stop[middle] = end, begin, 0
            for a, b in ((start[begin], end), (begin, stop[end] if end < size else -1)):
                if a >= 0 and b >= 0 and (rank := rank_of(word[a:b])) is not None:
                    heapq.heappush(heap, (rank, a, b))
        bounds = [0]
        while bounds[-1] < size:
            bounds.append(stop[bounds[-1]])
        return bounds


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """One codec per Python worker, kept between tasks."""
    return BytePairs(path)


def encoded(text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of a text column, as binary with four little-endian bytes an id; null has none."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = byte_pairs(path)
        return pa.array((codec.encode(t.as_py()) for t in texts), pa.binary())

    # The planner repeats a deterministic function wherever its result is used.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, vocabulary: str | None = None) -> Column:
    """The texts of a column that ``encoded`` gave."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec = byte_pairs(path)
        return pa.array((codec.decode(i.as_py() or b"") for i in column), pa.string())

    return decode(ids)


def encoding_digests(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, one row per row of ``docs``.

    A null text is an empty one; rows that repeat, or have no id, are kept as they are.
    """
    ids = docs.select(F.col(id_col).alias("doc_id"), encoded(F.col(text), vocabulary).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again, to compare corpora and tokenizers by digest."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
