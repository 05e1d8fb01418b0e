"""Which tokens of two tokenizers stand for the same bytes of a text."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.byte_pairs import WORDS, default_vocabulary
from wavelens.llm.encoding import byte_letters
from wavelens.llm.storage import stored

# Id pairs that may count as frequent: so many fit into every task's memory.
FREQUENT_PAIRS = 100_000
# Bytes of text whose matrices are built together.
BLOCK_BYTES = 1 << 15
# Tokens of short texts that are aligned at once.
TOKENS_TOGETHER = 1 << 17


def default_pieces() -> str:
    """The piece tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Rows:
    """A sparse matrix by rows: row i holds ``values`` at ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_runs(cls, sizes: np.ndarray) -> Rows:
        """Row i has a one in each of the next ``sizes[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1], dtype=np.int32), np.ones(starts[-1], np.int32))

    @classmethod
    def of_places(cls, columns: np.ndarray) -> Rows:
        """Row i has a single one, in ``columns[i]``."""
        return cls(np.arange(len(columns) + 1), columns, np.ones(len(columns), np.int32))

    def row_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))

    def transposed(self, n_columns: int) -> Rows:
        if len(self.columns) == n_columns and np.array_equal(self.columns, np.arange(n_columns)):
            return Rows(np.arange(n_columns + 1), self.row_of_entry(), self.values)
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))])
        return Rows(starts, self.row_of_entry()[order], self.values[order])

    def times(self, other: Rows) -> Rows:
        """The product, row by row: row i is the sum of the other's rows at i's columns, times i's values."""
        rows, columns, values = self.row_of_entry(), self.columns, self.values
        sizes = np.diff(other.starts)
        there = other.starts[columns]
        if np.any(sizes != 1):  # entries give as many terms as the other's row has
            sizes = sizes[columns]
            term = np.repeat(np.arange(len(sizes)), sizes)
            there = there[term] + np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows, values = rows[term], values[term]
        columns, values = other.columns[there], values * other.values[there]
        same_row = rows[1:] == rows[:-1]
        if np.any(same_row & (columns[1:] < columns[:-1])):
            order = np.lexsort((columns, rows))
            columns, values = columns[order], values[order]
        new = np.flatnonzero(np.concatenate([np.ones(len(rows[:1]), bool), ~same_row | (columns[1:] != columns[:-1])]))
        starts = np.concatenate([[0], np.cumsum(np.bincount(rows[new], minlength=len(self.starts) - 1))])
        return Rows(starts, columns[new], np.add.reduceat(values, new) if len(new) else values)


@dataclass(frozen=True)
class Alignment:
    """Two token sequences over the same bytes.

    ``overlaps``: for each token of the first, the bytes that it shares with those of the second.
    ``groups_a`` and ``groups_b``: the tokens of each group, where a group ends with every byte that ends
    a token of both.  ``links``: for each token of the first, the token of the second that ends with it.
    """

    overlaps: Rows
    groups_a: Rows
    groups_b: Rows
    links: Rows


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Aligns two tokenizations of the same bytes, given by the bytes of each token, all at least one."""
    bytes_a, bytes_b = Rows.of_runs(sizes_a), Rows.of_runs(sizes_b)
    overlaps = bytes_a.times(bytes_b.transposed(bytes_b.starts[-1]))
    ends_a, ends_b = bytes_a.starts[1:], bytes_b.starts[1:]
    a, b = overlaps.row_of_entry(), overlaps.columns
    together = ends_a[a] == ends_b[b]
    last_a, last_b = a[together], b[together]
    # Links share a group and end it: the product of the tokens' places as last ones of their groups.
    links = Rows.of_places(last_a).transposed(len(sizes_a)).times(Rows.of_places(last_b))
    return Alignment(overlaps, Rows.of_runs(np.diff(last_a, prepend=-1)), Rows.of_runs(np.diff(last_b, prepend=-1)), links)


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, both reading special tokens' strings as plain text."""

    def __init__(self, vocabulary: str, pieces: str) -> None:
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        with open(vocabulary, encoding="utf-8") as file:
            steps = json.load(file)
        special = {t["content"] for t in steps["added_tokens"]}
        ids = {bytes(map(byte_of.__getitem__, t)): i for t, i in steps["model"]["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in steps["model"]["merges"]]
        ranks = {bytes([b]): b for b in range(256)}
        for left, right in merges:
            ranks.setdefault(bytes(map(byte_of.__getitem__, left + right)), len(ranks))
        self._id_of_rank = np.array([ids[token] for token in ranks])
        self._size_of_rank = np.array([len(token) for token in ranks])
        self._ranks_of = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks,
                                           special_tokens={}).encode_ordinary
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self._bytes_of_piece = [
            bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self._pieces.id_to_piece(i)) for i in range(self._pieces.get_piece_size()))]
        self._size_of_piece = np.array([len(b) for b in self._bytes_of_piece])
        # How each id is written within its group and at the end of it.
        self._first_piece = 2 * (max(ids.values()) + 1)
        self._written = [f"{i}{mark}" for i in range(self._first_piece // 2) for mark in ",|"]
        self._written += [f"{i}{mark}" for i in range(len(self._bytes_of_piece)) for mark in ",;"]

    def tokens(self, text: str | None) -> tuple[np.ndarray, ...]:
        """Ids and sizes in bytes of both tokenizations of a space and the text.

        No tokens for a null or empty text, or one whose pieces spell other bytes than the text has.
        """
        nothing = np.zeros(0, np.int64)
        if text:
            pieces = self._pieces.encode(text, num_threads=1)
            if b"".join(map(self._bytes_of_piece.__getitem__, pieces)) == b" " + text.encode():
                ranks, pieces = np.array(self._ranks_of(" " + text)), np.array(pieces)
                return self._id_of_rank[ranks], self._size_of_rank[ranks], pieces, self._size_of_piece[pieces]
        return nothing, nothing, nothing, nothing

    def written(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> list[str]:
        """The ids in order, group by group, each with the mark that follows it: ``1,`` ``2|`` ``1;``."""
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        codes = np.empty(len(a) + len(b), np.int64)
        for ids, first, sizes, ends, others in ((a, 0, sizes_a, ends_a, ends_b - sizes_b),
                                                (b, self._first_piece, sizes_b, ends_b, ends_a)):
            code = first + 2 * ids
            code[ends - 1] += 1
            codes[np.arange(len(ids)) + np.repeat(others, sizes)] = code
        return list(map(self._written.__getitem__, codes.tolist()))


@lru_cache(maxsize=1)
def tokenizer_pair(vocabulary: str, pieces: str) -> TokenizerPair:
    """One pair per Python worker, kept between tasks."""
    return TokenizerPair(vocabulary, pieces)


def blocks(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Cuts two tokenizations where tokens of both end, about every ``BLOCK_BYTES``."""
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    at = np.searchsorted(shared, np.arange(BLOCK_BYTES, ends_a[-1] if len(ends_a) else 0, BLOCK_BYTES))
    cuts = np.unique(np.concatenate([shared[at], shared[-1:]]))
    stops_a, stops_b = np.searchsorted(ends_a, cuts) + 1, np.searchsorted(ends_b, cuts) + 1
    start_a = start_b = 0
    for stop_a, stop_b in zip(stops_a.tolist(), stops_b.tolist(), strict=True):
        yield slice(start_a, stop_a), slice(start_b, stop_b)
        start_a, start_b = stop_a, stop_b


def aligned_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of each group in both tokenizations, and the places of both tokens of each link."""
    found = []
    for a, b in blocks(np.cumsum(sizes_a), np.cumsum(sizes_b)):
        part = align(sizes_a[a], sizes_b[b])
        found.append((np.diff(part.groups_a.starts), np.diff(part.groups_b.starts),
                      part.links.row_of_entry() + a.start, part.links.columns + b.start))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (sizes_a, sizes_b, sizes_a, sizes_b)


def aligned_columns(pair: TokenizerPair, texts: list[tuple[np.ndarray, ...]]) -> list[pa.Array]:
    """The columns of ``aligned_tokens`` for texts as ``TokenizerPair.tokens`` gives them."""
    n_a, n_b = (np.array([len(tokens[k]) for tokens in texts]) for k in (0, 2))
    a, sizes_a, b, sizes_b = map(np.concatenate, zip(*texts, strict=True))
    in_a, in_b, left, right = aligned_groups(sizes_a, sizes_b)  # a text's end ends a group
    text_of_a = np.repeat(np.arange(len(texts)), n_a)
    n_links = np.bincount(text_of_a[left], minlength=len(texts))
    n_groups = np.bincount(text_of_a[np.cumsum(in_a) - 1], minlength=len(texts))
    marks, ends = pair.written(a, b, in_a, in_b), np.cumsum([0, *(n_a + n_b)]).tolist()
    groups = ["".join(marks[start:stop])[:-1] for start, stop in pairwise(ends)]
    width_a, width_b = (int(x.max(initial=0)) + 1 for x in (a, b))
    codes, times = np.unique((text_of_a[left] * width_a + a[left]) * width_b + b[right], return_counts=True)
    codes, linked_b = np.divmod(codes, width_b)
    text, linked_a = np.divmod(codes, width_a)
    links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (linked_a, linked_b, times)], ["a", "b", "n"])
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    return [*(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), links)]


def aligned_tokens(docs: DataFrame, id_col: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   pieces: str | None = None) -> DataFrame:
    """How both tokenizers cut each text, one row per row of ``docs``.

    ``n_a``, ``n_b``: tokens of the byte-level and of the piece tokenizer; ``groups``: their ids in the
    smallest runs over the same bytes, as ``a1,a2|b1;a3|b2,b3``; ``links``: the id pairs whose tokens end
    together, with the times ``n`` that they do.  Texts that are null or empty, or that the piece tokenizer
    changes, have no tokens.
    """
    files = vocabulary or default_vocabulary(), pieces or default_pieces()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
              "links array<struct<a: int, b: int, n: int>>")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files)
        for batch in batches:
            start = size = 0
            tokens = []
            for row, text in enumerate(batch.column(1), 1):
                tokens.append(pair.tokens(text.as_py()))
                size += len(tokens[-1][0])
                if size >= TOKENS_TOGETHER or row == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:row], *aligned_columns(pair, tokens)],
                                                     ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                    start, size, tokens = row, 0, []

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text")).mapInArrow(rows, schema)


def link_scores(rows: DataFrame) -> DataFrame:
    """How usual the links of each row are: ``count_sum`` and ``n_best`` per value of ``row``.

    ``rows`` has ``row`` and ``links``.  A pair's count is the number of its links in all rows; it is best if
    no other pair with the same second id has a higher one.  A pair found in more than one of
    ``FREQUENT_PAIRS`` parts of all lists of links is frequent.  There are fewer of them than that, so
    they are sent to every task; the rest are joined by a shuffle, in which no pair can be hot.
    """
    links = rows.select("row", F.inline("links"))
    pairs = stored(links.groupBy("a", "b").agg(F.sum("n").alias("count"), F.count("*").alias("listed")))
    # One row for each token of a vocabulary at most.
    highest = F.broadcast(pairs.groupBy("b").agg(F.max("count").alias("highest")))
    pairs = pairs.join(highest, "b").select("a", "b", "count", "listed", (F.col("count") == F.col("highest")).alias("best"))
    share = (pairs.agg(F.sum("listed")).first()[0] or 0) / FREQUENT_PAIRS
    frequent = F.broadcast(pairs.where(F.col("listed") > share))
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    usual = links.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
    others = (links.join(frequent, ["a", "b"], "left_anti").join(pairs.where(F.col("listed") <= share), ["a", "b"])
              .groupBy("row").agg(*sums))
    return usual.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(docs: DataFrame, **names: str) -> DataFrame:
    """Counts of tokens, groups and links per row of ``docs``, and how usual its links are in all of them.

    Rows without tokens have zeros and an empty digest.  Repeated rows count each time.
    """
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(aligned_tokens(docs, **names).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
        groups.alias("groups_sha256"), "links"))
    return (rows.drop("links").join(link_scores(rows), "row", "left").na.fill(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer agree on each document, to move data between models."""
    return alignment_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
