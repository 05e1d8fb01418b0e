"""Finding and removing passages of benchmark texts in training documents."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.fm_index import FMIndex
from wavelens.llm.storage import stored

WINDOW_WORDS = 10
# Benchmark text that every task holds at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
# Bytes of words stay, A-Z become a-z, all others become spaces.
WORD_BYTES = bytes(b if chr(b).isdigit() or 0x61 <= b <= 0x7A or b > 0x7F else b + 32 if 0x41 <= b <= 0x5A
                   else 0x20 for b in range(256))
MARKS = ("n_words bigint, starts array<bigint>, ends array<bigint>, items array<string>, cleaned string")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Phrases:
    """Every window of ``window`` consecutive words of some items, as numbers of their vocabulary.

    An item with fewer words is one window; one without words has none.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS) -> None:
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                     for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at:at + window]), set()).add(str(item))
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, words in zip(self.rows, owners, strict=True):
            row[window - len(words):] = words

    def find(self, texts: list[str | None]) -> tuple[list[int], dict[int, tuple[np.ndarray, set[str]]]]:
        """Word counts, and for each text with occurrences its hit words and the items they are of.

        The texts' words become one sequence with an FM-index.  Words that no item has end a part of
        it, and parts shorter than the shortest window cannot hold one and are left out.
        """
        number, shortest = self.vocabulary.get, int(self.lengths.min(initial=WINDOW_WORDS))
        counts, parts, places = [], [], []
        for i, text in enumerate(texts):
            words = words_of(text)
            counts.append(len(words))
            known = np.fromiter(map(number, words, repeat(0)), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]]).astype(np.int8)))
            for start, stop in edges.reshape(-1, 2):
                if stop - start >= shortest:
                    parts += [known[start:stop], [0]]
                    places.append((i, start, stop - start + 1))
        if not parts or not len(self.rows):
            return counts, {}
        index = FMIndex(np.concatenate(parts))
        phrase, position = index.locate(*index.search(self.rows))
        text_of, start_of, size = np.array(places).T
        begins = np.cumsum(size) - size
        part = np.searchsorted(begins, position, "right") - 1
        first = start_of[part] + position - begins[part]
        found: dict[int, tuple[np.ndarray, set[str]]] = {}
        for p, i, at in zip(phrase.tolist(), text_of[part].tolist(), first.tolist(), strict=True):
            if i not in found:
                found[i] = np.zeros(counts[i], bool), set()
            found[i][0][at:at + self.lengths[p]] = True
            found[i][1].update(self.owners[p])
        return counts, found


def without_words(text: str, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between two of them."""
    kept, at, inside = [], 0, False
    for match, is_hit in zip(WORD.finditer(text.translate(LOWER)), hit.tolist(), strict=True):
        if is_hit and not inside:
            kept.append(text[at:match.start()])
        if is_hit:
            at = match.end()
        inside = is_hit
    return "".join([*kept, text[at:]])


LOWER = {b: b + 32 for b in range(0x41, 0x5B)}


def marks(text: Column, earlier: Column, phrases: Phrases, spark: SparkSession) -> Column:
    """Struct of what ``phrases`` hit in a text, joined with the marks of an earlier pass.

    ``n_words``; ``starts`` and ``ends`` of the merged spans of hit words; sorted ``items`` with an
    occurring window; ``cleaned``, the text without the spans, or null if nothing is hit.
    """
    shared = spark.sparkContext.broadcast(phrases)  # at most BLOCK_BYTES of text

    @F.pandas_udf(MARKS)
    def mark(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        values = [t if isinstance(t, str) else None for t in texts]
        counts, found = shared.value.find(values)
        for i, starts in enumerate(before["starts"]):
            if starts is not None and len(starts):
                hit, items = found.setdefault(i, (np.zeros(counts[i], bool), set()))
                for start, end in zip(starts, before["ends"].iloc[i], strict=True):
                    hit[start:end] = True
                items.update(before["items"].iloc[i])
        rows = []
        for i, n in enumerate(counts):
            if i not in found:
                rows.append((n, [], [], [], None))
                continue
            hit, items = found[i]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
            rows.append((n, edges[::2], edges[1::2], sorted(items), without_words(values[i], hit)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items", "cleaned"])

    return mark(text, earlier)


def mark_benchmark(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", column: str = "marks", window: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``column`` of the benchmark passages found in ``text`` (see ``marks``).

    A word is hit if it lies inside any occurrence of a window of an item.  Texts are compared by
    words with A-Z lower-cased; null texts have no words.  A column that has the name already is
    replaced.  Benchmark texts over ``block_bytes`` take one pass over the documents per block.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    marked = docs.withColumn(column, F.lit(None).cast(f"struct<{MARKS.replace(' ', ':').replace(',:', ',')}>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        marked = marked.withColumn(column, marks(F.col(text), F.col(column), Phrases(rows, window), spark))
        if block < blocks - 1:
            marked = stored(marked)
    return marked


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = mark_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate(F.arrays_zip("marks.starts", "marks.ends"), F.lit(0).cast("bigint"),
                      lambda n, s: n + s["ends"] - s["starts"])
    return found.select(
        "doc_id", "marks.n_words", hit.alias("n_hit"), F.size("marks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("marks.items", ","), 256).alias("items_sha256"),
        (F.size("marks.starts") > 0).alias("contaminated"))
