"""Repeated strings against a count of every string of the corpus."""

import random
from collections import Counter

import numpy as np

from wavelens.llm import repeats
from wavelens.llm.repeats import without_repeats
from wavelens.llm.suffix_array import repeated_starts, suffix_array


def test_suffix_array():
    rng = random.Random(12)
    for n in [*range(1, 40), *[300] * 20]:
        symbols = [rng.randint(1, rng.choice([1, 2, 30])) for _ in range(n)]
        assert suffix_array(np.array(symbols)).tolist() == sorted(range(n), key=lambda i: symbols[i:])


def test_suffix_array_of_millions_of_different_symbols():
    symbols = np.random.default_rng(14).permutation(3_000_000) + 1
    assert (suffix_array(symbols) == np.argsort(symbols)).all()


def check_every_string(docs, texts, length):
    encoded = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in encoded for i in range(len(t) - length + 1))
    rows = {r.doc_id: r.kept for r in without_repeats(docs, length=length).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(encoded):
        gone = [False] * len(t)
        for at in range(len(t) - length + 1):
            if counts[t[at:at + length]] > 1:
                gone[at:at + length] = [True] * length
        rest = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].rest)) == (len(t), sum(gone), spans, rest)


def test_removed_bytes(spark):
    rng = random.Random(13)

    def words(n):
        return "".join(rng.choices(["ab", "é ", "c", "dd\n", "e\0"], k=n))

    shared = [words(90) for _ in range(4)]
    texts = [words(30) + rng.choice(shared)[rng.randint(0, 40):] + words(rng.randint(0, 60)) for _ in range(40)]
    texts += [texts[0], texts[0], None, "", "", "short", "short", "x" * 300, "xy" * 200, shared[1], shared[1][:80]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, digest int")
    length = 70
    check_every_string(docs, texts, length)
    assert without_repeats(docs.limit(0)).count() == 0


def test_passage_of_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    def bounded(symbols, length):
        assert len(symbols) < 6000
        return repeated_starts(symbols, length)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    monkeypatch.setattr(repeats, "SORT_BYTES", 2000)
    monkeypatch.setattr(repeats, "TOGETHER_BYTES", 2000)
    rng = random.Random(15)

    def letters(n):
        return "".join(rng.choices("abcdefgh", k=n))

    notice, opening = letters(150), letters(20)
    # Every second text has the same words before the notice, so longer strings recur there.
    texts = [letters(60) + opening * (i % 2) + notice + letters(60) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    check_every_string(docs, texts, 70)
