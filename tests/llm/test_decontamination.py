"""Benchmark passages against a search of every window in every text."""

import hashlib
import random
import re

import numpy as np

from wavelens.llm import decontamination
from wavelens.llm.decontamination import benchmark_overlap, mark_benchmark
from wavelens.llm.fm_index import FMIndex


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    found, hit, owners = words(text), set(), set()
    for item, passage in items:
        sought = words(passage)
        for at in range(max(1, len(sought) - 9) if sought else 0):
            window = sought[at:at + 10]
            for i in range(len(found) - len(window) + 1):
                if found[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    owners.add(str(item))
    return len(found), len(hit), sorted(owners)


def test_index_finds_every_occurrence():
    rng = random.Random(4)
    for _ in range(30):
        sequence = [rng.choice([0, 1, 2, 3]) for _ in range(rng.randint(1, 200))]
        phrases = np.array([[rng.randint(1, 4) for _ in range(4)] for _ in range(20)])
        phrases[:7, :2] = 0
        index = FMIndex(np.array(sequence))
        found = sorted(zip(*(x.tolist() for x in index.locate(*index.search(phrases)))))
        places = []
        for i, phrase in enumerate(phrases.tolist()):
            sought = [x for x in phrase if x]
            places += [(i, at) for at in range(len(sequence)) if sequence[at:at + len(sought)] == sought]
        assert found == places


def test_hits_items_and_cleaned_text(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["alpha", "Beta", "gámma", "d3lta", "x", "y-z"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 25)))) for i in range(12)]
    items += [(12, None), (13, "..."), (14, "one short item"), (2, items[3][1])]
    texts = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)]
    texts += [None, "", "?!", "ONE, short; item.", *(f"before. {t}! After" for _, t in items[:6]), items[3][1] * 3]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, marks int")
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (1 << 20, 300):
        marked = {r.doc_id: r.marks for r in mark_benchmark(docs, table, block_bytes=size).collect()}
        for i, text in enumerate(texts):
            n, hit, owners = expected(text, items)
            found = marked[i]
            assert (found.n_words, sum(found.ends) - sum(found.starts), found["items"]) == (n, hit, owners)
            assert len(words(found.cleaned)) == n - hit if hit else found.cleaned is None
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table.write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in benchmark_overlap(spark, str(tmp_path)).collect():
        n, hit, owners = expected(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(owners), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(owners).encode()).hexdigest()
    assert mark_benchmark(docs, table.limit(0)).where("size(marks.items) > 0").count() == 0
    assert mark_benchmark(docs.limit(0), table).count() == 0


def test_removal_keeps_the_rest():
    hit = np.array([False, True, True, False, True])
    assert decontamination.without_words("A bad, WORD is: x.", hit) == "A  is: ."
