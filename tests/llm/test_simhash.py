"""SimHash groups against comparison of every pair."""

import random

import numpy as np
import xxhash

from wavelens.llm import simhash
from wavelens.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)})
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


TEXTS = [None, "", " \t", "One", "one two", "One two THREE", "one two three", "a b c d e f g",
         "É é x y z", "a b c d e f g ", "no break here", "lone\x1cseparator x y"]


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 99)}" for _ in range(900)]
    near = []
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(900)] = "changed"
        near.append(" ".join(copy))
    texts = TEXTS + near + [near[0]] * 5
    docs = spark.createDataFrame([(100 - i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, print int")
    expected = [plain_fingerprint(t) for t in texts]
    label = components(expected, lambda a, b: (a ^ b).bit_count() <= 2)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        assert rows[100 - i]["print"] % 2**64 == expected[i]
        assert rows[100 - i].component_id == min(100 - j for j in range(len(texts)) if label[j] == label[i])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_golay_keys_and_buckets_lose_no_link(spark, monkeypatch):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    centre = rng.getrandbits(64)
    for start in [*prints, *[centre] * 150]:
        prints.add(start ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
        prints.add(start ^ 1 << rng.randrange(64))
    prints = sorted(prints)
    rows, keys = simhash.bucket_keys(np.array(prints, np.uint64))
    held = [set() for _ in prints]
    for r, k in zip(rows.tolist(), keys.tolist()):
        held[r].add(k)
    for i, a in enumerate(prints):
        for j in range(i):
            assert (a ^ prints[j]).bit_count() > 2 or held[i] & held[j]
    label = components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "print bigint").repartition(3)
    for limit in (50_000, 10):
        monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
        # The limit reaches the workers with the function.
        monkeypatch.setattr(simhash._link_buckets, "__module__", "__main__")
        found = dict(tuple(r) for r in connected_components(simhash.fingerprint_links(df)).collect())
        by = {}
        for p, group in zip(signed, label):
            by.setdefault(group, []).append(p)
        for members in by.values():
            assert {found.get(p, p) for p in members} == {min(members)}


def test_components_of_a_long_chain(spark):
    n = 60
    order = list(range(n))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)] + [(500, 500), (None, 3), (80, 90)],
                                  "x int, y int")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, n)} | {(90, 80)}
