"""Token alignment against a plain comparison of offsets."""

import hashlib
import json
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from wavelens.llm import alignment
from wavelens.llm.byte_pairs import default_vocabulary
from wavelens.llm.encoding import byte_letters

TEXTS = [None, "", " ", "a▁b", "don't  stop\n\nnow 12a3", "日本語 𠀀 é", "<|endoftext|> </s> <s>", "\x00\x1c x", "zzzzzzzzzzzzzzz",
         "the same words", "the same words", "unbelievable tokenization of internationalization " * 30]


def dense(rows, n_columns):
    out = np.zeros((len(rows.starts) - 1, n_columns), int)
    np.add.at(out, (rows.row_of_entry(), rows.columns), rows.values)
    return out


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b, c = rng.integers(0, 7, 3)
        left, right = rng.integers(0, 3, (a, b)), rng.integers(0, 3, (b, c))
        x, y = (alignment.Rows(np.concatenate([[0], np.cumsum((m > 0).sum(axis=1))]), np.nonzero(m)[1], m[m > 0])
                for m in (left, right))
        assert (dense(x.times(y), c) == left @ right).all()
        assert (dense(x.transposed(b), a) == left.T).all()


def test_overlaps_groups_and_links():
    rng = random.Random(2)
    for _ in range(100):
        n = rng.randint(1, 30)
        ends = [sorted({*rng.sample(range(1, n + 1), rng.randint(1, n)), n}) for _ in "ab"]
        a, b = ([set(range(s, e)) for s, e in zip([0, *x], x, strict=False)] for x in ends)
        found = alignment.align(*(np.diff([0, *x]) for x in ends))
        assert dense(found.overlaps, len(b)).tolist() == [[len(x & y) for y in b] for x in a]
        assert dense(found.links, len(b)).tolist() == [[int(max(x) == max(y)) for y in b] for x in a]
        shared = sorted(set(ends[0]) & set(ends[1]))
        for groups, mine in ((found.groups_a, ends[0]), (found.groups_b, ends[1])):
            assert np.diff(groups.starts).tolist() == [sum(s < e <= t for e in mine) for s, t in zip([0, *shared], shared, strict=False)]


def expected(rows):
    """Every document's columns by comparing the offsets of all its tokens."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    names = {i: t for t, i in json.loads(tokenizer.to_str())["model"]["vocab"].items()}
    byte_of = {letter: bytes([i]) for i, letter in enumerate(byte_letters())}
    pieces = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
    out, counts = [], Counter()
    for doc_id, text in rows:
        a = [(i, b"".join(byte_of[c] for c in names[i])) for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
            a, b = [], []
        ends = [dict(zip(np.cumsum([len(t) for _, t in x]).tolist(), range(len(x)), strict=True)) for x in (a, b)]
        links, groups, before = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(str(i) for i, _ in x[s:t]) for x, s, t in zip((a, b), before, stop, strict=True)))
            links.append((a[stop[0] - 1][0], b[stop[1] - 1][0]))
            before = stop
        counts.update(links)
        out.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, a, b, g, links, digest in out]


def test_report_with_and_without_frequent_pairs(spark, tmp_path, monkeypatch):
    rows = [*enumerate(TEXTS), (0, "id twice"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id bigint, text string, row int, links string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    wanted = sorted(expected(rows), key=str)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 100)
    monkeypatch.setattr(alignment, "TOKENS_TOGETHER", 50)
    for frequent in (alignment.FREQUENT_PAIRS, 20, 1):
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
        assert sorted(map(tuple, alignment.document_alignment(spark, str(tmp_path)).collect()), key=str) == wanted
    assert alignment.alignment_report(docs.limit(0)).count() == 0
