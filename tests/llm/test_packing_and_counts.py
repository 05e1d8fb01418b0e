"""Token counts and packing against the tokenizer itself and by exact round trips."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from wavelens.llm.encoding import WordEncoder, default_tokenizer
from wavelens.llm.packing import LengthPool, pack_pieces, token_pieces
from wavelens.llm.token_counts import encoded_lengths, length_histogram

ODD = ["Final ΣΑΣ Σ", "<|endoftext|>x a<|startoftext|>b", "a\x1cb \x1f c\x00d \x00 \x7fz", "",
       "don't stop'll 12a3 ½ Ⅷ", "日本語 テキスト éa İstanbul", "  　 x​y", "a ́b 🙂👍🏽 __x__",
       None, "plain words, repeated words, plain words.", "\n\t "]


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_word_by_word_ids_are_those_of_the_whole_text():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoder = WordEncoder(default_tokenizer(), max_words=5)
    for text in ODD + [" ".join(x or "" for x in ODD)] * 2:
        assert encoder.encode(text) == ids(tokenizer, text), text


def test_histogram_answers_every_limit(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD * 2)], "n_tokens int, text string")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    lengths = [len(ids(tokenizer, t)) // 4 for t in ODD * 2]
    rows = length_histogram(encoded_lengths(docs)).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.n_docs == lengths.count(r.n_tokens)
        assert r.docs_within == sum(n <= r.n_tokens for n in lengths)
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.kept_tokens + r.lost_tokens == r.total_tokens == sum(lengths)
    assert length_histogram(encoded_lengths(docs.limit(0))).count() == 0


def test_fill_is_closest_to_capacity():
    rng = random.Random(7)
    for _ in range(50):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        pool = LengthPool(50)
        for i, n in enumerate(lengths):
            pool.add(n, i)
        chosen, slack = pool.fill()
        longest = max(lengths)
        rest = list(lengths)
        rest.remove(longest)
        sums = {0}
        for n in rest:
            sums |= {s + n for s in sums}
        assert slack == 50 - longest - max(s for s in sums if s <= 50 - longest)
        assert sum(lengths[i] for i in chosen) == 50 - slack
        assert pool.size == len(lengths) - len(chosen)


def test_every_id_lies_in_one_piece_of_one_sequence(spark):
    texts = [*ODD, "word " * 300, "other things " * 40, *["same text"] * 20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, offset string")
    rows = pack_pieces(token_pieces(docs, capacity=64), capacity=64, pool_pieces=10).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        whole, at = ids(tokenizer, text) + b"\x02\0\0\0", 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(whole) // 4
            assert r.ids_crc32 == zlib.crc32(whole[4 * at:4 * (at + r.length)])
            at += r.length
        assert at == len(whole) // 4
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64
    assert pack_pieces(token_pieces(docs.limit(0))).count() == 0
