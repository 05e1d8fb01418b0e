"""Byte-pair encoding against the tokenizer itself, and back to the text."""

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from wavelens.llm.byte_pairs import SHORT_WORD, BytePairs, default_vocabulary, document_encodings

ODD = [None, "", " ", "\n\n  x", "don't we'll 12a3 ½ Ⅷ", "<|endoftext|> a<|endoftext|><|endof", "日本語 テキスト é İ",
       "a\x1cb \x00 \x85 　c", "🙂👍🏽", "ab" * SHORT_WORD, "é" * 3000, "same words same words"]


def ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_are_those_of_the_tokenizer():
    tokenizer, codec = Tokenizer.from_file(default_vocabulary()), BytePairs(default_vocabulary(), max_words=20)
    rng = random.Random(4)
    parts = ["a", "b", "aa", "the", "ing", " ", "  ", "\n", "<|endoftext|>", "é", "'s", "1", "\t", "日"]
    for text in ODD + ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(300)]:
        assert codec.encode(text) == ids(tokenizer, text), text
        assert codec.decode(codec.encode(text)) == (text or "")


def test_boundaries_do_not_depend_on_the_length_of_a_word():
    codec, rng = BytePairs(default_vocabulary()), random.Random(5)
    for _ in range(500):
        word = "".join(rng.choices("aabtheins", k=rng.randint(1, 60))).encode()
        assert codec._short_bounds(word) == codec._long_bounds(word)


def test_half_a_character_decodes_to_a_replacement():
    codec = BytePairs(default_vocabulary())
    first = codec.encode("日")[:4]
    assert codec.decode(first) == "�"


def test_digests_of_documents(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    rows = [*enumerate(ODD), (0, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, ids string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(i, len(ids(tokenizer, t)) // 4, hashlib.sha256(ids(tokenizer, t)).hexdigest(),
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    found = document_encodings(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # texts are encoded once
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_encodings(spark, f"{tmp_path}/none").count() == 0
