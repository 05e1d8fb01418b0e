"""The pipeline's stages on small tables made up for the test."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from wavelens.llm import packing
from wavelens.llm.encoding import default_tokenizer

PASSAGE = "the quick benchmark question asks which of these twelve words come first here"


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(12)
    a, b, c = (" ".join("".join(rng.choices("aeioutnrs", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (2, c), (2, c), (4, None), (4, None), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (3, b), (2, c), (4, None), (None, b)], key=str)


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("aeioutnrs", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(200)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    texts = [t + " grumblefoot" * (i % 4 == 0) for i, t in enumerate(texts)]
    texts += [texts[1], None, "", f"{texts[2][:200]} {PASSAGE} end", PASSAGE, "Write to jo.doe@mail.org today."]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"kept {i}", "kept") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, marks string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        rows = kept.collect()
        seen[name] = {r.doc_id: r for r in rows}
        assert all(r.n_chars == len(r.text or "") or r.text is None for r in rows)
        assert all((r.digest, r.marks) == (f"kept {r.doc_id}", "kept") for r in rows)
        kept = spark.createDataFrame(rows, docs.schema)
    assert sum(i % 4 == 0 for i in seen["toxicity"] if i < 200) <= 3 and len(seen["toxicity"]) >= 150
    assert {1, 201} <= set(seen["near_duplicates"]) and not {200, 202} & set(seen["near_duplicates"])
    assert PASSAGE not in seen["decontamination"][203].text and 204 not in seen["decontamination"]
    assert seen["decontamination"][1].text == texts[1]
    assert "jo.doe@" not in seen["personal_data"][205].text and seen["personal_data"][1].text == texts[1]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(seen["personal_data"])
    # What a model reads of one sequence is the texts of its documents, one after the other.
    tokenizer = Tokenizer.from_file(default_tokenizer())
    sequence = sorted((r for r in pieces if r.sequence_id == pieces[0].sequence_id), key=lambda r: r.offset)
    ids = np.frombuffer(b"".join(r.ids for r in sequence), "<u4")
    assert [len(r.ids) // 4 for r in sequence] == [r.length for r in sequence] and len(sequence) > 1
    ends = np.flatnonzero(ids == packing.END_OF_DOCUMENT)
    for r, part in zip((r for r in sequence if r.start == 0 and r.length == r.doc_tokens), np.split(ids, ends + 1), strict=False):
        text = seen["personal_data"][r.doc_id].text or ""
        assert tokenizer.decode(part[:-1].tolist()).replace("</w>", "").replace(" ", "") == text.lower().replace(" ", "")
