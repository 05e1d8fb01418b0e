"""Top-k search against the scores of all pairs."""

import math
import random

from wavelens.llm.top_k import top_k


def test_every_query_gets_its_best(spark):
    rng = random.Random(9)
    rows = [(i, [rng.choice([rng.uniform(-1, 1), 0.5, 0.0]) for _ in range(6)], "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], "x") for i in range(30)]  # ties
    rows += [(500, None, "x"), (600, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (700, [float("nan")] * 6, "x"),
             (800, [float("inf")] * 6, "x"), (900, [0.9, -0.9], "x"), (None, rows[1][1], "x"), (1000, [], "x")]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    for block in (4096, 3):
        found = {}
        for r in top_k(table, "id % 50 = 0", query_block=block).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
        assert set(found) == {i for i in whole if i % 50 == 0}
        for q, best in found.items():
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            assert best == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    twice = table.unionByName(table.where("vec_id = 50"))
    assert top_k(twice, "id = 50").collect() == top_k(table, "id = 50").collect()
    assert top_k(table.limit(0), "id % 50 = 0").count() == 0
    assert top_k(table.where("vec_id IN (0, 1)"), "id = 0").count() == 1
