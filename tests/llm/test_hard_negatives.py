"""Hard negatives against scoring every pair."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import _walk

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_brute_force(rows, step, positives=5, negatives=5):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    width = max(len(r[1]) for r in rows)
    m = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in r[1]] + [0] * (width - len(r[1])) for r in rows])
    found = set()
    for a in np.flatnonzero(ids % step == 0):
        scores = m @ m[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[i]), int(scores[p]), int(scores[i]))
                      for k, i in enumerate(near[:negatives])}
    return found


def made_up(n, seed, dims=6):
    draw = np.random.RandomState(seed)
    centres = draw.standard_normal((5, dims))
    rows = [(i, (centres[draw.randint(5)] + draw.standard_normal(dims) * 0.4).astype(np.float32).tolist(), int(draw.randint(4)))
            for i in range(n)]
    return rows + [(n, rows[0][1], 1), (n + 1, rows[0][1], 1), (n + 2, [0.0] * dims, 2), (n + 3, [1.0], 3)]  # ties, zero, short


def test_equals_brute_force_over_several_groups_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 30)
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rows = made_up(600, 1)
    odd = [(None, [1.0], 1), (9000, None, 1), (9001, [], 1), (9002, [1.0, None], 1), (9003, [float("nan")] * 6, 1),
           (9004, [float("inf")] * 6, 2), (9005, [9.0] * 6, None), rows[3], rows[7]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 as rank", "2 as block", "3 as anchor_id")
    got = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    assert got == by_brute_force(rows, 10) and len(got) > 500


def test_walks_stop_before_the_end_of_the_list():
    draw = np.random.RandomState(2)
    rows = np.floor(256 * np.vstack([draw.standard_normal((200, 4)) * 0.1 + [3, 0, 0, 0], draw.standard_normal((20000, 4)) * 0.1]))
    seen = []
    any_score = np.full((1, 1), -1e300), np.full((1, 1), np.inf)
    _walk(rows[:1], rows, lambda i, j: seen.append(len(j)) or np.zeros((len(i), len(j)), dtype=bool), *any_score, 5)
    assert sum(seen) < 2000


def test_no_rows_or_anchors_give_no_rows(spark):
    for rows in ([], [(1, [1.0], 1), (2, [1.0], 2)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0).count() == 0
