"""Influence scores and like suggestions against direct solutions. All likes are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from conftest import assert_same_rows, data_dir
from tessera.operators import influence
from tessera.plans import social
from tessera.session import work_dir


def solved(ids, likes):
    """The scores as the solution of their linear equations."""
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    m = np.zeros((n, n))
    for src, dst, times in likes:
        if times and times > 0 and src != dst:
            m[at[dst], at[src]] += times
    given = m.sum(axis=0)
    m = np.where(given > 0, m / np.maximum(given, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def test_scores_solve_their_equations(spark):
    draw = random.Random(5)
    likes = [(draw.randint(1, 60), min(draw.randint(1, 60), draw.randint(1, 60)), draw.randint(1, 9)) for _ in range(300)]
    likes += [likes[0], (61, 1, 2), (62, 63, 1), (63, 62, 1)]
    ids = sorted({v for s, d, _ in likes for v in (s, d)} | {99})
    edges = spark.createDataFrame([e for e in likes if e[0] != e[1]], "src long, dst long, weight int")
    got = dict(influence.scores(spark, spark.createDataFrame([(i,) for i in ids], "id long"), edges, work_dir(spark, "test-scores")).collect())
    assert got == pytest.approx(solved(ids, likes), rel=1e-5)


def test_ranks_of_the_odd_table(spark):
    tables = [spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("people", "likes")]
    likes = [(r.src, r.dst, r.times) for r in tables[1].collect()]
    ids = sorted({r.id for r in tables[0].collect()} | {v for s, d, _ in likes for v in (s, d)})
    got = dict(social.like_ranks(spark, data_dir("odd")).collect())
    assert got == pytest.approx(solved(ids, likes), rel=1e-5) and sum(got.values()) == pytest.approx(1)


def test_nobody_likes_anybody(spark):
    none = spark.createDataFrame([], "src long, dst long, weight int")
    got = influence.scores(spark, spark.range(4), none, work_dir(spark, "test-alone")).collect()
    assert [r.score for r in got] == [0.25] * 4


def test_suggestions_do_not_depend_on_how_popular_users_are_split(spark, monkeypatch):
    draw = random.Random(6)
    likes = [(draw.randint(1, 80), draw.choice([1, 1, 1, 2, 3, *range(1, 81)])) for _ in range(700)] + [(5, 5), (5, 1), (5, 1)]
    pairs = {(s, d) for s, d in likes if s != d}
    want = {}
    for u in {s for s, _ in pairs}:
        mine = {d for s, d in pairs if s == u}
        via = Counter(c for v, c in pairs if v in mine and c != u and c not in mine)
        want[u] = [(c, n) for c, n in sorted(via.items(), key=lambda x: (-x[1], x[0]))[:10]]
    table = spark.createDataFrame(likes, "src long, dst long")
    for popular in (5, 10_000):
        monkeypatch.setattr(influence, "POPULAR", popular)
        got = {}
        for r in sorted(influence.suggestions(table).collect()):
            got.setdefault(r.id, []).append((r.suggested_id, r.via))
        assert got == {u: s for u, s in want.items() if s}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_duckdb(spark, folder):
    assert_same_rows(social.like_suggestions(spark, data_dir(folder)), data_dir(folder), social.LIKE_SUGGESTIONS_SQL)
