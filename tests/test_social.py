"""Social graph: the seven-user example, duplicate and missing users, and DuckDB agreement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from tessera.operators import graph as ops
from tessera.plans import social as plans

USERS = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55),
         (6, "Fran", 50), (7, "Alex", 55)]
LIKES = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3), (7, 5, 3), (7, 6, 4)]


def graph(spark, users=USERS, likes=LIKES):
    v = spark.createDataFrame(users, "id long, name string, age int")
    e = spark.createDataFrame(likes, "src long, dst long, times int")
    return ops.build_graph(v, e)


def by_id(df, col):
    return {r.id: r[col] for r in df.collect()}


def test_degrees_and_oldest_followers(spark):
    g = graph(spark)
    prof = ops.degree_profile(g)
    assert by_id(prof, "in_degree") == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 3, 7: 0}
    assert by_id(prof, "out_degree") == {1: 0, 2: 2, 3: 2, 4: 1, 5: 3, 6: 0, 7: 2}
    assert by_id(ops.oldest_follower(g), "follower_name") == {
        1: "David", 2: "Charlie", 3: "Ed", 4: "Bob", 5: "Alex", 6: "Charlie"}
    assert sorted(by_id(ops.balanced_vertices(g), "name").values()) == ["Bob", "David"]
    adults = ops.filter_vertices(g, F.col("age") > 29).collect()
    assert sorted(r.name for r in adults) == ["Alex", "Charlie", "David", "Ed", "Fran"]
    strong = ops.triplets(g).where(F.col("times") > 5).collect()
    assert sorted((r.src_name, r.dst_name, r.times) for r in strong) == [("Bob", "Alice", 7), ("Ed", "Charlie", 8)]


def test_follower_sentences(spark):
    rep = by_id(ops.follower_report(graph(spark)), "message")
    assert rep[1] == "David is the oldest follower of Alice."
    assert rep[7] == "Alex does not have any followers."


def test_ties_go_to_the_smaller_id(spark):
    likes = [x for x in LIKES if (x[0], x[1]) != (3, 6)]
    assert by_id(ops.oldest_follower(graph(spark, likes=likes)), "follower_id")[6] == 5


def test_isolated_self_loop_duplicates_and_missing_users(spark):
    users = USERS + [(8, "Zed", 30), (9, "b", 40), (9, "a", None), (9, None, 99)]
    likes = LIKES + [(8, 8, 1), (10, 1, None)]
    g = graph(spark, users, likes)
    verts = {r.id: (r.name, r.age) for r in g.vertices.collect()}
    assert verts[9] == (None, 99) and verts[10] == (None, None)
    prof = {r.id: (r.in_degree, r.out_degree) for r in ops.degree_profile(g).collect()}
    assert prof[8] == (1, 1) and prof[10] == (0, 1)
    balanced = {r.id for r in ops.balanced_vertices(g).collect()}
    assert {8, 9}.issubset(balanced)
    assert by_id(ops.oldest_follower(g), "follower_id")[8] == 8
    counts = ops.graph_counts(g, F.col("times") > 5).collect()[0]
    assert (counts.n_vertices, counts.n_edges, counts.n_matching) == (10, 12, 2)


def test_degree_sums_equal_edge_count(spark):
    d = data_dir("odd")
    likes = plans.social_graph(spark, d).edges.count()
    assert plans.in_degrees(spark, d).agg(F.sum("in_degree")).first()[0] == likes
    assert plans.out_degrees(spark, d).agg(F.sum("out_degree")).first()[0] == likes


def test_no_python_in_batch_plans(spark):
    plan = plans.social_report_job(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("build_social_graph", plans.BUILD_SOCIAL_GRAPH_SQL),
    ("adults", plans.ADULTS_SQL),
    ("like_triplets", plans.LIKE_TRIPLETS_SQL),
    ("strong_likes", plans.STRONG_LIKES_SQL),
    ("in_degrees", plans.IN_DEGREES_SQL),
    ("out_degrees", plans.OUT_DEGREES_SQL),
    ("degree_profile", plans.DEGREE_PROFILE_SQL),
    ("balanced_people", plans.BALANCED_PEOPLE_SQL),
    ("oldest_follower", plans.OLDEST_FOLLOWER_SQL),
    ("follower_report", plans.FOLLOWER_REPORT_SQL),
    ("likes_received", plans.LIKES_RECEIVED_SQL),
    ("social_graph_counts", plans.SOCIAL_GRAPH_COUNTS_SQL),
    ("social_report_job", plans.SOCIAL_REPORT_SQL),
])
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(plans, name)(spark, d), d, sql)
