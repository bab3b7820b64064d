"""The general graph operators on the seven-user example."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import graph as ops
from tessera.operators import routes
from tessera.operators import walks

USERS = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55),
         (6, "Fran", 50), (7, "Alex", 55)]
LIKES = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3), (7, 5, 3), (7, 6, 4)]


def graph(spark):
    return ops.build_graph(spark.createDataFrame(USERS, "id long, name string, age int"),
                           spark.createDataFrame(LIKES, "src long, dst long, times int"))


def test_map_vertices_and_triplets(spark):
    g = ops.map_vertices(graph(spark), senior=F.col("age") >= 50)
    assert {r.id for r in g.vertices.where("senior").collect()} == {3, 5, 6, 7}
    t = ops.map_triplets(g, same_band=(F.col("src_senior") == F.col("dst_senior")))
    assert t.edges.count() == 10 and "same_band" in t.edges.columns
    assert {(r.src, r.dst) for r in t.edges.where("same_band").collect()} == {(2, 1), (2, 4), (3, 6), (4, 1), (5, 3), (5, 6), (7, 5), (7, 6)}


def test_join_vertices_with_defaults(spark):
    scores = spark.createDataFrame([(1, 10), (3, 30)], "id long, score int")
    v = ops.join_vertices(graph(spark), scores, {"score": 0}).vertices
    assert {r.id: r.score for r in v.collect()} == {1: 10, 2: 0, 3: 30, 4: 0, 5: 0, 6: 0, 7: 0}


def test_aggregate_messages_sums_times_from_adults(spark):
    got = ops.aggregate_messages(graph(spark), F.col("times"), F.sum, where=F.col("src_age") > 29,
                                 src_attrs=["age"], dst_attrs=[])
    assert {r.id: r.value for r in got.collect()} == {1: 1, 2: 6, 3: 8, 5: 3, 6: 10}


def test_filter_triplets_and_min_vertex(spark):
    g = graph(spark)
    heavy = ops.filter_triplets(g, F.col("times") > 5).collect()
    assert {(r.src_name, r.dst_name) for r in heavy} == {("Bob", "Alice"), ("Ed", "Charlie")}
    youngest = ops.min_vertex(g, "age", where=F.col("age") > 27).collect()
    assert [r.name for r in youngest] == ["Alice"]
    assert ops.min_vertex(g, "age", where=F.col("age") > 100).count() == 0


def test_remove_vertices_drops_touching_edges(spark):
    g = ops.remove_vertices(graph(spark), spark.createDataFrame([(2,), (6,)], "id long"))
    assert g.vertices.count() == 5
    assert {(r.src, r.dst) for r in g.edges.collect()} == {(4, 1), (5, 3), (7, 5)}


def test_route_helpers(spark):
    a = spark.createDataFrame([(1, 1, 0.0), (1, 2, None)], "origin long, id long, dist double")
    b = spark.createDataFrame([(3, 3, 0.0)], "origin long, id long, dist double")
    both = routes.union_routes(a, b, b)
    assert both.count() == 4
    assert routes.reachable_only(both).count() == 3


def test_lightest_edge_ignores_self_loops(spark):
    e = spark.createDataFrame([(1, 1, 0.0), (1, 2, 3.0), (3, 1, 3.0)], "src long, dst long, weight double")
    got = {r.id: (r.neighbour, r.src, r.dst) for r in walks.lightest_edge(e).collect()}
    assert got == {1: (2, 1, 2), 2: (1, 1, 2), 3: (1, 3, 1)}
