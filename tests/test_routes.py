"""Routing: a 28-room map with hand-worked answers, tie rules, closures, walks, and DuckDB agreement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from tessera.operators import routes as ops
from tessera.operators import walks
from tessera.operators.graph import Graph, remove_vertices
from tessera.plans import routes as plans
from tessera.session import fingerprint, work_dir
from tessera.sources.reports import read_route_report, write_route_report

# The example building: out-edges per room as (dst, weight).
OUT = {
    1: [(2, 150), (3, 120), (5, 180), (6, 200)], 3: [(2, 70), (4, 75), (6, 130)], 4: [(6, 110), (10, 70)],
    5: [(6, 60)], 7: [(17, 200)], 8: [(2, 90)], 9: [(4, 100), (8, 60), (10, 75), (19, 160)],
    10: [(4, 70), (20, 95)], 11: [(10, 150), (12, 75), (21, 140), (22, 175)],
    12: [(5, 80), (6, 90), (11, 325), (23, 210)], 13: [(9, 380), (11, 325)], 14: [(7, 125)],
    15: [(11, 100), (12, 75), (24, 120)], 16: [(15, 75)], 17: [(18, 60), (25, 130)], 18: [(19, 75)],
    19: [(20, 150), (27, 130)], 21: [(20, 100), (28, 80)], 22: [(23, 65)], 23: [(22, 75)], 24: [(23, 125)],
    26: [(17, 135), (25, 70)], 27: [(26, 80)], 28: [(27, 150)],
}
EDGES = [(s, d, float(w)) for s, outs in OUT.items() for d, w in outs]
EXITS = [1, 13, 14, 16]

# Nearest exit per room: (origin, dist, path).
NEAREST = {
    1: (1, 0, []), 2: (1, 150, [1]), 3: (1, 120, [1]), 4: (1, 195, [1, 3]), 5: (1, 180, [1]), 6: (1, 200, [1]),
    7: (14, 125, [14]), 8: (13, 440, [13, 9]), 9: (13, 380, [13]), 10: (1, 265, [1, 3, 4]),
    11: (16, 175, [16, 15]), 12: (16, 150, [16, 15]), 13: (13, 0, []), 14: (14, 0, []), 15: (16, 75, [16]),
    16: (16, 0, []), 17: (14, 325, [14, 7]), 18: (14, 385, [14, 7, 17]), 19: (14, 460, [14, 7, 17, 18]),
    20: (1, 360, [1, 3, 4, 10]), 21: (16, 315, [16, 15, 11]), 22: (16, 350, [16, 15, 11]),
    23: (16, 320, [16, 15, 24]), 24: (16, 195, [16, 15]), 25: (14, 455, [14, 7, 17]),
    26: (16, 625, [16, 15, 11, 21, 28, 27]), 27: (16, 545, [16, 15, 11, 21, 28]), 28: (16, 395, [16, 15, 11, 21]),
}

FROM_ONE = {1: 0, 2: 150, 3: 120, 4: 195, 5: 180, 6: 200, 10: 265, 20: 360}

WALKS = {
    1: [1, 3, 2, 8, 9, 10, 4, 6, 5, 12, 11, 15, 16],
    13: [13, 11, 12, 15, 16],
    14: [14, 7, 17, 18, 19, 27, 26, 25],
    16: [16, 15, 12, 11, 21, 28, 27, 26, 25, 17, 18, 19, 20, 10, 4, 3, 2, 8, 9, 13],
}


def write_map(spark, folder, edges, rooms=range(1, 29), exits=EXITS, closures=()):
    """A data folder with the map tables (room names N<id>, one building)."""
    spark.createDataFrame([(r, f"N{r}", "B", 0) for r in rooms], "id long, name string, building string, floor int") \
        .write.parquet(f"{folder}/rooms.parquet")
    spark.createDataFrame(edges, "src long, dst long, weight double").write.parquet(f"{folder}/passages.parquet")
    spark.createDataFrame([(e, f"Exit {e}") for e in exits], "room_id long, label string") \
        .write.parquet(f"{folder}/exits.parquet")
    spark.createDataFrame([(c, None, None) for c in closures], "room_id long, closed_at timestamp, reason string") \
        .write.parquet(f"{folder}/closures.parquet")
    return folder


@pytest.fixture(scope="module")
def building(spark):
    return write_map(spark, work_dir(spark, "test-map"), EDGES)


def small_graph(spark, edges):
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    v = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return Graph(v, e)


def test_nearest_exit_table(spark, building):
    got = {r.id: (r.origin, r.dist, list(r.path)) for r in plans.nearest_exit(spark, building).collect()}
    assert got == NEAREST
    assert sum(v[1] for v in got.values()) == 7185


def test_nearest_equals_reduced_per_exit_routes(spark, building):
    per_exit = plans.routes_from_exits(spark, building)
    assert per_exit.count() == 58
    assert {r.id: r.dist for r in per_exit.where("origin = 1").collect()} == FROM_ONE
    reduced = {r.id: (r.origin, r.dist, list(r.path)) for r in ops.nearest_of(per_exit).collect()}
    assert reduced == NEAREST


def test_route_laws(spark, building):
    r = plans.routes_from_exits(spark, building).collect()
    dist = {(x.origin, x.id): x.dist for x in r}
    w = {(s, d): wt for s, d, wt in EDGES}
    for x in r:
        hops = list(x.path) + [x.id]
        assert sum(w[(a, b)] for a, b in zip(hops, hops[1:])) == x.dist
        for (s, d), wt in w.items():
            if (x.origin, s) in dist and (x.origin, d) in dist:
                assert dist[(x.origin, d)] <= dist[(x.origin, s)] + wt


def test_shortest_paths_include_unreachable(spark, building):
    rows = {r.id: r.dist for r in plans.shortest_paths(spark, building).collect()}
    assert len(rows) == 28 and {k: v for k, v in rows.items() if v is not None} == FROM_ONE


def test_blocking_vertices(spark):
    g = small_graph(spark, EDGES)
    one = spark.createDataFrame([(1,)], "origin long")
    for blocked, expected in (([5], {k: v for k, v in FROM_ONE.items() if k != 5}),
                              ([3], {1: 0, 2: 150, 5: 180, 6: 200}), ([1], {})):
        b = spark.createDataFrame([(x,) for x in blocked], "id long")
        gb = remove_vertices(g, b)
        origins = one.join(gb.vertices.withColumnRenamed("id", "origin"), "origin", "left_semi")
        r = ops.routes(spark, gb, origins, work_dir(spark, "test-block"), with_paths=False)
        assert {x.id: x.dist for x in r.collect()} == expected


def test_closures_and_rerouting(spark):
    folder = write_map(spark, work_dir(spark, "test-closed"), EDGES, closures=[3, 3, 15, 99])
    after = plans.routes_avoiding_closures(spark, folder).collect()
    assert {(x.origin, x.id) for x in after if x.id in (3, 15)} == set()
    assert {x.id: x.dist for x in after if x.origin == 1} == {1: 0, 2: 150, 5: 180, 6: 200}
    rer = {r.id: (r.dist_before, r.dist_after) for r in plans.rerouted_rooms(spark, folder).collect()}
    assert 3 not in rer and 15 not in rer
    assert rer[4] == (195, 480) and rer[11] == (175, 325)


def distances(edges, rooms, exits):
    """Least distances from any exit, by plain relaxation."""
    vertices = set(rooms) | {v for s, d, _ in edges for v in (s, d)}
    dist = {e: 0.0 for e in exits if e in vertices}
    for _ in vertices:
        for s, d, w in edges:
            if s in dist and dist[s] + w < dist.get(d, float("inf")):
                dist[d] = dist[s] + w
    return dist


def test_each_closure_alone(spark):
    # Room 40 is not on the map; exit 30 is no listed room and leads only to room 8; 31 ties with exit 13.
    edges = EDGES + [(30, 8, 5.0), (13, 31, 0.0), (31, 9, 380.0)]
    rooms, exits, closures = list(range(1, 29)), [*EXITS, 30, 31], [*range(1, 29), 31, 40, 3, 3]
    folder = write_map(spark, work_dir(spark, "test-closures"), edges, rooms, exits, closures)
    before, expected = distances(edges, rooms, exits), {}
    for c in closures:
        after = distances([e for e in edges if c not in e[:2]], [r for r in rooms if r != c], [e for e in exits if e != c])
        others = [v for v in before if v != c]
        expected[c] = (sum(after.get(v, 0) > before[v] for v in others), sum(v not in after for v in others))
    got = plans.closure_impact(spark, folder).collect()
    assert len(got) == len(expected) and {r.room_id: (r.longer, r.lost) for r in got} == expected
    assert expected[8][1] == 1 and expected[40] == (0, 0)


def test_closure_impact_by_hand(spark):
    folder = write_map(spark, work_dir(spark, "test-closures"), EDGES, closures=[1, 2, 3])
    # Without 3, rooms 4, 10 and 20 are reached from 16 by 11. Without exit 1, room 3 is lost as well.
    assert {tuple(r) for r in plans.closure_impact(spark, folder).collect()} == {(1, 6, 1), (2, 0, 0), (3, 3, 0)}


def test_map_views_by_hand(spark):
    # Room 6 is known from a passage only; the passage 5->1 is unusable; 4 and 5 are reached from nowhere.
    edges = [(1, 2, 4.0), (2, 3, 1.0), (2, 3, 9.0), (3, 2, 1.0), (3, 6, 2.0), (5, 1, -1.0)]
    folder = write_map(spark, work_dir(spark, "test-views"), edges, rooms=range(1, 6), exits=[1])
    rows = lambda query: sorted(tuple(r) for r in query(spark, folder).collect())
    assert rows(plans.route_graph_counts) == [(6, 5, 1)]
    assert rows(plans.route_degrees) == [(1, 0, 1, False), (2, 2, 2, True), (3, 2, 2, True), (4, 0, 0, True),
                                         (5, 0, 0, True), (6, 1, 0, False)]
    assert rows(plans.route_triplets) == [
        (1, "N1", "B", 2, "N2", "B", 4.0), (2, "N2", "B", 3, "N3", "B", 1.0), (2, "N2", "B", 3, "N3", "B", 9.0),
        (3, "N3", "B", 2, "N2", "B", 1.0), (3, "N3", "B", 6, None, None, 2.0)]
    assert [r[0] for r in rows(plans.unreachable_rooms)] == [4, 5]
    assert rows(plans.exit_load) == [(1, 4, 7.0, 4.0)]  # rooms 1, 2, 3 and 6 at 0, 4, 5 and 7
    assert rows(plans.closest_non_exit_room) == [(2, 1, 4.0)]
    assert rows(plans.exit_coverage_by_building) == [("B", 5, 3, 3)]


def test_greedy_walks(spark, building):
    w = plans.greedy_walks(spark, building).collect()
    got = {}
    for r in sorted(w, key=lambda r: (r.origin, r.step)):
        got.setdefault(r.origin, []).append(r.id)
    assert got == WALKS
    weights = {o: sum(r.weight for r in w if r.origin == o and r.step > 0) for o in WALKS}
    assert weights == {1: 985, 13: 550, 14: 740, 16: 2000}


@pytest.mark.parametrize("edges,origins,vertex,expected", [
    ([(1, 2, 1.0), (1, 3, 2.0), (2, 4, 2.0), (3, 4, 1.0)], [1], 4, (1, 3.0, [1, 3])),
    ([(1, 2, 1.0), (1, 3, 1.0), (2, 4, 1.0), (3, 4, 1.0)], [1], 4, (1, 2.0, [1, 2])),
    ([(1, 3, 5.0), (2, 3, 5.0)], [1, 2], 3, (1, 5.0, [1])),
    ([(1, 2, 0.0), (2, 1, 0.0)], [1], 2, (1, 0.0, [1])),
])
def test_tie_rules(spark, edges, origins, vertex, expected):
    g = small_graph(spark, edges)
    o = spark.createDataFrame([(x,) for x in origins], "origin long")
    r = ops.routes(spark, g, o, work_dir(spark, "test-ties"), per_origin=False)
    got = {x.id: (x.origin, x.dist, list(x.path)) for x in r.collect()}
    assert got[vertex] == expected
    assert got[origins[0]] == (origins[0], 0.0, [])


def test_unusable_weights_are_quarantined(spark):
    p = spark.createDataFrame([(1, 2, None), (1, 2, float("nan")), (1, 2, float("inf")), (1, 2, float("-inf")),
                               (1, 2, -1.0), (1, 2, 0.0)], "src long, dst long, weight double")
    assert [r.reason for r in ops.passage_problems(p).collect()] == ["null", "nan", "infinite", "infinite", "negative"]
    assert ops.valid_passages(p).count() == 1


def test_round_limit_raises(spark, building):
    g = small_graph(spark, EDGES)
    o = spark.createDataFrame([(16,)], "origin long")
    with pytest.raises(RuntimeError):
        ops.shortest_distances(spark, g.edges, o, work_dir(spark, "test-limit"), max_rounds=2)


def test_resume_from_completed_rounds(spark):
    g = small_graph(spark, EDGES)
    o = spark.createDataFrame([(16,)], "origin long")
    work = work_dir(spark, "test-resume")
    with pytest.raises(RuntimeError):
        ops.shortest_distances(spark, g.edges, o, work, max_rounds=3)
    state = ops.shortest_distances(spark, g.edges, o, work)
    fresh = ops.shortest_distances(spark, g.edges, o, work_dir(spark, "test-fresh"))
    assert sorted(state.collect()) == sorted(fresh.collect())


def test_lightest_edge_either_direction(spark):
    lw = {r.id: (r.neighbour, r.weight) for r in walks.lightest_edge(small_graph(spark, EDGES).edges).collect()}
    assert lw[12] == (11, 75.0) and lw[2] == (3, 70.0)


ORACLES = [
    ("validate_passages", plans.VALIDATE_PASSAGES_SQL),
    ("route_graph_counts", plans.ROUTE_GRAPH_COUNTS_SQL),
    ("route_triplets", plans.ROUTE_TRIPLETS_SQL),
    ("route_degrees", plans.ROUTE_DEGREES_SQL),
    ("lightest_passage", plans.LIGHTEST_PASSAGE_SQL),
    ("routes_from_exits", plans.ROUTES_FROM_EXITS_SQL),
    ("nearest_exit", plans.NEAREST_EXIT_SQL),
    ("shortest_paths", plans.SHORTEST_PATHS_SQL),
    ("routes_avoiding_closures", plans.ROUTES_AVOIDING_CLOSURES_SQL),
    ("rerouted_rooms", plans.REROUTED_ROOMS_SQL),
    ("unreachable_rooms", plans.UNREACHABLE_ROOMS_SQL),
    ("exit_load", plans.EXIT_LOAD_SQL),
    ("closest_non_exit_room", plans.CLOSEST_NON_EXIT_ROOM_SQL),
    ("route_report", plans.ROUTE_REPORT_SQL),
    ("evacuation_routes_job", plans.NEAREST_EXIT_SQL),
    ("greedy_walks", plans.GREEDY_WALKS_SQL),
    ("walk_used_passages", plans.WALK_USED_PASSAGES_SQL),
    ("exit_coverage_by_building", plans.EXIT_COVERAGE_BY_BUILDING_SQL),
    ("passage_load", plans.PASSAGE_LOAD_SQL),
]
# Every query runs on the odd tables (nulls, repeats, bad weights); the central ones also
# on a clean scale factor.
CASES = [("odd", n, q) for n, q in ORACLES] + [
    ("sf0.001", n, q) for n, q in ORACLES if n in ("routes_from_exits", "nearest_exit", "greedy_walks")]


@pytest.mark.parametrize("folder,name,sql", CASES)
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(plans, name)(spark, d), d, sql)


def test_report_reads_back(spark, building):
    out = work_dir(spark, "test-report")
    rows = plans.route_report(spark, building, out=out)
    from tessera.sources.reports import read_route_report
    back = sorted(read_route_report(spark, f"{out}/report").collect())
    assert back == sorted(rows.select("name", "shortest", "path").collect())
    assert ("N1", 0.0, "") in [tuple(r) for r in back]
    with pytest.raises(Exception):
        plans.route_report(spark, building, out=out)


def test_passage_load_on_example(spark, building):
    load = {(r.src, r.dst): r.routes for r in plans.passage_load(spark, building).collect()}
    # 16->15 carries the routes of 15, 11, 12, 21, 22, 23, 24, 26, 27, 28;
    # 1->3 those of 3, 4, 10, 20; 14->7 those of 7, 17, 18, 19, 25.
    assert load[(16, 15)] == 10
    assert load[(1, 3)] == 4 and load[(14, 7)] == 5
    assert sum(load.values()) == sum(len(p) for _, _, p in NEAREST.values())


def test_evacuation_job_reports_and_resumes(spark, building):
    out = work_dir(spark, "test-evacuation")
    first = sorted(plans.evacuation_routes_job(spark, building, out=out).collect())
    again = sorted(plans.evacuation_routes_job(spark, building, out=out).collect())
    assert first == again and len(first) == 28
    assert plans.read_evacuation_report(spark, out, "nearest").count() == 28
    assert plans.read_evacuation_report(spark, out, "combined").count() == 58
    by_exit = spark.read.option("sep", "\t").option("header", True).csv(f"{out}/reports/by_exit")
    assert {r.origin for r in by_exit.select("origin").distinct().collect()} == {1, 13, 14, 16}
    assert spark.read.parquet(f"{out}/quarantine").count() == 0


def test_closures_never_shorten_a_route(spark):
    d = data_dir("odd")
    before = {(r.origin, r.id): r.dist for r in plans.routes_from_exits(spark, d).collect()}
    after = plans.routes_avoiding_closures(spark, d).collect()
    assert after and all(r.dist >= before[(r.origin, r.id)] for r in after)


def test_walks_with_cut_short_choice_lists(spark):
    valid = small_graph(spark, EDGES).edges
    origins = spark.createDataFrame([(o,) for o in WALKS], "origin long")
    w = walks.greedy_walks(spark, valid, origins, work_dir(spark, "test-walk-lists"), steps_per_round=3, list_size=1)
    got = {}
    for r in sorted(w.collect(), key=lambda r: (r.origin, r.step)):
        got.setdefault(r.origin, []).append(r.id)
    assert got == WALKS


def test_an_exit_known_only_through_a_closed_room_has_no_route(spark):
    # Exit 50 is not among the rooms; its only passage leads to room 2, which is closed.
    folder = write_map(spark, work_dir(spark, "test-hidden-exit"), [(1, 2, 5.0), (2, 1, 5.0), (50, 2, 1.0), (2, 50, 1.0)], closures=[2], exits=[1, 50],
                       rooms=[1, 2])
    assert [(r.origin, r.id) for r in plans.routes_avoiding_closures(spark, folder).collect()] == [(1, 1)]
    lost = {r.id: r.dist_after for r in plans.rerouted_rooms(spark, folder).collect()}
    assert lost == {50: None}


def test_a_stop_in_the_middle_of_a_write_is_resumed(spark):
    g, o = small_graph(spark, EDGES), spark.createDataFrame([(16,)], "origin long")
    want = sorted(ops.routes(spark, g, o, work_dir(spark, "test-whole")).collect())
    work = work_dir(spark, "test-torn")
    run = f"{work}/inputs-{fingerprint(g.edges, o)}"
    junk = spark.range(3).select("id", F.lit("half written").alias("junk"))
    for step in ("dist/round=000000", "dist/round=000002", "dist/edges=0", "path/paths=0", "path/paths=1"):
        junk.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{run}/{step}")
    assert sorted(ops.routes(spark, g, o, work).collect()) == want
    assert sorted(ops.routes(spark, g, o, work).collect()) == want


def test_changed_inputs_start_anew(spark):
    o, work = spark.createDataFrame([(1,)], "origin long"), work_dir(spark, "test-changed")
    for weight in (5.0, 50.0):
        got = ops.routes(spark, small_graph(spark, [(1, 2, weight)]), o, work, with_paths=False)
        assert {r.id: r.dist for r in got.collect()} == {1: 0.0, 2: weight}


def test_report_names_read_back_unchanged(spark):
    names = [" Hall ", "a\tb", "two\nlines", "cr\r", 'say "hi"', '"', "back\\slash", "\\n", "\\", "", "Saal, 1. Stock"]
    rows = spark.createDataFrame([(n, float(i), "1->2") for i, n in enumerate(names)], "name string, shortest double, path string")
    out = work_dir(spark, "test-names")
    write_route_report(rows, f"{out}/report")
    back = read_route_report(spark, f"{out}/report").collect()
    assert {int(r.shortest): r.name for r in back} == dict(enumerate(names))
