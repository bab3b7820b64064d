"""Evacuation routing over a building map: ``rooms``, ``passages`` (directed, weighted in
seconds), ``exits`` and ``closures``.

Valid passages have a non-null, finite, non-negative weight. The routing graph has the
rooms plus valid passage endpoints as vertices and, per room pair, the lightest valid
passage (self-links ignored). Origins are the distinct exits that are vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import routes as ops
from tessera.operators import walks
from tessera.operators.graph import Graph, degrees
from tessera.session import cut_lineage, path_exists, work_dir
from tessera.sources.reports import read_route_report, route_report_rows, write_route_report
from tessera.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "rooms"), read_table(spark, data_dir, "passages"),
            read_table(spark, data_dir, "exits"))


def _graph(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    rooms, passages, exits = _tables(spark, data_dir)
    g = ops.route_graph(rooms, passages)
    return g, ops.origins_of(g, exits)


def _blocked_graph(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame, DataFrame]:
    rooms, passages, exits = _tables(spark, data_dir)
    blocked = read_table(spark, data_dir, "closures").select(F.col("room_id").alias("id")).distinct()
    closed = lambda column: blocked.select(F.col("id").alias(column))
    open_passages = passages.join(closed("src"), "src", "left_anti").join(closed("dst"), "dst", "left_anti")
    g = ops.route_graph(rooms.join(blocked, "id", "left_anti"), open_passages.select(*passages.columns))
    return g, ops.origins_of(g, exits), blocked


def validate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages whose weight is null, NaN, infinite or negative, with the reason."""
    return ops.passage_problems(read_table(spark, data_dir, "passages"))


def routes_from_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes from each exit to every room it reaches."""
    g, origins = _graph(spark, data_dir)
    return ops.routes(spark, g, origins, work_dir(spark, "routes-from-exits"), resumable=False)


def nearest_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reachable room's closest exit (ties to the smaller exit id), distance and route."""
    g, origins = _graph(spark, data_dir)
    return ops.routes(spark, g, origins, work_dir(spark, "nearest-exit"), resumable=False, per_origin=False)


def backup_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room's nearest exit, and the next nearest in case that one is locked; nulls where there is none."""
    g, origins = _graph(spark, data_dir)
    near = ops.nearest_origins(spark, g.edges, origins, work_dir(spark, "backup-exits"))
    pick = lambda column, rank: F.max(F.when(F.col("rank") == rank, F.col(column)))
    pairs = near.groupBy("id").agg(pick("origin", 1).alias("exit_id"), pick("dist", 1).alias("dist"),
                                   pick("origin", 2).alias("backup_id"), pick("dist", 2).alias("backup_dist"))
    return read_table(spark, data_dir, "rooms").select("id").join(pairs, "id", "left")


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and route from the smallest exit id to every room (null when unreachable)."""
    g, origins = _graph(spark, data_dir)
    first = origins.agg(F.min("origin").alias("origin")).where(F.col("origin").isNotNull())
    r = ops.routes(spark, g, first, work_dir(spark, "shortest-paths"), resumable=False)
    return g.vertices.select("id").join(r, "id", "left").select("id", "dist", "path")


def routes_avoiding_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes from each exit with every closed room and its passages removed."""
    g, origins, _ = _blocked_graph(spark, data_dir)
    return ops.routes(spark, g, origins, work_dir(spark, "routes-avoiding"), resumable=False)


def rerouted_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rooms whose nearest-exit distance grows, or is lost, when closed rooms are removed."""
    g, origins = _graph(spark, data_dir)
    gb, origins_b, blocked = _blocked_graph(spark, data_dir)
    before = ops.routes(spark, g, origins, work_dir(spark, "rerouted-before"), resumable=False, per_origin=False, with_paths=False)
    after = ops.routes(spark, gb, origins_b, work_dir(spark, "rerouted-after"), resumable=False, per_origin=False, with_paths=False)
    joined = (before.join(blocked, "id", "left_anti")
              .join(after.select("id", F.col("dist").alias("dist_after"), F.col("origin").alias("origin_after")), "id", "left"))
    return joined.where(F.col("dist_after").isNull() | (F.col("dist_after") > F.col("dist"))).select(
        "id", F.col("dist").alias("dist_before"), "dist_after", "origin_after")


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed room, how many rooms get a longer way from their nearest exit, or none, if it alone is closed.

    An exit that is no listed room and has passages only to the closed room is lost with it.
    """
    rooms, passages, exits = _tables(spark, data_dir)
    closed = read_table(spark, data_dir, "closures").select(F.col("room_id").alias("closed")).distinct()
    g = ops.route_graph(rooms, passages)
    origins = ops.origins_of(g, exits)
    ends = ops.valid_passages(passages).select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))).alias("e")).select("e.*")
    lone = (ends.join(origins, ends.id == origins.origin, "left_semi").join(rooms, "id", "left_anti")
            .groupBy("id").agg(F.min("other").alias("closed"), F.max("other").alias("last"))
            .where("closed = last").select("closed", "id"))
    changes = ops.single_closures(spark, g, origins, closed, lone, work_dir(spark, "closure-impact"))
    counts = changes.groupBy("closed").agg(F.count_if(F.col("dist_after") > F.col("dist_before")).alias("longer"),
                                           F.count_if(F.col("dist_after").isNull()).alias("lost"))
    return closed.join(counts, "closed", "left").select(
        F.col("closed").alias("room_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("longer", "lost")])


def unreachable_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that no exit reaches along valid passages."""
    rooms = read_table(spark, data_dir, "rooms")
    g, origins = _graph(spark, data_dir)
    reached = ops.reachable(spark, g.edges, origins, work_dir(spark, "reachable"))
    return rooms.join(reached, "id", "left_anti").select("id", "name", "building")


def _nearest_distances(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    g, origins = _graph(spark, data_dir)
    return ops.routes(spark, g, origins, work_dir(spark, name), resumable=False, per_origin=False, with_paths=False), origins


def exit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exit: rooms it is nearest to, their farthest and mean distance."""
    near, _ = _nearest_distances(spark, data_dir, "exit-load")
    return near.groupBy("origin").agg(F.count(F.lit(1)).alias("rooms"), F.max("dist").alias("max_dist"),
                                      F.avg("dist").alias("mean_dist"))


def closest_non_exit_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reachable room closest to any exit that is not itself an exit."""
    near, origins = _nearest_distances(spark, data_dir, "closest-room")
    rest = near.join(origins.withColumnRenamed("origin", "id"), "id", "left_anti")
    return rest.orderBy("dist", "id").limit(1).select("id", "origin", "dist")


def route_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the nearest-exit table as a tab-separated report and return its rows."""
    rooms = read_table(spark, data_dir, "rooms")
    g, origins = _graph(spark, data_dir)
    run = out or work_dir(spark, "route-report")
    if path_exists(spark, f"{run}/report"):
        raise FileExistsError(f"{run}/report already exists")
    near = ops.routes(spark, g, origins, f"{run}/work", per_origin=False)
    rows = cut_lineage(route_report_rows(near, rooms))
    write_route_report(rows, f"{run}/report")
    return rows.select("id", "name", "shortest", "path")


def evacuation_routes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Routes from every exit, the nearest exit of every room, and their reports.

    Under ``out``: ``quarantine`` (unusable passages), ``work`` (per-round state; calling
    again with the same ``out`` resumes from the last completed round), and reports
    ``reports/by_exit/origin=<id>``, ``reports/combined`` and ``reports/nearest``.
    Returns the nearest-exit rows.
    """
    rooms, passages, exits = _tables(spark, data_dir)
    resumable, out = out is not None, out or work_dir(spark, "evacuation-routes")
    ops.passage_problems(passages).write.mode("overwrite").parquet(f"{out}/quarantine")
    g = ops.route_graph(rooms, passages)
    all_routes = ops.routes(spark, g, ops.origins_of(g, exits), f"{out}/work", resumable=resumable)
    all_routes = cut_lineage(all_routes)
    near = cut_lineage(ops.nearest_of(all_routes))
    # Reports are pure functions of the routes, so a resumed run rewrites them.
    write_route_report(route_report_rows(all_routes, rooms), f"{out}/reports/by_exit", by_origin=True, mode="overwrite")
    write_route_report(route_report_rows(all_routes, rooms), f"{out}/reports/combined", mode="overwrite")
    write_route_report(route_report_rows(near, rooms), f"{out}/reports/nearest", mode="overwrite")
    return near.select("origin", "id", "dist", "path")


def exit_coverage_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: rooms, rooms some exit reaches, and rooms whose nearest exit is in the same building.

    Rooms served only through another building's exit depend on routes that leave their
    building; rooms not reached at all have no evacuation route.
    """
    rooms = read_table(spark, data_dir, "rooms").select("id", "building")
    near, _ = _nearest_distances(spark, data_dir, "exit-coverage")
    exit_building = rooms.select(F.col("id").alias("origin"), F.col("building").alias("exit_building"))
    served = near.select("id", "origin").join(exit_building, "origin", "left")
    per_room = rooms.join(served, "id", "left")
    return per_room.groupBy("building").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count("origin").alias("reachable"),
        F.count(F.when(F.col("exit_building") == F.col("building"), 1)).alias("own_exit"),
    )


def passage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passage used by a nearest-exit route: how many rooms' routes pass along it.

    The passage into a room carries the routes of that room and of all rooms behind it, so the
    counts add up along the tree of predecessors.
    """
    g, origins = _graph(spark, data_dir)
    work = work_dir(spark, "passage-load")
    near = ops.shortest_distances(spark, g.edges, origins, f"{work}/dist", per_origin=False)
    preds = ops.predecessors(near, ops.stored_edges(spark, g.edges, f"{work}/dist"), per_origin=False)
    return ops.subtree_sizes(spark, preds, f"{work}/load").select(
        F.col("pred").alias("src"), F.col("id").alias("dst"), F.col("n").alias("routes"))


def read_evacuation_report(spark: SparkSession, out: str, which: str = "nearest") -> DataFrame:
    """Read back one report of an evacuation-routes run (``nearest``, ``combined`` or ``by_exit``)."""
    return read_route_report(spark, f"{out}/reports/{which}")


def greedy_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each exit, the greedy walk along the lightest passage to an unvisited room."""
    rooms, passages, exits = _tables(spark, data_dir)
    valid = ops.valid_passages(passages).where(F.col("src") != F.col("dst"))
    origins = _walk_origins(rooms, valid, exits)
    return walks.greedy_walks(spark, valid, origins, work_dir(spark, "greedy-walks"))


def _walk_origins(rooms: DataFrame, valid: DataFrame, exits: DataFrame) -> DataFrame:
    ids = rooms.select("id").unionByName(valid.select(F.explode(F.array("src", "dst")).alias("id")))
    return (exits.select(F.col("room_id").alias("id")).distinct().join(ids, "id", "left_semi")
            .select(F.col("id").alias("origin")))


def walk_used_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passages row marked used by an exit's walk, with the step that used it."""
    rooms, passages, exits = _tables(spark, data_dir)
    valid = ops.valid_passages(passages).where(F.col("src") != F.col("dst"))
    w = walks.greedy_walks(spark, valid, _walk_origins(rooms, valid, exits), work_dir(spark, "walk-marks"))
    return walks.used_edges(w, passages)


def lightest_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every room touched by a valid passage, the cheapest one in either direction."""
    passages = read_table(spark, data_dir, "passages")
    return walks.lightest_edge(ops.valid_passages(passages))


def route_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, valid passage rows and rejected passage rows, in one aggregation."""
    rooms = read_table(spark, data_dir, "rooms")
    passages = read_table(spark, data_dir, "passages")
    ok = ops.is_valid_weight()
    tagged = rooms.select("id", F.lit(0).alias("e"), F.lit(0).alias("r")).unionByName(
        passages.select(F.when(ok, F.col("src")).alias("id"), F.when(ok, 1).otherwise(0).alias("e"),
                        F.when(ok, 0).otherwise(1).alias("r"))).unionByName(
        passages.where(ok).select(F.col("dst").alias("id"), F.lit(0).alias("e"), F.lit(0).alias("r")))
    return tagged.agg(F.count_distinct("id").alias("n_vertices"),
                      F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("n_edges"),
                      F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("n_rejected"))


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid passage row with both rooms' names and buildings."""
    rooms = read_table(spark, data_dir, "rooms").select("id", "name", "building")
    valid = ops.valid_passages(read_table(spark, data_dir, "passages"))
    s = rooms.select(F.col("id").alias("src"), F.col("name").alias("src_name"), F.col("building").alias("src_building"))
    d = rooms.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"), F.col("building").alias("dst_building"))
    return valid.join(s, "src", "left").join(d, "dst", "left").select(
        "src", "src_name", "src_building", "dst", "dst_name", "dst_building", "weight")


def route_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every room over valid passage rows, with balance flagged."""
    rooms = read_table(spark, data_dir, "rooms")
    valid = ops.valid_passages(read_table(spark, data_dir, "passages"))
    ids = rooms.select("id").unionByName(valid.select(F.explode(F.array("src", "dst")).alias("id"))).distinct()
    prof = ids.join(degrees(valid), "id", "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"), F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
    return prof.withColumn("balanced", F.col("in_degree") == F.col("out_degree"))


def _valid_cte(avoid_closures: bool = False) -> str:
    drop = " AND src NOT IN (SELECT room_id FROM closures) AND dst NOT IN (SELECT room_id FROM closures)" \
        if avoid_closures else ""
    rooms = "(SELECT * FROM rooms WHERE id NOT IN (SELECT room_id FROM closures))" if avoid_closures else "rooms"
    return f"""
valid AS (SELECT * FROM passages WHERE weight IS NOT NULL AND isfinite(weight) AND weight >= 0{drop}),
verts AS (SELECT id FROM {rooms} UNION SELECT src FROM valid UNION SELECT dst FROM valid),
e AS (SELECT src, dst, min(weight) AS w FROM valid WHERE src <> dst GROUP BY src, dst),
o AS (SELECT DISTINCT room_id AS origin FROM exits WHERE room_id IN (SELECT id FROM verts))"""


def _per_origin_cte(avoid_closures: bool = False) -> str:
    return _valid_cte(avoid_closures) + """,
sp AS (WITH RECURSIVE r(origin, id, dist, hops) USING KEY (origin, id) AS (
  SELECT origin, origin, 0::DOUBLE, 0 FROM o
  UNION
  (SELECT c.origin, c.id, c.dist, c.hops FROM (
     SELECT s.origin, e.dst AS id, arg_min(s.dist + e.w, (s.dist + e.w, s.hops + 1)) AS dist,
            arg_min(s.hops + 1, (s.dist + e.w, s.hops + 1)) AS hops
     FROM r s JOIN e ON e.src = s.id GROUP BY s.origin, e.dst) c
   LEFT JOIN recurring.r p ON p.origin = c.origin AND p.id = c.id
   WHERE p.id IS NULL OR (c.dist, c.hops) < (p.dist, p.hops))
) SELECT * FROM r),
pred AS (
  SELECT t.origin, t.id, s.id AS pred FROM sp s JOIN e ON e.src = s.id
  JOIN sp t ON t.origin = s.origin AND t.id = e.dst AND t.dist = s.dist + e.w AND t.hops = s.hops + 1
  QUALIFY row_number() OVER (PARTITION BY t.origin, t.id ORDER BY s.dist DESC, s.id) = 1),
route AS (WITH RECURSIVE q(origin, id, path) AS (
  SELECT origin, id, []::BIGINT[] FROM sp WHERE origin = id AND hops = 0
  UNION ALL
  SELECT p.origin, p.id, list_append(q.path, q.id) FROM q JOIN pred p ON p.origin = q.origin AND p.pred = q.id
) SELECT origin, id, dist, path FROM q JOIN sp USING (origin, id))"""


VALID_CTE = _valid_cte()
PER_ORIGIN_CTE = _per_origin_cte()

ROUTES_FROM_EXITS_SQL = f"WITH {PER_ORIGIN_CTE} SELECT origin, id, dist, path FROM route"

NEAREST_EXIT_SQL = f"""WITH {PER_ORIGIN_CTE}
SELECT origin, id, dist, path FROM route
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1"""

BACKUP_EXITS_SQL = f"""WITH {PER_ORIGIN_CTE}, n AS (
  SELECT id, origin, dist, row_number() OVER (PARTITION BY id ORDER BY dist, origin) AS place FROM sp)
SELECT r.id, a.origin AS exit_id, a.dist, b.origin AS backup_id, b.dist AS backup_dist FROM rooms r
LEFT JOIN n a ON a.id = r.id AND a.place = 1 LEFT JOIN n b ON b.id = r.id AND b.place = 2"""

SHORTEST_PATHS_SQL = f"""WITH {PER_ORIGIN_CTE}
SELECT v.id, r.dist, r.path FROM verts v
LEFT JOIN (SELECT * FROM route WHERE origin = (SELECT min(origin) FROM o)) r ON r.id = v.id"""

EXIT_LOAD_SQL = f"""WITH {PER_ORIGIN_CTE}, n AS (
  SELECT origin, id, dist FROM sp QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1)
SELECT origin, count(*)::BIGINT AS rooms, max(dist) AS max_dist, avg(dist) AS mean_dist FROM n GROUP BY origin"""

CLOSEST_NON_EXIT_ROOM_SQL = f"""WITH {PER_ORIGIN_CTE}, n AS (
  SELECT origin, id, dist FROM sp QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1)
SELECT id, origin, dist FROM n WHERE id NOT IN (SELECT origin FROM o) ORDER BY dist, id LIMIT 1"""

UNREACHABLE_ROOMS_SQL = f"""WITH {PER_ORIGIN_CTE}
SELECT id, name, building FROM rooms WHERE id NOT IN (SELECT id FROM sp)"""

ROUTE_REPORT_SQL = f"""WITH {PER_ORIGIN_CTE}, n AS (
  SELECT origin, id, dist, path FROM route QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1)
SELECT n.id, coalesce(r.name, '') AS name, n.dist AS shortest, array_to_string(n.path, '->') AS path
FROM n LEFT JOIN rooms r ON r.id = n.id"""

VALIDATE_PASSAGES_SQL = """
SELECT src, dst, weight, CASE WHEN weight IS NULL THEN 'null' WHEN isnan(weight) THEN 'nan'
                              WHEN isinf(weight) THEN 'infinite' ELSE 'negative' END AS reason
FROM passages WHERE weight IS NULL OR isnan(weight) OR isinf(weight) OR weight < 0"""

ROUTE_GRAPH_COUNTS_SQL = f"""WITH {VALID_CTE}
SELECT (SELECT count(*) FROM verts)::BIGINT AS n_vertices, (SELECT count(*) FROM valid)::BIGINT AS n_edges,
       (SELECT count(*) FROM passages)::BIGINT - (SELECT count(*) FROM valid)::BIGINT AS n_rejected"""

ROUTE_TRIPLETS_SQL = f"""WITH {VALID_CTE}
SELECT v.src, s.name AS src_name, s.building AS src_building, v.dst, d.name AS dst_name,
       d.building AS dst_building, v.weight
FROM valid v LEFT JOIN rooms s ON s.id = v.src LEFT JOIN rooms d ON d.id = v.dst"""

ROUTE_DEGREES_SQL = f"""WITH {VALID_CTE}, deg AS (
  SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
    SELECT dst AS id, 1 AS i, 0 AS o FROM valid UNION ALL SELECT src, 0, 1 FROM valid) GROUP BY id)
SELECT verts.id, coalesce(in_degree, 0)::BIGINT AS in_degree, coalesce(out_degree, 0)::BIGINT AS out_degree,
       coalesce(in_degree, 0) = coalesce(out_degree, 0) AS balanced
FROM verts LEFT JOIN deg USING (id)"""

LIGHTEST_PASSAGE_SQL = """
WITH valid AS (SELECT * FROM passages WHERE weight IS NOT NULL AND isfinite(weight) AND weight >= 0 AND src <> dst),
a AS (SELECT src AS id, dst AS neighbour, src, dst, weight FROM valid
      UNION ALL SELECT dst, src, src, dst, weight FROM valid)
SELECT id, neighbour, src, dst, weight FROM a
QUALIFY row_number() OVER (PARTITION BY id ORDER BY weight, neighbour, src, dst) = 1"""

WALKS_CTE = """
valid AS (SELECT * FROM passages WHERE weight IS NOT NULL AND isfinite(weight) AND weight >= 0 AND src <> dst),
u AS (SELECT src AS a, dst AS b, src, dst, weight FROM valid UNION ALL SELECT dst, src, src, dst, weight FROM valid),
o AS (SELECT DISTINCT room_id AS origin FROM exits
      WHERE room_id IN (SELECT id FROM rooms UNION SELECT src FROM valid UNION SELECT dst FROM valid)),
walk AS (WITH RECURSIVE w(origin, step, id, src, dst, weight, seen) AS (
  SELECT origin, 0, origin, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, [origin] FROM o
  UNION ALL
  (SELECT origin, step + 1, b, u.src, u.dst, u.weight, list_append(seen, b)
   FROM w JOIN u ON u.a = w.id WHERE NOT list_contains(seen, b)
   QUALIFY row_number() OVER (PARTITION BY origin ORDER BY u.weight, b, u.src, u.dst) = 1)
) SELECT origin, step, id, src, dst, weight FROM w)"""

GREEDY_WALKS_SQL = f"WITH {WALKS_CTE} SELECT origin, step::INTEGER AS step, id, src, dst, weight FROM walk"

WALK_USED_PASSAGES_SQL = f"""WITH {WALKS_CTE}
SELECT w.origin, w.step::INTEGER AS step, p.src, p.dst, p.weight FROM walk w
JOIN passages p ON p.src = w.src AND p.dst = w.dst WHERE w.step >= 1"""

ROUTES_AVOIDING_CLOSURES_SQL = f"WITH {_per_origin_cte(True)} SELECT origin, id, dist, path FROM route"

REROUTED_ROOMS_SQL = f"""WITH {PER_ORIGIN_CTE},
before AS (SELECT id, dist, origin FROM sp QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1),
after_routes AS (SELECT * FROM ({ROUTES_AVOIDING_CLOSURES_SQL})),
after AS (SELECT id, dist, origin FROM after_routes QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1)
SELECT b.id, b.dist AS dist_before, a.dist AS dist_after, a.origin AS origin_after
FROM before b LEFT JOIN after a USING (id)
WHERE b.id NOT IN (SELECT room_id FROM closures) AND (a.dist IS NULL OR a.dist > b.dist)"""

EXIT_COVERAGE_BY_BUILDING_SQL = f"""WITH {PER_ORIGIN_CTE}, n AS (
  SELECT origin, id FROM sp QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1)
SELECT r.building, count(*)::BIGINT AS rooms, count(n.origin)::BIGINT AS reachable,
       count(*) FILTER (WHERE x.building = r.building)::BIGINT AS own_exit
FROM rooms r LEFT JOIN n ON n.id = r.id LEFT JOIN rooms x ON x.id = n.origin
GROUP BY r.building"""

PASSAGE_LOAD_SQL = f"""WITH {PER_ORIGIN_CTE}, n AS (
  SELECT origin, id, path FROM route QUALIFY row_number() OVER (PARTITION BY id ORDER BY dist, origin) = 1),
s AS (SELECT list_append(path, id) AS stops FROM n WHERE len(path) > 0),
h AS (SELECT stops[i] AS src, stops[i + 1] AS dst FROM s, range(1, len(stops)) t(i))
SELECT src, dst, count(*)::BIGINT AS routes FROM h GROUP BY src, dst"""
