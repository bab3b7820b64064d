"""Weighted routing on a directed graph: shortest routes from a set of origins.

Distances come from a frontier (Bellman-Ford / Pregel-style) loop: each round joins the
rows that improved in the previous round to the outgoing edges and keeps, per key, the
least ``(dist, hops)``. With non-negative weights this converges, and ``hops`` (fewest
edges among least-distance routes) makes zero-weight cycles harmless. Two key choices:

* per origin: key ``(origin, id)``, one shortest-route tree per origin;
* nearest origin: key ``id`` only, minimising ``(dist, origin, hops)``. A vertex's
  predecessor in its nearest origin's tree always has that same nearest origin, so the
  nearest-exit table never needs the per-origin state (its size is the vertex count, not
  vertices times origins).

Every round writes only the rows it improved to the job's work folder; the state is what all rounds
wrote, merged now and then. That cuts the lineage, survives executor loss, and lets a stopped job resume
from the last completed round.

Routes are built after distances converge. A vertex's predecessor ``u`` satisfies
``dist(u) + w = dist(v)`` and ``hops(u) + 1 = hops(v)``; among several, the greatest
``dist(u)`` and then the smallest id wins. Paths (origin first, the vertex itself
excluded) are expanded by pointer doubling in logarithmically many rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.graph import Graph
from tessera.session import cut_lineage, fingerprint, list_subdirs, path_exists, remove_own, unused_path, write_observed


MERGE = 8  # rounds of improved rows read side by side before they are merged


def problem_reason() -> F.Column:
    """Why a passage weight is unusable: ``null``, ``nan``, ``infinite``, ``negative``; else null."""
    return (
        F.when(F.col("weight").isNull(), "null")
        .when(F.isnan("weight"), "nan")
        .when(F.abs(F.col("weight")) == F.lit(float("inf")), "infinite")
        .when(F.col("weight") < 0, "negative")
    )


def passage_problems(passages: DataFrame) -> DataFrame:
    """``(src, dst, weight, reason)`` for every passage whose weight is unusable."""
    return passages.select("src", "dst", "weight", problem_reason().alias("reason")).where(F.col("reason").isNotNull())


def is_valid_weight() -> F.Column:
    w = F.col("weight")
    return w.isNotNull() & ~F.isnan(w) & (w < F.lit(float("inf"))) & (w >= 0)


def valid_passages(passages: DataFrame) -> DataFrame:
    """Passages with a non-null, finite, non-negative weight (repeats and self-links kept)."""
    return passages.where(is_valid_weight())


def route_graph(rooms: DataFrame, passages: DataFrame) -> Graph:
    """The routing graph: rooms plus valid passage endpoints; the lightest valid passage per pair.

    Self-links never shorten a route and are dropped.
    """
    valid = valid_passages(passages)
    ends = valid.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    vertices = ends.join(rooms.select("id", "name", "building"), "id", "full")
    edges = valid.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    return Graph(vertices, edges)


def origins_of(g: Graph, exits: DataFrame, col: str = "room_id") -> DataFrame:
    """``(origin)``: the distinct exit ids that are vertices of the graph."""
    ids = exits.select(F.col(col).alias("id")).distinct()
    return ids.join(g.vertices.select("id"), "id", "left_semi").select(F.col("id").alias("origin"))


def _round_path(work: str, k: int) -> str:
    return f"{work}/round={k:06d}"


def _steps(spark: SparkSession, work: str, prefix: str) -> list[tuple[int, str]]:
    """Number and folder of every step that was written completely, in order."""
    done = [d for d in list_subdirs(spark, work) if d.startswith(prefix)
            and path_exists(spark, f"{work}/{d}/_SUCCESS")]
    return sorted((int(d.split("=")[1].split("-")[0]), f"{work}/{d}") for d in done)


def _last_step(spark: SparkSession, work: str, prefix: str) -> tuple[int, str] | None:
    """Number and folder of the last step that was written completely."""
    return (_steps(spark, work, prefix) or [None])[-1]


def stored_edges(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """The edges as stored under ``work`` by this or an earlier run."""
    done = _last_step(spark, work, "edges=")
    path = done[1] if done else unused_path(spark, f"{work}/edges=0")
    if not done:
        edges.select("src", "dst", "weight").write.parquet(path)
    return spark.read.parquet(path)


def _relax(frontier: DataFrame, e: DataFrame, steps: int, changed: int, key: list[str], carried: list[str]) -> DataFrame:
    """Candidate rows one to ``steps`` edges beyond the frontier (each a real route).

    After every step the candidates are cut to the best one per key, which dominates the
    others for any further extension; this keeps the fan-out at one row per key and step.
    """
    rank = [c for c in carried if c != "changed"]
    cands = []
    cur = frontier.select("origin", "id", "dist", "hops")
    for _ in range(steps):
        step = cur.join(e, cur.id == e.src).select(
            "origin", F.col("dst").alias("id"), (F.col("dist") + F.col("weight")).alias("dist"),
            (F.col("hops") + 1).alias("hops"))
        cur = step.groupBy(*key).agg(F.min(F.struct(*rank)).alias("b")).select(*key, *[f"b.{c}" for c in rank])
        cands.append(cur)
    out = cands[0]
    for c in cands[1:]:
        out = out.unionByName(c)
    return out.withColumn("changed", F.lit(changed))


def shortest_distances(spark: SparkSession, edges: DataFrame, origins: DataFrame, work: str,
                       per_origin: bool = True, max_rounds: int | None = None,
                       steps_per_round: int = 4) -> DataFrame:
    """``(origin, id, dist, hops)`` for every vertex reachable from the origins.

    ``per_origin=True`` keeps one row per (origin, vertex); otherwise one row per vertex,
    for its nearest origin (ties to the smaller origin id). Each round relaxes up to
    ``steps_per_round`` edges beyond the rows that improved in the previous round, which
    divides the number of rounds without changing the fixed point (every candidate is a
    real route). Rounds store their improved rows under ``work``; an existing ``work`` folder
    resumes from its last completed round. Raises when ``max_rounds`` rounds do not reach the
    fixed point, never returning partial distances.
    """
    key = ["origin", "id"] if per_origin else ["id"]
    rank = ["dist", "hops", "changed"] if per_origin else ["dist", "origin", "hops", "changed"]
    carried = [c for c in rank if c not in key]
    rounds = _steps(spark, work, "round=")
    if not rounds:
        seeds = origins.select("origin", F.col("origin").alias("id"), F.lit(0.0).alias("dist"),
                               F.lit(0).alias("hops"), F.lit(0).alias("changed"))
        if not per_origin:
            seeds = seeds.groupBy("id").agg(F.min(F.struct(*rank)).alias("b")).select("id", *[f"b.{c}" for c in rank])
        rounds = [(0, unused_path(spark, _round_path(work, 0)))]
        improved = write_observed(seeds, rounds[0][1], n=F.count(F.lit(1)))["n"]
    else:
        improved = spark.read.parquet(rounds[-1][1]).limit(1).count()
    e = stored_edges(spark, edges, work)
    least = lambda rows: rows.groupBy(*key).agg(F.min(F.struct(*carried)).alias("b")).select(*key, *[f"b.{c}" for c in carried])
    whole = _last_step(spark, work, "whole=")
    while True:
        k = rounds[-1][0]
        since = [path for n, path in rounds if whole is None or n > whole[0]]
        if since and (not improved or len(since) == MERGE):
            path = unused_path(spark, f"{work}/whole={k:06d}")
            least(spark.read.parquet(*since, *([whole[1]] if whole else []))).write.parquet(path)
            whole, since = (k, path), []
        if not improved:
            return spark.read.parquet(whole[1]).select("origin", "id", "dist", "hops")
        if max_rounds is not None and k >= max_rounds:
            raise RuntimeError(f"no fixed point after {max_rounds} rounds")
        cand = _relax(spark.read.parquet(rounds[-1][1]), e, steps_per_round, k + 1, key, carried)
        state = spark.read.parquet(*since, *([whole[1]] if whole else []))
        following = unused_path(spark, _round_path(work, k + 1))
        better = least(state.unionByName(cand)).where(F.col("changed") == k + 1)
        improved = write_observed(better, following, n=F.count(F.lit(1)))["n"]
        rounds.append((k + 1, following))


def nearest_origins(spark: SparkSession, edges: DataFrame, origins: DataFrame, work: str, n: int = 2,
                    steps_per_round: int = 4) -> DataFrame:
    """``(id, origin, dist, rank)``: the ``n`` nearest distinct origins of every vertex, ties to the smaller id.

    An origin among the ``n`` nearest of a vertex is also among those of every vertex on the way, so
    each round passes on only the improved rows and keeps ``n`` per vertex: the state never grows with
    the number of origins.
    """
    stored = stored_edges(spark, edges, work)
    nearest = Window.partitionBy("id").orderBy("dist", "origin")

    def best(rows: DataFrame) -> DataFrame:
        once = rows.groupBy("id", "origin").agg(F.min(F.struct("dist", "changed")).alias("b")).select("id", "origin", "b.*")
        return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n)

    k, at = 0, f"{work}/nearest=0"
    seeds = origins.select(F.col("origin").alias("id"), "origin", F.lit(0.0).alias("dist"), F.lit(0).alias("changed")).distinct()
    improved = write_observed(seeds.withColumn("rank", F.lit(1)), at, n=F.count(F.lit(1)))["n"]
    while improved:
        state = spark.read.parquet(at).drop("rank")
        rows, front = state, state.where(F.col("changed") == k)
        for _ in range(steps_per_round):
            front = best(front.join(stored, front.id == stored.src).select(
                F.col("dst").alias("id"), "origin", (F.col("dist") + F.col("weight")).alias("dist"), F.lit(k + 1).alias("changed"))).drop("rank")
            rows = rows.union(front)
        following = f"{work}/nearest={k + 1}"
        improved = write_observed(best(rows), following, n=F.count_if(F.col("changed") == k + 1))["n"]
        remove_own(spark, at)
        k, at = k + 1, following
    return spark.read.parquet(at).select("id", "origin", "dist", "rank")


def predecessors(state: DataFrame, edges: DataFrame, per_origin: bool = True) -> DataFrame:
    """``(origin, id, pred)`` for every reached vertex other than a route's start."""
    u = state.select("origin", F.col("id").alias("src"), F.col("dist").alias("du"), F.col("hops").alias("hu"))
    v = state.select("origin", F.col("id").alias("dst"), F.col("dist").alias("dv"), F.col("hops").alias("hv"))
    # Both ends must belong to the same route tree, so the origin is part of the join key.
    via = edges.join(u, "src").join(v, ["dst", "origin"]).where(
        (F.col("du") + F.col("weight") == F.col("dv")) & (F.col("hu") + 1 == F.col("hv"))
    )
    best = via.groupBy("origin", F.col("dst").alias("id")).agg(F.max(F.struct("du", (-F.col("src")).alias("neg"))).alias("b"))
    return best.select("origin", "id", (-F.col("b.neg")).alias("pred"))


def subtree_sizes(spark: SparkSession, preds: DataFrame, work: str) -> DataFrame:
    """``(id, pred, n)``: how many vertices' routes end in or pass through each vertex that has a predecessor.

    Every vertex counts those fewer than 2, 4, 8 ... steps behind it on the tree of predecessors: each
    round adds the counts of the vertices just beyond. No route is ever written out.
    """
    at, k = f"{work}/sizes=0", 0
    waiting = F.count("ahead")
    rows = preds.select("id", "pred", F.col("pred").alias("ahead"), F.lit(1).cast("long").alias("n"))
    left = write_observed(rows, at, left=waiting)["left"]
    while left:
        t = spark.read.parquet(at)
        added = t.where("ahead is not null").groupBy(F.col("ahead").alias("id")).agg(F.sum("n").alias("more"))
        jump = t.select(F.col("id").alias("ahead"), F.col("ahead").alias("next"))
        rows = t.join(added, "id", "left").join(jump, "ahead", "left").select(
            "id", "pred", F.col("next").alias("ahead"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))
        following = f"{work}/sizes={k + 1}"
        left = write_observed(rows, following, left=waiting)["left"]
        remove_own(spark, at)
        k, at = k + 1, following
    return spark.read.parquet(at).select("id", "pred", "n")


def expand_paths(spark: SparkSession, state: DataFrame, preds: DataFrame, work: str) -> DataFrame:
    """``(origin, id, path)`` by pointer doubling over the predecessor trees.

    Each doubling step is stored under ``work``; an existing ``work`` folder resumes from
    its last completed step.
    """
    open_rows = F.sum(F.when(F.col("anc").isNotNull(), 1).otherwise(0))
    done = _last_step(spark, work, "paths=")
    if done is None:
        starts = state.where((F.col("id") == F.col("origin")) & (F.col("hops") == 0)).select(
            "origin", "id", F.lit(None).cast("long").alias("anc"), F.array().cast("array<bigint>").alias("seg"))
        others = preds.select("origin", "id", F.col("pred").alias("anc"), F.array(F.col("pred")).alias("seg"))
        start, at = 0, unused_path(spark, f"{work}/paths=0")
        pending = write_observed(starts.unionByName(others), at, n=open_rows)["n"]
    else:
        start, at = done
        pending = spark.read.parquet(at).where(F.col("anc").isNotNull()).limit(1).count()
    k = start
    while pending:
        t = spark.read.parquet(at)
        a = t.where(F.col("anc").isNotNull()).alias("a")
        b = t.alias("b")
        jumped = a.join(b, (F.col("a.origin") == F.col("b.origin")) & (F.col("a.anc") == F.col("b.id"))).select(
            F.col("a.origin"), F.col("a.id"), F.col("b.anc").alias("anc"),
            F.concat(F.col("b.seg"), F.col("a.seg")).alias("seg"))
        following = unused_path(spark, f"{work}/paths={k + 1}")
        pending = write_observed(t.where(F.col("anc").isNull()).unionByName(jumped), following, n=open_rows)["n"]
        if k > start:
            remove_own(spark, at)
        k, at = k + 1, following
    return spark.read.parquet(at).select("origin", "id", F.col("seg").alias("path"))


def routes(spark: SparkSession, g: Graph, origins: DataFrame, work: str, per_origin: bool = True,
           with_paths: bool = True, max_rounds: int | None = None, resumable: bool = True) -> DataFrame:
    """``(origin, id, dist, path)`` routes (``path`` only with ``with_paths``).

    Steps are stored under ``work`` in a folder named after the edges and origins, so calling
    again resumes a stopped run, and changed inputs start anew. With a new ``work`` folder that
    nobody will name again, ``resumable=False`` saves reading all edges for that name.
    """
    work = f"{work}/inputs-{fingerprint(g.edges, origins)}" if resumable else work
    state = shortest_distances(spark, g.edges, origins, f"{work}/dist", per_origin, max_rounds)
    if not with_paths:
        return state.select("origin", "id", "dist")
    paths = expand_paths(spark, state, predecessors(state, stored_edges(spark, g.edges, f"{work}/dist"), per_origin),
                         f"{work}/path")
    return state.join(paths, ["origin", "id"]).select("origin", "id", "dist", "path")


def single_closures(spark: SparkSession, g: Graph, origins: DataFrame, closed: DataFrame, lone: DataFrame,
                    work: str) -> DataFrame:
    """``(closed, id, dist_before, dist_after)``: routes to the nearest origin that each closure alone changes or risks.

    Only vertices whose nearest route passes the closed vertex can get farther away, so only these
    are routed anew, all closures in one loop: from their neighbours outside that set, whose
    distances stand, and then among themselves. ``lone(closed, id)`` lists vertices that leave the
    map together with a closed one. ``dist_after`` is null where no route is left.
    """
    near = cut_lineage(routes(spark, g, origins, f"{work}/before", per_origin=False))
    dist = near.select("id", "dist")
    passing = near.select("id", "dist", F.explode("path").alias("closed")).join(closed, "closed", "left_semi")
    gone = lone.join(closed, "closed", "left_semi").join(dist, "id")
    columns = ["closed", "id", "dist"]
    hit = cut_lineage(passing.select(*columns).union(gone.select(*columns)).where("closed != id").distinct())
    rerouted = hit.join(lone, ["closed", "id"], "left_anti").select("closed", "id")

    into = rerouted.join(g.edges, rerouted.id == g.edges.dst).where("src != closed").select("closed", "src", "dst", "weight")
    inner = into.join(rerouted.withColumnRenamed("id", "src"), ["closed", "src"], "left_semi")
    border = (into.join(rerouted.withColumnRenamed("id", "src"), ["closed", "src"], "left_anti")
              .join(dist.withColumnRenamed("id", "src"), "src").select("closed", "dst", (F.col("dist") + F.col("weight")).alias("weight")))
    starts = rerouted.join(origins.withColumnRenamed("origin", "id"), "id").select("closed", F.col("id").alias("dst"), F.lit(0.0).alias("weight"))

    # One graph for all closures: a vertex is (closed, true, id), and (closed, false, closed) leads into its part.
    vertex = lambda column: F.struct("closed", F.lit(True).alias("inner"), F.col(column).alias("id"))
    source = F.struct("closed", F.lit(False).alias("inner"), F.col("closed").alias("id"))
    entries = border.union(starts).groupBy("closed", "dst").agg(F.min("weight").alias("weight"))
    edges = inner.select(vertex("src").alias("src"), vertex("dst").alias("dst"), "weight").union(
        entries.select(source.alias("src"), vertex("dst").alias("dst"), "weight"))
    after = shortest_distances(spark, edges, entries.select(source.alias("origin")).distinct(), f"{work}/after", per_origin=False)
    after = after.where("id.inner").select("id.closed", "id.id", F.col("dist").alias("dist_after"))
    return hit.withColumnRenamed("dist", "dist_before").join(after, ["closed", "id"], "left")


def nearest_of(all_routes: DataFrame) -> DataFrame:
    """Reduce per-origin routes to each vertex's nearest origin (ties to the smaller origin)."""
    rest = [c for c in all_routes.columns if c not in ("origin", "id", "dist")]
    best = all_routes.groupBy("id").agg(F.min(F.struct("dist", "origin", *rest)).alias("b"))
    return best.select("b.origin", "id", "b.dist", *[f"b.{c}" for c in rest])


def reachable_only(routes_df: DataFrame) -> DataFrame:
    """Drop vertices without a route (null distance)."""
    return routes_df.where(F.col("dist").isNotNull())


def union_routes(*parts: DataFrame) -> DataFrame:
    """Concatenate route tables (for example one per origin), keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reachable(spark: SparkSession, edges: DataFrame, origins: DataFrame, work: str,
              steps_per_round: int = 4) -> DataFrame:
    """``(id)`` of every vertex some origin reaches, by breadth-first expansion.

    Each round expands the newly found vertices by up to ``steps_per_round`` edges
    (deduplicating after every step) and keeps those not seen before.
    """
    seeds = origins.select(F.col("origin").alias("id")).distinct().withColumn("level", F.lit(0))
    found = write_observed(seeds, f"{work}/level=0", n=F.count(F.lit(1)))["n"]
    edges.select("src", "dst").distinct().write.parquet(f"{work}/edges")
    e = spark.read.parquet(f"{work}/edges")
    k = 0
    while found:
        seen = spark.read.parquet(*[f"{work}/level={i}" for i in range(k + 1)])
        cur = spark.read.parquet(f"{work}/level={k}").select("id")
        steps = []
        for _ in range(steps_per_round):
            cur = cur.join(e, cur.id == e.src).select(F.col("dst").alias("id")).distinct()
            steps.append(cur)
        new = steps[0]
        for st in steps[1:]:
            new = new.unionByName(st)
        new = new.distinct().join(seen, "id", "left_anti").withColumn("level", F.lit(k + 1))
        found = write_observed(new, f"{work}/level={k + 1}", n=F.count(F.lit(1)))["n"]
        k += 1
    return spark.read.parquet(*[f"{work}/level={i}" for i in range(k + 1)]).select("id")
