"""Greedy walks: from each origin, repeatedly take the lightest edge to an unvisited vertex.

Edges are walked in either direction. At each step a walk takes, among the edges touching
its current vertex whose other end it has not visited, the one with the least
``(weight, other end, src, dst)``, and stops when none is left.

A single walk is sequential, so the parallelism comes from advancing all walks together.
Each vertex's lightest edges are precomputed as a short sorted list; a step joins every
walk (one row each, carrying its visited ids) to the list of its current vertex and takes
the first unvisited entry, which needs no shuffle. When a list cut short runs out, that
walk's next step is taken exactly from all its edges with a join and a per-walk minimum.
A round chains several steps in one query and is written to the work folder and read
back, cutting the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.common import top_n_per_group
from tessera.session import write_observed


MOVE = "struct<step:int,id:bigint,src:bigint,dst:bigint,weight:double>"


def adjacency(edges: DataFrame) -> DataFrame:
    """``(id, neighbour, src, dst, weight)``: every non-loop edge seen from both ends."""
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst", "weight")
    return e.select(F.col("src").alias("id"), F.col("dst").alias("neighbour"), "src", "dst", "weight").unionByName(
        e.select(F.col("dst").alias("id"), F.col("src").alias("neighbour"), "src", "dst", "weight"))


def lightest_edge(edges: DataFrame) -> DataFrame:
    """For every vertex touching a non-loop edge: the least ``(weight, neighbour, src, dst)``."""
    best = adjacency(edges).groupBy("id").agg(F.min(F.struct("weight", "neighbour", "src", "dst")).alias("b"))
    return best.select("id", "b.neighbour", "b.src", "b.dst", "b.weight")


def _advance(active: DataFrame, adj: DataFrame, steps: int) -> DataFrame:
    """Advance every active walk by up to ``steps`` greedy steps in one query.

    Each step left-joins the walks to the edges around their current room, keeps only
    edges to unvisited rooms, and takes ``min(struct(weight, neighbour, src, dst))`` per
    walk; Spark combines that minimum partially before the shuffle, so a room with a very
    large degree never meets its candidates in one task, and candidates never multiply
    across steps. A walk without a candidate stops and passes through the later steps
    unchanged.
    """
    w = active.select("origin", "step", "id", "seen", F.array().cast(f"array<{MOVE}>").alias("moves"),
                      F.lit(True).alias("moving"))
    a = adj.select(F.col("id").alias("at"), "neighbour", F.col("src").alias("e_src"), F.col("dst").alias("e_dst"),
                   F.col("weight").alias("e_w"))
    for _ in range(steps):
        cand = w.join(a, (w.id == a.at) & w.moving & ~F.array_contains(w.seen, a.neighbour), "left")
        choice = F.when(F.col("neighbour").isNotNull(),
                        F.struct(F.col("e_w").alias("w"), "neighbour", F.col("e_src").alias("s"), F.col("e_dst").alias("d")))
        best = cand.groupBy("origin").agg(
            F.min(choice).alias("b"), F.any_value("step").alias("step"), F.any_value("id").alias("id"),
            F.any_value("seen").alias("seen"), F.any_value("moves").alias("moves"))
        moved = F.col("b").isNotNull()
        nxt = F.struct((F.col("step") + 1).alias("step"), F.col("b.neighbour").alias("id"), F.col("b.s").alias("src"),
                       F.col("b.d").alias("dst"), F.col("b.w").alias("weight"))
        w = best.select(
            "origin",
            F.when(moved, F.col("step") + 1).otherwise(F.col("step")).alias("step"),
            F.when(moved, F.col("b.neighbour")).otherwise(F.col("id")).alias("id"),
            F.when(moved, F.array_append("seen", F.col("b.neighbour"))).otherwise(F.col("seen")).alias("seen"),
            F.when(moved, F.array_append("moves", nxt)).otherwise(F.col("moves")).alias("moves"),
            moved.alias("moving"))
    return w.select("origin", "step", "id", "seen", "moves", F.col("moving").alias("active"))


def choice_lists(edges: DataFrame, origins: DataFrame, k: int) -> DataFrame:
    """``(id, opts, truncated)``: each room's ``k`` lightest incident edges, sorted.

    ``opts`` is ordered by ``(weight, neighbour, src, dst)`` and ``truncated`` tells that
    the room has more than ``k`` edges. The ranking runs in salted phases, so a room with
    a very large degree is never ranked in one task, and lists never exceed ``k``
    entries. Origins without edges get an empty list, so every room a walk can stand on
    has exactly one row.
    """
    ranked = top_n_per_group(adjacency(edges), ["id"],
                             [F.col("weight"), F.col("neighbour"), F.col("src"), F.col("dst")], k + 1)
    entry = F.struct("weight", "neighbour", "src", "dst")
    lists = ranked.groupBy("id").agg(F.array_sort(F.collect_list(entry)).alias("all"))
    lists = lists.select("id", F.slice("all", 1, k).alias("opts"), (F.size("all") > k).alias("truncated"))
    bare = origins.select(F.col("origin").alias("id")).distinct().join(lists, "id", "left_anti").select(
        "id", F.array().cast(lists.schema["opts"].dataType).alias("opts"), F.lit(False).alias("truncated"))
    return lists.unionByName(bare)


def _advance_by_lists(walking: DataFrame, lists: DataFrame, steps: int) -> DataFrame:
    """Advance walks up to ``steps`` steps using the per-room choice lists, with no shuffle.

    Each step joins every walk to the list of the room it stands on (one row per room, so
    no walk is duplicated) and takes the first entry leading to an unvisited room. A walk
    with no such entry is stuck, unless the list was cut short, in which case it stalls
    and its next step is taken exactly from all edges.
    """
    w = walking
    for _ in range(steps):
        j = w.join(lists.withColumnRenamed("id", "at"), w.id == F.col("at"))
        free = F.filter("opts", lambda x: ~F.array_contains(F.col("seen"), x["neighbour"]))
        j = j.withColumn("pick", F.get(free, 0))
        pick = F.col("pick")
        going = F.col("status") == "moving"
        moved = going & pick.isNotNull()
        status = (F.when(moved, "moving").when(going & F.col("truncated"), "stalled")
                  .when(going, "stuck").otherwise(F.col("status")))
        move = F.struct((F.col("step") + 1).alias("step"), pick["neighbour"].alias("id"), pick["src"].alias("src"),
                        pick["dst"].alias("dst"), pick["weight"].alias("weight"))
        w = j.select(
            "origin",
            F.when(moved, F.col("step") + 1).otherwise(F.col("step")).alias("step"),
            F.when(moved, pick["neighbour"]).otherwise(F.col("id")).alias("id"),
            F.when(moved, F.array_append("seen", pick["neighbour"])).otherwise(F.col("seen")).alias("seen"),
            F.when(moved, F.array_append("moves", move)).otherwise(F.col("moves")).alias("moves"),
            status.alias("status"))
    return w


def greedy_walks(spark: SparkSession, edges: DataFrame, origins: DataFrame, work: str,
                 steps_per_round: int = 8, list_size: int = 16) -> DataFrame:
    """``(origin, step, id, src, dst, weight)``: every step of every walk (step 0 has null edge).

    Each round advances all moving walks by up to ``steps_per_round`` steps through the
    per-room choice lists (the ``list_size`` lightest edges of each room); a walk that
    exhausted a cut-short list takes its next step exactly from all edges (see
    :func:`_advance`) at the start of the next round. Round ``k`` stores, per walk, the
    steps taken so far in that round, the room reached, the visited ids and the status.
    """
    adjacency(edges).write.parquet(f"{work}/adjacency")
    adj = spark.read.parquet(f"{work}/adjacency")
    start = origins.select("origin").distinct()
    choice_lists(edges, start, list_size).write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")
    first = start.select(
        "origin", F.lit(0).alias("step"), F.col("origin").alias("id"), F.array(F.col("origin")).alias("seen"),
        F.array(F.struct(F.lit(0).alias("step"), F.col("origin").alias("id"), F.lit(None).cast("long").alias("src"),
                         F.lit(None).cast("long").alias("dst"), F.lit(None).cast("double").alias("weight"))
                ).cast(f"array<{MOVE}>").alias("moves"),
        F.lit("moving").alias("status"))
    counts = write_observed(first, f"{work}/rounds/round=0", going=F.count(F.lit(1)), stalled=F.lit(0))
    k = 0
    while counts["going"]:
        prev = spark.read.parquet(f"{work}/rounds/round={k}")
        walking = prev.where(F.col("status") == "moving").select(
            "origin", "step", "id", "seen", F.array().cast(f"array<{MOVE}>").alias("moves"), "status")
        if counts["stalled"]:
            stalled = prev.where(F.col("status") == "stalled").select("origin", "step", "id", "seen")
            exact = _advance(stalled, adj, 1).select(
                "origin", "step", "id", "seen", "moves",
                F.when(F.col("active"), "moving").otherwise("stuck").alias("status"))
            walking = walking.unionByName(exact)
        nxt = _advance_by_lists(walking, lists, steps_per_round)
        counts = write_observed(nxt, f"{work}/rounds/round={k + 1}",
                                going=F.sum(F.col("status").isin("moving", "stalled").cast("int")),
                                stalled=F.sum((F.col("status") == "stalled").cast("int")))
        k += 1
    taken = spark.read.parquet(f"{work}/rounds").select("origin", F.explode("moves").alias("m"))
    return taken.select("origin", F.col("m.step").cast("int").alias("step"), F.col("m.id").alias("id"),
                        F.col("m.src").alias("src"), F.col("m.dst").alias("dst"), F.col("m.weight").alias("weight"))


def used_edges(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """``(origin, step, src, dst, weight)``: every edge row sharing ``(src, dst)`` with a step taken."""
    taken = walks.where(F.col("step") >= 1).select("origin", "step", "src", "dst")
    return taken.join(edges.select("src", "dst", "weight"), ["src", "dst"]).select("origin", "step", "src", "dst", "weight")
