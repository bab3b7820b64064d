"""Who matters on a graph of weighted likes, and whom users might like next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.common import top_n_per_group
from tessera.session import remove_own, write_observed

FOLLOW = 0.85  # share of a vertex's score that it passes on
STEPS = 8  # steps of score passing per stored round
SETTLED = 1e-7  # share of a score gained in one round at which passing stops
POPULAR = 10_000  # likes of one user that one task joins


def scores(spark: SparkSession, vertices: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """``(id, score)``: a vertex scores high when vertices of high score give it much of their weight.

    Takes ``vertices(id)`` and ``edges(src, dst, weight)`` with positive weights; repeated edges add up.
    Every vertex passes 85% of its score on in proportion to the weights, and everybody shares the rest
    and what vertices without edges hold back. Those equal shares only scale all scores alike, so each
    vertex starts with 1, sums up what reaches it over ever more steps, and the sums are scaled to 1 at
    the end. Sums only grow, and by less at every step; once no vertex gained more than ``SETTLED`` of
    its sum, what is missing stays below 0.01% on graphs of up to a billion vertices.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    given = edges.groupBy("src").agg(F.sum(F.col("weight").cast("double")).alias("given"))
    weights.join(given, "src").select("src", "dst", (FOLLOW * F.col("weight") / F.col("given")).alias("share")).write.parquet(f"{work}/shares")
    shares = spark.read.parquet(f"{work}/shares")
    k, gain = 0, 1.0
    vertices.select("id", F.lit(1.0).alias("score")).write.parquet(f"{work}/round=0")
    own = spark.read.parquet(f"{work}/round=0")
    while gain > SETTLED:
        before = spark.read.parquet(f"{work}/round={k}").select("id", "score")
        now = before
        for _ in range(STEPS):
            passed = shares.join(now, shares.src == now.id).select(F.col("dst").alias("id"), (F.col("share") * F.col("score")).alias("score"))
            now = own.union(passed).groupBy("id").agg(F.sum("score").alias("score"))
        grown = (now.select("id", "score", F.lit(0.0).alias("before")).union(before.select("id", F.lit(0.0), "score"))
                 .groupBy("id").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        gain = write_observed(grown, f"{work}/round={k + 1}", gain=F.max(1 - F.col("before") / F.col("score")))["gain"] or 0.0
        if k:
            remove_own(spark, f"{work}/round={k}")
        k += 1
    state = spark.read.parquet(f"{work}/round={k}")
    total = state.agg(F.sum("score")).first()[0]
    return state.select("id", (F.col("score") / F.lit(total)).alias("score"))


def suggestions(likes: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, suggested_id, via)``: the ``k`` users most liked by those a user likes, but not yet by the user.

    ``via`` counts the liked users who like the suggested one; ties go to the smaller id. Takes
    ``likes(src, dst)``; repeats and self-likes do not matter. Users with very many likes are joined in
    parts, each with some of the users who like them.
    """
    pairs = likes.select("src", "dst").where("src != dst").distinct()
    received = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    limit = max(POPULAR, pairs.count() // 10_000)  # so at most 10,000 users are above it
    parts = F.broadcast(received.where(F.col("n") > limit).select(F.col("dst").alias("via_id"), F.ceil(F.col("n") / limit).alias("parts")))
    count = F.coalesce("parts", F.lit(1))
    fans = pairs.select(F.col("src").alias("id"), F.col("dst").alias("via_id")).join(parts, "via_id", "left").select(
        "id", "via_id", F.pmod(F.xxhash64("id"), count).alias("part"))
    liked = pairs.select(F.col("src").alias("via_id"), F.col("dst").alias("suggested_id")).join(parts, "via_id", "left").select(
        "via_id", "suggested_id", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("part"))
    counted = (fans.join(liked, ["via_id", "part"]).where("id != suggested_id")
               .groupBy("id", "suggested_id").agg(F.count(F.lit(1)).alias("via")))
    known = pairs.select(F.col("src").alias("id"), F.col("dst").alias("suggested_id"))
    fresh = counted.join(known, ["id", "suggested_id"], "left_anti")
    return top_n_per_group(fresh, ["id"], [F.desc("via"), F.asc("suggested_id")], k).select("id", "rank", "suggested_id", "via")
