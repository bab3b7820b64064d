"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; component is the smallest id reachable.

    Each round every node joins its neighbour of lowest hash, links are redirected to the joined
    nodes, and links inside one node vanish. Hash order makes the number of rounds logarithmic
    even on long chains of ascending ids. Nothing but the count of remaining links reaches the
    driver, and every round is stored in the shared checkpoint folder. Self-links, repeated links
    and links with a null end are allowed; a null end is ignored.
    """
    key = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    left = cut_lineage(links.where("a is not null and b is not null").select(key("a").alias("a"), key("b").alias("b"))
                       .distinct())
    member = cut_lineage(left.select("a").union(left.select("b")).distinct().select(F.col("a").alias("x"),
                                                                                   F.col("a").alias("root")))
    left = left.where("a != b")
    while left.limit(1).count():
        both = left.union(left.select("b", "a"))
        lowest = cut_lineage(both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
                             .select("n", F.least("n", "m").alias("m")))
        member = cut_lineage(member.join(lowest, F.col("root") == F.col("n"), "left")
                             .select("x", F.coalesce("m", "root").alias("root")))
        left = cut_lineage(left.join(lowest, F.col("a") == F.col("n")).select(F.col("m").alias("a"), "b")
                           .join(lowest, F.col("b") == F.col("n")).select("a", F.col("m").alias("b"))
                           .where("a != b").distinct())
    names = member.groupBy("root").agg(F.min("x.id").alias("component"))
    return member.join(names, "root").select(F.col("x.id").alias("id"), "component")
