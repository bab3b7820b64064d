"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    n: Column | int,
    rank: str = "rank",
    salt_buckets: int = 16,
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with a 1-based ``rank`` column.

    ``order`` must be a total order within a group. Ranking runs in two phases so a group
    holding a large share of all rows never lands whole in one task: rows are first ranked
    within ``(keys, salt)`` sub-groups and cut to ``n`` each, then the at most
    ``n * salt_buckets`` survivors of a group are ranked together.
    """
    limit = F.lit(n) if isinstance(n, int) else n
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in df.columns]), F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= limit)
    final = Window.partitionBy(*keys).orderBy(*order)
    ranked = cut.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= limit)
    return ranked.drop("_salt", "_r")
