"""As-of joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def latest_before(asked: DataFrame, known: DataFrame, value: str, strict: bool = False) -> DataFrame:
    """``(k, t, value)``: for each distinct ``(k, t)`` of ``asked`` the latest ``value`` of ``known`` by then.

    Both tables have a key ``k`` and a timestamp ``t``. With ``strict`` a value at ``t`` itself does
    not count. Of several values at one time the greatest counts; rows with a null key or time are
    left out; ``value`` is null where nothing is known yet.

    Both sides are first reduced to one row per key and time. Rows are then ordered within the
    hours of a key, and only one row per hour is ordered across them, so no task sorts more than
    the distinct times of one hour or the hours of one key, however many rows share it.
    """
    both = (asked.select("k", "t", F.lit(None).alias("v"), F.lit(True).alias("asked"))
            .unionByName(known.select("k", "t", F.col(value).alias("v"), F.lit(False).alias("asked")))
            .where("k is not null and t is not null"))
    rows = both.groupBy("k", "t").agg(F.max("v").alias("v"), F.max("asked").alias("asked"))
    rows = rows.withColumn("hour", (F.unix_timestamp("t") / BUCKET_SECONDS).cast("long"))
    until = Window.partitionBy("k", "hour").orderBy("t").rowsBetween(
        Window.unboundedPreceding, -1 if strict else Window.currentRow)
    within = rows.withColumn("own", F.last("v", ignorenulls=True).over(until)).where("asked")
    hours = rows.groupBy("k", "hour").agg(F.max_by("v", F.when(F.col("v").isNotNull(), F.col("t"))).alias("last"))
    earlier = Window.partitionBy("k").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("k", "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return within.join(carried, ["k", "hour"]).select("k", "t", F.coalesce("own", "carried").alias(value))
