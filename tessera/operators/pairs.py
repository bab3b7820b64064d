"""Message-topic records: redelivery removal, payload parsing and running means.

A record is identified by its coordinates ``(topic, partition, offset)``; a redelivered
record repeats them with identical content. ``seq`` is the producer's send order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import letter, seeded_int
from tessera.functions.payloads import exact, number_text, payload_key, payload_number, remainder

COORDINATES = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record coordinate (copies of a redelivery are identical, any one serves)."""
    return records.dropDuplicates(COORDINATES)


def _payloads(records: DataFrame, payload: str) -> DataFrame:
    """The distinct records, reduced to what parsing needs; copies are equal, so a hash aggregate does."""
    return records.select("seq", *COORDINATES, payload).distinct()


def parsed(records: DataFrame, payload: str = "value") -> DataFrame:
    """The records with ``pkey`` (payload key) and ``number`` (null when malformed) added."""
    return records.withColumns({"pkey": payload_key(payload), "number": payload_number(payload)})


def _accepted(p: DataFrame) -> DataFrame:
    return p.where(F.col("pkey").isNotNull() & F.col("number").isNotNull())


def parse_pairs(records: DataFrame, payload: str = "value", on_error: str = "drop") -> DataFrame:
    """``(seq, key, value)`` for every distinct record with a well-formed payload.

    ``on_error="drop"`` leaves malformed records out (see :func:`payload_rejects` for
    them); ``on_error="fail"`` makes the query fail on the first malformed payload.
    """
    p = parsed(_payloads(records, payload), payload)
    if on_error == "fail":
        bad = F.col("pkey").isNull() | F.col("number").isNull()
        p = p.withColumn("number", F.when(bad, F.raise_error(F.concat(
            F.lit("malformed payload at seq "), F.col("seq").cast("string")))).otherwise(F.col("number")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return _accepted(p).select("seq", F.col("pkey").alias("key"), F.col("number").alias("value"))


def payload_rejects(records: DataFrame, payload: str = "value") -> DataFrame:
    """``(seq, partition, offset, payload)`` for every distinct record with a malformed payload."""
    p = parsed(_payloads(records, payload), payload)
    bad = F.col("pkey").isNull() | F.col("number").isNull()
    return p.where(bad).select("seq", "partition", "offset", F.col(payload).alias("payload"))


def running_average(pairs: DataFrame, key: str = "key", order: str = "seq", value: str = "value",
                    bucket_width: int = 1 << 22) -> DataFrame:
    """``(seq, key, n, mean)``: each pair's count and mean over its key's pairs up to it.

    A cumulative window over one key would put a hot key (a tenth or a third of all
    pairs) into one task. Instead the ``order`` axis is cut into fixed-width buckets:
    running totals are computed within ``(key, bucket)``, bucket totals are prefix-summed
    per key over the (few) buckets, and the two are added. No window partition holds
    more than ``bucket_width`` orders of one key. Sums keep an exact decimal part, so the
    result does not depend on how rows are split; the mean is one division of sum by count.
    """
    bucketed = pairs.select(
        F.col(order).alias("seq"), F.col(key).alias("key"),
        exact(value).alias("x"), remainder(value).alias("r"), F.floor(F.col(order) / bucket_width).alias("bucket"),
    )
    within = Window.partitionBy("key", "bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    inner = bucketed.select(
        "seq", "key", "bucket",
        F.count(F.lit(1)).over(within).alias("n_in"), F.sum("x").over(within).alias("s_in"),
        F.sum("r").over(within).alias("r_in"),
    )
    totals = bucketed.groupBy("key", "bucket").agg(F.count(F.lit(1)).alias("bn"), F.sum("x").alias("bs"),
                                                     F.sum("r").alias("br"))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "key", "bucket",
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("n_off"),
        F.coalesce(F.sum("bs").over(before), F.lit(0)).cast("decimal(37,12)").alias("s_off"),
        F.coalesce(F.sum("br").over(before), F.lit(0.0)).alias("r_off"),
    )
    joined = inner.join(offsets, ["key", "bucket"])
    n = (F.col("n_in") + F.col("n_off")).cast("long")
    total = (F.col("s_in") + F.col("s_off")).cast("double") + F.col("r_in") + F.col("r_off")
    return joined.select("seq", "key", n.alias("n"), (total / n).alias("mean"))


def preview(pairs: DataFrame, n: int = 10, order: str = "seq") -> DataFrame:
    """The ``n`` first pairs in ``order`` (a per-partition top-k, then a merge)."""
    return pairs.orderBy(order).limit(n)


def publish_payloads(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(seq, record_key, payload)``: pairs as ``key,number`` payloads with no record key."""
    payload = F.concat(F.col(key), F.lit(","), number_text(value))
    return pairs.select("seq", F.lit(None).cast("string").alias("record_key"), payload.alias("payload"))


def generate_pairs(ids: DataFrame, seed: int = 42, ident: str = "seq") -> DataFrame:
    """``(seq, key, value)``: a seeded letter ``a``..``z`` and integer 0..25 per id.

    Both are pure functions of ``(seed, id)``, so the rows do not depend on partitioning
    or on the run.
    """
    return ids.select(
        F.col(ident).alias("seq"),
        letter(seeded_int(seed, "key", ident, 26)).alias("key"),
        seeded_int(seed, "value", ident, 26).alias("value"),
    )
