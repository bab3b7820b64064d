"""Means over a stream of ``key,number`` records that may arrive in any order and more than once.

Two streams follow each other, each with its state in the checkpoint. The first counts every record
once: per topic partition and block of offsets it marks the offsets seen, one bit each. Grouping by
offsets instead of payload keys keeps a hot key spread over many tasks and bounds the state. What it
writes is the source of the second, which keeps the count and sum of each key, or of each key and hour.

For means per key the second stream is an aggregate of Spark's own. Each task adds up its records of a
key before the shuffle, so a hot key costs a few rows per batch. Running means need every record; a batch's records of one key meet in one
task, and the size of a batch bounds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions.payloads import exact, remainder
from tessera.operators.pairs import parsed

OFFSETS = 1 << 16  # per block: 8 KB of state
SLICE = 20_000  # records of a key that are Python objects at once

SEEN_STATE = "seen binary"
RECORD = "seq long, key string, value double, whole string, rest double, topic string, partition int, offset long, payload string"
PAIR = "key string, period timestamp, value double"
INCREMENT = "key string, period timestamp, n long, total string, rest double"

SUM_STATE = "n long, total string, rest double, newest long"
MEAN_OUTPUT = ("seq long, key string, value double, n long, mean double, late boolean, topic string, partition int, "
               "offset long, payload string")
KEY_OUTPUT = "key string, period timestamp, n long, mean double"

_SUMS = Context(prec=60)


def prepared(records: DataFrame, payload: str = "value", period: Column | None = None) -> DataFrame:
    """Columns the first stream reads; ``pkey`` and ``number`` are both null for malformed payloads.

    What several columns need is a column before them: so Spark parses a payload once, not anew for each of them.
    """
    read = parsed(records, payload).withColumn("exact", exact("number"))
    number = F.col("number")
    return read.select(
        "seq", "topic", "partition", "offset", F.floor(F.col("offset") / OFFSETS).alias("block"),
        F.when(number.isNull(), F.col(payload)).alias("payload"), F.when(number.isNotNull(), F.col("pkey")).alias("pkey"),
        "number", F.col("exact").cast("string").alias("whole"), remainder("number", "exact").alias("rest"),
        (F.lit(None) if period is None else period).cast("timestamp").alias("period"),
    )


def _new_records(batches: Iterator[pd.DataFrame], state) -> pd.DataFrame:
    """Records of one offset block not seen before; the state marks them as seen."""
    seen = np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8)) if state.exists else np.zeros(OFFSETS, dtype=np.uint8)
    rows = pd.concat(list(batches), ignore_index=True).drop_duplicates("offset")
    place = rows["offset"].to_numpy() % OFFSETS
    new = rows[seen[place] == 0]
    seen[place] = 1
    state.update((np.packbits(seen).tobytes(),))
    return new


def emit_records(key, batches, state) -> Iterator[pd.DataFrame]:
    """First stream: every new record once, malformed ones without key and number."""
    new = _new_records(batches, state)
    if len(new):
        names = [field.split()[0] for field in RECORD.split(", ")]
        yield new.rename(columns={"pkey": "key", "number": "value"})[names]


def emit_pairs(key, batches, state) -> Iterator[pd.DataFrame]:
    """First stream: payload key, period and number of every new record, malformed ones left out."""
    new = _new_records(batches, state)
    new = new[new["pkey"].notna()]
    if len(new):
        yield new[["pkey", "period", "number"]].set_axis(["key", "period", "value"], axis=1)


def emit_means(key, batches, state) -> Iterator[pd.DataFrame]:
    """Second stream: every record with its key's count and mean up to it, as far as records have arrived.

    ``late`` marks records sent before one that an earlier batch already counted. Malformed records
    pass without a mean. A key's records wait for their order in Arrow columns, about 70 bytes each, and
    become Python objects in slices.
    """
    if key[0] is None:
        yield from (rows.assign(n=None, mean=None, late=False)[_MEAN_COLUMNS] for rows in batches)
        return
    rows = pa.concat_tables(map(_accepted, batches)).combine_chunks()
    n, total, rest, newest = state.get if state.exists else (0, "0", 0.0, None)
    order, total = np.argsort(rows["seq"].to_numpy()), Decimal(total)
    rests = rest + rows["rest"].to_numpy()[order].cumsum()
    last = rows["seq"][int(order[-1])].as_py()
    for at in range(0, len(order), SLICE):
        part = rows.take(order[at : at + SLICE])
        seq, value, whole, topic, partition, offset = (part[name].to_numpy() for name in _PASSED)
        totals = list(accumulate(map(Decimal, whole), _SUMS.add, initial=total))[1:]
        counts, total = n + at + np.arange(1, len(part) + 1), totals[-1]
        means = (np.array([float(t) for t in totals]) + rests[at : at + SLICE]) / counts
        late = seq < newest if newest is not None else False
        yield pd.DataFrame({"seq": seq, "key": key[0], "value": value, "n": counts, "mean": means, "late": late, "topic": topic,
                            "partition": partition, "offset": offset, "payload": None}, copy=False)
    state.update((n + len(order), str(total), float(rests[-1]), last if newest is None else max(newest, last)))


def _accepted(rows: pd.DataFrame) -> pa.Table:
    """The Arrow columns of accepted records. Most keys have few, so converting a whole frame would cost more than their means."""
    return pa.table([pa.array(rows[column.name].to_numpy(), column.type, from_pandas=True) for column in _ACCEPTED], schema=_ACCEPTED)


_ACCEPTED = pa.schema([("seq", pa.int64()), ("value", pa.float64()), ("whole", pa.string()), ("rest", pa.float64()),
                       ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64())])
_PASSED = ["seq", "value", "whole", "topic", "partition", "offset"]
_MEAN_COLUMNS = [field.split()[0] for field in MEAN_OUTPUT.split(", ")]


def _stage(rows: DataFrame, by: list[str], function, output: str, state: str) -> DataFrame:
    return rows.groupBy(*by).applyInPandasWithState(function, output, state, "append", GroupStateTimeout.NoTimeout)


def new_records(records: DataFrame, payload: str = "value") -> DataFrame:
    """First stream of running means: the columns of ``RECORD`` for every distinct record."""
    return _stage(prepared(records, payload), ["topic", "partition", "block"], emit_records, RECORD, SEEN_STATE)


def running_means(new: DataFrame) -> DataFrame:
    """Second stream of running means: ``new`` records with the count and mean of their key."""
    spread = F.when(F.col("key").isNull(), F.floor(F.col("offset") / OFFSETS)).otherwise(0)  # many malformed records share no task
    return _stage(new.withColumn("spread", spread), ["key", "spread"], emit_means, MEAN_OUTPUT, SUM_STATE)


def new_increments(records: DataFrame, payload: str = "value", period: Column | None = None) -> DataFrame:
    """First stream of means per key, and per ``period`` if given: what each distinct record adds to them."""
    read = prepared(records, payload, period).drop("seq", "payload", "whole", "rest")
    new = _stage(read, ["topic", "partition", "block"], emit_pairs, PAIR, SEEN_STATE).withColumn("exact", exact("value"))
    return new.select("key", "period", F.lit(1).cast("long").alias("n"), F.col("exact").cast("string").alias("total"),
                      remainder("value", "exact").alias("rest"))


def current_means(added: DataFrame) -> DataFrame:
    """Second stream of means per key: ``(key, period, n, mean)``, an aggregate that updates as batches add to it."""
    sums = added.groupBy("key", "period").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,12)")).alias("total"),
                                              F.sum("rest").alias("rest"))
    return sums.select("key", "period", "n", ((F.col("total").cast("double") + F.col("rest")) / F.col("n")).alias("mean"))
