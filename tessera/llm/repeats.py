"""Passages of 200 bytes or more that occur more than once, found and removed.

The exact method of suffix arrays (a Burrows-Wheeler order with common prefix lengths), built column
by column over many texts at once and split over tasks:

1. Every 200-byte string has an anchor, the 16 bytes in it with the lowest hash. Neighbouring strings
   share anchors, so a text becomes a few runs. Equal strings have equal anchors at equal places.
2. Runs whose anchor occurs once hold nothing repeated. Runs that are equal as a whole repeat entirely.
3. What is left, different runs around one anchor, is lined up at the anchor and sorted symbol by
   symbol: each round inserts one byte per run and updates the order of the runs by what they end in
   and the lengths that neighbours have in common (the positional form of the transform, Durbin 2014).
   A string repeats if a neighbour shares its last 200 bytes. Columns are read from a temporary file
   in sequence, so memory holds one symbol per run.
4. Anchors with very many different runs are split further, by the hash of each 200-byte string.

Strings never cross documents. Definitions for odd input: null and empty texts are empty and keep
nothing; texts under 200 bytes are kept; rows keep their number and ids, null and repeated ids
included. Other input columns are ignored.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import running_sums, small_groups, span_hashes
from tessera.session import work_dir

LENGTH = 200
ANCHOR = 16
REACH = LENGTH - ANCHOR  # farthest an anchor lies behind the start of its string
SEGMENT = 1 << 22  # longer texts are read in overlapping parts
GROUP_RUNS = 40_000  # runs sorted together, about 16 MB
MOST_RUNS = 40_000  # different runs around one anchor that still fit one sort; beyond, it is split by string

RUNS = "anchor long, run long, key long, start long, n int, lead int"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _text_runs(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of the texts: part, start, number of strings, anchor hash, run hash and anchor place."""
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    limits = np.cumsum([0] + [len(p) for p in parts])
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    sums, at = running_sums(data), np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    low = (hashes & ~np.uint64(0xFFFFFF)) | at.astype(np.uint64)  # of equal hashes the first place wins
    size = 1
    while size * 2 <= REACH + 1:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    low = np.minimum(low[: len(low) - (REACH + 1 - size)], low[REACH + 1 - size :])
    place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    inside = np.zeros(len(low) + 1, dtype=np.int8)
    long = np.diff(limits) >= LENGTH
    np.add.at(inside, limits[:-1][long], 1)
    np.add.at(inside, limits[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    changed = np.append(True, (place[1:] != place[:-1]) | ~inside[:-1] | ~inside[1:])
    start = np.flatnonzero(changed & inside)
    part = np.searchsorted(limits, start, side="right") - 1
    bounds = np.append(np.flatnonzero(changed), len(low))
    end = np.minimum(bounds[np.searchsorted(bounds, start, side="right")], limits[part + 1] - LENGTH + 1)
    anchor = place[start]
    return part, start - limits[part], end - start, hashes[anchor], span_hashes(sums, start, end + LENGTH - 1), anchor - start


def _runs(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RUNS.split(", ")]
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for at, group in small_groups(batch.column(1).to_pylist()):
                rows, parts, base = [], [], []
                for i, text in enumerate(group):
                    data = (text or "").encode("utf-8", "replace")
                    for low in range(0, max(1, len(data) - LENGTH + 1), SEGMENT - LENGTH + 1):
                        rows.append(at + i), parts.append(data[low : low + SEGMENT]), base.append(low)
                rows, base = np.array(rows), np.array(base)
                bunch, size = [0], 0
                for i, p in enumerate(parts):  # places are 24-bit numbers
                    if size + len(p) > 1 << 23:
                        bunch.append(i)
                        size = 0
                    size += len(p)
                for a, b in zip(bunch, [*bunch[1:], len(parts)]):
                    part, start, n, anchor, run, lead = _text_runs(parts[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), pa.array(keys[rows[a + part]]),
                         pa.array(start + base[a + part]), pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32))], names=names)

    return texts.select("key", "text").mapInArrow(find, RUNS)


def shared_ends(columns: Iterator[np.ndarray], count: int) -> Iterator[np.ndarray]:
    """Per column, the longest ending that each of ``count`` rows has in common with another row.

    ``columns`` gives one symbol per row and round, below zero where a row has none. Rows are kept
    sorted by what they end in; ``common`` holds what each shares with the one before. A stable sort by
    the new symbol gives the next order, and what two new neighbours share is one more than the
    least value between their old places.
    """
    order, common = np.arange(count), np.zeros(count + 1, dtype=np.int32)
    for column in columns:
        symbols = column[order]
        moved = np.argsort(symbols, kind="stable")
        same = symbols[moved[1:]] == symbols[moved[:-1]]
        same &= symbols[moved[1:]] >= 0
        before, after = moved[:-1][same] + 1, moved[1:][same] + 1
        new = np.zeros(count + 1, dtype=np.int32)
        if len(before):
            new[1:-1][same] = np.minimum.reduceat(common, np.column_stack([before, after]).ravel())[::2] + 1
        order, common = order[moved], new
        out = np.empty(count, dtype=np.int32)
        out[order] = np.maximum(common[:-1], common[1:])
        yield out


def _sort_runs(table: pa.Table) -> pa.Table:
    """Ranges of strings in the runs of one group that another run repeats."""
    texts, lead = table["bytes"].to_pylist(), table["lead"].to_numpy()
    sizes, n = np.array([len(t) for t in texts]), len(texts)
    width = REACH + int((sizes - lead).max())
    flat, begin = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(sizes) - sizes
    with tempfile.TemporaryFile() as file:
        for c in range(-REACH, width - REACH):  # the byte of every run at this distance from its anchor
            at = lead + c
            column = np.where((at >= 0) & (at < sizes), flat[np.clip(begin + at, 0, len(flat) - 1)], np.int16(-1))
            file.write(column.tobytes())
        file.seek(0)
        del flat, texts
        columns = (np.frombuffer(file.read(2 * n), dtype=np.int16) for _ in range(width))
        since, found = np.full(n, -1, dtype=np.int32), []  # per run, where its current range of repeated strings began
        for c, ends in enumerate(shared_ends(columns, n)):
            repeated = ends >= LENGTH
            over = np.flatnonzero(~repeated & (since >= 0))
            found.append((over, since[over], np.full(len(over), c)))
            since[over] = -1
            since[repeated & (since < 0)] = c
        last = np.flatnonzero(since >= 0)
        found.append((last, since[last], np.full(len(last), width)))
    row, first, end = (np.concatenate(x) for x in zip(*found))
    return pa.table({"key": table["key"].to_numpy()[row], "start": table["start"].to_numpy()[row] + first - REACH + lead[row] - LENGTH + 1,
                     "n": (end - first).astype(np.int32)})


def _with_bytes(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """The runs ``wanted`` with their bytes, cut from the whole texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "replace")
                yield pa.RecordBatch.from_pylist(
                    [{**r, "key": key, "bytes": data[r["start"] : r["start"] + r["n"] + LENGTH - 1]} for r in runs],
                    schema=pa.schema([("anchor", pa.int64()), ("n_runs", pa.int64()), ("key", pa.int64()), ("start", pa.int64()),
                                      ("lead", pa.int32()), ("bytes", pa.binary())]))

    runs = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "n_runs", "start", "n", "lead")).alias("runs"))
    return texts.dropDuplicates(["key"]).join(runs, "key").select("key", "text", "runs").mapInArrow(
        cut, "anchor long, n_runs long, key long, start long, lead int, bytes binary")


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 200-byte string of the runs, by hash."""
    for batch in batches:
        for anchor, key, start, data in zip(*(c.to_pylist() for c in batch.columns)):
            data = np.frombuffer(data, dtype=np.uint8)
            at = np.arange(len(data) - LENGTH + 1)
            hashes = span_hashes(running_sums(data), at, at + LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), anchor)), pa.array(hashes), pa.array(np.full(len(at), key)),
                                              pa.array(start + at)], names=["anchor", "string", "key", "start"])


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``(key, start, n)``: ranges of places in ``texts(key, text)`` where a repeated 200-byte string starts."""
    runs = _stored(_runs(texts), "text-runs")
    often = runs.groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
    runs = _stored(runs.join(often, "anchor", "left_semi"), "anchored-runs")
    distinct = _stored(runs.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "n", "lead")).alias("r")),
                       "distinct-runs")
    whole = runs.join(distinct.where("copies > 1").select("anchor", "run"), ["anchor", "run"], "left_semi").select("key", "start", "n")
    several = distinct.groupBy("anchor").agg(F.count("*").alias("n_runs")).where("n_runs > 1")
    wanted = distinct.join(several, "anchor").select("anchor", "n_runs", "r.*")
    cut = _stored(_with_bytes(wanted, texts), "run-bytes")

    groups = max(1, -(-cut.count() // GROUP_RUNS))
    few = cut.where(F.col("n_runs") <= MOST_RUNS).withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    sorted_runs = few.groupBy("part").applyInArrow(_sort_runs, "key long, start long, n int")
    strings = cut.where(F.col("n_runs") > MOST_RUNS).select("anchor", "key", "start", "bytes").mapInArrow(
        _strings, "anchor long, string long, key long, start long")
    again = strings.groupBy("anchor", "string").agg(F.count("*").alias("c")).where("c > 1").select("anchor", "string")
    split = strings.join(again, ["anchor", "string"], "left_semi").select("key", "start", F.lit(1).alias("n"))
    return whole.union(sorted_runs).union(split)


def without_repeats(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, spans, kept)`` of every row of ``docs(doc_id, text)``, after the columns ``carry``.

    Removes each byte covered by a 200-byte string that also starts elsewhere in any text; overlaps
    count, and all copies go. ``spans`` lists the removed ranges as start and end, ``kept`` holds the
    remaining bytes.
    """
    rows = docs.select((F.struct(*carry) if carry else F.lit(None).cast("int")).alias("carried"), "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    found = repeated_strings(rows.where(F.length("text") > 0).select("key", "text"))
    ranges = found.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            sizes, removed, spans, kept = [], [], [], []
            for text, ranges in zip(texts, found):
                data = (text or "").encode("utf-8", "replace")
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for r in ranges or ():
                    change[r["start"]] += 1
                    change[r["start"] + r["n"] + LENGTH - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                sizes.append(len(data)), removed.append(int(gone.sum())), spans.append(edges.tolist())
                kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                names=["carried", "doc_id", "n_bytes", "n_removed", "spans", "kept"])

    joined = rows.join(ranges, "key", "left").select("carried", "doc_id", "text", "found")
    kind = joined.schema["carried"].dataType.simpleString()
    out = joined.mapInArrow(remove, f"carried {kind}, doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
    return out.select("carried.*", *out.columns[1:]) if carry else out.drop("carried")
