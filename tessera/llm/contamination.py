"""Benchmark passages inside training documents, exact or edited.

Word triples of a test item seed the search. A document that holds one of the item's rarer triples is
aligned with it word by word (Smith-Waterman), which scores copies with changed, added or dropped words.
A paraphrase may leave only common triples, which many documents hold: these count if a stretch of the
document no longer than twice the item has as many of them as any copy with replaced or dropped words must.

Definitions for odd input: null and empty texts hold nothing and match nothing; items of fewer
than three words match nothing, as they name no passage; rows with a null id are left out; rows
repeating an id are searched each and give one result per pair of ids. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import one_by_one, shingle_hashes, small_groups, word_hashes
from tessera.session import cut_lineage

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
SCORE = 0.6  # share of a perfect alignment; a copy with every fifth word replaced scores 0.7
LEAST_KEPT = 0.2  # share of an item's triples, but for two, that follows from the four values above
FILTER_BITS = 1 << 23  # the seed filter sent to tasks takes 8 MB at most, whatever the benchmark


def _seeds(items: DataFrame) -> DataFrame:
    """``(seed, item_id, at, n_words)``: each item's word triples."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, _ = word_hashes([text])
                if len(words) >= SEED_WORDS:
                    seeds = shingle_hashes(words, SEED_WORDS).view(np.int64)
                    out.append(pd.DataFrame({"seed": seeds, "item_id": item, "at": np.arange(len(seeds)), "n_words": len(words)}))
            if out:
                yield pa.RecordBatch.from_pandas(pd.concat(out), preserve_index=False)

    return items.where("item_id is not null").select("item_id", "text").mapInArrow(
        find, "seed long, item_id long, at long, n_words long")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit per hash value that some seed takes; the size is fixed, the exact join follows."""
    marks = seeds.select(F.pmod("seed", F.lit(FILTER_BITS)).alias("bit")).distinct()
    packed = marks.groupBy((F.col("bit") / 64).cast("long").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[packed.word] = packed.bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _hits(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """``(doc_id, seed, pos)`` of document triples that pass the seed filter."""
    packed = np.packbits(marks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed).astype(bool)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, group in small_groups(one_by_one(batch.column(1))):
                words, bounds = word_hashes(group)
                if len(words) < SEED_WORDS:
                    continue
                seeds = shingle_hashes(words, SEED_WORDS)
                at = np.flatnonzero(table[(seeds % np.uint64(FILTER_BITS)).astype(np.int64)])
                doc = np.searchsorted(bounds, at, side="right") - 1
                whole = at + SEED_WORDS <= bounds[doc + 1]  # not across two documents
                at, doc = at[whole], doc[whole]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + doc]), pa.array(seeds[at].view(np.int64)), pa.array(at - bounds[doc])],
                    names=["doc_id", "seed", "pos"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, seed long, pos long")


def candidates(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, offsets)``: pairs worth aligning, and where in the document the item may start.

    A triple is rare for an item if the documents have fewer than half of the item's triples less often.
    Of n words, a copy that reaches the score with replaced or dropped words keeps at least 0.2 n - 2
    triples, and shifts them by less than n words. Items of up to 15 words may keep only one, so one is enough.
    """
    seeds = cut_lineage(_seeds(benchmark))
    hits = cut_lineage(_hits(docs, _seed_filter(seeds)))
    counted = seeds.join(hits.groupBy("seed").agg(F.count("*").alias("found")), "seed", "left")
    seeds = counted.withColumn("rare", F.percent_rank().over(  # triples found nowhere come first
        Window.partitionBy("item_id", "n_words").orderBy(F.col("found").asc_nulls_first())) < 0.5)
    shift = F.col("pos") - F.col("at")
    stretch = F.floor(shift / F.col("n_words"))  # two neighbouring stretches hold every copy whole
    near = hits.join(seeds, "seed").select(
        "doc_id", "item_id", "n_words", "rare", "at", shift.alias("offset"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    held = near.groupBy("doc_id", "item_id", "n_words", "stretch").agg(
        F.max("rare").alias("rare"), F.collect_set("at").alias("places"), F.collect_set("offset").alias("offsets"))
    return held.where(F.col("rare") | (F.size("places") >= F.col("n_words") * LEAST_KEPT - 2)).groupBy("doc_id", "item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("offsets"))).alias("offsets"))


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment of ``item`` in ``passage`` as a share of a perfect one, and where it ends."""
    step = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + step) - step  # gaps along the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / (MATCH * max(1, len(item))), end


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, item, offsets, text, item_text in zip(*(c.to_pylist() for c in batch.columns)):
            words, wanted = word_hashes([text])[0], word_hashes([item_text])[0]
            offsets, slack = np.sort(np.array(offsets)), len(wanted) // 4 + 2
            best = (0.0, 0)
            for run in np.split(offsets, np.flatnonzero(np.diff(offsets) > slack) + 1):  # one per copy in the text
                low, high = max(0, run[0] - slack), run[-1] + len(wanted) + slack
                score, end = align(words[low:high], wanted)
                best = max(best, (score, int(low + end)))
            if best[0] >= SCORE:
                out.append((doc, item, best[0], best[1]))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["doc_id", "item_id", "score", "end_word"]).astype(
            {"doc_id": "int64", "item_id": "int64", "score": "float64", "end_word": "int64"}), preserve_index=False)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, end_word)`` of every document that holds a test item.

    ``score`` is the alignment's share of a perfect match (at least 0.6) and ``end_word`` the
    1-based word of the document at which the best alignment ends. Tasks receive a seed filter of
    fixed size; what passes it is joined exactly, so the benchmark may be of any size.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", F.col("text").alias("item_text"))
    found = cut_lineage(candidates(docs, benchmark)).join(docs, "doc_id").join(items, "item_id").select(
        "doc_id", "item_id", "offsets", "text", "item_text").mapInArrow(
        _align_candidates, "doc_id long, item_id long, score double, end_word long")
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("m")).select(
        "doc_id", "item_id", "m.score", "m.end_word")
