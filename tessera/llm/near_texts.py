"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of five-word shingles; a shingle weighs its count in the text times the
mean inverse document frequency of its words. Improved consistent weighted sampling (Ioffe 2010)
draws shingles so that two texts draw the same one with probability equal to their weighted
Jaccard similarity. Bands of such draws propose pairs, and every proposed pair is compared exactly.

Definitions for odd input: null and empty texts have no shingles and equal only each other; a text
of under five words is one shingle; equal texts always share a class; rows with a null ``doc_id``
are left out; rows that repeat a ``doc_id`` count as one document. Other input columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.words import forget, mix, one_by_one, shingle_hashes, small_groups, word_hashes
from tessera.session import cut_lineage, small_batches

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3  # a pair at similarity 0.8 is proposed with probability 1 - (1 - 0.8**3)**12 = 0.9998
FREQUENCY_BUCKETS = 1 << 18  # hashed word frequencies: 1 MB whatever the corpus
BLOCK_CHARS = 2_000_000  # texts compared with each other in one task

_draw = np.random.RandomState(21)
GAMMA = -np.log(1 - _draw.random_sample((2, 1 << 16))).sum(axis=0).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)
DRAW_STEPS = _draw.randint(1, 1 << 62, BANDS * ROWS).astype(np.uint64) | np.uint64(1)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word bucket, over all documents.

    Every task counts its documents per bucket before the shuffle; the result has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        seen, n = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for _, texts in small_groups(one_by_one(batch.column(0))):
                words, bounds = word_hashes(texts)
                doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
                pairs = np.unique(doc * np.uint64(FREQUENCY_BUCKETS) + words % np.uint64(FREQUENCY_BUCKETS))
                seen += np.bincount((pairs % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64),
                                    minlength=FREQUENCY_BUCKETS)
            n += batch.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], n))],
                                         names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most FREQUENCY_BUCKETS + 1 rows
    total = max(1, int(found.n[found.bucket == -1].sum()))
    seen = np.zeros(FREQUENCY_BUCKETS)
    found = found[found.bucket >= 0]
    seen[found.bucket] = found.n
    return (1 + np.log((total + 1) / (seen + 1))).astype(np.float32)


def weighted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of one text, ascending, and their TF-IDF weights."""
    if not len(words):
        return words, np.zeros(0, dtype=np.float32)
    each = idf[(words % np.uint64(len(idf))).astype(np.int64)]
    size = min(WORDS, len(words))
    sums = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
    found, first, n = np.unique(shingle_hashes(words, WORDS), return_index=True, return_counts=True)
    return found, (n * (sums[first + size] - sums[first]) / size).astype(np.float32)


def draws(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One hash per draw: the drawn shingle and its weight level, equal for similar texts."""
    best = np.full(len(DRAW_STEPS), np.inf, dtype=np.float32)
    out = np.zeros(len(DRAW_STEPS), dtype=np.uint64)
    for at in range(0, len(shingles), 4096):  # bounded memory for texts of any length
        s, w = shingles[at : at + 4096], np.log(weights[at : at + 4096])
        h = s * DRAW_STEPS[:, None]
        h ^= h >> np.uint64(29)
        r = GAMMA[(h & np.uint64(0xFFFF)).astype(np.int32)]
        c = LOG_GAMMA[((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int32)]
        beta = ((h >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        level = np.floor(w / r + beta)
        cost = c - r * (level - beta + 1)
        low = cost.argmin(axis=1)
        k = np.arange(len(low))
        better = cost[k, low] < best
        best = np.where(better, cost[k, low], best)
        out = np.where(better, mix(s[low] + level[k, low].astype(np.int64).astype(np.uint64)), out)
    return out


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``(doc_id, digest, bands)``: a digest of the whole text and one hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            digests, bands = [], []
            for _, group in small_groups(one_by_one(batch.column(1))):
                words, bounds = word_hashes(group)
                for i, text in enumerate(group):
                    digests.append(hashlib.blake2b((text or "").encode("utf-8", "replace"), digest_size=16).digest())
                    s, w = weighted_shingles(words[bounds[i] : bounds[i + 1]], idf)
                    if len(s):
                        parts = draws(s, w).reshape(BANDS, ROWS)
                        hashed = mix(parts[:, 0] + mix(parts[:, 1] + mix(parts[:, 2] + np.arange(BANDS, dtype=np.uint64))))
                        bands.append(hashed.view(np.int64))
                    else:
                        bands.append(np.zeros(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "digest", "bands"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        sign, "doc_id long, digest binary, bands array<long>")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    total = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared
    return shared / total if total else 0.0


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            keep, last, known = [], None, None
            for i, (x, y) in enumerate(zip(one_by_one(batch.column(2)), one_by_one(batch.column(3)))):
                if x != last:
                    last, known = x, weighted_shingles(word_hashes([x])[0], idf)
                if similarity(known, weighted_shingles(word_hashes([y])[0], idf)) >= SIMILARITY:
                    keep.append(i)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def _links_in_block(idf: np.ndarray):
    def search(block: pa.Table) -> pa.Table:
        """Links that join the classes met in one block: each text is compared with those not yet reached."""
        forget()
        first = np.sort(np.unique(block["doc_id"].to_numpy(), return_index=True)[1])  # a repeated id counts once
        ids, known = (block[name].to_numpy()[first] for name in ("doc_id", "component"))
        sets = []
        for _, texts in small_groups(block["text"][i].as_py() for i in first.tolist()):
            words, bounds = word_hashes(texts)
            sets += [weighted_shingles(words[bounds[i] : bounds[i + 1]], idf) for i in range(len(texts))]
        sums = np.array([w.sum(dtype=np.float64) for _, w in sets])
        owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
        shingles, weights = (np.concatenate([s[k] for s in sets]) for k in (0, 1))
        order = np.argsort(shingles, kind="stable")  # equal shingles of all texts side by side
        shingles, weights, owner = shingles[order], weights[order], owner[order]
        group, found = known.copy(), []
        for i, (s, w) in enumerate(sets):
            start = np.searchsorted(shingles, s)
            n = np.searchsorted(shingles, s, side="right") - start
            at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)  # where the block has a shingle of this text
            other = group[owner[at]] != group[i]
            at, own = at[other], np.repeat(w, n)[other]
            shared = np.bincount(owner[at], np.minimum(weights[at], own), minlength=len(sets))
            for j in np.flatnonzero(shared >= SIMILARITY * (sums + sums[i] - shared)):
                if group[j] != group[i]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return search


def near_text_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id, n_in_class, kept)``: one row per document.

    Documents linked directly or through others by similarity of at least 0.8 share a class, named
    by its smallest id, which is the one kept. Texts that are equal byte for byte are handled once.
    In each band bucket all members are first compared with the smallest one. Only buckets that
    then still hold several classes are searched further, in blocks of bounded size, so a group of
    thousands of copies costs one comparison per copy and no link between different texts is lost.
    """
    docs = small_batches(docs.where("doc_id is not null").select("doc_id", "text"))
    idf = inverse_frequencies(docs)
    signed = cut_lineage(signatures(docs, idf))
    first = cut_lineage(signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("m"))
                        .select("digest", "m.doc_id", "m.bands"))
    members = first.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(members.join(buckets, "bucket").select("bucket", "a", F.col("doc_id").alias("b")))
    candidates = shared.select("b").distinct()
    texts = docs.join(candidates, docs.doc_id == candidates.b, "left_semi").dropDuplicates(["doc_id"])
    stars = cut_lineage(_verified(shared.where("a != b").select("a", "b").distinct(), texts, idf))
    known = cut_lineage(components(stars))

    placed = shared.join(known, shared.b == known.id, "left").select(
        "bucket", F.col("b").alias("doc_id"), F.coalesce("component", "b").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("all"))
    mixed = mixed.where("low != high").groupBy("n", "all").agg(F.min("bucket").alias("bucket")).select("bucket")
    left = cut_lineage(placed.join(mixed, "bucket"))
    links = stars
    if left.limit(1).count():
        sized = left.join(texts, "doc_id")
        blocks = sized.groupBy("bucket").agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARS).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest("blocks", F.lit(1))).cast("int")
        dealt = (sized.join(blocks, "bucket").withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
                 .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
        more = dealt.select("bucket", "low", "high", "doc_id", "component", "text").groupBy(
            "bucket", "low", "high").applyInArrow(_links_in_block(idf), "a long, b long")
        links = stars.union(cut_lineage(more))
    joined = components(links)
    classes = (signed.select("doc_id", "digest").join(first.select("digest", F.col("doc_id").alias("first")), "digest")
               .join(joined, F.col("first") == F.col("id"), "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("n_in_class"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "n_in_class",
                                                  (F.col("doc_id") == F.col("class_id")).alias("kept"))
