"""Hard negatives for contrastive training, found through lists that clusters of anchors share.

An anchor's positives are the rows of its own label that it scores highest; a hard negative has another
label and scores almost as high as a positive. Scores are exact integer inner products. Anchors are
dealt into groups and all rows into blocks, and every group meets every block once. There, similar
anchors form a cluster. All rows are sorted once per cluster by the highest score that their angle to
the cluster's centre allows any member, and every member walks that list until no later row can matter.
Only the best few rows per anchor and block leave a task.

Definitions for odd input: rows with a null id or label, or a vector that is null, empty or has null or
non-finite components, take no part; of rows that repeat an id the smallest label and vector counts.
Shorter vectors are as if filled up with zeros. Equal scores go to the smaller id. Anchors without
positives, or without rows in reach of a positive, give no rows. Scores must fit into 64 bits. Other
input columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

GROUP = 8192  # anchors that meet a block together
BLOCK = 8192  # rows of a block
CLUSTER = 64  # anchors per shared list, on average
STEP = 512  # rows of a list walked at once
SOUND = ("vec_id is not null and label is not null and size(embedding) > 0 "
         "and forall(embedding, x -> x is not null and abs(x) < double('inf') and not isnan(x))")

FOUND = "anchor_id long, nth int, other_id long, score long"


def _matrix(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Whole-number vectors as rows of one matrix, filled up with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return out


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=-1, keepdims=True), 1e-300)


def _clusters(units: np.ndarray) -> np.ndarray:
    """The cluster of every anchor: a few rounds of spherical k-means. It only steers the walks."""
    n = math.ceil(len(units) / CLUSTER)
    centres = units[:: math.ceil(len(units) / n)]
    for _ in range(4):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _unit(sums)
    return nearest


def _shared_list(units: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in walking order, and per row the highest score per unit of a member's length.

    No member is farther than ``spread`` from the centre, so none is nearer to a row than the row's
    angle to the centre less ``spread``.
    """
    centre = _unit(units.sum(axis=0))
    angle = lambda m: np.arccos(np.clip(m @ centre, -1, 1))
    spread = angle(units).max()
    length = np.linalg.norm(rows, axis=1)
    bound = length * (np.cos(np.maximum(angle(_unit(rows)) - spread, 0)) + 1e-6)  # allows for rounding
    order = np.argsort(-bound)
    return order, bound[order]


def _walk(anchors: np.ndarray, rows: np.ndarray, barred, low: np.ndarray, high: np.ndarray, k: int):
    """Per anchor and range of scores ``low..high`` the ``k`` best rows: ``(anchor, range, row, score)``.

    ``barred(anchors, rows)`` marks pairs that do not count. More than ``k`` rows may come back, all
    that any tie-break could want. An anchor stops once the bound falls below what each of its ranges
    still accepts.
    """
    units, found = _unit(anchors), []
    cluster = _clusters(units)
    reach = np.linalg.norm(anchors, axis=1)
    exact = np.int64 if reach.max() * np.linalg.norm(rows, axis=1).max() >= 2**53 else np.float64
    for c in np.unique(cluster):
        members = np.flatnonzero(cluster == c)
        order, bound = _shared_list(units[members], rows)
        accepts = low[members].copy()  # the lowest score each range still takes
        best = np.full((*accepts.shape, k), -np.inf)
        for start in range(0, len(order), STEP):
            on = np.flatnonzero(bound[start] * reach[members] >= accepts.min(axis=1))
            if not len(on):
                break
            part, who = order[start : start + STEP], members[on]
            scores = (anchors[who].astype(exact) @ rows[part].T.astype(exact)).astype(np.float64)
            scores[barred(who, part)] = -np.inf
            for r in range(low.shape[1]):
                fits = np.where((scores >= accepts[on, r, None]) & (scores <= high[who, r, None]), scores, -np.inf)
                some = np.flatnonzero((fits > -np.inf).any(axis=1))
                if not len(some):
                    continue
                fits, at = fits[some], on[some]
                best[at, r] = np.partition(np.hstack([best[at, r], fits]), -k, axis=1)[:, -k:]
                accepts[at, r] = np.maximum(accepts[at, r], best[at, r].min(axis=1))
                i, j = np.nonzero((fits > -np.inf) & (fits >= accepts[at, r, None]))
                found.append((members[at[i]], np.full(len(i), r), part[j], fits[i, j]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 4


def _search(scale: int, k: int, positives: bool, share: int):
    """The task for one group of anchors and one block of rows."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["anchor_id", "nth", "other_id", "score"]
        if not len(anchors) or not len(rows):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names=names)
        width = max(max(t["embedding"].combine_chunks().value_lengths().to_numpy()) for t in (anchors, rows))
        a, b = (_matrix(t["embedding"], scale, width) for t in (anchors, rows))
        a_id, b_id, a_label, b_label = (t[c].to_numpy() for c in ("vec_id", "label") for t in (anchors, rows))
        if positives:
            low, high = np.full((len(a), 1), -np.finfo(np.float64).max), np.full((len(a), 1), np.inf)
            barred = lambda i, j: a_id[i][:, None] == b_id[j]
        else:
            tops = anchors["positive_scores"].to_pylist()
            most = max(map(len, tops))
            low, high = np.full((len(a), most), np.inf), np.full((len(a), most), -np.inf)
            for i, scores in enumerate(tops):
                high[i, : len(scores)] = scores
                low[i, : len(scores)] = [-(-share * s // 100) for s in scores]
            low[low > high] = np.inf  # nothing fits below a negative score
            barred = lambda i, j: a_label[i][:, None] == b_label[j]
        i, r, j, score = _walk(a, b, barred, low, high, k)
        order = np.lexsort((b_id[j], -score, r, i))
        i, r, j, score = i[order], r[order], j[order], score[order]
        starts = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (r[1:] != r[:-1])]) if len(i) else np.zeros(0, dtype=np.int64)
        first = np.arange(len(i)) - np.repeat(starts, np.diff(np.r_[starts, len(i)])) < k
        return pa.table([a_id[i[first]], r[first].astype(np.int32), b_id[j[first]], score[first].astype(np.int64)], names=names)

    return search


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], groups: int, blocks: int, task) -> DataFrame:
    """Every group of anchors with every block of rows that has the same ``keys``."""
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("grp", deal(groups, 1)).withColumn("block", every(blocks))
    right = rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumn("block", deal(blocks, 2)).withColumn("grp", every(groups))
    by = [*keys, "grp", "block"]
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(task, FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows per anchor and range, ranked."""
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   share: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Takes ``vectors(vec_id, embedding, label)`` and a condition that marks the anchors among them. Each
    component counts as ``floor(scale * x)``. Per anchor and each of its ``positives`` best rows of the
    same label, the ``negatives`` best rows of other labels that score from ``share`` percent of the
    positive's score up to that score.
    """
    usable = vectors.where(SOUND).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    rows = cut_lineage(usable.select("vec_id", "v.label", "v.embedding"))
    anchors = rows.where(is_anchor)
    n, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    groups, blocks = max(1, math.ceil(n_anchors / GROUP)), max(1, math.ceil(n / BLOCK))
    near = _meet(anchors, rows, ["label"], groups, blocks, _search(scale, positives, True, share))
    best = cut_lineage(_first(near, positives).groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.col("other_id").alias("id"), "score"))).alias("best")))
    ranked = anchors.join(best, anchors.vec_id == best.anchor_id).select(
        "vec_id", "label", "embedding", F.col("best.score").alias("positive_scores"))
    hard = _first(_meet(ranked, rows, [], groups, blocks, _search(scale, negatives, False, share)), negatives)
    positive = F.get("best", "nth")
    return hard.join(best, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("other_id").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
