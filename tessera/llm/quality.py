"""Text quality as a sparse ensemble of readable rules.

Small decision trees over text statistics propose conjunctive rules (one per tree path), lasso
logistic regression keeps and weighs a few, and the kept rules become one Spark column expression.

Definitions for odd input: null and empty texts have all statistics 0 and get a score like any
other text; labels that are null or lack a document are not learned from; without labels of both
kinds every score is the share of label 1 (0.5 without labels). Rows keep their number and ids,
null and repeated ids included. Other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import forget
from tessera.session import cut_lineage, small_batches

TRAINING_ROWS = 20_000  # rows the rules are learned from, drawn by a hash of doc_id
KEEP = 0.7  # documents scoring less are rejected

STATISTICS = ["n_words", "upper_share", "symbol_share", "digit_share", "mark_share", "mean_word", "short_share",
              "distinct_share", "repeat_share", "line_words"]
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_SYMBOLS = np.array([ord(c) for c in "#$%&*+<=>@[]\\^_`{|}~/"])
_MARKS = np.array([ord(c) for c in "!?"])


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    upper, letters = n[_UPPER].sum(), n[_UPPER].sum() + n[_LOWER].sum()
    solid, lengths = sum(map(len, words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return [len(words), upper / max(1, letters), n[_SYMBOLS].sum() / solid, n[_DIGIT].sum() / solid,
            n[_MARKS].sum() / solid, solid / len(words), (lengths <= 3).mean(), len(set(words)) / len(words),
            sum(map(bytes.__eq__, words, words[1:])) / len(words), len(words) / (1 + n[10])]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            rows = np.array([statistics(t) for t in batch.column(1).to_pylist()]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T.astype(float))],
                                             names=["doc_id", *STATISTICS])

    return small_batches(docs.select("doc_id", "text")).mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _paths(node, conditions: tuple[str, ...] = ()) -> Iterator[str]:
    """Every path from the root of a tree to one of its nodes, as a SQL condition."""
    if conditions:
        yield " AND ".join(conditions)
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), (*conditions, f"{name} <= {limit!r}D"))
        yield from _paths(node.rightChild(), (*conditions, f"{name} > {limit!r}D"))


def learn_rules(docs: DataFrame, labels: DataFrame, penalty: float = 0.002) -> tuple[float, dict[str, float]]:
    """Intercept and weights by rule, learned from at most about ``TRAINING_ROWS`` labelled documents."""
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out()).select("doc_id", "quality")
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")
    rows = cut_lineage(with_statistics(texts).join(F.broadcast(drawn), "doc_id")
                       .select(F.col("quality").cast("double").alias("label"), *STATISTICS))
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        share = (ones / n if n else 0.5)
        return float(np.clip(np.log(max(share, 1e-6) / max(1 - share, 1e-6)), -9, 9)), {}
    table = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows).select("label", "features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=3, featureSubsetStrategy="onethird", seed=5).fit(table)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())})
    flags = array_to_vector(F.array(*[F.expr(r).cast("double") for r in rules])).alias("features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(rows.select("label", flags))
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w}
    return float(fitted.intercept), weights


def score(intercept: float, weights: dict[str, float]) -> Column:
    """The probability of good quality, as a column expression over the statistics."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document; predicted is 1 from a score of 0.7."""
    scored = with_statistics(docs).select("doc_id", score(*learn_rules(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
