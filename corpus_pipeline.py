"""A training corpus from raw documents: rate, deduplicate, trim, decontaminate, segment.

Each stage takes ``(spark, docs, data_dir)`` with the documents that the stage before kept, and
returns documents with the columns ``doc_id, text, lang, source, n_chars``; the last returns sampled
token sequences. ``run`` stores every stage's result and continues from the stored rows.

Rows without an id are judged like all others. Rows that repeat an id and text are one document; of
them the near-duplicate stage keeps one row, and the stages before it keep or drop all. Empty tables
give empty results.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contaminated
from tessera.llm.near_texts import near_text_classes
from tessera.llm.quality import KEEP, learn_rules, score, with_statistics
from tessera.llm.repeats import without_repeats
from tessera.llm.segmentations import sample_segmentations
from tessera.llm.tables import read
from tessera.session import path_exists, unused_path, work_dir

ROW = "coalesce(doc_id, xxhash64(text, lang, source) | shiftleft(1L, 63))"  # ids made up for rows without one are negative


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents whose row is not among those that ``rejected`` finds in ``(doc_id, text)``."""
    return _rows_without(docs, rejected).drop("row")


def _rows_without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    found = rejected(docs.select(F.expr(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias("row")).distinct()
    return docs.withColumn("row", F.expr(ROW)).join(found, "row", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    quality = score(*learn_rules(docs, read(spark, data_dir, "labels")))
    return _without(docs, lambda rows: with_statistics(rows).where(quality < KEEP))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, in one row."""
    kept = _rows_without(docs, lambda rows: near_text_classes(rows).where("not kept"))
    return kept.dropDuplicates(["row", "text"]).drop("row")  # equal rows lie together after the join: no second shuffle


def trimmed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur more than once."""
    trimmed = without_repeats(docs, carry=("lang", "source"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")  # halves of characters at the cuts
    return trimmed.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, lambda rows: contaminated(rows, read(spark, data_dir, "benchmark")))


def segmented_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled SentencePiece segmentations of each document."""
    return sample_segmentations(docs, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", trimmed_documents),
    ("benchmark passages", clean_documents),
    ("segmentations", segmented_documents),
]


def run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All stages over the ``documents`` of a data folder.

    Results are stored under ``out``, a new folder if none is given. Calling again with the same ``out``
    continues after the last stage that was stored completely.
    """
    docs, out = read(spark, data_dir, "documents"), out or work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        if not path_exists(spark, f"{path}/done/_SUCCESS"):
            kept = unused_path(spark, f"{path}/rows")
            stage(spark, docs, data_dir).write.parquet(kept)
            spark.createDataFrame([(kept,)], "path string").write.mode("overwrite").parquet(f"{path}/done")
        docs = spark.read.parquet(spark.read.parquet(f"{path}/done").first()[0])
    return docs
