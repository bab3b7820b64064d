"""The operators over the tables of a data folder: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import contaminated
from tessera.llm.near_texts import near_text_classes
from tessera.llm.near_vectors import near_vector_classes
from tessera.llm.page_text import main_texts
from tessera.llm.quality import quality_scores
from tessera.llm.quality_votes import vote_on_quality
from tessera.llm.repeats import without_repeats
from tessera.llm.segmentations import decode_segmentations, sample_segmentations
from tessera.llm.tables import read
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.session import work_dir


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts and components of near-equal embeddings."""
    return near_vector_classes(read(spark, data_dir, "embeddings"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents written as compressed token files and read back: place, size and checksum of each."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents"), Path(folder, "byte_bpe_50k.json").read_text("utf-8"), path)
    return read_token_files(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    return quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every document, and whether the votes of the quality rules keep it."""
    return vote_on_quality(read(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents and the one to keep of each."""
    return near_text_classes(read(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read(spark, data_dir, "pages"))


def document_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, with a digest of the text that each decodes to."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    decoded = decode_segmentations(sample_segmentations(read(spark, data_dir, "documents"), model), model)
    return decoded.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte passages takes from every document, and a digest of the rest."""
    return without_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
