"""Text files in and word-count files out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder of files, subfolders included: ``(path, value)``, one row per line.

    Lines end at a line feed; a carriage return before it stays part of the line.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    return reader.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def write_counts(counts: DataFrame, path: str, key: str = "word", count: str = "n") -> None:
    """Write ``key<TAB>count`` text files, each sorted by key in code-point order.

    ``counts`` must hold one row per key (as an aggregate by key does), so every key lands
    in exactly one file. Fails if ``path`` already exists, writing nothing.
    """
    (
        counts.sortWithinPartitions(key)
        .select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_counts(spark: SparkSession, path: str, key: str = "word", count: str = "n") -> DataFrame:
    """Read ``key<TAB>count`` files back as ``(key, count)``; the key holds no tab."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias(key),
        F.substring_index("value", "\t", -1).cast("long").alias(count),
    )
