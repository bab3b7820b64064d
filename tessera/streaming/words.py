"""Word counts over text lines arriving as a stream of files, surviving restarts.

The running counts are a streaming aggregation whose per-word state lives in the
checkpoint folder. Each micro-batch's updated counts are written to their own
``batch=<id>`` folder with overwrite, so a batch that runs again after a failure replaces
its own output instead of adding to it. The current table is each word's count from the
latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import word_count
from tessera.session import work_dir
from tessera.sources.tables import TABLE_SCHEMAS, stream_location
from tessera.streaming.runner import run_batches


def read_lines_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines ``(path, line_no, value)`` from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["text_lines"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def count_words_stream(lines: DataFrame, out: str, trigger: str = "available_now"):
    """Start the counting stream writing count updates under ``<out>/updates``."""

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    return run_batches(word_count(lines), write_updates, f"{out}/checkpoint", trigger=trigger, output_mode="update")


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(word, n)``: each word's count as of the latest committed batch."""
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


def run_word_count_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                          trigger: str = "available_now", max_files_per_trigger: int | None = 16) -> DataFrame:
    """Run (or resume, given the same ``out``) the counting stream over a data folder's
    ``text_lines`` table and return the current counts."""
    out = out or work_dir(spark, "word-count-stream")
    folder, glob = stream_location(spark, data_dir, "text_lines")
    q = count_words_stream(read_lines_stream(spark, folder, glob, max_files_per_trigger), out, trigger)
    q.awaitTermination()
    return current_counts(spark, out)
