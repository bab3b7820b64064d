"""Starting stream jobs with a checkpoint folder and a trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.session import make_dir

# A stage of custom state gets a batch's rows of one key in one task. Batches of this size bound them however
# long the stream is; files of few records let a batch end there.
KEYED_BYTES = 1 << 27
FILE_RECORDS = 1_000_000


def run_stream(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str = "10 seconds",
    fmt: str = "parquet",
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    name: str | None = None,
    max_records_per_file: int = 0,
) -> StreamingQuery:
    """Start ``df`` into a file sink with exactly-once output and resumable state.

    ``trigger`` is a processing-time interval such as ``"10 seconds"`` for a live job, or
    ``"available_now"`` to process everything available in bounded batches and stop.
    Restarting with the same ``checkpoint`` continues from the last committed batch. Files hold at most
    ``max_records_per_file`` rows, if that is given.
    """
    writer = df.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start(sink)


def run_in_two_stages(first: DataFrame, between: str, second: Callable[[DataFrame], DataFrame], out: str, sink: str,
                      trigger: str = "10 seconds", updates: bool = False) -> None:
    """Run ``first`` into ``<out>/<sink>-source`` and ``second`` of that folder into ``<out>/<sink>``, until both end.

    Spark allows one stage of custom state per stream, so the second stage is a stream of its own over
    what the first has committed. ``between`` is the schema of the rows passed on. Each stage has its
    checkpoint below ``<out>/checkpoint``. With ``updates`` the second stage is an aggregate, whose
    changed rows each batch writes to a folder of its own.
    """
    spark, source = first.sparkSession, f"{out}/{sink}-source"
    for folder in (source, f"{out}/{sink}"):
        make_dir(spark, folder)
    head = run_stream(first, source, f"{out}/checkpoint/source", trigger=trigger, max_records_per_file=FILE_RECORDS)
    if trigger == "available_now":
        head.awaitTermination()
    size = 1 << 30 if updates else KEYED_BYTES
    passed = spark.readStream.schema(between).option("maxBytesPerTrigger", size).parquet(source)
    if updates:
        write = lambda batch, i: batch.write.mode("overwrite").parquet(f"{out}/{sink}/batch={i}")
        tail = run_batches(second(passed), write, f"{out}/checkpoint/{sink}", trigger=trigger)
    else:
        tail = run_stream(second(passed), f"{out}/{sink}", f"{out}/checkpoint/{sink}", trigger=trigger)
    tail.awaitTermination()
    head.awaitTermination()


def run_batches(df: DataFrame, handle, checkpoint: str, trigger: str = "10 seconds",
                output_mode: str = "update") -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler ``handle(batch_df, batch_id)``.

    The handler must be idempotent per batch id (a batch can run again after a failure).
    """
    writer = (
        df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()


def preview_stream(df: DataFrame, num_rows: int = 10, trigger: str = "10 seconds") -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch to the console."""
    writer = df.writeStream.format("console").option("numRows", num_rows).option("truncate", False)
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=trigger)
    return writer.start()
