"""Topic records in and out: file-backed topics and Kafka.

A file-backed topic is a folder of Parquet files of records, read in file order. Kafka
needs the Spark Kafka connector on the classpath; its records map to the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import TABLE_SCHEMAS

RECORD_SCHEMA = TABLE_SCHEMAS["topic_records"]


def read_records(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Records of a file-backed topic, as a table or (``stream=True``) as a stream.

    ``path`` is a folder (optionally filtered by the file-name ``glob``). A stream reads
    files in modification order, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = (spark.readStream if stream else spark.read).schema(RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def header_sequence() -> F.Column:
    """The producer sequence in the ``headers`` array, or the offset where no header holds it."""
    header = F.get(F.filter("headers", lambda h: h["key"] == "seq"), F.lit(0))
    return F.coalesce(F.conv(F.hex(header["value"]), 16, 10).cast("long"), F.col("offset"))


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True, **options) -> DataFrame:
    """Records of a Kafka topic with the record columns.

    Reading starts at the latest offsets unless ``startingOffsets`` is given. The producer
    sequence travels in a record header named ``seq`` (8 bytes, big-endian); without it
    the offset stands in, which orders records within a partition only.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic).option("includeHeaders", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        header_sequence().alias("seq"), "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def read_messages(spark: SparkSession, fmt: str = "parquet", stream: bool = False, **options) -> DataFrame:
    """Records of a topic: ``fmt="kafka"`` (options ``servers``, ``topic`` and reader options)
    or a file-backed topic (options ``path``, ``glob``, ``max_files_per_trigger``)."""
    if fmt == "kafka":
        servers, topic = options.pop("servers"), options.pop("topic")
        return read_kafka(spark, servers, topic, stream=stream, **options)
    return read_records(spark, options["path"], stream=stream, glob=options.get("glob"),
                        max_files_per_trigger=options.get("max_files_per_trigger"))


def write_messages(published: DataFrame, path: str | None = None, fmt: str = "parquet", **options) -> None:
    """Write ``(seq, record_key, payload)`` records to a folder, or to Kafka with ``fmt="kafka"``.

    For Kafka, ``options`` carry ``kafka.bootstrap.servers`` and ``topic``; the payload is
    the record value, the record key stays null and ``seq`` travels as a header.
    """
    if fmt == "kafka":
        seq_header = F.array(F.struct(F.lit("seq").alias("key"),
                                      F.unhex(F.lpad(F.hex("seq"), 16, "0")).alias("value")))
        rows = published.select(F.col("record_key").alias("key"), F.col("payload").alias("value"),
                                seq_header.alias("headers"))
        writer = rows.write.format("kafka")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    published.write.mode("errorifexists").format(fmt).options(**options).save(path)
