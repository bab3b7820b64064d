"""Queries over the ``topic_records`` message table, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import pairs as ops
from tessera.session import work_dir
from tessera.sources.tables import read_table, stream_location
from tessera.sources.topic import read_records, write_messages
from tessera.streaming import averages
from tessera.streaming.runner import run_in_two_stages


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder, glob = stream_location(spark, data_dir, "topic_records")
    return read_records(spark, folder, stream=True, glob=glob, max_files_per_trigger=max_files_per_trigger)


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic with redelivered records removed."""
    return ops.distinct_records(_records(spark, data_dir))


def parse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(seq, key, value)`` pairs of the well-formed distinct records."""
    return ops.parse_pairs(_records(spark, data_dir))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records whose payload cannot be parsed, with their coordinates."""
    return ops.payload_rejects(_records(spark, data_dir))


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record's running count and mean of its key, in send order."""
    return ops.running_average(ops.parse_pairs(_records(spark, data_dir)))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten parsed pairs in send order."""
    return ops.preview(ops.parse_pairs(_records(spark, data_dir)), 10)


def generate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stand-in pairs (seed 42), one per distinct ``seq`` of the topic."""
    seqs = _records(spark, data_dir).select("seq").distinct()
    return ops.generate_pairs(seqs, seed=42)


def publish_pairs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the parsed pairs as ``key,number`` records with no record key; read them back."""
    out = out or work_dir(spark, "published-pairs")
    write_messages(ops.publish_payloads(ops.parse_pairs(_records(spark, data_dir))), out)
    return spark.read.parquet(out).select("seq", "record_key", "payload")


def running_average_stream_job(spark: SparkSession, data_dir: str, out: str | None = None,
                               trigger: str = "available_now", max_files_per_trigger: int | None = 16) -> DataFrame:
    """Stream the topic and return each accepted record's running mean.

    Every distinct record lands in ``<out>/means`` with the mean of its key up to it; malformed ones
    keep their coordinates and payload. Sums and progress live in ``<out>/checkpoint``. Calling again
    with the same ``out`` resumes where it stopped. The result is the same however the topic is split
    into batches; ``max_files_per_trigger`` only bounds their size.
    """
    out = out or work_dir(spark, "running-average")
    run_in_two_stages(averages.new_records(_stream(spark, data_dir, max_files_per_trigger)), averages.RECORD,
                      averages.running_means, out, "means", trigger)
    return read_means(spark, out)


def read_means(spark: SparkSession, out: str) -> DataFrame:
    """``(seq, key, mean)`` for the accepted records a stream job has committed so far.

    A mean stands as it was emitted, unless a record of its key came in after records sent later; only
    the means of such keys are taken again.
    """
    rows = spark.read.schema(averages.MEAN_OUTPUT).parquet(f"{out}/means").where(F.col("key").isNotNull())
    late = rows.where("late").select("key").distinct()
    again = ops.running_average(rows.join(late, "key", "left_semi").select("seq", "key", "value"))
    return rows.join(late, "key", "left_anti").select("seq", "key", "mean").union(again.select("seq", "key", "mean"))


def read_stream_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The malformed records a stream job has set aside."""
    means = spark.read.schema(averages.MEAN_OUTPUT).parquet(f"{out}/means")
    return means.where(F.col("key").isNull()).select("seq", "topic", "partition", "offset", "payload")


def _run_averages(spark: SparkSession, data_dir: str, out: str, trigger: str, max_files_per_trigger: int | None,
                  period: Column | None = None) -> DataFrame:
    """Run or resume a stream of means and return the newest of each key and period."""
    run_in_two_stages(averages.new_increments(_stream(spark, data_dir, max_files_per_trigger), period=period),
                      averages.INCREMENT, averages.current_means, out, "snapshots", trigger, updates=True)
    return read_current(spark, out)


def read_current(spark: SparkSession, out: str) -> DataFrame:
    """``(period, key, n, mean)`` as of the last batch: counts only grow, so the highest is the newest."""
    newest = spark.read.schema(averages.KEY_OUTPUT).parquet(f"{out}/snapshots").groupBy("period", "key")
    return newest.agg(F.max("n").alias("n"), F.max_by("mean", "n").alias("mean"))


def current_average_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                           trigger: str = "available_now", max_files_per_trigger: int | None = 16) -> DataFrame:
    """``(key, n, mean)``: the latest count and mean per key, maintained by a checkpointed stream."""
    out = out or work_dir(spark, "current-average")
    return _run_averages(spark, data_dir, out, trigger, max_files_per_trigger).drop("period")


def hourly_average_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                          trigger: str = "available_now", max_files_per_trigger: int | None = 16) -> DataFrame:
    """``(hour, key, n, mean)`` per key and UTC hour of producer time, maintained by a checkpointed stream.

    A record counts in its own hour however late it arrives.
    """
    out = out or work_dir(spark, "hourly-average")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600)
    return _run_averages(spark, data_dir, out, trigger, max_files_per_trigger, hour).withColumnRenamed("period", "hour")


DISTINCT_CTE = """d AS (SELECT * FROM topic_records QUALIFY row_number() OVER
  (PARTITION BY topic, "partition", "offset" ORDER BY seq) = 1)"""

PARSED_CTE = DISTINCT_CTE + """,
p AS (SELECT *, CASE WHEN strpos(value, ',') > 0 THEN split_part(value, ',', 1) END AS pkey,
             trim(split_part(value, ',', 2), ' ' || chr(9)) AS num FROM d),
q AS (SELECT *, CASE WHEN pkey IS NOT NULL
                      AND regexp_full_match(num, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(num AS DOUBLE))
                     THEN TRY_CAST(num AS DOUBLE) END AS number FROM p),
pairs AS (SELECT seq, pkey AS key, number AS value FROM q WHERE number IS NOT NULL)"""

DISTINCT_RECORDS_SQL = f"WITH {DISTINCT_CTE} SELECT seq, topic, \"partition\", \"offset\", ts, key, value FROM d"

PARSE_PAIRS_SQL = f"WITH {PARSED_CTE} SELECT seq, key, value FROM pairs"

PAYLOAD_REJECTS_SQL = f"""WITH {PARSED_CTE}
SELECT seq, "partition", "offset", value AS payload FROM q WHERE number IS NULL"""

RUNNING_AVERAGE_SQL = f"""WITH {PARSED_CTE}
SELECT seq, key, count(*) OVER w AS n,
       (sum(value::DECIMAL(38,12)) OVER w)::DOUBLE / count(*) OVER w AS mean
FROM pairs WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_AVERAGE_STREAM_SQL = f"""WITH {PARSED_CTE}
SELECT seq, key, (sum(value::DECIMAL(38,12)) OVER w)::DOUBLE / count(*) OVER w AS mean
FROM pairs WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CURRENT_AVERAGE_SQL = f"""WITH {PARSED_CTE}
SELECT key, count(*)::BIGINT AS n, sum(value::DECIMAL(38,12))::DOUBLE / count(*) AS mean
FROM pairs GROUP BY key"""

HOURLY_AVERAGE_SQL = f"""WITH {PARSED_CTE}
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, pkey AS key, count(*)::BIGINT AS n,
       sum(number::DECIMAL(38,12))::DOUBLE / count(*) AS mean
FROM q WHERE number IS NOT NULL GROUP BY ALL"""

PREVIEW_RECORDS_SQL = f"WITH {PARSED_CTE} SELECT seq, key, value FROM pairs ORDER BY seq LIMIT 10"

PUBLISH_PAIRS_SQL = f"""WITH {PARSED_CTE}
SELECT seq, NULL::VARCHAR AS record_key, key || ',' || value::VARCHAR AS payload FROM pairs"""

GENERATE_PAIRS_SQL = """
SELECT seq, chr(97 + (('0x' || substr(md5('42:key:' || seq), 1, 8))::BIGINT % 26)::INTEGER) AS key,
       (('0x' || substr(md5('42:value:' || seq), 1, 8))::BIGINT % 26)::INTEGER AS value
FROM (SELECT DISTINCT seq FROM topic_records)"""
