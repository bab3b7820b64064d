"""The Parquet tables the queries read, with their declared schemas.

A data folder holds one ``<name>.parquet`` per table. Reading with the declared schema
(instead of inferring it) keeps plans stable and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import is_dir

TABLE_SCHEMAS = {
    # text files as a line reader returns them
    "text_lines": "path string, line_no bigint, value string",
    # put operations of a wide-column table, and the families it declares
    "sales_cells": "row_key string, family string, qualifier string, version bigint, value binary",
    "cell_families": "family string, max_versions int",
    # records of a message topic, in arrival order
    "topic_records": (
        "seq bigint, topic string, partition int, offset bigint, ts timestamp, key string, value string"
    ),
    # social graph
    "people": "id bigint, name string, age int",
    "likes": "src bigint, dst bigint, times int",
    # building map
    "rooms": "id bigint, name string, building string, floor int",
    "passages": "src bigint, dst bigint, weight double",
    "exits": "room_id bigint, label string",
    "closures": "room_id bigint, closed_at timestamp, reason string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter from which a stream reads a table's files.

    A table stored as one ``<name>.parquet`` file is read from the data folder through a
    file-name filter; a table stored as a folder of part files is read from that folder.
    """
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return path, None
    return data_dir, f"{name}.parquet"
