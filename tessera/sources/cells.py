"""A versioned cell table stored as Parquet, partitioned by family.

Putting cells appends put operations; nothing is rewritten. Reading resolves the current
version of each cell at scan time, so loading the same puts twice, in another order or in
another split, leaves every current value unchanged. Partitioning by family turns a scan
of one family into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.cells import current_cells, declared, out_of_range, totals_as_cells, undeclared

PUT_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]
PUT_SCHEMA = "row_key string, qualifier string, version bigint, value binary, family string"


def put_cells(puts: DataFrame, table: str, families: DataFrame, quarantine: str | None = None) -> None:
    """Append the puts of declared families to ``table``; others go to ``quarantine``.

    Without a quarantine folder, a put in an undeclared family is an error.
    """
    puts = puts.select(*PUT_COLUMNS)
    if quarantine is None:
        if undeclared(puts, families).limit(1).count():
            raise ValueError("put into a family the table does not declare")
    else:
        undeclared(puts, families).write.mode("append").parquet(quarantine)
    declared(puts, families).write.mode("append").partitionBy("family").parquet(table)


def read_puts(spark: SparkSession, table: str) -> DataFrame:
    """Every stored put of a cell table."""
    return spark.read.schema(PUT_SCHEMA).parquet(table).select(*PUT_COLUMNS)


def scan_cells(spark: SparkSession, table: str, families: DataFrame, family: str | None = None) -> DataFrame:
    """Current cells of a stored table, optionally of one family (pruned to its partition)."""
    puts = read_puts(spark, table)
    if family is not None:
        puts = puts.where(puts.family == family)
    return current_cells(puts, families)


def write_totals(totals: DataFrame, table: str, version: int, family: str = "cf", qualifier: str = "sum") -> None:
    """Store ``(prefix, total)`` rows as cells ``<prefix> cf:sum`` holding 4 big-endian bytes.

    Raises, writing nothing, if a total does not fit a signed 32-bit integer.
    """
    bad = out_of_range(totals).limit(1).collect()
    if bad:
        raise ValueError(f"total of prefix {bad[0]['prefix']!r} does not fit 32 bits: {bad[0]['total']}")
    spark = totals.sparkSession
    families = spark.createDataFrame([(family, 1)], "family string, max_versions int")
    put_cells(totals_as_cells(totals, version, family, qualifier), table, families)
