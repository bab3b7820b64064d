"""Queries over the wide-column sales table (``sales_cells``, ``cell_families``).

Amounts are ``cf:sales`` cells holding ASCII integers; a row key is ``<day>#<order>``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as ops
from tessera.session import cut_lineage, work_dir
from tessera.sources.cells import put_cells, read_puts, scan_cells as scan_stored, write_totals
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sales_cells"), read_table(spark, data_dir, "cell_families")


def _sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    puts, families = _inputs(spark, data_dir)
    return ops.sales_rows(ops.sales_cells_only(puts), families)


def load_sales_cells(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bulk-load the puts into a versioned cell table and return its current cells.

    Puts in undeclared families go to a quarantine folder beside the table.
    """
    puts, families = _inputs(spark, data_dir)
    table = table or work_dir(spark, "sales-table")
    put_cells(puts, f"{table}/cells", families, quarantine=f"{table}/quarantine")
    cells = ops.current_cells(read_puts(spark, f"{table}/cells"), families)
    return ops.hex_values(cells)


def scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of family ``cf``."""
    puts, families = _inputs(spark, data_dir)
    return ops.hex_values(ops.scan_family(puts, families, "cf"))


def scan_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest versions of each cell, as many as its family keeps."""
    puts, families = _inputs(spark, data_dir)
    return ops.hex_values(ops.cell_versions(puts, families))


def key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row key with its day prefix."""
    puts, families = _inputs(spark, data_dir)
    return ops.key_prefixes(puts, families)


def int_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key's current ``cf:sales`` amount, where it is a valid integer."""
    return ops.int_cells(_sales_rows(spark, data_dir))


def sum_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current sales per day prefix."""
    return ops.sum_by_prefix(_sales_rows(spark, data_dir))


def sales_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day prefix's valid sales as they stood at the end of every date on which they were put or corrected."""
    return ops.total_history(*_inputs(spark, data_dir))


def rejected_sales_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys the roll-up skips, with the reason."""
    puts, families = _inputs(spark, data_dir)
    return ops.rejected_sales(ops.sales_rows(puts, families))


def sales_by_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and valid sales per day prefix and current status."""
    return ops.sales_by_status(_sales_rows(spark, data_dir))


def top_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten days with the greatest valid sales."""
    return ops.top_totals(ops.sum_by_prefix(_sales_rows(spark, data_dir)), 10)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: count, approximate median and 90th percentile of valid amounts."""
    return ops.amount_quantiles(_sales_rows(spark, data_dir))


def sales_rollup_job(spark: SparkSession, data_dir: str, out: str | None = None, version: int | None = None) -> DataFrame:
    """Total the valid sales per day and store each total as cell ``cf:sum`` of an output table.

    Totals are computed once and checkpointed; if any does not fit 32 bits the job fails
    before writing anything. The output table is a cell table keyed by the day prefix.
    """
    puts, families = _inputs(spark, data_dir)
    totals = ops.sum_by_prefix(ops.sales_rows(ops.sales_cells_only(puts), families))
    totals = cut_lineage(totals)
    out = out or work_dir(spark, "sales-totals")
    version = int(time.time() * 1000) if version is None else version
    write_totals(totals, out, version)
    return ops.with_sum_hex(totals)


def read_rollup_output(spark: SparkSession, out: str) -> DataFrame:
    """The ``cf:sum`` cells a roll-up wrote, as ``(prefix, sum_hex)``."""
    families = spark.createDataFrame([("cf", 1)], "family string, max_versions int")
    cells = scan_stored(spark, out, families, "cf")
    return cells.select(F.col("row_key").alias("prefix"), F.hex("value").alias("sum_hex"))


CURRENT_CTE = """
cur AS (
  SELECT row_key, family, qualifier,
         arg_max(version, (version, value)) AS version, arg_max(value, (version, value)) AS value
  FROM sales_cells WHERE family IN (SELECT family FROM cell_families)
  GROUP BY row_key, family, qualifier
)"""

ROWS_CTE = CURRENT_CTE + """,
rows AS (
  SELECT row_key, split_part(row_key, '#', 1) AS prefix,
         max(value) FILTER (WHERE family = 'cf' AND qualifier = 'sales') AS sales,
         max(value) FILTER (WHERE family = 'cf' AND qualifier = 'status') AS status
  FROM cur GROUP BY row_key
),
amounts AS (
  SELECT *, CASE WHEN regexp_full_match(decode(sales), '[+-]?[0-9]+')
                 THEN TRY_CAST(decode(sales) AS INTEGER) END AS amount
  FROM rows
)"""

CURRENT_CELLS_SQL = f"""WITH {CURRENT_CTE}
SELECT row_key, family, qualifier, version, hex(value) AS value_hex FROM cur"""

SCAN_CELLS_SQL = f"""WITH {CURRENT_CTE}
SELECT row_key, qualifier, version, hex(value) AS value_hex FROM cur WHERE family = 'cf'"""

CELL_VERSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT row_key, family, qualifier, version, value FROM sales_cells
  WHERE family IN (SELECT family FROM cell_families)
), r AS (
  SELECT d.*, f.max_versions,
         row_number() OVER (PARTITION BY row_key, d.family, qualifier ORDER BY version DESC, value DESC) AS rank
  FROM d JOIN cell_families f ON d.family = f.family
)
SELECT row_key, family, qualifier, rank::INTEGER AS rank, version, hex(value) AS value_hex
FROM r WHERE rank <= max_versions"""

KEY_PREFIX_SQL = """
SELECT DISTINCT row_key, split_part(row_key, '#', 1) AS prefix FROM sales_cells
WHERE family IN (SELECT family FROM cell_families)"""

INT_CELLS_SQL = f"""WITH {ROWS_CTE}
SELECT row_key, amount FROM amounts WHERE amount IS NOT NULL"""

SUM_BY_PREFIX_SQL = f"""WITH {ROWS_CTE}
SELECT prefix, sum(amount)::BIGINT AS total FROM amounts
WHERE amount IS NOT NULL AND prefix <> '' GROUP BY prefix"""

SALES_ROLLUP_SQL = f"""WITH {ROWS_CTE}, t AS (
  SELECT prefix, sum(amount)::BIGINT AS total FROM amounts
  WHERE amount IS NOT NULL AND prefix <> '' GROUP BY prefix)
SELECT prefix, total, upper(lpad(to_hex(total & 4294967295), 8, '0')) AS sum_hex FROM t"""

REJECTED_SALES_SQL = f"""WITH {ROWS_CTE}
SELECT row_key,
       CASE WHEN sales IS NULL THEN 'no_sales' WHEN amount IS NULL THEN 'bad_value' ELSE 'empty_prefix' END AS reason,
       CASE WHEN sales IS NULL THEN NULL ELSE decode(sales) END AS raw
FROM amounts WHERE sales IS NULL OR amount IS NULL OR prefix = ''"""

SALES_BY_DAY_STATUS_SQL = f"""WITH {ROWS_CTE}
SELECT prefix, decode(status) AS status, count(*)::BIGINT AS orders, sum(amount)::BIGINT AS total
FROM amounts WHERE amount IS NOT NULL AND prefix <> '' GROUP BY prefix, decode(status)"""

TOP_SALES_DAYS_SQL = f"""WITH {ROWS_CTE}, t AS (
  SELECT prefix, sum(amount)::BIGINT AS total FROM amounts
  WHERE amount IS NOT NULL AND prefix <> '' GROUP BY prefix)
SELECT (row_number() OVER (ORDER BY total DESC, prefix))::INTEGER AS rank, prefix, total
FROM t ORDER BY total DESC, prefix LIMIT 10"""

SALES_TOTAL_HISTORY_SQL = """
WITH puts AS (SELECT row_key, split_part(row_key, '#', 1) AS prefix, version, value,
                     CAST(make_timestamp(version * 1000) AS DATE) AS day
              FROM sales_cells WHERE family = 'cf' AND qualifier = 'sales' AND 'cf' IN (SELECT family FROM cell_families)),
dates AS (SELECT DISTINCT prefix, day AS as_of FROM puts WHERE prefix != ''),
current AS (SELECT d.prefix, as_of, row_key, arg_max(value, (version, value)) AS value
            FROM dates d JOIN puts p ON p.prefix = d.prefix AND p.day <= as_of GROUP BY ALL),
amounts AS (SELECT prefix, as_of, CASE WHEN regexp_full_match(decode(value), '[+-]?[0-9]+')
                                       THEN TRY_CAST(decode(value) AS INTEGER) END AS amount FROM current),
totals AS (SELECT prefix, as_of, count(amount)::BIGINT AS orders, coalesce(sum(amount), 0)::BIGINT AS total FROM amounts GROUP BY ALL)
SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY prefix ORDER BY as_of) AS change FROM totals"""
