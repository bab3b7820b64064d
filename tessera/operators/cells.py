"""Wide-column cells: current values, version history and the daily sales roll-up.

A cell table is a set of put operations ``(row_key, family, qualifier, version, value)``.
Only puts in declared families count. For each cell ``(row_key, family, qualifier)`` the
put with the highest version is current; equal versions resolve to the greater value in
unsigned byte order. Every "current" value here is a ``max(struct(version, value))``
aggregate, which Spark combines partially before the shuffle, so one hot row or cell
never arrives whole at one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cells import be32_bytes, be32_hex, bytes_hex, int_from_ascii, key_prefix, utf8_text
from tessera.operators.common import top_n_per_group

CELL_KEY = ["row_key", "family", "qualifier"]


def declared(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts whose family is declared (exact match)."""
    return puts.join(families.select("family"), "family", "left_semi")


def undeclared(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts whose family is not declared: the quarantine."""
    return puts.join(families.select("family"), "family", "left_anti")


def current_cells(puts: DataFrame, families: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, version, value)``: the current put of every declared cell."""
    latest = declared(puts, families).groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("c"))
    return latest.select(*CELL_KEY, "c.version", "c.value")


def scan_family(puts: DataFrame, families: DataFrame, family: str) -> DataFrame:
    """``(row_key, qualifier, version, value)``: current cells of one family.

    The family filter sits below the aggregate, so it reaches the scan (or prunes the
    family partition of a stored cell table).
    """
    cells = current_cells(puts.where(F.col("family") == family), families)
    return cells.select("row_key", "qualifier", "version", "value")


def cell_versions(puts: DataFrame, families: DataFrame) -> DataFrame:
    """The newest distinct puts of every cell, as many as its family keeps, ranked from 1."""
    distinct = declared(puts, families).select(*CELL_KEY, "version", "value").distinct()
    with_limit = distinct.join(families.select("family", "max_versions"), "family")
    ranked = top_n_per_group(
        with_limit,
        CELL_KEY,
        [F.col("version").desc(), F.col("value").desc()],
        F.col("max_versions"),
    )
    return ranked.select(*CELL_KEY, "rank", "version", "value")


def key_prefixes(puts: DataFrame, families: DataFrame, sep: str = "#") -> DataFrame:
    """``(row_key, prefix)`` for every distinct row key among declared puts."""
    keys = declared(puts.select("row_key", "family"), families).select("row_key").distinct()
    return keys.select("row_key", key_prefix("row_key", sep).alias("prefix"))


def sales_rows(
    puts: DataFrame,
    families: DataFrame,
    family: str = "cf",
    amount: str = "sales",
    status: str = "status",
    sep: str = "#",
) -> DataFrame:
    """One row per row key with a current declared cell, in a single aggregation by row key.

    Columns: ``row_key``, ``prefix``, ``sales`` (current amount bytes or null), ``amount``
    (its valid 32-bit value or null) and ``status`` (current status text or null).
    """
    is_amount = (F.col("family") == family) & (F.col("qualifier") == amount)
    is_status = (F.col("family") == family) & (F.col("qualifier") == status)
    rows = declared(puts, families).groupBy("row_key").agg(
        F.max(F.when(is_amount, F.struct("version", "value"))).alias("s"),
        F.max(F.when(is_status, F.struct("version", "value"))).alias("t"),
    )
    return rows.select(
        "row_key",
        key_prefix("row_key", sep).alias("prefix"),
        F.col("s.value").alias("sales"),
        int_from_ascii(F.col("s.value")).alias("amount"),
        utf8_text(F.col("t.value")).alias("status"),
    )


def sales_cells_only(puts: DataFrame, family: str = "cf", amount: str = "sales", status: str = "status") -> DataFrame:
    """Only the puts the roll-up reads; the filter reaches the scan."""
    return puts.where((F.col("family") == family) & F.col("qualifier").isin(amount, status))


def int_cells(rows: DataFrame) -> DataFrame:
    """``(row_key, amount)`` for row keys whose current amount cell holds a valid integer."""
    return rows.where(F.col("amount").isNotNull()).select("row_key", "amount")


def _counted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("amount").isNotNull() & (F.col("prefix") != ""))


def sum_by_prefix(rows: DataFrame) -> DataFrame:
    """``(prefix, total)``: 64-bit sum of valid current amounts per row-key prefix."""
    return _counted(rows).groupBy("prefix").agg(F.sum(F.col("amount").cast("long")).alias("total"))


def total_history(puts: DataFrame, families: DataFrame, family: str = "cf", qualifier: str = "sales") -> DataFrame:
    """``(prefix, as_of, orders, total, change)``: totals per prefix at the end of each date with puts.

    A put's version is the time it takes effect. Every row key's last put of a date becomes a signed
    change to its prefix's count and total; running sums over the dates of a prefix give the totals, so
    no date looks at earlier puts again.
    """
    amounts = declared(puts.where((F.col("family") == family) & (F.col("qualifier") == qualifier)), families)
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("version") / 86_400_000).cast("int"))
    last = (amounts.where(key_prefix("row_key") != "").groupBy("row_key", date.alias("as_of"))
            .agg(F.max(F.struct("version", "value")).alias("put")).withColumn("amount", int_from_ascii("put.value").cast("long")))
    before = F.lag("amount").over(Window.partitionBy("row_key").orderBy("as_of"))
    changes = last.select(
        key_prefix("row_key").alias("prefix"), "as_of",
        (F.col("amount").isNotNull().cast("long") - before.isNotNull().cast("long")).alias("orders"),
        (F.coalesce("amount", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("change"))
    daily = changes.groupBy("prefix", "as_of").agg(F.sum("orders").alias("orders"), F.sum("change").alias("change"))
    so_far = Window.partitionBy("prefix").orderBy("as_of")
    return daily.select("prefix", "as_of", F.sum("orders").over(so_far).alias("orders"),
                        F.sum("change").over(so_far).alias("total"), "change")


def rejected_sales(rows: DataFrame) -> DataFrame:
    """``(row_key, reason, raw)`` for row keys the roll-up skips."""
    reason = (
        F.when(F.col("sales").isNull(), "no_sales")
        .when(F.col("amount").isNull(), "bad_value")
        .when(F.col("prefix") == "", "empty_prefix")
    )
    return (
        rows.select("row_key", reason.alias("reason"), utf8_text("sales").alias("raw"))
        .where(F.col("reason").isNotNull())
    )


def sales_by_status(rows: DataFrame) -> DataFrame:
    """``(prefix, status, orders, total)`` over the row keys the roll-up counts."""
    return _counted(rows).groupBy("prefix", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("long")).alias("total")
    )


def top_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, prefix, total)``: the ``k`` greatest totals, ties to the smaller prefix."""
    top = totals.orderBy(F.col("total").desc(), F.col("prefix").asc()).limit(k)
    order = Window.orderBy(F.col("total").desc(), F.col("prefix").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "prefix", "total")


def amount_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(prefix, n, p50, p90)``: exact count and approximate quantiles of valid amounts.

    ``percentile_approx`` keeps a mergeable summary per group, so it aggregates partially
    like a sum; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        _counted(rows)
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("prefix", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def out_of_range(totals: DataFrame) -> DataFrame:
    """Totals that do not fit a signed 32-bit integer."""
    return totals.where((F.col("total") > 2147483647) | (F.col("total") < -2147483648))


def totals_as_cells(totals: DataFrame, version: int, family: str = "cf", qualifier: str = "sum") -> DataFrame:
    """Each total as the put ``<prefix> cf:sum`` holding 4 big-endian bytes."""
    return totals.select(
        F.col("prefix").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.lit(version).cast("long").alias("version"),
        be32_bytes("total").alias("value"),
    )


def with_sum_hex(totals: DataFrame) -> DataFrame:
    return totals.select("prefix", "total", be32_hex("total").alias("sum_hex"))


def hex_values(cells: DataFrame) -> DataFrame:
    """Replace the ``value`` bytes column by ``value_hex``."""
    cols = [bytes_hex("value").alias("value_hex") if c == "value" else F.col(c) for c in cells.columns]
    return cells.select(*cols)
