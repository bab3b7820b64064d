"""Versioned cells and the daily sales roll-up."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, data_dir
from tessera.operators import cells as ops
from tessera.plans import sales as plans
from tessera.session import path_exists, work_dir
from tessera.sources.cells import put_cells, read_puts, scan_cells

PUT_SCHEMA = "row_key string, family string, qualifier string, version bigint, value binary"


def families(spark):
    return spark.createDataFrame([("cf", 3), ("meta", 1)], "family string, max_versions int")


def puts(spark, rows):
    return spark.createDataFrame([(k, f, q, v, bytearray(x.encode() if isinstance(x, str) else x))
                                  for k, f, q, v, x in rows], PUT_SCHEMA)


SALES = [
    ("20130101#1", "cf", "sales", 1, "100"),
    ("20130101#2", "cf", "sales", 1, "110"),
    ("20130102#1", "cf", "sales", 1, "200"),
    ("20130102#2", "cf", "sales", 1, "210"),
]


def totals(spark, rows):
    r = ops.sales_rows(puts(spark, rows), families(spark))
    return {x.prefix: x.total for x in ops.sum_by_prefix(r).collect()}


def test_sales_fixture(spark):
    assert totals(spark, SALES) == {"20130101": 210, "20130102": 410}
    r = ops.with_sum_hex(ops.sum_by_prefix(ops.sales_rows(puts(spark, SALES), families(spark))))
    assert {x.prefix: x.sum_hex for x in r.collect()} == {"20130101": "000000D2", "20130102": "0000019A"}


def test_invalid_values_are_skipped(spark):
    bad = [" 12", "12\n", "1.5", "", "2147483648", "１２", "n/a"]
    rows = [(f"d#{i}", "cf", "sales", 1, v) for i, v in enumerate(bad)]
    rows += [("d#a", "cf", "sales", 1, "+7"), ("d#b", "cf", "sales", 1, "-1"), ("d#c", "cf", "sales", 1, "0012"),
             ("d#x", "cf", "status", 1, "F")]
    assert totals(spark, rows) == {"d": 18}
    rej = {x.row_key: x.reason for x in ops.rejected_sales(ops.sales_rows(puts(spark, rows), families(spark))).collect()}
    assert rej == {**{f"d#{i}": "bad_value" for i in range(len(bad))}, "d#x": "no_sales"}


def test_prefix_rules(spark):
    rows = [("a", "cf", "sales", 1, "1"), ("a#1", "cf", "sales", 1, "2"), ("a#1#2", "cf", "sales", 1, "3"),
            ("#", "cf", "sales", 1, "4"), ("#1", "cf", "sales", 1, "5"), (" b#1", "cf", "sales", 1, "6")]
    assert totals(spark, rows) == {"a": 6, " b": 6}
    pre = {x.row_key: x.prefix for x in ops.key_prefixes(puts(spark, rows), families(spark)).collect()}
    assert pre["#1"] == "" and pre["a#1#2"] == "a"


def test_newest_version_wins_and_ties_take_greater_bytes(spark):
    rows = SALES + [("20130101#1", "cf", "sales", 2, "150"), ("20130102#1", "cf", "sales", 0, "999"),
                    ("20130102#2", "cf", "sales", 1, "9")]
    # 20130102#2 has "210" and "9" at version 1: "9" is the greater byte string.
    assert totals(spark, rows) == {"20130101": 260, "20130102": 209}


def test_undeclared_families_are_ignored(spark):
    rows = SALES + [("20130101#3", "CF", "sales", 1, "5"), ("20130101#4", "cf ", "sales", 1, "5"),
                    ("20130101#5", "tmp", "sales", 1, "5")]
    assert totals(spark, rows) == {"20130101": 210, "20130102": 410}


def test_negative_total_encoding(spark):
    r = ops.with_sum_hex(ops.sum_by_prefix(ops.sales_rows(puts(spark, [("x#1", "cf", "sales", 1, "-1")]),
                                                          families(spark))))
    assert r.collect()[0].sum_hex == "FFFFFFFF"


def test_rollup_fails_without_writing_on_32_bit_overflow(spark, tmp_path):
    d = tmp_path / "data"
    d.mkdir()
    puts(spark, [("x#1", "cf", "sales", 1, "2147483647"), ("x#2", "cf", "sales", 1, "2147483647")]) \
        .write.parquet(str(d / "sales_cells.parquet"))
    families(spark).write.parquet(str(d / "cell_families.parquet"))
    r = ops.sum_by_prefix(ops.sales_rows(read_puts(spark, str(d / "sales_cells.parquet")), families(spark)))
    assert r.collect()[0].total == 4294967294
    out = work_dir(spark, "test-overflow")
    with pytest.raises(ValueError):
        plans.sales_rollup_job(spark, str(d), out=out)
    assert not path_exists(spark, out)


def test_upsert_law_and_family_scan(spark):
    table = work_dir(spark, "test-cells")
    fam = families(spark)
    put_cells(puts(spark, SALES), table, fam)
    put_cells(puts(spark, SALES + [("20130101#1", "cf", "sales", 2, "150")]), table, fam)
    cur = {(x.row_key, x.qualifier): bytes(x.value).decode() for x in scan_cells(spark, table, fam, "cf").collect()}
    assert cur[("20130101#1", "sales")] == "150" and len(cur) == 4
    with pytest.raises(ValueError):
        put_cells(puts(spark, [("k", "nope", "q", 1, "x")]), table, fam)


def test_family_scan_prunes_partition(spark):
    table = work_dir(spark, "test-prune")
    put_cells(puts(spark, SALES + [("20130101#1", "meta", "priority", 1, "HIGH")]), table, families(spark))
    plan = scan_cells(spark, table, families(spark), "cf")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(family" in plan and "(family#" in plan


def test_version_history_top_n(spark):
    rows = [("k", "cf", "sales", v, str(v)) for v in range(6)] + [("k", "cf", "sales", 5, "5")]
    hist = ops.cell_versions(puts(spark, rows), families(spark)).orderBy("rank").collect()
    assert [(h["rank"], h.version) for h in hist] == [(1, 5), (2, 4), (3, 3)]


def test_quantiles_within_tolerance(spark):
    d = data_dir("sf0.01")
    q = plans.approx_sales_quantiles(spark, d).collect()
    amounts = {}
    for r in plans.int_cells(spark, d).collect():
        amounts.setdefault(r.row_key.split("#")[0], []).append(r.amount)
    for row in q:
        vals = sorted(amounts[row.prefix])
        n = len(vals)
        assert row.n == n
        for p, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(r - target) <= tol for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("load_sales_cells", plans.CURRENT_CELLS_SQL),
    ("scan_cells", plans.SCAN_CELLS_SQL),
    ("scan_cell_versions", plans.CELL_VERSIONS_SQL),
    ("key_prefix", plans.KEY_PREFIX_SQL),
    ("int_cells", plans.INT_CELLS_SQL),
    ("sum_by_prefix", plans.SUM_BY_PREFIX_SQL),
    ("sales_rollup_job", plans.SALES_ROLLUP_SQL),
    ("rejected_sales_cells", plans.REJECTED_SALES_SQL),
    ("sales_by_day_status", plans.SALES_BY_DAY_STATUS_SQL),
    ("top_sales_days", plans.TOP_SALES_DAYS_SQL),
])
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(plans, name)(spark, d), d, sql)
