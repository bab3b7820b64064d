"""Restated totals, file keywords and backup exits: answers worked by hand, and reference SQL."""

import datetime
import math

import pytest

from conftest import assert_same_rows, data_dir
from tessera.operators import cells, routes
from tessera.operators import text as text_ops
from tessera.plans import routes as route_plans
from tessera.plans import sales, text
from tessera.session import work_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", [
    (sales.sales_total_history, sales.SALES_TOTAL_HISTORY_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (route_plans.backup_exits, route_plans.BACKUP_EXITS_SQL),
])
def test_matches_duckdb(spark, folder, plan, sql):
    assert_same_rows(plan(spark, data_dir(folder)), data_dir(folder), sql)


def test_totals_as_they_stood(spark):
    day = 86_400_000
    puts = [("20260105#1", 10 * day, b"5"), ("20260105#2", 10 * day + 1, b"7"), ("20260105#1", 12 * day, b"n/a"),
            ("20260105#1", 11 * day, b"6"), ("20260105#1", 12 * day, b"8"), ("20260105#2", 9 * day, b"100"), ("#3", 9 * day, b"1"),
            ("x", 9 * day, b"oops")]
    table = spark.createDataFrame([(k, "cf", "sales", v, b) for k, v, b in puts] + [("20260105#1", "tmp", "sales", day, b"1")],
                                  "row_key string, family string, qualifier string, version long, value binary")
    families = spark.createDataFrame([("cf", 1)], "family string, max_versions int")
    date = lambda n: datetime.date(1970, 1, 1) + datetime.timedelta(n)
    assert sorted(map(tuple, cells.total_history(table, families).collect())) == [
        ("20260105", date(9), 1, 100, 100), ("20260105", date(10), 2, 12, -88), ("20260105", date(11), 2, 13, 1),
        ("20260105", date(12), 1, 7, -6), ("x", date(9), 0, 0, 0)]


def test_keywords_of_three_files(spark):
    lines = [("a", "the cat the cat sat"), ("b", "the dog"), ("c", "  "), ("b", "dog Dog")]
    got = text_ops.file_keywords(spark.createDataFrame(lines, "path string, value string"), k=2).orderBy("path", "rank").collect()
    third = lambda n, files: round(n * math.log(3 / files), 6)
    assert [tuple(r) for r in got] == [
        ("a", 1, "cat", 2, third(2, 1)), ("a", 2, "sat", 1, third(1, 1)), ("b", 1, "dog", 2, third(2, 1)), ("b", 2, "Dog", 1, third(1, 1))]


def test_two_nearest_origins_on_a_line(spark):
    # 1 -5- 2 -5- 3 -5- 4, both ways; origins 1, 4 and 2
    edges = [(a, b, 5.0) for x in (1, 2, 3) for a, b in ((x, x + 1), (x + 1, x))]
    got = routes.nearest_origins(spark, spark.createDataFrame(edges, "src long, dst long, weight double"),
                                 spark.createDataFrame([(1,), (4,), (2,)], "origin long"), work_dir(spark, "test-nearest"), steps_per_round=1)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0.0, 1), (1, 2, 5.0, 2), (2, 1, 5.0, 2), (2, 2, 0.0, 1), (3, 2, 5.0, 1),
                                                 (3, 4, 5.0, 2), (4, 2, 10.0, 2), (4, 4, 0.0, 1)]
