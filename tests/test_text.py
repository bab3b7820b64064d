"""Word counting: tokenizer edge cases, laws, and agreement with DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from conftest import assert_same_rows, data_dir
from tessera.operators import text as ops
from tessera.plans import text as plans
from tessera.session import work_dir
from tessera.sources.text import read_counts, write_counts

PROSE = [
    "We saw the class, and the class saw us.",
    "ha ha ha",
]


def lines_df(spark, values, path="/f"):
    rows = [Row(path=path, line_no=i + 1, value=v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def counts(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_separators_and_case(spark):
    c = counts(ops.word_count(lines_df(spark, ["  Go go\tgo, go\f"])))
    assert c == {"Go": 1, "go": 2, "go,": 1}


def test_vertical_tab_and_nbsp_do_not_split(spark):
    c = counts(ops.word_count(lines_df(spark, ["a\x0bb c\xa0d"])))
    assert c == {"a\x0bb": 1, "c\xa0d": 1}


def test_blank_and_null_lines_give_nothing(spark):
    df = spark.createDataFrame([("/f", 1, ""), ("/f", 2, "  \t "), ("/f", 3, None)],
                               "path string, line_no bigint, value string")
    assert ops.word_count(df).count() == 0
    totals = ops.file_token_totals(df).collect()
    assert [(r.n_lines, r.n_blank, r.n_tokens, r.n_distinct) for r in totals] == [(3, 3, 0, 0)]


def test_crlf_and_unicode_tokens(spark):
    c = counts(ops.word_count(lines_df(spark, ["Ωμέγα 北京\r", "🙂 🙂"])))
    assert c == {"Ωμέγα": 1, "北京": 1, "🙂": 2}


def test_positions_are_one_based(spark):
    t = ops.tokenize(lines_df(spark, [" a  b\tc"])).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in t] == [(1, "a"), (2, "b"), (3, "c")]


def test_counts_sum_to_token_total_and_ignore_split(spark):
    df = lines_df(spark, PROSE * 3)
    c = ops.word_count(df)
    total = sum(r["n"] for r in c.collect())
    assert total == ops.tokenize(df).count()
    assert counts(ops.word_count(df.repartition(5))) == counts(c)
    assert counts(c)["class,"] == 3 and counts(c)["class"] == 3


def test_top_words_ranks_ties_by_word(spark):
    df = lines_df(spark, ["b a c b a d"])
    top = ops.top_words(ops.word_count(df), 3).collect()
    assert [(r["rank"], r["word"], r["n"]) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_written_counts_round_trip_sorted(spark):
    df = lines_df(spark, PROSE + ["z y x w v u"])
    out = work_dir(spark, "test-counts")
    write_counts(ops.word_count(df).repartition(3, "word"), out)
    assert counts(read_counts(spark, out)) == counts(ops.word_count(df))
    for part in spark.read.text(out).rdd.glom().collect():
        words = [r.value.split("\t")[0] for r in part]
        assert words == sorted(words)
    with pytest.raises(Exception):
        write_counts(ops.word_count(df), out)


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = plans.approx_distinct_words(spark, d).collect()[0]
    exact = plans.word_count(spark, d)
    assert abs(est.n_distinct - exact.count()) <= 0.05 * exact.count()
    assert est.n_tokens == plans.tokenize(spark, d).count()


def test_empty_corpus_estimate(spark):
    empty = lines_df(spark, []).where("false")
    assert ops.approx_distinct_words(empty).collect()[0].asDict() == {"n_distinct": 0, "n_tokens": 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("word_count", plans.WORD_COUNT_SQL),
    ("tokenize", plans.TOKENIZE_SQL),
    ("word_count_by_file", plans.WORD_COUNT_BY_FILE_SQL),
    ("word_count_by_source_dir", plans.WORD_COUNT_BY_SOURCE_DIR_SQL),
    ("top_words", plans.TOP_WORDS_SQL),
    ("file_token_totals", plans.FILE_TOKEN_TOTALS_SQL),
    ("word_count_job", plans.WORD_COUNT_SQL),
])
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(getattr(plans, name)(spark, d), d, sql)


def test_word_count_plan_reads_one_column_and_combines_before_shuffle(spark):
    plan = plans.word_count(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_word_count_stream_survives_restart(spark, tmp_path):
    import time

    import pyarrow.parquet as pq

    from tessera.streaming.words import current_counts, read_lines_stream, count_words_stream

    table = pq.read_table(f"{data_dir('odd')}/text_lines.parquet")
    src = tmp_path / "lines"
    src.mkdir()
    third = table.num_rows // 3
    out = work_dir(spark, "test-word-stream")

    def run():
        count_words_stream(read_lines_stream(spark, str(src), glob="part*.parquet", max_files_per_trigger=1),
                           out).awaitTermination()

    pq.write_table(table.slice(0, third), str(src / "part1.parquet"))
    pq.write_table(table.slice(third, third), str(src / "part2.parquet"))
    run()
    time.sleep(1.1)
    pq.write_table(table.slice(2 * third), str(src / "part3.parquet"))
    run()
    got = {r.word: r.n for r in current_counts(spark, out).collect()}
    expected = {r.word: r.n for r in plans.word_count(spark, data_dir("odd")).collect()}
    assert got == expected


def test_read_lines_from_text_files(spark, tmp_path):
    from tessera.sources.text import read_lines

    # Made-up text for the test.
    (tmp_path / "a.txt").write_text("one two two\nthree\n")
    (tmp_path / "b.txt").write_text("two\tTwo\n\n")
    lines = read_lines(spark, str(tmp_path))
    assert lines.count() == 4
    assert {r.path.rsplit("/", 1)[-1] for r in lines.collect()} == {"a.txt", "b.txt"}
    assert counts(ops.word_count(lines)) == {"one": 1, "two": 3, "three": 1, "Two": 1}
