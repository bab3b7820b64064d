"""Word-count queries over the ``text_lines`` table of a data folder.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over tables registered under their names;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as ops
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.sources.text import read_counts, write_counts


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each whitespace-separated token occurs across all lines."""
    return ops.word_count(_lines(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its file, line and 1-based position."""
    return ops.tokenize(_lines(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token per file."""
    return ops.word_count_by_file(_lines(spark, data_dir))


def word_count_by_source_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token per top-level folder below ``/corpus/`` (empty for other paths)."""
    folder = F.regexp_extract("path", "^/corpus/([^/]*)/", 1)
    return ops.word_count_by_file(_lines(spark, data_dir).select(folder.alias("source_dir"), "value"), path="source_dir")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best characterise each file."""
    return ops.file_keywords(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ranked by count then word."""
    return ops.top_words(ops.word_count(_lines(spark, data_dir)), 100)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens (1% relative standard error) and the exact token total."""
    return ops.approx_distinct_words(_lines(spark, data_dir), rsd=0.01)


def file_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens and distinct tokens."""
    return ops.file_token_totals(_lines(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count every token of every line and write ``word<TAB>n`` files sorted by word.

    The files go to ``out`` (a new folder under the checkpoint folder if not given); the
    job fails without writing if the folder exists. The returned rows are read back from
    the written files, so they are exactly what was written.
    """
    out = out or work_dir(spark, "word-counts")
    write_counts(ops.word_count(_lines(spark, data_dir)), out)
    return read_counts(spark, out)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts maintained by a checkpointed stream over the lines; the final table."""
    from tessera.streaming.words import run_word_count_stream

    return run_word_count_stream(spark, data_dir)


TOKENS_CTE = "toks AS (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)"

WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word"

TOKENIZE_SQL = """
SELECT path, line_no, pos::INTEGER AS pos, word FROM (
  SELECT path, line_no, generate_subscripts(w, 1) AS pos, unnest(w) AS word
  FROM (SELECT path, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM text_lines)
)
"""

WORD_COUNT_BY_FILE_SQL = """
SELECT path, word, count(*)::BIGINT AS n FROM (
  SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines
) GROUP BY path, word
"""

TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE}, c AS (SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""

FILE_TOKEN_TOTALS_SQL = """
WITH l AS (SELECT path, regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM text_lines),
t AS (SELECT path, count(*)::BIGINT AS n_lines,
             count(*) FILTER (WHERE len(w) = 0)::BIGINT AS n_blank,
             sum(len(w))::BIGINT AS n_tokens FROM l GROUP BY path),
d AS (SELECT path, count(DISTINCT word)::BIGINT AS n_distinct
      FROM (SELECT path, unnest(w) AS word FROM l) GROUP BY path)
SELECT t.path, n_lines, n_blank, n_tokens, coalesce(n_distinct, 0)::BIGINT AS n_distinct
FROM t LEFT JOIN d USING (path)
"""

WORD_COUNT_BY_SOURCE_DIR_SQL = r"""
WITH w AS (SELECT regexp_extract(path, '^/corpus/([^/]*)/', 1) AS source_dir,
                  unnest(regexp_split_to_array(value, '[ \t\n\f\r]+')) AS word FROM text_lines)
SELECT source_dir, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL"""

FILE_KEYWORDS_SQL = r"""
WITH t AS (SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines),
c AS (SELECT path, word, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT path, word, n, round(n * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6)
      AS score FROM c)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY score DESC, word))::INTEGER AS rank, word, n, score
FROM s QUALIFY rank <= 10"""
