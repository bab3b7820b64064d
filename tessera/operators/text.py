"""Word counting over lines of text.

Every operator tokenises with :func:`tessera.functions.text.tokens` and aggregates with
built-in Spark aggregates, so counting runs as a partial aggregate before the shuffle
(the map-side combine): a very frequent word costs one row per task, not one per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.common import top_n_per_group


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, 1-based ``pos`` and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(text)).alias("pos0", "word")).select(
        *keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word"
    )


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence with only the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(tokens(text)).alias("word"))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(word, n)``: how often each token occurs over all lines."""
    return words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file(lines: DataFrame, text: str = "value", path: str = "path") -> DataFrame:
    """``(path, word, n)``: occurrences of each token per file."""
    return (
        words(lines, text, keep=(path,))
        .groupBy(path, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_files(lines: DataFrame, text: str = "value", path: str = "path") -> DataFrame:
    """``(word, n, files)``: occurrences of each token, and the number of files that contain it."""
    return word_count_by_file(lines, text, path).groupBy("word").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))


def file_keywords(lines: DataFrame, text: str = "value", path: str = "path", k: int = 10) -> DataFrame:
    """``(path, rank, word, n, score)``: the ``k`` words of each file that are frequent in it and rare elsewhere.

    ``score`` is the word's count in the file times the logarithm of all files per file with the word.
    Ranking is salted, so a file with a very large vocabulary is spread over tasks.
    """
    n_files = lines.agg(F.count_distinct(path)).first()[0]
    counts = word_count_by_file(lines, text, path)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("n") * F.log(F.lit(n_files) / F.col("files")), 6)
    scored = counts.join(spread, "word").select(path, "word", "n", score.alias("score"))
    return top_n_per_group(scored, [path], [F.desc("score"), F.asc("word")], k).select(path, "rank", "word", "n", "score")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent words, ties broken by word.

    The limit runs as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition, so only ``k`` rows are ranked in the end.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def approx_distinct_words(lines: DataFrame, text: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: ``n_distinct`` (HyperLogLog++ estimate, relative error ``rsd``) and exact ``n_tokens``."""
    return words(lines, text).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def file_token_totals(lines: DataFrame, text: str = "value", path: str = "path") -> DataFrame:
    """Per file: ``n_lines``, ``n_blank`` (lines without tokens), ``n_tokens`` and ``n_distinct``."""
    per_line = lines.select(path, F.size(tokens(text)).alias("k"))
    line_totals = per_line.groupBy(path).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("k") == 0, 1).otherwise(0)).cast("long").alias("n_blank"),
        F.sum("k").cast("long").alias("n_tokens"),
    )
    distinct = (
        word_count_by_file(lines, text, path)
        .groupBy(path)
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return line_totals.join(distinct, path, "left").select(
        path, "n_lines", "n_blank", "n_tokens", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")
    )
