"""Quality rules that vote on documents, weighed by how reliable they prove to be.

Instead of rejecting a document that breaks any one rule, every rule votes for or against it or
abstains. Nobody labels documents: expectation-maximisation estimates, from how the rules agree, how
often each votes against bad and against good documents, and gives every document a probability of
being good. All steps are column expressions and aggregates.

Definitions for odd input: null and empty texts have no words, and no rule votes on them; rows keep
their number and ids, null and repeated ids included. Ties at the threshold count as good. An empty
table gives an empty result. Other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word runs

# Each rule: the condition of a vote against a text, and that of a vote for it; otherwise it abstains.
# The limits leave a gap between the two, so that only clear cases count as evidence.
RULES = {
    "symbols": ("n_symbols > 0.08 * word_chars", "n_symbols < 0.02 * word_chars"),
    "capitals": ("n_upper > 0.4 * word_chars", "n_upper < 0.15 * word_chars"),
    "shouting": ("n_marks > 0.3 * n_words", "n_marks < 0.1 * n_words"),
    "repeated_runs": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "few_words": ("n_distinct < 0.15 * least(n_words, 1000)", "n_distinct > 0.3 * least(n_words, 1000)"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 14 * n_words",
                    "word_chars between 3.5 * n_words and 10 * n_words"),
    "letters": ("n_letters < 0.88 * word_chars", "n_letters > 0.93 * word_chars"),
}
FALSE_ALARMS = 0.02  # the limits are set so that a rule votes against at most this share of good texts
ROUNDS = 60
SETTLED = 1e-4  # largest change of a probability at which estimation stops


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _run_hashes(words: Column) -> Column:
    """A hash per run of three words, in order."""
    runs = F.transform(words, lambda w, i: F.when(i < F.size(words) - 2, F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    return F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _covered(starts: Column) -> Column:
    """How many words the three-word runs at these ascending positions cover."""
    steps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(3)), F.lit(3)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_words(runs: Column) -> Column:
    """Words that lie in runs found more than once: sorting brings equal runs together."""
    def starts(order: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(order, i)["run"] == F.get(order, j)["run"], F.lit(False))
        hits = F.filter(order, lambda _, i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(hits, lambda x: x["i"]))

    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _named(_named(placed, starts), _covered)).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text of every row; ``MEASURES`` names them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    left = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def word_counts(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
                        _named(_run_hashes(words), _repeated_words).alias("n_repeat_words"))

    def line_counts(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    counted = docs.select(
        "doc_id", _named(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), word_counts).alias("words"),
        _named(lines, line_counts).alias("lines"), left(SPACE).alias("word_chars"),
        (F.length(text) - left(SYMBOLS)).alias("n_symbols"), (F.length(text) - left("!?")).alias("n_marks"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).alias("n_letters"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_upper"))
    return counted.select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in MEASURES])


MEASURES = ["words.n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "words.n_distinct",
            "lines.n_lines", "n_marks", "n_letters", "n_upper"]


def votes() -> list[Column]:
    """Per rule: true for a vote against the text, false for one in its favour, null if it abstains."""
    return [F.when(F.col("n_words") > 0, F.when(F.expr(against), F.lit(True)).when(F.expr(favour), F.lit(False))).alias(rule)
            for rule, (against, favour) in RULES.items()]


def _good(bad: float, against: dict[str, tuple[float, float]]) -> Column:
    """The probability that a text is good, given the share of bad ones and each rule's habits."""
    odds = F.lit((1 - bad) / bad)
    for rule, (if_bad, if_good) in against.items():
        vote = F.col(rule)
        odds = odds * F.when(vote, F.lit(if_good / if_bad)).when(~vote, F.lit((1 - if_good) / (1 - if_bad))).otherwise(F.lit(1.0))
    return odds / (1 + odds)


def learn_accuracies(voted: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of bad texts, and per rule how often it votes against bad and against good texts.

    Works on the counts of distinct vote patterns, at most three to the power of the number of rules
    whatever the number of texts. Agreement alone cannot tell a defect that only one rule sees from a
    habit of good texts; that is settled by ``FALSE_ALARMS``, which bounds how often any rule is taken to
    err on good texts. Only the estimates reach the driver.
    """
    patterns = cut_lineage(voted.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1))
    bad, against = 0.2, {rule: (0.25, FALSE_ALARMS) for rule in RULES}  # to begin with: a bad text has one or two defects
    for _ in range(ROUNDS):
        weighed = patterns.withColumn("good", _good(bad, against) * F.col("n")).withColumn("bad", F.col("n") - F.col("good"))
        share = lambda kind, rule: ((F.coalesce(F.sum(F.when(F.col(rule), F.col(kind))), F.lit(0.0)) + 1)
                                    / (F.coalesce(F.sum(F.when(F.col(rule).isNotNull(), F.col(kind))), F.lit(0.0)) + 2))
        row = weighed.agg(((F.coalesce(F.sum("bad"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share"),
                          *[share(kind, rule).alias(f"{rule}_{kind}") for rule in RULES for kind in ("bad", "good")]).first()
        good = {rule: min(row[f"{rule}_good"], FALSE_ALARMS) for rule in RULES}
        new = {rule: (max(row[f"{rule}_bad"], good[rule]), good[rule]) for rule in RULES}
        change = max(abs(row["share"] - bad), *(abs(x - y) for r in RULES for x, y in zip(new[r], against[r])))
        bad, against = row["share"], new
        if change < SETTLED:
            break
    return bad, against


def vote_on_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails the base rule, the verdict and probability.

    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, quality)``.
    Texts of under 50 words, or with over half of their words in repeated runs of three, fail the base
    rule. The others are kept from a probability of being good of one half.
    """
    measured = cut_lineage(measures(docs))
    voted = measured.select("*", *votes())
    good = _good(*learn_accuracies(voted))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return voted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"), good.alias("quality"))
