"""Voting quality rules: counts against a plain count, verdicts on texts with known defects. All texts are made up."""

import random
import re
from collections import Counter

from tessera.llm.quality_votes import learn_accuracies, measures, vote_on_quality, votes

WORD = "[^\x20\x09-\x0d]+"


def counts(text):
    words = re.findall(WORD, text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def prose(draw, n=120):
    return " ".join(draw.choice("abcdefgh") + draw.choice(["lor", "mipsu", "dolo", "sitam", "te"]) + draw.choice("klmnop")
                    + ("." if i % 9 == 8 else "") for i in range(n))


def test_counts_equal_a_plain_count(spark):
    draw = random.Random(1)
    texts = [None, "", " \t\n", "a", "a b", "a b c a b c", "a a a a", "a b c x a b c b c x", "  é x \x0b y\r\n\r\n y\r\n",
             "l 1\nl 1\n\n\nl 1 \n", "# < | %%", "w " * 30_000]
    texts += [" ".join(draw.choice("abc") for _ in range(draw.randint(1, 40))) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as words", "2 as n_words")
    for r in measures(table).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id]), texts[r.doc_id]


def test_every_kind_of_defect_is_rejected_and_prose_is_kept(spark):
    draw = random.Random(2)
    good = [prose(draw) for _ in range(300)]
    bad = [re.sub(r"(\w) ", lambda m: m[1] + "%%% ", prose(draw)) for _ in range(20)]
    bad += [re.sub(r" ", "!! ", prose(draw).upper()) for _ in range(20)]
    bad += [" ".join(w for w in prose(draw, 20).split() for _ in range(12)) for _ in range(20)]
    rows = list(enumerate(good + bad)) + [(None, good[0]), (0, good[0]), (900, None), (901, "short text.")]
    result = vote_on_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(result) == len(rows)
    kept = {r.doc_id: r.kept for r in result}
    assert all(kept[i] for i in range(300)) and kept[None]
    assert not any(kept[i] for i in range(300, 360))
    assert not kept[900] and not kept[901]


def test_accuracies_order_rules_and_an_empty_table_is_defined(spark):
    draw = random.Random(3)
    rows = [(i, re.sub(r" ", "!! ", prose(draw).upper()) if i % 5 == 0 else prose(draw)) for i in range(200)]
    share, habits = learn_accuracies(measures(spark.createDataFrame(rows, "doc_id long, text string")).select("*", *votes()))
    assert 0.15 < share < 0.25
    assert habits["capitals"][0] > 0.9 and habits["capitals"][1] < 0.02
    assert vote_on_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
