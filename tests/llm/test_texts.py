"""Text operators against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import weakref
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tessera.llm import near_texts, repeats
from tessera.llm.contamination import SCORE, align, candidates, contaminated
from tessera.llm.near_texts import FREQUENCY_BUCKETS, near_text_classes, signatures
from tessera.llm.quality import quality_scores
from tessera.llm.segmentations import _units
from tessera.llm.tables import read
from tessera.llm.words import remembered, word_hashes
from tessera.session import small_batches

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def edited(text: str, every: int) -> str:
    words = text.split()
    return " ".join("changed" if i % every == every // 2 else w for i, w in enumerate(words))


def docs(spark, rows):
    """Documents with an extra column whose name an operator could use itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")


def test_workers_get_long_texts_in_small_batches(spark):
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"]) for batch in batches)
    texts = small_batches(spark.range(0, 400, 1, 1).selectExpr("repeat('a long text ', 10000) AS text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 48e6 and max(found) < 8e6


def test_near_duplicates(spark):
    base, other = prose(300), prose(300)
    rows = [(1, base), (2, base), (3, edited(base, 60)), (4, edited(edited(base, 60), 77)), (5, other), (6, edited(other, 4)),
            (7, None), (8, ""), (9, "two words"), (10, "two words"), (11, prose(20_000)), (None, base), (12, base), (12, base)]
    got = {r.doc_id: (r.class_id, r.kept) for r in near_text_classes(docs(spark, rows)).collect()}
    want = {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11, 12: 1}
    assert got == {d: (c, c == d) for d, c in want.items()}
    assert near_text_classes(docs(spark, rows).limit(0)).count() == 0


def removed(texts):
    """Brute force: every byte covered by a 200-byte string that starts in two places."""
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    out = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        out.append((len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_runs", [repeats.MOST_RUNS, 1])
def test_repeated_passages(spark, monkeypatch, most_runs):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)  # 1 sends every anchor down the path for hot ones
    shared, edge = prose(60), "é" * 150
    texts = [prose(30) + shared + prose(9), shared, prose(5) + shared[7:] + prose(50), None, "", "short", "a" * 500, edge, edge,
             "Are. " * 90, prose(40) + " " + shared[:199], shared[:200], prose(200), "ab" * 99, "ab" * 100, shared]
    got = repeats.without_repeats(docs(spark, list(enumerate(texts)))).select(
        "doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == removed(texts)


def test_repeated_passages_of_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 1000)
    texts = [prose(900), prose(30)]
    texts.append(prose(700) + texts[0][2000:2600] + prose(10))
    got = repeats.without_repeats(docs(spark, list(enumerate(texts)))).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == removed(texts)


def test_contamination(spark):
    items = [prose(40) for _ in range(4)] + ["", None, "two words", prose(3)]
    rows = [(0, prose(500) + " " + items[0].upper() + ". " + prose(300)), (1, prose(50) + " " + edited(items[1], 7)), (2, prose(5000)),
            (3, items[2] + " " + prose(200) + " " + items[3]), (4, None), (5, ""), (6, "two words"), (None, items[0]),
            (7, " ".join(items[2].split()[:8]) + " " + prose(60))]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(None, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in contaminated(docs(spark, rows), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (3, 2), (3, 3)} and got[0, 0] == 1 and 0.6 <= got[1, 1] < 1
    assert contaminated(docs(spark, rows), benchmark.limit(0)).count() == 0


def test_contamination_with_rare_words_replaced(spark):
    # Each item has rare names among common words; the copies replace every name.
    names = [[f"name{i}x{k}" for k in range(5)] for i in range(6)]
    common = [RANDOM.sample(WORDS, 20) for _ in names]
    mixed = lambda words, few: " ".join(w for k in range(5) for w in [*words[4 * k : 4 * k + 4], few[k]])
    items = [(i, mixed(c, n)) for i, (c, n) in enumerate(zip(common, names))]
    copies = [(i, mixed(c, ["someone"] * 5)) for i, c in enumerate(common)] + [(100 + i, " ".join(c)) for i, c in enumerate(common * 5)]
    got = contaminated(docs(spark, copies), spark.createDataFrame(items, "item_id long, text string")).where("doc_id < 100").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(6)}


def test_contamination_equals_aligning_all_pairs(spark):
    # Every text and item holds one common phrase; copies have words replaced, dropped or added.
    phrase, items = "one of the", []
    for n in (12, 25, 40, 90):
        items += [(len(items) + i, prose(n // 2) + f" {phrase} " + prose(n // 2)) for i in range(3)]
    changes = [lambda w, k: w, lambda w, k: ["other"] if k % 6 == 3 else w, lambda w, k: [] if k % 5 == 2 else w, lambda w, k: [*w, "more"] if k % 4 == 1 else w,
               lambda w, k: ["other"] if k % 2 else w]
    rows = [(i, f"{prose(60)} {phrase} {prose(60)}") for i in range(100)]
    for i, text in items:
        rows += [(1000 + 10 * i + c, f"{prose(150)} {' '.join(x for k, w in enumerate(text.split()) for x in change([w], k))} {prose(150)} {phrase}")
                 for c, change in enumerate(changes)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = {i: word_hashes([t])[0] for i, t in items}
    want = {(d, i) for d, t in rows for passage in [word_hashes([t])[0]] for i in words if align(passage, words[i])[0] >= SCORE}
    assert len(want) >= 4 * len(items)
    assert {(r.doc_id, r.item_id) for r in contaminated(docs(spark, rows), benchmark).collect()} == want
    assert candidates(docs(spark, rows), benchmark).where("item_id >= 3").count() < 2 * len(want)  # of 1440 pairs, all with the phrase


def test_words_of_scripts_without_spaces(spark):
    count = lambda text: len(word_hashes([text])[0])
    assert [count(t) for t in ("我们喜欢猫。他们喜欢狗。", "ที่นี่", "«a»\u00a0b – c", "漢字abc def", "été naïve")] == [10, 2, 3, 4, 2]
    text = "".join(chr(0x4E00 + RANDOM.randrange(3000)) for _ in range(400))
    near = text[:200] + "一" + text[201:]
    rows = [(1, text), (2, near), (3, text[::-1])]
    assert {r.doc_id: r.class_id for r in near_text_classes(docs(spark, rows)).collect()} == {1: 1, 2: 1, 3: 3}
    items = spark.createDataFrame([(1, text[50:90])], "item_id long, text string")
    assert {r.doc_id for r in contaminated(docs(spark, rows), items).collect()} == {1, 2}


def test_quality_on_held_out_documents(spark):
    table, labels = read(spark, data_dir("sf0.1"), "documents"), read(spark, data_dir("sf0.1"), "labels")
    rows = quality_scores(table, labels).where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    assert len(rows) > 500 and right > 0.98


def test_quality_without_labels_and_with_odd_texts(spark):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "x " * 50_000), (3, "x")]
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    got = quality_scores(docs(spark, rows), none).collect()
    assert len(got) == 5 and all(r.score == pytest.approx(0.5) and r.predicted == 0 for r in got)


class Rows:
    """Documents in this process, to see what a Python worker does with them."""

    def __init__(self, texts):
        self.batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])

    def select(self, *_):
        return self

    where = select

    def mapInArrow(self, function, schema):
        return list(function(iter([self.batch])))


def test_signatures_take_little_memory_beside_the_texts():
    rows, frequencies = Rows([prose(700) for _ in range(1000)]), np.ones(FREQUENCY_BUCKETS, dtype=np.float32)
    tracemalloc.start()
    assert signatures(rows, frequencies)[0].num_rows == 1000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16e6


def test_signatures_drop_what_other_operators_remember():
    lattices = weakref.ref(remembered(_units, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()))
    assert lattices() is not None
    signatures(Rows(["a b c"]), np.ones(FREQUENCY_BUCKETS, dtype=np.float32))
    assert lattices() is None


def test_block_of_texts_is_searched_by_shared_shingles(monkeypatch):
    base = [prose(120) for _ in range(30)]
    texts = [*base, *(edited(t, 60) for t in base[:10]), *(edited(t, 9) for t in base[10:20]), "two words", "Two, words!", "", None]
    rows = pd.DataFrame({"doc_id": range(len(texts)), "component": range(len(texts)), "text": texts})
    rows.loc[30, "component"] = 0  # these two are known to belong together
    idf = np.linspace(1, 9, FREQUENCY_BUCKETS).astype(np.float32)
    sets = [near_texts.weighted_shingles(word_hashes([t])[0], idf) for t in texts]
    pairs = {(i, j) for i in range(len(texts)) for j in range(i) if near_texts.similarity(sets[i], sets[j]) >= near_texts.SIMILARITY}
    assert (30, 0) in pairs and (51, 50) in pairs and len(pairs) == 11
    looked_up, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *more, **named: looked_up.append(np.size(v)) or search(a, v, *more, **named))
    links = near_texts._links_in_block(idf)(pa.Table.from_pandas(pd.concat([rows, rows[:5]])))  # a repeated row counts once
    # Empty texts are equal to each other.
    assert {(max(p), min(p)) for p in zip(*links.to_pydict().values())} == pairs - {(30, 0)} | {(53, 52)}
    assert sum(looked_up) < 3 * sum(len(s) for s, _ in sets)  # grows with the texts, not with their pairs
