"""Tokens, pages, vectors and captures: exact round trips, brute force and answers worked by hand."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tessera.llm import segmentations, token_files
from tessera.llm.near_vectors import near_vector_classes
from tessera.llm.page_text import main_texts, packed_pages, repeated_parts
from tessera.llm.revisits import resolve_revisits
from tessera.llm.segmentations import Pieces, Units, decode_segmentations, sample_group, sample_segmentations
from tessera.llm.token_files import read_document, read_token_files, write_token_files
from tessera.llm.url_lists import screen
from tessera.llm.words import running_sums, span_hashes
from tessera.session import BATCH_BOUND, BATCH_BYTES, work_dir

TEXTS = ["The cat sat on the mat.", None, "", " a  b\tc\n é 漢字 end ", "don't <|endoftext|> stop", "x" * 3000, "\n\n \n", "same", "same"]


def table(spark):
    return spark.createDataFrame([(10 - i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_token_files_round_trip(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    encoder, want, start, ids = Tokenizer.from_str(model), [], 0, {}
    for doc_id, text, _ in sorted(table(spark).collect()):
        ids[doc_id] = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((doc_id, start, len(ids[doc_id]), zlib.crc32(ids[doc_id].tobytes())))
        start += len(ids[doc_id])
    path = work_dir(spark, "test-token-files")
    write_token_files(table(spark), model, path)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == want
    for doc_id, each in ids.items():
        assert (read_document(spark, path, doc_id) == each).all()
    assert read_document(spark, path, 99) is None


def test_frequent_words_outlast_rare_ones_in_memory(monkeypatch):
    model = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    monkeypatch.setattr(token_files, "CACHED_WORDS", 100)
    plain, encoder = Tokenizer.from_str(model), token_files.WordEncoder(model)
    first = [f"first{i}" for i in range(60)]
    for text in [" ".join(first), *(" ".join(f"rare{i}x{j}" for j in range(60)) for i in range(9))]:
        assert encoder.encode([text]) == [np.array(plain.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()]
        assert len(encoder.known) < 200
    assert sum(f" {word}" in encoder.known for word in first) >= 40


def test_words_are_remembered_without_marks():
    model = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    plain, encoder = Tokenizer.from_str(model), token_files.WordEncoder(model)
    texts = ["A zorb, zorb. zorb; zorb... (zorb)\nzorb: zorb's, été, 1, …,", "zorb,\n\nzorb  zorb,", " <|endoftext|>, a|>", "", "x\r\ny\n"]
    assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert " zorb" in encoder.known and not {" zorb,", " zorb.", " zorb;", " zorb..."} & encoder.known.keys()


def test_parts_of_compound_words_are_encoded_once():
    model = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    plain, encoder = Tokenizer.from_str(model), token_files.WordEncoder(model)
    names = ["zorb", "quil", "vant", "meb", "druf", "olk", "spen", "tirr"]
    texts = [" ".join(f"({a}-{b}/{c}" for c in names) for a in names for b in names]
    assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert len(encoder.known) < 20


def test_remembered_words_do_not_change_the_ids():
    model = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    plain, encoder, draw = Tokenizer.from_str(model), token_files.WordEncoder(model), random.Random(5)
    parts = [*"aZ7.,'-<|> \t\n\r\v\x00\x1c\x85\xa0\u2003\u3000é漢²٣\u0301🙂", " ", " ", "\n", "'s", "'ll", "don't", " the", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]  # made up for the test
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in plain.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids for at in range(0, len(texts), 999) for ids in encoder.encode(texts[at : at + 999])] == want


def test_lattices_of_many_words_take_little_memory():
    known = Units(Pieces(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()))
    data = np.frombuffer(" ".join(["", *(f"word{i * 7919}" for i in range(60_000))]).encode(), dtype=np.uint8)
    starts = np.flatnonzero(data == 32)
    tracemalloc.start()
    known.find(data, starts, np.append(starts[1:], len(data)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 180e6


def test_samples_do_not_depend_on_lattices_dropped(monkeypatch):
    pieces = Pieces(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    texts = [f"the cat {i} sat on mat {i * 31} and the dog ran off {i}" for i in range(40)]
    want = [sample_group([text], [i], Units(pieces)) for i, text in enumerate(texts)]
    monkeypatch.setattr(segmentations, "KNOWN_BYTES", 60)
    known = Units(pieces)
    for i, text in enumerate(texts):
        got = sample_group([text], [i], known)
        assert [ids.tolist() for ids, *_ in got[0]] == [ids.tolist() for ids, *_ in want[i][0]]
        assert len(known.hashes) == len(known.lattice.start) < 40
    assert span_hashes(running_sums(np.frombuffer(b" the", dtype=np.uint8)), np.array([0]), np.array([4]))[0] in known.hashes


def test_decoding_reads_each_id_once(monkeypatch):
    class Rows:
        schema = StructType([])

        def mapInArrow(self, function, schema):
            return function(iter([pa.RecordBatch.from_arrays([ids], names=["ids"])]))

    model, taken = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes(), []
    single = Pieces(model).bytes
    ids = pa.array([single[list(f" text {i}".encode())].tolist() for i in range(2000)], pa.list_(pa.int32()))
    join = segmentations.pc.binary_join
    monkeypatch.setattr(segmentations.pc, "binary_join", lambda lists, by: taken.append(len(lists.values)) or join(lists, by))
    texts = [t for batch in decode_segmentations(Rows(), model) for t in batch["text"].to_pylist()]
    assert texts == [f"text {i}" for i in range(2000)] and sum(taken) == len(ids.values)


def test_sampling_bounds_the_batches_of_its_session(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    for bound in (None, "12345"):  # one that the session sets is kept
        session = spark.newSession()
        if bound:
            session.conf.set(BATCH_BOUND, bound)
        sample_segmentations(session.createDataFrame([(1, "a text")], "doc_id long, text string"), model)
        assert session.conf.get(BATCH_BOUND) == (bound or str(BATCH_BYTES))


def test_segmentations_decode_and_are_distinct(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    rows = sample_segmentations(table(spark), model, samples=3)
    again = sample_segmentations(table(spark).repartition(5), model, samples=3)
    found = {(r.doc_id, r.sample): tuple(r.ids) for r in rows.collect()}
    assert found == {(r.doc_id, r.sample): tuple(r.ids) for r in again.collect()}
    assert len({(d, ids) for (d, _), ids in found.items()}) == len(found)
    texts = {d: t or "" for d, t, _ in table(spark).collect()}
    decoded = decode_segmentations(rows, model)
    assert decoded.columns == [*rows.columns, "text"] and decoded.count() == len(found)
    assert all(r.text == texts[r.doc_id] and tuple(r.ids) == found[r.doc_id, r.sample] for r in decoded.collect())
    single = Pieces(model).bytes.tolist()
    odd = spark.createDataFrame([(1, None), (2, []), (3, [single[32], single[0xC3]])], "doc_id long, ids array<int>")
    assert [r.text for r in decode_segmentations(odd, model).orderBy("doc_id").collect()] == ["", "", "\ufffd"]


def test_segmentation_weights_are_unbiased(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    n = 4000
    same = spark.range(n).selectExpr("id AS doc_id", "'the cat' AS text")
    rows = sample_segmentations(same, model, samples=2).collect()
    first = sum(r.sample == 1 and r.ids == rows[0].ids for r in rows) / n
    assert first == pytest.approx(np.exp(rows[0].log_prob), abs=0.03)
    # each segmentation counted by probability over chance of inclusion adds up to one per text
    assert sum(np.exp(r.log_prob - r.log_inclusion) for r in rows) / n == pytest.approx(1, abs=0.05)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.RandomState(3)
    middles = draw.standard_normal((12, 16))
    vectors = [(middles[i % 12] + draw.standard_normal(16) * 0.25).astype(np.float32).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[i], i % 2) for i in range(20)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, vectors[0], None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_classes(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    sound = [r for r in rows if r[0] < 400]
    m = np.array([r[1] for r in sound], dtype=np.float64)
    m /= np.linalg.norm(m, axis=1)[:, None]
    labels = np.array([r[2] for r in sound])
    near = (m @ m.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    component = np.arange(len(sound))
    for _ in range(len(sound)):
        component = np.minimum(component, np.where(near, component, len(sound)).min(axis=1))
    ids = [r[0] for r in sound]
    want = {ids[i]: (int(near[i].sum()), ids[component[i]], bool(component[i] == i)) for i in range(len(sound))}
    assert near.any() and got == want | {r[0]: (0, r[0], True) for r in rows if r[0] >= 400}


def test_main_text(spark):
    # Pages made up for the test: marked articles, and a site that marks nothing but repeats its frame.
    marked = ("<nav><ul><li><a>Home</a></ul></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One <b>two<br>three\n<p>Four"
              "<div class=comments>nice</div></article><footer>me</footer><script>x('<p>')</script>")
    rows = [(i, f"http://plain.example/{i}", f"<body><div>Always here</div><div class=t><p>Story {i} alone</p></div></body>") for i in range(8)]
    rows += [(20, "http://m.example/", marked), (21, None, None), (22, "x", ""), (23, None, "<p>loose <"), (20, "http://m.example/", marked)]
    got = [(r.page_id, r.text, r.n_chars) for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    want = [(i, f"Story {i} alone") for i in range(8)] + [(20, "A & B\n\nOne two three\n\nFour")] * 2 + [(21, ""), (22, ""), (23, "loose <")]
    assert sorted(got) == sorted((i, t, len(t)) for i, t in want)


def test_pages_are_packed_for_the_join(spark):
    page = "<div class=menu><p>Home</p></div>" * 50
    rows = spark.createDataFrame([(1, 1, "u", "h", page), (2, 2, "u", "h", ""), (3, 3, "u", "h", None)],
                                 "page long, page_id long, url string, host string, html string")
    got = {r.page: r.html for r in packed_pages(rows).collect()}
    assert len(got[1]) < len(page) / 10 and got[3] is None
    assert [zstandard.ZstdDecompressor().decompress(bytes(got[i])) for i in (1, 2)] == [page.encode(), b""]


STORY = "<p>A long story that fills most of the page.</p><p>It goes on and then ends.</p>"


@pytest.mark.parametrize("page, more", [
    (f"<form id=aspnetForm><div class=menu>Home</div><div>{STORY}</div></form>", ""),
    (f"<div class='content no-sidebar'>{STORY}</div><div class=sidebar>Latest</div>", ""),
    (f"<article class='post category-social'>{STORY}</article><div class=social>Share</div>", ""),
    (f"<h1 class='main-title'>Title</h1><div>{STORY}</div>", "Title\n\n"),
    (f"<article>Teaser</article><div>{STORY}</div><footer>me</footer>", "Teaser\n\n"),
    (f"<article>{STORY}</article><footer>{'<p>Longer than the article.</p>' * 9}</footer>", ""),
    (f"<div class=with-footer><article>{STORY}</article></div><div class=footer>{'All rights reserved. ' * 9}</div>", ""),
    (f"<div class=sidebar-layout><nav>{'<a>Menu entry</a> ' * 50}</nav>{STORY}</div>", "")])
def test_names_do_not_outweigh_the_text(spark, page, more):
    # Layouts made up for the test.
    row = main_texts(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")).first()
    assert row.text == more + "A long story that fills most of the page.\n\nIt goes on and then ends."


def test_repeated_parts_go_inside_and_outside_articles(spark):
    # Pages made up for the test: a notice in every article, a plain frame with varying teasers, and near copies of one article.
    story = lambda i: f"<p>Story {i} is told here at length, with words of its own {i}.</p>"
    pages = [("notice", i, f"<article>{story(i)}<p>Read our other offers</p></article>", story(i)) for i in range(9)]
    pages += [("frame", i, f"<div class=x><p>{'The same long list of links. ' * 9}</p><p>Teaser {i}</p></div><div class=y>{story(i)}</div>", story(i)) for i in range(9)]
    pages += [("copies", i, f"<article>{story(0)}</article><div class=z>{i}</div>", story(0)) for i in range(9)]
    rows = [(n, f"http://{host}.example/{i}", page) for n, (host, i, page, _) in enumerate(pages)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: want[3:-4] for n, (*_, want) in enumerate(pages)}


def test_generated_names_make_no_list_of_the_host(spark):
    # Pages made up for the test: each has a form and a box with names of their own.
    rows = [(i, f"box{i}", f"<div id=p{i}><form>Reply {i}</form></div><article>Story {i}</article><div>Same</div>", "h") for i in range(40)]
    parts = repeated_parts(spark.createDataFrame(rows, "page long, url string, html string, host string")).collect()
    assert parts and max(len(r.parts) for r in parts) <= 2


def test_lists_as_of_fetch_time(spark):
    days = lambda *d: [date(2026, 1, x) for x in d]
    changes = [("spam", "bad.example", a, d) for a, d in zip(("add", "remove", "add"), days(3, 5, 9))]
    changes += [("adult", "https://ok.example/x", "add", date(2026, 1, 1)), (None, None, None, None), ("spam", "bad.example", "add", date(2026, 1, 4))]
    at = lambda day, hour=12: datetime(2026, 1, day, hour)
    captures = [(1, "http://www.bad.example/a", at(2)), (2, "http://www.bad.example/a", at(3, 0)), (3, "http://BAD.example:80", at(4)),
                (4, "http://bad.example/", at(5, 0)), (5, "https://a.b.bad.example/", at(20)), (6, "http://notbad.example/", at(4)),
                (7, "http://ok.example/x?utm_source=q#f", at(4)), (8, "http://ok.example/y", at(4)), (9, None, at(4)), (10, "http://bad.example", None),
                (3, "http://BAD.example:80", at(4))]
    got = screen(spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
                 spark.createDataFrame(changes, "list_name string, entry string, action string, day date")).collect()
    assert len(got) == 11 and {r.capture_id for r in got if r.blocked} == {2, 3, 5, 7}
    assert {tuple(r.lists) for r in got if r.capture_id == 7} == {("adult",)}


def test_revisits(spark):
    at = lambda minute: datetime(2026, 1, 1, 10, minute)
    old, url = {"ETag": '"a"', "Content-Length": "9", "Date": "old"}, "http://Example.org:80/p#top"
    rows = [(1, url, at(0), "response", old), (2, url, at(9), "response", {"ETag": '"b"'}),
            (3, "https://example.org/p", at(5), "revisit", {"etag": 'W/"a"', "content-length": "0", "date": "new"}),
            (4, url, at(12), "revisit", {"etag": '"a"'}), (5, url, at(0), "revisit", {"etag": '"a"'}),
            (6, url, at(13), "revisit", None), (7, None, at(13), "revisit", {"etag": '"a"'}), (8, "http://else.example/", at(13), "revisit", {})]
    got = {r.record_id: (r.status, r.response_id, r.headers) for r in resolve_revisits(spark.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>")).collect()}
    assert got == {3: ("resolved", 1, {"etag": 'W/"a"', "content-length": "9", "date": "new"}), 4: ("changed", 2, None), 5: ("missing", None, None),
                   6: ("unverified", 2, None), 7: ("missing", None, None), 8: ("missing", None, None)}


def test_revisits_within_a_second(spark):
    at = lambda tenth: datetime(2026, 1, 1, 10, 0, 0, tenth * 100_000)
    rows = [(1, at(1), "response"), (2, at(5), "response"), (3, at(9), "revisit"), (4, at(5), "revisit"), (5, at(1), "revisit")]
    got = resolve_revisits(spark.createDataFrame([(i, "http://a.example/", t, kind, {"etag": "a"}) for i, t, kind in rows],
                                                 "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>"))
    assert {r.record_id: r.response_id for r in got.collect()} == {3: 2, 4: 1, 5: None}
