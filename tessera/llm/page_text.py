"""Main text of web pages, by site style trees.

The element trees of all pages of a host are merged into one style tree: a node is a chain of
elements with their class, and knows on how many pages it stands and what it holds there. A node is
important if its content or its make-up differs between pages, and unimportant if pages repeat it
(Yi, Liu and Li 2003). Unimportant texts and branches are removed from every page, but no branch that
holds most of what else the page has. What elements say about
themselves weighs on top: navigation, adverts, forms and comments go, and text beside an ``article``
or ``main`` element goes, but only while they are the smaller part of the page's text. A form around
a whole page or a marked headline thus decides nothing. Footers and navigation beside a marked article
go whatever their length. An ``article`` or ``main`` element that mostly
repeats is taken for a copy and stays, so hosts with few pages or many copies of one page work as well.

Definitions for odd input: null, empty and text-free pages have an empty text; pages without a
usable URL share one style tree; broken markup is read leniently. Rows keep their number and ids.
Other input columns are ignored.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.urls import host_of
from tessera.llm.words import one_by_one
from tessera.session import cut_lineage, remove_own, small_batches, work_dir

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 4  # a node seen on fewer pages has no say
DECAY = 0.9  # how much a node's importance rests on its content rather than its make-up
PARTS = "page long, node long, part long, size long"
LINK_WEIGHT = 0.1  # of a character in a link, so that long menus do not outweigh short articles

HIDDEN = "script|style|template|noscript|svg|iframe|object|textarea|select|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ABOUT = re.compile(r"(?<![^\s_-])(?:no|has|with|without|category|tag|topic)[_-]\S*")  # the layout or subject, not the element
_UNSEEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?(?:false|until))|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

# Elements that start a new block of text; all others are part of the running text.
BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
                   "summary table tbody td tfoot th thead tr ul".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
                  "tr": {"tr", "td", "th"}}
ASIDE = frozenset("nav footer aside form button menu dialog".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
                        "popup promo related respond share sharing sidebar social sponsor sponsored subscribe".split())
MAIN = frozenset(("article", "main"))
NAMED_ASIDE = " aside"  # ends the name of such an element in a chain
FRAME = frozenset(("footer", "nav"))
NAMED_FRAME = " frame" + NAMED_ASIDE  # ends the name of a footer or navigation


def blocks(page: str | None) -> list[tuple[tuple[str, ...], bool, str, float]]:
    """The text blocks of a page: chain of elements, whether in a marked article, text and its weight."""
    stack: list[tuple[str, str, bool]] = [("body", "body", False)]
    found, text, linked, in_link = [], [], 0, False

    def end_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((tuple(s[1] for s in stack), stack[-1][2], joined,
                          max(1, len(joined) - linked) + LINK_WEIGHT * min(linked, len(joined))))
        text.clear()
        linked = 0

    for hidden, closing, tag, attributes, words in _TOKEN.findall(page or ""):
        if words:
            text.append(words)
            linked += len(words) * (in_link or words.isspace())
        elif not tag:
            continue
        elif (tag := tag.lower()) not in BLOCKS:
            if tag in ("br", "img", "wbr", "input"):
                text.append(" " if tag == "br" else "")
            elif tag == "a":
                in_link = not closing
        elif tag in ("html", "body"):
            end_block()
        elif closing:
            end_block()
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                del stack[at:]
        else:
            end_block()
            if tag == "hr":
                continue
            if tag in CLOSED_BY_NEXT:
                limits = ("ul", "ol", "dl", "table", "div", "section", "article", "main", "blockquote", "nav", "footer", "header", "aside")
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in CLOSED_BY_NEXT[tag]:
                        del stack[i:]
                        break
                    if stack[i][0] in limits:
                        break
            elif stack[-1][0] == "p":  # a paragraph holds no blocks
                stack.pop()
            names = [n for m in _NAMES.findall(attributes) for n in re.split(r"[\s_-]+", _ABOUT.sub("", "".join(m).lower())) if n] if attributes else []
            main = stack[-1][2]
            aside = tag in ASIDE or not ASIDE_NAMES.isdisjoint(names) or (tag == "header" and not main) or bool(attributes and _UNSEEN.search(attributes))
            kind = NAMED_FRAME if tag in FRAME or not FRAME.isdisjoint(names) else NAMED_ASIDE
            stack.append((tag, ".".join([tag, *names[:1]]) + kind * aside, main or tag in MAIN or ("main" in names and not aside)))
    end_block()
    return found


def _hash(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _parts(pages: DataFrame) -> DataFrame:
    """What each page holds of its host's style tree: ``(page, node, part, size)``.

    ``part`` is a text in the node with its ``size``, or the node's make-up with size 0. Rows
    without a page name the node's ancestors and itself. Hashes of nodes and texts include the host.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, placed = set(), set()
            for host, page, key in zip(*(c.to_pylist() for c in batch.columns)):
                inside: dict[tuple[str, ...], dict[str, None]] = {}
                for chain, _, text, _ in blocks(page):
                    if chain not in inside:
                        inside[chain] = {}
                        for i in range(len(chain) - 1, 0, -1):
                            inside.setdefault(chain[:i], {})[chain[i]] = None
                    rows.add((key, _hash(host, *chain), _hash(host, *chain, "", text), len(text)))
                for chain, children in inside.items():
                    node = _hash(host, *chain)
                    rows.add((key, node, _hash(*children), 0))
                    if node not in placed:
                        placed.add(node)
                        rows |= {(None, node, _hash(host, *chain[:i]), 0) for i in range(1, len(chain) + 1)}
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["page", "node", "part", "size"])

    return pages.select("host", "html", "page").mapInArrow(walk, PARTS)


def repeated_parts(pages: DataFrame) -> DataFrame:
    """``(page, parts)``: the texts and branches of each page that its host repeats from page to page.

    With m pages that hold a node, a text found in it on n of them has importance 1 - log n / log m.
    A branch is as important as all texts in it and below, by their length, and to a small part as
    its make-up: the entropy of the different child sequences it has. Copies of a page count once.
    """
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "page-parts")
    _parts(pages).distinct().sortWithinPartitions("node", "part").write.parquet(path)  # half the size of a checkpoint
    seen = spark.read.schema(PARTS).parquet(path)
    held = seen.where("page is not null")
    counts = held.groupBy("node", "part", "size").agg(F.count("*").alias("n"))
    text, spread = F.col("n") * F.col("size"), F.col("n") * F.log("n")
    nodes = counts.groupBy("node").agg(
        F.sum(F.when(F.col("size") == 0, F.col("n"))).alias("pages"), F.sum(F.when(F.col("size") == 0, spread)).alias("shapes"),
        F.sum(text).alias("text"), F.sum(spread * F.col("size")).alias("common"))
    nodes = cut_lineage(nodes.withColumn("log_m", F.log(F.greatest(F.col("pages"), F.lit(2)))))
    below = seen.where("page is null").select("node", F.col("part").alias("branch")).join(nodes, "node").groupBy("branch").agg(
        (1 - F.sum(F.col("common") / F.col("log_m")) / F.sum("text")).alias("content"))
    makeup = 1 - F.col("shapes") / F.col("pages") / F.col("log_m")
    known = nodes.where(F.col("pages") >= LEAST_PAGES)
    branches = known.join(below, F.col("node") == F.col("branch")).where(
        DECAY * F.col("content") + (1 - DECAY) * makeup < LEAST_IMPORTANCE).select(F.col("node").alias("part"))
    texts = counts.where("size > 0 and n > 1").join(known.select("node", "log_m"), "node").where(
        1 - F.log("n") / F.col("log_m") < LEAST_IMPORTANCE).select("part")
    own = held.select("page", F.when(F.col("size") == 0, F.col("node")).otherwise(F.col("part")).alias("part"))
    found = cut_lineage(own.join(texts.union(branches), "part").groupBy("page").agg(F.collect_set("part").alias("parts")))
    remove_own(spark, path)
    return found


def _main_blocks(host: str, found: list[tuple[tuple[str, ...], bool, str, float]], repeated: set[int]) -> list[str]:
    """The blocks that are main text, given the hashes of texts and branches that the host repeats."""
    left = found
    if repeated:
        again = [_hash(host, *chain, "", text) in repeated for chain, _, text, _ in found]
        # An article that mostly repeats has near copies; a notice in it is the smaller part.
        copied = sum(f[3] for f, r in zip(found, again) if f[1] and r) > sum(f[3] for f in found if f[1]) / 2
        left = [f for f, r in zip(found, again) if not r or (copied and f[1])]
    inside: dict[tuple[str, ...], float] = {}
    articles = Counter()
    spared = set()
    for chain, main, _, weight in left:
        for i in range(2, len(chain) + 1):
            inside[chain[:i]] = inside.get(chain[:i], 0) + weight
            articles[chain[:i]] += main
            if main and repeated and copied:
                spared.add(chain[:i])
    half, marked = sum(f[3] for f in left) / 2, sum(f[1] for f in left)
    gone = {branch for branch, weight in inside.items() if (weight <= half and (
        branch[-1].endswith(NAMED_ASIDE) or (repeated and branch not in spared and _hash(host, *branch) in repeated)))
        or (branch[-1].endswith(NAMED_FRAME) and articles[branch] < marked)}
    if gone:
        left = [f for f in left if not any(f[0][:i] in gone for i in range(2, len(f[0]) + 1))]
    marked = sum(f[3] for f in left if f[1]) > sum(f[3] for f in left) / 2
    return [text for _, main, text, _ in left if main or not marked]


def packed_pages(rows: DataFrame) -> DataFrame:
    """``rows`` with each page's ``html`` as one zstandard frame, as pages are most of what a join shuffles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [packer.compress(page.as_buffer()) if page.is_valid else None for page in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(packed, pa.binary())], names=batch.schema.names)

    return rows.select("page", "page_id", "url", "host", "html").mapInArrow(
        pack, "page long, page_id long, url string, host string, html binary")


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every page, blocks parted by a blank line."""
    rows = small_batches(pages).select("page_id", "url", "html", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"))
    rows = rows.withColumn("page", F.xxhash64("host", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            texts = []
            for host, packed, parts in zip(*(one_by_one(c) for c in batch.columns[2:])):
                page = unpacker.decompress(packed).decode() if packed else None
                texts.append("\n\n".join(_main_blocks(host, blocks(page), set(parts or ()))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    repeated = repeated_parts(rows)
    return packed_pages(rows).join(repeated, "page", "left").select("page_id", "url", "host", "html", "parts").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
