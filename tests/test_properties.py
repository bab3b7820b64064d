"""Property tests: operators against brute-force Python versions on generated inputs."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.cells import int_from_ascii
from tessera.operators import pairs
from tessera.operators import routes as ops
from tessera.operators import text
from tessera.operators.graph import Graph
from tessera.session import work_dir
from tessera.sources.topic import RECORD_SCHEMA

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

CHARS = st.sampled_from(list("aAbB,.;é北🙂") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0"])


@SLOW
@given(st.lists(st.text(CHARS, max_size=20), max_size=8))
def test_word_count_matches_brute_force(spark, lines):
    df = spark.createDataFrame([("/f", i, v) for i, v in enumerate(lines)], "path string, line_no bigint, value string")
    expected = Counter(w for v in lines for w in re.findall(r"[^ \t\n\r\f]+", v))
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == dict(expected)


def brute_parse(payload):
    if payload is None or "," not in payload:
        return None
    fields = payload.split(",")
    num = fields[1].strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", num):
        return None
    value = float(num)
    if value in (float("inf"), float("-inf")):
        return None
    return fields[0], value


PAYLOAD = st.one_of(st.none(), st.text(st.sampled_from(list("pq,0123456789.eE+- \tx")), max_size=10))


@SLOW
@given(st.lists(PAYLOAD, max_size=12))
def test_payload_parsing_matches_brute_force(spark, payloads):
    rows = [(i, "avg", 0, i, None, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {r.seq: (r.key, r.value) for r in pairs.parse_pairs(df).collect()}
    expected = {i: brute_parse(p) for i, p in enumerate(payloads) if brute_parse(p) is not None}
    assert got == expected


def brute_int(raw: bytes):
    if not re.fullmatch(rb"[+-]?[0-9]+", raw):
        return None
    v = int(raw)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


@SLOW
@given(st.lists(st.binary(max_size=12) | st.from_regex(rb"\A[+-]?[0-9]{1,11}\Z"), max_size=12))
def test_integer_cells_match_brute_force(spark, values):
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: r.amount for r in df.select("i", int_from_ascii("value").alias("amount")).collect()}
    assert got == {i: brute_int(v) for i, v in enumerate(values)}


@SLOW
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-50, 50), st.integers(0, 9)), max_size=30),
       st.integers(1, 7))
def test_running_average_matches_brute_force(spark, items, width):
    rows = [(i, "avg", 0, i, None, None, f"{k},{v}.{d}") for i, (k, v, d) in enumerate(items)]
    parsed = pairs.parse_pairs(spark.createDataFrame(rows, RECORD_SCHEMA))
    got = {r.seq: (r.n, r.mean) for r in pairs.running_average(parsed, bucket_width=width).collect()}
    sums, counts, expected = {}, {}, {}
    for i, (k, v, d) in enumerate(items):
        x = Fraction(f"{v}.{d}")
        sums[k] = sums.get(k, 0) + x
        counts[k] = counts.get(k, 0) + 1
        expected[i] = (counts[k], float(sums[k]) / counts[k])
    assert got == expected


def brute_routes(edges, origins):
    """Dijkstra on (dist, hops) per origin; predecessor: greatest dist, then smallest id."""
    best = {}
    for (s, d, w) in edges:
        if s != d and w >= 0:
            best[(s, d)] = min(w, best.get((s, d), w))
    out = {}
    for o in origins:
        dist = {o: (0.0, 0)}
        heap = [(0.0, 0, o)]
        while heap:
            dd, hh, u = heapq.heappop(heap)
            if (dd, hh) > dist[u]:
                continue
            for (s, v), w in best.items():
                if s == u and (dd + w, hh + 1) < dist.get(v, (float("inf"), 0)):
                    dist[v] = (dd + w, hh + 1)
                    heapq.heappush(heap, (dd + w, hh + 1, v))
        pred = {}
        for v, (dv, hv) in dist.items():
            if v == o:
                continue
            cands = [(-dist[u][0], u) for (u, x), w in best.items()
                     if x == v and u in dist and dist[u][0] + w == dv and dist[u][1] + 1 == hv]
            pred[v] = min(cands)[1]
        for v in dist:
            path, cur = [], v
            while cur != o:
                cur = pred[cur]
                path.append(cur)
            out[(o, v)] = (dist[v][0], path[::-1])
    return out


EDGE = st.tuples(st.integers(1, 7), st.integers(1, 7), st.sampled_from([0.0, 1.0, 2.0, 2.5, 5.0]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EDGE, min_size=1, max_size=14), st.sets(st.integers(1, 7), min_size=1, max_size=3))
def test_routes_match_brute_force(spark, edges, origins):
    e = spark.createDataFrame(edges, "src long, dst long, weight double")
    g = Graph(spark.createDataFrame([(i,) for i in range(1, 8)], "id long"), e)
    o = spark.createDataFrame([(x,) for x in sorted(origins)], "origin long")
    small = e.where("src != dst").groupBy("src", "dst").min("weight").withColumnRenamed("min(weight)", "weight")
    got = {(r.origin, r.id): (r.dist, list(r.path))
           for r in ops.routes(spark, Graph(g.vertices, small), o, work_dir(spark, "prop-routes")).collect()}
    assert got == brute_routes(edges, sorted(origins))
