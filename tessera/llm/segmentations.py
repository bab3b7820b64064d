"""Sampled SentencePiece segmentations without replacement, and their decoding.

Every text is a lattice of vocabulary pieces. A segmentation's perturbed score is its log
probability plus Gumbel noise, and the k best perturbed scores are a sample of k distinct
segmentations (Kool et al. 2019). They are found best first, as in A-star search: a lattice node
carries the exact maximum over everything below it, the best node is followed down to a whole
segmentation, and the siblings passed on the way join the queue with their own conditional maxima.

Piece probabilities follow Zipf's law over the vocabulary's merge ranks. Characters without a piece
become byte pieces. Noise depends only on the row key, so results do not depend on partitioning.

Definitions for odd input: null and empty texts have one segmentation, the empty one; a text with
fewer segmentations than asked for gives all it has; rows with equal keys and texts give equal
results, null keys count as key 0. Other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.words import mix, one_by_one, release_memory, remembered, running_sums, small_groups, span_hashes
from tessera.session import small_batches

SAMPLES = 2
SMOOTHING = 0.5  # exponent on piece probabilities; lower values sample more evenly
GROUP_CHARS = 1 << 18  # texts that share one lattice; words repeated among them are built once
HEAD = 64  # units of a text in which later samples can branch off; longer if the text is predictable
FAR = 30.0  # nats below the best beyond which noise from 32-bit numbers cannot reach
FILTER = 1 << 20
DECODED_ROWS = 500
KNOWN_BYTES = 1_500_000  # text units whose lattices a Python worker remembers, about 100 MB
BUILT_BYTES = 1 << 17  # text units whose lattices are built together

OUTPUT = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double"


class Pieces:
    """The vocabulary as arrays: a hash table of piece bytes, log probabilities and byte pieces."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        normal = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        texts = [sp.id_to_piece(i).replace("▁", " ").encode() for i in normal]
        rank = np.argsort(np.argsort([-sp.get_score(i) for i in normal], kind="stable"))
        weight = 1 / (rank + 3.0)
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = {i: t for i, t in zip(normal, texts)} | {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        self.byte_score = SMOOTHING * float(np.log(weight.min() / weight.sum()) - 10)
        self.longest = max(map(len, texts))
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        hashes = span_hashes(running_sums(data), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(normal)[order]
        self.scores = SMOOTHING * np.log(weight / weight.sum())[order]
        self.slot = np.full(FILTER, -1, dtype=np.int32)
        self.slot[(self.hashes % np.uint64(FILTER)).astype(np.int64)] = np.arange(len(self.hashes))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and their places in the table."""
        at = self.slot[(hashes % np.uint64(FILTER)).astype(np.int64)]
        maybe = np.flatnonzero(at >= 0)
        at = at[maybe]
        other = np.flatnonzero(self.hashes[at] != hashes[maybe])  # no piece, or one that shares a slot
        at[other] = np.minimum(np.searchsorted(self.hashes, hashes[maybe[other]]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[maybe]
        return maybe[hit], at[hit]


class Lattice:
    """Piece lattices of distinct text units; a node is a byte position, edges are sorted by start."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, pieces: Pieces):
        self.start = np.cumsum(sizes) - sizes
        end = np.repeat(self.start + sizes, sizes)  # of the unit at each byte
        n, at = len(data), np.arange(len(data))
        first = (data & 0xC0) != 0x80
        starts, lengths, ids, scores = [], [], [], []
        has_char = np.zeros(n, dtype=bool)
        char = np.maximum.accumulate(np.where(first, at, 0))
        width = np.diff(np.append(np.flatnonzero(first), n))
        width_at = np.zeros(n, dtype=np.int64)
        width_at[first] = width
        sums, s = running_sums(data), np.flatnonzero(first)
        for size in range(1, pieces.longest + 1):
            s = s[s + size <= end[s]]
            if not len(s):
                break
            hit, place = pieces.find(span_hashes(sums, s, s + size))
            starts.append(s[hit]), lengths.append(np.full(len(hit), size)), ids.append(pieces.ids[place])
            scores.append(pieces.scores[place])
            has_char[s[hit][width_at[s[hit]] == size]] = True
        alone = np.flatnonzero(~has_char[char])  # bytes of characters without a piece
        starts.append(alone), lengths.append(np.ones(len(alone), dtype=np.int64))
        ids.append(pieces.bytes[data[alone]]), scores.append(np.full(len(alone), pieces.byte_score))
        start, length, self.piece, score = (np.concatenate(x[::-1]) for x in (starts, lengths, ids, scores))
        order = np.argsort(start, kind="stable")  # merges runs that are in order; longer pieces come first
        start, length, self.piece, score = start[order], length[order], self.piece[order], score[order]
        self.next = start + length
        self.last = self.next == end[start]
        self.degree = np.bincount(start, minlength=n)
        self.offset = np.cumsum(self.degree) - self.degree
        # log mass from each node to the end of its unit, by distance from that end
        self.logp = np.zeros(len(start))
        mass = np.full(n + 1, -np.inf)
        distance = (end - at)[start]
        order = np.argsort(distance.astype(np.int16) if n and distance.max(initial=0) < 1 << 15 else distance, kind="stable")
        bounds = np.flatnonzero(np.diff(distance[order], prepend=-1))
        for low, high in zip(bounds, np.append(bounds[1:], len(order))):
            e = order[low:high]
            total = score[e] + np.where(self.last[e], 0.0, mass[np.minimum(self.next[e], n)])
            heads = np.flatnonzero(np.diff(start[e], prepend=-1))
            top = np.maximum.reduceat(total, heads)
            runs = np.diff(np.append(heads, len(e)))
            top = np.where(np.isfinite(top), top, 0.0)
            with np.errstate(divide="ignore"):
                node = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, runs)), heads))
            mass[start[e][heads]] = node
            self.logp[e] = total - np.repeat(np.where(np.isfinite(node), node, 0.0), runs)
        self.reach = np.cumsum(np.exp(self.logp))
        self.reach -= np.repeat(self.reach[self.offset[self.degree > 0]] - np.exp(self.logp[self.offset[self.degree > 0]]),
                                self.degree[self.degree > 0])
        self.reach[(self.offset + self.degree - 1)[self.degree > 0]] = 1.0
        for name in ("start", "offset", "degree", "next", "piece"):
            setattr(self, name, getattr(self, name).astype(np.int32))
        self.room: dict[str, np.ndarray] = {}

    def extend(self, other: Lattice) -> None:
        """Add the units of ``other`` behind those held; arrays have room to grow, so few calls copy what is held."""
        nodes, edges = len(self.degree), len(self.piece)
        for name, shift in (("start", nodes), ("next", nodes), ("offset", edges), ("degree", 0), ("piece", 0),
                            ("last", None), ("logp", None), ("reach", None)):
            held, more = getattr(self, name), getattr(other, name)
            size = len(held) + len(more)
            if size > len(self.room.get(name, ())):
                self.room[name] = np.empty(2 * size, dtype=held.dtype)
                self.room[name][: len(held)] = held
            np.add(more, np.int32(shift), out=self.room[name][len(held) : size]) if shift else np.copyto(self.room[name][len(held) : size], more)
            setattr(self, name, self.room[name][:size])

    def keep(self, units: int) -> None:
        """Drop all but the first ``units``."""
        nodes = int(self.start[units])
        edges = int(self.offset[nodes])
        for name, size in (("start", units), ("offset", nodes), ("degree", nodes), ("next", edges), ("piece", edges), ("last", edges),
                           ("logp", edges), ("reach", edges)):
            setattr(self, name, getattr(self, name)[:size])


class Units:
    """One lattice for the text units met so far; later texts add only the units that are new."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.lattice = Lattice(np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.int64), self.pieces)
        self.hashes, self.places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each unit ``data[start:end]`` in the lattice."""
        if len(self.lattice.degree) > KNOWN_BYTES:  # the units met first are the frequent ones
            held = int(np.searchsorted(self.lattice.start, KNOWN_BYTES // 2))
            self.lattice.keep(held)
            self.hashes, self.places = self.hashes[self.places < held], self.places[self.places < held]
        hashes, first, units = np.unique(span_hashes(running_sums(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        sizes = (ends - starts)[first[new]]
        skip = starts[first[new]] - (np.cumsum(sizes) - sizes)
        numbers = np.empty(len(hashes), dtype=np.int64)
        numbers[~new] = self.places[at[~new]]
        numbers[new] = np.arange(len(sizes)) + len(self.hashes)
        ends = np.cumsum(sizes)
        low = 0
        while low < len(sizes):  # building takes far more memory than the lattice it gives
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + BUILT_BYTES)))
            part = sizes[low:high]
            places = np.arange(ends[low] - sizes[low], ends[high - 1]) + np.repeat(skip[low:high], part)
            self.lattice.extend(Lattice(data[places], part, self.pieces))
            low = high
        self.hashes, self.places = np.insert(self.hashes, at[new], hashes[new]), np.insert(self.places, at[new], numbers[new])
        return numbers[units]


def _units(model: bytes) -> Units:
    return Units(Pieces(model))


def _uniform(key: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from hashed keys."""
    return ((mix(key) >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32


def _follow(lattice: Lattice, units: np.ndarray, limits: np.ndarray, seeds: np.ndarray, doc, place, node, log_prob, top, round_no, head):
    """Complete the segmentations that begin at given nodes, each with the maximum ``top`` below it.

    Returns the pieces in order with their branch, and the siblings passed: branch, position among
    the branch's pieces, edge, place of its unit, log probability and perturbed maximum.
    """
    counts = limits[doc + 1] - place
    branch = np.repeat(np.arange(len(doc)), counts)
    nth = np.arange(len(branch)) - np.repeat(np.cumsum(counts) - counts, counts)
    where = place[branch] + nth
    at = np.where(nth == 0, node[branch], lattice.start[units[np.minimum(where, len(units) - 1)]]) if len(branch) else branch
    key = mix(seeds[doc][branch] + np.uint64(round_no) * np.uint64(0x51_7C_C1_B7_27_22_0A_95)) + where.astype(np.uint64) - limits[doc][branch].astype(np.uint64)
    key = mix(key)
    steps, taken, passed = np.zeros(len(branch), dtype=np.int64), [], []

    def take(live: np.ndarray, step: int, edge: np.ndarray) -> np.ndarray:
        """Note the edges chosen at a step; the units that go on."""
        taken.append((live, step, edge))
        steps[live] += 1
        return ~lattice.last[edge]

    live, step = np.flatnonzero(nth < head), 0
    v, k = at[live], key[live]
    while len(live):  # with noise on every edge, as later samples may branch off here
        runs = lattice.degree[v]
        begin = np.cumsum(runs) - runs
        owner = np.repeat(np.arange(len(live)), runs)
        nth_edge = np.arange(len(owner)) - begin[owner]
        e = lattice.offset[v][owner] + nth_edge
        noise = (k + np.uint64(step * 1000003))[owner] + nth_edge.astype(np.uint64) * np.uint64(7919)
        noise = lattice.logp[e] - np.log(-np.log(_uniform(noise)))
        best = np.maximum.reduceat(noise, begin)
        won = np.flatnonzero(noise == best[owner])
        won = won[np.diff(owner[won], prepend=-1) != 0]
        other = np.ones(len(e), dtype=bool)
        other[won] = False
        other = np.flatnonzero(other)
        passed.append((live[owner[other]], np.full(len(other), step), e[other], noise[other], best[owner[other]]))
        on = take(live, step, e[won])
        live, k, v, step = live[on], k[on], lattice.next[e[won][on]], step + 1
    live, step = np.flatnonzero(nth >= head), 0
    v, k = at[live], key[live]
    while len(live):  # further on one draw a node is enough
        u, edge = _uniform(k + np.uint64(step * 1000003)), lattice.offset[v]
        more = np.flatnonzero(lattice.reach[edge] < u)
        while len(more):
            edge[more] += 1
            more = more[lattice.reach[edge[more]] < u[more]]
        on = take(live, step, edge)
        live, k, v, step = live[on], k[on], lattice.next[edge[on]], step + 1
    begin = np.cumsum(steps) - steps
    edges = np.zeros(int(steps.sum()), dtype=np.int64)
    for who, t, edge in taken:
        edges[begin[who] + t] = edge
    owner = np.repeat(branch, steps)
    firsts = np.searchsorted(owner, np.arange(len(doc)))
    sums = np.concatenate([[0.0], np.cumsum(lattice.logp[edges])])
    total = log_prob + sums[np.searchsorted(owner, np.arange(len(doc)), side="right")] - sums[firsts]
    if passed:
        who, t, edge, noise, best = map(np.concatenate, zip(*passed))
        b, pos = branch[who], begin[who] + t
        prefix = log_prob[b] + sums[pos] - sums[firsts[b]]
        close = prefix > top[b] - FAR
        who, edge, noise, best, b, pos, prefix = (x[close] for x in (who, edge, noise, best, b, pos, prefix))
        with np.errstate(divide="ignore", over="ignore"):
            v = top[b] - (prefix + noise) + np.log1p(-np.exp(noise - best))
            value = top[b] - np.maximum(0, v) - np.log1p(np.exp(-np.abs(v)))
        siblings = (b, pos - firsts[b], edge, where[who], prefix + lattice.logp[edge], value)
    else:
        siblings = tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64, float, float))
    tail = nth == head  # where noise stopped; there the text must be out of reach for later samples
    reach = np.full(len(doc), -np.inf)
    reach[branch[tail]] = log_prob[branch[tail]] + sums[begin[tail]] - sums[firsts[branch[tail]]]
    return edges, owner, total, siblings, reach > top - FAR


def sample_group(texts: list[str | None], keys: list[int | None], known: Units, samples: int = SAMPLES, head: int = HEAD):
    """Per text a list of ``(ids, log_prob, log_inclusion)``, in order of perturbed score."""
    out = [[] if text else [([], 0.0, 0.0)] for text in texts]
    parts = [b" " + text.encode("utf-8", "replace") if text else b"" for text in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    if not len(data):
        return out
    limits = np.cumsum([0] + [len(p) for p in parts])
    first = data == 32  # a unit is a run of spaces and what follows it
    first[1:] &= data[:-1] != 32
    first[limits[:-1][np.diff(limits) > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))
    units, lattice = known.find(data, starts, ends), known.lattice
    limits = np.searchsorted(starts, limits)
    seeds = mix(np.array([(k or 0) & 0xFFFFFFFFFFFFFFFF for k in keys], dtype=np.uint64) + np.uint64(77))
    doc = np.flatnonzero(np.diff(limits))
    place, node = limits[doc], lattice.start[units[limits[doc]]]
    log_prob, top = np.zeros(len(doc)), -np.log(-np.log(_uniform(seeds[doc])))
    prefix = [np.zeros(0, dtype=np.int64)] * len(doc)
    queue, found, again = [], [[] for _ in texts], set()
    for round_no in range(samples):
        edges, owner, total, siblings, short = _follow(lattice, units, limits, seeds, doc, place, node, log_prob, top, round_no, head)
        again.update(doc[short].tolist())
        bounds = np.searchsorted(owner, np.arange(len(doc) + 1))
        for i, d in enumerate(doc.tolist()):
            found[d].append((np.concatenate([prefix[i], edges[bounds[i] : bounds[i + 1]]]), total[i]))
        b, pos, edge, where, logp, value = siblings
        lead = np.array([len(p) for p in prefix], dtype=np.int64)
        queue.append(np.array([doc[b], np.full(len(b), round_no), pos + lead[b], edge, where, logp, value]))
        rows = np.concatenate(queue, axis=1)
        rows = rows[:, np.lexsort((-rows[6], rows[0]))]
        first = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.append(first, rows.shape[1])))
        best, queue = rows[:, first], [rows[:, (rank > 0) & (rank <= samples - round_no)]]  # no more can be needed
        if round_no == samples - 1 or not len(first):
            break
        doc, top, log_prob = best[0].astype(np.int64), best[6], best[5]
        edge, where = best[3].astype(np.int64), best[4].astype(np.int64)
        prefix = [np.append(found[d][int(r)][0][: int(p)], e) for d, r, p, e in zip(doc.tolist(), best[1], best[2], edge)]
        place = np.where(lattice.last[edge], where + 1, where)
        done = place >= limits[doc + 1]
        node = np.where(lattice.last[edge], lattice.start[units[np.minimum(place, len(units) - 1)]], lattice.next[edge])
        node[done] = 0
    bar = dict(zip(best[0].astype(int).tolist(), best[6].tolist()))  # the best perturbed score not sampled
    for d, each in enumerate(found):
        for edge, logp in each:
            x = logp - bar.get(d, -np.inf) if d in bar else np.inf
            inclusion = x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0)))))
            out[d].append((lattice.piece[edge], float(logp), inclusion))
    if again:  # so predictable that later samples can branch off further on
        rest = sorted(again)
        for d, each in zip(rest, sample_group([texts[d] for d in rest], [keys[d] for d in rest], known, samples, head * 16)):
            out[d] = each
    return out


def sample_segmentations(docs: DataFrame, model: bytes, samples: int = SAMPLES) -> DataFrame:
    """``(doc_id, sample, ids, log_prob, log_inclusion)``: distinct segmentations of every whole text.

    ``sample`` counts from 1 in order of perturbed score; ``log_prob`` is the segmentation's log
    probability and ``log_inclusion`` the log of its chance to be among the samples, given the best
    score left out, as importance weights need it.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(_units, model)  # later tasks know the units of earlier ones
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, group in small_groups(one_by_one(batch.column(1)), GROUP_CHARS):
                rows = [(keys[at + i], n + 1, *s) for i, each in enumerate(sample_group(group, keys[at : at + len(group)], known, samples))
                        for n, s in enumerate(each)]
                doc, n, ids, logp, inclusion = zip(*rows)
                ends = np.cumsum([0] + [len(i) for i in ids])
                flat = np.concatenate([np.asarray(i, dtype=np.int32) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(n, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                     pa.array(logp), pa.array(inclusion)], names=["doc_id", "sample", "ids", "log_prob", "log_inclusion"])

    return small_batches(docs.select("doc_id", "text")).mapInArrow(segment, OUTPUT)


def decode_segmentations(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with the ``text`` that their piece ``ids`` stand for; the inverse of sampling.

    Null and empty ``ids`` stand for the empty text. Ids that end within a character give a replacement character.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Pieces(model).text
        pieces = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(at, DECODED_ROWS)
                ids = batch.column("ids")
                first, end = ids.offsets[0].as_py(), ids.offsets[-1].as_py()  # a slice still refers to the values of the whole batch
                offsets = pc.subtract(ids.offsets.cast(pa.int64()), first)
                spelled = pa.LargeListArray.from_arrays(offsets, pieces.take(ids.values.slice(first, end - first)))
                data = pc.binary_join(spelled, pa.scalar(b"", pa.large_binary()))
                try:
                    text = data.cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([d.decode("utf-8", "replace") for d in data.to_pylist()], pa.string())
                text = pc.utf8_slice_codeunits(text, 1)  # without the leading space
                yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, "text"])
            release_memory()

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("text", StringType())]))
