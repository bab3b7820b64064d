"""Token ids as compressed files with direct access to single documents.

A token file is a Parquet table of blocks. A block holds consecutive documents in ascending
``doc_id`` order: each document's ids are one zstandard frame, compressed on its own with a
dictionary that all blocks share, and ``ends`` is the offset of each frame's end. A reader that
wants one document prunes blocks by ``first_id`` and ``last_id`` and decompresses one frame.

Definitions for odd input: null and empty texts hold the end id alone; rows with a null ``doc_id``
come first; rows that repeat a ``doc_id`` are separate documents, in no stated order among
themselves. Other input columns are ignored.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.words import one_by_one, remembered, small_groups
from tessera.session import cut_lineage, small_batches

END_ID = 0
DICTIONARY_DOCS, DICTIONARY_BYTES = 2000, 1 << 16
BLOCK_BYTES = 1 << 20
CACHED_WORDS = 200_000  # about 40 MB in each Python worker
JOINED_WORDS = 500  # new words encoded as one text
GROUP_CHARS = 1 << 22  # texts encoded together; words repeated among them are looked up once

BLOCKS = ("file_no int, block_no int, first_id long, last_id long, doc_ids array<long>, n_tokens array<int>, "
          "ends array<long>, dictionary_hash string, frames binary")

# Kinds of bytes. Only between certain kinds is it sure, without looking further, that the tokenizer starts a new word.
WORD, MARK, SPACE, BREAK, OTHER = range(5)
_KINDS = np.full(128, OTHER, dtype=np.uint8)
_KINDS[[*map(ord, string.ascii_letters + string.digits)]] = WORD
_KINDS[[*map(ord, string.punctuation)]] = MARK
_KINDS[[*map(ord, " \t\n\v\f\r")]] = [SPACE, *[BREAK] * 5]


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words seen before."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spaced = np.array([t.startswith("Ġ") for t in tokens])  # byte-level vocabularies write a space so
        self.kinds = np.append(_KINDS, np.full(128, OTHER, dtype=np.uint8))
        added, parts = self.tokenizer.get_added_tokens_decoder().values(), json.loads(tokenizer_json)
        whole = {c for t in added for c in t.content if not c.isalpha() and c.isascii()}  # added tokens are found before words are parted
        self.kinds[[ord(c) for c in whole]] = OTHER
        by = parts.get("pre_tokenizer") or {}
        if (parts.get("normalizer") or by.get("type") != "ByteLevel" or by.get("add_prefix_space") or not by.get("use_regex", True)
                or any(t.lstrip or t.rstrip or t.single_word for t in added)):
            self.kinds[:] = OTHER  # words start by other rules: texts are encoded whole

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _starts(self, data: np.ndarray) -> np.ndarray:
        """Where words surely start.

        Marks and white space end a word, and marks end before letters unless an apostrophe may start a
        contraction. Of white space before a word, the last character stands apart from the others; a space
        belongs to the word.
        """
        kind = self.kinds[data]
        solid, blank = kind <= MARK, (kind == SPACE) | (kind == BREAK)
        starts = np.zeros(len(data), dtype=bool)
        starts[1:] = solid[:-1] & (kind[1:] != kind[:-1]) & (blank[1:] | solid[1:] & (data[:-1] != ord("'")))
        starts[1:] |= (kind[:-1] == BREAK) & solid[1:]
        starts[:-1] |= blank[:-1] & solid[1:]
        return starts

    def _learn(self, new: list[str]) -> None:
        plain, rest = [], []
        for word in new:
            (plain if word.rfind(" ") == 0 and not word[-1].isspace() else rest).append(word)
        for at in range(0, len(plain), JOINED_WORDS * 100):
            some = [plain[i : i + JOINED_WORDS] for i in range(at, min(at + JOINED_WORDS * 100, len(plain)), JOINED_WORDS)]
            for words, ids in zip(some, self._ids(["".join(words) for words in some])):
                starts = np.flatnonzero(self.spaced[ids]) * 4  # a word has one space, at its start
                data = ids.tobytes()
                self.known.update(zip(words, (data[i:j] for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(data)]))))
        self.known.update(zip(rest, (ids.tobytes() for ids in self._ids(rest))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [(text or "").encode() for text in texts]
        data = np.frombuffer(b"".join(part + b"\n" for part in parts), dtype=np.uint8)  # the line ends are left out again
        ends = np.cumsum([len(part) + 1 for part in parts]) - 1
        begins = np.append(0, ends[:-1] + 1)
        starts = self._starts(data)
        starts[begins] = starts[ends] = True
        bounds = np.append(np.flatnonzero(starts), len(data))
        coded = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        words = coded.dictionary.to_pylist()

        if len(self.known) > CACHED_WORDS:  # the words met first are the frequent ones
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        self._learn([word for word in words if word not in self.known])
        spelled = pa.array([self.known[word] for word in words], pa.large_binary()).take(coded.indices)
        offsets, ids = np.frombuffer(spelled.buffers()[1], dtype=np.int64), memoryview(spelled.buffers()[2])
        first, last = (offsets[np.searchsorted(bounds, at)].tolist() for at in (begins, ends))
        return [bytes(ids[i:j]) for i, j in zip(first, last)]


def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only hold more memory
    return WordEncoder(tokenizer_json)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[tuple[list, list[bytes]]]:
    encoder = remembered(_encoder, tokenizer_json)  # later tasks know the words of earlier ones
    end = np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for at, texts in small_groups(one_by_one(batch.column(1)), GROUP_CHARS):
            yield keys[at : at + len(texts)], [ids + end for ids in encoder.encode(texts)]


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A zstandard dictionary from the id arrays of up to 2000 documents; empty if they are too few."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in _encoded(batches, tokenizer_json):
            yield pa.RecordBatch.from_arrays([pa.array([i[:16384] for i in ids], pa.binary())], names=["ids"])

    drawn = docs.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(DICTIONARY_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").limit(DICTIONARY_DOCS)
    samples = [r.ids for r in sample.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode every document, add the end id, and write token files and their dictionary under ``path``."""
    data = train_dictionary(small_batches(docs), tokenizer_json)
    name = f"{zlib.crc32(data):08x}"

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(data))
        for doc_ids, ids in _encoded(batches, tokenizer_json):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int32()),
                 pa.array([packer.compress(i) for i in ids], pa.binary())], names=["doc_id", "n_tokens", "frame"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file_no, block_no, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            doc_ids, tokens, frames = map(list, zip(*rows))
            row = [file_no, block_no, doc_ids[0], doc_ids[-1], doc_ids, tokens,
                   np.cumsum([len(f) for f in frames]).tolist(), name, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        names = [c.split()[0] for c in BLOCKS.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.string(), pa.binary()]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield close()
                    block_no, rows, size = block_no + 1, [], 0
        if rows:
            yield close()

    frames = cut_lineage(docs.select("doc_id", "text").mapInArrow(compress, "doc_id long, n_tokens int, frame binary"))
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(block, BLOCKS).write.parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(name, bytearray(data))], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, bytes]]:
    stored = {r.hash: bytes(r.dictionary) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks"), stored


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, by the block range and the offset index; null if it is not there."""
    blocks, stored = _open(spark, path)
    held = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    at = F.array_position("doc_ids", doc_id).cast("int")
    begin = F.when(at > 1, F.get("ends", at - 2)).otherwise(0)
    row = held.where(at > 0).select("dictionary_hash", F.substring("frames", begin.cast("int") + 1, (F.get("ends", at - 1) - begin).cast("int"))
                                    .alias("frame")).first()
    if row is None:
        return None
    unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(stored[row.dictionary_hash]))
    return np.frombuffer(unpacker.decompress(bytes(row.frame)), dtype="<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, from its stored ids.

    ``start`` counts the ids of all documents before it. Only one row per file is summed in order.
    """
    blocks, stored = _open(spark, path)
    blocks = small_batches(blocks)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpackers = {h: zstandard.ZstdDecompressor(dict_data=_dictionary(d)) for h, d in stored.items()}
        for batch in batches:
            for before, doc_ids, ends, name, frames in (tuple(c[i].as_py() for c in batch.columns) for i in range(batch.num_rows)):
                ids = [unpackers[name].decompress(frames[a:b]) for a, b in zip([0, *ends], ends)]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([zlib.crc32(i) for i in ids], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    sizes = blocks.select("file_no", "block_no", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    ahead = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = sizes.groupBy("file_no").agg(F.sum("n").alias("n"))
    files = files.select("file_no", ahead(Window.orderBy("file_no")).alias("file_start"))
    starts = sizes.withColumn("block_start", ahead(Window.partitionBy("file_no").orderBy("block_no"))).join(files, "file_no")
    placed = blocks.join(starts.select("file_no", "block_no", (F.col("file_start") + F.col("block_start")).alias("before")),
                         ["file_no", "block_no"])
    return placed.select("before", "doc_ids", "ends", "dictionary_hash", "frames").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
