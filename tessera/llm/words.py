"""Vectorised word and shingle hashes of a batch of texts.

A word is a run of characters without spaces or punctuation, compared in lower case. In scripts
written without spaces, such as Chinese, Japanese and Thai, each character is a word. Words are
hashed with differences of one running polynomial sum over the bytes of many texts, so the cost
is a few array operations per byte and no Python object per word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa

SEPARATORS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))
# Texts of ASCII and Latin letters up to U+017F, in UTF-8, have no other separators; most texts pass this quick test.
PLAIN = bytes([*range(128), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5])
_BREAKS = "".join(re.escape(chr(i)) for i in range(128, 1 << 16) if unicodedata.category(chr(i))[0] in "PZ") + "\x85\u200b"
_UNSPACED = [chr(i) for low, high in ((0x0E01, 0x0EDF), (0x1000, 0x109F), (0x1780, 0x17DD), (0x1950, 0x19DF), (0x1A20, 0x1AAD))
             for i in range(low, high + 1)]  # Thai, Lao, Burmese, Khmer, Tai
_LETTERS = "".join(c for c in _UNSPACED if unicodedata.category(c)[0] == "L") + (
    "\u2e80-\u2fdf\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3105-\u312f\u31a0-\u31bf\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")  # Chinese and Japanese
_MARKS = "".join(c for c in _UNSPACED if unicodedata.category(c)[0] == "M") + "\u3099\u309a"
_APART = re.compile(f"[{_BREAKS}]+|([{_LETTERS}][{_MARKS}]*)")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.RandomState(11).randint(1, 1 << 62, 256).astype(np.uint64) | np.uint64(1)
SHINGLE_STEPS = np.random.RandomState(12).randint(1, 1 << 62, 64).astype(np.uint64) | np.uint64(1)

_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    key = "inverse" if inverse else "base"
    have = _powers.get(key)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), INVERSE if inverse else BASE, dtype=np.uint64)
        steps[0] = 1
        have = _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """The polynomial sum of the bytes before each position."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans ``[start, end)``, given running sums; equal bytes hash equally."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def _encoded(text: str | None) -> bytes:
    """A text in lower case and UTF-8, with ASCII spaces wherever other characters part words."""
    lower = (text or "").lower()
    data = lower.encode("utf-8", "replace")
    return _APART.sub(r" \1 ", lower).encode("utf-8", "replace") if data.translate(None, PLAIN) else data


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the bounds of each text in that array."""
    parts = [_encoded(t) for t in texts]
    data = np.frombuffer(b" ".join(parts).translate(SEPARATORS) + b" ", dtype=np.uint8)
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[0] = False
    np.not_equal(data, 32, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([0] + [len(p) + 1 for p in parts])
    return span_hashes(running_sums(data), starts, ends), np.searchsorted(starts, limits)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + n] * SHINGLE_STEPS[k]
    return mix(total)


def one_by_one(column: pa.Array) -> Iterator:
    """The values of a column, made only when asked for, so that a batch of texts is not held twice."""
    return (value.as_py() for value in column)


def small_groups(texts: Iterable[str | None], size: int = 1 << 17) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a list of texts into runs of about ``size`` characters, with each run's first index.

    After each run Arrow's freed memory goes back to the system, where other workers need it.
    """
    start, run, total = 0, [], 0
    for i, t in enumerate(texts):
        run.append(t)
        total += len(t or "")
        if total >= size:
            yield start, run
            start, run, total = i + 1, [], 0
            release_memory()
    if run:
        yield start, run
        release_memory()


@lru_cache(maxsize=1)
def remembered(make: Callable[[Any], Any], source: Any) -> Any:
    """``make(source)``, kept by a Python worker for its later tasks.

    A worker serves the tasks of all operators in turn, so only the last thing asked for is kept, and
    operators that need memory of their own drop it with ``forget``.
    """
    return make(source)


def forget() -> None:
    """Drop what this Python worker remembers of other operators' tasks."""
    remembered.cache_clear()


def release_memory() -> None:
    """Return what Arrow's memory pool has freed to the system."""
    pa.default_memory_pool().release_unused()
