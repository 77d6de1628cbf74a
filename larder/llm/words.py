"""Hashing the words of whole text columns with numpy, one Arrow batch at a time.

Texts are handled as UTF-8 bytes.  A word's hash depends on its bytes alone, and the hash
of a word sequence on its words alone, so equal sequences in different documents always
have equal hashes.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at once; a single longer text is still handled whole.
SLICE_BYTES = 1_000_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each adds to a word's hash."""

    in_word: np.ndarray
    values: np.ndarray


def alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    """Words are the longest runs of bytes outside ``separators``; A-Z may count as a-z."""
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    values = np.random.default_rng(20240305).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return Alphabet(in_word, values)


WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values under which close inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, whatever its position."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values)), out=total[1:])
    back = _power(pow(base, -1, 2**64), len(values) + 1)
    return (total[ends] - total[starts]) * back[starts]


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    byte_start: np.ndarray
    byte_end: np.ndarray

    def doc_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sequence_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed hash of the words from each start up to (not including) each end."""
        length = (ends - starts).astype(np.uint64)
        return mix(_span_hashes(self.hashes, starts, ends, _WORD_BASE) + length)

    def gram_starts(self, k: int) -> np.ndarray:
        """Positions at which ``k`` consecutive words of one text start."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(len(self.hashes)) + k <= last)


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, last row, bytes, byte offsets.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def hash_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """Find and hash all words of the texts that ``offsets`` cut out of ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters.in_word[data]
    start = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    both = edges[inside[edges] & inside[edges + 1]]
    start[both] = True
    end[both] = True
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    hashes = _span_hashes(letters.values[data], starts, ends, _BYTE_BASE) if len(starts) else np.zeros(0, np.uint64)
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)
