"""Word n-grams of many texts at once, fingerprinted by prefix polynomials.

Which bytes make words, part them or end a run of words is told by a table of
256 classes, so the work is done on the UTF-8 bytes of an Arrow string column.
The sum of the first i values times powers of an odd base gives the fingerprint
of any stretch by one subtraction and one product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa

from matchday.llm.words import mix, parts, text_bytes

GAP, WORD, BREAK = 0, 1, 2
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that each has an inverse modulo 2**64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))  # what each byte counts for


def _size(length: int) -> int:
    return max(1 << 19, 1 << length.bit_length())


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size`` of a base modulo 2**64, made once for the few sizes in use."""
    out = np.full(size + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    """Sums of the first values, each times its power of the base."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.multiply(values, _powers(base, _size(len(values)))[: len(values)], out=sums[1:])
    return np.cumsum(sums, out=sums)


def _stretches(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial fingerprint of the values between each start and end."""
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), _size(len(sums) - 1))[starts]


@dataclass
class Runs:
    """Words of consecutive texts, in order, and the runs that n-grams stay within."""

    data: np.ndarray  # bytes of all texts, A-Z folded to a-z
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    counts: np.ndarray  # words in each text
    text_of: np.ndarray  # text that each word belongs to
    run_of: np.ndarray  # run that each word belongs to; runs end with texts and at breaks
    hashes: np.ndarray  # 64-bit fingerprint of each word
    offsets: np.ndarray  # first byte of each text, and the end of the last
    _sums: dict[int, np.ndarray] = field(default_factory=dict)

    def places(self, size: int) -> np.ndarray:
        """First word of every n-gram of ``size`` words."""
        last = max(len(self.starts) - size + 1, 0)
        return np.flatnonzero(self.run_of[:last] == self.run_of[size - 1 :][:last])

    def fingerprint(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """64-bit fingerprint of the n-grams that start at the given words.

        ``which`` is 0 or 1: the two together tell n-grams apart by 128 bits."""
        if which not in self._sums:
            self._sums[which] = _prefix_sums(mix(self.hashes + np.uint64(which)), _BASES[which])
        return mix(_stretches(self._sums[which], at, at + size, _BASES[which]) + np.uint64(size))


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into rows with about half a megabyte of ``text`` each: the arrays
    that :func:`find_runs` makes are many times as large as the text."""
    for part in (part for batch in batches for part in parts(batch, "text")):
        step = -(-part.num_rows // 8)
        yield from (part.slice(low, step) for low in range(0, part.num_rows, step))


def find_runs(texts: pa.Array, classes: np.ndarray) -> Runs:
    """Find and fingerprint the words of every text; null is empty.

    ``classes`` gives for each byte, after A-Z are folded to a-z, whether it is
    part of a word, a gap between words or a break that no n-gram crosses."""
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    kind = classes[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind == WORD
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a text's end closes its last word
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    cuts = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(cuts))
    run_of = np.searchsorted(np.flatnonzero(kind == BREAK), starts) + text_of
    sums = _prefix_sums(_VALUES[data], _BASES[0])
    hashes = mix(_stretches(sums, starts, ends, _BASES[0]) + (ends - starts).astype(np.uint64))
    return Runs(data, starts, ends, np.diff(cuts), text_of, run_of, hashes, offsets)
