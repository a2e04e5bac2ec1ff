"""Words of many texts at once: positions and hashes computed in numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
These bytes never occur inside a multi-byte UTF-8 character, so the work can
be done on the bytes of an Arrow string column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 4_000_000


@dataclass
class Words:
    """Words of consecutive texts, in order."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    counts: np.ndarray  # words in each text
    hashes: np.ndarray  # 64-bit hash of each word

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def first(self) -> np.ndarray:
        """Index of the first word of each text, and the total at the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with a few megabytes of text each, so
    that the arrays made from them stay small; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + _BATCH_BYTES, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z to a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    # A text's end closes its last word, and its start opens a new one.
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.zeros(0, dtype=np.uint64)
    if len(starts):
        lengths = ends - starts
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
        chars = data[inside].astype(np.uint64) + np.uint64(1)
        begin = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(len(chars)) - np.repeat(begin, lengths)
        hashes = mix(np.add.reduceat(chars * powers[place], begin) + lengths.astype(np.uint64))
    return Words(data, starts, ends, counts, hashes)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words of one text.

    Returns the hashes and the index of each window's first word."""
    total = len(words.hashes)
    if total < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = np.zeros(total - size + 1, dtype=np.uint64)
    factor = _BASE
    for k in range(size):
        out += words.hashes[k : total - size + 1 + k] * factor
        factor = np.uint64(int(factor) * int(_BASE) & 0xFFFFFFFFFFFFFFFF)
    text = words.text_of
    at = np.flatnonzero(text[: total - size + 1] == text[size - 1 :])
    return mix(out[at] + np.uint64(size)), at


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Texts made of the kept words, with one space between them."""
    kept = np.flatnonzero(keep)
    lengths = words.ends[kept] - words.starts[kept] + 1
    begin = np.concatenate(([0], np.cumsum(lengths)))
    source = np.arange(begin[-1]) + np.repeat(words.starts[kept] - begin[:-1], lengths)
    data = words.data[np.minimum(source, max(len(words.data) - 1, 0))] if len(kept) else np.zeros(0, dtype=np.uint8)
    data[begin[1:] - 1] = 32
    per_text = np.bincount(words.text_of[kept], minlength=len(words.counts))
    # The space after a text's last word goes.
    last = np.cumsum(per_text)[per_text > 0]
    data = np.delete(data, begin[last] - 1)
    offsets = begin[np.concatenate(([0], np.cumsum(per_text)))]
    offsets = offsets - np.concatenate(([0], np.cumsum(per_text > 0)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), buffers).cast(pa.string())
