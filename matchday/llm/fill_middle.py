"""Documents rearranged for fill-in-the-middle training.

A document is cut at two of its units, each a word with the white space before
it, into prefix, middle and suffix. The cuts are found on 64-bit words of eight
bytes of UTF-8: arithmetic marks every byte that ends a unit, the marks of each
64-bit word are counted, a search in the running count finds the 64-bit word of
a wanted unit, and the byte inside it is selected from the marks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.words import parts, text_bytes
from matchday.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
_LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)


def _spaces(x: np.ndarray) -> np.ndarray:
    """Set the top bit of each byte that is a space or one of 9 to 13."""
    low = x & _LOW7
    is_32 = ~((low ^ np.uint64(32) * _ONES) + _LOW7)
    # Adding 128 - k to seven bits carries into the top bit from k on.
    from_9, from_14 = low + np.uint64(128 - 9) * _ONES, low + np.uint64(128 - 14) * _ONES
    return (is_32 | (from_9 & ~from_14)) & ~x & _TOPS


class Marks:
    """Marked bytes of a buffer, as top bits of 64-bit words, with rank and select."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Marked bytes before each place."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        inside = np.append(self.marks, np.uint64(0))[word] & ((np.uint64(1) << (np.uint64(8) * byte)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Place of each marked byte by its number, from 1."""
        word = np.searchsorted(self.before, number) - 1
        left = (number - self.before[word]).astype(np.uint64)
        # Byte i of the product counts the marks up to byte i; those below ``left`` lie before the place.
        upto = (self.marks[word] >> np.uint64(7)) * _ONES
        reached = ((upto | _TOPS) - left * _ONES) & _TOPS
        return 8 * word + 8 - np.bitwise_count(reached)


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks on the last byte of every unit and on the bytes that continue a character."""
    words = np.zeros(len(data) // 8 + 1, dtype=np.uint64)
    words.view(np.uint8)[: len(data)] = data
    spaces = _spaces(words)
    following = (spaces >> np.uint64(8)) | np.append(spaces[1:] << np.uint64(56), np.uint64(0))
    ends = ~spaces & following & _TOPS
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1  # a text's last byte ends its last unit
    ends.view(np.uint8)[last] = 128
    # Nothing past the last text is marked.
    ends.view(np.uint8)[len(data) :] = 0
    return Marks(ends), Marks(words & ~(words << np.uint64(1)) & _TOPS)


def _rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch["text"])
    ends, inner = _unit_ends(data, offsets)
    before = ends.rank(offsets)
    n = np.diff(before)
    picks = np.sort([batch[x].to_numpy() % (n + 1) for x in ("h1", "h2")], axis=0)
    low, high = offsets[:-1], offsets[1:]
    cuts = [low.copy(), low.copy()]
    for cut, pick in zip(cuts, picks, strict=True):
        some = pick > 0
        cut[some] = ends.select((before[:-1] + pick)[some]) + 1
    first, second = cuts
    chars = [b - a - (inner.rank(b) - inner.rank(a)) for a, b in ((low, first), (first, second))]
    forms, whole, out = batch["form"].to_pylist(), memoryview(data), []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for form, a, b, c, d in zip(forms, low.tolist(), first.tolist(), second.tolist(), high.tolist(), strict=True):
        if form == "plain":
            out.append(whole[a:d])
        elif form == "psm":
            out.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
        else:
            out.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(n), batch["form"], *(pa.array(x, mask=plain) for x in chars),
         pa.array([bytes(x) for x in out], pa.binary()).cast(pa.string())],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` % of the documents, ``suffix_first`` % of those with the suffix first.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Cuts and
    form follow from the seed and the doc_id alone, so reruns agree; rows that
    share a doc_id, or have none, share their random numbers. Returns one row
    per input row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. Form ``psm`` is prefix,
    suffix, middle and ``spm`` is suffix, prefix, middle, each behind its
    marker. Texts that are null, empty or hold a marker stay ``plain``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), marked.alias("marked"), digest.alias("digest"))
    numbers = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    form = F.when((F.col("text") == "") | F.col("marked") | (F.col("h3") % 100 >= percent), "plain").when(
        F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "marked", *numbers).select("doc_id", "text", "h1", "h2", form.alias("form"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                yield _rearrange(part)

    return rows.mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text as it was, from a rearranged text and its form alone."""
    tail = F.substring(F.col(output), len(PREFIX) + 1, 2**31 - 1)
    head = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(F.substring_index(tail, SUFFIX, 1), middle, F.substring_index(head, SUFFIX, -1))
    spm = F.concat(F.substring_index(head, PREFIX, -1), middle, F.substring_index(tail, PREFIX, 1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rearrange every document, with check sums of the result and of the text restored from it."""
    rows = fill_in_middle(read_table(spark, tables, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
