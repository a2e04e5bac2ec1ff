"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words of one document. A word goes when some
window over it also starts in a document with a smaller ``doc_id``. All windows
are judged on the texts as given.

1. Documents are dealt into shards of a few megabytes by ranges of ``doc_id``,
   so the order of shards is the order of documents.
2. Each shard sends the distinct hashes of its windows, packed by hash bucket;
   the bucket tells every shard which of them an earlier shard holds. A very
   common passage costs one entry per shard, however many documents have it.
3. Each shard confirms its recurring passages (runs of such windows), compiles
   them into Aho-Corasick automata and streams its documents through them to
   find every occurrence. Words are single characters there.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.words import Words, join_words, split_words, window_hashes
from matchday.sources.tables import read_table

WINDOW_WORDS = 13
SHARD_BYTES = 4_000_000  # text of a shard
BUCKET_BYTES = 8_000_000  # text whose windows one hash bucket compares
RANGES = 1000  # cut points taken from the distribution of doc_id
AUTOMATON_WORDS = 250_000


def _shard_of(docs: DataFrame, shards: int) -> Column:
    """Number the shards along ``doc_id``: between quantiles, and evenly in
    number between two of them when there are more shards than quantiles."""
    ranges = min(shards, RANGES)
    points = [i / ranges for i in range(ranges + 1)]
    cuts = docs.agg(F.percentile_approx("doc_id", points, 20 * RANGES)).first()[0] or [0, 1]
    cuts = sorted(set(cuts)) + [max(cuts) + 1]
    each = -(-shards // ranges)
    place = F.greatest(F.size(F.filter(F.lit(cuts[:-1]), lambda cut: cut <= F.col("doc_id"))), F.lit(1))
    low, high = F.element_at(F.lit(cuts), place), F.element_at(F.lit(cuts), place + 1)
    part = F.floor((F.col("doc_id") - low).cast("double") / (high - low) * each)
    inside = F.least(F.greatest(part, F.lit(0)), F.lit(each - 1))
    return F.coalesce((place * each + inside).cast("long"), F.lit((len(cuts) + 1) * each))


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte plane by byte plane, which compresses their high bytes."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64)


def _send_windows(table: pa.Table, size: int, buckets: int) -> pa.Table:
    """Distinct window hashes of one shard, by hash bucket."""
    words = split_words(pa.concat_arrays(table["text"].chunks))
    hashes = np.unique(window_hashes(words, size)[0])
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    packed = [_pack(x) for x in np.split(hashes[order], first[1:])] if len(found) else []
    shard = [table["shard"][0].as_py()] * len(found)
    return pa.table({"shard": pa.array(shard, pa.int64()), "bucket": found, "hashes": pa.array(packed, pa.binary())})


def _seen_before(table: pa.Table) -> pa.Table:
    """For each shard, the hashes of one bucket that an earlier shard also has."""
    table = table.sort_by("shard")
    lists = [_unpack(x) for x in table["hashes"].to_pylist()]
    shard = np.repeat(table["shard"].to_numpy(), [len(x) for x in lists])
    hashes = np.concatenate(lists)
    order = np.argsort(hashes, kind="stable")
    again = order[1:][hashes[order][1:] == hashes[order][:-1]]
    again.sort()
    found, first = np.unique(shard[again], return_index=True)
    packed = [_pack(x) for x in np.split(hashes[again], first[1:])] if len(found) else []
    return pa.table({"shard": found, "hashes": pa.array(packed, pa.binary())})


def _occurrences(words: Words, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where one of the given passages occurs: its first word, and
    the passage's number. Passages are given by their words in the texts."""
    inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    alphabet = np.unique(words.hashes[inside])
    code = np.searchsorted(alphabet, words.hashes)
    known = alphabet[np.minimum(code, len(alphabet) - 1)] == words.hashes
    code = np.where(known, code + 2, 1).astype(np.uint32)
    code[code >= 0xD800] += 0x800  # these code points are no characters
    code = np.insert(code, words.first[1:-1], 0)  # between two texts
    stream = code.astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    at = starts + words.text_of[starts]  # one more character for each text before
    for number, (low, size) in enumerate(zip(at.tolist(), sizes.tolist(), strict=True)):
        automaton.add_word(stream[low : low + size], number)
    automaton.make_automaton()
    hits = np.fromiter((x for hit in automaton.iter(stream) for x in hit), dtype=np.int64).reshape(-1, 2)
    place = np.delete(np.arange(len(code)), words.first[1:-1] + np.arange(len(words.counts) - 1))
    return np.searchsorted(place, hits[:, 0] - sizes[hits[:, 1]] + 1), hits[:, 1]


def _passages(at: np.ndarray, source: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that earlier documents hold: the first word,
    the number of windows and the latest of the documents they first stand in."""
    again = np.flatnonzero(source < owner)
    if not len(again):
        return again, again, again
    new = np.ones(len(again), dtype=bool)
    new[1:] = (at[again][1:] != at[again][:-1] + 1) | (owner[again][1:] != owner[again][:-1])
    # A very long run is cut, so that one automaton can hold each part.
    run = np.cumsum(new) - 1
    step = np.arange(len(again)) - np.flatnonzero(new)[run]
    begin = np.flatnonzero(step % AUTOMATON_WORDS == 0)
    return at[again][begin], np.diff(np.append(begin, len(again))), np.maximum.reduceat(source[again], begin)


def _remove(docs: pa.Table, earlier: pa.Table, size: int) -> pa.Table:
    docs = docs.sort_by("doc_id")
    ids = docs["doc_id"]
    words = split_words(pa.concat_arrays(docs["text"].chunks) if docs.num_rows else pa.array([], pa.string()))
    hashes, at = window_hashes(words, size)
    rank = np.unique(ids.fill_null(np.iinfo(np.int64).max).to_numpy(), return_inverse=True)[1]
    text_of = words.text_of
    owner = rank[text_of[at]]
    known = np.concatenate([_unpack(x) for x in earlier["hashes"].to_pylist()] or [np.zeros(0, dtype=np.uint64)])
    # The first document of each distinct window; -1 is one of an earlier shard.
    distinct, which = np.unique(hashes, return_inverse=True)
    source = np.full(len(distinct), len(rank))
    np.minimum.at(source, which, owner)
    source[np.isin(distinct, known)] = -1
    starts, windows, latest = _passages(at, source[which], owner)
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    sizes = windows + size - 1
    part = np.cumsum(sizes) // AUTOMATON_WORDS
    for some in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(part)) + 1) if len(starts) else []:
        place, passage = _occurrences(words, starts[some], sizes[some])
        gone = rank[text_of[place]] > latest[some][passage]
        np.add.at(edges, place[gone], 1)
        np.add.at(edges, place[gone] + sizes[some][passage[gone]], -1)
    removed = np.cumsum(edges)[:-1] > 0
    total = np.bincount(text_of[removed], minlength=docs.num_rows)
    return pa.table(
        {"doc_id": ids, "n_words": words.counts, "n_removed": total, "text": join_words(words, ~removed)}
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut from each document the words that repeat a passage of an earlier one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the remaining words joined by single spaces. A null or empty text has no
    words. A row without a doc_id comes after all others. Rows that share a
    doc_id are one document, so they take nothing from each other. Texts
    shorter than the window stay as they are."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(32, size // BUCKET_BYTES + 1)
    dealt = docs.select(_shard_of(docs, size // SHARD_BYTES + 1).alias("shard"), "doc_id", "text")

    def send(table: pa.Table) -> pa.Table:
        return _send_windows(table, window, buckets)

    def remove(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        return _remove(texts, earlier, window)

    windows = dealt.groupBy("shard").applyInArrow(send, "shard long, bucket long, hashes binary")
    earlier = windows.groupBy("bucket").applyInArrow(_seen_before, "shard long, hashes binary")
    return dealt.groupBy("shard").cogroup(earlier.groupBy("shard")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are cut."""
    cleaned = remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
