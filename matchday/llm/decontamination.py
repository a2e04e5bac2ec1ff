"""Benchmark texts found in training documents by winnowing.

A window is a run of consecutive words of a benchmark item. Each window is known
by the least hash among its shorter word n-grams. Neighbouring windows mostly
share it, so few hashes are kept, yet a passage that a document shares with an
item keeps the same ones in both, wherever it stands. Documents are searched for
the kept hashes of all items; each hit is extended to the windows around it,
which are then compared with the items' windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.hash_filter import HashFilter, hash_filter
from matchday.llm.ngrams import WORD, Runs, find_runs, text_parts
from matchday.session import new_run_dir
from matchday.sources.tables import read_table

WINDOW_WORDS = 10
#: Words are made of digits, letters and everything beyond ASCII.
_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[48:58] = _CLASSES[97:123] = _CLASSES[128:] = WORD
_WINDOW = pa.struct([("size", pa.int32()), ("first", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def _least(runs: Runs, at: np.ndarray, size: int) -> np.ndarray:
    """The least n-gram hash of each window of ``size`` words; n-grams are half as long."""
    gram = (size + 1) // 2
    hashes = runs.fingerprint(np.arange(max(len(runs.starts) - gram + 1, 0)), gram)
    least = hashes[at]
    for k in range(1, size - gram + 1):
        np.minimum(least, hashes[at + k], out=least)
    return least


def _windows(runs: Runs, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Size, first word within its text and fingerprints of the windows at the given words."""
    first = np.concatenate(([0], np.cumsum(runs.counts)))
    place = at - first[runs.text_of[at]]
    return [np.full(len(at), size), place, *(runs.fingerprint(at, size, i).view(np.int64) for i in (0, 1))]


def _item_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All windows of every item; an item shorter than a window is one window itself."""
    for part in text_parts(batches):
        runs = find_runs(part["text"], _CLASSES)
        own = np.minimum(runs.counts, window)
        for size in np.unique(own[own > 0]).tolist():
            at = runs.places(size)
            at = at[own[runs.text_of[at]] == size]
            size_, _, a, b = _windows(runs, at, size)
            yield pa.RecordBatch.from_arrays(
                [part["item_id"].take(pa.array(runs.text_of[at])), pa.array(size_, pa.int32()),
                 pa.array(_least(runs, at, size).view(np.int64)), pa.array(a), pa.array(b)],
                names=["item_id", "size", "least", "a", "b"],
            )


def _suspects(part: pa.RecordBatch, sizes: list[int], kept: HashFilter) -> pa.RecordBatch:
    """Word count of every document, and its windows whose kept hash some item may have."""
    runs = find_runs(part["text"], _CLASSES)
    found = []
    for size in sizes:
        at = runs.places(size)
        least = _least(runs, at, size)
        new = np.append(True, least[1:] != least[:-1])[: len(least)]
        hit = kept.may_hold(least[new])[np.cumsum(new) - 1]
        found.append([runs.text_of[at[hit]], *_windows(runs, at[hit], size)])
    text, *columns = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(part.num_rows + 1)).astype(np.int32)
    windows = pa.StructArray.from_arrays(
        [pa.array(x[order], kind.type) for x, kind in zip(columns, _WINDOW, strict=True)], fields=list(_WINDOW)
    )
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(runs.counts), pa.ListArray.from_arrays(pa.array(cuts), windows)],
        names=["doc_id", "n_words", "windows"],
    )


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the windows of each document into spans that do not touch."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for windows in batch["windows"].to_pylist():
            at = np.array(sorted((w["first"], w["first"] + w["size"]) for w in windows))
            until = np.maximum.accumulate(at[:, 1])
            new = np.flatnonzero(np.append(True, at[1:, 0] > until[:-1]))
            ends = until[np.append(new[1:], len(at)) - 1]
            spans.append([{"start": a, "end": b} for a, b in zip(at[new, 0].tolist(), ends.tolist(), strict=True)])
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(spans, kind), batch["items"]], names=["row", "spans", "items"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are compared without regard to
    A-Z or a-z and to what stands between them. Every shared run of ``window``
    words is found; an item with fewer words counts where all of them occur.
    Returns one row per document: ``doc_id``, ``n_words``, ``spans`` (start and
    end in words) and ``items`` (ids as text, sorted). Null texts have no words,
    on either side. Rows that repeat a doc_id are judged one by one. Rows of one
    item_id are one item; an item without an id marks words but is not listed."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "decontamination")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        lambda batches: _item_windows(batches, window), "item_id string, size int, least long, a long, b long"
    )
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    sizes = sorted(row.size_ for row in items.select(F.col("size").alias("size_")).distinct().collect()) or [window]
    kept = spark.sparkContext.broadcast(hash_filter(items, "least"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            yield _suspects(part, sizes, kept.value)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        suspects, "doc_id long, n_words long, windows array<struct<size: int, first: long, a: long, b: long>>"
    )
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    known = items.groupBy("size", "a", "b").agg(F.collect_set("item_id").alias("items"))
    hits = found.select("row", F.inline("windows")).join(known, ["size", "a", "b"])
    each = hits.groupBy("row").agg(
        F.collect_list(F.struct("first", "size")).alias("windows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    spans = each.mapInArrow(_spans, "row long, spans array<struct<start: long, end: long>>, items array<string>")
    return found.select("row", "doc_id", "n_words").join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items")
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many of its items."""
    found = find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
