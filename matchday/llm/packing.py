"""Packing tokenized documents into fixed-length training sequences.

Documents are cut at multiples of the sequence length. What is left of them is
a cutting-stock problem: how many pieces there are of each length is a small
histogram, however many documents there are, and the question is which
combinations of lengths (patterns) need the fewest sequences.

A linear program over patterns is solved by column generation: its dual prices
say what a piece of each length is worth, and a knapsack dynamic program finds
the pattern worth most. The solution is rounded down, the few pieces left over
are packed one sequence at a time, and the patterns are dealt to the documents
by their rank among pieces of equal length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.words import parts
from matchday.session import new_run_dir
from matchday.sources.tables import read_table

CAPACITY = 1024
END_TOKEN = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
GRAIN = 4  # tokens to which lengths are rounded up while patterns are sought
RANK_BUCKETS = 256
GAP = 0.002  # the linear program is left when this close to its bound
CACHED_PIECES = 500_000
# How the byte-level tokenizer splits text before it merges bytes: once for any
# text, and once for text of ASCII and Latin letters alone, which is faster.
SPLIT = (
    r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LATIN = re.compile(r"[\x00-\x7FÀ-ÖØ-öø-ɏ]*\Z")
LATIN_SPLIT = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^ \t-\rA-Za-zÀ-ÖØ-öø-ɏ0-9]+"
    r"|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)


class PieceTokenizer:
    """Byte-level tokenizer that remembers the ids of the words it has seen."""

    def __init__(self, model: str) -> None:
        tokenizer = Tokenizer.from_str(model)
        self.model = tokenizer.model
        # Tokens that the file adds to the vocabulary stand for their whole string, wherever a text holds it.
        tokens = tokenizer.get_added_tokens_decoder().items()
        self.added = {token.content: struct.pack("<I", number) for number, token in tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self.splitter = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        # The vocabulary writes each byte as a visible character: itself, or one from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [byte for byte in range(256) if byte not in visible]
        self.letters = {byte: 0x100 + i for i, byte in enumerate(hidden)}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        ids, end = [], 0
        for found in self.find_added.finditer(text):
            ids += [self._encode_plain(text[end : found.start()]), self.added[found[0]]]
            end = found.end()
        return b"".join([*ids, self._encode_plain(text[end:])])

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        pieces = (LATIN_SPLIT if LATIN.match(text) else self.splitter).findall(text)
        known = self.known
        if len(known) > CACHED_PIECES:
            known.clear()
        for piece in pieces:
            if piece not in known:
                tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
                known[piece] = struct.pack(f"<{len(tokens)}I", *(token.id for token in tokens))
        return b"".join(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> PieceTokenizer:
    """One for each Python worker, which runs many tasks."""
    return PieceTokenizer(model)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``capacity``.

    The ids of a text are followed by the end token. The strings of the file's
    added tokens, such as ``<|endoftext|>``, are one id each in a text. Returns
    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Null
    and empty texts give one piece that holds the end token alone. The
    tokenizer is read here and sent to the executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = struct.pack("<I", END_TOKEN), 4 * capacity

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)
        for batch in (part for whole in batches for part in parts(whole, "text")):
            doc_id, start, total, ids = [], [], [], []
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                tokens = tokenizer.encode(text or "") + end
                for low in range(0, len(tokens), step):
                    doc_id.append(key)
                    start.append(low // 4)
                    total.append(len(tokens) // 4)
                    ids.append(tokens[low : low + step])
            length = [len(x) // 4 for x in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (doc_id, start, length, total)] + [pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary")


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pieces of one sequence that are worth most (unbounded knapsack)."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for fill in range(1, capacity + 1):
        worth[fill] = worth[fill - 1]
        if upto[fill]:
            value = worth[fill - sizes[: upto[fill]]] + prices[: upto[fill]]
            best = int(value.argmax())
            if value[best] > worth[fill]:
                worth[fill], last[fill] = value[best], best
    pattern, fill = np.zeros(len(sizes)), capacity
    while fill > 0:
        if last[fill] < 0:
            fill -= 1
        else:
            pattern[last[fill]] += 1
            fill -= int(sizes[last[fill]])
    return float(worth[capacity]), pattern


def solve_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how often to use each, so that the
    demand is met exactly with few sequences of the given capacity."""
    sizes = np.array(sorted(demand), dtype=np.int64)
    need = np.array([demand[x] for x in sizes.tolist()], dtype=np.float64)
    repeat = capacity // sizes
    columns = np.diag(repeat).astype(np.float64)  # one row for each size, one column for each pattern
    inverse, price, amount = np.diag(1.0 / repeat), np.ones(len(sizes)), need / repeat
    while True:
        dual = price @ inverse
        if dual.min() < -1e-9:  # pieces of this size may be left over
            worth, column, cost = np.inf, -(np.arange(len(sizes)) == dual.argmin()).astype(np.float64), 0.0
        else:
            worth, column = _best_pattern(sizes, dual, capacity)
            cost = 1.0
            # The dual prices, scaled down to be feasible, bound the optimum from below.
            if worth <= 1 + 1e-9 or price @ amount <= (1 + GAP) * (need @ dual) / worth:
                break
        change = inverse @ column
        limit = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limit.argmin())
        amount = np.maximum(amount - limit[out] * change, 0)
        amount[out] = limit[out]
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
        columns[:, out], price[out] = column, cost
    times = np.where(price > 0, np.floor(amount + 1e-6), 0).astype(np.int64)
    whole = columns.astype(np.int64)
    left = need.astype(np.int64) - whole @ times
    while (left < 0).any():  # a size that the program leaves over: use fewer patterns that hold it
        row = int(left.argmin())
        used = int(np.where(whole[row] > 0, times, 0).argmax())
        fewer = min(int(times[used]), int(-(left[row] // whole[row, used])))
        times[used] -= fewer
        left += fewer * whole[:, used]
    found = [
        ({int(sizes[i]): int(whole[i, j]) for i in np.flatnonzero(whole[:, j])}, int(times[j]))
        for j in np.flatnonzero(times)
    ]
    return found + _fill_one_by_one({int(x): int(k) for x, k in zip(sizes, left, strict=True) if k}, capacity)


def _fill_one_by_one(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Pack the remaining pieces: the longest first, then the pieces that fill
    the rest of its sequence best (a subset-sum table kept as bits)."""
    found = []
    while left:
        pattern = {max(left): 1}
        room = capacity - max(left)
        left[max(left)] -= 1
        reach, steps = 1, []
        for length in sorted((x for x in left if left[x] and x <= room), reverse=True):
            for _ in range(min(left[length], room // length)):
                more = reach | (reach << length) & ((1 << room + 1) - 1)
                if more != reach:
                    steps.append((length, reach))
                    reach = more
            if reach >> room:
                break
        fill = reach.bit_length() - 1
        for length, before in reversed(steps):
            if not before >> fill & 1:
                pattern[length] = pattern.get(length, 0) + 1
                left[length] -= 1
                fill -= length
        left = {x: k for x, k in left.items() if k}
        found.append((pattern, 1))
    return found


def _slots(patterns: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For each size, which ranks go to which pattern, as one sorted table."""
    rows, taken, sequence = [], {}, 0
    for pattern, times in patterns:
        for size, each in pattern.items():
            rows.append((size, taken.get(size, 0), each, sequence))
            taken[size] = taken.get(size, 0) + each * times
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("size", "rank", "each", "sequence"), table.T, strict=True))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, grain: int = GRAIN) -> DataFrame:
    """Give every piece a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``, a
    multiple of ``grain``); its other columns are kept. It is read twice, so it
    should be a stored table. Lengths are rounded up to ``grain`` tokens while
    patterns are sought. Only piece counts by size and rank bucket, at most 256
    for each size, reach the driver. Pieces with equal doc_id and start each
    get a place of their own. No pieces give no rows."""
    names, sizes = pieces.columns, capacity // grain
    size = F.ceil(F.col("length") / grain).cast("long")
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)).cast("long")
    counts = np.zeros((sizes + 1, RANK_BUCKETS), dtype=np.int64)
    for row in pieces.groupBy(size.alias("size"), bucket.alias("bucket")).count().toLocalIterator():
        counts[row["size"], row["bucket"]] = row["count"]
    demand = {int(x): int(counts[x].sum()) for x in np.flatnonzero(counts.sum(axis=1))}
    slots = _slots(solve_patterns(demand, sizes) if demand else [])
    before = np.cumsum(counts, axis=1) - counts
    wide = int(counts.sum()) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition holds whole buckets, sorted, so ranks go on from batch to batch.
        current, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            size, bucket = batch.column("_size").to_numpy(), batch.column("_bucket").to_numpy()
            group = bucket * (sizes + 1) + size
            begin = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            runs = np.diff(np.append(begin, len(group)))
            local = np.arange(len(group)) - np.repeat(begin, runs)
            if group[0] == current:
                local[: runs[0]] += seen
            current, seen = group[-1], local[-1] + 1
            rank = before[size, bucket] + local
            # The last slot row of this size that starts at or before the rank.
            at = np.searchsorted(slots["size"] * wide + slots["rank"], size * wide + rank, side="right") - 1
            sequence = slots["sequence"][at] + (rank - slots["rank"][at]) // slots["each"][at]
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence)], names=[*names, "sequence_id"])

    dealt = pieces.withColumns({"_size": size, "_bucket": bucket}).repartition("_bucket")
    placed = dealt.sortWithinPartitions("_bucket", "_size", "doc_id", "start").mapInArrow(
        place, pieces.withColumn("sequence_id", F.lit(0).cast("long")).schema
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    ahead = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(ahead, F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize, cut and place documents; the ids themselves become a check sum.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` for each piece."""
    folder = new_run_dir(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer_file)
    pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens").write.parquet(folder)
    return pack_pieces(docs.sparkSession.read.parquet(folder))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document goes, with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
