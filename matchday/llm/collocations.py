"""Frequent phrases whose words belong together, for each language.

Counting every phrase of two to five words by its text would shuffle many times
the corpus. Phrases are counted by fingerprint instead:

1. Words and word pairs are counted by hash. A longer phrase can only be
   frequent if all of its pairs are, so a bitmap of the frequent ones rules out
   many phrases before they are counted.
2. In a large corpus most common pairs are frequent, and most phrases made of
   them still are not. Triples are therefore counted in a fixed number of shared
   counters, which give a second bitmap for phrases of three words and more.
3. What remains is counted by 128-bit fingerprint, each with pointers to its
   first and last occurrence, in the order of the texts' hashes.
4. Only phrases that are frequent are read from the texts, at both pointers. If
   these differ, two phrases share a fingerprint, and the job fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.hash_filter import HashFilter, hash_filter
from matchday.llm.ngrams import BREAK, GAP, WORD, Runs, find_runs, text_parts
from matchday.llm.words import mix
from matchday.session import new_run_dir
from matchday.sources.tables import read_table

LEAST_COUNT = 100
LONGEST = 5
BEST = 2000
SHARES = 64  # parts of a language's phrases that are ranked apart first
UNKNOWN = "und"
_CLASSES = np.full(256, WORD, dtype=np.uint8)
_CLASSES[[32, 9]] = GAP
_CLASSES[[*b".,;:!?\n\v\f\r"]] = BREAK
_POINTER = "struct<text: long, start: long, bytes: long>"
HELD = 400_000  # counts that a task holds before it sends them on
COUNTERS = 1 << 24  # shared counters of triples, one byte each in every task
_BLOCK = 1 << 14  # counters that are added up together
_TALLY = np.dtype([("a", "i8"), ("b", "i8"), ("f", "i8"), ("text", "i8"), ("start", "i8"), ("bytes", "i8"), ("size", "i4"), ("lang", "i4")])


def _keys(runs: Runs, at: np.ndarray, size: int, salt: np.ndarray, which: int = 0) -> np.ndarray:
    """Fingerprints of the phrases that start at the given words, apart for each language."""
    return mix(runs.fingerprint(at, size, which) ^ salt[runs.text_of[at]])


def _salt(part: pa.RecordBatch) -> np.ndarray:
    return part["lang_hash"].to_numpy().view(np.uint64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words and word pairs of each part, with their counts."""
    for part in text_parts(batches):
        runs = find_runs(part["text"], _CLASSES)
        for size in (1, 2):
            keys, counts = np.unique(_keys(runs, runs.places(size), size, _salt(part)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "f"])


def _followed(at: np.ndarray, likely: np.ndarray, step: int) -> np.ndarray:
    """The places with a likely phrase so many words further on."""
    at = at[at + step < len(likely)]
    return at[likely[at + step]]


def _likely_pairs(runs: Runs, frequent: HashFilter, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the pairs that may be frequent, and of the triples made of two such pairs."""
    at = runs.places(2)
    at = at[frequent.may_hold(_keys(runs, at, 2, salt))]
    pair = np.zeros(len(runs.starts), dtype=bool)
    pair[at] = True
    return at, _followed(at, pair, 1)


def _likely(runs: Runs, frequent: HashFilter, triples: HashFilter, salt: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """First words of the phrases that may be frequent, by size. The phrase of no
    words stands at every word, so its count is the number of words."""
    everywhere = np.arange(len(runs.starts))
    yield 0, everywhere
    yield 1, everywhere[frequent.may_hold(_keys(runs, everywhere, 1, salt))]
    pairs, at = _likely_pairs(runs, frequent, salt)
    yield 2, pairs
    at = at[triples.may_hold(_keys(runs, at, 3, salt))]
    triple = np.zeros(len(everywhere), dtype=bool)
    triple[at] = True
    for size in range(3, longest + 1):
        yield size, at
        at = _followed(at, triple, size - 2)


def _count_triples(batches: Iterator[pa.RecordBatch], frequent: HashFilter, enough: int) -> Iterator[pa.RecordBatch]:
    """Blocks of counters that triples of frequent pairs share by hash; each stops at ``enough``."""
    counters = np.zeros(COUNTERS, dtype=np.uint8)
    for part in text_parts(batches):
        runs, salt = find_runs(part["text"], _CLASSES), _salt(part)
        keys = _keys(runs, _likely_pairs(runs, frequent, salt)[1], 3, salt)
        places, counts = np.unique(keys & np.uint64(COUNTERS - 1), return_counts=True)
        counters[places] = np.minimum(counters[places] + counts, enough)
    blocks = counters.reshape(-1, _BLOCK)
    for used in np.array_split(np.flatnonzero(blocks.any(axis=1)), 16):
        counts = pa.array([blocks[i].tobytes() for i in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), counts], names=["block", "counts"])


def _triple_filter(hashed: DataFrame, frequent: Broadcast, least: int) -> HashFilter:
    """A bitmap of the triples that may occur ``least`` times or more.

    Triples that share a counter can only add to it, so none that is frequent is
    lacking. The more triples share one, the more rare ones pass: the bitmap only
    saves work."""
    enough = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_triples(batches, frequent.value, enough)

    def add(block: pa.Table) -> pa.Table:
        total = np.zeros(_BLOCK, dtype=np.int64)
        for counts in block["counts"]:
            total += np.frombuffer(counts.as_py(), dtype=np.uint8)
        bits = np.packbits(total >= enough, bitorder="little").tobytes()
        return pa.table({"block": block["block"][:1], "bits": pa.array([bits])})

    bits = np.zeros((COUNTERS // _BLOCK, _BLOCK // 8), dtype=np.uint8)
    for row in hashed.mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, bits binary").collect():
        bits[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
    return HashFilter(bits.reshape(-1))


def _groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal fingerprints together, and where each of them begins in it."""
    order = np.argsort(a, kind="stable")
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    return order, np.flatnonzero(new)


def _merge(tallies: list[np.ndarray]) -> np.ndarray:
    """Add up the counts of equal fingerprints; one of their occurrences stays."""
    rows = np.concatenate(tallies)
    order, begin = _groups(rows["a"], rows["b"])
    merged = rows[order[begin]]
    if len(begin):
        merged["f"] = np.add.reduceat(rows["f"][order], begin)
    return merged


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent: HashFilter, triples: HashFilter, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that may be frequent, added up over as many texts as
    ``HELD`` of them allow, each with a pointer to one occurrence."""
    langs: dict[str, int] = {}

    def tally(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        runs, salt = find_runs(part["text"], _CLASSES), _salt(part)
        texts = part["text_hash"].to_numpy()
        lang = np.array([langs.setdefault(x, len(langs)) for x in part["lang"].to_pylist()], dtype=np.int32)
        for size, at in _likely(runs, frequent, triples, salt, longest):
            a, b = (_keys(runs, at, size, salt, i) for i in (0, 1)) if size else [salt[runs.text_of[at]]] * 2
            order, begin = _groups(a, b)
            rows, some = np.zeros(len(begin), dtype=_TALLY), order[begin]
            at, text = at[some], runs.text_of[at[some]]
            rows["a"], rows["b"], rows["f"] = a[some].view(np.int64), b[some].view(np.int64), np.diff(np.append(begin, len(order)))
            rows["text"], rows["start"] = texts[text], runs.starts[at] - runs.offsets[text]
            rows["bytes"] = runs.ends[at + max(size, 1) - 1] - runs.starts[at]
            rows["size"], rows["lang"] = size, lang[text]
            yield rows

    def send(rows: np.ndarray) -> pa.RecordBatch:
        pointer = pa.StructArray.from_arrays([pa.array(rows[x]) for x in ("text", "start", "bytes")], names=["text", "start", "bytes"])
        names = pa.array(list(langs), pa.string()).take(pa.array(rows["lang"]))
        return pa.RecordBatch.from_arrays(
            [names, *(pa.array(rows[x]) for x in ("size", "a", "b", "f")), pointer], names=["lang", "size", "a", "b", "f", "pointer"]
        )

    held = [np.zeros(0, dtype=_TALLY)]
    for part in text_parts(batches):
        for rows in tally(part):
            held.append(rows)
            if sum(map(len, held)) > HELD:
                held = [_merge(held)]
            if len(held[0]) > HELD * 3 // 4:
                yield send(held.pop(0))
                held.append(np.zeros(0, dtype=_TALLY))
    yield send(_merge(held))


def _read_phrase(pointer: str) -> Column:
    """The words at a pointer, in lower case and joined by one space."""
    part = F.substring(F.col("text").cast("binary"), F.col(f"{pointer}.start").cast("int") + 1, F.col(f"{pointer}.bytes").cast("int"))
    lower = F.translate(part.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(lower, "[ \t]+", " ")


def count_frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. Returns
    ``lang`` (``und`` for null), ``size`` in words, ``phrase`` and ``f``. A row of
    size 0, without a phrase, gives the number of words of each language. A
    phrase lies within one piece of text between punctuation marks or line
    ends. Null texts are empty; a language without words has no rows."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = docs.select("lang", "text", F.xxhash64("lang").alias("lang_hash"), F.xxhash64("text").alias("text_hash"))

    pairs = hashed.mapInArrow(_count_pairs, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
    pairs.where(F.col("f") >= least).select("key").write.parquet(f"{folder}/pairs")
    frequent = spark.sparkContext.broadcast(hash_filter(spark.read.parquet(f"{folder}/pairs"), "key"))
    triples = spark.sparkContext.broadcast(_triple_filter(hashed, frequent, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_phrases(batches, frequent.value, triples.value, longest)

    counted = hashed.mapInArrow(count, f"lang string, size int, a long, b long, f long, pointer {_POINTER}")
    counted.groupBy("lang", "size", "a", "b").agg(
        F.sum("f").alias("f"), F.min("pointer").alias("first"), F.max("pointer").alias("last")
    ).where((F.col("f") >= least) | (F.col("size") == 0)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    # The few texts that are pointed at, each once however many copies it has.
    counts.select(F.explode(F.array("first.text", "last.text")).alias("text_hash")).distinct().write.parquet(f"{folder}/texts")
    texts = hashed.select("text_hash", "text").join(spark.read.parquet(f"{folder}/texts"), "text_hash", "left_semi")
    texts = texts.dropDuplicates(["text_hash"])
    for end in ("first", "last"):
        counts = counts.join(texts, F.col(f"{end}.text") == F.col("text_hash")).withColumn(f"{end}_phrase", _read_phrase(end)).drop("text_hash", "text")
    clash = F.raise_error(F.concat(F.lit("phrases share a fingerprint: "), "first_phrase", F.lit(" / "), "last_phrase"))
    phrase = F.when(F.col("size") == 0, None).when(F.col("first_phrase") == F.col("last_phrase"), F.col("first_phrase")).otherwise(clash)
    return counts.select("lang", "size", phrase.alias("phrase"), "f")


def _inner_phrases(words: Column, size: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    lengths = F.filter(F.sequence(F.lit(1), size), lambda n: (n > 1) & (n < size))
    return F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.array_join(F.slice(words, start, n), " "))))


def score_phrases(counts: DataFrame, swallowed: int = 100, best: int = BEST) -> DataFrame:
    """Rank phrases by how much more often their parts meet than chance would have it.

    ``counts`` is what :func:`count_frequent_phrases` returns. With n words, a
    phrase that occurs a times and is cut into parts that occur l and r times
    scores 1000 a n / (l r), rounded down; the cut that scores least counts, of
    equal ones the first. A phrase goes when a longer one that contains it
    occurs at least ``swallowed`` % as often. Each language keeps its ``best``
    phrases: by score, then count, then phrase."""
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    known = counts.where("size > 0").select("lang", "phrase", "f")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    worst = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "n", "a")).alias("cut")
    )
    longer = phrases.where("size > 2").select("lang", "a", F.explode(_inner_phrases(F.col("words"), F.col("size"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = worst.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < swallowed * F.col("cut.a"))
    )
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    kept = kept.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
    # The best of each of many shares come together, never all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of every language whose words most belong together."""
    return score_phrases(count_frequent_phrases(read_table(spark, tables, "documents")))
