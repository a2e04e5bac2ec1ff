"""Mixing sources to target weights with a low-discrepancy schedule.

A mix is a sequence of slots of equal size in words. The van der Corput point
of a slot's number falls into one source's part of the cumulated weights, which
interleaves the sources evenly at every length of the mix. The rank of a slot
among those of its source follows from the same arithmetic, so any task can
work out its own slots. Each source's documents are laid end to end in a
shuffled order and cut into blocks of the slot size; the slot of rank k takes
block k, and a source that gives more than it has starts over once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.session import new_run_dir
from matchday.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)  # dealt to the sources in turn
SHARE = 1.5  # size of the mix against all documents
MOST = 2.0  # passes over one source at most
SLOT_WORDS = 256
SEED = 17
BITS = 48  # of a van der Corput point


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words that the mix takes from each source.

    Sources in code point order, null last, weigh 3, 1, 2 and so on. What a
    source cannot give within two passes is shared among the others by weight."""
    order = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(order)}
    targets: dict[str | None, float] = {}
    budget, free = SHARE * sum(sizes.values()), list(order)
    while free:
        unit = budget / sum(weight[name] for name in free)
        full = [name for name in free if weight[name] * unit > MOST * sizes[name]]
        if not full:
            targets |= {name: weight[name] * unit for name in free}
            break
        for name in full:
            targets[name] = MOST * sizes[name]
            budget -= targets[name]
        free = [name for name in free if name not in targets]
    return targets


def _points_below(slots: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many slots before each have a point below ``limit`` / 2^BITS."""
    total = np.where(limit >= 1 << BITS, slots, 0)
    rest = np.zeros_like(slots)  # the leading digits of the limit, as the last digits of a slot
    for digit in range(BITS):
        one = (limit >> (BITS - 1 - digit)) & 1
        total += np.where(one == 1, (slots + (1 << digit + 1) - 1 - rest) >> (digit + 1), 0)
        rest += one << digit
    return total


def _points(slots: np.ndarray) -> np.ndarray:
    """Van der Corput points times 2^BITS: the slot's binary digits reversed."""
    out = np.zeros_like(slots)
    for digit in range(BITS):
        out |= ((slots >> digit) & 1) << (BITS - 1 - digit)
    return out


def _schedule(spark: SparkSession, targets: list[float]) -> DataFrame:
    """``slot``, ``place`` (of the source) and ``block`` of the whole mix."""
    need = np.ceil(np.array(targets) / SLOT_WORDS).astype(np.int64)
    slots = int(need.sum())
    edges = np.concatenate(([0.0], np.cumsum(targets))) / max(sum(targets), 1.0)
    edges = np.round(edges * (1 << BITS)).astype(np.int64)
    edges[-1] = 1 << BITS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("id").to_numpy()
            place = np.searchsorted(edges, _points(slot), side="right") - 1
            block = _points_below(slot, edges[place + 1]) - _points_below(slot, edges[place])
            keep = block < need[place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (slot, place, block)], names=["slot", "place", "block"]
            )

    end = np.full(len(need), slots)
    got = _points_below(end, edges[1:]) - _points_below(end, edges[:-1])
    # Even schedules miss a source's share by a few slots; those close the mix.
    late = [(place, block) for place in range(len(need)) for block in range(int(got[place]), int(need[place]))]
    closing = spark.createDataFrame(
        [(slots + i, *x) for i, x in enumerate(late)], "slot long, place long, block long"
    )
    return spark.range(slots).mapInArrow(fill, "slot long, place long, block long").union(closing)


def _laid_out(docs: DataFrame) -> DataFrame:
    """Where each document starts in its source's shuffled order, in words."""
    order = F.xxhash64("doc_id", F.lit(SEED))
    rows = docs.withColumns({"order": order, "part": F.shiftrightunsigned(order, 54)})
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("base")
    )
    inside = Window.partitionBy("source", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(base, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .select("doc_id", "source", "size", (F.col("base") + F.col("before")).alias("start"))
    )


def mix_schedule(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it draws on.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. The mix has one row for each part of a document in a slot:
    ``slot``, ``place`` and ``start`` (which name the document's row), ``doc_id``,
    ``word`` (first word taken) and ``words``. The documents come with ``size``
    in words, ``source_size`` and ``target``. Only one row per source, the list
    that carries the weights, reaches the driver. Null and empty texts have no
    words and are never taken. Rows that repeat a doc_id count separately.
    Equal input gives an equal mix."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sizes = {row["source"]: row["words"] for row in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes)
    sources = spark.createDataFrame(
        [(name, place, sizes[name], float(target)) for place, (name, target) in enumerate(targets.items())],
        "_source string, place long, source_size long, target double",
    )
    laid = _laid_out(sized).join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    laid.write.parquet(f"{folder}/laid")
    laid = spark.read.parquet(f"{folder}/laid")

    passes = laid.where("size > 0").withColumn("from", F.explode(F.array("start", F.col("start") + F.col("source_size"))))
    end = F.least(F.col("from") + F.col("size"), F.round("target").cast("long"))
    taken = passes.withColumn("to", end).where("to > from")
    cut = taken.withColumn("block", F.explode(F.expr(f"sequence(from div {SLOT_WORDS}, (to - 1) div {SLOT_WORDS})")))
    low = F.greatest("from", F.col("block") * SLOT_WORDS)
    high = F.least("to", (F.col("block") + 1) * SLOT_WORDS)
    blocks = cut.select(
        "place", "block", "start", "doc_id", (low - F.col("from")).alias("word"), (high - low).alias("words")
    )
    return _schedule(spark, list(targets.values())).join(blocks, ["place", "block"]), laid


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes from each document: ``doc_id``, ``size``,
    ``source_size``, ``target`` (of its source) and ``taken``, all in words."""
    mix, laid = mix_schedule(docs)
    taken = mix.groupBy("place", "start").agg(F.sum("words").alias("taken")).withColumn("filled", F.lit(True))
    return laid.withColumn("filled", F.col("size") > 0).join(taken, ["place", "start", "filled"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixed_sizes(read_table(spark, tables, "documents"))
