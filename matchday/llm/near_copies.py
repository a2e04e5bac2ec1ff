"""Near-copy detection: MinHash with tensored banding, every link verified.

Two texts are linked when their sets of 5-word shingles have a Jaccard
similarity of at least the threshold. Candidates come from MinHash tables
whose keys are built by tensoring: two small collections of short MinHash
groups are computed, and each pair of one group from either collection is the
key of one table. Thirty-six tables of four values each so need twenty-four
MinHash values, where separate tables would need 144. A lower threshold takes
more tables, so that its links are found as surely.

The steps, all of them distributed:

1. One pass over the texts gives each document a fingerprint of its shingle
   set, its table keys and a small sketch. Documents with equal sets are one
   class from here on.
2. Each table bucket is cut into families of classes that the sketches call
   possibly similar. A class joins every leader within reach, so two classes
   that are linked always meet in one family, without comparing all pairs.
3. Inside a family the full shingle sets are compared exactly. Large families
   are dealt out as pairs of blocks. Only links that join something new leave
   a task, so a group of n copies gives fewer than n rows for each block pair.
4. Connected components of the links are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.words import mix, parts, split_words, window_hashes
from matchday.operators.graph import connected_components
from matchday.session import new_run_dir
from matchday.sources.tables import read_table

SHINGLE_WORDS = 5
GROUP_VALUES = 2  # MinHash values in a group
MISSED = 0.001  # chance at most that no table holds both texts of a pair exactly at the threshold
SKETCH_BINS = 64
BLOCK = 1024  # classes of a family compared in one task
SHARE = 128  # classes of small families that share a task

_SIGNATURE = (
    "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary"
)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within each text.

    Returns the hashes and the offsets of the texts in them. A text with fewer
    than five words has its whole word sequence as its only shingle; one
    without words has none. A-Z count as a-z."""
    words = split_words(texts, lower=True)
    hashes, at = window_hashes(words, SHINGLE_WORDS)
    owner = words.text_of[at]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            rows = words.first[short][:, None] + np.arange(n)
            factors = np.uint64(3) + np.arange(n, dtype=np.uint64) * np.uint64(2)
            hashes = np.append(hashes, mix((mix(words.hashes[rows] * factors)).sum(axis=1) + np.uint64(n)))
            owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def group_count(percent: int) -> int:
    """MinHash groups that each of the two collections needs for a threshold."""
    differ = 1 - (percent / 100) ** GROUP_VALUES  # chance that a group of two such texts differs
    return next(n for n in count(1) if 1 - (1 - differ**n) ** 2 <= MISSED)


def _signatures(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * groups * GROUP_VALUES + 1, dtype=np.uint64))
    for batch in (part for whole in batches for part in parts(whole, "text")):
        hashes, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        n, begin = len(sizes), offsets[:-1][full]
        set_a, set_b = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)
        keys = np.zeros((n, groups * groups), dtype=np.uint64)
        sketch = np.zeros((n, SKETCH_BINS), dtype=np.uint8)
        if len(full):
            set_a[full] = np.add.reduceat(mix(hashes + np.uint64(11)), begin)
            set_b[full] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), begin)
            least = np.stack([np.minimum.reduceat(mix(hashes ^ s), begin) for s in seeds])
            least = least.reshape(2, groups, GROUP_VALUES, len(full))
            group = least[:, :, 0] * np.uint64(5)
            for k in range(1, GROUP_VALUES):
                group = mix(group + least[:, :, k])
            table = np.arange(groups * groups, dtype=np.uint64).reshape(groups, groups, 1)
            pairs = mix(mix(group[0][:, None] + table) + group[1][None, :])
            keys[full] = pairs.reshape(groups * groups, -1).T
            # One permutation: the least hash of each bin, kept as one byte; 0 is an empty bin.
            scrambled = mix(hashes ^ np.uint64(0xABCDEF))
            owner = np.repeat(np.arange(n), sizes)
            cell = owner * SKETCH_BINS + (scrambled % np.uint64(SKETCH_BINS)).astype(np.int64)
            order = np.lexsort((scrambled, cell))
            cells, first = np.unique(cell[order], return_index=True)
            value = (scrambled[order][first] >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
            sketch.reshape(-1)[cells] = value.astype(np.uint8)
        lists = np.where(sizes > 0, groups * groups, 0)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes.astype(np.int64)),
                pa.array(set_a.view(np.int64)),
                pa.array(set_b.view(np.int64)),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(lists))).astype(np.int32)),
                    pa.array(keys[full].reshape(-1).view(np.int64)),
                ),
                pa.array([row.tobytes() for row in sketch], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
        )


def _apart(sketches: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Differing bins of each sketch against one, and the bins that either fills."""
    used = (sketches != 0) | (one != 0)
    return ((sketches != one) & used).sum(axis=1), used.sum(axis=1)


def _leaders(near: float, far: float):
    """Tie the classes of each bucket to leaders, reading rows sorted by key.

    A class within ``near`` of a leader needs no leader of its own; every class
    is tied to all leaders within ``far``. With ``far`` at least ``near`` plus
    the distance that a link allows, two linked classes share a leader. Both
    distances are widened by four standard errors of the sketch. A bucket that
    may go on in a neighbouring partition also hands over its leaders."""

    def within(distance: float, one: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        differ, used = _apart(sketches, one)
        return differ <= distance * used + 4 * np.sqrt(distance * (1 - distance) * used)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leaders, first_key = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            column = batch.column("sketch")
            sketches = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, SKETCH_BINS)
            cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            runs = np.flatnonzero(np.diff(cuts) > 1)  # a class alone in its bucket has no tie
            ties = []
            for run in np.union1d(runs, [0, len(cuts) - 2]):
                low, high = cuts[run], cuts[run + 1]
                if keys[low] != key:
                    if key is not None and key == first_key:
                        yield _handed_over(key, leaders)
                    first_key = keys[low] if first_key is None else first_key
                    key, leaders = keys[low], []
                rows = sketches[low:high]
                left = np.ones(high - low, dtype=bool)
                for leader, sketch in leaders:
                    ties += [(x, leader) for x in ids[low:high][within(far, sketch, rows)]]
                    left &= ~within(near, sketch, rows)
                while left.any():
                    one = int(left.argmax())
                    leaders.append((ids[low + one], rows[one]))
                    ties += [(x, ids[low + one]) for x in ids[low:high][within(far, rows[one], rows)]]
                    left &= ~within(near, rows[one], rows)
                    left[one] = False
            if ties:
                pairs = _stars(ties)
                none = pa.nulls(len(pairs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none.cast(pa.int64()), none.cast(pa.binary())],
                    names=["src", "dst", "key", "sketch"],
                )
        if key is not None:
            yield _handed_over(key, leaders)

    return lead


def _stars(ties: list[tuple[int, int]]) -> np.ndarray:
    """The same components with fewer ties: each member tied to the least one."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for a, b in ties:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return np.array([(x, top(x)) for x in list(above) if top(x) != x], dtype=np.int64).reshape(-1, 2)


def _handed_over(key: int, leaders: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    ids = pa.array([int(x) for x, _ in leaders], pa.int64())
    return pa.RecordBatch.from_arrays(
        [ids, ids, pa.array([int(key)] * len(leaders), pa.int64()), pa.array([x.tobytes() for _, x in leaders], pa.binary())],
        names=["src", "dst", "key", "sketch"],
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in parts(whole, "text")):
        hashes, offsets = shingle_sets(batch.column("text"))
        column = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
        yield batch.drop_columns(["text"]).append_column("shingles", column.cast(pa.list_(pa.int64())))


def _linked(left: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets that reach the similarity, one from ``left`` and one not
    (or any two, when all are left), reduced to those that join new sets."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, column = np.unique(hashes, return_inverse=True)
    shared = np.bincount(column) > 1
    keep = shared[column]
    owner, column = owner[keep], np.unique(column[keep], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        block = np.zeros((n, width), dtype=np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    together = sizes[:, None] + sizes[None, :] - common
    hit = 100 * common.astype(np.float64) >= percent * together.astype(np.float64)
    if not left.all():
        hit &= left[:, None] != left[None, :]
    root, found = np.arange(n), []
    for one in range(n):  # spread from each unseen set over what it reaches
        if root[one] != one or not hit[one].any():
            continue
        front, seen = np.array([one]), np.zeros(n, dtype=bool)
        seen[one] = True
        while len(front):
            at = front[0]
            front = front[1:]
            new = np.flatnonzero(hit[at] & ~seen)
            seen[new] = True
            root[new] = one
            found += [(at, x) for x in new]
            front = np.append(front, new)
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def _verify(percent: int):
    """Compare the sets of whole families, or of two blocks of a large one."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")])
        family, ids = table["family"].to_numpy(), table["id"].to_numpy()
        block, job = table["block"].to_numpy(), table["low"].to_numpy()
        lists = table["shingles"].combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = pa.concat_arrays(lists.chunks)
        values, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        out = []
        cuts = np.flatnonzero(np.concatenate(([True], family[1:] != family[:-1], [True])))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            left = block[a:b] == job[a:b]
            pairs = _linked(left, np.diff(offsets[a : b + 1]), values[offsets[a] : offsets[b]], percent)
            out.append(ids[a:b][pairs])
        links = np.concatenate(out) if out else np.zeros((0, 2), dtype=np.int64)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    return run


def near_copy_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are near copies of each other.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when 100 * intersection >= ``percent`` * union of
    their shingle sets, and grouped when a chain of links joins them. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of the group) and ``kept`` (whether the row is that one).
    Null, empty and all-space texts have no shingles and stay alone; so do
    rows without a doc_id, whose ``component_id`` is null. Rows that repeat a
    doc_id are joined with it. An empty table gives an empty result."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near_copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = group_count(percent)
    texts.mapInArrow(lambda batches: _signatures(batches, groups), _SIGNATURE).write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    same = ["n_shingles", "set_a", "set_b"]
    known = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    known.groupBy(*same).agg(F.min("doc_id").alias("id")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    first = known.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    buckets = first.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"), "sketch")
    ties = _bucket_ties(buckets, 1 - percent / 100, f"{folder}/ties")
    families = connected_components(ties).select(
        F.col("vertex").alias("id"), F.col("component").alias("family")
    )
    links = _verified_links(texts, families, percent, f"{folder}/families")
    linked = connected_components(links).select(F.col("vertex").alias("id"), "component")
    classes.join(linked, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id")
    ).write.parquet(f"{folder}/groups")
    named = spark.read.parquet(f"{folder}/groups")
    grouped = known.select("doc_id", *same).join(named, same).select("doc_id", "n_shingles", "component_id")
    alone = signatures.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return grouped.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _bucket_ties(buckets: DataFrame, apart: float, folder: str) -> DataFrame:
    """Ties between the classes of each table bucket that may be similar.

    Buckets are dealt out by range of key and id, so a bucket that holds a
    large share of all classes is spread over many tasks. Its leaders from all
    of them meet in a second, small round with wider reach."""
    schema = "src long, dst long, key long, sketch binary"
    width = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = buckets.repartitionByRange(width, "key", "id").sortWithinPartitions("key", "id")
    dealt.mapInArrow(_leaders(apart, 2 * apart), schema).write.parquet(folder)
    found = buckets.sparkSession.read.parquet(folder)
    open_ends = found.where("key IS NOT NULL").select("key", F.col("src").alias("id"), "sketch")
    across = open_ends.repartition("key").sortWithinPartitions("key", "id")
    across = across.mapInArrow(_leaders(3 * apart, 3 * apart), schema)
    return found.where("key IS NULL").union(across.where("key IS NULL")).select("src", "dst")


def _verified_links(texts: DataFrame, families: DataFrame, percent: int, folder: str) -> DataFrame:
    """Exact links between the classes of each family."""
    spark = texts.sparkSession
    families.write.parquet(folder)
    families = spark.read.parquet(folder)
    shares = families.count() // SHARE + 1
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    member = families.join(sizes, "family").select(
        "id", "family", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")
    )
    sets = (
        # The members grow with the corpus, so they are never broadcast.
        texts.join(member.hint("merge"), F.col("doc_id") == F.col("id"))
        .select("id", "family", "blocks", "text")
        .mapInArrow(_sets, "id long, family long, blocks int, shingles array<long>")
    )
    # Small families share a task by hash; a large one gets a task for each pair of its blocks.
    jobs = sets.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).select(
        "id", "family", "shingles", "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "blocks",
    ).select(
        "id", "family", "shingles", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.when(F.col("blocks") > 1, F.col("family"))
        .otherwise(F.pmod(F.xxhash64("family"), F.lit(shares))).alias("share"),
        (F.col("blocks") > 1).alias("large"),
    )
    return jobs.groupBy("large", "share", "low", "high").applyInArrow(_verify(percent), "src long, dst long")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy groups over all documents, at a similarity of 0.85."""
    return near_copy_groups(read_table(spark, tables, "documents"))
