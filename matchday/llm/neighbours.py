"""Nearest vectors by inner product, searched in forests of hash prefixes.

Rows are dealt into blocks, and each block is a forest of its own. A tree gives
every vector a long hash string, one bit for the side of each of its random
planes, and keeps the strings as one sorted array. A query descends to the
longest prefix that it shares in each tree, then all trees ascend together,
prefix by prefix, until enough vectors have been met. Those are scored exactly.

Every query visits every block, so work grows with queries times rows, at the
cost of a prefix search and a share of each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

NEIGHBOURS = 20
TREES = 96
BITS = 24
BLOCK_ROWS = 10_000
BLOCK_QUERIES = 20_000
# The ascent ends once the trees have met this share of the block together.
MEET = 0.5
SEED = 29


def _usable(column: str) -> Column:
    """Vectors with a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0)


def _strings(vectors: np.ndarray, tree: int) -> np.ndarray:
    planes = np.random.default_rng((SEED, tree)).standard_normal((vectors.shape[1], BITS))
    return ((vectors @ planes) > 0) @ (1 << np.arange(BITS - 1, -1, -1))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks])
    return values.astype(np.float64).reshape(len(column), -1)


def _candidates(rows: np.ndarray, queries: np.ndarray, meet: int):
    """For each query, a mask of the rows that its ascent meets."""
    # With one more component all rows are equally long, so angles rank as inner products do.
    squares = (rows**2).sum(axis=1)
    rows = np.column_stack((rows, np.sqrt(np.maximum(squares.max() - squares, 0))))
    queries = np.column_stack((queries, np.zeros(len(queries))))
    order, strings, asked = [], [], []
    for tree in range(TREES):
        string = _strings(rows, tree)
        order.append(np.argsort(string, kind="stable"))
        strings.append(string[order[-1]])
        asked.append(_strings(queries, tree))

    def ranges(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that share all but the last ``free`` bits with each query."""
        low = [np.searchsorted(s, (a >> free) << free) for s, a in zip(strings, asked, strict=True)]
        high = [np.searchsorted(s, ((a >> free) + 1) << free) for s, a in zip(strings, asked, strict=True)]
        return np.array(low), np.array(high)

    # The fewest free bits that meet enough rows: the ascent, by halving.
    few, many = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), BITS)
    while (few < many).any():
        middle = (few + many) // 2
        low, high = ranges(middle)
        enough = (high - low).sum(axis=0) >= meet
        few, many = np.where(enough, few, middle + 1), np.where(enough, middle, many)
    low, high = ranges(few)
    for query in range(len(queries)):
        met = np.zeros(len(rows), dtype=bool)
        for tree in range(TREES):
            met[order[tree][low[tree, query] : high[tree, query]]] = True
        yield met


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            meet = max(int(MEET * len(ids)), TREES * k)
            for at, met in enumerate(_candidates(vectors, wanted, meet)):
                some = np.flatnonzero(met & (ids != asked[at]))
                rough = vectors[some] @ wanted[at]
                if len(some) > k:  # with room for rounding, so that ties are all kept
                    least = np.partition(rough, len(some) - k)[len(some) - k]
                    some = some[rough >= least - 1e-9 * (1 + abs(least))]
                score = (vectors[some] * wanted[at]).sum(axis=1)
                best = np.lexsort((ids[some], -score))[:k]
                found.append(np.column_stack((np.full(len(best), asked[at]), ids[some][best], score[best].view(np.int64))))
        out = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
        return pa.table({"query_id": out[:, 0], "vec_id": out[:, 1], "score": np.ascontiguousarray(out[:, 2]).view(np.float64)})

    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision; ties go to the smaller vec_id, and a query never finds its own
    id. Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do rows without an id. Vectors of different
    lengths never meet. No rows or no queries give no result."""

    def ready(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>").alias("vector")
        return df.where(_usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), vector, F.size("embedding").alias("width")
        )

    rows, queries = ready(rows), ready(queries)
    blocks, shares = rows.count() // BLOCK_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    rows = rows.withColumns({"block": mine, "share": F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))})
    queries = queries.withColumns({"share": share.cast("int"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})
    key = ["width", "block", "share"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
