"""Previous and next row per key, without sending a whole key to one task.

A window partitioned by the key alone puts every row of a hot key into one
task. Here rows are windowed within (key, block) instead, where the block
groups a numeric ordering column into ranges; the first (or last) row of a
block then takes its neighbour from a per-block summary of the key's
adjacent non-empty block. A task handles at most one block of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Default width of an ordering block, in units of the block column.
DEFAULT_BLOCK = 1 << 20


def neighbour_in_key(df: DataFrame, key: str, order: list[str], block_of: Column,
                     cols: list[str], prefix: str, after: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each column ``c``: its value in the previous row
    of the same key in ``order`` (the next row when ``after``), null when
    there is none. ``order`` must be a total order within a key, led by the
    column that ``block_of`` derives the block from."""
    block = "_nbr_block"
    staged = df.withColumn(block, block_of)
    sort = [F.col(c).desc() if after else F.col(c) for c in order]
    w = Window.partitionBy(key, block).orderBy(*sort)
    edge = F.struct(*[F.col(c) for c in cols])
    out = staged.withColumn("_nbr_edge", F.row_number().over(w) == 1)
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.min_by(edge, rank) if after else F.max_by(edge, rank)
    summary = staged.groupBy(key, block).agg(pick.alias("_nbr_end"))
    wb = Window.partitionBy(key).orderBy(F.col(block).desc() if after else F.col(block))
    carry = summary.select(key, block, F.lag("_nbr_end").over(wb).alias("_nbr_carry"))
    out = out.join(carry, [key, block], "left")
    for c in cols:
        out = out.withColumn(
            prefix + c, F.when(F.col("_nbr_edge"), F.col("_nbr_carry")[c]).otherwise(F.col(prefix + c))
        )
    return out.drop(block, "_nbr_edge", "_nbr_carry")
