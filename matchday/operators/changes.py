"""Captured change feeds (insert/update/delete per key, ordered by lsn).

A redelivered change repeats its lsn and content (only the capture time
differs) and counts once. For each key the change with the greatest lsn
decides, whatever order changes arrive in; should one key carry two
different changes with the same lsn, the ordering continues over the
change time and values so that the result never depends on arrival. A
delete leaves a tombstone so that a late, older change cannot bring the
row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.incremental import days_of, rows_of_day
from matchday.operators.keyed import KeyedTable
from matchday.operators.ordering import DEFAULT_BLOCK, neighbour_in_key

DELETE = "d"


def distinct_changes(changes: DataFrame, content: list[str]) -> DataFrame:
    """One row per change: copies agree on every ``content`` column."""
    return changes.dropDuplicates(content)


def latest_per_key(changes: DataFrame, key: str, seq: str, cols: list[str]) -> DataFrame:
    """The change with the greatest ``seq`` per key, tombstones included.

    The winner is the greatest struct led by ``seq``; ``max`` combines
    map-side, so a key with very many changes is reduced before the shuffle.
    """
    winner = F.max(F.struct(*[F.col(c) for c in [seq, *cols, "op"]]))
    return changes.groupBy(key).agg(winner.alias("w")).select(key, "w.*")


def apply_changes(table: DataFrame | None, changes: DataFrame, key: str, seq: str,
                  cols: list[str]) -> DataFrame:
    """Merge a batch of changes into a table state that keeps tombstones.

    The state has ``key, seq, op, *cols``; replaying a batch leaves it
    unchanged because the same lsn wins again.
    """
    batch = changes.select(key, seq, "op", *cols).dropDuplicates()
    merged = batch if table is None else table.select(key, seq, "op", *cols).unionByName(batch)
    return latest_per_key(merged, key, seq, cols).select(key, seq, "op", *cols)


def apply_changes_by_day(changes: DataFrame, root: str, key: str, seq: str, arrival: str,
                         cols: list[str]) -> DataFrame | None:
    """Keep a table current at ``root``, one day of ``arrival`` per batch.

    Each batch is merged into the stored rows, tombstones included, of the
    buckets that hold its keys. A rerun skips days already applied and a
    stopped batch is merged again. Returns the latest state, or ``None`` when
    no change ever arrived.
    """
    table = KeyedTable(changes.sparkSession, root, key)
    for day in days_of(changes, arrival):
        batch = rows_of_day(changes, arrival, day)
        table.apply(str(day), batch, lambda stored, new: apply_changes(stored, new, key, seq, cols))
    return table.read()


def live_rows(state: DataFrame) -> DataFrame:
    """Rows of a change-applied state that are not deleted."""
    return state.where(F.col("op") != DELETE)


def history_from_changes(changes: DataFrame, key: str, seq: str, time_col: str,
                         check: list[str], block: int = DEFAULT_BLOCK) -> DataFrame:
    """Type 2 versions at change-time precision.

    Per key in ``seq`` order: a non-delete change opens a version when none
    is open or when a checked column differs (null-safe) from the open one;
    a delete closes the open version. Because a change that opens a version
    carries its values, the open version always holds the values of the
    latest non-delete change, so comparing with the previous change is
    enough. A version ends at the next opening or closing change.

    The previous and next changes of a key are found block by block of
    ``seq`` (see :mod:`matchday.operators.ordering`), so a key with a very
    large share of all changes is still spread over many tasks.
    """
    order = [seq, time_col, *check, "op"]
    block_of = F.floor(F.col(seq) / F.lit(block))
    with_prev = neighbour_in_key(changes, key, order, block_of, ["op", *check], "_prev_")
    prev_op = F.col("_prev_op")
    same = F.lit(True)
    for c in check:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    events = with_prev.where(
        F.when(
            F.col("op") == DELETE,
            # A delete is an event only when it closes an open version.
            prev_op.isNotNull() & (prev_op != DELETE),
        ).otherwise(prev_op.isNull() | (prev_op == DELETE) | ~same)
    ).select(key, seq, "op", time_col, *check)
    with_next = neighbour_in_key(events, key, order, block_of, [time_col], "_next_", after=True)
    return with_next.where(F.col("op") != DELETE).select(
        key, seq, *check, F.col(time_col).alias("valid_from"), F.col(f"_next_{time_col}").alias("valid_to")
    )
