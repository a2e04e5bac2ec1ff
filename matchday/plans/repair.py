"""Source extracts that arrive after later ones."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators.history import run_times
from matchday.plans.common import table
from matchday.plans.listings import build_listing_warehouse
from matchday.plans.players import build_player_warehouse
from matchday.session import new_run_dir


def _changed_versions(open_before: DataFrame | None, before: DataFrame, after: DataFrame,
                      name: str, key: str, computed: Collection[str] = ()) -> DataFrame:
    """Versions that only one of two states of a table has, or that differ between them.

    ``before`` and ``after`` are the rows that each state's runs from the late one on
    wrote; all others are the same in both. A run that changes a key writes the open
    version it finds, so a version of ``open_before``, the open ones before those runs,
    that only one state wrote is unchanged in the other. ``computed`` columns follow
    from the others and are not compared."""
    columns = [c for c in after.columns if c not in (key, "dbt_valid_from", *computed)]

    def packed(state: DataFrame, side: str) -> DataFrame:
        return state.select(F.col(key).alias("id"), F.col("dbt_valid_from").alias("valid_from"), F.struct(*columns).alias(side))

    both = packed(before, "old").join(packed(after, "new"), ["id", "valid_from"], "full")
    if open_before is not None:
        both = both.join(packed(open_before, "kept"), ["id", "valid_from"], "left").withColumns(
            {side: F.coalesce(side, "kept") for side in ("old", "new")}
        )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = both.where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(F.lit(name).alias("table_name"), "id", "valid_from", change.alias("change"))


def _shared_runs(late: str | None, runs: list[str]) -> int:
    """How many of the stored runs come before the late one and so stay as they are."""
    return sum(late is None or run < late for run in runs)


def _late_run(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """The source's next-to-last extract, which stands for the one that comes late."""
    runs = run_times(table(spark, tables_dir, name))
    return runs[-2] if len(runs) > 1 else None


def late_extract_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version that a late extract adds, removes or changes.

    Histories and dimensions of players and listings are built at ``root`` (by
    default a new folder) without the next-to-last extract of their source.
    Then it arrives: the runs from it on are done again on the history before
    it, which leaves the tables as if it had come in time.
    """
    root = root or new_run_dir(spark, "late_extract_repair")
    late = _late_run(spark, tables_dir, "player_states")
    players = build_player_warehouse(spark, tables_dir, f"{root}/players", without=late)
    shared = _shared_runs(late, players.runs)
    # Files of the state before stay as they are, so it can be read after the repair.
    open_before = [players.history.open_versions(shared) if shared else None, None]  # the dimension only grows
    before = [players.history.history(shared), players.dim(spark, shared)]
    players = build_player_warehouse(spark, tables_dir, f"{root}/players")
    after = [players.history.history(shared), players.dim(spark, shared)]

    late = _late_run(spark, tables_dir, "listing_states")
    listings = build_listing_warehouse(spark, tables_dir, f"{root}/listings", without=late)
    shared = _shared_runs(late, listings.runs)
    open_before += [store.open_versions(shared) if shared else None for store in (listings.history, listings.dim)]
    before += [listings.history.history(shared), listings.dimension(shared)]
    listings = build_listing_warehouse(spark, tables_dir, f"{root}/listings")
    after += [listings.history.history(shared), listings.dimension(shared)]

    names = ["player_history_snapshot", "dim_players", "listing_history_snapshot", "dim_listing"]
    keys = ["id", "player_id", "listid", "listid"]
    computed = [players.history.spec.computed, (), listings.history.spec.computed, listings.dim.spec.computed]
    first, *others = (_changed_versions(*x) for x in zip(open_before, before, after, names, keys, computed, strict=True))
    for other in others:
        first = first.unionByName(other)
    return first
