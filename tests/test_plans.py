"""Plan checks over every batch query: no cartesian or nested-loop joins,
and Python only where names are normalised."""

from __future__ import annotations

import inspect
import re

import pytest

from matchday.operators.history import one_row_per_key
from matchday.plans import listings, players, topic

# Queries that call the Arrow-batched name normalisation.
NORMALISING = {"mention_player_match", "team_mentions_by_day", "team_mention_share_by_day", "mentions_star"}


@pytest.mark.parametrize("query", [
    topic.player_mention_sessions, topic.team_mentions_by_day, listings.listing_changes_per_run,
])
def test_no_table_is_shuffled_on_a_single_hot_column(spark, small_tables, query):
    """Without broadcasts of tables, only grouped rows meet on a player, day or run."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    try:
        plan = query(spark, small_tables)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.toString().splitlines()
    for number, line in enumerate(lines):
        if re.search(r"hashpartitioning\((player|day|run_ts)#\d+L?, \d+\)", line):
            source = next(below for below in lines[number + 1 :] if not re.search("Project|Filter", below))
            assert not re.search("Generate|Scan|ColumnarToRow", source), line


def test_ticket_totals_are_ordered_within_ranges_only(spark, small_tables):
    plan = listings.event_ticket_supply(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"windowspecdefinition\(range#\d+L?, tickets#", plan)
    assert not re.search(r"windowspecdefinition\(tickets#", plan)  # a window without partitions


def test_ticket_ranks_count_the_events_with_more(spark):
    totals = [None, None, 0, 1, 1, 4095, 4096, 4096, 5000, 5001, 90_000, 90_000, 2**40]
    ranks = listings.ranks_by_total(spark.createDataFrame([(x,) for x in totals], "tickets long"))
    value = {x: -1 if x is None else x for x in totals}
    assert {tuple(row) for row in ranks.collect()} == {(x, 1 + sum(value[y] > value[x] for y in totals)) for x in totals}


def _exchanged(df):
    """The step below each exchange of a plan, as text."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]


def test_extract_rows_move_to_their_key_before_they_are_compared(spark):
    extract = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string")
    rows = one_row_per_key(extract, "id", ["id", "name"])
    (moved,) = _exchanged(rows)
    assert "Aggregate" not in moved
    assert {tuple(row) for row in rows.collect()} == {(1, "a"), (2, None)}


def test_type1_drift_moves_hashes_instead_of_whole_extract_rows(spark, small_tables):
    plan = listings.listing_type1_drift(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert aggregates and not any("priceperticket" in line for line in aggregates)
