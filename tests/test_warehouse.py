"""Erasure of posts, price averages and the check of the players copy on built rows."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from matchday.plans import listings, players, warehouse
from matchday.sources.tables import TABLE_SCHEMAS
from tests.helpers import write_tables

RUN_1, RUN_2 = dt.datetime(2026, 3, 2, 2), dt.datetime(2026, 3, 3, 2)


def _message(offset: int, post: str, *names: str) -> tuple:
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    quoted = [f'"{name}"' for name in names]
    return ("tweets", 0, offset, at, f'"{post}"', f'"{post}"', f'"text-of-{post}"', '"2026-03-01T00:00:00Z"', quoted)


def test_erased_posts_are_in_no_file(spark, scratch_dir, monkeypatch):
    rows = [
        _message(0, "1", "Ana  Lopez", "Bo"),
        _message(1, "1", "Bo"),  # the same post, published again without the name
        _message(2, "2", "Bo"),
        _message(3, "3", "ANA LOPEZ"),
        _message(4, "4"),
    ]
    tables = write_tables(spark, scratch_dir, {"tweet_records": (rows, TABLE_SCHEMAS["tweet_records"])})
    job = f"{scratch_dir}/job"
    monkeypatch.setattr(warehouse, "new_run_dir", lambda spark, name: job)
    report = {r.table_name: (r.removed, r.kept) for r in warehouse.erase_athlete_posts(spark, tables, "ana lopez").collect()}
    assert report == {"archive": (3, 2), "landing": (3, 2), "fact": (4, 1)}
    left = warehouse.read_archive(spark, f"{job}/archive")
    assert sorted(r.id for r in left.collect()) == ['"2"', '"4"']
    assert warehouse.posts_naming(left, "Ana Lopez").count() == 0
    folders = {path.removeprefix(f"{job}/").split("/")[0] for path in glob.glob(f"{job}/**/part-*", recursive=True)}
    assert folders == {"archive", "land_tweets_kept", "fact_kept"}
    assert [path.rpartition("=")[2][0] for path in glob.glob(f"{job}/archive/files=*")] == ["r"]  # no batch is left


def test_average_ticket_price_needs_count_and_price(spark, scratch_dir):
    def listing(run, key, event, tickets, price):
        return (run, key, 1, event, 1, tickets, price, None, None)

    rows = [
        listing(RUN_1, 1, 7, 2, Decimal("10.00")),
        listing(RUN_1, 1, 7, 2, Decimal("10.00")),  # a repeated row
        listing(RUN_1, 2, 7, 1, Decimal("40.00")),
        listing(RUN_1, 3, 7, 5, None),
        listing(RUN_1, 4, None, 0, Decimal("9.00")),
        listing(RUN_2, 1, 7, 1, Decimal("30.00")),
    ]
    tables = write_tables(spark, scratch_dir, {
        "listing_states": (rows, TABLE_SCHEMAS["listing_states"]),
        "ticket_events": ([(7, "final", 1, 99)], TABLE_SCHEMAS["ticket_events"]),
        "sample_lines": ([("category_pipe.txt", 1, "1|Sports|MLB|Baseball"), ("venue_pipe.txt", 1, "1|Park|Austin|TX|0")],
                         TABLE_SCHEMAS["sample_lines"]),
    })
    found = {(r.run_ts, r.catname): tuple(r)[3:] for r in listings.ticket_market_by_run(spark, tables).collect()}
    assert found == {
        (RUN_1, "MLB"): (None, 3, 8, 20.0, None),
        (RUN_1, None): (None, 1, 0, None, None),
        (RUN_2, "MLB"): (None, 1, 1, 30.0, 20.0),
    }


def test_players_copy_follows_the_greatest_lsn_not_the_latest_change(spark, scratch_dir):
    def change(lsn, op, at, key, name):
        at = at.replace(tzinfo=dt.timezone.utc)
        return (lsn, op, at, at, key, name, 1 if name else None)

    changes = [
        change(5, "c", RUN_1, 1, "new"),
        change(4, "u", RUN_2, 1, "old"),  # committed earlier, stamped later
        change(6, "c", RUN_1, 2, "gone"),
        change(7, "d", RUN_2, 2, None),
    ]
    states = [(RUN_1, 1, "new", 1), (RUN_2, 1, "new", 2), (RUN_1, 3, None, None)]
    tables = write_tables(spark, scratch_dir, {
        "player_changes": (changes, TABLE_SCHEMAS["player_changes"]),
        "player_states": (states, TABLE_SCHEMAS["player_states"]),
    })
    assert sorted(map(tuple, players.reconcile_players(spark, tables).collect())) == [
        (RUN_1, 2, "extra", []), (RUN_1, 3, "missing", []), (RUN_2, 1, "differs", ["team_id"]),
    ]
