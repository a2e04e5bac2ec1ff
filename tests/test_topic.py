"""Topic reports: sketches within their bounds, exact brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from matchday.functions import normalize_written
from matchday.functions.names import normalize_text
from matchday.operators.mentions import conform_schema
from matchday.plans import listings, topic
from matchday.sources.tables import TABLE_SCHEMAS
from tests.helpers import write_tables

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, ts timestamp, key string, id string, tweet string, "
    "created_at string, players array<string>"
)


def test_approximate_reach_within_bounds(spark, tables):
    exact = {(r.day, r.player): r.posts for r in topic.daily_player_reach(spark, tables).collect()}
    approx = {(r.day, r.player): r.posts_estimate for r in topic.approx_daily_player_reach(spark, tables).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_within_bounds(spark, tables):
    totals = {r.player: r.mentions for r in topic.mention_totals(spark, tables).collect()}
    n = sum(totals.values())
    got = {r.player: r.mentions_estimate for r in topic.approx_top_players(spark, tables).collect()}
    assert {p for p, m in totals.items() if m >= 0.01 * n} <= set(got)
    assert not {p for p in got if totals[p] < 0.005 * n}
    assert all(abs(got[p] - totals[p]) <= 0.005 * n for p in got)


def _rank_ok(values: list[float], q: float, got: float, slack: float) -> bool:
    values = sorted(values)
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    target = q * len(values)
    return got in values and lo - slack <= target <= hi + slack


def test_lag_percentiles_within_rank_bounds(spark, tables):
    lags = topic._lagged(spark, tables).select(F.to_date("ts").alias("day"), "lag_seconds").toPandas()
    for r in topic.delivery_lag_quantiles(spark, tables).collect():
        day = lags[lags.day == r.day].lag_seconds.dropna().tolist()
        assert r.messages == (lags.day == r.day).sum()
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(day, q, got, 0.01 * len(day))


def test_price_percentiles_within_rank_bounds(spark, tables):
    live = listings.latest_extract(spark, tables).select("sellerid", F.col("priceperticket").cast("double").alias("p")).toPandas()
    for r in listings.listing_price_quantiles(spark, tables).collect():
        prices = live[live.sellerid == r.sellerid].p.dropna().tolist()
        assert r.priced == len(prices)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            if not prices:
                assert got is None
            else:
                assert _rank_ok(prices, q, got, max(1, 0.01 * len(prices)))


def test_co_mention_groups_match_union_find(spark, tables):
    edges = [(r.player_a, r.player_b) for r in topic.player_co_mentions(spark, tables).collect() if r.posts >= 3]
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    expected = {v: (min(members), len(members)) for members in groups.values() for v in members}
    got = {r.player: (r.group_id, r.group_size) for r in topic.co_mention_groups(spark, tables).collect()}
    assert got == expected


def test_offset_gaps_across_blocks(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    offsets = [0, 1, 2, 5, 6, 7, 9, 15, 16, 16, 30]
    rows = [("tweets", 0, o, t, '"1"', '"1"', '"x"', '"2026-03-01T00:00:00Z"', []) for o in offsets]
    rows += [("tweets", 1, o, t, '"1"', '"1"', '"x"', '"2026-03-01T00:00:00Z"', []) for o in (3, 4)]
    tables_dir = write_tables(spark, scratch_dir, {"tweet_records": (rows, RECORD_SCHEMA)})
    expected = {(0, 3, 4, 2), (0, 8, 8, 1), (0, 10, 14, 5), (0, 17, 29, 13)}
    for block in (4, 1 << 20):
        got = {(r.partition, r.gap_start, r.gap_end, r.missing)
               for r in topic.offset_gaps(spark, tables_dir, block=block).collect()}
        assert got == expected


def test_conform_schema_fails_on_missing_field(spark):
    df = spark.createDataFrame([("1", "a")], "id string, tweet string")
    assert conform_schema(df, [("id", "string"), ("text", "string")], {"text": "tweet"}).columns == ["id", "text"]
    try:
        conform_schema(df, [("id", "string"), ("players", "array<string>")])
        raise AssertionError("a missing reader field must fail")
    except ValueError:
        pass


def test_sample_is_a_stable_one_percent_subset(spark, tables):
    population = listings.latest_extract(spark, tables)
    n = population.count()
    first = listings.sample_listings(spark, tables)
    rows = first.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert first.subtract(population.select(*first.columns)).count() == 0
    assert sorted(map(tuple, listings.sample_listings(spark, tables).collect())) == sorted(map(tuple, rows))
    assert len({r.listid for r in rows}) == len(rows)


def test_trending_counts_quiet_hours_as_zero(spark, scratch_dir):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    offset = 0
    for hours, n in ((0, 2), (30, 6), (31, 7)):
        for i in range(n):
            rows.append(("tweets", 0, offset, base + dt.timedelta(hours=hours, seconds=i), '"1"', f'"{offset}"',
                         '"x"', '"2026-03-01T00:00:00Z"', ['"Ada Stone"']))
            offset += 1
    tables_dir = write_tables(spark, scratch_dir, {"tweet_records": (rows, RECORD_SCHEMA)})
    got = {(r.hour_start.hour, r.mentions, r.baseline) for r in topic.trending_players(spark, tables_dir).collect()}
    assert got == {(6, 6, 0.0), (7, 7, 0.25)}


def test_change_history_is_the_same_for_any_block_width(spark, tables):
    from matchday.operators.changes import distinct_changes, history_from_changes
    from matchday.plans.players import CHANGE_CONTENT

    feed = distinct_changes(spark.read.parquet(f"{tables}/player_changes.parquet"), CHANGE_CONTENT)
    results = [
        sorted(map(tuple, history_from_changes(feed, "id", "lsn", "changed_at", ["name", "team_id"], block=b).collect()),
               key=repr)
        for b in (7, 1000, 1 << 30)
    ]
    assert results[0] == results[1] == results[2]


def test_co_mention_groups_on_a_long_chain(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up players: a chain p0-p1-...-p9 (each link in three posts), a
    # separate pair, and a link seen in only two posts that must not join.
    links = [(f"p{i}", f"p{i + 1}") for i in range(9)] + [("x1", "x2")]
    rows, offset = [], 0
    for a, b in links:
        for _ in range(3):
            rows.append(("tweets", 0, offset, t, f'"{offset}"', f'"{offset}"', '"x"', '"2026-03-01T00:00:00Z"',
                         [f'"{b}"', f'"{a}"']))
            offset += 1
    for _ in range(2):
        rows.append(("tweets", 0, offset, t, f'"{offset}"', f'"{offset}"', '"x"', '"2026-03-01T00:00:00Z"',
                     ['"p9"', '"x1"']))
        offset += 1
    tables_dir = write_tables(spark, scratch_dir, {"tweet_records": (rows, RECORD_SCHEMA)})
    got = {r.player: (r.group_id, r.group_size) for r in topic.co_mention_groups(spark, tables_dir).collect()}
    expected = {f"p{i}": ("p0", 10) for i in range(10)}
    expected.update({"x1": ("x1", 2), "x2": ("x1", 2)})
    assert got == expected


def test_a_gap_of_fifteen_minutes_starts_a_session(spark, scratch_dir):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    gaps = [dt.timedelta(0), dt.timedelta(minutes=15, microseconds=-1), dt.timedelta(minutes=15)]
    times = [at + sum(gaps[: i + 1], dt.timedelta(0)) for i in range(3)]
    rows = [("tweets", 0, i, t, '"1"', f'"{i}"', '"t"', '"2026-03-01T00:00:00Z"', ['"A"']) for i, t in enumerate(times)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{scratch_dir}/tweet_records.parquet")
    found = topic.player_mention_sessions(spark, scratch_dir).orderBy("session_start")
    seconds = [(r.mentions, r.length) for r in found.selectExpr("mentions", "timestampdiff(MICROSECOND, session_start, session_end) AS length").collect()]
    assert seconds == [(2, 2 * 900_000_000 - 1), (1, 900_000_000)]


def test_names_are_found_in_texts_only_as_whole_words(spark, scratch_dir):
    names = ["Ann Lee", "Bo", "D'Or Jr.", "!Kai", " ", None, "ann  LEE", "Jos\u00e9"]
    run, ts = dt.datetime(2026, 3, 2, 2), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    posts = [  # made-up posts: text and tags
        ("Ann\nLee, bo!", ["Ann Lee", "Ann Lee"]),
        ("Joann Lee and Ann Leed; Bo2 _Bo_", ["ann lee"]),
        ("d'or jr. scores", []),
        ("d'or jr.x and x!Kai", []),
        ("?!kai", ["!Kai"]),
        ("Jose\u0301", []),
        ("", ["Nobody"]),
    ]
    rows = [("tweets", 0, n, ts, '"k"', '"1"', json.dumps(text), '"c"', [json.dumps(tag) for tag in tags])
            for n, (text, tags) in enumerate(posts)]
    tables = write_tables(spark, scratch_dir, {
        "player_states": ([(run, n, name, 1) for n, name in enumerate(names)], TABLE_SCHEMAS["player_states"]),
        "tweet_records": (rows + rows[:1], TABLE_SCHEMAS["tweet_records"]),
    })
    found = {r.player: (r.both, r.tagged_only, r.written_only) for r in topic.tags_against_texts(spark, tables).collect()}
    assert found == {"ann lee": (1, 1, 0), "bo": (0, 0, 2), "d'or jr.": (0, 0, 1), "!kai": (1, 0, 0), "jos\u00e9": (0, 0, 1)}


def test_texts_are_normalised_like_names(spark):
    known = [chr(c) for c in range(1, 0x3100) if unicodedata.category(chr(c)) != "Cn"]  # to this version of Python
    texts = [f"{c}\u0301 A{c} " for c in known]  # made-up texts, every space and many letters
    texts += ["\u0391\u03a3 \u0391\u03a3.", "\u0130", "\u1100\u1161\u11a8", " \t", "", None]
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select("x", normalize_written(F.col("x")).alias("found"))
    assert [r for r in rows.collect() if r.found != normalize_text(r.x)] == []
