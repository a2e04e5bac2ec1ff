"""The feed side end to end, and a change of its rules, over a feed that arrives in parts."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from matchday.plans import delivery, feed
from matchday.sources import read_table, read_table_stream


def _fates(spark, tables):
    """Fate and number of athletes of every line, as the batch queries tell them."""
    rejected = {r.line_id for r in feed.feed_rejects(spark, tables).collect()}
    kept = {r.line_id for r in feed.match_rules(spark, tables).collect() if r.tags}
    players = {r.line_id: len(r.players) for r in feed.extract_players(spark, tables).collect()}
    return rejected, kept, players


def test_delivery_accounts_for_every_line_across_stops(spark, small_tables, scratch_dir):
    landing, root = f"{scratch_dir}/in/feed_lines.parquet", f"{scratch_dir}/job"
    os.makedirs(landing)
    lines, rules = pq.read_table(f"{small_tables}/feed_lines.parquet"), read_table(spark, small_tables, "feed_rules")
    step = -(-lines.num_rows // 3)
    for i in range(4):  # three deliveries, then a run without a new one
        if i < 3:
            pq.write_table(lines.slice(i * step, step), f"{landing}/{i}.parquet")
        stream = read_table_stream(spark, f"{scratch_dir}/in", "feed_lines", max_files_per_trigger=1)
        counts = delivery.deliver_feed(stream, rules, root, compact_every=0)

    rejected, kept, players = _fates(spark, small_tables)
    expected = {}
    for line in lines.select(["line_id", "source_file"]).to_pylist():
        number = line["line_id"]
        fate = "rejected" if number in rejected else "published" if number in kept else "filtered"
        file = expected.setdefault(line["source_file"], Counter())
        file.update(["lines", fate])
        if fate == "published":
            file.update({"landed": 1, "archived": 1, "mentions": players[number]})
    report = delivery.delivery_report(read_table(spark, small_tables, "feed_lines"), rules, root)
    found = {r.source_file: Counter({k: v for k, v in r.asDict().items() if k != "source_file"}) for r in report.collect()}
    assert found == expected  # counters take a missing count for 0
    assert counts.agg(F.sum("mentions")).first()[0] == sum(file["mentions"] for file in expected.values())


def test_a_lost_line_shows_in_the_report(spark, small_tables, scratch_dir):
    root = f"{scratch_dir}/job"
    report = delivery.feed_delivery(spark, small_tables, root)
    whole = report.agg(F.sum("landed"), F.sum("published"), F.sum("lines")).first()
    assert whole[0] == whole[1] > 0
    shutil.rmtree(next(os.path.join(f"{root}/landed/__connect_topic=tweets", x) for x in os.listdir(f"{root}/landed/__connect_topic=tweets")))
    again = delivery.delivery_report(read_table(spark, small_tables, "feed_lines"), read_table(spark, small_tables, "feed_rules"), root)
    after = again.agg(F.sum("landed"), F.sum("published"), F.sum("lines")).first()
    assert after[0] < after[1] and after[1:] == whole[1:]


def test_rule_change_publishes_gained_lines_once(spark, small_tables, scratch_dir):
    tags = {r.line_id: r.tags for r in feed.match_rules(spark, small_tables).collect()}
    rules = {r.rule_id: r.tag for r in read_table(spark, small_tables, "feed_rules").collect()}
    first = min(rules)
    found = {r.line_id: (r.change, r.tags) for r in delivery.rule_change_backfill(spark, small_tables, root=scratch_dir).collect()}
    expected = {}
    for number, matched in tags.items():
        new = [tag for tag in matched if tag != rules[first]]
        if (rules[first] in matched) != bool(new):
            expected[number] = ("gained", new) if new else ("lost", [])
    assert found == expected and {change for change, _ in found.values()} == {"gained", "lost"}

    def topic():
        return Counter(r.line_id for r in spark.read.parquet(f"{scratch_dir}/topic/records").select("line_id").collect())

    held = topic()
    assert held == Counter(number for number, matched in tags.items() if matched)
    delivery.rule_change_backfill(spark, small_tables, root=scratch_dir)
    assert topic() == held

    others = sorted(set(rules) - {first})
    swapped = delivery.rule_change_backfill(spark, small_tables, others, [first]).collect()
    assert {r.line_id: r.change for r in swapped} == {
        number: "lost" if change == "gained" else "gained" for number, (change, _) in found.items()
    }
    assert delivery.rule_change_backfill(spark, small_tables, others, others).count() == 0
