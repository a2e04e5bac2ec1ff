"""Feed parsing, rule matching and extraction against plain-Python versions."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from matchday.operators import feed as feed_ops
from matchday.plans import feed
from tests.conftest import data_root

RULES_SCHEMA = "rule_id int, tag string, terms array<struct<domain_id: string, entity_id: string>>"
LINES_SCHEMA = "line_id bigint, received_at timestamp, source_file string, value string"


def python_reason(value: str):
    """Reject reason by direct inspection with the json module."""
    if value.strip(" \t\r\n\f\v") == "":
        return "blank"
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    data = obj.get("data")
    if not isinstance(data, dict):
        return "no_data"
    if any(data.get(k) is None for k in ("id", "text", "created_at", "context_annotations")):
        return "missing_field"
    if not isinstance(data["context_annotations"], list):
        return "missing_field"
    for a in data["context_annotations"]:
        if not isinstance(a, dict):
            continue
        domain = a.get("domain") if isinstance(a.get("domain"), dict) else {}
        entity = a.get("entity") if isinstance(a.get("entity"), dict) else {}
        if domain.get("id") is not None and str(domain["id"]) == "60" and entity.get("name") is None:
            return "missing_field"
    return None


def python_posts(tables_dir: str):
    lines = pq.read_table(f"{tables_dir}/feed_lines.parquet").to_pylist()
    rules = sorted(pq.read_table(f"{tables_dir}/feed_rules.parquet").to_pylist(), key=lambda r: r["rule_id"])
    out = {}
    for line in lines:
        if python_reason(line["value"]) is not None:
            continue
        data = json.loads(line["value"])["data"]
        anns = [
            (str(a["domain"]["id"]) if a.get("domain", {}).get("id") is not None else None,
             str(a["entity"]["id"]) if a.get("entity", {}).get("id") is not None else None,
             a.get("entity", {}).get("name"))
            for a in data["context_annotations"] if isinstance(a, dict)
        ]
        tags = [
            r["tag"] for r in rules
            if all(any(d == t["domain_id"] and (t["entity_id"] is None or e == t["entity_id"]) for d, e, _ in anns)
                   for t in r["terms"])
        ]
        out[line["line_id"]] = {
            "id": str(data["id"]), "text": data["text"], "tags": tags,
            "players": [n for d, _, n in anns if d == "60"],
        }
    return out


def table_sets():
    sets = [os.path.join(data_root(), "sf0.001")]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        sets.append(os.path.join(data_root(), "odd"))
    return sets


@pytest.mark.parametrize("tables_dir", table_sets())
def test_rejects_match_python_classification(spark, tables_dir):
    lines = pq.read_table(f"{tables_dir}/feed_lines.parquet").to_pylist()
    expected = {r["line_id"]: python_reason(r["value"]) for r in lines}
    got = {r["line_id"]: r["reason"] for r in feed.feed_rejects(spark, tables_dir).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}


@pytest.mark.parametrize("tables_dir", table_sets())
def test_tags_players_and_records_match_python(spark, tables_dir):
    expected = python_posts(tables_dir)
    tags = {r["line_id"]: r["tags"] for r in feed.match_rules(spark, tables_dir).collect()}
    players = {r["line_id"]: r["players"] for r in feed.extract_players(spark, tables_dir).collect()}
    assert tags == {k: v["tags"] for k, v in expected.items()}
    assert players == {k: v["players"] for k, v in expected.items()}
    records = {r["line_id"]: r for r in feed.kept_records(spark, tables_dir).collect()}
    assert set(records) == {k for k, v in expected.items() if v["tags"]}
    for line_id, rec in records.items():
        post = expected[line_id]
        assert json.loads(rec["id"]) == post["id"] and rec["key"] == rec["id"]
        assert json.loads(rec["tweet"]) == post["text"]
        assert [json.loads(p) for p in rec["players"]] == post["players"]
        assert rec["tweet"] == json.dumps(post["text"], ensure_ascii=False)


def _line(i, text, names, league=True):
    # Made-up posts for the test.
    anns = [{"domain": {"id": "60"}, "entity": {"id": f"9{n[0]}", "name": n}} for n in names]
    if league:
        anns.append({"domain": {"id": "26"}, "entity": {"id": "706083889454813185", "name": "League"}})
    data = {"id": str(i), "text": text, "created_at": "2024-01-01T00:00:01.000Z", "context_annotations": anns}
    return json.dumps({"data": data})


def test_feed_to_fact_does_not_shuffle_or_leave_the_jvm(spark, small_tables):
    plan = feed.fact_rows(feed.kept_records(spark, small_tables))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _python_feed(tables_dir):
    """Accepted lines parsed with the json module, plus every line's reason."""
    lines = pq.read_table(f"{tables_dir}/feed_lines.parquet").to_pylist()
    posts = python_posts(tables_dir)
    parsed = {}
    for line in lines:
        if line["line_id"] in posts:
            data = json.loads(line["value"])["data"]
            parsed[line["line_id"]] = dict(line, data=data, **posts[line["line_id"]])
    return lines, parsed


def _iso(text):
    import datetime as dt
    import re

    if not isinstance(text, str) or not re.match(
        r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$", text
    ):
        return None
    base, frac, zone = re.match(r"^(.{19})(\.\d+)?(.*)$", text).groups()
    fraction = (frac + "000000")[:7] if frac else ""
    value = dt.datetime.fromisoformat(base + fraction + ("+00:00" if zone == "Z" else zone))
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _utc(ts):
    return ts.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("tables_dir", table_sets())
def test_feed_reports_match_python(spark, tables_dir):
    lines, parsed = _python_feed(tables_dir)
    got = {r.line_id: r for r in feed.parse_feed(spark, tables_dir).collect()}
    assert set(got) == set(parsed)
    for line_id, p in parsed.items():
        r = got[line_id]
        assert (r.tweet_id, r.text, r.annotations) == (p["id"], p["text"], len(p["data"]["context_annotations"]))
        assert r.lang == (str(p["data"]["lang"]) if p["data"].get("lang") is not None else None)
        assert (r.created_at and _utc(r.created_at)) == _iso(p["data"]["created_at"])

    by_id = {}
    for line_id in sorted(parsed):
        by_id.setdefault(parsed[line_id]["id"], []).append(parsed[line_id])
    resent = {r.tweet_id: (r.copies, r.first_line_id, r.last_line_id, r.identical)
              for r in feed.resent_posts(spark, tables_dir).collect()}
    assert resent == {
        k: (len(v), v[0]["line_id"], v[-1]["line_id"], len({x["value"] for x in v}) == 1)
        for k, v in by_id.items() if len(v) > 1
    }
    dedup = {r.tweet_id: (r.line_id, r.text, r.copies) for r in feed.dedup_feed_posts(spark, tables_dir).collect()}
    assert dedup == {k: (v[0]["line_id"], v[0]["text"], len(v)) for k, v in by_id.items()}

    tag_counts = {}
    for p in parsed.values():
        for tag in p["tags"]:
            key = (_utc(p["received_at"]).replace(minute=0, second=0, microsecond=0), tag)
            tag_counts[key] = tag_counts.get(key, 0) + 1
    got_tags = {(_utc(r.hour_start), r.tag): r.posts for r in feed.feed_tag_counts(spark, tables_dir).collect()}
    assert got_tags == tag_counts

    quality = {}
    for line in lines:
        reason = python_reason(line["value"])
        outcome = reason or ("kept" if parsed[line["line_id"]]["tags"] else "filtered")
        key = (_utc(line["received_at"]).replace(minute=0, second=0, microsecond=0), outcome)
        quality[key] = quality.get(key, 0) + 1
    got_quality = {(_utc(r.hour_start), r.outcome): r.lines for r in feed.feed_quality_by_hour(spark, tables_dir).collect()}
    assert got_quality == quality


@pytest.mark.parametrize("tables_dir", table_sets())
def test_entity_catalog_and_name_variants_match_python(spark, tables_dir):
    from collections import Counter

    _, parsed = _python_feed(tables_dir)
    entities = {}
    for p in parsed.values():
        for a in p["data"]["context_annotations"]:
            if not isinstance(a, dict):
                continue
            d = a.get("domain") or {}
            e = a.get("entity") or {}
            key = (str(d["id"]) if d.get("id") is not None else None, str(e["id"]) if e.get("id") is not None else None)
            entry = entities.setdefault(key, {"n": 0, "lines": set(), "names": Counter(), "seen": []})
            entry["n"] += 1
            entry["lines"].add(p["line_id"])
            if e.get("name") is not None:
                entry["names"][e["name"]] += 1
            entry["seen"].append(_utc(p["received_at"]))
    expected = {}
    for key, v in entities.items():
        name = min(v["names"].items(), key=lambda kv: (-kv[1], kv[0]))[0] if v["names"] else None
        expected[key] = (v["n"], len(v["lines"]), name, len(v["names"]), min(v["seen"]), max(v["seen"]))
    got = {(r.domain_id, r.entity_id): (r.annotations, r.posts, r.name, r.names, _utc(r.first_seen), _utc(r.last_seen))
           for r in feed.entity_catalog(spark, tables_dir).collect()}
    assert got == expected
    variants = {(r.entity_id, r.name): r.annotations for r in feed.player_name_variants(spark, tables_dir).collect()}
    assert variants == {
        (k[1], name): n
        for k, v in entities.items() if k[0] == "60" and len(v["names"]) > 1
        for name, n in v["names"].items()
    }


def test_feed_latency_percentiles_within_rank_bounds(spark, tables):
    _, parsed = _python_feed(tables)
    per_hour = {}
    for p in parsed.values():
        if not p["tags"]:
            continue
        hour = _utc(p["received_at"]).replace(minute=0, second=0, microsecond=0)
        created = _iso(p["data"]["created_at"])
        entry = per_hour.setdefault(hour, [0, []])
        entry[0] += 1
        if created is not None:
            entry[1].append((_utc(p["received_at"]) - created).total_seconds())
    got = {_utc(r.hour_start): r for r in feed.feed_latency_by_hour(spark, tables).collect()}
    assert set(got) == set(per_hour)
    for hour, (posts, lags) in per_hour.items():
        r = got[hour]
        assert r.posts == posts
        for q, value in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            below = sum(v < value - 1e-6 for v in lags)
            at_most = sum(v <= value + 1e-6 for v in lags)
            assert below - 0.01 * len(lags) <= q * len(lags) <= at_most + 0.01 * len(lags) + 1


def test_non_integer_post_id_fails_even_without_ansi(spark):
    from matchday.functions import strict_cast

    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("12",), (None,)], "id string")
        assert [r.v for r in df.select(strict_cast("id", "bigint").alias("v")).collect()] == [12, None]
        with pytest.raises(Exception, match="cannot read"):
            spark.createDataFrame([("1.5",)], "id string").select(strict_cast("id", "bigint")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_text_after_the_object_is_malformed(spark):
    good = '{"data": {"id": "1", "text": "t", "created_at": "2026-03-01T00:00:00Z", "context_annotations": []}}'
    tails = ["", "  ", " xyz", "{}", "]", ",1", ', "a"', "],[1"]
    lines = spark.createDataFrame([(i, good + tail) for i, tail in enumerate(tails)], "line_id long, value string")
    reasons = {row.line_id: row.reason for row in feed_ops.parse_lines(lines).collect()}
    assert reasons == {i: None if i < 2 else "malformed" for i in range(len(tails))}
