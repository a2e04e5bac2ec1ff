"""Type 2 history, hybrid and append-only dimensions on built three-run cases."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from matchday.operators import incremental, keyed
from matchday.operators.history import HistoryStore, maintain_history, run_files, run_times
from matchday.plans import listings, players, repair
from matchday.sources.tables import TABLE_SCHEMAS
from tests.helpers import write_tables

R1, R2, R3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
PLAYER_SCHEMA = "run_ts timestamp_ntz, id bigint, name string, team_id int"
TEAM_SCHEMA = "id int, team string"
LISTING_SCHEMA = (
    "run_ts timestamp_ntz, listid bigint, sellerid bigint, eventid int, dateid smallint, numtickets int, "
    "priceperticket decimal(12,2), totalprice decimal(12,2), listtime timestamp_ntz"
)


def player_tables(spark, folder):
    # Made-up players moving between two made-up teams over three runs.
    runs = {
        R1: [(1, "Ada Stone", 10), (2, "Bo Reyes", 20), (3, "Cy Park", None)],
        R2: [(1, "Ada Stone", 20), (3, "Cy Park", None), (4, "Di Moss", 99)],
        R3: [(1, "Ada Stone", 10), (2, "Bo Reyes", 20), (3, "Cy Park", 10), (4, "Di Moss", 99),
             (4, "Di Moss", 99)],
    }
    rows = [(r, *p) for r, ps in runs.items() for p in ps]
    return write_tables(spark, folder, {
        "player_states": (rows, PLAYER_SCHEMA),
        "teams": ([(10, "Reds"), (20, "Blues")], TEAM_SCHEMA),
    })


def test_player_history_and_dimension(spark, scratch_dir):
    tables_dir = player_tables(spark, scratch_dir)
    hist = Counter(
        (r.id, r.team_id, r.dbt_valid_from, r.dbt_valid_to)
        for r in players.player_history_snapshot(spark, tables_dir).collect()
    )
    assert hist == Counter([
        (1, 10, R1, R2), (1, 20, R2, R3), (1, 10, R3, None),
        (2, 20, R1, R2), (2, 20, R3, None),
        (3, None, R1, R3), (3, 10, R3, None),
        (4, 99, R2, None),
    ])
    dim = players.dim_players(spark, tables_dir).collect()
    assert len(dim) == 8
    assert len({r.player_key for r in dim}) == 6
    assert all(r.dbt_valid_to is None for r in dim)
    assert {(r.player_id, r.dbt_valid_from) for r in dim if r.team is None} == {(3, R1), (4, R2)}
    marks = {(r.run_ts, r.mark, r.appended) for r in players.player_high_water_marks(spark, tables_dir).collect()}
    assert marks == {(R1, None, 3), (R2, R1, 2), (R3, R2, 3)}
    integrity = {r.player_id: r.open_rows for r in players.dim_players_integrity(spark, tables_dir).collect()}
    assert integrity == {1: 3, 2: 2, 3: 2}
    classes = {(r.run_ts, r.id): r.change for r in players.player_change_classes(spark, tables_dir).collect()}
    assert classes[(R2, 2)] == "deleted" and classes[(R3, 2)] == "new" and classes[(R2, 3)] == "unchanged"
    assert classes[(R2, 1)] == "changed" and classes[(R2, 4)] == "new"


def test_history_rerun_adds_nothing_and_null_keys_fail(spark, scratch_dir):
    tables_dir = player_tables(spark, scratch_dir)
    root = os.path.join(scratch_dir, "history")
    src = spark.read.parquet(f"{tables_dir}/player_states.parquet")
    first = maintain_history(spark, src, players.PLAYER_SPEC, root).history()
    before = Counter(map(tuple, first.collect()))
    again = maintain_history(spark, src, players.PLAYER_SPEC, root)
    assert Counter(map(tuple, again.history().collect())) == before
    assert len(again.completed()) == 3
    bad = src.union(spark.createDataFrame([(R3 + dt.timedelta(days=1), None, "x", 1)], PLAYER_SCHEMA))
    with pytest.raises(Exception, match="null or repeated id"):
        maintain_history(spark, bad, players.PLAYER_SPEC, os.path.join(scratch_dir, "bad"))


def listing_tables(spark, folder):
    # Made-up listings: (sellerid, numtickets) per run, other columns fixed.
    cells = {
        1: [(7, 2), (7, 2), (7, 2)],
        2: [(7, 2), (7, 5), (7, 5)],
        3: [(7, 2), (8, 2), (8, 9)],
        4: [(7, 2), (8, 5), (8, 5)],
        5: [(7, 2), None, None],
        6: [None, (7, 2), (7, 2)],
    }
    rows = []
    for listid, per_run in cells.items():
        for run, cell in zip((R1, R2, R3), per_run):
            if cell is not None:
                seller, tickets = cell
                rows.append((run, listid, seller, 100, 1900, tickets, Decimal("10.00"),
                             Decimal("20.00"), dt.datetime(2023, 12, 1, 12, 0, 0)))
    rows.append(rows[0])
    return write_tables(spark, folder, {"listing_states": (rows, LISTING_SCHEMA)})


def _key(listid, run):
    return f"{listid}-{run:%Y%m%d%H%M%S}"


def test_hybrid_listing_dimension_and_rebuild(spark, scratch_dir):
    tables_dir = listing_tables(spark, scratch_dir)
    dim = {
        r.listing_key: (r.sellerid, r.numtickets, r.dbt_updated_at, r.dbt_valid_from, r.dbt_valid_to)
        for r in listings.dim_listing(spark, tables_dir).collect()
    }
    assert dim == {
        _key(1, R1): (7, 2, R1, R1, None),
        _key(2, R1): (7, 5, R2, R1, None),
        _key(3, R1): (7, 2, R1, R1, R2),
        _key(3, R2): (8, 9, R3, R2, None),
        _key(4, R1): (7, 5, R1, R1, R2),
        _key(4, R2): (8, 5, R2, R2, None),
        _key(5, R1): (7, 2, R1, R1, None),
        _key(6, R2): (7, 2, R2, R2, None),
    }
    rebuilt = {
        r.listing_key: (r.sellerid, r.numtickets, r.dbt_updated_at, r.dbt_valid_from, r.dbt_valid_to)
        for r in listings.dim_listing_rebuild(spark, tables_dir).collect()
    }
    expected_rebuild = dict(dim)
    expected_rebuild[_key(2, R1)] = (7, 5, R3, R1, None)
    expected_rebuild[_key(4, R1)] = (7, 2, R1, R1, R2)
    assert rebuilt == expected_rebuild
    drift = {r.listing_key: r.columns for r in listings.dim_listing_rebuild_drift(spark, tables_dir).collect()}
    assert drift == {_key(2, R1): ["dbt_updated_at"], _key(4, R1): ["numtickets"]}


def test_runs_write_only_the_versions_they_change(spark, scratch_dir):
    build = listings.build_listing_warehouse(spark, listing_tables(spark, scratch_dir), f"{scratch_dir}/built")
    moved = {(2, 3, R1), (2, 3, R2), (2, 4, R1), (2, 4, R2), (2, 6, R2)}
    for store, expected in ((build.history, moved), (build.dim, moved | {(2, 2, R1), (3, 3, R2)})):
        rows = store.touched_by_runs().where("seq > 1").select("seq", "listid", "dbt_valid_from").collect()
        assert Counter(map(tuple, rows)) == Counter(expected)


def test_versions_move_once_and_without_their_keys(spark, scratch_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    build = listings.build_listing_warehouse(session, listing_tables(spark, scratch_dir), f"{scratch_dir}/built")
    assert "listing_key" not in spark.read.parquet(f"{scratch_dir}/built/dim_listing/runs").columns
    joined = build.history.history().join(session.range(9).withColumnRenamed("id", "listid"), "listid")
    # One exchange each for the versions, the runs that wrote last and the other table.
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_a_run_reads_only_the_files_that_hold_it(spark, scratch_dir):
    # Made-up players: run 1 lies in two files, one of them shared with run 2.
    parts = [[(R1, 1, "Ann", 1)], [(R1, 2, "Bea", 1), (R2, 1, "Ann", 2)], [(R2, 2, "Bea", 1)]]
    for part in parts:
        spark.createDataFrame(part, PLAYER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/a b")
    extracts = spark.read.parquet(f"{scratch_dir}/a b")
    files = run_files(extracts)
    assert list(files) == run_times(extracts) and [len(x) for x in files.values()] == [2, 2]
    found, whole = (
        maintain_history(spark, extracts, players.PLAYER_SPEC, f"{scratch_dir}/{name}", files=given).history().collect()
        for name, given in (("found", files), ("whole", None))
    )
    assert Counter(map(tuple, found)) == Counter(map(tuple, whole)) and len(found) == 3
    first = extracts.where(F.col("_metadata.file_path").isin(files[run_times(extracts)[0]]))
    assert first.rdd.getNumPartitions() <= 2 and first.count() == 3


def test_a_later_run_stores_its_changes_in_few_files_and_no_hashes(spark, scratch_dir):
    # Made-up players; every second one changes teams at the second run.
    everyone = spark.range(200).select("id", F.lit("Ann").alias("name"))
    first = everyone.select(F.lit(R1).cast("timestamp_ntz").alias("run_ts"), "id", "name", F.lit(1).alias("team_id"))
    moved = (F.col("id") % 2 + 1).cast("int")
    second = everyone.select(F.lit(R2).cast("timestamp_ntz").alias("run_ts"), "id", "name", moved.alias("team_id"))
    store = maintain_history(spark, first.union(second), players.PLAYER_SPEC, scratch_dir)
    for state in ("open", "closed"):
        files = glob.glob(f"{scratch_dir}/runs/take=*/seq=000002/state={state}/*.parquet")
        assert len(files) == 1
        assert "dbt_scd_id" not in spark.read.parquet(*files).columns
    assert store.history().select("dbt_scd_id").distinct().count() == 300


def test_history_laws_on_generated_tables(spark, tables):
    for hist, key in ((listings.listing_history_snapshot(spark, tables), "listid"),
                      (players.player_history_snapshot(spark, tables), "id")):
        open_per_key = hist.where(F.col("dbt_valid_to").isNull()).groupBy(key).count()
        assert open_per_key.where("count > 1").count() == 0
        a, b = hist.alias("a"), hist.alias("b")
        overlaps = a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}"))
                          & (F.col("a.dbt_valid_from") < F.col("b.dbt_valid_from"))
                          & (F.col("a.dbt_valid_to").isNull() | (F.col("a.dbt_valid_to") > F.col("b.dbt_valid_from"))))
        assert overlaps.count() == 0


def test_change_feed_batches_replays_and_late_changes(spark):
    from matchday.operators.changes import apply_changes, live_rows

    schema = "lsn bigint, op string, changed_at timestamp, captured_at timestamp, id bigint, name string, team_id int"
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    cols = ["changed_at", "name", "team_id"]
    # Made-up changes for two players; batch two carries a late, older change.
    first = spark.createDataFrame([
        (1, "r", t, t, 1, "Ada Stone", 10),
        (2, "r", t, t, 2, "Bo Reyes", 20),
        (5, "u", t + dt.timedelta(hours=2), t, 1, "Ada Stone", 30),
        (6, "d", t + dt.timedelta(hours=3), t, 2, None, None),
    ], schema)
    second = spark.createDataFrame([
        (3, "u", t + dt.timedelta(hours=1), t + dt.timedelta(days=1), 1, "Ada Stone", 20),
        (4, "c", t + dt.timedelta(hours=1), t + dt.timedelta(days=1), 2, "Bo Reyes", 20),
        (5, "u", t + dt.timedelta(hours=2), t + dt.timedelta(days=1), 1, "Ada Stone", 30),
    ], schema)
    state = apply_changes(None, first, "id", "lsn", cols)
    state = apply_changes(state, second, "id", "lsn", cols)
    replayed = apply_changes(state, second, "id", "lsn", cols)
    rows = {r.id: (r.name, r.team_id, r.lsn) for r in live_rows(state).collect()}
    assert rows == {1: ("Ada Stone", 30, 5)}
    assert sorted(map(tuple, replayed.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr)


def _python_dim_listing(tables_dir):
    """Literal simulation: per run, snapshot every listing, then upsert one
    dimension row for every history version."""
    import hashlib

    import pyarrow.parquet as pq

    token = "_dbt_utils_surrogate_key_null_"

    def text(v):
        if v is None:
            return token
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(v, Decimal):
            return f"{v:.2f}"
        return str(v)

    def h(row):
        return hashlib.md5("-".join(text(row[c]) for c in T1).encode()).hexdigest()

    T1 = ["numtickets", "priceperticket", "totalprice", "listtime"]
    T2 = ["sellerid", "eventid", "dateid"]
    rows = pq.read_table(f"{tables_dir}/listing_states.parquet").to_pylist()
    runs = sorted({r["run_ts"] for r in rows})
    history, dim = {}, {}
    for i, run in enumerate(runs):
        source = {r["listid"]: r for r in rows if r["run_ts"] == run}
        for listid, s in source.items():
            open_v = [v for v in history.values() if v["listid"] == listid and v["dbt_valid_to"] is None]
            if open_v and all(open_v[0][c] == s[c] for c in T2):
                continue
            if open_v:
                open_v[0]["dbt_valid_to"] = run
            key = f"{listid}-{run:%Y%m%d%H%M%S}"
            history[key] = dict(s, listing_key=key, t1_key=h(s), dbt_updated_at=run, dbt_valid_from=run,
                                dbt_valid_to=None)
        new_dim = {}
        for key, t in history.items():
            s = source.get(t["listid"])
            d = dim.get(key)
            row = {c: t[c] for c in ["listid", *T2, "dbt_valid_from", "dbt_valid_to"]}
            if i == 0:
                cond = t["dbt_valid_to"] is None and s is not None and t["t1_key"] != h(s)
                for c in T1:
                    row[c] = s[c] if cond else t[c]
                row["dbt_updated_at"] = run if cond else t["dbt_updated_at"]
            else:
                differs = d is not None and s is not None and h(d) != h(s)
                for c in T1:
                    row[c] = s[c] if (d is not None and d["dbt_valid_to"] is None and differs) else (d or t)[c]
                row["dbt_updated_at"] = run if (t["dbt_valid_to"] is None and differs) else (d or t)["dbt_updated_at"]
            new_dim[key] = row
        dim.update(new_dim)
    return dim


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_incremental_hybrid_dimension_matches_literal_simulation(spark, table_set):
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), table_set)
    expected = _python_dim_listing(tables_dir)
    cols = ["listid", "sellerid", "eventid", "dateid", "numtickets", "priceperticket", "totalprice", "listtime",
            "dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]
    got = {r.listing_key: tuple(r[c] for c in cols) for r in listings.dim_listing(spark, tables_dir).collect()}
    assert got == {k: tuple(v[c] for c in cols) for k, v in expected.items()}


def test_high_water_mark_and_schema_guard(spark):
    from matchday.operators.incremental import guard_schema, high_water_mark, newer_than, upsert

    rows = spark.createDataFrame([(1, R1), (2, R2), (3, R3)], "id int, updated timestamp_ntz")
    empty = rows.limit(0)
    assert newer_than(rows, "updated", high_water_mark(empty, "updated")).count() == 3
    target = rows.where(F.col("id") <= 2)
    assert [r.id for r in newer_than(rows, "updated", high_water_mark(target, "updated")).collect()] == [3]
    assert newer_than(rows, "updated", None).count() == 3
    with pytest.raises(ValueError):
        guard_schema(rows.schema, rows.withColumn("extra", F.lit(1)), "fail")
    assert guard_schema(rows.schema, rows.withColumn("extra", F.lit(1)), "ignore").columns == ["id", "updated"]
    merged = upsert(rows, spark.createDataFrame([(2, R3)], "id int, updated timestamp_ntz"), ["id"])
    assert sorted((r.id, r.updated) for r in merged.collect()) == [(1, R1), (2, R3), (3, R3)]


def fail_once(function, call):
    """``function``, but its ``call``-th call (from 1) stops the job."""
    calls = itertools.count(1)

    def stopping(*args, **kwargs):
        if next(calls) == call:
            raise InterruptedError("stopped by the test")
        return function(*args, **kwargs)

    return stopping


@pytest.mark.parametrize("run", [1, 2])
def test_listing_dimension_survives_a_stop_after_the_history(spark, scratch_dir, monkeypatch, run):
    tables_dir = listing_tables(spark, scratch_dir)
    monkeypatch.setattr(listings, "overlay", fail_once(listings.overlay, run))
    with pytest.raises(InterruptedError):
        listings.build_listing_warehouse(spark, tables_dir, f"{scratch_dir}/stopped")
    monkeypatch.undo()
    resumed = listings.build_listing_warehouse(spark, tables_dir, f"{scratch_dir}/stopped")
    whole = listings.build_listing_warehouse(spark, tables_dir, f"{scratch_dir}/whole")
    for found, expected in ((resumed.history, whole.history), (resumed.dim, whole.dim)):
        assert Counter(map(tuple, found.history().collect())) == Counter(map(tuple, expected.history().collect()))


@pytest.mark.parametrize("owner,step", [(players, "dimension_rows"), (HistoryStore, "write_run"), (HistoryStore, "complete")])
@pytest.mark.parametrize("run", [1, 3])
def test_player_dimension_survives_a_stop_after_the_history(spark, scratch_dir, monkeypatch, run, owner, step):
    tables_dir = player_tables(spark, scratch_dir)
    monkeypatch.setattr(owner, step, fail_once(getattr(owner, step), run))
    with pytest.raises(InterruptedError):
        players.build_player_warehouse(spark, tables_dir, f"{scratch_dir}/stopped")
    monkeypatch.undo()
    resumed = players.build_player_warehouse(spark, tables_dir, f"{scratch_dir}/stopped")
    whole = players.build_player_warehouse(spark, tables_dir, f"{scratch_dir}/whole")
    assert Counter(map(tuple, resumed.dim(spark).collect())) == Counter(map(tuple, whole.dim(spark).collect()))
    assert resumed.load_log() == whole.load_log()


def test_a_late_run_needs_the_later_ones_again(spark, scratch_dir):
    states = spark.read.parquet(f"{player_tables(spark, scratch_dir)}/player_states.parquet")
    root = f"{scratch_dir}/history"
    maintain_history(spark, states.where(F.col("run_ts") != F.lit(R2)), players.PLAYER_SPEC, root)
    with pytest.raises(ValueError, match="needs the extracts after it"):
        maintain_history(spark, states.where(F.col("run_ts") == F.lit(R2)), players.PLAYER_SPEC, root)
    repaired = maintain_history(spark, states, players.PLAYER_SPEC, root)
    whole = maintain_history(spark, states, players.PLAYER_SPEC, f"{scratch_dir}/whole")
    assert [run for _, run in repaired.completed()] == [run for _, run in whole.completed()]
    assert Counter(map(tuple, repaired.history().collect())) == Counter(map(tuple, whole.history().collect()))


@pytest.mark.parametrize("build", [players.build_player_warehouse, listings.build_listing_warehouse])
@pytest.mark.parametrize("late", [0, 2])
def test_late_extracts_end_in_the_same_tables(spark, small_tables, scratch_dir, monkeypatch, build, late):
    run = f"2026-03-0{late + 2} 02:00:{30 if late == 3 else 0:02}.000000"

    def tables(built):
        dim = built.dim(spark) if build is players.build_player_warehouse else built.dimension()
        return [Counter(map(tuple, x.collect())) for x in (built.history.history(), dim)]

    earlier = build(spark, small_tables, f"{scratch_dir}/late", without=run)
    assert run not in earlier.runs and len(earlier.runs) == 3
    if late == 0:  # the repair stops after its first run and goes on later
        monkeypatch.setattr(HistoryStore, "complete", fail_once(HistoryStore.complete, 3))
        with pytest.raises(InterruptedError):
            build(spark, small_tables, f"{scratch_dir}/late")
        monkeypatch.undo()
    repaired = build(spark, small_tables, f"{scratch_dir}/late")
    assert tables(repaired) == tables(build(spark, small_tables, f"{scratch_dir}/whole"))
    runs = repaired.history.completed()
    assert build(spark, small_tables, f"{scratch_dir}/late").history.completed() == runs


def test_changes_apply_day_by_day_and_resume(spark, scratch_dir, monkeypatch, small_tables):
    whole = players.apply_player_changes(spark, small_tables).collect()
    root = f"{scratch_dir}/state"
    monkeypatch.setattr(keyed, "write_marker", fail_once(keyed.write_marker, 3))
    with pytest.raises(InterruptedError):
        players.apply_player_changes(spark, small_tables, root)
    monkeypatch.undo()
    assert len(os.listdir(f"{root}/_commits")) >= 2
    for _ in range(2):
        resumed = players.apply_player_changes(spark, small_tables, root).collect()
        assert Counter(map(tuple, resumed)) == Counter(map(tuple, whole))


def test_small_batches_leave_most_buckets_untouched(spark, scratch_dir):
    def merge(stored, batch):
        return incremental.upsert(stored, batch, ["id"])

    table = keyed.KeyedTable(spark, scratch_dir, "id", bucket_bytes=2000)
    table.apply("all", spark.range(20_000).select("id", F.lit("old").alias("name")), merge)
    table.apply("grown", spark.range(1).select("id", F.lit("new").alias("name")), merge)  # buckets were too large
    assert len(table.versions) == 32
    before = list(table.versions)
    table.bytes = 0
    for _ in range(2):  # the same batch again changes nothing
        table.apply("few", spark.range(5, 8).select("id", F.lit("new").alias("name")), merge)
    assert 1 <= sum(a != b for a, b in zip(before, table.versions, strict=True)) <= 3
    again = keyed.KeyedTable(spark, scratch_dir, "id").read()
    assert (again.count(), again.where("name = 'new'").count()) == (20_000, 4)
    assert {row.id for row in again.where("name = 'new'").collect()} == {0, 5, 6, 7}


def test_history_queries_accept_empty_sources(spark, scratch_dir):
    tables_dir = write_tables(spark, scratch_dir, {
        name: ([], TABLE_SCHEMAS[name]) for name in ("player_states", "listing_states", "teams")
    })
    for query in (listings.dim_listing, listings.dim_listing_rebuild, listings.dim_listing_rebuild_drift,
                  listings.listing_type1_drift, players.dim_players, players.player_change_classes, repair.late_extract_repair):
        assert query(spark, tables_dir).count() == 0


def test_repair_compares_only_what_the_late_run_and_those_after_it_wrote(spark, scratch_dir):
    # Run 2 changes listings 3, 4 and 6; listings 1 and 5 stay as run 1 wrote them.
    build = listings.build_listing_warehouse(spark, listing_tables(spark, scratch_dir), f"{scratch_dir}/built")
    for rows in (build.history.history(1), build.dimension(1)):
        assert {1, 5}.isdisjoint(row.listid for row in rows.collect())
    whole = Counter(map(tuple, build.history.history().where("listid in (3, 4, 6)").collect()))
    assert Counter(map(tuple, build.history.history(1).where("listid in (3, 4, 6)").collect())) == whole


def test_late_extract_repair_lists_what_the_extract_changes(spark, small_tables, scratch_dir):
    found = Counter(map(tuple, repair.late_extract_repair(spark, small_tables).collect()))
    run = "2026-03-04 02:00:00.000000"
    expected = Counter()
    states = [build(spark, small_tables, f"{scratch_dir}/{build.__name__}", without=run)
              for build in (players.build_player_warehouse, listings.build_listing_warehouse)]
    before = [states[0].history.history(), states[0].dim(spark), states[1].history.history(), states[1].dimension()]
    after = [players.player_history_snapshot, players.dim_players, listings.listing_history_snapshot, listings.dim_listing]
    for old, query, key in zip(before, after, ("id", "player_id", "listid", "listid"), strict=True):
        old, new = ({(r[key], r.dbt_valid_from): r.asDict() for r in x.collect()} for x in (old, query(spark, small_tables)))
        for version in old.keys() | new.keys():
            if old.get(version) != new.get(version):
                change = "added" if version not in old else "removed" if version not in new else "changed"
                expected[(query.__name__, *version, change)] += 1
    assert found == expected
    assert {change for *_, change in found} == {"added", "removed", "changed"}
