"""Player warehouse: Type 2 history, append-only dimension and change feed.

``player_states`` holds the players source as read at each run;
``player_changes`` is the captured change feed of the same table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.functions import surrogate_key
from matchday.operators.changes import (
    apply_changes_by_day,
    distinct_changes,
    history_from_changes,
    latest_per_key,
    live_rows,
)
from matchday.operators.history import HistoryStore, Scd2Spec, maintain_history, run_files, run_literal, run_times
from matchday.operators.incremental import guard_schema, newer_than
from matchday.plans.common import table
from matchday.session import fingerprint, new_run_dir

PLAYER_SPEC = Scd2Spec(key="id", columns=["id", "name", "team_id"], check=["name", "team_id"],
                       hard_deletes=True)
DIM_COLUMNS = ["player_key", "player_id", "player_name", "team", "dbt_updated_at", "dbt_valid_from",
               "dbt_valid_to"]

# Default moments for the as-of views.
DEFAULT_AS_OF = "2026-03-03 12:00:00"
DEFAULT_CHANGES_AS_OF = "2026-03-08 00:00:00"


def teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "teams").select(F.col("id").alias("team_id"), "team")


def with_team(versions: DataFrame, team_names: DataFrame) -> DataFrame:
    """Add the team name for ``team_id`` (null when null or unknown)."""
    return versions.join(team_names, "team_id", "left")


def dimension_rows(versions: DataFrame, team_names: DataFrame) -> DataFrame:
    """Player dimension rows: key hashes id, name and team name."""
    return with_team(versions, team_names).select(
        surrogate_key(F.col("id"), F.col("name"), F.col("team")).alias("player_key"),
        F.col("id").alias("player_id"),
        F.col("name").alias("player_name"),
        "team",
        "dbt_updated_at",
        "dbt_valid_from",
        "dbt_valid_to",
    )


class PlayerWarehouse:
    def __init__(self, history: HistoryStore, loads: HistoryStore, runs: list[str]):
        self.history = history
        self.loads = loads  # the dimension's rows, and a log entry for each run
        self.runs = runs

    def dim(self, spark: SparkSession, since: int = 0) -> DataFrame:
        """The dimension's rows, or those that runs after ``since`` appended."""
        if not self.runs:
            return dimension_rows(self.history.history(), spark.createDataFrame([], "team_id int, team string"))
        return self.loads.touched_by_runs().where(F.col("seq") > since).drop("seq", "state")

    def load_log(self) -> list[dict]:
        return [json.loads(text) for _, text in self.loads.completed()]


_BUILDS: dict[tuple, PlayerWarehouse] = {}


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple | None:
    parts = tuple(
        fingerprint(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
        for name in ("player_states", "teams")
    )
    return None if any(part is None for part in parts) else parts


def build_player_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None,
                           without: str | None = None) -> PlayerWarehouse:
    """Run every players extract, but for one ``without``, through the history, then the dimension.

    After each snapshot run the dimension takes its high-water mark (the
    greatest ``dbt_updated_at`` of the runs before) from its log, without reading
    any rows, appends the history rows past it with their team names into a new
    folder, and logs the mark, the next one and the number of rows appended. Rows past the mark are always among those the run
    touched, so older history is not read. Loaded rows are never rewritten.
    """
    # A build is reused within the session only while its inputs are unchanged.
    inputs = _fingerprint(spark, tables_dir)
    key = (spark.sparkContext.applicationId, inputs)
    reusable = root is None and without is None and inputs is not None
    if reusable and key in _BUILDS:
        return _BUILDS[key]
    root = root or new_run_dir(spark, "player_warehouse")
    loads = HistoryStore(spark, f"{root}/dim_players", "player_id")
    team_names = teams(spark, tables_dir)

    def append_dim(seq: int, run_text: str, touched: DataFrame, source: DataFrame) -> None:
        log = [json.loads(text) for _, text in loads.completed()[: seq - 1]]
        mark = log[-1]["greatest"] if log else None
        new = newer_than(touched, "dbt_updated_at", run_literal(mark) if mark is not None else None)
        rows = dimension_rows(new, team_names)
        if log:
            rows = guard_schema(loads.written_by(seq - 1).schema, rows, "fail")
        # The next mark is found while the rows are written. It travels as text so that no time zone touches it.
        written, greatest = Observation(), F.date_format(F.max("dbt_updated_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        loads.write_run(seq, rows.observe(written, greatest.alias("greatest")))
        entry = {"run_ts": run_text, "mark": mark, "appended": loads.written_by(seq).count()}
        loads.complete(seq, json.dumps(entry | {"greatest": written.get["greatest"] or mark}))

    src = table(spark, tables_dir, "player_states")
    if without is not None:
        src = src.where(F.col("run_ts") != run_literal(without))
    history = maintain_history(spark, src, PLAYER_SPEC, f"{root}/history", after_run=append_dim, files=run_files(src))
    build = PlayerWarehouse(history, loads, [r for _, r in history.completed()])
    if reusable:
        _BUILDS[key] = build
    return build


def player_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full Type 2 player history (closing on a change of name or team and on deletion)."""
    return build_player_warehouse(spark, tables_dir).history.history()


def dim_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only player dimension after the last run."""
    return build_player_warehouse(spark, tables_dir).dim(spark).select(*DIM_COLUMNS)


def player_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension run: the mark it read and the rows it appended."""
    log = build_player_warehouse(spark, tables_dir).load_log()
    return spark.createDataFrame(
        [(e["run_ts"], e["mark"], e["appended"]) for e in log],
        "run_ts string, mark string, appended bigint",
    ).select(
        F.col("run_ts").cast("timestamp_ntz").alias("run_ts"),
        F.col("mark").cast("timestamp_ntz").alias("mark"),
        "appended",
    )


def dim_players_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player dimension rebuilt in full from the final history."""
    history = player_history_snapshot(spark, tables_dir)
    return dimension_rows(history, teams(spark, tables_dir))


def dim_players_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players holding two or more open rows in the appended dimension."""
    return (
        dim_players(spark, tables_dir)
        .where(F.col("dbt_valid_to").isNull())
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("open_rows"),
            F.count_distinct("player_key").alias("distinct_keys"),
            F.min("dbt_valid_from").alias("first_from"),
            F.max("dbt_valid_from").alias("last_from"),
        )
        .where(F.col("open_rows") >= 2)
    )


def player_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player per snapshot run: new, changed, unchanged or deleted."""
    build = build_player_warehouse(spark, tables_dir)
    runs = spark.createDataFrame(list(enumerate(build.runs, start=1)), "seq int, run_text string")
    # The open versions before a run are those after the run before it.
    before = build.history.open_after_runs().select((F.col("seq") + 1).alias("seq"), "id", "name", "team_id")
    src = (
        table(spark, tables_dir, "player_states")
        .dropDuplicates(["run_ts", "id"])
        .join(F.broadcast(runs.withColumn("run_ts", F.col("run_text").cast("timestamp_ntz"))), "run_ts")
        .select("seq", "id", "name", "team_id")
    )
    j = before.alias("o").join(
        src.alias("s"), (F.col("o.seq") == F.col("s.seq")) & (F.col("o.id") == F.col("s.id")), "full"
    )
    has_o = F.col("o.id").isNotNull()
    has_s = F.col("s.id").isNotNull()
    same = F.col("o.name").eqNullSafe(F.col("s.name")) & F.col("o.team_id").eqNullSafe(F.col("s.team_id"))
    change = (
        F.when(~has_o, F.lit("new"))
        .when(~has_s, F.lit("deleted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    out = j.select(
        F.coalesce("s.seq", "o.seq").alias("seq"), F.coalesce("s.id", "o.id").alias("id"), change.alias("change")
    )
    # Open versions after the last run have no following run.
    return out.join(F.broadcast(runs), "seq").select(
        F.col("run_text").cast("timestamp_ntz").alias("run_ts"), "id", "change"
    )


def players_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every player, with the team name."""
    current = player_history_snapshot(spark, tables_dir).where(F.col("dbt_valid_to").isNull())
    return with_team(current, teams(spark, tables_dir)).select("id", "name", "team_id", "team", "dbt_valid_from")


def players_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each player's name and team as they stood at ``as_of`` (wall clock)."""
    t = F.lit(as_of).cast("timestamp_ntz")
    versions = player_history_snapshot(spark, tables_dir).where(
        (F.col("dbt_valid_from") <= t) & (F.col("dbt_valid_to").isNull() | (t < F.col("dbt_valid_to")))
    )
    return with_team(versions, teams(spark, tables_dir)).select("id", "name", "team_id", "team")


def player_team_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History collapsed into continuous stints with one team.

    The window per player runs over that player's versions only, which
    number one per change, not one per source row.
    """
    h = player_history_snapshot(spark, tables_dir)
    w = Window.partitionBy("id").orderBy("dbt_valid_from")
    starts = h.withColumn(
        "_new",
        F.lag("dbt_valid_to").over(w).isNull()
        | (F.lag("dbt_valid_to").over(w) != F.col("dbt_valid_from"))
        | ~F.lag("team_id").over(w).eqNullSafe(F.col("team_id")),
    ).withColumn("_stint", F.sum(F.col("_new").cast("int")).over(w))
    return starts.groupBy("id", "_stint").agg(
        F.first("team_id").alias("team_id"),
        F.min("dbt_valid_from").alias("stint_start"),
        F.max_by("dbt_valid_to", "dbt_valid_from").alias("stint_end"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_stint")


# --- change feed ---------------------------------------------------------

PLAYER_CHANGE_COLUMNS = ["changed_at", "name", "team_id"]
# Columns that identify one change; redelivered copies agree on all of them.
CHANGE_CONTENT = ["lsn", "op", "id", "name", "team_id", "changed_at"]


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "player_changes")


def apply_player_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current copy of the players table, kept at ``root`` (by default a new
    folder) by merging the changes of one day of capture after the other."""
    root = root or new_run_dir(spark, "player_changes_applied")
    state = apply_changes_by_day(changes(spark, tables_dir), root, "id", "lsn", "captured_at", PLAYER_CHANGE_COLUMNS)
    if state is None:
        return spark.createDataFrame([], "id bigint, name string, team_id int, lsn bigint, changed_at timestamp")
    return live_rows(state).select("id", "name", "team_id", "lsn", "changed_at")


def player_history_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 player history at change-time precision from the change feed."""
    feed = distinct_changes(changes(spark, tables_dir), CHANGE_CONTENT)
    return history_from_changes(feed, "id", "lsn", "changed_at", ["name", "team_id"]).select(
        "id", "lsn", "name", "team_id", "valid_from", "valid_to"
    )


def players_as_of_changes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_CHANGES_AS_OF) -> DataFrame:
    """The players table as it stood at ``as_of`` (UTC), from the change feed."""
    feed = distinct_changes(changes(spark, tables_dir), CHANGE_CONTENT).where(
        F.col("changed_at") <= F.lit(as_of).cast("timestamp")
    )
    return live_rows(latest_per_key(feed, "id", "lsn", PLAYER_CHANGE_COLUMNS)).select("id", "name", "team_id", "lsn")


def reconcile_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the players table restored from the change feed disagrees with an
    extract of the source: one row per run and id.

    Each change belongs to the first run at or after it. Only the last change
    per id and run is kept; it stands until the id's next one, so a player with
    very many changes is reduced before any row is compared.
    """
    stored = table(spark, tables_dir, "player_states")
    run_list = run_times(stored)
    runs = F.lit(run_list).cast("array<timestamp_ntz>")
    at = F.col("changed_at").cast("timestamp_ntz")
    known = changes(spark, tables_dir).where(at <= F.element_at(runs, -1)) if run_list else changes(spark, tables_dir).limit(0)
    last = F.max(F.struct("lsn", *PLAYER_CHANGE_COLUMNS, "op")).alias("change")
    by_run = known.groupBy("id", (F.size(F.filter(runs, lambda run: run < at)) + 1).alias("run")).agg(last)
    order = Window.partitionBy("id").orderBy("run")
    # A change that arrives with a later run can still have a smaller lsn.
    standing = by_run.select(
        "id", "run", F.max("change").over(order).alias("change"),
        F.coalesce(F.lead("run").over(order) - 1, F.lit(len(run_list))).alias("until"),
    )
    copy = live_rows(standing.select("id", "run", "until", "change.*")).select(
        F.explode(F.transform(F.sequence("run", "until"), lambda run: F.get(runs, run - 1))).alias("run_ts"),
        "id", "name", "team_id", F.lit(True).alias("there"),
    )
    extract = stored.dropDuplicates(["run_ts", "id"]).withColumn("there", F.lit(True))
    both = extract.alias("e").join(copy.alias("c"), ["run_ts", "id"], "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"c.{c}")), F.lit(c)) for c in ("name", "team_id")]),
        lambda c: c.isNotNull(),
    )
    issue = (
        F.when(F.col("c.there").isNull(), "missing")
        .when(F.col("e.there").isNull(), "extra")
        .when(F.size(differing) > 0, "differs")
    )
    columns = F.when(issue == "differs", differing).otherwise(F.array().cast("array<string>"))
    return both.select("run_ts", "id", issue.alias("issue"), columns.alias("columns")).where("issue IS NOT NULL")


# --- reference SQL (DuckDB) ----------------------------------------------
# Closed form of the history: runs are numbered; a version starts where an
# id is absent from the previous run or its name or team differs from it,
# spans the following runs with equal values, and closes at the first run
# after that span (where the id is absent or changed).

PLAYER_HISTORY_SNAPSHOT_SQL = """
WITH runs AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS r
              FROM (SELECT DISTINCT run_ts FROM player_states)),
s AS (SELECT DISTINCT p.id, p.name, p.team_id, runs.r FROM player_states p JOIN runs USING (run_ts)),
o AS (SELECT *, lag(r) OVER w AS pr, lag(name) OVER w AS pn, lag(team_id) OVER w AS pt
      FROM s WINDOW w AS (PARTITION BY id ORDER BY r)),
g AS (SELECT *, sum(CASE WHEN pr IS NULL OR pr <> r - 1 OR pn IS DISTINCT FROM name
                         OR pt IS DISTINCT FROM team_id THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY r ROWS UNBOUNDED PRECEDING) AS grp
      FROM o),
v AS (SELECT id, grp, min(r) AS r0, max(r) AS r1, any_value(name) AS name, any_value(team_id) AS team_id
      FROM g GROUP BY id, grp)
SELECT v.id, v.name, v.team_id,
       md5(CAST(v.id AS VARCHAR) || '|' || strftime(a.run_ts, '%Y-%m-%d %H:%M:%S')) AS dbt_scd_id,
       a.run_ts AS dbt_updated_at, a.run_ts AS dbt_valid_from, b.run_ts AS dbt_valid_to
FROM v JOIN runs a ON a.r = v.r0 LEFT JOIN runs b ON b.r = v.r1 + 1
"""

_PLAYER_KEY = (
    "md5(concat_ws('-', coalesce(CAST(h.id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), "
    "coalesce(h.name, '_dbt_utils_surrogate_key_null_'), coalesce(t.team, '_dbt_utils_surrogate_key_null_')))"
)

DIM_PLAYERS_REBUILD_SQL = f"""
SELECT {_PLAYER_KEY} AS player_key, h.id AS player_id, h.name AS player_name, t.team,
       h.dbt_updated_at, h.dbt_valid_from, h.dbt_valid_to
FROM ({PLAYER_HISTORY_SNAPSHOT_SQL}) h LEFT JOIN teams t ON t.id = h.team_id
"""

# Each version reaches the appended dimension in the run that inserts it,
# while it is still open; later closures never reach loaded rows.
DIM_PLAYERS_SQL = f"""
SELECT player_key, player_id, player_name, team, dbt_updated_at, dbt_valid_from,
       CAST(NULL AS TIMESTAMP) AS dbt_valid_to
FROM ({DIM_PLAYERS_REBUILD_SQL})
"""

DIM_PLAYERS_INTEGRITY_SQL = f"""
SELECT player_id, count(*) AS open_rows, count(DISTINCT player_key) AS distinct_keys,
       min(dbt_valid_from) AS first_from, max(dbt_valid_from) AS last_from
FROM ({DIM_PLAYERS_SQL}) GROUP BY player_id HAVING count(*) >= 2
"""

PLAYERS_CURRENT_SQL = f"""
SELECT h.id, h.name, h.team_id, t.team, h.dbt_valid_from
FROM ({PLAYER_HISTORY_SNAPSHOT_SQL}) h LEFT JOIN teams t ON t.id = h.team_id
WHERE h.dbt_valid_to IS NULL
"""

PLAYERS_AS_OF_SQL = f"""
SELECT h.id, h.name, h.team_id, t.team
FROM ({PLAYER_HISTORY_SNAPSHOT_SQL}) h LEFT JOIN teams t ON t.id = h.team_id
WHERE h.dbt_valid_from <= TIMESTAMP '{DEFAULT_AS_OF}'
  AND (h.dbt_valid_to IS NULL OR TIMESTAMP '{DEFAULT_AS_OF}' < h.dbt_valid_to)
"""

PLAYER_CHANGE_CLASSES_SQL = """
WITH runs AS (SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS r
              FROM (SELECT DISTINCT run_ts FROM player_states)),
s AS (SELECT DISTINCT p.id, p.name, p.team_id, runs.r FROM player_states p JOIN runs USING (run_ts)),
j AS (SELECT coalesce(c.r, p.r + 1) AS r,
             coalesce(c.id, p.id) AS id,
             CASE WHEN p.id IS NULL THEN 'new' WHEN c.id IS NULL THEN 'deleted'
                  WHEN c.name IS NOT DISTINCT FROM p.name AND c.team_id IS NOT DISTINCT FROM p.team_id
                  THEN 'unchanged' ELSE 'changed' END AS change
      FROM s c FULL JOIN s p ON c.id = p.id AND c.r = p.r + 1)
SELECT runs.run_ts, j.id, j.change FROM j JOIN runs USING (r)
"""

PLAYER_TEAM_STINTS_SQL = f"""
WITH h AS ({PLAYER_HISTORY_SNAPSHOT_SQL}),
m AS (SELECT *, CASE WHEN lag(dbt_valid_to) OVER w IS NULL OR lag(dbt_valid_to) OVER w <> dbt_valid_from
                          OR lag(team_id) OVER w IS DISTINCT FROM team_id THEN 1 ELSE 0 END AS brk
      FROM h WINDOW w AS (PARTITION BY id ORDER BY dbt_valid_from)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY dbt_valid_from ROWS UNBOUNDED PRECEDING) AS st FROM m)
SELECT id, any_value(team_id) AS team_id, min(dbt_valid_from) AS stint_start,
       arg_max_null(dbt_valid_to, dbt_valid_from) AS stint_end, count(*) AS versions
FROM g GROUP BY id, st
"""

_CHANGES = "SELECT DISTINCT ON (lsn, op, id, name, team_id, changed_at) * FROM player_changes"
_LATEST_FIRST = (
    "lsn DESC NULLS LAST, changed_at DESC NULLS LAST, name DESC NULLS LAST, "
    "team_id DESC NULLS LAST, op DESC NULLS LAST"
)

APPLY_PLAYER_CHANGES_SQL = f"""
SELECT id, name, team_id, lsn, changed_at FROM ({_CHANGES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST}) = 1 AND op <> 'd'
"""

PLAYERS_AS_OF_CHANGES_SQL = f"""
SELECT id, name, team_id, lsn FROM ({_CHANGES})
WHERE changed_at <= TIMESTAMPTZ '{DEFAULT_CHANGES_AS_OF}+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST}) = 1 AND op <> 'd'
"""

RECONCILE_PLAYERS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_ts, id) run_ts, id, name, team_id FROM player_states),
c AS (SELECT * FROM (
        SELECT r.run_ts, p.id, p.name, p.team_id, p.op
        FROM (SELECT DISTINCT run_ts FROM player_states) r
        JOIN player_changes p ON p.changed_at <= r.run_ts AT TIME ZONE 'UTC'
        QUALIFY row_number() OVER (PARTITION BY r.run_ts, p.id ORDER BY {_LATEST_FIRST}) = 1)
      WHERE op <> 'd'),
j AS (SELECT coalesce(e.run_ts, c.run_ts) AS run_ts, coalesce(e.id, c.id) AS id,
             CASE WHEN c.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra' ELSE 'differs' END AS issue,
             e.name IS DISTINCT FROM c.name AS other_name, e.team_id IS DISTINCT FROM c.team_id AS other_team
      FROM e FULL JOIN c ON e.run_ts = c.run_ts AND e.id = c.id)
SELECT run_ts, id, issue,
       CASE WHEN issue <> 'differs' THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN other_name THEN 'name' END, CASE WHEN other_team THEN 'team_id' END],
                             lambda x: x IS NOT NULL) END AS columns
FROM j WHERE issue <> 'differs' OR other_name OR other_team
"""

PLAYER_HISTORY_FROM_CHANGES_SQL = f"""
WITH c AS (SELECT *, lag(op) OVER w AS pop, lag(name) OVER w AS pn, lag(team_id) OVER w AS pt
           FROM ({_CHANGES}) WINDOW w AS (PARTITION BY id ORDER BY lsn NULLS FIRST, changed_at NULLS FIRST,
                                                       name NULLS FIRST, team_id NULLS FIRST, op NULLS FIRST)),
e AS (SELECT * FROM c WHERE CASE WHEN op = 'd' THEN pop IS NOT NULL AND pop <> 'd'
                                 ELSE pop IS NULL OR pop = 'd' OR pn IS DISTINCT FROM name
                                      OR pt IS DISTINCT FROM team_id END)
SELECT id, lsn, name, team_id, valid_from, valid_to FROM (
  SELECT id, lsn, op, name, team_id, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY id ORDER BY lsn NULLS FIRST, changed_at NULLS FIRST,
                                name NULLS FIRST, team_id NULLS FIRST, op NULLS FIRST) AS valid_to FROM e)
WHERE op <> 'd'
"""
