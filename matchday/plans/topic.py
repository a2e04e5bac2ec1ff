"""Queries over the ``tweets`` topic as delivered (``tweet_records``).

Every query first reduces the delivery log to distinct messages, then works
on mentions. Aggregations by player pre-aggregate map-side, so the athlete
named in a large share of posts never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.functions import decode_json_string, normalize_name, normalize_written, strip_edge_quotes
from matchday.operators.graph import connected_components
from matchday.operators.history import run_steps, run_times
from matchday.operators.incremental import materialize
from matchday.operators.mentions import (
    MESSAGE_KEY,
    conform_schema,
    created_instant,
    decoded_players,
    distinct_messages,
    mention_rows,
    seconds_between,
)
from matchday.plans.common import table
from matchday.plans.feed import fact_rows

# Offsets are grouped into blocks of this many for gap detection, so that a
# partition holding a large share of the topic is still split across tasks.
OFFSET_BLOCK = 1 << 20


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_messages(table(spark, tables_dir, "tweet_records"))


def fact_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-by-player mention fact from the landed topic, recomputed in full
    and published as the ``fact_tweets`` view."""
    return materialize(fact_rows(messages(spark, tables_dir)), "fact_tweets", "view")


def explode_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message and position of its players array (from 1)."""
    return messages(spark, tables_dir).select(
        *MESSAGE_KEY, "ts", F.posexplode("players").alias("pos", "player")
    ).select(*MESSAGE_KEY, (F.col("pos") + 1).alias("position"), "player", "ts")


def mention_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, distinct posts and first/last time per decoded player."""
    rows = mention_rows(messages(spark, tables_dir), "id", "ts")
    return rows.groupBy("player").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("id").alias("posts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# Reader schema of the live-count consumer; ``text`` may arrive as ``tweet``.
READER_FIELDS = [("id", "string"), ("text", "string"), ("players", "array<string>")]
READER_ALIASES = {"text": "tweet"}


def conform_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic rows read through the consumer's reader schema, repeats kept."""
    return conform_schema(
        table(spark, tables_dir, "tweet_records"), READER_FIELDS, READER_ALIASES, carry=MESSAGE_KEY
    )


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, with their delivery count."""
    return (
        table(spark, tables_dir, "tweet_records")
        .groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def republished_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts carried by two or more distinct messages."""
    return (
        messages(spark, tables_dir)
        .groupBy(strip_edge_quotes("id").alias("tweet_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("messages") >= 2)
    )


def offset_gaps(spark: SparkSession, tables_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets inside each topic partition.

    Gaps inside a block of offsets come from a window over that block only;
    gaps across blocks come from a window over per-block min/max summaries.
    Task size is bounded by the block, not by the partition.
    """
    offsets = (
        table(spark, tables_dir, "tweet_records")
        .select(*MESSAGE_KEY)
        .distinct()
        .withColumn("block", F.floor(F.col("offset") / F.lit(block)))
    )
    tp = ["topic", "partition"]
    within = (
        offsets.withColumn(
            "next", F.lead("offset").over(Window.partitionBy(*tp, "block").orderBy("offset"))
        )
        .where(F.col("next") > F.col("offset") + 1)
        .select(*tp, (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    blocks = offsets.groupBy(*tp, "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = (
        blocks.withColumn("next_lo", F.lead("lo").over(Window.partitionBy(*tp).orderBy("block")))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(*tp, (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return within.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )


def _lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = messages(spark, tables_dir)
    created = created_instant("created_at")
    return msgs.select(
        *MESSAGE_KEY,
        strip_edge_quotes("id").alias("tweet_id"),
        created.alias("created"),
        "ts",
        seconds_between(F.col("ts"), created).alias("lag_seconds"),
    )


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reached the topic more than an hour after creation."""
    return _lagged(spark, tables_dir).where(F.col("lag_seconds") > 3600)


# Relative rank accuracy of the lag percentiles: 1 / accuracy of the count.
PERCENTILE_ACCURACY = 10_000


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily message count and approximate p50/p95/p99 delivery lag."""
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        _lagged(spark, tables_dir)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select(
            "day",
            "messages",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def sliding_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per player in 60-second windows sliding every 10 seconds.

    Mentions are first counted per 10-second slice, and only those counts
    are fanned out to the six windows that contain each slice.
    """
    rows = mention_rows(messages(spark, tables_dir), "ts")
    slice_start = F.floor(F.unix_micros("ts") / F.lit(10_000_000)) * 10
    per_slice = rows.groupBy(slice_start.alias("s"), "player").agg(F.count(F.lit(1)).alias("n"))
    fanned = per_slice.select(
        "player", "n", F.explode(F.sequence(F.col("s") - 50, F.col("s"), F.lit(10))).alias("w")
    )
    return (
        fanned.groupBy("w", "player")
        .agg(F.sum("n").alias("mentions"))
        .select(
            F.timestamp_seconds("w").alias("window_start"),
            F.timestamp_seconds(F.col("w") + 60).alias("window_end"),
            "player",
            "mentions",
        )
    )


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mention_rows(messages(spark, tables_dir), "ts")
    return rows.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "player").agg(
        F.count(F.lit(1)).alias("mentions")
    )


def top_players_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most mentioned players of each hour, ties included."""
    w = Window.partitionBy("hour_start").orderBy(F.col("mentions").desc())
    return (
        _hourly(spark, tables_dir)
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= 3)
        .select("hour_start", "player", "mentions", F.col("rank").cast("int"))
    )


def trending_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-hours with at least 5 mentions and 3x the previous day's rate.

    The baseline sums the player's hourly counts in the 24 hours before the
    hour; the window runs over per-hour counts, never over raw mentions.
    """
    hourly = _hourly(spark, tables_dir).withColumn("h", F.unix_seconds("hour_start"))
    w = Window.partitionBy("player").orderBy("h").rangeBetween(-24 * 3600, -1)
    return (
        hourly.withColumn("baseline", F.coalesce(F.sum("mentions").over(w), F.lit(0)) / F.lit(24.0))
        .where((F.col("mentions") >= 5) & (F.col("mentions") >= 3 * F.col("baseline")))
        .select("hour_start", "player", "mentions", "baseline")
    )


def daily_player_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and mentions per player per UTC day."""
    rows = mention_rows(messages(spark, tables_dir), "id", "ts")
    return rows.groupBy(F.to_date("ts").alias("day"), "player").agg(
        F.count_distinct("id").alias("posts"), F.count(F.lit(1)).alias("mentions")
    )


# Relative standard deviation of the distinct-post estimate.
REACH_RSD = 0.015


def approx_daily_player_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posts per player per day (HyperLogLog++), for
    feeds too large to count distinct ids exactly."""
    rows = mention_rows(messages(spark, tables_dir), "id", "ts")
    return rows.groupBy(F.to_date("ts").alias("day"), "player").agg(
        F.approx_count_distinct("id", REACH_RSD).alias("posts_estimate")
    )


# Heavy hitters: report players above this share of all mentions. The
# frequent-items sketch tracks enough items that its error stays far below
# half of the share.
HEAVY_SHARE = 0.01
SKETCH_ITEMS = 8192
SKETCH_K = 1000


def approx_top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with at least about 1 % of all mentions, from a mergeable
    frequent-items sketch instead of an exact count per player."""
    rows = mention_rows(messages(spark, tables_dir))
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(player, {SKETCH_K}, {SKETCH_ITEMS})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("player"), F.col("t.count").cast("bigint").alias("mentions_estimate"), "n")
        .where(F.col("mentions_estimate") >= F.lit(0.75 * HEAVY_SHARE) * F.col("n"))
        .select("player", "mentions_estimate")
    )


def _post_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post (distinct id) with the sorted distinct players of its messages."""
    rows = mention_rows(messages(spark, tables_dir), "id")
    return rows.groupBy("id").agg(F.array_sort(F.collect_set("player")).alias("players"))


def player_co_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts naming each unordered pair of distinct players together.

    Pairs come from each post's own athlete list, one first player at a time,
    so they stream into the pair counts, which combine map-side.
    """
    firsts = _post_players(spark, tables_dir).select("players", F.posexplode("players").alias("_n", "player_a"))
    later = F.slice("players", F.col("_n") + 2, F.size("players"))
    pairs = firsts.select("player_a", F.explode(later).alias("player_b"))
    return pairs.groupBy("player_a", "player_b").agg(F.count(F.lit(1)).alias("posts"))


# Co-mention edges need at least this many shared posts.
GROUP_MIN_POSTS = 3


def co_mention_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players clustered by frequent co-mentions (connected components)."""
    edges = player_co_mentions(spark, tables_dir).where(F.col("posts") >= GROUP_MIN_POSTS)
    comps = connected_components(edges, "player_a", "player_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("player"), F.col("component").alias("group_id"), "group_size"
    )


# Quiet gap that ends an activity session.
SESSION_GAP_MINUTES = 15


def player_mention_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, runs of mentions separated by gaps of 15 minutes or more.

    Two mentions in one 15-minute slot of the clock are always in one session,
    so mentions are first counted per player, slot and post. Only the slots are
    then put in order per player; their number grows with the time covered, not
    with how often a player is named.
    """
    gap = F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))
    slot = F.floor(F.unix_micros("ts") / F.lit(SESSION_GAP_MINUTES * 60_000_000))
    rows = mention_rows(messages(spark, tables_dir).where("ts IS NOT NULL"), "id", "ts")
    per_post = rows.groupBy("player", slot.alias("slot"), "id").agg(
        F.count(F.lit(1)).alias("mentions"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    slots = per_post.groupBy("player", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("player").orderBy("slot")
    previous = F.lag("last").over(in_order)
    start = F.when(previous.isNull() | (F.col("first") >= previous + gap), F.col("first"))
    sessions = slots.withColumn("_start", start).select(
        F.col("player").alias("_player"),
        F.col("slot").alias("_slot"),
        F.max("_start").over(in_order).alias("session_start"),
    )
    same_slot = F.col("player").eqNullSafe(F.col("_player")) & (F.col("slot") == F.col("_slot"))
    return (
        per_post.join(sessions, same_slot)
        .groupBy("player", "session_start")
        .agg(
            (F.max("last") + gap).alias("session_end"),
            F.sum("mentions").alias("mentions"),
            F.count_distinct("id").alias("posts"),
        )
    )


def latest_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the players source at its latest run with a name."""
    states = table(spark, tables_dir, "player_states")
    last = states.select(F.max("run_ts")).scalar()
    return states.where((F.col("run_ts") == last) & F.col("name").isNotNull()).select("id", "name")


def mention_player_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mentioned name linked to a player id by normalised name.

    Normalisation runs only on distinct names on both sides, then one
    equi-join on the normalised form decides matched/ambiguous/unmatched.
    """
    names = mention_rows(messages(spark, tables_dir)).groupBy("player").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    latest = latest_players(spark, tables_dir)
    # One normalisation pass over the distinct names of both sides.
    spellings = (
        names.select(F.col("player").alias("spelling"))
        .union(latest.select(F.col("name").alias("spelling")))
        .distinct()
        .withColumn("norm", normalize_name("spelling"))
    )
    names = names.join(spellings, names["player"].eqNullSafe(spellings["spelling"])).drop("spelling")
    players = (
        latest.join(spellings, latest["name"] == spellings["spelling"])
        .groupBy("norm")
        .agg(F.count_distinct("id").alias("ids"), F.min("id").alias("any_id"))
    )
    joined = names.join(players, "norm", "left")
    status = (
        F.when(F.col("ids") == 1, F.lit("matched"))
        .when(F.col("ids") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unmatched"))
    )
    return joined.select(
        "player",
        status.alias("status"),
        F.when(F.col("ids") == 1, F.col("any_id")).alias("player_id"),
        "mentions",
    )


# Letters, combining marks and digits: what may not stand right beside a name.
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"


def _pieces(text: str) -> Column:
    """A text cut into its words and the single characters between them."""
    return F.regexp_extract_all(F.col(text), F.lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]"), F.lit(0))


def _phrases(pieces: str, lengths: str) -> Column:
    """Every run of so many pieces with no word right beside it, each once."""
    size = F.size(pieces)

    def beside(place: Column) -> Column:  # whether the piece at a place (from 0) is a word
        return F.coalesce(F.get(F.col(pieces), place).rlike(f"^[{WORD_CHARACTERS}]"), F.lit(False))

    def of_length(n: Column) -> Column:
        starts = F.when(size >= n, F.sequence(F.lit(0), size - n)).otherwise(F.array().cast("array<int>"))
        free = F.filter(starts, lambda i: ~beside(i - 1) & ~beside(i + n))
        return F.transform(free, lambda i: F.array_join(F.slice(pieces, i + 1, n), ""))

    return F.array_distinct(F.flatten(F.transform(F.col(lengths), of_length)))


def tags_against_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete tags against the posts' own words: per player of the latest run,
    messages that tag the name, write it, or do both.

    A text is searched for all names at once: its phrases with as many pieces as
    some name has are joined to the names. Tags and phrases of a message are
    compared in its own row, so only names that are found are counted."""
    names = latest_players(spark, tables_dir).select("name").distinct().select(normalize_written(F.col("name")).alias("player"))
    names = names.where("player != ''").distinct().withColumn("pieces", _pieces("player"))
    lengths = names.agg(F.collect_set(F.size("pieces"))).scalar()
    posts = messages(spark, tables_dir).select(
        normalize_written(decode_json_string("tweet")).alias("text"),
        F.array_distinct(F.coalesce(F.transform(decoded_players(), normalize_written), F.array().cast("array<string>"))).alias("tagged"),
        lengths.alias("lengths"),
    )
    posts = posts.select("tagged", "lengths", F.coalesce(_pieces("text"), F.array().cast("array<string>")).alias("pieces"))
    posts = posts.select("tagged", _phrases("pieces", "lengths").alias("written"))

    def found(player: Column, tagged: Column, written: bool) -> Column:
        return F.struct(player.alias("player"), tagged.alias("tagged"), F.lit(written).alias("written"))

    in_text = F.transform("written", lambda x: found(x, F.coalesce(F.array_contains("tagged", x), F.lit(False)), True))
    not_in_text = F.transform(F.array_except("tagged", "written"), lambda x: found(x, F.lit(True), False))
    rows = posts.select(F.inline(F.concat(in_text, not_in_text))).join(names.select("player"), "player")
    return rows.groupBy("player").agg(
        F.count_if(F.col("tagged") & F.col("written")).alias("both"),
        F.count_if(~F.col("written")).alias("tagged_only"),
        F.count_if(~F.col("tagged")).alias("written_only"),
    )


def team_mentions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per team per UTC day of creation, credited to the player's
    team in the latest source run at or before the post's creation.

    Mentions are counted by name, day and run in force first, so that only
    counts are joined by player. The run in force comes from an equi-join on
    the day: each run's interval is listed once per day it touches, and the one
    containing the creation instant is kept.
    """
    matched = mention_player_match(spark, tables_dir).where(F.col("status") == "matched").select(
        "player", "player_id"
    )
    mentions = (
        mention_rows(messages(spark, tables_dir), "created_at")
        .select("player", created_instant("created_at").alias("created"))
        .withColumn("day", F.to_date("created"))
    )
    stored = table(spark, tables_dir, "player_states")
    states = stored.dropDuplicates(["id", "run_ts"])
    known_runs = run_times(stored)
    runs = run_steps(spark, known_runs).select(
        "run_ts", F.col("run_ts").cast("timestamp").alias("run_start"), F.col("next_run").cast("timestamp").alias("run_end")
    )
    # Closed intervals are listed once per day they touch; the open-ended
    # last interval only on its first day, and later mentions fall back to
    # the last run below.
    run_days = runs.withColumn(
        "day",
        F.explode(
            F.sequence(
                F.to_date("run_start"),
                F.coalesce(
                    F.to_date(F.col("run_end") - F.expr("INTERVAL 1 MICROSECOND")), F.to_date("run_start")
                ),
            )
        ),
    )
    last_run = F.lit(known_runs[-1] if known_runs else None).cast("timestamp_ntz")
    # Intervals are disjoint, so at most one run matches; a mention created
    # before the first run keeps a single row with no run.
    r = run_days.alias("r")
    m = mentions.alias("m")
    per_mention = m.join(
        r,
        (F.col("m.day") == F.col("r.day"))
        & (F.col("r.run_start") <= F.col("m.created"))
        & (F.col("r.run_end").isNull() | (F.col("m.created") < F.col("r.run_end"))),
        "left",
    ).select(
        F.col("m.day").alias("day"),
        "m.player",
        F.coalesce(
            F.col("r.run_ts"), F.when(F.col("m.created") >= last_run.cast("timestamp"), last_run)
        ).alias("run_ts"),
    )
    counts = per_mention.groupBy("day", "player", "run_ts").agg(F.count(F.lit(1)).alias("mentions"))
    teams = table(spark, tables_dir, "teams")
    with_team = (
        counts.join(matched, "player")
        .join(
            states.select(F.col("id").alias("player_id"), "run_ts", "team_id"),
            ["player_id", "run_ts"],
            "left",
        )
        .join(teams.select(F.col("id").alias("team_id"), "team"), "team_id", "left")
    )
    return with_team.groupBy("day", "team").agg(F.sum("mentions").alias("mentions"))


def team_mention_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's share of a day's matched mentions, crediting the team the
    player belonged to when the post was created (null team included).

    Built on the per-day team counts; the window per day runs over that
    day's teams only.
    """
    per_team = team_mentions_by_day(spark, tables_dir)
    day_total = F.sum("mentions").over(Window.partitionBy("day"))
    return per_team.select("day", "team", "mentions", (F.col("mentions") / day_total).alias("share"))


# --- reference SQL (DuckDB) stating what the queries above return ---------

_MESSAGES = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM tweet_records'
_MENTIONS = (
    f"SELECT m.*, json_extract_string(p.player, '$') AS player "
    f"FROM ({_MESSAGES}) m, unnest(m.players) AS p(player)"
)

FACT_TWEETS_SQL = f"""
SELECT md5(concat_ws('-', coalesce(CAST(tweet_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(player, '_dbt_utils_surrogate_key_null_'))) AS tweet_key,
       tweet_id, tweet, player
FROM (SELECT CAST(replace(m.id, '"', '') AS BIGINT) AS tweet_id, replace(m.tweet, '"', '') AS tweet,
             replace(p.player, '"', '') AS player
      FROM ({_MESSAGES}) m, unnest(m.players) AS p(player))
"""

EXPLODE_MENTIONS_SQL = f"""
SELECT topic, "partition", "offset", CAST(pos AS INTEGER) AS position, player, ts
FROM (SELECT topic, "partition", "offset", ts, unnest(players) AS player,
             generate_subscripts(players, 1) AS pos FROM ({_MESSAGES}))
"""

MENTION_TOTALS_SQL = f"""
SELECT player, count(*) AS mentions, count(DISTINCT id) AS posts, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_MENTIONS}) GROUP BY player
"""

CONFORM_RECORDS_SQL = """
SELECT topic, "partition", "offset", id, tweet AS text, players FROM tweet_records
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries
FROM tweet_records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

REPUBLISHED_POSTS_SQL = f"""
SELECT regexp_replace(id, '^"|"$', '', 'g') AS tweet_id, count(*) AS messages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_MESSAGES}) GROUP BY 1 HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM tweet_records))
WHERE nxt > "offset" + 1
"""

_LAGS = f"""
SELECT topic, "partition", "offset", regexp_replace(id, '^"|"$', '', 'g') AS tweet_id,
       CAST(regexp_replace(created_at, '^"|"$', '', 'g') AS TIMESTAMPTZ) AS created, ts,
       (epoch_us(ts) - epoch_us(CAST(regexp_replace(created_at, '^"|"$', '', 'g') AS TIMESTAMPTZ)))
         / 1000000.0 AS lag_seconds
FROM ({_MESSAGES})
"""

LATE_MESSAGES_SQL = f"SELECT * FROM ({_LAGS}) WHERE lag_seconds > 3600"

DAILY_PLAYER_REACH_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, player, count(DISTINCT id) AS posts, count(*) AS mentions
FROM ({_MENTIONS}) GROUP BY 1, 2
"""

SLIDING_MENTION_COUNTS_SQL = f"""
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 60) AS window_end, player, count(*) AS mentions
FROM (SELECT player, unnest(generate_series(s - 50, s, 10)) AS w
      FROM (SELECT player, CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10 AS s FROM ({_MENTIONS})))
GROUP BY w, player
"""

_HOURLY = f"""
SELECT date_trunc('hour', ts) AS hour_start, player, count(*) AS mentions FROM ({_MENTIONS}) GROUP BY 1, 2
"""

TOP_PLAYERS_PER_HOUR_SQL = f"""
SELECT hour_start, player, mentions, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY mentions DESC) AS rnk FROM ({_HOURLY}))
WHERE rnk <= 3
"""

TRENDING_PLAYERS_SQL = f"""
SELECT hour_start, player, mentions, baseline FROM (
  SELECT *, coalesce(sum(mentions) OVER (PARTITION BY player ORDER BY epoch(hour_start)
                     RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS baseline
  FROM ({_HOURLY}))
WHERE mentions >= 5 AND mentions >= 3 * baseline
"""

PLAYER_CO_MENTIONS_SQL = f"""
WITH pp AS (SELECT DISTINCT id, player FROM ({_MENTIONS}))
SELECT a.player AS player_a, b.player AS player_b, count(*) AS posts
FROM pp a JOIN pp b ON a.id = b.id AND a.player < b.player
GROUP BY 1, 2
"""

PLAYER_MENTION_SESSIONS_SQL = f"""
WITH m AS (SELECT player, ts, id FROM ({_MENTIONS})),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts >= prev + INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY player ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sess
      FROM (SELECT *, lag(ts) OVER (PARTITION BY player ORDER BY ts) AS prev FROM m))
SELECT player, min(ts) AS session_start, max(ts) + INTERVAL 15 MINUTE AS session_end,
       count(*) AS mentions, count(DISTINCT id) AS posts
FROM g GROUP BY player, sess
"""

MENTION_PLAYER_MATCH_SQL = f"""
WITH names AS (SELECT player, count(*) AS mentions FROM ({_MENTIONS}) GROUP BY player),
latest AS (SELECT DISTINCT id, name FROM player_states
           WHERE run_ts = (SELECT max(run_ts) FROM player_states) AND name IS NOT NULL),
norm_players AS (SELECT trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g')) AS norm,
                        count(DISTINCT id) AS ids, min(id) AS any_id FROM latest GROUP BY 1)
SELECT n.player, CASE WHEN ids = 1 THEN 'matched' WHEN ids > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status,
       CASE WHEN ids = 1 THEN any_id END AS player_id, n.mentions
FROM names n LEFT JOIN norm_players p
  ON trim(regexp_replace(lower(nfc_normalize(n.player)), '\\s+', ' ', 'g')) = p.norm
"""

_NORMAL = r"trim(regexp_replace(lower(nfc_normalize({})), '\s+', ' ', 'g'))"
TAGS_AGAINST_TEXTS_SQL = f"""
WITH names AS (SELECT DISTINCT {_NORMAL.format("name")} AS player FROM player_states
               WHERE run_ts = (SELECT max(run_ts) FROM player_states) AND {_NORMAL.format("name")} != ''),
m AS (SELECT DISTINCT ON (topic, "partition", "offset") {_NORMAL.format("json_extract_string(tweet, '$')")} AS text,
             list_transform(players, lambda x: {_NORMAL.format("json_extract_string(x, '$')")}) AS tags FROM tweet_records),
f AS (SELECT player, list_contains(tags, player) AS tagged,
             contains(text, player) AND regexp_matches(text, '(^|[^{WORD_CHARACTERS}])' || regexp_escape(player)
                                                             || '($|[^{WORD_CHARACTERS}])') AS written
      FROM names, m WHERE list_contains(tags, player) OR contains(text, player))
SELECT player, count(*) FILTER (WHERE tagged AND written) AS both, count(*) FILTER (WHERE NOT written) AS tagged_only,
       count(*) FILTER (WHERE NOT tagged) AS written_only
FROM f WHERE tagged OR written GROUP BY player
"""

TEAM_MENTIONS_BY_DAY_SQL = f"""
WITH matched AS (SELECT player, player_id FROM ({MENTION_PLAYER_MATCH_SQL}) WHERE status = 'matched'),
m AS (SELECT mt.player_id,
             CAST(json_extract_string(x.created_at, '$') AS TIMESTAMPTZ) AS created
      FROM ({_MENTIONS}) x JOIN matched mt USING (player)),
runs AS (SELECT DISTINCT timezone('UTC', run_ts) AS run_start, run_ts FROM player_states),
in_force AS (SELECT m.player_id, m.created, r.run_ts FROM m ASOF LEFT JOIN runs r ON m.created >= r.run_start),
st AS (SELECT DISTINCT id, run_ts, team_id FROM player_states)
SELECT CAST(timezone('UTC', a.created) AS DATE) AS day, t.team, count(*) AS mentions
FROM in_force a LEFT JOIN st ON st.id = a.player_id AND st.run_ts = a.run_ts
LEFT JOIN teams t ON t.id = st.team_id
GROUP BY 1, 2
"""

TEAM_MENTION_SHARE_BY_DAY_SQL = f"""
SELECT day, team, mentions, mentions / sum(mentions) OVER (PARTITION BY day) AS share
FROM ({TEAM_MENTIONS_BY_DAY_SQL})
"""
