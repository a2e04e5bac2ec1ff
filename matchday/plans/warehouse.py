"""Jobs over the whole warehouse: its full build, and the erasure of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import normalize_name, remove_quotes
from matchday.operators.incremental import materialize
from matchday.operators.mentions import decoded_players, mention_rows
from matchday.plans.common import prepare
from matchday.plans.feed import fact_rows
from matchday.plans.listings import LISTING_HISTORY_SNAPSHOT_SQL, build_listing_warehouse
from matchday.plans.players import (
    DIM_PLAYERS_SQL,
    PLAYER_HISTORY_SNAPSHOT_SQL,
    build_player_warehouse,
)
from matchday.plans.streams import DEFAULT_RECORDS_PER_FILE, LAND_TWEETS_SQL
from matchday.plans.topic import FACT_TWEETS_SQL, MENTION_TOTALS_SQL
from matchday.session import filesystem, new_run_dir
from matchday.sources import read_table_stream
from matchday.streaming.jobs import (
    LANDING_SCHEMA,
    archive_folders,
    archive_stream,
    land_stream,
    read_archive,
    rewrite_archive,
)

LANDING_KEY = ["__connect_topic", "__connect_partition", "__connect_offset"]
TABLE_KEYS = {
    "land_tweets": LANDING_KEY,
    "fact_tweets": ["tweet_key"],
    "player_history_snapshot": ["dbt_scd_id"],
    "dim_players": ["player_key"],
    "listing_history_snapshot": ["listing_key"],
    "dim_listing": ["listing_key"],
}


def _landed(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Land the topic in the job's folder and read the landing table."""
    prepare(spark)
    land_stream(read_table_stream(spark, tables_dir, "tweet_records"), f"{job}/land_tweets", f"{job}/checkpoints/land")
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{job}/land_tweets")


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish all warehouse tables, then report what each holds.

    The topic is landed before the fact reads it; each source extract goes
    through its history and then its dimension before the next extract starts.
    The tables are published as Parquet below one new folder, where other jobs
    can read them. Returns ``rows`` and ``distinct_keys`` of each table, also of
    an empty one."""
    job = new_run_dir(spark, "warehouse_build")
    landing = _landed(spark, tables_dir, job)
    players = build_player_warehouse(spark, tables_dir, f"{job}/players")
    listings = build_listing_warehouse(spark, tables_dir, f"{job}/listings")
    built = {
        "fact_tweets": fact_rows(landing),
        "player_history_snapshot": players.history.history(),
        "dim_players": players.dim(spark),
        "listing_history_snapshot": listings.history.history(),
        "dim_listing": listings.dimension(),
    }
    published = {"land_tweets": landing} | {
        name: materialize(rows, name, "table", f"{job}/{name}") for name, rows in built.items()
    }
    report = None
    for name, keys in TABLE_KEYS.items():
        line = published[name].agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*keys).alias("distinct_keys"))
        line = line.select(F.lit(name).alias("table_name"), "rows", "distinct_keys")
        report = line if report is None else report.union(line)
    return report


def posts_naming(messages: DataFrame, player: str) -> DataFrame:
    """Ids of the posts that name a player in any of their messages, whatever
    the case, spacing and Unicode form of the name.

    Only the player's own spellings are gathered, as one array, so the mentions
    of a player in a large share of all posts are filtered where they lie."""
    wanted = normalize_name(F.lit(player))
    spellings = mention_rows(messages).distinct().where(normalize_name("player") == wanted)
    spelled = spellings.agg(F.collect_set("player")).scalar()
    return messages.where(F.arrays_overlap(decoded_players(), spelled)).select("id").distinct()


def erase_athlete_posts(spark: SparkSession, tables_dir: str, player: str | None = None) -> DataFrame:
    """Erase every post that names an athlete from the archive, the landing
    table and the mention fact, and report how many rows went and stayed.

    The three tables are built from the topic in a new folder. Each is written
    again without the posts; once all three are complete, the versions that
    still hold the posts are deleted. Without ``player`` the most mentioned name
    is erased, ties going to the smallest in code point order."""
    job = new_run_dir(spark, "erase_athlete_posts")
    landing = _landed(spark, tables_dir, job)
    archive = f"{job}/archive"
    topic = read_table_stream(spark, tables_dir, "tweet_records")
    archive_stream(topic, archive, f"{job}/checkpoints/archive", DEFAULT_RECORDS_PER_FILE)
    archived = read_archive(spark, archive)
    fact = materialize(fact_rows(landing), "fact", "table", f"{job}/fact")
    if player is None:
        most = mention_rows(archived).groupBy("player").count().orderBy(F.desc("count"), "player").first()
        player = most.player if most else ""

    posts = posts_naming(archived, player).persist()
    number = remove_quotes("id").cast("bigint")

    def without(rows: DataFrame, post: Column, erased: Column) -> DataFrame:
        return rows.join(posts.select(erased.alias("_erased")), post == F.col("_erased"), "left_anti")

    old_archive = archive_folders(spark, archive)
    rewrite_archive(spark, archive, lambda rows: without(rows, F.col("id"), F.col("id")), DEFAULT_RECORDS_PER_FILE)
    without(landing, F.col("id"), F.col("id")).write.partitionBy(*LANDING_KEY[:2]).parquet(f"{job}/land_tweets_kept")
    without(fact, F.col("tweet_id"), number).write.parquet(f"{job}/fact_kept")
    posts.unpersist()

    before = {"archive": archived.count(), "landing": landing.count(), "fact": fact.count()}
    for old in (*old_archive, f"{job}/land_tweets", f"{job}/fact"):
        folder, files = filesystem(spark, old)
        files.delete(folder, True)
    kept = {
        "archive": read_archive(spark, archive),
        "landing": spark.read.schema(LANDING_SCHEMA).parquet(f"{job}/land_tweets_kept"),
        "fact": spark.read.schema(fact.schema).parquet(f"{job}/fact_kept"),
    }
    report = None
    for name, rows in kept.items():
        line = rows.agg(F.count(F.lit(1)).alias("kept")).select(
            F.lit(name).alias("table_name"), (F.lit(before[name]) - F.col("kept")).alias("removed"), "kept"
        )
        report = line if report is None else report.union(line)
    return report


# --- reference SQL (DuckDB) ----------------------------------------------

WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT {key}) AS distinct_keys FROM ({sql})"
    for name, key, sql in (
        ("land_tweets", "(__connect_topic, __connect_partition, __connect_offset)", LAND_TWEETS_SQL),
        ("fact_tweets", "tweet_key", FACT_TWEETS_SQL),
        ("player_history_snapshot", "dbt_scd_id", PLAYER_HISTORY_SNAPSHOT_SQL),
        ("dim_players", "player_key", DIM_PLAYERS_SQL),
        ("listing_history_snapshot", "listing_key", LISTING_HISTORY_SNAPSHOT_SQL),
        # The dimension has one row for each version of the history.
        ("dim_listing", "listing_key", LISTING_HISTORY_SNAPSHOT_SQL),
    )
)

_NORMAL = r"trim(regexp_replace(lower(nfc_normalize({})), '\s+', ' ', 'g'))"
ERASE_ATHLETE_POSTS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tweet_records),
top AS (SELECT player FROM ({MENTION_TOTALS_SQL}) ORDER BY mentions DESC, player LIMIT 1),
named AS (SELECT DISTINCT m.id FROM m, unnest(m.players) AS p(player), top
          WHERE {_NORMAL.format("json_extract_string(p.player, '$')")} = {_NORMAL.format("top.player")}),
r AS (SELECT m.id IN (SELECT id FROM named) AS gone, len(m.players) AS mentions FROM m)
SELECT t.table_name, CAST(sum(CASE WHEN gone THEN n ELSE 0 END) AS BIGINT) AS removed,
       CAST(sum(CASE WHEN gone THEN 0 ELSE n END) AS BIGINT) AS kept
FROM (SELECT 'archive' AS table_name, gone, 1 AS n FROM r
      UNION ALL SELECT 'landing', gone, 1 FROM r
      UNION ALL SELECT 'fact', gone, mentions FROM r) t
GROUP BY t.table_name
"""
