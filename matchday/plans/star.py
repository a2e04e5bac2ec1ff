"""Star-schema views joining the mention fact to the player dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import decode_json_string, remove_quotes, strict_cast, surrogate_key
from matchday.operators.mentions import created_instant
from matchday.plans.players import dimension_rows, player_history_snapshot, teams
from matchday.plans.players import PLAYER_HISTORY_SNAPSHOT_SQL
from matchday.plans.topic import MENTION_PLAYER_MATCH_SQL, mention_player_match, messages


def mentions_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mention fact row with the player dimension version in force
    when the post was created.

    The mentioned name links to a player id when it matches exactly one
    player (as in the name-matching report); the version is the one whose
    validity interval contains the creation instant. Names and versions are
    joined first, into one row per name with that player's few versions, so
    mentions are joined once; a name in a large share of posts is split by
    adaptive skew handling.
    """
    rows = messages(spark, tables_dir).select(
        strict_cast(remove_quotes("id"), "bigint", "post id").alias("tweet_id"),
        created_instant("created_at").alias("created"),
        F.explode("players").alias("_element"),
    ).select(
        "tweet_id",
        "created",
        remove_quotes("_element").alias("player"),
        decode_json_string("_element").alias("_decoded"),
    ).withColumn(
        "tweet_key", surrogate_key(F.col("tweet_id").cast("string"), F.col("player"))
    )
    matched = (
        mention_player_match(spark, tables_dir)
        .where(F.col("status") == "matched")
        .select(F.col("player").alias("_decoded"), "player_id")
    )
    dim = dimension_rows(player_history_snapshot(spark, tables_dir), teams(spark, tables_dir)).select(
        F.col("player_id").alias("_pid"),
        "player_key",
        "team",
        F.col("dbt_valid_from").cast("timestamp").alias("_from"),
        F.col("dbt_valid_to").cast("timestamp").alias("_to"),
    )
    version = F.struct("_from", "_to", "player_key", "team")
    names = (
        matched.join(dim, F.col("player_id") == F.col("_pid"), "left")
        .groupBy("_decoded", "player_id")
        .agg(F.collect_list(version).alias("_versions"))
    )
    created = F.col("created")
    in_force = F.filter(
        "_versions", lambda v: (v["_from"] <= created) & (v["_to"].isNull() | (created < v["_to"]))
    )
    joined = rows.join(names, "_decoded", "left").withColumn("_version", F.get(in_force, F.lit(0)))
    return joined.select(
        "tweet_key", "tweet_id", "player", "player_id", "_version.player_key", "_version.team"
    )


MENTIONS_STAR_SQL = f"""
WITH m AS (
  SELECT CAST(replace(x.id, '"', '') AS BIGINT) AS tweet_id,
         CAST(json_extract_string(x.created_at, '$') AS TIMESTAMPTZ) AS created,
         replace(p.e, '"', '') AS player, json_extract_string(p.e, '$') AS decoded
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tweet_records) x, unnest(x.players) AS p(e)),
matched AS (SELECT player AS decoded, player_id FROM ({MENTION_PLAYER_MATCH_SQL}) WHERE status = 'matched'),
dim AS (
  SELECT md5(concat_ws('-', coalesce(CAST(h.id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                            coalesce(h.name, '_dbt_utils_surrogate_key_null_'),
                            coalesce(t.team, '_dbt_utils_surrogate_key_null_'))) AS player_key,
         h.id AS pid, t.team, timezone('UTC', h.dbt_valid_from) AS vf, timezone('UTC', h.dbt_valid_to) AS vt
  FROM ({PLAYER_HISTORY_SNAPSHOT_SQL}) h LEFT JOIN teams t ON t.id = h.team_id)
SELECT md5(concat_ws('-', coalesce(CAST(m.tweet_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(m.player, '_dbt_utils_surrogate_key_null_'))) AS tweet_key,
       m.tweet_id, m.player, mt.player_id, d.player_key, d.team
FROM m LEFT JOIN matched mt ON mt.decoded = m.decoded
LEFT JOIN dim d ON d.pid = mt.player_id AND d.vf <= m.created AND (d.vt IS NULL OR m.created < d.vt)
"""
