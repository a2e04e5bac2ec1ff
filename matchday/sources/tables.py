"""Batch and streaming readers for the warehouse's landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.session import filesystem

# Declared schemas of the landed tables. Streams need them up front, and
# batch reads use them so that a drifting file fails instead of silently
# changing a model.
TABLE_SCHEMAS: dict[str, str] = {
    name: ddl
    for name, ddl in {
        "feed_lines": "line_id bigint, received_at timestamp, source_file string, value string",
        "feed_rules": "rule_id int, tag string, "
        "terms array<struct<domain_id: string, entity_id: string>>",
        "tweet_records": "topic string, partition int, offset bigint, ts timestamp, key string, "
        "id string, tweet string, created_at string, players array<string>",
        "player_states": "run_ts timestamp_ntz, id bigint, name string, team_id int",
        "teams": "id int, team string",
        "player_changes": "lsn bigint, op string, changed_at timestamp, captured_at timestamp, "
        "id bigint, name string, team_id int",
        "listing_states": "run_ts timestamp_ntz, listid bigint, sellerid bigint, eventid int, "
        "dateid smallint, numtickets int, priceperticket decimal(12,2), "
        "totalprice decimal(12,2), listtime timestamp_ntz",
        "sample_lines": "file_name string, line_no int, line string",
        "ticket_events": "eventid bigint, eventname string, catid bigint, venueid bigint",
    }.items()
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one landed table; known tables are read with their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as an unbounded stream of its files.

    A table landed as a folder is watched for new files; a table landed as a
    single file is read through a glob that matches exactly that file, since
    a file stream needs a folder or a pattern.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    location, files = filesystem(spark, path)
    if files.isFile(location):
        folder, file_name = path.rsplit("/", 1)
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)
