"""Topic messages to athlete mentions.

A message is one distinct (topic, partition, offset); a redelivered copy is
an identical row and counts once. Deduplication hashes on those three
columns, which spread evenly, so no hot key forms there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import decode_json_string, iso_instant, strip_edge_quotes

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(MESSAGE_KEY)


def decoded_players(players: Column | str = "players") -> Column:
    """Players decoded from their JSON string literals, order and repeats kept."""
    arr = F.col(players) if isinstance(players, str) else players
    return F.transform(arr, decode_json_string)


def mention_rows(messages: DataFrame, *cols: str, decode: bool = True) -> DataFrame:
    """One row per players element (an empty array gives none), with ``cols``."""
    arr = decoded_players() if decode else F.col("players")
    return messages.select(*cols, F.explode(arr).alias("player"))


def created_instant(created_at: Column | str = "created_at") -> Column:
    """The post's creation instant from its JSON-literal ``created_at``."""
    return iso_instant(strip_edge_quotes(created_at))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def conform_schema(records: DataFrame, reader_fields: list[tuple[str, str]],
                   aliases: dict[str, str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Read records through a narrower reader schema.

    Each reader field is matched by name, else by its alias, and cast to its
    reader type; other fields are dropped. A reader field found under
    neither name fails the read instead of turning into nulls.
    """
    aliases = aliases or {}
    present = set(records.columns)
    cols = [F.col(c) for c in (carry or [])]
    for name, dtype in reader_fields:
        source = name if name in present else aliases.get(name)
        if source is None or source not in present:
            raise ValueError(f"reader field {name!r} is missing from the records")
        cols.append(F.col(source).cast(dtype).alias(name))
    return records.select(*cols)
