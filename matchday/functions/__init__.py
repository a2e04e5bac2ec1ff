"""Column-returning helpers; everything here stays inside Spark's JVM."""

from matchday.functions.columns import (
    NULL_KEY_TOKEN,
    decode_json_string,
    iso_instant,
    json_literal,
    remove_quotes,
    scd_id,
    strict_cast,
    strip_edge_quotes,
    surrogate_key,
    text_of,
    version_key,
)
from matchday.functions.names import normalize_name, normalize_written

__all__ = [
    "NULL_KEY_TOKEN",
    "decode_json_string",
    "iso_instant",
    "json_literal",
    "normalize_name",
    "normalize_written",
    "remove_quotes",
    "scd_id",
    "strict_cast",
    "strip_edge_quotes",
    "surrogate_key",
    "text_of",
    "version_key",
]
