"""Scalar column functions: keys, hashes, JSON literals and instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Placeholder that stands for a null part inside a surrogate key, so that
# (null, "a") and ("", "a") hash differently.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

# Fixed text layouts used inside hashes and keys.
HASH_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
VERSION_KEY_FORMAT = "yyyyMMddHHmmss"

# ISO 8601 instant with a zone: date, 'T', time, optional fraction, then
# 'Z' or a numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_quotes(c: Column | str) -> Column:
    """Remove every double quote; backslashes and everything else stay."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def strip_edge_quotes(c: Column | str) -> Column:
    """Remove one leading and one trailing double quote, if present."""
    return F.regexp_replace(_col(c), r'^"|"$', "")


def json_literal(c: Column | str) -> Column:
    """Render a string as a JSON string literal: quoted, with quote,
    backslash and control characters escaped, all else unchanged."""
    return F.to_json(_col(c).cast("variant"))


def decode_json_string(c: Column | str) -> Column:
    """Decode a JSON string literal (outer quotes off, escapes resolved)."""
    return F.try_variant_get(F.try_parse_json(_col(c)), "$", "string")


def text_of(c: Column | str, data_type) -> Column:
    """Text rendering used inside hashes: decimals keep their scale and
    timestamps print as ``YYYY-MM-DD HH:MM:SS``."""
    c = _col(c)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, HASH_TIMESTAMP_FORMAT)
    # Decimals print with their scale (2.50 stays 2.50), other types plainly.
    return c.cast("string")


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; a null part
    becomes :data:`NULL_KEY_TOKEN`. Pass parts already rendered as text
    (see :func:`text_of`) when their text form matters."""
    return F.md5(
        F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_KEY_TOKEN)) for p in parts])
    )


def scd_id(key: Column | str, run_ts: Column) -> Column:
    """Version id: MD5 of the key, ``|`` and the run time as text."""
    return F.md5(
        F.concat(_col(key).cast("string"), F.lit("|"), F.date_format(run_ts, HASH_TIMESTAMP_FORMAT))
    )


def version_key(key: Column | str, run_ts: Column) -> Column:
    """Key of a Type 2 version: the natural key, ``-`` and the run time in
    whole seconds as ``yyyyMMddHHmmss``."""
    return F.concat(_col(key).cast("string"), F.lit("-"), F.date_format(run_ts, VERSION_KEY_FORMAT))


def iso_instant(c: Column | str) -> Column:
    """Read ISO 8601 text with a ``Z`` or numeric offset as a UTC instant;
    anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def strict_cast(c: Column | str, data_type: str, what: str = "value") -> Column:
    """Cast, failing the job on a value that does not convert (whatever the
    session's ANSI setting); null stays null."""
    c = _col(c)
    converted = c.try_cast(data_type)
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} as {data_type}: "), c.cast("string"))),
    ).otherwise(converted)
