"""Feed lines to posts: validation, parsing, rule tags and athlete names.

A feed line is accepted when its value is a JSON object whose ``data``
object has non-null ``id``, ``text``, ``created_at`` and an array
``context_annotations``, and every athlete annotation (domain 60) names its
entity. Every other line is rejected with the first reason that applies.

All of this is row-local: one JSON parse per line into a variant, then
built-in variant and higher-order array functions. Nothing here shuffles,
so the feed is processed where it lands, in batch or in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from matchday.functions import iso_instant, json_literal

# Domain id of athlete annotations.
ATHLETE_DOMAIN = "60"

# Reject reasons, in the order they are tested.
BLANK, MALFORMED, NOT_OBJECT, NO_DATA, MISSING_FIELD = (
    "blank",
    "malformed",
    "not_object",
    "no_data",
    "missing_field",
)

# Closes the two-element array in which each line is parsed.
END_OF_LINE = "\u241eend of line\u241e"

_DATA_STRUCT = (
    "struct<id variant, text variant, created_at variant, lang variant, "
    "context_annotations variant>"
)


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    The columns are produced by a one-row generator. The optimizer neither
    inlines generator outputs into later expressions nor pushes filters on
    them below the generator, so an expensive expression (a JSON parse) is
    not repeated inside every filter and projection that uses its result.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    )


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed post fields and a ``reason`` (null when accepted).

    Added columns: ``reason``, ``tweet_id`` (text), ``text`` (decoded),
    ``created_at_text``, ``lang`` and ``annotations`` (array of
    ``domain_id``, ``entity_id``, ``name``; ids as text without quotes).
    Each line is parsed once.
    """
    value = F.col(value_col)
    # The parser stops after the first value, so the line is parsed as the first
    # of two array elements: text after its value breaks the array or adds to it.
    wrapped = F.concat(F.lit("["), value, F.lit(f',"{END_OF_LINE}"]'))
    staged = evaluate_once(
        lines, {"_pair": F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")}
    )
    whole = (F.size("_pair") == 2) & (_text(F.get("_pair", F.lit(1))) == END_OF_LINE)
    staged = evaluate_once(staged, {"_parsed": F.when(whole, F.get("_pair", F.lit(0)))}).drop("_pair")
    staged = evaluate_once(
        staged, {"_data": F.try_variant_get(F.col("_parsed"), "$.data", _DATA_STRUCT)}
    )
    anns_raw = F.try_variant_get(F.col("_data.context_annotations"), "$", "array<variant>")
    annotations = F.transform(
        anns_raw,
        lambda a: F.struct(
            F.try_variant_get(a, "$.domain.id", "string").alias("domain_id"),
            F.try_variant_get(a, "$.entity.id", "string").alias("entity_id"),
            F.try_variant_get(a, "$.entity.name", "string").alias("name"),
        ),
    )
    staged = evaluate_once(
        staged,
        {
            "tweet_id": _text(F.col("_data.id")),
            "text": _text(F.col("_data.text")),
            "created_at_text": _text(F.col("_data.created_at")),
            "lang": _text(F.col("_data.lang")),
            "annotations": annotations,
        },
    )
    unnamed_athlete = F.exists(
        "annotations", lambda a: (a["domain_id"] == ATHLETE_DOMAIN) & a["name"].isNull()
    )
    missing = (
        F.col("tweet_id").isNull()
        | F.col("text").isNull()
        | F.col("created_at_text").isNull()
        | F.col("annotations").isNull()
        | unnamed_athlete
    )
    reason = (
        F.when(value.rlike(r"^\s*$"), F.lit(BLANK))
        .when(F.col("_parsed").isNull(), F.lit(MALFORMED))
        .when(~value.rlike(r"^\s*\{"), F.lit(NOT_OBJECT))
        .when(F.col("_data").isNull(), F.lit(NO_DATA))
        .when(missing, F.lit(MISSING_FIELD))
    )
    return evaluate_once(staged, {"reason": reason}).drop("_parsed", "_data")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def entity_names(annotations: Column | str = "annotations", domain: str = ATHLETE_DOMAIN) -> Column:
    """Names of the annotations of one domain, in order, repeats kept; an
    empty array when there are none."""
    anns = F.col(annotations) if isinstance(annotations, str) else annotations
    return F.transform(F.filter(anns, lambda a: a["domain_id"] == domain), lambda a: a["name"])


def athlete_names(annotations: Column | str = "annotations") -> Column:
    """Names of athlete annotations, in order, repeats kept."""
    return entity_names(annotations, ATHLETE_DOMAIN)


RULES_TYPE = ArrayType(
    StructType(
        [
            StructField("rule_id", StringType()),
            StructField("tag", StringType()),
            StructField(
                "terms",
                ArrayType(
                    StructType(
                        [
                            StructField("domain_id", StringType()),
                            StructField("entity_id", StringType()),
                        ]
                    )
                ),
            ),
        ]
    )
)


def rules_literal(rules: DataFrame) -> Column:
    """The rule set as one constant array column, ordered by ``rule_id``.

    Rules are a small control table (a tagged filter configuration). Its
    size is checked before it is inlined, so the plan never embeds an
    unbounded table.
    """
    rows = (
        rules.select("rule_id", "tag", "terms")
        .orderBy("rule_id")
        .collect()
    )
    items = [
        F.struct(
            F.lit(str(r["rule_id"])).alias("rule_id"),
            F.lit(r["tag"]).cast("string").alias("tag"),
            F.array(
                *[
                    F.struct(
                        F.lit(t["domain_id"]).cast("string").alias("domain_id"),
                        F.lit(t["entity_id"]).cast("string").alias("entity_id"),
                    )
                    for t in (r["terms"] or [])
                ]
            ).alias("terms"),
        )
        for r in rows
    ]
    return F.array(*items).cast(RULES_TYPE)


def matching_tags(rules: Column, annotations: Column | str = "annotations") -> Column:
    """Tags of every rule met by the annotations, in rule order.

    A term is met by an annotation with its domain id and, when the term
    names one, its entity id; terms are ANDed and rules ORed.
    """
    anns = F.col(annotations) if isinstance(annotations, str) else annotations

    def term_met(t: Column) -> Column:
        return F.exists(
            anns,
            lambda a: (a["domain_id"] == t["domain_id"])
            & (t["entity_id"].isNull() | (a["entity_id"] == t["entity_id"])),
        )

    matched = F.filter(rules, lambda r: F.forall(r["terms"], term_met))
    return F.transform(matched, lambda r: r["tag"])


def topic_records(posts: DataFrame, *extra: str) -> DataFrame:
    """Keyed topic records: id, tweet and created_at as JSON string literals,
    key equal to id, and the athletes as JSON string literals. ``extra``
    columns of the posts are carried along."""
    return posts.select(
        "line_id",
        *extra,
        json_literal("tweet_id").alias("key"),
        json_literal("tweet_id").alias("id"),
        json_literal("text").alias("tweet"),
        json_literal("created_at_text").alias("created_at"),
        F.transform(athlete_names(), json_literal).alias("players"),
        "tags",
    )


def created_instant(created_at_text: Column | str = "created_at_text") -> Column:
    return iso_instant(created_at_text)
