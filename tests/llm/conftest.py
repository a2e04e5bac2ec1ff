"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, size int, id string, start string, key string, "
    "block string, component string"
)


@pytest.fixture()
def documents(spark):
    """Build a table whose extra columns have names that operators use themselves."""

    def build(rows):
        full = [(doc_id, text, lang, source, 7, "x", "x", "x", "x", "x") for doc_id, text, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)

    return build


@pytest.fixture()
def odd_rows():
    """Nulls, empty and very long texts, near and exact copies, shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(900)]
    base, passage = rng.choices(words, k=150), rng.choices(words, k=30)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", None), (4, "one two", None, "b"), (5, "One  two", "en", "b")]
    rows.append((6, " ".join(rng.choices(words, k=9000)), "en", "a"))
    for i in range(10, 40):
        text = list(base)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(150)] = rng.choice(words)
        rows.append((i, rng.choice((" ", "\n")).join(text), "en", "a"))
    for i in range(40, 60):
        text = rng.choices(words, k=rng.randint(5, 80))
        rows.append((i, " ".join([*text, *(passage if i % 3 else []), *text[:4]]), "de", "c"))
    return rows
