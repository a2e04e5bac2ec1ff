"""Generated feed lines: Spark's reject reasons against the plain-Python rule."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchday.operators.feed import parse_lines
from tests.test_feed import python_reason

# Made-up annotation and post shapes, including malformed ones.
text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


def maybe(s):
    """A value or JSON null."""
    return st.one_of(st.none(), s)


domain_id = st.one_of(st.sampled_from(["60", "26", "47"]), st.sampled_from([60, 26]))
domain = st.fixed_dictionaries({}, optional={"id": maybe(domain_id)})
entity = st.fixed_dictionaries({}, optional={"id": maybe(st.just("81")), "name": maybe(text)})
annotation = st.one_of(
    st.fixed_dictionaries(
        {}, optional={"domain": st.one_of(domain, st.just(5)), "entity": st.one_of(entity, st.just([]))}
    ),
    st.just(3),
)
data = st.fixed_dictionaries(
    {},
    optional={
        "id": maybe(st.one_of(st.just("19"), st.just(19))),
        "text": maybe(text),
        "created_at": maybe(st.just("2026-03-01T00:00:00Z")),
        "context_annotations": maybe(st.one_of(st.lists(annotation, max_size=3), st.just("x"))),
        "lang": maybe(st.just("en")),
    },
)
line = st.one_of(
    st.builds(lambda d: json.dumps({"data": d}, ensure_ascii=False), data),
    st.builds(lambda d: json.dumps({"data": d})[:-3], data),
    st.sampled_from(["", "  ", "[1]", "42", "null", '"s"', "{bad", '{"errors": []}', '{"data": 5}']),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_reasons_match_python_rule(spark, values):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, t, "made-up.jsonl", v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, source_file string, value string")
    got = {r.line_id: r.reason for r in parse_lines(lines).select("line_id", "reason").collect()}
    assert got == {i: python_reason(v) for i, v in enumerate(values)}
