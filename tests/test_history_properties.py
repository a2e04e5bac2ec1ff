"""Random change sequences: the stored Type 2 history against a direct model."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchday.operators.history import maintain_history
from matchday.plans.players import PLAYER_SPEC

SCHEMA = "run_ts timestamp_ntz, id bigint, name string, team_id int"
RUNS = [dt.datetime(2024, 1, d, 2, 0) for d in (1, 2, 3, 4)]

# One extract per run: for each of four made-up ids, absent or (name, team).
cell = st.one_of(st.none(), st.tuples(st.sampled_from(["Ada", "ada", "Bo", None]), st.sampled_from([1, 2, None])))
extracts = st.lists(st.lists(cell, min_size=4, max_size=4), min_size=1, max_size=4)


def model(runs):
    """Versions by direct application of the snapshot rules."""
    versions = []
    for run, cells in zip(RUNS, runs):
        for pid, c in enumerate(cells, start=1):
            open_v = [v for v in versions if v[0] == pid and v[4] is None]
            if c is None:
                if open_v:
                    open_v[0][4] = run
                continue
            if open_v and (open_v[0][1], open_v[0][2]) == c:
                continue
            if open_v:
                open_v[0][4] = run
            versions.append([pid, c[0], c[1], run, None])
    return sorted((tuple(v) for v in versions), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(extracts)
def test_history_matches_model_and_laws(spark, runs):
    rows = [(run, pid, c[0], c[1]) for run, cells in zip(RUNS, runs) for pid, c in enumerate(cells, start=1) if c]
    rows += rows[:1]  # an identical repeated row counts once
    src = spark.createDataFrame(rows, SCHEMA)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = maintain_history(spark, src, PLAYER_SPEC, os.path.join(root, "history"))
    got = sorted(
        ((r.id, r.name, r.team_id, r.dbt_valid_from, r.dbt_valid_to) for r in store.history().collect()), key=repr
    )
    used_runs = sorted({r[0] for r in rows})
    expected = model([runs[RUNS.index(r)] for r in used_runs]) if used_runs == RUNS[: len(used_runs)] else None
    if expected is not None:
        assert got == expected
    by_id = {}
    for pid, _, _, start, end in got:
        by_id.setdefault(pid, []).append((start, end))
    for spans in by_id.values():
        assert sum(end is None for _, end in spans) <= 1
        spans.sort(key=lambda s: s[0])
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2
    last = max(r[0] for r in rows) if rows else None
    current = {(pid, name, team) for pid, name, team, _, end in got if end is None}
    assert current == {(pid, c[0], c[1]) for run, pid, c0, c1 in rows if run == last for c in [(c0, c1)]}
    again = maintain_history(spark, src, PLAYER_SPEC, os.path.join(root, "history"))
    assert sorted(
        ((r.id, r.name, r.team_id, r.dbt_valid_from, r.dbt_valid_to) for r in again.history().collect()), key=repr
    ) == got
