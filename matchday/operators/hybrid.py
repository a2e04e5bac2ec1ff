"""Hybrid Type 1 / Type 2 dimension rows.

Type 2 columns and validity come from the history version ``t``. Type 1
columns are overwritten from the live source row ``s`` when the version's
Type 1 hash differs from the source's. ``d`` is the dimension's previous
row for the same version. A hash comparison with a missing side is false
(plain ``!=``, never null-safe), so a version whose key left the source
keeps its values.

First build (no previous dimension):

* Type 1 column: ``s`` if ``t`` is open and ``h(t) != h(s)``, else ``t``;
* ``dbt_updated_at``: the run time under the same condition, else ``t``'s.

Later runs:

* Type 1 column: ``s`` if ``d`` is open and ``h(d) != h(s)``, else ``d`` if
  it exists, else ``t``;
* ``dbt_updated_at``: the run time if ``t`` is open and ``h(d) != h(s)``,
  else ``d``'s if it exists, else ``t``'s.

The later-run value rule tests whether ``d`` is open while the timestamp
rule tests ``t``: when both kinds of column change in one run, the closing
version takes the new Type 1 values but keeps its old timestamp.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlay(t: DataFrame, s: DataFrame, d: DataFrame | None, *, key: str,
            type1: list[str], type1_hash: Callable[[Callable[[str], Column]], Column],
            run_ts: Column, output: list[str]) -> DataFrame:
    """Dimension rows that are new or changed (see module notes).

    In a first build ``t`` holds all history versions. Later it holds those the
    run inserted or closed, and ``d`` the open dimension rows before the run, at
    most one for each ``key``. The other versions are as ``d`` has them, and the
    row of an inserted version is the version itself.
    """
    live = s.select(key, *type1).withColumn("_s", F.lit(True)).alias("s")

    def differs_from_source(side: str) -> Column:
        """Whether the hashes differ. Equal values have equal hashes, so only rows with a difference are hashed."""
        equal = F.lit(True)
        for c in type1:
            equal = equal & F.col(f"{side}.{c}").eqNullSafe(F.col(f"s.{c}"))
        h_side, h_s = (type1_hash(lambda c, x=x: F.col(f"{x}.{c}")) for x in (side, "s"))
        return F.when(~equal & F.col("s._s"), h_side != h_s)

    if d is None:
        j = t.alias("t").join(live, F.col(f"t.{key}") == F.col(f"s.{key}"), "left")
        take_s = F.col("t.dbt_valid_to").isNull() & differs_from_source("t")
        values = {c: F.when(take_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) for c in type1}
        values["dbt_updated_at"] = F.when(take_s, run_ts).otherwise(F.col("t.dbt_updated_at"))
        return j.select(*[values.get(c, F.col(f"t.{c}")).alias(c) for c in output])

    ended = t.where(F.col("dbt_valid_to").isNotNull()).select(key, F.col("dbt_valid_to").alias("_end")).alias("t")
    j = d.select(*output).alias("d").join(live, F.col(f"d.{key}") == F.col(f"s.{key}"), "left")
    j = j.join(ended, F.col(f"d.{key}") == F.col(f"t.{key}"), "left")
    differs = differs_from_source("d")
    end = F.col("t._end")
    values = {c: F.when(differs, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")) for c in type1}
    values["dbt_updated_at"] = F.when(end.isNull() & differs, run_ts).otherwise(F.col("d.dbt_updated_at"))
    values["dbt_valid_to"] = end
    changed = j.where(differs | end.isNotNull()).select(*[values.get(c, F.col(f"d.{c}")).alias(c) for c in output])
    return changed.unionByName(t.where(F.col("dbt_valid_to").isNull()).select(*output))
