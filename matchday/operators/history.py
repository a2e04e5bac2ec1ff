"""Type 2 history: snapshot steps over a stored, run-by-run history.

A history holds one row per key and validity interval ``[dbt_valid_from,
dbt_valid_to)``; a null end marks the open (current) version.

Each run joins the open versions once with its source on the natural key and
writes only the versions it changed: those it closed and those it inserted.
The store keeps each run's output in its own folder, split by
``state=open|closed``:

* a closed version never changes again, so its row is final;
* a key has at most one open version: the open row of the last run that wrote
  anything for the key. Open rows of earlier runs are out of date.

A run compares the open versions with the source extract; what it computes and
writes beyond that follows the number of changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from matchday.functions import scd_id
from matchday.session import read_markers, write_marker

HISTORY_COLUMNS = ["dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]


@dataclass
class Scd2Spec:
    """What a Type 2 snapshot tracks.

    ``columns`` are the source columns stored in every version, ``check``
    the ones whose change (null-safe) starts a new version. With
    ``hard_deletes`` an open version whose key left the source is closed.
    ``on_insert`` adds computed columns; each is ``make(source_col, run_ts)``
    where ``source_col(name)`` gives a column of the source row that the version
    was inserted from, and ``run_ts`` the time of that run. It depends on nothing else.
    """

    key: str
    columns: list[str]
    check: list[str]
    hard_deletes: bool
    on_insert: dict[str, Callable[[Callable[[str], Column], Column], Column]] = field(
        default_factory=dict
    )
    leading: list[str] = field(default_factory=list)

    @property
    def output(self) -> list[str]:
        extra = [c for c in self.on_insert if c not in self.leading]
        return self.leading + self.columns + extra + HISTORY_COLUMNS

    @property
    def computed(self) -> list[str]:
        """The columns that follow from the others."""
        return [*self.on_insert, "dbt_scd_id"]

    @property
    def stored(self) -> list[str]:
        """The columns that the others are computed from."""
        return [c for c in self.output if c not in self.computed]

    def with_computed(self, versions: DataFrame) -> DataFrame:
        """Versions in ``output`` order, with the columns that follow from their values and start."""
        computed = {name: make(F.col, F.col("dbt_valid_from")) for name, make in self.on_insert.items()}
        computed["dbt_scd_id"] = scd_id(F.col(self.key), F.col("dbt_valid_from"))
        others = [c for c in versions.columns if c not in self.output]
        return versions.select(*[computed[c].alias(c) if c in computed else F.col(c) for c in self.output], *others)


def one_row_per_key(extract: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The extract with one row per key; the job fails on a null key or on
    two different rows for one key. Identical repeated rows count once.

    One aggregation per key keeps, for every column, its least and greatest
    value and how many rows have it set. Rows of a key are all identical
    exactly when each column has one value and is set in all rows or none,
    so the check rides on the deduplication itself; every buffer is a plain
    value, so the aggregation stays hash-based. Most keys have one row, so rows
    move to their key as they are, which is smaller than the aggregated values.
    """
    values = [c for c in columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in values:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_set_{c}")]
    grouped = extract.select(*columns).repartition(key).groupBy(key).agg(*aggs)
    bad = F.col(key).isNull()
    for c in values:
        bad = bad | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
        bad = bad | ((F.col(f"_set_{c}") > 0) & (F.col(f"_set_{c}") < F.col("_n")))
    # A filter is evaluated for every row and keeps the key column as it is,
    # so the result stays hash-partitioned on the key for the join after it.
    guard = F.when(
        bad,
        F.raise_error(
            F.concat(F.lit(f"extract has a null or repeated {key}: "), F.coalesce(F.col(key).cast("string"), F.lit("null")))
        ),
    ).otherwise(F.lit(True))
    return grouped.where(guard).select(
        *[F.col(key) if c == key else F.col(f"_lo_{c}").alias(c) for c in columns]
    )


def snapshot_step(open_versions: DataFrame | None, source: DataFrame, spec: Scd2Spec,
                  run_ts: Column) -> DataFrame:
    """Versions that one snapshot run closes or inserts, in ``spec.output`` order.

    ``source`` holds one row per key (identical repeats already removed).
    One outer join on the key classifies every key. An open version is closed at
    ``run_ts`` on a change or, with hard deletes, on absence. Computed columns
    follow from the values and start of a version, so only the versions in the
    result have them computed, and open versions move without them.
    """
    never = F.lit(None).cast("timestamp_ntz")
    inserted = {"dbt_updated_at": run_ts, "dbt_valid_from": run_ts, "dbt_valid_to": never}
    if open_versions is None:
        rows = source.select(*spec.columns, *[value.alias(name) for name, value in inserted.items()])
    else:
        o = open_versions.select(*spec.columns, "dbt_updated_at", "dbt_valid_from").withColumn("_o", F.lit(True))
        s = source.select(*spec.columns).withColumn("_s", F.lit(True))
        joined = o.alias("o").join(
            s.alias("s"), F.col(f"o.{spec.key}") == F.col(f"s.{spec.key}"), "full" if spec.hard_deletes else "right"
        )
        has_o, has_s = F.col("o._o").isNotNull(), F.col("s._s").isNotNull()
        same = F.lit(True)
        for c in spec.check:
            same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
        # A key on one side only is a new or an absent one.
        touched = joined.where(~(has_o & has_s & same))
        kept = [*spec.columns, "dbt_updated_at", "dbt_valid_from"]
        old = F.struct(*[F.col(f"o.{c}").alias(c) for c in kept], run_ts.alias("dbt_valid_to"))
        new = F.struct(
            *[F.col(f"s.{c}").alias(c) for c in spec.columns], *[value.alias(name) for name, value in inserted.items()]
        )
        rows = touched.select(F.inline(F.array_compact(F.array(F.when(has_o, old), F.when(has_s, new)))))
    return spec.with_computed(rows)


def is_current(valid_to: Column | str = "dbt_valid_to") -> Column:
    """Whether a version is open (its validity has no end)."""
    return (F.col(valid_to) if isinstance(valid_to, str) else valid_to).isNull()


def run_literal(run_text: str) -> Column:
    """A run time, written as text, as a ``timestamp_ntz`` constant."""
    return F.lit(run_text).cast("timestamp_ntz")


def run_times(extracts: DataFrame, run_col: str = "run_ts") -> list[str]:
    """Distinct run times of a multi-run extract table, ascending, as text.

    This is the list of source extracts (one per scheduled run), not data.
    """
    rows = (
        extracts.select(run_col)
        .distinct()
        .select(F.date_format(run_col, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("r"))
        .orderBy("r")
        .collect()
    )
    return [r["r"] for r in rows]


def run_files(extracts: DataFrame, run_col: str = "run_ts") -> dict[str, list[str]]:
    """Run times as in :func:`run_times`, each with the files that hold its rows.

    ``extracts`` reads stored files. The pairs are as many as the files if each
    extract is stored in files of its own."""
    run = F.date_format(run_col, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("run")
    pairs = extracts.select(run_col, F.col("_metadata.file_path").alias("file")).distinct().select(run, "file")
    files: dict[str, list[str]] = {}
    for row in pairs.orderBy("run", "file").collect():
        files.setdefault(row.run, []).append(row.file)
    return files


def run_steps(spark: SparkSession, runs: list[str]) -> DataFrame:
    """Each run time (``run_ts``) with the run after it (``next_run``, null for
    the last). The rows are constants of the plan, so their size is known."""
    times = F.lit(runs).cast("array<timestamp_ntz>")
    numbered = spark.range(1).select(F.posexplode(times).alias("_n", "run_ts"))
    return numbered.select("run_ts", F.get(times, F.col("_n") + 1).alias("next_run"))


def check_run_seconds(runs: list[str]) -> None:
    """Version keys have one-second resolution: two runs may not share a second."""
    for a, b in zip(runs, runs[1:]):
        if a[:19] == b[:19]:
            raise ValueError(f"runs {a} and {b} fall in the same second")


class HistoryStore:
    """Run-by-run storage of a Type 2 history under ``root``.

    ``runs/take=T/seq=N/state=open|closed`` holds the rows run N changed and
    ``_progress/T-N`` records that run N completed, with its run time. Runs that
    are done again, because an earlier extract came late, go to a new take:
    from its first run on it replaces the older ones, whose files stay for
    readers that already started.

    With a ``spec``, the columns it computes are not stored. They are long hashes,
    so readers get them computed from the stored ones, after any join on the key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, spec: Scd2Spec | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.spec = spec
        self.schema = None

    def _valid(self) -> list[tuple[int, str]]:
        """Take and run time of the runs that count, oldest first."""
        valid: list[tuple[int, str]] = []
        for name, text in sorted(read_markers(self.spark, f"{self.root}/_progress").items()):
            take, seq = map(int, name.split("-"))
            valid[seq - 1 :] = [(take, text)]
        return valid

    def completed(self) -> list[tuple[int, str]]:
        """(seq, run time) of the runs already stored, oldest first."""
        return [(seq, text) for seq, (_, text) in enumerate(self._valid(), start=1)]

    def _take(self, seq: int) -> int:
        """Where run ``seq`` goes: a new take if it was stored before."""
        valid = self._valid()
        return max((take for take, _ in valid), default=0) + (seq <= len(valid))

    def write_run(self, seq: int, touched: DataFrame) -> None:
        """Store the rows of run ``seq``; a retried run replaces its own folder.

        The first run writes every key, from where its row is. Later runs change
        few rows of each partition, so these are gathered into fewer files."""
        if self.spec is not None:
            touched = touched.select(*self.spec.stored)
        self.schema = touched.schema
        if seq > 1:
            touched = touched.hint("rebalance")
        touched.withColumn(
            "state", F.when(F.col("dbt_valid_to").isNull(), "open").otherwise("closed")
        ).write.mode("overwrite").partitionBy("state").parquet(f"{self.root}/runs/take={self._take(seq):04d}/seq={seq:06d}")

    def complete(self, seq: int, run_text: str) -> None:
        """Record run ``seq`` as done; until then a restart repeats it."""
        write_marker(self.spark, f"{self.root}/_progress/{self._take(seq):04d}-{seq:06d}", run_text)

    def _computed(self, rows: DataFrame) -> DataFrame:
        return rows if self.spec is None else self.spec.with_computed(rows)

    def _runs(self, written: int | None = None) -> DataFrame:
        """Rows of the runs that count, and of run ``written`` before it is complete."""
        takes = [take for take, _ in self._valid()]
        if written is not None:
            takes[written - 1 :] = [self._take(written)]
        reader = self.spark.read
        if self.schema is not None:
            places = [StructField("take", IntegerType()), StructField("seq", IntegerType()), StructField("state", StringType())]
            layout = StructType([*self.schema.fields, *places])
            if not takes:
                return self.spark.createDataFrame([], layout).drop("take")
            reader = reader.schema(layout)
        stored = reader.option("basePath", f"{self.root}/runs").parquet(f"{self.root}/runs")
        valid = F.get(F.lit(takes), F.col("seq") - 1)
        return stored.where(F.col("take") == valid).drop("take")

    def written_by(self, seq: int) -> DataFrame:
        """Rows that run ``seq`` wrote, also before it is complete."""
        return self._computed(self._runs(seq).where(F.col("seq") == seq).drop("seq", "state"))

    def open_versions(self, seq: int) -> DataFrame:
        """Open versions after run ``seq``: the next run's previous state."""
        return self._computed(self._open_versions(seq))

    def _open_versions(self, seq: int) -> DataFrame:
        runs = self._runs().where(F.col("seq") <= seq)
        return self._without_replaced(runs.where(F.col("state") == "open"), runs, seq)

    def _without_replaced(self, rows: DataFrame, runs: DataFrame, seq: int, since: int = 0) -> DataFrame:
        """The rows without open ones that a later run replaced, for runs after ``since`` up to ``seq``."""
        first = since + 1
        if seq > first:
            # The first run replaces nothing, so only the changes since then are grouped.
            last = runs.where(F.col("seq") > first).groupBy(F.col(self.key).alias("_key")).agg(F.max("seq").alias("_last"))
            rows = rows.join(last, F.col(self.key) == F.col("_key"), "left").where(
                (F.col("state") == "closed") | F.col("_last").isNull() | (F.col("_last") == F.col("seq"))
            )
        return rows.drop("seq", "state", "_key", "_last")

    def history(self, since: int = 0) -> DataFrame:
        """Every version: the closed parts of all runs plus the open versions after the last.

        With ``since``, only versions written by the runs after that one; all others are
        as they were after it. Closed versions take part in the join on the key too, so
        all versions of a key lie together for later joins on it."""
        done = self.completed()
        if not done:
            if self.schema is None:
                raise ValueError(f"no history stored at {self.root}")
            return self._computed(self.spark.createDataFrame([], self.schema))
        runs = self._runs().where(F.col("seq") > since)
        return self._computed(self._without_replaced(runs, runs, done[-1][0], since))

    def open_after_runs(self) -> DataFrame:
        """The versions open after each run, with the run's ``seq``."""
        runs = F.lit([text for _, text in self.completed()]).cast("array<timestamp_ntz>")
        start, end = F.col("dbt_valid_from"), F.col("dbt_valid_to")
        first = F.array_position(runs, start).cast("int")
        after = F.when(end.isNull(), F.size(runs)).otherwise(F.array_position(runs, end).cast("int") - 1)
        return self.history().withColumn("seq", F.explode(F.sequence(first, after)))

    def touched_by_runs(self) -> DataFrame:
        """Rows written by each run, with the run's ``seq`` and ``state``."""
        return self._computed(self._runs())


def maintain_history(spark: SparkSession, extracts: DataFrame, spec: Scd2Spec, root: str,
                     run_col: str = "run_ts",
                     after_run: Callable[..., None] | None = None,
                     files: dict[str, list[str]] | None = None) -> HistoryStore:
    """Apply every extract run in order to the history stored at ``root``.

    Runs already recorded in the store are skipped, so a restart resumes
    where it stopped and a rerun adds nothing. If a new run is older than
    stored ones, these are done again after it; their extracts must be there.
    ``after_run(seq, run_text, touched, source)`` updates a dependent model
    from the rows the run wrote. The run counts as done only after that, so
    it must replace what an earlier attempt at the same ``seq`` left.
    With ``files``, the :func:`run_files` of the same ``extracts``, a run reads
    only the files that hold its rows. Parquet cannot skip rows by a time without zone.
    """
    store = HistoryStore(spark, root, spec.key, spec)
    # The layout of the stored rows, known without running anything.
    empty = extracts.limit(0).select(*spec.columns)
    store.schema = snapshot_step(None, empty, spec, run_literal("1970-01-01 00:00:00")).select(*spec.stored).schema
    runs = run_times(extracts, run_col) if files is None else list(files)
    done = store.completed()
    seq, last_done = done[-1] if done else (0, None)
    known = {text for _, text in done}
    pending = [r for r in runs if r not in known]
    if last_done and pending and pending[0] < last_done:
        if missing := {text for text in known if text > pending[0]} - set(runs):
            raise ValueError(f"run {pending[0]} came late and needs the extracts after it again: {sorted(missing)}")
        seq, last_done = max(((n, text) for n, text in done if text < pending[0]), default=(0, None))
        pending = [r for r in runs if last_done is None or r > last_done]
    check_run_seconds(([last_done] if last_done else []) + pending)
    for run_text in pending:
        run_ts = run_literal(run_text)
        # Validation guarantees one distinct row per key, so deduplicating on
        # the key alone is exact and leaves the source partitioned for the join.
        extract = extracts.where(F.col(run_col) == run_ts)
        if files is not None:
            extract = extract.where(F.col("_metadata.file_path").isin(files[run_text]))
        source = one_row_per_key(extract, spec.key, spec.columns)
        # The extract feeds the step and the dependent model: read it once.
        source = source.persist()
        try:
            previous = store.open_versions(seq) if seq > 0 else None
            touched = snapshot_step(previous, source, spec, run_ts)
            seq += 1
            store.write_run(seq, touched)
            if after_run is not None:
                after_run(seq, run_text, store.written_by(seq), source)
            store.complete(seq, run_text)
        finally:
            source.unpersist()
    return store
