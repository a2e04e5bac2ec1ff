"""Ticket listing warehouse: Type 2 history, hybrid dimension and reports.

``listing_states`` holds the listing source as extracted at each run. The
history and the dimension are maintained run by run in stored tables (see
``matchday.operators.history``); the reports read the latest extract.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType
from pyspark.sql.window import Window

from matchday.functions import surrogate_key, text_of, version_key
from matchday.operators.history import HistoryStore, Scd2Spec, maintain_history, run_files, run_literal, run_steps, run_times
from matchday.operators.hybrid import overlay
from matchday.operators.incremental import upsert
from matchday.operators.keyed import KeyedTable
from matchday.plans.common import table
from matchday.plans.lookups import (
    LOAD_CALENDAR_SQL,
    LOAD_CATEGORIES_SQL,
    LOAD_VENUES_SQL,
    calendar_from_lines,
    load_categories,
    load_venues,
)
from matchday.session import fingerprint, new_run_dir

LISTING_COLUMNS = [
    "listid", "sellerid", "eventid", "dateid", "numtickets", "priceperticket", "totalprice", "listtime",
]
TYPE2_COLUMNS = ["sellerid", "eventid", "dateid"]
TYPE1_COLUMNS = ["numtickets", "priceperticket", "totalprice", "listtime"]
_TYPE1_TYPES = {
    "numtickets": None,
    "priceperticket": DecimalType(12, 2),
    "totalprice": DecimalType(12, 2),
    "listtime": TimestampNTZType(),
}
DIM_COLUMNS = ["listing_key"] + LISTING_COLUMNS + ["dbt_updated_at", "dbt_valid_from", "dbt_valid_to"]

# Default moment for the as-of view.
DEFAULT_AS_OF = "2026-03-03 12:00:00"


def type1_hash(col: Callable[[str], Column]) -> Column:
    """MD5 of the Type 1 columns as text joined by ``-`` (decimals with two
    places, times as ``YYYY-MM-DD HH:MM:SS``, null as the null token)."""
    parts = []
    for c in TYPE1_COLUMNS:
        dtype = _TYPE1_TYPES[c]
        parts.append(text_of(col(c), dtype) if dtype is not None else col(c).cast("string"))
    return surrogate_key(*parts)


LISTING_SPEC = Scd2Spec(
    key="listid",
    columns=LISTING_COLUMNS,
    check=TYPE2_COLUMNS,
    hard_deletes=False,
    on_insert={
        "listing_key": lambda s, run_ts: version_key(s("listid"), run_ts),
        "t1_key": lambda s, run_ts: type1_hash(s),
    },
    leading=["listing_key"],
)

# Dimension rows are stored without their key, which follows from the listing and the version's start.
DIM_SPEC = Scd2Spec(
    key="listid",
    columns=LISTING_COLUMNS,
    check=TYPE2_COLUMNS,
    hard_deletes=False,
    on_insert={"listing_key": LISTING_SPEC.on_insert["listing_key"]},
    leading=["listing_key"],
)


def extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "listing_states")


class ListingWarehouse:
    """The stored listing history and hybrid dimension of one build."""

    def __init__(self, history: HistoryStore, dim: HistoryStore, runs: list[str]):
        self.history = history
        self.dim = dim
        self.runs = runs

    def dimension(self, since: int = 0) -> DataFrame:
        """The dimension's rows, or those that runs after ``since`` wrote; before the
        first run it is as empty as the history."""
        return (self.dim if self.runs else self.history).history(since).select(*DIM_COLUMNS)


_BUILDS: dict[tuple, ListingWarehouse] = {}


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple | None:
    parts = tuple(
        fingerprint(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
        for name in ("listing_states",)
    )
    return None if any(part is None for part in parts) else parts


def build_listing_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None,
                            without: str | None = None) -> ListingWarehouse:
    """Run every listing extract, but for one ``without``, through the history and the dimension.

    Each run updates the history, then writes the dimension rows that are new or
    changed; all others stay as they are stored. A build for unchanged inputs is
    reused within the session.
    """
    # A build is reused within the session only while its inputs are unchanged.
    inputs = _fingerprint(spark, tables_dir)
    key = (spark.sparkContext.applicationId, inputs)
    reusable = root is None and without is None and inputs is not None
    if reusable and key in _BUILDS:
        return _BUILDS[key]
    root = root or new_run_dir(spark, "listing_warehouse")
    dim = HistoryStore(spark, f"{root}/dim_listing", "listid", DIM_SPEC)
    src = extracts(spark, tables_dir)
    if without is not None:
        src = src.where(F.col("run_ts") != run_literal(without))

    def update_dim(seq: int, run_text: str, touched: DataFrame, source: DataFrame) -> None:
        run_ts = run_literal(run_text)
        previous = dim.open_versions(seq - 1) if seq > 1 else None
        rows = overlay(
            touched, source, previous, key="listid", type1=TYPE1_COLUMNS, type1_hash=type1_hash,
            run_ts=run_ts, output=DIM_COLUMNS,
        )
        dim.write_run(seq, rows)
        dim.complete(seq, run_text)

    history = maintain_history(spark, src, LISTING_SPEC, f"{root}/history", after_run=update_dim, files=run_files(src))
    build = ListingWarehouse(history, dim, [r for _, r in history.completed()])
    if reusable:
        _BUILDS[key] = build
    return build


def listing_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 listing history after the last run (new version on a change of
    seller, event or date; Type 1 columns keep their inserted values)."""
    return build_listing_warehouse(spark, tables_dir).history.history()


def dim_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incrementally upserted hybrid listing dimension after the last run."""
    return build_listing_warehouse(spark, tables_dir).dimension()


def latest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing source at its latest run, identical repeats counted once."""
    src = extracts(spark, tables_dir)
    last = src.select(F.max("run_ts")).scalar()
    return src.where(F.col("run_ts") == last).dropDuplicates()


def dim_listing_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hybrid dimension built once from the final history and latest source."""
    build = build_listing_warehouse(spark, tables_dir)
    if not build.runs:
        return build.dimension()
    last_run = run_literal(build.runs[-1])
    return overlay(
        build.history.history(), latest_extract(spark, tables_dir), None, key="listid",
        type1=TYPE1_COLUMNS, type1_hash=type1_hash, run_ts=last_run, output=DIM_COLUMNS,
    )


def dim_listing_rebuild_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions where the incremental dimension and a full rebuild disagree."""
    inc = dim_listing(spark, tables_dir).alias("i")
    reb = dim_listing_rebuild(spark, tables_dir).alias("r")
    compared = TYPE1_COLUMNS + ["dbt_updated_at"]
    # A listing and a start make a version. They are smaller than the version's key, which only the result needs.
    j = inc.join(reb, ["listid", "dbt_valid_from"])
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"i.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return (
        j.select(version_key(F.col("listid"), F.col("dbt_valid_from")).alias("listing_key"), "listid",
                 F.col("i.dbt_valid_to").alias("dbt_valid_to"), diffs.alias("columns"))
        .where(F.size("columns") > 0)
    )


def listing_type1_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, open versions whose stored Type 1 hash differs from the live row's."""
    build = build_listing_warehouse(spark, tables_dir)
    runs = spark.createDataFrame(list(enumerate(build.runs, start=1)), "seq int, run_text string")
    # Both sides move only ids and hashes, as bytes; equal source rows give equal results.
    opened = build.history.open_after_runs().join(F.broadcast(runs), "seq").select(
        F.col("run_text").cast("timestamp_ntz").alias("run_ts"), "listid", "dbt_valid_from", F.unhex("t1_key").alias("stored")
    )
    live = extracts(spark, tables_dir).select("run_ts", "listid", F.unhex(type1_hash(F.col)).alias("live"))
    drifted = opened.join(live, ["run_ts", "listid"]).where(F.col("stored") != F.col("live"))
    return drifted.dropDuplicates(["run_ts", "listid"]).select(
        "run_ts", version_key(F.col("listid"), F.col("dbt_valid_from")).alias("listing_key"), "listid"
    )


def listings_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The listing version in force at ``as_of`` (a wall-clock time)."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return (
        build_listing_warehouse(spark, tables_dir)
        .history.history()
        .where((F.col("dbt_valid_from") <= t) & (F.col("dbt_valid_to").isNull() | (t < F.col("dbt_valid_to"))))
        .select("listid", "listing_key", "sellerid", "eventid", "dateid", "numtickets", "priceperticket")
    )


def listing_latest_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Latest known row per listing, kept at ``root`` (by default a new folder)
    by upserting each run's extract into the buckets that hold its listings."""
    src = extracts(spark, tables_dir)
    state = KeyedTable(spark, root or new_run_dir(spark, "listing_latest_state"), "listid")
    columns = [*LISTING_COLUMNS, F.col("run_ts").alias("last_run_ts")]
    for run_text in run_times(src):
        batch = src.where(F.col("run_ts") == run_literal(run_text)).dropDuplicates().select(*columns)
        state.apply(run_text, batch, lambda stored, new: upsert(stored, new, ["listid"]))
    stored = state.read()
    return src.limit(0).select(*columns) if stored is None else stored


def listing_changes_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per run by kind of change against the previous extract."""
    stored = extracts(spark, tables_dir)
    src = stored.dropDuplicates()
    cur = src.alias("c")
    # Pair every extract row with the same listing in the previous run.
    steps = run_steps(spark, run_times(stored)).where(F.col("next_run").isNotNull())
    shifted = src.join(steps, "run_ts").select(
        *[F.col(c).alias(f"p_{c}") for c in LISTING_COLUMNS], F.col("next_run").alias("run_ts")
    )
    j = cur.join(
        shifted.alias("p"),
        (F.col("c.run_ts") == F.col("p.run_ts")) & (F.col("c.listid") == F.col("p.p_listid")),
        "full",
    )
    has_c = F.col("c.listid").isNotNull()
    has_p = F.col("p.p_listid").isNotNull()

    def differ(cols: list[str]) -> Column:
        out = F.lit(False)
        for c in cols:
            out = out | ~F.col(f"c.{c}").eqNullSafe(F.col(f"p.p_{c}"))
        return out

    change = (
        F.when(~has_p, F.lit("new"))
        .when(~has_c, F.lit("deleted"))
        .when(differ(TYPE2_COLUMNS), F.lit("type2"))
        .when(differ(TYPE1_COLUMNS), F.lit("type1"))
        .otherwise(F.lit("unchanged"))
    )
    return (
        j.select(F.coalesce("c.run_ts", "p.run_ts").alias("run_ts"), change.alias("change"))
        .groupBy("run_ts", "change")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def seller_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller (null its own group): live listings, tickets, value and top price."""
    return latest_extract(spark, tables_dir).groupBy("sellerid").agg(
        F.count("listid").alias("listings"),
        F.sum("numtickets").alias("tickets"),
        F.sum("totalprice").cast("decimal(22,2)").alias("total_value"),
        F.max("priceperticket").alias("max_price"),
    )


def ranks_by_total(per_event: DataFrame) -> DataFrame:
    """Rank of each distinct ``tickets`` total (as ``_t``): 1 + events with more.

    Totals are ordered inside ranges of 4,096 tickets, and one small window adds
    up the events of the higher ranges, so no task orders all totals. Events
    without a total rank after every event with one.
    """
    totals = per_event.groupBy("tickets").agg(F.count(F.lit(1)).alias("events"))
    totals = totals.withColumn("range", F.shiftright("tickets", 12))
    higher = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.groupBy("range").agg(F.sum("events").alias("events")).select(
        F.col("range").alias("_r"), F.coalesce(F.sum("events").over(higher), F.lit(0)).alias("_higher")
    )
    above = Window.partitionBy("range").orderBy(F.col("tickets").desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = totals.withColumn("_inside", F.coalesce(F.sum("events").over(above), F.lit(0)))
    return inside.join(ranges, F.col("range").eqNullSafe(F.col("_r"))).select(
        F.col("tickets").alias("_t"), (F.col("_higher") + F.col("_inside") + 1).cast("int").alias("rank")
    )


def event_ticket_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events ranked by live tickets on offer (rank = 1 + events with more)."""
    per_event = latest_extract(spark, tables_dir).groupBy("eventid").agg(
        F.count("listid").alias("listings"),
        F.count_distinct("sellerid").alias("sellers"),
        F.sum("numtickets").alias("tickets"),
    )
    return per_event.join(ranks_by_total(per_event), F.col("tickets").eqNullSafe(F.col("_t"))).select(
        "eventid", "listings", "sellers", "tickets", "rank"
    )


def listing_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live listings by calendar year and month of the event date."""
    cal = calendar_from_lines(table(spark, tables_dir, "sample_lines")).select(
        "dateid", "year", "month", "holiday"
    )
    live = latest_extract(spark, tables_dir)
    j = live.join(cal, "dateid", "left")
    return j.groupBy("year", "month").agg(
        F.count("listid").alias("listings"),
        F.sum("numtickets").alias("tickets"),
        F.count(F.when(F.col("holiday"), F.lit(1))).alias("holiday_listings"),
    )


MARKET_LABELS = ["catgroup", "catname", "venuestate"]


def ticket_market_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket market per event category and venue state at each extract,
    with the average ticket price now and at the run before.

    Listings are summed by run and event first, so the labels are joined to
    those sums and an event with very many listings is no hot key. Labels that
    cannot be found are null and form groups of their own.
    """
    stored = extracts(spark, tables_dir)
    value = F.col("numtickets") * F.col("priceperticket")
    per_event = (
        stored.select("run_ts", "listid", "eventid", "numtickets", "priceperticket")
        .distinct()
        .groupBy("run_ts", "eventid")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum("numtickets").alias("tickets"),
            F.sum(value).alias("value"),
            F.sum(F.when(value.isNotNull(), F.col("numtickets"))).alias("priced"),
        )
    )
    categories = load_categories(spark, tables_dir).select("catid", "catgroup", "catname").dropDuplicates(["catid"])
    venues = load_venues(spark, tables_dir).select("venueid", "venuestate").dropDuplicates(["venueid"])
    events = table(spark, tables_dir, "ticket_events").select("eventid", "catid", "venueid")
    labels = events.join(categories, "catid", "left").join(venues, "venueid", "left").select("eventid", *MARKET_LABELS)
    market = per_event.join(labels, "eventid", "left").groupBy("run_ts", *MARKET_LABELS).agg(
        F.sum("listings").alias("listings"),
        F.sum("tickets").alias("tickets"),
        F.try_divide(F.sum("value").cast("double"), F.sum("priced").cast("double")).alias("avg_price"),
    )
    before = Window.partitionBy(*MARKET_LABELS).orderBy("run_ts")
    previous = F.when(F.lag("next_run").over(before) == F.col("run_ts"), F.lag("avg_price").over(before))
    return market.join(run_steps(spark, run_times(stored)), "run_ts").select(
        "run_ts", *MARKET_LABELS, "listings", "tickets", "avg_price", previous.alias("previous_avg_price")
    )


STOCK_FLOWS = ["opening", "listed", "raised", "reduced", "withdrawn", "closing"]


def ticket_stock_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket between extracts accounted for: per run and event, tickets on
    offer before and now, and those listed, raised, reduced and withdrawn between.

    A listing that moves to another event is withdrawn from one and listed in the
    other. Each row stands for its own run and for the one after, so both sides
    of a listing meet in one aggregation; an event's flows are summed in each task
    before they are by event."""
    stored = extracts(spark, tables_dir)
    rows = stored.join(run_steps(spark, run_times(stored)), "run_ts").select(
        "run_ts", "next_run", "listid", F.struct("eventid", F.coalesce("numtickets", F.lit(0)).cast("bigint").alias("n")).alias("offer")
    )
    none = F.lit(None).cast(rows.schema["offer"].dataType)
    now = rows.select("run_ts", "listid", F.col("offer").alias("now"), none.alias("was"))
    was = rows.where(F.col("next_run").isNotNull()).select(F.col("next_run").alias("run_ts"), "listid", none, "offer")
    listings = now.union(was).groupBy("run_ts", "listid").agg(F.max("now").alias("now"), F.max("was").alias("was"))

    def flow(event: str, **flows: Column) -> Column:
        amounts = [flows.get(name, F.lit(0)).cast("bigint").alias(name) for name in STOCK_FLOWS]
        return F.struct(F.col(event).alias("eventid"), *amounts)

    before, after = F.col("was.n"), F.col("now.n")
    zero = F.lit(0)
    stays = F.col("now").isNotNull() & F.col("was").isNotNull() & F.col("now.eventid").eqNullSafe(F.col("was.eventid"))
    both = flow("now.eventid", opening=before, closing=after, raised=F.greatest(after - before, zero),
                reduced=F.greatest(before - after, zero))
    came = F.when(F.col("now").isNotNull(), flow("now.eventid", listed=after, closing=after))
    went = F.when(F.col("was").isNotNull(), flow("was.eventid", opening=before, withdrawn=before))
    flows = listings.select("run_ts", F.explode(F.when(stays, F.array(both)).otherwise(F.array_compact(F.array(came, went)))).alias("f"))
    sums = flows.select("run_ts", "f.*").groupBy("run_ts", "eventid").agg(*[F.sum(name).alias(name) for name in STOCK_FLOWS])
    return sums.select("run_ts", "eventid", "opening", "listed", "raised", "reduced", "withdrawn", "closing")


# Relative rank accuracy of the per-seller price percentiles.
PRICE_PERCENTILE_ACCURACY = 10_000


CALENDAR_LABELS = ["caldate", "day", "week", "month", "qtr", "year", "holiday"]


def listing_dim_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open dimension rows with the calendar labels of their event date, stored
    by year and month.

    A row whose dateid is null or missing from the calendar keeps null labels
    and has a folder of its own. The table is read back with its own schema, so
    folder names do not change a label's type."""
    opened = dim_listing(spark, tables_dir).where("dbt_valid_to IS NULL")
    kept = opened.columns[: opened.columns.index("dbt_valid_from") + 1]
    calendar = calendar_from_lines(table(spark, tables_dir, "sample_lines"))
    days = calendar.select("dateid", *CALENDAR_LABELS).dropDuplicates(["dateid"])
    rows = opened.select(*kept).join(days, "dateid", "left").select(*kept, *CALENDAR_LABELS)
    target = new_run_dir(spark, "listing_dim_by_calendar")
    rows.write.partitionBy("year", "month").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def listing_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile ticket price per seller.

    ``percentile_approx`` is a mergeable sketch, so the seller holding a
    large share of listings is summarised map-side before the shuffle.
    """
    live = latest_extract(spark, tables_dir).where(F.col("sellerid").isNotNull())
    q = F.percentile_approx(F.col("priceperticket").cast("double"), [0.5, 0.9], PRICE_PERCENTILE_ACCURACY)
    return live.groupBy("sellerid").agg(
        F.count("listid").alias("listings"),
        F.count("priceperticket").alias("priced"),
        q.alias("q"),
    ).select("sellerid", "listings", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def listing_source_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract run: repeats, nulls, unknown dates and inconsistent totals."""
    calendar = calendar_from_lines(table(spark, tables_dir, "sample_lines"))
    known = calendar.select("dateid", F.lit(True).alias("_known")).dropDuplicates(["dateid"])
    mismatch = F.col("totalprice") != F.col("numtickets") * F.col("priceperticket")
    per_listing = (
        extracts(spark, tables_dir)
        .join(known, "dateid", "left")
        .groupBy("run_ts", "listid")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(F.col("sellerid").isNull()).alias("null_seller"),
            F.max(F.col("eventid").isNull()).alias("null_event"),
            F.max(F.col("_known").isNull()).alias("unknown_date"),
            F.max(mismatch).alias("mismatch"),
        )
    )

    def listings_where(flag: str) -> Column:
        return F.count(F.when(F.col(flag), F.col("listid")))

    checks = per_listing.groupBy("run_ts").agg(
        F.sum("copies").alias("rows"),
        F.count("listid").alias("listings"),
        listings_where("null_seller").alias("null_sellerid"),
        listings_where("null_event").alias("null_eventid"),
        listings_where("unknown_date").alias("unknown_dateid"),
        listings_where("mismatch").alias("total_mismatch"),
    )
    return checks.select(
        "run_ts", "rows", "listings", (F.col("rows") - F.col("listings")).alias("repeated_rows"),
        "null_sellerid", "null_eventid", "unknown_dateid", "total_mismatch",
    )


# Sampling rate and default seed of the listing sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
_SAMPLE_BUCKETS = 1_000_000


def sample_listings(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """A simple random sample of the live listings.

    Each row is kept independently by a seeded hash of its listing id, so
    the draw does not depend on partitioning or task retries and the same
    seed gives the same sample.
    """
    live = latest_extract(spark, tables_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), "listid"), F.lit(_SAMPLE_BUCKETS))
    return live.where(u < F.lit(int(fraction * _SAMPLE_BUCKETS))).select("run_ts", *LISTING_COLUMNS)


# --- reference SQL (DuckDB) ----------------------------------------------
# The history is stated in closed form: a version starts at a run where
# the listing's Type 2 columns differ (null-safely) from its previous
# extract row, and ends where the next version starts.

_T1_HASH = (
    "md5(concat_ws('-', coalesce(CAST(numtickets AS VARCHAR), '_dbt_utils_surrogate_key_null_'), "
    "coalesce(CAST(priceperticket AS VARCHAR), '_dbt_utils_surrogate_key_null_'), "
    "coalesce(CAST(totalprice AS VARCHAR), '_dbt_utils_surrogate_key_null_'), "
    "coalesce(strftime(listtime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')))"
)

LISTING_HISTORY_SNAPSHOT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM listing_states),
o AS (SELECT *, row_number() OVER w AS rn, lag(sellerid) OVER w AS ps, lag(eventid) OVER w AS pe,
             lag(dateid) OVER w AS pd
      FROM s WINDOW w AS (PARTITION BY listid ORDER BY run_ts)),
v AS (SELECT * FROM o WHERE rn = 1 OR ps IS DISTINCT FROM sellerid OR pe IS DISTINCT FROM eventid
                            OR pd IS DISTINCT FROM dateid)
SELECT CAST(listid AS VARCHAR) || '-' || strftime(run_ts, '%Y%m%d%H%M%S') AS listing_key,
       listid, sellerid, eventid, dateid, numtickets, priceperticket, totalprice, listtime,
       {_T1_HASH} AS t1_key,
       md5(CAST(listid AS VARCHAR) || '|' || strftime(run_ts, '%Y-%m-%d %H:%M:%S')) AS dbt_scd_id,
       run_ts AS dbt_updated_at, run_ts AS dbt_valid_from,
       lead(run_ts) OVER (PARTITION BY listid ORDER BY run_ts) AS dbt_valid_to
FROM v
"""

LISTINGS_AS_OF_SQL = f"""
SELECT listid, listing_key, sellerid, eventid, dateid, numtickets, priceperticket
FROM ({LISTING_HISTORY_SNAPSHOT_SQL})
WHERE dbt_valid_from <= TIMESTAMP '{DEFAULT_AS_OF}'
  AND (dbt_valid_to IS NULL OR TIMESTAMP '{DEFAULT_AS_OF}' < dbt_valid_to)
"""

_LIVE = "SELECT DISTINCT * FROM listing_states WHERE run_ts = (SELECT max(run_ts) FROM listing_states)"

DIM_LISTING_REBUILD_SQL = f"""
WITH t AS ({LISTING_HISTORY_SNAPSHOT_SQL}),
s AS (SELECT listid AS s_listid, numtickets AS s_numtickets, priceperticket AS s_priceperticket,
             totalprice AS s_totalprice, listtime AS s_listtime, {_T1_HASH} AS s_h FROM ({_LIVE})),
j AS (SELECT t.*, s.*, coalesce(t.dbt_valid_to IS NULL AND t.t1_key <> s.s_h, false) AS c
      FROM t LEFT JOIN s ON s.s_listid = t.listid)
SELECT listing_key, listid, sellerid, eventid, dateid,
       CASE WHEN c THEN s_numtickets ELSE numtickets END AS numtickets,
       CASE WHEN c THEN s_priceperticket ELSE priceperticket END AS priceperticket,
       CASE WHEN c THEN s_totalprice ELSE totalprice END AS totalprice,
       CASE WHEN c THEN s_listtime ELSE listtime END AS listtime,
       CASE WHEN c THEN (SELECT max(run_ts) FROM listing_states) ELSE dbt_updated_at END AS dbt_updated_at,
       dbt_valid_from, dbt_valid_to
FROM j
"""

LISTING_LATEST_STATE_SQL = """
SELECT listid, sellerid, eventid, dateid, numtickets, priceperticket, totalprice, listtime, run_ts AS last_run_ts
FROM (SELECT DISTINCT * FROM listing_states)
QUALIFY row_number() OVER (PARTITION BY listid ORDER BY run_ts DESC) = 1
"""

LISTING_CHANGES_PER_RUN_SQL = """
WITH s AS (SELECT DISTINCT * FROM listing_states),
runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev_run FROM (SELECT DISTINCT run_ts FROM s)),
cur AS (SELECT s.*, runs.prev_run FROM s JOIN runs USING (run_ts)),
prev AS (SELECT s.*, runs.run_ts AS next_run FROM s JOIN runs ON runs.prev_run = s.run_ts),
j AS (SELECT coalesce(c.run_ts, p.next_run) AS run_ts,
             CASE WHEN p.listid IS NULL THEN 'new'
                  WHEN c.listid IS NULL THEN 'deleted'
                  WHEN c.sellerid IS DISTINCT FROM p.sellerid OR c.eventid IS DISTINCT FROM p.eventid
                       OR c.dateid IS DISTINCT FROM p.dateid THEN 'type2'
                  WHEN c.numtickets IS DISTINCT FROM p.numtickets OR c.priceperticket IS DISTINCT FROM p.priceperticket
                       OR c.totalprice IS DISTINCT FROM p.totalprice OR c.listtime IS DISTINCT FROM p.listtime THEN 'type1'
                  ELSE 'unchanged' END AS change
      FROM cur c FULL JOIN prev p ON c.run_ts = p.next_run AND c.listid = p.listid)
SELECT run_ts, change, count(*) AS listings FROM j GROUP BY 1, 2
"""

SELLER_LISTING_SUMMARY_SQL = f"""
SELECT sellerid, count(listid) AS listings, sum(numtickets) AS tickets,
       CAST(sum(totalprice) AS DECIMAL(22, 2)) AS total_value, max(priceperticket) AS max_price
FROM ({_LIVE}) GROUP BY sellerid
"""

EVENT_TICKET_SUPPLY_SQL = f"""
SELECT eventid, listings, sellers, tickets,
       CAST(rank() OVER (ORDER BY tickets DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT eventid, count(listid) AS listings, count(DISTINCT sellerid) AS sellers,
             sum(numtickets) AS tickets FROM ({_LIVE}) GROUP BY eventid)
"""

LISTING_CALENDAR_ROLLUP_SQL = f"""
SELECT c.year, c.month, count(l.listid) AS listings, sum(l.numtickets) AS tickets,
       count(*) FILTER (WHERE c.holiday) AS holiday_listings
FROM ({_LIVE}) l LEFT JOIN ({LOAD_CALENDAR_SQL}) c ON c.dateid = l.dateid
GROUP BY 1, 2
"""

TICKET_STOCK_FLOW_SQL = """
WITH s AS (SELECT DISTINCT run_ts, listid, eventid, coalesce(numtickets, 0) AS n FROM listing_states),
runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev_run FROM (SELECT DISTINCT run_ts FROM s)),
cur AS (SELECT s.*, prev_run FROM s JOIN runs USING (run_ts)),
prev AS (SELECT s.*, runs.run_ts AS next_run FROM s JOIN runs ON runs.prev_run = s.run_ts),
j AS (SELECT coalesce(c.run_ts, p.next_run) AS run_ts,
             CASE WHEN c.listid IS NULL THEN p.eventid ELSE c.eventid END AS eventid,
             p.n AS was, c.n AS now
      FROM cur c FULL JOIN prev p
        ON c.run_ts = p.next_run AND c.listid = p.listid AND c.eventid IS NOT DISTINCT FROM p.eventid)
SELECT run_ts, eventid,
       CAST(coalesce(sum(was), 0) AS BIGINT) AS opening,
       CAST(coalesce(sum(now) FILTER (WHERE was IS NULL), 0) AS BIGINT) AS listed,
       CAST(coalesce(sum(now - was) FILTER (WHERE now > was), 0) AS BIGINT) AS raised,
       CAST(coalesce(sum(was - now) FILTER (WHERE now < was), 0) AS BIGINT) AS reduced,
       CAST(coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS BIGINT) AS withdrawn,
       CAST(coalesce(sum(now), 0) AS BIGINT) AS closing
FROM j GROUP BY 1, 2
"""

TICKET_MARKET_BY_RUN_SQL = f"""
WITH runs AS (SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS before
              FROM (SELECT DISTINCT run_ts FROM listing_states)),
m AS (SELECT l.run_ts, c.catgroup, c.catname, v.venuestate, count(*) AS listings, sum(l.numtickets) AS tickets,
             CAST(sum(l.numtickets * l.priceperticket) AS DOUBLE)
               / nullif(sum(l.numtickets) FILTER (WHERE l.priceperticket IS NOT NULL), 0) AS avg_price
      FROM (SELECT DISTINCT * FROM listing_states) l
      LEFT JOIN ticket_events e ON e.eventid = l.eventid
      LEFT JOIN ({LOAD_CATEGORIES_SQL}) c ON c.catid = e.catid
      LEFT JOIN ({LOAD_VENUES_SQL}) v ON v.venueid = e.venueid
      GROUP BY 1, 2, 3, 4)
SELECT m.*, p.avg_price AS previous_avg_price
FROM m JOIN runs USING (run_ts)
LEFT JOIN m p ON p.run_ts = runs.before AND p.catgroup IS NOT DISTINCT FROM m.catgroup
             AND p.catname IS NOT DISTINCT FROM m.catname AND p.venuestate IS NOT DISTINCT FROM m.venuestate
"""

LISTING_SOURCE_CHECKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listing_states),
cal AS ({LOAD_CALENDAR_SQL}),
rows AS (SELECT run_ts, count(*) AS rows FROM listing_states GROUP BY run_ts)
SELECT d.run_ts, any_value(rows.rows) AS rows, count(DISTINCT d.listid) AS listings,
       any_value(rows.rows) - count(DISTINCT d.listid) AS repeated_rows,
       count(DISTINCT d.listid) FILTER (WHERE d.sellerid IS NULL) AS null_sellerid,
       count(DISTINCT d.listid) FILTER (WHERE d.eventid IS NULL) AS null_eventid,
       count(DISTINCT d.listid) FILTER (WHERE cal.dateid IS NULL) AS unknown_dateid,
       count(DISTINCT d.listid) FILTER (WHERE d.totalprice <> d.numtickets * d.priceperticket) AS total_mismatch
FROM d JOIN rows USING (run_ts) LEFT JOIN cal ON cal.dateid = d.dateid
GROUP BY d.run_ts
"""

# Versions open after run R are those with dbt_valid_from <= R and no end
# by R; their stored hash is compared with R's extract row.
LISTING_TYPE1_DRIFT_SQL = f"""
WITH t AS ({LISTING_HISTORY_SNAPSHOT_SQL}),
runs AS (SELECT DISTINCT run_ts FROM listing_states),
s AS (SELECT DISTINCT run_ts, listid, {_T1_HASH} AS h FROM (SELECT DISTINCT * FROM listing_states))
SELECT r.run_ts, t.listing_key, t.listid
FROM runs r JOIN t ON t.dbt_valid_from <= r.run_ts AND (t.dbt_valid_to IS NULL OR t.dbt_valid_to > r.run_ts)
JOIN s ON s.run_ts = r.run_ts AND s.listid = t.listid
WHERE t.t1_key <> s.h
"""
