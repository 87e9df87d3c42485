"""Repair the stored table from captured detail pages.

Every detail response is classified where it is read: the two embedded JSON
sources are pulled out of the page and the page body is dropped in the same
stage, so no shuffle ever carries HTML. Everything after that works on small
(url, fetched_at, status, outcome, rooms) rows.

The latest response of a url is a grouped ``max`` over (fetched_at, ...),
combined map-side before the shuffle on url, so a url fetched very often
(one stubborn url holds a tenth of all responses) never lands whole in one task.

A candidate is a stored row whose rooms is NULL or exactly 'N/A'. Only
candidates are joined to the outcomes; every other row passes through without
a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import json_rules as J
from listing_lake.schemas import RECORD_COLUMNS
from listing_lake.session import cut_lineage

FIXED = "fixed"
EXPIRED = "expired"
FAILED = "failed"
GONE_STATUS = 410
DAY_MICROS = 86_400_000_000
#: A list of wanted responses is copied to every executor up to this size.
WANTED_BYTES = 64 << 20


def detail_rooms(detail: DataFrame) -> DataFrame:
    """Each response with the room text of its two embedded sources (html dropped).

    The scripts are columns of their own, as the room rules read them several times and
    would search the whole page each time.
    """
    scripts = detail.select(
        "url",
        "fetched_at",
        "status",
        J.next_data_script(F.col("html")).alias("next_data"),
        J.ld_json_script(F.col("html")).alias("ld_json"),
    )
    return scripts.select(
        "url",
        "fetched_at",
        "status",
        J.detail_rooms_next_data(F.col("next_data")).alias("next_data_rooms"),
        J.detail_rooms_json_ld(F.col("ld_json")).alias("json_ld_rooms"),
    )


def classify(rooms_rows: DataFrame) -> DataFrame:
    """Outcome of a response from its status and room texts."""
    status = F.col("status")
    found = F.coalesce("next_data_rooms", "json_ld_rooms")
    outcome = (
        F.when(status == GONE_STATUS, F.lit(EXPIRED))
        .when(~J.is_ok(status), F.lit(FAILED))
        .when(found.isNotNull(), F.lit(FIXED))
        .otherwise(F.lit(FAILED))
    )
    fixed = outcome == FIXED
    source = F.when(F.col("next_data_rooms").isNotNull(), F.lit("next_data")).otherwise(F.lit("json_ld"))
    return rooms_rows.select(
        "url",
        "fetched_at",
        "status",
        outcome.alias("outcome"),
        F.when(fixed, found).alias("rooms"),
        F.when(fixed, source).alias("rooms_source"),
    )


def only_ok_bodies(detail: DataFrame) -> DataFrame:
    """``detail`` without the bodies of failed responses, which need no parsing."""
    return detail.withColumn("html", F.when(J.is_ok(F.col("status")), F.col("html")))


def detail_outcome(detail: DataFrame) -> DataFrame:
    """One row per distinct (url, fetched_at): status, outcome, rooms and its source.

    Rows equal in (url, fetched_at) are equal whole, so repeats are removed
    after classification, on rows without HTML. Only successful responses are parsed.
    """
    return classify(detail_rooms(only_ok_bodies(detail))).dropDuplicates(["url", "fetched_at"])


def only_responses(detail: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``detail`` with a (url, fetched_at) of ``wanted``, found without moving page bodies.

    That takes a copy of ``wanted`` on every executor. If it is too large for one, all
    rows are returned, so callers join what they read from them with ``wanted`` again.
    """
    size = wanted.agg(F.sum(F.octet_length("url") + 32)).first()[0] or 0
    if size > WANTED_BYTES:
        return detail
    return detail.join(F.broadcast(wanted.select("url", "fetched_at")), ["url", "fetched_at"], "left_semi")


def latest_outcomes(table: DataFrame, detail: DataFrame) -> DataFrame:
    """``detail_outcome`` rows of the latest response of each candidate url in ``table``.

    The latest response is found without reading any page body, and only successful ones are parsed.
    """
    urls = missing_rooms(table).where(has_usable_url()).select("url").distinct()
    last = detail.groupBy("url").agg(F.max(F.struct("fetched_at", "status")).alias("l"))
    latest = cut_lineage(last.join(urls, "url", "left_semi").select("url", "l.fetched_at", "l.status"))
    ok = J.is_ok(F.col("status"))
    parsed = detail_rooms(only_responses(detail.where(ok), latest.where(ok))).drop("status").dropDuplicates(["url", "fetched_at"])
    return classify(latest.join(parsed, ["url", "fetched_at"], "left"))


def gone_or_not(detail: DataFrame) -> DataFrame:
    """``detail_outcome`` rows that only tell expired responses from others, read without any page body."""
    none = F.lit(None).cast("string")
    status_only = detail.select("url", "fetched_at", "status", none.alias("next_data_rooms"), none.alias("json_ld_rooms"))
    return classify(status_only).dropDuplicates(["url", "fetched_at"])


def latest_response(outcomes: DataFrame) -> DataFrame:
    """Per url: the latest response's status, outcome and rooms, with fetch counts.

    outcomes is ``detail_outcome`` output (distinct (url, fetched_at)).
    """
    latest = F.max(
        F.struct(
            F.col("fetched_at").alias("fetched_at"),
            F.col("status").alias("status"),
            F.col("outcome").alias("outcome"),
            F.col("rooms").alias("rooms"),
        )
    )
    per_url = outcomes.groupBy("url").agg(
        latest.alias("l"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("outcome") == FAILED).alias("n_failed"),
    )
    return per_url.select(
        "url",
        F.col("l.fetched_at").alias("last_fetched_at"),
        "first_fetched_at",
        F.col("l.status").alias("status"),
        F.col("l.outcome").alias("outcome"),
        F.col("l.rooms").alias("rooms"),
        F.col("n_responses").cast("long").alias("n_responses"),
        F.col("n_failed").cast("long").alias("n_failed"),
    )


def is_candidate() -> F.Column:
    rooms = F.col("rooms")
    return rooms.isNull() | (rooms == "N/A")


def has_usable_url() -> F.Column:
    url = F.col("url")
    return url.isNotNull() & (url != "N/A")


def missing_rooms(table: DataFrame) -> DataFrame:
    """Stored rows lacking a room count: rooms NULL or exactly 'N/A'."""
    return table.where(is_candidate())


def candidate_latest(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Latest response of each distinct usable candidate url (only those urls)."""
    urls = missing_rooms(table).where(has_usable_url()).select("url").distinct()
    # Reduced to a row per url first: one url may hold a large share of all responses.
    return latest_response(outcomes).join(urls, "url", "left_semi")


def _candidates_with_fate(table: DataFrame, latest: DataFrame) -> DataFrame:
    cands = missing_rooms(table)
    fate = latest.select(
        F.col("url").alias("_url"),
        F.col("outcome").alias("_outcome"),
        F.col("rooms").alias("_rooms"),
        F.col("last_fetched_at").alias("_fetched_at"),
        F.col("status").alias("_status"),
    )
    joined = cands.join(fate, cands["url"] == fate["_url"], "left")
    return joined.withColumn("_outcome", F.coalesce(F.col("_outcome"), F.lit(FAILED)))


def repair(table: DataFrame, outcomes: DataFrame, fill: bool = True, drop: bool = True) -> DataFrame:
    """Fill rooms of fixed candidates, drop expired ones; every other row unchanged.

    table     stored rows (any columns, including the nine record columns)
    outcomes  ``detail_outcome`` rows
    fill      replace rooms of fixed candidates (the backfill step alone: drop=False)
    drop      remove expired candidates (the deletion step alone: fill=False)
    """
    latest = candidate_latest(table, outcomes)
    cols = table.columns
    keep = table.where(~is_candidate())
    fated = _candidates_with_fate(table, latest)
    if drop:
        fated = fated.where(F.col("_outcome") != EXPIRED)
    fixed = fated.select(
        *[
            F.when(F.lit(fill) & (F.col("_outcome") == FIXED), F.col("_rooms")).otherwise(F.col("rooms")).alias(c)
            if c == "rooms"
            else F.col(c)
            for c in cols
        ]
    )
    return keep.unionByName(fixed)


def repair_outcomes(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per distinct candidate url: (url, rooms, outcome) as the repair applies it."""
    latest = candidate_latest(table, outcomes)
    urls = missing_rooms(table).select("url").distinct()
    joined = urls.join(latest.select("url", "outcome", "rooms"), "url", "left")
    outcome = F.coalesce(F.col("outcome"), F.lit(FAILED))
    return joined.select(
        "url",
        F.when(outcome == FIXED, F.col("rooms")).alias("rooms"),
        outcome.alias("outcome"),
    )


def repair_stats(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: candidates, fixed, expired, failed (candidate rows) and remaining rows."""
    latest = candidate_latest(table, outcomes)
    fated = _candidates_with_fate(table, latest).select("_outcome")
    others = table.where(~is_candidate()).select(F.lit(None).cast("string").alias("_outcome"))
    o = F.col("_outcome")
    counts = fated.unionByName(others).agg(
        F.count(o).alias("candidates"),
        F.count_if(o == FIXED).alias("fixed"),
        F.count_if(o == EXPIRED).alias("expired"),
        F.count_if(o == FAILED).alias("failed"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return counts.select(
        F.col("candidates").cast("long"),
        F.col("fixed").cast("long"),
        F.col("expired").cast("long"),
        F.col("failed").cast("long"),
        (F.col("n_rows") - F.col("expired")).cast("long").alias("remaining"),
    )


def expired_listings(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Candidate rows a repair deletes, with the fetched_at of the 410 response."""
    latest = candidate_latest(table, outcomes)
    fated = _candidates_with_fate(table, latest).where(F.col("_outcome") == EXPIRED)
    return fated.select(*RECORD_COLUMNS, F.col("_fetched_at").alias("expired_at"))


def detail_fetch_queue(table: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Usable candidate urls never fetched, or whose latest response failed."""
    latest = candidate_latest(table, outcomes)
    urls = missing_rooms(table).where(has_usable_url()).select("url").distinct()
    joined = urls.join(latest, "url", "left")
    reason = F.when(F.col("outcome").isNull(), F.lit("never_fetched")).when(
        F.col("outcome") == FAILED, F.lit("last_failed")
    )
    return joined.where(reason.isNotNull()).select(
        "url",
        reason.alias("reason"),
        F.coalesce(F.col("n_responses"), F.lit(0)).cast("long").alias("n_attempts"),
        "last_fetched_at",
        F.col("status").alias("last_status"),
    )


def backlog_age(queue: DataFrame, outcomes: DataFrame, as_of: datetime | None) -> DataFrame:
    """Per queued url: its first failed response and the days from then to ``as_of``.

    Both are NULL for a url that was never fetched.
    """
    first = outcomes.where(F.col("outcome") == FAILED).groupBy("url").agg(F.min("fetched_at").alias("first_failed_at"))
    waited = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("first_failed_at")
    return queue.select("url").join(first, "url", "left").withColumn("waiting_days", waited / DAY_MICROS)


def detail_source_agreement(detail: DataFrame) -> DataFrame:
    """Ok responses where both embedded sources give rooms: both values and whether they agree."""
    ok = detail.where(J.is_ok(F.col("status")))
    # Spark would move a filter on computed columns below them and compute them twice, but not below a generator.
    pair = F.inline(F.array(F.struct("next_data_rooms", "json_ld_rooms")))
    rooms = detail_rooms(ok).select("url", "fetched_at", pair)
    both = rooms.where(F.col("next_data_rooms").isNotNull() & F.col("json_ld_rooms").isNotNull())
    out = both.select(
        "url",
        "fetched_at",
        as_int("next_data_rooms").alias("next_data_rooms"),
        as_int("json_ld_rooms").alias("json_ld_rooms"),
    ).dropDuplicates(["url", "fetched_at"])
    return out.withColumn("agree", F.col("next_data_rooms") == F.col("json_ld_rooms"))


def as_int(c: str) -> F.Column:
    """The number of a '<n> camere' text as an integer ('03' is 3)."""
    return F.regexp_extract(F.col(c), r"^(-?[0-9]+) ", 1).try_cast("int")


# DuckDB statement of missing_rooms over ``listing_snapshot``, for the tests.
MISSING_ROOMS_SQL = "SELECT * FROM listing_snapshot WHERE rooms IS NULL OR rooms = 'N/A'"
