"""The market in archived weekly batches: which batches to trust, and what happened to each listing.

A batch holds one row per listing card of one week. Rows equal in (batch_id, row_no) are
copies. Batches are judged from one row of counts each, in order of time, since a damaged
one must not become the measure for the next.

Listings are followed on one row per url and accepted batch, found by a grouped ``max``
that Spark combines before the shuffle. A url has at most as many of these rows as there
are weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R
from listing_lake.operators.bronze import normalize_missing
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.schemas import RECORD_COLUMNS
from listing_lake.session import cut_lineage, store_rows

ACCEPTED, TOO_SMALL, VALUES_MISSING = "accepted", "too_small", "values_missing"
BATCH_KEY = ["batch_id", "row_no"]
REQUIRED = ["title", "price", "area", "rooms", "location", "url"]


def batch_records(archive: DataFrame) -> DataFrame:
    """The rows of each batch once, with missing values as NULL."""
    return normalize_missing(archive.select(*BATCH_KEY, *RECORD_COLUMNS)).dropDuplicates(BATCH_KEY)


def batch_profiles(records: DataFrame) -> DataFrame:
    """Per batch: rows, distinct urls and, per required field, rows without a value."""
    missing = [F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in REQUIRED]
    return records.groupBy("batch_id").agg(F.count("*").alias("n_rows"), F.count_distinct("url").alias("n_urls"), *missing)


def judge_batches(profiles: DataFrame, last_accepted: dict | None = None) -> list[dict]:
    """``profiles`` in order of time, each with its verdict against the batch accepted last.

    There is one row per week, so they are judged on the driver. ``last_accepted`` is the
    profile that an earlier load ended with.
    """
    judged = []
    for row in profiles.sort("batch_id").collect():
        profile, last = row.asDict(), last_accepted
        mostly_missing = lambda p, field: 2 * p[f"no_{field}"] > p["n_rows"]
        if last and 2 * profile["n_urls"] < last["n_urls"]:
            verdict = TOO_SMALL
        elif last and any(mostly_missing(profile, c) and not mostly_missing(last, c) for c in REQUIRED):
            verdict = VALUES_MISSING
        else:
            verdict, last_accepted = ACCEPTED, profile
        judged.append({**profile, "verdict": verdict})
    return judged


def accepted_records(archive: DataFrame) -> DataFrame:
    """The rows with a url of the batches that pass, and ``week``: the place of their batch among these, from 0.

    ``last_week`` is the place of the last one. The frame is stored, so that several steps can read it.
    """
    records = cut_lineage(batch_records(archive))
    accepted = [b["batch_id"] for b in judge_batches(batch_profiles(records)) if b["verdict"] == ACCEPTED]
    weeks = archive.sparkSession.createDataFrame(list(enumerate(accepted)), "week int, batch_id long")
    rows = records.where("url IS NOT NULL").join(F.broadcast(weeks), "batch_id")
    return rows.withColumn("last_week", F.lit(len(accepted) - 1))


def typed(records: DataFrame, profile: SiteProfile) -> DataFrame:
    return records.select(
        "url", "week", "last_week", *BATCH_KEY, "location", R.price_eur(F.col("price"), profile).alias("price_eur"),
        R.area_sqm(F.col("area"), profile).alias("area_sqm"), R.rooms_number(F.col("rooms")).alias("rooms"),
    )


def market_spells(accepted: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per url the spells in which no accepted batch lacks it, with the first and last price of each.

    ``accepted`` is what ``accepted_records`` gives.
    """
    shown = F.max(F.struct("row_no", "price_eur")).alias("shown")
    weeks = typed(accepted, profile).groupBy("url", "week", "last_week", "batch_id").agg(shown)
    in_time = Window.partitionBy("url").orderBy("week")
    # Within a spell the week rises with the number of the row, so their difference stays.
    spell = weeks.withColumn("spell", F.col("week") - F.row_number().over(in_time)).groupBy("url", "spell")
    priced = F.when(F.col("shown.price_eur").isNotNull(), F.struct("week", "shown.price_eur"))
    found = spell.agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"), F.count("*").alias("n_batches"),
        F.min(priced)["price_eur"].alias("first_price_eur"), F.max(priced)["price_eur"].alias("last_price_eur"),
        F.max(F.col("week") == F.col("last_week")).alias("is_open"),
    )
    number = F.row_number().over(Window.partitionBy("url").orderBy("first_batch"))
    return found.select(
        "url", number.alias("spell_no"), "first_batch", "last_batch", "n_batches", "first_price_eur", "last_price_eur", "is_open"
    )


def market_survival(accepted: DataFrame) -> DataFrame:
    """Per room count and number of weeks: the share of listings on the market for longer (product-limit estimate).

    Listings still online leave the number at risk without counting as gone. Those of the
    first accepted batch are left out, since nobody knows when they began.
    """
    last = F.max(F.struct(*BATCH_KEY, R.rooms_number(F.col("rooms")).alias("rooms"))).alias("last")
    lives = (
        accepted.groupBy("url")
        .agg(F.min("batch_id").alias("first"), last, F.min("week").alias("since"), F.max(F.col("week") - F.col("last_week")).alias("until"))
        .where("since > 0")
        .selectExpr("last.rooms AS rooms", "last.batch_id - first + 1 AS weeks", "until < 0 AS gone")
    )
    counts = lives.groupBy("rooms", "weeks").agg(F.count("*").alias("n"), F.count_if("gone").alias("n_gone"))
    # From here on a group has a row per number of weeks.
    at_least = Window.partitionBy("rooms").orderBy(F.desc("weeks"))
    rows = counts.withColumn("n_at_risk", F.sum("n").over(at_least)).where("n_gone > 0")
    up_to = Window.partitionBy("rooms").orderBy("weeks")
    share = F.product(1 - F.col("n_gone") / F.col("n_at_risk")).over(up_to)
    return rows.select("rooms", "weeks", "n_at_risk", "n_gone", share.alias("survival"))


def follow_links(links: DataFrame) -> DataFrame:
    """(node, end, steps) for links (node, next) without cycles: where each node leads, and over how many links.

    Each round doubles the way behind a row, so a chain of n links takes log2(n) rounds.
    """
    ways = links.toDF("node", "end").withColumn("steps", F.lit(1).cast("long"))
    while True:
        on = ways.toDF("end", "further", "more")
        ways = store_rows(ways.join(on, "end", "left").select(
            "node", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("moved"),
        ))
        if ways.where("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")


def relisted_flats(accepted: DataFrame, max_gap: int = 8, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listings that follow one of equal area, rooms and location taken offline up to ``max_gap`` weeks before.

    Of the listings that ended in one week with equal attributes only the last counts, so
    each new listing meets ``max_gap`` rows at most, however many flats look alike.
    """
    same = ["area_sqm", "rooms", "location"]
    rows = typed(accepted, profile)
    place = F.struct(*BATCH_KEY, "price_eur", *same)
    lives = cut_lineage(rows.groupBy("url").agg(F.min(place).alias("start"), F.max(place).alias("end")))
    ends = lives.select(*[f"end.{c}" for c in same], F.col("end.batch_id").alias("week"), F.struct("end.batch_id", "end.row_no", "url").alias("before"))
    ends = ends.dropna(subset=same).groupBy(*same, "week").agg(F.max("before").alias("before"))
    weeks = F.explode(F.sequence(F.col("start.batch_id") - max_gap, F.col("start.batch_id") - 1)).alias("week")
    begun = lives.select("url", *[f"start.{c}" for c in same], weeks)
    links = begun.join(ends, [*same, "week"]).groupBy("url").agg(F.max("before")["url"].alias("prev_url"))
    links = cut_lineage(links)
    origins = follow_links(links).toDF("url", "origin_url", "steps")
    first = lives.select(F.col("url").alias("origin_url"), F.col("start.batch_id").alias("since"), F.col("start.price_eur").alias("first_price_eur"))
    last = lives.select("url", F.col("end.batch_id").alias("until"), F.col("end.price_eur").alias("last_price_eur"))
    return links.join(origins, "url").join(last, "url").join(first, "origin_url").select(
        "url", "prev_url", "origin_url", (F.col("steps") + 1).alias("n_posts"),
        (F.col("until") - F.col("since") + 1).alias("weeks_for_sale"), "first_price_eur", "last_price_eur",
    )


# ---------------------------------------------------------------- estimates from stored summaries

#: Sketch size as a power of two: relative standard error of about 0.8%.
SKETCH_SIZE = 14


def week_sketches(archive: DataFrame) -> DataFrame:
    """Per batch a mergeable sketch of its distinct urls (NULL if it has none)."""
    url = R.normalize_missing(F.col("url"))
    return archive.select("batch_id", url.alias("url")).groupBy("batch_id").agg(F.theta_sketch_agg("url", SKETCH_SIZE).alias("sketch"))


def supply_turnover_estimates(sketches: DataFrame) -> DataFrame:
    """For each span of weeks the estimated number of distinct listings, and of those held by both its ends.

    ``sketches`` has a row per week. Each span's sketch is that of the span one week
    shorter, merged with one more.
    """
    spans = sketches.toDF("from_batch", "first").join(sketches.toDF("to_batch", "last"), F.expr("from_batch <= to_batch"))
    up_to = Window.partitionBy("from_batch").orderBy("to_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(
        "from_batch", "to_batch",
        F.theta_sketch_estimate(F.theta_union_agg("last", SKETCH_SIZE).over(up_to)).cast("double").alias("approx_n_urls"),
        F.theta_sketch_estimate(F.theta_intersection("first", "last")).cast("double").alias("approx_n_both"),
    )
