"""Market history over the crawls: every listing card seen is a sighting.

A sighting is an ingested card with a real url. Its arrival (run_id,
crawl_id, page_no, card_pos) orders sightings in time. Per-url questions
("last sighting of a run", "first and last price") are grouped ``max`` or
``min`` over structs led by the arrival, which Spark combines map-side before
the shuffle, so a listing seen on many pages never sends all its sightings to
one task. Only questions about consecutive sightings need a per-url window;
where the contract allows, that window runs over one row per url and run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.schemas import ARRIVAL_COLUMNS
from listing_lake.session import cut_lineage

MISSING = R.MISSING


def arrival() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS])


def sightings(ingested: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Ingest rows with a url, typed by the Silver rules in the site's units ('N/A' is NULL)."""
    rows = ingested.where(F.col("url") != MISSING)
    return rows.select(
        *ARRIVAL_COLUMNS,
        "url",
        R.normalize_missing(F.col("title")).alias("title"),
        "scraped_at",
        R.read_utc(F.col("scraped_at")).alias("seen_at"),
        R.price_eur(F.col("price"), profile).alias("price_eur"),
        R.area_sqm(F.col("area"), profile).alias("area_sqm"),
        R.rooms_number(F.col("rooms")).alias("rooms"),
        *[R.normalize_missing(F.col(c)).alias(f"raw_{c}") for c in ["price", "area", "rooms", "location"]],
    )


def price_per_sqm(price: F.Column, area: F.Column) -> F.Column:
    return F.when((price > 0) & (area > 0), price.cast("double") / area.cast("double"))


def sighting_facts(ingested: DataFrame) -> DataFrame:
    """Typed fact table: one row per sighting keyed by its arrival."""
    s = sightings(ingested)
    return s.select(
        *ARRIVAL_COLUMNS,
        "url",
        "title",
        "seen_at",
        "price_eur",
        "area_sqm",
        "rooms",
        price_per_sqm(F.col("price_eur"), F.col("area_sqm")).alias("price_per_sqm"),
    )


def last_per_run(s: DataFrame) -> DataFrame:
    """One row per (url, run_id): the run's last sighting in arrival order."""
    last = s.groupBy("url", "run_id").agg(
        F.max(F.struct(arrival().alias("a"), "price_eur", "area_sqm", "rooms")).alias("l")
    )
    return last.select("url", "run_id", "l.price_eur", "l.area_sqm", "l.rooms")


def price_trend_by_run(ingested: DataFrame) -> DataFrame:
    """Per run and room count: listings, priced listings and their price range."""
    per_run = last_per_run(sightings(ingested))
    out = per_run.groupBy("run_id", "rooms").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count("price_eur").alias("n_priced"),
        F.avg(F.col("price_eur").cast("double")).alias("avg_price_eur"),
        F.min("price_eur").alias("min_price_eur"),
        F.max("price_eur").alias("max_price_eur"),
    )
    return out.select(
        "run_id",
        "rooms",
        F.col("n_listings").cast("long"),
        F.col("n_priced").cast("long"),
        F.col("avg_price_eur").cast("double"),
        "min_price_eur",
        "max_price_eur",
    )


def listing_lifecycle(ingested: DataFrame, stored: DataFrame) -> DataFrame:
    """Per url: first and last run and time seen, counts, and whether the stored table holds it."""
    s = sightings(ingested)
    per_url = s.groupBy("url").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    known = stored.where(F.col("url").isNotNull()).select(F.col("url").alias("_known")).distinct()
    joined = per_url.join(known, per_url["url"] == known["_known"], "left")
    return joined.select(
        "url",
        "first_run",
        "last_run",
        F.col("n_runs").cast("long"),
        F.col("n_sightings").cast("long"),
        "first_seen",
        "last_seen",
        F.col("_known").isNotNull().alias("in_snapshot"),
    )


def price_changes(ingested: DataFrame) -> DataFrame:
    """Each change of a url's run price (its last sighting's) from one priced run to the next."""
    per_run = last_per_run(sightings(ingested)).where(F.col("price_eur").isNotNull())
    w = Window.partitionBy("url").orderBy("run_id")
    with_prev = per_run.select(
        "url",
        "run_id",
        "price_eur",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lag("price_eur").over(w).alias("prev_price_eur"),
    )
    changed = with_prev.where(F.col("prev_run_id").isNotNull() & (F.col("price_eur") != F.col("prev_price_eur")))
    return changed.select(
        "url",
        "run_id",
        "prev_run_id",
        "prev_price_eur",
        "price_eur",
        # A listing once offered for 0 has no relative change.
        (F.try_divide(F.col("price_eur").cast("double") - F.col("prev_price_eur").cast("double"),
                      F.col("prev_price_eur").cast("double")) * 100.0).alias("change_pct"),
    )


def new_and_gone_by_run(ingested: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run present in the pages: urls seen, seen for the first time, and gone since the previous run."""
    # Read by four branches below: computed once.
    seen = cut_lineage(sightings(ingested).select("url", "run_id").distinct())
    runs = pages.select("run_id").distinct()
    # Runs are the weekly crawl rounds: a handful of rows, ordered without a partition key.
    ordered = runs.select("run_id", F.lag("run_id").over(Window.orderBy("run_id")).alias("prev_run"))
    first = seen.groupBy("url").agg(F.min("run_id").alias("first_run"))
    per_run = seen.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_seen"))
    new = first.groupBy(F.col("first_run").alias("run_id")).agg(F.count(F.lit(1)).alias("n_new"))
    nxt = ordered.where(F.col("prev_run").isNotNull()).select(
        F.col("prev_run").alias("run_id"), F.col("run_id").alias("next_run")
    )
    candidates = seen.join(nxt, "run_id")
    still = seen.select("url", F.col("run_id").alias("next_run"))
    gone = (
        candidates.join(still, ["url", "next_run"], "left_anti")
        .groupBy(F.col("next_run").alias("run_id"))
        .agg(F.count(F.lit(1)).alias("n_gone"))
    )
    out = ordered.select("run_id").join(per_run, "run_id", "left").join(new, "run_id", "left").join(gone, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("n_seen", F.lit(0)).cast("long").alias("n_seen"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.coalesce("n_gone", F.lit(0)).cast("long").alias("n_gone"),
    )


def cross_page_repeats(ingested: DataFrame) -> DataFrame:
    """Per crawl and url seen on two or more pages: page count, pages ascending, card count.

    A crawl has at most its target's page budget, so the page list is bounded.
    """
    s = ingested.where(F.col("url") != MISSING)
    out = s.groupBy("run_id", "crawl_id", "url").agg(
        F.array_sort(F.collect_set("page_no")).alias("pages"),
        F.count(F.lit(1)).alias("n_cards"),
    )
    return out.where(F.size("pages") >= 2).select(
        "run_id", "crawl_id", "url", F.size("pages").cast("long").alias("n_pages"), "pages",
        F.col("n_cards").cast("long"),
    )


def top_price_drops(ingested: DataFrame, k: int = 20) -> DataFrame:
    """The k urls whose price fell most, relatively, from first to last priced sighting."""
    priced = sightings(ingested).where(F.col("price_eur").isNotNull())
    per_url = priced.groupBy("url").agg(
        F.min(F.struct(arrival().alias("a"), "price_eur")).alias("f"),
        F.max(F.struct(arrival().alias("a"), "price_eur")).alias("l"),
    )
    first, last = F.col("f.price_eur"), F.col("l.price_eur")
    drops = per_url.select(
        "url",
        first.alias("first_price_eur"),
        last.alias("last_price_eur"),
        (F.try_divide(first.cast("double") - last.cast("double"), first.cast("double")) * 100.0).alias("drop_pct"),
    ).where(F.col("drop_pct") > 0)
    # orderBy + limit plans as a per-partition top-k, merged on one task of k rows.
    top = drops.orderBy(F.desc("drop_pct"), F.asc("url")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("drop_pct"), F.asc("url")))
    return top.select(rank.cast("int").alias("rank"), "url", "first_price_eur", "last_price_eur", "drop_pct")


#: Length of the stretches of time that ``listing_at_response`` treats apart.
STRETCH_SECONDS = 3600


def listing_at_response(responses: DataFrame, sightings: DataFrame, stretch: int = STRETCH_SECONDS) -> DataFrame:
    """Each detail response with the latest sighting of its url up to that moment, taken whole.

    A url may hold a large share of all responses, so they are not put in order as one
    group. Within each stretch of time the last sighting before a response is looked up
    directly. Where there is none, it is that of the last stretch before with any, which a
    window over one row per url and stretch finds.
    """
    key = ["url", "stretch"]
    with_stretch = lambda df, time: df.withColumn("stretch", F.floor(F.unix_seconds(time) / stretch))
    shown = F.struct(F.col("seen_at").alias("at"), arrival().alias("arrival"), "title", "price_eur", "rooms").alias("shown")
    # At one moment the last to arrive counts.
    seen = with_stretch(sightings.select("url", "seen_at", shown), "seen_at").groupBy(*key, "seen_at").agg(F.max("shown").alias("shown"))
    seen = cut_lineage(seen)
    asked = with_stretch(responses.select("url", "fetched_at", "status").dropDuplicates(["url", "fetched_at"]), "fetched_at")
    events = asked.withColumn("time", F.col("fetched_at")).unionByName(
        seen.withColumn("time", F.col("seen_at")).drop("seen_at"), allowMissingColumns=True
    )
    # Sightings, which have no fetched_at, come first at the same moment.
    so_far = Window.partitionBy(*key).orderBy("time", F.col("fetched_at").asc_nulls_first())
    inside = events.withColumn("shown", F.last("shown", ignorenulls=True).over(so_far)).where("fetched_at IS NOT NULL")
    stretches = asked.select(*key).distinct().join(seen.groupBy(*key).agg(F.max("shown").alias("last")), key, "full")
    earlier = Window.partitionBy("url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select(*key, F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = inside.join(before, key, "left").withColumn("s", F.coalesce("shown", "before"))
    return found.select("url", "fetched_at", "status", F.col("s.at").alias("seen_at"), "s.title", "s.price_eur", "s.rooms")


HISTORY_FIELDS = ["title", "price", "area", "rooms", "location"]


def listing_history(ingested: DataFrame) -> DataFrame:
    """Versions of each url's displayed fields, in arrival order (slowly changing dimension).

    A new version starts at a url's first sighting and whenever its fields
    differ from the previous sighting. A promoted url may hold a large share
    of all sightings, so no step puts all of a url's sightings in one task:
    versions are first numbered inside each crawl (bounded by the crawl's
    pages), then stitched across crawls from one summary row per (url, crawl),
    and validity ranges come from joins on (url, version).
    """
    crawl = ["url", "run_id", "crawl_id"]
    fields = F.struct(*HISTORY_FIELDS)
    # Read by several branches below: computed (pages parsed) once.
    s = cut_lineage(ingested.where(F.col("url") != MISSING).select(
        "url", *ARRIVAL_COLUMNS, "scraped_at", *[R.normalize_missing(F.col(c)).alias(c) for c in HISTORY_FIELDS]
    ))
    w_in = Window.partitionBy(*crawl).orderBy("page_no", "card_pos")
    prev = F.lag(fields).over(w_in)
    flagged = s.withColumn("_new", F.when(prev.isNull() | ~fields.eqNullSafe(prev), 1).otherwise(0))
    local = flagged.withColumn("_lv", F.sum("_new").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))

    per_crawl = local.groupBy(*crawl).agg(
        F.min(F.struct("page_no", "card_pos", fields.alias("f"))).alias("_first"),
        F.max(F.struct("page_no", "card_pos", fields.alias("f"))).alias("_last"),
        F.max("_lv").alias("_n_local"),
    )
    w_url = Window.partitionBy("url").orderBy("run_id", "crawl_id")
    prev_last = F.lag(F.col("_last.f")).over(w_url)
    starts_new = F.when(prev_last.isNull() | ~F.col("_first.f").eqNullSafe(prev_last), 1).otherwise(0)
    counted = per_crawl.select(*crawl, "_n_local", starts_new.alias("_starts_new")).withColumn(
        "_in_crawl", F.col("_n_local") - 1 + F.col("_starts_new")
    )
    offsets = counted.select(
        *crawl,
        "_starts_new",
        F.coalesce(F.sum("_in_crawl").over(w_url.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
    )
    versioned = local.join(offsets, crawl).withColumn(
        "version", F.col("_base") + F.col("_lv") - 1 + F.col("_starts_new")
    )
    per_version = versioned.groupBy("url", "version").agg(
        F.min(F.struct(arrival().alias("a"), "scraped_at", *HISTORY_FIELDS)).alias("f"),
        F.count(F.lit(1)).alias("n_sightings"),
    )
    out = per_version.select(
        "url", F.col("version").cast("int").alias("version"),
        *[F.col(f"f.{c}").alias(c) for c in HISTORY_FIELDS],
        R.read_utc(F.col("f.scraped_at")).alias("valid_from"),
        F.col("n_sightings").cast("long"),
    )
    following = out.select(
        "url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    latest = out.groupBy("url").agg(F.max("version").alias("_max_version"))
    joined = out.join(following, ["url", "version"], "left").join(latest, "url")
    return joined.select(
        "url", "version", *HISTORY_FIELDS, "valid_from", "valid_to", "n_sightings",
        (F.col("version") == F.col("_max_version")).alias("is_current"),
    )


def url_variants(ingested: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Slugs that occur under two or more url spellings, with the spellings sorted."""
    mark = profile.offer_prefix.removeprefix(profile.origin)
    rows = ingested.where(F.col("url").contains(mark)).select(
        F.regexp_extract("url", re.escape(mark) + "([^?#/]*)", 1).alias("slug"), "url"
    )
    distinct = rows.distinct()
    out = distinct.groupBy("slug").agg(F.array_sort(F.collect_list("url")).alias("urls"))
    return out.where(F.size("urls") >= 2).select("slug", F.size("urls").cast("long").alias("n_urls"), "urls")


def approx_distinct_listings(ingested: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run, a HyperLogLog++ estimate of distinct urls (relative std. deviation ``rsd``)."""
    s = ingested.where(F.col("url") != MISSING)
    return s.groupBy("run_id").agg(F.approx_count_distinct("url", rsd).cast("double").alias("approx_n_urls"))
