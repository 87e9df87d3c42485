"""From cards to raw listing records (the nine Bronze fields) and the ingest batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R
from listing_lake.operators.pages import CRAWL_KEY, PAGE_KEY, crawl_cutoff
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.schemas import RECORD_COLUMNS

RECORD_OUTPUT = RECORD_COLUMNS + ["run_id", "crawl_id", "page_no", "card_pos"]

# Levels of the room-count fallback chain, in order.
ROOMS_SOURCES = ["lookup", "title", "url", "label", "card_text"]


def card_record(card: Column, lookup: Column, scraped_at: Column, profile: SiteProfile) -> Column:
    """The nine fields of one card, plus which level supplied the room count."""
    nodes = card["nodes"]
    link = R.title_link(card["anchors"])
    title = link["text"]
    url = R.absolute_url(link["href"], profile)
    from_lookup = F.concat(
        F.get(F.filter(lookup, lambda e: e["url"] == url), 0)["rooms"].cast("string"), F.lit(" camere")
    )
    levels = [
        from_lookup,
        R.rooms_from_text(title, profile),
        R.rooms_from_text(url, profile),
        R.rooms_from_label(nodes, profile),
        R.rooms_from_text(R.card_text(nodes), profile),
    ]
    source = F.coalesce(
        *[F.when(level.isNotNull(), F.lit(name)) for level, name in zip(levels, ROOMS_SOURCES)],
        F.lit("none"),
    )
    missing = F.lit(R.MISSING)
    url_or_missing = F.coalesce(url, missing)
    return F.struct(
        R.listing_id(url_or_missing).alias("listing_id"),
        scraped_at.alias("scraped_at"),
        F.lit(profile.source).alias("source"),
        F.coalesce(title, missing).alias("title"),
        F.coalesce(R.price_text(nodes, profile), missing).alias("price"),
        F.coalesce(R.area_text(nodes, profile), missing).alias("area"),
        F.coalesce(*levels, missing).alias("rooms"),
        F.coalesce(R.location_text(nodes, profile), missing).alias("location"),
        url_or_missing.alias("url"),
        source.alias("rooms_source"),
    )


def page_records(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per parsed page: n_cards and the array of its records.

    The records are computed on the page row itself (the room lookup sits on
    the same row), so attaching the lookup needs no join and no shuffle.
    """
    tz = parsed.sparkSession.conf.get("spark.sql.session.timeZone")
    scraped_at = R.utc_text(F.col("fetched_at"), tz)
    return parsed.select(
        *PAGE_KEY,
        "fetched_at",
        F.size("cards").alias("n_cards"),
        F.transform(
            F.col("cards"),
            lambda card, i: F.struct(
                card_record(card, F.col("lookup"), scraped_at, profile).alias("r"),
                i.cast("long").alias("card_pos"),
            ),
        ).alias("records"),
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    rows = pages.select(*PAGE_KEY, F.explode("records").alias("x"))
    return rows.select(
        *[F.col(f"x.r.{c}").alias(c) for c in RECORD_COLUMNS],
        *PAGE_KEY,
        F.col("x.card_pos").alias("card_pos"),
        F.col("x.r.rooms_source").alias("rooms_source"),
    )


def ingest_with_sources(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Ingest rows plus their rooms_source column."""
    cut = crawl_cutoff(page_records(parsed, profile))
    return _explode_records(cut.where("kept"))


def ingest(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One raw record per card of the pages each crawl really reached.

    Within a crawl the first ok page without cards ends it; later pages are
    dropped, failed pages never stop a crawl.
    """
    return ingest_with_sources(parsed, profile).select(*RECORD_OUTPUT)


def card_records(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Records of every card of every ok page, ignoring crawl cut-offs."""
    pages = page_records(parsed, profile).repartition(*CRAWL_KEY).dropDuplicates(PAGE_KEY)
    return _explode_records(pages).select(*RECORD_OUTPUT)


def rooms_provenance(ingested: DataFrame) -> DataFrame:
    """Per run, how many ingested cards each level of the room chain supplied."""
    return ingested.groupBy("run_id", "rooms_source").agg(F.count(F.lit(1)).alias("n_cards"))
