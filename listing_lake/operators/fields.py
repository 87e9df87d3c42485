"""Column rules of a listing record, each shown on its own over whole tables.

Ingest and repair apply these rules inside one projection. The views here
expose each rule's result per card (search pages), per embedded search item,
per detail response or per stored row, so a single rule can be audited over
all captured data. Every view is a projection over parsed pages or responses;
repeated page rows are removed on the small derived rows, never on HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import json_rules as J
from listing_lake.functions import text_rules as R
from listing_lake.operators.bronze import normalize_missing
from listing_lake.operators.pages import PAGE_KEY
from listing_lake.operators.records import card_record
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.schemas import RECORD_COLUMNS

CARD_KEY = PAGE_KEY + ["card_pos"]


def card_fields(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per card of every ok page with each field rule's own result.

    Columns: the card key, title and href of the title link, absolute url,
    listing_id, price, area and location texts, the label's room count, the
    page lookup's room count, and the resolved rooms with the level that gave it.
    NULL means the rule found nothing (the record fills such gaps with 'N/A').
    """
    tz = parsed.sparkSession.conf.get("spark.sql.session.timeZone")
    cards = parsed.select(
        *PAGE_KEY, "fetched_at", "lookup", F.posexplode("cards").alias("card_pos", "card")
    )
    nodes = F.col("card.nodes")
    link = R.title_link(F.col("card.anchors"))
    url = R.absolute_url(link["href"], profile)
    looked_up = F.get(F.filter(F.col("lookup"), lambda e: e["url"] == url), 0)["rooms"]
    record = card_record(F.col("card"), F.col("lookup"), R.utc_text(F.col("fetched_at"), tz), profile)
    out = cards.select(
        *PAGE_KEY,
        F.col("card_pos").cast("long").alias("card_pos"),
        link["text"].alias("title"),
        link["href"].alias("href"),
        url.alias("url"),
        R.listing_id(url).alias("listing_id"),
        R.price_text(nodes, profile).alias("price"),
        R.area_text(nodes, profile).alias("area"),
        R.location_text(nodes, profile).alias("location"),
        R.rooms_from_label(nodes, profile).alias("label_rooms"),
        F.concat(looked_up.cast("string"), F.lit(" camere")).alias("lookup_rooms"),
        F.when(record["rooms"] != R.MISSING, record["rooms"]).alias("rooms"),
        record["rooms_source"].alias("rooms_source"),
    )
    return out.dropDuplicates(CARD_KEY)


def title_link(fields: DataFrame) -> DataFrame:
    """Per card: text and href of the first link with visible text."""
    return fields.select(*CARD_KEY, "title", "href")


def absolute_url(fields: DataFrame) -> DataFrame:
    """Per card: the title link's href and the url it resolves to."""
    return fields.select(*CARD_KEY, "href", "url")


def listing_ids(fields: DataFrame) -> DataFrame:
    """Per card: url and its listing_id (MD5), 'N/A' when the card has no url."""
    return fields.select(*CARD_KEY, "url", "listing_id")


def price_text(fields: DataFrame) -> DataFrame:
    return fields.select(*CARD_KEY, "price")


def area_text(fields: DataFrame) -> DataFrame:
    return fields.select(*CARD_KEY, "area")


def location_text(fields: DataFrame) -> DataFrame:
    return fields.select(*CARD_KEY, "location")


def rooms_from_label(fields: DataFrame) -> DataFrame:
    """Per card: the room count next to the card's room-count label."""
    return fields.select(*CARD_KEY, F.col("label_rooms").alias("rooms"))


def attach_page_rooms(fields: DataFrame) -> DataFrame:
    """Per card: the room count its own page's lookup holds for its url."""
    return fields.select(*CARD_KEY, "url", F.col("lookup_rooms").alias("rooms"))


def rooms_resolve(fields: DataFrame) -> DataFrame:
    """Per card: the resolved room count and the fallback level that supplied it."""
    return fields.select(*CARD_KEY, "url", "rooms", "rooms_source")


def rooms_enum(parsed: DataFrame) -> DataFrame:
    """Per search item of every ok page's embedded JSON: its roomsNumber word and value.

    One row per item, in page order (item_pos from 0); rooms is 1..10 for the
    words ONE..TEN (case-sensitive) and NULL for any other value.
    """
    pages = parsed.dropDuplicates(PAGE_KEY).select(
        *PAGE_KEY,
        F.try_variant_get(
            F.try_parse_json("next_data"), "$.props.pageProps.data.searchAds.items", "array<variant>"
        ).alias("items"),
    )
    items = pages.select(*PAGE_KEY, F.posexplode("items").alias("item_pos", "item"))
    word = F.try_variant_get(F.col("item"), "$.roomsNumber", "string")
    return items.select(
        *PAGE_KEY,
        F.col("item_pos").cast("long").alias("item_pos"),
        word.alias("rooms_number"),
        R.rooms_from_enum(word).alias("rooms"),
    )


def detail_rooms_state(detail_rooms: DataFrame) -> DataFrame:
    """Per distinct detail response: the room text of its __NEXT_DATA__ ad state."""
    return detail_rooms.select("url", "fetched_at", F.col("next_data_rooms").alias("rooms")).dropDuplicates(
        ["url", "fetched_at"]
    )


def detail_rooms_jsonld(detail_rooms: DataFrame) -> DataFrame:
    """Per distinct detail response: the room text of its JSON-LD graph."""
    return detail_rooms.select("url", "fetched_at", F.col("json_ld_rooms").alias("rooms")).dropDuplicates(
        ["url", "fetched_at"]
    )


def ok_page_rows(pages: DataFrame) -> DataFrame:
    """Distinct page rows whose fetch succeeded, without their bodies."""
    return pages.where(J.is_ok(F.col("status"))).select(*PAGE_KEY, "url", "fetched_at", "status").dropDuplicates(
        PAGE_KEY
    )


def typed_values(stored: DataFrame, column: str, rule, name: str) -> DataFrame:
    """Per stored row: its key, one text column ('N/A' and '' as NULL) and the typed value."""
    rows = normalize_missing(stored.select(*RECORD_COLUMNS))
    return rows.select("listing_id", "url", column, rule(F.col(column)).alias(name))
