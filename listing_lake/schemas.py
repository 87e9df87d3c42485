"""Declared schemas of every input and stored table."""

from __future__ import annotations

from pyspark.sql import types as T

SEARCH_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("max_pages", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

DETAIL_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# The nine columns of a listing record, in table order.
RECORD_COLUMNS = [
    "listing_id",
    "scraped_at",
    "source",
    "title",
    "price",
    "area",
    "rooms",
    "location",
    "url",
]

LISTING_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_COLUMNS])

# One archived row per listing card of a weekly batch.
BATCH_ARCHIVE = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("row_no", T.LongType()), *LISTING_RECORD.fields]
)

# Arrival order of a record: later crawls, pages and cards win an upsert.
ARRIVAL_COLUMNS = ["run_id", "crawl_id", "page_no", "card_pos"]
ARRIVAL = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("card_pos", T.LongType()),
    ]
)

# The stored Bronze table: the nine columns plus the arrival of the row
# (NULL for rows imported from an older table).
BRONZE = T.StructType(list(LISTING_RECORD.fields) + [T.StructField("arrival", ARRIVAL)])

SILVER_COLUMNS = [
    "listing_id",
    "scraped_at",
    "source",
    "title",
    "price_eur",
    "area_sqm",
    "rooms",
    "location",
    "url",
]

SILVER_RECORD = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_eur", T.DecimalType(14, 2)),
        T.StructField("area_sqm", T.DecimalType(14, 2)),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)
