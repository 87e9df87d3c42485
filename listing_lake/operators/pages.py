"""Operators over captured search pages: fetch states, cards, scripts, cut-off.

The HTML is parsed once per ok page (``parsed_pages``) and dropped straight
after, so no shuffle ever carries page bodies. Exact repeats of a page row
(equal in run_id, crawl_id, page_no) are removed on derived, much smaller rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.functions.html_cards import page_parse
from listing_lake.functions.json_rules import fetch_state, is_ok, search_rooms_lookup
from listing_lake.functions.text_rules import MISSING, absolute_url, card_text, title_link
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.session import small_batches

PAGE_KEY = ["run_id", "crawl_id", "page_no"]
CRAWL_KEY = ["run_id", "crawl_id"]


def page_frontier(targets: DataFrame) -> DataFrame:
    """Every page URL a crawl of each target requests: base_url?page=n, n = 1..max_pages."""
    pages = targets.select(
        "target_id",
        "base_url",
        F.explode(
            F.when(F.col("max_pages") >= 1, F.sequence(F.lit(1), F.col("max_pages"))).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("page_no"),
    )
    return pages.select(
        "target_id",
        F.col("page_no").cast("int").alias("page_no"),
        F.concat(F.col("base_url"), F.lit("?page="), F.col("page_no").cast("string")).alias("url"),
    )


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page with its fetch state and body size in bytes."""
    scanned = pages.select(
        *PAGE_KEY,
        "url",
        "fetched_at",
        "status",
        fetch_state(F.col("status")).alias("fetch_state"),
        F.octet_length("html").cast("int").alias("html_bytes"),
    )
    return scanned.dropDuplicates(PAGE_KEY)


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages whose fetch succeeded: status present and not 400-599."""
    return pages.where(is_ok(F.col("status")))


def parsed_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Ok pages parsed once: key, fetched_at, cards, script bodies and room lookup.

    A parsed page takes many times its size in Python, so few are parsed at once.
    """
    ok = ok_pages(small_batches(pages))
    parsed = ok.select(*PAGE_KEY, "fetched_at", page_parse(F.col("html")).alias("p"))
    return parsed.select(
        *PAGE_KEY,
        "fetched_at",
        F.coalesce(F.col("p.cards"), F.array()).alias("cards"),
        F.col("p.next_data").alias("next_data"),
        F.col("p.ld_json").alias("ld_json"),
        search_rooms_lookup(F.col("p.next_data"), profile).alias("lookup"),
    )


def explode_cards(parsed: DataFrame) -> DataFrame:
    """One row per card of every ok page: visible text and link targets."""
    cards = parsed.select(*PAGE_KEY, F.posexplode("cards").alias("card_pos", "card"))
    out = cards.select(
        *PAGE_KEY,
        F.col("card_pos").cast("long").alias("card_pos"),
        card_text(F.col("card.nodes")).alias("card_text"),
        F.transform(F.col("card.anchors"), lambda a: a["href"]).alias("hrefs"),
    )
    return out.dropDuplicates(PAGE_KEY + ["card_pos"])


def embedded_json(parsed: DataFrame) -> DataFrame:
    """The __NEXT_DATA__ and JSON-LD script bodies of every ok page."""
    return parsed.select(*PAGE_KEY, "next_data", "ld_json").dropDuplicates(PAGE_KEY)


def rooms_lookup(parsed: DataFrame) -> DataFrame:
    """One row per ok page and url of its __NEXT_DATA__ room lookup."""
    rows = parsed.select(*PAGE_KEY, F.explode("lookup").alias("e"))
    return rows.select(
        *PAGE_KEY, F.col("e.url").alias("url"), F.col("e.rooms").cast("int").alias("rooms")
    ).dropDuplicates(PAGE_KEY + ["url"])


def page_stats(parsed: DataFrame) -> DataFrame:
    """Cards and distinct lookup urls per ok page (no cut-off)."""
    return parsed.select(
        *PAGE_KEY,
        F.size("cards").cast("int").alias("n_cards"),
        F.size("lookup").cast("int").alias("n_lookup"),
    ).dropDuplicates(PAGE_KEY)


def page_urls(parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per ok page its number of cards and the urls of its listings (NULL for a card without one)."""
    url = lambda card: absolute_url(title_link(card["anchors"])["href"], profile)
    return parsed.select(*PAGE_KEY, F.size("cards").alias("n_cards"), F.transform("cards", url).alias("urls"))


def stop_page_over_crawl() -> Column:
    """Smallest page_no of an ok page without cards, over the page's crawl."""
    w = Window.partitionBy(*CRAWL_KEY)
    return F.min(F.when(F.col("n_cards") == 0, F.col("page_no"))).over(w)


def crawl_cutoff(page_rows: DataFrame) -> DataFrame:
    """Distinct ok-page rows of each crawl with stop_page and a keep flag.

    Rows are hash-partitioned by crawl once; the duplicate removal and the
    crawl window both reuse that partitioning, so this is a single shuffle of
    html-free rows. A crawl holds at most its max_pages pages.
    """
    by_crawl = page_rows.repartition(*CRAWL_KEY)
    distinct = by_crawl.dropDuplicates(PAGE_KEY)
    with_stop = distinct.withColumn("stop_page", stop_page_over_crawl())
    return with_stop.withColumn(
        "kept", F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))
    )


def pagination_cutoff(pages: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Per crawl: the stop page and how many pages it keeps, drops or lost.

    pages   the raw captured pages (failed ones are counted from here)
    cutoff  the output of crawl_cutoff over the parsed pages
    """
    failed = (
        pages.where(~is_ok(F.col("status")))
        .select(*PAGE_KEY)
        .distinct()
        .groupBy(*CRAWL_KEY)
        .agg(F.count(F.lit(1)).alias("pages_failed"))
    )
    ok = cutoff.groupBy(*CRAWL_KEY).agg(
        F.min("stop_page").alias("stop_page"),
        F.count_if(F.col("kept")).alias("pages_kept"),
        F.count_if(~F.col("kept")).alias("pages_dropped"),
    )
    crawls = pages.select(*CRAWL_KEY).distinct()
    out = crawls.join(ok, CRAWL_KEY, "left").join(failed, CRAWL_KEY, "left")
    return out.select(
        *CRAWL_KEY,
        F.col("stop_page").cast("int").alias("stop_page"),
        F.coalesce("pages_kept", F.lit(0)).cast("long").alias("pages_kept"),
        F.coalesce("pages_dropped", F.lit(0)).cast("long").alias("pages_dropped"),
        F.coalesce("pages_failed", F.lit(0)).cast("long").alias("pages_failed"),
    )


def page_retry_queue(pages: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Failed pages before the end of their crawl that no later request of the same run has captured.

    pages   the raw captured pages
    cutoff  ``crawl_cutoff`` over the parsed pages (for the stop page)
    """
    ok = is_ok(F.col("status"))
    failed = pages.where(~ok).select(*PAGE_KEY, "url", "fetched_at", "status").dropDuplicates(PAGE_KEY)
    stops = cutoff.groupBy(*CRAWL_KEY).agg(F.min("stop_page").alias("stop_page"))
    captured = pages.where(ok).groupBy("run_id", "url").agg(F.max("fetched_at").alias("captured_at"))
    lost = failed.join(stops, CRAWL_KEY, "left").where("stop_page IS NULL OR page_no < stop_page")
    waiting = lost.join(captured, ["run_id", "url"], "left").where("captured_at IS NULL OR captured_at <= fetched_at")
    return waiting.select(*PAGE_KEY, "url", "fetched_at", "status")


def crawl_health(pages: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Per crawl: pages by fetch state, stop page, cards kept, distinct urls, capture span.

    pages     the raw captured pages
    cutoff    ``crawl_cutoff`` over ``page_urls``
    Both are reduced to one row per crawl before they are joined. A crawl's urls are
    gathered for that, which its page budget bounds.
    """
    state = fetch_state(F.col("status"))
    distinct = pages.select(*PAGE_KEY, "fetched_at", state.alias("fetch_state")).dropDuplicates(PAGE_KEY)
    per_page = distinct.groupBy(*CRAWL_KEY).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("fetch_state") == "ok").alias("n_ok"),
        F.count_if(F.col("fetch_state") == "http_error").alias("n_http_error"),
        F.count_if(F.col("fetch_state") == "transport_error").alias("n_transport_error"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    urls = F.array_distinct(F.flatten(F.collect_list(F.when(F.col("kept"), F.col("urls")))))
    cards = cutoff.groupBy(*CRAWL_KEY).agg(
        F.min("stop_page").alias("stop_page"),
        F.sum(F.when(F.col("kept"), F.col("n_cards"))).alias("n_cards"),
        F.size(F.array_remove(F.array_compact(urls), MISSING)).alias("n_urls"),
    )
    out = per_page.join(cards, CRAWL_KEY, "left")
    return out.select(
        *CRAWL_KEY,
        *[F.col(c).cast("long").alias(c) for c in ["n_pages", "n_ok", "n_http_error", "n_transport_error"]],
        F.col("stop_page").cast("int").alias("stop_page"),
        F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"),
        F.coalesce("n_urls", F.lit(0)).cast("long").alias("n_urls"),
        "first_fetch",
        "last_fetch",
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the captured tables stating what page_frontier and
# scan_pages return, used by the tests as an independent second answer.

PAGE_FRONTIER_SQL = """
SELECT target_id, CAST(n AS INTEGER) AS page_no, base_url || '?page=' || CAST(n AS VARCHAR) AS url
FROM search_targets, range(1, CAST(greatest(max_pages, 0) AS BIGINT) + 1) AS r(n)
"""

SCAN_PAGES_SQL = """
SELECT DISTINCT run_id, crawl_id, page_no, url, fetched_at, status,
  CASE WHEN status IS NULL THEN 'transport_error' WHEN status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'ok' END
    AS fetch_state,
  CAST(octet_length(encode(html)) AS INTEGER) AS html_bytes
FROM search_pages
"""
