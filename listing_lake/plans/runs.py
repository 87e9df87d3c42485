"""Named results over a folder of captured tables, one function each.

Every function takes a session and the folder holding the tables
(``search_targets``, ``search_pages``, ``detail_pages``, ``listing_snapshot``
as Parquet) and returns a DataFrame. Jobs that write (exports, snapshots,
published layers) write below a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R
from listing_lake.operators import archive, bronze, fields, market, models, pages, records, repair, sightings, silver, similar, trends
from listing_lake.plans import jobs
from listing_lake.profile import DEFAULT_PROFILE, PARTNER_PROFILE, SiteProfile
from listing_lake.schemas import RECORD_COLUMNS
from listing_lake.session import cut_lineage, ensure_conf, new_work_dir
from listing_lake.sources import files, tables


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_conf(spark)
    return tables.search_pages(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.parsed_pages(_pages(spark, tables_dir))


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.ingest(_parsed(spark, tables_dir))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_conf(spark)
    return tables.listing_snapshot(spark, tables_dir)


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_conf(spark)
    return tables.detail_pages(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_table(_snapshot(spark, tables_dir))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.detail_outcome(_details(spark, tables_dir))


def _gone_or_not(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.gone_or_not(_details(spark, tables_dir))


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.sightings(_ingested(spark, tables_dir))


# ---------------------------------------------------------------- search pages


def page_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_frontier(tables.search_targets(spark, tables_dir))


def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.scan_pages(_pages(spark, tables_dir))


def explode_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.explode_cards(_parsed(spark, tables_dir))


def embedded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.embedded_json(_parsed(spark, tables_dir))


def rooms_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.rooms_lookup(_parsed(spark, tables_dir))


def page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_stats(_parsed(spark, tables_dir))


def pagination_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _pages(spark, tables_dir)
    cut = pages.crawl_cutoff(pages.page_stats(pages.parsed_pages(raw)))
    return pages.pagination_cutoff(raw, cut)


def page_retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _pages(spark, tables_dir)
    return pages.page_retry_queue(raw, pages.crawl_cutoff(pages.page_stats(pages.parsed_pages(raw))))


def crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _pages(spark, tables_dir)
    return pages.crawl_health(raw, pages.crawl_cutoff(pages.page_urls(pages.parsed_pages(raw))))


def ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingested(spark, tables_dir)


def ingest_second_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ingest over the second site's pages, told apart by its profile alone."""
    ensure_conf(spark)
    parsed = pages.parsed_pages(tables.partner_pages(spark, tables_dir), PARTNER_PROFILE)
    return records.ingest(parsed, PARTNER_PROFILE)


def card_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.card_records(_parsed(spark, tables_dir))


def rooms_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.rooms_provenance(records.ingest_with_sources(_parsed(spark, tables_dir)))


# ---------------------------------------------------------------- Bronze table


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jobs.Layout(new_work_dir(spark, "initial-load"))
    result = jobs.upsert_job(spark, _pages(spark, tables_dir), layout)
    return bronze.records_only(result.table)


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jobs.Layout(new_work_dir(spark, "upsert"))
    result = jobs.upsert_job(spark, _pages(spark, tables_dir), layout, stored=_snapshot(spark, tables_dir))
    return bronze.records_only(result.table)


def _stored_and_batch(spark: SparkSession, tables_dir: str):
    stored = bronze.stored_rows(_snapshot(spark, tables_dir))
    batch = bronze.batch_rows(_ingested(spark, tables_dir))
    return stored, batch


def upsert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, batch = _stored_and_batch(spark, tables_dir)
    return bronze.upsert_rejects(stored, batch)


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, batch = _stored_and_batch(spark, tables_dir)
    return bronze.load_stats(stored, batch)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, batch = _stored_and_batch(spark, tables_dir)
    before = silver.latest_by_scraped_at(bronze.records_only(stored))
    return bronze.snapshot_diff(before, bronze.upsert(stored, batch))


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.normalize_missing(_snapshot(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.quality_report(_snapshot(spark, tables_dir))


def duplicate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.duplicate_urls(bronze.normalize_missing(_snapshot(spark, tables_dir)))


def rooms_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = _snapshot(spark, tables_dir).where(F.col("title").isNotNull()).select("title").distinct()
    return titles.select("title", R.rooms_from_text(F.col("title")).alias("rooms"))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.listing_history(_ingested(spark, tables_dir))


def url_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.url_variants(_ingested(spark, tables_dir))


# ---------------------------------------------------------------- files and layers


def write_bronze_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_work_dir(spark, "bronze-csv")
    files.write_bronze_csv(_snapshot(spark, tables_dir), target)
    return files.read_bronze_csv(spark, target)


def write_bronze_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_work_dir(spark, "bronze-json")
    files.write_bronze_json(_snapshot(spark, tables_dir), target)
    return files.read_bronze_json(spark, target, "lines")


def publish_layer(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    root = new_work_dir(spark, "layers")
    uri = files.publish_layer(spark, tables.table_path(tables_dir, "listing_snapshot"), root, "listings", "bronze", fmt)
    return files.read_layer(spark, uri, fmt).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- repair


def detail_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _outcomes(spark, tables_dir)


def latest_detail_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.latest_response(_outcomes(spark, tables_dir))


def missing_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.missing_rooms(_snapshot(spark, tables_dir))


def repair_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jobs.Layout(new_work_dir(spark, "repair"))
    result = jobs.repair_job(spark, _details(spark, tables_dir), layout, stored=_snapshot(spark, tables_dir))
    return bronze.records_only(result.table)


def repair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _snapshot(spark, tables_dir)
    return repair.repair_stats(stored, repair.latest_outcomes(stored, _details(spark, tables_dir)))


def expired_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.expired_listings(_snapshot(spark, tables_dir), _gone_or_not(spark, tables_dir))


def detail_fetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.detail_fetch_queue(_snapshot(spark, tables_dir), _outcomes(spark, tables_dir))


def detail_refetch_backlog_age(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """``as_of`` defaults to the latest fetch of any detail page."""
    outcomes = cut_lineage(_outcomes(spark, tables_dir))
    as_of = as_of or outcomes.agg(F.max("fetched_at")).first()[0]
    return repair.backlog_age(repair.detail_fetch_queue(_snapshot(spark, tables_dir), outcomes), outcomes, as_of)


def detail_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.detail_source_agreement(_details(spark, tables_dir))


# ---------------------------------------------------------------- Silver


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jobs.Layout(new_work_dir(spark, "silver"))
    return jobs.silver_job(spark, _snapshot(spark, tables_dir), layout).table


def silver_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "completed-silver")
    return jobs.completed_silver_job(_snapshot(spark, tables_dir), _details(spark, tables_dir), root)


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_rejects(_snapshot(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.reject_summary(_snapshot(spark, tables_dir))


def unparsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.unparsed_values(_snapshot(spark, tables_dir))


def active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.active_listings(_silver(spark, tables_dir), repair.latest_response(_gone_or_not(spark, tables_dir)))


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "refresh")
    result = jobs.end_to_end_refresh(
        spark,
        _pages(spark, tables_dir),
        _details(spark, tables_dir),
        jobs.Layout(root),
        stored=_snapshot(spark, tables_dir),
        publish_root=f"{root}/published",
    )
    return result.table


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "scheduled-refresh")
    return jobs.scheduled_refresh(_pages(spark, tables_dir), _details(spark, tables_dir), _snapshot(spark, tables_dir), root)


# ---------------------------------------------------------------- market


def sighting_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.sighting_facts(_ingested(spark, tables_dir))


def price_trend_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.price_trend_by_run(_ingested(spark, tables_dir))


def listing_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.listing_lifecycle(_ingested(spark, tables_dir), _snapshot(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.price_changes(_ingested(spark, tables_dir))


def new_and_gone_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _pages(spark, tables_dir)
    return sightings.new_and_gone_by_run(records.ingest(pages.parsed_pages(raw)), raw)


def cross_page_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.cross_page_repeats(_ingested(spark, tables_dir))


def top_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.top_price_drops(_ingested(spark, tables_dir))


def approx_distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.approx_distinct_listings(_ingested(spark, tables_dir))


def price_per_sqm_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_per_sqm_by_location(_silver(spark, tables_dir))


def supply_by_sector_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.supply_by_sector_rooms(_silver(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_outliers(_silver(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_price_quantiles(_silver(spark, tables_dir))


def repost_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.repost_candidates(_silver(spark, tables_dir))


def near_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.near_duplicate_listings(_silver(spark, tables_dir))


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.repost_clusters(_silver(spark, tables_dir))


def fair_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fair_prices(_silver(spark, tables_dir))


def rooms_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.rooms_classifier(_snapshot(spark, tables_dir), _ingested(spark, tables_dir))


# ---------------------------------------------------------------- the market over the runs


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.days_on_market(_sightings(spark, tables_dir))


def price_per_sqm_trend_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.price_per_sqm_trend(_sightings(spark, tables_dir))


def gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Gold, store its changed runs and publish the whole table."""
    root = new_work_dir(spark, "gold")
    runs = _pages(spark, tables_dir).select("run_id")
    table = jobs.gold_job(trends.gold(_sightings(spark, tables_dir), runs), f"{root}/table")
    return spark.read.parquet(files.publish_frame(table, f"{root}/published", "market", "gold"))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    second = sightings.sightings(ingest_second_site(spark, tables_dir), PARTNER_PROFILE)
    return trends.price_index(_sightings(spark, tables_dir).unionByName(second))


def returned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.returned_listings(_sightings(spark, tables_dir), _details(spark, tables_dir))


def parser_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.parser_drift(_ingested(spark, tables_dir).unionByName(ingest_second_site(spark, tables_dir)))


def _offers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed offers of both sites, one row per url."""

    def offers(ingested: DataFrame, profile: SiteProfile) -> DataFrame:
        rows = bronze.keep_last(bronze.batch_rows(ingested))
        return rows.select(
            "url", "location", R.rooms_number(F.col("rooms")).alias("rooms"),
            R.price_eur(F.col("price"), profile).alias("price_eur"), R.area_sqm(F.col("area"), profile).alias("area_sqm"),
        )

    return offers(_ingested(spark, tables_dir), DEFAULT_PROFILE), offers(ingest_second_site(spark, tables_dir), PARTNER_PROFILE)


def cross_site_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cross_site_matches(*_offers(spark, tables_dir))


def combined_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written to its own location."""
    a, b = map(cut_lineage, _offers(spark, tables_dir))  # read by several steps, so pages are parsed once
    market = trends.combined_market(a, b, trends.cross_site_matches(a, b))
    target = f"{new_work_dir(spark, 'combined')}/market"
    market.write.parquet(target)
    return spark.read.parquet(target)


def listing_at_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings.listing_at_response(_details(spark, tables_dir), _sightings(spark, tables_dir))


def supply_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.supply_rollup(_sightings(spark, tables_dir))


# ---------------------------------------------------------------- archived weekly batches


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.accepted_records(tables.batch_archive(spark, tables_dir))


def load_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_archive(tables.batch_archive(spark, tables_dir), new_work_dir(spark, "archive"))


def market_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.market_spells(_accepted(spark, tables_dir))


def market_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.market_survival(_accepted(spark, tables_dir))


def relisted_flats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.relisted_flats(_accepted(spark, tables_dir))


def supply_turnover_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.batch_archive(spark, tables_dir)
    return archive.supply_turnover_estimates(jobs.summarise_weeks(rows, new_work_dir(spark, "weeks")))


# ---------------------------------------------------------------- single field rules


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.card_fields(_parsed(spark, tables_dir))


def title_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.title_link(_fields(spark, tables_dir))


def absolute_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.absolute_url(_fields(spark, tables_dir))


def listing_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.listing_ids(_fields(spark, tables_dir))


def price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.price_text(_fields(spark, tables_dir))


def area_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.area_text(_fields(spark, tables_dir))


def location_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.location_text(_fields(spark, tables_dir))


def rooms_from_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.rooms_from_label(_fields(spark, tables_dir))


def attach_page_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.attach_page_rooms(_fields(spark, tables_dir))


def rooms_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.rooms_resolve(_fields(spark, tables_dir))


def rooms_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.rooms_enum(_parsed(spark, tables_dir))


def detail_rooms_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.detail_rooms_state(repair.detail_rooms(_details(spark, tables_dir)))


def detail_rooms_jsonld(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.detail_rooms_jsonld(repair.detail_rooms(_details(spark, tables_dir)))


def ok_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.ok_page_rows(_pages(spark, tables_dir))


def backfill_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _snapshot(spark, tables_dir)
    return repair.repair(stored, repair.latest_outcomes(stored, _details(spark, tables_dir)), fill=True, drop=False)


def drop_expired(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.repair(_snapshot(spark, tables_dir), _gone_or_not(spark, tables_dir), fill=False, drop=True)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, batch = _stored_and_batch(spark, tables_dir)
    both = stored.withColumn("origin", F.lit("stored")).unionByName(batch.withColumn("origin", F.lit("batch")))
    return both.select(*RECORD_COLUMNS, "origin")


def keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, batch = _stored_and_batch(spark, tables_dir)
    return bronze.records_only(bronze.keep_last(stored.unionByName(batch)))


def price_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.typed_values(_snapshot(spark, tables_dir), "price", R.price_eur, "price_eur")


def area_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.typed_values(_snapshot(spark, tables_dir), "area", R.area_sqm, "area_sqm")


def rooms_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.typed_values(_snapshot(spark, tables_dir), "rooms", R.rooms_number, "rooms_n")


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = silver.judged(_snapshot(spark, tables_dir))
    return judged.select(*RECORD_COLUMNS, "reject_reason")
