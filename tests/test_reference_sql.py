"""Queries with an exactly stated result, checked against DuckDB statements.

Each query runs on Spark over the whole captured tables (a mid-size folder
and one full of NULLs, repeats and odd values) and must return the same
multiset of rows as its reference statement.
"""

from __future__ import annotations

import pytest

from listing_lake.functions.text_rules import ROOMS_FROM_TEXT_SQL
from listing_lake.operators.bronze import DUPLICATE_URLS_SQL, NORMALIZE_MISSING_SQL, QUALITY_REPORT_SQL
from listing_lake.operators.market import (
    PRICE_OUTLIERS_SQL,
    PRICE_PER_SQM_BY_LOCATION_SQL,
    REPOST_CANDIDATES_SQL,
    SUPPLY_BY_SECTOR_ROOMS_SQL,
)
from listing_lake.operators.pages import PAGE_FRONTIER_SQL, SCAN_PAGES_SQL
from listing_lake.operators.repair import MISSING_ROOMS_SQL
from listing_lake.operators.silver import (
    REJECT_SUMMARY_SQL,
    SILVER_REJECTS_SQL,
    SILVER_TABLE_SQL,
    UNPARSED_VALUES_SQL,
)
from listing_lake.plans import runs

from .compare import assert_same

CASES = {
    "page_frontier": (runs.page_frontier, PAGE_FRONTIER_SQL),
    "scan_pages": (runs.scan_pages, SCAN_PAGES_SQL),
    "normalize_missing": (runs.normalize_missing, NORMALIZE_MISSING_SQL),
    "quality_report": (runs.quality_report, QUALITY_REPORT_SQL),
    "duplicate_urls": (runs.duplicate_urls, DUPLICATE_URLS_SQL),
    "missing_rooms": (runs.missing_rooms, MISSING_ROOMS_SQL),
    "rooms_from_text": (runs.rooms_from_text, ROOMS_FROM_TEXT_SQL),
    "silver_table": (runs.silver_table, SILVER_TABLE_SQL),
    "silver_rejects": (runs.silver_rejects, SILVER_REJECTS_SQL),
    "reject_summary": (runs.reject_summary, REJECT_SUMMARY_SQL),
    "unparsed_values": (runs.unparsed_values, UNPARSED_VALUES_SQL),
    "price_per_sqm_by_location": (runs.price_per_sqm_by_location, PRICE_PER_SQM_BY_LOCATION_SQL),
    "supply_by_sector_rooms": (runs.supply_by_sector_rooms, SUPPLY_BY_SECTOR_ROOMS_SQL),
    "repost_candidates": (runs.repost_candidates, REPOST_CANDIDATES_SQL),
    "price_outliers": (runs.price_outliers, PRICE_OUTLIERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_mid_size_tables(spark, sf_mid, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), odd, sql)
