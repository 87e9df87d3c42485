"""Laws of the table jobs, checked against brute-force pandas versions.

Every check runs the Spark query over the whole captured tables and states
the same result independently with pandas over the same (small) input.
"""

from __future__ import annotations

import os

import pandas as pd

from listing_lake.operators import bronze, repair
from listing_lake.plans import runs
from listing_lake.schemas import RECORD_COLUMNS
from listing_lake.sources import tables


def _pdf(df):
    return df.toPandas()


def _rows(pdf, cols):
    return sorted((tuple(None if pd.isna(v) else v for v in r) for r in pdf[cols].itertuples(index=False)), key=repr)


def test_ingest_respects_crawl_cutoff(spark, sf_mid):
    ingested = _pdf(runs.ingest(spark, sf_mid))
    stats = _pdf(runs.page_stats(spark, sf_mid))
    stop = stats[stats.n_cards == 0].groupby(["run_id", "crawl_id"]).page_no.min().rename("stop").reset_index()
    kept = stats.merge(stop, on=["run_id", "crawl_id"], how="left")
    kept = kept[kept.stop.isna() | (kept.page_no < kept.stop)]
    assert len(ingested) == int(kept.n_cards.sum())
    per_page = ingested.groupby(["run_id", "crawl_id", "page_no"]).card_pos.agg(["min", "max", "count"])
    assert (per_page["min"] == 0).all()
    assert (per_page["max"] + 1 == per_page["count"]).all()


def test_initial_load_keeps_greatest_arrival(spark, sf_mid):
    ingested = _pdf(runs.ingest(spark, sf_mid))
    for c in RECORD_COLUMNS:
        ingested[c] = ingested[c].where(~ingested[c].isin(["N/A", ""]), None)
    keyed = ingested[ingested.url.notna()].sort_values(["run_id", "crawl_id", "page_no", "card_pos"])
    expected = keyed.groupby("url", sort=False).tail(1)
    got = _pdf(runs.initial_load(spark, sf_mid))
    assert got.url.is_unique
    assert _rows(got, RECORD_COLUMNS) == _rows(expected, RECORD_COLUMNS)


def test_upsert_batch_beats_stored_and_is_idempotent(spark, sf_mid):
    stored = bronze.stored_rows(tables.listing_snapshot(spark, sf_mid))
    batch = bronze.batch_rows(runs.ingest(spark, sf_mid))
    once = bronze.records_only(bronze.upsert(stored, batch))
    twice = bronze.records_only(bronze.upsert(bronze.stored_rows(once), batch))
    first, second = _pdf(once), _pdf(twice)
    assert first.url.is_unique
    assert _rows(first, RECORD_COLUMNS) == _rows(second, RECORD_COLUMNS)
    batch_urls = set(_pdf(batch.where("url IS NOT NULL")).url)
    stored_urls = set(_pdf(stored.where("url IS NOT NULL")).url)
    assert set(first.url) == batch_urls | stored_urls
    by_url = first.set_index("url")
    last = _pdf(runs.initial_load(spark, sf_mid)).set_index("url")
    for url in batch_urls:
        assert tuple(by_url.loc[url].fillna("<null>")) == tuple(last.loc[url].fillna("<null>"))


def test_repair_changes_only_candidates(spark, sf_mid):
    table = tables.listing_snapshot(spark, sf_mid)
    outcomes = _pdf(runs.detail_outcome(spark, sf_mid))
    latest = outcomes.sort_values("fetched_at").groupby("url").tail(1).set_index("url")
    before = _pdf(table)
    expected = []
    for row in before[RECORD_COLUMNS].itertuples(index=False):
        rec = list(row)
        rooms, url = rec[RECORD_COLUMNS.index("rooms")], rec[RECORD_COLUMNS.index("url")]
        candidate = rooms is None or rooms == "N/A"
        if candidate and url not in (None, "N/A") and url in latest.index:
            outcome = latest.loc[url, "outcome"]
            if outcome == repair.EXPIRED:
                continue
            if outcome == repair.FIXED:
                rec[RECORD_COLUMNS.index("rooms")] = latest.loc[url, "rooms"]
        expected.append(tuple(rec))
    got = _pdf(repair.repair(table, runs.detail_outcome(spark, sf_mid)))
    assert _rows(got, RECORD_COLUMNS) == sorted(
        (tuple(None if pd.isna(v) else v for v in r) for r in expected), key=repr
    )


def test_silver_law(spark, odd):
    silver = runs.silver_table(spark, odd).count()
    rejects = _pdf(runs.silver_rejects(spark, odd))
    winners_rejected = int((rejects.reject_reason != "no_key").sum())
    snapshot = pd.read_parquet(os.path.join(odd, "listing_snapshot.parquet"))
    urls = snapshot.url.where(~snapshot.url.isin(["N/A", ""]), None).dropna().nunique()
    assert silver + winners_rejected == urls


def test_keep_last_is_upsert(spark, sf_mid):
    assert _rows(_pdf(runs.keep_last(spark, sf_mid)), RECORD_COLUMNS) == _rows(
        _pdf(runs.upsert(spark, sf_mid)), RECORD_COLUMNS
    )


def test_field_views_agree_with_records(spark, sf_mid):
    key = ["run_id", "crawl_id", "page_no", "card_pos"]
    recs = _pdf(runs.card_records(spark, sf_mid)).set_index(key).sort_index()
    for view, column in [
        (runs.title_link, "title"), (runs.price_text, "price"), (runs.area_text, "area"),
        (runs.location_text, "location"), (runs.rooms_resolve, "rooms"), (runs.listing_id, "listing_id"),
        (runs.absolute_url, "url"),
    ]:
        got = _pdf(view(spark, sf_mid)).set_index(key).sort_index()[column].fillna("N/A")
        assert got.index.equals(recs.index)
        assert (got == recs[column]).all(), column


def test_backfill_and_drop_compose_to_repair(spark, sf_mid):
    full = _rows(_pdf(runs.repair_listings(spark, sf_mid)), RECORD_COLUMNS)
    backfilled = _pdf(runs.backfill_rooms(spark, sf_mid))
    dropped = _pdf(runs.drop_expired(spark, sf_mid))
    expired = set(_pdf(runs.expired_listings(spark, sf_mid)).url)
    assert _rows(backfilled[~backfilled.url.isin(expired) | backfilled.rooms.notna() & (backfilled.rooms != "N/A")],
                 RECORD_COLUMNS) == full
    snapshot = _pdf(tables.listing_snapshot(spark, sf_mid))
    assert len(dropped) == len(full) and len(backfilled) == len(snapshot)


def test_listing_history_matches_sighting_walk(spark, sf_large):
    fields = ["title", "price", "area", "rooms", "location"]
    ing = _pdf(runs.ingest(spark, sf_large))
    ing = ing[ing.url != "N/A"].sort_values(["url", "run_id", "crawl_id", "page_no", "card_pos"])
    for c in fields:
        ing[c] = ing[c].where(~ing[c].isin(["N/A", ""]), None)
    want = []
    for url, g in ing.groupby("url", sort=False):
        versions = []
        for r in g.itertuples(index=False):
            key = tuple(getattr(r, c) for c in fields)
            if not versions or versions[-1][0] != key:
                versions.append([key, 0])
            versions[-1][1] += 1
        for i, (key, n) in enumerate(versions, start=1):
            want.append((url, i, *key, n, i == len(versions)))
    got = _pdf(runs.listing_history(spark, sf_large))
    cols = ["url", "version", *fields, "n_sightings", "is_current"]
    assert _rows(got, cols) == sorted((tuple(None if pd.isna(v) else v for v in r) for r in want), key=repr)
    by_key = got.set_index(["url", "version"])
    for (url, version), row in by_key.iterrows():
        if not row.is_current:
            assert row.valid_to == by_key.loc[(url, version + 1), "valid_from"]
        else:
            assert pd.isna(row.valid_to)
