"""Stored tables: cleaning, merges by bucket, the Silver table completed from detail pages, and streamed hours."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from listing_lake.functions import json_rules
from listing_lake.operators import bronze, repair
from listing_lake.plans import jobs, runs
from listing_lake.schemas import BRONZE, DETAIL_PAGES, LISTING_RECORD, SEARCH_PAGES
from listing_lake.session import store_rows
from listing_lake.sources import files, tables
from listing_lake.streaming import streams


def test_cleaning_keeps_what_is_needed(spark, tmp_path):
    root = str(tmp_path)
    store, rows = files.SnapshotStore(spark, f"{root}/table"), spark.range(5)
    for _ in range(4):
        store.write(rows)
    with files.making(spark, store.path(5)) as half:
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    rows.write.parquet(f"{root}/table/v=6")  # by somebody else
    rows.write.parquet(f"{root}/_checkpoint")
    with files.staging(spark, root, "done") as done:
        rows.write.parquet(f"{done}/rows")
    with files.staging(spark, root, "going") as going:
        rows.write.parquet(f"{going}/rows")
        removed = files.clean_store(spark, root)
        assert removed == {
            store.path(1): "superseded version", store.path(2): "superseded version", store.path(3): "superseded version",
            store.path(5): "half-written version", done: "staging data of a finished job",
        }
        assert store.versions() == [4, 6] and store.read().count() == 5 and spark.read.parquet(f"{going}/rows").count() == 5
        assert files.path_exists(spark, f"{root}/_checkpoint/_SUCCESS") and files.clean_store(spark, root) == {}
    with pytest.raises(FileExistsError), files.making(spark, store.path(6)):
        pass


def stored(spark, urls: dict[str, str]):
    rows = [(None, "2024-01-01T00:00:00.000000", "s", title, None, None, None, None, url, (1, 1, 1, k)) for k, (url, title) in enumerate(urls.items())]
    return spark.createDataFrame(rows, BRONZE)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = files.BucketedTable(spark, str(tmp_path), buckets=8)
    urls = {f"u{k}": "old" for k in range(60)}
    table.merge(stored(spark, urls), bronze.upsert, batch_id=0)
    before = set(table.read().inputFiles())
    later = stored(spark, {"u3": "new", "fresh": "new"}).withColumn("arrival", F.expr("named_struct('run_id', 2L, 'crawl_id', 1L, 'page_no', 1, 'card_pos', 0L)"))
    table.merge(later, bronze.upsert, batch_id=1)
    after = set(table.read().inputFiles())
    assert {r.url: r.title for r in table.read().collect()} == urls | {"u3": "new", "fresh": "new"}
    assert table.read().count() == 61 and table.committed_batch() == 1
    assert len(before) == 8 and len(before - after) in (1, 2) and len(after) == 8
    assert files.BucketedTable(spark, str(tmp_path), buckets=3).read().count() == 61


def page(*nodes) -> str:
    return f'<html><script type="application/ld+json">{json.dumps({"@graph": nodes})}</script></html>'


def test_values_of_a_detail_page(spark):
    price, area = json_rules.listing_values(json_rules.ld_json_script(F.col("html")))

    def read(html: str):
        return tuple(spark.createDataFrame([(html,)], "html string").select(price, area).first())

    offers = [7, {"price": "5"}, {"price": None}, {"price": 0.004}, {"price": -1}, {"price": 10**12}, {"price": 1.005, "floorSize": 3}]
    assert read(page(*offers, {"price": 9, "floorSize": {"value": 61}})) == (Decimal("1.01"), Decimal("61.00"))
    assert read(page({"price": 2.5e3, "floorSize": {"value": 999999999999.995}})) == (Decimal("2500.00"), None)
    assert read(page().replace("[]", '[{"price": 5}')) == read("<p>nothing") == read(page({"price": True})) == (None, None)


def test_silver_completed_from_detail_pages(spark, tmp_path):
    rows = {
        "a": ("N/A", "50 m²"), "b": ("on request", ""), "c": ("100 €", "N/A"), "d": ("0 €", "20 m²"),
        "e": ("on request", "30 m²"), "f": ("7 €", "70 m²"),
    }
    listings = [(None, "2024-01-01T00:00:00.000000", "s", "t", p, a, "2 camere", "l", u) for u, (p, a) in rows.items()]
    at = datetime(2024, 1, 1)
    full = page({"price": 500, "floorSize": {"value": 40}})
    details = [(u, at, 200, full) for u in "abcdf"] + [
        ("a", at.replace(day=2), 500, page({"price": 1})), ("a", at.replace(day=3), None, None),
        ("b", at.replace(day=2), 200, page({"price": 600, "floorSize": {"value": 0}})), ("b", at.replace(day=2), 200, page({"price": 600, "floorSize": {"value": 0}})),
        ("e", at, 200, full), ("e", at.replace(day=2), 200, page()),
    ]
    table = jobs.completed_silver_job(
        spark.createDataFrame(listings, LISTING_RECORD), spark.createDataFrame(details, DETAIL_PAGES), str(tmp_path)
    )
    assert {r.url: (r.price_eur, r.area_sqm, r.price_filled, r.area_filled) for r in table.collect()} == {
        "a": (500, 50, True, False), "b": (600, None, True, False), "c": (100, 40, False, True), "d": (500, 20, True, False), "f": (7, 70, False, False),
    }
    assert [(r.url, r.reject_reason) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [("e", "bad_price")]


def test_completed_silver_keeps_every_silver_row(spark, sf_mid):
    plain = {r.url: r for r in runs.silver_table(spark, sf_mid).collect()}
    full = {r.url: r for r in runs.silver_with_details(spark, sf_mid).collect()}
    assert plain.keys() < full.keys() and any(r.price_filled for r in full.values())
    assert all(full[url][c] == row[c] for url, row in plain.items() for c in row.asDict() if row[c] is not None)


def test_repair_reads_only_the_latest_response_of_candidates(spark, sf_mid):
    listings, details = tables.listing_snapshot(spark, sf_mid), tables.detail_pages(spark, sf_mid)
    every, latest = repair.detail_outcome(details), repair.latest_outcomes(listings, details)
    assert 0 < latest.count() < every.count()
    for step in (repair.repair, repair.repair_stats, repair.repair_outcomes):
        assert sorted(step(listings, latest).collect(), key=str) == sorted(step(listings, every).collect(), key=str)


def test_hours_close_and_late_pages_are_counted_apart(spark, tmp_path):
    at = lambda hour, minute=0: datetime(2024, 3, 4, hour, minute)
    deliveries = [
        [(1, 1, at(7), 200), (1, 2, at(7, 30), None), (1, 1, at(7), 200)],
        [(2, 1, at(10), 200), (2, 2, at(7, 59), 200)],
        [(3, 1, at(7, 10), 200), (3, 2, at(8, 59), 404), (3, 3, at(12), 200)],
        [(4, 1, at(9, 59), 200), (4, 2, at(10), 200)],
    ]
    sizes = []
    for rows in deliveries:
        pages = spark.createDataFrame([(1, crawl, n, None, when, status, None) for crawl, n, when, status in rows], SEARCH_PAGES)
        pages.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        result = streams.stream_capture_hours(spark, f"{tmp_path}/in", str(tmp_path))
        sizes.append(files.SnapshotStore(spark, f"{tmp_path}/open").read().where("hour_start IS NOT NULL").count())
    assert {(r.hour_start.hour, r.fetch_state): (r.n_pages, r.n_late) for r in result.collect()} == {
        (7, "ok"): (2, 1), (7, "transport_error"): (1, 0), (8, "http_error"): (1, 0),
        (9, "ok"): (0, 1), (10, "ok"): (2, 0), (12, "ok"): (1, 0),
    }
    assert sizes == [2, 1, 2, 2]  # hours stay in the state only until they close
    assert spark.read.parquet(f"{tmp_path}/late").count() == 2


def test_a_scheduled_refresh_goes_on_where_it_stopped(spark, sf_mid, tmp_path, monkeypatch):
    pages, details, listings = (read(spark, sf_mid) for read in (tables.search_pages, tables.detail_pages, tables.listing_snapshot))
    whole = jobs.scheduled_refresh(pages, details, listings, f"{tmp_path}/whole").sort("run_id").collect()
    start = bronze.keep_last(bronze.stored_rows(listings)).count()
    for row in whole:
        start += row.n_added - row.n_expired
        assert row.n_stored == start and 0 < row.n_clean <= start
    silver_table, calls = jobs.sil.silver_table, []

    def fails_the_second_time(table):
        calls.append(table)
        if len(calls) == 2:
            raise OSError("disk full")
        return silver_table(table)

    monkeypatch.setattr(jobs.sil, "silver_table", fails_the_second_time)
    with pytest.raises(OSError):
        jobs.scheduled_refresh(pages, details, listings, f"{tmp_path}/parts")
    assert files.SnapshotStore(spark, f"{tmp_path}/parts/runs").read().count() == 1
    again = jobs.scheduled_refresh(pages, details, listings, f"{tmp_path}/parts").sort("run_id").collect()
    assert again == whole and len(calls) == len(whole) + 1
    last = lambda root: sorted(files.SnapshotStore(spark, f"{tmp_path}/{root}/bronze").read().collect(), key=str)
    assert last("parts") == last("whole")
    versions = files.SnapshotStore(spark, f"{tmp_path}/whole/bronze").versions()
    assert jobs.scheduled_refresh(pages, details, listings, f"{tmp_path}/whole").sort("run_id").collect() == whole
    assert files.SnapshotStore(spark, f"{tmp_path}/whole/bronze").versions() == versions


def test_a_scheduled_refresh_repairs_each_run_from_its_own_responses(spark, sf_mid, tmp_path, monkeypatch):
    pages, details, listings = (read(spark, sf_mid) for read in (tables.search_pages, tables.detail_pages, tables.listing_snapshot))
    # A made-up further run that began before the others, so that the spans of time overlap.
    late = pages.withColumns({"run_id": F.col("run_id") + 100, "fetched_at": F.expr("fetched_at - INTERVAL 9 DAYS")})
    pages = store_rows(pages.union(late.where(late.run_id == late.agg(F.min("run_id")).first()[0])))
    starts = pages.groupBy("run_id").agg(F.min("fetched_at").alias("start")).sort("run_id").collect()
    base, batches, want = bronze.keep_last(bronze.stored_rows(listings)), store_rows(bronze.batch_rows(jobs.ingest_batch(pages))), []
    for run, following in zip(starts, [*starts[1:], None]):
        loaded = store_rows(bronze.upsert(base, batches.where(F.col("arrival.run_id") == run.run_id)))
        fetched = details.where(details.fetched_at >= run.start)
        outcomes = repair.detail_outcome(fetched.where(details.fetched_at < following.start) if following else fetched)
        counts, base = repair.repair_stats(loaded, outcomes).first(), store_rows(repair.repair(loaded, outcomes))
        want.append((run.run_id, counts.fixed, counts.expired, counts.remaining))
    searched, latest_outcomes = [], repair.latest_outcomes

    def noted(table, responses):
        searched.extend(responses.inputFiles())
        return latest_outcomes(table, responses)

    monkeypatch.setattr(jobs.rep, "latest_outcomes", noted)
    got = jobs.scheduled_refresh(pages, details, listings, str(tmp_path)).sort("run_id").collect()
    assert [(r.run_id, r.n_fixed, r.n_expired, r.n_stored) for r in got] == want and sum(w[1] for w in want) > 0
    stored = files.SnapshotStore(spark, f"{tmp_path}/bronze").read()
    assert sorted(stored.collect(), key=str) == sorted(base.select(*stored.columns).collect(), key=str)
    assert searched and not set(searched) & set(details.inputFiles())  # the captured table is searched once for all runs


def test_a_scheduled_refresh_without_clean_rows_or_responses(spark, tmp_path):
    page = (1, 1, 1, "u", datetime(2024, 3, 4), 200, '<article><a href="/ro/oferta/one">A made-up flat</a></article>')
    empty = lambda schema: spark.createDataFrame([], schema)
    pages, details = spark.createDataFrame([page], SEARCH_PAGES), empty(DETAIL_PAGES)
    got = jobs.scheduled_refresh(pages, details, empty(LISTING_RECORD), str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 0, 0, 1, 0)]
