"""Views over the runs against plain restatements in Python over the ingested rows."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from listing_lake.operators import sightings, trends
from listing_lake.plans import jobs, runs
from listing_lake.sources import files


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, odd, sf_mid):
    return odd if request.param == "odd" else sf_mid


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def sector(location):
    found = re.search(r"(?i)sector(?:ul)? ?([0-9]+)", location or "")
    return int(found[1]) if found else None


def seen(spark, tables) -> list[dict]:
    rows = rows_of(sightings.sightings(runs.ingest(spark, tables)))
    rows.sort(key=lambda r: (r["run_id"], r["crawl_id"], r["page_no"], r["card_pos"]))
    for r in rows:
        r["sector"] = sector(r["raw_location"])
        priced = (r["price_eur"] or 0) > 0 and (r["area_sqm"] or 0) > 0
        r["per_sqm"] = float(r["price_eur"]) / float(r["area_sqm"]) if priced else None
    return rows


def same(got: list[dict], want: dict[tuple, tuple], keys: list[str]) -> None:
    found = {tuple(r.pop(k) for k in keys): tuple(r.values()) for r in got}
    assert len(found) == len(got) and found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values), key


def middle(values):
    values = [float(v) for v in values if v is not None]
    return median(values) if values else None


def test_days_on_market(spark, tables):
    by_url, groups = defaultdict(list), defaultdict(list)
    for r in seen(spark, tables):
        by_url[r["url"]].append(r)
    for rows in by_url.values():
        times = [r["seen_at"] for r in rows]
        groups[rows[-1]["sector"], rows[-1]["rooms"]].append((max(times) - min(times)).total_seconds() / 86400)
    want = {k: (len(d), mean(d), median(d), max(d)) for k, d in groups.items()}
    same(rows_of(runs.days_on_market(spark, tables)), want, ["sector", "rooms"])


def test_sector_trend_and_gold(spark, tables):
    last = {(r["url"], r["run_id"]): r for r in seen(spark, tables)}
    order = sorted({r.run_id for r in spark.read.parquet(f"{tables}/search_pages.parquet").select("run_id").distinct().collect()})
    following = dict(zip(order, order[1:]))
    sectors, groups = defaultdict(list), defaultdict(list)
    for (url, run), r in last.items():
        sectors[run, r["sector"]].append(r["per_sqm"])
        new = not any((url, earlier) in last for earlier in order if earlier < run)
        gone = (url, following[run]) not in last if run in following else None
        groups[run, r["sector"], r["rooms"]].append((new, gone, r["price_eur"], r["per_sqm"]))
    want = {k: (len(v), sum(x is not None for x in v), middle(v)) for k, v in sectors.items()}
    same(rows_of(runs.price_per_sqm_trend_by_sector(spark, tables)), want, ["run_id", "sector"])
    want = {}
    for key, rows in groups.items():
        new, gone, prices, per_sqm = zip(*rows)
        want[key] = (len(rows), sum(new), sum(gone) if key[0] in following else None, middle(prices), middle(per_sqm))
    same(rows_of(runs.gold_layer(spark, tables)), want, ["run_id", "sector", "rooms"])


def test_gold_rewrites_changed_runs_only(spark, tmp_path):
    gold = spark.createDataFrame([(1, 3, 5), (1, None, 2), (2, 3, 7)], "run_id long, sector int, n_listings long")
    jobs.gold_job(gold, f"{tmp_path}/gold")
    jobs.gold_job(gold, f"{tmp_path}/gold")
    changed = gold.withColumn("n_listings", F.expr("IF(run_id = 2, 8, n_listings)"))
    assert sorted(jobs.gold_job(changed, f"{tmp_path}/gold").collect(), key=str) == sorted(changed.collect(), key=str)
    store = files.SnapshotStore(spark, f"{tmp_path}/gold")
    assert [store.read(v).count() for v in store.versions()] == [3, 1]


def test_price_index_and_second_site(spark, tables):
    partner = rows_of(runs.ingest_second_site(spark, tables))
    assert partner and all(r["url"] == "N/A" or r["url"].startswith("https://www.homes-demo.test") for r in partner)
    assert {r["source"] for r in partner} == {"homes-demo.test"}
    rows = [(r["run_id"], r["crawl_id"], r["page_no"], r["card_pos"], r["url"], r["price_eur"]) for r in seen(spark, tables)]
    for r in partner:
        amount = re.fullmatch(r"([0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]+)(?:[,.]([0-9]{1,2}))? ?EUR", r["price"].replace("\xa0", " "))
        price = float(re.sub("[ .]", "", amount[1]) + "." + (amount[2] or "0")) if amount else None
        if r["url"] != "N/A":
            rows.append((r["run_id"], r["crawl_id"], r["page_no"], r["card_pos"], r["url"], price))
    prices = defaultdict(dict)
    for run, *_, url, price in sorted(rows, key=lambda r: r[:4]):
        prices[run][url] = float(price or 0)
    want, level, before = {}, 100.0, {}
    for run in sorted(prices):
        now = {url: p for url, p in prices[run].items() if p > 0}
        if now:
            both = now.keys() & before.keys()
            level *= math.exp(mean(math.log(now[u] / before[u]) for u in both)) if both else 1
            want[run,], before = (len(both), level), now
    same(rows_of(runs.price_index(spark, tables)), want, ["run_id"])


def test_parser_drift(spark, tables):
    cards = rows_of(runs.ingest(spark, tables)) + rows_of(runs.ingest_second_site(spark, tables))
    shares = defaultdict(dict)
    for source, run in sorted({(r["source"], r["run_id"]) for r in cards}):
        rows = [r for r in cards if (r["source"], r["run_id"]) == (source, run)]
        for field in trends.DRIFT_FIELDS:
            n = sum(r[field] in ("N/A", "") for r in rows)
            shares[source, field][run] = (len(rows), n, n / len(rows))
    want = {}
    for (source, field), of_run in shares.items():
        before = None
        for run, values in of_run.items():
            want[source, run, field] = (*values, before, before is not None and values[2] > before + 0.1)
            before = values[2]
    same(rows_of(runs.parser_drift(spark, tables)), want, ["source", "run_id", "field"])


def test_returned_listings_and_retry_queue(spark, tables):
    details = rows_of(spark.read.parquet(f"{tables}/detail_pages.parquet").select("url", "fetched_at", "status"))
    latest = {r["url"]: r for r in sorted(details, key=lambda r: r["fetched_at"])}
    back = defaultdict(list)
    for r in seen(spark, tables):
        gone = latest.get(r["url"])
        if gone and gone["status"] == 410 and r["seen_at"] > gone["fetched_at"]:
            back[r["url"]].append(r["seen_at"])
    got = {r["url"]: (r["gone_at"], r["returned_at"], r["n_sightings"]) for r in rows_of(runs.returned_listings(spark, tables))}
    assert got == {url: (latest[url]["fetched_at"], min(t), len(t)) for url, t in back.items()}

    stops = {(r["run_id"], r["crawl_id"]): r["stop_page"] for r in rows_of(runs.pagination_cutoff(spark, tables))}
    pages = {tuple(r.values()) for r in rows_of(runs.scan_pages(spark, tables).select("run_id", "crawl_id", "page_no", "url", "fetched_at", "status"))}
    failed = lambda p: p[5] is None or 400 <= p[5] <= 599
    want = {
        p for p in pages if failed(p) and p[2] < (stops[p[:2]] or 10**9)
        and not any(q[0] == p[0] and q[3] == p[3] and q[4] > p[4] and not failed(q) for q in pages)
    }
    got = [tuple(r.values()) for r in rows_of(runs.page_retry_queue(spark, tables))]
    assert set(got) == want and len(got) == len(want)


def test_backlog_age(spark, tables):
    outcomes = rows_of(runs.detail_outcome(spark, tables))
    as_of = max(r["fetched_at"] for r in outcomes)
    want = {}
    for r in rows_of(runs.detail_fetch_queue(spark, tables)):
        first = min((o["fetched_at"] for o in outcomes if o["url"] == r["url"] and o["outcome"] == "failed"), default=None)
        want[r["url"]] = (first, first and (as_of - first).total_seconds() / 86400)
    got = {r["url"]: (r["first_failed_at"], r["waiting_days"]) for r in rows_of(runs.detail_refetch_backlog_age(spark, tables))}
    assert got.keys() == want.keys()
    assert all(got[u][0] == want[u][0] and got[u][1] == pytest.approx(want[u][1]) for u in want)


def test_cross_site_matches(spark):
    a = [("a1", "Crângași, Sector 3", 2, 100, 60.5), ("a2", None, 2, 100, 60), ("a3", "Crangasi, Sector 3", None, 100, 60), ("a4", "Obor Sector 3", 2, 200, 80)]
    b = [("b1", "CRANGASI , Sectorul 3", 2, 105, 61.4), ("b2", "crangasi, sector 3", 2, 105.01, 60), ("b3", "Crangasi, Sector 3", 2, 100, 61.5), ("b4", "obor sector 3", 2, 191, 79.5)]
    frame = lambda rows: spark.createDataFrame(rows, "url string, location string, rooms int, price_eur double, area_sqm double").selectExpr(
        "url", "location", "rooms", "CAST(price_eur AS decimal(14,2)) AS price_eur", "CAST(area_sqm AS decimal(14,2)) AS area_sqm")
    a, b = ([(u, l, r, float(p), float(s)) for u, l, r, p, s in side] for side in (a, b))
    bare = lambda t: "".join(c for c in unicodedata.normalize("NFD", t.split(",")[0]) if not unicodedata.combining(c)).lower().strip()
    want = {
        (x[0], y[0]) for x in a for y in b
        if x[1] and x[2] == y[2] and sector(x[1]) == sector(y[1]) and bare(x[1]) == bare(y[1])
        and abs(x[4] - y[4]) < 1 and abs(x[3] - y[3]) <= 0.05 * min(x[3], y[3]) + 1e-9
    }
    got = rows_of(trends.cross_site_matches(frame(a), frame(b)))
    assert {(r["url_a"], r["url_b"]) for r in got} == want == {("a1", "b1"), ("a4", "b4")} and len(got) == 2


def test_a_run_that_loses_all_its_rows_leaves_gold(spark, tmp_path):
    gold = spark.createDataFrame([(1, 3, 5), (2, 3, 7)], "run_id long, sector int, n_listings long")
    jobs.gold_job(gold, f"{tmp_path}/gold")
    assert jobs.gold_job(gold.where("run_id = 1"), f"{tmp_path}/gold").collect() == [(1, 3, 5)]
    assert jobs.gold_job(gold.where("run_id = 1"), f"{tmp_path}/gold").count() == 1
    assert files.SnapshotStore(spark, f"{tmp_path}/gold").versions() == [1, 2]
    assert sorted(jobs.gold_job(gold, f"{tmp_path}/gold").collect()) == sorted(gold.collect())


def test_listings_once_offered_for_nothing(spark):
    shown = lambda run, price: ("a", "2024-01-01T00:00:00.000000", "s", "t", price, "N/A", "N/A", "N/A", "u", run, 1, 1, 0)
    columns = ["listing_id", "scraped_at", "source", "title", "price", "area", "rooms", "location", "url", "run_id", "crawl_id", "page_no", "card_pos"]
    rows = spark.createDataFrame([shown(1, "0 €"), shown(2, "100 €"), shown(3, "50 €")], columns)
    changes = {r.run_id: r.change_pct for r in sightings.price_changes(rows).collect()}
    assert changes == {2: None, 3: -50.0} and sightings.top_price_drops(rows).isEmpty()


def test_supply_at_every_level(spark, tables):
    in_run = {(r["url"], r["run_id"]): r for r in seen(spark, tables)}
    in_all = {r["url"]: r for r in seen(spark, tables)}
    want = {}
    for by_run in (True, False):
        for by_sector in (True, False):
            for by_rooms in (True, False):
                groups = defaultdict(list)
                for r in (in_run if by_run else in_all).values():
                    place = (r["run_id"] if by_run else None, r["sector"] if by_sector else None, r["rooms"] if by_rooms else None)
                    groups[by_run, by_sector, by_rooms, *place].append(r["price_eur"])
                for key, prices in groups.items():
                    known = [float(p) for p in prices if p is not None]
                    want[key] = (len(prices), len(known), mean(known) if known else None, middle(known))
    same(rows_of(runs.supply_rollup(spark, tables)), want, ["by_run", "by_sector", "by_rooms", "run_id", "sector", "rooms"])


def test_what_a_listing_showed_when_its_page_was_fetched(spark, tables):
    by_url = defaultdict(list)
    for r in seen(spark, tables):
        by_url[r["url"]].append((r["seen_at"], r["run_id"], r["crawl_id"], r["page_no"], r["card_pos"], r["title"], r["price_eur"], r["rooms"]))
    details = spark.read.parquet(f"{tables}/detail_pages.parquet").select("url", "fetched_at", "status")
    # Further responses at the very time of a sighting, and just before it.
    shown = sightings.sightings(runs.ingest(spark, tables))
    exact = shown.select("url", F.col("seen_at").alias("fetched_at"), F.lit(1).alias("status"))
    early = exact.withColumn("fetched_at", F.expr("fetched_at - INTERVAL 1 MICROSECOND"))
    responses = details.union(exact).union(early.join(exact, ["url", "fetched_at"], "left_anti"))
    want = {}
    for url, at, status in responses.collect():
        before = max((s for s in by_url[url] if s[0] <= at), key=lambda s: s[:5], default=(None,) * 8)
        want[url, at] = (status, before[0], *before[5:])
    got = sightings.listing_at_response(responses, shown).collect()
    assert {(r.url, r.fetched_at): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert sum(v[1] is not None for v in want.values()) > 100


def test_both_sites_in_one_market(spark):
    # Prices are made up so that offers compete for the same partner.
    a = [("a1", 100, 2), ("a2", 101, 2), ("a3", 103, 2), ("a4", None, 3), ("a5", 500, 2)]
    b = [("b1", 101, 2), ("b2", 104, 2), ("b3", 102, 2), ("b4", 102, None)]
    frame = lambda rows: spark.createDataFrame([(u, "Obor, Sector 2" if p else "N/A", r, p and float(p), 50.0) for u, p, r in rows], "url string, location string, rooms int, price double, area double").selectExpr(
        "url", "location", "rooms", "CAST(price AS decimal(14,2)) AS price_eur", "CAST(area AS decimal(14,2)) AS area_sqm")
    pairs = trends.cross_site_matches(frame(a), frame(b))
    left, partner = {}, set()
    for _, x, y in sorted((abs(r.price_gap_eur), r.url_a, r.url_b) for r in pairs.collect()):
        if x not in left and y not in partner:
            left[x] = y
            partner.add(y)
    got = {(r.url_a, r.url_b): r for r in trends.combined_market(frame(a), frame(b), pairs).collect()}
    assert set(got) == set(left.items()) | {(u, None) for u, *_ in a if u not in left} | {(None, u) for u, *_ in b if u not in partner}
    assert left == {"a2": "b1", "a3": "b2", "a1": "b3"} or len(left) == 3
    assert all(got[pair].price_eur == min(dict((u, p) for u, p, _ in a + b)[u] for u in pair) for pair in left.items())
    assert got["a4", None].location is None and trends.combined_market(frame(a), frame(b), pairs.limit(0)).count() == 9
