"""Market, price-history and similarity queries against brute-force pandas versions.

The largest table folder is used because it is the one holding price drops,
near-duplicate titles and repost clusters; the pandas versions compare all
pairs, which only works because the test input is small.
"""

from __future__ import annotations

import itertools
import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from listing_lake.operators import similar
from listing_lake.plans import runs
from listing_lake.schemas import SILVER_RECORD
from listing_lake.streaming import streams

TOKEN = re.compile(r"[^\W_]+")


def _tokens(title):
    return {word.lower() for word in TOKEN.findall(title)}


def _jaccard(a, b):
    union = a | b
    return len(a & b) / len(union) if union else 0.0


def _brute_pairs(silver: pd.DataFrame, threshold=0.8):
    rows = silver.dropna(subset=["title", "rooms", "area_sqm"])
    out = {}
    for _, block in rows.groupby(["rooms", "area_sqm"]):
        recs = list(block[["listing_id", "title"]].itertuples(index=False))
        for (ia, ta), (ib, tb) in itertools.combinations(recs, 2):
            if ia == ib:
                continue
            a, b = sorted([ia, ib])
            sim = _jaccard(_tokens(ta), _tokens(tb))
            if sim >= threshold:
                out[(a, b)] = sim
    return out


def test_a_letter_that_grows_in_lower_case_stays_one_word(spark):
    titles = spark.createDataFrame([("\u0130stanbul-view 2",)], "title string")
    assert set(titles.select(similar.title_tokens(F.col("title"))).first()[0]) == {"\u0130stanbul".lower(), "view", "2"}


def test_near_duplicates_match_all_pairs(spark, sf_large):
    silver = runs.silver_table(spark, sf_large).toPandas()
    got = {(r.listing_id_a, r.listing_id_b): r.similarity for r in runs.near_duplicate_listings(spark, sf_large).collect()}
    want = _brute_pairs(silver)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def _silver_frame(spark, rows):
    full = [
        (lid, None, "casa-demo.test", title, Decimal("100000.00"), Decimal(area), rooms, "Titan", f"https://x.test/{lid}")
        for lid, title, area, rooms in rows
    ]
    return spark.createDataFrame(full, SILVER_RECORD)


def test_near_duplicates_on_awkward_titles(spark):
    # Made-up titles: case, punctuation and diacritics vary; one pair of empty token sets.
    rows = [
        ("a", "Apartament 2 camere, Titan!", "50.00", 2),
        ("b", "APARTAMENT 2 CAMERE TITAN", "50.00", 2),
        ("c", "apartament 2 camere titan parc", "50.00", 2),
        ("d", "Garsonieră ăâî", "30.00", 1),
        ("e", "garsonieră ĂÂÎ", "30.00", 1),
        ("f", "!!!", "40.00", 3),
        ("g", "...", "40.00", 3),
        ("h", "Apartament 2 camere, Titan!", "51.00", 2),
    ]
    silver = _silver_frame(spark, rows)
    got = {(r.listing_id_a, r.listing_id_b): r.similarity for r in similar.near_duplicate_listings(silver).collect()}
    assert got == _brute_pairs(silver.toPandas())
    assert ("a", "b") in got and ("d", "e") in got and ("f", "g") not in got


def _components(nodes_links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in nodes_links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}


def test_repost_clusters_are_connected_components(spark, sf_large):
    silver = runs.silver_table(spark, sf_large).toPandas()
    links = list(_brute_pairs(silver).keys())
    keyed = silver.dropna(subset=["price_eur", "area_sqm", "rooms", "location"])
    for _, g in keyed.groupby(["price_eur", "area_sqm", "rooms", "location"]):
        ids = sorted(g.listing_id)
        links += [(ids[0], other) for other in ids[1:]]
    want = _components(links)
    got = {r.listing_id: (r.cluster_id, r.cluster_size) for r in runs.repost_clusters(spark, sf_large).collect()}
    assert got == want


def _sightings(spark, tables_dir):
    facts = runs.sighting_facts(spark, tables_dir).toPandas()
    return facts.sort_values(["run_id", "crawl_id", "page_no", "card_pos"])


def test_top_price_drops(spark, sf_large):
    s = _sightings(spark, sf_large)
    priced = s[s.price_eur.notna()]
    first = priced.groupby("url").price_eur.first()
    last = priced.groupby("url").price_eur.last()
    drop = ((first - last) / first * 100).astype(float)
    want = drop[drop > 0].reset_index().sort_values(["price_eur", "url"], ascending=[False, True]).head(20)
    got = runs.top_price_drops(spark, sf_large).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got.url) == list(want.url)
    assert got.drop_pct.tolist() == pytest.approx(want.price_eur.tolist())


def test_price_changes(spark, sf_large):
    s = _sightings(spark, sf_large)
    per_run = s.groupby(["url", "run_id"]).price_eur.last().dropna().reset_index().sort_values(["url", "run_id"])
    want = set()
    for url, g in per_run.groupby("url"):
        recs = list(g.itertuples(index=False))
        for prev, cur in zip(recs, recs[1:]):
            if prev.price_eur != cur.price_eur:
                want.add((url, cur.run_id, prev.run_id, prev.price_eur, cur.price_eur))
    got = {
        (r.url, r.run_id, r.prev_run_id, r.prev_price_eur, r.price_eur)
        for r in runs.price_changes(spark, sf_large).collect()
    }
    assert got == want


def test_approx_quantiles_rank_rule(spark, sf_large):
    silver = runs.silver_table(spark, sf_large).toPandas()
    priced = silver[silver.price_eur.notna()]
    got = runs.approx_price_quantiles(spark, sf_large).toPandas()
    for r in got.itertuples(index=False):
        group = priced[priced.rooms.isna()] if pd.isna(r.rooms) else priced[priced.rooms == r.rooms]
        values = group.price_eur.astype(float)
        n = len(values)
        assert r.n_listings == n
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert (values == q).any()
            assert (values < q).sum() <= p * n + 0.01 * n
            assert (values <= q).sum() >= p * n - 0.01 * n


def test_price_alerts_compare_with_the_sighting_before(spark):
    # Made-up prices: one url stands many times in each crawl, others in some.
    rows = [
        (url, run, crawl, page, card, Decimal((run * 7 + crawl * 5 + page * 3 + card * 11) % 13))
        for url in ("a", "b", "c") for run in range(3) for crawl in range(2) for page in range(1, 4) for card in range(4)
        if url == "a" or (run + crawl + page + card) % (3 if url == "b" else 7) == 0
    ]
    schema = "url string, run_id long, crawl_id long, page_no int, card_pos long, price_eur decimal(14,2)"
    want = {(*cur[:5], prev[5], cur[5]) for prev, cur in zip(rows, rows[1:]) if prev[0] == cur[0] and cur[5] < prev[5]}
    got = streams.price_alerts(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
