"""Archived weekly batches against plain restatements over the captured archive."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from listing_lake.operators import archive
from listing_lake.plans import jobs
from listing_lake.schemas import RECORD_COLUMNS
from listing_lake.sources import files, tables

FIELDS = ["title", "price", "area", "rooms", "location", "url"]


def amount(text: str | None, unit: str) -> Decimal | None:
    plain = (text or "").replace(" ", " ").replace(" ", " ")
    found = re.fullmatch(rf"([0-9]{{1,3}}(?:[ .][0-9]{{3}})+|[0-9]+)(?:[,.]([0-9]{{1,2}}))? ?{unit}", plain)
    return found and Decimal(re.sub("[ .]", "", found[1]) + "." + (found[2] or "0")).quantize(Decimal("0.01"))


def rooms_of(text: str | None) -> int | None:
    found = re.fullmatch("([0-9]+) camere|1 camera", text or "")
    return found and int(found[1] or 1)


@pytest.fixture(scope="module")
def plain(sf_mid):
    """Per accepted batch its rows in order, as dictionaries, and the verdict of every batch."""
    rows = pd.read_parquet(f"{sf_mid}/batch_archive.parquet").drop_duplicates(["batch_id", "row_no"]).sort_values(["batch_id", "row_no"])
    rows = rows.astype(object).where(rows.notna() & ~rows.isin(["N/A", ""]), None)
    accepted, verdicts, last = {}, {}, None
    for batch, part in rows.groupby("batch_id"):
        shares = {c: part[c].isna().mean() for c in FIELDS}
        n_urls = part["url"].nunique()
        if last and 2 * n_urls < last[0]:
            verdicts[batch] = "too_small"
        elif last and any(shares[c] > 0.5 >= last[1][c] for c in FIELDS):
            verdicts[batch] = "values_missing"
        else:
            verdicts[batch], last = "accepted", (n_urls, shares)
            accepted[batch] = [r for r in part.to_dict("records") if r["url"]]
    return accepted, verdicts


@pytest.fixture(scope="module")
def accepted(spark, sf_mid):
    return archive.accepted_records(tables.batch_archive(spark, sf_mid))


def test_loading_the_archive_in_two_steps(spark, sf_mid, plain, tmp_path):
    rows = tables.batch_archive(spark, sf_mid)
    half = jobs.load_archive(rows.where("batch_id <= 15"), str(tmp_path))
    assert half.count() == 15
    report = jobs.load_archive(rows, str(tmp_path))
    urls, want = set(), []
    for batch, verdict in plain[1].items():
        urls |= {r["url"] for r in plain[0].get(batch, [])}
        want.append((batch, verdict, len(urls)))
    assert sorted((r.batch_id, r.verdict, r.n_stored) for r in report.collect()) == want
    assert {"accepted", "too_small", "values_missing"} == set(plain[1].values())
    newest = {r["url"]: r for batch in sorted(plain[0]) for r in plain[0][batch]}
    table = files.SnapshotStore(spark, f"{tmp_path}/listings")
    stored = {r.url: r.asDict() for r in table.read().collect()}
    assert {u: [r[c] for c in RECORD_COLUMNS] for u, r in stored.items()} == {u: [r[c] for c in RECORD_COLUMNS] for u, r in newest.items()}
    versions = table.versions()
    assert sorted(jobs.load_archive(rows, str(tmp_path)).collect()) == sorted(report.collect()) and table.versions() == versions


def test_spells_cover_exactly_the_weeks_of_each_listing(accepted, plain):
    weeks = sorted(plain[0])
    held = defaultdict(dict)
    for week, batch in enumerate(weeks):
        for r in plain[0][batch]:
            held[r["url"]][week] = amount(r["price"], "€")
    want = []
    for url, seen in held.items():
        spells = []
        for week in sorted(seen):
            if spells and spells[-1][-1] == week - 1:
                spells[-1].append(week)
            else:
                spells.append([week])
        for number, spell in enumerate(spells, 1):
            prices = [seen[w] for w in spell if seen[w] is not None] or [None]
            want.append((url, number, weeks[spell[0]], weeks[spell[-1]], len(spell), prices[0], prices[-1], spell[-1] == len(weeks) - 1))
    assert sorted(map(tuple, archive.market_spells(accepted).collect()), key=str) == sorted(want, key=str)
    assert any(row[1] > 1 for row in want)


def test_survival_counts_listings_still_online_as_at_risk(accepted, plain):
    weeks = sorted(plain[0])
    lives = defaultdict(list)
    for batch in weeks:
        for r in plain[0][batch]:
            lives[r["url"]].append((batch, rooms_of(r["rooms"])))
    groups = defaultdict(list)
    for seen in lives.values():
        if seen[0][0] != weeks[0]:
            groups[seen[-1][1]].append((seen[-1][0] - seen[0][0] + 1, seen[-1][0] != weeks[-1]))
    want = {}
    for rooms, ages in groups.items():
        survival = 1.0
        for age in sorted({a for a, gone in ages if gone}):
            at_risk, gone = sum(a >= age for a, _ in ages), ages.count((age, True))
            survival *= 1 - gone / at_risk
            want[rooms, age] = (at_risk, gone, pytest.approx(survival))
    assert {(r.rooms, r.weeks): (r.n_at_risk, r.n_gone, r.survival) for r in archive.market_survival(accepted).collect()} == want


def test_relisted_flats_lead_back_to_their_first_post(accepted, plain):
    start, end = {}, {}
    for batch in sorted(plain[0]):
        for r in plain[0][batch]:
            row = (batch, r["row_no"], amount(r["price"], "€"), (amount(r["area"], "m²"), rooms_of(r["rooms"]), r["location"]))
            start.setdefault(r["url"], row)
            end[r["url"]] = row
    previous = {}
    for url, (batch, _, _, same) in start.items():
        before = [(end[p][:2], p) for p in end if 1 <= batch - end[p][0] <= 8 and end[p][3] == same and None not in same]
        if before:
            previous[url] = max(before)[1]
    want = {}
    for url in previous:
        way = [url]
        while way[-1] in previous:
            way.append(previous[way[-1]])
        want[url] = (way[1], way[-1], len(way), end[url][0] - start[way[-1]][0] + 1, start[way[-1]][2], end[url][2])
    assert {r.url: tuple(r)[1:] for r in archive.relisted_flats(accepted).collect()} == want and want


def test_long_chains_of_links(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 20)], "a long, b long")
    found = {r.node: (r.end, r.steps) for r in archive.follow_links(links).collect()}
    assert found == {k: (40, 40 - k) for k in range(40)} | {100: (40, 21)}


def test_span_estimates_from_stored_weeks(spark, sf_large, tmp_path):
    rows = tables.batch_archive(spark, sf_large)
    jobs.summarise_weeks(rows.where("batch_id < 20"), str(tmp_path))
    stored = files.list_dirs(spark, str(tmp_path))
    sketches = jobs.summarise_weeks(rows.union(rows), str(tmp_path))
    assert stored == ["v=1"] and sorted(files.list_dirs(spark, str(tmp_path))) == ["v=1", "v=2"]
    assert sketches.count() == rows.select("batch_id").distinct().count()
    urls = rows.where("url NOT IN ('', 'N/A')").select("batch_id", "url").distinct().toPandas().groupby("batch_id")["url"].agg(set)
    for r in archive.supply_turnover_estimates(sketches).collect():
        exact = len(set().union(*urls.loc[r.from_batch : r.to_batch]))
        first, last = urls[r.from_batch], urls[r.to_batch]
        assert abs(r.approx_n_urls - exact) <= 0.05 * exact
        assert abs(r.approx_n_both - len(first & last)) <= 0.05 * len(first | last)
