"""Page and embedded-JSON rules on small pages with answers written by hand."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime

from pyspark.sql import functions as F

from listing_lake.functions import html_cards, json_rules
from listing_lake.operators import repair
from listing_lake.plans import jobs
from listing_lake.schemas import DETAIL_PAGES, RECORD_COLUMNS, SEARCH_PAGES
from listing_lake.sources.files import SnapshotStore


def value(spark, column, **inputs):
    row = spark.createDataFrame([tuple(inputs.values())], ", ".join(f"{k} string" for k in inputs))
    return row.select(column.alias("v")).first().v


def search_data(*items) -> str:
    return json.dumps({"props": {"pageProps": {"data": {"searchAds": {"items": [*items]}}}}})


def test_last_valid_room_count_of_a_slug_wins(spark):
    item = lambda rooms: {"slug": "a", "roomsNumber": rooms}
    lookup = json_rules.search_rooms_lookup(F.col("data"))
    for words, want in ((["TWO", "FIVE"], 5), (["FIVE", "TWO"], 2), (["THREE", "MANY"], 3)):
        found = value(spark, lookup, data=search_data(*map(item, words), {"slug": ""}, 7))
        assert [r.rooms for r in found] == [want] and found[0].url.endswith("/a")


def test_script_id_is_matched_exactly(spark):
    html = '<script id="__next_data__">{"a": 1}</script><SCRIPT ID="__NEXT_DATA__">{"b": 2}</SCRIPT>'
    assert value(spark, json_rules.next_data_script(F.col("html")), html=html) == '{"b": 2}'


def test_detail_rooms_from_both_sources(spark):
    ad = lambda **fields: json.dumps({"props": {"pageProps": {"ad": fields}}})
    rooms = json_rules.detail_rooms_next_data(F.col("data"))
    traits = lambda *values: [{"key": "rooms_num", "value": v} for v in values]
    assert value(spark, rooms, data=ad(roomsNumber="THREE", characteristics=traits("5"))) == "3 camere"
    assert value(spark, rooms, data=ad(characteristics=traits(2.5, "4\n", "4"))) == "4 camere"
    assert value(spark, rooms, data=ad(characteristics=traits(0, " 4"))) is None
    graph = lambda *nodes: json.dumps({"@graph": nodes})
    linked = json_rules.detail_rooms_json_ld(F.col("data"))
    assert value(spark, linked, data=graph({}, {"numberOfRooms": 2.7})) == "2 camere"
    extra = {"additionalProperty": [{"name": "Numar camere", "value": " 6 "}]}
    assert value(spark, linked, data=graph(extra)) == "6 camere"


def detail_html(shown, linked) -> str:
    """A made-up detail page whose two embedded sources give these room counts."""
    ad = {"props": {"pageProps": {"ad": {"characteristics": [{"key": "rooms_num", "value": shown}]}}}}
    return (
        f'<script type="application/ld+json">{json.dumps({"@graph": [{"numberOfRooms": linked}]})}</script>'
        f'<p>Flat</p><script id="__NEXT_DATA__">{json.dumps(ad)}</script>'
    )


def test_room_sources_are_compared_where_both_give_a_count(spark):
    at, same = datetime(2024, 3, 4, 7), detail_html("3", 3)
    pages = [
        ("same", at, 200, same), ("same", at, 200, same), ("redirected", at, 302, detail_html("03", 3)),
        ("other", at, 200, detail_html("2", 3)), ("unread", at, 200, detail_html("\u0663", 3)),
        ("one", at, 200, detail_html(None, 3)), ("one", at, 200, detail_html("3", None)), ("empty", at, 200, None),
        ("blank", at, 200, ""), ("gone", at, 410, same), ("lost", at, None, same), (None, None, 200, same),
    ]
    got = repair.detail_source_agreement(spark.createDataFrame(pages, DETAIL_PAGES))
    assert {tuple(r) for r in got.collect()} == {
        ("same", at, 3, 3, True), ("redirected", at, 3, 3, True), ("other", at, 2, 3, False),
        ("unread", at, None, 3, None), (None, None, 3, 3, True),
    }
    assert got.count() == 5


def test_room_sources_are_compared_by_one_search_of_the_page_each(spark):
    plan = repair.detail_source_agreement(spark.createDataFrame([], DETAIL_PAGES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 2


def test_cards_with_links_and_deep_nesting():
    html = '<article><a href="/x"> One <b>two</b></a><p>three' + "<i>" * 100_000 + "end"
    card = html_cards.parse_page(html)["cards"][0]
    assert [n["text"] for n in card["nodes"]] == ["One", "two", "three", "end"]
    assert card["anchors"] == [{"href": "/x", "text": "Onetwo"}]


def test_interrupted_version_leaves_no_rows(spark, tmp_path):
    store, rows = SnapshotStore(spark, str(tmp_path)), spark.range(10)
    store.write(rows, batch_id=0)
    rows.write.parquet(f"{tmp_path}/v=2")
    (tmp_path / "v=2" / "_SUCCESS").unlink()
    store.write(rows, batch_id=1)
    assert store.read().count() == 10 and store.committed_batch() == 1


def test_first_load_of_no_pages_is_an_empty_table(spark, tmp_path):
    result = jobs.upsert_job(spark, spark.createDataFrame([], SEARCH_PAGES), jobs.Layout(str(tmp_path)))
    assert set(RECORD_COLUMNS) <= set(result.table.columns) and result.table.isEmpty()
    assert not list(tmp_path.iterdir())


def test_links_left_open_take_space_in_line_with_the_page():
    html = "<article>" + "".join(f'<a href="/{k}">word {k}' for k in range(4000))
    card = html_cards.parse_page(html)["cards"][0]
    assert len(card["anchors"]) == 4000 and card["anchors"][0]["text"].endswith("word 3999")
    assert sum(len(a["text"]) for a in card["anchors"]) < 50_000


def test_the_record_of_a_card_written_by_hand(spark):
    items = search_data({"slug": "two", "roomsNumber": "FOUR"})
    html = f"""<script id="__NEXT_DATA__">{items}</script>
      <article><a href="/ro/oferta/one"><img></a><a href="/ro/oferta/one?x=1"><b>Flat 3 camere</b> <i>Obor</i></a>
        <div><span>1.250 €</span><span>20 €/m²</span></div><p>Obor, Sectorul 2, București</p><dd>62,5 m²</dd></article>
      <article><a href="https://www.casa-demo.test/ro/oferta/two">Bright 2 camere</a><dl><dt>Număr de camere</dt><dd>7</dd></dl></article>
      <article>Nothing <a href="/x"></a></article>"""
    pages = spark.createDataFrame([(5, 6, 1, "u", datetime(2024, 3, 4, 7), 200, html)], SEARCH_PAGES)
    got = {r.card_pos: r for r in jobs.ingest_batch(pages).collect()}
    want = [
        ("Flat 3 camereObor", "1.250 €", "62,5 m²", "3 camere", "Obor, Sectorul 2", "https://www.casa-demo.test/ro/oferta/one?x=1"),
        ("Bright 2 camere", "N/A", "N/A", "4 camere", "N/A", "https://www.casa-demo.test/ro/oferta/two"),
        ("N/A", "N/A", "N/A", "N/A", "N/A", "N/A"),
    ]
    assert [tuple(got[k][c] for c in ("title", "price", "area", "rooms", "location", "url")) for k in range(3)] == want
    assert got[0].listing_id == hashlib.md5(want[0][-1].encode()).hexdigest() and got[2].listing_id == "N/A"
    assert got[0].scraped_at == "2024-03-04T07:00:00.000000" and (got[0].run_id, got[0].crawl_id) == (5, 6)
