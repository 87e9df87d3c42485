"""How many pages are parsed at once."""

from __future__ import annotations

import gc

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from listing_lake import schemas
from listing_lake.functions.html_cards import PAGE_TYPE, parse_page, parse_page_udf
from listing_lake.operators import pages
from listing_lake.session import BATCH_CONF


def test_few_pages_are_parsed_at_once(spark, monkeypatch):
    for key in BATCH_CONF:
        spark.conf.unset(key)

    @F.pandas_udf(PAGE_TYPE)
    def batch_size(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"cards": [None] * len(html), "next_data": None, "ld_json": str(len(html))})

    monkeypatch.setattr(pages, "page_parse", batch_size)
    given = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SEARCH_PAGES if f.name not in ("status", "html")]
    captured = spark.range(0, 1000, 1, 1).select(*given, F.lit(200).alias("status"), F.lit("<p>").alias("html"))
    sizes = [int(row.ld_json) for row in pages.parsed_pages(captured).select("ld_json").collect()]
    assert len(sizes) == 1000 and max(sizes) <= 200


def test_a_parsed_page_is_handed_over_before_the_next_one():
    parsed = parse_page_udf.func(iter([pa.array(["<article>", None]), pa.array(["<p>"])]))
    card = {"nodes": [], "anchors": []}
    assert [[page["cards"] for page in some.to_pylist()] for some in parsed] == [[[card]], [None], [[]]]


def test_a_page_leaves_nothing_for_the_garbage_collection():
    html = "<article><a href='u'><b>x</b></a><p>y</article><script id='__NEXT_DATA__'>{}</script>"
    parse_page(html)
    gc.collect()
    gc.disable()
    try:
        parse_page(html)
        assert gc.collect() == 0
    finally:
        gc.enable()
