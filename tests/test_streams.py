"""Streams over folders of page files."""

from __future__ import annotations

from datetime import datetime

from listing_lake import schemas
from listing_lake.sources.files import SnapshotStore
from listing_lake.streaming import streams


def test_many_small_files_are_counted_in_one_batch(spark, tmp_path, monkeypatch):
    # Made-up responses: one url gone after a failure, one that only fails.
    day = lambda d: datetime(2024, 3, d)
    rows = [("a", day(1), 500, None), ("a", day(2), 410, None), ("b", day(1), None, None), ("b", day(2), 200, "<p>")]
    detail = [dict(zip(("url", "fetched_at", "status", "html"), row)) for row in rows]

    def deliver(rows: list) -> list:
        filled = [tuple(row.get(c) for c in schemas.DETAIL_PAGES.names) for row in rows]
        spark.createDataFrame(filled, schemas.DETAIL_PAGES).repartition(len(rows)).write.mode("append").parquet(f"{tmp_path}/in")
        out = streams.stream_detail_outcomes(spark, f"{tmp_path}/in", str(tmp_path))
        return sorted(map(tuple, out.select("outcome", "n_responses", "n_urls").collect()))

    assert deliver(detail) == [("expired", 1, 1), ("failed", 3, 2)]
    assert len(SnapshotStore(spark, f"{tmp_path}/outcomes").versions()) == 1
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    assert deliver([*detail, detail[0] | {"url": "c"}]) == [("expired", 1, 1), ("failed", 4, 3)]
