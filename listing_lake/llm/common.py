"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.sources.tables import table_path

#: A side is broadcast only when its rows, counted first, take no more than this many bytes.
BROADCAST_BYTES = 32 << 20

#: Places in a text: code points, end exclusive.
SPANS = "array<struct<kind: string, start: int, end: int>>"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def broadcast_if_small(df: DataFrame, row_bytes: F.Column | int) -> DataFrame:
    """``df`` marked for broadcast when its summed ``row_bytes`` stay below BROADCAST_BYTES.

    Beyond that it is returned as it is, and Spark joins by shuffling both
    sides. ``df`` is read twice, so pass a checkpointed or cheap frame.
    """
    size = row_bytes if isinstance(row_bytes, F.Column) else F.lit(row_bytes)
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def span_text(spans: F.Column | str, kinds: list[str]) -> F.Column:
    """Spans as ``kind:start:end``, by start and then by the order of ``kinds``, joined by commas."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
