"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ten words (a shorter item is one window). A
window can only stand in a text that holds all its shingles, so it is enough to
look for one of them: the one that is rarest in the documents. Where that shingle
occurs, the window's place follows from its position, and the words there are
compared with those of the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import BROADCAST_BYTES, broadcast_if_small, read_table
from listing_lake.session import cut_lineage

WINDOW, SHINGLE = 10, 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words hold digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> F.Column:
    """The words of a text in order, A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(window, items): each distinct window with the ids of the items that hold it."""
    items = benchmark.select("item_id", words("text").alias("words")).where("size(words) > 0")
    starts = F.expr(f"explode(sequence(0, greatest(0, size(words) - {WINDOW})))")
    windows = items.select("item_id", "words", starts.alias("start"))
    return windows.groupBy(F.expr(f"slice(words, start + 1, {WINDOW})").alias("window")).agg(F.collect_set("item_id").alias("items"))


def with_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """A row for each shingle of each text, at word ``at``, and one without a shingle for the text itself (``at`` is null)."""
    known = F.array(*map(F.lit, widths))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("version"), words("text").alias("words"))
        .withColumn("k", F.explode(F.expr(f"sequence(-1, size(words) * {len(widths)} - 1)")))
        .withColumn("at", F.expr("IF(k >= 0, k % size(words), NULL)"))
        .withColumn("width", F.get(known, F.expr("int(k DIV greatest(size(words), 1))")))
        .withColumn("shingle", F.expr("IF(k >= 0, xxhash64(slice(words, at + 1, width)), NULL)"))
        .drop("k", "width")
    )


def rarest_shingles(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """``windows`` with the shingle that the fewest places of the documents hold, and its offset in the window."""
    size = F.expr(f"least(size(window), {SHINGLE})")
    placed = windows.select("window", "items", size.alias("width"), F.expr(f"explode(sequence(0, size(window) - least(size(window), {SHINGLE})))").alias("offset"))
    placed = placed.withColumn("shingle", F.expr("xxhash64(slice(window, offset + 1, width))"))
    wanted = broadcast_if_small(placed.select("shingle").distinct(), 8)
    counts = with_shingles(docs, widths).select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("rarest")
    return (
        placed.join(counts, "shingle", "left").groupBy("window").agg(rarest, F.first("items").alias("items"))
        .select("window", "items", "rarest.offset", "rarest.shingle")
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) per row of ``docs``: words inside benchmark windows, and whose they are.

    A text that is null or has no words has no hits, and such an item has no
    window. An item without an id marks words but isn't listed. Equal rows get
    equal results; other columns are ignored.
    """
    windows = cut_lineage(benchmark_windows(benchmark))
    sizes = windows.select(F.expr(f"least(size(window), {SHINGLE})").alias("n")).distinct().orderBy("n").collect()
    widths = [row.n for row in sizes] or [SHINGLE]
    sought = cut_lineage(rarest_shingles(docs, windows, widths))
    n_bytes = sought.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 8 * F.size("items") + 200)).first()[0] or 0
    # A large benchmark is looked for in blocks that can be broadcast, each in a pass of its own.
    n_blocks = n_bytes // BROADCAST_BYTES + 1
    start = F.expr("at - offset")
    there = F.expr("at >= offset AND at - offset + size(window) <= size(words) AND slice(words, at - offset + 1, size(window)) = window")
    passes = [
        with_shingles(docs, widths)
        .join(F.broadcast(sought.where(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == k)), "shingle", "left")
        .where(F.col("at").isNull() | there)
        .select(
            "doc_id", "version", F.size("words").alias("n_words"), F.col("at").isNull().alias("whole"),
            F.when(F.col("at").isNotNull(), F.struct(start.alias("start"), F.size("window").alias("n"))).alias("span"), "items",
        )
        for k in range(n_blocks)
    ]
    found = reduce(DataFrame.unionByName, passes).groupBy("doc_id", "version").agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.collect_set("span").alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.count_if("whole").alias("n_whole"),
    ).withColumn("copy", F.expr(f"explode(sequence(1, n_whole DIV {n_blocks}))"))
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n"] - 1))))
    return found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark window. Columns stay as they are."""
    found = cut_lineage(find_benchmark_passages(docs, benchmark).where("n_hit > 0").select("doc_id").distinct())
    return docs.join(broadcast_if_small(found, 16), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
