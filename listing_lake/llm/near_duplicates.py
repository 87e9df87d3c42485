"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its five-word shingles. Plain banding needs fresh
minhashes for every table. Here two small collections of band values are made
from far fewer minhashes, and each pair of a left and a right value is the key of
one table: 10 + 10 values give 100 tables.

Equal sets are joined first and go on as one. In each table, all documents under
a key are compared with the most central one among them, the one that shares most
band values with others: an original is closer to its copies than they are to each
other. That needs one comparison a document, where all pairs of a group would need
its square. What stays apart from the central document is dealt with in the same
way again, until a round joins little more.

That finds most links cheaply. The rest are links between components, and they are found
by a prefix filter. Shingles that stay within one component can't be part of such a link.
The others are ranked by how many documents hold them. Two sets that are similar enough
then share a shingle early in both orders, and how early depends on their sizes, which
serve as join keys too. Only documents without any band value in common with one of another
component are left out of this: two sets at the limit have none with probability below 0.000001.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import broadcast_if_small, read_table
from listing_lake.operators.similar import connected_components
from listing_lake.session import small_batches, store_rows

WIDTH = 5
#: Links have 100 * intersection >= similarity * union, by default with this one.
SIMILARITY = 85
#: Band values on each side, and minhashes in each. A pair at 85% meets in some table with probability 0.9998.
BANDS, ROWS = 10, 3
#: Sizes that differ by less than this factor share a key or have neighbouring ones.
SIZE_STEP = 1.02
#: A set needed for more pairs than this is copied, so that they spread over several tasks.
PAIRS_PER_SET = 256
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Each odd factor puts the hashes in an order of its own, of which a set's minhash is the first.
DRAWS = np.random.default_rng(7).integers(1 << 63, size=2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z change, and ASCII white space divides
    width = min(width, len(words))
    if not words:
        return np.zeros(0, np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        joined = joined * MIX + hashed[k : len(words) - width + 1 + k]
    return np.unique(joined).view(np.int64)


def band_values(hashes: np.ndarray) -> np.ndarray:
    """The left and then the right band values of a non-empty shingle set."""
    parts = np.array_split(hashes.view(np.uint64), len(hashes) // 1024 + 1)  # keeps memory bounded
    smallest = np.min([(part[:, None] * DRAWS).min(axis=0) for part in parts], axis=0)
    rows = smallest.reshape(2 * BANDS, ROWS)
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes()) for row in rows], np.uint64).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the size, a digest and the band values of its shingle set."""

    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(text) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets],
                "bands": [band_values(s) if len(s) else None for s in sets],
            })

    schema = "doc_id long, n_shingles long, digest string, bands array<long>"
    return small_batches(docs).select("doc_id", "text").mapInPandas(batches, schema)


def met_nodes(nodes: DataFrame) -> DataFrame:
    """(node, n_shingles, met, centrality) of each node that shares a band value with another.

    ``met`` holds the (band, value) pairs it shares, and ``centrality`` tells with how many nodes.
    """
    values = nodes.select("node", "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = values.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    return (
        values.join(shared, ["band", "value"])
        .groupBy("node", "n_shingles")
        .agg(F.collect_list(F.struct("band", "value")).alias("met"), F.sum("n").alias("centrality"))
    )


def table_keys(met: DataFrame) -> DataFrame:
    """(key, node, n_shingles, centrality) for each table in which a node may meet another."""
    side = lambda test: F.filter("met", lambda v: test(v["band"] < BANDS))
    return (
        met.select("node", "n_shingles", "centrality", F.explode(side(lambda left: left)).alias("left"),
                   side(lambda left: ~left).alias("right"))
        .select("node", "n_shingles", "centrality", "left", F.explode("right").alias("right"))
        .select(F.xxhash64("left", "right").alias("key"), "node", "n_shingles", "centrality")
    )


def may_link(a: str, b: str, similarity: int) -> F.Column:
    """Whether the sizes of two sets allow a link at all."""
    return 100 * F.least(a, b) >= similarity * F.greatest(a, b)


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, hashes) of the given nodes, read from their texts again."""

    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(text) for text in frame["text"]]
            same = [xxhash.xxh3_128_hexdigest(s.tobytes()) == d for s, d in zip(sets, frame["digest"])]
            yield pd.DataFrame({"node": frame["doc_id"], "hashes": sets})[same]

    wanted = broadcast_if_small(nodes.select(F.col("node").alias("doc_id"), "digest"), 64)
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInPandas(batches, "node long, hashes array<long>")


def with_sets(pairs: DataFrame, sets: DataFrame, end: str) -> DataFrame:
    """``pairs`` with the set of the node in column ``end``. Sets needed very often are copied."""
    often = pairs.groupBy(end).agg(F.ceil(F.count("*") / PAIRS_PER_SET).alias("copies")).where("copies > 1")
    often = broadcast_if_small(store_rows(often), 16)
    copies = F.coalesce("copies", F.lit(1))
    dealt = pairs.join(often, end, "left").withColumn("copy", F.pmod(F.xxhash64("a", "b"), copies)).drop("copies")
    copied = sets.toDF(end, f"set_{end}").join(often, end, "left")
    copied = copied.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("copies")
    return dealt.join(copied, [end, "copy"]).drop("copy")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    sized = with_sets(with_sets(pairs, sets, "a"), sets, "b").select(
        "a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"),
        F.size(F.array_intersect("set_a", "set_b")).alias("both"),
    )
    return sized.where(f"100L * both >= {similarity} * (n_a + n_b - both)").select("a", "b").distinct()


def links_to_hubs(keys: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """(node, component) of the nodes that links to central documents join to another.

    ``keys`` holds (key, node, n_shingles, centrality), and ``sets`` the full set of each node.
    A pair of copies often meets in dozens of tables. Of the keys under which the
    same nodes stand, only one is looked at.
    """
    apart = keys.withColumn("component", F.col("node"))
    links = components = None
    n_links = 0
    while True:
        most = F.struct("centrality", (-F.col("node")).alias("minus"), "n_shingles", "component")
        hubs = (
            apart.groupBy("key")
            .agg(F.max(most).alias("hub"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
                 F.min("component").alias("least"), F.max("component").alias("greatest"))
            .where("least != greatest")
            .dropDuplicates(["hub", "n", "members"])
            .selectExpr("key", "-hub.minus AS hub", "hub.n_shingles AS n_hub", "hub.component AS hub_component")
        )
        others = (apart["key"] == hubs["key"]) & (apart["component"] != hubs["hub_component"])
        rest = store_rows(apart.join(hubs, others).drop(hubs["key"]))
        pairs = rest.where(may_link("n_shingles", "n_hub", similarity))
        pairs = pairs.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
        found = store_rows(confirmed(pairs, sets, similarity))
        n_found = found.count()
        if not n_found:
            return components if components is not None else keys.sparkSession.createDataFrame([], "node long, component long")
        links = found if links is None else links.unionByName(found)
        components = connected_components(links.toDF("src", "dst"))
        n_links += n_found
        if 10 * n_found < n_links:
            return components
        hub_components = components.toDF("hub", "hub_component")
        apart = (
            rest.drop("component", "hub_component", "n_hub")
            .join(components, "node", "left").join(hub_components, "hub", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .where("component != coalesce(hub_component, hub)")
            .select("key", "node", "n_shingles", "centrality", "component")
        )


def pairs_apart(sets: DataFrame, components: DataFrame, similarity: int) -> DataFrame:
    """(a, b): every pair of nodes in different components that may be similar enough."""
    placed = sets.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "hashes")
    held = placed.select("component", F.explode("hashes").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n_nodes"), F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    across = store_rows(held.where("least != greatest").select("shingle", "n_nodes"))
    rare_first = F.array_sort(F.collect_list(F.struct("n_nodes", "shingle")))
    ordered = (
        sets.select("node", F.explode("hashes").alias("shingle")).join(broadcast_if_small(across, 16), "shingle")
        .groupBy("node").agg(rare_first.alias("order"))
        .join(placed.select("node", "component", F.size("hashes").alias("n")), "node")
    )
    # Shingles that stay within a component come first in every order. Counted from 0, ``rank`` is the place in it.
    inside = "n - size(order)"
    last = f"n - ceil({similarity} * n / 100)"
    early = ordered.where(f"{inside} <= {last}").selectExpr(
        "node", "component", "n", f"{inside} AS inside", f"posexplode(slice(order, 1, int({last} - ({inside}) + 1))) AS (place, found)"
    ).selectExpr("node", "component", "n", "inside + place AS rank", "found.shingle AS shingle")
    early = store_rows(early)
    largest = early.groupBy("shingle").agg(F.mode("component", True).alias("largest"))
    early = early.join(largest, "shingle").withColumn("outside", F.expr("component != largest")).drop("largest")
    # The smaller set of a pair has its first common shingle earlier than the larger one may have it.
    step = lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)))
    smaller = early.where(f"rank <= n - ceil({2 * similarity} * n / {100 + similarity})").withColumn("step", step(F.col("n")))
    limits = early.selectExpr(
        "*", f"ceil({similarity} * n / 100) AS low", f"least(n, floor((n - rank) * {100 + similarity} / {similarity} - n)) AS high"
    )
    larger = limits.where("low <= high").withColumn("step", F.explode(F.sequence(step(F.col("low")), step(F.col("high")))))
    fits = "a.shingle = b.shingle AND a.step = b.step AND a.component != b.component AND a.n BETWEEN b.low AND b.high"
    # A large component is never paired with itself.
    pairs = [
        smaller.where(one).alias("a").join(larger.where(other).alias("b"), F.expr(fits)).selectExpr("a.node AS a", "b.node AS b")
        for one, other in (("outside", "true"), ("NOT outside", "outside"))
    ]
    return pairs[0].union(pairs[1]).selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def nodes_between(met: DataFrame, components: DataFrame) -> DataFrame:
    """The nodes that share a band value with one of another component."""
    values = met.select("node", F.explode("met").alias("value")).join(components, "node", "left")
    placed = values.select("node", "value", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    return placed.join(apart.where("least != greatest").select("value"), "value").select("node").distinct()


def join_rest(sets: DataFrame, met: DataFrame, components: DataFrame, similarity: int) -> DataFrame:
    """``components`` with every link between them that is still missing."""
    sets = store_rows(sets.join(broadcast_if_small(store_rows(nodes_between(met, components)), 8), "node"))
    found = store_rows(confirmed(store_rows(pairs_apart(sets, components, similarity)), sets, similarity))
    if found.isEmpty():
        return components
    return connected_components(found.toDF("src", "dst").union(components))


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to. A text without
    words, or null, has no shingles and stays alone. Equal rows get equal results;
    other columns are ignored.
    """
    sketched = store_rows(sketches(docs))
    nodes = store_rows(
        sketched.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    met = store_rows(met_nodes(nodes))
    sets = store_rows(shingle_sets(docs, nodes.join(met.select("node"), "node")))
    linked = join_rest(sets, met, links_to_hubs(store_rows(table_keys(met)), sets, similarity), similarity)
    components = nodes.select("digest", "node").join(linked, "node", "left")
    return sketched.join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id.

    Columns stay as they are. Of rows that are equal in doc_id and text, one stays.
    Different texts under one doc_id, or without any, are documents of their own.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.join(copies(docs, similarity), "doc_id", "left_anti")
    # Numbers in the order of doc_id stand in for it.
    key = F.to_json(F.struct("doc_id", F.sha2("text", 256).alias("version")))
    keyed = docs.withColumn("_key", key)
    order = keyed.groupBy("_key").agg(F.min("doc_id").alias("id")).sort(F.asc_nulls_last("id"), "_key")
    numbers = store_rows(order.select("_key", F.monotonically_increasing_id().alias("_number")))
    numbered = store_rows(keyed.join(numbers, "_key").dropDuplicates(["_number"]))
    dropped = copies(numbered.select(F.col("_number").alias("doc_id"), "text"), similarity)
    return numbered.join(dropped.toDF("_number"), "_number", "left_anti").select(docs.columns)


def copies(docs: DataFrame, similarity: int) -> DataFrame:
    """The doc_id of each document that has a near duplicate with a smaller one."""
    found = near_duplicates(docs, similarity)
    dropped = store_rows(found.where("doc_id != component_id").select("doc_id").distinct())
    return broadcast_if_small(dropped, 16)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.expr("doc_id = component_id"))
