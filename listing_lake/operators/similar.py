"""Likely reposts: near-duplicate titles and connected clusters of listings.

Near duplicates use exact prefix filtering for Jaccard similarity: tokens are
ordered rarest first over the whole table, and two sets with similarity at
least t must share a token among the first |A| - ceil(t*|A|) + 1 of each.
Joining on (rooms, area, prefix token) therefore yields every qualifying pair
without comparing all pairs of a (rooms, area) block; each candidate is then
verified exactly.

Clusters are connected components found by iterative minimum-label
propagation with pointer jumping; the rows of every round are written to the
session's shared folder.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.operators.market import REPOST_KEY
from listing_lake.session import store_rows

TOKEN = r"[\p{L}\p{Nd}]+"


def title_tokens(title: F.Column) -> F.Column:
    """Distinct lower-cased maximal runs of Unicode letters or digits."""
    # Lower-cased last, since that can add characters that are no letters.
    return F.array_distinct(F.transform(F.regexp_extract_all(title, F.lit(TOKEN), 0), F.lower))


def near_duplicate_listings(silver: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs (a < b) of equal rooms and area whose title token sets have Jaccard >= threshold."""
    t = Fraction(threshold).limit_denominator(1000)
    rows = silver.where(
        F.col("title").isNotNull() & F.col("rooms").isNotNull() & F.col("area_sqm").isNotNull()
    ).select("listing_id", "rooms", "area_sqm", title_tokens(F.col("title")).alias("tokens"))
    # Two empty sets have similarity 0 by definition; they never qualify.
    rows = rows.where(F.size("tokens") > 0)
    freq = rows.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    exploded = rows.select("listing_id", F.explode("tokens").alias("token"))
    ranked = exploded.join(freq, "token").groupBy("listing_id").agg(
        F.array_sort(F.collect_list(F.struct("df", "token"))).alias("order")
    )
    size = F.size("tokens")
    # ceil(t * |A|) computed in integers: (num*|A| + den - 1) div den.
    need = F.floor((F.lit(t.numerator) * size + F.lit(t.denominator - 1)) / F.lit(t.denominator))
    prefix_len = size - need + 1
    with_prefix = rows.join(ranked, "listing_id").select(
        "listing_id", "rooms", "area_sqm", "tokens",
        F.slice(F.transform("order", lambda o: o["token"]), 1, prefix_len).alias("prefix"),
    )
    keys = with_prefix.select(
        "listing_id", "rooms", "area_sqm", "tokens", F.explode("prefix").alias("ptoken")
    )
    a = keys.select(*[F.col(c).alias(f"a_{c}") for c in keys.columns])
    b = keys.select(*[F.col(c).alias(f"b_{c}") for c in keys.columns])
    cond = (
        (F.col("a_rooms") == F.col("b_rooms"))
        & (F.col("a_area_sqm") == F.col("b_area_sqm"))
        & (F.col("a_ptoken") == F.col("b_ptoken"))
        & (F.col("a_listing_id") < F.col("b_listing_id"))
    )
    cand = a.join(b, cond).select(
        F.col("a_listing_id").alias("listing_id_a"), F.col("b_listing_id").alias("listing_id_b"),
        F.col("a_tokens").alias("ta"), F.col("b_tokens").alias("tb"),
    ).dropDuplicates(["listing_id_a", "listing_id_b"])
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    ok = inter * F.lit(t.denominator) >= union * F.lit(t.numerator)
    return cand.where(ok).select(
        "listing_id_a", "listing_id_b", (inter.cast("double") / union.cast("double")).alias("similarity")
    )


def star_links(rows: DataFrame, key: list[str]) -> DataFrame:
    """Links (src, dst) from each listing to the smallest listing_id of equal, non-null ``key``.

    They connect a group of n with n-1 links instead of all pairs.
    """
    rows = rows.dropna(subset=key)
    hubs = rows.groupBy(*key).agg(F.min("listing_id").alias("hub"), F.count(F.lit(1)).alias("n"))
    stars = rows.join(hubs.where(F.col("n") >= 2), key).where(F.col("listing_id") != F.col("hub"))
    return stars.select(F.col("listing_id").alias("src"), F.col("hub").alias("dst"))


def repost_links(silver: DataFrame, threshold: float) -> DataFrame:
    """Undirected links (src, dst) that connect near-duplicate titles and listings of equal attributes.

    Listings of equal rooms, area and title words are near duplicates of each other
    and of the same others, so only one of them is compared with different titles.
    """
    words = F.array_join(F.array_sort(title_tokens(F.col("title"))), " ")
    titled = silver.withColumn("words", F.when(words != "", words))
    same_title = ["rooms", "area_sqm", "words"]
    one_each = (
        titled.dropna(subset=same_title).groupBy(*same_title)
        .agg(F.min("listing_id").alias("listing_id")).withColumnRenamed("words", "title")
    )
    near = near_duplicate_listings(one_each, threshold).toDF("src", "dst", "similarity").drop("similarity")
    return star_links(silver, REPOST_KEY).unionByName(star_links(titled, same_title)).unionByName(near).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component."""
    edges = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = store_rows(edges.distinct())
    labels = store_rows(edges.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        # Each node takes the smallest label among itself and its neighbours ...
        via = edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
        cand = via.groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl"))
        step = labels.join(cand, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"), F.col("label").alias("old")
        )
        # ... then jumps to its label's label (pointer jumping halves chains).
        jump = step.join(
            step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("node", F.least("label", F.coalesce("ll", "label")).alias("label"), "old")
        jump = store_rows(jump)
        changed = jump.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jump.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def repost_clusters(silver: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Members of link components with two or more listings, with cluster id and size."""
    comp = connected_components(repost_links(silver, threshold))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("listing_id"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )
