"""The market over the weekly runs: time on market, price level and movement, supply and turnover.

Every view starts from sightings. A listing counts once per run, by its last
sighting there, which is a grouped ``max`` that Spark combines before the
shuffle. Medians come from ranks over a global sort, so a large sector is spread
over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listing_lake.functions import text_rules as R
from listing_lake.operators.market import exact_quantiles, sector_of
from listing_lake.operators.repair import DAY_MICROS, GONE_STATUS
from listing_lake.operators.sightings import arrival, price_per_sqm
from listing_lake.session import cut_lineage, store_rows


def with_median(groups: DataFrame, rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``groups`` with the exact median of ``value`` over the ``rows`` of equal ``keys``; NULL where no value is."""
    keyed = rows.select(F.struct(*keys).alias("group"), value)
    medians = exact_quantiles(keyed, "group", value, [0.5]).select("group", F.col("q0").alias(name))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"group.{k}")) for k in keys])
    return groups.join(medians, same, "left").drop("group")


def last_of_each_run(sightings: DataFrame) -> DataFrame:
    """One row per url and run: price, area, rooms and sector of the last sighting there."""
    shown = F.struct(arrival().alias("a"), "price_eur", "area_sqm", "rooms", sector_of(F.col("raw_location")).alias("sector"))
    last = sightings.groupBy("url", "run_id").agg(F.max(shown).alias("l"))
    return last.select("url", "run_id", "l.price_eur", "l.area_sqm", "l.rooms", "l.sector").withColumn(
        "price_per_sqm", price_per_sqm(F.col("price_eur"), F.col("area_sqm"))
    )


def days_on_market(sightings: DataFrame) -> DataFrame:
    """Per sector and room count (of the last sighting): listings and the days between first and last sighting."""
    last = F.struct(arrival().alias("a"), sector_of(F.col("raw_location")).alias("sector"), "rooms")
    per_url = cut_lineage(
        sightings.groupBy("url")
        .agg(F.max(last).alias("l"), F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
        .select("l.sector", "l.rooms", ((F.unix_micros("last") - F.unix_micros("first")) / DAY_MICROS).alias("days"))
    )
    groups = per_url.groupBy("sector", "rooms").agg(
        F.count("*").alias("n_listings"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    )
    found = with_median(groups, per_url, ["sector", "rooms"], "days", "median_days")
    return found.select("sector", "rooms", "n_listings", "avg_days", "median_days", "max_days")


def price_per_sqm_trend(sightings: DataFrame) -> DataFrame:
    """Per run and sector: listings, those with price and area, and the median price per square metre."""
    last = cut_lineage(last_of_each_run(sightings))
    groups = last.groupBy("run_id", "sector").agg(F.count("*").alias("n_listings"), F.count("price_per_sqm").alias("n_priced"))
    return with_median(groups, last, ["run_id", "sector"], "price_per_sqm", "median_price_per_sqm")


def gold(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Supply, turnover and price level per run, sector and room count.

    ``runs`` holds the run_id of every run, also of those without listings. What
    was seen in one run and not in the next is gone; nobody knows that yet of the
    last run.
    """
    last = cut_lineage(last_of_each_run(sightings))
    # Runs are weekly: a handful of rows, ordered without a partition key.
    ordered = runs.distinct().select("run_id", F.lead("run_id").over(Window.orderBy("run_id")).alias("next_run"))
    by_url = Window.partitionBy("url").orderBy("run_id")  # one row a run at most
    turned = (
        last.withColumns({"new": F.lag("run_id").over(by_url).isNull(), "seen_next": F.lead("run_id").over(by_url)})
        .join(ordered, "run_id")
        .withColumn("gone", F.expr("IF(next_run IS NULL, NULL, int(seen_next IS NULL OR seen_next != next_run))"))
    )
    keys = ["run_id", "sector", "rooms"]
    groups = turned.groupBy(*keys).agg(
        F.count("*").alias("n_listings"), F.count_if("new").alias("n_new"), F.sum("gone").alias("n_gone")
    )
    priced = with_median(groups, last, keys, "price_eur", "median_price_eur")
    return with_median(priced, last, keys, "price_per_sqm", "median_price_per_sqm")


def supply_rollup(sightings: DataFrame) -> DataFrame:
    """Supply and price level for every subset of run, sector and room count.

    Where runs are told apart, a listing counts once in each, by its last sighting there;
    otherwise once, by its last sighting of all. ``by_run``, ``by_sector`` and ``by_rooms``
    tell a subtotal from a group of unknown values.
    """
    in_run = cut_lineage(last_of_each_run(sightings).select("url", "run_id", "price_eur", "rooms", "sector"))
    in_all = in_run.groupBy("url").agg(F.max(F.struct("run_id", "price_eur", "rooms", "sector")).alias("l"))
    shown = in_run.drop("url").withColumn("by_run", F.lit(True)).unionByName(
        in_all.select(F.lit(None).cast("long").alias("run_id"), "l.price_eur", "l.rooms", "l.sector", F.lit(False).alias("by_run"))
    )
    levels = F.explode(F.array(*[F.struct(F.lit(a).alias("by_sector"), F.lit(b).alias("by_rooms")) for a in (True, False) for b in (True, False)]))
    rows = shown.withColumn("level", levels).select(
        "by_run", "level.by_sector", "level.by_rooms", "run_id",
        F.when(F.col("level.by_sector"), F.col("sector")).alias("sector"), F.when(F.col("level.by_rooms"), F.col("rooms")).alias("rooms"), "price_eur",
    )
    keys = ["by_run", "by_sector", "by_rooms", "run_id", "sector", "rooms"]
    groups = rows.groupBy(*keys).agg(
        F.count("*").alias("n_listings"), F.count("price_eur").alias("n_priced"), F.avg(F.col("price_eur").cast("double")).alias("avg_price_eur")
    )
    return with_median(groups, rows, keys, "price_eur", "median_price_eur")


def price_index(sightings: DataFrame) -> DataFrame:
    """Price level per run, 100 at first, moved by the listings priced both in a run and in the one before."""
    last = last_of_each_run(sightings).where("price_eur > 0").select("url", "run_id", F.col("price_eur").cast("double").alias("price"))
    last = cut_lineage(last)
    runs = last.select("run_id").distinct().select("run_id", F.lag("run_id").over(Window.orderBy("run_id")).alias("previous"))
    by_url = Window.partitionBy("url").orderBy("run_id")
    moved = last.withColumns({"seen_in": F.lag("run_id").over(by_url), "step": F.log(F.col("price") / F.lag("price").over(by_url))})
    matched = F.expr("seen_in = previous")
    steps = moved.join(runs, "run_id").groupBy("run_id").agg(
        F.count_if(matched).alias("n_matched"), F.coalesce(F.avg(F.when(matched, F.col("step"))), F.lit(0.0)).alias("step")
    )
    return steps.select("run_id", "n_matched", (100 * F.exp(F.sum("step").over(Window.orderBy("run_id")))).alias("price_index"))


def returned_listings(sightings: DataFrame, details: DataFrame) -> DataFrame:
    """Listings seen again after their latest detail response said they are gone."""
    latest = details.groupBy("url").agg(F.max(F.struct("fetched_at", "status")).alias("l"))
    gone = latest.where(F.col("l.status") == GONE_STATUS).select("url", F.col("l.fetched_at").alias("gone_at"))
    seen = sightings.groupBy("url", "seen_at").agg(F.count("*").alias("n"))
    return seen.join(gone, "url").where("seen_at > gone_at").groupBy("url", "gone_at").agg(
        F.min("seen_at").alias("returned_at"), F.sum("n").alias("n_sightings")
    )


DRIFT_FIELDS = ["title", "price", "area", "rooms", "location", "url"]


def parser_drift(ingested: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Per site, run and field: the share of cards without a value, and whether it rose by more than ``tolerance``."""
    missing = [F.count_if(F.col(c).isin(R.MISSING, "")).alias(c) for c in DRIFT_FIELDS]
    counts = ingested.groupBy("source", "run_id").agg(F.count("*").alias("n_cards"), *missing)
    by_run = Window.partitionBy("source", "field").orderBy("run_id")
    return (
        counts.unpivot(["source", "run_id", "n_cards"], DRIFT_FIELDS, "field", "n_missing")
        .select("source", "run_id", "field", "n_cards", "n_missing", (F.col("n_missing") / F.col("n_cards")).alias("missing_share"))
        .withColumn("prev_missing_share", F.lag("missing_share").over(by_run))
        .withColumn("drifted", F.coalesce(F.col("missing_share") > F.col("prev_missing_share") + tolerance, F.lit(False)))
    )


@F.pandas_udf(StringType())
def plain_letters(texts):
    """Lower case without diacritics; Spark has no function that decomposes characters."""
    import unicodedata

    bare = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)).lower().strip()
    return texts.map(bare, na_action="ignore")


def cross_site_matches(a: DataFrame, b: DataFrame) -> DataFrame:
    """Offers of two sites that are likely one flat: same rooms, sector and district, nearly equal area and price.

    Both sides hold one typed row per url. Areas less than one apart lie in the
    same or in neighbouring whole square metres, which serve as join keys.
    """
    def side(rows: DataFrame, name: str, cells: F.Column) -> DataFrame:
        district = plain_letters(F.substring_index("location", ",", 1))
        typed = rows.where("price_eur > 0").select(
            "rooms", sector_of(F.col("location")).alias("sector"), district.alias("district"), cells.alias("cell"),
            *[F.col(c).alias(f"{c}_{name}") for c in ("url", "price_eur", "area_sqm")],
        )
        return typed.where("district != ''")

    cell = F.floor("area_sqm")
    left = side(a, "a", F.explode(F.array(cell - 1, cell, cell + 1)))
    gap = F.col("price_eur_b") - F.col("price_eur_a")
    near = (F.abs(F.col("area_sqm_a") - F.col("area_sqm_b")) < 1) & (F.abs(gap) * 20 <= F.least("price_eur_a", "price_eur_b"))
    return left.join(side(b, "b", cell), ["rooms", "sector", "district", "cell"]).where(near).select(
        "url_a", "url_b", "price_eur_a", "price_eur_b", gap.cast("decimal(14,2)").alias("price_gap_eur")
    )


def combined_market(a: DataFrame, b: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both sites' offers in one table, a flat that both offer once at its lower price.

    ``a`` and ``b`` hold a typed row per url, and ``pairs`` is what ``cross_site_matches``
    finds between them. The pair with the smallest price gap merges first. A pair that is
    the closest one for both its offers can merge at once, whatever else does, so each
    round merges all of these and drops the pairs that share an offer with them.
    """
    open_pairs = store_rows(pairs.select(F.abs("price_gap_eur").alias("gap"), "url_a", "url_b"))
    merged = []
    while not open_pairs.isEmpty():
        order = F.struct("gap", "url_a", "url_b")
        first_a = open_pairs.groupBy("url_a").agg(F.min(order).alias("first"))
        first_b = open_pairs.groupBy("url_b").agg(F.min(order).alias("first"))
        chosen = store_rows(first_a.join(first_b, "first").select("url_a", "url_b"))
        merged.append(chosen)
        rest = open_pairs.join(chosen, "url_a", "left_anti").join(chosen, "url_b", "left_anti")
        open_pairs = store_rows(rest)
    both = reduce(DataFrame.union, merged) if merged else pairs.select("url_a", "url_b").limit(0)
    values = ["price_eur", "area_sqm", "rooms", "location"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        known = rows.withColumn("location", R.normalize_missing(F.col("location")))
        return known.select(F.col("url").alias(f"url_{name}"), F.struct(*values).alias(name))

    left = side(a, "a").join(both, "url_a", "left")
    rows = left.join(side(b, "b"), "url_b", "full")
    shown = F.coalesce("a", "b")
    price = F.least("a.price_eur", "b.price_eur")  # the one there is, if the other is NULL
    return rows.select("url_a", "url_b", price.alias("price_eur"), *[shown[c].alias(c) for c in values[1:]])
