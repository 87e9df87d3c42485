"""Market views over the clean (Silver) listing table.

All of them are grouped aggregations or joins. Two need more than one
shuffle: exact quartiles (a global sort that ranks rows without putting a
group in one task) and near-duplicate titles (prefix filtering, which finds
every similar pair without comparing all pairs of a block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_lake.operators.silver import SILVER_TABLE_SQL
from listing_lake.operators.sightings import price_per_sqm
from listing_lake.session import cut_lineage


def price_per_sqm_by_location(silver: DataFrame) -> DataFrame:
    """Per exact location (NULL is a group): listings, priced listings, mean price per m²."""
    pps = price_per_sqm(F.col("price_eur"), F.col("area_sqm"))
    out = silver.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(pps).alias("n_priced"),
        F.avg(pps).alias("avg_price_per_sqm"),
    )
    return out.select(
        "location", F.col("n_listings").cast("long"), F.col("n_priced").cast("long"),
        F.col("avg_price_per_sqm").cast("double"),
    )


SECTOR = r"(?i)sector(?:ul)? ?([0-9]+)"


def sector_of(location: F.Column) -> F.Column:
    """City sector number from an address ('Sectorul 3', 'sector3'), NULL if none."""
    return F.nullif(F.regexp_extract(location, SECTOR, 1), F.lit("")).try_cast("int")


def supply_by_sector_rooms(silver: DataFrame) -> DataFrame:
    """Per (sector, rooms): listings and mean price and area."""
    out = silver.groupBy(sector_of(F.col("location")).alias("sector"), "rooms").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg(F.col("price_eur").cast("double")).alias("avg_price_eur"),
        F.avg(F.col("area_sqm").cast("double")).alias("avg_area_sqm"),
    )
    return out.select("sector", "rooms", F.col("n_listings").cast("long"), "avg_price_eur", "avg_area_sqm")


def exact_quantiles(rows: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between 0-based ranks at p*(n-1).

    Rows are sorted globally by (group, value); Spark range-partitions that
    sort, so a huge group is spread over many tasks. Each row's rank inside
    its group is its index in the sorted partition plus the rows of the group
    in earlier partitions, which come from a small (partition, group) count
    table. Only the rows at the wanted ranks are kept. Output: the group and
    one DOUBLE column ``q<i>`` per probability.
    """
    data = rows.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    ordered = data.orderBy("g", "v").select(
        "g", "v",
        F.spark_partition_id().alias("pid"),
        F.monotonically_increasing_id().alias("mid"),
    )
    # monotonically_increasing_id = (partition << 33) + index within partition. The ranks hold
    # only for one and the same sort, so its rows are kept for all branches below.
    ordered = cut_lineage(ordered.withColumn("idx", F.col("mid") - F.shiftleft(F.col("pid").cast("long"), 33)))
    blocks = ordered.groupBy("pid", "g").agg(F.count(F.lit(1)).alias("n"), F.min("idx").alias("first_idx"))
    w = Window.partitionBy("g").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "pid", "g", "first_idx",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("g")).alias("n_group"),
    )
    ranked = ordered.join(blocks, ["pid", "g"]).select(
        "g", "v", "n_group", (F.col("offset") + F.col("idx") - F.col("first_idx")).alias("rank")
    )
    wanted_rows = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n_group") - 1)
        wanted_rows.append(F.struct(F.lit(i).alias("i"), F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"),
                                    (pos - F.floor(pos)).alias("frac")))
    group_sizes = blocks.select("g", "n_group").distinct()
    wanted = group_sizes.select("g", F.explode(F.array(*wanted_rows)).alias("w")).select("g", "w.*")
    at_rank = ranked.select("g", "rank", "v")
    lo = wanted.join(at_rank.withColumnRenamed("rank", "lo").withColumnRenamed("v", "v_lo"), ["g", "lo"])
    both = lo.join(at_rank.withColumnRenamed("rank", "hi").withColumnRenamed("v", "v_hi"), ["g", "hi"])
    q = both.select("g", "i", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q"))
    pivoted = q.groupBy("g").agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return pivoted.withColumnRenamed("g", group)


def price_outliers(silver: DataFrame, fence: float = 1.5) -> DataFrame:
    """Listings whose price per m² lies beyond the Tukey fences of their room count."""
    rows = silver.where(
        (F.col("price_eur") > 0) & (F.col("area_sqm") > 0) & F.col("rooms").isNotNull()
    ).select("listing_id", "rooms", price_per_sqm(F.col("price_eur"), F.col("area_sqm")).alias("price_per_sqm"))
    quartiles = exact_quantiles(rows, "rooms", "price_per_sqm", [0.25, 0.75]).select(
        "rooms", F.col("q0").alias("q1"), F.col("q1").alias("q3")
    )
    joined = rows.join(quartiles, "rooms")
    iqr = F.col("q3") - F.col("q1")
    side = (
        F.when(F.col("price_per_sqm") < F.col("q1") - fence * iqr, F.lit("low"))
        .when(F.col("price_per_sqm") > F.col("q3") + fence * iqr, F.lit("high"))
    )
    return joined.select("listing_id", "rooms", "price_per_sqm", "q1", "q3", side.alias("side")).where(
        F.col("side").isNotNull()
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per rooms (NULL a group): exact count and sketch-based quartiles of price_eur.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1/accuracy of the group size.
    """
    priced = silver.where(F.col("price_eur").isNotNull())
    out = priced.groupBy("rooms").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile_approx(F.col("price_eur").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select(
        "rooms", F.col("n_listings").cast("long"),
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


REPOST_KEY = ["price_eur", "area_sqm", "rooms", "location"]


def repost_candidates(silver: DataFrame) -> DataFrame:
    """Attribute tuples (price, area, rooms, location) shared by two or more urls."""
    rows = silver.where(F.greatest(*[F.col(c).isNull() for c in REPOST_KEY]) == F.lit(False))
    out = rows.groupBy(*REPOST_KEY).agg(F.array_sort(F.collect_set("url")).alias("urls"))
    return out.where(F.size("urls") >= 2).select(*REPOST_KEY, F.size("urls").cast("long").alias("n_urls"), "urls")


def active_listings(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver rows whose url's latest detail response is not 410 (no response: kept)."""
    last = latest.select(
        F.col("url").alias("_url"), F.col("status").alias("last_status"), "last_fetched_at"
    )
    joined = silver.join(last, silver["url"] == last["_url"], "left")
    kept = joined.where(F.col("last_status").isNull() | (F.col("last_status") != 410))
    return kept.select(*silver.columns, "last_status", "last_fetched_at")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over ``listing_snapshot`` stating what the exact market
# views return (through the Silver statement), used by the tests.

PRICE_PER_SQM_BY_LOCATION_SQL = f"""
SELECT location, count(*) AS n_listings,
  count(*) FILTER (WHERE price_eur > 0 AND area_sqm > 0) AS n_priced,
  avg(CAST(price_eur AS DOUBLE) / CAST(area_sqm AS DOUBLE)) FILTER (WHERE price_eur > 0 AND area_sqm > 0)
    AS avg_price_per_sqm
FROM ({SILVER_TABLE_SQL}) GROUP BY location
"""

SUPPLY_BY_SECTOR_ROOMS_SQL = f"""
SELECT TRY_CAST(nullif(regexp_extract(location, '(?i)sector(?:ul)? ?([0-9]+)', 1), '') AS INTEGER) AS sector,
  rooms, count(*) AS n_listings, avg(CAST(price_eur AS DOUBLE)) AS avg_price_eur,
  avg(CAST(area_sqm AS DOUBLE)) AS avg_area_sqm
FROM ({SILVER_TABLE_SQL}) GROUP BY ALL
"""

REPOST_CANDIDATES_SQL = f"""
SELECT price_eur, area_sqm, rooms, location, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls
FROM ({SILVER_TABLE_SQL})
WHERE price_eur IS NOT NULL AND area_sqm IS NOT NULL AND rooms IS NOT NULL AND location IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT url) >= 2
"""

PRICE_OUTLIERS_SQL = f"""
WITH rows AS (
  SELECT listing_id, rooms, CAST(price_eur AS DOUBLE) / CAST(area_sqm AS DOUBLE) AS price_per_sqm
  FROM ({SILVER_TABLE_SQL}) WHERE price_eur > 0 AND area_sqm > 0 AND rooms IS NOT NULL
),
q AS (
  SELECT rooms, quantile_cont(price_per_sqm, 0.25) AS q1, quantile_cont(price_per_sqm, 0.75) AS q3
  FROM rows GROUP BY rooms
)
SELECT listing_id, rooms, price_per_sqm, q1, q3,
  CASE WHEN price_per_sqm < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM rows JOIN q USING (rooms)
WHERE price_per_sqm < q1 - 1.5 * (q3 - q1) OR price_per_sqm > q3 + 1.5 * (q3 - q1)
"""
