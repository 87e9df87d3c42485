"""The Silver layer: typed, deduplicated and quality-filtered listings.

Input is a Bronze table (nine text columns). Missing markers become NULL,
each url keeps one row, the price, area and room texts are parsed into
numbers with a strict grammar, and rows that fail a quality rule are split
off with the first reason that applies. Everything is a native expression;
the only shuffle is the one on ``url`` for the deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.functions import text_rules as R
from listing_lake.functions.json_rules import is_ok, ld_json_script, listing_values
from listing_lake.operators.bronze import normalize_missing
from listing_lake.operators.repair import only_responses
from listing_lake.schemas import RECORD_COLUMNS, SILVER_COLUMNS
from listing_lake.session import cut_lineage

NO_KEY = "no_key"
BAD_PRICE = "bad_price"
NULL_HEAVY = "null_heavy"
CLEAN = "clean"
REASONS = [NO_KEY, BAD_PRICE, NULL_HEAVY]
NULL_HEAVY_THRESHOLD = 3


def latest_by_scraped_at(rows: DataFrame) -> DataFrame:
    """One row per non-NULL url: the greatest scraped_at text wins, whole.

    A grouped ``max`` over a struct led by scraped_at is combined map-side, so
    a url with very many rows never lands whole in one task.
    """
    others = [c for c in rows.columns if c != "url"]
    winners = rows.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.max(F.struct(F.col("scraped_at").alias("_k"), *[F.col(c) for c in others])).alias("w")
    )
    return winners.select(*[F.col("url") if c == "url" else F.col(f"w.{c}").alias(c) for c in rows.columns])


def typed(rows: DataFrame) -> DataFrame:
    """Bronze text columns next to their typed Silver values (t_* columns)."""
    return rows.select(
        *RECORD_COLUMNS,
        R.price_eur(F.col("price")).alias("t_price_eur"),
        R.area_sqm(F.col("area")).alias("t_area_sqm"),
        R.rooms_number(F.col("rooms")).alias("t_rooms"),
    )


def reject_reason(threshold: int = NULL_HEAVY_THRESHOLD) -> Column:
    """First quality rule a typed row fails, NULL for a clean row."""
    nulls = sum(
        F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0))
        for c in ["title", "t_price_eur", "t_area_sqm", "t_rooms", "location"]
    )
    bad_price = F.col("price").isNotNull() & (F.col("t_price_eur").isNull() | (F.col("t_price_eur") <= 0))
    return (
        F.when(F.col("url").isNull(), F.lit(NO_KEY))
        .when(bad_price, F.lit(BAD_PRICE))
        .when(nulls >= threshold, F.lit(NULL_HEAVY))
    )


def one_per_url(bronze: DataFrame) -> DataFrame:
    """The typed row of each url, and every row without one."""
    rows = normalize_missing(bronze.select(*RECORD_COLUMNS))
    return typed(rows.where(F.col("url").isNull()).unionByName(latest_by_scraped_at(rows)))


def judged(bronze: DataFrame, threshold: int = NULL_HEAVY_THRESHOLD) -> DataFrame:
    """Every input row once, typed, with its reject_reason (NULL when clean).

    Keyless rows are kept with reason no_key; keyed rows are deduplicated first.
    """
    return one_per_url(bronze).withColumn("reject_reason", reject_reason(threshold))


def lacks_price() -> Column:
    return F.col("t_price_eur").isNull() | (F.col("t_price_eur") <= 0)


def detail_values(rows: DataFrame, detail: DataFrame) -> DataFrame:
    """(url, detail_price, detail_area) from the latest successful detail page of each url that lacks a value.

    Which page that is shows without its body, and only those pages are parsed.
    """
    urls = rows.where("url IS NOT NULL").where(lacks_price() | F.col("t_area_sqm").isNull()).select("url")
    ok = detail.where(is_ok(F.col("status")))
    last = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    wanted = cut_lineage(last.join(urls, "url", "left_semi"))
    price, area = listing_values(ld_json_script(F.col("html")))
    found = only_responses(ok, wanted).select("url", "fetched_at", price.alias("detail_price"), area.alias("detail_area"))
    found = found.where("detail_price IS NOT NULL OR detail_area IS NOT NULL")
    return found.join(wanted, ["url", "fetched_at"], "left_semi").dropDuplicates(["url"]).drop("fetched_at")


def judged_with_details(bronze: DataFrame, detail: DataFrame, threshold: int = NULL_HEAVY_THRESHOLD) -> DataFrame:
    """``judged`` after missing or unusable prices and missing areas were taken from detail pages.

    ``price_filled`` and ``area_filled`` tell which were.
    """
    rows = cut_lineage(one_per_url(bronze))
    known = rows.join(detail_values(rows, detail), "url", "left")
    filled = known.withColumns({
        "price_filled": lacks_price() & F.col("detail_price").isNotNull(),
        "area_filled": F.col("t_area_sqm").isNull() & F.col("detail_area").isNotNull(),
    })
    completed = filled.withColumns({
        "t_price_eur": F.when(F.col("price_filled"), F.col("detail_price")).otherwise(F.col("t_price_eur")),
        "t_area_sqm": F.coalesce("t_area_sqm", "detail_area"),
    })
    return completed.drop("detail_price", "detail_area").withColumn("reject_reason", reject_reason(threshold))


def silver_rows(judged_rows: DataFrame, *further: str) -> DataFrame:
    """Clean rows in the Silver schema, and ``further`` columns."""
    return judged_rows.where(F.col("reject_reason").isNull()).select(
        F.md5("url").alias("listing_id"),
        R.read_utc(F.col("scraped_at")).alias("scraped_at"),
        "source",
        "title",
        F.col("t_price_eur").alias("price_eur"),
        F.col("t_area_sqm").alias("area_sqm"),
        F.col("t_rooms").alias("rooms"),
        "location",
        "url",
        *further,
    )


def reject_rows(judged_rows: DataFrame) -> DataFrame:
    """Refused rows: the nine normalised texts and the reason."""
    return judged_rows.where(F.col("reject_reason").isNotNull()).select(*RECORD_COLUMNS, "reject_reason")


def silver_table(bronze: DataFrame, threshold: int = NULL_HEAVY_THRESHOLD) -> DataFrame:
    """Typed, one row per url, quality-filtered listings."""
    return silver_rows(judged(bronze, threshold)).select(*SILVER_COLUMNS)


def silver_rejects(bronze: DataFrame, threshold: int = NULL_HEAVY_THRESHOLD) -> DataFrame:
    return reject_rows(judged(bronze, threshold))


def reject_summary(bronze: DataFrame, threshold: int = NULL_HEAVY_THRESHOLD) -> DataFrame:
    """Rows per reason and 'clean', all four always present, with their share."""
    reason = F.coalesce(F.col("reject_reason"), F.lit(CLEAN))
    counts = judged(bronze, threshold).agg(
        *[F.count_if(reason == r).alias(r) for r in REASONS + [CLEAN]]
    )
    total = sum(F.col(r) for r in REASONS + [CLEAN])

    def share(r):
        return F.when(total > 0, F.col(r) / total).cast("double")

    rows = F.array(
        *[
            F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("n_rows"), share(r).alias("share"))
            for r in REASONS + [CLEAN]
        ]
    )
    return counts.select(F.explode(rows).alias("s")).select("s.reason", "s.n_rows", "s.share")


def unparsed_values(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL price and area texts the grammar rejects, with row counts."""
    rows = normalize_missing(bronze.select("price", "area"))
    cells = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("price").alias("column_name"), F.col("price").alias("raw_text"),
                         R.price_eur(F.col("price")).isNull().alias("bad")),
                F.struct(F.lit("area").alias("column_name"), F.col("area").alias("raw_text"),
                         R.area_sqm(F.col("area")).isNull().alias("bad")),
            )
        ).alias("c")
    ).select("c.*")
    bad = cells.where(F.col("raw_text").isNotNull() & F.col("bad"))
    return bad.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the table ``listing_snapshot`` that state what the
# Silver queries return, used by the tests as an independent second answer.


def _sql_normalised(table: str) -> str:
    cols = ", ".join(f"CASE WHEN {c} IN ('N/A', '') THEN NULL ELSE {c} END AS {c}" for c in RECORD_COLUMNS)
    return f"SELECT {cols} FROM {table}"


def _sql_amount(col: str, unit: str) -> str:
    text = f"replace(replace({col}, chr(160), ' '), chr(8239), ' ')"
    pattern = f"'^([0-9]{{1,3}}(?:[ .][0-9]{{3}})+|[0-9]+)(?:[,.]([0-9]{{1,2}}))? ?{unit}$'"
    whole = f"regexp_replace(regexp_extract({text}, {pattern}, 1), '[ .]', '', 'g')"
    frac = f"regexp_extract({text}, {pattern}, 2)"
    number = f"{whole} || CASE WHEN {frac} <> '' THEN '.' || {frac} ELSE '' END"
    return f"CASE WHEN regexp_matches({text}, {pattern}) THEN TRY_CAST({number} AS DECIMAL(14,2)) END"


_SQL_ROOMS = (
    "CASE WHEN rooms = '1 camera' THEN 1 WHEN regexp_matches(rooms, '^[0-9]+ camere$') "
    "THEN TRY_CAST(regexp_extract(rooms, '^([0-9]+) camere$', 1) AS INTEGER) END"
)

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMNS if c not in ("url", "scraped_at"))

# Every input row once, typed, with the first reason that applies (NULL: clean).
JUDGED_SQL = f"""
WITH norm AS ({_sql_normalised("listing_snapshot")}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC NULLS LAST, {_TIE_ORDER}) AS rn
  FROM norm WHERE url IS NOT NULL
),
kept AS (
  SELECT {", ".join(RECORD_COLUMNS)} FROM ranked WHERE rn = 1
  UNION ALL
  SELECT {", ".join(RECORD_COLUMNS)} FROM norm WHERE url IS NULL
),
typed AS (
  SELECT *, {_sql_amount("price", "€")} AS t_price_eur, {_sql_amount("area", "m²")} AS t_area_sqm,
         {_SQL_ROOMS} AS t_rooms
  FROM kept
)
SELECT *,
  CASE
    WHEN url IS NULL THEN 'no_key'
    WHEN price IS NOT NULL AND (t_price_eur IS NULL OR t_price_eur <= 0) THEN 'bad_price'
    WHEN (title IS NULL)::INT + (t_price_eur IS NULL)::INT + (t_area_sqm IS NULL)::INT
         + (t_rooms IS NULL)::INT + (location IS NULL)::INT >= {NULL_HEAVY_THRESHOLD} THEN 'null_heavy'
  END AS reject_reason
FROM typed
"""

SILVER_TABLE_SQL = f"""
SELECT md5(url) AS listing_id, TRY_CAST(scraped_at AS TIMESTAMP) AS scraped_at, source, title,
       t_price_eur AS price_eur, t_area_sqm AS area_sqm, t_rooms AS rooms, location, url
FROM ({JUDGED_SQL}) WHERE reject_reason IS NULL
"""

SILVER_REJECTS_SQL = f"""
SELECT {", ".join(RECORD_COLUMNS)}, reject_reason FROM ({JUDGED_SQL}) WHERE reject_reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
WITH counts AS (
  SELECT r.reason, count(j.reason) AS n_rows
  FROM (VALUES ('no_key'), ('bad_price'), ('null_heavy'), ('clean')) AS r(reason)
  LEFT JOIN (SELECT coalesce(reject_reason, 'clean') AS reason FROM ({JUDGED_SQL})) AS j USING (reason)
  GROUP BY r.reason
)
SELECT reason, n_rows, CASE WHEN sum(n_rows) OVER () > 0 THEN n_rows / sum(n_rows) OVER () END AS share
FROM counts
"""

UNPARSED_VALUES_SQL = f"""
WITH norm AS ({_sql_normalised("listing_snapshot")})
SELECT 'price' AS column_name, price AS raw_text, count(*) AS n_rows FROM norm
WHERE price IS NOT NULL AND {_sql_amount("price", "€")} IS NULL GROUP BY price
UNION ALL
SELECT 'area', area, count(*) FROM norm
WHERE area IS NOT NULL AND {_sql_amount("area", "m²")} IS NULL GROUP BY area
"""
