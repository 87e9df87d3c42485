"""The stored (Bronze) listing table: missing values, keep-last upsert, rejects, load counts.

The stored table holds the nine text columns of a listing record plus an
``arrival`` struct (run_id, crawl_id, page_no, card_pos) of the card that
produced the row. Rows imported from an older table have no arrival; among
them the greatest ``scraped_at`` text wins. A row with an arrival always beats
one without, and among rows with an arrival the greatest arrival wins, so a late
older crawl never overrides a newer one.

Keep-last is a grouped ``max`` over a struct whose leading fields are the
ordering key: Spark combines it map-side before the shuffle on ``url``, so a
url repeated in many crawls (promoted listings) sends at most one row per map
task, never all its sightings to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.functions.text_rules import normalize_missing as normalize_value
from listing_lake.schemas import ARRIVAL, ARRIVAL_COLUMNS, RECORD_COLUMNS

NO_KEY = "no_key"


def normalize_missing(records: DataFrame) -> DataFrame:
    """'N/A' and '' become NULL in the nine record columns; other columns are kept."""
    return records.select(
        *[normalize_value(F.col(c)).alias(c) if c in RECORD_COLUMNS else F.col(c) for c in records.columns]
    )


def batch_rows(ingested: DataFrame) -> DataFrame:
    """Ingest rows as stored rows: normalised nine columns plus their arrival."""
    rows = ingested.select(
        *RECORD_COLUMNS, F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS]).cast(ARRIVAL).alias("arrival")
    )
    return normalize_missing(rows)


def stored_rows(table: DataFrame) -> DataFrame:
    """A stored or imported table as stored rows: normalised, with its arrival (NULL if none)."""
    arrival = F.col("arrival") if "arrival" in table.columns else F.lit(None).cast(ARRIVAL)
    return normalize_missing(table.select(*RECORD_COLUMNS, arrival.cast(ARRIVAL).alias("arrival")))


def keep_last(rows: DataFrame) -> DataFrame:
    """One row per non-NULL url: the greatest (has arrival, arrival, scraped_at) wins whole."""
    ordering = F.struct(
        F.col("arrival").isNotNull().alias("has_arrival"),
        F.col("arrival").alias("arrival"),
        F.col("scraped_at").alias("scraped_at"),
    )
    keyed = rows.where(F.col("url").isNotNull())
    payload = [c for c in RECORD_COLUMNS if c != "url"] + ["arrival"]
    winners = keyed.groupBy("url").agg(
        F.max(F.struct(ordering.alias("k"), *[F.col(c) for c in payload])).alias("w")
    )
    return winners.select(*[F.col(f"w.{c}").alias(c) if c != "url" else F.col("url") for c in RECORD_COLUMNS + ["arrival"]])


def keyless(rows: DataFrame, origin: str) -> DataFrame:
    """Rows an upsert refuses: NULL url after normalisation, with origin and reason."""
    return rows.where(F.col("url").isNull()).select(
        *RECORD_COLUMNS, F.lit(origin).alias("origin"), F.lit(NO_KEY).alias("reject_reason")
    )


def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold normalised batch rows into normalised stored rows; one row per url.

    Both inputs are stored rows (``stored_rows`` / ``batch_rows``); the result keeps
    the ``arrival`` column so a later fold still orders rows correctly.
    """
    return keep_last(stored.unionByName(batch))


def upsert_rejects(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Every keyless row of either side, repeats kept."""
    return keyless(batch, "batch").unionByName(keyless(stored, "stored"))


def load_stats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: batch_rows, rejected, added, updated, total for an upsert.

    added/updated count distinct batch urls absent from/present in the stored
    urls (new keys, not a difference of sizes); total is the rows of the result.
    """
    tagged = stored.select("url", F.lit(0).alias("b"), F.lit(1).alias("s")).unionByName(
        batch.select("url", F.lit(1).alias("b"), F.lit(0).alias("s"))
    )
    per_url = tagged.groupBy("url").agg(F.sum("b").alias("nb"), F.sum("s").alias("ns"))
    keyed = F.col("url").isNotNull()
    return per_url.agg(
        F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("batch_rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("nb") + F.col("ns"))), F.lit(0)).cast("long").alias("rejected"),
        F.count_if(keyed & (F.col("nb") > 0) & (F.col("ns") == 0)).cast("long").alias("added"),
        F.count_if(keyed & (F.col("nb") > 0) & (F.col("ns") > 0)).cast("long").alias("updated"),
        F.count_if(keyed).cast("long").alias("total"),
    )


def records_only(table: DataFrame) -> DataFrame:
    """The nine record columns in table order (drops arrival and helpers)."""
    return table.select(*RECORD_COLUMNS)


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per url of ``after``: 'new', 'changed' (with the differing columns) or 'unchanged'.

    before  one row per url (e.g. keep_last over the stored rows)
    after   the upsert result
    """
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in RECORD_COLUMNS])
    joined = after.select(*RECORD_COLUMNS).join(b, F.col("url") == F.col("b_url"), "left")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in RECORD_COLUMNS])
    )
    change = (
        F.when(F.col("b_url").isNull(), F.lit("new"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "url",
        change.alias("change"),
        F.when(F.col("b_url").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("changed_columns"),
    )


def duplicate_urls(stored: DataFrame) -> DataFrame:
    """Urls held by two or more stored rows: row count, distinct rows, disagreeing columns.

    A column disagrees when its values differ NULL-safely: min and max differ,
    or some but not all of the url's rows hold NULL. Only the whole-row count
    needs a distinct aggregate.
    """
    others = [c for c in RECORD_COLUMNS if c != "url"]
    keyed = stored.where(F.col("url").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*others)).alias("n_distinct")]
    for c in others:
        aggs += [
            F.min(c).alias(f"lo_{c}"),
            F.max(c).alias(f"hi_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"n_{c}"),
        ]
    per_url = keyed.groupBy("url").agg(*aggs).where(F.col("n_rows") >= 2)

    def differs(c):
        nulls = F.col(f"n_{c}")
        return (F.col(f"lo_{c}") != F.col(f"hi_{c}")) | ((nulls > 0) & (nulls < F.col("n_rows")))

    return per_url.select(
        "url",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others])).alias("differing_columns"),
    )


def quality_report(table: DataFrame) -> DataFrame:
    """One row per record column: NULLs, 'N/A', '' and distinct other values.

    The table is unpivoted to (column_name, value) and counted per value first,
    which Spark combines map-side; the per-column figures sum those counts.
    """
    cells = table.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RECORD_COLUMNS])).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(v == "N/A", F.col("n"))), F.lit(0)).alias("n_na"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).alias("n_empty"),
        F.count_if(v.isNotNull() & ~v.isin("N/A", "")).alias("n_distinct"),
    )
    return out.select(
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_na").cast("long").alias("n_na"),
        F.col("n_empty").cast("long").alias("n_empty"),
        (F.col("n_null") + F.col("n_na") + F.col("n_empty")).cast("long").alias("n_missing"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the table ``listing_snapshot`` stating what the
# queries above return, used by the tests as an independent second answer.

NORMALIZE_MISSING_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('N/A', '') THEN NULL ELSE {c} END AS {c}" for c in RECORD_COLUMNS
) + " FROM listing_snapshot"

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(*) FILTER (WHERE {c} = 'N/A') AS n_na, count(*) FILTER (WHERE {c} = '') AS n_empty, "
    f"count(*) - count({c}) + count(*) FILTER (WHERE {c} IN ('N/A', '')) AS n_missing, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ('N/A', '')) AS n_distinct FROM listing_snapshot"
    for c in RECORD_COLUMNS
)

_OTHERS = [c for c in RECORD_COLUMNS if c != "url"]

DUPLICATE_URLS_SQL = f"""
WITH norm AS ({NORMALIZE_MISSING_SQL}),
dist AS (SELECT url, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM norm) WHERE url IS NOT NULL GROUP BY url)
SELECT url, count(*) AS n_rows, any_value(dist.n_distinct) AS n_distinct,
  list_filter([{", ".join(
      f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
      for c in _OTHERS)}], lambda x: x IS NOT NULL) AS differing_columns
FROM norm JOIN dist USING (url)
GROUP BY url HAVING count(*) >= 2
"""
