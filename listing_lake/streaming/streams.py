"""Structured Streaming jobs over folders of captured page files.

Captured pages arrive as Parquet files in a folder; each job reads the folder
with ``readStream`` (declared schema) and keeps a checkpoint, so a stopped job
resumes where it left off and a file is never processed twice. A micro-batch
takes files up to BATCH_BYTES, or as many as ``files_per_trigger`` says: each has
a fixed cost, so one per file would take minutes for many small files.

Two kinds of state are used:

* Spark's own state store, for running counts that need no page parsing
  (``dropDuplicates`` to count an exact repeat once, then a grouped count in
  update mode).
* Versioned tables in the shared folder, for jobs that run batch operators on
  each micro-batch (``foreachBatch``): the crawl cut-off needs whole crawls,
  and the Bronze table itself is the state of an incremental ingest. Every
  version records the micro-batch id that produced it, so a micro-batch that
  is re-delivered after a failure is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listing_lake import schemas
from listing_lake.functions.json_rules import fetch_state
from listing_lake.operators import bronze, repair as rep, sightings as sig
from listing_lake.operators.pages import PAGE_KEY, parsed_pages
from listing_lake.operators.records import ingest
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.schemas import ARRIVAL_COLUMNS
from listing_lake.session import cut_lineage
from listing_lake.sources.files import BucketedTable, SnapshotStore, path_exists

#: Size of the files that one micro-batch takes.
BATCH_BYTES = 256 << 20


def _files(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None) -> DataFrame:
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def page_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    return _files(spark, folder, schemas.SEARCH_PAGES, files_per_trigger)


def detail_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    return _files(spark, folder, schemas.DETAIL_PAGES, files_per_trigger)


def _run(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _foreach_versioned(store: SnapshotStore, step):
    """foreachBatch function that writes ``step(batch, current)`` as a new version.

    A batch id not above the one stored with the latest version was already
    committed (the batch is being re-delivered) and is skipped.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        done = store.committed_batch()
        if done is not None and batch_id <= done:
            return
        result = step(batch, store.read(), batch_id)
        if result is not None:
            store.write(result, batch_id=batch_id)

    return run


# ---------------------------------------------------------------- ingest


def incremental_ingest(
    spark: SparkSession,
    pages_folder: str,
    root: str,
    stored: DataFrame | None = None,
    files_per_trigger: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Fold page files into the Bronze table under ``root``, one merge per micro-batch.

    A merge rewrites only the buckets of urls that the micro-batch touches.

    ``stored`` seeds the table on the first run (an imported older table).
    A crawl must not span two files, since the crawl cut-off needs all its
    pages. Arrival order decides every upsert, so a late older crawl never
    overrides a newer one. Keyless rows go to ``root/rejects/batch=<id>``.
    """
    table = BucketedTable(spark, f"{root}/bronze")
    if table.read() is None and stored is not None:
        table.merge(cut_lineage(bronze.stored_rows(stored)), bronze.upsert, batch_id=-1)

    def run(batch: DataFrame, batch_id: int) -> None:
        done = table.committed_batch()
        if done is not None and batch_id <= done:
            return  # delivered again after a failure
        staged = f"{root}/_staged/batch={batch_id}"
        bronze.batch_rows(ingest(parsed_pages(batch, profile), profile)).write.mode("overwrite").parquet(staged)
        rows = spark.read.parquet(staged)
        bronze.upsert_rejects(rows.limit(0), rows).write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        table.merge(rows.where("url IS NOT NULL"), bronze.upsert, batch_id)

    _run(page_stream(spark, pages_folder, files_per_trigger).writeStream.foreachBatch(run), f"{root}/_checkpoint")
    result = table.read()
    return result if result is not None else spark.createDataFrame([], schemas.BRONZE)


# ---------------------------------------------------------------- counters


def _merge_counts(store: SnapshotStore, keys: list[str]):
    """foreachBatch that replaces updated aggregate rows in the stored result."""

    def step(batch, current, batch_id):
        if current is None:
            return batch
        return current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)

    return _foreach_versioned(store, step)


def stream_page_health(spark: SparkSession, pages_folder: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running page counts and bytes per (run_id, fetch_state); exact repeats count once."""
    pages = page_stream(spark, pages_folder, files_per_trigger)
    distinct = pages.select(
        *PAGE_KEY,
        fetch_state(F.col("status")).alias("fetch_state"),
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("n_bytes"),
    ).dropDuplicates(PAGE_KEY)
    counts = distinct.groupBy("run_id", "fetch_state").agg(
        F.count(F.lit(1)).cast("long").alias("n_pages"), F.sum("n_bytes").cast("long").alias("n_bytes")
    )
    store = SnapshotStore(spark, f"{root}/page_health")
    _run(counts.writeStream.outputMode("update").foreachBatch(_merge_counts(store, ["run_id", "fetch_state"])),
         f"{root}/_checkpoint_page_health")
    return store.read()


def stream_detail_outcomes(spark: SparkSession, detail_folder: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of distinct responses and distinct urls per outcome.

    A response gives two rows: one that is distinct by (url, fetched_at) and one that
    is distinct by (url, outcome). So one stream reads and classifies each page once.
    """
    classified = rep.classify(rep.detail_rooms(rep.only_ok_bodies(detail_stream(spark, detail_folder, files_per_trigger))))
    response = F.struct("fetched_at", F.lit(None).cast("string").alias("url_outcome"))
    url = F.struct(F.lit(None).cast("timestamp").alias("fetched_at"), F.col("outcome").alias("url_outcome"))
    counted = classified.select("outcome", "url", F.inline(F.array(response, url))).dropDuplicates(["url", "fetched_at", "url_outcome"])
    counts = counted.groupBy("outcome").agg(
        F.count_if(F.col("url_outcome").isNull()).alias("n_responses"), F.count("url_outcome").alias("n_urls")
    )
    store = SnapshotStore(spark, f"{root}/outcomes")
    _run(counts.writeStream.outputMode("update").foreachBatch(_merge_counts(store, ["outcome"])), f"{root}/_checkpoint_outcomes")
    out = store.read()
    return out if out is not None else spark.createDataFrame([], "outcome string, n_responses bigint, n_urls bigint")


HOURS = "hour_start timestamp, fetch_state string, n_pages bigint, n_late bigint"


def stream_capture_hours(
    spark: SparkSession, pages_folder: str, root: str, files_per_trigger: int = 1, delay: str = "2 hours"
) -> DataFrame:
    """Pages per hour of capture and fetch state, with those that came after their hour was closed counted apart.

    An hour closes once a page fetched ``delay`` after its end has arrived. Each micro-batch
    is judged by what came before it. Its state is one time and the counts of the hours
    still open. Closed hours are written once to ``root/closed`` and late pages to
    ``root/late``; neither is read again by the stream. A crawl must come whole in one
    micro-batch, since repeats of a page are removed within it.
    """
    store = SnapshotStore(spark, f"{root}/open")

    def step(batch, current, batch_id):
        hour = F.date_trunc("hour", "fetched_at")
        pages = batch.select(*PAGE_KEY, "fetched_at", hour.alias("hour_start"), fetch_state(F.col("status")).alias("fetch_state"))
        pages = cut_lineage(pages.dropDuplicates(PAGE_KEY))
        closes = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        newest = current.agg(F.max("newest")).first()[0] if current is not None else None
        is_late = F.lit(False) if newest is None else closes <= F.lit(newest) - F.expr(f"INTERVAL {delay}")
        pages.where(is_late).write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        counts = pages.where(~is_late).groupBy("hour_start", "fetch_state").agg(
            F.count("*").alias("n_pages"), F.max("fetched_at").alias("newest")
        )
        if current is not None:
            counts = counts.unionByName(current)
        counts = cut_lineage(counts.groupBy("hour_start", "fetch_state").agg(F.sum("n_pages").alias("n_pages"), F.max("newest").alias("newest")))
        newest = max(filter(None, [newest, pages.agg(F.max("fetched_at")).first()[0]]), default=None)
        closed = closes <= F.lit(newest) - F.expr(f"INTERVAL {delay}")
        counts.where(closed & F.col("n_pages").isNotNull()).drop("newest").write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
        # A row without an hour keeps the time when no hour is open.
        mark = spark.createDataFrame([(newest,)], "newest timestamp")
        return counts.where(~closed).unionByName(mark, allowMissingColumns=True)

    _run(page_stream(spark, pages_folder, files_per_trigger).writeStream.foreachBatch(_foreach_versioned(store, step)), f"{root}/_checkpoint")
    still_open = store.read()
    if still_open is None:
        return spark.createDataFrame([], HOURS)
    on_time = still_open.where("hour_start IS NOT NULL").drop("newest").unionByName(spark.read.parquet(f"{root}/closed").drop("batch"))
    late = spark.read.parquet(f"{root}/late").groupBy("hour_start", "fetch_state").agg(F.count("*").alias("n_late"))
    return on_time.join(late, ["hour_start", "fetch_state"], "full").select(
        "hour_start", "fetch_state", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_pages", "n_late")]
    )


# ---------------------------------------------------------------- sightings


def _sighting_step(root: str, profile: SiteProfile, merge):
    """foreachBatch step: ingest the batch's crawls, then merge its sightings into the result."""

    def step(batch, current, batch_id):
        s = sig.sightings(ingest(parsed_pages(batch, profile), profile))
        staged = f"{root}/_staged/batch={batch_id}"
        s.write.mode("overwrite").parquet(staged)
        return merge(batch.sparkSession.read.parquet(staged), current, batch_id)

    return step


def stream_new_listings(
    spark: SparkSession, pages_folder: str, root: str, stored: DataFrame, files_per_trigger: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """First sighting of every url the stored table never held, kept current as crawls stream in."""
    known = bronze.normalize_missing(stored.select("url")).where(F.col("url").isNotNull()).distinct()

    def merge(s, current, batch_id):
        texts = [F.coalesce(c, F.lit("N/A")) for c in ("title", "raw_price")]
        fresh = s.select("url", *ARRIVAL_COLUMNS, texts[0].alias("title"), texts[1].alias("price"))
        fresh = fresh.join(known, "url", "left_anti")
        # title and price are the texts ingest gives, where a missing one is 'N/A'.
        if current is not None:
            fresh = fresh.unionByName(current.join(fresh.select("url").distinct(), "url", "left_semi"))
        best = fresh.groupBy("url").agg(
            F.min(F.struct(F.struct(*ARRIVAL_COLUMNS).alias("a"), "title", "price")).alias("f")
        ).select("url", *[F.col(f"f.a.{c}").alias(c) for c in ARRIVAL_COLUMNS], "f.title", "f.price")
        if current is None:
            return best
        return current.join(best.select("url"), "url", "left_anti").unionByName(best)

    store = SnapshotStore(spark, f"{root}/new_listings")
    _run(page_stream(spark, pages_folder, files_per_trigger).writeStream.foreachBatch(
        _foreach_versioned(store, _sighting_step(root, profile, merge))), f"{root}/_checkpoint")
    out = store.read()
    return out if out is not None else spark.createDataFrame(
        [], "url string, run_id bigint, crawl_id bigint, page_no int, card_pos bigint, title string, price string")


def price_alerts(priced: DataFrame) -> DataFrame:
    """Sightings priced below the url's previous priced sighting in arrival order.

    Prices are compared inside each crawl first. The first sighting of a crawl is
    then compared with the last price of the url's crawl before, so the window over
    a url holds one row per crawl, however often a promoted listing is shown.
    """
    crawl, place = ["url", "run_id", "crawl_id"], ["page_no", "card_pos"]
    inside = Window.partitionBy(*crawl).orderBy(*place)
    ends = priced.groupBy(*crawl).agg(F.max(F.struct(*place, "price_eur")).alias("last"))
    before = F.lag("last.price_eur").over(Window.partitionBy("url").orderBy("run_id", "crawl_id"))
    with_prev = (
        priced.withColumn("prev_in_crawl", F.lag("price_eur").over(inside))
        .join(ends.select(*crawl, before.alias("prev_crawl")), crawl)
        .withColumn("prev_price_eur", F.coalesce("prev_in_crawl", "prev_crawl"))
    )
    return with_prev.where(F.col("price_eur") < F.col("prev_price_eur")).select(
        "url", *ARRIVAL_COLUMNS, "prev_price_eur", "price_eur"
    )


def stream_price_alerts(
    spark: SparkSession, pages_folder: str, root: str, files_per_trigger: int | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Price-drop alerts, kept equal to the batch answer as crawls stream in (late ones included).

    Priced sightings are appended to a ledger partitioned by batch id. For the
    urls a batch touches, their alerts are recomputed from the ledger and
    replace the old ones; other urls' alerts stay as they are.
    """
    ledger = f"{root}/priced_sightings"

    def merge(s, current, batch_id):
        priced = s.where(F.col("price_eur").isNotNull()).select("url", *ARRIVAL_COLUMNS, "price_eur")
        priced.write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")
        history = spark.read.parquet(ledger).where(F.col("batch") <= batch_id).drop("batch")
        touched = priced.select("url").distinct()
        fresh = price_alerts(history.join(touched, "url", "left_semi"))
        if current is None:
            return fresh
        return current.join(touched, "url", "left_anti").unionByName(fresh)

    store = SnapshotStore(spark, f"{root}/price_alerts")
    _run(page_stream(spark, pages_folder, files_per_trigger).writeStream.foreachBatch(
        _foreach_versioned(store, _sighting_step(root, profile, merge))), f"{root}/_checkpoint")
    out = store.read()
    return out if out is not None else spark.createDataFrame(
        [], "url string, run_id bigint, crawl_id bigint, page_no int, card_pos bigint, "
            "prev_price_eur decimal(14,2), price_eur decimal(14,2)")


# ---------------------------------------------------------------- repair


def incremental_repair(
    spark: SparkSession, detail_folder: str, root: str, stored: DataFrame, files_per_trigger: int | None = None
) -> DataFrame:
    """Repair ``stored`` from detail files as they stream in; one version per micro-batch.

    The candidates are fixed by ``stored``. Each batch's outcomes go to a
    ledger of classified responses; the current table is the repair of
    ``stored`` by the latest response per url over the whole ledger, so an
    older response arriving late never overrides a newer one, and a 410 seen
    after a fix still removes the row.
    """
    base = f"{root}/base"
    if not path_exists(spark, f"{base}/_SUCCESS"):
        stored.write.mode("overwrite").parquet(base)
    table = spark.read.parquet(base)
    ledger = f"{root}/outcomes"
    store = SnapshotStore(spark, f"{root}/repaired")

    def step(batch, current, batch_id):
        cands = rep.missing_rooms(table).select("url").distinct()
        outcomes = rep.classify(rep.detail_rooms(batch.join(cands, "url", "left_semi")))
        outcomes.write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")
        seen = spark.read.parquet(ledger).where(F.col("batch") <= batch_id).drop("batch")
        return rep.repair(table, seen.dropDuplicates(["url", "fetched_at"]))

    _run(detail_stream(spark, detail_folder, files_per_trigger).writeStream.foreachBatch(
        _foreach_versioned(store, step)), f"{root}/_checkpoint")
    out = store.read()
    return out if out is not None else table
