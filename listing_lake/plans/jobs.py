"""Whole-table jobs: ingest, load, upsert, repair, Silver, publish and the full refresh.

Each job reads its inputs, runs the operators, and writes every result it
owns (a new snapshot version, rejects, outcomes, exports) under a layout
root. Snapshots are never overwritten in place: a job reads version n and
writes version n+1. Job results are returned as DataFrames read back from
what was written, so callers see exactly the stored data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listing_lake.operators import archive, bronze, pages, records, repair as rep, silver as sil
from listing_lake.profile import DEFAULT_PROFILE, SiteProfile
from listing_lake.schemas import RECORD_COLUMNS
from listing_lake.session import cut_lineage, store_rows
from listing_lake.sources import files


@dataclass
class Layout:
    """Where a pipeline keeps its tables, below one root folder."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def rejects(self) -> str:
        return self._p("rejects")

    @property
    def outcomes(self) -> str:
        return self._p("repair_outcomes")

    @property
    def silver(self) -> str:
        return self._p("silver/table")

    @property
    def silver_rejects(self) -> str:
        return self._p("silver/rejects")

    @property
    def exports(self) -> str:
        return self._p("exports")

    @property
    def stats(self) -> str:
        return self._p("stats")


@dataclass
class JobResult:
    table: DataFrame | None
    version: int | None = None
    counts: dict = field(default_factory=dict)


def ingest_batch(search_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Ingest rows (nine fields plus arrival columns) of a set of captured search pages."""
    return records.ingest(pages.parsed_pages(search_pages, profile), profile)


def _export(table: DataFrame, layout: Layout, version: int) -> None:
    out = table.select(*RECORD_COLUMNS)
    files.write_bronze_csv(out, f"{layout.exports}/csv/v={version}")
    files.write_bronze_json(out, f"{layout.exports}/json/v={version}")


def _write_rejects(rejects: DataFrame, layout: Layout, name: str) -> None:
    rejects.write.mode("overwrite").parquet(f"{layout.rejects}/{name}")


def _write_stats(stats: DataFrame, layout: Layout, name: str) -> dict:
    path = f"{layout.stats}/{name}"
    stats.write.mode("overwrite").parquet(path)
    row = stats.sparkSession.read.parquet(path).first()
    return row.asDict() if row else {}


def upsert_job(
    spark: SparkSession,
    search_pages: DataFrame,
    layout: Layout,
    stored: DataFrame | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
    export: bool = True,
) -> JobResult:
    """Fold a batch of pages into the stored Bronze table (first load if there is none).

    stored  the table to start from when the layout holds no snapshot yet
            (e.g. a table imported from the older scraper); NULL arrival.
    An empty batch writes nothing and returns the stored rows, normalised.
    """
    store = files.SnapshotStore(spark, layout.bronze)
    current = store.read()
    if current is None:
        base = bronze.stored_rows(stored) if stored is not None else None
    else:
        base = bronze.stored_rows(current)
    batch = bronze.batch_rows(ingest_batch(search_pages, profile))
    # The upsert, its rejects and its counts read the same rows, so pages are parsed once.
    batch = cut_lineage(batch)
    empty = spark.createDataFrame([], batch.schema)
    if batch.isEmpty():
        return JobResult(table=empty if base is None else base, version=store.latest())
    base_rows = base if base is not None else empty
    _write_rejects(bronze.upsert_rejects(base_rows, batch), layout, f"upsert/v={(store.latest() or 0) + 1}")
    counts = _write_stats(bronze.load_stats(base_rows, batch), layout, f"load/v={(store.latest() or 0) + 1}")
    version = store.write(bronze.upsert(base_rows, batch))
    table = store.read(version)
    if export:
        _export(table, layout, version)
    return JobResult(table=table, version=version, counts=counts)


def repair_job(spark: SparkSession, detail_pages: DataFrame, layout: Layout, stored: DataFrame | None = None) -> JobResult:
    """Repair the latest Bronze snapshot (or ``stored``) from detail pages into a new version."""
    store = files.SnapshotStore(spark, layout.bronze)
    table = store.read() if stored is None else stored
    if table is None:
        raise files.SourceMissing(layout.bronze)
    outcomes_path = f"{layout.root.rstrip('/')}/_detail_outcomes"
    # Classified once; the outcomes, the repair and its counts reuse it.
    rep.latest_outcomes(table, detail_pages).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    nxt = (store.latest() or 0) + 1
    rep.repair_outcomes(table, outcomes).write.mode("overwrite").parquet(f"{layout.outcomes}/v={nxt}")
    counts = _write_stats(rep.repair_stats(table, outcomes), layout, f"repair/v={nxt}")
    version = store.write(rep.repair(table, outcomes))
    return JobResult(table=store.read(version), version=version, counts=counts)


def silver_job(spark: SparkSession, bronze_table: DataFrame, layout: Layout) -> JobResult:
    """Write Silver and its rejects as Parquet to their own locations; Bronze is only read."""
    judged_path = f"{layout.root.rstrip('/')}/_silver_judged"
    # Judge once, then split: both outputs read the judged rows back.
    sil.judged(bronze_table).write.mode("overwrite").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    sil.silver_rows(judged).write.mode("overwrite").parquet(layout.silver)
    sil.reject_rows(judged).write.mode("overwrite").parquet(layout.silver_rejects)
    return JobResult(table=spark.read.parquet(layout.silver))


def completed_silver_job(bronze_table: DataFrame, detail_pages: DataFrame, root: str) -> DataFrame:
    """Write the Silver table completed from detail pages, and the rows still refused, below ``root``."""
    judged = cut_lineage(sil.judged_with_details(bronze_table, detail_pages))
    sil.silver_rows(judged, "price_filled", "area_filled").write.parquet(f"{root}/table")
    sil.reject_rows(judged).write.parquet(f"{root}/rejects")
    return bronze_table.sparkSession.read.parquet(f"{root}/table")


def end_to_end_refresh(
    spark: SparkSession,
    search_pages: DataFrame,
    detail_pages: DataFrame,
    layout: Layout,
    stored: DataFrame | None = None,
    publish_root: str | None = None,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> JobResult:
    """Ingest, upsert, repair, build Silver and publish both layers; returns Silver."""
    loaded = upsert_job(spark, search_pages, layout, stored, profile, export=False)
    repaired = repair_job(spark, detail_pages, layout) if loaded.version is not None else repair_job(
        spark, detail_pages, layout, stored=loaded.table
    )
    result = silver_job(spark, repaired.table, layout)
    if publish_root:
        files.publish_frame(repaired.table.select(*RECORD_COLUMNS), publish_root, "listings", "bronze")
        files.publish_frame(result.table, publish_root, "listings", "silver")
    result.counts = {"load": loaded.counts, "repair": repaired.counts}
    return result


REFRESHED = "run_id long, n_batch long, n_added long, n_fixed long, n_expired long, n_stored long, n_clean long, table_version int"


def _fetched_between(start: datetime, *end: datetime) -> Column:
    """Whether a response was fetched from ``start`` on and, if there is an ``end``, before it."""
    return reduce(lambda span, t: span & (F.col("fetched_at") < t), end, F.col("fetched_at") >= start)


def _repair_responses(rows: DataFrame, detail_pages: DataFrame, spans: dict[int, Column]) -> DataFrame:
    """The detail pages that the repairs of several runs can need, so that all of them are searched once, not for each run.

    These are the latest response in each run's span of time to any url that lacks a room
    count in ``rows``, which hold the stored table and all new batches.
    """
    urls = rep.missing_rooms(rows).where(rep.has_usable_url()).select("url").distinct()
    recent = detail_pages.where(reduce(or_, spans.values()))
    # Spans may overlap if crawls do, so a response can belong to several.
    within = F.explode(F.array_compact(F.array(*[F.when(span, k) for k, span in spans.items()])))
    latest = recent.select("url", "fetched_at", within.alias("span")).groupBy("url", "span").agg(F.max("fetched_at").alias("fetched_at"))
    wanted = latest.join(urls, "url", "left_semi").select("url", "fetched_at")
    return rep.only_responses(recent, cut_lineage(wanted))


def scheduled_refresh(search_pages: DataFrame, detail_pages: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Refresh the tables below ``root`` by every run not processed yet, in order; return a row per run processed so far.

    Each run folds its pages into the table that the run before it left (``stored`` for the
    first), repairs the result from the detail pages fetched until the next run, and builds
    Silver. The list of finished runs is written last and names the table version that each
    left, so after a failure the next call goes on with the run that failed. Both layers
    are published after the last run.
    """
    spark = stored.sparkSession
    table, finished = files.SnapshotStore(spark, f"{root}/bronze"), files.SnapshotStore(spark, f"{root}/runs")
    before = finished.read()
    done = [row.asDict() for row in before.sort("run_id").collect()] if before is not None else []  # one row a run
    starts = search_pages.groupBy("run_id").agg(F.min("fetched_at").alias("start")).sort("run_id").collect()
    todo = [k for k, run in enumerate(starts) if not done or run["run_id"] > done[-1]["run_id"]]
    if not todo:
        return spark.createDataFrame(done, REFRESHED).drop("table_version")
    version = done[-1]["table_version"] if done else table.write(bronze.keep_last(bronze.stored_rows(stored)))
    new_pages = search_pages.where(F.col("run_id") >= starts[todo[0]]["run_id"])
    batches = cut_lineage(bronze.batch_rows(ingest_batch(new_pages)))
    spans = {k: _fetched_between(starts[k]["start"], *[run["start"] for run in starts[k + 1 : k + 2]]) for k in todo}
    responses = store_rows(_repair_responses(table.read(version).unionByName(batches), detail_pages, spans))
    for k in todo:
        run, base = starts[k], table.read(version)
        batch = batches.where(F.col("arrival.run_id") == run["run_id"])
        loaded = store_rows(bronze.upsert(base, batch))
        # A repair touches only rows without a room count, so the others are read once, to be written.
        lacking, others = store_rows(rep.missing_rooms(loaded)), loaded.where(~rep.is_candidate())
        outcomes = store_rows(rep.latest_outcomes(lacking, responses.where(spans[k])))
        version = table.write(others.unionByName(rep.repair(lacking, outcomes)))
        silver, clean = f"{root}/silver/v={version}", Observation()
        sil.silver_table(table.read(version)).observe(clean, F.count("*").alias("n")).write.parquet(silver)
        load, repaired = bronze.load_stats(base, batch).first(), rep.repair_stats(lacking, outcomes).first()
        done.append({
            "run_id": run["run_id"], "n_batch": load["batch_rows"], "n_added": load["added"], "n_fixed": repaired["fixed"],
            "n_expired": repaired["expired"], "n_stored": load["total"] - repaired["expired"], "n_clean": clean.get["n"],
            "table_version": version,
        })
        finished.write(spark.createDataFrame(done, REFRESHED).coalesce(1))
    files.publish_frame(table.read(version).select(*RECORD_COLUMNS), f"{root}/published", "listings", "bronze")
    files.publish_frame(spark.read.parquet(silver), f"{root}/published", "listings", "silver")
    return finished.read().drop("table_version")


def read_gold(store: files.SnapshotStore) -> DataFrame | None:
    """The Gold table: for each run the rows of the last version that holds it."""
    every = store.read_all()
    if every is None:
        return None
    latest = every.groupBy("run_id").agg(F.max("v").alias("v"))
    kept = every.join(latest, ["run_id", "v"]).where("holds_rows")
    return kept.drop("v", "holds_rows").withColumn("run_id", F.col("run_id").cast("long"))


def gold_job(gold: DataFrame, root: str) -> DataFrame:
    """Write the runs whose rows differ from the stored ones as a new version below ``root``; return the whole table.

    A version is partitioned by run and holds only changed runs. A run that has lost all
    its rows is written as one row that says so.
    """
    spark, store = gold.sparkSession, files.SnapshotStore(gold.sparkSession, root)
    rows, stored = cut_lineage(gold), read_gold(store)
    changed = rows.withColumn("holds_rows", F.lit(True))
    if stored is not None:
        stored = stored.select(*rows.columns)
        runs = rows.exceptAll(stored).select("run_id").union(stored.exceptAll(rows).select("run_id")).distinct()
        emptied = runs.join(rows, "run_id", "left_anti").withColumn("holds_rows", F.lit(False))
        changed = cut_lineage(changed.join(runs, "run_id", "left_semi").unionByName(emptied, allowMissingColumns=True))
    if stored is None or not changed.isEmpty():
        store.write(changed.repartition("run_id"), partition_by=["run_id"])
    return read_gold(store).select(*gold.columns)


# ---------------------------------------------------------------- archived batches

LOADED = "batch_id long, n_rows long, n_urls long, verdict string, n_stored long, table_version int"


def load_archive(rows: DataFrame, root: str) -> DataFrame:
    """Load the archived batches that are newer than those loaded before; return one row per batch loaded so far.

    Below ``root`` lie the listing table (``listings``), the list of judged batches
    (``batches``), the rows of refused batches with their verdict (``quarantine``) and rows
    without a url (``rejects``). The list is written last and names the version of the
    table it belongs to, so a load that failed halfway is done again from where it began.
    """
    spark = rows.sparkSession
    table, judged = files.SnapshotStore(spark, f"{root}/listings"), files.SnapshotStore(spark, f"{root}/batches")
    profile = ", ".join(f"no_{c} long" for c in archive.REQUIRED)
    before = judged.read()
    before = spark.createDataFrame([], f"{LOADED}, {profile}") if before is None else before
    known = [row.asDict() for row in before.sort("batch_id").collect()]  # one row a week
    if known:
        rows = rows.where(F.col("batch_id") > known[-1]["batch_id"])
    records = cut_lineage(archive.batch_records(rows))
    last = next((b for b in reversed(known) if b["verdict"] == archive.ACCEPTED), None)
    new = archive.judge_batches(archive.batch_profiles(records), last)
    if not new:
        return before.select("batch_id", "n_rows", "n_urls", "verdict", "n_stored")
    verdicts = spark.createDataFrame([(b["batch_id"], b["verdict"]) for b in new], "batch_id long, verdict string")
    records = records.join(F.broadcast(verdicts), "batch_id")
    accepted = records.where(F.col("verdict") == archive.ACCEPTED)
    fresh = accepted.where("url IS NOT NULL").drop("verdict")
    stored = table.read(known[-1]["table_version"]) if known else fresh.limit(0)
    # Counted by the batch that first brings a url; 0 stands for what was stored before.
    firsts = stored.select("url", F.lit(None).cast("long").alias("batch_id")).union(fresh.select("url", "batch_id"))
    first = firsts.groupBy("url").agg(F.when(F.count("*") == F.count("batch_id"), F.min("batch_id")).alias("batch_id"))
    added = {row.batch_id: row["count"] for row in first.groupBy("batch_id").count().collect()}
    whole = F.max(F.struct(*archive.BATCH_KEY, *[c for c in RECORD_COLUMNS if c != "url"])).alias("last")
    version = table.write(stored.unionByName(fresh).groupBy("url").agg(whole).select("url", "last.*"))
    records.where(F.col("verdict") != archive.ACCEPTED).write.parquet(f"{root}/quarantine/v={version}")
    accepted.where("url IS NULL").drop("verdict").write.parquet(f"{root}/rejects/v={version}")
    n_stored = added.get(None, 0)
    for batch in new:
        n_stored += added.get(batch["batch_id"], 0)
        known.append({**batch, "n_stored": n_stored, "table_version": version})
    done = judged.read(judged.write(spark.createDataFrame(known, before.schema).coalesce(1)))
    return done.select("batch_id", "n_rows", "n_urls", "verdict", "n_stored")


def summarise_weeks(rows: DataFrame, root: str) -> DataFrame:
    """Store a sketch of each archived week that has none yet; return all of them.

    Weeks summarised before are neither read nor written again.
    """
    store = files.SnapshotStore(rows.sparkSession, root)
    stored = store.read_all()
    known = [row.batch_id for row in stored.select("batch_id").collect()] if stored is not None else []
    new = cut_lineage(archive.week_sketches(rows.where(~F.col("batch_id").isin(known))))
    if stored is None or not new.isEmpty():
        store.write(new)
    return store.read_all().drop("v")
