"""Bronze file formats, layer publishing and versioned table snapshots.

CSV and JSON are exports and imports of the nine-column listing table; the
table itself lives as a Parquet snapshot. Parquet has no atomic overwrite and
overwriting a path while reading it destroys the data, so every change of a
table is written to a new ``v=<n>`` folder and readers take the highest
version holding ``_SUCCESS``. One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_lake.functions.text_rules import normalize_missing
from listing_lake.schemas import LISTING_RECORD, RECORD_COLUMNS

BOM = "\ufeff"

# CSV options shared by reader and writer: RFC 4180 quoting with doubled
# quotes, text kept exactly (no white-space trimming), NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class WrongLayout(ValueError):
    """A JSON file does not have the layout it was read with."""


class SourceMissing(FileNotFoundError):
    """The table to publish does not exist."""


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


# ---------------------------------------------------------------- CSV and JSON


def write_bronze_csv(table: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the nine columns as CSV: header, BOM, safe quoting.

    Each part file is a complete CSV document whose header starts with the
    byte-order mark, so any single file opens correctly in a spreadsheet.
    Executors write their partitions in parallel; nothing passes the driver.
    """
    out = table.select(*[F.col(c).alias(BOM + c if i == 0 else c) for i, c in enumerate(RECORD_COLUMNS)])
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a Bronze CSV (file or folder): BOM stripped, quotes and newlines kept, gaps NULL.

    Every field that is empty or exactly 'N/A' becomes NULL, as the older
    scraper's reload did.
    """
    # With a declared schema the header line of every file is skipped whole,
    # byte-order mark included, and columns are taken by position.
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(LISTING_RECORD).csv(path)
    return raw.select(*[normalize_missing(F.col(c)).alias(c) for c in RECORD_COLUMNS])


def write_bronze_json(table: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines: all nine keys, NULL as null, non-ASCII as is."""
    table.select(*RECORD_COLUMNS).write.mode("overwrite").option("ignoreNullFields", "false").option(
        "encoding", "UTF-8"
    ).json(path)


def read_bronze_json(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Read a Bronze JSON table stored as JSON Lines (``lines``) or one indented array (``array``).

    Values stay exactly as stored. Reading a file with the wrong layout fails
    instead of returning partial rows. A malformed line fails the lines read
    (FAILFAST). A multi-line read would silently stop after the first record of a
    JSON Lines file, so the first character of each file that is not white space
    must open an array.
    """
    if layout not in ("lines", "array"):
        raise ValueError(f"layout must be 'lines' or 'array', not {layout!r}")
    reader = spark.read.schema(LISTING_RECORD).option("mode", "FAILFAST")
    if layout == "lines":
        return reader.json(path).select(*RECORD_COLUMNS)
    # A line is enough to tell: the first one of a file that is not blank.
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.regexp_extract("value", r"^[\ufeff\s]*(\S)", 1).alias("first"),
    )
    opens = lines.where("first != ''").groupBy("file").agg(F.min_by("first", F.struct("block", "place")).alias("first"))
    wrong = opens.where("first != '['").first()
    if wrong is not None:
        raise WrongLayout(f"{wrong['file']} is not one JSON array")
    return reader.option("multiLine", "true").json(path).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- publishing

FORMATS = ("parquet", "csv", "json")


def layer_uri(root: str, container: str, name: str) -> str:
    return f"{root.rstrip('/')}/{container}/{name}"


def publish_layer(
    spark: SparkSession, source: str, root: str, name: str, container: str = "bronze", fmt: str = "parquet"
) -> str:
    """Publish the Parquet table at ``source`` to ``<root>/<container>/<name>``.

    The target is created if missing and replaced whole. A missing source
    writes nothing and raises; a failed write raises as well. Returns the URI.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    if not path_exists(spark, source):
        raise SourceMissing(source)
    table = spark.read.parquet(source)
    return publish_frame(table, root, name, container, fmt)


def publish_frame(table: DataFrame, root: str, name: str, container: str = "bronze", fmt: str = "parquet") -> str:
    """Write a DataFrame as a layer to ``<root>/<container>/<name>``, overwriting it."""
    uri = layer_uri(root, container, name)
    if fmt == "csv":
        table.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").csv(uri)
    elif fmt == "json":
        table.write.mode("overwrite").option("ignoreNullFields", "false").json(uri)
    else:
        table.write.mode("overwrite").parquet(uri)
    return uri


def read_layer(spark: SparkSession, uri: str, fmt: str, schema=None) -> DataFrame:
    """Read a published layer back (nine text columns for csv and json)."""
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(
            schema or LISTING_RECORD
        ).csv(uri)
    if fmt == "json":
        return spark.read.schema(schema or LISTING_RECORD).json(uri)
    return spark.read.parquet(uri)


# ---------------------------------------------------------------- folders of this process

#: Every folder that this process has begun to write, and whether the job that writes it still runs.
_made: dict[str, bool] = {}


@contextmanager
def making(spark: SparkSession, folder: str) -> Iterator[str]:
    """Write a new ``folder``. Until the block ends it counts as in use, afterwards ``clean_store`` may remove it."""
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    _made[folder] = True
    try:
        yield folder
    finally:
        _made[folder] = False


def staging(spark: SparkSession, root: str, name: str):
    """A new folder below ``root`` for data that a job needs only while it runs."""
    return making(spark, f"{root.rstrip('/')}/staging/{name}-{uuid.uuid4().hex}")


def clean_store(spark: SparkSession, root: str, keep: int = 2) -> dict[str, str]:
    """Remove from the store below ``root`` what nobody needs; return the removed folders, each with the reason.

    Of each table the newest ``keep`` complete versions stay, as does everything that a
    running job of this process writes. Older versions, half-written ones and staging data
    go. Only folders that this process has made are touched, as it knows of no others
    whether their job still runs. So checkpoints and what other processes wrote stay.
    """
    removed = {}
    for folder in [f for f, running in _made.items() if f.startswith(f"{root.rstrip('/')}/") and not running]:
        parent, _, name = folder.rpartition("/")
        if parent.endswith("/staging"):
            reason = "staging data of a finished job"
        elif name.startswith("v="):
            complete = SnapshotStore(spark, parent).versions()
            if int(name[2:]) in complete[-keep:]:
                continue
            reason = "superseded version" if int(name[2:]) in complete else "half-written version"
        else:
            continue
        fs, path = _jvm_path(spark, folder)
        fs.delete(path, True)
        del _made[folder]
        removed[folder] = reason
    return removed


# ---------------------------------------------------------------- snapshots


class SnapshotStore:
    """Versioned Parquet snapshots of one table under ``root``: ``v=1``, ``v=2``, ...

    A version is complete once its ``_SUCCESS`` marker exists. Each version can
    carry the id of the stream batch that produced it, so a retried batch is
    recognised and skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        done = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    done.append(int(name[2:]))
        return sorted(done)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def read_all(self) -> DataFrame | None:
        """The rows of all complete versions in one scan, with their version as ``v``."""
        paths = [self.path(v) for v in self.versions()]
        return self.spark.read.option("basePath", self.root).parquet(*paths) if paths else None

    def batch_of(self, version: int) -> int | None:
        marker = f"{self.path(version)}/_batch"
        if not path_exists(self.spark, marker):
            return None
        rows = self.spark.read.text(marker).collect()
        return int(rows[0][0]) if rows else None

    def committed_batch(self) -> int | None:
        """The stream batch id recorded with the latest version, if any."""
        v = self.latest()
        return None if v is None else self.batch_of(v)

    def write(self, table: DataFrame, batch_id: int | None = None, partition_by: Sequence[str] = ()) -> int:
        """Write ``table`` as the next version and return its number.

        The number is above that of every folder there, so files of an
        interrupted write never become part of a version.
        """
        version = self.next_version()
        with making(self.spark, self.path(version)) as target:
            if batch_id is not None:
                # The marker goes in first; _SUCCESS (written last by the commit
                # protocol) makes the version and its batch id visible together.
                self.spark.createDataFrame([(str(batch_id),)], "value string").coalesce(1).write.mode(
                    "overwrite"
                ).text(f"{target}/_batch")
            table.write.mode("append" if batch_id is not None else "overwrite").parquet(target, partitionBy=list(partition_by) or None)
        return version

    def next_version(self) -> int:
        names = [name[2:] for name in list_dirs(self.spark, self.root) if name.startswith("v=")]
        return max([0, *(int(name) for name in names if name.isdigit())]) + 1


class BucketedTable:
    """A table of one row per url, dealt into buckets so that a merge rewrites only those it touches.

    Each merge writes the buckets it changes into a folder of its own. The list of all
    buckets with the folder that holds each is a small table, stored as a snapshot: once
    its new version is complete, readers see the merge, and a merge that failed before
    leaves nothing but an unused folder. The number of buckets is set by the first merge.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.folders = SnapshotStore(spark, f"{self.root}/folders")

    def _placed(self) -> dict[int, str]:
        listed = self.folders.read()
        return {row.bucket: row.folder for row in listed.collect()} if listed is not None else {}

    def committed_batch(self) -> int | None:
        return self.folders.committed_batch()

    def _read(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders]) if folders else None

    def read(self) -> DataFrame | None:
        placed = self._placed()
        return self._read([f for _, f in sorted(placed.items()) if f])

    def merge(self, rows: DataFrame, fold: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int | None = None) -> None:
        """Replace the touched buckets by ``fold(stored, rows)``, which must keep rows under their url.

        ``rows`` is read twice, so pass a stored frame.
        """
        placed = self._placed()
        n = len(placed) or self.buckets
        bucket = F.pmod(F.xxhash64("url"), F.lit(n)).cast("int")
        touched = [row[0] for row in rows.select(bucket).distinct().collect()]
        stored = self._read([placed[b] for b in touched if placed.get(b)])
        merged = fold(rows.limit(0) if stored is None else stored, rows)
        data = f"data/{uuid.uuid4().hex}"
        merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{data}")
        written = set(list_dirs(self.spark, f"{self.root}/{data}"))
        new = {b: f"{data}/bucket={b}" if f"bucket={b}" in written else None for b in touched}
        every = {b: placed.get(b) for b in range(n)} | new
        listed = self.spark.createDataFrame(sorted(every.items()), "bucket int, folder string")
        self.folders.write(listed.coalesce(1), batch_id=batch_id)


# DuckDB statement of the nine columns exactly as stored: what a JSON or Parquet
# round trip of ``listing_snapshot`` must give back, for the tests.
BRONZE_AS_STORED_SQL = "SELECT " + ", ".join(RECORD_COLUMNS) + " FROM listing_snapshot"
