"""Session settings the library relies on, and the shared work location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# JSON embedded in pages may repeat a key; the last one wins, as in most parsers.
REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

#: Arrow batches handed to Python workers stay small, since one text or page may be megabytes long.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def ensure_conf(spark: SparkSession) -> None:
    """Apply the settings the rules need (idempotent)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def small_batches(df: DataFrame) -> DataFrame:
    """Bound the Arrow batches of the Python steps that follow."""
    for key, value in BATCH_CONF.items():
        df.sparkSession.conf.set(key, value)
    return df


def build_session(master: str = "local[*]", app_name: str = "listing_lake", **conf) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Uses the session's ``spark.checkpoint.dir``. Only when that is unset (local
    runs and tests) a fresh folder is made and registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="listing-lake-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame that several branches read, so its inputs run once.

    Uses a reliable checkpoint in the shared folder (it survives lost
    executors). Used on small derived rows whose inputs are costly to compute
    again, such as anything downstream of page parsing.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store_rows(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, by a written table in the shared folder, for steps that are repeated.

    A checkpoint keeps the size that Spark estimated for its rows, and a join multiplies
    the sizes of its sides. In a loop that number gets so long that planning alone takes
    minutes. The true size of a written table is known.
    """
    target = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
