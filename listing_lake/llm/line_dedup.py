"""Removing passages of whole lines that an earlier document already holds.

Winnowing finds them. From each line a run of lines with at least NOISE words is
hashed, and of the runs that begin within any stretch of GUARANTEE - NOISE words
the smallest hash is kept as a fingerprint. So two texts that share lines with at
least GUARANTEE words always share a fingerprint.

Joining the fingerprints gives the texts that share any, and where. Their matches are
then extended both ways: line by line, the shortest runs that begin and that end there
are looked up among those of all these texts. Every line of a repeated passage lies in
such a run, whichever earlier text holds it, so a passage goes whole even if no single
text holds all of it. A stretch of repeated lines is removed if a fingerprint lies in it.

"First" is by doc_id and then by place in the text. A line is removed only where an
equal one stands earlier, so the first copy of every passage stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from listing_lake.llm.common import broadcast_if_small, read_table
from listing_lake.session import small_batches, store_rows

GUARANTEE, NOISE = 50, 25


def run_hash(lines: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(lines.tobytes())).view(np.int64))


def runs_onwards(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the shortest run of NOISE words that begins at each line with words."""
    before = np.concatenate([[0], np.cumsum(words)])
    starts = np.flatnonzero((words > 0) & (before[:-1] + NOISE <= before[-1]))
    return starts, np.searchsorted(before, before[starts] + NOISE)


def runs_back(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the shortest run of NOISE words that ends with each line with words."""
    before = np.concatenate([[0], np.cumsum(words)])
    ends = np.flatnonzero((words > 0) & (before[1:] >= NOISE)) + 1
    return np.searchsorted(before, before[ends] - NOISE, "right") - 1, ends


def fingerprints(lines: np.ndarray, words: np.ndarray) -> list[dict]:
    """Line and hash of the runs chosen by winnowing."""
    starts, ends = runs_onwards(words)
    runs = [run_hash(lines[a:b]) for a, b in zip(starts, ends)]
    before = np.concatenate([[0], np.cumsum(words)])[starts]
    last = np.searchsorted(before, before + GUARANTEE - NOISE)
    chosen = {min(range(a, b), key=runs.__getitem__) for a, b in enumerate(last)}
    return [{"at": int(starts[k]), "run": runs[k]} for k in sorted(chosen)]


def stretches(runs: np.ndarray, marks: np.ndarray) -> list[dict]:
    """The unions of overlapping or adjoining ``runs`` (start, end) in which a line of ``marks`` lies."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(runs[:, 1])
    first = np.concatenate([[True], runs[1:, 0] > reach[:-1]])
    starts, ends = runs[first, 0], reach[np.append(first[1:], True)]
    marks = np.sort(marks)
    held = np.searchsorted(marks, ends) > np.searchsorted(marks, starts)
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[held], ends[held])]


#: A document as it passes through Python: there a missing number would turn all others into floats.
DOC = "struct(CAST(doc_id AS long) AS doc_id, version) AS doc"


def later_than_first(places: DataFrame) -> DataFrame:
    """``places`` (run, doc, at, ...) whose run stands at an earlier place too, that first one left out."""
    place = F.struct("doc", "at")
    first = places.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    first = broadcast_if_small(store_rows(first.select("run", "first")), 40)
    return places.join(first, "run").where("struct(doc, at) > first").drop("first")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, ranges): the lines to remove from each text that repeats some.

    ``version`` is xxhash64 of the text. Rows equal in both count as one document.
    """

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text.encode().split(b"\n") for text in frame["text"]]
            lines = [np.fromiter(map(xxhash.xxh3_64_intdigest, t), np.uint64, len(t)).view(np.int64) for t in texts]
            words = [np.array([len(line.split()) for line in t], np.int32) for t in texts]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "version": frame["version"], "lines": lines, "words": words,
                "marks": [fingerprints(*pair) for pair in zip(lines, words)],
            })

    def all_runs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for lines, words in zip(frame["lines"], frame["words"]):
                pairs = sorted({(int(a), int(b)) for runs in (runs_onwards(words), runs_back(words)) for a, b in zip(*runs)})
                found.append([{"at": a, "end": b, "run": run_hash(lines[a:b])} for a, b in pairs])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "version": frame["version"], "runs": found})

    def join_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            runs = [np.array([(r["at"], r["end"]) for r in row]) for row in frame["runs"]]
            ranges = [stretches(*pair) for pair in zip(runs, frame["marks"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "version": frame["version"], "ranges": ranges})

    key = "doc_id string, version long"
    texts = small_batches(docs).where("text IS NOT NULL")
    texts = texts.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    lined = store_rows(texts.mapInPandas(read, f"{key}, lines array<long>, words array<int>, marks array<struct<at: int, run: long>>"))
    marks = lined.select(F.expr(DOC), F.inline("marks"))
    # Texts that share a fingerprint: those in which it isn't the first, and the first ones.
    shared = marks.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.max(F.struct("doc", "at")).alias("last"))
    shared = broadcast_if_small(store_rows(shared.where("first < last").select("run", "first")), 40)
    met = marks.join(shared, "run").groupBy("doc").agg(F.collect_set(F.when(F.expr("struct(doc, at) > first"), F.col("at"))).alias("marks"))
    met = store_rows(met.select("doc.doc_id", "doc.version", "marks"))
    involved = lined.alias("l").join(
        broadcast_if_small(met, 32 + 4 * F.size("marks")).alias("m"),
        F.expr("CAST(l.doc_id AS long) <=> m.doc_id AND l.version = m.version"), "left_semi",
    )
    runs = involved.select("doc_id", "version", "lines", "words").mapInPandas(
        all_runs, f"{key}, runs array<struct<at: int, end: int, run: long>>"
    )
    places = store_rows(runs.select(F.expr(DOC), F.inline("runs")))
    repeated = later_than_first(places).groupBy("doc").agg(F.collect_set(F.struct("at", "end")).alias("runs"))
    both = repeated.select("doc.doc_id", "doc.version", "runs").alias("r").join(
        met.where("size(marks) > 0").alias("m"), F.expr("r.doc_id <=> m.doc_id AND r.version = m.version")
    )
    ranges = both.selectExpr("CAST(r.doc_id AS string) AS doc_id", "r.version", "runs", "marks").mapInPandas(
        join_up, f"{key}, ranges array<struct<start: int, end: int>>"
    )
    return ranges.where("size(ranges) > 0").withColumn("doc_id", F.col("doc_id").cast("long"))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    def cut(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None:
            return None
        lines = text.split("\n")
        kept = np.ones(len(lines), bool)
        for r in gone:
            kept[r["start"] : r["end"]] = False
        return "\n".join(line for line, keep in zip(lines, kept) if keep)

    return pd.Series([cut(*pair) for pair in zip(texts, ranges)], dtype=object)


def drop_repeated_lines(docs: DataFrame, flag: str = "changed") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and in column ``flag`` whether anything was cut.

    All rows and other columns stay, but for one named like ``flag``. A text of which every
    line is a repeat becomes empty; a null text stays null. A null doc_id comes before all others.
    """
    ranges = store_rows(repeated_lines(docs)).alias("_found")
    small = broadcast_if_small(ranges, 32 + 8 * F.size("ranges"))
    same = docs["doc_id"].eqNullSafe(F.col("_found.doc_id")) & (F.xxhash64(docs["text"]) == F.col("_found.version"))
    joined = docs.join(small, same, "left")
    found = F.col("_found.ranges")
    # Only texts that change are handed to Python.
    text = F.coalesce(without_lines(F.when(found.isNotNull(), docs["text"]), found), docs["text"])
    kept = [text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns if c.lower() != flag.lower()]
    return joined.select(*kept, found.isNotNull().alias(flag))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its text without repeated passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
