"""Language identification by rank-order profiles of n-grams.

A profile is the list of the most frequent n-grams of one to three letters, ranked by
count. Each language gets one from the texts labelled with it. A text is given the
language whose ranks are least out of place: for each of the text's n-grams the
difference between its rank there and in the language's profile counts, and the greatest
possible one for an n-gram that the profile lacks.

Only letters count, in lower case; anything else ends a word. Of equally frequent n-grams
the smaller by code point ranks first, so results don't depend on the order of rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_lake.llm.common import read_table
from listing_lake.session import small_batches

#: N-grams in a profile.
RANKS = 400
UNKNOWN = "und"
#: Documents of one remainder are held out from learning.
FOLDS, HELD_OUT = 3, 1
#: Letters looked at in one go, and n-grams counted in a task before they are handed on.
PIECE, HELD_GRAMS = 1 << 20, 1 << 20
NO_LETTERS = re.compile(r"[\W\d_]+")


def add_counts(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``grams``, sorted, with their summed counts."""
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else order
    return grams[first], np.add.reduceat(counts, first) if len(grams) else counts


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and their counts. One is held as a number with 21 bits for each letter."""
    plain = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, plain)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(f" {plain} \0".encode("utf-32-le"), np.uint32).astype(np.int64)
    # Only runs of three are counted letter by letter; the shorter n-grams are how they begin.
    pieces = [
        np.unique((part[:-2] << 42) | (part[1:-1] << 21) | part[2:], return_counts=True)
        for part in (codes[at : at + PIECE + 2] for at in range(0, len(codes) - 2, PIECE))
    ]
    threes, counts = add_counts(*map(np.concatenate, zip(*pieces)))
    twos, two_counts = add_counts(threes >> 21, counts)
    ones, one_counts = add_counts(threes >> 42, counts)
    whole, letter = threes & ((1 << 21) - 1) > 0, ones != ord(" ")
    return np.concatenate([ones[letter], twos, threes[whole]]), np.concatenate([one_counts[letter], two_counts, counts[whole]])


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The RANKS most frequent n-grams, most frequent first."""
    return grams[np.lexsort((grams, -counts))[:RANKS]]


def learn_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each ``lang``, from all ``texts`` (text, lang) that have one.

    There is one profile of RANKS numbers for each language, which is all that reaches the driver.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for lang, parts in held.items():
                grams, counts = add_counts(*map(np.concatenate, zip(*parts)))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})
            held.clear()

        size = 0
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                held.setdefault(lang, []).append(ngrams(text))
                size += len(held[lang][-1][0])
            if size > HELD_GRAMS:
                yield from counted()
                size = 0
        yield from counted()

    labelled = small_batches(texts).where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= RANKS).toPandas()
    return {lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in best.groupby("lang")}


def out_of_place(grams: np.ndarray, profile: np.ndarray) -> float:
    """The mean distance between the ranks of ``grams`` in their own order and in ``profile``, 1 at most."""
    order = np.argsort(profile)
    at = order[np.minimum(np.searchsorted(profile, grams, sorter=order), len(profile) - 1)]
    apart = np.where(profile[at] == grams, np.abs(at - np.arange(len(grams))), RANKS)
    return float(apart.mean()) / RANKS


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs``, judged by its whole text alone.

    ``score`` tells how far the language is ahead of the next one: 0 for a tie and 1 if only
    it shares any n-gram in its place. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if there are no profiles.
    """

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                grams = ranked(*ngrams(text))
                apart = sorted((out_of_place(grams, profile), lang) for lang, profile in profiles.items()) if len(grams) else []
                near, second = apart[0][0] if apart else 1.0, apart[1][0] if len(apart) > 1 else 1.0
                found.append((apart[0][1], (second - near) / second if second else 0.0) if apart else (UNKNOWN, 0.0))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return small_batches(docs).select("doc_id", "text").mapInPandas(judge, "doc_id long, lang_pred string, score double")


def remainder(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, learn_profiles(docs.where(remainder() != HELD_OUT)))
    return found.select("doc_id", (remainder() == HELD_OUT).alias("held_out"), "lang_pred", "score")
