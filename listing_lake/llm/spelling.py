"""Grouping spelling variants: words that differ by one letter from a much more frequent word.

The vocabulary is counted over whole texts and sorted. Comparing it as one list would put
it in one task, so it is dealt into blocks: a word is cut into stretches of up to three
letters, and a block holds the words that agree in everything but one stretch. An edit
changes only one stretch, so two words one edit apart always share a block, and a block
stays small however many words begin or end alike.

Each block is a sorted list of its words' open stretches. It is scanned with the rows of
the edit matrix, of which only the band within one edit of the diagonal is kept: entries
that begin with the same letters share these rows, and as soon as all of a row exceeds one
edit, every entry with that beginning is skipped. All words of a block are looked up in one
such scan.

A word's form is its most frequent near word if that is at least RATIO times as frequent.
Following forms leads to the root.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import read_table
from listing_lake.session import cut_lineage, small_batches

MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5
STRETCH = 3
#: One run in so many loses a letter, so that every corpus holds misspellings with known origin.
MISSPELT = 199
#: Words counted in a task before they are handed on, and rows of the sorted list looked up at once.
HELD_WORDS, ROWS = 300_000, 20_000
#: Words in Latin letters: texts are read as Latin-1, in which each of these letters is one byte.
WORD = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LETTERS)


def words(doc_id: int | None, text: str, misspelt: int | None) -> Iterator[bytes]:
    """The runs of letters, A-Z in lower case; every ``misspelt``-th by its hash lacks a letter."""
    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for match in WORD.finditer(text.encode("latin-1", "replace").lower()):
        word = match.group()
        if misspelt:
            h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
            if h % misspelt == 0:
                gone = h % len(word)
                word = word[:gone] + word[gone + 1 :]
                if len(word) < MIN_LETTERS:
                    continue
        yield word


def vocabulary(docs: DataFrame, misspelt: int | None = None) -> DataFrame:
    """(id, word, n) of the words with at least MIN_COUNT occurrences; ids rise in code-point order."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].array, frame["text"]):
                if text is not None:
                    held.update(words(None if pd.isna(doc_id) else int(doc_id), text, misspelt))
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    counts = small_batches(docs).select("doc_id", "text").mapInPandas(count, "word string, n long")
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)
    return cut_lineage(frequent.sort("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))


def blocks(word: bytes) -> Iterator[tuple[bytes, bytes, int]]:
    """(block, open stretch, mark) of each block a word belongs to.

    Blocks are made for the words of each length together with those one letter longer.
    The mark says whether the word is a longer one (1) and its stretch the last (2).
    """
    for length in (len(word), len(word) - 1):
        if length < MIN_LETTERS:
            continue
        longer, n = len(word) - length, -(-length // STRETCH)
        cuts = [length * k // n for k in range(n + 1)]
        after, ends = xxhash.xxh3_128(), []
        for k in reversed(range(n)):
            ends.append(after.digest())
            after.update(word[cuts[k] + longer : cuts[k + 1] + longer])
        before = xxhash.xxh3_128(length.to_bytes(8, "big"))
        for k in range(n):
            block = xxhash.xxh3_128_digest(before.digest() + ends[n - 1 - k] + k.to_bytes(8, "big"))
            yield block, word[cuts[k] : cuts[k + 1] + longer], longer + 2 * (k == n - 1)
            before.update(word[cuts[k] : cuts[k + 1]])


def near_entries(group: np.ndarray, letters: np.ndarray, size: np.ndarray, asked: range) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked row, row) of entries one edit apart in a list sorted by group and letters.

    ``letters`` holds a row of codes for each entry, zeros after its end, and two columns more.
    """
    same = np.concatenate([[False], group[1:] == group[:-1]])
    equal = np.cumprod(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    common = np.where(same, np.concatenate([[0], equal]), -1)  # letters shared with the entry above
    # A node is a range of entries with the same beginning; to start with, a whole group.
    starts = np.flatnonzero(~same)
    query = np.arange(asked.start, asked.stop)
    node = np.searchsorted(starts, query, "right") - 1
    low, high = starts[node], np.append(starts, len(group))[node + 1]
    # The edit-matrix row of the node in the band: one column left of the diagonal, on it, and right of it.
    left, middle, right = np.full(len(query), 9), np.zeros(len(query), int), np.ones(len(query), int)
    found = []
    for depth in range(letters.shape[1] - 2):
        edges = np.flatnonzero(common <= depth)
        first, last = np.searchsorted(edges, low), np.searchsorted(edges, high)
        of = np.repeat(np.arange(len(query)), last - first)
        child = np.arange(len(of)) - np.repeat(np.cumsum(last - first) - (last - first) - first, last - first)
        low, high = edges[child], np.append(edges, len(group))[child + 1]
        letter, wanted = letters[low, depth], letters[query[of]]
        going = letter > 0  # other entries ended above
        of, low, high, letter, wanted = of[going], low[going], high[going], letter[going], wanted[going]
        before = wanted[:, depth - 1] if depth else np.zeros(len(of), int)
        new_left = np.minimum(left[of] + (letter != before), middle[of] + 1)
        new_middle = np.minimum(np.minimum(middle[of] + (letter != wanted[:, depth]), right[of] + 1), new_left + 1)
        new_right = np.minimum(right[of] + (letter != wanted[:, depth + 1]), new_middle + 1)
        alive = np.minimum(np.minimum(new_left, new_middle), new_right) <= 1
        query, low, high = query[of][alive], low[alive], high[alive]
        left, middle, right = new_left[alive], new_middle[alive], new_right[alive]
        # Entries that end here are the first of their node.
        column = size[query] - depth
        edits = np.select([column == 0, column == 1, column == 2], [left, middle, right], 9)
        hit = (size[low] == depth + 1) & (edits == 1)
        found.append((query[hit], low[hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """(id, n_near, best_n, best_minus_id) for the entries of whole blocks, sorted by block and stretch."""
    group = np.cumsum(np.concatenate([[0], rows["block"].to_numpy()[1:] != rows["block"].to_numpy()[:-1]]))
    stretch = rows["stretch"].to_list()
    size, width = np.fromiter(map(len, stretch), int, len(rows)), STRETCH + 3
    letters = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in stretch), np.uint8).reshape(-1, width)
    mark, ids, n = rows["mark"].to_numpy(), rows["id"].to_numpy(), rows["n"].to_numpy()
    parts = []
    for start in range(0, len(rows), ROWS):
        a, b = near_entries(group, letters, size, range(start, min(start + ROWS, len(rows))))
        # Two longer words meet in the blocks of their own length. A letter added at the edge of two
        # stretches, or within equal letters, shows in several blocks; the last of them counts.
        shorter = np.where(size[a] < size[b], a, b)
        begins = ((letters[a] == letters[b]) | (np.arange(width) >= size[shorter][:, None])).all(axis=1)
        once = np.where(size[a] == size[b], mark[a] & 1 == 0, ~begins | (mark[a] & 2 > 0))
        a, b = a[once], b[once]
        order = np.lexsort((ids[b], -n[b], a))
        a, b = a[order], b[order]
        asked, first, count = np.unique(a, return_index=True, return_counts=True)
        parts.append(pd.DataFrame({"id": ids[asked], "n_near": count, "best_n": n[b[first]], "minus_best": -ids[b[first]]}))
    return pd.concat(parts)


def scan_blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``near_counts`` of a sorted list that comes in frames, some of which may be empty; no block is cut."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        held.append(frame)
        if sum(map(len, held)) >= ROWS and held[0]["block"].iloc[0] != frame["block"].iloc[-1]:
            rows = pd.concat(held)
            # The last block may go on. Numpy would drop zeros at the end of its bytes, so pandas compares them.
            whole = (rows["block"] != rows["block"].iloc[-1]).to_numpy()
            yield near_counts(rows[whole])
            held = [rows[~whole]]
    if held:
        yield near_counts(pd.concat(held))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(id, n_near, best_n, best) of each word that has near words: their number and the most frequent of them."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (block, stretch, mark, i, n)
                for i, word, n in zip(*(column.to_pylist() for column in batch.columns))
                for block, stretch, mark in blocks(word.encode("latin-1"))
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "stretch", "mark", "id", "n"])

    # A word of n letters goes to about 2 * n / STRETCH blocks.
    dealt = vocabulary.select("id", "word", "n").mapInArrow(
        deal, "block binary, stretch binary, mark long, id long, n long"
    )
    lists = dealt.repartition("block").sortWithinPartitions("block", "stretch")
    parts = lists.mapInPandas(scan_blocks, "id long, n_near long, best_n long, minus_best long")
    best = F.max(F.struct("best_n", "minus_best"))
    return parts.groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "id", "n_near", F.col("best.best_n").alias("best_n"), (-F.col("best.minus_best")).alias("best")
    )


def roots(forms: DataFrame) -> DataFrame:
    """(id, root) for links (id, form), each followed to its end.

    Each round doubles the length of the way behind a link. Counts grow by RATIO with
    each link, so few rounds are needed.
    """
    links = forms.toDF("id", "root")
    while True:
        further = links.toDF("root", "next")
        links = cut_lineage(links.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"))
        if links.where("next IS NOT NULL").isEmpty():
            return links.select("id", "root")
        links = links.select("id", "root")


def spelling_variants(docs: DataFrame, misspelt: int | None = None) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per frequent word of ``docs`` (doc_id, text).

    ``form`` is null for a word without a near word frequent enough; ``root`` is then the
    word itself. Null and empty texts have no words. Repeated rows count as often as they
    occur. Other columns are ignored. ``misspelt`` deletes a letter from one run in so many.
    """
    known = vocabulary(docs, misspelt)
    judged = cut_lineage(
        known.join(near_words(known), "id", "left")
        .withColumn("form", F.when(F.col("best_n") >= RATIO * F.col("n"), F.col("best")))
        .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "best_n")
    )
    forms = judged.where("form IS NOT NULL").select("id", "form")
    ends = forms.join(roots(forms), "id")
    named = (
        ends.join(known.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n")), "form")
        .join(known.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
        .select("id", "form_word", "root_word", "form_n")
    )
    return judged.select("id", "word", "n", "n_near").join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variants among all words of the documents, one run in MISSPELT misspelt."""
    return spelling_variants(read_table(spark, tables_dir, "documents"), MISSPELT)
