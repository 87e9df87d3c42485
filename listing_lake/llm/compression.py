"""Quality rules from compression: text that compresses far too well or not at all is rejected.

Repetitive text (boilerplate, generated lists) has a tiny zstandard ratio, while
encoded blobs barely compress. Both limits depend on the length, because a short
text can't compress well. The ratio is taken over the whole document and over
fixed chunks, so that a long document doesn't hide a bad part of its own.

Some plain counts come with the verdict: characters in words, symbols, repeated
lines and words inside repeated five-word windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession

from listing_lake.llm.common import read_table
from listing_lake.session import small_batches

#: (bytes from, lowest ratio, highest ratio) of compressed to plain size; shorter text isn't judged.
BANDS = [(200, 0.22, 0.95), (500, 0.25, 0.85), (1000, 0.22, 0.80), (4000, 0.18, 0.75), (16000, 0.14, 0.75)]
CHUNK_BYTES = 4096
#: A document with a larger share of chunks outside their band is rejected.
CHUNK_SHARE = 0.34

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long"
)


def in_band(n_bytes: int, ratio: float) -> bool:
    limits = [(low, high) for start, low, high in BANDS if n_bytes >= start]
    return not limits or limits[-1][0] <= ratio <= limits[-1][1]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words covered by windows of ``width`` words that occur at least twice."""
    n = len(words)
    if n <= width:
        return 0
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, n)
    window = word
    for size in range(2, width + 1):  # number the distinct windows of each size from those one word shorter
        distinct, window, counts = np.unique(
            window[: n - size + 1] * len(ids) + word[size - 1 :], return_inverse=True, return_counts=True
        )
        if len(distinct) == n - size + 1:
            return 0
    starts = np.flatnonzero(counts[window] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def judge(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()
    repeated = repeated_window_words(words)
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    ratio = len(packer.compress(data)) / len(data) if data else None
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    bad = sum(not in_band(len(c), len(packer.compress(c)) / len(c)) for c in chunks)
    kept = not failed and in_band(len(data), ratio) and bad <= CHUNK_SHARE * len(chunks)
    return (
        len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
        repeated, failed, kept, ratio, len(chunks), bad,
    )


def compression_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts, compression ratio and whether the text is kept.

    A null text counts as empty: no words, no ratio, not kept. Repeated rows are
    judged each. Other columns of ``docs`` are ignored.
    """

    def batches(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        names = SCHEMA.replace(",", "").split()[::2]
        for frame in frames:
            rows = [(i, *judge(text, packer)) for i, text in zip(frame["doc_id"], frame["text"])]
            yield pd.DataFrame(rows, columns=names)

    return small_batches(docs).select("doc_id", "text").mapInPandas(batches, SCHEMA)


def compression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compression_verdicts(read_table(spark, tables_dir, "documents"))
