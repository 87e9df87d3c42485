"""Byte-level BPE token ids of text, and the way back to bytes.

Texts are encoded where they are read. A very long text is first cut into
overlapping chunks that are split into pre-tokens in parallel. Splitting depends
only on what follows a boundary, so two neighbouring chunks agree from the first
boundary they share in their overlap. The text is cut at one that no white space
precedes, since white space is split by what follows it. The parts are encoded in
parallel, and their ids follow each other exactly as those of the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.common import read_table
from listing_lake.session import small_batches

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's training text was split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = 32_768
OVERLAP = 1_024
#: The encoder's own splitting overflows its stack on a longer run of white space.
LONG_GAP = regex.compile(r"\s{10000}")


@lru_cache
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_text(text: str, bpe: tiktoken.Encoding) -> list[int]:
    if len(text) < 10_000 or not LONG_GAP.search(text):
        return bpe.encode_ordinary(text)
    return [i for piece in regex.findall(SPLIT, text) for i in bpe._encode_single_piece(piece)]


def boundaries(text: str, start: int) -> tuple[list[int], list[int]]:
    """Ends of pre-tokens in the first and in the last OVERLAP characters of a chunk that begins at ``start``.

    The chunk's last two pre-tokens may go on beyond it and don't count, nor do those of white space.
    """
    ends = np.array([m.end() for m in regex.finditer(SPLIT, text)][:-2], np.int64)
    ends = ends[[not text[end - 1].isspace() for end in ends]]
    return [(start + ends[part]).tolist() for part in (ends < OVERLAP, ends >= CHUNK)]


def cut_long_texts(docs: DataFrame) -> DataFrame:
    """(doc, text) as (doc, part, text): long texts in parts that can be encoded one by one."""
    starts = F.expr(f"sequence(0, length(text) - 1, {CHUNK})")
    chunks = (
        docs.select("doc", "text", F.explode(starts).alias("start"))
        .select("doc", "start", F.expr(f"substring(text, start + 1, {CHUNK + OVERLAP})").alias("text"))
        .repartition("doc", "start")
    )

    def split(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends = [boundaries(text, start) for text, start in zip(frame["text"], frame["start"])]
            yield pd.DataFrame({
                "doc": frame["doc"], "start": frame["start"], "head": [e[0] for e in ends], "tail": [e[1] for e in ends],
            })

    # Where neighbours never agree, as inside a run longer than the overlap, the text stays whole.
    shared = F.expr("array_min(array_intersect(tail, lead(head) OVER (PARTITION BY doc ORDER BY start)))")
    last = F.expr("lead(start) OVER (PARTITION BY doc ORDER BY start) IS NULL")
    cuts = (
        chunks.mapInPandas(split, "doc string, start int, head array<long>, tail array<long>")
        .select("doc", shared.alias("cut"), last.alias("last"))
        .where("NOT last")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list("cut")).alias("cuts"), F.count("*").alias("n"))
        .selectExpr("doc", "IF(size(cuts) = n, cuts, array()) AS cuts")
    )
    return (
        docs.join(cuts, "doc")
        .selectExpr("doc", "text", "posexplode(concat(array(0L), cuts)) AS (part, start)", "cuts")
        .selectExpr("doc", "part", "start", "coalesce(get(cuts, part), length(text)) AS end", "text")
        .selectExpr("doc", "part", "substring(text, int(start) + 1, int(end - start)) AS text")
        .repartition("doc", "part")
    )


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids) per row of ``docs``, without special tokens.

    ``vocabulary`` is a file of ranks, by default the one in the folder that
    TOKENIZER_DIR names. A null text counts as empty and has no ids. Repeated
    rows are encoded each; other columns are ignored.
    """
    path = vocabulary_path(vocabulary)

    def ids(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(path)
        for frame in frames:
            yield frame.assign(text=[np.array(encode_text(t, bpe), np.int32) for t in frame["text"]])

    texts = small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > CHUNK
    short_ids = texts.where(~long).mapInPandas(ids, "doc_id long, text array<int>")
    # Rows that are equal are cut and encoded once, then counted out again.
    rows = texts.where(long).groupBy("doc_id", F.sha2("text", 256).alias("digest")).agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    named = rows.select(F.to_json(F.struct("doc_id", "digest", "copies")).alias("doc"), "text")
    long_ids = (
        cut_long_texts(named)
        .mapInPandas(ids, "doc string, part int, text array<int>")
        .groupBy("doc")
        .agg(F.expr("flatten(transform(array_sort(collect_list(struct(part, text))), p -> p.text))").alias("ids"))
        .withColumn("row", F.from_json("doc", "doc_id long, copies int"))
        .selectExpr("row.doc_id", "ids", "explode(sequence(1, row.copies)) AS copy")
        .drop("copy")
    )
    return short_ids.toDF("doc_id", "ids").unionByName(long_ids)


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``tokens`` with ``data``, the bytes that the ids of each row stand for.

    They are joined before anything reads them as text, since a character may
    span several tokens. Null ids give no bytes.
    """
    path = vocabulary_path(vocabulary)

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        bpe = encoder(path)
        return ids.map(lambda row: b"" if row is None else bpe.decode_bytes(row.tolist()))

    return small_batches(tokens).withColumn("data", joined("ids"))


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_digests(read_table(spark, tables_dir, "documents"))
