"""From raw documents to training tokens, in stages that each write their result.

Toxic documents go, passages that earlier documents hold are cut, one document of
each group of near duplicates stays, documents with benchmark passages go, and
what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm import bpe, decontaminate, line_dedup, near_duplicates, toxicity
from listing_lake.llm.common import read_table
from listing_lake.session import new_work_dir

#: Documents that share so many percent of their shingles are near duplicates.
SIMILARITY = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    graded = toxicity.grade_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return graded.where(F.col("severity") < toxicity.REJECTED_FROM).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A document of which nothing is left goes. ``n_chars``, if there is one, follows the text."""
    flag = "changed"
    while flag in map(str.lower, docs.columns):
        flag += "_"
    found = line_dedup.drop_repeated_lines(docs, flag)
    found = found.where(~(F.col(flag) & (F.trim("text") == "")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(flag), F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs, SIMILARITY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the documents that pass all stages. Each stage's result is written and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
