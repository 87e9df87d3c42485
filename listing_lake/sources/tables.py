"""Reading the captured tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from listing_lake import schemas


class SchemaMismatch(ValueError):
    """The stored files do not hold the declared columns and types."""


def _same_type(declared: T.DataType, actual: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return declared == actual


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; raise SchemaMismatch on any difference.

    Only the file footer is inspected for the check; the scan itself uses the
    declared schema, so Catalyst still prunes columns and pushes filters down.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, stored[field.name]):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def search_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "search_targets"), schemas.SEARCH_TARGETS)


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "search_pages"), schemas.SEARCH_PAGES)


def partner_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-result pages of the second site, shaped like ``search_pages``."""
    return read_declared(spark, table_path(tables_dir, "partner_pages"), schemas.SEARCH_PAGES)


def detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "detail_pages"), schemas.DETAIL_PAGES)


def listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "listing_snapshot"), schemas.LISTING_RECORD)


def batch_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly batches of extracted listings, as archived before they were merged."""
    return read_declared(spark, table_path(tables_dir, "batch_archive"), schemas.BATCH_ARCHIVE)
