"""WARC archives: written by Spark's text sink, read by a data source of their own.

``write_archive`` stores each page as a response record. A page whose payload an
earlier record already holds becomes a revisit record, which names that record
and has no payload of its own. ``WarcSource`` reads archives back, one task a file.
It parses a record's headers first and steps over the payloads of records that the
query filters out, or whose payload it doesn't ask for.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from listing_lake.llm.common import broadcast_if_small, read_table
from listing_lake.session import cut_lineage, new_work_dir, small_batches

#: Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
END = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_records(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` the text of its WARC record, without the closing blank lines.

    Of equal payloads the page with the largest page_id holds the response. A
    null html counts as empty. Rows that repeat that page_id and payload are all
    responses.
    """
    body = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), body.alias("html")).withColumns(
        {"digest": F.sha1("html"), "n_bytes": F.octet_length("html")}
    )
    # Only payloads that really repeat are joined back, which needs a few narrow rows.
    holders = (
        pages.select("page_id", F.sha1(body).alias("digest"), F.octet_length(body).alias("n_bytes"))
        .where(F.col("n_bytes") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    name = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "n_bytes", F.lit(END * 2)
    )
    revisit = F.expr("coalesce(page_id != holder, false)")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    headers = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("holder"))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    return (
        digested.join(broadcast_if_small(cut_lineage(holders), 64), "digest", "left")
        .withColumn("block", block)
        .select(F.concat(F.concat_ws(END, *headers), F.lit(END * 2), "block").alias("value"))
    )


def write_archive(pages: DataFrame, path: str) -> None:
    """Write the WARC records of ``pages`` as files below ``path``, on any filesystem Spark can write."""
    archive_records(pages).write.option("lineSep", END * 2).text(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


#: Columns that a record's own headers give.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}


def read_headers(file: io.BufferedReader) -> dict[str, str]:
    """The header lines up to the next blank line, which is read too."""
    headers = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        headers[name.decode("latin-1").lower()] = value.strip().decode(errors="replace")
    return headers


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.names = re.sub("^file:/+", "/", path), schema.names
        self.allowed: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over tests of header columns for given values; Spark applies the other filters."""
        for test in filters:
            header = HEADERS.get(test.attribute[0]) if isinstance(test, (EqualTo, In)) else None
            if header is None:
                yield test
            else:
                values = set(test.value) if isinstance(test, In) else {test.value}
                self.allowed[header] = self.allowed.get(header, values) & values

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        files = [ArchiveFile(i.path) for i in found if i.is_file and i.size and i.base_name[0] not in "._"]
        return files or [ArchiveFile("")]  # Spark reads at least one partition

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as file:
            while line := file.readline():
                if not line.startswith(b"WARC/"):
                    continue  # the blank lines between records
                headers = read_headers(file)
                end = file.tell() + int(headers["content-length"])
                if all(headers.get(name) in values for name, values in self.allowed.items()):
                    yield self.row(file, headers, end)
                file.seek(end)

    def row(self, file: io.BufferedReader, headers: dict[str, str], end: int) -> tuple:
        row = {column: headers.get(header) for column, header in HEADERS.items()}
        n_bytes = None
        if headers.get("content-type", "").startswith("application/http"):
            file.readline()
            n_bytes = read_headers(file).get("content-length")
        row["payload_bytes"] = int(n_bytes or end - file.tell())
        if "payload" in self.names and row["record_type"] != "revisit":
            row["payload"] = file.read(end - file.tell())
        return tuple(row.get(name) for name in self.names)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row per record of uncompressed WARC files.

    With a schema that names only some columns, only those are read.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in HEADERS) + ", payload_bytes long, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return small_batches(spark.read.format("warc").load(path))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the records back and say what each holds.

    Size and digest of a response are those of the payload that was read.
    """
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
