"""WARC archives written and read as tables of records and chunks.

Archives of any writer can be read, compressed or not: records are told apart by
their stated lengths. A large payload becomes several rows, one for each chunk, so
no task holds a whole large record, and its digest grows chunk by chunk. Archives
are written with payloads above the chunk size in several segments, as the WARC
standard allows. Spark reads and writes the files, on any file system it knows.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import chunks_of
from blotter.session import materialize, run_dir

#: Characters of payload in one record.
CHUNK_CHARS = 1 << 20
#: Bytes of payload in one row of the chunk table.
CHUNK_BYTES = 1 << 20
_EMPTY_LINE = "\r\n\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = (
    "record_id string, segment int, chunk_no int, chunked boolean, record_type string, page_id long, url string, "
    "refers_to long, digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text or binary column in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = (F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write a record for each page (page_id, url, html) to gzip-compressed files.

    Of pages with equal html the largest page_id is stored as a response, the
    others as revisits that refer to it. NULL html is an empty payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    same = pages.groupBy("digest").agg(F.max("page_id").alias("first_page"), F.count("*").alias("pages")).where("pages > 1")
    pages = pages.join(materialize(same.drop("pages")), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_page"), F.col("page_id").isNull() & F.col("first_page").isNotNull())
    pages = pages.withColumn("revisit", revisit).withColumn("html", F.when(F.col("revisit"), "").otherwise(F.col("html")))
    last = F.greatest(F.ceil(F.length("html") / chunk_chars), F.lit(1)).cast("int")
    pages = pages.withColumn("id", F.uuid()).withColumn("chunks", last).withColumn("bytes", F.octet_length("html") + len(_HTTP_HEAD))
    parts = F.when(F.col("html") == "", F.array(F.lit(""))).otherwise(chunks_of(F.col("html"), chunk_chars))
    chunks = pages.select("*", F.posexplode(parts).alias("at", "part")).drop("html").withColumn("chunk", F.col("at") + 1)
    first, split = F.col("chunk") == 1, F.col("chunks") > 1
    block = F.when(first, F.concat(F.lit(_HTTP_HEAD), "part")).otherwise(F.col("part"))

    def field(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"))
        return line if when is None else F.when(when, line)

    head = F.concat_ws(
        "\r\n",  # NULL lines are left out
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("id")).otherwise(F.uuid()), F.lit(">"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "), first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        field("WARC-Segment-Number", F.col("chunk"), split),
        field("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), "id", F.lit(">")), ~first),
        field("WARC-Segment-Total-Length", F.col("bytes"), split & (F.col("chunk") == F.col("chunks"))),
        field("Page-ID", F.col("page_id"), first),
        field("Refers-To-Page-ID", F.col("first_page"), F.col("revisit")),
        field("WARC-Profile", F.lit(_SAME_PAYLOAD), F.col("revisit")),
        field("Content-Type", F.lit("application/http;msgtype=response"), first),
        field("Content-Length", F.octet_length(block)),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(_EMPTY_LINE), block, F.lit("\r\n"))
    chunks.select(record.alias("value")).write.option("lineSep", "\r\n").text(folder, compression="gzip")


def _row(head: bytes) -> tuple[dict[str, str], tuple]:
    """A record's header fields, by lower-case name, and the columns of the chunk table that come from them."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}

    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return fields, (
        fields.get("warc-type"),
        number("page-id"),
        fields.get("warc-target-uri"),
        number("refers-to-page-id"),
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    )


class _Records:
    """Cuts the bytes of one archive file, which arrive in parts, into rows of the chunk table."""

    def __init__(self, file: str, chunk_bytes: int) -> None:
        self.file, self.chunk_bytes = file, chunk_bytes
        self.held = b""
        self.left = -1  # bytes of the record still to come; negative between records
        self.in_http_head = False

    def add(self, data: bytes) -> Iterator[tuple]:
        held, at = self.held + data, 0
        while True:
            if self.left < 0:
                while held[at : at + 1] in (b"\r", b"\n"):
                    at += 1
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                if not held.startswith(b"WARC/", at):
                    raise ValueError(f"a WARC record's length differs from its header in {self.file}")
                fields, self.columns = _row(held[at:end])
                at, self.left, self.chunk = end + 4, int(fields["content-length"]), 0
                self.id = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
                self.segment = int(fields.get("warc-segment-number", 1))
                self.chunked = "warc-segment-number" in fields or self.left > self.chunk_bytes
                self.in_http_head = fields.get("content-type", "").startswith("application/http") and self.left > 0
            if self.in_http_head:
                end = held.find(b"\r\n\r\n", at, at + self.left)
                if end < 0 and len(held) - at < self.left:
                    break
                if end >= 0:
                    self.left -= end + 4 - at
                    at = end + 4
                self.in_http_head = False
            size = min(self.left, self.chunk_bytes)
            if len(held) - at < size:
                break
            self.chunk += 1
            yield (self.id, self.segment, self.chunk, self.chunked, *self.columns, held[at : at + size])
            at, self.left = at + size, self.left - size
            if self.left == 0:
                self.left = -1
        self.held = held[at:]

    def end(self) -> None:
        if self.left >= 0 or self.held.strip():
            raise ValueError(f"the last WARC record is cut short in {self.file}")


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the WARC files in ``folder``: one row for each chunk of each record.

    Columns: record_id (shared by a payload's segments and chunks), segment and
    chunk_no within it (from 1), chunked (whether there can be more rows),
    record_type, page_id and refers_to (NULL in other writers' archives), url,
    digest (as the header states it) and payload, without its HTTP header. A record
    whose length differs from its header fails the job.
    """
    names = [c.split(" ")[0] for c in _CHUNKS.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = None
        for batch in batches:
            for file, lines in batch.groupby("file", sort=False)["value"]:
                if records is None or records.file != file:
                    if records is not None:
                        records.end()
                    records = _Records(file, chunk_bytes)
                rows, size = [], 0
                for row in records.add(b"\n".join(lines) + b"\n"):
                    rows.append(row)
                    size += len(row[-1])
                    if size > chunk_bytes:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)
        if records is not None:
            records.end()

    lines = spark.read.option("lineSep", "\n").text(folder)
    placed = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("value"),
    )
    # Large files are read in blocks; sorting brings the blocks of a file together without holding it in memory.
    ordered = placed.repartition("file").sortWithinPartitions("file", "block", "place").select("file", "value")
    return ordered.mapInPandas(cut, _CHUNKS)


def _grow_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Length and digest of payloads whose chunks arrive in order, one record after another."""
    columns = ["record_id", "all_bytes", "all_digest"]
    record, size, digest = None, 0, hashlib.sha1()

    def done() -> tuple:
        return record, size, base64.b32encode(digest.digest()).decode()

    for batch in batches:
        ended = []
        for own, chunk in zip(batch["record_id"], batch["payload"]):
            if own != record:
                if record is not None:
                    ended.append(done())
                record, size, digest = own, 0, hashlib.sha1()
            size += len(chunk)
            digest.update(chunk)
        yield pd.DataFrame(ended, columns=columns)
    if record is not None:
        yield pd.DataFrame([done()], columns=columns)


def describe_records(chunks: DataFrame) -> DataFrame:
    """One row for each record of a chunk table, with payload_bytes and payload_digest in place of the payload."""
    chunked = F.col("chunked")
    # Stored once: payloads of one chunk are left out, as their digests are known.
    stored = materialize(
        chunks.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .withColumn("payload_digest", F.when(~chunked, base32_sha1(F.col("payload"))))
        .withColumn("payload", F.when(chunked, F.col("payload")))
    )
    ordered = (
        stored.where(chunked)
        .select("record_id", "segment", "chunk_no", "payload")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "segment", "chunk_no")
    )
    grown = ordered.mapInPandas(_grow_digests, "record_id string, all_bytes long, all_digest string")
    return (
        stored.where("segment = 1 and chunk_no = 1")
        .join(grown, "record_id", "left")
        .withColumn("payload_bytes", F.coalesce("all_bytes", "payload_bytes"))
        .withColumn("payload_digest", F.coalesce("all_digest", "payload_digest"))
        .drop("segment", "chunk_no", "chunked", "payload", "all_bytes", "all_digest")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each page's record."""
    folder = run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    records = materialize(describe_records(read_archives(spark, folder)))
    responses = records.where("record_type = 'response'")
    stored = responses.groupBy(F.col("payload_digest").alias("digest")).agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(stored, "digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).union(revisits.withColumnRenamed("digest", "payload_digest").select(columns))
