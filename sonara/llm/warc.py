"""Write web archives, and turn archives packed as one gzip stream into seekable ones with an offset index."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.stages import saved
from sonara.session import output_path, ship_code
from sonara.sources.tables import read_table

REVISIT_FROM = 100
FILE_RECORDS = 2000
PIECE = 1 << 16
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record per page as text: (page_id, record).

    Of pages with equal payloads of at least ``REVISIT_FROM`` bytes, the one with
    the smallest id is written in full and the others as revisits of it. Every
    record carries the length and SHA-256 digest of its full payload. A null
    page is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumn("bytes", F.octet_length("payload")).withColumn(
        "digest", F.sha2(F.col("payload").cast("binary"), 256))
    repeated = saved(
        sized.where(F.col("bytes") >= REVISIT_FROM).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "repeated")
    known = sized.join(repeated, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " "),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\nX-Payload-Length: "), F.col("bytes"),
        F.lit("\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    return known.select("page_id", F.concat(header, body, F.lit("\r\n\r\n")).alias("record"))


def write_monolithic(records: DataFrame, path: str) -> None:
    """Write archives that are one gzip stream each, as simple tools leave them.

    The last byte of a record is the line end that Spark's text writer adds.
    """
    records.select(F.expr("left(record, length(record) - 1)")).write.option("compression", "gzip").option(
        "lineSep", "\n").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record of an inflated archive: its headers, its body and all its bytes; None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    headers = dict(line.decode("utf-8").rstrip("\r\n").split(": ", 1) for line in lines[1:-1])
    size = int(headers["Content-Length"])
    body = stream.read(size)
    end = stream.read(4)
    if len(body) != size or end != b"\r\n\r\n":
        raise ValueError(f"archive cut off in record {headers.get('WARC-Record-ID')}")
    return headers, body, b"".join(lines) + body + end


def member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends in a zero byte.

    A member ends with its length, lowest byte first, so only those of 16 MB and
    more need an empty member behind them.
    """
    packed = gzip.compress(data, 6, mtime=0)
    return packed if packed[-1] == 0 else packed + EMPTY_MEMBER


def _repack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            number, rows, held = 0, [], 0
            with gzip.open(io.BytesIO(content)) as stream:
                while record := read_record(stream):
                    packed = member(record[2])
                    rows.append((path, number, packed))
                    number, held = number + 1, held + len(packed)
                    if held > 4 << 20:
                        yield pd.DataFrame(rows, columns=["source", "number", "member"])
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=["source", "number", "member"])


def members_of(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and inflated bytes of each record's member; an empty member counts with the one before it."""
    start, end, held = 0, 0, b""
    while end < len(content):
        inflater, at, parts = zlib.decompressobj(31), end, []
        while not inflater.eof:
            if at >= len(content):
                raise ValueError("archive cut off inside a member")
            parts.append(inflater.decompress(content[at : at + PIECE]))
            at = min(at + PIECE, len(content))
        data = b"".join(parts)
        if data and held:
            yield start, end - start, held
        if data:
            start, held = end, data
        end = at - len(inflater.unused_data)
    if held:
        yield start, end - start, held


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            rows = [(archive, start, length, read_record(io.BytesIO(data))[0]["WARC-Record-ID"]) for start, length, data in members_of(content)]
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id"])


def _archives(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/archives")
    return files.select(F.regexp_extract("path", r"archive=(-?\d+)", 1).cast("long").alias("archive"), "content")


def normalise_archives(spark: SparkSession, monolithic: str, path: str) -> DataFrame:
    """Rewrite each archive under ``monolithic`` with one gzip member per record; returns the index.

    Each whole-file stream is inflated once, record by record, and written by the
    task that reads it, so no archive is shuffled. Archives go to ``path``/archives, the
    index (archive, offset, length, record_id) to ``path``/index: reading ``length`` bytes
    at ``offset`` gives one record. Files without records give no rows, and records with
    equal ids one row each. An archive must fit in one task's memory while packed, so cut
    larger crawls into files of usual size (about 1 GB) first.
    """
    ship_code(spark)
    files = spark.read.format("binaryFile").load(monolithic).select("path", "content")
    packed = files.mapInPandas(_repack, "source string, number long, member binary")
    # Every member ends in a zero byte; written as the line end, it joins the members without a gap.
    lines = packed.select(F.xxhash64("source").alias("archive"), "number", F.expr("substring(member, 1, length(member) - 1)").cast("string").alias("value"))
    lines.sortWithinPartitions("archive", "number").select("archive", "value").write.partitionBy(
        "archive").option("lineSep", "\0").text(f"{path}/archives")
    _archives(spark, path).mapInPandas(_index, "archive long, offset long, length long, record_id string").write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "offset", "length", "page", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            rows = []
            for start, length, data in members_of(content):
                headers, body, _ = read_record(io.BytesIO(data))
                digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(headers["X-Payload-Length"])
                if headers["WARC-Type"] == "response" and (hashlib.sha256(body).hexdigest(), len(body)) != (digest, size):
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
                page, origin = (headers.get(h, "").removeprefix("<urn:page:").removesuffix(">") or None for h in ("WARC-Record-ID", "WARC-Refers-To"))
                rows.append((archive, start, length, page, size, digest, headers["WARC-Type"], origin))
            yield pd.DataFrame(rows, columns=columns)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of normalised archives that their index lists, each checked against its digest.

    Members are read where their archive is. Only what describes them is joined to the index.
    """
    ship_code(spark)
    found = _archives(spark, path).mapInPandas(
        _records, "archive long, offset long, length long, page string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    listed = spark.read.parquet(f"{path}/index").select("archive", "offset", "length")
    return found.join(listed, ["archive", "offset", "length"]).drop("archive", "offset", "length")


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list what can be read back from them."""
    base = output_path(spark, "warc")
    pages = read_table(spark, tables, "pages")
    write_monolithic(page_records(pages), f"{base}/monolithic")
    normalise_archives(spark, f"{base}/monolithic", f"{base}/normalised")
    return read_archives(spark, f"{base}/normalised").select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
