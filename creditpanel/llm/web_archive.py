"""Web archives of pages, with a two-level index of captures.

Pages are written as WARC records, each a gzip member of its own, through Spark's
text writer, so archives can lie in any file system that Spark writes.  A zero byte
ends each member; gzip readers skip it.  A page whose payload was already archived
is written as a short revisit record.

The index sorts captures by URL with the host reversed, so that a site's pages are
neighbours.  Runs of sorted lines form compressed blocks, and a sparse directory
holds the first key of each block.  A lookup searches the directory, then one
block, then cuts the record out of its archive.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpanel.session import scratch_path

#: Payloads shorter than this are always stored in full.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 2000
CAPTURES_PER_BLOCK = 1000
_GZIP = 31  # window bits of a gzip member, for zlib

_CAPTURES = ("key string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
             "payload_digest string, file string, offset long, length long")


def _unsafe(found: re.Match) -> str:
    return "".join(f"%{b:02X}" for b in found[0].encode())


def url_key(url: str) -> str:
    """The sort key of a URL: host parts reversed, then path and query."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _compressed(content: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, _GZIP)
    return packer.compress(content) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", _unsafe, url))
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    record = "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    packed = _compressed(record)
    # A member ends with the length of its contents, whose last byte is 0 below 16 MB.
    return packed if packed[-1] == 0 else packed + _compressed(b"")


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> None:
    """Archive every page below the new ``folder``; null HTML is an empty payload.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the page with the
    least id is stored and the others revisit it.  Repeated rows of that page are
    stored each.  ``date`` is the capture time written in every record.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("least"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("least")), F.col("least"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                columns = [c.to_pylist() for c in batch.slice(first, 500).columns]
                # The line separator of the files puts back the last byte, so that members stand back to back.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_record(*row, date)[:-1] for row in zip(*columns)], pa.binary())], names=["value"])

    (rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
     .mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """``(offset, length, record)`` of every gzip member that is not empty."""
    at, view = 0, memoryview(content)
    while at < len(content):
        start, unpacker, parts = at, zlib.decompressobj(_GZIP), []
        while not unpacker.eof:
            chunk = view[at:at + 8192]
            if not chunk:
                raise ValueError(f"the record at byte {start} is cut short")
            parts.append(unpacker.decompress(chunk))
            at += len(chunk)
        at -= len(unpacker.unused_data)
        if record := b"".join(parts):
            yield start, at - start, record


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record and its payload, without the HTTP header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page(uri: str | None) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">") if uri else ""
    return int(number) if number else None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived record, read from the archives; stored payloads are digested anew."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for offset, length, record in members(content.as_py()):
                    fields, payload = read_record(record)
                    stored, url = fields["WARC-Type"] == "response", fields.get("WARC-Target-URI")
                    rows.append((
                        url_key(url or ""), _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"],
                        _page(fields.get("WARC-Refers-To")), len(payload) if stored else int(fields["X-Payload-Length"]),
                        hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][7:],
                        path, offset, length))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = [c.split()[0] for c in _CAPTURES.split(", ")]
    kinds = [pa.int64() if c.endswith("long") else pa.string() for c in _CAPTURES.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(parse, _CAPTURES)


def write_index(captures: DataFrame, folder: str) -> None:
    """Write captures, sorted by key, as compressed blocks with their first keys below ``folder``."""
    names = captures.columns

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), CAPTURES_PER_BLOCK):
                rows = batch.slice(first, CAPTURES_PER_BLOCK).to_pylist()
                lines = "\n".join(json.dumps([row[n] for n in names]) for row in rows)
                yield pa.RecordBatch.from_arrays([pa.array([rows[0]["key"]]), pa.array([rows[-1]["key"]]),
                                                  pa.array([zlib.compress(lines.encode())])], names=["first_key", "last_key", "block"])

    (captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(compress, "first_key string, last_key string, block binary").write.parquet(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of an index."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                rows = [json.loads(line) for line in zlib.decompress(block.as_py()).splitlines()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = [c.split()[0] for c in _CAPTURES.split(", ")]
    kinds = [pa.int64() if c.endswith("long") else pa.string() for c in _CAPTURES.split(", ")]
    return spark.read.parquet(folder).select("block").mapInArrow(expand, _CAPTURES)


def find_page(spark: SparkSession, index_folder: str, url: str) -> bytes | None:
    """The latest-numbered capture of one URL: its payload, or None when it was never archived.

    Only blocks whose key range holds the URL are read, and of an archive only the
    bytes of the record.  A revisit leads to the payload it refers to; finding that one reads the whole index.
    """
    key = url_key(re.sub(r"[\x00-\x20\x7f]", _unsafe, url))
    names = [c.split()[0] for c in _CAPTURES.split(", ")]
    captures = []
    for row in (spark.read.parquet(index_folder).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
                .select("block").toLocalIterator()):
        lines = [json.loads(line) for line in zlib.decompress(row["block"]).splitlines()]
        at = bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            captures.append(dict(zip(names, lines[at])))
            at += 1
    if not captures:
        return None
    capture = max(captures, key=lambda c: -1 if c["page_id"] is None else c["page_id"])
    if capture["refers_to"] is not None:
        capture = (read_index(spark, index_folder).where(F.col("page_id") == capture["refers_to"])
                   .where("record_type = 'response'").first().asDict())
    path = spark._jvm.org.apache.hadoop.fs.Path(capture["file"])
    archive = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        archive.seek(capture["offset"])
        member = bytes(archive.readNBytes(capture["length"]))
    finally:
        archive.close()
    return read_record(zlib.decompress(member, _GZIP))[1]


def archived_captures(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, index the archives, and return every capture from the index."""
    spark = pages.sparkSession
    archives, index = scratch_path(spark, "archives"), scratch_path(spark, "capture-index")
    write_archives(pages, archives)
    write_index(read_captures(spark, archives), index)
    return read_index(spark, index)
