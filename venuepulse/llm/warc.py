"""Web archives in WARC format with a two-level capture index.

:func:`write_archives` stores every page as one gzip-compressed WARC record; pages
whose payload another page already has become revisit records that refer to it.
:func:`read_archives` parses the files back and :func:`write_index` sorts their
records by reversed-host URL key into compressed blocks of lines. The first key of
each block forms a sparse directory, so :class:`CaptureIndex` finds a URL by binary
search in the directory, then in one block, and reads only that record's bytes.

Defined results: a null payload is stored as an empty one, a null URL has an empty
key. Pages that repeat an id and payload are all responses. An empty table gives an
archive folder without records and an index without blocks.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 * 2**20  # of payload on average; readers load a file whole, and none of over 2 GB
RECORDS_PER_FILE = 10_000
LINES_PER_BLOCK = 3_000
GZIP = 31  # zlib's window setting for gzip members
LEVEL = 3
READ_AHEAD = 16_384
URN = "urn:x-page:"
CAPTURE = ("key string, page_id string, url string, record_type string, refers_to string, payload_bytes long, "
           "payload_digest string, file string, offset long, length long")
BLOCK = "first_key string, last_key string, lines binary"


def url_key(url: str | None) -> str:
    """``https://news.example.org/a?b`` as ``org,example,news)/a?b``, so that a site's pages sort together."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a URL: keep the text as its own key
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}" if host else (url or "")


def _encoded(url: str) -> str:
    """The address as archives hold it, with spaces and letters outside ASCII percent-encoded."""
    return quote(url, safe="%/:=&?~#+!$,;@()*[]'")


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One record as gzip members whose last byte is zero."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_sha1(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {_encoded(url)}")
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <{URN}{refers_to}>"]
    raw = "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    member = packer.compress(raw) + packer.flush()
    if member[-1]:  # a member ends with its size, whose last byte is zero below 16 MB; an empty member always does
        empty = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
        member += empty.compress(b"") + empty.flush()
    return member


def _records(batches: Iterator[pa.RecordBatch], date: str):
    for batch in batches:
        records = [
            _record(page_id.as_py(), url.as_py(), (payload.as_py() or "").encode(), refers_to.as_py(), date)[:-1]
            for page_id, url, payload, refers_to in zip(*batch.columns)]
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def write_archives(
    pages: DataFrame, target: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write ``pages`` below ``target``, a folder that must not exist yet.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    stored; the others refer to it. Spark's text writer commits the files, so a lost executor
    leaves no partial archive: records are written as lines that end with the zero byte.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    newest = (
        digests.where(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    )
    revisits = (
        digests.join(newest, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to").distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest"))
    rows = (
        pages.withColumn("digest", F.sha1(payload)).join(revisits.hint("shuffle_hash"), same, "left")
        .select("page_id", "url", "html", "refers_to")
    )
    # The join deals the pages by hash, so that every file gets pages of all sizes.
    mean = pages.agg(F.avg(F.octet_length(payload))).collect()[0][0]
    records = max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / max(mean or 0, 1))))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.mapInArrow(partial(_records, date=date), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records).text(target))


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts, end = zlib.decompressobj(GZIP), [], at
        while not unpacker.eof:
            if end >= len(view):
                raise ValueError(f"the archive ends inside the record at byte {at}")
            parts.append(unpacker.decompress(view[end:end + READ_AHEAD]))
            end += READ_AHEAD
        end = min(end, len(view)) - len(unpacker.unused_data)
        yield at, end - at, b"".join(parts)
        at = end


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _captures(batches: Iterator[pa.RecordBatch]):
    names = [field.split()[0] for field in CAPTURE.split(", ")]
    for batch in batches:
        for file, content in zip(*batch.columns):
            rows = []
            for offset, length, raw in _members(content.as_py()):
                if not raw:
                    continue
                warc, http, payload = parse_record(raw)
                response = warc["WARC-Type"] == "response"
                url = warc.get("WARC-Target-URI")
                rows.append((
                    url_key(url), warc["WARC-Record-ID"][1 + len(URN):-1], url, warc["WARC-Type"],
                    None if response else warc["WARC-Refers-To"][1 + len(URN):-1],
                    len(payload) if response else int(http["Content-Length"]),
                    _sha1(payload) if response else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                    file.as_py(), offset, length))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if any(v is not None for v in c) else pa.array(c, pa.string())
                                                  for c in zip(*rows)], names=names)


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """One row per record below ``target``, parsed from the files; digests of responses are computed anew."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(target)
    return files.select("path", "content").mapInArrow(_captures, CAPTURE)


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Sorted index lines in compressed blocks."""
    def block(lines: list[tuple[str, str]]) -> pa.RecordBatch:
        packed = zlib.compress("\n".join(line for _, line in lines).encode())
        return pa.RecordBatch.from_pydict({"first_key": [lines[0][0]], "last_key": [lines[-1][0]], "lines": [packed]})

    waiting: list[tuple[str, str]] = []
    for batch in batches:
        waiting += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        while len(waiting) >= LINES_PER_BLOCK:
            yield block(waiting[:LINES_PER_BLOCK])
            del waiting[:LINES_PER_BLOCK]
    if waiting:
        yield block(waiting)


def write_index(captures: DataFrame, target: str) -> None:
    """Sort the records of :func:`read_archives` by URL key and store them in compressed blocks."""
    line = F.to_json(F.struct(*captures.columns))
    (captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .select("key", line.alias("line")).mapInArrow(_blocks, BLOCK).write.parquet(target))


def _lines(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for lines in batch.column(0):
            yield pa.RecordBatch.from_pydict({"line": zlib.decompress(lines.as_py()).decode().split("\n")})


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """All records of an index, with the columns of :func:`read_archives`."""
    lines = spark.read.schema(BLOCK).parquet(target).select("lines").mapInArrow(_lines, "line string")
    return lines.select(F.from_json("line", CAPTURE).alias("capture")).select("capture.*")


class CaptureIndex:
    """Looks up single URLs; keeps only the first key of each block, one per 3,000 records."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.blocks = spark.read.schema(BLOCK).parquet(target)
        self.first_keys = [row["first_key"] for row in self.blocks.select("first_key").orderBy("first_key").collect()]

    def find(self, url: str) -> list[dict]:
        """The records of ``url``, whatever their scheme or fragment."""
        key = url_key(_encoded(url))
        low = max(0, bisect.bisect_left(self.first_keys, key) - 1)  # the block before may end with the key
        high = bisect.bisect_right(self.first_keys, key)
        if high <= low:
            return []
        near = self.blocks.where(F.col("first_key").between(self.first_keys[low], self.first_keys[high - 1]))
        lines = near.where(F.col("last_key") >= key).select("lines").mapInArrow(_lines, "line string")
        found = lines.select(F.from_json("line", CAPTURE).alias("capture")).select("capture.*").where(F.col("key") == key)
        return [row.asDict() for row in found.collect()]

    def read(self, capture: dict) -> bytes:
        """The payload of a response, by reading only its range of the archive."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            data = bytes(stream.readNBytes(capture["length"]))
        finally:
            stream.close()
        return parse_record(zlib.decompress(data, GZIP))[2]
