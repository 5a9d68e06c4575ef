"""Write web pages to WARC 1.1 archives and read archives into DataFrames.

Each record is a separate gzip member, so an index can address it by offset. Archives are written
as part files in a folder and keep their Spark-generated names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nvl,
    sha2,
    struct,
    timestamp_seconds,
    unhex,
)

from tripleloom import files
from tripleloom.functions.times import format_utc_timestamp
from tripleloom.llm.batches import Batches, Columns, map_batches, map_texts
from tripleloom.operators.joins import spread_join
from tripleloom.workspace import materialize_lookup_table, materialize

RECORDS_PER_ARCHIVE = 2000
RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, url string, "
    "date string, page_id long, refers_to string, payload_digest string, payload_bytes long, "
    "payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 31
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_READ_BYTES = 16 * 1024
_RECORDS_PER_BATCH = 500


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes a response record, and the others become
    revisit records that refer to it and have no payload.

    Null HTML defaults to empty, a null URL to ``about:blank`` and a null timestamp to the epoch.
    Rows with a null id are dropped, and duplicate rows produce duplicate records. Rows that share
    only an id are treated as separate captures.
    """
    timestamp = coalesce(captured_at, timestamp_seconds(lit(0)))
    captures = pages.filter(col("page_id").isNotNull()).select(
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        format_utc_timestamp(timestamp).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("text"),
    )
    # Deduplicate on SHA-256, because the SHA-1 that the format prescribes has known collisions.
    captures = captures.withColumn("digest", unhex(sha2("text", 256)))
    digests = captures.filter(length("text") >= min_revisit_bytes).select(
        "digest", struct("page_id", "url", "date").alias("page")
    )
    digests = materialize(digests, "payload-digests")
    originals = digests.groupBy("digest").agg(F.max("page").alias("original"))
    revisits = (
        spread_join(digests, originals, "digest")
        .filter(col("page.page_id") != col("original.page_id"))
        .select("page.page_id", "digest", "original")
        .distinct()
    )
    with_originals = captures.join(
        materialize_lookup_table(revisits, "revisits"), ["page_id", "digest"], "left"
    )
    # Spark's text writer passes bytes through; lineSep restores the NUL `_compress_record` strips.
    (
        map_texts(with_originals.drop("digest"), _serialize_pages, "value binary")
        .select(col("value").cast("string"))
        .write.option("maxRecordsPerFile", records_per_archive)
        .text(folder, compression="none", lineSep="\0")
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the gzipped or uncompressed archives in ``folder`` as rows of `RECORD_SCHEMA`.

    ``offset`` and ``length`` give the byte range of the record or its gzip member. Revisit records
    use their declared digest and have no payload; all other digests are computed. Each task holds
    one archive in memory at a time, and fails if it is truncated or a payload does not match its
    declared digest.
    """

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _parse_archive(path, content.as_py(), payloads)
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    yield {
                        name: [record[name] for record in chunk] for name in chunk[0]
                    }

    archives = spark.read.format("binaryFile").load(files.escape_glob(folder))
    return map_batches(archives.select("path", "content"), parse_batches, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``refers_to_page`` from its response record."""
    responses = (
        records.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(
            F.max("page_id").alias("refers_to_page"),
            F.max("payload_bytes").alias("full_bytes"),
        )
    )
    is_revisit = col("refers_to").isNotNull()
    return (
        spread_join(records.filter(is_revisit), responses, "refers_to", "left")
        .withColumn("payload_bytes", nvl("payload_bytes", "full_bytes"))
        .drop("full_bytes")
        .unionByName(records.filter(~is_revisit), allowMissingColumns=True)
    )


def _serialize_pages(chunk: pa.RecordBatch) -> Columns:
    return {"value": [_compress_record(_record(page)) for page in chunk.to_pylist()]}


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing NUL byte.

    The last byte of a gzip member is NUL for inputs under 16 MiB. When it is not, an empty member,
    which always ends in NUL, is appended first.
    """
    member = zlib.compress(record, _GZIP_LEVEL, _GZIP)
    return (member + zlib.compress(b"", _GZIP_LEVEL, _GZIP) if member[-1] else member)[
        :-1
    ]


def _record(page: Mapping) -> bytes:
    payload = page["text"]
    original = page["original"]
    digest = _digest(page["text"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_header_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _escape_header_uri(url: str) -> str:
    """Percent-encode spaces and control characters so the URL cannot terminate its header field."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record_id(page: Mapping, payload_digest: str) -> str:
    name = f"{page['page_id']} {page['date']} {payload_digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_archive(path: str, content: bytes, payloads: bool) -> Iterator[dict]:
    if content.startswith(_GZIP_MAGIC):
        records = (
            (start, end, fields, block)
            for start, end, member in _iter_gzip_members(path, content)
            for _, _, fields, block in _parse_uncompressed_records(path, member)
        )
    else:
        records = _parse_uncompressed_records(path, content)
    for start, end, fields, block in records:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        is_revisit = fields.get("warc-type") == "revisit"
        digest = (digest_match and digest_match[1]) if is_revisit else _digest(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError(f"{path} has a wrong payload digest at byte {start}")
        yield {
            "archive": path,
            "offset": start,
            "length": end - start,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": None if is_revisit else len(payload),
            "payload": payload if payloads and not is_revisit else None,
        }


def _iter_gzip_members(path: str, content: bytes) -> Iterator[tuple[int, int, bytes]]:
    offset = 0
    while offset < len(content):
        start = offset
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        while not decompressor.eof:
            if not (compressed := content[offset : offset + _READ_BYTES]):
                raise ValueError(f"{path} is cut off after byte {start}")
            parts.append(decompressor.decompress(compressed))
            offset += len(compressed) - len(decompressor.unused_data)
        yield start, offset, b"".join(parts)


def _parse_uncompressed_records(
    path: str, data: bytes
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    end = 0
    while (start := end) < len(data):
        header_end = data.find(_BLANK_LINE, start)
        if header_end < 0 or not data.startswith(b"WARC/", start):
            raise ValueError(f"{path} has a record without a header")
        lines = data[start:header_end].decode(errors="replace").split("\r\n")[1:]
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + max(int(fields.get("content-length", 0)), 0)
        if not data.startswith(_BLANK_LINE, block_end):
            raise ValueError(f"{path} has a record that is cut off")
        end = block_end + len(_BLANK_LINE)
        yield start, end, fields, data[block_start:block_end]
