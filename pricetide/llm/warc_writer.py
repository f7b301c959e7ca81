"""Write pages as WARC records in ZIP packages, deduplicating payloads.

Packages follow the WACZ layout. The archive is stored without ZIP compression, each record is
gzipped individually, and the index holds each record's byte range.
"""

import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricetide.folders import make_folder
from pricetide.llm.columns import iter_text_chunks
from pricetide.llm.warc_records import (
    GZIP_WINDOW,
    PAGE_ID_FIELD,
    Record,
    encode_digest,
    qualify_path,
    resolve_filesystem,
)
from pricetide.operators.joins import lookup_join
from pricetide.workspace import ScratchSpace, register_pickle_by_value

PACKAGE_BYTES = 1_000_000_000
MANIFEST_FOLDER = "manifest"
MANIFEST_SCHEMA = "package string, n_records bigint"
REVISIT_MIME = "warc/revisit"

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_COMPRESSION_LEVEL = 3
# Capped because each package's index is sorted in memory.
_MAX_RECORDS_PER_PACKAGE = 250_000


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to packages in a shared directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is written
    as a response and the rest as revisits of it. Each task attempt uses unique file names, and
    Spark commits a manifest of completed packages, so orphaned files from a lost executor are
    never read. The write fails if the directory already has a manifest.

    Null HTML is written as an empty payload, and a null id or URL is omitted from the record. Null
    ids sort last, and rows tied for the lowest id are all responses. URLs are percent-encoded as
    needed. Pages are never truncated, extra columns are ignored, and empty input produces no
    packages.
    """
    register_pickle_by_value()
    spark = pages_df.sparkSession
    output_uri = qualify_path(spark, output_dir)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads_df = pages_df.selectExpr(
        "page_id", "url", "nvl(binary(html), X'') AS payload"
    )
    # Deduplicate on SHA-256. Archives store SHA-1, but it is vulnerable to collision attacks.
    payloads_df = payloads_df.withColumn("identity", expr("unhex(sha2(payload, 256))"))
    originals_df = (
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(expr("min(page_id) AS original_id"), expr("count(*) AS copies"))
        .filter("copies > 1 AND original_id IS NOT NULL")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_text_chunks(batches, "payload")
        )
        for first_row in rows:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            count = _write_package(
                f"{output_uri}/{name}",
                chain([first_row], rows),
                capture_time,
                package_bytes,
            )
            yield pa.record_batch({"package": [name], "n_records": [count]})

    make_folder(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        originals_df = scratch.materialize(originals_df, "shared-payloads")
        records_df = lookup_join(
            payloads_df, originals_df, ["identity"], "left"
        ).selectExpr(
            "page_id",
            "url",
            "payload",
            "unhex(sha1(payload)) AS sha1",
            "if(page_id <=> original_id, NULL, original_id) AS original_id",
        )
        records_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{output_dir}/{MANIFEST_FOLDER}"
        )


def _write_package(
    uri: str, pages: Iterator[dict], capture_time: datetime, package_bytes: int
) -> int:
    """Write pages to one package until its size or record limit is hit. Return the record count."""
    file_system, path = resolve_filesystem(uri)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines, offset = [], 0
    with file_system.open_output_stream(path) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                record = _build_record(page, warc_date)
                compressed = zlib.compress(
                    record.serialise(), _COMPRESSION_LEVEL, GZIP_WINDOW
                )
                index_lines.append(
                    _format_index_line(record, cdx_timestamp, offset, len(compressed))
                )
                offset += archive.write(compressed)
                if (
                    offset >= package_bytes
                    or len(index_lines) == _MAX_RECORDS_PER_PACKAGE
                ):
                    break
        package.writestr(_INDEX, "".join(sorted(index_lines)))
        resources = [
            {"path": m.filename, "bytes": m.file_size} for m in package.infolist()
        ]
        descriptor = {
            "profile": "data-package",
            "created": warc_date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_record(page: dict, warc_date: str) -> Record:
    digest = encode_digest(page["sha1"])
    is_revisit = page["original_id"] is not None

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {warc_date} {digest}').urn}>"
        )

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not is_revisit:
        return Record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"]),
    }
    return Record(fields | revisit_fields, http_header)


def _format_index_line(
    record: Record, cdx_timestamp: str, offset: int, length: int
) -> str:
    url = record.fields["WARC-Target-URI"]
    entry = {
        "url": url,
        "mime": (
            REVISIT_MIME if record.fields["WARC-Type"] == "revisit" else "text/html"
        ),
        "digest": record.fields["WARC-Payload-Digest"],
        "offset": offset,
        "length": length,
        "filename": _ARCHIVE.rpartition("/")[2],
    }
    return f"{(url or '-').lower()} {cdx_timestamp} {json.dumps(entry)}\n"
