"""Read WARC records directly from ZIP packages without extracting them.

Each package's central directory and indexes are first read into a table of byte ranges. The ranges
are partitioned by package and offset bucket, so a large package is split across many tasks and
each task reads only its own ranges. Revisits are joined to their responses on range metadata
alone, so payloads are never shuffled.
"""

import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import batched
from posixpath import basename
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.folders import path_exists
from pricetide.llm.columns import CHUNK_BYTES
from pricetide.llm.warc_records import (
    BLANK_LINE,
    GZIP_WINDOW,
    PAGE_ID_FIELD,
    Record,
    qualify_path,
    parse_header,
    payload_digest,
    resolve_filesystem,
)
from pricetide.llm.warc_writer import MANIFEST_FOLDER, MANIFEST_SCHEMA, REVISIT_MIME
from pricetide.llm.zip_directory import DEFLATED, STORED, Member, iter_members
from pricetide.operators.joins import lookup_join
from pricetide.session import get_shuffle_partitions
from pricetide.workspace import materialize, register_pickle_by_value

COALESCED_READ_BYTES = 1_000_000

_RANGE_SCHEMA = (
    "package string, offset bigint, length bigint, digest string, is_revisit boolean"
)
_RECORD_SCHEMA = """
    package string, offset bigint, record_id string, record_type string, url string, date string,
    page_id bigint, refers_to bigint, payload binary, payload_digest string, intact boolean
"""
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 16
_RANGES_PER_BATCH = 10_000


class _RecordRange(NamedTuple):
    offset: int
    length: int
    digest: str | None
    is_revisit: bool


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ``package`` URIs from a directory's manifest, falling back to all WACZ and ZIP files."""
    manifest_path = f"{input_dir}/{MANIFEST_FOLDER}"
    if path_exists(spark, manifest_path):
        uri = concat(lit(f"{qualify_path(spark, input_dir)}/"), "package")
        return (
            spark.read.schema(MANIFEST_SCHEMA)
            .parquet(manifest_path)
            .select(uri.alias("package"))
        )
    files_df = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{wacz,zip}")
    return files_df.selectExpr("_metadata.file_path AS package")


def list_record_ranges(packages_df: DataFrame) -> DataFrame:
    """Return ``package, offset, length, digest, is_revisit`` for every indexed record.

    Indexes are plain or gzipped CDXJ members. Archives not referenced by any index are scanned
    sequentially instead. The job fails with the package URI if a package is corrupt or applies
    ZIP compression to its archives, which prevents range reads.
    """
    register_pickle_by_value()
    schema = to_arrow_schema(StructType.fromDDL(_RANGE_SCHEMA))

    def list_partition_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["package"].to_pylist()):
            with _wrap_read_errors(uri), _open(uri) as file:
                for ranges in batched(_iter_package_ranges(file), _RANGES_PER_BATCH):
                    yield pa.record_batch(
                        [[uri] * len(ranges), *zip(*ranges)], schema=schema
                    )

    partitioned_df = packages_df.repartition(
        get_shuffle_partitions(packages_df.sparkSession), "package"
    )
    return materialize(
        partitioned_df.mapInArrow(list_partition_ranges, _RANGE_SCHEMA), "record-ranges"
    )


def read_records(
    ranges: DataFrame, stretch_bytes: int = COALESCED_READ_BYTES
) -> DataFrame:
    """Read one record per row of ``ranges``, which may be any subset of the listed ranges.

    ``payload`` excludes the HTTP header. A revisit takes its payload from the original record with
    the same digest, and ``refers_to`` is that record's page id. Both are null if the original is
    not in ``ranges``. ``payload_digest`` is computed from the bytes read, and ``intact`` indicates
    whether it matches the record's declared SHA-1 digest, if there is one.
    """
    register_pickle_by_value()
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    non_revisits_df = ranges.where("NOT is_revisit")
    revisits_df = ranges.where("is_revisit")
    originals_df = non_revisits_df.groupBy("digest").agg(
        expr("min(struct(package, offset, length)) original")
    )
    revisits_df = lookup_join(revisits_df, originals_df, ["digest"], "left")
    offset_bucket = floor(col("offset") / stretch_bytes)
    partitioned_df = (
        non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)
        .repartition(
            get_shuffle_partitions(ranges.sparkSession), "package", offset_bucket
        )
        .sortWithinPartitions("package", "offset")
        .select("package", "offset", "length", "original")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cached = lru_cache(maxsize=8)(_open)

        @lru_cache(maxsize=8)
        def read_record(package: str, offset: int, length: int) -> Record:
            with _wrap_read_errors(package):
                data = open_cached(package).read_at(length, offset)
                is_gzipped = data.startswith(_GZIP_MAGIC)
                return Record.parse(
                    zlib.decompress(data, GZIP_WINDOW) if is_gzipped else data
                )

        for batch in batches:
            rows, buffered_bytes = [], 0
            for package, offset, length, original in zip(*batch.to_pydict().values()):
                record = read_record(package, offset, length)
                rows.append(
                    _record_to_row(
                        package, offset, record, original and read_record(**original)
                    )
                )
                buffered_bytes += len(rows[-1]["payload"] or b"")
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return partitioned_df.mapInArrow(read_partition, _RECORD_SCHEMA)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def _wrap_read_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, KeyError, zlib.error) as exc:
        raise ValueError(f"{uri} cannot be read: {exc}") from exc


def _record_to_row(
    package: str, offset: int, record: Record, original: Record | None
) -> dict:
    fields = record.fields
    payload_record = original if fields.get("warc-type") == "revisit" else record
    payload = payload_record and payload_record.payload()
    digest = payload_record and payload_digest(payload)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    return {
        "package": package,
        "offset": offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_page_id(record),
        "refers_to": original and _parse_page_id(original),
        "payload": payload,
        "payload_digest": digest,
        "intact": (
            digest == expected_digest
            if payload_record and algorithm == "sha1"
            else None
        ),
    }


def _parse_page_id(record: Record) -> int | None:
    text = record.fields.get(PAGE_ID_FIELD.lower(), "")
    return int(text) if text.removeprefix("-").isdecimal() else None


def _iter_package_ranges(file: pa.NativeFile) -> Iterator[_RecordRange]:
    members = list(iter_members(file))
    archives = {
        basename(m.name): m for m in members if m.name.endswith((".warc", ".warc.gz"))
    }
    if compressed := [
        archive.name for archive in archives.values() if archive.method != STORED
    ]:
        raise ValueError(f"{compressed[0]} is compressed as a whole.")
    data_offsets = {
        name: archive.data_offset(file) for name, archive in archives.items()
    }

    indexes = (
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    )
    for line in (line for index in indexes for line in _iter_index_lines(file, index)):
        if (json_start := line.find(b" {")) > 0 and not line.startswith(b"!"):
            entry = json.loads(line[json_start:])
            name = basename(entry["filename"])
            archives.pop(name, None)
            offset = data_offsets[name] + int(entry["offset"])
            length = int(entry["length"])
            is_revisit = entry.get("mime") == REVISIT_MIME
            yield _RecordRange(
                offset, length, _strip_digest_prefix(entry.get("digest")), is_revisit
            )
    for name, archive in archives.items():
        yield from _scan_archive(
            file, data_offsets[name], data_offsets[name] + archive.stored_bytes
        )


def _strip_digest_prefix(digest: str | None) -> str | None:
    return digest and digest.rpartition(":")[2]


def _pieces(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, _READ_BYTES):
        yield file.read_at(min(_READ_BYTES, end - offset), offset)


def _inflate(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a stream that may consist of several members."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _iter_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    start = index.data_offset(file)
    chunks = _pieces(file, start, start + index.stored_bytes)
    partial_line = b""
    if index.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if index.name.endswith(".gz"):
        chunks = _inflate(chunks, GZIP_WINDOW)
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _scan_archive(file: pa.NativeFile, offset: int, end: int) -> Iterator[_RecordRange]:
    """Scan an archive sequentially and yield the byte range of each record."""
    while offset < end:
        head = next(_pieces(file, offset, end))
        if head.startswith(_GZIP_MAGIC):
            head, length = _read_gzip_member(_pieces(file, offset, end))
            fields, _ = parse_header(head)
        else:
            fields, block_start = parse_header(head)
            length = block_start + int(fields["content-length"]) + len(BLANK_LINE)
        digest = _strip_digest_prefix(fields.get("warc-payload-digest"))
        yield _RecordRange(offset, length, digest, fields.get("warc-type") == "revisit")
        offset += length


def _read_gzip_member(chunks: Iterator[bytes]) -> tuple[bytes, int]:
    """Return the leading decompressed bytes and the compressed size of the first gzip member."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    head = b""
    length = 0
    for chunk in chunks:
        head = (head + decompressor.decompress(chunk))[:_READ_BYTES]
        length += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof:
            return head, length
    raise ValueError("A record is cut short.")
