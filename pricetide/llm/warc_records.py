"""WARC 1.1 record parsing and serialisation, and file system helpers for executors."""

import base64
import hashlib
from collections.abc import Mapping
from typing import NamedTuple, Self

import pyarrow.fs
from pyspark.sql import SparkSession

from pricetide.folders import resolve_hadoop_path

PAGE_ID_FIELD = "WARC-Page-ID"
BLANK_LINE = b"\r\n\r\n"
# The zlib wbits value that selects the gzip format.
GZIP_WINDOW = 31


class Record(NamedTuple):
    """A WARC record, consisting of header fields and a content block."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse an uncompressed record, lowercasing its field names."""
        fields, block_start = parse_header(data)
        block = data[block_start : block_start + int(fields["content-length"])]
        if len(block) < int(fields["content-length"]):
            raise ValueError("A record is cut short.")
        return cls(fields, block)

    def serialise(self) -> bytes:
        """Serialise the record to uncompressed bytes, omitting fields set to ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return b"".join([header, BLANK_LINE, self.block, BLANK_LINE])

    def payload(self) -> bytes:
        """Return the content block of a parsed record, with any HTTP header stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def parse_header(data: bytes) -> tuple[dict[str, str], int]:
    """Parse the leading WARC header and return its fields and the content block's offset."""
    end = data.find(BLANK_LINE)
    lines = data[: max(end, 0)].decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if (
        not lines[0].startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("A record has no valid header.")
    return fields, end + len(BLANK_LINE)


def encode_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest as uppercase Base32, following the WARC convention."""
    return base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest that identifies a payload in WARC files."""
    return encode_digest(hashlib.sha1(payload).digest())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so that the path resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
