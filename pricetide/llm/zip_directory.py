"""Locate ZIP members by parsing the central directory with a few range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Layout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, position: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, position)
            or len(data) < position + self.size
        ):
            raise ValueError("The ZIP directory is damaged.")
        return struct.unpack_from(self.fields, data, position)


# ZIP record signatures and struct formats. Unused fields are skipped.
_END = _Layout(b"PK\x05\x06", "<4x8xIIH")
_ZIP64_LOCATOR = _Layout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END = _Layout(b"PK\x06\x06", "<4x36xQQ")
_DIRECTORY_ENTRY = _Layout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<4x22xHH")
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class Member(NamedTuple):
    """A ZIP archive member. ``stored_bytes`` is its size after any compression."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        Reads the local header because its extra field may differ from the central directory's.
        """
        header_size = _LOCAL_HEADER.size
        field_lengths = _LOCAL_HEADER.unpack(
            file.read_at(header_size, self.header_offset)
        )
        return self.header_offset + header_size + sum(field_lengths)


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield central directory entries. Raise ``ValueError`` if the file is corrupt or encrypted."""
    directory = file.read_at(*_locate_central_directory(file))
    position = 0
    while position < len(directory):
        fields = _DIRECTORY_ENTRY.unpack(directory, position)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_length,
            extra_length,
            comment_length,
            offset,
        ) = fields
        name_start = position + _DIRECTORY_ENTRY.size
        extra_start = name_start + name_length
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted.")
        # The ZIP64 extra field holds only the values that overflowed 32 bits, in this order.
        zip64_values = _parse_zip64_extra(
            directory[extra_start : extra_start + extra_length]
        )
        _, compressed_size, offset = [
            next(zip64_values, n) if n == _ZIP64_SENTINEL else n
            for n in (file_size, compressed_size, offset)
        ]
        yield Member(name, method, compressed_size, offset)
        position = extra_start + extra_length + comment_length


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    signature = _END.signature
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in a comment. The real end of central directory (EOCD) record
    # is the one whose comment ends at EOF.
    eocd_pos = tail.rfind(signature, 0, max(len(tail) - _END.size + len(signature), 0))
    while eocd_pos >= 0 and eocd_pos + _END.size + _END.unpack(tail, eocd_pos)[
        2
    ] != len(tail):
        eocd_pos = tail.rfind(signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise ValueError("There is no ZIP directory.")
    if eocd_pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, eocd_pos - locator_size
    ):
        (offset,) = _ZIP64_LOCATOR.unpack(tail, eocd_pos - locator_size)
        return _ZIP64_END.unpack(file.read_at(_ZIP64_END.size, offset))
    return _END.unpack(tail, eocd_pos)[:2]


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]
