"""Tests for round-tripping pages through ZIP-packaged WARC files and reading third-party packages."""

import gzip
import json
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from pricetide.llm.warc_reader import list_packages, read_records, list_record_ranges
from pricetide.llm.warc_records import Record, payload_digest
from pricetide.llm.warc_writer import write_packages
from pricetide.llm.zip_directory import iter_members
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_archive_records(spark, directory, **options):
    return read_records(
        list_record_ranges(list_packages(spark, str(directory))), **options
    )


def make_resource_record(
    record_id: int, payload: bytes, record_type: str = "resource", stated: bytes = b""
) -> bytes:
    digest = f"sha1:{payload_digest(stated or payload)}"
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": f"urn:{record_id}",
        "WARC-Payload-Digest": digest,
    }
    return Record(headers, payload).serialise()


def gzip_members(*contents: bytes) -> bytes:
    return b"".join(map(gzip.compress, contents))


def test_round_trip_with_revisits(spread_out, tmp_path):
    adversarial_page = "é\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00"
    long_page = generate_text(random.Random(9), 400_000)
    cases = [
        (5, adversarial_page, "revisit", 2),
        (2, adversarial_page, "response", None),
        (2, adversarial_page, "response", None),
        (None, adversarial_page, "revisit", 2),
        (0, None, "response", None),
        (4, "", "revisit", 0),
        (None, "no id", "response", None),
        (None, "no id", "response", None),
        (6, long_page, "response", None),
        *((page_id, "hot", "revisit", -1) for page_id in range(10, 60)),
        (-1, "hot", "response", None),
    ]
    pages = create_df(
        spread_out, PAGES_SCHEMA, [(page_id, None, html) for page_id, html, *_ in cases]
    )
    write_packages(pages, str(tmp_path / "my crawl"), package_bytes=2000)
    result = read_archive_records(spread_out, tmp_path / "my crawl", stretch_bytes=500)
    actual = result.selectExpr(
        "page_id", "string(payload)", "record_type", "refers_to", "intact"
    )
    assert_rows_equal(
        actual, [(page_id, html or "", *rest, True) for page_id, html, *rest in cases]
    )


def test_packages_are_standard_zip_and_gzip_files(spark, tmp_path):
    rows = [
        (1, "http://a.example/é x\r\nEvil: 1", "tiny"),
        (2, "http://b.example/", "tiny"),
    ]
    write_packages(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=5,
    )
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        archive = gzip.decompress(package.read("archive/data.warc.gz"))
    assert archive.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2
    assert b"WARC-Target-URI: http://a.example/%C3%A9%20x%0D%0AEvil:%201\r\n" in archive


def test_ignores_partial_output_from_failed_task(spark, tmp_path):
    pages = create_df(spark, PAGES_SCHEMA, [(1, "u", "a")])
    write_packages(pages, str(tmp_path))
    (tmp_path / "pages-lost.wacz").write_bytes(
        next(tmp_path.glob("*.wacz")).read_bytes()[:99]
    )
    assert read_archive_records(spark, tmp_path).count() == 1
    with pytest.raises(AnalysisException, match="exists"):
        write_packages(pages, str(tmp_path))


def test_reads_third_party_packages_with_and_without_indexes(spark, tmp_path):
    random_payload = random.Random(1).randbytes(200_000)
    indexed_records = [
        gzip.compress(make_resource_record(1, b"one")),
        gzip.compress(make_resource_record(2, b"two", stated=b"2")),
    ]
    entries = [
        {"offset": str(offset), "length": len(record), "filename": "a.warc.gz"}
        for offset, record in zip([0, len(indexed_records[0])], indexed_records)
    ]
    lines = [f"urn 2024 {json.dumps(entry)}\n".encode() for entry in entries]
    with zipfile.ZipFile(tmp_path / "with index.wacz", "w") as package:
        package.writestr(
            "indexes/1.cdx.gz", gzip_members(b'!meta {"a": 1}\n', lines[0])
        )
        package.writestr("indexes/2.cdxj", lines[1], zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc.gz", b"".join(indexed_records))
    with zipfile.ZipFile(tmp_path / "without.zip", "w") as package:
        revisits = make_resource_record(
            3, b"", "revisit", random_payload
        ) + make_resource_record(4, b"", "revisit", b"?")
        package.writestr("b.warc", revisits)
        package.writestr(
            "c.warc.gz",
            gzip_members(
                make_resource_record(5, random_payload), make_resource_record(6, b"six")
            ),
        )
    expected = [
        ("urn:1", b"one", True),
        ("urn:2", b"two", False),
        ("urn:3", random_payload, True),
        ("urn:4", None, None),
        ("urn:5", random_payload, True),
        ("urn:6", b"six", True),
    ]
    assert_rows_equal(
        read_archive_records(spark, tmp_path).select("url", "payload", "intact"),
        expected,
    )


@pytest.mark.parametrize("zip64_from", [10, 150, zipfile.ZIP64_LIMIT])
def test_central_directory_locates_every_member(tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {f"dir/é{size}": bytes([size]) * size for size in (0, 5, 200, 7, 90)}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"PK\x05\x06 is in this comment, followed by enough bytes to mislead"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == (zip64_from < 1000)
    file = pa.BufferReader(data)
    actual = {
        m.name: file.read_at(m.stored_bytes, m.data_offset(file))
        for m in iter_members(file)
    }
    assert actual == contents
    for corrupted in (b"", data[:-70], data.replace(b"PK\x01\x02", b"PK??")):
        with pytest.raises(ValueError, match="ZIP directory"):
            list(iter_members(pa.BufferReader(corrupted)))
