"""Round-trip tests for WARC archives. All pages and bundle corruption are synthetic."""

import hashlib
import io
import re
from datetime import datetime

import pytest
import zstandard

from nightledger.llm.queries import archived_pages
from nightledger.llm.seekable import SeekableReader, SeekableWriter
from nightledger.llm.tables import SCHEMAS
from nightledger.llm.warc import BundleConfig, WarcArchive
from nightledger.operators.frames import create_small_df
from tests.llm.support import random_text, with_clashing_columns
from tests.support import assert_same_rows

CAPTURE_TIME = datetime(2024, 3, 1, 10)


@pytest.fixture
def archive(spark, tmp_path):
    return WarcArchive(spark, str(tmp_path / "an [archive]"))


def pages(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["pages"])


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, tmp_path, as_if_large
):
    fake_records = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 5
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        fake_records,
        "😀" * 2_000_000,
        *[fake_records] * 30,
    ]
    pages(
        spark, [(id, None, html) for id, html in enumerate(htmls)][::-1]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for id, html in enumerate(htmls):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", htmls.index(html))
            if len(payload) >= 100 and htmls.index(html) < id
            else ("response", None)
        )
        expected.append(
            (id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)).collect(), expected)


def test_bundles_are_standard_zstd_and_support_random_access_by_frame(
    spark, archive, tmp_path
):
    rows = [(id, f"https://example.org/{id}", random_text(id, 100)) for id in range(60)]
    archive.write(
        pages(spark, rows).coalesce(1),
        CAPTURE_TIME,
        BundleConfig(frame_bytes=3000, bundle_bytes=20_000),
    )
    bundles = list(tmp_path.glob("*/bundles/*.warc.zst"))
    compressed = b"".join(path.read_bytes() for path in bundles)
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    records = re.findall(
        rb"(?s)WARC/1.1\r\n.*?Content-Length: (\d+)\r\n\r\n(HTTP.*?\r\n\r\n.*?)\r\n\r\n",
        content,
    )
    assert (
        len(bundles) == 3
        and len(records) == 60
        and all(int(length) == len(block) for length, block in records)
    )

    entry = archive.index().where("frame = 1 and offset > 0").first()
    [path] = (path for path in bundles if path.name == entry.bundle)
    path.write_bytes(bytes(100) + path.read_bytes()[100:])
    (path.parent / "left by a lost task.warc.zst").write_bytes(b"half a bundle")
    [record] = archive.read(
        archive.index().where(f"record_id = '{entry.record_id}'")
    ).collect()
    assert (record.page_id, record.url, record.payload.decode()) == rows[entry.page_id]


def test_seekable_reader_detects_corruption():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, level=3)
    assert [writer.add_frame(content) for content in (b"first", b"second")] == [0, 1]
    writer.finish()
    assert SeekableReader(buffer).frame(1) == b"second"
    for corrupted in (
        b"",
        buffer.getvalue()[:-1],
        buffer.getvalue().replace(b"first", b"frost"),
        b"x" + buffer.getvalue()[1:],
    ):
        with pytest.raises(ValueError):
            SeekableReader(io.BytesIO(corrupted)).frame(0)


def test_handles_nulls_duplicate_rows_unsafe_urls_and_extra_columns(spark, archive):
    html = "x" * 100
    rows = (
        [(1, "http://é/a b\r\nWARC-Type: x", html)] * 2
        + [(2, None, html)] * 2
        + [(None, "", html)]
    )
    archive.write(with_clashing_columns(pages(spark, rows), "record_id"), CAPTURE_TIME)
    expected = [
        (1, "http://é/a%20b%0D%0AWARC-Type:%20x", "response"),
        (2, "about:blank", "revisit"),
    ] * 2
    actual = archive.read().select("page_id", "url", "record_type").collect()
    assert_same_rows(actual, [*expected, (None, "about:blank", "response")])


def test_empty_input_writes_empty_archive(spark, archive):
    archive.write(pages(spark, []), CAPTURE_TIME)
    assert archive.read().isEmpty()
