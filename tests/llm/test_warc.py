import hashlib
import io
import re
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException

from tests.llm.support import collect_by_id, generate_text
from tests.test_resilience import fail_first_attempts
from tillcast.errors import InvalidInputError
from tillcast.llm import warc
from tillcast.llm.seekable import BundleReader, BundleWriter
from tillcast.sources import task_files

# Synthetic pages, some of which attempt WARC record or header injection.
PAGES = [
    (0, None, None),
    (1, "", ""),
    (2, "http://example.com/a b\r\nWARC-Type: revisit", "x" * 99),
    (3, "http://example.com/ñ", "x" * 99),
    (5, "http://example.com/5", "é" * 50),
    (-4, "http://example.com/4", "é" * 50),
    (6, "http://example.com/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (7, "http://example.com/7", generate_text(1, 100_000)),
    *(
        (100 + n, f"http://example.com/{n}", generate_text(n % 40, 30))
        for n in range(120)
    ),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_bundle_is_seekable_and_valid_zstandard():
    writer = BundleWriter(frame_bytes=100, level=3)
    records = [generate_text(n, n).encode() for n in range(1, 30)]
    positions = [writer.add(record) for record in records]
    content = writer.finish()
    reader = BundleReader(io.BytesIO(content))
    for (frame, offset), record in reversed(list(zip(positions, records))):
        assert reader.frame(frame)[offset : offset + len(record)] == record
    assert max(positions)[0] > 10 and any(offset for _, offset in positions)
    assert zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    ).read() == b"".join(records)
    with pytest.raises(InvalidInputError, match="seek table"):
        BundleReader(io.BytesIO(content[:-3]))


def test_pages_round_trip_when_every_task_fails_once(
    spark, pages, tmp_path, output, monkeypatch
):
    fail_first_attempts(monkeypatch, task_files, "write_whole", tmp_path / "died")
    index_df = warc.write_archive(
        pages, output, warc.BundleConfig(frame_bytes=2000, bundle_bytes=6000)
    )
    assert (tmp_path / "died").exists() and index_df.select(
        "record_id"
    ).distinct().count() == len(PAGES)
    expected = sorted((page_id, url, html or "") for page_id, url, html in PAGES)
    assert sorted(map(tuple, warc.read_pages(spark, output).collect())) == expected

    records = collect_by_id(warc.read_records(spark, output), "page_id")
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = (
            min(other_id for other_id, _, other_html in PAGES if other_html == html)
            if len(payload) >= 100
            else page_id
        )
        record = records[page_id]
        assert record.record_type == (
            "response" if canonical_id == page_id else "revisit"
        )
        assert record.refers_to == (None if canonical_id == page_id else canonical_id)
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
    single_entry_df = index_df.filter(index_df.record_id == records[6].record_id)
    assert warc.read_records(spark, output, single_entry_df).collect() == [records[6]]


def test_bundles_are_valid_without_index_and_corruption_is_detected(
    spark, pages, output
):
    warc.write_archive(pages, output)
    headers = []
    bundles = list(Path(output).rglob("*.warc.zst"))
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            headers.append(
                dict(
                    line.split(": ", 1)
                    for line in header.decode("ascii").split("\r\n")[1:]
                )
            )
            remaining = remaining[length + 4 :]
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    response_digests = {
        header["WARC-Record-ID"]: header["WARC-Payload-Digest"]
        for header in headers
        if header not in revisits
    }
    assert (len(headers), len(revisits)) == (len(PAGES), 81)
    assert all(
        response_digests[header["WARC-Refers-To"]] == header["WARC-Payload-Digest"]
        for header in revisits
    )

    # Deliberately corrupt one byte.
    content = bytearray(bundles[0].read_bytes())
    content[len(content) // 2] ^= 0xFF
    bundles[0].write_bytes(content)
    with pytest.raises(PySparkException, match="ZstdError"):
        warc.read_records(spark, output).collect()
