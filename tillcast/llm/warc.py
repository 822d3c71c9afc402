"""Read and write WARC 1.1 archives as seekable Zstandard bundles.

An archive is a directory of ``.warc.zst`` bundles and a Parquet ``index`` that maps each record's id to its bundle,
its frame and its offset in that frame. Bundles are content-addressed and written atomically by tasks. Spark commits
the index last and readers access only indexed bundles, so failed or retried tasks cannot corrupt the archive.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm.corpus import map_rows, deduplicate_by_id, null_to_empty
from tillcast.llm.scratch import Store, workspace
from tillcast.llm.seekable import BundleReader, BundleWriter
from tillcast.session import task_count
from tillcast.sources import filesystem, task_files
from tillcast.sources.versions import current_path, new_version

# Identifiers defined by the WARC standard for the format version and identical-payload revisits.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_FRAMES_PER_READ = 8

_INDEX_SCHEMA = "record_id string, page_id long, record_type string, bundle string, frame int, offset long, length long"
_RECORDS_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed frame and bundle sizes, compression level, and the minimum payload size for deduplication."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 128 << 20
    level: int = 3
    min_revisit_bytes: int = 100


def write_archive(
    pages: DataFrame,
    location: str,
    bundling: BundleConfig = BundleConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id, url, html`` as a new archive version at ``location``, and return the index.

    The payload is the UTF-8 encoded html. Identical payloads that meet the size threshold are deduplicated: the
    smallest id gets the response record and the rest get revisits. Records are dated ``captured_at``, by default now.

    Null html is stored as an empty payload. Null or malformed URLs round-trip unchanged, though the record's target
    is a valid URI. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    spark = pages.sparkSession
    payloads_df = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with new_version(spark, location) as version, workspace(spark, "revisits") as store:
        uri = task_files.shared_uri(spark, f"{version.folder}/bundles")
        filesystem.make_folder(spark, uri)
        records_df = payloads_df.join(
            _find_revisits(payloads_df, bundling.min_revisit_bytes, store),
            "page_id",
            "left",
        )
        index_df = map_rows(
            records_df, partial(_write_bundles, uri, bundling, date), _INDEX_SCHEMA
        )
        index_df.write.parquet(f"{version.folder}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: ``record_id, page_id, record_type`` and each record's ``bundle, frame, offset, length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        filesystem.literal(f"{current_path(spark, location)}/index")
    )


def read_records(
    spark: SparkSession, location: str, index_df: DataFrame | None = None
) -> DataFrame:
    """Parse all records, or those listed in ``index_df``, decompressing only the frames that contain them.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A response's ``payload`` is validated against
    them; a revisit has a null payload and references the original page in ``refers_to``.
    """
    uri = filesystem.qualify_path(spark, f"{current_path(spark, location)}/bundles")
    offsets_df = (read_index(spark, location) if index_df is None else index_df).select(
        "bundle", "frame", "offset", "length"
    )
    partitioned_df = offsets_df.repartition(
        task_count(spark), "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    return map_rows(
        partitioned_df.sortWithinPartitions("bundle", "frame"),
        partial(_read_frames, uri),
        _RECORDS_SCHEMA,
    )


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read ``page_id, url, html`` from an archive, resolving each revisit to its original payload."""
    records_df = read_records(spark, location)
    payloads_df = records_df.filter(F.col("record_type") == "response").select(
        F.col("page_id").alias("original"), "payload"
    )
    pages = records_df.select(
        "page_id", "url", F.coalesce("refers_to", "page_id").alias("original")
    )
    return pages.join(payloads_df, "original").select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _find_revisits(payloads_df: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    """Return ``page_id, original_id, original_url`` for pages that duplicate the payload of a page with a lower id."""
    candidates_df = payloads_df.filter(F.octet_length("payload") >= min_bytes)
    digests_df = store(
        candidates_df.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("original_id"),
        F.min_by("url", "page_id").alias("original_url"),
        F.count("*").alias("n"),
    )
    duplicates_df = digests_df.join(
        store(originals_df.filter("n > 1")), "digest"
    ).filter("page_id != original_id")
    return store(duplicates_df.select("page_id", "original_id", "original_url"))


def _write_bundles(
    uri: str, bundling: BundleConfig, date: str, pages: Iterator[tuple]
) -> Iterator[tuple]:
    fs, bundle_dir = task_files.resolve_filesystem(uri)
    for first_page in pages:
        writer, entries = BundleWriter(bundling.frame_bytes, bundling.level), []
        for page in chain([first_page], pages):
            fields, block = _build_page_record(date, *page)
            record = _serialize_headers(_VERSION, fields) + block + _BLANK_LINE
            entries.append(
                (
                    fields["WARC-Record-ID"],
                    page[0],
                    fields["WARC-Type"],
                    *writer.add(record),
                    len(record),
                )
            )
            if writer.n_bytes >= bundling.bundle_bytes:
                break
        content = writer.finish()
        file_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        task_files.write_whole(fs, f"{bundle_dir}/{file_name}", content)
        yield from ((*entry[:3], file_name, *entry[3:]) for entry in entries)


def _build_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page. A revisit's block contains only the HTTP headers."""
    digest = f"sha256:{base64.b32encode(hashlib.sha256(payload).digest()).decode()}"
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if fields["WARC-Target-URI"] != url:
        fields["Page-URL"] = json.dumps(url)
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original_id, original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    return (
        fields
        | {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
        block,
    )


def _record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            (start_line, *(f"{name}: {value}" for name, value in fields.items()))
        ).encode()
        + _BLANK_LINE
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _read_frames(uri: str, places: Iterator[tuple]) -> Iterator[tuple]:
    fs, bundle_dir = task_files.resolve_filesystem(uri)
    for bundle, bundle_entries in groupby(places, itemgetter(0)):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as stream:
            reader = BundleReader(stream)
            for frame_idx, frame_entries in groupby(bundle_entries, itemgetter(1)):
                frame = reader.frame(frame_idx)
                yield from (
                    _parse_record(frame[offset : offset + length])
                    for _, _, offset, length in frame_entries
                )


def _parse_record(record: bytes) -> tuple:
    fields, block = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        block[: int(fields["Content-Length"])]
    )
    n_bytes = int(http_headers["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2])
    refers_to = None
    if fields["WARC-Type"] == "revisit":
        payload = None
        refers_to = int(fields["Refers-To-Page-ID"])
    elif (len(payload), hashlib.sha256(payload).digest()) != (n_bytes, digest):
        raise InvalidInputError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    url = (
        json.loads(fields["Page-URL"])
        if "Page-URL" in fields
        else fields["WARC-Target-URI"]
    )
    identifiers = fields["WARC-Record-ID"], int(fields["Page-ID"]), url
    return *identifiers, fields["WARC-Type"], refers_to, n_bytes, digest.hex(), payload
