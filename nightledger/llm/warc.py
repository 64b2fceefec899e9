"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, with random-access reads.

An archive is a folder containing `bundles/*.warc.zst` and a Parquet `index` that maps each record ID to its bundle,
frame and offset within the frame. Each task attempt writes uniquely named bundles, and only bundles referenced by the
committed index belong to the archive, so failed or retried tasks can't corrupt it.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.seekable import SeekableReader, SeekableWriter
from nightledger.llm.tables import written
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.session import shuffle_task_count
from nightledger.sources.file_moves import resolve_arrow_paths
from nightledger.storage.folders import Folder, escape_glob

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Fixed record parts: the HTTP header preceding each payload, and the WARC profile for identical-payload revisits.
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed rollover sizes for frames and bundles, and the minimum payload size for deduplication."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    revisit_from_bytes: int = 100
    level: int = 3


def _record(page: dict, captured: datetime) -> bytes:
    is_revisit = page["refers_to_record"] is not None
    block = _HTTP_HEADER if is_revisit else _HTTP_HEADER + page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda m: f"%{ord(m[0]):02X}",
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _iter_frames(
    pages: Iterable[dict], captured: datetime, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's content and the index entries for its records. Records never span frames."""
    content, entries = bytearray(), []
    for page in pages:
        record = _record(page, captured)
        entries.append({"record_id": page["record_id"], "page_id": page["page_id"]})
        entries[-1] |= {"offset": len(content), "length": len(record)}
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    captured: datetime,
    bundling: BundleConfig,
) -> Iterator[pa.RecordBatch]:
    filesystem, [folder] = resolve_arrow_paths([folder_uri])
    frames = _iter_frames(_rows(batches), captured, bundling.frame_bytes)
    for first_frame in frames:
        bundle_name = f"{uuid4().hex}.warc.zst"
        uncompressed_bytes = 0
        with filesystem.open_output_stream(
            f"{folder}/{bundle_name}.open", compression=None
        ) as stream:
            writer = SeekableWriter(stream, bundling.level)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle_name, "frame": writer.add_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                uncompressed_bytes += len(content)
                if uncompressed_bytes >= bundling.bundle_bytes:
                    break
            writer.finish()
        filesystem.move(f"{folder}/{bundle_name}.open", f"{folder}/{bundle_name}")


def _read_bundles(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, [folder] = resolve_arrow_paths([folder_uri])
    for bundle_name, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with filesystem.open_input_file(f"{folder}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _with_record_ids(pages_df: DataFrame) -> DataFrame:
    """Return the pages with their `payload`, its `digest`, and a name-based UUIDv8 `record_id`."""
    uuid_regex_args = (
        r"'(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', '<urn:uuid:$1-$2-8$3-a$4-$5>'"
    )
    return (
        pages_df.selectExpr(
            "bigint(page_id) as page_id", "url", "binary(coalesce(html, '')) as payload"
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn(
            "record_id",
            expr(
                f"regexp_replace(sha2(to_json(struct(page_id, url, digest)), 256), {uuid_regex_args})"
            ),
        )
    )


def _with_revisits(pages_df: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Add `refers_to_record` for duplicates. Grouping only digests keeps repeated payloads from skewing one task."""
    digests_df = pages_df.where(
        f"page_id is not null and length(payload) >= {min_payload_bytes}"
    )
    digests_df = written(digests_df.select("record_id", "page_id", "digest"), "digests")
    canonical_record = expr("min(struct(page_id, record_id)) as response")
    responses_df = (
        digests_df.groupBy("digest")
        .agg(canonical_record, expr("count(*) as pages"))
        .where("pages > 1")
    )
    duplicates_df = lookup_join(
        digests_df, written(responses_df, "responses"), "digest"
    ).where("page_id > response.page_id")
    revisits_df = written(
        duplicates_df.selectExpr(
            "record_id", "response.record_id as refers_to_record"
        ).distinct(),
        "revisits",
    )
    return lookup_join(
        pages_df, revisits_df, "record_id", "left", HotKeys(digests_df, "record_id")
    )


class WarcArchive:
    """A WARC archive. Its folder must be accessible through Arrow from every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._uri = Folder(spark, path).uri

    def write(
        self,
        pages_df: DataFrame,
        captured: datetime,
        bundling: BundleConfig = BundleConfig(),
    ) -> None:
        """Write one record per row of `pages_df` (`page_id`, `url`, `html`), with `captured` as its UTC timestamp.

        The payload is the UTF-8 encoded HTML, with no size limit; null becomes an empty payload. Identical payloads of
        at least `revisit_from_bytes` are deduplicated: the lowest `page_id` is stored as a response and higher ones as
        revisits that refer to it. Duplicate rows produce duplicate records, a row with a null `page_id` is a response
        that is never referenced, and a missing URL defaults to `about:blank`.
        Other columns are ignored, and empty input produces an empty archive. Fails if the archive already exists.
        """
        Folder(self._spark, self._uri).make("bundles")
        write_partition = partial(
            _write_bundles,
            folder_uri=f"{self._uri}/bundles",
            captured=captured,
            bundling=bundling,
        )
        records_df = _with_revisits(
            _with_record_ids(pages_df), bundling.revisit_from_bytes
        )
        records_df.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{self._uri}/index")

    def index(self) -> DataFrame:
        """Return each record's `record_id`, `page_id`, `bundle`, `frame`, and `offset` and `length` in that frame."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            escape_glob(f"{self._uri}/index")
        )

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the records for the given `index` rows, or all records by default. Only the required frames are read.

        Each record has `record_id`, `page_id`, `url`, `record_type` and the `payload_digest` from its header, plus
        either a `payload` (responses) or `refers_to_record` (revisits).
        """
        index_df = (self.index() if index_df is None else index_df).select(
            "bundle", "frame", "offset", "length"
        )
        # Set the partition count explicitly: index entries are much smaller than the records they point to.
        partitioned_df = index_df.repartition(
            shuffle_task_count(self._spark),
            "bundle",
            expr(f"frame div {_FRAMES_PER_READ}"),
        )
        read_partition = partial(_read_bundles, folder_uri=f"{self._uri}/bundles")
        return partitioned_df.sortWithinPartitions(
            "bundle", "frame", "offset"
        ).mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
