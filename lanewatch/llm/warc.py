"""Read and write web pages in WARC 1.1 archives that support random access to individual records.

An archive is a directory of bundles. A bundle is a :mod:`~lanewatch.llm.seekable` Zstandard file in which each frame
holds several complete records, so similar pages compress together. ``zstd -d`` decompresses it to a plain WARC file.

The archive's ``index`` table maps each record ID to a bundle, a frame, and an offset in the decompressed frame. Frame
offsets come from the bundle's seek table. The index is committed last and references only bundles from successful
tasks, so readers never see output from a lost executor. If the index is missing, :func:`recover_index` rebuilds it.

Payloads are deduplicated: each is stored in one ``response`` record, and duplicates get ``revisit`` records that
reference it.
"""

import base64
import hashlib
import json
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewatch import storage
from lanewatch.errors import InputError, require_columns
from lanewatch.llm import seekable, text
from lanewatch.llm.corpus import broadcast_if_small, deduplicate_by_key
from lanewatch.operators.joins import join_salted
from lanewatch.session import repartition_if_small, task_count

# Assign adjacent frames to the same task so that it reads the bundle's seek table only once.
_FRAMES_PER_READ = 16

# Record format constants from the WARC 1.1 specification.
_WARC_VERSION = "WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_BLOCK_CONTENT_TYPE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_METADATA_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"bundle": pa.string()}
    | dict.fromkeys(("frame", "offset", "length"), pa.int64())
)
_CONTENT_FIELDS = {
    "revisited_id": pa.string(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
}
_RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | _CONTENT_FIELDS)

# A record's index metadata and serialized bytes.
_Record = tuple[dict, bytes]


@dataclass(frozen=True)
class ArchiveSettings:
    """Size thresholds for frames, bundles and payload deduplication."""

    # Close a frame once its uncompressed size reaches this threshold. Reading one record decompresses one frame.
    frame_bytes: int = 256 * 2**10
    # Close a bundle once its compressed size reaches this threshold.
    bundle_bytes: int = 2**30
    # Smaller payloads are not deduplicated and are always written as response records.
    min_revisit_bytes: int = 0


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record(
    page_id: int, url: str | None, payload: bytes, original: int | None, date: str
) -> _Record:
    """Build a page's response record, or a revisit record if ``original`` gives the ID of the page it duplicates."""
    digest = _compute_digest(payload)

    def make_record_id(target_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {target_page_id} {digest}').urn}>"

    block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if original is None else b""
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": _BLOCK_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    if fields["WARC-Target-URI"] != url:
        fields["Page-URL"] = json.dumps(url)
    if original is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    header = "\r\n".join(
        [_WARC_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    ).encode()
    metadata = dict(
        zip(
            _METADATA_FIELDS,
            (fields["WARC-Record-ID"], fields["WARC-Type"], page_id, url),
        )
    )
    return metadata, _HEADER_TERMINATOR.join([header, block, b""])


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a record header into its WARC version and named fields."""
    version, *lines = header.decode(errors="replace").split("\r\n")
    return version, dict(line.partition(": ")[::2] for line in lines)


def _parse_record(record: bytes, record_id: str) -> dict:
    """Parse a record's fields and payload, validating its version, ID, length and payload digest."""
    header, _, remainder = record.partition(_HEADER_TERMINATOR)
    version, fields = _parse_header(header)
    block = remainder.removesuffix(_HEADER_TERMINATOR)
    if (version, fields.get("WARC-Record-ID"), fields.get("Content-Length")) != (
        _WARC_VERSION,
        record_id,
        str(len(block)),
    ):
        raise InputError(f"Record {record_id} is not where the index says")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        block.partition(_HEADER_TERMINATOR)[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    if payload is not None and _compute_digest(payload) != digest:
        raise InputError(f"The payload of record {record_id} does not match its digest")
    url = (
        json.loads(fields["Page-URL"])
        if "Page-URL" in fields
        else fields["WARC-Target-URI"]
    )
    values = (
        record_id,
        fields["WARC-Type"],
        int(fields["Page-ID"]),
        url,
        fields.get("WARC-Refers-To"),
        digest,
        payload,
    )
    return dict(zip(_RECORDS_SCHEMA.names, values))


def _group_into_frames(
    records: Iterable[_Record], frame_bytes: int
) -> Iterator[tuple[list[dict], bytearray]]:
    """Group records into frames, yielding each frame's index rows (metadata, offset, length) and uncompressed content."""
    index_rows, content = [], bytearray()
    for metadata, record in records:
        index_rows.append(metadata | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield index_rows, content
            index_rows, content = [], bytearray()
    if index_rows:
        yield index_rows, content


def _write_bundle(
    stream: BinaryIO,
    bundle_name: str,
    frames: Iterable[tuple[list[dict], bytearray]],
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write frames until the input ends or ``max_bytes`` is reached, yielding index rows, then append the seek table."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    seek_entries = bytearray()
    for frame_idx, (index_rows, content) in enumerate(frames):
        frame = compressor.compress(content)
        stream.write(frame)
        seek_entries += seekable.encode_seek_entry(frame, content)
        yield pa.RecordBatch.from_pylist(
            [row | {"bundle": bundle_name, "frame": frame_idx} for row in index_rows],
            _INDEX_SCHEMA,
        )
        if stream.tell() >= max_bytes:
            break
    stream.write(seekable.encode_seek_table(seek_entries))


def _find_duplicate_payloads(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate ``page_id`` to ``original``, the highest ID with the same payload, without shuffling payloads."""
    eligible_df = pages_df.where(F.length("payload") >= min_bytes)
    digests_df = storage.materialize(
        eligible_df.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    groups_df = storage.materialize(groups_df.where(F.col("pages") > 1))
    duplicates_df = join_salted(
        digests_df, groups_df, ["digest"], spread_by=["page_id"]
    )
    return storage.materialize(
        duplicates_df.where(F.col("page_id") != F.col("original")).select(
            "page_id", "original"
        )
    )


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``archive_dir`` and return the archive's index.

    Among pages with identical payloads, the one with the highest ID becomes the response record. Records are dated
    ``fetched_at`` (default: now), and their IDs are derived from that date and the page. Raises ``InputError`` if the
    directory already contains an archive.

    Null HTML becomes an empty payload, and empty input produces an empty archive. Pages larger than a frame are not
    split. A null or malformed URL is sanitized for the target URI header, and the original value is preserved in a
    ``Page-URL`` field. Rows with a null ID are dropped, rows with the same ID are deduplicated by keeping the maximum
    ``html`` value, and extra columns are ignored.
    """
    require_columns(pages_df, ["page_id", "url", "html"], "the pages")
    spark = pages_df.sparkSession
    date = (fetched_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_dir = storage.qualify_path(spark, archive_dir)
    if storage.exists(spark, f"{archive_dir}/index"):
        raise InputError(f"{archive_dir} already holds an archive")

    def build_records(batches: Iterator[pa.RecordBatch]) -> Iterator[_Record]:
        for batch in batches:
            for row_slice in text.chunks(batch["payload"]):
                yield from (
                    _build_record(**page, date=date)
                    for page in batch[row_slice].to_pylist()
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _group_into_frames(build_records(batches), settings.frame_bytes)
        for first_frame in frames:
            bundle_name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with seekable.create_file(archive_dir, bundle_name) as stream:
                yield from _write_bundle(
                    stream,
                    bundle_name,
                    chain([first_frame], frames),
                    settings.bundle_bytes,
                )

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    with storage.intermediates():
        deduped_df = deduplicate_by_key(
            pages_df.select(F.col("page_id").cast("long"), "url", payload),
            "page_id",
            "payload",
        )
        duplicates_df = broadcast_if_small(
            _find_duplicate_payloads(deduped_df, settings.min_revisit_bytes)
        )
        joined_df = repartition_if_small(deduped_df, "page_id").join(
            duplicates_df, "page_id", "left"
        )
        joined_df.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index, which has each record's ``record_id``, ``record_type``, ``page_id``, ``url`` and location.

    The location consists of the ``bundle`` path, the ``frame`` number, and the ``offset`` and ``length`` in that frame.
    """
    if not storage.is_write_complete(spark, f"{archive_dir}/index"):
        raise InputError(f"{archive_dir} holds no finished archive")
    index_df = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )
    return index_df.withColumn(
        "bundle",
        F.concat(F.lit(f"{storage.qualify_path(spark, archive_dir)}/"), "bundle"),
    )


def _scan_frame_records(content: bytes) -> Iterator[dict]:
    """Yield the metadata, offset and length of each record in a frame, using ``Content-Length`` to find the next one."""
    offset = 0
    while offset < len(content):
        header = content[offset : content.index(_HEADER_TERMINATOR, offset)]
        _, fields = _parse_header(header)
        length = (
            len(header) + int(fields["Content-Length"]) + 2 * len(_HEADER_TERMINATOR)
        )
        record = _parse_record(
            content[offset : offset + length], fields["WARC-Record-ID"]
        )
        yield {name: record[name] for name in _METADATA_FIELDS} | {
            "offset": offset,
            "length": length,
        }
        offset += length


def _scan_bundle(uri: str) -> Iterator[list[dict]]:
    """Yield a bundle's index rows frame by frame, emitting a ``fault`` row for an unreadable frame or seek table."""
    decompressor = zstandard.ZstdDecompressor()
    with seekable.open_file(uri) as file:
        try:
            seek_entries, frames_end = seekable.read_seek_table(file, uri)
        except InputError:
            yield [{"bundle": uri, "fault": "no_seek_table"}]
            return
        frame_offsets = text.sizes_to_offsets(seek_entries[:, 0])
        if frame_offsets[-1] != frames_end:
            yield [{"bundle": uri, "fault": "damaged_seek_table"}]
            return
        for frame_idx, (size, _, checksum) in enumerate(seek_entries.tolist()):
            content = seekable.unpack(
                decompressor, file.read_at(size, frame_offsets[frame_idx]), checksum
            )
            frame_rows = (
                [{"fault": "damaged_frame"}]
                if content is None
                else _scan_frame_records(content)
            )
            yield [row | {"bundle": uri, "frame": frame_idx} for row in frame_rows]


def recover_index(spark: SparkSession, archive_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild the output of :func:`read_index` from the bundles alone, and return it with a corruption report.

    Reads and verifies every frame, one bundle per task, without modifying ``archive_dir``. Records written twice by a
    retried task are deduplicated. The report lists each affected ``bundle`` and its ``fault``: ``damaged_frame`` (with
    the ``frame`` number), ``damaged_seek_table``, or ``no_seek_table`` for a truncated file. Both DataFrames are empty
    if there are no bundles.
    """
    schema = _INDEX_SCHEMA.append(pa.field("fault", pa.string()))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from (
                pa.RecordBatch.from_pylist(rows, schema) for rows in _scan_bundle(uri)
            )

    bundles_df = spark.read.load(
        archive_dir, format="binaryFile", pathGlobFilter="*.warc.zst"
    ).select("path")
    scanned_df = storage.materialize(
        bundles_df.mapInArrow(scan_partition, from_arrow_schema(schema))
    )
    grouped_records = scanned_df.where(F.col("fault").isNull()).groupBy("record_id")
    index_df = grouped_records.agg(
        F.min(F.struct(*_INDEX_SCHEMA.names)).alias("first")
    ).select("first.*")
    return index_df, scanned_df.dropna(subset="fault").select(
        "bundle", "frame", "fault"
    )


def _read_bundle(uri: str, index_rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Read the records referenced by ``index_rows`` from one bundle, yielding one batch per frame."""
    decompressor = zstandard.ZstdDecompressor()
    with seekable.open_file(uri) as file:
        seek_entries, frames_end = seekable.read_seek_table(file, uri)
        frame_offsets = text.sizes_to_offsets(seek_entries[:, 0])
        for frame_idx, frame_rows in groupby(index_rows, itemgetter("frame")):
            if frame_offsets[-1] != frames_end or frame_idx >= len(seek_entries):
                raise InputError(f"The seek table of {uri} is damaged")
            size, _, checksum = seek_entries[frame_idx].tolist()
            content = seekable.unpack(
                decompressor, file.read_at(size, frame_offsets[frame_idx]), checksum
            )
            if content is None:
                raise InputError(f"Frame {frame_idx} of {uri} is damaged")
            locations = map(itemgetter("record_id", "offset", "length"), frame_rows)
            records = [
                _parse_record(content[offset : offset + length], record_id)
                for record_id, offset, length in locations
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the records referenced by rows of :func:`read_index`, decompressing only the frames that contain them.

    The index may be filtered or joined beforehand. The result has the first four index columns, parsed from the records
    themselves, plus ``payload_digest`` (Base32 SHA-1). Responses have a ``payload``, and revisits have the
    ``revisited_id`` of the response they reference. A corrupt frame, seek table or record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for uri, bundle_rows in groupby(rows, itemgetter("bundle")):
            yield from _read_bundle(uri, bundle_rows)

    return (
        index_df.select("record_id", "bundle", "frame", "offset", "length")
        .repartition(
            task_count(index_df.sparkSession),
            "bundle",
            F.floor(F.col("frame") / _FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def read_pages(
    spark: SparkSession, archive_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Read the archived pages whose index rows match ``condition``, including their full ``html``.

    The other columns are ``page_id``, ``url``, ``payload_digest``, ``record_type`` and, for revisits, ``refers_to``
    (the original page's ID). A revisit's HTML is looked up by record ID, even if the original page is filtered out.
    """
    index_df = read_index(spark, archive_dir)
    filtered_df = index_df.where(condition)
    is_revisit = F.col("record_type") == "revisit"
    revisits_df = storage.materialize(
        read_records(filtered_df.where(is_revisit)).drop("record_id", "payload")
    )
    revisited_ids_df = revisits_df.select(
        F.col("revisited_id").alias("record_id")
    ).distinct()
    originals_df = read_records(
        index_df.join(revisited_ids_df, "record_id", "left_semi")
    ).select(
        F.col("record_id").alias("revisited_id"),
        F.col("page_id").alias("refers_to"),
        "payload",
    )
    # Force a sort-merge join: Spark would estimate the payloads' size from their index rows and broadcast them.
    resolved_df = join_salted(
        revisits_df,
        originals_df.hint("merge"),
        ["revisited_id"],
        "left",
        spread_by=["page_id"],
    )
    pages_df = read_records(filtered_df.where(~is_revisit)).unionByName(
        resolved_df, allowMissingColumns=True
    )
    html = F.col("payload").cast("string").alias("html")
    return pages_df.select(
        "page_id", "url", html, "payload_digest", "record_type", "refers_to"
    )
