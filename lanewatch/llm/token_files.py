"""Read and write token ids in seekable Zstandard files, with random access to individual documents.

Each file follows the Zstandard seekable format, so ``zstd -d`` decompresses it to a flat array of ids:

- one independent frame per document, holding little-endian 2-byte ids, or 4-byte ids if the vocabulary needs them;
- a skippable frame with the document ids, as 64-bit integers;
- the seek table: each frame's compressed size, decompressed size and checksum (the low 32 bits of its XXH64).

A folder's ``manifest`` table lists its files in order, each with its document range and a checksum of its document ids
and seek table. It is written last and lists only the files of successful tasks, so readers never see orphaned files
from a lost executor.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch import storage
from lanewatch.errors import InputError
from lanewatch.llm import seekable, text
from lanewatch.llm.corpus import select_document_texts
from lanewatch.llm.tokens import broadcast_encoder
from lanewatch.session import task_count

MAX_FILE_BYTES = 256 * 2**20
MAX_FILE_DOCUMENTS = 500_000
_READ_BYTES = 2 * 2**20

# The document id frame uses Zstandard's first skippable-frame magic number.
_IDS_MAGIC = 0x184D2A50

_FILES_SCHEMA = (
    "file string, id_bytes long, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, "
    "index_checksum long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, path string, id_bytes long, position long, size long, checksum long"


def _write_file(
    stream: BinaryIO, documents: Iterable[tuple[int, np.ndarray]], max_bytes: int
) -> dict[str, int]:
    """Write documents until the input is exhausted or the file is full, and return the file's manifest metadata."""
    compressor = zstandard.ZstdCompressor()
    doc_ids = []
    seek_entries = bytearray()
    n_tokens = 0
    for doc_id, token_ids in documents:
        frame = compressor.compress(token_ids)
        stream.write(frame)
        seek_entries += seekable.encode_seek_entry(frame, token_ids.tobytes())
        doc_ids.append(doc_id)
        n_tokens += len(token_ids)
        if stream.tell() >= max_bytes or len(doc_ids) == MAX_FILE_DOCUMENTS:
            break
    packed_ids = np.array(doc_ids, "<i8").tobytes()
    id_frame = seekable.encode_skippable_frame(_IDS_MAGIC, packed_ids)
    seek_entries += seekable.encode_seek_entry(id_frame, b"")
    stream.write(id_frame + seekable.encode_seek_table(seek_entries))
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
        "index_checksum": seekable.checksum(packed_ids + seek_entries),
    }


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` to ``folder`` in ascending ``doc_id`` order; return the manifest.

    Tasks write the files through PyArrow, so ``folder`` must be on a shared mount, HDFS, S3 or GCS. Raises
    ``InputError`` if it already has a manifest. Files roll over after the document that reaches ``max_file_bytes``.

    A null or empty text encodes to just ``end_id``, and empty input produces an empty manifest. Rows with a null id
    are dropped, duplicate ids keep only the maximum text value, and other columns are ignored.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, f"{folder}/manifest"):
        raise InputError(f"{folder} already holds token files")
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    id_bytes = 2 if encoder.value.largest_id < 2**16 else 4

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for rows in text.chunks(batch["text"]):
                packed, offsets = text.concat_texts(
                    encoder.value.encode(batch["text"][rows])
                )
                token_ids = np.frombuffer(packed, "<u4").astype(f"<u{id_bytes}")
                yield from zip(
                    batch["doc_id"][rows].to_pylist(),
                    np.split(token_ids, offsets[1:-1] // 4),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = encode_documents(batches)
        for first_doc in encoded_docs:
            name = f"tokens-{first_doc[0]:020d}-{uuid.uuid4().hex[:12]}.zst"
            with seekable.create_file(folder, name) as stream:
                metadata = _write_file(
                    stream, chain([first_doc], encoded_docs), max_file_bytes
                )
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "id_bytes": id_bytes} | metadata]
            )

    sorted_df = (
        select_document_texts(documents)
        .repartitionByRange(task_count(spark), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    with storage.intermediates():
        files_df = storage.materialize(
            sorted_df.mapInArrow(write_partition, _FILES_SCHEMA)
        )
        token_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
            "n_tokens"
        )
        files_df.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, document range, counts and global token offset (``start``)."""
    if not storage.is_write_complete(spark, f"{folder}/manifest"):
        raise InputError(f"{folder} holds no finished set of token files")
    return spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def _read_footer(uri: str, expected_checksum: int) -> tuple[np.ndarray, np.ndarray]:
    """Read and validate a file's document ids and their seek table entries."""
    with seekable.open_file(uri) as file:
        seek_entries, ids_end = seekable.read_seek_table(file, uri)
        ids_size = min(8 * len(seek_entries[:-1]), ids_end)
        packed_ids = file.read_at(ids_size, ids_end - ids_size)
    if seekable.checksum(packed_ids + seek_entries.tobytes()) != expected_checksum:
        raise InputError(
            f"The document ids or the seek table of {uri} do not match the manifest"
        )
    return np.frombuffer(packed_ids, "<i8"), seek_entries[:-1]


def _read_index(
    uri: str, id_bytes: int, token_offset: int, expected_checksum: int
) -> pa.Table:
    doc_ids, seek_entries = _read_footer(uri, expected_checksum)
    sizes, decompressed_sizes, checksums = seek_entries.astype(np.int64).T
    token_counts = decompressed_sizes // id_bytes
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": token_offset + text.sizes_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
            "path": pa.repeat(uri, len(sizes)),
            "id_bytes": np.full(len(sizes), id_bytes),
            "position": text.sizes_to_offsets(sizes)[:-1],
            "size": sizes,
            "checksum": checksums,
        }
    )


def read_index(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start``, ``n_tokens`` and frame location, reading only the file footers.

    If ``doc_ids`` is given, files are pruned by their id range and each requested document is listed once; unknown
    ids are ignored. For a whole table of ids, join it to the full index instead. The job fails if a file's footer
    does not match the manifest.
    """
    folder = storage.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                index = _read_index(
                    f"{folder}/{file['file']}",
                    file["id_bytes"],
                    file["start"],
                    file["index_checksum"],
                )
                yield from index.to_batches(text.CHUNK_ROWS)

    files_df, doc_filter = read_manifest(spark, folder), F.lit(True)
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        doc_filter = F.col("doc_id").isin(list(doc_ids))
        files_df = files_df.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(
                    files_df.first_doc_id, files_df.last_doc_id
                ),
            )
        )
    return (
        files_df.repartitionByRange(task_count(spark), "first_doc_id")
        .mapInArrow(read_partition, _INDEX_SCHEMA)
        .filter(doc_filter)
    )


def _read_frames(entries: list[dict]) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    for uri, file_entries in groupby(entries, lambda entry: entry["path"]):
        file_entries = list(file_entries)
        positions, sizes = (
            np.array([entry[name] for entry in file_entries])
            for name in ("position", "size")
        )
        with seekable.open_file(uri) as file:
            # Coalesce contiguous frames into one read, since each object store request is slow.
            for run in np.split(
                np.arange(len(file_entries)),
                np.flatnonzero(np.diff(positions) != sizes[:-1]) + 1,
            ):
                reader = pa.BufferReader(
                    file.read_at(sizes[run].sum(), positions[run[0]])
                )
                for entry in file_entries[run[0] : run[-1] + 1]:
                    content = seekable.unpack(
                        decompressor, reader.read(entry["size"]), entry["checksum"]
                    )
                    if content is None:
                        raise InputError(
                            f"The frame of document {entry['doc_id']} in {uri} is damaged"
                        )
                    yield np.frombuffer(content, f"<u{entry['id_bytes']}").astype(
                        "<u4"
                    ).tobytes()


def read_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for rows of :func:`read_index`.

    The index may be filtered or joined first; only the frames it references are fetched and decompressed. ``ids``
    holds little-endian 32-bit integers. The job fails if a frame does not match its checksum.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text.slice_by_size(
                batch["n_tokens"].to_numpy(), text.CHUNK_BYTES
            ):
                token_ids = pa.array(_read_frames(batch[rows].to_pylist()), pa.binary())
                yield batch[rows].select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", token_ids
                )

    entries_df = index.select(
        [column.split()[0] for column in _INDEX_SCHEMA.split(", ")]
    )
    # Let adaptive query execution choose the partition count, so it scales with the number of requested documents.
    partitioned_df = entries_df.repartition(
        "path", F.floor(F.col("position") / _READ_BYTES)
    )
    return partitioned_df.sortWithinPartitions("path", "position").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
