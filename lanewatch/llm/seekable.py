"""I/O helpers for the Zstandard seekable format: independent frames, then a seek table that standard decoders skip.

Each table entry holds a frame's compressed size, decompressed size, and the low 32 bits of its content's XXH64 hash.
Tasks open these files through PyArrow, so they must be stored on a shared mount, HDFS, S3 or GCS.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs

from lanewatch.errors import InputError

# Magic numbers and layout of the Zstandard seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_SEEK_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, without inferring compression from its extension."""
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


def checksum(content: bytes) -> int:
    """Compute the seek table checksum: the low 32 bits of the XXH64 hash."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def encode_skippable_frame(magic: int, content: bytes) -> bytes:
    """Encode ``content`` as a skippable frame, which produces no output when decompressed."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def encode_seek_entry(frame: bytes, content: bytes) -> bytes:
    """Encode the seek table entry for a frame that decompresses to ``content``."""
    return struct.pack(_SEEK_ENTRY_FORMAT, len(frame), len(content), checksum(content))


def encode_seek_table(entries: bytes) -> bytes:
    """Encode the trailing seek table frame from the concatenated entries of all preceding frames."""
    footer = struct.pack(
        _FOOTER_FORMAT,
        len(entries) // struct.calcsize(_SEEK_ENTRY_FORMAT),
        _HAS_CHECKSUMS,
        _SEEKABLE_MAGIC,
    )
    return encode_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)


def read_seek_table(file: pa.NativeFile, uri: str) -> tuple[np.ndarray, int]:
    """Return a (compressed size, decompressed size, checksum) row per frame, and the offset where the frames end."""
    footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
    n_frames, flags, magic = (
        struct.unpack(
            _FOOTER_FORMAT, file.read_at(file.size() - footer_offset, footer_offset)
        )
        if footer_offset > 0
        else (0, 0, 0)
    )
    table_size = n_frames * struct.calcsize(_SEEK_ENTRY_FORMAT)
    frames_end = footer_offset - table_size - struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
    if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC) or frames_end < 0:
        raise InputError(f"{uri} does not end in a seek table")
    return (
        np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), "<u4"
        ).reshape(-1, 3),
        frames_end,
    )


def unpack(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, expected_checksum: int
) -> bytes | None:
    """Decompress a frame and verify its checksum, returning None if it is corrupt."""
    try:
        content = decompressor.decompress(frame)
    except zstandard.ZstdError:
        return None
    return content if checksum(content) == expected_checksum else None
