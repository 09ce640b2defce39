"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) from compressed text.

:func:`frame_texts` compresses each text into independent Zstandard frames with cumulative unit and character counts.
The result can be persisted and split again with a different seed for each epoch. Split points are located using the
counts, so only the one or two frames containing them are decompressed; all others are copied unchanged.

Each example is also a list of frames, whose concatenation is a valid Zstandard stream. :func:`restore_frames`,
:func:`frames_to_sha256` and :func:`frames_to_text` process these lists one frame at a time. No shuffle is required.

A *unit* is a run of ASCII letters or any other single character, so splits never fall inside a word or a character.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lanewatch.errors import InputError, require_columns
from lanewatch.functions.numeric import ColumnOrName, any_of
from lanewatch.session import repartition_if_small

FRAME_BYTES = 16 * 2**10

_OTHER, _LETTER, _CONTINUATION = range(3)
# UTF-8 continuation bytes.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BYTE_CLASSES = bytes(
    (
        _CONTINUATION
        if byte in _CONTINUATION_BYTES
        else _LETTER if bytes([byte]).isalpha() else _OTHER
    )
    for byte in range(256)
)

_FRAMES_ARROW_TYPE = pa.list_(pa.binary())
_COUNTED_FRAMES_ARROW_TYPE = pa.list_(
    pa.struct({"data": pa.binary(), "units": pa.int64(), "chars": pa.int64()})
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": _FRAMES_ARROW_TYPE,
    }
)


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each section of an example. All three must be distinct."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


# Section order for each FIM format.
_SECTION_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class FimRates:
    """The percentage of texts that get the FIM transform, and the percentage of those that use SPM (suffix first)."""

    fim_percent: int = 90
    spm_percent: int = 20
    seed: int = 1


class _SplitPoint(NamedTuple):
    """A split position: frame index, byte offset into that frame's ``content``, and character offset in the text."""

    frame: int
    offset: int
    chars: int
    content: bytes = b""


def _find_unit_starts(content: bytes) -> np.ndarray:
    """Return each unit's starting byte offset. A leading letter counts even if its word began in an earlier frame."""
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    is_start = byte_classes != _CONTINUATION
    is_start[1:] &= (byte_classes[1:] != _LETTER) | (byte_classes[:-1] != _LETTER)
    return np.flatnonzero(is_start)


def _count_chars(content: bytes) -> int:
    return len(content.translate(None, _CONTINUATION_BYTES))


class _FrameCodec:
    """Compresses, splits and decompresses frames. Reused within a batch, as Zstandard contexts are slow to create."""

    def __init__(self):
        self.pack = zstandard.ZstdCompressor(write_checksum=True).compress
        self.unpack = zstandard.ZstdDecompressor().decompress

    def counted_frames(
        self, content: bytes, frame_bytes: int
    ) -> Iterator[tuple[bytes, int, int]]:
        """Yield character-aligned compressed frames with cumulative counts of units started and characters."""
        start = unit_count = char_count = 0
        while start < len(content):
            end = start + frame_bytes
            while end < len(content) and content[end] in _CONTINUATION_BYTES:
                end += 1
            chunk = content[start:end]
            continues_word = start > 0 and content[start - 1 : start + 1].isalpha()
            start = end
            unit_count = unit_count + len(_find_unit_starts(chunk)) - continues_word
            char_count = char_count + _count_chars(chunk)
            yield self.pack(chunk), unit_count, char_count

    def cut_after(self, frames: list[dict], unit_count: int) -> _SplitPoint:
        """Return the split point after ``unit_count`` units, decompressing only the frame where the next one starts."""
        frame_idx = bisect_right(frames, unit_count, key=itemgetter("units"))
        if frame_idx == len(frames):
            return _SplitPoint(frame_idx, 0, frames[-1]["chars"])
        content = self.unpack(frames[frame_idx]["data"])
        # Index from the end of the frame, which is correct even if the frame starts mid-word.
        offset = int(
            _find_unit_starts(content)[unit_count - frames[frame_idx]["units"]]
        )
        return _SplitPoint(
            frame_idx,
            offset,
            frames[frame_idx]["chars"] - _count_chars(content[offset:]),
            content,
        )

    def section(
        self, frames: list[dict], start: _SplitPoint, end: _SplitPoint
    ) -> list[bytes]:
        """Return the frames between two split points, recompressing only partial frames."""

        def compress_chunk(chunk: bytes) -> list[bytes]:
            return [self.pack(chunk)] if chunk else []

        if start.frame == end.frame:
            return compress_chunk(end.content[start.offset : end.offset])
        first_frame, *inner_frames = (
            frame["data"] for frame in frames[start.frame : end.frame]
        )
        head = (
            compress_chunk(start.content[start.offset :])
            if start.offset
            else [first_frame]
        )
        return [*head, *inner_frames, *compress_chunk(end.content[: end.offset])]


def frame_texts(
    documents: DataFrame,
    sentinels: Sentinels = Sentinels(),
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Compress each text into frames of about ``frame_bytes`` uncompressed bytes.

    Returns ``doc_id``, ``frames`` and ``has_sentinel`` (whether the text contains a sentinel) for each input row. Each
    frame holds its compressed ``data`` and cumulative ``units`` and ``chars`` counts. The sentinels are stored in the
    schema metadata.

    Null or empty texts have no frames, and a word longer than a frame spans several. Duplicate rows and null ids are
    preserved, other columns are dropped, and empty input produces empty output.
    """
    require_columns(documents, ["doc_id", "text"], "the corpus")
    if frame_bytes < 1 or len(set(filter(None, sentinels))) < len(sentinels):
        raise InputError(
            "Frames need a positive size, and the three sentinels must differ and not be empty"
        )

    def compress_batch(contents: pa.Array) -> pa.Array:
        codec = _FrameCodec()
        return pa.array(
            [
                list(codec.counted_frames(content.as_py(), frame_bytes))
                for content in contents
            ],
            _COUNTED_FRAMES_ARROW_TYPE,
        )

    text = F.coalesce("text", F.lit(""))
    return repartition_if_small(documents, "doc_id").select(
        F.col("doc_id").cast("long"),
        F.arrow_udf(compress_batch, from_arrow_type(_COUNTED_FRAMES_ARROW_TYPE))(
            text.cast("binary")
        ).alias("frames"),
        any_of(map(text.contains, sentinels)).alias(
            "has_sentinel", metadata=sentinels._asdict()
        ),
    )


def _seeded_random_columns(seed: int) -> list[Column]:
    """Derive four pseudorandom 32-bit values from the seed and ``doc_id``, so retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return [
        F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    ]


def fill_in_middle(framed_df: DataFrame, rates: FimRates = FimRates()) -> DataFrame:
    """Build one training example per row of :func:`frame_texts` output.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the frames as ``output``.

    Two split points, each sampled uniformly from the unit boundaries, divide the text into prefix, middle and suffix;
    equal split points give an empty middle. ``form`` (``psm`` or ``spm``) gives the section order in the output, where
    each section is preceded by its sentinel. ``prefix_chars`` and ``middle_chars`` are lengths in code points.

    Rows with form ``plain`` keep their text unchanged and have null lengths. This applies to rows not sampled for FIM,
    empty texts, rows with a null id, and texts that contain a sentinel, which could not otherwise be restored.
    """
    require_columns(framed_df, ["doc_id", "frames", "has_sentinel"], "the framed texts")
    sentinels = Sentinels(**framed_df.schema["has_sentinel"].metadata)

    def build_examples(
        frame_lists: pa.Array, forms: pa.Array, split_offsets: pa.Array
    ) -> pa.Array:
        codec = _FrameCodec()
        sentinel_frames = {
            name: codec.pack(sentinel.encode())
            for name, sentinel in sentinels._asdict().items()
        }

        def build_example(
            frames: list[dict], form: str, unit_offsets: list[int]
        ) -> tuple:
            if form not in _SECTION_ORDERS:
                return None, None, [frame["data"] for frame in frames]
            prefix_end, middle_end, text_end = (
                codec.cut_after(frames, offset)
                for offset in (*unit_offsets, frames[-1]["units"])
            )
            spans = {
                "prefix": (_SplitPoint(0, 0, 0), prefix_end),
                "middle": (prefix_end, middle_end),
                "suffix": (middle_end, text_end),
            }
            output = [
                frame
                for name in _SECTION_ORDERS[form]
                for frame in (
                    sentinel_frames[name],
                    *codec.section(frames, *spans[name]),
                )
            ]
            return prefix_end.chars, middle_end.chars - prefix_end.chars, output

        return pa.array(
            map(
                build_example,
                frame_lists.to_pylist(),
                forms.to_pylist(),
                split_offsets.to_pylist(),
            ),
            _EXAMPLE_ARROW_TYPE,
        )

    unit_count = F.coalesce(F.try_element_at("frames", F.lit(-1))["units"], F.lit(0))
    first_split_rand, second_split_rand, fim_rand, spm_rand = _seeded_random_columns(
        rates.seed
    )
    use_fim = (
        (unit_count > 0) & ~F.col("has_sentinel") & (fim_rand % 100 < rates.fim_percent)
    )
    fim_form = F.when(spm_rand % 100 < rates.spm_percent, "spm").otherwise("psm")
    form = F.when(use_fim, fim_form).otherwise("plain")
    split_offsets = F.sort_array(
        F.array(
            first_split_rand % (unit_count + 1), second_split_rand % (unit_count + 1)
        )
    )
    return (
        framed_df.select(
            "doc_id",
            "frames",
            unit_count.alias("n_units"),
            form.alias("form"),
            split_offsets.alias("cuts"),
        )
        .withColumn(
            "example",
            F.arrow_udf(build_examples, from_arrow_type(_EXAMPLE_ARROW_TYPE))(
                "frames", "form", "cuts"
            ),
        )
        .select("doc_id", "n_units", "form", "example.*")
    )


def restore_frames(
    output: ColumnOrName, form: ColumnOrName, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text as a list of frames, using only an example's frames and its form."""
    encoded_sentinels = [sentinel.encode() for sentinel in sentinels]

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        codec = _FrameCodec()

        def restore_order(frames: list[bytes], form: str) -> list[bytes]:
            if form not in _SECTION_ORDERS:
                return frames
            sections = {sentinel: [] for sentinel in encoded_sentinels}
            current_section = None
            for frame in frames:
                if (content := codec.unpack(frame)) in sections:
                    current_section = sections[content]
                elif current_section is None:
                    raise InputError(
                        f"An example of the form {form} does not begin with one of {sentinels}"
                    )
                else:
                    current_section.append(frame)
            return [frame for section in sections.values() for frame in section]

        return pa.array(
            map(restore_order, outputs.to_pylist(), forms.to_pylist()),
            _FRAMES_ARROW_TYPE,
        )

    return F.arrow_udf(restore_batch, from_arrow_type(_FRAMES_ARROW_TYPE))(output, form)


def frames_to_sha256(frames: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the text in a list of frames, decompressing one frame at a time."""

    def hash_batch(frame_lists: pa.Array) -> pa.Array:
        codec = _FrameCodec()

        def hash_frames(frames: list[bytes]) -> str:
            hasher = hashlib.sha256()
            for frame in frames:
                hasher.update(codec.unpack(frame))
            return hasher.hexdigest()

        return pa.array(map(hash_frames, frame_lists.to_pylist()), pa.string())

    return F.arrow_udf(hash_batch, "string")(frames)


def frames_to_text(frames: ColumnOrName) -> Column:
    """Decompress a list of frames into a single string."""

    def decompress_batch(frame_lists: pa.Array) -> pa.Array:
        codec = _FrameCodec()
        return pa.array(
            [b"".join(map(codec.unpack, frames)) for frames in frame_lists.to_pylist()],
            pa.binary(),
        )

    return F.arrow_udf(decompress_batch, "binary")(frames).cast("string")
