"""Exact substring deduplication: remove long repeated byte strings from a corpus using partitioned suffix arrays.

A global suffix array would take eight times the corpus size and a shuffle per refinement round. Instead, the windows
(substrings of the minimum match length) are first partitioned into buckets that can be sorted independently:

1. Bucket each window by its minimizer, a q-gram chosen by content alone, so equal windows share a bucket. Adjacent
   windows usually share a minimizer position and are shuffled together as a *segment*, initially as hashes only.
2. Drop singleton buckets, which contain no duplicates. Group segments by hash and keep one representative per group.
3. Fetch the remaining segments' bytes and sort the suffixes of each block of buckets by bucket-pointer refinement.
   Equal windows are then adjacent in the suffix array.
4. Split buckets that are too large for a block using longer q-grams, and finally the full windows.
5. Suffix-sort two members of each hash group together. Remove all of the group's members only if those two are equal.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.arrays import expand_ranges
from lanewatch.errors import InputError
from lanewatch.llm import text
from lanewatch.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    join_skewed_aggregate,
)
from lanewatch.llm.suffix_sort import MAX_BLOCK_BYTES, find_duplicate_windows
from lanewatch.session import repartition_if_small, task_count
from lanewatch.storage import intermediates, materialize

MIN_BYTES = 200
MAX_BUCKET_BYTES = 2**16
_BLOCK_BYTES = 2**17
# Adjacent hash groups are sorted together within document chunks of this size.
_PASSAGE_BYTES = 2**14
_WINDOWS_PER_STEP = 2**15
_POSITION_BITS = np.uint64(24)
_SEGMENT_COLUMNS = ("doc_id", "start", "size")
_SEGMENT_SCHEMA = ", ".join(f"{name} long" for name in _SEGMENT_COLUMNS)


def _find_minimizers(
    data: bytes, start: int, count: int, reach: int, gram_bytes: int
) -> np.ndarray:
    """For each of ``count`` windows from ``start``, find the lowest-hash offset among its first ``reach + 1`` positions."""
    prefixes = text.sliding_uint64(data[start : start + count + reach + 8])[
        : count + reach
    ]
    keys = (
        (prefixes << np.uint64(8 * max(8 - gram_bytes, 0))) * text.GOLDEN_RATIO_64
        >> _POSITION_BITS
        << _POSITION_BITS
    )
    keys |= np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width <= reach:
        step = min(width, reach + 1 - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return start + (keys.view(np.int64) & (2 ** int(_POSITION_BITS) - 1))


def _split_into_segments(
    pieces: pa.RecordBatch, length: int, reach: int
) -> pa.RecordBatch:
    """Split texts of at least ``length`` bytes into segments of consecutive windows that share a minimizer."""
    data, offsets = text.concat_texts(pieces["bytes"])
    gram_bytes = length - reach
    n_windows = len(data) - length + 1
    # Force breaks so that no output segment, or window within it, crosses into the next text.
    breaks = np.sort(np.concatenate([offsets[:-1], offsets[1:-1] - length + 1]))
    starts, minimizers = [], []
    for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
        chunk_minimizers = _find_minimizers(
            data,
            chunk_start,
            min(_WINDOWS_PER_STEP, n_windows - chunk_start),
            reach,
            gram_bytes,
        )
        is_start = text.run_start_mask(chunk_minimizers)
        is_start[
            breaks[
                slice(
                    *np.searchsorted(
                        breaks, [chunk_start, chunk_start + len(chunk_minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts.append(chunk_start + np.flatnonzero(is_start))
        minimizers.append(chunk_minimizers[starts[-1] - chunk_start])
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)
    ends = np.append(starts[1:], n_windows) + length - 1
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    starts, ends, minimizers, row_idx = np.stack([starts, ends, minimizers, row_idx])[
        :, ends <= offsets[row_idx + 1]
    ]

    def hash_ranges(range_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        substrings = (
            data[start:end]
            for start, end in zip(range_starts.tolist(), range_ends.tolist())
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(range_starts)
        ).view(np.int64)

    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(row_idx),
            "start": pieces["start"].to_numpy()[row_idx] + starts - offsets[row_idx],
            "size": ends - starts,
            "bucket": hash_ranges(minimizers, minimizers + gram_bytes),
            "digest": hash_ranges(starts, ends),
        }
    )


def _stretches(pieces: DataFrame, length: int, reach: int) -> DataFrame:
    """Split ``pieces`` (``doc_id``, ``start``, ``bytes``) into segments with ``bucket`` and ``digest`` hashes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text.chunks(batch["bytes"]):
                yield _split_into_segments(batch[row_slice], length, reach)

    eligible = pieces.filter(F.length("bytes") >= length).select(
        "doc_id", "start", "bytes"
    )
    return eligible.mapInArrow(
        split_batches, f"{_SEGMENT_SCHEMA}, bucket long, digest long"
    )


def _drop_singleton_buckets(segments: DataFrame) -> DataFrame:
    """Drop segments in singleton buckets (the majority in a full corpus) and materialize the rest."""
    with intermediates() as persist_result:
        segments = materialize(segments)
        shared_buckets = (
            segments.groupBy("bucket")
            .count()
            .filter(F.col("count") > 1)
            .select("bucket")
        )
        return persist_result(
            join_skewed_aggregate(segments, shared_buckets, "bucket", "left_semi")
        )


def _attach_segment_bytes(segments: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``bucket`` and ``bytes`` per materialized segment, shuffling only matching documents."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text.chunks(batch["bytes"]):
                data, offsets = text.concat_texts(batch["bytes"][row_slice])
                doc_ids, segment_lists = (
                    batch["doc_id"][row_slice],
                    batch["wanted"][row_slice],
                )
                row_idx = pc.list_parent_indices(segment_lists).to_numpy()
                start, size, bucket = (
                    field.to_numpy() for field in segment_lists.flatten().flatten()
                )
                locations = pa.record_batch(
                    {"doc_id": doc_ids.take(row_idx), "start": start, "bucket": bucket}
                )
                for chunk in text.slice_by_size(size, text.CHUNK_BYTES):
                    spans = zip(
                        (offsets[row_idx[chunk]] + start[chunk]).tolist(),
                        size[chunk].tolist(),
                    )
                    yield locations[chunk].append_column(
                        "bytes",
                        pa.array(data[pos : pos + n_bytes] for pos, n_bytes in spans),
                    )

    segment_list = F.collect_list(F.struct("start", "size", "bucket"))
    segments_by_doc = materialize(
        segments.groupBy("doc_id").agg(segment_list.alias("wanted"))
    )
    matched_docs = corpus.select("doc_id", "bytes").join(
        broadcast_if_small(segments_by_doc.select("doc_id")), "doc_id", "left_semi"
    )
    return matched_docs.join(segments_by_doc, "doc_id").mapInArrow(
        extract_bytes, "doc_id long, start long, bucket long, bytes binary"
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by bucket into blocks, without splitting any bucket."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(text.run_start_mask(batch["bucket"].to_numpy()))
        bucket_bytes = np.add.reduceat(
            pc.binary_length(batch["bytes"]).to_numpy(), bucket_starts
        )
        offsets, chunks = np.append(bucket_starts, len(batch)), text.slice_by_size(
            bucket_bytes, _BLOCK_BYTES
        )
        *complete_blocks, last_block = (
            batch[offsets[chunk.start] : offsets[chunk.stop]] for chunk in chunks
        )
        yield from complete_blocks
        pending = [last_block]
    yield from pending


def _sorted_out(segments: DataFrame, length: int) -> DataFrame:
    """Find runs of duplicate windows within segment buckets, returned as ``doc_id``, ``start`` and ``size``."""

    def find_duplicate_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_bucket(batches):
            data, offsets = text.concat_texts(block["bytes"])
            is_window_start = np.zeros(len(data), dtype=bool)
            is_window_start[
                expand_ranges(offsets[:-1], offsets[1:] - length + 1)[1]
            ] = True
            run_bounds = np.flatnonzero(
                np.diff(
                    find_duplicate_windows(data, is_window_start, length),
                    prepend=False,
                    append=False,
                )
            )
            run_starts, run_ends = run_bounds.reshape(-1, 2).T
            row_idx = np.searchsorted(offsets, run_starts, side="right") - 1
            doc_offsets = (
                block["start"].to_numpy()[row_idx] + run_starts - offsets[row_idx]
            )
            yield pa.record_batch(
                [
                    block["doc_id"].take(row_idx),
                    doc_offsets,
                    run_ends - run_starts + length - 1,
                ],
                names=_SEGMENT_COLUMNS,
            )

    sorted_segments = segments.repartition(
        task_count(segments.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return sorted_segments.mapInArrow(find_duplicate_runs, _SEGMENT_SCHEMA)


def _assign_passages(hash_groups: DataFrame, length: int) -> DataFrame:
    """Assign hash groups to *passages*: runs of adjacent groups with the same offset between ``first`` and ``last``.

    Segments overlap heavily, so a passage is several times shorter than its segments combined. ``doc_id``, ``start`` and
    ``size`` locate it, its copy is offset by ``shift`` bytes in ``other_id``, and ``opens`` flags its first group.
    """
    start, end = F.col("at"), F.col("end")
    alignments = hash_groups.selectExpr(
        "bucket",
        "digest",
        "first.doc_id",
        "first.start AS at",
        "first.start + first.size AS end",
        "last.doc_id AS other_id",
        "last.start - first.start AS shift",
        f"first.start div {_PASSAGE_BYTES} AS part",
    )
    partition_keys = ["doc_id", "other_id", "shift", "part"]
    window_spec = Window.partitionBy(*partition_keys).orderBy(start, end)
    return (
        alignments.withColumn(
            "opens", ~F.lag(end - length + 1).over(window_spec).eqNullSafe(start)
        )
        .withColumn("start", F.max(F.when(F.col("opens"), start)).over(window_spec))
        .withColumn(
            "size",
            F.max(end).over(Window.partitionBy(*partition_keys, "start"))
            - F.col("start"),
        )
    )


def _verify_duplicates(
    members: DataFrame, hash_groups: DataFrame, corpus: DataFrame, length: int
) -> DataFrame:
    """Return the ``members`` of the ``hash_groups`` whose passage the suffix sort confirms is fully duplicated."""
    passages = materialize(_assign_passages(hash_groups, length))
    passage_pair = F.array(
        F.struct(*_SEGMENT_COLUMNS),
        F.expr("struct(other_id AS doc_id, start + shift AS start, size)"),
    )
    pairs = passages.filter("opens").select(
        F.col("digest").alias("bucket"), F.inline(passage_pair)
    )
    verified = passages.join(
        _sorted_out(_attach_segment_bytes(pairs, corpus), length),
        list(_SEGMENT_COLUMNS),
        "left_semi",
    )
    join_keys = ["bucket", "digest"]
    return join_skewed_aggregate(
        members, verified.select(join_keys), join_keys, "left_semi"
    ).select(*_SEGMENT_COLUMNS)


def _find_repeated_ranges(
    corpus: DataFrame, length: int, max_bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of byte ranges whose union covers exactly the duplicate windows."""
    pieces, members, duplicate_groups = corpus, [], []
    for reach in sorted({3 * length // 5, length // 25, 0}, reverse=True):
        segments = _stretches(pieces, length, reach)
        segments = (
            _drop_singleton_buckets(segments)
            if pieces is corpus
            else materialize(segments)
        )
        location = F.struct(*_SEGMENT_COLUMNS)
        hash_groups = segments.groupBy("bucket", "digest").agg(
            F.min(location).alias("first"), F.max(location).alias("last")
        )
        hash_groups = materialize(hash_groups)
        members.append(segments.select("bucket", "digest", *_SEGMENT_COLUMNS))
        duplicate_groups.append(hash_groups.filter(F.col("first") != F.col("last")))

        representatives = hash_groups.select("bucket", "first.*")
        bucket_stats = representatives.groupBy("bucket").agg(
            F.count("*").alias("variants"), F.sum("size").alias("load")
        )
        candidates = join_skewed_aggregate(
            representatives, bucket_stats.filter(F.col("variants") > 1), "bucket"
        )
        candidates = materialize(candidates.select(*_SEGMENT_COLUMNS, "bucket", "load"))
        is_oversized = F.col("load") > (max_bucket_bytes if reach else MAX_BLOCK_BYTES)
        yield materialize(
            _sorted_out(
                _attach_segment_bytes(candidates.filter(~is_oversized), corpus), length
            )
        )
        if not candidates.filter(is_oversized).count():
            break
        pieces = materialize(
            _attach_segment_bytes(candidates.filter(is_oversized), corpus)
        )
    yield _verify_duplicates(
        reduce(DataFrame.union, members),
        reduce(DataFrame.union, duplicate_groups),
        corpus,
        length,
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into maximal ``spans``."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "size")
    end = F.col("start") + F.col("size")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        ranges.withColumn("opens", span_start)
        .withColumn(
            "first",
            F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("doc_id", "first")
        .agg(F.max(end).alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("first").alias("start"), "end"))
            ).alias("spans")
        )
    )


def _iter_retained_parts(contents: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for content, removed_spans in zip(contents, spans.to_pylist()):
        content = content.as_py()
        offsets = [
            0,
            *(offset for span in removed_spans for offset in span.values()),
            len(content),
        ]
        yield [content[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def _build_retained_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_parts(contents, spans)), pa.binary())


def _build_retained_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
    texts = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(contents, spans)
    )
    return pa.array(texts, pa.string())


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, the removed byte ``spans``, ``kept`` and ``text``.

    A byte is removed if it is in a substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in the same or
    another document, including overlaps. All occurrences are removed, and the remainder is not rescanned. ``kept`` holds
    each document's remaining bytes; ``text`` additionally drops characters split by a span boundary.

    Null text is treated as empty. Rows with a null id are dropped, and other columns are ignored. Rows are first
    deduplicated by id, keeping the maximum text, so a duplicate row does not count as a duplicate substring.
    """
    if not 2 <= min_bytes <= max_bucket_bytes <= MAX_BLOCK_BYTES:
        raise InputError(
            f"Repeats need at least 2 bytes, and a bucket must hold from one to {MAX_BLOCK_BYTES} bytes"
        )
    corpus = repartition_if_small(select_document_texts(documents), "doc_id").select(
        "doc_id",
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("bytes"),
    )
    with intermediates() as persist_result:
        removed_spans = persist_result(
            _merge_ranges(
                reduce(
                    DataFrame.union,
                    _find_repeated_ranges(corpus, min_bytes, max_bucket_bytes),
                )
            )
        )
    spans = F.coalesce("spans", F.array().cast(removed_spans.schema["spans"].dataType))
    return corpus.join(
        broadcast_if_small(removed_spans, 32 * F.size("spans")), "doc_id", "left"
    ).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.arrow_udf(_build_retained_bytes, "binary")("bytes", spans).alias("kept"),
        F.arrow_udf(_build_retained_text, "string")("bytes", spans).alias("text"),
    )
