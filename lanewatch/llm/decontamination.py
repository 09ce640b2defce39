"""Benchmark decontamination using word-level Wu-Manber (1994) multi-pattern matching.

At each position, the search hashes the last few words (the block) of the current window. A shift table gives the
minimum distance from that block to the end of any pattern, which is the number of positions that can be skipped. When
the shift is 0, the block hash selects a bucket of candidate patterns, which are filtered by prefix hash and verified
by exact comparison.

The corpus is scanned rather than indexed. The benchmark is broadcast in size-bounded chunks, with one scan per chunk.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.arrays import expand_ranges
from lanewatch.errors import require_columns
from lanewatch.llm import text
from lanewatch.llm.corpus import join_skewed_aggregate, broadcast_object
from lanewatch.session import repartition_if_small
from lanewatch.storage import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BENCHMARK_BYTES_PER_SCAN = 8 * 2**20

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_BYTES = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
_NORMALISATION_TABLE = bytes(
    byte if _WORD_BYTES[byte] else 0x20 for byte in range(256)
).lower()
_WORDS_PER_CURSOR = 128
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


class _PatternIndex:
    """Wu-Manber shift and hash tables for the deduplicated benchmark windows of a given length."""

    def __init__(
        self,
        data: bytes,
        words: text.Words,
        window_starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        self.data = data
        self.length = length
        self.block = min(3, (length + 1) // 2)
        spans = np.stack(
            [words.starts[window_starts], words.ends[window_starts + length - 1]],
            axis=1,
        ).astype(np.int32)
        digests = np.fromiter(
            (xxhash.xxh3_128_digest(data[start:end]) for start, end in spans),
            "S16",
            len(spans),
        )
        keys = self._bucket_keys(words.hashes, window_starts)
        order = np.lexsort((item_indices, digests, keys))
        order = order[
            text.run_start_mask(digests[order])
            | text.run_start_mask(item_indices[order])
        ]
        is_new_pattern = text.run_start_mask(digests[order])
        self.keys = keys[order[is_new_pattern]]
        self.spans = spans[order[is_new_pattern]]
        self.items = item_indices[order].astype(np.int32)
        self.item_bounds = np.append(np.flatnonzero(is_new_pattern), len(order)).astype(
            np.int32
        )

        self.table_bits = min(24, (16 * length * len(self.keys)).bit_length())
        max_shift = length - self.block + 1
        self.shifts = np.full(
            2**self.table_bits, max_shift, dtype=np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self.shifts[self._slots(words.hashes, window_starts + offset)] = (
                max_shift - 1 - offset
            )

    def _block_hashes(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, offset: (acc + hashes[block_starts + offset])
            * text.GOLDEN_RATIO_64,
            range(self.block),
            0,
        )

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(hashes, block_starts) >> np.uint64(
            64 - self.table_bits
        )

    def _bucket_keys(self, hashes: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        """Return a key per window, with the suffix hash in the high 32 bits and the prefix hash in the low 32 bits."""
        half_bits = np.uint64(32)
        suffix_hashes = self._block_hashes(
            hashes, window_starts + self.length - self.block
        )
        return (
            suffix_hashes >> half_bits << half_bits
            | self._block_hashes(hashes, window_starts) >> half_bits
        )

    def _unskipped(self, words: text.Words) -> np.ndarray:
        """Return the starting word indices of candidate windows, i.e. those with a shift of 0.

        The scan is vectorised over many cursors, each covering one segment of one text.
        """
        limits = words.bounds[1:] - self.length + 1
        segment_counts = -((words.bounds[:-1] - limits) // _WORDS_PER_CURSOR)
        text_indices, segment_indices = expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        cursors = words.bounds[text_indices] + segment_indices * _WORDS_PER_CURSOR
        stops = np.minimum(cursors + _WORDS_PER_CURSOR, limits[text_indices])
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(words.hashes, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(candidates)

    def occurrences(
        self, data: bytes, words: text.Words
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each match's starting word index and the indices of the benchmark items containing the pattern."""
        window_starts = self._unskipped(words)
        keys = self._bucket_keys(words.hashes, window_starts)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_ends = np.searchsorted(self.keys, keys, side="right")
        candidates = np.stack(
            [
                window_starts,
                words.starts[window_starts],
                words.ends[window_starts + self.length - 1],
                bucket_starts,
                bucket_ends,
            ],
            axis=1,
        )
        for candidate in candidates[bucket_starts < bucket_ends]:
            window_start, byte_start, byte_end, bucket_start, bucket_end = (
                candidate.tolist()
            )
            window = b" ".join(data[byte_start:byte_end].split())
            for pattern_idx, (pattern_start, pattern_end) in enumerate(
                self.spans[bucket_start:bucket_end].tolist(), bucket_start
            ):
                if self.data[pattern_start:pattern_end] == window:
                    yield window_start, self.items[
                        self.item_bounds[pattern_idx] : self.item_bounds[
                            pattern_idx + 1
                        ]
                    ].tolist()
                    break


class _BenchmarkMatcher:
    """Matches texts against a set of benchmark items.

    Each window length has its own index, so short items do not reduce the shifts for longer patterns.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.item_ids = [item_id for item_id, _ in items]
        normalised_texts = [
            b" ".join(content.translate(_NORMALISATION_TABLE).split())
            for _, content in items
        ]
        data, bounds = text.concat_texts(pa.array(normalised_texts, pa.binary()))
        words = text.find_words(data, bounds, _WORD_BYTES)
        lengths = np.minimum(np.diff(words.bounds), window_words)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            range_indices, window_starts = expand_ranges(
                words.bounds[item_indices], words.bounds[item_indices + 1] - length + 1
            )
            self.tables.append(
                _PatternIndex(
                    data, words, window_starts, item_indices[range_indices], length
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching benchmark item ids for each text."""
        data, bounds = text.concat_texts(texts)
        data = data.translate(_NORMALISATION_TABLE)
        words = text.find_words(data, bounds, _WORD_BYTES)
        word_counts = np.diff(words.bounds)
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        is_hit = np.zeros(len(text_indices), dtype=bool)
        items_by_text = [set() for _ in range(len(texts))]
        for table in self.tables:
            for window_start, item_indices in table.occurrences(data, words):
                is_hit[window_start : window_start + table.length] = True
                items_by_text[text_indices[window_start]].update(item_indices)
        hit_indices = np.flatnonzero(is_hit)
        positions = (hit_indices - words.bounds[text_indices[hit_indices]]).astype(
            np.int32
        )
        item_ids = [
            sorted({self.item_ids[idx] for idx in matched_items} - {None})
            for matched_items in items_by_text
        ]
        columns = [
            pa.array(word_counts),
            pa.ListArray.from_arrays(
                np.searchsorted(hit_indices, words.bounds), positions
            ),
            pa.array(item_ids, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, type=_HITS_ARROW_TYPE)


def _split_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in chunks of at most ``max_bytes``.

    An oversized item gets its own chunk. At least one chunk is always yielded, even if it is empty.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    items_df = benchmark.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, content in items_df.toLocalIterator():
        if chunk and chunk_bytes + len(content) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, bytes(content)))
        chunk_bytes += len(content)
    yield chunk


def _build_hits_column(
    spark: SparkSession, items: list[tuple[str | None, bytes]], window_words: int
) -> Column:
    broadcast_matcher = broadcast_object(spark, _BenchmarkMatcher(items, window_words))

    def search(texts: pa.Array) -> pa.Array:
        chunk_hits = [
            broadcast_matcher.value.search(texts[rows]) for rows in text.chunks(texts)
        ]
        return pa.chunked_array(chunk_hits, _HITS_ARROW_TYPE).combine_chunks()

    # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(search, _HITS_SCHEMA).asNondeterministic()("text")


def _scan_for_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, bytes_per_scan: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``n_words``, ``hit_words`` and ``item_ids``."""
    require_columns(documents, ["doc_id", "text"], "the corpus")
    spark = documents.sparkSession
    digest = F.sha2("text", 256).alias("digest")
    corpus_df = repartition_if_small(documents, "doc_id").select(
        "text", F.struct("*").alias("row"), digest
    )
    scans = (
        corpus_df.withColumn(
            "hits", _build_hits_column(spark, chunk, window_words)
        ).select("row", "digest", "hits.*")
        for chunk in _split_benchmark(benchmark, bytes_per_scan)
    )
    first_scan_df = next(scans)
    extra_scans = [
        materialize(
            scan_df.filter(F.size("hit_words") > 0).drop("row", "n_words").distinct()
        )
        for scan_df in scans
    ]
    if not extra_scans:
        return first_scan_df
    array_columns = ("hit_words", "item_ids")
    extra_hits = reduce(DataFrame.union, extra_scans).groupBy("digest")
    extra_hits = extra_hits.agg(
        *(
            F.flatten(F.collect_list(name)).alias(f"more_{name}")
            for name in array_columns
        )
    )
    return join_skewed_aggregate(
        first_scan_df, extra_hits, "digest", "left"
    ).withColumns(
        {
            name: F.coalesce(F.sort_array(F.array_union(name, f"more_{name}")), name)
            for name in array_columns
        }
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    hit_count = F.size("hit_words").cast("long")
    return (hit_count > 0) & (100 * hit_count >= min_hit_percent * F.col("n_words"))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenised on non-alphanumeric ASCII characters,
    and only ASCII letters are lower-cased. Each item is split into sliding windows of ``window_words`` words; a shorter
    item forms a single window. ``hit_words`` lists the word positions covered by any matching window, and ``item_ids``
    lists the matching item ids as sorted strings. A document is contaminated if it has at least one match and matches
    cover at least ``min_hit_percent`` percent of its words.

    Null texts have no words, and items without words never match. Item ids are deduplicated; an item with a null id
    still matches but is omitted from ``item_ids``. Duplicate rows and null document ids are preserved.
    """
    return _scan_for_benchmark_hits(
        documents, benchmark, window_words, bytes_per_scan
    ).select(
        "row.doc_id",
        "n_words",
        "hit_words",
        "item_ids",
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all input columns."""
    scanned_df = _scan_for_benchmark_hits(
        documents, benchmark, window_words, bytes_per_scan
    )
    return scanned_df.filter(~_is_contaminated(min_hit_percent)).select("row.*")
