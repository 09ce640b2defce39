"""Detect and collapse periodic runs (tandem repeats) in text, as produced by looping generators and spam.

A run of period ``q`` is a diagonal on which the text matches itself at lag ``q``. The search uses seed-and-extend:

1. Every run overlaps its shifted copy by at least ``k`` words. The ``k``-grams of each text are indexed.
2. Two occurrences of the same ``k``-gram form a seed whose lag is the distance between them.
3. Each seed is extended word by word. Tracking the last match end per lag skips seeds inside known matches.

Inside a run of period ``q <= k``, a ``k``-gram next occurs exactly ``q`` words later. So only consecutive occurrences
are paired, which keeps the seed count linear in the text length and never proposes a multiple of the smallest period.
Longer periods guarantee longer overlaps, and are handled by repeatedly doubling the n-gram size.

Words and n-grams get exact integer ids rather than hashes. Each text is searched within its partition, so the search
needs no shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewatch.errors import InputError, require_columns
from lanewatch.llm import text
from lanewatch.session import repartition_if_small

_WORD_BYTES = bytes(byte not in text.WHITESPACE for byte in range(256))
_RUN_ARROW_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_ARROW_TYPE),
        "collapsed": pa.string(),
    }
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length (``min_words``) and repeat count (``min_repeats``) for a periodic span to count as a run."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 3:
            raise InputError("A run needs at least one word and at least three repeats")

    def min_length(self, period: int) -> int:
        """Return the minimum length, in words, of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    @property
    def guaranteed_overlap(self) -> int:
        """Minimum overlap, in words, between any run and its copy shifted by one period."""
        return min(
            self.min_length(period) - period for period in range(1, self.min_words + 1)
        )


class _Run(NamedTuple):
    start: int
    length: int
    period: int


class _NgramIndex(NamedTuple):
    """N-grams of ``size`` words that repeat within their text, sorted by 1-based id (``numbers``) and start."""

    size: int
    starts: np.ndarray
    numbers: np.ndarray


def _index_repeated_ngrams(
    size: int, starts: np.ndarray, keys: np.ndarray
) -> _NgramIndex:
    order = np.argsort(keys, kind="stable")
    is_first = text.run_start_mask(keys[order])
    is_repeated = ~text.singleton_run_mask(is_first)
    return _NgramIndex(
        size, starts[order[is_repeated]], np.cumsum(is_first[is_repeated])
    )


def _extend_ngram_index(ngrams: _NgramIndex, size: int, n_words: int) -> _NgramIndex:
    """Index n-grams up to twice as long, keying each by the ids of its prefix and suffix n-grams."""
    id_by_start = np.zeros(n_words + size, dtype=np.int64)
    id_by_start[ngrams.starts] = ngrams.numbers
    suffix_ids = id_by_start[ngrams.starts + size - ngrams.size]
    is_candidate = suffix_ids > 0
    return _index_repeated_ngrams(
        size,
        ngrams.starts[is_candidate],
        ngrams.numbers[is_candidate] * (n_words + 1) + suffix_ids[is_candidate],
    )


def _find_run_seeds(
    word_ids: np.ndarray, bounds: np.ndarray, overlap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, lag, size)`` for each n-gram that recurs within ``size`` words, in start order for each lag."""
    doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ngrams = _index_repeated_ngrams(
        1, np.arange(len(word_ids)), doc_indices * len(word_ids) + word_ids
    )
    searched_lag = 0
    while ngrams.size < overlap:
        ngrams = _extend_ngram_index(
            ngrams, min(2 * ngrams.size, overlap), len(word_ids)
        )
    while len(ngrams.starts):
        lags = np.diff(ngrams.starts)
        pairs = np.flatnonzero(
            (np.diff(ngrams.numbers) == 0)
            & (searched_lag < lags)
            & (lags <= ngrams.size)
        )
        pairs = pairs[np.argsort(ngrams.starts[pairs])]
        for start, lag in zip(ngrams.starts[pairs].tolist(), lags[pairs].tolist()):
            yield start, lag, ngrams.size
        ngrams, searched_lag = (
            _extend_ngram_index(ngrams, 2 * ngrams.size, len(word_ids)),
            ngrams.size,
        )


def _first_mismatch(word_ids: np.ndarray, start: int, lag: int, limit: int) -> int:
    """Return the first position from ``start`` whose word differs from the one ``lag`` later, or ``limit`` if none."""
    stride = 64
    while start < limit:
        stop = min(start + stride, limit)
        is_mismatch = word_ids[start:stop] != word_ids[start + lag : stop + lag]
        if is_mismatch.any():
            return start + int(is_mismatch.argmax())
        start, stride = stop, 2 * stride
    return limit


def _find_runs_by_text(
    word_ids: np.ndarray, bounds: np.ndarray, thresholds: RunThresholds
) -> list[list[_Run]]:
    """Return the runs in each text, given concatenated ``word_ids`` and the text boundaries in ``bounds``."""
    offsets = bounds.tolist()
    runs = [[] for _ in offsets[1:]]
    match_end_by_lag = {}
    for start, lag, size in _find_run_seeds(
        word_ids, bounds, thresholds.guaranteed_overlap
    ):
        if start < match_end_by_lag.get(lag, 0):
            continue
        # Every position in a match is a seed, so the first seed past the previous match starts a new one.
        row = bisect_right(offsets, start) - 1
        match_end_by_lag[lag] = _first_mismatch(
            word_ids, start + size, lag, offsets[row + 1] - lag
        )
        if (length := match_end_by_lag[lag] + lag - start) >= thresholds.min_length(
            lag
        ):
            runs[row].append(_Run(start - offsets[row], length, lag))
    return [
        sorted(doc_runs, key=lambda run: (run.start, run.period)) for doc_runs in runs
    ]


def _collapse_runs(content: bytes, word_ends: np.ndarray, runs: list[_Run]) -> bytes:
    """Remove the words in each run after its first period, along with their leading whitespace."""
    parts, pos = [], 0
    for first, last in sorted(
        (run.start + run.period, run.start + run.length - 1) for run in runs
    ):
        parts.append(content[pos : word_ends[first - 1]])
        pos = max(pos, word_ends[last])
    return b"".join([*parts, content[pos:]])


def _find_runs_in_batch(
    batch: pa.RecordBatch, thresholds: RunThresholds
) -> pa.RecordBatch:
    data, bounds = text.concat_texts(batch["text"])
    words = text.find_words(data, bounds, _WORD_BYTES)
    words_and_gaps = text.to_binary_array(
        data, np.append(np.column_stack([words.starts, words.ends]), len(data))
    )
    word_ids = (
        words_and_gaps.take(2 * np.arange(len(words.starts)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    runs = _find_runs_by_text(word_ids, words.bounds, thresholds)
    word_ends = np.split(words.ends, words.bounds[1:-1])
    collapsed = [
        _collapse_runs(data[doc_start:doc_end], ends - doc_start, doc_runs)
        for doc_start, doc_end, ends, doc_runs in zip(
            bounds, bounds[1:], word_ends, runs
        )
    ]
    return pa.record_batch(
        [batch["doc_id"], np.diff(words.bounds), runs, collapsed],
        schema=_RESULT_ARROW_SCHEMA,
    )


def find_periodic_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text, with each run reduced to one period.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal periodic span that
    meets the length threshold for its smallest period. Runs have a ``start``, a ``length`` and a ``period``, are sorted
    by start and then period, and may overlap or nest. A word is removed if any run contains it after that run's first
    period; the remaining words keep their leading whitespace.

    Null or blank text has no runs, and null collapses to the empty string. Texts are searched in full regardless of
    length. Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    require_columns(documents, ["doc_id", "text"], "the corpus")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _find_runs_in_batch(batch[rows], thresholds)
                for rows in text.chunks(batch["text"])
            )

    texts = repartition_if_small(documents, "doc_id").select(
        F.col("doc_id").cast("long"), "text"
    )
    return texts.mapInArrow(search_partition, from_arrow_schema(_RESULT_ARROW_SCHEMA))
