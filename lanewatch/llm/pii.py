"""Detect and mask PII using a character-level BiLSTM-CRF combined with regex patterns.

Each text is split into overlapping windows that are tagged in batches, so memory does not depend on text length. Each
window is decoded independently. Spans are then reconciled across the whole text: fragments of the same value are
merged, and conflicts are resolved by choosing the highest-scoring set of spans. Detection needs no shuffle.
"""

import json
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.arrays import expand_ranges
from lanewatch.errors import InputError, require_columns
from lanewatch.llm.char_tagger import OUTSIDE_TAG, PADDING, CharTagger, encode_chars
from lanewatch.llm.corpus import bounded_sample, uniform
from lanewatch.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from lanewatch.llm.text import sizes_to_offsets, chunks, run_start_mask
from lanewatch.session import repartition_if_small
from lanewatch.storage import read_text, write_text

PII_KINDS = (*PATTERN_KINDS, "account", "name", "address")
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

MAX_TRAINING_PASSAGES = 30_000
PASSAGE_CHARS = 72
TRAINING_STEPS = 800
SEED = 42

WINDOW_CHARS = 384
OVERLAP_CHARS = 48
# Minimum margin, in natural log units, between a span's score as its PII kind and its score as plain text.
MIN_SPAN_SCORE = 12.0
_WINDOWS_PER_BATCH = 512

# Minimal pattern that a value of each kind must contain. Guards against false positives on out-of-distribution text.
_VALIDATION_PATTERNS = {
    "email": re.compile(r"\w@\w"),
    "ip": re.compile(r"\d(\.\d{1,3}){3}"),
    "card": re.compile(r"(\d\D?){12}"),
    "phone": re.compile(r"(\d\D{0,2}){7}"),
    "account": re.compile(r"(\d\D?){9}"),
    "name": re.compile(r"\w\s[^\Wa-z]"),
    "address": re.compile(r"\d [^\W\d]+ \w|[^\W\d]{4} \d"),
}

Span = tuple[str, int, int]


def train_tagger(
    labelled: DataFrame,
    max_passages: int = MAX_TRAINING_PASSAGES,
    num_steps: int = TRAINING_STEPS,
    seed: int = SEED,
) -> CharTagger:
    """Train a tagger on rows of ``text`` and ``spans``, where each span has a ``kind``, a ``start`` and an ``end``.

    Texts are split into short passages, and training uses a seeded sample of at most ``max_passages``. Null texts and
    spans whose kind is not in ``PII_KINDS`` are ignored. Raises ``InputError`` if there is no text to train on.
    """
    require_columns(labelled, ["text", "spans"], "the labelled spans")
    passage_texts = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    start = F.col("number") * PASSAGE_CHARS
    passage_spans = F.filter(
        "spans",
        lambda span: (span["end"] > start) & (span["start"] < start + PASSAGE_CHARS),
    )
    passages = labelled.select(
        "spans", F.posexplode(passage_texts).alias("number", "text")
    )
    passages = passages.select(
        "text", start.alias("first"), passage_spans.alias("spans")
    )
    rows = bounded_sample(
        passages, max_passages, uniform(seed, "text", "first", "spans")
    ).collect()
    if not rows:
        raise InputError("There is no labelled text to train the tagger on")

    char_ids = np.full((PASSAGE_CHARS, len(rows)), PADDING, dtype=np.uint8)
    tags = np.full(char_ids.shape, OUTSIDE_TAG, dtype=np.int8)
    for passage_idx, (text, offset, spans) in enumerate(rows):
        char_ids[: len(text), passage_idx] = encode_chars(text)
        for span in spans or ():
            if span["kind"] in PII_KINDS:
                span_slice = slice(
                    max(span["start"] - offset, 0), min(span["end"] - offset, len(text))
                )
                tags[span_slice, passage_idx] = 1 + PII_KINDS.index(span["kind"])
    rng = np.random.default_rng(seed)
    return CharTagger.untrained(1 + len(PII_KINDS), rng).fit(
        char_ids, tags, num_steps, rng
    )


def save_tagger(spark: SparkSession, tagger: CharTagger, path: str) -> None:
    """Save a tagger's weights losslessly to a single small JSON file."""
    weights = {name: values.tolist() for name, values in vars(tagger).items()}
    write_text(spark, path, json.dumps({"kinds": PII_KINDS, "weights": weights}))


def load_tagger(spark: SparkSession, path: str) -> CharTagger:
    """Load a tagger saved by :func:`save_tagger`."""
    stored = json.loads(read_text(spark, path))
    if tuple(stored["kinds"]) != PII_KINDS:
        raise InputError(
            f"The tagger in {path} was trained for other kinds: {', '.join(stored['kinds'])}"
        )
    return CharTagger(
        **{
            name: np.array(values, np.float32)
            for name, values in stored["weights"].items()
        }
    )


def _decode_spans(
    tagger: CharTagger, windows: np.ndarray, min_score: float
) -> Iterator[tuple]:
    """Yield ``(window_idx, kind, start, end, score)`` for spans scoring at least ``min_score``.

    ``windows`` has shape (time steps, batch size).
    """
    emissions = tagger.emissions(windows)
    is_text = windows != PADDING
    emissions -= emissions[:, [OUTSIDE_TAG]]
    self_transitions = (
        np.diag(tagger.transitions) - tagger.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )[:, None]
    # Skip decoding windows where no segment reaches the minimum score for any tag, as they cannot yield a span.
    running_scores = np.zeros_like(emissions[0])
    max_scores = np.zeros_like(emissions[0])
    for step_scores, step_mask in zip(emissions, is_text.astype(emissions.dtype)):
        running_scores += step_scores + self_transitions
        running_scores *= step_mask
        np.maximum(
            max_scores,
            np.maximum(running_scores, 0, out=running_scores),
            out=max_scores,
        )
    candidates = np.flatnonzero(max_scores.max(axis=0) >= min_score)
    if not len(candidates):
        return
    for window_idx, path in zip(
        candidates.tolist(),
        tagger.best_tags(emissions[:, :, candidates], is_text[:, candidates]).T,
    ):
        starts = np.flatnonzero(run_start_mask(path)).tolist()
        for start, end, tag in zip(starts, [*starts[1:], len(path)], path[starts]):
            score = (
                emissions[start:end, tag, window_idx] + self_transitions[tag]
            ).sum()
            if tag != OUTSIDE_TAG and score >= min_score:
                yield window_idx, PII_KINDS[tag - 1], start, end, float(score)


def resolve_overlapping_spans(
    candidates: list[tuple[str, int, int, float]],
) -> list[Span]:
    """Merge overlapping candidates of the same kind, then select the non-overlapping set with the highest total score.

    Ties are broken by earliest end, then alphabetically by kind.
    """
    merged = []
    for kind, start, end, score in sorted(candidates):
        if merged and merged[-1][0] == kind and start < merged[-1][2]:
            _, start, prev_end, prev_score = merged.pop()
            end = max(end, prev_end)
            score = max(score, prev_score)
        merged.append((kind, start, end, score))
    merged.sort(key=lambda span: span[2])
    ends = [span[2] for span in merged]
    best_scores = [0.0]
    for _, start, _, score in merged:
        best_scores.append(
            max(best_scores[-1], best_scores[bisect_right(ends, start)] + score)
        )
    selected, remaining = [], len(merged)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(merged[remaining - 1][:3])
            remaining = bisect_right(ends, selected[-1][1])
        else:
            remaining -= 1
    return selected[::-1]


def _trim_span(text: str, span: Span) -> Span:
    kind, start, end = span
    start = end - len(text[start:end].lstrip())
    return kind, start, start + len(text[start:end].rstrip())


def predict_spans(
    tagger: CharTagger, texts: list[str], min_score: float = MIN_SPAN_SCORE
) -> list[list[Span]]:
    """Run the tagger over sliding windows and return the predicted spans for each text."""
    bounds = sizes_to_offsets(list(map(len, texts)))
    stride = WINDOW_CHARS - OVERLAP_CHARS
    margin = OVERLAP_CHARS // 2
    lengths = np.diff(bounds)
    window_counts = np.maximum(-((OVERLAP_CHARS - lengths) // stride), lengths > 0)
    window_rows, window_numbers = expand_ranges(
        np.zeros_like(window_counts), window_counts
    )
    window_offsets = window_numbers * stride
    char_windows = sliding_window_view(
        np.pad(encode_chars("".join(texts)), (0, WINDOW_CHARS)), WINDOW_CHARS
    )

    candidates = defaultdict(list)
    for first in range(0, len(window_rows), _WINDOWS_PER_BATCH):
        rows = window_rows[first : first + _WINDOWS_PER_BATCH]
        offsets = window_offsets[first : first + _WINDOWS_PER_BATCH]
        windows = char_windows[bounds[rows] + offsets]
        remaining = lengths[rows] - offsets
        windows[np.arange(WINDOW_CHARS) >= remaining[:, None]] = PADDING
        for idx, kind, start, end, score in _decode_spans(
            tagger, windows.T.copy(), min_score
        ):
            # Leave spans entirely within a window's outer margin to the adjacent window, which has their context.
            if (end > margin or not offsets[idx]) and (
                start < WINDOW_CHARS - margin or remaining[idx] <= WINDOW_CHARS
            ):
                candidates[rows[idx]].append(
                    (kind, int(offsets[idx] + start), int(offsets[idx] + end), score)
                )
    return [
        [_trim_span(text, span) for span in resolve_overlapping_spans(candidates[row])]
        for row, text in enumerate(texts)
    ]


def _combine_spans(
    text: str, regex_spans: list[Span], model_spans: list[Span]
) -> list[Span]:
    """Return the regex spans plus any model spans that pass validation and cover an additional letter or digit."""
    model_spans = [
        span
        for span in model_spans
        if _VALIDATION_PATTERNS[span[0]].search(text, *span[1:])
    ]
    is_covered = np.zeros(len(text) if model_spans else 0, dtype=bool)
    for _, start, end in regex_spans:
        is_covered[start:end] = True
    added = [
        span
        for span in model_spans
        if any(text[i].isalnum() and not is_covered[i] for i in range(*span[1:]))
    ]
    return sorted(
        regex_spans + added,
        key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]),
    )


def _scan_batch(
    tagger: CharTagger, batch: pa.Array, min_score: float
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its regex spans and its combined regex and model spans."""
    for rows in chunks(batch):
        texts = batch[rows].fill_null("").to_pylist()
        for text, model_spans in zip(texts, predict_spans(tagger, texts, min_score)):
            regex_spans = pattern_spans(text)
            yield text, regex_spans, _combine_spans(text, regex_spans, model_spans)


def find_pii(
    documents: DataFrame, tagger: CharTagger, min_score: float = MIN_SPAN_SCORE
) -> DataFrame:
    """Return each row's ``doc_id``, ``pattern_spans`` (regex only) and ``spans`` (regex and model combined).

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Spans are sorted by start, then in
    ``PII_KINDS`` order. Null or empty text has no spans. Duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    require_columns(documents, ["doc_id", "text"], "the corpus")

    def detect_batch(batch: pa.Array) -> pa.Array:
        detections = [
            (regex_spans, spans)
            for _, regex_spans, spans in _scan_batch(tagger, batch, min_score)
        ]
        return pa.array(
            detections,
            pa.struct({"pattern_spans": SPANS_ARROW_TYPE, "spans": SPANS_ARROW_TYPE}),
        )

    detections = F.arrow_udf(
        detect_batch, f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    )("text")
    return (
        repartition_if_small(documents, "doc_id")
        .select("doc_id", detections.alias("found"))
        .select("doc_id", "found.*")
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    max_ends = list(accumulate((end for _, _, end in spans), max, initial=0))
    parts = (
        f"{text[pos:start]}[{kind.upper()}]"
        for (kind, start, _), pos in zip(spans, max_ends)
        if start >= pos
    )
    return "".join(parts) + text[max_ends[-1] :]


def mask_pii(
    documents: DataFrame, tagger: CharTagger, min_score: float = MIN_SPAN_SCORE
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder, named after the first. All rows and columns are preserved, and null text
    stays null.
    """
    require_columns(documents, ["doc_id", "text"], "the corpus")

    def mask_batch(batch: pa.Array) -> pa.Array:
        masked = (
            _mask_spans(text, spans)
            for text, _, spans in _scan_batch(tagger, batch, min_score)
        )
        return pa.array(masked, pa.string(), size=len(batch))

    masked = F.arrow_udf(mask_batch, "string")("text")
    return repartition_if_small(documents, "doc_id").withColumn(
        "text", F.when(F.col("text").isNotNull(), masked)
    )
