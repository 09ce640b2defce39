"""Select documents that resemble a target corpus using importance resampling (Xie, Santurkar, Ma and Liang, 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams, counted over all documents. A
document's weight is the ratio of its two probabilities, and adding Gumbel noise to the log weights makes the top k a
weighted sample without replacement. Text is only scanned; shuffles carry just counts and one score per document.
"""

import math
import string
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.llm import text
from lanewatch.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    broadcast_object,
    uniform,
)
from lanewatch.session import repartition_if_small, task_count
from lanewatch.storage import intermediates, materialize

BUCKETS = 2**14
SEED = 42
# Weight of the raw model mixed into the target model, so unseen features cannot give a document zero probability.
RAW_SMOOTHING_WEIGHT = 0.01

# Runs of punctuation are separate tokens.
_TOKEN_CLASSES = bytes(
    0 if byte in text.WHITESPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row index and hash bucket of every unigram and bigram."""
    data, offsets = text.concat_texts(texts)
    words = text.find_words(data.lower(), offsets, _TOKEN_CLASSES)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = (
        (words.hashes[:-1] * text.GOLDEN_RATIO_64 + words.hashes[1:])
        * text.GOLDEN_RATIO_64
    )[is_same_row]
    features = (np.concatenate([words.hashes, bigrams]) >> np.uint64(32)) * np.uint64(
        num_buckets
    ) >> np.uint64(32)
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), features.view(
        np.int64
    )


def count_ngrams(documents: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, dtype=np.int64)
        for batch in batches:
            for chunk in text.chunks(batch["text"]):
                counts += np.bincount(
                    hash_ngrams(batch["text"][chunk], num_buckets)[1],
                    minlength=num_buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = np.zeros(num_buckets, dtype=np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target`` to ``raw``, or zeros if the target has no tokens."""
    target_counts = count_ngrams(target, num_buckets)
    raw_counts = count_ngrams(raw, num_buckets) + 1
    if not target_counts.any():
        return np.zeros(num_buckets)
    ratios = (target_counts / target_counts.sum()) / (raw_counts / raw_counts.sum())
    return np.log((1 - RAW_SMOOTHING_WEIGHT) * ratios + RAW_SMOOTHING_WEIGHT)


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Return ``doc_id`` and ``log_weight``, the sum of ``log_ratios`` over each row's features (null if none)."""
    broadcast_ratios = broadcast_object(documents.sparkSession, log_ratios)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text.chunks(batch["text"]):
                row_indices, features = hash_ngrams(
                    batch["text"][chunk], len(broadcast_ratios.value)
                )
                sums = np.bincount(
                    row_indices,
                    broadcast_ratios.value[features],
                    chunk.stop - chunk.start,
                ).astype(float)
                weights = pa.array(
                    sums, mask=np.bincount(row_indices, minlength=len(sums)) == 0
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "log_weight": weights}
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, "doc_id long, log_weight double"
    )


def _add_global_rank(scores: DataFrame) -> DataFrame:
    """Add an exact global ``rank`` by descending ``key``, using range partitioning and per-partition row counts."""
    sort_order = (F.desc("key"), "doc_id")
    sorted_scores = scores.repartitionByRange(
        task_count(scores.sparkSession), *sort_order
    ).sortWithinPartitions(*sort_order)
    indexed = materialize(
        sorted_scores.withColumn("place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("range", F.shiftright("place", _ROW_BITS))
    partition_sizes = sorted(indexed.groupBy("range").count().collect())
    offsets = [
        (row["range"], offset)
        for row, offset in zip(
            partition_sizes,
            accumulate((size for _, size in partition_sizes), initial=1),
        )
    ]
    rank_offsets = scores.sparkSession.createDataFrame(
        offsets, "range long, first long"
    )
    with_offsets = indexed.join(broadcast_if_small(rank_offsets), "range")
    return with_offsets.select(
        *scores.columns, (F.col("first") + F.col("place") % 2**_ROW_BITS).alias("rank")
    )


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    sample_fraction: float,
    num_buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Return each document's ``doc_id``, ``log_weight``, noisy sampling ``key``, 1-based ``rank`` and ``selected``.

    Selects exactly ``sample_fraction`` of the documents, rounded up, breaking ties by smallest id. ``target`` needs
    only a ``text`` column. The noise depends only on ``seed`` and the id, so the sample is the same on any cluster.

    Text that is null or has no tokens gets a null weight and key. It ranks last and is never selected, even if the
    sample ends up too small. If the target is empty, all other texts have a log weight of 0. Rows with null ids are
    dropped, duplicate ids are deduplicated by keeping the maximum text, and other columns are ignored.
    """
    if not 0 <= sample_fraction <= 1:
        raise InputError("The share to keep must lie from 0 to 1")
    texts = repartition_if_small(select_document_texts(documents), "doc_id")
    weights = compute_importance_weights(
        texts, fit_log_ratios(target, texts, num_buckets)
    )
    with intermediates() as keep:
        scores = materialize(
            weights.withColumn(
                "key", F.col("log_weight") - F.log(-F.log(uniform(seed, "doc_id")))
            )
        )
        sample_size = math.ceil(round(sample_fraction * scores.count(), 6))
        return keep(
            _add_global_rank(scores).withColumn(
                "selected", (F.col("rank") <= sample_size) & F.col("key").isNotNull()
            )
        )
