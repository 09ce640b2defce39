import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewatch.llm import importance, queries
from lanewatch.llm.importance import (
    RAW_SMOOTHING_WEIGHT,
    hash_ngrams,
    importance_resample,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    generate_text,
    make_documents_df,
)
from tests.support import read_records


def test_hash_ngrams_extracts_unigrams_and_bigrams_including_punctuation():
    row_indices, features = hash_ngrams(
        pa.array(["The cat!!", None, "the\nCAT", "cat the"]), 2**30
    )
    first, second, third = (set(features[row_indices == i]) for i in (0, 2, 3))
    assert (len(first), len(second), len(second & third)) == (
        5,
        3,
        2,
    ) and second < first


def test_log_weights_equal_smoothed_log_likelihood_ratio(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    texts, num_buckets = ["a b, a b", "b c c", "d ## d", ""], 2**18
    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))

    def log_ratio(ngram):
        ratio = (target_counts[ngram] / target_counts.total()) / (
            (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        )
        return math.log((1 - RAW_SMOOTHING_WEIGHT) * ratio + RAW_SMOOTHING_WEIGHT)

    rows = collect_by_id(
        importance_resample(
            make_documents_df(spark, texts),
            make_documents_df(spark, texts[:1]),
            0.5,
            num_buckets,
        )
    )
    expected = [
        sum(map(log_ratio, extract_ngrams(text))) if text else None for text in texts
    ]
    assert [rows[n].log_weight for n in range(4)] == pytest.approx(expected)


def test_selection_predicts_held_out_labels(spark, sample_dir):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    labels = read_records(sample_dir, "labels")
    train_labels = labels[::2]
    held_out_labels = labels[1::2]
    target_df = documents_df.filter(
        F.col("doc_id").isin(
            [label["doc_id"] for label in train_labels if label["quality"]]
        )
    )
    rows = collect_by_id(
        importance_resample(
            documents_df,
            target_df,
            np.mean([label["quality"] for label in train_labels]),
        )
    )
    for quality, min_recall in ((1, 0.9), (0, 0.8)):
        predictions = [
            rows[label["doc_id"]].selected
            for label in held_out_labels
            if label["quality"] == quality
        ]
        assert np.mean(np.equal(predictions, quality)) > min_recall


def test_query_selects_top_k_by_key(spark, sample_dir):
    rows = sorted(
        queries.quality_classifier(spark, sample_dir).collect(),
        key=lambda row: (-row.key, row.doc_id),
    )
    sample_size = math.ceil(
        len(rows)
        * np.mean([label["quality"] for label in read_records(sample_dir, "labels")])
    )
    assert [(row.rank, row.selected) for row in rows] == [
        (rank, rank <= sample_size) for rank in range(1, 1001)
    ]


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    documents_df = make_documents_df(spark, ["a", "b"] * 10_000)
    target_df = make_documents_df(spark, ["a", "a", "a", "b"])
    selected_ids, repartitioned_ids = (
        sorted(
            collect_by_id(importance_resample(df, target_df, 0.05).filter("selected"))
        )
        for df in (documents_df, documents_df.repartition(3))
    )
    assert selected_ids == repartitioned_ids and len(selected_ids) == 1000
    assert np.mean([doc_id % 2 == 0 for doc_id in selected_ids]) == pytest.approx(
        0.74, abs=0.04
    )


def test_breaks_ties_by_lowest_doc_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "uniform", lambda *_: F.lit(0.5))
    documents_df = make_documents_df(spark, ["the same text"] * 10)
    assert sorted(
        collect_by_id(
            importance_resample(documents_df, documents_df, 0.3).filter("selected")
        )
    ) == [0, 1, 2]


def test_handles_dirty_data_and_empty_input(spark):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    )
    empty_df = make_documents_df(spark, [])
    rows = collect_by_id(
        importance_resample(with_dirty_data(documents_df), documents_df, 0.5)
    )
    assert rows == collect_by_id(importance_resample(documents_df, documents_df, 0.5))
    assert [rows[doc_id][1:] for doc_id in range(3)] == [
        (None, None, rank, False) for rank in (7, 8, 9)
    ]
    empty_target_rows = sorted(importance_resample(documents_df, empty_df, 1).collect())
    assert [(row.log_weight, row.selected) for row in empty_target_rows] == [
        (None, False)
    ] * 3 + [(0, True)] * 6
    assert importance_resample(empty_df, documents_df, 0.5).count() == 0
