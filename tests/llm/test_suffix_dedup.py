import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewatch.llm import queries, suffix_dedup
from lanewatch.llm.suffix_dedup import remove_repeats
from lanewatch.llm.suffix_sort import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    apply_random_edits,
    generate_text,
    make_documents_df,
    read_texts,
)

FRAGMENTS = [b"a", b"b", b"abab", b"\xff", b"a" * 30, b"banana" * 5]


def brute_force_dedup(texts, min_length=200):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    substring_counts = Counter(
        data[i : i + min_length]
        for data in encoded_texts.values()
        for i in range(len(data) - min_length + 1)
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained_bytes,
        )
    return expected


def normalize_results(rows):
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in rows.items()
    }


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60), st.integers(1, 90))
def test_suffix_array_is_sorted_up_to_given_depth(fragments, depth):
    data = b"".join(fragments)
    suffix_array = build_suffix_array(data, depth).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert [data[i : i + depth] for i in suffix_array] == sorted(
        data[i : i + depth] for i in suffix_array
    )


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = {
        doc_id: (
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (num_bytes, spans, retained_bytes) in brute_force_dedup(
            read_texts(small_dir)
        ).items()
    }
    rows = collect_by_id(queries.suffix_array_dedup(spark, small_dir))
    assert {doc_id: tuple(row[1:]) for doc_id, row in rows.items()} == expected


@pytest.mark.parametrize("length, max_bucket_bytes", [(200, 400), (6, 2000)])
def test_splits_skewed_buckets_without_missing_duplicates(
    spark, length, max_bucket_bytes, no_broadcasts, small_batches
):
    rng = random.Random(5)
    texts = [
        f"{generate_text(n, 30)}{generate_text(0, 50)}{generate_text(n + 100, 30)}"
        for n in range(1, 25)
    ]
    texts += [
        apply_random_edits(generate_text(200, 150), seed, 3) for seed in range(15)
    ]
    texts = dict(
        enumerate(
            [*texts, *("".join(rng.choices("ab", (60, 1), k=600)) for _ in range(5))]
        )
    )
    rows = collect_by_id(
        remove_repeats(make_documents_df(spark, texts), length, max_bucket_bytes)
    )
    assert normalize_results(rows) == brute_force_dedup(texts, length)


def test_handles_dirty_data_and_min_length_boundary(spark):
    rng = random.Random(6)
    at_threshold, below_threshold, split_text, shared_prefix = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300, 250)
    )
    long_text = generate_text(1, 100_000)
    texts = [
        at_threshold,
        f"1{at_threshold}2",
        f"3{below_threshold}4",
        f"5{below_threshold}6",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        f"{shared_prefix}é",
        f"{shared_prefix}è",
        "z" * 200,
        "y" * 201,
        "\0" * 300,
        "ab" * 5000,
    ]
    texts += [long_text, long_text[300_000:300_500], *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        remove_repeats(with_dirty_data(make_documents_df(spark, texts)))
    )
    assert normalize_results(rows) == brute_force_dedup(dict(enumerate(texts)))
    assert [rows[doc_id].text for doc_id in (0, 1, 2, 6, 7, 9, 10)] == [
        "",
        "12",
        texts[2],
        split_text,
        "",
        "z" * 200,
        "",
    ]
    assert bytes(rows[7].kept) == "é".encode()[1:]


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    original_stretches = suffix_dedup._stretches
    # Use the size as a fake hash so that all three texts collide.
    colliding_columns = {"bucket": F.col("size"), "digest": F.col("size")}
    monkeypatch.setattr(
        suffix_dedup,
        "_stretches",
        lambda *args: original_stretches(*args).withColumns(colliding_columns),
    )
    rows = collect_by_id(
        remove_repeats(make_documents_df(spark, ["a" * 200, "b" * 200, "c" * 200]))
    )
    assert [row.spans for row in rows.values()] == [[]] * 3


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
