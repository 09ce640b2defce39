import random
import re
from collections import defaultdict

import pytest

from lanewatch.llm import queries, queries_sql
from lanewatch.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_table, run_sql


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    expected = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        expected[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted_ids,
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        )
    return expected


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_results(df):
    return {doc_id: tuple(row[1:]) for doc_id, row in collect_by_id(df).items()}


def test_sample_corpus_matches_sql_reference(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.BENCHMARK_HITS_SQL)
    assert_same_table(queries.benchmark_decontamination(spark, sample_dir), expected)
    assert any(expected["contaminated"].to_pylist())


@pytest.mark.parametrize("bytes_per_scan", [10**6, 300])
def test_finds_overlapping_variable_length_ngrams_regardless_of_scan_size(
    spark, bytes_per_scan
):
    rng = random.Random(3)
    items = [
        (n % 45, " ".join(rng.choices("abc", k=rng.randint(4, 16)))) for n in range(50)
    ]
    items += [(100, "z"), (101, "z, Y")]
    texts = {
        n: "-".join(rng.choices("aAbbccczy", k=rng.randint(0, 700))) for n in range(60)
    }
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        7,
        bytes_per_scan=bytes_per_scan,
    )
    assert collect_results(result_df) == brute_force_contamination(texts, items, 7)


def test_edge_cases_and_threshold_boundary(spark):
    passage = generate_text(1, 13)
    items = [
        (9, passage),
        (10, passage.upper()),
        (10, passage),
        (None, generate_text(2, 20)),
    ]
    items += [(3, None), (4, "?!"), (5, "ÉLAN")]
    halves = [" ".join(passage.split()[:6]), " ".join(passage.split()[6:])]
    texts = [
        f"{generate_text(3, 247)} {passage}",
        f"{passage}_{generate_text(3, 248)}",
        *halves,
        generate_text(2, 20),
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(enumerate([*texts, f"{generate_text(4, 300_000)}\n{passage}"]))
    actual = collect_results(
        find_contamination(
            with_clashing_columns(make_documents_df(spark, texts)),
            make_benchmark_df(spark, items),
        )
    )
    assert actual == brute_force_contamination(texts, items)
    assert [actual[doc_id][-1] for doc_id in range(5)] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert actual[0][2] == ["10", "9"]


def test_clean_rows_pass_through_unchanged(spark):
    documents_df = with_dirty_data(
        make_documents_df(spark, [generate_text(1, 30), generate_text(2, 30)])
    )
    clean_df = decontaminate(
        documents_df, make_benchmark_df(spark, [(1, generate_text(1, 30))])
    )
    expected = [
        row for row in documents_df.collect() if row.text != generate_text(1, 30)
    ]
    assert sorted(clean_df.collect(), key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert collect_results(
        find_contamination(
            make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
        )
    ) == {0: (2, [], [], False)}
