import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from lanewatch.llm import jaccard_join, queries, queries_sql
from lanewatch.llm.graph import connected_components
from lanewatch.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    apply_random_edits,
    generate_text,
    make_documents_df,
    read_texts,
)
from tests.support import assert_same_table, run_sql


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    postings = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in postings.values() for pair in combinations(doc_ids, 2)
    )
    similarities = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_matches_brute_force(result_df, texts, width=5, threshold=0.75):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    labels = label_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    actual = {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in texts
    }


@pytest.fixture(scope="module")
def families():
    """Near-duplicates above and below the threshold (originals omitted), a transitive chain, and exact duplicates."""
    texts = [
        apply_random_edits(generate_text(cluster, 90), seed, seed % 5)
        for cluster in (1, 2)
        for seed in range(1, 80)
        if seed % 5
    ]
    words = generate_text(3, 400).split()
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [generate_text(4, 60)] * 40 + [
        f"{generate_text(seed, 12)} {generate_text(5, 60)}" for seed in range(10, 40)
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def test_sample_corpus_matches_brute_force_and_sql(spark, sample_dir):
    result_df = queries.jaccard_join(spark, sample_dir)
    assert_matches_brute_force(result_df, read_texts(sample_dir))
    assert_same_table(
        result_df, run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL)
    )


def test_components_match_brute_force_with_split_posting_lists(
    spark, families, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_BLOCK", 7)
    assert_matches_brute_force(
        jaccard_components(make_documents_df(spark, families)), families
    )


def test_indirect_bucket_routing_preserves_overlap_bounds(
    spark, families, monkeypatch, small_batches
):
    monkeypatch.setattr(jaccard_join, "TEXT_BYTES_PER_BUCKET", 2_000)
    texts = families | dict(enumerate(EDGE_CASE_TEXTS, 1_000))
    direct_bounds = collect_by_id(
        jaccard_join._compute_overlap_bounds(make_documents_df(spark, texts), 5)
    )
    monkeypatch.setattr(jaccard_join, "MAX_DIRECT_BUCKETS", 1)
    assert (
        collect_by_id(
            jaccard_join._compute_overlap_bounds(make_documents_df(spark, texts), 5)
        )
        == direct_bounds
    )
    assert_matches_brute_force(
        jaccard_components(make_documents_df(spark, texts)), texts
    )


def test_handles_many_sets_with_same_size_and_prefix(spark):
    rng = random.Random(1)
    texts = {
        n: " ".join(
            rng.choices("abcdefghijklmnopqr", range(1, 19), k=rng.randint(1, 9))
        )
        for n in range(300)
    }
    assert_matches_brute_force(
        jaccard_components(make_documents_df(spark, texts), 1, 0.8), texts, 1, 0.8
    )


@pytest.mark.parametrize("width, threshold", [(5, 0.75), (1, 0.9)])
def test_jaccard_links_returns_all_similar_pairs_of_distinct_sets(
    spark, families, width, threshold
):
    min_id_by_set = {
        frozenset(shingles(text, width)): doc_id
        for doc_id, text in sorted(families.items(), reverse=True)
    }
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
        threshold,
    )
    rows = jaccard_links(make_documents_df(spark, families), width, threshold).collect()
    assert len(rows) == len(expected) > 100
    assert {(a, b): score for a, b, score in rows} == pytest.approx(expected)


def test_handles_dirty_data_and_threshold_boundary(spark):
    long_text = generate_text(7, 200_000)
    at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = ["p q r s t u", "p q r s t u v"]
    texts = dict(
        enumerate(
            [
                *at_threshold,
                *below_threshold,
                *EDGE_CASE_TEXTS,
                None,
                long_text,
                apply_random_edits(long_text, 1, 50),
                "x" * 10**6,
            ]
        )
    )
    result_df = jaccard_components(with_dirty_data(make_documents_df(spark, texts)))
    assert_matches_brute_force(result_df, texts)
    assert [collect_by_id(result_df)[doc_id].component_id for doc_id in range(4)] == [
        0,
        0,
        2,
        3,
    ]


def test_deduplication_keeps_one_document_per_component_and_all_columns(spark):
    documents_df = with_dirty_data(
        make_documents_df(
            spark,
            [
                generate_text(1, 80),
                apply_random_edits(generate_text(1, 80), 1, 1),
                generate_text(2, 80),
                None,
                None,
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [0, 2, 3, 4]


def test_handles_empty_input(spark):
    result_df = jaccard_components(make_documents_df(spark, []))
    assert (result_df.count(), result_df.columns) == (
        0,
        ["doc_id", "n_shingles", "component_id", "set_id"],
    )


def test_connected_components_merges_across_partitions(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (601, 600),
        (601, 600),
    ]
    rng.shuffle(edges)
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=40
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    )
