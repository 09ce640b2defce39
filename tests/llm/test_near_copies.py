from itertools import combinations, zip_longest

import numpy as np
import pytest

from lanewatch.arrays import component_labels
from lanewatch.llm import near_copies
from tests.llm.corpora import apply_random_edits, generate_text


@pytest.fixture(scope="module")
def rows():
    """Isolated pairs above and below the threshold (no transitive matches), plus a large cluster across two hosts."""
    texts = [
        text
        for n in range(150)
        for text in (
            generate_text(n, 100),
            apply_random_edits(generate_text(n, 100), n, 5 + n % 6),
        )
    ]
    cluster_rows = [
        (1000 + n, f"host {n % 2}", apply_random_edits(generate_text(-0.5, 100), n, 2))
        for n in range(60)
    ]
    return [
        (doc_id, "host 0", text) for doc_id, text in enumerate(texts)
    ] + cluster_rows


def brute_force_pairs(rows) -> set[tuple[int, int]]:
    shingle_sets = {
        doc_id: set(zip_longest(words := text.lower().split(), words[1:]))
        for doc_id, _, text in rows
    }
    edges = [
        (a, b)
        for (a, host_a, _), (b, host_b, _) in combinations(rows, 2)
        if host_a == host_b
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = component_labels(max(shingle_sets) + 1, *np.array(edges).T)
    return {(a, b) for a, b in combinations(shingle_sets, 2) if labels[a] == labels[b]}


def collect_duplicate_pairs(spark, rows, find_clusters) -> set[tuple[int, int]]:
    documents_df = spark.createDataFrame(rows, "doc_id long, host string, text string")
    cluster_by_doc_id = dict(
        find_clusters(documents_df, documents_df.select("doc_id")).collect()
    )
    return {
        (a, b)
        for a, b in combinations(sorted(cluster_by_doc_id), 2)
        if cluster_by_doc_id[a] == cluster_by_doc_id[b]
    }


def test_sketch_search_has_high_recall_near_threshold_and_no_false_positives(
    spark, rows
):
    expected = brute_force_pairs(rows)
    actual = collect_duplicate_pairs(spark, rows, near_copies.sketched_families)
    isolated_pairs = {pair for pair in expected if pair[0] < 1000}
    assert 50 < len(isolated_pairs) < 140 and actual <= expected
    assert (
        len(actual & isolated_pairs) >= 0.9 * len(isolated_pairs)
        and expected - isolated_pairs <= actual
    )


def test_exact_search_finds_pairs_missed_by_small_sketches(spark, rows, monkeypatch):
    monkeypatch.setattr(near_copies, "SKETCH_HASHES", near_copies.KEY_HASHES)
    assert collect_duplicate_pairs(
        spark, rows, near_copies.exact_families
    ) == brute_force_pairs(rows)
