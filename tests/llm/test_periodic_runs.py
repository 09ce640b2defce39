import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from lanewatch.errors import InputError
from lanewatch.llm.periodic_runs import RunThresholds, find_periodic_runs
from lanewatch.llm.queries import periodic_run_report, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    generate_text,
    make_documents_df,
    read_texts,
)
from tests.support import assert_same_rows


def brute_force_runs(
    words: list[bytes], thresholds: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    """Find periodic runs by comparing the text with itself at every lag, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= thresholds.min_length(period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def expected_report(doc_id: int, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = b"".join(b"%d,%d,%d\n" % run for run in runs)
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def nested_loops(seed: int) -> str:
    """Generate text with nested and overlapping runs from randomly truncated repeats over a small vocabulary."""
    rng = random.Random(seed)

    def generate_segment(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abc", k=rng.randint(1, 9))
        pattern = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_segment(rng.randrange(depth))
        ]
        return (pattern * 6)[: rng.randint(len(pattern), 6 * len(pattern))]

    return " ".join(generate_segment(3) + generate_segment(2))


def fibonacci_text(num_words: int) -> str:
    previous, current = "b", "a"
    while len(current) < num_words:
        previous, current = current, current + previous
    return " ".join(current[:num_words])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    report_df = periodic_run_report(read_table(spark, sample_dir, "documents"))
    assert_same_rows(
        report_df,
        [expected_report(*document) for document in read_texts(sample_dir).items()],
    )


def test_nested_and_overlapping_runs_match_brute_force(spark, small_batches):
    texts = [*map(nested_loops, range(300)), fibonacci_text(1000), *EDGE_CASE_TEXTS]
    expected = [expected_report(*document) for document in enumerate(texts)]
    assert sum(row[1] > 3 for row in expected) > 20
    assert_same_rows(periodic_run_report(make_documents_df(spark, texts)), expected)


@pytest.mark.parametrize(
    "limits",
    [RunThresholds(), RunThresholds(1, 3), RunThresholds(10, 4), RunThresholds(50, 3)],
)
def test_enforces_min_run_length_for_each_period(spark, limits):
    texts = [
        " ".join(
            [
                "before",
                *(
                    f"w{i % period}"
                    for i in range(limits.min_length(period) - shortfall)
                ),
                "after",
            ]
        )
        for period in range(1, 70)
        for shortfall in (0, 1)
    ]
    texts += map(nested_loops, range(50))
    rows = collect_by_id(find_periodic_runs(make_documents_df(spark, texts), limits))
    assert [len(rows[n].runs) for n in range(138)] == [1, 0] * 69
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].runs == brute_force_runs(text.encode().split(), limits)


def test_collapse_preserves_whitespace_and_report_breaks_ties_by_earliest_run(spark):
    text = "  Title\n\n" + "buy\tnow " * 12 + "\nmiddle\n" + "é ü " * 12 + "\nend\n"
    documents_df = make_documents_df(spark, [text])
    assert (
        find_periodic_runs(documents_df).first().collapsed
        == "  Title\n\nbuy\tnow \nmiddle\né ü \nend\n"
    )
    assert periodic_run_report(documents_df).first()[1:6] == (2, 1, 24, 2, 12_000)


def test_runs_do_not_cross_document_boundaries(spark):
    assert not any(
        row.runs
        for row in find_periodic_runs(
            make_documents_df(spark, ["la " * 23] * 200)
        ).collect()
    )


def test_handles_very_long_texts_in_subquadratic_time(spark):
    long_pattern = generate_text(1, 30_000)
    texts = [
        "la " * 500_000,
        ("a " * 499 + "b ") * 500,
        f"{long_pattern} {long_pattern} {long_pattern}",
    ]
    rows = collect_by_id(find_periodic_runs(make_documents_df(spark, texts)))
    assert (rows[0].runs, rows[0].collapsed) == ([(0, 500_000, 1)], "la ")
    assert set(rows[1].runs) == {
        (0, 250_000, 500),
        *((500 * n, 499, 1) for n in range(500)),
    }
    assert (rows[2].runs, rows[2].collapsed) == ([(0, 90_000, 30_000)], long_pattern)


def test_preserves_dirty_rows_and_rejects_invalid_thresholds(spark):
    result_df = find_periodic_runs(
        with_dirty_data(make_documents_df(spark, ["la " * 30]))
    )
    expected_fields = (30, [(0, 30, 1)], "la ")
    assert_same_rows(
        result_df,
        [
            (0, *expected_fields),
            (0, *expected_fields),
            (None, *expected_fields),
            (0, 0, [], ""),
        ],
    )
    assert periodic_run_report(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InputError, match="three repeats"):
        RunThresholds(min_repeats=2)
