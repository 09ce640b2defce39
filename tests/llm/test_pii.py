"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import re
from collections import defaultdict
from dataclasses import astuple
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lanewatch.errors import InputError
from lanewatch.llm import pii, queries
from lanewatch.llm.char_tagger import PADDING, CharTagger
from lanewatch.llm.pii_examples import generate_synthetic_examples
from lanewatch.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    make_documents_df,
    read_texts,
)
from tests.llm.pii_cases import CASES

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_é@.+- ()017٣",
    "a@b.c",
    "255.",
    "256",
    "0000",
    "1.2.",
    "4111 1111",
    "11111111",
    "+1 (555) ",
]
FILLER = "and the other one was in it with that of this. "


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def tagger(documents):
    return pii.train_tagger(
        generate_synthetic_examples(documents.filter("doc_id < 500"))
    )


@settings(deadline=None, max_examples=3000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 0001.2.3.4 +378282246310005 4111-1111-1111-1111-2"
)
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == find_reference_spans(text)


def make_random_tagger(num_tags):
    rng = np.random.default_rng(0)
    return CharTagger(
        *(
            w + rng.normal(0, 0.05, w.shape)
            for w in astuple(CharTagger.untrained(num_tags, rng))
        )
    )


def test_gradients_match_finite_differences():
    model = make_random_tagger(4)
    rng = np.random.default_rng(1)
    char_ids = rng.integers(40, 100, (9, 3))
    tags = rng.integers(0, 4, (9, 3))
    char_ids[6:, 0], tags[6:, 0] = PADDING, 0
    loss, gradients = model.loss_and_gradients(char_ids, tags)
    for weights, gradient in zip(vars(model).values(), gradients):
        step = rng.normal(0, 1e-8, weights.shape)
        weights += step
        assert model.loss_and_gradients(char_ids, tags)[0] - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


def test_decoding_returns_most_likely_tag_sequence():
    model = make_random_tagger(3)
    char_ids = np.array([[ord(char)] for char in "A1@b."])
    model.readout *= 8
    losses = {
        path: model.loss_and_gradients(char_ids, np.array(path)[:, None])[0]
        for path in product(range(3), repeat=5)
    }
    assert np.exp(-np.array(list(losses.values()))).sum() == pytest.approx(1)
    assert tuple(
        model.best_tags(model.emissions(char_ids), char_ids != PADDING)[:, 0]
    ) == min(losses, key=losses.get)


def test_merges_same_kind_spans_and_resolves_conflicts_by_score():
    candidates = [
        ("email", 0, 30, 9),
        ("email", 20, 50, 8),
        ("card", 60, 80, 10),
        ("ip", 55, 65, 6),
        ("ip", 70, 90, 6),
    ]
    assert pii.resolve_overlapping_spans(candidates) == [
        ("email", 0, 50),
        ("ip", 55, 65),
        ("ip", 70, 90),
    ]
    assert pii.resolve_overlapping_spans(
        [("card", 0, 20, 5), ("phone", 2, 18, 5), ("ip", 4, 18, 5)]
    ) == [("ip", 4, 18)]


def test_exact_match_accuracy_on_held_out_examples(documents, tagger):
    rows = generate_synthetic_examples(
        documents.filter("doc_id >= 500"), 3000, seed=7
    ).collect()
    matches_by_kind = defaultdict(list)
    for row, spans in zip(rows, pii.predict_spans(tagger, [row.text for row in rows])):
        matches_by_kind[row.spans[0].kind if row.spans else None].append(
            spans == list(map(tuple, row.spans))
        )
    assert (
        np.mean(matches_by_kind.pop(None)) > 0.99
        and np.mean(sum(matches_by_kind.values(), [])) > 0.95
    )
    assert {
        kind for kind, matches in matches_by_kind.items() if np.mean(matches) > 0.85
    } == set(pii.PII_KINDS)


def test_precision_and_recall_on_hand_written_sentences(spark, tagger):
    rows = collect_by_id(
        pii.find_pii(make_documents_df(spark, [text for text, _ in CASES]), tagger)
    )
    predicted = {(doc_id, *span) for doc_id, row in rows.items() for span in row.spans}
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(CASES) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.6 * len(expected)


def test_loads_saved_tagger_instead_of_training(spark, tagger, folder):
    pii.save_tagger(spark, tagger, f"{folder}/{queries.TAGGER_FILE}")
    loaded_tagger = queries.load_or_train_tagger(make_documents_df(spark, []), folder)
    for weights, loaded_weights in zip(astuple(tagger), astuple(loaded_tagger)):
        np.testing.assert_array_equal(loaded_weights, weights, strict=True)


def test_detects_span_once_across_window_boundaries(tagger):
    starts = range(300, 760, 3)
    texts = [
        f"{(FILLER * 20)[-start:]}4000123412341235 {FILLER * 9}" for start in starts
    ]
    assert pii.predict_spans(tagger, texts) == [
        [("card", start, start + 16)] for start in starts
    ]


def test_detects_pii_in_sample_corpus(spark, sample_dir):
    rows = collect_by_id(queries.personal_data(spark, sample_dir))
    docs_with_extra_spans = 0
    docs_with_false_positives = 0
    for doc_id, text in read_texts(sample_dir).items():
        row, reference_spans = rows.pop(doc_id), find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in reference_spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        docs_with_extra_spans += row.spans != ",".join(serialized_spans)
        # Pattern matching skips card numbers that fail the Luhn check, but the tagger must still detect them.
        card_ranges = [
            range(int(start), int(end))
            for start, end in re.findall(r"card:(\d+):(\d+)", row.spans)
        ]
        assert all(
            set(range(*match.span())) <= set().union(*card_ranges)
            for match in re.finditer(r"\b\d{16}\b", text)
        )
        docs_with_false_positives += bool(row.spans) and not re.search("[0-9]", text)
    assert not rows and docs_with_extra_spans and docs_with_false_positives <= 2


def test_handles_dirty_data_and_pathological_texts(spark, tagger):
    pathological_texts = [
        "a" * 500_000 + "@",
        "7" * 500_000,
        f"{FILLER * 20_000}🙂 to jo@example.org",
    ]
    documents_df = with_dirty_data(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, *pathological_texts])
    )
    rows = pii.find_pii(documents_df, tagger).collect()
    assert len(rows) == documents_df.count()
    assert [row.pattern_spans for row in rows if row.pattern_spans] == [
        [("email", 940_005, 940_019)]
    ] * 3
    assert not any(row.spans for row in rows if row.doc_id in range(6))


def test_masking_preserves_rows_and_columns(spark, tagger):
    texts = [
        None,
        "",
        FILLER,
        "mail jo@example.org or 10.0.0.1@example.org, call (555) 010-9999 now",
    ]
    documents_df = with_dirty_data(make_documents_df(spark, texts))
    masked_df = pii.mask_pii(documents_df, tagger)
    assert (masked_df.columns, masked_df.count()) == (
        documents_df.columns,
        documents_df.count(),
    )
    assert {row.text for row in masked_df.collect()} == {
        *texts[:3],
        "mail [EMAIL] or [EMAIL], call [PHONE] now",
    }


def test_handles_empty_input(spark, tagger):
    empty_df = make_documents_df(spark, [])
    assert (
        pii.find_pii(empty_df, tagger).collect()
        == pii.mask_pii(empty_df, tagger).collect()
        == []
    )
    assert generate_synthetic_examples(empty_df, 50).count() == 50
    with pytest.raises(InputError, match="no labelled text"):
        pii.train_tagger(generate_synthetic_examples(empty_df, 50).limit(0))
