import re
from collections import Counter, defaultdict

import pytest

from lanewatch.llm import queries
from lanewatch.llm.near_copies import sketched_families
from lanewatch.llm.quality_rules import (
    QualityThresholds,
    filter_by_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    apply_random_edits,
    generate_text,
    make_documents_df,
)
from tests.support import read_records

SCHEMA = "doc_id long, text string, source string"


def counts(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(rb"[#*$%&|<>]", data))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    documents = read_records(sample_dir, "documents")
    texts_by_source_line = defaultdict(set)
    for document in documents:
        document["lines"] = [
            "".join(filter(str.isalpha, line.lower()))
            for line in document["text"].split("\n")
        ]
        for line in filter(None, document["lines"]):
            texts_by_source_line[document["source"], line].add(document["text"])

    rows = collect_by_id(queries.quality_rules(spark, sample_dir))
    assert len(rows) == len(documents) and any(
        row.removed_lines for row in rows.values()
    )
    for document in documents:
        row, lines, source = (
            rows[document["doc_id"]],
            document["lines"],
            document["source"],
        )
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if len(texts_by_source_line[source, line]) > 3
        ]
        is_mostly_boilerplate = 2 * sum(len(lines[i]) for i in removed_indices) > sum(
            map(len, lines)
        )
        assert tuple(row[1:7]) == counts(document["text"])
        assert (row.removed_lines, row.kept) == (
            removed_indices,
            not row.base_failed and not is_mostly_boilerplate,
        )


def test_handles_dirty_data_and_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    half_repeated = " ".join(unique_words[:25] + ["a"] * 25)
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        half_repeated,
        f"{half_repeated} a",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "a a a",
        "a a a a",
        "x <b>\n \nx <b>\n \nx <b>\r\n#*$%&|",
        generate_text(1, 200_000),
        "la " * 100_000,
    ]
    rows = collect_by_id(
        evaluate_quality(with_dirty_data(make_documents_df(spark, texts)))
    )
    assert {doc_id: tuple(row[1:7]) for doc_id, row in rows.items()} == dict(
        enumerate(map(counts, texts))
    )
    assert [rows[doc_id].kept for doc_id in range(5)] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, no_broadcasts
):
    boilerplate = generate_text(99, 60, 60)
    rows = [
        (n, f"Posted on {n} May!\n{generate_text(n, 80)}\n-----\n{boilerplate}", "a")
        for n in range(4)
    ]
    rows += [(4, f"POSTED ON   may\n{boilerplate}\n{generate_text(4, 10)}", "a")]
    rows += [(n, f"Posted on May\n{generate_text(n, 80)}", "b") for n in range(10, 13)]
    rows += [(n, f"{generate_text(n, 80)}\nPosted on May", None) for n in range(20, 24)]
    rows += [(n, generate_text(30, 80), "a") for n in range(30, 40)]
    documents_df = with_dirty_data(spark.createDataFrame(rows, SCHEMA))
    filtered_df = filter_by_quality(documents_df)
    expected = {doc_id: text for doc_id, text, _ in rows if doc_id != 4}
    expected |= {n: f"{generate_text(n, 80)}\n-----" for n in range(4)} | {
        n: generate_text(n, 80) for n in range(20, 24)
    }
    assert filtered_df.columns == documents_df.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(filtered_df).items()
    } == expected


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    boilerplate = generate_text(-0.5, 200)
    rows = [
        (
            host_size * 10_000 + n,
            generate_text(n, 60)
            + f"\n{boilerplate}" * (n < 4)
            + "\nSee also" * (4 <= n < 7),
            str(host_size),
        )
        for host_size in (7, 399, 400, 1500)
        for n in range(host_size)
    ]
    affected_df = evaluate_quality(spark.createDataFrame(rows, SCHEMA)).where(
        "removed_share > 0 or not kept"
    )
    assert {doc_id: row.kept for doc_id, row in collect_by_id(affected_df).items()} == {
        doc_id: False for doc_id, _, _ in rows if doc_id % 10_000 < 4
    }


def test_drops_mostly_boilerplate_documents_even_with_little_unique_text(spark):
    boilerplate = generate_text(-0.5, 300)
    rows = [
        (
            body_length * 1000 + n,
            f"{generate_text(n, body_length)}\n{boilerplate}",
            str(body_length),
        )
        for body_length in (20, 40, 100)
        for n in range(100)
    ]
    results = evaluate_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.base_failed, row.kept, len(row.removed_lines)) for row in results] == [
        (False, False, 15)
    ] * 300


@pytest.mark.parametrize("limit", [3, 5])
def test_removes_boilerplate_below_one_percent_frequency_on_large_host(spark, limit):
    boilerplate = generate_text(-0.5, 70, 70)
    texts = [
        generate_text(n, 60)
        + "\nAll rights reserved" * (n <= limit)
        + "\nSee also" * (n < limit)
        for n in range(2000)
    ]
    texts += [f"{generate_text(n, 20)}\n{boilerplate}" for n in range(2000, 2015)]
    result_df = evaluate_quality(
        make_documents_df(spark, texts), QualityThresholds(max_line_documents=limit)
    )
    affected_rows = collect_by_id(result_df.where("removed_share > 0 or not kept"))
    expected = dict.fromkeys(range(limit + 1), ([3], True)) | dict.fromkeys(
        range(2000, 2015), ([1], False)
    )
    assert {
        doc_id: (row.removed_lines, row.kept) for doc_id, row in affected_rows.items()
    } == expected


def test_near_duplicate_cluster_counts_once_toward_line_frequency(spark, no_broadcasts):
    near_duplicates = [
        generate_text(1, 200),
        *(apply_random_edits(generate_text(1, 200), n, 1 + n % 5) for n in range(300)),
    ]
    revisions = [
        "\n".join(generate_text(seed, 20) for seed in range(n, n + 12))
        for n in range(100, 130)
    ]
    clean_texts = [
        *near_duplicates,
        *revisions,
        *(generate_text(n, 80) for n in range(10, 13)),
    ]
    documents_df = make_documents_df(
        spark, [f"{text}\nSign up for our letter" for text in clean_texts]
    )
    filtered_df = filter_by_quality(documents_df, families=sketched_families)
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(filtered_df).items()
    } == dict(enumerate(clean_texts))


def test_handles_empty_input_and_plan_has_no_python_udfs(spark, small_dir):
    assert (
        evaluate_quality(make_documents_df(spark, [])).count()
        == filter_by_quality(make_documents_df(spark, [])).count()
        == 0
    )
    plan = (
        queries.quality_rules(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)
