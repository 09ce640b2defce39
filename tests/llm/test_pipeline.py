"""Tests for the corpus pipeline. All documents, including the email address, are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lanewatch.llm.queries import PACKING_TOKENIZER
from lanewatch.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    apply_random_edits,
    generate_text,
    make_documents_df,
)


@pytest.fixture
def data_folder(spark, folder):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(50, 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def make_dirty_documents_df(spark, texts):
    return with_dirty_data(
        make_documents_df(spark, texts).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )


def test_pipeline_applies_all_stages(spark, data_folder):
    clean_texts = {n: generate_text(n, 150) for n in range(6)} | {
        6: generate_text(6, 50_000)
    }
    texts = {n: f"{text}\nSign up for our letter" for n, text in clean_texts.items()}
    texts |= {
        10: texts[0],
        11: apply_random_edits(clean_texts[1], 1, 2),
        12: f"{generate_text(12, 100)} {generate_text(50, 30)}",
        13: "spam " * 99,
    }
    texts |= {14: f"{generate_text(14, 90)} jo@example.org"} | dict(
        enumerate(EDGE_CASE_TEXTS, 20)
    )
    make_dirty_documents_df(spark, texts).write.parquet(
        f"{data_folder}/documents.parquet"
    )

    token_ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, data_folder).collect()):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER).removeprefix("file://")
    )
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in token_ids_by_doc.items()
    } == clean_texts | {14: f"{generate_text(14, 90)} [EMAIL]"}


@pytest.mark.parametrize(
    "stage, rows", list(zip(dict(corpus_pipeline.STAGES).values(), (1, 8, 36, 36)))
)
def test_each_cleaning_stage_handles_dirty_data_in_isolation(
    spark, data_folder, stage, rows
):
    documents_df = make_dirty_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 100)]
    ).withColumn("source", F.lit(None).cast("string"))
    result_df = stage(spark, documents_df, data_folder)
    assert (result_df.dtypes, len(result_df.collect())) == (documents_df.dtypes, rows)


def test_packing_handles_dirty_data_in_isolation(spark, data_folder):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 5_000)]
    token_ids_by_doc = {}
    for segment in sorted(
        corpus_pipeline.pack_sequences(
            spark, make_dirty_documents_df(spark, texts), data_folder
        ).collect()
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER).removeprefix("file://")
    )
    assert list(token_ids_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_handles_empty_corpus(spark, data_folder):
    make_dirty_documents_df(spark, []).write.parquet(f"{data_folder}/documents.parquet")
    assert corpus_pipeline.run(spark, data_folder).collect() == []
