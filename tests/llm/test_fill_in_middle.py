import hashlib
import io
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from lanewatch.errors import InputError
from lanewatch.llm import queries
from lanewatch.llm.fill_in_middle import (
    FimRates,
    Sentinels,
    fill_in_middle,
    frame_texts,
    restore_frames,
    frames_to_text,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    generate_text,
    make_documents_df,
    read_texts,
)
from tests.support import assert_same_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_reference_example(
    doc_id: int,
    text: str | None,
    rates: FimRates = FimRates(),
    sentinels: Sentinels = Sentinels(),
) -> tuple:
    """Build the expected FIM row by slicing the uncompressed text. The last field is the original text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{rates.seed}:{doc_id}")
    *split_hashes, fim_hash, spm_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or fim_hash % 100 >= rates.fim_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    form = "spm" if spm_hash % 100 < rates.spm_percent else "psm"
    sections = {
        "p": sentinels.prefix + prefix,
        "s": sentinels.suffix + suffix,
        "m": sentinels.middle + middle,
    }
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(sections.get, form)),
        text,
    )


def decode_examples(examples_df, sentinels: Sentinels = Sentinels()):
    return examples_df.select(
        *examples_df.columns[:-1],
        frames_to_text("output"),
        frames_to_text(restore_frames("output", "form", sentinels)),
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = [
        build_reference_example(*document)
        for document in read_texts(sample_dir).items()
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    hashed_rows = [(*row[:5], *map(sha256, row[5:])) for row in expected]
    assert_same_rows(queries.fill_in_middle_examples(spark, sample_dir), hashed_rows)


@pytest.mark.parametrize("frame_bytes", [1, 2, 5, 64, 2**14])
def test_examples_are_independent_of_frame_size(spark, small_batches, frame_bytes):
    fim_edge_cases = [
        "a <P> b",
        "<M>",
        "<S",
        "<P<S<M P>S>M>",
        "x" * 300,
        "x" * 150 + " " + "y" * 150,
        "🙂" * 9,
        generate_text(1, 80),
    ]
    texts = [*EDGE_CASE_TEXTS, *fim_edge_cases] * 15
    examples_df = fill_in_middle(
        frame_texts(make_documents_df(spark, texts), frame_bytes=frame_bytes)
    )
    assert_same_rows(
        decode_examples(examples_df),
        [build_reference_example(*document) for document in enumerate(texts)],
    )


def test_persisted_frames_keep_custom_sentinels_when_resplit(spark, folder):
    sentinels = Sentinels("<|pre|>", "<|mid|>", "<|suf|>")
    rates = FimRates(fim_percent=50, spm_percent=50, seed=7)
    texts = {
        n - 20: generate_text(n, 40) + ["", "<P>", "<|mid|>"][n % 3] for n in range(60)
    }
    frame_texts(
        make_documents_df(spark, texts), sentinels, frame_bytes=50
    ).write.parquet(f"{folder}/frames")
    examples_df = fill_in_middle(spark.read.parquet(f"{folder}/frames"), rates)
    assert_same_rows(
        decode_examples(examples_df, sentinels),
        [
            build_reference_example(*document, rates, sentinels)
            for document in texts.items()
        ],
    )


def test_decompresses_only_frames_containing_split_points(spark):
    text = generate_text(1, 300_000)
    _, _, form, prefix_chars, middle_chars, expected_output, _ = (
        build_reference_example(0, text)
    )
    frames_df = frame_texts(make_documents_df(spark, [text]))
    example = fill_in_middle(frames_df).first()
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(example.output)), read_across_frames=True
    )
    assert form != "plain" and reader.read().decode() == expected_output

    # Corrupt all frames except the two with a split point. They should pass through without being decompressed.
    frame_ends = [frame.chars for frame in frames_df.first().frames]
    split_frame_ends = [
        min(end for end in frame_ends if end > offset)
        for offset in (prefix_chars, prefix_chars + middle_chars)
    ]

    def corrupt_unless_split(frame):
        return F.when(frame["chars"].isin(split_frame_ends), frame).otherwise(
            frame.withField("data", F.lit(b"damaged"))
        )

    example = fill_in_middle(
        frames_df.withColumn("frames", F.transform("frames", corrupt_unless_split))
    ).first()
    assert (example.prefix_chars, example.middle_chars) == (prefix_chars, middle_chars)
    assert example.output.count(b"damaged") == len(frame_ends) - 2 > 50


def test_handles_dirty_and_empty_input_and_rejects_duplicate_sentinels(spark):
    text = "one two three"
    examples_df = decode_examples(
        fill_in_middle(frame_texts(with_dirty_data(make_documents_df(spark, [text]))))
    )
    null_id_row = None, 5, "plain", None, None, text, text
    assert_same_rows(
        examples_df,
        [
            build_reference_example(0, text),
            build_reference_example(0, text),
            build_reference_example(0, None),
            null_id_row,
        ],
    )
    assert (
        collect_by_id(
            decode_examples(fill_in_middle(frame_texts(make_documents_df(spark, []))))
        )
        == {}
    )
    with pytest.raises(InputError, match="must differ"):
        frame_texts(make_documents_df(spark, []), Sentinels(middle="<P>"))
