"""Tests for tokenization, sequence packing and token files, using full-text tokenizers output as the reference."""

import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from lanewatch.errors import InputError
from lanewatch.llm import queries, tokens
from lanewatch.llm.packing import (
    assemble_sequences,
    balance_bins,
    pack_bins,
    pack_documents,
)
from lanewatch.llm.token_files import read_documents, read_index, write_token_files
from lanewatch.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_dirty_data,
    collect_by_id,
    generate_text,
    make_documents_df,
    read_texts,
)

BYTES = queries.PACKING_TOKENIZER
WORDS = queries.EXPORT_TOKENIZER
FRAGMENTS = [
    *" \n\t\r.,!#)|'aBsé7ΣİǅʰͅЖ\u00a0\u2003\u3000\x85\x1c\u0301—🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name).removeprefix("file://"))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), 9)


def packed_ids(name, text, end_id):
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@example(["\n\n", "0", "\n\n<|endoftext|>"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder(name).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [packed_ids(name, text, 9) for text in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encodes_every_simple_script_character_within_a_word(name):
    text = " ".join(f"a{chr(code)}{chr(code)}e {chr(code)}" for code in range(0x600))
    assert encoder(name).encode(pa.array([text])).to_pylist() == [
        packed_ids(name, text, 9)
    ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "SLOT_BITS", 5)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_IDS", 500)
    small_cache_encoder = Encoder(tokenizer(BYTES).to_str(), 9)
    for text in (generate_text(seed % 2, 100) for seed in range(8)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            packed_ids(BYTES, text, 9)
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    custom_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one\ntwo, three."
    ids = Encoder(custom_tokenizer.to_str(), 0).encode(pa.array([text]))[0].as_py()
    assert np.frombuffer(ids, "<u4").tolist() == [*custom_tokenizer.encode(text).ids, 0]


def test_karmarkar_karp_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert [
        sorted(np.bincount(balance_bins(sizes, n_bins), sizes)) for n_bins in (2, 3)
    ] == [[14, 16], [8, 11, 11]]
    assert [
        pack_bins(np.array(sizes), capacity).max() + 1 for capacity in (30, 16, 15, 10)
    ] == [1, 2, 3, 4]


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(2, 9))
def test_karmarkar_karp_matches_naive_implementation(seed, n_items, n_bins):
    sizes = np.random.default_rng(seed).integers(1, 10**12, n_items).tolist()
    partitions = [[0] * (n_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(np.bincount(balance_bins(sizes, n_bins), sizes, n_bins)) == partitions[0]
    )


def validate_packing_and_get_padding(chunks, texts, capacity):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    ids = {doc_id: packed_ids(BYTES, text, 0) for doc_id, text in texts.items()}
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][4 * chunk.start : 4 * (chunk.start + chunk.length)]
        )
        assert chunk.doc_tokens == len(ids[chunk.doc_id]) // 4 and chunk.length > 0
        by_document[chunk.doc_id].append((chunk.start, chunk.length))
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    def sum_contiguous(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == list(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert {key: 4 * sum_contiguous(spans) for key, spans in by_document.items()} == {
        k: len(v) for k, v in ids.items()
    }
    sequence_lengths = list(map(sum_contiguous, by_sequence.values()))
    assert max(sequence_lengths) <= capacity
    return 1 - np.mean(sequence_lengths) / capacity


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir):
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    assert validate_packing_and_get_padding(chunks, read_texts(sample_dir), 1024) < 0.01


def test_multi_block_packing_of_edge_cases_is_independent_of_partitioning(spark):
    boundary_texts = [" a" * count for count in (31, 62, 63, 64, 127)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *["same length"] * 40,
                generate_text(1, 100_000),
            ]
        )
    )
    clean_chunks, dirty_chunks = (
        sorted(
            queries.with_checksums(
                pack_documents(df, resolve_tokenizer_path(BYTES), 0, 64, 64, 200_000)
            ).collect()
        )
        for df in (
            make_documents_df(spark, texts),
            with_dirty_data(make_documents_df(spark, texts)).repartition(3),
        )
    )
    assert (
        clean_chunks == dirty_chunks
        and validate_packing_and_get_padding(clean_chunks, texts, 64) < 0.01
    )
    assert all(
        chunk.length == chunk.doc_tokens
        for chunk in clean_chunks
        if chunk.doc_tokens <= 64
    )
    assert (
        pack_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTES), 0
        ).collect()
        == []
    )


@pytest.mark.parametrize("words, padding", [(2, 0), (3, 11)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, words, padding):
    chunks_df = pack_documents(
        make_documents_df(spark, [" a" * words, None]),
        resolve_tokenizer_path(BYTES),
        0,
        16,
    )
    (sequence,) = assemble_sequences(chunks_df, 70_000, 16).collect()
    expected = [*tokenizer(BYTES).encode(" a" * words).ids, 0, 0] + [70_000] * padding
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.doc_ids, sequence.lengths) == ([0, 1], [words + 1, 1])


def expected_documents(texts, end_id):
    ids = {doc_id: packed_ids(WORDS, texts[doc_id], end_id) for doc_id in sorted(texts)}
    starts = accumulate((len(packed) // 4 for packed in ids.values()), initial=0)
    return [
        (doc_id, start, len(packed) // 4, packed)
        for (doc_id, packed), start in zip(ids.items(), starts)
    ]


def test_sample_corpus_round_trips(spark, sample_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_documents(read_texts(sample_dir), 2)
    ]
    assert sorted(queries.token_output(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_edge_cases_produce_valid_seekable_zstd_files(
    spark, tmp_path, small_batches, end_id, id_type
):
    corpus = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(seed, 40) for seed in range(100)),
    ]
    texts = {(37 * n) % 211 - 50: text for n, text in enumerate(corpus)}
    folder = tmp_path / "token files"
    manifest_df = write_token_files(
        with_dirty_data(make_documents_df(spark, texts)),
        str(folder),
        resolve_tokenizer_path(WORDS),
        end_id,
        1000,
    )
    (folder / "tokens-of-a-lost-task.zst").write_bytes(b"cut off")
    expected = expected_documents(texts, end_id)
    assert sorted(read_documents(read_index(spark, str(folder))).collect()) == expected

    files = manifest_df.orderBy("start").collect()
    decompressed = b""
    for file in files:
        data = (folder / file.file).read_bytes()
        offset = 0
        assert struct.unpack("<IBI", data[-9:]) == (
            file.n_documents + 1,
            0x80,
            0x8F92EAB1,
        )
        for size, decompressed_size, checksum in struct.iter_unpack(
            "<III", data[-21 - 12 * file.n_documents : -21]
        ):
            frame = zstandard.decompress(data[offset : offset + size])
            offset = offset + size
            assert (len(frame), xxhash.xxh64_intdigest(frame) % 2**32) == (
                decompressed_size,
                checksum,
            )
        decompressed += (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
    assert len(files) > 8 and np.frombuffer(decompressed, id_type).astype(
        "<u4"
    ).tobytes() == b"".join(r[3] for r in expected)


def test_reads_only_requested_frames_and_detects_corruption(spark, folder):
    texts = {n: generate_text(n, 50) for n in range(40)}
    write_token_files(
        make_documents_df(spark, texts), folder, resolve_tokenizer_path(WORDS), 2
    )
    index_df = read_index(spark, folder)
    target_entry = collect_by_id(index_df)[17]
    # Deliberately corrupt one byte of the document's frame.
    file = Path(target_entry.path.removeprefix("file:"))
    data = bytearray(file.read_bytes())
    data[target_entry.position + target_entry.size - 3] ^= 1
    file.write_bytes(data)
    intact_rows = [row for row in expected_documents(texts, 2) if row[0] != 17]
    assert (
        sorted(read_documents(index_df.filter("doc_id != 17")).collect()) == intact_rows
    )
    with pytest.raises(PythonException, match="document 17 .* is damaged"):
        read_documents(index_df).collect()
    file.write_bytes(data[:-5])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        read_index(spark, folder).collect()


def test_lookup_prunes_files_and_detects_corrupt_doc_id(spark, folder):
    texts = {2 * n: generate_text(n, 50) for n in range(40)}
    first_file = (
        write_token_files(
            make_documents_df(spark, texts), folder, resolve_tokenizer_path(WORDS), 2
        )
        .orderBy("start")
        .first()
    )
    # Deliberately corrupt the stored ID of the first document.
    file = Path(folder, first_file.file)
    data = bytearray(file.read_bytes())
    data[
        data.rindex(struct.pack("<II", 0x184D2A50, 8 * first_file.n_documents)) + 8
    ] ^= 1
    file.write_bytes(data)

    matched_df = read_documents(read_index(spark, folder, [78, 40, 40, 41, -5, 2**40]))
    assert sorted(matched_df.collect()) == [
        row for row in expected_documents(texts, 2) if row[0] in (40, 78)
    ]
    assert read_index(spark, folder, []).collect() == []
    with pytest.raises(PythonException, match="do not match the manifest"):
        read_index(spark, folder, [0]).collect()


def test_accepts_empty_input_and_rejects_incomplete_or_existing_output(spark, folder):
    with pytest.raises(InputError, match="no finished set"):
        read_index(spark, folder)
    assert (
        write_token_files(
            make_documents_df(spark, []), folder, resolve_tokenizer_path(WORDS), 2
        ).count()
        == 0
    )
    assert read_documents(read_index(spark, folder)).count() == 0
    with pytest.raises(InputError, match="already holds"):
        write_token_files(
            make_documents_df(spark, ["text"]), folder, resolve_tokenizer_path(WORDS), 2
        )
