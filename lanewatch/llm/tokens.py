"""Encode texts as token ids in Spark tasks, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lanewatch.errors import InputError
from lanewatch.llm import text
from lanewatch.llm.corpus import broadcast_object
from lanewatch.storage import read_text

# Each worker caches words in a hash table of 2 ** SLOT_BITS slots, and resets it at MAX_REMEMBERED_IDS token ids.
SLOT_BITS = 21
MAX_REMEMBERED_IDS = 4_000_000
# End of the Latin, Greek and Cyrillic blocks, whose letters do not affect adjacent characters under normalisation.
_SIMPLE_SCRIPTS_END = 0x500

# A split pattern that keeps only contractions, letters, digits and punctuation, and so drops all whitespace.
_SPACELESS_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Splitting steps end a token at every word boundary; neutral steps are unaffected by splitting the text there.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _SPACELESS_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Bytes that start neither a special token nor whitespace. C2 and E1 to E3 start multi-byte Unicode spaces.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_PUNCTUATION = '.,;:!?#$%&*)"'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer file in ``folder``, which defaults to the local folder set in ``TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name the folder of tokenizer files, or set TOKENIZER_DIR")
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def _flatten_steps(config: dict | None) -> list[dict]:
    if config and config["type"] == "Sequence":
        return [
            step
            for child in config.get("normalizers", config.get("pretokenizers"))
            for step in _flatten_steps(child)
        ]
    return [config] if config else []


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return the byte offsets at which to split ``data`` into words.

    Boundaries fall before a space and on both sides of a newline when a visible character follows, and between a
    letter and a following punctuation mark.
    """
    values = np.frombuffer(data, np.uint8)
    separators = np.flatnonzero((values[:-1] == ord(" ")) | (values[:-1] == ord("\n")))
    separators = separators[_IS_VISIBLE_LEAD_BYTE[values[separators + 1]]]
    before_punctuation = np.flatnonzero(
        np.frombuffer(data.translate(_IS_PUNCTUATION), bool)[1:]
    )
    punctuation_offsets = before_punctuation[_IS_LETTER[values[before_punctuation]]] + 1
    return np.concatenate(
        [
            separators,
            separators[values[separators] == ord("\n")] + 1,
            punctuation_offsets,
        ]
    )


def _supports_word_caching(definition: dict) -> bool:
    """Return whether splitting at :func:`_find_word_boundaries` before encoding is guaranteed to give the same ids."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    steps = _flatten_steps(definition["normalizer"]) + _flatten_steps(
        definition["pre_tokenizer"]
    )
    added_tokens = definition["added_tokens"]
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and all(
            re.fullmatch(rf"<[^\s{_PUNCTUATION}]*", token["content"])
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not definition["model"].get("dropout")
    )


class _WordCache:
    """Direct-mapped cache of token ids, keyed by 64-bit word hash. A slot collision evicts the existing entry."""

    def __init__(self):
        self.places = np.zeros(
            2**SLOT_BITS, [("hash", "u8"), ("first", "i4"), ("count", "i4")]
        )
        self.ids = np.empty(MAX_REMEMBERED_IDS, "<u4")
        self.used = 0

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry in each hash's slot. An entry is a cache hit only if its stored hash matches."""
        return self.places.take(hashes.view(np.int64) & (len(self.places) - 1))

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache words from their concatenated ``ids`` and per-word token ``counts``, and return the new entries."""
        entries = np.empty(len(hashes), self.places.dtype)
        entries["hash"], entries["first"], entries["count"] = (
            hashes,
            self.used + text.sizes_to_offsets(counts)[:-1],
            counts,
        )
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], ids])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.places[hashes.view(np.int64) & (len(self.places) - 1)] = entries
        return entries


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Where the tokenizer allows it, each distinct word is encoded once and cached, which is many times faster.
    """

    def __init__(self, definition: str, end_id: int):
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition = definition
        self._end_id = end_id
        self._by_word = _supports_word_caching(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Map the space and each letter to its normalised, pre-tokenized form, skipping any that get split."""
        normalizer = self._tokenizer.normalizer
        char_map = {}
        for character in (
            [" ", *filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END)))]
            if self._by_word
            else []
        ):
            normalized = (
                normalizer.normalize_str(character) if normalizer else character
            )
            if (
                len(
                    pieces := self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                )
                <= 1
            ):
                char_map[ord(character)] = "".join(piece for piece, _ in pieces)
        return char_map

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word counts. Simple alphabetic words are passed directly to the model."""
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        is_simple_word = re.compile(
            f" ?[{''.join(map(chr, char_map)).strip()}]+" if char_map else ""
        ).fullmatch
        ids = [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_simple_word(word)
                else tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), int
        )

    def _ids_between(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words between ``boundaries``, and the words' token offsets."""
        if self._memory.used >= MAX_REMEMBERED_IDS:
            del self._memory
        hashes = text.hash_ranges(data, boundaries[:-1], boundaries[1:])
        entries = self._memory.look_up(hashes)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = map(
            slice,
            boundaries[misses[first_idx]].tolist(),
            boundaries[misses[first_idx] + 1].tolist(),
        )
        words = [data[span].decode(errors="replace") for span in spans]
        entries[misses] = self._memory.add(new_hashes, *self._tokenize(words))[inverse]
        offsets = text.sizes_to_offsets(entries["count"])
        positions = np.arange(offsets[-1]) + np.repeat(
            entries["first"] - offsets[:-1], entries["count"]
        )
        return self._memory.ids[positions], offsets

    def _encode_chunk(self, texts: pa.Array) -> pa.Array:
        data, offsets = text.concat_texts(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._by_word:
            is_boundary[_find_word_boundaries(data)] = True
            # Don't split before a text's last byte, since the lookahead there reads from the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = self._ids_between(data, boundaries)
        id_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        ids = np.insert(ids, id_offsets[1:], self._end_id)
        return text.to_binary_array(ids, 4 * (id_offsets + np.arange(len(id_offsets))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian uint32 values. A null text encodes to just ``end_id``."""
        encoded_chunks = [
            self._encode_chunk(texts[rows])
            for rows in text.chunks(texts, text.CHUNK_BYTES // 4)
        ]
        return pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an :class:`Encoder`, so that executors do not need a copy of the tokenizer file."""
    return broadcast_object(spark, Encoder(read_text(spark, tokenizer_path), end_id))
