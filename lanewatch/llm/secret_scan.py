"""Detect leaked credentials: broad regexes find candidates, and a random forest filters out false positives.

Features include a candidate's length, character class transitions, dictionary word coverage, document path and
surrounding words. The model is trained on labelled findings with MLlib. Scanning does not require a shuffle.
"""

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.errors import InputError, require_columns
from lanewatch.llm.corpus import bounded_sample, broadcast_object, uniform
from lanewatch.llm.text import chunks
from lanewatch.session import repartition_if_small
from lanewatch.storage import intermediates, materialize, read_text

MAX_TRAINING_ROWS = 100_000
NUM_TREES = 60
MAX_DEPTH = 12
SEED = 42
CONTEXT_CHARS = 48
FINDING_COLUMNS = ("value", "before", "after", "path")

# Credential patterns: private keys, known provider prefixes, passwords in URLs, assignments and generic long tokens.
# Each pattern captures the value in its only group and behaves the same in RE2 and Python. Earlier rules take precedence.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s([A-Za-z0-9+/=\r\n]{16,})",
    "provider_token": r"\b((?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk-|sk_live_|eyJ)[\w.+/-]{15,}\w)",
    "url_password": r"://[\w.-]{1,64}:([^\s/@]{4,128})@",
    "assignment": r"(?i:key|token|secret|password|passwd|pwd|_pass|auth|credentials?)"
    r"""["']?[ \t]*(?:=>|:=|=|:)[ \t]*["']?([^\s"',;]{6,})""",
    "long_token": r"([\w+/-]{20,}=*)",
}
# Keywords in a candidate's context or path that are evidence for or against a real credential.
_CONTEXT_KEYWORDS = (
    "key token secret password passwd pwd auth authorization bearer credential credentials private",
    "commit revision sha md hash checksum digest integrity etag uuid id request trace image",
    "example sample dummy fake placeholder public",
    "password passwd pwd pass",
)
_PATH_KEYWORDS = (
    "test tests spec fixtures",
    "doc docs readme md example examples",
    "env config settings",
    "lock sum",
)
# Words and syntax indicating that a value is a placeholder, or code that looks up the real secret.
_PLACEHOLDER_WORDS = frozenset(
    "your my the here insert enter replace example sample dummy placeholder redacted hidden todo none null required "
    "optional string key token secret password passwd".split()
)
_CODE_PATTERN = re.compile(r"^[$%<{]|[(\[]|[A-Za-z][._][A-Za-z]")
_KEYWORD_SETS = [
    [frozenset(words.split()) for words in groups]
    for groups in (_CONTEXT_KEYWORDS, _PATH_KEYWORDS)
]
_WORD_BUCKETS = 8
_WORD_LENGTHS = range(4, 13)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CANDIDATES_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "end"), pa.int64())
    | dict.fromkeys(("rule", *FINDING_COLUMNS), pa.string())
)


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return non-overlapping ``(start, end, rule)`` spans for the values matched by ``RULES``."""
    spans, matched_mask = [], bytearray(len(text))
    for rule, pattern in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            is_long_word = rule == "long_token" and not re.search(
                r"[0-9]|[a-z][A-Z]", match[1]
            )
            if not is_long_word and not any(matched_mask[start:end]):
                matched_mask[start:end] = b"\1" * (end - start)
                spans.append((start, end, rule))
    return sorted(spans)


def extract_finding(text: str, start: int, end: int) -> tuple[str, str, str]:
    """Return a candidate's value and the context before and after it."""
    return (
        text[start:end],
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[end : end + CONTEXT_CHARS],
    )


def find_candidates(documents: DataFrame, path: str = "path") -> DataFrame:
    """Return each candidate's ``doc_id``, ``start``, ``end``, ``rule``, ``value``, ``before``, ``after`` and ``path``.

    Add a ``label`` column to use these rows as training data for :func:`train_secret_filter`.
    """
    require_columns(documents, ["doc_id", "text", path], "the corpus")
    combined_pattern = "|".join(RULES.values())

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                pc.match_substring_regex(batch["text"], combined_pattern)
            )
            for row_slice in chunks(batch["text"]):
                candidates = [
                    (
                        row["doc_id"],
                        start,
                        end,
                        rule,
                        *extract_finding(row["text"], start, end),
                        row["path"],
                    )
                    for row in batch[row_slice].to_pylist()
                    for start, end, rule in find_candidate_spans(row["text"])
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(candidates, pa.struct(_CANDIDATES_ARROW_SCHEMA))
                )

    input_df = documents.select(
        F.col("doc_id").cast("long"), "text", F.col(path).cast("string").alias("path")
    )
    string_fields = ", ".join(f"{name} string" for name in ("rule", *FINDING_COLUMNS))
    return repartition_if_small(input_df, "doc_id").mapInArrow(
        scan_batches, f"doc_id long, start long, end long, {string_fields}"
    )


def load_vocabulary_words(spark: SparkSession, tokenizer_path: str) -> frozenset[str]:
    """Load the whole words from a tokenizer vocabulary that uses the ``</w>`` end-of-word suffix."""
    vocabulary = json.loads(read_text(spark, tokenizer_path))["model"]["vocab"]
    return frozenset(
        token.removesuffix("</w>")
        for token in vocabulary
        if re.fullmatch(r"[a-z]+</w>", token)
    )


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters in ``value`` covered by dictionary words of 4 to 12 letters."""
    covered_chars = 0
    for letters in re.findall(r"[a-z]{4,}", value.lower()):
        spans = (
            (pos, pos + size)
            for size in _WORD_LENGTHS
            for pos in range(len(letters) - size + 1)
        )
        covered_chars += len(
            {
                pos
                for start, end in spans
                if letters[start:end] in dictionary
                for pos in range(start, end)
            }
        )
    return covered_chars / max(len(value), 1)


def _word_features(words: list[str], keyword_sets: list[frozenset[str]]) -> list[int]:
    """Return keyword match counts, plus a small hashed bag of words so the model can learn additional keywords."""
    words = [word.lower() for word in words]
    bucket_counts = Counter(zlib.crc32(word.encode()) % _WORD_BUCKETS for word in words)
    return [
        *(len(keywords.intersection(words)) for keywords in keyword_sets),
        *(bucket_counts[bucket] for bucket in range(_WORD_BUCKETS)),
    ]


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Build the feature vector for one finding."""
    length = max(len(value), 1)
    char_classes = [
        "0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "_"
        for c in value
    ]
    transitions = Counter(pairwise(char_classes))
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(transitions[pair] / length for pair in product("0Aa_", repeat=2)),
        sum(a != b for a, b in pairwise(char_classes)) / length,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
        dictionary_coverage(value, dictionary),
        len(_PLACEHOLDER_WORDS.intersection(map(str.lower, _WORD.findall(value)))),
        len(_CODE_PATTERN.findall(value)),
        before.endswith(("'", '"')),
        after.startswith("@"),
        *_word_features(_WORD.findall(before)[-2:], _KEYWORD_SETS[0]),
        *_word_features(_WORD.findall(after)[:2], _KEYWORD_SETS[0]),
        *_word_features(_WORD.findall(path), _KEYWORD_SETS[1]),
    ]


def _build_features_column(dictionary: Broadcast) -> Column:
    def featurize_batch(*columns: pa.Array) -> pa.Array:
        findings = zip(*(column.fill_null("").to_pylist() for column in columns))
        vectors = [
            list(map(float, extract_features(*finding, dictionary.value)))
            for finding in findings
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    return array_to_vector(
        F.arrow_udf(featurize_batch, "array<double>")(*FINDING_COLUMNS)
    ).alias("features")


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: Broadcast

    def score(self, findings: DataFrame) -> DataFrame:
        """Return ``findings`` with the predicted ``probability`` that each is a real credential."""
        predictions = self.forest.transform(
            findings.select(
                F.struct("*").alias("row"), _build_features_column(self.dictionary)
            )
        )
        scored_row = F.col("row").withField(
            "probability", vector_to_array("probability")[1]
        )
        return predictions.select(scored_row.alias("row")).select("row.*")


def train_secret_filter(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = SEED,
) -> SecretFilter:
    """Train the model on a seeded sample of at most ``max_training_rows`` findings (``label`` is 1 if real, else 0).

    Unlabelled findings are ignored and null strings are treated as empty. Raises ``InputError`` if a class is missing.
    """
    require_columns(findings, [*FINDING_COLUMNS, "label"], "the labelled findings")
    dictionary_bc = broadcast_object(findings.sparkSession, dictionary)
    labelled = findings.select(*FINDING_COLUMNS, F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    with intermediates():
        sample = bounded_sample(
            labelled, max_training_rows, uniform(seed, *FINDING_COLUMNS, "label")
        )
        # MLlib seeds each partition, so coalesce the bounded sample to one partition to get the same model on any cluster.
        train_df = (
            materialize(sample.select(_build_features_column(dictionary_bc), "label"))
            .coalesce(1)
            .sortWithinPartitions("features")
        )
        if train_df.select("label").distinct().count() < 2:
            raise InputError(
                "The findings must include both real credentials and false alarms"
            )
        classifier = RandomForestClassifier(
            numTrees=NUM_TREES, maxDepth=MAX_DEPTH, seed=seed, maxMemoryInMB=32
        )
        return SecretFilter(classifier.fit(train_df), dictionary_bc)


def scan_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path: str = "path",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``end``, ``rule``, ``probability`` and ``is_secret``.

    Offsets are in code points, and ``end`` is exclusive. The matched value is omitted, so the result is safe to
    share. The ``min_probability`` threshold is inclusive.

    Null or empty text yields no candidates, and a null ``path`` is treated as empty. Duplicate rows and rows with null
    ids are scanned as is, and other columns are ignored.
    """
    scored = secret_filter.score(find_candidates(documents, path))
    is_secret = F.col("probability") >= min_probability
    return scored.select(
        "doc_id", "start", "end", "rule", "probability", is_secret.alias("is_secret")
    )
