"""Rule-based quality filtering: per-document text statistics and per-host boilerplate line removal.

Uses only built-in Spark functions. Lines and word trigrams are compared by hash.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import require_columns
from lanewatch.llm.corpus import WORD, broadcast_if_small, deduplicate_by_key
from lanewatch.session import repartition_if_small
from lanewatch.storage import intermediates, materialize

_SYMBOL = r"[#*$%&|<>]"
_NOT_LETTERS = r"[^\p{L}\p{M}]+"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Finds near-duplicate clusters among selected texts. See :mod:`lanewatch.llm.near_copies` for implementations.
ClusterFinder = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for dropping lines and documents.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated trigrams. A line is boilerplate if it occurs in more than ``max_line_documents`` documents from
    the same host, regardless of host size. A document is also dropped if more than ``max_removed_share`` of its letters
    are in boilerplate lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_removed_share: float = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element inside an array function."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def hash_trigram(start: Column) -> Column:
        return F.struct(
            F.xxhash64(words[start], words[start + 1], words[start + 2]).alias("key"),
            start.alias("start"),
        )

    def count_covered_words(ordered: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return (item["key"] == F.get(ordered, idx - 1)["key"]) | (
                item["key"] == F.get(ordered, idx + 1)["key"]
            )

        positions = F.transform(
            F.filter(ordered, is_duplicate),
            lambda item: F.sequence(item["start"], item["start"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    return F.when(
        F.size(words) > 3, _let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of five counts for a text, all 0 for null. Words are split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that
    occur more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_counts(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            _let(
                lines,
                lambda nonblank_lines: F.size(nonblank_lines)
                - F.size(F.array_distinct(nonblank_lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_COUNT_COLUMNS, values)
            )
        )

    return _let(F.regexp_extract_all(text, F.lit(WORD), 0), build_counts)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line that contains a letter, hashed after lowercasing and stripping non-letters."""
    hashed = texts.select(
        "doc_id",
        F.xxhash64("host").alias("host"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    lines = hashed.select(
        "doc_id",
        "host",
        "version",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    normalized_line = F.regexp_replace(F.lower("line"), _NOT_LETTERS, "")
    return (
        lines.filter(F.col("line").rlike(r"\p{L}"))
        .withColumn("line", normalized_line)
        .withColumns({"letters": F.length("line"), "line": F.xxhash64("line")})
    )


def _filter_by_frequency(
    lines: DataFrame, doc_key: Column | str, thresholds: QualityThresholds
) -> DataFrame:
    """Materialize the ``(host, line)`` pairs with more than ``max_line_documents`` distinct ``doc_key`` values."""
    counts = lines.groupBy("host", "line").agg(
        F.count_distinct(doc_key).alias("documents")
    )
    return materialize(
        counts.filter(F.col("documents") > thresholds.max_line_documents).drop(
            "documents"
        )
    )


def _find_frequent_lines(
    texts: DataFrame,
    lines: DataFrame,
    thresholds: QualityThresholds,
    families: ClusterFinder | None,
) -> DataFrame:
    candidate_lines = _filter_by_frequency(lines, "version", thresholds)
    if families is None:
        return candidate_lines
    # Counting by cluster can only lower a count, so only texts that contain a candidate line need clustering.
    occurrences = lines.join(broadcast_if_small(candidate_lines), ["host", "line"])
    occurrences = materialize(
        occurrences.groupBy("host", "line", "version").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    clusters = broadcast_if_small(
        families(texts, occurrences.select("doc_id").distinct())
    )
    return _filter_by_frequency(
        occurrences.join(clusters, "doc_id", "left"),
        F.coalesce("family", "doc_id"),
        thresholds,
    )


def _find_boilerplate(
    texts: DataFrame, thresholds: QualityThresholds, families: ClusterFinder | None
) -> DataFrame:
    """Return ``removed_lines`` and ``removed_share`` (fraction of letters) for each document with boilerplate."""
    with intermediates() as keep:
        lines = materialize(_hash_lines(texts))
        frequent_lines = _find_frequent_lines(
            texts, lines, thresholds, families
        ).withColumn("removed", F.lit(True))
        is_removed = F.col("removed")
        return keep(
            lines.join(broadcast_if_small(frequent_lines), ["host", "line"], "left")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list(F.when(is_removed, F.col("number")))).alias(
                    "removed_lines"
                ),
                (F.sum(F.when(is_removed, F.col("letters"))) / F.sum("letters")).alias(
                    "removed_share"
                ),
            )
            .filter(F.size("removed_lines") > 0)
        )


def evaluate_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    families: ClusterFinder | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, :func:`text_counts`, ``base_failed``, ``kept`` and boilerplate columns.

    ``removed_lines`` holds the 0-based indices of boilerplate lines, and ``removed_share`` is their fraction of the
    document's letters. A document is kept unless it fails the base checks or exceeds ``max_removed_share``; a value
    exactly at a threshold passes. Exact duplicates count as one document. If a ``families`` cluster finder is given,
    so does each near-duplicate cluster, which leaves widely copied text intact for a later deduplication step. Lines
    without letters are never removed.

    Null text has no words and fails. Documents with a null ``host_col`` are treated as one host. Rows with a null id
    are dropped, rows that share an id are deduplicated by keeping the maximum text value, and other columns are
    ignored.
    """
    require_columns(documents, ["doc_id", "text", host_col], "the corpus")
    texts = repartition_if_small(
        deduplicate_by_key(documents).select(
            "doc_id", "text", F.col(host_col).alias("host")
        ),
        "doc_id",
    )
    counts = texts.select("doc_id", F.inline(F.array(text_counts(F.col("text")))))
    n_words = F.col("n_words")
    removed_share = F.coalesce("removed_share", F.lit(0.0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return counts.join(
        _find_boilerplate(texts, thresholds, families), "doc_id", "left"
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (removed_share <= thresholds.max_removed_share)).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
        removed_share.alias("removed_share"),
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    families: ClusterFinder | None = None,
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with boilerplate removed and all columns preserved."""
    with intermediates() as keep:
        results = evaluate_quality(documents, thresholds, host_col, families).select(
            "doc_id", "kept", "removed_lines"
        )
        changes = keep(results.filter(~F.col("kept") | (F.size("removed_lines") > 0)))
    text = F.col("row.text")
    removed_lines = F.col("removed_lines")

    def remove_boilerplate(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(retained_indices, lambda idx: lines[idx]), "\n")

    cleaned_text = F.when(removed_lines.isNull(), text).otherwise(
        _let(F.split(text, "\n"), remove_boilerplate)
    )
    return (
        deduplicate_by_key(documents)
        .select("doc_id", F.struct("*").alias("row"))
        .join(broadcast_if_small(changes, 4 * F.size(removed_lines)), "doc_id", "left")
        .filter(F.coalesce("kept", F.lit(True)))
        .select(F.col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )
