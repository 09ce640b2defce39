"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two sets can only be similar if their prefixes (their first few shingles)
overlap. The steps are:

1. Prefilter: count each document's shingles that also occur elsewhere. A prefix with none of them cannot overlap
   another, which eliminates most of a corpus. Documents with identical sets are deduplicated.
2. Sort each remaining set by exact shingle frequency, and group sets with the same size and prefix.
3. Join groups on their prefix shingles, and apply size and positional filters to the candidate pairs.
4. Expand group pairs into member pairs, and verify those against the full sets.

Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.arrays import expand_ranges
from lanewatch.errors import InputError
from lanewatch.llm import text
from lanewatch.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    join_skewed_aggregate,
    deduplicate_by_key,
    uniform,
)
from lanewatch.llm.graph import connected_components
from lanewatch.session import repartition_if_small, task_count
from lanewatch.storage import intermediates, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TEXT_BYTES_PER_BUCKET = 4 * 2**20
# Above this limit, a text chunk has only a few hashes per bucket, so they are shuffled through intermediate buckets
# (relays) that repack them into larger messages.
MAX_DIRECT_BUCKETS = 2**17
POSTINGS_PER_BLOCK = 256
MAX_TRIALS = 16
# Factor by which the number of blocks probed per posting list grows in each search round.
BLOCK_GROWTH = 8

_WORD_BYTES = bytes(byte not in text.WHITESPACE for byte in range(256))
_ROW_BITS = np.uint64((text.CHUNK_ROWS - 1).bit_length())
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_COUNTS_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "n_shared", "n_shingles", *_DIGEST_COLUMNS)
    ]
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("marks", pa.binary()),
        ("owners", pa.binary()),
        *_COUNTS_ARROW_SCHEMA,
    ]
)
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in _COUNTS_ARROW_SCHEMA.names)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the offsets of each text."""
    data, byte_offsets = text.concat_texts(texts)
    words = text.find_words(data.lower(), byte_offsets, _WORD_BYTES)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so the same rolling hash also produces the single shingle of a short text.
    pad_offsets = width * np.arange(len(word_counts))
    padded = np.zeros(len(words.hashes) + width * len(word_counts), dtype=np.uint64)
    padded[np.arange(len(words.hashes)) + np.repeat(pad_offsets, word_counts)] = (
        words.hashes
    )
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= text.GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset - width]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = words.bounds[:-1] + pad_offsets
    row_indices, positions = expand_ranges(starts, starts + shingle_counts)
    shingles = text.mix64(rolling_hashes[positions])
    for start, end in pairwise(text.sizes_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    is_first = text.run_start_mask(shingles) | text.run_start_mask(row_indices)
    return shingles[is_first], np.searchsorted(
        row_indices[is_first], np.arange(len(word_counts) + 1)
    )


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def _numbers(packed: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(text.concat_texts(packed)[0], kind)


def _partition_hashes(
    hashes: np.ndarray,
    owners: np.ndarray | None,
    num_buckets: int,
    use_relays: bool = False,
) -> pa.RecordBatch:
    """Pack sorted hashes into one message per bucket. Relays need the full hashes to partition them further."""
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int64)
    offsets = np.append(np.flatnonzero(text.run_start_mask(bucket_ids)), len(hashes))
    fingerprints = hashes if use_relays else (hashes >> _ROW_BITS).astype(np.uint32)
    owner_columns = (
        {}
        if owners is None
        else {"owners": text.to_binary_array(owners, owners.itemsize * offsets)}
    )
    return _rows(
        _MESSAGE_ARROW_SCHEMA,
        bucket=bucket_ids[offsets[:-1]],
        marks=text.to_binary_array(fingerprints, fingerprints.itemsize * offsets),
        **owner_columns,
    )


def _build_shuffle_messages(
    ids: np.ndarray, texts: pa.Array, width: int, num_buckets: int, use_relays: bool
) -> Iterator[pa.RecordBatch]:
    """Yield per-document counts, then each bucket's 32-bit shingle fingerprints (``marks``) and their document ids.

    A shingle shared within this chunk is counted locally and sent once, without a document id, so common shingles do
    not skew their bucket. Fingerprint collisions can only overcount shared shingles, so they cause no false negatives.
    """
    shingles, offsets = _build_shingle_sets(texts, width)
    row_indices = np.repeat(np.arange(len(ids), dtype=np.uint64), np.diff(offsets))
    entries = np.sort(shingles >> _ROW_BITS << _ROW_BITS | row_indices)
    row_indices = (entries % np.uint64(text.CHUNK_ROWS)).astype(np.int64)
    is_first = text.run_start_mask(entries >> _ROW_BITS)
    is_singleton = text.singleton_run_mask(is_first)
    digests = b"".join(
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    )
    yield _rows(
        _MESSAGE_ARROW_SCHEMA,
        bucket=ids % num_buckets,
        doc_id=ids,
        n_shared=np.bincount(row_indices[~is_singleton], minlength=len(ids)),
        n_shingles=np.diff(offsets),
        **dict(zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)),
    )
    yield _partition_hashes(
        entries[is_singleton], ids[row_indices[is_singleton]], num_buckets, use_relays
    )
    yield _partition_hashes(
        entries[is_first & ~is_singleton], None, num_buckets, use_relays
    )


def _repack_messages(
    messages: pa.RecordBatch, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Merge relay messages and repartition their contents into the final buckets."""
    doc_counts = messages.select(_COUNTS_ARROW_SCHEMA.names).drop_null()
    yield _rows(
        _MESSAGE_ARROW_SCHEMA,
        bucket=doc_counts["doc_id"].to_numpy() % num_buckets,
        **dict(zip(_COUNTS_ARROW_SCHEMA.names, doc_counts.columns)),
    )
    with_ids = messages.filter(messages["owners"].is_valid())
    without_ids = messages.filter(messages["owners"].is_null())
    hashes = _numbers(with_ids["marks"], np.uint64)
    order = np.argsort(hashes)
    yield _partition_hashes(
        hashes[order], _numbers(with_ids["owners"], np.int64)[order], num_buckets
    )
    yield _partition_hashes(
        np.sort(_numbers(without_ids["marks"], np.uint64)), None, num_buckets
    )


def _shuffle_via_relays(
    messages: DataFrame, num_relays: int, num_buckets: int
) -> DataFrame:
    """Shuffle messages by relay and repack them. Relays are stateless, so each can be salted across several tasks."""

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _repack_messages(batch, num_buckets)

    num_tasks = task_count(messages.sparkSession)
    salt = F.pmod(F.xxhash64("marks", "doc_id"), math.ceil(4 * num_tasks / num_relays))
    shuffled = messages.repartition(num_tasks, "bucket", salt).sortWithinPartitions(
        "bucket"
    )
    return shuffled.mapInArrow(repack_partition, messages.schema)


def _count_shared_in_bucket(messages: pa.Table) -> pa.Table:
    """Pass through a bucket's counts, and emit a count of 1 for each document holding each duplicated fingerprint."""
    messages = messages.take(
        np.argsort(messages["owners"].is_null().to_numpy(), kind="stable")
    )
    fingerprints = _numbers(messages["marks"].combine_chunks(), np.uint32)
    owners = _numbers(messages["owners"].combine_chunks(), np.int64)
    entries = np.sort(
        fingerprints.astype(np.uint64) << np.uint64(32)
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    shared_indices = entries[
        ~text.singleton_run_mask(text.run_start_mask(entries >> np.uint64(32)))
    ].astype(np.uint32)
    doc_ids = np.sort(owners[shared_indices[shared_indices < len(owners)]])
    increments = _rows(
        _COUNTS_ARROW_SCHEMA, doc_id=doc_ids, n_shared=np.ones_like(doc_ids)
    )
    return pa.concat_tables(
        [messages.select(_COUNTS_ARROW_SCHEMA.names).drop_null(), pa.table(increments)]
    )


def _compute_overlap_bounds(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's set size, digest and ``n_shared``, an upper bound on its shingles found elsewhere."""
    num_tasks = task_count(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(2 * num_tasks, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET))
    use_relays = num_buckets > MAX_DIRECT_BUCKETS
    num_destinations = math.isqrt(num_buckets) if use_relays else num_buckets

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text.chunks(batch["text"], TEXT_BYTES_PER_BUCKET):
                yield from _build_shuffle_messages(
                    batch["doc_id"][chunk].to_numpy(),
                    batch["text"][chunk],
                    width,
                    num_destinations,
                    use_relays,
                )

    # Sort so a retried task builds the same chunks, keeping its messages consistent with those already fetched.
    sorted_texts = repartition_if_small(texts, "doc_id").sortWithinPartitions("doc_id")
    messages = sorted_texts.mapInArrow(
        emit_messages, f"bucket long, marks binary, owners binary, {_COUNTS_SCHEMA}"
    )
    return (
        (
            _shuffle_via_relays(messages, num_destinations, num_buckets)
            if use_relays
            else messages
        )
        .repartition(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_in_bucket, _COUNTS_SCHEMA)
        .groupBy("doc_id")
        .agg(
            F.sum("n_shared").alias("n_shared"),
            *(F.max(name).alias(name) for name in ("n_shingles", *_DIGEST_COLUMNS)),
        )
    )


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``value >= min_ratio * total`` using integer arithmetic."""
    return (
        value.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


class _SimilarityJoin:
    """Materialized tables for one similarity join. Only ``sets`` that pass the prefilter are searched."""

    def __init__(self, documents: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise InputError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator()
        texts = select_document_texts(documents)
        self.screened = materialize(_compute_overlap_bounds(texts, width))
        size = F.col("n_shingles")
        candidates = self.screened.filter(
            (size > 0) & _meets_ratio(F.col("n_shared"), self.threshold, size)
        )
        self.set_ids = materialize(
            candidates.groupBy(*_DIGEST_COLUMNS).agg(F.min("doc_id").alias("set_id"))
        )
        self.sets = materialize(self._sets(texts, width))
        self.prefixes = materialize(self._prefixes())

    def _sets(self, texts: DataFrame, width: int) -> DataFrame:
        def shingle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text.chunks(batch["text"]):
                    shingles, offsets = _build_shingle_sets(batch["text"][chunk], width)
                    sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
                    yield pa.record_batch(
                        {"set_id": batch["set_id"][chunk], "shingles": sets}
                    )

        candidate_ids = broadcast_if_small(self.set_ids.select("set_id"))
        candidate_texts = (
            repartition_if_small(texts, "doc_id")
            .toDF("set_id", "text")
            .join(candidate_ids, "set_id", "left_semi")
        )
        return candidate_texts.mapInArrow(
            shingle_partition, "set_id long, shingles array<long>"
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's ``size`` and ``prefix``. The ``n_own`` shingles unique to it sort first but are omitted."""
        entries = self.sets.select(
            "set_id", F.size("shingles").alias("size"), "shingles"
        ).select("set_id", "size", F.explode("shingles").alias("shingle"))
        frequencies = entries.groupBy("shingle").count().filter(F.col("count") > 1)
        ordered = (
            join_skewed_aggregate(entries, frequencies, "shingle")
            .groupBy("set_id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle")))[
                    "shingle"
                ].alias("shared")
            )
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(bigint(size) * {numerator} + {denominator - 1}) div {denominator}"
        ).cast("int")
        return ordered.filter(F.size("shared") >= min_overlap).select(
            "set_id",
            "size",
            (F.col("size") - F.size("shared")).alias("n_own"),
            F.slice("shared", 1, F.size("shared") - min_overlap + 1).alias("prefix"),
        )

    def _groups(self, components: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return group memberships and one posting per group and prefix shingle. A group's id is its smallest set id.

        If ``components`` is given, groups are split so that none spans multiple components.
        """
        if components is None:
            sets = self.prefixes.withColumn("component", F.lit(0))
        else:
            sets = self.prefixes.join(
                components.toDF("set_id", "component"), "set_id", "left"
            )
            sets = sets.withColumn("component", F.coalesce("component", "set_id"))
        group_keys = ["size", "n_own", "component", "prefix"]
        groups = materialize(
            sets.groupBy(*group_keys).agg(F.min("set_id").alias("group"))
        )
        postings = groups.select(
            "group",
            "component",
            "size",
            "n_own",
            F.posexplode("prefix").alias("at", "shingle"),
        )
        # If this is the first shingle two sets share, ``rest`` is an upper bound on their overlap.
        postings = postings.withColumn(
            "rest", F.col("size") - F.col("n_own") - F.col("at")
        ).drop("n_own", "at")
        return sets.join(groups, group_keys).select("group", "set_id"), postings

    def _can_be_similar(
        self, overlap: Column, size: Column, other_size: Column
    ) -> Column:
        return _meets_ratio(
            overlap, self.threshold, size.cast("long") + other_size - overlap
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a, b`` that meet the similarity threshold.

        Put hot keys in ``b``: it is joined last, when the size of the matched sets makes the skew detectable.
        """
        joined = pairs.join(self.sets.toDF("a", "of_a"), "a").join(
            self.sets.toDF("b", "of_b"), "b"
        )
        overlap = F.size(F.array_intersect("of_a", "of_b"))
        similar = joined.filter(
            self._can_be_similar(overlap, F.size("of_a"), F.size("of_b"))
        )
        return similar.select(
            "a",
            "b",
            (overlap / (F.size("of_a") + F.size("of_b") - overlap)).alias("jaccard"),
        )

    def _likely_links(self) -> DataFrame:
        """Find initial links by comparing each member with its group, and each group with representatives of its
        longest posting lists. This connects most of a near-duplicate cluster without comparing all pairs.
        """
        members, postings = self._groups(None)
        # Prefer representatives with few rarer shingles. Jitter lets a cluster's posting lists pick different ones.
        outlier_score = F.col("size") * (
            1 + uniform(0, "group", "shingle") / MAX_TRIALS
        ) - F.col("rest")
        representative = F.min_by("group", outlier_score).alias("typical")
        list_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("length"), representative
        )
        ranked_representatives = F.array_distinct(
            F.sort_array(F.collect_list(F.struct("length", "typical")), False)[
                "typical"
            ]
        )
        num_candidates = F.least(
            F.ceil(F.max("length") / MAX_TRIALS), F.lit(MAX_TRIALS)
        ).cast("int")
        candidate_pairs = (
            join_skewed_aggregate(
                postings, list_stats.filter(F.col("length") > 1), "shingle"
            )
            .filter(F.col("group") != F.col("typical"))
            .groupBy("group")
            .agg(F.slice(ranked_representatives, 1, num_candidates).alias("partners"))
            .select("group", F.explode("partners"))
        )
        intra_group_pairs = members.filter(F.col("set_id") != F.col("group")).select(
            "set_id", "group"
        )
        return self._verified(
            materialize(candidate_pairs.toDF("a", "b").union(intra_group_pairs))
        )

    def _listed(self, postings: DataFrame, across_components: bool) -> DataFrame:
        """Return the postings that may have a match, with their list's number of ``blocks`` and a probe flag ``asks``.

        Across components, postings in a list's largest component need not probe: their matches probe for them.
        """
        component_counts = postings.groupBy("shingle", "component").count()
        list_stats = component_counts.groupBy("shingle").agg(
            F.ceil(F.sum("count") / POSTINGS_PER_BLOCK).alias("blocks"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            (F.count("*") if across_components else F.sum("count")).alias("parties"),
        )
        return materialize(
            join_skewed_aggregate(
                postings, list_stats.filter(F.col("parties") > 1), "shingle"
            ).select(
                *postings.columns,
                "blocks",
                (
                    F.col("component") != F.col("largest")
                    if across_components
                    else F.lit(True)
                ).alias("asks"),
                # The smaller set of a similar pair must overlap the other within this shorter prefix.
                self._can_be_similar(F.col("rest"), F.col("size"), F.col("size")).alias(
                    "early"
                ),
            )
        )

    def _group_pairs(
        self,
        candidate_postings: DataFrame,
        num_probe_blocks: Column,
        across_components: bool,
    ) -> DataFrame:
        """Return the group pairs that share a prefix shingle and pass the positional and size filters.

        Posting lists are split into blocks, and each probing posting is joined to ``num_probe_blocks`` of them.
        """
        posting = F.struct("group", "component", "size", "rest", "asks")
        probe_side = (
            candidate_postings.filter("asks")
            .withColumn("block", F.explode(F.sequence(F.lit(0), num_probe_blocks - 1)))
            .select(
                "shingle",
                "block",
                F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("early")))),
                posting,
            )
            .toDF("shingle", "block", "early", "x")
        )
        index_side = candidate_postings.select(
            "shingle", F.pmod(F.xxhash64("group"), "blocks"), "early", posting
        )
        x, y = F.col("x"), F.col("y")
        return (
            probe_side.join(
                index_side.toDF("shingle", "block", "early", "y"),
                ["shingle", "block", "early"],
            )
            .filter(
                x["component"] != y["component"] if across_components else F.lit(True)
            )
            .filter(~y["asks"] | (x["group"] < y["group"]))
            .filter(
                self._can_be_similar(
                    F.least(x["rest"], y["rest"]), x["size"], y["size"]
                )
            )
            .select(x["group"].alias("x"), y["group"].alias("y"))
            .distinct()
        )

    def _member_links(self, group_pairs: DataFrame, members: DataFrame) -> DataFrame:
        members = materialize(members)
        pairs = group_pairs.join(members.toDF("x", "b"), "x").join(
            members.toDF("y", "a"), "y"
        )
        return self._verified(
            pairs.filter((F.col("x") != F.col("y")) | (F.col("a") < F.col("b"))).select(
                "a", "b"
            )
        )

    def links(self) -> DataFrame:
        """Return all similar pairs as ``a``, ``b`` and ``jaccard``."""
        members, postings = self._groups(None)
        group_pairs = self._group_pairs(
            self._listed(postings, False), F.col("blocks"), False
        )
        return self._member_links(
            group_pairs.union(members.filter(F.col("group") == F.col("set_id"))),
            members,
        )

    def components(self) -> DataFrame:
        """Compute the similarity graph's connected components, skipping pairs already known to be connected.

        Each round probes more blocks of the long posting lists, and the last round probes them all. A set with many
        matches in a list therefore finds one early and is not compared with the rest.
        """
        components = connected_components(self._likely_links().select("a", "b"))
        block_limit = 1
        max_blocks = math.inf
        while block_limit < max_blocks:
            members, postings = self._groups(components)
            candidate_postings = self._listed(postings, True)
            block_limit = block_limit * BLOCK_GROWTH
            max_blocks = candidate_postings.agg(F.max("blocks")).first()[0] or 0
            links = self._member_links(
                self._group_pairs(
                    candidate_postings, F.least("blocks", F.lit(block_limit)), True
                ),
                members,
            )
            components = connected_components(components.union(links.select("a", "b")))
        return components


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` per document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set contains its distinct shingles of
    ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents are linked if their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    ``set_id`` is the smallest id with an identical set. The components are exact; verification is skipped only for
    pairs already known to be connected.

    Text that is null or has no words has an empty set and matches nothing. Rows with null ids are dropped, duplicate
    ids are deduplicated by keeping the maximum text, and other columns are ignored.
    """
    with intermediates() as keep:
        similarity_join = _SimilarityJoin(documents, shingle_words, threshold)
        labels = similarity_join.set_ids.join(
            similarity_join.components().toDF("set_id", "component_id"),
            "set_id",
            "left",
        )
        return keep(
            similarity_join.screened.join(labels, _DIGEST_COLUMNS, "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "set_id", "doc_id").alias("component_id"),
                F.coalesce("set_id", "doc_id").alias("set_id"),
            )
        )


def jaccard_links(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``set_id``, a larger ``other_set_id`` and ``jaccard`` similarity.

    Shingling and edge cases are handled as in :func:`jaccard_components`. Prefer that function when a text may have
    very many near-duplicates, because the number of links grows quadratically.
    """
    with intermediates() as keep:
        links = _SimilarityJoin(documents, shingle_words, threshold).links()
        ordered = links.select(F.least("a", "b"), F.greatest("a", "b"), "jaccard")
        return keep(ordered.toDF("set_id", "other_set_id", "jaccard"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_components` component, with all its columns."""
    with intermediates() as keep:
        components = jaccard_components(documents, shingle_words, threshold)
        duplicate_ids = keep(
            components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
        )
    unique_docs = deduplicate_by_key(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    return unique_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select("row.*")
