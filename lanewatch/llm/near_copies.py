"""Cluster near-duplicate documents within each host using built-in Spark functions.

Two texts are linked if their word bigram sets have a Jaccard similarity of at least ``THRESHOLD``. Each connected
component is a cluster (``family``). An edit changes fewer bigrams than longer shingles, so two edited copies match
even without their original, while texts that only share a long boilerplate notice do not.

Both searches verify every link against the full sets. :func:`sketched_families` is cheap but can miss links;
:func:`exact_families` builds on its result and misses none.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.corpus import WORD, broadcast_if_small, join_skewed_aggregate
from lanewatch.storage import intermediates, materialize

THRESHOLD = 0.75
SKETCH_HASHES = 32
KEY_HASHES = 3
# Well below the sketch similarity of true matches. Avoids reading texts that share a blocking key by chance.
SKETCH_THRESHOLD = 0.2


def _hash_bigrams(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the sorted, distinct bigram ``hashes`` of each ``chosen`` document. The last word is paired with null."""
    texts = texts.join(broadcast_if_small(materialize(chosen)), "doc_id", "left_semi")
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    tokenized = texts.select(
        "doc_id", "host", F.explode(F.array(tokens)).alias("words")
    )
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda word, next_word: F.xxhash64(word, next_word),
    )
    return tokenized.select(
        "doc_id", "host", F.sort_array(F.array_distinct(bigrams)).alias("hashes")
    )


def _generate_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with a pseudorandom representative (``other``) of each of its blocking keys."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("hashes") - KEY_HASHES + 1, F.lit(1))
    )
    blocking_keys = F.transform(
        starts, lambda start: F.xxhash64("host", F.slice("hashes", start, KEY_HASHES))
    )
    postings = sketches.select("doc_id", F.explode(blocking_keys).alias("key"))
    representatives = postings.groupBy("key").agg(
        F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("other"),
        F.count("*").alias("holders"),
    )
    pairs = join_skewed_aggregate(
        postings, representatives.filter(F.col("holders") > 1), "key"
    )
    return (
        pairs.filter(F.col("doc_id") != F.col("other"))
        .select("doc_id", "other")
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Materialize the ``pairs`` whose ``sets`` have a Jaccard similarity of at least ``threshold``."""
    # Use a sort-merge join: the arrays grow with the corpus and are much larger when broadcast than on disk.
    sets = sets.select("doc_id", "hashes").hint("merge")
    joined = pairs.join(sets, "doc_id").join(
        sets.toDF("other", "other_hashes"), "other"
    )
    overlap = F.size(F.array_intersect("hashes", "other_hashes"))
    total_size = F.size("hashes") + F.size("other_hashes")
    return materialize(
        joined.filter((1 + threshold) * overlap >= threshold * total_size).select(
            "doc_id", "other"
        )
    )


def _cluster_linked_documents(links: DataFrame) -> DataFrame:
    """Find connected components by randomized graph contraction. Long chains shrink geometrically."""
    links = links.union(links.select("other", "doc_id"))
    members = links.select("doc_id", F.col("doc_id").alias("family")).distinct()
    for seed in count():
        if links.isEmpty():
            return members
        with_self_loops = links.union(links.select("doc_id", "doc_id"))
        representatives = with_self_loops.groupBy("doc_id").agg(
            F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("merged")
        )
        representatives = broadcast_if_small(materialize(representatives))
        members = members.join(
            representatives.toDF("family", "merged"), "family", "left"
        )
        members = materialize(
            members.select("doc_id", F.coalesce("merged", "family").alias("family"))
        )
        links = links.join(representatives, "doc_id").join(
            representatives.toDF("other", "other_merged"), "other"
        )
        links = links.select("merged", "other_merged").toDF("doc_id", "other")
        links = materialize(links.filter(F.col("doc_id") != F.col("other")).distinct())


def sketched_families(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``family`` for ``chosen`` documents with a same-host near-duplicate in ``chosen``.

    ``texts`` must have ``doc_id``, ``host`` and ``text``, with one row per id. ``family`` is the id of one cluster
    member. Each text's smallest hashes form its blocking keys, and it is compared with one representative per key.
    """
    with intermediates() as keep:
        sketches = materialize(
            _hash_bigrams(texts, chosen).withColumn(
                "hashes", F.slice("hashes", 1, SKETCH_HASHES)
            )
        )
        candidate_pairs = _filter_similar_pairs(
            materialize(_generate_candidate_pairs(sketches)), sketches, SKETCH_THRESHOLD
        )
        candidate_ids = candidate_pairs.select(
            F.explode(F.array("doc_id", "other")).alias("doc_id")
        ).distinct()
        return keep(
            _cluster_linked_documents(
                _filter_similar_pairs(
                    candidate_pairs,
                    materialize(_hash_bigrams(texts, candidate_ids)),
                    THRESHOLD,
                )
            )
        )


def _select_rarest_bigrams(members: DataFrame) -> DataFrame:
    """Return the ``key`` of enough of each text's rarest bigrams to guarantee that similar texts share one.

    Bigrams that occur in only one cluster are excluded.
    """
    keys = F.explode(
        F.transform("hashes", lambda bigram: F.xxhash64("host", bigram))
    ).alias("key")
    postings = members.select("doc_id", "family", F.size("hashes").alias("size"), keys)
    cluster_counts = postings.groupBy("key").agg(
        F.count_distinct("family").alias("families")
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("families", "key"))
    is_in_prefix = (
        F.col("rank") <= F.col("size") - F.ceil(THRESHOLD * F.col("size")) + 1
    )
    ranked = join_skewed_aggregate(postings, cluster_counts, "key").withColumn(
        "rank", rank
    )
    return ranked.filter(is_in_prefix & (F.col("families") > 1)).select(
        "doc_id", "family", "key"
    )


def exact_families(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cluster like :func:`sketched_families` but miss no links, at the cost of shuffling all the chosen texts' bigrams.

    A prefix filter generates candidate pairs across the approximate clusters. Pairs within a cluster are skipped.
    """
    with intermediates() as keep:
        approx_clusters = sketched_families(texts, chosen)
        sets = materialize(_hash_bigrams(texts, chosen))
        members = sets.join(approx_clusters, "doc_id", "left").withColumn(
            "family", F.coalesce("family", "doc_id")
        )
        prefixes = materialize(_select_rarest_bigrams(members))
        other_prefixes = prefixes.toDF("other", "other_family", "key")
        cross_cluster_keys = join_skewed_aggregate(
            prefixes, other_prefixes.drop("other").distinct(), "key"
        ).filter("family < other_family")
        candidate_pairs = materialize(
            cross_cluster_keys.join(other_prefixes, ["key", "other_family"])
            .select("doc_id", "other")
            .distinct()
        )
        return keep(
            _cluster_linked_documents(
                _filter_similar_pairs(candidate_pairs, sets, THRESHOLD).union(
                    approx_clusters.filter("doc_id != family")
                )
            )
        )
