"""Extract the main text of web pages using wrapper induction.

1. Reduce each page to an outline: its DOM shape, plus a hash and length for each text block.
2. Use each host's most common shape as its reference. Aligning every outline with it assigns each block a *slot*.
3. Aggregate slots across a host's pages. Text that fills its slot on most pages is constant template text.
   The remaining text is the slot's content, weighted by length and variability.
4. Apply the resulting wrapper. A page's article is the smallest element containing most of the variable text,
   excluding constant text and blocks marked as boilerplate (:mod:`lanewatch.llm.article`).

Induction shuffles only outlines. Small wrappers are broadcast; otherwise they are joined to pages with a salted key.
A wrapper with many slots is never collected into one row: each page of its host is joined only to the slots it fills.
"""

import json
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.errors import require_columns
from lanewatch.llm.article import (
    BlockStats,
    select_article_blocks,
    select_content_blocks,
)
from lanewatch.llm.corpus import (
    broadcast_if_small,
    is_broadcastable,
    join_skewed_aggregate,
)
from lanewatch.llm.dom import Block, parse
from lanewatch.llm.text import chunks
from lanewatch.llm.tree_matching import serialize_shape, slots_of
from lanewatch.session import repartition_if_small
from lanewatch.storage import intermediates, materialize

# Text is constant if it fills its slot on more than this fraction of the pages that have the slot.
CONSTANT_TEXT_RATIO = 0.6
# Minimum number of pages needed to compare a slot's texts, regardless of host size.
MIN_SLOT_PAGES = 2
# Wrappers with more slots are stored as one row per slot. This limits row size without affecting results.
MAX_SLOTS_PER_ROW = 128
PAGES_PER_PART = 2000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"place": pa.int64(), "value": pa.int64(), "chars": pa.float64()})
)
_BLOCKS_SCHEMA = "blocks array<struct<place: long, value: long, chars: double>>"


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _hash_block_text(block: Block) -> int:
    return xxhash.xxh3_64_intdigest(block.text.encode()) >> 1


def _fingerprint_content(content: list[Block]) -> int:
    """Hash content without digits, so fetches of a page match despite different boilerplate, timestamps or counters."""
    without_digits = (
        "\n".join(block.text for block in content)
        .encode()
        .translate(None, string.digits.encode())
    )
    return xxhash.xxh3_64_intdigest(without_digits) >> 1


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["html"]):
            fingerprints, shapes, outlines = [], [], []
            for nodes, blocks in map(parse, batch["html"][chunk].to_pylist()):
                (shape, positions), content = serialize_shape(
                    nodes
                ), select_content_blocks(nodes, blocks)
                fingerprints.append(_fingerprint_content(content))
                shapes.append(shape)
                outlines.append(
                    [
                        (
                            positions[block.node],
                            _hash_block_text(block),
                            block.prose_chars,
                        )
                        for block in content
                    ]
                )
            hosts = batch["host"][chunk]
            outlines = pa.array(outlines, _BLOCKS_ARROW_TYPE)
            yield pa.record_batch(
                {
                    "host": hosts,
                    "version": fingerprints,
                    "shape": shapes,
                    "blocks": outlines,
                }
            )


def _slots(shapes: pa.Array, references: pa.Array) -> pa.Array:
    return pa.array(
        map(lru_cache(slots_of), shapes.to_pylist(), references.to_pylist()),
        pa.list_(pa.int64()),
    )


def _find_filled_slots(pages: pa.Array, references: pa.Array) -> pa.Array:
    align = lru_cache(slots_of)

    def get_slot_ids(page: pa.Scalar, reference: pa.Scalar) -> list[int]:
        nodes, blocks = parse(page.as_py() or "")
        shape, positions = serialize_shape(nodes)
        slot_ids = align(shape, reference.as_py() or shape)
        return list({slot_ids[positions[block.node]] for block in blocks})

    return pa.array(map(get_slot_ids, pages, references), pa.list_(pa.int64()))


def _collect_slots_json() -> Column:
    return F.to_json(F.collect_list("slot")).alias("slots")


def _join_hosts(
    df: DataFrame, hosts: DataFrame, payload_bytes: Column, spread_by: str
) -> DataFrame:
    """Left-join the materialized ``hosts``, broadcasting them if possible and otherwise salting large hosts."""
    if is_broadcastable(hosts, payload_bytes):
        return df.join(F.broadcast(hosts), "host", "left")
    hosts_with_parts = hosts.withColumn("parts", F.ceil(F.col("rows") / PAGES_PER_PART))
    large_hosts = hosts_with_parts.filter(F.col("parts") > 1).select("host", "parts")
    df = df.join(
        (
            F.broadcast(large_hosts)
            if is_broadcastable(large_hosts, F.length("host"))
            else large_hosts
        ),
        "host",
        "left",
    )
    salted = df.withColumn(
        "part", F.pmod(F.xxhash64(spread_by), F.coalesce("parts", F.lit(1)))
    )
    replicated_hosts = hosts_with_parts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return salted.join(replicated_hosts, ["host", "part"], "left").drop("part", "parts")


def _join_slots(df: DataFrame, slots: DataFrame) -> DataFrame:
    """Set each page's ``slots`` to the materialized slot rows of its host that its blocks fill."""
    join_keys = ["host", "version"]
    df = df.drop("slots").withColumn("version", F.xxhash64("html"))
    slot_ids = F.arrow_udf(_find_filled_slots, "array<long>")("html", "reference")
    page_slot_ids = materialize(
        df.select(*join_keys, slot_ids.alias("places")).dropDuplicates(join_keys)
    )
    matched_slots = page_slot_ids.select(
        *join_keys, F.explode("places").alias("place")
    ).join(slots, ["host", "place"])
    page_slots = materialize(
        matched_slots.groupBy(join_keys).agg(_collect_slots_json())
    )
    return df.join(
        broadcast_if_small(page_slots, F.length("host") + F.length("slots")),
        join_keys,
        "left",
    ).drop("version")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return one materialized row per ``host``, with its ``reference`` shape and ``slots``.

    ``pages`` must have ``url`` and ``html``. Each slot records the number of ``pages`` that fill it, the hashes of its
    ``constants``, its ``variety`` (ratio of distinct to total texts) and its ``mass`` (characters of distinct,
    non-constant text per page). Pages whose content blocks match apart from digits are deduplicated.

    A host with more than ``MAX_SLOTS_PER_ROW`` slots is flagged ``is_split``. Instead of ``slots``, it has one
    additional row per ``slot``.
    """
    require_columns(pages, ["url", "html"], "the pages")
    with intermediates() as keep:
        valid_pages = (
            repartition_if_small(pages, "url").select(_extract_host(), "html").dropna()
        )
        outlines = materialize(
            valid_pages.mapInArrow(
                _extract_outlines,
                f"host string, version long, shape string, {_BLOCKS_SCHEMA}",
            )
        )
        shape_counts = outlines.groupBy("host", "shape").count()
        most_common_shape = F.max(F.struct("count", F.length("shape"), "shape"))[
            "shape"
        ]
        hosts = materialize(
            shape_counts.groupBy("host").agg(
                most_common_shape.alias("reference"), F.sum("count").alias("rows")
            )
        )

        deduplicated = outlines.groupBy("host", "version").agg(
            F.min(F.struct("shape", "blocks")).alias("outline")
        )
        aligned = _join_hosts(
            deduplicated.select("*", "outline.*"),
            hosts,
            F.length("reference"),
            "version",
        ).select(
            "host",
            "blocks",
            F.arrow_udf(_slots, "array<long>")("shape", "reference").alias("slots"),
        )
        blocks_with_slots = F.transform(
            "blocks",
            lambda block: block.withField("place", F.col("slots")[block["place"]]),
        )
        page_blocks = materialize(
            aligned.select("host", F.array_distinct(blocks_with_slots).alias("blocks"))
        )
        slot_keys = ["host", "place"]
        page_counts = page_blocks.select(
            "host", F.explode(F.array_distinct("blocks.place")).alias("place")
        )
        page_counts = (
            page_counts.groupBy(slot_keys)
            .agg(F.count("*").alias("pages"))
            .filter(F.col("pages") >= MIN_SLOT_PAGES)
        )
        value_stats = page_blocks.select("host", F.inline("blocks")).groupBy(
            *slot_keys, "value"
        )
        value_stats = value_stats.agg(
            F.count("*").alias("uses"), F.max("chars").alias("chars")
        )
        is_constant = F.col("uses") > CONSTANT_TEXT_RATIO * F.col("pages")
        varying_chars = F.when(~is_constant, F.round("chars")).otherwise(0)
        slots = materialize(
            join_skewed_aggregate(value_stats, page_counts, slot_keys)
            .groupBy("host", F.struct("place", "pages").alias("slot"))
            .agg(
                F.sort_array(F.collect_list(F.when(is_constant, F.col("value")))).alias(
                    "constants"
                ),
                (F.count("*") / F.sum("uses")).alias("variety"),
                (F.sum(varying_chars) / F.max("pages")).alias("mass"),
            )
            .select(
                "host", F.struct("slot.*", "constants", "variety", "mass").alias("slot")
            )
        )
        split_hosts = (
            slots.groupBy("host")
            .agg((F.count("*") > MAX_SLOTS_PER_ROW).alias("is_split"))
            .filter("is_split")
        )
        split_hosts = broadcast_if_small(materialize(split_hosts), F.length("host"))
        inline_slots = (
            slots.join(split_hosts, "host", "left_anti")
            .groupBy("host")
            .agg(_collect_slots_json())
        )
        hosts = (
            hosts.join(inline_slots, "host", "left")
            .join(split_hosts, "host", "left")
            .fillna(False, "is_split")
        )
        return keep(
            hosts.unionByName(
                slots.join(split_hosts, "host", "left_semi"), allowMissingColumns=True
            )
        )


def extract_page_text(
    page: str,
    reference: str | None,
    wrapper: dict[int, dict],
    host: str | None = None,
    align=slots_of,
) -> str:
    """Extract a page's article using its host's reference shape and slots, or the page alone if they are missing."""
    nodes, blocks = parse(page, host)
    (shape, positions), content = serialize_shape(nodes), select_content_blocks(
        nodes, blocks
    )
    slot_ids = align(shape, reference or shape)
    block_stats = {
        block: BlockStats(
            slot["place"],
            slot["pages"],
            slot["variety"],
            slot["mass"],
            _hash_block_text(block) in slot["constants"],
        )
        for block in content
        if (slot := wrapper.get(slot_ids[positions[block.node]]))
    }
    return "\n\n".join(
        block.text for block in select_article_blocks(nodes, content, block_stats)
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    align = lru_cache(slots_of)
    parse_wrapper = lru_cache(
        lambda slots_json: {
            slot["place"]: slot for slot in json.loads(slots_json or "[]")
        }
    )
    for batch in batches:
        for chunk in chunks(batch["html"]):
            pages = zip(
                *(
                    batch[name][chunk].to_pylist()
                    for name in ("html", "reference", "slots", "host")
                )
            )
            texts = [
                extract_page_text(page or "", shape, parse_wrapper(slots), host, align)
                for page, shape, slots, host in pages
            ]
            yield batch[chunk].select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. By default, ``wrappers`` are induced from the same pages; saved wrappers can be reused on a later crawl.

    Null or empty pages produce empty text. A page with no URL, or the only page of its host, is extracted using just
    its own markup and text. Ties go to the larger layout for the reference and to the first candidate for the article.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"], "the pages")
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    require_columns(
        wrappers,
        ["host", "reference", "rows", "slots", "is_split", "slot"],
        "the wrappers",
    )
    hosts = wrappers.filter(F.col("slot").isNull()).drop("slot")
    slots = wrappers.filter(F.col("slot").isNotNull()).select(
        "host", "slot.place", "slot"
    )
    pages_with_host = repartition_if_small(pages, "page_id").select(
        F.col("page_id").cast("long"), "url", "html", _extract_host()
    )
    joined = _join_hosts(
        pages_with_host,
        hosts,
        F.length(F.concat_ws("", "host", "reference", "slots")),
        "page_id",
    )
    if not slots.isEmpty():
        is_split = F.col("is_split").eqNullSafe(True)
        joined = joined.filter(~is_split).unionByName(
            _join_slots(joined.filter(is_split), slots)
        )
    texts = joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
