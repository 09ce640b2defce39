"""Pack tokenized documents into training sequences using Karmarkar-Karp (1982) multiway number partitioning.

Documents are hash-partitioned by id into blocks of a few thousand, which also mixes their sources. Each block is
tokenized and packed by one task. Blocks depend only on the data, so the result is the same on any cluster.
"""

import heapq
import math
from bisect import insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.arrays import expand_ranges, find_roots
from lanewatch.errors import InputError
from lanewatch.llm import text
from lanewatch.llm.corpus import select_document_texts
from lanewatch.llm.tokens import broadcast_encoder
from lanewatch.session import task_count

CAPACITY = 1024
BLOCK_BYTES = 8 * 2**20
# Per-document overhead added to the text size, which bounds the number of short documents in a block.
_DOCUMENT_BYTES = 512
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balance_bins(sizes: list[int], num_bins: int) -> np.ndarray:
    """Assign items to ``num_bins`` bins with near-equal totals using the largest differencing method.

    Each item starts as its own partial partition, with all other bins empty. The two most imbalanced partitions are
    merged, pairing the fullest bin with the emptiest, until one partition remains. Empty bins are not stored.
    """
    parents = np.arange(len(sizes))
    partitions = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        bins, other_bins = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        num_paired = max(0, len(bins) + len(other_bins) - num_bins)
        new_bins = other_bins[num_paired:]
        for (total, item), (other_total, other_item) in zip(
            bins, reversed(other_bins[:num_paired])
        ):
            parents[other_item] = item
            new_bins.append((total + other_total, item))
        del bins[:num_paired]
        for new_bin in new_bins:
            insort(bins, new_bin)
        min_total = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(partitions, (min_total - bins[-1][0], tiebreaker, bins))
    return np.unique(find_roots(parents), return_inverse=True)[1]


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index. The bin count starts at its lower bound and grows until no bin overflows."""
    num_bins = math.ceil(sizes.sum() / capacity)
    while True:
        bin_ids = balance_bins(sizes.tolist(), num_bins)
        overflow = int(np.maximum(np.bincount(bin_ids, sizes) - capacity, 0).sum())
        if not overflow:
            return bin_ids
        num_bins += max(1, overflow // capacity, num_bins // 300)


def _place_pieces(
    doc_tokens: np.ndarray, capacity: int, max_piece: int
) -> dict[str, np.ndarray]:
    """Split documents into pieces and return each piece's document index (``owner``), token range and placement."""
    num_full, remainder = np.divmod(doc_tokens, capacity)
    doc_idx, piece_idx = expand_ranges(
        np.zeros_like(num_full), num_full - (-remainder // max_piece)
    )
    is_full = piece_idx < num_full[doc_idx]
    starts = (
        np.minimum(piece_idx, num_full[doc_idx]) * capacity
        + np.maximum(piece_idx - num_full[doc_idx], 0) * max_piece
    )
    lengths = np.minimum(
        np.where(is_full, capacity, max_piece), doc_tokens[doc_idx] - starts
    )

    bin_ids = np.cumsum(is_full) - 1
    bin_ids[~is_full] = is_full.sum() + pack_bins(lengths[~is_full], capacity)
    order = np.argsort(bin_ids, kind="stable")
    global_offsets = text.sizes_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(global_offsets)
    offsets[order] = (
        global_offsets
        - global_offsets[text.run_start_mask(bin_ids[order])][bin_ids[order]]
    )
    return dict(
        owner=doc_idx, start=starts, length=lengths, sequence_id=bin_ids, offset=offsets
    )


def _pack_block(
    doc_ids: np.ndarray, encoded: list[pa.Array], capacity: int, max_piece: int
) -> dict[str, np.ndarray]:
    """Pack one block in document id order, without reordering or copying the ``encoded`` chunks."""
    doc_tokens = pc.binary_length(pa.chunked_array(encoded)).to_numpy().astype(int) // 4
    id_order = np.argsort(doc_ids)
    pieces = _place_pieces(doc_tokens[id_order], capacity, max_piece)
    rows = id_order[pieces.pop("owner")]
    input_order = np.argsort(rows, kind="stable")
    rows, pieces = rows[input_order], {
        name: values[input_order] for name, values in pieces.items()
    }
    lengths = np.split(
        pieces["length"], np.searchsorted(rows, np.cumsum(list(map(len, encoded))))
    )
    ids = [
        text.to_binary_array(chunk.buffers()[2], 4 * text.sizes_to_offsets(sizes))
        for chunk, sizes in zip(encoded, lengths)
    ]
    return pieces | {
        "doc_id": doc_ids[rows],
        "doc_tokens": doc_tokens[rows],
        "ids": pa.chunked_array(ids),
    }


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    max_piece: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per document piece.

    ``doc_tokens`` is the document's token count, including ``eos_id``. A piece holds ``length`` tokens from ``start``,
    stored in ``ids`` as little-endian 32-bit integers, and is placed at ``offset`` in sequence ``sequence_id``. Pieces
    within a sequence are contiguous.

    A long document first fills whole sequences. The remainder is split into pieces of at most ``max_piece`` tokens, by
    default half the capacity, which results in about 0.4% padding. With ``max_piece=capacity``, documents that fit in
    one sequence are never split, at the cost of 2 to 3% padding.

    Null or empty text is encoded as just ``eos_id``. Ties between equal-length pieces are broken by ``doc_id``. Rows
    with a null id are dropped, rows that share an id are deduplicated by keeping the maximum text value, and other
    columns are ignored.
    """
    max_piece = math.ceil(capacity / 2) if max_piece is None else max_piece
    if not 0 < max_piece <= capacity:
        raise InputError("Pieces must hold at least one token and at most the capacity")
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    encoder = broadcast_encoder(spark, tokenizer_path, eos_id)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _DOCUMENT_BYTES)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def tokenize_and_pack(block: pa.Table) -> pa.Table:
        encoded = [
            encoder.value.encode(chunk[rows])
            for chunk in block["text"].chunks
            for rows in text.chunks(chunk)
        ]
        pieces = _pack_block(block["doc_id"].to_numpy(), encoded, capacity, max_piece)
        return pa.table(
            pieces
            | {
                "sequence_id": pieces["sequence_id"] * num_blocks
                + block["block"][0].as_py()
            }
        )

    bucketed = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), num_blocks))
    return (
        bucketed.repartition(task_count(spark), "block")
        .groupBy("block")
        .applyInArrow(tokenize_and_pack, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths`` in offset order.

    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("used")
    )
    used_tokens = F.col("used")
    padded_bytes = 4 * F.when(F.bit_count(used_tokens) == 1, used_tokens).otherwise(
        capacity
    ).cast("int")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, padded_bytes, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
