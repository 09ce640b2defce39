"""Stateful building blocks for the streaming operators, all backed by Spark's state store.

Rows are buffered until the watermark reaches their ``due_at``. Ingestion rejects rows that are already due, so all
groups emit rows with the same due time in the same micro-batch, and Spark never has a late row to drop.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lanewatch.arrays import serialize_rows, deserialize_rows
from lanewatch.operators.joins import join_lookup
from lanewatch.schemas import extend_schema
from lanewatch.streaming.feed import HEARTBEAT
from lanewatch.streaming.intake import state_expiry_time
from lanewatch.streaming.service import (
    Service,
    Stage,
    Transform,
    select_heartbeats,
    drop_heartbeats,
)

# Grouping a :func:`with_heartbeat_watermark` stream by these columns emits each group when it is due. Heartbeats are
# emitted as separate groups, in the micro-batch in which they take effect.
WATERMARK_COLUMNS = ("due_at", HEARTBEAT)

# A Python worker flushes updated block state to Spark once it has buffered this many bytes.
MAX_UNSENT_BYTES = 8 * 2**20
# Approximate PySpark memory overhead per state entry, excluding its value.
_ENTRY_BYTES = 8_192
# A service's Arrow batches are small, so this many are concatenated before bundling.
_BATCHES_PER_BUNDLE = 32

# (block rows, watermark) -> (results or None, rows to retain, next timeout or None to remove the state)
BlockStep = Callable[[pa.Table, int], tuple[pa.Table | None, pa.Table, int | None]]
# (series state or None, ordered summaries of its new pieces) -> (new state, prior context keyed by piece)
StateUpdater = Callable[[Any, list[dict]], tuple[Any, dict[int, Any]]]


def with_heartbeat_watermark(stream: DataFrame) -> DataFrame:
    """Add a watermark on ``due_at`` that only heartbeats advance."""
    heartbeats = (
        select_heartbeats(stream)
        .withColumn("due_at", F.col(HEARTBEAT))
        .withWatermark("due_at", "0 seconds")
    )
    return heartbeats.unionByName(drop_heartbeats(stream), allowMissingColumns=True)


def _sort_and_deduplicate(table: pa.Table, sort_keys: Sequence[str]) -> pa.Table:
    columns = [table[name].to_numpy() for name in reversed(sort_keys)]
    indices = np.lexsort(columns)
    is_duplicate = np.all(
        [column[indices[1:]] == column[indices[:-1]] for column in columns], axis=0
    )
    return table.take(np.delete(indices, np.flatnonzero(is_duplicate)))


def _bundle_by_block(
    stream: DataFrame, keys: Sequence[str], sort_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate and serialize each block's rows map-side, to avoid shuffling duplicates and repeated keys.

    Heartbeat rows are dropped, but the watermark column is preserved.
    """

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_BUNDLE)):
            table = pa.table(batch.filter(batch[HEARTBEAT].is_null()))
            payload = table.drop_columns([*keys, *WATERMARK_COLUMNS])
            groups = table.append_column("at", [np.arange(len(table))]).group_by(
                [*keys, "due_at"], use_threads=False
            )
            groups = groups.aggregate([("at", "list")])
            bundles = [
                serialize_rows(
                    _sort_and_deduplicate(payload.take(indices.values), sort_keys)
                )
                for indices in groups["at_list"]
            ]
            group_keys = groups.drop_columns("at_list")
            yield from group_keys.append_column(
                "bundle", pa.array(bundles, pa.binary())
            ).to_batches()

    df = with_heartbeat_watermark(stream)
    return df.mapInArrow(
        bundle_batches,
        extend_schema(df.select(*keys, "due_at").schema, bundle=BinaryType()),
    )


def process_blocks_with_state(
    stream: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[str],
    step: BlockStep,
    result_ddl: str,
) -> DataFrame:
    """Buffer rows in one state entry per block, and call ``step`` whenever a block receives rows or times out.

    ``keys`` must identify a block of bounded size. ``step`` receives the remaining columns, sorted and deduplicated by
    ``sort_keys``, and its timestamps are in milliseconds. The output contains the keys and the columns declared in
    ``result_ddl``, without heartbeats.
    """
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*stream.select(*keys).schema, *result_schema])
    batch_size = max(
        int(
            stream.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        ),
        0,
    )
    unsent_bytes = 0

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        nonlocal unsent_bytes
        if unsent_bytes > MAX_UNSENT_BYTES:
            # PySpark only sends state back when an output batch overflows, so emit padding rows to force a flush.
            yield pd.DataFrame(
                dict.fromkeys(schema.names) | dict(zip(keys, key)),
                range(batch_size + 1),
                dtype=object,
            )
            unsent_bytes = 0
        unsent_bytes += _ENTRY_BYTES
        new_bundles = (
            []
            if state.hasTimedOut
            else [bundle for batch in batches for bundle in batch["bundle"]]
        )
        rows = _sort_and_deduplicate(
            deserialize_rows([*(state.getOption or ()), *new_bundles]), sort_keys
        )
        results, retained_rows, timeout_ms = step(rows, state.getCurrentWatermarkMs())
        if timeout_ms is None:
            state.remove()
        else:
            serialized = serialize_rows(retained_rows)
            state.update((serialized,))
            unsent_bytes += len(serialized)
            # A timeout only fires once the watermark is strictly past it.
            state.setTimeoutTimestamp(int(timeout_ms) - 1)
        if results:
            # Use object dtype because Spark pads the output with nulls, which would coerce integer columns to float.
            columns = (
                dict(zip(keys, key)) | results.select(result_schema.names).to_pydict()
            )
            yield pd.DataFrame(columns, dtype=object)

    blocks = _bundle_by_block(stream, keys, sort_keys).groupBy(*keys)
    padded_df = blocks.applyInPandasWithState(
        update_state,
        schema,
        "held binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return padded_df.dropna(how="all", subset=result_schema.names)


def _apply_state_updates(
    summaries: DataFrame, recall: StateUpdater, has_ttl: bool
) -> DataFrame:
    """Apply ``recall`` to the JSON summaries of each ``series``, and return its result per ``piece`` as ``before``."""

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut or key[0] is None:
            state.remove()
            return
        pieces = [
            json.loads(summary)
            for batch in batches
            for summary in batch["summary"].values
        ]
        pieces.sort(key=lambda piece: piece.get("order", piece["piece"]))
        new_state, results = recall(
            json.loads(state.get[0]) if state.exists else None, pieces
        )
        state.update((json.dumps(new_state, separators=(",", ":")),))
        if "forget_ms" in pieces[-1]:
            state.setTimeoutTimestamp(
                max(pieces[-1]["forget_ms"], state.getCurrentWatermarkMs() + 1)
            )
        if results:
            output_rows = [
                (key[0], piece, json.dumps(result)) for piece, result in results.items()
            ]
            yield pd.DataFrame(
                output_rows, columns=["series", "piece", "before"], dtype=object
            )

    # Timeouts make Spark scan every state entry in every micro-batch. Without them, it only reads keys with new input.
    input_df = (
        with_heartbeat_watermark(summaries).drop(HEARTBEAT)
        if has_ttl
        else drop_heartbeats(summaries)
    )
    timeout = (
        GroupStateTimeout.EventTimeTimeout if has_ttl else GroupStateTimeout.NoTimeout
    )
    schema = "series string, piece long, before string"
    return input_df.groupBy("series").applyInPandasWithState(
        update_state, schema, "memory string", "append", timeout
    )


def _with_series_key(
    service: Service, upstream: Stage, keys: Sequence[str]
) -> DataFrame:
    """Return the output of ``upstream`` with a hash of ``keys`` as ``series``, and ``forget_ms`` if retention is set."""
    retention_sec = service.feed.retention_sec

    def with_expiry(df: DataFrame) -> DataFrame:
        expiry_ms = F.unix_millis(state_expiry_time(retention_sec)).alias("forget_ms")
        return join_lookup(
            df,
            service.catalogue(df).select("video_path", expiry_ms),
            "video_path",
            "left",
        )

    stream = service.relay(
        upstream if retention_sec is None else upstream.then(with_expiry)
    )
    return stream.withColumn(
        "series", F.when(F.col(HEARTBEAT).isNull(), F.md5(F.to_json(F.struct(*keys))))
    )


def with_running_aggregate(
    service: Service,
    upstream: Stage,
    name: str,
    keys: Sequence[str],
    needs_state: Column,
    aggregates: Mapping[str, Column],
    apply_state: Transform,
) -> Stage:
    """Like :func:`with_series_state`, but use a streaming aggregation when a Python call per series is too costly.

    ``aggregates`` reduce columns of ``upstream`` to columns of the same name. ``apply_state`` receives a micro-batch's
    rows with their ``series``. Each series with a row matching ``needs_state`` gets an extra row containing only its
    aggregates over all earlier micro-batches. The values that ``apply_state`` outputs in those columns are recorded
    and merged into the state one batch later.
    """
    df = _with_series_key(service, upstream, keys)
    has_ttl = service.feed.retention_sec is not None
    state_keys = ["series", "forget_ms"] if has_ttl else ["series"]
    agg_exprs = [aggregate.alias(column) for column, aggregate in aggregates.items()]
    lookups = df.where(needs_state | F.col(HEARTBEAT).isNotNull()).select(
        *state_keys, HEARTBEAT
    )
    updates = service.noted(name, df.select(*state_keys, *aggregates).schema)
    state_input = lookups.unionByName(updates, allowMissingColumns=True)
    if has_ttl:
        grouped = with_heartbeat_watermark(
            state_input.withColumn("due_at", F.timestamp_millis("forget_ms"))
        ).groupBy("series", "due_at")
    else:
        grouped = drop_heartbeats(state_input).groupBy("series")
    state_df = grouped.agg(*agg_exprs).select(
        "series", *aggregates, F.lit(True).alias("recalled")
    )

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return apply_state(batch).where(F.col("recalled").isNull())

    combined_df = df.unionByName(state_df, allowMissingColumns=True)
    stage = Stage(
        name,
        combined_df,
        notes=lambda batch: enrich_batch(batch)
        .where(needs_state)
        .groupBy(*state_keys)
        .agg(*agg_exprs),
    )
    return stage.then(
        lambda batch: enrich_batch(batch).drop("recalled", *state_keys, *aggregates)
    )


def with_series_state(
    service: Service,
    upstream: Stage,
    name: str,
    keys: Sequence[str],
    piece: str,
    summary: Column,
    recall: StateUpdater,
    answers: str,
) -> Stage:
    """Return a stage that adds ``before`` to ``upstream``: context from earlier rows of the series, however old.

    The rows of a series, identified by ``keys``, must arrive in order across batches. The numeric column ``piece``
    splits them into pieces of bounded size. One row per piece has a ``summary`` struct, and only those rows reach the
    stateful operator. ``recall`` receives the summaries with their ``piece``, sorted by ``order`` if present and by
    ``piece`` otherwise. ``before`` has the schema ``answers``, and is null for pieces with no result from ``recall``.
    """
    df = _with_series_key(service, upstream, keys)
    has_ttl = service.feed.retention_sec is not None
    payload = summary.withField("piece", F.col(piece))
    if has_ttl:
        payload = payload.withField("forget_ms", F.col("forget_ms"))
    summaries = df.where(summary.isNotNull() | F.col(HEARTBEAT).isNotNull())
    state_df = _apply_state_updates(
        summaries.select("series", F.to_json(payload).alias("summary"), HEARTBEAT),
        recall,
        has_ttl,
    )

    def enrich_batch(batch: DataFrame) -> DataFrame:
        prior_state = F.first("before", ignorenulls=True).over(
            Window.partitionBy("series", piece)
        )
        enriched_df = batch.withColumn("answer", prior_state).where(
            F.col("before").isNull()
        )
        return enriched_df.withColumn("before", F.from_json("answer", answers)).drop(
            "series", "answer", "forget_ms"
        )

    combined_df = df.unionByName(
        state_df.withColumnRenamed("piece", piece), allowMissingColumns=True
    )
    return Stage(name, combined_df).then(enrich_batch)
