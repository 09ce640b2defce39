"""DataFrame helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.errors import require_columns
from lanewatch.storage import materialize

# Matches a word, defined as a run of characters delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Kept low because the driver holds several copies of each broadcast until garbage collection, and one operator
# creates many broadcasts.
MAX_BROADCAST_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 48
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(
    spark: SparkSession, batch_bytes: int = 4 * 2**20
) -> None:
    """Limit Arrow batches sent to Python workers to ``batch_bytes``, unless the session already sets a limit.

    Spark's default batch holds up to 64 MB of text, and the executor and its Python worker keep several copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)


def is_broadcastable(df: DataFrame, payload_bytes: Column | int = 0) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast.

    ``payload_bytes`` is the size of each row beyond a fixed overhead that covers a few numeric columns.
    """
    size_bytes = df.agg(
        F.sum(F.coalesce(F.lit(payload_bytes), F.lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if :func:`is_broadcastable`. Larger ones use a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df, payload_bytes) else df


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate with one row per key.

    The aggregate is materialized first so that adaptive query execution (AQE) can split a hot key across tasks, which
    it cannot do when the join shares a stage with the aggregation.
    """
    return df.join(materialize(agg_df), on, how)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_by`` value for each key.

    The other columns break ties. Duplicates are detected from the key column alone, so full rows are not shuffled when
    the keys are already unique.
    """
    require_columns(df, [key, order_by], "the corpus")
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if not duplicate_keys.count():
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    duplicates = df.select(key, order_by, F.struct("*").alias("row")).join(
        duplicate_keys, key, "left_semi"
    )
    deduped = duplicates.groupBy(key).agg(
        F.max_by("row", F.struct(order_by, F.col("row").cast("string"))).alias("row")
    )
    unique_rows = df.select(key, F.struct("*").alias("row")).join(
        duplicate_keys, key, "left_anti"
    )
    return unique_rows.select("row.*").union(deduped.select("row.*"))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and deduplicating by id."""
    require_columns(documents, ["doc_id", "text"], "the corpus")
    return deduplicate_by_key(
        documents.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number strictly between 0 and 1 that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2**52


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``sample_key`` (a :func:`uniform` column), sorted by that key."""
    # Without this prefilter, every partition would send ``max_rows`` rows to the single task that applies the limit.
    candidates = df.filter(sample_key < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(sample_key).limit(max_rows)


class _PickleByValue:
    """Wrapper that serializes an object and its code with cloudpickle, and unpickles as the original object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object. Each Python worker deserializes it once, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
