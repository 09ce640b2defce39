"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the previous stage's full output, where
``sf_dir`` is the data directory. All stages but the last preserve the columns of ``docs`` and recompute ``n_chars``
when they modify the text.

Each stage's operator documents its own edge cases. In a full run, the first stage drops rows with a null id, duplicate
rows per id, and null or empty texts. Other nulls and extra columns pass through to the last stage, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.corpus import configure_arrow_batch_size
from lanewatch.llm.decontamination import decontaminate
from lanewatch.llm.jaccard_join import drop_near_duplicates
from lanewatch.llm.near_copies import sketched_families
from lanewatch.llm.packing import pack_documents
from lanewatch.llm.pii import mask_pii
from lanewatch.llm.quality_rules import filter_by_quality
from lanewatch.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_table,
    load_or_train_tagger,
    with_checksums,
)
from lanewatch.llm.tokens import resolve_tokenizer_path
from lanewatch.storage import intermediates


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that are too short, repetitive or boilerplate-heavy.

    Near-duplicates count as one document here, so a heavily duplicated text is not mistaken for boilerplate and
    reaches the deduplication stage, which keeps one copy.
    """
    return _refresh_char_count(filter_by_quality(docs, families=sketched_families))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the smallest id in each cluster. Texts with no words are always kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the ``benchmark`` table in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, using the tagger saved in ``sf_dir`` if there is one. No rows are dropped."""
    configure_arrow_batch_size(spark)
    return _refresh_char_count(mask_pii(docs, load_or_train_tagger(docs, sf_dir)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    configure_arrow_batch_size(spark)
    return with_checksums(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with intermediates() as checkpoint:
        return checkpoint(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to Parquet and read back, then deleted once the next stage's output is written.
    """
    return _run_stages(STAGES, spark, sf_dir)
