"""Predefined corpus queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

Each query applies one operator to a full table with default settings, and reports counts and checksums instead of large
outputs. The directory contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm import fill_in_middle as fim
from lanewatch.llm import pii, secret_scan, token_files, warc
from lanewatch.llm.char_tagger import CharTagger
from lanewatch.llm.corpus import WORD, broadcast_if_small, select_document_texts
from lanewatch.llm.decontamination import find_contamination
from lanewatch.llm.html_extraction import extract_main_text
from lanewatch.llm.importance import importance_resample
from lanewatch.llm.jaccard_join import jaccard_components
from lanewatch.llm.packing import pack_documents
from lanewatch.llm.periodic_runs import find_periodic_runs
from lanewatch.llm.pii_examples import generate_synthetic_examples
from lanewatch.llm.pii_patterns import PATTERN_KINDS
from lanewatch.llm.quality_rules import evaluate_quality
from lanewatch.llm.secret_examples import generate_synthetic_findings
from lanewatch.llm.suffix_dedup import remove_repeats
from lanewatch.llm.tokens import resolve_tokenizer_path
from lanewatch.storage import exists, materialize, create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 2
DICTIONARY_TOKENIZER = "word_bpe_49k.json"
TAGGER_FILE = "pii_tagger.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_or_train_tagger(documents: DataFrame, data_dir: str) -> CharTagger:
    """Load the PII tagger from ``TAGGER_FILE`` in ``data_dir``, or train one on synthetic examples if it is missing."""
    spark = documents.sparkSession
    path = f"{str(data_dir).rstrip('/')}/{TAGGER_FILE}"
    return (
        pii.load_tagger(spark, path)
        if exists(spark, path)
        else pii.train_tagger(generate_synthetic_examples(documents))
    )


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using per-host wrapper induction."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, repetition and source boilerplate line counts, and whether it passes the rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus towards documents labelled high quality, retaining a fraction equal to the positive rate.

    If there are no labels, all documents are retained.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_positive = F.col("quality") == 1
    target = select_document_texts(documents).join(
        broadcast_if_small(labels.filter(is_positive)), "doc_id", "left_semi"
    )
    positive_rate = labels.agg(
        F.coalesce(F.avg(is_positive.cast("int")), F.lit(1.0))
    ).first()[0]
    return importance_resample(documents, target, positive_rate)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a checksum of the pattern matches, and all spans as ``kind:start:end``."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return _array_size(
            F.filter("pattern_spans", lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    documents = read_table(spark, data_dir, "documents")
    return pii.find_pii(documents, load_or_train_tagger(documents, data_dir)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Find candidate credentials and classify them with the random forest, using ``source`` as the document path."""
    dictionary = secret_scan.load_vocabulary_words(
        spark, resolve_tokenizer_path(DICTIONARY_TOKENIZER, tokenizer_dir)
    )
    secret_filter = secret_scan.train_secret_filter(
        generate_synthetic_findings(spark, dictionary), dictionary
    )
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), secret_filter, path="source"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and summarize each document's removed and retained bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def with_checksums(packed_chunks: DataFrame) -> DataFrame:
    """Return the packed chunks with ``ids_crc32``, the checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each document chunk."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return with_checksums(
        pack_documents(documents, tokenizer_path, PACKING_END_ID)
    ).drop("ids")


def token_output(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a scratch folder as seekable token files, then read back and summarize each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        EXPORT_END_ID,
    )
    reloaded = token_files.read_documents(token_files.read_index(spark, output_dir))
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and checksums of all runs and the retained words.

    Ties for the most repeated run are broken by earliest start, then by shortest period.
    """

    def max_by_exponent(acc: Column, run: Column) -> Column:
        return F.when(
            run["length"] * acc["period"] > acc["length"] * run["period"], run
        ).otherwise(acc)

    top_run = F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    retained_words = F.regexp_extract_all("collapsed", F.lit(WORD), 0)
    return (
        find_periodic_runs(documents)
        .withColumn("best", top_run)
        .select(
            "doc_id",
            _array_size("runs").alias("n_runs"),
            "best.*",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2(F.array_join(retained_words, " "), 256).alias("collapsed_sha256"),
        )
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a scratch folder as a WARC archive, then read back and summarize each page."""
    output_dir = create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    payload_bytes = F.octet_length("html").cast("long").alias("payload_bytes")
    return warc.read_pages(spark, output_dir).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split and format, with checksums of the example and restored text."""
    framed = materialize(fim.frame_texts(read_table(spark, data_dir, "documents")))
    return fim.fill_in_middle(framed).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        fim.frames_to_sha256("output").alias("output_sha256"),
        fim.frames_to_sha256(fim.restore_frames("output", "form")).alias(
            "restored_sha256"
        ),
    )
