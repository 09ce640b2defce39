"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import read_records

# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "row count bucket digest block size start set_id component_id host line kept removed_lines hits n_words ids "
    "spans bytes key rank value label prediction slot shape"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one",
    "ONE two\tthree\n",
    "Élan élan İstanbul \u212a\u00a0kelvin\u2003wide\u2028line\x85next 日本語のテキスト 🙂🙂 e\u0301 \u0301x",
    "nul\x00byte \x1f unit  \u00a0  it's we'll. 'd, <|endoftext|> x <|startoftext|>\n\n \n y ",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 20) -> str:
    """Generate lines of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha ve ön ié ba dor est ul fi ga ne".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["the"], [f"w{rng.randrange(1000)}"]]
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | list[str | None]
) -> DataFrame:
    """Create a single-source documents DataFrame, numbering rows from 0 unless ids are given."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(
        [(*row, "site") for row in rows], "doc_id long, text string, source string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to test for name collisions with the operators' own columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def with_dirty_data(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Add exact duplicates, copies with null keys, copies with null content, and clashing columns."""
    null_dfs = [
        df.withColumn(name, F.lit(None).cast(df.schema[name].dataType))
        for name in (key_col, content_col)
    ]
    return with_clashing_columns(
        df.union(df).union(null_dfs[0]).union(null_dfs[1])
    ).coalesce(4)


def collect_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``key_col``, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key_col] for row in rows}) == len(rows)
    return {row[key_col]: row for row in rows}


def read_texts(data_dir: str) -> dict[int, str | None]:
    """Read the document texts in ``data_dir``, keyed by document id."""
    return {row["doc_id"]: row["text"] for row in read_records(data_dir, "documents")}
