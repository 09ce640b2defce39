"""Generate labelled training data for unannotated corpora by inserting synthetic PII and hard negatives into corpus
passages. This lets the tagger learn the corpus's own prose as the non-PII class.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.corpus import bounded_sample, broadcast_object, uniform
from lanewatch.llm.pii import (
    SPANS_ARROW_TYPE,
    MAX_TRAINING_PASSAGES,
    PASSAGE_CHARS,
    SEED,
    SPANS_SCHEMA,
)

# Templates for synthetic values: # is a digit, N a number up to 255, % an uppercase letter, ~ a lowercase corpus word
# and ^ a capitalized one; (a|b) picks one alternative, and <> produce literal parentheses.
_PII_TEMPLATES = {
    "email": ("~(|.~|_~|.##|##|+~)@(~|~#|mail.~|~#.~|~-~).(com|org|net|de|fr|co.uk)",),
    "ip": ("N.N.N.N",),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "(|+1 )<###> ###-####",
        "(###-###-|1-###-###-|+1-###-###-|###.###.)####",
        "(+## ## ###|+## ### ###|0## ####|0### ###) ####",
        "(+###########|0##/#######|0#### ######|0# ## ## ## ##)",
    ),
    "account": (
        "###-##-####",
        "%%##(%%%%|####)##############",
        "%%## (%%%%|####) #### #### #### ##",
    ),
    "name": ("(Mr|Mrs|Ms|Dr|Prof). ^ ^",),
    "address": ("(#|##|###|####) ^ (Street|Road|Avenue|Lane|Drive|Boulevard)",),
}
_NON_PII_TEMPLATES = (
    "(#|##|###|####|#####|#,###|##.##)",
    "(version |Version |v|%%-%% |)#(|.#|.#.##)",
    "(####-##-##|##/##/####|##.##.####|##:##|####-####|<####>)",
    "(@~|~.com|www.~.org/~|%%%|%%% %%|^ ^|^ ^ ^|## ^|#### ^ ~)",
    "(M|D|P|%)(a|e|i|f|h|s|t|as|or|re). ^ (^|~|~)",
    "(Ar|Er|Or|Rr|Der|For|Par|Of). ^ (^|~|~)",
    "(%+#|~[~-#]|#**##|~<#, ###, #>|0x########|#,###,###|###-###|## x ## x ##|#.####e-##)",
    '~ = "' + "(#|#|#|a|b|c|d|e|f|#|#|#|#)" * 40 + '"',
)
_PLAIN_PROSE = (
    "Please write to us before the end of the month if you would like to take part in the General Meeting.",
    "The report was released under an open License. All rights to the pictures stay with their owners.",
    "Most of the Main Library is closed on Monday, and Professional advice is available at the desk. Drive safely.",
)
# Exclude passages that may contain real PII: it would be unlabelled, so the tagger would learn to miss it.
_POSSIBLE_PII_PATTERN = r"@|([0-9][^A-Za-z]*?){4}"


def _generate_value(template: str, words: list[str], rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "%": lambda: rng.choice(string.ascii_uppercase),
        "~": lambda: rng.choice(words).lower(),
        "^": lambda: rng.choice(words).capitalize(),
        "<": lambda: "(",
        ">": lambda: ")",
    }
    resolved = re.sub(
        r"\(([^)]*)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(
        generators[char]() if char in generators else char for char in resolved
    )


def _generate_example(
    passage: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Build a ``(text, spans)`` example, usually inserting a synthetic value at a word boundary in the passage.

    The passage is occasionally title-cased, uppercased or replaced by a repeated word to mimic headlines and spam.
    """
    words = re.findall(r"[^\W\d_]{2,12}", passage) or _PLAIN_PROSE[0].split()
    if rng.random() < 0.06:
        passage = rng.choice(
            (
                passage.title(),
                passage.upper(),
                f"{rng.choice(words).title()} " * PASSAGE_CHARS,
            )
        )
    kind = rng.choices(
        [*_PII_TEMPLATES, "harmless", None], [*[1] * len(_PII_TEMPLATES), 3, 2]
    )[0]
    if kind is None:
        return passage[: rng.choice((PASSAGE_CHARS, rng.randint(1, PASSAGE_CHARS)))], []
    value = _generate_value(
        rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)), words, rng
    )
    if kind in ("email", "harmless") and rng.random() < 0.15:
        value = value.upper()
    start = rng.choice(
        [
            0,
            *(
                gap.end()
                for gap in re.finditer(
                    r"\s", passage[: max(PASSAGE_CHARS - len(value), 0)]
                )
            ),
        ]
    )
    punctuation = rng.choice("!#$%&*;:?)>") * rng.randint(1, 3)
    separator = rng.choice(
        (" ", " ", " ", " ", ". ", ", ", "\n", ".\n", f"{punctuation} ")
    )
    suffix = separator + passage[start:] if rng.random() < 0.95 else ""
    text = (passage[:start] + value + suffix)[:PASSAGE_CHARS]
    return text, (
        [(kind, start, min(start + len(value), len(text)))]
        if kind in _PII_TEMPLATES
        else []
    )


def generate_synthetic_examples(
    documents: DataFrame, count: int = MAX_TRAINING_PASSAGES, seed: int = SEED
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for :func:`lanewatch.llm.pii.train_tagger`.

    Examples are built from at most ``count`` passages sampled uniformly from the corpus, plus a few built-in
    sentences. If the corpus is empty, only the built-in sentences are used.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    # Sample documents first to avoid splitting the whole corpus. Every passage is still equally likely to be picked.
    texts = texts.filter(uniform(seed, "text") < count / 4 / max(texts.count(), 1))
    candidates = texts.select(
        F.explode(
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
        ).alias("text")
    )
    sampled = bounded_sample(
        candidates.filter(~F.col("text").rlike(_POSSIBLE_PII_PATTERN)),
        count,
        uniform(seed + 1, "text"),
    )
    passages = broadcast_object(spark, [row["text"] for row in sampled.collect()])

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for example_id in batch["id"].to_pylist():
                rng = random.Random(f"{seed}/{example_id}")
                source = (
                    passages.value
                    if passages.value and rng.random() < 0.95
                    else _PLAIN_PROSE
                )
                examples.append(
                    _generate_example(source[example_id % len(source)], rng)
                )
            yield pa.record_batch(
                list(zip(*examples)),
                schema=pa.schema({"text": pa.string(), "spans": SPANS_ARROW_TYPE}),
            )

    return spark.range(count).mapInArrow(
        generate_batches, f"text string, spans {SPANS_SCHEMA}"
    )
