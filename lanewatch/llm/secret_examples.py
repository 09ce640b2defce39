"""Synthetic labelled findings for training the secret filter when no reviewed findings are available yet.

All values are randomly generated; none is a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from lanewatch.llm.secret_scan import (
    FINDING_COLUMNS,
    SEED,
    find_candidate_spans,
    extract_finding,
)

SYNTHETIC_FINDING_COUNT = 5000

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
# Publicly documented provider token formats: (prefix, alphabet, length).
_PROVIDER_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _BASE62, 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62, 40),
    ("sk_live_", _BASE62, 24),
)
_SECRET_NAMES = "token api_key apiKey SECRET_KEY access_token client_secret password DB_PASSWORD auth secret".split()
_PASSWORD_NAMES = (
    "password passwd pwd DB_PASSWORD ADMIN_PASSWORD smtp_pass rootPassword".split()
)
_SETTING_NAMES = "key sort_key primary_key cacheKey partition_key auth".split()
_NON_SECRET_NAMES = "commit revision sha256 md5 checksum digest etag request_id trace_id uuid integrity".split()
_PATH_TEMPLATES = (
    "",
    "",
    "{}",
    "src/{}.py",
    "config/{}.yaml",
    ".env",
    "docs/{}.md",
    "tests/test_{}.py",
    "{}.lock",
    "README.md",
)


def _random_string(draw: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(draw.choices(alphabet, k=draw.choice(lengths)))


def _generate_assignment(draw: random.Random, name: str, value: str) -> str:
    return draw.choice(
        ('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}"', "{} = '{}'", "{}    = {}")
    ).format(name, value)


def _generate_connection_string(
    draw: random.Random, words: list[str], password: str
) -> str:
    scheme = draw.choice(("postgres", "mysql", "amqp", "https", "ftp"))
    user = draw.choice((words[2], "admin", "user"))
    return f"{scheme}://{user}:{password}@{words[3]}{draw.choice(('', ':5432', '.example.com'))}/{words[4]}"


def _generate_weak_password(draw: random.Random, words: list[str]) -> str:
    """Generate a human-style password: one or two words, optionally capitalized or in leetspeak, plus a number."""
    stem = "".join(
        map(draw.choice((str.lower, str.title)), words[: draw.randint(1, 2)])
    )
    if draw.random() < 0.2:
        stem = stem.translate(str.maketrans("aeio", "4310"))
    number = draw.choice(
        (draw.randrange(10), draw.randrange(100), draw.randint(1960, 2030), 123, 1234)
    )
    return draw.choice(("{}{}", "{}{}", "{}{}!", "{}#{}", "{}_{}")).format(stem, number)


def _generate_credential(draw: random.Random, words: list[str]) -> str:
    prefix, alphabet, length = draw.choice(_PROVIDER_TOKEN_FORMATS)
    provider_token, password = prefix + _random_string(
        draw, alphabet, length
    ), _random_string(draw, _BASE62 + "!#%*", 10, 12, 16, 20)
    opaque_token = _random_string(
        draw, draw.choice((_HEX, _HEX.upper(), _BASE62)), 24, 32, 40, 64
    )
    return draw.choice(
        (
            provider_token,
            *(
                _generate_assignment(draw, draw.choice(_SECRET_NAMES), value)
                for value in (provider_token, password, *[opaque_token] * 3)
            ),
            f"Authorization: Bearer {opaque_token}",
            *(
                _generate_connection_string(draw, words, value)
                for value in (password, _generate_weak_password(draw, words))
            ),
            *[
                _generate_assignment(
                    draw,
                    draw.choice(_PASSWORD_NAMES),
                    _generate_weak_password(draw, words),
                )
            ]
            * 2,
            f"-----BEGIN PRIVATE KEY-----\n{_random_string(draw, _BASE62 + '+/', 64, 256)}",
        )
    )


def _generate_false_positive(draw: random.Random, words: list[str]) -> str:
    prefix, _, length = draw.choice(_PROVIDER_TOKEN_FORMATS)
    random_uuid = str(uuid.UUID(int=draw.getrandbits(128)))
    number = draw.randrange(100)
    digest = draw.choice(
        (
            _random_string(draw, _HEX, 32, 40, 64),
            random_uuid,
            _random_string(draw, _BASE62, 44),
        )
    )
    placeholder = draw.choice(
        (
            f"your_{words[0]}_key_here",
            f"${{{'_'.join(words[:2]).upper()}}}",
            f"<{words[0]}-{words[1]}>",
            f"{words[0]}.get{words[1].title()}()",
            draw.choice(
                ("{}.{}", "self._{}_{}", "{}[{}]", "{}({})", "%({}_{})s")
            ).format(*words),
            draw.choice(
                (
                    "password",
                    "PASSWORD",
                    "secret",
                    "REDACTED",
                    f"${words[0].upper()}",
                    f"my_{words[0]}_token",
                )
            ),
            f"{words[0]}{words[1]}",
            prefix + draw.choice("xX0") * length,
            draw.choice(("x", "*", "0", "1234567890", "abcdef")) * draw.randint(6, 12),
        )
    )
    return draw.choice(
        (
            *[
                _generate_assignment(
                    draw, draw.choice(_SECRET_NAMES + _PASSWORD_NAMES), placeholder
                )
            ]
            * 4,
            _generate_connection_string(draw, words, placeholder),
            _generate_assignment(
                draw,
                draw.choice(_SETTING_NAMES),
                draw.choice(("", "_", "-")).join([words[0], str(number)]),
            ),
            _generate_assignment(draw, draw.choice(_NON_SECRET_NAMES), digest),
            f"{draw.choice(_NON_SECRET_NAMES)} {digest}",
            _random_string(draw, _HEX, 32, 40, 64),
            "".join(map(str.title, words)) + draw.choice(("", "2", "64")),
            f"https://example.com/{draw.randint(1990, 2030)}/{'-'.join(words)}",
            _random_string(draw, string.digits, 20, 30),
        )
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: frozenset[str],
    count: int = SYNTHETIC_FINDING_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Generate ``count`` class-balanced findings for :func:`lanewatch.llm.secret_scan.train_secret_filter`."""
    rng = random.Random(seed)
    vocabulary = sorted(dictionary)
    rows = []
    while len(rows) < count:
        label, words = rng.randrange(2), rng.choices(vocabulary, k=12)
        line = (_generate_credential if label else _generate_false_positive)(
            rng, words[:5]
        )
        text = " ".join(
            [*words[5 : rng.randint(5, 8)], line, *words[8 : rng.randint(8, 11)]]
        )
        # Real credentials are less common in docs and tests than in source and config files.
        path = rng.choice(
            _PATH_TEMPLATES[:6] * 3 + _PATH_TEMPLATES if label else _PATH_TEMPLATES
        ).format(words[11])
        rows += [
            (*extract_finding(text, start, end), path, label)
            for start, end, _ in find_candidate_spans(text)[:1]
        ]
    return spark.createDataFrame(
        rows, ", ".join([*(f"{name} string" for name in FINDING_COLUMNS), "label int"])
    )
