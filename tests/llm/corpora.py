"""Small test corpora. All words, documents and junk text are synthetic."""

import random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_NAMES = (
    "_block _row _salt before block bucket component count doc_key features first fraction key kept last length lot "
    "next node offset phrase pool position seen size sketch span start stratum target term token tokens value words "
    "dotted.name"
).split()


def random_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_prose(
    rng: random.Random, num_sentences: int, alphabet: str = ascii_lowercase
) -> str:
    lengths = [rng.randint(4, 14) for _ in range(num_sentences)]
    return " ".join(
        " ".join(random_words(rng, length, alphabet)).capitalize() + "."
        for length in lengths
    )


def junk(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(20, 80))
    return rng.choice(
        [
            "### ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:1] * len(words)),
        ]
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null, extreme and reused IDs, and an exact duplicate."""
    rng = random.Random(1)
    duplicate_row = (5, random_prose(rng, 6))
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, random_prose(rng, 6_000)),
            duplicate_row,
            duplicate_row,
        ],
        *[
            (6, random_prose(rng, 5)),
            (6, random_prose(rng, 5)),
            (None, random_prose(rng, 5)),
            (None, None),
        ],
        *[(-(2**63), "one"), (2**63 - 1, "Ünï cödé\x00 雨伞。\U0001f600\r\nİ ẞ")],
    ]


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def without_clashing_columns(rows: DataFrame) -> DataFrame:
    """Filter to rows whose `CLASHING_NAMES` columns are all unchanged, then drop those columns."""
    all_unchanged = " AND ".join(f"`{name}` = 'mine'" for name in CLASHING_NAMES)
    return rows.filter(all_unchanged).drop(*CLASHING_NAMES)
