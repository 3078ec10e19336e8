"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "others",
    "n_words",
    "fingerprint",
    "places",
    "start",
    "length",
    "copy",
    "row",
    "host",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random words, varied enough that no phrase repeats by chance."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeéioubdgklmnrst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "  Two\tWORDS\r\n"),
    (
        9006,
        "İSTANBUL ÉCOLE ẞ K no break wide \u0085 \x1c 日本語 😀 nul\x00byte <|endoftext|> it's",
    ),
    (9007, "echo " * 400),
    (9008, "tick tock " * 200),
    (9009, generate_text(9009, 30_000)),
    (9010, "x" * 5_000),
    *[(9011, generate_text(9011, 70))] * 2,
    (9011, generate_text(9012, 55)),
    (None, generate_text(9011, 70)),
    (None, generate_text(9013, 60)),
    (None, None),
    (-(2**63), generate_text(9014, 52)),
    (2**63 - 1, generate_text(9014, 52)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with two partitions and extra columns whose names conflict with internal ones."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
