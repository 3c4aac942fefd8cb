"""Synthetic test documents, including edge cases that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.tables import create_small_dataframe

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "score",
    "size",
    "shard",
    "chunk",
    "removed",
    "component",
    "ids",
)
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "né", "ow", "vi", "dor", "Zu", "pe")


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def make_paragraphs(count: int, seed: object) -> str:
    return "\n".join(make_text(12, (seed, line)) for line in range(count))


def make_edge_case_documents() -> list[Document]:
    """Return null, blank and very long texts, a duplicate row, and reused, null and extreme IDs."""
    duplicate = (-5, make_paragraphs(4, "repeated"))
    return [
        (None, make_paragraphs(4, "no id")),
        (-1, None),
        (-2, ""),
        (-3, " \t\n\n "),
        (-4, make_paragraphs(1500, "long")),
        duplicate,
        duplicate,
        (-6, make_paragraphs(4, "one of two")),
        (-6, make_paragraphs(4, "no id")),
        (2**63 - 1, "日本語 🙂 \x00 ÀB"),
        (-(2**63), "x"),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def normalize_and_sort(rows: Iterable[Document]) -> list[tuple[int | None, str]]:
    """Sort by ID (nulls last) and replace null text with an empty string, as the operators do."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    return [(doc_id, text or "") for doc_id, text in sorted_rows]


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all columns by default)."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or ["*"]).collect()))
