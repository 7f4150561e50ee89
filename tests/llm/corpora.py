"""Small test corpora and reference implementations of word splitting and shingling. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
LONG_TEXT = " ".join(f"w{number * 7_919 % 50_021}" for number in range(120_000))
# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, very long or non-ASCII.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "ÉCOLE École ΑΣ İ \x00 😀 \x1c"),
    (-5, "x" * 70_000),
    (-6, LONG_TEXT),
    *[(-7, "this row comes three times over, word for word")] * 3,
    (-7, "and this one only shares its id"),
    (None, "a row without an id"),
    (None, None),
    (2**63 - 1, "the largest id"),
    (-(2**63), "the least id"),
]
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "doc",
    "shard",
    "slice",
    "count",
    "size",
    "key",
    "line",
    "version",
    "positions",
    "row",
    "place",
    "a.b",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})
    )


def lower_ascii(text: str) -> str:
    return text.translate(_ASCII_LOWER_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))


def make_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def random_words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution, as in real text."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced by new ones."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.getrandbits(40)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def get_report_sql(name: str) -> str:
    """Return the reference SQL for the report ``name``."""
    return (
        resources.files("cupel.llm").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
