"""Synthetic documents for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.memory import from_rows

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row document key part task node host count repeated keep_one _shard a.b".split()
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace randomly selected words in the text with new ones."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(("long", line), 40, "abc") for line in range(3000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, generate_text("twice", 30)),
    (4, generate_text("twice", 30)),
    (5, generate_text("one of two", 30)),
    (5, generate_text("two of two", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-7, "Größe naïve 漢字 😀 á \x00 x y <|endoftext|> </s>"),
    (2**62 + 1, LONG_TEXT),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return from_rows(spark, rows, "doc_id bigint, text string").repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the conflicting columns and `extra_columns`, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    conflicting_df = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
    assert [list(row) for row in conflicting_df.distinct().collect()] == [
        CONFLICTING_COLUMN_NAMES
    ]
    assert len(set(df.columns)) == len(df.columns)


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - 4, min(len(words), 1)))
    return {tuple(words[start : start + 5]) for start in starts}


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(
    text: str, rng: random.Random, num_edits: int, alphabet: str
) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text
