"""Plain Python functions that process a single line, for use with ``operators.user_functions``."""

import re
from collections.abc import Iterator

from tallyhouse.operators.user_functions import TaggedRow
from tallyhouse.operators.words import LONG_WORDS, SHORT_WORDS

WORD_PATTERN = re.compile(r"\w+")
LINE_DESCRIPTION_SCHEMA = "line_length bigint, n_words bigint, longest_word string"
NUMBERED_WORD_SCHEMA = "word_no int, word string"


def has_characters(line: str) -> bool:
    return len(line) > 0


def describe_line(line: str) -> tuple[int, int, str | None]:
    """Return the line's length, word count and longest word (the first one if tied)."""
    words = WORD_PATTERN.findall(line)
    return len(line), len(words), max(words, key=len, default=None)


def sort_out_words(
    line: str, short_length: int, prefix: str
) -> Iterator[tuple | TaggedRow]:
    """Yield each ``(position, word)`` tagged as short or long, then the prefix matches untagged."""
    numbered_words = list(enumerate(WORD_PATTERN.findall(line), start=1))
    for position, word in numbered_words:
        yield TaggedRow(
            LONG_WORDS if len(word) > short_length else SHORT_WORDS, (position, word)
        )
    lower_prefix = prefix.lower()
    yield from (
        entry for entry in numbered_words if entry[1].lower().startswith(lower_prefix)
    )
