import re

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.functions import text
from tests.helpers import evaluate

# Use only scripts that are identical in the Unicode versions used by Python and Java.
STABLE_TEXT = st.text(
    st.characters(max_codepoint=0x052F) | st.sampled_from("𐐀𐐨ゼ🌧\u2028")
)


@given(st.lists(STABLE_TEXT, min_size=50))
def test_words_match_python_regex(spark, lines):
    assert evaluate(spark, text.words, lines) == [
        re.findall(r"\w+", line) for line in lines
    ]


def test_apostrophes_hyphens_and_combining_marks_split_words(spark):
    actual = evaluate(spark, text.words, ["l'an re-do cafe\u0301s café x_1²", None])
    assert actual == [["l", "an", "re", "do", "cafe", "s", "café", "x_1²"], None]


def test_non_bmp_code_point_is_one_character(spark):
    assert evaluate(spark, text.characters, ["a𐐀b"]) == [["a", "𐐀", "b"]]


def test_prefix_match_ignores_case_but_not_accents(spark):
    candidates = ["Over", "over", "Öl", "no", ""]
    actual = evaluate(
        spark, lambda word: text.starts_with_ignoring_case(word, "O"), candidates
    )
    assert actual == [True, True, False, False, False]


def test_split_distinct_drops_duplicate_and_empty_tokens_without_trimming(spark):
    actual = evaluate(
        spark, lambda tags: text.split_distinct(tags, "|"), ["a|| a|a|A", "", None]
    )
    assert actual == [["a", " a", "A"], [], None]


def test_escapes_line_endings(spark):
    assert evaluate(spark, text.escape_line_ends, ["a\r\nb"]) == [r"a\r\nb"]


def test_null_is_formatted_without_quotes(spark):
    actual = evaluate(
        spark, lambda value: text.shown(value, "'"), ["it's", "None", None]
    )
    assert actual == ["'it's'", "'None'", "None"]
