"""Tests for JSON and CSV line validation. The malformed lines are synthetic test data."""

import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.plans.datasets import WEATHER_SCHEMA
from tallyhouse.sources.csv_lines import check_csv_lines
from tallyhouse.sources.json_lines import (
    INVALID_OBJECT_ERROR,
    check_json_lines,
    read_json_lines,
    write_json_lines,
)
from tallyhouse.sources.memory import from_rows
from tests.awkward_data import CSV_LINES, JSON_LINES, LARGEST
from tests.helpers import at, get_executed_plan, collect_tuples, values

NESTED_SCHEMA = "id bigint, inner struct<numbers: array<bigint>, text: string>"
JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    " ",
    '"',
    '"items"',
    "1",
    "{}",
    '{"x":[1]}',
    "null",
]


def create_lines_df(spark, lines):
    return from_rows(spark, enumerate(lines), "number int, line string")


def collect_errors_by_line(result):
    return dict(collect_tuples(result.bad.select("line", "problem")))


def is_json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join), min_size=200
    )
)
def test_json_line_is_valid_iff_python_parses_one_object(spark, lines):
    valid_df = check_json_lines(create_lines_df(spark, lines), "n bigint").valid
    assert values(valid_df, "number") == [
        n for n, line in enumerate(lines) if is_json_object(line)
    ]


def test_only_first_line_of_malformed_file_is_valid(spark):
    lines = JSON_LINES["broken.json"]
    result = check_json_lines(create_lines_df(spark, lines), WEATHER_SCHEMA)
    assert collect_tuples(result.valid) == [(0, 1, 2024, 1, 4, None, None, None, None)]
    assert set(collect_errors_by_line(result)) == set(lines[1:])


def test_double_overflow_is_rejected_quoted_or_unquoted(spark):
    for check, lines in (
        (check_json_lines, ['{"x":1e308}', '{"x":1e400}', '{"x":"-1e400"}']),
        (check_csv_lines, ["1e308", "1e400", '"-1e400"']),
    ):
        result = check(create_lines_df(spark, lines), "x double")
        assert collect_errors_by_line(result) == dict.fromkeys(
            lines[1:], "x is not a double"
        )


def test_nested_json_errors_are_reported(spark):
    expected = {
        '{"inner":{"numbers":[1,"two"]}}': "inner.numbers is not a bigint",
        '{"id":"x"}': "id is not a bigint",
        '{"inner":{"numbers":3}}': INVALID_OBJECT_ERROR,
        '{"inner":[]}': INVALID_OBJECT_ERROR,
        '{"inner":""}': INVALID_OBJECT_ERROR,
    }
    assert (
        collect_errors_by_line(
            check_json_lines(create_lines_df(spark, expected), NESTED_SCHEMA)
        )
        == expected
    )


@pytest.mark.parametrize("quote_integers", [True, False])
def test_json_round_trip_is_lossless(spark, tmp_path, quote_integers):
    schema = f"{NESTED_SCHEMA}, time timestamp, day date, x double"
    timestamp = at("2024-11-03 04:30:00.000001Z")
    rows = [
        (LARGEST, ([1, None], 'a\n"b"\u2028𐐀'), timestamp, date.min, float("-inf")),
        (2, ([], ""), None, None, 5e-324),
        (1, (None, None), None, None, None),
        (None, None, None, None, None),
    ]
    original_df = from_rows(spark, rows, schema)
    write_json_lines(original_df, str(tmp_path), quote_integers=quote_integers)
    json_text = "".join(path.read_text() for path in tmp_path.glob("part-*"))
    assert ('"numbers":["1",null]' in json_text) == quote_integers
    reloaded_df = read_json_lines(
        spark, str(tmp_path), schema, non_finite=True
    ).valid.drop("file_name")
    assert collect_tuples(reloaded_df.orderBy("id")) == collect_tuples(
        original_df.orderBy("id")
    )


def test_every_csv_line_is_valid_invalid_or_skipped(spark):
    result = check_csv_lines(create_lines_df(spark, CSV_LINES), WEATHER_SCHEMA)
    assert result.rows.count() == len(CSV_LINES)
    assert values(result.valid, "number") == [1, 2, 3, 7, 8]
    assert values(result.bad, "number") == list(range(9, len(CSV_LINES)))


def test_csv_strings_preserve_commas_quotes_and_spaces(spark):
    lines = ['"a, ""b""",1,2024-02-29', " c\\ ,,", '"",2,""', "#d,3,"]
    result = check_csv_lines(
        create_lines_df(spark, lines), "text string, n int, day date"
    )
    assert collect_tuples(result.valid.orderBy("number").drop("number")) == [
        ('a, "b"', 1, date(2024, 2, 29)),
        (" c\\ ", None, None),
        (None, 2, None),
        ("#d", 3, None),
    ]


def test_csv_errors_are_reported(spark):
    expected = {
        "a,1": "not 3 CSV fields",
        'a"b,1,': "not 3 CSV fields",
        "a,one,": "n is not a bigint",
        "a,99999999999999999999,": "an integer is out of range",
        "a,1,2023-02-29": "day is not a date",
    }
    result = check_csv_lines(
        create_lines_df(spark, expected), "text string, n bigint, day date"
    )
    assert collect_errors_by_line(result) == expected


@pytest.mark.parametrize(
    "check, parser", [(check_json_lines, "from_json("), (check_csv_lines, "from_csv(")]
)
def test_each_line_is_parsed_once(spark, check, parser):
    valid_df = check(
        create_lines_df(spark, ["{}", "1,2"]).repartition(2), "a int, b int"
    ).valid
    assert get_executed_plan(valid_df.filter("a > 0 AND b > 0")).count(parser) == 1
