"""Fuzz tests that randomly mutate valid lines and compare Spark's parsing with plain Python's."""

import json
import random
import re

import pytest

from tallyhouse.sources.csv_lines import check_csv_lines
from tallyhouse.sources.json_lines import check_json_lines
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_tuples

SCHEMA = "n bigint, x double, flag boolean"
VALID_JSON_LINES = [
    '{"n":"12","x":-3.5,"flag":true}',
    '{"flag": "false", "n": 922337203685477580, "x": "1.25"}',
    '{"note":"a \\"b\\" \\u00e9}","n":null,"more":[1,{"n":0.5}],"x":10}',
]
VALID_CSV_LINES = [
    "12,-3.5,true",
    '"922337203685477580","1.25","FALSE"',
    ',"",',
    "0,10,",
]
INSERTIONS = [
    *"{}[]\",:\\/ .-+eE0123456789'\t\0\ufeff\u2028٣",
    "null",
    "NaN",
    "true",
    "",
]


def generate_mutations(valid_lines, count):
    rng = random.Random(1)
    for _ in range(count):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(INSERTIONS) + line[pos + rng.randint(0, 1) :]
        yield line


def parse_typed_values(n, x, flag):
    """Parse three optional strings as bigint, double and boolean. Raise if any is invalid."""
    if not re.fullmatch(r"[-+.eE0-9]*", (n or "") + (x or "")):
        raise ValueError
    n, x = (
        None if text is None else cast(text) for text, cast in ((n, int), (x, float))
    )
    if n is not None and not -(2**63) <= n < 2**63:
        raise ValueError
    return n, x, {None: None, "true": True, "false": False}[flag]


def read_json(line):
    record = json.loads(line, parse_constant=int)
    fields = (record.get(name) for name in ("n", "x", "flag"))
    return parse_typed_values(
        *(v if v is None or isinstance(v, str) else json.dumps(v) for v in fields)
    )


def read_csv(line):
    n, x, flag = (
        re.sub(r'\A"(.*)"\Z', r"\1", field) or None for field in line.split(",")
    )
    return parse_typed_values(n, x, flag and flag.lower())


@pytest.mark.parametrize(
    "check, read, good_lines",
    [
        (check_json_lines, read_json, VALID_JSON_LINES),
        (check_csv_lines, read_csv, VALID_CSV_LINES),
    ],
)
def test_spark_and_python_accept_the_same_lines(spark, check, read, good_lines):
    lines = set(generate_mutations(good_lines, 80_000))
    expected = {}
    for line in lines:
        try:
            expected[line] = read(line)
        except (ValueError, KeyError, AttributeError):
            continue
    df = from_rows(spark, zip(lines, lines), "raw string, line string")
    actual = {
        raw: tuple(values) for raw, *values in collect_tuples(check(df, SCHEMA).valid)
    }
    assert actual.items() ^ expected.items() == set()
    assert len(expected) > 1000
