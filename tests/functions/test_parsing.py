from datetime import date

import pytest
from pyspark.sql.types import DataType

from tallyhouse.functions.parsing import parse_value
from tests.helpers import at, evaluate

VALID_INPUTS = {
    "bigint": {"0": 0, "-007": -7, "9223372036854775807": 2**63 - 1},
    "double": {
        "1": 1.0,
        "-.5": -0.5,
        "1e3": 1000.0,
        "51.099998474121094": 51.099998474121094,
    },
    "boolean": {"true": True, "false": False},
    "date": {
        "0001-01-01": date.min,
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date.max,
    },
    "timestamp": {
        "2024-03-31 02:30:00": at("2024-03-31 02:30Z"),
        " 2024-03-31T02:30:00.000001Z ": at("2024-03-31 02:30:00.000001Z"),
        "2024-03-31 02:30:00.5-18:00": at("2024-03-31 20:30:00.5Z"),
    },
}

INVALID_INPUTS = {
    "bigint": ["", " 1", "1\n", "1.0", "1e3", "٣", "9223372036854775808"],
    "double": ["", ".", "57.2F", "1d", "NaN", "Infinity", "0x1p3", "1,5", " 1"],
    "boolean": ["", "TRUE", "t", "yes", "1"],
    "date": [
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024",
        "2024-01-01T00",
        "2024-01-01\u2028",
    ],
    "timestamp": [
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00+18:30",
        "now",
    ],
}


def parse_values(spark, texts, data_type):
    return evaluate(
        spark, lambda text: parse_value(text, DataType.fromDDL(data_type)), texts
    )


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_parses_valid_inputs(spark, kind):
    assert parse_values(spark, [*VALID_INPUTS[kind], None], kind) == [
        *VALID_INPUTS[kind].values(),
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", INVALID_INPUTS)
def test_invalid_inputs_return_null(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert set(parse_values(spark, INVALID_INPUTS[kind], kind)) == {None}


def test_rejects_unsupported_data_type(spark):
    with pytest.raises(TypeError, match="binary"):
        parse_values(spark, ["x"], "binary")
