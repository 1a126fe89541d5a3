from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.tables.catalog import open_table
from tallyhouse.tables.errors import PartitionFilterRequiredError
from tallyhouse.tables.filters import Bounds
from tallyhouse.tables.layout import Layout
from tallyhouse.tables.statements import TypedParameter, run_filtered_query, run_query
from tests.helpers import at, collect_tuples, count_scanned_partitions, values

# Synthetic SQL injection payloads and values of every supported type.
VALUES = (
    *("x' OR '1'='1", "\\' --", "${spark.master}", ":other", "?", "{rows}", "𐐀\n"),
    *(-(2**63), 1.5, True, None, b"\x00'", Decimal("1.10"), date(2024, 2, 29)),
    *(at("2024-11-03 03:45Z"), at("2024-11-03 04:45Z")),
)


def test_positional_parameters_round_trip_in_order(spark):
    query = "SELECT " + ", ".join(f"? AS c{i}" for i in range(len(VALUES)))
    assert collect_tuples(run_query(spark, query, VALUES)) == [VALUES]


def test_named_parameters_round_trip(spark):
    parameters = {f"v{i}": value for i, value in enumerate(VALUES)}
    query = "SELECT " + ", ".join(f":{name} AS {name}" for name in parameters)
    assert collect_tuples(run_query(spark, query, parameters)) == [VALUES]


def test_typed_parameters_use_declared_types(spark):
    parameters = [
        TypedParameter(1, "bigint"),
        TypedParameter(None, "date"),
        TypedParameter("2.50", "decimal(4,2)"),
    ]
    result_df = run_query(spark, "SELECT ?, ?, ?", parameters)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "date",
        "decimal(4,2)",
    ]
    assert collect_tuples(result_df) == [(1, None, Decimal("2.50"))]


def test_negative_parameter_does_not_start_sql_comment(spark):
    assert collect_tuples(run_query(spark, "SELECT 5-:n, 7", {"n": -1})) == [(6, 7)]
    assert collect_tuples(run_query(spark, "SELECT 5-?, 7", [-1])) == [(6, 7)]


def test_ignores_parameter_markers_in_quotes_comments_and_casts(spark):
    query = r"""SELECT 'a\'?', "b:int", r'\' AS `?`, /* it's? */ '1'::int, :int -- ?"""
    assert collect_tuples(run_query(spark, query, {"int": 2})) == [
        ("a'?", "b:int", "\\", 1, 2)
    ]
    assert collect_tuples(run_query(spark, "SELECT '?', /* ? */ ?", [2])) == [("?", 2)]


def test_unbound_parameter_marker_raises(spark):
    with pytest.raises(PySparkException):
        run_query(spark, "SELECT ?, ?", [1])


def test_only_scalar_values_are_accepted(spark):
    for parameters in ("text", [F.expr("1 + 1")], {"a": [1]}):
        with pytest.raises(TypeError):
            run_query(spark, "SELECT 1", parameters)


def test_saves_result_with_requested_layout(spark, workspace):
    name = workspace.table("result")
    layout = Layout(cluster_by=["id"])
    query = "SELECT id FROM {rows} ORDER BY id DESC LIMIT ?"
    run_query(
        spark,
        query,
        [2],
        inputs={"rows": spark.range(9)},
        destination=name,
        layout=layout,
    )
    saved_table = open_table(spark, name)
    assert (values(saved_table.rows(), "id"), saved_table.layout) == ([7, 8], layout)


def test_braces_are_literal_except_in_input_placeholders(spark):
    query = "SELECT 'hello' RLIKE 'l{2}', '{rows}', '{{', :text /* } */ FROM {rows}"
    result_df = run_query(
        spark, query, {"text": "{0}"}, inputs={"rows": spark.range(1)}
    )
    assert collect_tuples(result_df) == [(True, "{rows}", "{{", "{0}")]


def test_unaliased_columns_get_stable_names_across_parameter_values(spark, workspace):
    query = "SELECT id, id + ?, ?, 1 AS `one more` FROM range(1)"
    for parameters in ([1, "a"], [2, "b"]):
        saved_df = run_query(
            spark, query, parameters, destination=workspace.table("result")
        )
    assert saved_df.columns == ["id", "column_2", "column_3", "one more"]
    assert collect_tuples(saved_df) == [(0, 2, "b", 1)]


def test_filtered_query_exposes_partition_time_and_prunes_partitions(hourly):
    result_df = run_filtered_query(
        hourly,
        "WITH big AS (SELECT * FROM hourly WHERE n >= ?) SELECT pt, n FROM big ORDER BY n DESC;",
        [2],
        partition_filter=Bounds(lower=at("2024-10-27 00:00Z")),
        zone_filter=Bounds(upper=at("2024-10-27 04:00+01:00")),
    )
    assert collect_tuples(result_df) == [
        (at("2024-10-27 02:00Z"), 3),
        (at("2024-10-27 01:00Z"), 2),
    ]
    assert count_scanned_partitions(result_df) == 3


def test_sql_cannot_bypass_required_partition_filter(spark, hourly):
    with pytest.raises(PartitionFilterRequiredError):
        run_filtered_query(hourly, "SELECT n FROM hourly")
    with pytest.raises(PartitionFilterRequiredError):
        run_query(spark, f"SELECT (SELECT max(n) FROM {hourly.name})")
