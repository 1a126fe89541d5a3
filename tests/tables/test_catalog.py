import pytest

from tallyhouse.tables.catalog import create_table, open_table
from tallyhouse.tables.errors import SchemaMismatchError, TableNotFoundError
from tallyhouse.tables.layout import Days, Hours, IngestionHours, IntegerRanges, Layout
from tests.helpers import collect_tuples

SCHEMA = "n bigint, time timestamp, day date, inner struct<items: array<string>>"


@pytest.mark.parametrize(
    "layout",
    [
        Layout(),
        Layout(IngestionHours(), require_filter=True, by_load=True),
        Layout(Hours("time", width=24), cluster_by=["n", "day"]),
        Layout(Days("day")),
        Layout(IntegerRanges("n", start=-5, end=7, width=5)),
    ],
)
def test_table_persists_schema_and_layout(spark, workspace, layout):
    table = create_table(spark, workspace.table("things"), SCHEMA, layout)
    assert open_table(spark, table.name) == table


def test_create_table_preserves_existing_rows(spark, table_of):
    name = table_of([(1,)]).name
    assert collect_tuples(create_table(spark, name, "n bigint").rows()) == [(1,)]


@pytest.mark.parametrize(
    "schema, layout", [("n string", Layout()), ("n bigint", Layout(cluster_by=["n"]))]
)
def test_create_table_rejects_schema_or_layout_change(spark, table_of, schema, layout):
    table = table_of([(1,)])
    with pytest.raises(SchemaMismatchError):
        create_table(spark, table.name, schema, layout)
    assert collect_tuples(table.rows()) == [(1,)]


def test_open_table_raises_for_missing_table(spark, workspace):
    with pytest.raises(TableNotFoundError):
        open_table(spark, workspace.table("absent"))


@pytest.mark.parametrize(
    "schema, layout",
    [
        ("n bigint", Layout(cluster_by=["absent"])),
        ("n bigint", Layout(Hours("n"))),
        ("pt timestamp", Layout(IngestionHours())),
        ("load_id string", Layout(by_load=True)),
    ],
)
def test_create_table_rejects_layout_incompatible_with_schema(
    spark, workspace, schema, layout
):
    with pytest.raises(ValueError):
        create_table(spark, workspace.table("things"), schema, layout)


@pytest.mark.parametrize("bounds", [(0, 0, 1), (0, 10, 0), (0, 10**9, 1)])
def test_rejects_invalid_integer_ranges(bounds):
    with pytest.raises(ValueError):
        IntegerRanges("n", *bounds)


def test_properties_preserve_special_characters(table_of):
    table = table_of([])
    properties = {f"note.n{i}": f"it's \\ ${{x}} :{i}" for i in range(6)}
    table.set_properties(properties)
    assert properties.items() <= table.properties().items()
