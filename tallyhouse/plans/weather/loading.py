"""Load weather readings into typed tables from row inserts, JSON files and CSV archives.

Every job creates its tables if they are missing and returns them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.plans.datasets import ADDRESSES_COLUMN, WEATHER_SCHEMA
from tallyhouse.sources.csv_lines import read_csv_lines
from tallyhouse.sources.json_lines import (
    check_json_lines,
    read_json_lines,
    write_json_lines,
)
from tallyhouse.tables.arrangement import IngestionTime
from tallyhouse.tables.catalog import Table, create_table, open_table
from tallyhouse.tables.layout import BY_LOAD
from tallyhouse.tables.loads import LoadTarget, load_whole_files
from tallyhouse.tables.writes import append_new_rows, append_rows, store_load

COLUMNS_WITH_ROW_ID = f"row_id bigint, {WEATHER_SCHEMA}"
NESTED_COLUMNS = f"{COLUMNS_WITH_ROW_ID}, {ADDRESSES_COLUMN}"


def append_readings(readings: DataFrame, name: str, *, create: bool = True) -> Table:
    """Append readings without deduplication; duplicates are indistinguishable from new rows."""
    spark = readings.sparkSession
    table = (
        create_table(spark, name, WEATHER_SCHEMA) if create else open_table(spark, name)
    )
    append_rows(table, readings)
    return table


def insert_by_row_id(
    readings: DataFrame, name: str, schema: str = COLUMNS_WITH_ROW_ID
) -> Table:
    """Append only readings whose ``row_id`` is not in the table, so retries are idempotent."""
    table = create_table(readings.sparkSession, name, schema)
    append_new_rows(table, readings, "row_id")
    return table


def load_json_files(
    spark: SparkSession,
    path: str,
    name: str,
    load_id: str,
    ingested_at: IngestionTime = None,
) -> LoadTarget:
    """Load newline-delimited JSON files as one idempotent load, quarantining invalid lines.

    An existing table retains its rows and its current layout.
    """
    target = LoadTarget.create(spark, name, WEATHER_SCHEMA)
    target.load(
        read_json_lines(spark, path, WEATHER_SCHEMA), "json", load_id, ingested_at
    )
    return target


def export_nested(readings: DataFrame, output_dir: str) -> None:
    """Deduplicate by ``row_id`` and write JSON Lines with nested addresses and quoted integers."""
    write_json_lines(
        deduplicate_by_key(readings, "row_id"), output_dir, quote_integers=True
    )


def load_nested_export(
    spark: SparkSession, path: str, name: str, load_id: str
) -> LoadTarget:
    """Load the output of ``export_nested`` losslessly."""
    target = LoadTarget.create(spark, name, NESTED_COLUMNS)
    target.load(
        read_json_lines(spark, path, NESTED_COLUMNS, non_finite=True), "json", load_id
    )
    return target


def load_csv_files(
    spark: SparkSession, path: str, name: str, load_id: str
) -> LoadTarget:
    """Load CSV archives as one idempotent load, quarantining invalid lines."""
    target = LoadTarget.create(spark, name, WEATHER_SCHEMA)
    target.load(read_csv_lines(spark, path, WEATHER_SCHEMA), "csv", load_id)
    return target


def load_clean_json_files(lines: DataFrame, name: str) -> DataFrame:
    """Load each ``file_name`` on an all-or-nothing basis and return the load status per file."""
    table = create_table(
        lines.sparkSession, name, f"file_name string, {WEATHER_SCHEMA}", BY_LOAD
    )
    validation_result = check_json_lines(
        lines.select("file_name", "line"), WEATHER_SCHEMA
    )
    return load_whole_files(table, validation_result)


def consolidate_sources(
    inserts: DataFrame, json_path: str, csv_path: str, name: str, delivery: str
) -> LoadTarget:
    """Load all three sources into one table, labelling each row with its ``source``.

    Rerunning with the same ``delivery`` ID overwrites that batch's rows; a new ID appends.
    """
    spark = inserts.sparkSession
    target = LoadTarget.create(spark, name, f"source string, {WEATHER_SCHEMA}")
    deduped_df = deduplicate_by_key(inserts, "row_id").withColumn(
        "source", F.lit("inserts")
    )
    store_load(target.table, deduped_df, f"{delivery}-inserts")
    target.load(
        read_json_lines(spark, json_path, WEATHER_SCHEMA), "json", f"{delivery}-json"
    )
    target.load(
        read_csv_lines(spark, csv_path, WEATHER_SCHEMA), "csv", f"{delivery}-csv"
    )
    return target
