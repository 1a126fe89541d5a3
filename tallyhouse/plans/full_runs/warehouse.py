"""End-to-end warehouse job: create, load, partition, cluster and copy tables, then clean up."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.operators.unions import union_with_label
from tallyhouse.parallelism import run_concurrently, repartition_if_small
from tallyhouse.plans.datasets import load
from tallyhouse.plans.people import storage
from tallyhouse.plans.questions.reports import save_most_viewed
from tallyhouse.plans.weather import loading
from tallyhouse.sources.memory import from_rows
from tallyhouse.sources.text_files import write_lines
from tallyhouse.tables.catalog import create_database, quoted
from tallyhouse.tables.copies import copy_tables
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.layout import Layout
from tallyhouse.tables.writes import store_load
from tallyhouse.workspace import Workspace, get_shared_folder, generate_unique_name

OWNER_COMMENT = "Made by the tallyhouse warehouse job, which may drop it"
WEATHER_COPIES = ("weather_copy_1", "weather_copy_2")
PEOPLE_LAYOUTS = {
    "people_by_hour": storage.BY_INGESTION_HOUR,
    "people_by_age": storage.BY_AGE_RANGE,
    "people_clustered": storage.CLUSTERED,
}
TABLES = (
    "top_question",
    "weather",
    *WEATHER_COPIES,
    "weather_union",
    "weather_with_addresses",
    *PEOPLE_LAYOUTS,
)


@dataclass(frozen=True)
class WarehouseInputs:
    """Raw input DataFrames, with the schemas declared in ``tallyhouse.plans.datasets``."""

    questions: DataFrame
    weather_inserts: DataFrame
    weather_json_lines: DataFrame
    weather_addresses: DataFrame
    people_inserts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "WarehouseInputs":
        """Read the inputs from a directory of raw Parquet files."""
        return cls(*(load(spark, data_dir, field.name) for field in fields(cls)))


def run_warehouse(
    inputs: WarehouseInputs,
    database: str,
    tag: str,
    *,
    clean_up: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Build all tables in a database, and return each ``table_name`` with its ``n_rows``.

    Every step is idempotent, so rerunning an interrupted job does not duplicate rows. With
    ``clean_up``, the database and staged files are dropped at the end, even on failure, and a
    database that this job did not create raises ``TableError``. ``location`` defaults to the
    shared scratch directory when ``clean_up`` is set, and to Spark's warehouse directory otherwise.
    """
    spark = inputs.questions.sparkSession
    if clean_up and not location:
        location = (
            f"{get_shared_folder(spark)}/{generate_unique_name('tallyhouse_warehouse')}"
        )
    create_database(spark, database, location=location, comment=OWNER_COMMENT)
    if clean_up and spark.catalog.getDatabase(database).description != OWNER_COMMENT:
        raise TableError(
            f"{database} was not made by this job, so it will not be cleaned up"
        )
    staging = Workspace(spark, "staging")
    try:
        run_concurrently(
            spark,
            partial(_build_weather, inputs, database, staging.path("json")),
            partial(
                save_most_viewed, inputs.questions, tag, f"{database}.top_question"
            ),
            partial(
                loading.insert_by_row_id,
                inputs.weather_addresses,
                f"{database}.weather_with_addresses",
                loading.NESTED_COLUMNS,
            ),
            *(
                partial(
                    _build_people, inputs.people_inserts, f"{database}.{name}", layout
                )
                for name, layout in PEOPLE_LAYOUTS.items()
            ),
        )
        return _count_rows(spark, database)
    finally:
        if clean_up:
            staging.discard()
            spark.sql(f"DROP DATABASE IF EXISTS {quoted(database)} CASCADE")


def _build_weather(inputs: WarehouseInputs, database: str, staging_folder: str) -> None:
    spark = inputs.weather_inserts.sparkSession
    table_name = f"{database}.weather"
    write_lines(
        repartition_if_small(inputs.weather_json_lines.select("line")), staging_folder
    )
    weather_table = loading.load_json_files(
        spark, staging_folder, table_name, "json"
    ).table
    store_load(
        weather_table, deduplicate_by_key(inputs.weather_inserts, "row_id"), "inserts"
    )

    def copy(sources: list[str], destination: str) -> None:
        report = copy_tables(
            spark, sources, destination, mode="overwrite", missing_ok=False
        )
        report.raise_on_failure()

    copies = [f"{database}.{copy_name}" for copy_name in WEATHER_COPIES]
    run_concurrently(
        spark, *(partial(copy, [table_name], destination) for destination in copies)
    )
    copy(copies, f"{database}.weather_union")


def _build_people(people: DataFrame, name: str, layout: Layout) -> None:
    storage.overwrite_people(
        storage.create_people_table(people.sparkSession, name, layout), people
    )


def _count_rows(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows in each table, collecting eagerly so the tables can be dropped afterwards."""
    count_dfs = {
        name: spark.table(f"{database}.{name}").groupBy().count() for name in TABLES
    }
    row_counts = union_with_label(count_dfs, "table_name").collect()
    return from_rows(spark, row_counts, "table_name string, n_rows bigint")
