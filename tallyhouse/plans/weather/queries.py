"""Named queries on weather readings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.unions import union_with_label
from tallyhouse.parallelism import repartition_if_small
from tallyhouse.plans.datasets import (
    WEATHER_SCHEMA,
    JobWorkspace,
    split_by_half_year,
    load,
)
from tallyhouse.plans.weather import current, estimates, loading, reports, streams
from tallyhouse.sources.checked_lines import CheckedLines
from tallyhouse.sources.csv_lines import check_csv_lines
from tallyhouse.sources.json_lines import check_json_lines
from tallyhouse.tables.copies import copy_tables
from tallyhouse.tables.loads import LoadTarget
from tallyhouse.tables.writes import save_as_table


def weather_plain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings in half-year batches, creating the table if it does not exist."""
    workspace = JobWorkspace(spark, data_dir)
    for batch in split_by_half_year(workspace.rows("weather_inserts"), "sent_at"):
        loading.append_readings(batch, workspace.table("weather"))
    return spark.table(workspace.table("weather"))


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the readings table and, if it exists, the archive table."""
    workspace = JobWorkspace(spark, data_dir)
    loading.append_readings(
        workspace.rows("weather_inserts"), workspace.table("weather")
    )
    for source in ("weather", "weather_archive"):
        copy_tables(
            spark, workspace.table(source), workspace.table("backup")
        ).raise_on_failure()
    return spark.table(workspace.table("backup"))


def weather_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON files into a typed table, quarantining invalid lines."""
    workspace = JobWorkspace(spark, data_dir)
    input_path = workspace.files("weather_json_lines")
    return loading.load_json_files(
        spark, input_path, workspace.table("weather"), "drop"
    ).table.rows()


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV archives into a typed table, quarantining invalid lines."""
    workspace = JobWorkspace(spark, data_dir)
    input_path = workspace.files("weather_csv_lines")
    return loading.load_csv_files(
        spark, input_path, workspace.table("weather"), "archive"
    ).table.rows()


def weather_json_load_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the JSON files with no invalid lines, and report each file's load status."""
    workspace = JobWorkspace(spark, data_dir)
    lines = repartition_if_small(workspace.rows("weather_json_lines"))
    return loading.load_clean_json_files(lines, workspace.table("weather"))


def weather_sources_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inserts, JSON and CSV into one table, and report monthly counts per source."""
    workspace = JobWorkspace(spark, data_dir)
    target = loading.consolidate_sources(
        workspace.rows("weather_inserts"),
        workspace.files("weather_json_lines"),
        workspace.files("weather_csv_lines"),
        workspace.table("weather"),
        delivery="initial",
    )
    return reports.summarise_monthly_contributions(target.table.rows())


def weather_sources_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and JSON readings by station and day, flagging gaps and mismatches."""
    csv_result, json_result = _validate_archives(spark, data_dir)
    return reports.reconcile(csv_result.valid, json_result.valid)


def weather_bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lines that a load would quarantine, by source and validation error."""
    csv_result, json_result = _validate_archives(spark, data_dir)
    return reports.summarise_problems(
        union_with_label({"csv": csv_result.bad, "json": json_result.bad}, "source")
    )


def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each station's monthly aggregates as a table."""
    workspace = JobWorkspace(spark, data_dir)
    summary = current.summarise_months(workspace.rows("weather_inserts"))
    return save_as_table(summary, workspace.table("monthly_summary")).rows()


def weather_addresses_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with their nested address struct, and return one row per reading and IP."""
    workspace = JobWorkspace(spark, data_dir)
    readings = workspace.rows("weather_addresses")
    table = loading.insert_by_row_id(
        readings, workspace.table("weather"), loading.NESTED_COLUMNS
    )
    return reports.flatten_addresses(table.rows())


def weather_nested_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nested readings as JSON with quoted integers, and load them into a table."""
    workspace = JobWorkspace(spark, data_dir)
    loading.export_nested(workspace.rows("weather_addresses"), workspace.path("export"))
    target = loading.load_nested_export(
        spark, workspace.path("export"), workspace.table("weather"), "export"
    )
    return reports.describe_addresses(target.table.rows())


def address_ip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct readings, stations and cities per IP address."""
    return reports.summarise_ip_usage(load(spark, data_dir, "weather_addresses"))


def min_temperature_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's minimum temperature from its other fields."""
    return estimates.estimate_minimums(load(spark, data_dir, "weather_inserts"))


def snow_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each reading reports snow."""
    return estimates.estimate_snow(load(spark, data_dir, "weather_inserts"))


def stream_weather_insert_by_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a table, deduplicating by row ID with no time limit."""
    workspace = JobWorkspace(spark, data_dir)
    table = streams.create_unique_readings_table(spark, workspace.table("weather"))
    inserts = workspace.row_stream("weather_inserts")
    streams.start_unique_inserts(
        inserts, table, workspace.until_exhausted
    ).awaitTermination()
    return table.rows()


def stream_weather_recent_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a table, deduplicating by row ID within one day of arrival."""
    workspace = JobWorkspace(spark, data_dir)
    table = streams.create_recent_readings_table(spark, workspace.table("weather"))
    inserts = workspace.row_stream("weather_inserts")
    streams.start_recent_inserts(
        inserts, table, workspace.until_exhausted
    ).awaitTermination()
    return table.rows()


def stream_weather_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming readings and corrections, keeping the latest per station and day."""
    workspace = JobWorkspace(spark, data_dir)
    current_readings = current.CurrentReadings.create(spark, workspace.table("current"))
    inserts = workspace.row_stream("weather_inserts")
    streams.start_corrections(
        inserts, current_readings, workspace.until_exhausted
    ).awaitTermination()
    return current_readings.table.rows()


def stream_weather_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON files as they arrive, quarantining invalid lines."""
    workspace = JobWorkspace(spark, data_dir)
    target = LoadTarget.create(spark, workspace.table("weather"), WEATHER_SCHEMA)
    lines = workspace.line_stream("weather_json_lines")
    streams.start_json_load(lines, target, workspace.until_exhausted).awaitTermination()
    return target.table.rows()


def _validate_archives(
    spark: SparkSession, data_dir: str
) -> tuple[CheckedLines, CheckedLines]:
    return (
        check_csv_lines(
            repartition_if_small(load(spark, data_dir, "weather_csv_lines")),
            WEATHER_SCHEMA,
        ),
        check_json_lines(
            repartition_if_small(load(spark, data_dir, "weather_json_lines")),
            WEATHER_SCHEMA,
        ),
    )
