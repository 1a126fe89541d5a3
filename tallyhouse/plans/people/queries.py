"""Named queries on people, with time bounds around the two 2024 DST transitions in Paris."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_timestamp
from tallyhouse.functions.times import epoch_hour_to_timestamp, instant
from tallyhouse.operators.unions import union_with_label
from tallyhouse.plans.datasets import JobWorkspace, split_by_half_year, load
from tallyhouse.plans.people import entry_counts, reports, storage
from tallyhouse.sources.memory import from_rows
from tallyhouse.tables.catalog import Table, open_table
from tallyhouse.tables.copies import move_tables
from tallyhouse.tables.errors import PartitionFilterRequiredError
from tallyhouse.tables.filters import Bounds, Missing
from tallyhouse.tables.layout import PARTITION_TIME, ZONE_TIME, Layout
from tallyhouse.tables.reads import read_by_ingestion_time, read_table
from tallyhouse.tables.retention import archive_partitions
from tallyhouse.tables.rewrites import compact
from tallyhouse.tables.statements import run_filtered_query

PERSON_COLUMNS = ("name", "age", "dob")
LONG_NAMES_SQL = (
    "SELECT pt, name, age, dob FROM people WHERE age >= :age AND name RLIKE '[a-z]{7}'"
)
_parse_datetime = datetime.fromisoformat


def people_ingestion_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people partitioned by ingestion hour, logging invalid birth dates to an error table."""
    workspace = JobWorkspace(spark, data_dir)
    table = storage.create_people_table(
        spark, workspace.table("people"), storage.BY_INGESTION_HOUR
    )
    storage.ingest_people(table, workspace.rows("people_inserts"))
    return table.scan().select(PARTITION_TIME, *PERSON_COLUMNS, ZONE_TIME)


def people_column_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people partitioned by the hour of ``entered_at``, regardless of arrival time."""
    return _scan_with_entered_hour(
        _build_hourly_table(JobWorkspace(spark, data_dir), "entered_at")
    )


def people_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert two batches, including late-arriving rows, and archive old partitions after each."""
    workspace = JobWorkspace(spark, data_dir)
    live = storage.create_hourly_people_table(
        spark, workspace.table("people"), "entered_at"
    )
    is_early = F.col("received_at") < instant(_parse_datetime("2024-10-26 12:00Z"))
    for batch_filter, cutoff in (
        (is_early, "2024-10-26 10:00Z"),
        (~is_early, "2024-10-27 00:00Z"),
    ):
        storage.insert_people(
            live, workspace.rows("people_inserts").filter(batch_filter)
        )
        archive = archive_partitions(
            live, workspace.table("people_archive"), _parse_datetime(cutoff)
        )
    dfs = {
        "live": _scan_with_entered_hour(live),
        "archive": _scan_with_entered_hour(archive),
    }
    return union_with_label(dfs, "stored_in")


def people_age_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load people into ten-year age partitions, plus partitions for null and out-of-range ages."""
    table = _build_people_table(JobWorkspace(spark, data_dir), storage.BY_AGE_RANGE)
    return table.scan().select("age_partition", *PERSON_COLUMNS)


def people_clustered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert people in half-year batches into a table clustered by age and birth date."""
    workspace = JobWorkspace(spark, data_dir)
    table = storage.create_people_table(
        spark, workspace.table("people"), storage.CLUSTERED
    )
    for batch in split_by_half_year(workspace.rows("people_inserts"), "received_at"):
        storage.insert_people(table, batch)
    return table.rows()


def people_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table to restore clustering after each half-year batch wrote separate files."""
    workspace = JobWorkspace(spark, data_dir)
    table = storage.create_people_table(
        spark, workspace.table("people"), storage.CLUSTERED
    )
    for batch in split_by_half_year(workspace.rows("people_inserts"), "received_at"):
        storage.insert_people(table, batch)
    compact(table)
    return table.rows()


def people_insert_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert two half-year batches with explicit column lists, omitting ``dob`` from the second."""
    workspace = JobWorkspace(spark, data_dir)
    table = storage.create_people_table(spark, workspace.table("people"))
    first_half, second_half = split_by_half_year(
        workspace.rows("people_inserts"), "received_at"
    )
    storage.insert_people(table, first_half, ["dob", "name", "age"])
    storage.insert_people(table, second_half, ["age", "name"])
    return table.rows()


def people_hour_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one day's hourly partitions with deduplicated rows, leaving other days unchanged."""
    workspace = JobWorkspace(spark, data_dir)
    table = _build_people_table(workspace)
    storage.reload_day(table, workspace.rows("people_inserts"), date(2024, 10, 26))
    return table.scan().select(PARTITION_TIME, *PERSON_COLUMNS)


def table_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the hourly table, preserving its partitions and partition filter requirement."""
    workspace = JobWorkspace(spark, data_dir)
    move_tables(
        spark, _build_people_table(workspace).name, workspace.table("people_moved")
    ).raise_on_failure()
    return (
        open_table(spark, workspace.table("people_moved"))
        .scan()
        .select(PARTITION_TIME, *PERSON_COLUMNS)
    )


def people_current_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the people ingested in the last hour before DST starts."""
    people = reports.read_current_hour(
        _build_people_table(JobWorkspace(spark, data_dir)),
        _parse_datetime("2024-03-31 00:20Z"),
    )
    return people.select(PARTITION_TIME, *PERSON_COLUMNS)


def partition_time_filter_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly table with each partition time filter mode."""
    table = _build_people_table(JobWorkspace(spark, data_dir))
    modes = _build_bounds_by_mode(
        exact=_parse_datetime("2024-10-27 01:00Z"),
        lower=_parse_datetime("2024-03-31 01:00Z"),
        upper=_parse_datetime("2024-10-26 09:00Z"),
    )
    dfs = {
        name: read_by_ingestion_time(table, bounds) for name, bounds in modes.items()
    }
    return union_with_label(dfs, "filter_name").select(
        "filter_name", PARTITION_TIME, *PERSON_COLUMNS
    )


def zone_time_filter_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly table with a partition filter plus each filter mode on shifted zone time."""
    table = _build_people_table(JobWorkspace(spark, data_dir))
    partition_filter = Bounds(lower=_parse_datetime("2024-03-31 00:00Z"))
    modes = _build_bounds_by_mode(
        exact=_parse_datetime("2024-10-27 02:00+01:00"),
        lower=_parse_datetime("2024-03-31 12:00+02:00"),
        upper=_parse_datetime("2024-10-27 02:00+02:00"),
    )
    dfs = {
        name: read_by_ingestion_time(table, partition_filter, bounds)
        for name, bounds in modes.items()
    }
    return union_with_label(dfs, "filter_name").select(
        "filter_name", PARTITION_TIME, *PERSON_COLUMNS
    )


def people_filtered_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL on the hourly table with partition and zone filters, writing to a clustered table."""
    workspace = JobWorkspace(spark, data_dir)
    return run_filtered_query(
        _build_people_table(workspace),
        LONG_NAMES_SQL,
        {"age": 30},
        partition_filter=Bounds(lower=_parse_datetime("2024-03-31 00:00Z")),
        zone_filter=Bounds(
            lower=_parse_datetime("2024-03-31 01:00+01:00"),
            upper=_parse_datetime("2024-10-27 02:00+01:00"),
        ),
        destination=workspace.table("long_names"),
        cluster_by=storage.CLUSTER_COLUMNS,
    )


def zone_wall_clock_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by Paris wall-clock time, from the spring DST gap to the autumn DST overlap."""
    table = _build_people_table(JobWorkspace(spark, data_dir))
    people = reports.read_local_hours(
        table, _parse_datetime("2024-03-31 02:00"), _parse_datetime("2024-10-27 02:00")
    )
    return people.select(PARTITION_TIME, "local_hour", *PERSON_COLUMNS)


def guarded_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reads meet the partition filter requirement, with counts for those allowed."""
    table = _build_people_table(JobWorkspace(spark, data_dir))
    time_bounds = Bounds(lower=_parse_datetime("2024-10-26 09:00Z"))
    age_bounds = Bounds(lower=30)
    filter_cases = {
        "no_filter": None,
        "empty_filter": {PARTITION_TIME: Bounds()},
        "age_only": {"age": age_bounds},
        "zone_only": {ZONE_TIME: time_bounds},
        "lower_bound": {PARTITION_TIME: time_bounds},
        "lower_bound_and_age": {PARTITION_TIME: time_bounds, "age": age_bounds},
    }
    results = {}
    for name, filters in filter_cases.items():
        try:
            df = read_table(table, filters)
            results[name] = df.agg(
                F.lit(True).alias("allowed"), F.count("*").alias("n_rows")
            )
        except PartitionFilterRequiredError:
            results[name] = from_rows(
                spark, [(False, None)], "allowed boolean, n_rows bigint"
            )
    return union_with_label(results, "request")


def people_partitioned_clustered_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a partitioned and clustered table by ingestion hour and age ranges."""
    table = _build_people_table(
        JobWorkspace(spark, data_dir), storage.BY_INGESTION_HOUR_CLUSTERED
    )
    time_bounds = Bounds(
        lower=_parse_datetime("2024-10-26 08:00Z"),
        upper=_parse_datetime("2024-10-26 20:00Z"),
    )
    people = read_table(
        table, {PARTITION_TIME: time_bounds, "age": Bounds(lower=30, upper=50)}
    )
    return people.select(PARTITION_TIME, *PERSON_COLUMNS)


def people_age_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read four age groups from the range-partitioned table, using partition pruning."""
    table = _build_people_table(JobWorkspace(spark, data_dir), storage.BY_AGE_RANGE)
    age_filters = {
        "middle": Bounds(lower=35, upper=50),
        "high": Bounds(lower=95, upper=150),
        "low": Bounds(lower=-5, upper=9),
        "unknown": Missing(),
    }
    dfs = {
        name: read_table(table, {"age": age_filter})
        for name, age_filter in age_filters.items()
    }
    return union_with_label(dfs, "filter_name").select("filter_name", *PERSON_COLUMNS)


def people_local_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise people received per Paris calendar day, from a table partitioned by UTC hour."""
    return reports.report_local_days(
        _build_hourly_table(JobWorkspace(spark, data_dir), "received_at")
    )


def client_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``client_time`` string into a timestamp."""
    people = load(spark, data_dir, "people_inserts")
    return people.select(
        "client_time", parse_timestamp(F.col("client_time")).alias("parsed_at")
    )


def local_hour_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hour bounds of each ingestion timestamp in UTC and Paris time."""
    return reports.compute_hour_bounds(
        load(spark, data_dir, "people_inserts"), "received_at"
    )


def birth_date_from_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate birth dates from ages."""
    return reports.estimate_birth_dates(load(spark, data_dir, "people_inserts"))


def stream_people_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream people into a table partitioned by ingestion hour."""
    workspace = JobWorkspace(spark, data_dir)
    table = storage.create_people_table(
        spark, workspace.table("people"), storage.BY_INGESTION_HOUR_AND_BATCH
    )
    people = workspace.row_stream("people_inserts")
    storage.start_hourly_load(
        people, table, workspace.until_exhausted
    ).awaitTermination()
    return table.scan().select(PARTITION_TIME, *PERSON_COLUMNS, ZONE_TIME)


def stream_people_entry_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of all rows and late-arriving rows per entry hour."""
    workspace = JobWorkspace(spark, data_dir)
    sink = entry_counts.get_or_create_entry_counts_table(
        spark, workspace.table("entry_counts")
    )
    people = workspace.row_stream("people_inserts")
    entry_counts.start_entry_counts_stream(
        people, sink, workspace.until_exhausted
    ).awaitTermination()
    return spark.table(sink.name)


def _build_people_table(
    workspace: JobWorkspace, layout: Layout = storage.BY_INGESTION_HOUR
) -> Table:
    table = storage.create_people_table(
        workspace.spark, workspace.table("people"), layout
    )
    storage.insert_people(table, workspace.rows("people_inserts"))
    return table


def _build_hourly_table(workspace: JobWorkspace, time_column: str) -> Table:
    table = storage.create_hourly_people_table(
        workspace.spark, workspace.table("people"), time_column
    )
    storage.insert_people(table, workspace.rows("people_inserts"))
    return table


def _scan_with_entered_hour(table: Table) -> DataFrame:
    entered_hour = epoch_hour_to_timestamp(
        F.col(table.layout.partitioning.partition_field.name)
    )
    return table.scan().select(
        entered_hour.alias("entered_hour"), "entered_at", *PERSON_COLUMNS
    )


def _build_bounds_by_mode(
    exact: datetime, lower: datetime, upper: datetime
) -> dict[str, Bounds]:
    return {
        "exact": Bounds(exact=exact),
        "lower": Bounds(lower=lower),
        "upper": Bounds(upper=upper),
        "both": Bounds(lower=lower, upper=upper),
        "exact_and_bounds": Bounds(exact=exact, lower=lower, upper=upper),
    }
