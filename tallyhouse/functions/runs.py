"""Expressions for run-length encoded sorted lists, stored as ``array<struct<value, copies>>``.

Each value takes one element however often it repeats, which keeps arrays small for hot keys.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def collect_runs(value: Column, value_type: DataType, run_length: Column) -> Column:
    """Aggregate rows with a non-null ``run_length`` into sorted runs, with null values first."""

    def collect_sorted(*columns: Column) -> Column:
        run = F.struct(*columns, run_length.alias("copies"))
        return F.sort_array(F.collect_list(F.when(run_length.isNotNull(), run)))

    if not isinstance(value_type, StructType):
        return collect_sorted(value.alias("value"))

    # Spark sorts flat structs much faster than nested ones, so flatten, sort and then rebuild.
    fields_by_alias = {
        f"part_{index}": name for index, name in enumerate(value_type.names)
    }

    def unflatten_run(flat_run: Column) -> Column:
        fields = (
            flat_run[alias].alias(name) for alias, name in fields_by_alias.items()
        )
        record = F.when(flat_run["present"], F.struct(*fields))
        return F.struct(record.alias("value"), flat_run["copies"].alias("copies"))

    fields = (value[name].alias(alias) for alias, name in fields_by_alias.items())
    return F.transform(
        collect_sorted(value.isNotNull().alias("present"), *fields), unflatten_run
    )


def expand_runs(runs: Column | str) -> Column:
    """Decode runs into the full array, including duplicates."""
    return F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run["value"], run["copies"].cast("int"))
        )
    )


def join_runs(
    runs: Column | str, formatter: Callable[[Column], Column], separator: str
) -> Column:
    """Format runs as a delimited string without materializing the decoded array."""

    def format_run(run: Column) -> Column:
        item = formatter(run["value"])
        extra_copies = (run["copies"] - 1).cast("int")
        repeated = F.concat(
            item, F.repeat(F.concat(F.lit(separator), item), extra_copies)
        )
        return F.when(extra_copies == 0, item).otherwise(repeated)

    return F.array_join(F.transform(runs, format_run), separator)
