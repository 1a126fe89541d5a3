"""Table partitioning strategies and the sort order of rows within files.

Time partitions are numbered from the epoch. Timestamps in directory names would be written and read
in the session time zone, which merges two distinct hours when daylight saving time ends.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from typing import Any, ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.times import EPOCH, HOUR, epoch_hour, since_epoch
from tallyhouse.tables.filters import Filter, Missing, within

PARTITION_TIME = "pt"
ZONE_TIME = "zone_partitiontime"
LOAD_ID = "load_id"
OUT_OF_RANGE = "out_of_range"
MAX_RANGES = 10_000


@dataclass(frozen=True)
class Partitioning(ABC):
    """A strategy that derives each row's partition value from a single ``column``."""

    column: str
    column_type: ClassVar[type[DataType]]

    @property
    def stored_column(self) -> str:
        """The physical column from which the partition value is derived."""
        return self.column

    @property
    @abstractmethod
    def partition_field(self) -> StructField:
        """The partition column that this strategy adds to the table."""

    @abstractmethod
    def partition_of(self, value: Column) -> Column:
        """Return the partition value for a source value."""

    @abstractmethod
    def partitions_between(self, lower: Any, upper: Any) -> Column:
        """Return a predicate selecting the partitions that may contain values in the range."""

    def partitions_for(self, column_filter: Filter) -> Column:
        """Return a partition pruning predicate for a filter on the source column."""
        if isinstance(column_filter, Missing):
            return self._partition_of_nulls()
        return self.partitions_between(*column_filter.span)

    def partitions_among(self, partitions: Sequence) -> Column:
        """Return a predicate selecting the given partition values, which may include None."""
        predicate = self._partition.isin(list(partitions))
        return predicate | self._partition.isNull() if None in partitions else predicate

    @property
    def _partition(self) -> Column:
        return F.col(self.partition_field.name)

    def _partition_of_nulls(self) -> Column:
        return self._partition.isNull()


@dataclass(frozen=True)
class Periods(Partitioning):
    """One partition per ``width`` time units, identified by the epoch offset of its first unit."""

    width: int = 1

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError(f"{self} must be at least one unit wide")

    def partition_of(self, value: Column) -> Column:
        return F.floor(self._unit_of_column(value) / self.width) * self.width

    def partitions_between(self, lower: Any, upper: Any) -> Column:
        def to_partition_value(bound: Any) -> Column:
            return F.lit(self._unit_of_bound(bound) // self.width * self.width)

        return within(self._partition, lower, upper, to_partition_value)

    @abstractmethod
    def _unit_of_column(self, value: Column) -> Column: ...

    @abstractmethod
    def _unit_of_bound(self, bound: Any) -> int: ...


@dataclass(frozen=True)
class Hours(Periods):
    """One partition per UTC hour of a timestamp column, or per ``width`` hours."""

    column_type = TimestampType
    partition_field = StructField("epoch_hour", LongType())

    def _unit_of_column(self, value: Column) -> Column:
        return epoch_hour(value)

    def _unit_of_bound(self, bound: datetime) -> int:
        return since_epoch(bound) // HOUR


@dataclass(frozen=True)
class IngestionHours(Hours):
    """One partition per UTC hour of ingestion time.

    Reads expose that hour as ``pt``. It is also stored in each row as ``zone_partitiontime``.
    """

    column: str = PARTITION_TIME
    stored_column = ZONE_TIME


@dataclass(frozen=True)
class Days(Periods):
    """One partition per day of a date column, or per ``width`` days."""

    column_type = DateType
    partition_field = StructField("epoch_day", LongType())

    def _unit_of_column(self, value: Column) -> Column:
        return F.unix_date(value)

    def _unit_of_bound(self, bound: date) -> int:
        return (bound - EPOCH.date()).days


@dataclass(frozen=True)
class IntegerRanges(Partitioning):
    """One partition per range of an integer column, identified by its inclusive lower bound.

    Values outside ``[start, end)`` go to ``out_of_range``, and nulls go to ``no_COLUMN``.
    """

    start: int = 0
    end: int = 100
    width: int = 10
    column_type = IntegralType

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= len(self._lower_ends) <= MAX_RANGES:
            raise ValueError(f"{self} must describe from 1 to {MAX_RANGES} ranges")

    @property
    def partition_field(self) -> StructField:
        return StructField(f"{self.column}_partition", StringType())

    def partition_of(self, value: Column) -> Column:
        range_start = value - (value.cast("long") - self.start) % self.width
        return (
            F.when(value.isNull(), self._null_name)
            .when(value.between(self.start, self.end - 1), range_start.cast("string"))
            .otherwise(OUT_OF_RANGE)
        )

    def partitions_between(self, lower: int | None, upper: int | None) -> Column:
        clamped_lower = self.start if lower is None else max(lower, self.start)
        clamped_upper = self.end - 1 if upper is None else min(upper, self.end - 1)
        partition_values = [
            str(range_start)
            for range_start in self._lower_ends
            if max(range_start, clamped_lower)
            <= min(range_start + self.width - 1, clamped_upper)
        ]
        if (clamped_lower, clamped_upper) != (lower, upper):
            partition_values.append(OUT_OF_RANGE)
        return self._partition.isin(partition_values)

    def _partition_of_nulls(self) -> Column:
        return self._partition == self._null_name

    @property
    def _null_name(self) -> str:
        return f"no_{self.column}"

    @property
    def _lower_ends(self) -> range:
        return range(self.start, self.end, self.width)


@dataclass(frozen=True)
class Buckets(Partitioning):
    """Hash partitioning of a string column into ``count`` buckets, for point lookups."""

    count: int = 16
    column_type = StringType
    partition_field = StructField("bucket", LongType())

    def __post_init__(self) -> None:
        if not 1 <= self.count <= MAX_RANGES:
            raise ValueError(f"{self} must have from 1 to {MAX_RANGES} buckets")

    def partition_of(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.count))

    def partitions_between(self, lower: str | None, upper: str | None) -> Column:
        is_equality = lower is not None and lower == upper
        return (
            self._partition == self.partition_of(F.lit(lower))
            if is_equality
            else F.lit(True)
        )

    def _partition_of_nulls(self) -> Column:
        return self._partition == self.partition_of(F.lit(None).cast("string"))


PARTITIONINGS = {
    cls.__name__: cls for cls in (Hours, IngestionHours, Days, IntegerRanges, Buckets)
}


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. It affects how rows are stored, never the table's contents.

    ``cluster_by`` sorts every write by those columns to enable data skipping on reads.
    ``require_filter`` makes ``read_table`` reject reads that would scan every partition.
    ``by_load`` partitions by load ID, so that a load can be rerun idempotently.
    """

    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = field(default=(), kw_only=True)
    require_filter: bool = field(default=False, kw_only=True)
    by_load: bool = field(default=False, kw_only=True)

    def __post_init__(self) -> None:
        object.__setattr__(self, "cluster_by", tuple(self.cluster_by))
        if self.require_filter and not self.partitioning:
            raise ValueError("Only a partitioned table can require a partition filter")

    @property
    def stamps_ingestion_time(self) -> bool:
        return isinstance(self.partitioning, IngestionHours)

    @property
    def partition_fields(self) -> list[StructField]:
        """The partition columns, outermost first."""
        derived = [self.partitioning.partition_field] if self.partitioning else []
        return derived + ([StructField(LOAD_ID, StringType())] if self.by_load else [])

    @property
    def added_fields(self) -> list[StructField]:
        """The columns that the layout appends to the declared schema."""
        fields = (
            [StructField(ZONE_TIME, TimestampType())]
            if self.stamps_ingestion_time
            else []
        )
        return fields + self.partition_fields

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if the declared schema is incompatible with this layout."""
        required = list(self.cluster_by)
        reserved = [added_field.name for added_field in self.added_fields]
        if self.partitioning:
            (reserved if self.stamps_ingestion_time else required).append(
                self.partitioning.column
            )
        if missing := [name for name in required if name not in schema.names]:
            raise ValueError(
                f"The layout uses columns that the schema lacks: {missing}"
            )
        if conflicts := [name for name in reserved if name in schema.names]:
            raise ValueError(
                f"The layout adds columns that the schema already has: {conflicts}"
            )
        if self.partitioning and not self.stamps_ingestion_time:
            data_type = schema[self.partitioning.column].dataType
            if not isinstance(data_type, self.partitioning.column_type):
                raise ValueError(
                    f"{self.partitioning} cannot divide a {data_type.simpleString()}"
                )

    def to_json(self) -> str:
        """Serialize the layout to JSON for storage in a table property."""
        layout_spec = asdict(self)
        if self.partitioning:
            layout_spec["partitioning"]["kind"] = type(self.partitioning).__name__
        return json.dumps(layout_spec)

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        """Deserialize a layout from the output of ``to_json``."""
        layout_spec = json.loads(text)
        if spec := layout_spec.get("partitioning"):
            layout_spec["partitioning"] = PARTITIONINGS[spec.pop("kind")](**spec)
        return cls(**layout_spec)


DEFAULT_LAYOUT = Layout()
BY_LOAD = Layout(by_load=True)
