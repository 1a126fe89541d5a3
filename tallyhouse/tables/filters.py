"""Single-column filters that support partition pruning."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    DEFAULT_ZONE,
    EPOCH,
    instant,
    since_epoch,
    to_local,
    wall_clock,
)


def within(value: Column, lower: Any, upper: Any, to_literal=F.lit) -> Column:
    """Build an inclusive range predicate. A bound of None leaves that side unbounded."""
    condition = F.lit(True)
    if lower is not None:
        condition &= value >= to_literal(lower)
    if upper is not None:
        condition &= value <= to_literal(upper)
    return condition


@dataclass(frozen=True, kw_only=True)
class Bounds:
    """An inclusive range filter with optional ``lower`` and ``upper`` bounds.

    An ``exact`` value overrides the bounds. Datetimes must be timezone-aware and are compared as
    instants.
    """

    exact: Any = None
    lower: Any = None
    upper: Any = None

    @property
    def is_empty(self) -> bool:
        """Whether the filter has no constraints and therefore matches every row."""
        return self._ends == (None, None)

    @property
    def span(self) -> tuple[Any, Any]:
        """The minimum and maximum stored values that can match; None means unbounded."""
        return self._ends

    def condition(self, column: Column) -> Column:
        """Build the filter predicate for ``column``."""
        return within(column, *self._ends, _literal)

    def shifted(self, offset: timedelta) -> "Bounds":
        """Return the time range shifted forward by ``offset``, measured in elapsed time."""
        lower, upper = (
            bound and EPOCH + since_epoch(bound) + offset for bound in self.span
        )
        return Bounds(lower=lower, upper=upper)

    @property
    def _ends(self) -> tuple[Any, Any]:
        return (
            (self.lower, self.upper) if self.exact is None else (self.exact, self.exact)
        )


@dataclass(frozen=True, kw_only=True)
class WallClockBounds(Bounds):
    """A filter for timestamps whose local time in ``zone`` falls within naive datetime bounds.

    A bound may be a nonexistent or ambiguous local time, such as during a DST transition.
    """

    zone: str = DEFAULT_ZONE

    @property
    def span(self) -> tuple[Any, Any]:
        lower, upper = self._ends
        return lower and min(self._readings(lower)), upper and max(
            self._readings(upper)
        )

    def condition(self, column: Column) -> Column:
        in_local_range = within(to_local(column, self.zone), *self._ends, wall_clock)
        return within(column, *self.span, instant) & in_local_range

    def _readings(self, local_time: datetime) -> list[datetime]:
        """Resolve a local time to instants using the UTC offsets before and after a transition."""
        zone = ZoneInfo(self.zone)
        return [
            EPOCH + since_epoch(local_time.replace(tzinfo=zone, fold=fold))
            for fold in (0, 1)
        ]


@dataclass(frozen=True)
class Missing:
    """A filter that matches null values."""

    is_empty = False

    def condition(self, column: Column) -> Column:
        return column.isNull()


Filter = Bounds | Missing


def _literal(value: Any) -> Column:
    return instant(value) if isinstance(value, datetime) else F.lit(value)
