"""Integer sums and means that are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough to sum 10^19 arbitrary 64-bit integers without overflow.
EXACT_SUM_TYPE = "decimal(38,0)"


def exact_sum(value: Column) -> Column:
    """Sum a group's non-null integers as a decimal, returning 0 if there are none."""
    return F.coalesce(F.sum(value.cast(EXACT_SUM_TYPE)), F.lit(0).cast(EXACT_SUM_TYPE))


def safe_mean(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count``, returning 0.0 if the count is 0."""
    return F.coalesce(F.try_divide(total.cast("double"), count), F.lit(0.0))


def exact_mean(value: Column) -> Column:
    """Average a group's non-null integers, returning 0.0 if there are none."""
    return safe_mean(exact_sum(value), F.count(value))


def to_long_checked(total: Column) -> Column:
    """Cast a non-null decimal to a long. Overflow fails the job even with ANSI mode disabled."""
    overflow_message = F.concat(
        F.lit("Total does not fit in 64 bits: "), total.cast("string")
    )
    return F.coalesce(total.try_cast("long"), F.raise_error(overflow_message))
