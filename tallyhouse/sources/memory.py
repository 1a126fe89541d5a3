"""Create DataFrames from in-memory rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from tallyhouse.schemas import as_struct


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a typed DataFrame from tuples, raising if a row does not match the schema.

    Rows are converted via Arrow, so Spark knows their size and scans them without Python workers.
    """
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Arrow validates types and ranges, but would silently truncate floats to integers.
    for name in (
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ):
        if any(isinstance(record[name], float) for record in records):
            raise TypeError(f"{name} is declared as an integer but holds a float")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
