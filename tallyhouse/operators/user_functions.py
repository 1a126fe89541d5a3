"""Row-wise operators for user-defined Python functions.

Rows are sent to Python in Arrow batches, and each function receives plain Python values. Prefer
native column expressions where possible: they are many times faster.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallyhouse.operators.routing import TaggedOutputs
from tallyhouse.schemas import as_struct

OUTPUTS_PER_BATCH = 10_000


@dataclass(slots=True)
class TaggedRow:
    """A row that a table function emits to the output named ``tag`` instead of the main output."""

    tag: str
    values: tuple


def call(
    function: Callable,
    columns: Sequence[str],
    result_type: DataType | str,
    arguments: Mapping[str, Any] | None = None,
) -> Column:
    """Apply ``function(*values, **arguments)`` as a UDF. Struct results are tuples or dicts."""
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)
    arguments = dict(arguments or {})

    def process_batch(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in arrays))
        return pa.array([function(*row, **arguments) for row in rows], arrow_type)

    return F.arrow_udf(process_batch, result_type)(*columns)


def filter_rows(
    df: DataFrame,
    predicate: Callable[..., object],
    columns: Sequence[str],
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the rows for which ``predicate(*values, **arguments)`` is truthy."""

    def evaluate_predicate(*values: Any, **kwargs: Any) -> bool:
        return bool(predicate(*values, **kwargs))

    return df.where(call(evaluate_predicate, columns, BooleanType(), arguments))


def map_rows(
    df: DataFrame,
    function: Callable[..., tuple],
    columns: Sequence[str],
    schema: StructType | str,
    *,
    keep: Sequence[str] = (),
    arguments: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Map each input row to exactly one row of ``schema``, passing through the ``keep`` columns."""
    result = call(function, columns, as_struct(schema), arguments)
    return df.select(*keep, result.alias("_result")).select(*keep, "_result.*")


def flat_map_rows(
    df: DataFrame,
    function: Callable[..., Iterable[tuple | TaggedRow] | None],
    columns: Sequence[str],
    schema: StructType | str,
    *,
    keep: Sequence[str] = (),
    arguments: Mapping[str, Any] | None = None,
    main: str = "main",
    tags: Sequence[str] = (),
) -> TaggedOutputs:
    """Map each input row to zero or more rows of ``schema``, passing through the ``keep`` columns.

    The function returns or yields tuples for the ``main`` output and ``TaggedRow`` objects for the
    other ``tags``. Outputs are consumed lazily, so there is no limit on the number per input row.
    """
    schema = as_struct(schema)
    arrow_type = to_arrow_type(schema)
    arguments = dict(arguments or {})
    all_tags = (main, *tags)
    result_schema = StructType(
        [*(df.schema[name] for name in keep), StructField("tag", StringType()), *schema]
    )

    def iter_outputs(batch: pa.RecordBatch) -> Iterator[tuple[int, str, tuple]]:
        for row_index, row in enumerate(
            zip(*(batch[name].to_pylist() for name in columns))
        ):
            for output in function(*row, **arguments) or ():
                if isinstance(output, tuple):
                    yield row_index, main, output
                elif getattr(output, "tag", None) in all_tags:
                    yield row_index, output.tag, output.values
                else:
                    raise ValueError(
                        f"{output!r} is neither a tuple nor tagged as in {all_tags}"
                    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = iter_outputs(batch)
            while chunk := list(islice(outputs, OUTPUTS_PER_BATCH)):
                row_indices, chunk_tags, values = zip(*chunk)
                passthrough_arrays = [
                    batch[name].take(pa.array(row_indices)) for name in keep
                ]
                output_arrays = [
                    pa.array(chunk_tags),
                    *pa.array(values, arrow_type).flatten(),
                ]
                yield pa.record_batch(
                    passthrough_arrays + output_arrays, names=result_schema.names
                )

    projected = df.select(*dict.fromkeys([*keep, *columns]))
    return TaggedOutputs(
        projected.mapInArrow(process_batches, result_schema), "tag", all_tags
    )
