"""User-defined aggregates with map-side partial aggregation.

A grouped pandas UDF would send all rows of a key to one task. Here each task aggregates its own
rows into one state per key, and only the partial states are shuffled and merged.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice, repeat
from operator import itemgetter
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import as_struct
from tallyhouse.sources.memory import from_rows

State = TypeVar("State")

# A task flushes its partial states once it holds more than this many keys.
MAX_STATES_IN_MEMORY = 100_000
ROWS_PER_BATCH = 10_000
# Global aggregates merge per-task states into this many groups before the final merge.
NUM_MERGE_GROUPS = 256
UNSUPPORTED_KEY_TYPES = (FloatType, DoubleType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Aggregate(Generic[State]):
    """A user-defined aggregate. Its result must not depend on the order of adds and merges.

    ``add`` takes a state and a row's values. ``finish`` returns a tuple matching ``schema``.
    """

    create: Callable[[], State]
    add: Callable[..., State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], tuple]
    schema: StructType | str


def combine_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Aggregate ``columns`` per key. Null is treated as a regular key."""
    for key in keys:
        if isinstance(df.schema[key].dataType, UNSUPPORTED_KEY_TYPES):
            raise TypeError(
                f"{key} is a floating-point or nested column and cannot be a key"
            )
    return _merge_states(
        _partial_aggregate(df, keys, columns, aggregate), keys, aggregate, finish=True
    )


def combine_globally(
    df: DataFrame, columns: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Aggregate ``columns`` over all rows. Returns exactly one row, even for empty input."""
    states_df = _partial_aggregate(df, [], columns, aggregate)
    grouped = states_df.withColumn("_group", F.spark_partition_id() % NUM_MERGE_GROUPS)
    merged = _merge_states(grouped, ["_group"], aggregate, finish=False).drop("_group")
    initial_state_df = from_rows(
        df.sparkSession, [_serialize_state(aggregate.create())], states_df.schema
    )
    return _merge_states(
        merged.unionByName(initial_state_df), [], aggregate, finish=True
    )


def _partial_aggregate(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Aggregate each partition into one or more serialized partial states per key."""
    schema = StructType([df.schema[key] for key in keys]).add("_state", BinaryType())

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, values in zip(
                _iter_tuples(batch, keys), _iter_tuples(batch, columns)
            ):
                state = states[key] if key in states else aggregate.create()
                states[key] = aggregate.add(state, *values)
            if len(states) > MAX_STATES_IN_MEMORY:
                yield from (
                    key + _serialize_state(state) for key, state in states.items()
                )
                states = {}
        yield from (key + _serialize_state(state) for key, state in states.items())

    return _map_batches(
        df.select(*dict.fromkeys([*keys, *columns])), aggregate_partition, schema
    )


def _merge_states(
    states_df: DataFrame, keys: Sequence[str], aggregate: Aggregate, *, finish: bool
) -> DataFrame:
    """Incrementally merge each key's partial states, finalizing the result if ``finish`` is set."""
    output_fields = (
        as_struct(aggregate.schema) if finish else [states_df.schema["_state"]]
    )
    schema = StructType([*(states_df.schema[key] for key in keys), *output_fields])
    to_output = aggregate.finish if finish else _serialize_state

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        keyed_states = chain.from_iterable(
            zip(_iter_tuples(batch, keys), batch["_state"].to_pylist())
            for batch in batches
        )
        for key, group in groupby(keyed_states, itemgetter(0)):
            state = reduce(
                aggregate.merge, (pickle.loads(serialized) for _, serialized in group)
            )
            yield key + tuple(to_output(state))

    if keys:
        return _map_batches(
            states_df.repartition(*keys).sortWithinPartitions(*keys),
            merge_partition,
            schema,
        )
    # Only the final merge of a global aggregate has no keys; it receives one state per merge group.
    return _map_batches(states_df.repartition(1), merge_partition, schema)


def _serialize_state(state: Any) -> tuple[bytes]:
    return (cloudpickle.dumps(state),)


def _iter_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterable[tuple]:
    if not columns:
        return repeat((), batch.num_rows)
    return zip(*(batch[name].to_pylist() for name in columns))


def _map_batches(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply a function that reads a partition's Arrow batches and yields tuples."""
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = partition_func(batches)
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, schema)
