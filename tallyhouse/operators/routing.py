"""Routing rows to multiple outputs."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Tag = str | int


class TaggedOutputs(Mapping[Tag, DataFrame]):
    """Multiple outputs backed by one DataFrame with a tag column.

    Index by tag to get a single output, which may be empty. Use ``rows`` to process all outputs
    in a single pass over the input.
    """

    def __init__(self, rows: DataFrame, tag_column: str, tags: Sequence[Tag]):
        self.rows = rows
        self.tag_column = tag_column
        self._tags = tuple(tags)

    def __getitem__(self, tag: Tag) -> DataFrame:
        return self.together(tag)

    def __iter__(self) -> Iterator[Tag]:
        return iter(self._tags)

    def __len__(self) -> int:
        return len(self._tags)

    def together(self, *tags: Tag) -> DataFrame:
        """Return the union of the given outputs in a single pass over the input."""
        if unknown_tags := set(tags) - set(self._tags):
            raise KeyError(*unknown_tags)
        return self.rows.filter(F.col(self.tag_column).isin(*tags)).drop(
            self.tag_column
        )

    @property
    def set_aside(self) -> DataFrame:
        """The unmatched rows of a split, which belong to none of the outputs."""
        return self.rows.filter(F.col(self.tag_column).isNull()).drop(self.tag_column)


def route(rows: DataFrame, conditions: Mapping[str, Column]) -> TaggedOutputs:
    """Route each row to every output whose condition it matches, so outputs may overlap."""
    tags = F.array(*(F.when(condition, tag) for tag, condition in conditions.items()))
    tagged_df = rows.select(F.explode(tags).alias("tag"), "*").filter(
        F.col("tag").isNotNull()
    )
    return TaggedOutputs(tagged_df, "tag", list(conditions))


def split_by_index(
    rows: DataFrame, index: Column, n_outputs: int, *, strict: bool = False
) -> TaggedOutputs:
    """Split rows into ``n_outputs`` disjoint outputs by a 0-based index expression.

    A row whose index is null or out of range goes to ``set_aside``, or fails the job if ``strict``.
    """
    output_index = F.when(index.between(0, n_outputs - 1), index.cast("int"))
    if strict:
        error_message = F.concat(
            F.lit("No output for row "), F.to_json(F.struct(*rows.columns))
        )
        output_index = output_index.otherwise(F.raise_error(error_message))
    return TaggedOutputs(
        rows.select(output_index.alias("output_index"), "*"),
        "output_index",
        range(n_outputs),
    )


def split_by_category(
    rows: DataFrame, column: str, categories: Sequence, *, strict: bool = False
) -> TaggedOutputs:
    """Split rows by the index of a column's value in ``categories``."""
    index = F.array_position(F.lit(list(categories)), F.col(column)) - 1
    return split_by_index(rows, index, len(categories), strict=strict)
