"""Bounded edit distance as a Spark SQL expression.

Implements the banded variant of Myers's bit-vector algorithm from Hyyrö, "A Bit-Vector Algorithm
for Computing Levenshtein and Damerau Edit Distances" (2003). Each column of the distance matrix is
encoded as two bit masks (positive and negative vertical deltas) and advanced with one addition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let

# The band and its carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points.

    Returns ``max_edits + 1`` if the distance exceeds ``max_edits`` or either input is null.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The bound must be from 0 to {MAX_EDITS}")
    pair = F.when(F.length(left) >= F.length(right), F.array(left, right)).otherwise(
        F.array(right, left)
    )
    # Stripping a common prefix or suffix preserves the distance, as does reversing both strings.
    stripped = let(
        let(pair, _strip_common_prefix_and_reverse), _strip_common_prefix_and_reverse
    )
    char_arrays = F.transform(
        stripped, lambda text: F.array_remove(F.split(text, ""), "")
    )
    distance = let(
        char_arrays,
        lambda arrays: _banded_edit_distance(arrays[0], arrays[1], max_edits),
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, distance
    ).otherwise(max_edits + 1)


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    longer, shorter = pair[0], pair[1]

    def extend_prefix(length: Column, step: Column) -> Column:
        next_chunk = F.substring(shorter, length + 1, step)
        is_equal = (next_chunk != "") & (
            next_chunk == F.substring(longer, length + 1, step)
        )
        return F.when(is_equal, length + step).otherwise(length)

    steps = F.lit([2**bit for bit in range(29, -1, -1)])
    prefix_len = F.aggregate(
        F.filter(steps, lambda n: n <= F.octet_length(shorter)), F.lit(0), extend_prefix
    )
    return let(
        prefix_len,
        lambda n: F.transform(pair, lambda text: F.reverse(F.substr(text, n + 1))),
    )


def _banded_edit_distance(longer: Column, shorter: Column, max_edits: int) -> Column:
    """Compute the distance along the diagonal that ends in the bottom-right cell of the matrix.

    Bit t of column j corresponds to row ``j - max_edits + t``.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = F.size(longer) - F.size(shorter)

    def build_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        masks = vertical_pos.cast("bigint").alias("rises"), vertical_neg.cast(
            "bigint"
        ).alias("falls")
        return F.struct(*masks, distance.alias("distance"))

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance_column(state: Column, col_index: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        band_chars = [
            F.get(longer, col_index + (bit - max_edits))
            for bit in range(2 * max_edits + 1)
        ]
        match_mask = sum(
            F.when(char == shorter[col_index], 2**bit).otherwise(0)
            for bit, char in enumerate(band_chars)
        )
        carry_mask = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )

        def compute_next_state(diagonal_zero: Column) -> Column:
            """Build the next state from the mask of cells equal to their upper-left neighbour."""
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            shifted_diagonal = F.shiftright(diagonal_zero, 1)
            return build_state(
                diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    bitwise_nor(shifted_diagonal, horizontal_pos)
                ),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                state["distance"]
                + 1
                - F.getbit(diagonal_zero, length_diff + max_edits),
            )

        next_state = let(
            carry_mask.bitwiseOR(match_mask)
            .bitwiseOR(vertical_neg)
            .bitwiseAND(band_mask),
            compute_next_state,
        )
        return F.when(state["distance"] > max_edits, state).otherwise(next_state)

    col_indices = F.transform(shorter, lambda _, col_index: col_index)
    initial_state = build_state(
        F.lit(band_mask >> max_edits << max_edits), F.lit(0), length_diff
    )
    return F.aggregate(col_indices, initial_state, advance_column)["distance"]
