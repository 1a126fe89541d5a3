"""Order-independent document fingerprints that support incremental updates.

Each paragraph is hashed to a wide vector, and a fingerprint is the element-wise sum of those
vectors modulo a power of two (see Bellare and Micciancio, "A New Paradigm for Collision-Free
Hashing", 1997). Addition is commutative and invertible, so paragraphs can be inserted or deleted in
any order without rereading the document, and document fingerprints sum to the corpus fingerprint.

A paragraph is a non-empty line. Its vector encodes its SHA-512 digest as small zero-centred
integers, one per lane, so the angle between two fingerprints also estimates paragraph overlap.
Fingerprints resist accidental collisions, but not adversarial ones. Implemented in pure Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let

NUM_LANES = 128
MODULUS = 2**16
DIGITS_PER_WORD = 8


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text as an array of ``NUM_LANES`` sums.

    Null and empty texts produce all zeros. Duplicate paragraphs count once per occurrence.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")

    def sum_paragraph_vectors(paragraphs: Column) -> Column:
        digit_sums = F.aggregate(
            paragraphs,
            F.array_repeat(F.lit(0).cast("bigint"), NUM_LANES),
            lambda acc, paragraph: F.zip_with(
                acc, _digest_digits(paragraph), lambda a, b: a + b
            ),
        )
        # Centre on zero by mapping each hex digit d to the odd number 2d - 15.
        return F.transform(
            digit_sums,
            lambda total: _apply_modulus(2 * total - 15 * F.size(paragraphs)),
        )

    return let(paragraphs, sum_paragraph_vectors)


def add_fingerprints(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, without a shuffle.

    Texts can be any length, and null or empty texts produce all zeros. IDs are ignored, so
    duplicate rows get identical fingerprints. An existing ``fingerprint`` column is overwritten and
    all other columns are preserved. Empty input produces empty output.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))


def insert_paragraphs(fingerprint_col: Column, text: Column) -> Column:
    """Update a fingerprint to reflect inserting the paragraphs of ``text`` at any position."""
    return F.zip_with(
        fingerprint_col,
        fingerprint(text),
        lambda lane, delta: _apply_modulus(lane + delta),
    )


def delete_paragraphs(fingerprint_col: Column, text: Column) -> Column:
    """Update a fingerprint to reflect deleting the paragraphs of ``text``."""
    return F.zip_with(
        fingerprint_col,
        fingerprint(text),
        lambda lane, delta: _apply_modulus(lane - delta),
    )


def sum_fingerprints(fingerprint_col: Column) -> Column:
    """Aggregate a group's fingerprints into one, using map-side partial aggregation."""
    return F.array(
        *(
            _apply_modulus(F.zeroifnull(F.sum(fingerprint_col[i])))
            for i in range(NUM_LANES)
        )
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is in [0, 1], with an error of about 0.09. Identical fingerprints score exactly 1.
    A text with no paragraphs scores 0 against any text that has paragraphs.
    """

    def to_signed(lane: Column) -> Column:
        return ((lane + MODULUS // 2) % MODULUS - MODULUS // 2).cast("double")

    def dot(u: Column, v: Column) -> Column:
        products = F.zip_with(u, v, lambda a, b: to_signed(a) * to_signed(b))
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(fingerprint_col: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with four digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint_col, lambda lane: F.lpad(F.hex(lane), 4, "0")), ""
        )
    )


def from_hex(text: Column) -> Column:
    """Decode a fingerprint from a hex string produced by ``to_hex``."""
    return _numbers(text, 4, NUM_LANES).cast("array<int>")


def _digest_digits(paragraph: Column) -> Column:
    """Return the hex digits of a paragraph's SHA-512 digest as an array of integers."""

    def split_nibbles(word: Column) -> Column:
        shifts = reversed(range(0, 4 * DIGITS_PER_WORD, 4))
        return F.array(*(F.shiftright(word, shift).bitwiseAND(15) for shift in shifts))

    words = _numbers(
        F.sha2(paragraph, 512), DIGITS_PER_WORD, NUM_LANES // DIGITS_PER_WORD
    )
    return F.flatten(F.transform(words, split_nibbles))


def _numbers(text: Column, width: int, count: int) -> Column:
    """Parse a hex string into ``count`` integers of ``width`` digits each."""
    starts = F.sequence(F.lit(1), F.lit(width * count), F.lit(width))

    def parse(data: Column, start: Column) -> Column:
        return F.conv(F.substring(data, start, width).cast("string"), 16, 10).cast(
            "bigint"
        )

    # Cast to binary because slicing a string requires scanning it from the start.
    return let(
        text.cast("binary"),
        lambda data: F.transform(starts, lambda pos: parse(data, pos)),
    )


def _apply_modulus(value: Column) -> Column:
    return F.pmod(value, F.lit(MODULUS)).cast("int")
