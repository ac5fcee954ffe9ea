"""Column expressions for array and text processing. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    call_function,
    flatten,
    get,
    lit,
    sequence,
    shiftright,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

# Body of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` and its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value`` by binary search. Returns 0 for a null value."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(F.length(F.bin(size(sorted_array))) - 1, lit(0)), lit(0), advance
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text on the regex character class ``separators``, dropping empty tokens."""
    return array_remove(split(text, f"[{separators}]+"), "")


def ngram_hashes_with_positions(words: Column, length: int) -> Column:
    """Pack each n-gram of ``length`` words into a long, with its hash in the high bits and position in the low bits.

    This preserves each n-gram's position when sorting the values or taking their minimum.
    """

    def pack_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            words[start], *(words[start + offset] for offset in range(1, length))
        )
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    return transform(indexes(size(words) - (length - 1)), pack_ngram)


def hash_part(placed: Column) -> Column:
    """Extract the hash from an element of ``ngram_hashes_with_positions``."""
    return shiftright(placed, _POSITION_BITS)


def position_part(placed: Column) -> Column:
    """Extract the position from an element of ``ngram_hashes_with_positions``."""
    return placed.bitwiseAND(_POSITION_MASK).cast("int")


def count_covered(
    spans: Column, start: Callable[[Column], Column], length: Callable[[Column], Column]
) -> Column:
    """Count the distinct positions covered by ``spans``."""
    positions = transform(
        spans, lambda span: sequence(start(span), start(span) + length(span) - 1)
    )
    return size(array_distinct(flatten(positions))).cast("long")
