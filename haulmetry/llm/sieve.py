"""A bounded-size bitmap filter that drops most non-matching hashes before a join, using only Spark built-ins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bit_or,
    call_function,
    col,
    collect_list,
    getbit,
    lit,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
)

MAX_BYTES = 8 << 20

_CELL_BYTES = 8


def build_bitmap_filter(
    df: DataFrame, column: str, max_bytes: int = MAX_BYTES
) -> Callable[[Column], Column]:
    """Build an approximate membership predicate, with no false negatives, for the hashes in ``column``.

    The bitmap has one 64-bit cell per row, for a false positive rate of about 1/64 that rises once ``max_bytes`` is
    reached. It is a literal in the query plan, so unlike a join it can filter array elements without an explode.
    """
    n_cells = max(min(df.count(), max_bytes // _CELL_BYTES), 1)

    def cell_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(n_cells)).cast("int")

    def bit_index(value: Column) -> Column:
        return value.bitwiseAND(63).cast("int")

    masks = df.select(
        cell_index(col(column)),
        call_function("shiftleft", lit(1).cast("long"), bit_index(col(column))),
    )
    empty_cells = df.sparkSession.range(n_cells).withColumn("bits", lit(0).cast("long"))
    cells = (
        empty_cells.union(masks)
        .groupBy("id")
        .agg(bit_or("bits").cast("string").alias("bits"))
    )
    serialized = cells.agg(
        array_join(sort_array(collect_list(struct("id", "bits")))["bits"], ",")
    ).first()[0]
    bitmap = split(lit(serialized), ",").cast("array<long>")
    return lambda value: getbit(bitmap[cell_index(value)], bit_index(value)) == 1
