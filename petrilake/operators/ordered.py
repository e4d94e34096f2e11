"""Running sums and forward fills over ordered groups of any size.

A regular window processes each group in one task, and here one file or year may hold a third of all
rows. To avoid this skew, the sort order is split into *blocks* of bounded size, and rows are
windowed only within their block. Carry-over from preceding blocks is computed on one summary row
per block and joined back on the window's partition key, so the rows are shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    last,
    log2,
    max_by,
    min_by,
    shiftright,
    signum,
    struct,
    when,
)

from petrilake.functions.arithmetic import or_zero

_BLOCK_KEY = "_block_key"
_INTEGER_BLOCK_BITS = 14
_FLOAT_BLOCKS_PER_DOUBLING = 4
_MIN_FLOAT_EXPONENT = -150


def integer_block(value: Column) -> Column:
    """Return the block ID for an integer sort key, with at most 16,384 distinct values per block."""
    return shiftright(value, _INTEGER_BLOCK_BITS)


def float_block(value: Column) -> Column:
    """Return the block ID for a finite 32-bit float sort key.

    Regardless of the distribution, there are at most about 2,200 blocks, each with fewer than
    three million distinct values.
    """
    magnitude = (log2(F.abs(value)) - _MIN_FLOAT_EXPONENT) * _FLOAT_BLOCKS_PER_DOUBLING
    return or_zero((signum(value) * floor(magnitude)).cast("int"))


@dataclass(frozen=True, eq=False)
class Ordering:
    """A sort order within each ``group``: by ``block``, then ``order``. Ties are not allowed."""

    group: tuple[str, ...]
    block: Column | str
    order: Column | str


def descending_ordering(group_keys: tuple[str, ...], sort_col: str) -> Ordering:
    """Build a descending ordering on an integer column that is unique within each group."""
    negated = -col(sort_col)
    return Ordering(group_keys, integer_block(negated), negated)


def _pack_block_key(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Pack the group columns and block ID into a single struct key, which joins null-safely."""
    block = col(ordering.block) if isinstance(ordering.block, str) else ordering.block
    key = struct(struct(*ordering.group).alias("group"), block.alias("block"))
    return df.withColumn(_BLOCK_KEY, key).drop(*ordering.group)


def _unpack_block_key(df: DataFrame, ordering: Ordering) -> DataFrame:
    group_columns = {name: col(_BLOCK_KEY)["group"][name] for name in ordering.group}
    return df.withColumns(group_columns).drop(_BLOCK_KEY)


def _running_row_window(ordering: Ordering) -> WindowSpec:
    window = Window.partitionBy(_BLOCK_KEY).orderBy(ordering.order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_block_window(frame_end: int) -> WindowSpec:
    window = Window.partitionBy(f"{_BLOCK_KEY}.group").orderBy(f"{_BLOCK_KEY}.block")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_sums(df: DataFrame, ordering: Ordering, **measures: Column) -> DataFrame:
    """Add each measure's inclusive running sum, plus its group total as ``<name>_total``."""
    keyed = _pack_block_key(df, ordering)
    block_totals = keyed.groupBy(_BLOCK_KEY).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    preceding_blocks = _running_block_window(-1)
    all_blocks = _running_block_window(Window.unboundedFollowing)
    block_offsets = block_totals.select(
        _BLOCK_KEY,
        struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in measures)
        ).alias("_before"),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in measures),
    )
    local_sums = keyed.withColumns(
        {
            name: F.sum(value).over(_running_row_window(ordering))
            for name, value in measures.items()
        }
    )
    summed = local_sums.join(block_offsets, _BLOCK_KEY).withColumns(
        {name: or_zero(name) + or_zero(f"_before.{name}") for name in measures}
    )
    return _unpack_block_key(summed.drop("_before"), ordering)


def forward_fill(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column, opening: Column
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` up to and including the current row.

    Leading nulls in a group are filled with ``opening``, evaluated on the group's first row.
    """
    # The aggregation needs the same columns as the window, so they share one scan and shuffle.
    keyed = (
        _pack_block_key(df, ordering)
        .repartition(_BLOCK_KEY)
        .withColumn(output_col, value)
    )
    sort_key = (
        col(ordering.order) if isinstance(ordering.order, str) else ordering.order
    )
    block_summaries = keyed.groupBy(_BLOCK_KEY).agg(
        min_by(opening, sort_key).alias("opening"),
        max_by(output_col, when(col(output_col).isNotNull(), sort_key)).alias(
            "closing"
        ),
    )
    carry_over = coalesce(
        last("closing", ignorenulls=True).over(_running_block_window(-1)),
        first("opening").over(_running_block_window(Window.currentRow)),
    )
    block_filled = keyed.withColumn(
        output_col,
        last(output_col, ignorenulls=True).over(_running_row_window(ordering)),
    )
    filled = block_filled.join(
        block_summaries.select(_BLOCK_KEY, carry_over.alias("_carried")), _BLOCK_KEY
    )
    filled = filled.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        "_carried"
    )
    return _unpack_block_key(filled, ordering)
