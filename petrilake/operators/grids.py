"""Dense aggregations that emit a row for every year and grand total, even without input data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    grouping_id,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
)

from petrilake.policy import ReportingWindow

Record = Mapping[str, Column | int | str | None]

_KEYS_PER_CHUNK = 4096


@cache
def in_year(year: int) -> Column:
    return col("report_year") == year


def years(spark: SparkSession, window: ReportingWindow) -> DataFrame:
    """Return one row per ``report_year`` in the reporting window."""
    year_range = spark.range(window.first, window.last + 1, numPartitions=1)
    return year_range.select(col("id").cast("int").alias("report_year"))


def alias_columns(columns: Record) -> list[Column]:
    return [lit(value).alias(name) for name, value in columns.items()]


def to_struct_array(rows: Iterable[Record]) -> Column:
    """Build an array with one struct per record, which ``inline`` can explode into rows."""
    return array(*(struct(*alias_columns(row)) for row in rows))


def computed_once(rows: DataFrame, columns: Record) -> DataFrame:
    """Add columns that are evaluated once per input row.

    Catalyst inlines a regular column's expression into each filter that references it, and defers
    evaluation until after rows are exploded. Neither optimization applies to generator output.
    """
    return rows.select("*", inline(to_struct_array([columns])))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(
    rows: DataFrame, keys: Sequence[Column | str], measures: Record
) -> DataFrame:
    """Group by ``keys`` and sum each measure."""
    return rows.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )


def aggregate_to_rows(
    rows: DataFrame, keys: Sequence[str], aggregates: Iterable[Record]
) -> DataFrame:
    """Return one row per key and record in ``aggregates``, in one pass with partial aggregation."""
    wide_df = rows.groupBy(*keys).agg(to_struct_array(aggregates).alias("_cells"))
    return wide_df.select(*keys, inline_outer("_cells"))


def aggregate_by_year(
    rows: DataFrame,
    keys: Sequence[str],
    window: ReportingWindow,
    agg_fn: Callable[[int], Record],
) -> DataFrame:
    """Return one row per key and year in the window, including years with no data for the key.

    ``agg_fn`` returns a year's aggregates, each scoped with :func:`in_year`; it may also reference
    other years. This needs a single shuffle of one row per key and task, and no calendar join.
    """
    return aggregate_to_rows(
        rows, keys, ({"report_year": year, **agg_fn(year)} for year in window.years)
    )


def aggregate_grouping_sets(
    rows: DataFrame, grouping_sets: Sequence[Sequence[str]], aggregates: Record
) -> DataFrame:
    """Aggregate over grouping sets in one pass, keeping the grand total even for empty input.

    Aggregates may call ``grouping`` to distinguish the sets, and must ignore an all-null seed row.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    if not keys:
        return rows.agg(*alias_columns(aggregates))
    seed = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_occurs")
    )
    seeded = union_by_name(rows.withColumn("_occurs", lit(True)), seed)
    is_grand_total = grouping_id() == 2 ** len(keys) - 1
    totals = seeded.groupingSets(grouping_sets, *keys).agg(
        *alias_columns(aggregates), (F.max("_occurs") | is_grand_total).alias("_occurs")
    )
    return totals.filter("_occurs").drop("_occurs")


def rollup_grouping_sets(keys: Sequence[str]) -> list[list[str]]:
    """Return the ROLLUP grouping sets: every prefix of ``keys``, from longest to empty."""
    return [list(keys[:depth]) for depth in range(len(keys), -1, -1)]


def cube_grouping_sets(keys: Sequence[str]) -> list[list[str]]:
    """Return the CUBE grouping sets: every subset of ``keys``, starting with the full set."""
    subsets: list[list[str]] = [[]]
    for key in keys:
        subsets = [[*subset, key] for subset in subsets] + subsets
    return subsets


def explode_key_range(
    rows: DataFrame, key: str, min_key: int, max_key: int
) -> DataFrame:
    """Repeat each row for every dense surrogate key from ``min_key`` to ``max_key``, inclusive.

    Keys are generated in chunks within each partition, so the range is never broadcast, shuffled
    or held in memory in full.
    """
    if min_key > max_key:
        return rows.withColumn(key, lit(min_key)).filter(lit(False))
    chunk_starts = sequence(lit(min_key), lit(max_key), lit(_KEYS_PER_CHUNK))
    max_offset = least(max_key - col(key), lit(_KEYS_PER_CHUNK - 1))
    return rows.withColumn(key, explode(chunk_starts)).withColumn(
        key, explode(sequence(key, col(key) + max_offset))
    )
