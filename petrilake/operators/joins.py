"""Skew-resistant many-to-one joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from petrilake.functions.arithmetic import or_zero
from petrilake.sources.workspace import checkpoint

# Session config key for the lookup table broadcast threshold, in uncompressed bytes.
BROADCAST_BYTES_CONF = "spark.petrilake.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# A hot key accounts for more than 1/10,000 of the rows, so there are fewer than 10,000 hot keys.
_MAX_HOT_KEYS = 10_000
_NUM_SALT_BUCKETS = 1024
_BYTES_PER_CELL = 16
# Hash table overhead per row, excluding the cell values.
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count and estimated uncompressed size."""

    rows: DataFrame
    count: int
    size_bytes: int

    def renamed(self, old_name: str, new_name: str) -> SizedTable:
        return replace(self, rows=self.rows.withColumnRenamed(old_name, new_name))

    def only(self, *columns: str) -> SizedTable:
        """Select a subset of columns, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(threshold)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory broadcast size of a row of numbers, strings and numeric arrays."""
    string_sizes = [
        octet_length(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    array_sizes = [
        array_size(name) * 8 for name, dtype in rows.dtypes if dtype.startswith("array")
    ]
    fixed_size = lit(_BYTES_PER_ROW + _BYTES_PER_CELL * len(rows.columns)).cast(
        "bigint"
    )
    return sum(map(or_zero, string_sizes + array_sizes), fixed_size)


def measure_table(rows: DataFrame) -> SizedTable:
    """Compute row count and size. The input should be cheap to rescan, such as a stored table."""
    count, size_bytes = rows.agg(
        F.count("*"), or_zero(F.sum(estimate_row_bytes(rows)))
    ).first()
    return SizedTable(rows, count, size_bytes)


def pinned(rows: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame to avoid recomputation, then compute its row count and size."""
    return measure_table(checkpoint(rows))


def null_safe_left_join(
    rows: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join using null-safe equality on the join keys."""
    right_aliases = {name: f"_their_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return rows.join(right.withColumnsRenamed(right_aliases), conditions, "left").drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: SizedTable,
    on: Sequence[str],
    usage: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must be unique on the join keys.

    The join is null-safe, and unmatched rows get nulls. A small lookup table is broadcast. For a
    large one, only the hot keys' entries are broadcast: their rows are spread across partitions,
    and the remaining rows use a balanced shuffle join. Key frequencies come from ``usage``, which
    defaults to ``rows`` and affects only partition balance, never the result.
    """
    if lookup.fits_broadcast:
        return null_safe_left_join(rows, broadcast(lookup.rows), on)

    value_columns = [name for name in lookup.rows.columns if name not in on]
    entries = lookup.rows.select(*on, struct(*value_columns).alias("_entry"))
    key_counts = (
        (rows if usage is None else usage).groupBy(*on).agg(F.count("*").alias("_uses"))
    )
    total_count = key_counts.select(F.sum("_uses")).scalar()
    hot_keys = key_counts.filter(col("_uses") > total_count / _MAX_HOT_KEYS)
    hot_entries = checkpoint(
        null_safe_left_join(hot_keys, entries, on).withColumnRenamed(
            "_entry", "_hot_entry"
        )
    )

    def build_salted_key(salt: Column) -> Column:
        return struct(*on, salt.alias("_lane")).alias("_route")

    # A row's input partition is stable across task attempts, so a retry assigns the same salt.
    salt = when(col("_uses").isNull(), -1).otherwise(spark_partition_id())
    salted = null_safe_left_join(rows, broadcast(hot_entries), on).select(
        "*", build_salted_key(salt)
    )
    joined = salted.join(
        entries.select(build_salted_key(lit(-1)), "_entry"), "_route", "left"
    )
    entry = coalesce("_hot_entry", "_entry")
    return joined.select(
        *rows.columns, *(entry[name].alias(name) for name in value_columns)
    )


def flag_matching_keys(rows: DataFrame, keys: SizedTable, flag_col: str) -> DataFrame:
    """Add boolean ``flag_col``, true if the row's key is in ``keys``, which must be distinct."""
    flagged_keys = replace(keys, rows=keys.rows.withColumn(flag_col, lit(True)))
    return lookup_join(rows, flagged_keys, keys.rows.columns).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join(rows: DataFrame, keys: SizedTable) -> DataFrame:
    """Return the rows whose key is in ``keys``, which must be distinct."""
    return flag_matching_keys(rows, keys, "_listed").filter("_listed").drop("_listed")


def anti_join(rows: DataFrame, keys: SizedTable) -> DataFrame:
    """Return the rows whose key is not in ``keys``, which must be distinct."""
    return (
        flag_matching_keys(rows, keys, "_listed")
        .filter(~col("_listed"))
        .drop("_listed")
    )


def with_group_aggregates(
    rows: DataFrame,
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
    spread: Column | str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Rows are salted by ``spread``, which should vary within a large group. A group's aggregates are
    replicated once per salt value present, so the overhead for small groups is negligible.
    ``transform`` may add columns to the aggregated DataFrame before it is joined back. Group keys
    must not be null.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread), lit(_NUM_SALT_BUCKETS)))
    aggregated = transform(
        salted.groupBy(*group_keys).agg(
            collect_set("_salt").alias("_salt"), *aggregates
        )
    )
    replicated = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*group_keys, "_salt"]).drop("_salt")
