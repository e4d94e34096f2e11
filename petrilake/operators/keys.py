"""Dense surrogate keys, assigned in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from petrilake.operators.joins import SizedTable, estimate_row_bytes
from petrilake.sources.workspace import checkpoint

_MAX_SURROGATE_KEY = 2**31 - 1


def assign_surrogate_keys(
    members: DataFrame, key_col: str, after: int = 0
) -> SizedTable:
    """Assign consecutive keys from ``after + 1`` to distinct rows, in ascending code point order.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected to compute the key offsets. Range bounds come from a sample, so the
    sorted rows are checkpointed to keep the keys stable if an executor is lost.
    """
    columns = members.columns
    sorted_df = checkpoint(
        members.orderBy(*columns).select(
            *columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.min("_serial"), F.count("*"), F.sum(estimate_row_bytes(sorted_df))
    )

    offsets, last_key, size_bytes = {}, after, 0
    for partition_id, min_row_id, count, partition_bytes in sorted(
        partition_stats.collect()
    ):
        offsets[partition_id] = last_key + 1 - min_row_id
        last_key += count
        size_bytes += partition_bytes
    if last_key > _MAX_SURROGATE_KEY:
        raise OverflowError(f"{last_key} members do not fit the 32-bit key {key_col}")

    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    surrogate_key = expr(f"_serial + array({offsets_sql})[_range]").cast("int")
    return SizedTable(
        sorted_df.select(surrogate_key.alias(key_col), *columns),
        last_key - after,
        size_bytes,
    )
