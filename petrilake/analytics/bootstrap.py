"""Bootstrap confidence intervals for the resistance trend, to separate real shifts from noise.

Uses the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data Streams",
2012): each resample gives every row a Poisson(1) weight, so rows can be resampled independently.
A rate that occurs n times gets a Poisson(n) weight, so the cost depends only on the number of
distinct rates. Rare rates use balanced sampling: their weights are a random permutation of the
Poisson quantiles, so a single outlier cannot shift an interval by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    lit,
    percentile,
    posexplode,
    when,
    xxhash64,
)

from petrilake.analytics.trends import filter_rows_with_rate
from petrilake.functions.arithmetic import safe_divide
from petrilake.operators.ordered import float_block
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow

_GROUP_COLUMNS = ["report_year", "specimen"]
_RATES_PER_BLOCK = 2048
_MAX_RARE_COUNT = 32


def _poisson_quantiles(mean: int, num_quantiles: int) -> np.ndarray:
    pmf = np.exp(-mean) * np.cumprod([1, *(mean / np.arange(1, 4 * _MAX_RARE_COUNT))])
    return np.searchsorted(
        pmf.cumsum(), (np.arange(num_quantiles) + 0.5) / num_quantiles
    )


def bootstrap_mean_intervals(
    resistance: DataFrame,
    window: ReportingWindow = DEFAULT_WINDOW,
    num_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the exact mean rate and its bootstrap percentile interval per year and specimen.

    Each block of rates seeds its own RNG from its key, so resamples are deterministic across
    reruns and task retries, regardless of partitioning.
    """
    quantiles = np.array(
        [_poisson_quantiles(n, num_resamples) for n in range(_MAX_RARE_COUNT + 1)]
    )

    def sample_weights(rng: np.random.Generator, counts: np.ndarray) -> np.ndarray:
        """Sample a weight for each resample and rate, given the row count of each rate."""
        weights = np.empty((len(counts), num_resamples), np.int64)
        is_rare = counts <= _MAX_RARE_COUNT
        weights[is_rare] = rng.permuted(quantiles[counts[is_rare]], axis=1)
        weights[~is_rare] = rng.poisson(
            counts[~is_rare, None], ((~is_rare).sum(), num_resamples)
        )
        return weights.T

    def resample_block(block: pa.Table) -> pa.Table:
        """Return one row of partial sizes and sums: the original data first, then each resample."""
        block = block.sort_by("rate_median")
        rates = block["rate_median"].to_numpy().astype(float)
        counts = block["rows"].to_numpy()
        rng = np.random.default_rng(block["seed"][0].as_py() % 2**64)
        sizes = np.zeros(num_resamples + 1, np.int64)
        sums = np.zeros(num_resamples + 1)
        sizes[0], sums[0] = counts.sum(), (counts * rates).sum()
        for start in range(0, len(rates), _RATES_PER_BLOCK):
            batch = slice(start, start + _RATES_PER_BLOCK)
            weights = sample_weights(rng, counts[batch])
            sizes[1:] += weights.sum(axis=1)
            sums[1:] += (weights * rates[batch]).sum(axis=1)
        group_key = block.select(_GROUP_COLUMNS).slice(0, 1)
        return group_key.append_column("size", pa.array([sizes])).append_column(
            "sum", pa.array([sums])
        )

    block_seed = xxhash64(lit(seed), *_GROUP_COLUMNS, float_block(col("rate_median")))
    # Resampling is CPU-bound, so repartition across all cores even when the data is small.
    num_partitions = resistance.sparkSession.sparkContext.defaultParallelism
    partial_sums_df = (
        filter_rows_with_rate(resistance, window)
        .groupBy(*_GROUP_COLUMNS, "rate_median")
        .agg(count("*").alias("rows"))
        .withColumn("seed", block_seed)
        .repartition(num_partitions, "seed")
        .groupBy(*_GROUP_COLUMNS, "seed")
        .applyInArrow(
            resample_block,
            "report_year int, specimen string, size array<bigint>, sum array<double>",
        )
    )
    means_df = (
        partial_sums_df.select(
            *_GROUP_COLUMNS,
            posexplode(arrays_zip("size", "sum")).alias("sample", "share"),
        )
        .groupBy(*_GROUP_COLUMNS, "sample")
        .agg(F.sum("share.size").alias("size"), F.sum("share.sum").alias("sum"))
        .withColumn("mean", safe_divide("sum", "size"))
    )
    is_original = col("sample") == 0
    tail_prob = (1 - confidence) / 2
    bounds = percentile(when(~is_original, col("mean")), [tail_prob, 1 - tail_prob])
    return means_df.groupBy(_GROUP_COLUMNS).agg(
        F.max(when(is_original, col("size"))).alias("value_count"),
        F.max(when(is_original, col("mean"))).alias("resistance_avg"),
        bounds[0].alias("interval_low"),
        bounds[1].alias("interval_high"),
    )
