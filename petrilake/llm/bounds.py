"""Downsample a table of any size to fit a model's size limit, without collecting it.

A plain top-k would send ``k`` rows from every partition to a single node, so the amount of data
transferred would grow with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from petrilake.sources.workspace import checkpoint


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows."""
    df = checkpoint(df.distinct())
    bucket = pmod(xxhash64(*df.columns), lit(max(df.count(), 1)))
    return checkpoint(
        df.filter(bucket < max_rows).orderBy(bucket, *df.columns).limit(max_rows)
    )
