"""Word shingle sets and a cheap upper bound on each set's overlap with all other sets.

Most documents share too few shingles with the rest of the corpus to be near-duplicates. The bound
identifies them by shuffling a four-byte tag per shingle, so only the remaining documents need to
be indexed. Each set's key is stored once per bucket. This overhead is negligible with few buckets,
but reaches twelve bytes per shingle when buckets far outnumber a document's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col

from petrilake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
    struct_array,
)
from petrilake.llm.texts import (
    Words,
    combine_hashes,
    apply_text_udf,
    iter_row_slices,
    sanitise_text,
)

_NUM_MIN_HASHES = 6
_SHINGLES_PER_BUCKET = 2_000_000
_POSTINGS_SCHEMA = (
    "bucket long, tags array<int>, owners array<long>, run_sizes array<int>"
)
_COUNTS_SCHEMA = "bucket long, keys array<long>, counts array<int>"
_BOUNDS_SCHEMA = "set_key long, n_shared long"

# Sentinel tag for a shingle already found in other sets within the same task.
_KNOWN_SHARED = 0


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    starts = concat_ranges(words.starts, shingle_counts)
    word_counts = np.repeat(words.counts, shingle_counts)
    word_hashes, shingles = words.hashes(), np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = combine_hashes(
            shingles,
            word_hashes.take(starts + offset, mode="clip") * (offset < word_counts),
        )
    bounds = pairwise(sizes_to_offsets(shingle_counts))
    sorted_shingles = (
        np.sort(shingles[start:stop].view(np.int64)) for start, stop in bounds
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def _fingerprint_sets(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return 128-bit fingerprints as an int64 array with two rows and one column per set."""
    digests = b"".join(
        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def shingle_set(width: int) -> Column:
    """Return the sorted, distinct shingle hashes of each row's ``text``.

    ASCII letters are lower-cased first. A text with fewer than ``width`` words produces one
    shingle, and a text with no words produces none.
    """
    arrow_type = pa.list_(pa.int64())
    return apply_text_udf(
        lambda texts: pa.array(_sets(texts, width), arrow_type), "array<long>"
    )


def set_summary(width: int) -> Column:
    """Return a struct summarising each row's shingle set.

    It holds the set's size (``n_shingles``), smallest hashes (``least``) and fingerprint
    (``set_key`` and ``set_check``).
    """

    def summarise(texts: pa.Array) -> pa.Array:
        shingle_sets = _sets(texts, width)
        set_keys, set_checks = _fingerprint_sets(shingle_sets)
        return struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            least=pa.array(
                [shingles[:_NUM_MIN_HASHES] for shingles in shingle_sets],
                pa.list_(pa.int64()),
            ),
            set_key=set_keys,
            set_check=set_checks,
        )

    return apply_text_udf(
        summarise, "n_shingles long, least array<long>, set_key long, set_check long"
    )


def _postings(shingle_sets: list[np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Build one row per bucket with its 32-bit shingle tags and run-length encoded set keys.

    Occurrences in two sets prove that a shingle is shared. To avoid skew from very common
    shingles, further occurrences are tagged ``_KNOWN_SHARED`` and bucketed by set key instead.
    """
    unique_keys, first_indices = np.unique(
        _fingerprint_sets(shingle_sets)[0], return_index=True
    )
    shingles = np.concatenate([shingle_sets[i] for i in first_indices])
    set_keys = np.repeat(unique_keys, [len(shingle_sets[i]) for i in first_indices])
    bucket_ids = (shingles >> 32) % num_buckets
    tags = shingles.astype(np.int32)
    duplicate_indices = np.flatnonzero(pd.Series(shingles).duplicated())
    excess_indices = duplicate_indices[
        pd.Series(shingles[duplicate_indices]).duplicated().to_numpy()
    ]
    bucket_ids[excess_indices], tags[excess_indices] = (
        set_keys[excess_indices] % num_buckets,
        _KNOWN_SHARED,
    )

    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    tags = tags[order]
    set_keys = set_keys[order]
    bucket_starts = run_starts(bucket_ids)
    set_starts = run_starts(bucket_ids, set_keys)
    tag_offsets = np.append(bucket_starts, len(tags))
    run_offsets = np.searchsorted(set_starts, tag_offsets)
    run_sizes = np.diff(set_starts, append=len(tags)).astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "tags": pa.ListArray.from_arrays(tag_offsets, tags),
            "owners": pa.ListArray.from_arrays(run_offsets, set_keys[set_starts]),
            "run_sizes": pa.ListArray.from_arrays(run_offsets, run_sizes),
        }
    )


def _count_shared_shingles(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Count each set's shared shingles in one bucket, then rebucket the counts by set key."""
    tags, run_keys, run_sizes = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("tags", "owners", "run_sizes")
    )
    codes, unique_tags = pd.factorize(tags)
    posting_keys = np.repeat(run_keys, run_sizes)
    representative_keys = np.empty(len(unique_tags), np.int64)
    representative_keys[codes] = posting_keys
    is_shared = unique_tags == _KNOWN_SHARED
    is_shared[codes[posting_keys != representative_keys[codes]]] = True
    counts = pd.Series(run_sums(is_shared[codes], run_sizes), run_keys)
    counts = counts[counts > 0].groupby(level=0, sort=False).max()
    counts = counts.sort_index(key=lambda set_keys: set_keys % num_buckets)
    set_keys = counts.index.to_numpy()
    bucket_starts = run_starts(set_keys % num_buckets)
    offsets = np.append(bucket_starts, len(set_keys))
    return pa.table(
        {
            "bucket": set_keys[bucket_starts] % num_buckets,
            "keys": pa.ListArray.from_arrays(offsets, set_keys),
            "counts": pa.ListArray.from_arrays(offsets, counts.to_numpy(np.int32)),
        }
    )


def _sum_counts(bucket: pa.Table) -> pa.Table:
    flattened = pa.table(
        {name: pc.list_flatten(bucket[name]) for name in ("keys", "counts")}
    )
    sums = flattened.group_by("keys", use_threads=False).aggregate([("counts", "sum")])
    return sums.rename_columns({"keys": "set_key", "counts_sum": "n_shared"})


def _partition_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group rows by bucket, with one partition per bucket.

    Hash partitioning would put several buckets into one task, a skew that grows with the corpus.
    """
    bucketed_df = df.withColumn("bucket", col("bucket").cast("int"))
    return bucketed_df.repartitionById(num_buckets, "bucket").groupBy("bucket")


def compute_shared_shingle_bounds(
    docs_df: DataFrame, width: int, all_shingles: int
) -> DataFrame:
    """Compute ``n_shared`` per ``set_key``: an upper bound on its shingles found in other sets.

    Tag collisions can only raise the bound. A set with no shared shingles may have no row.
    ``all_shingles`` is the corpus's total shingle count, used to size each bucket to fit a task.
    """
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(math.ceil(all_shingles / _SHINGLES_PER_BUCKET), num_partitions)

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            yield _postings(_sets(batch["text"], width), num_buckets)

    grouped_postings = _partition_by_bucket(
        docs_df.select(sanitise_text()).mapInArrow(generate_postings, _POSTINGS_SCHEMA),
        num_buckets,
    )
    counts_df = grouped_postings.applyInArrow(
        lambda bucket: _count_shared_shingles(bucket, num_buckets), _COUNTS_SCHEMA
    )
    return _partition_by_bucket(counts_df, num_buckets).applyInArrow(
        _sum_counts, _BOUNDS_SCHEMA
    )
