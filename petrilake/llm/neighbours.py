"""Approximate maximum inner product search with an LSH forest.

Each tree assigns every vector a long random-hyperplane hash and keeps the hashes sorted (Bawa et
al., "LSH Forest", 2005). A query descends to its longest prefix match in each tree. All trees then
ascend together, one bit at a time, and each new candidate is scored exactly. There is no cap on
candidates: the ascent stops only once a vector as good as the current k-th best would have been
retrieved with probability ``recall`` (Aumüller et al., "PUFFINN", 2019), or at the root.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so
duplicate vectors cannot cause task skew. Each block of queries is searched against every shard,
and the top-k results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from petrilake.llm.arrays import concat_ranges

_HASH_BITS = 48
_MAX_ROWS_PER_TASK = 32_768
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. ``task_bytes`` bounds the vector data per shard and per query block."""

    trees: int = 96
    recall: float = 0.92
    task_bytes: int = 32 << 20
    seed: int = 0


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by a common factor so that the largest norm is 1, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=-1).max()


class PrefixForest:
    """An LSH forest for one shard, stored as sorted hashes prefixed with their tree index."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        # An extra coordinate maps all vectors onto the unit sphere, where ranking by angle to a
        # query is equivalent to ranking by inner product (Neyshabur and Srebro, 2015).
        scaled = _scale_to_unit_ball(vectors)
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        self._points = np.column_stack([scaled, extra_coordinate]).astype(np.float32)
        shape = (settings.trees, self._points.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        hashes = self._hash(self._points)
        self._rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in hashes]
        )
        hashes.sort(axis=1)
        self._strings = hashes.ravel()

    def _hash(self, points: np.ndarray) -> np.ndarray:
        """Return a matrix of hashes with one row per tree and one column per point."""
        packed = np.zeros((len(self._planes), len(points), 8), np.uint8)
        for tree, planes in enumerate(self._planes):
            packed[tree, :, : _HASH_BITS // 8] = np.packbits(
                points @ planes > 0, axis=1
            )
        hashes = packed.view("<i8")[..., 0]
        hashes |= np.arange(len(self._planes))[:, None] << _HASH_BITS
        return hashes

    def _descend(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a query's insertion positions and its longest prefix match length in any tree."""
        positions = np.searchsorted(self._strings, hashes)
        adjacent_hashes = self._strings.take([positions - 1, positions], mode="clip")
        return (
            positions,
            _HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length(),
        )

    def _is_sure(self, cosine: float, depth: int) -> bool:
        """Return whether ``depth``-bit prefixes meet the recall target at this cosine."""
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (
            1 - (1 - bit_collision_prob**depth) ** self._settings.trees
            >= self._settings.recall
        )

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
        batches = (
            rows[i : i + _SCORING_BATCH_SIZE]
            for i in range(0, len(rows), _SCORING_BATCH_SIZE)
        )
        return [
            np.einsum("ij,j->i", self._vectors.take(batch, axis=0), query)
            for batch in batches
        ]

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            top_k_mask = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[order], scores[order]

    def _ascend(
        self,
        query: np.ndarray,
        point: np.ndarray,
        hashes: np.ndarray,
        seen: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        low, max_depth = self._descend(hashes)
        high = low
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        for depth in range(max_depth, -1, -1):
            suffix_mask = (1 << _HASH_BITS - depth) - 1
            new_low = np.searchsorted(self._strings, hashes & ~suffix_mask)
            new_high = np.searchsorted(
                self._strings, hashes | suffix_mask, side="right"
            )
            new_positions = concat_ranges(
                np.append(new_low, high), np.append(low - new_low, new_high - high)
            )
            low, high = new_low, new_high
            candidate_mask = np.zeros_like(seen)
            candidate_mask[self._rows[new_positions]] = True
            unseen_rows = np.flatnonzero(candidate_mask & ~seen)
            seen |= candidate_mask
            scores = np.concatenate([scores, *self._scores(unseen_rows, query)])
            top_rows, scores = self._best(np.append(top_rows, unseen_rows), scores, k)
            if len(top_rows) == k and self._is_sure(
                self._points[top_rows[-1]] @ point, depth
            ):
                break
        return top_rows, scores

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return up to ``k`` rows of ``query_id``, ``vec_id`` and ``score`` per query."""
        points = np.array(
            [np.append(_scale_to_unit_ball(query), 0) for query in queries], np.float32
        )
        hits = [
            self._ascend(query, point, hashes, self._ids == query_id, k)
            for query_id, query, point, hashes in zip(
                query_ids, queries, points, self._hash(points).T
            )
        ]
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(rows) for rows, _ in hits]),
                "vec_id": self._ids[np.concatenate([rows for rows, _ in hits])],
                "score": np.concatenate([scores for _, scores in hits]),
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_vectors.withColumn("dims", size("embedding"))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return unique ids and their vector matrix, keeping the lexicographic minimum per id."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        first_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, vectors[first_indices]


def _compute_num_partitions(vectors: DataFrame, task_bytes: int) -> int:
    """Return the number of partitions needed to stay within the per-task row and byte limits."""
    num_rows, num_elements = vectors.agg(count("*"), F.sum("dims")).first()
    return math.ceil(
        max(num_rows / _MAX_ROWS_PER_TASK, 8 * (num_elements or 1) / task_bytes)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates returns them all. A row is dropped if
    its id is null, or its vector is null, zero or contains a null or non-finite value. Only vectors
    of the same dimension are compared. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. The result is empty if either input is empty.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            empty_ids = np.empty(0, np.int64)
            return pa.table(
                {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
            )
        return PrefixForest(*_deduplicate_vectors(shard), settings).search(
            *_deduplicate_vectors(block), k
        )

    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_shards = _compute_num_partitions(vectors, settings.task_bytes)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        _compute_num_partitions(queries, settings.task_bytes), parallelism // num_shards
    )

    def assign_tasks(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        with_partition_ids = df.withColumn("block", block).withColumn("shard", shard)
        task_id = col("block").cast("long") * num_shards + col("shard")
        return with_partition_ids.select(
            "vec_id", "embedding", "dims", task_id.alias("task")
        )

    grouped_queries = assign_tasks(
        queries, _hash_partition_id(num_blocks), _explode_partition_ids(num_shards)
    ).groupBy("task", "dims")
    grouped_vectors = assign_tasks(
        vectors, _explode_partition_ids(num_blocks), _hash_partition_id(num_shards)
    ).groupBy("task", "dims")
    hits = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
