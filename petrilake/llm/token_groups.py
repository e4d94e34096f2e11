"""Executor-side groups of similar token sets: token unions, overlap bounds and exact overlaps."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from petrilake.llm.arrays import sizes_to_offsets, run_sums

GROUP_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int64()),
        "roots": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "union": pa.list_(pa.int64()),
        "places": pa.list_(pa.int32()),
    }
)

_MAX_CELLS_PER_BATCH = 1 << 21


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. ``adjacency`` must be symmetric."""
    labels = np.arange(len(adjacency))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        min_labels = np.minimum(
            np.where(adjacency, labels, len(labels)).min(axis=1), labels
        )
        labels, prev_labels = min_labels[min_labels], labels
    return labels


@dataclass(frozen=True)
class TokenGroup:
    """Token sets stored as their sorted ``union`` and their concatenated indices into it (``places``).

    A member's root is the smallest id in its connected component within the group.
    """

    ids: np.ndarray
    roots: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray, threshold_pct: int) -> TokenGroup:
        """Build a group from rows of ``doc_id`` and sorted ``tokens``."""
        ids, token_sets = members.sort(by="doc_id").flatten()
        union, token_indices = np.unique(
            token_sets.flatten().to_numpy(), return_inverse=True
        )
        sizes = token_sets.value_lengths().to_numpy().astype(np.int64)
        group = cls(
            ids.to_numpy(), ids.to_numpy(), sizes, union, token_indices.astype(np.int32)
        )
        return replace(
            group,
            roots=group.ids[_find_component_roots(group.linked(group, threshold_pct))],
        )

    @classmethod
    def stored(cls, row: pa.StructScalar) -> TokenGroup:
        return cls(**{name: values.values.to_numpy() for name, values in row.items()})

    def prefixes(
        self, frequencies: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the union's tokens that are in any member's long prefix and short prefix.

        For prefix filtering, tokens are ordered by ``frequencies``, rarest first. If two sets match,
        the smaller set's short prefix always intersects the other set's long prefix.
        """
        in_long_prefix, in_short_prefix = np.zeros((2, len(self.union)), bool)
        for indices in np.split(self.places, sizes_to_offsets(self.sizes)[1:-1]):
            rarest_first = indices[np.argsort(frequencies[indices], kind="stable")]
            in_long_prefix[
                rarest_first[: len(indices) * (100 - threshold_pct) // 100 + 1]
            ] = True
            in_short_prefix[
                rarest_first[
                    : len(indices) * (100 - threshold_pct) // (100 + threshold_pct) + 1
                ]
            ] = True
        return in_long_prefix, in_short_prefix

    def _qualifying(self, shared_indices: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the indices of members with enough shared tokens to possibly reach the threshold."""
        is_shared = np.zeros(len(self.union), bool)
        is_shared[shared_indices] = True
        overlap_bounds = run_sums(is_shared[self.places], self.sizes)
        return np.flatnonzero(100 * overlap_bounds >= threshold_pct * self.sizes)

    def _incidence(
        self, member_indices: np.ndarray, token_indices: np.ndarray
    ) -> np.ndarray:
        """Build the binary incidence matrix of the given members (rows) and union tokens (columns)."""
        columns = np.full(len(self.union), len(token_indices))
        columns[token_indices] = np.arange(len(token_indices))
        matrix = np.zeros((len(self.ids), len(token_indices) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(self.ids)), self.sizes), columns[self.places]
        ] = 1
        return matrix[member_indices, :-1]

    def linked(self, other: TokenGroup, threshold_pct: int) -> np.ndarray:
        """Return a boolean matrix of the member pairs whose Jaccard similarity meets the threshold.

        Rows are this group's members and columns are the other group's. A member's overlap with the
        other group's union is an upper bound on its overlap with any member of that group, so exact
        overlaps are computed only for members whose bound reaches the threshold.
        """
        if other is self:
            self_indices = other_indices = np.flatnonzero(np.bincount(self.places) > 1)
        else:
            _, self_indices, other_indices = np.intersect1d(
                self.union, other.union, assume_unique=True, return_indices=True
            )
        queries = self._qualifying(self_indices, threshold_pct)
        targets = other._qualifying(other_indices, threshold_pct)
        is_match = np.zeros((len(self.ids), len(other.ids)), bool)
        if len(queries) and len(targets):
            overlap = np.zeros((len(queries), len(targets)))
            batch_size = _MAX_CELLS_PER_BATCH // max(is_match.shape) + 1
            for start in range(0, len(self_indices), batch_size):
                batch = slice(start, start + batch_size)
                query_matrix = self._incidence(queries, self_indices[batch])
                overlap += (
                    query_matrix @ other._incidence(targets, other_indices[batch]).T
                )
            union_sizes = self.sizes[queries, None] + other.sizes[targets] - overlap
            is_match[np.ix_(queries, targets)] = (
                100 * overlap >= threshold_pct * union_sizes
            )
        return is_match
