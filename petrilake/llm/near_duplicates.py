"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Similar documents are partitioned into groups, and each group stores the union of its tokens (Li et
al., "LES3: Learning-based Exact Set Similarity Search", 2021). A query's overlap with a union
bounds its similarity to every member, so only candidate groups need exact verification.

1. Deduplicate identical sets, and prune sets that share too few shingles with the corpus.
2. Group the remaining sets by their minimum shared hash, splitting hot keys into bounded groups.
3. Count the groups per token in the sparse token-group matrix. Only groups that share one of their
   members' rarest tokens can meet the bound, so boilerplate alone generates no candidate pairs.
4. For each pair of groups, compute per-member upper bounds and verify the members that pass.

Grouping affects only performance, never the result. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from petrilake.llm.arrays import struct_array
from petrilake.llm.shingles import (
    set_summary,
    compute_shared_shingle_bounds,
    shingle_set,
)
from petrilake.llm.token_groups import GROUP_TYPE, TokenGroup
from petrilake.operators.components import connected_components
from petrilake.operators.joins import lookup_join, pinned, with_group_aggregates
from petrilake.sources.workspace import checkpoint

# Each set counts as at least this many shingles, which also bounds a group's member count.
_MIN_WEIGHT = 512
_PREFIX_TYPE = pa.list_(pa.struct({"token": pa.int64(), "is_short": pa.bool_()}))


def _distinct_unordered_pairs(
    df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    pairs = df.select(
        least(left_col, right_col).alias(left_col),
        greatest(left_col, right_col).alias(right_col),
    )
    return pairs.where(col(left_col) != col(right_col)).distinct()


def _find_candidate_group_pairs(
    left_postings: DataFrame, right_postings: DataFrame
) -> DataFrame:
    """Return ``group_id`` and ``other_id`` for pairs of groups whose prefixes share a token."""
    right_groups = right_postings.select("token", col("group_id").alias("other_id"))
    return left_postings.join(right_groups, "token").select("group_id", "other_id")


def _extend_links(links: DataFrame, next_links: DataFrame) -> DataFrame:
    """Extend each (source, target) link by one hop through ``next_links``, where one exists."""
    paths = links.toDF("node", "via").join(
        next_links.toDF("via", "other"), "via", "left"
    )
    return paths.select("node", coalesce("other", "via").alias("other"))


class TokenGroupIndex:
    """An index for linking documents whose Jaccard similarity is at least ``percent``.

    Each document is represented by its distinct shingles of ``width`` words, with A to Z
    lower-cased. A shorter text forms a single shingle. Text that is null or has no words gives an
    empty set and is never linked. Long texts are not truncated, and the threshold is inclusive.
    Rows that share an id form one node with the links of all their texts, and null ids are never
    linked. Other columns are ignored, and empty input produces empty results.

    ``group_shingles`` is the size at which a group is split. ``docs`` is read three times, and its
    row order must be deterministic across task retries, as in a stored table. Checkpoint it first
    if it is the result of a shuffle.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        group_shingles: int = 1 << 18,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        self._width, self._percent = width, percent
        self._docs = docs.select(col("doc_id").cast("long"), "text")
        summaries = self._docs.select("doc_id", set_summary(width).alias("set"))
        self._sets = checkpoint(summaries.select("doc_id", "set.*"))
        self._linkable = self._sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        self._groups = checkpoint(self._built(self._partition(group_shingles)))
        self._meeting_groups = checkpoint(self._with_prefixes())

    def _partition(self, group_shingles: int) -> DataFrame:
        """Return one id per distinct candidate set, its ``anchor`` and the anchor's ``parts``."""
        total_shingles = self._sets.agg(F.sum("n_shingles")).first()[0] or 0
        candidates = checkpoint(
            self._linkable.groupBy("set_key", "set_check", "n_shingles", "least")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(
                compute_shared_shingle_bounds(self._docs, self._width, total_shingles),
                "set_key",
            )
            .where(100 * col("n_shared") >= self._percent * col("n_shingles"))
            .select("doc_id", "n_shingles", explode("least").alias("anchor"))
        )
        # Prefer shared anchors: an edit can give a near duplicate a unique minimum hash.
        is_singleton = (count("*") == 1).alias("alone")
        weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))).alias("weight")
        doc_anchors = checkpoint(
            with_group_aggregates(
                candidates, ["anchor"], [is_singleton], spread="doc_id"
            )
            .groupBy("doc_id")
            .agg(min_by("anchor", struct("alone", "anchor")).alias("anchor"))
            .join(self._linkable.groupBy("doc_id").agg(weight), "doc_id")
        )
        num_buckets = ceil(F.sum("weight") / group_shingles).alias("parts")
        assignments = with_group_aggregates(
            doc_anchors, ["anchor"], [num_buckets], spread="doc_id"
        )
        return assignments.select("doc_id", "anchor", "parts")

    def _built(self, assignments: DataFrame) -> DataFrame:
        """Build one row per group, containing its token union and its members."""
        percent = self._percent

        def build_groups(groups: pa.Array) -> pa.Array:
            return pa.array(
                [vars(TokenGroup.of(group.values, percent)) for group in groups],
                GROUP_TYPE,
            )

        # Salt by text hash, so even the texts of a heavily duplicated id spread across groups.
        group_id = xxhash64("anchor", pmod(xxhash64("text"), "parts")).alias("group_id")
        members = collect_set(struct("doc_id", "tokens"))
        return (
            lookup_join(self._docs, pinned(assignments), ["doc_id"])
            .where(col("anchor").isNotNull())
            .select(group_id, "doc_id", shingle_set(self._width).alias("tokens"))
            .groupBy("group_id")
            .agg(
                F.filter(members, lambda member: size(member["tokens"]) > 0).alias(
                    "members"
                )
            )
            .select(
                "group_id",
                arrow_udf(build_groups, from_arrow_type(GROUP_TYPE))("members").alias(
                    "own"
                ),
            )
        )

    def _with_prefixes(self) -> DataFrame:
        """Return groups that may link to another, with the ``prefix`` tokens used as join keys."""
        percent = self._percent

        def compute_prefix(
            row: pa.StructScalar, shared_tokens: pa.ListScalar
        ) -> pa.StructArray:
            group, (tokens, counts) = (
                TokenGroup.stored(row),
                shared_tokens.values.flatten(),
            )
            group_counts = np.ones(len(group.union), np.int64)
            group_counts[np.searchsorted(group.union, tokens)] = counts
            in_long, in_short = group.prefixes(group_counts, percent)
            posting_mask = in_long & (group_counts > 1)
            return struct_array(
                token=group.union[posting_mask], is_short=in_short[posting_mask]
            )

        def compute_prefixes(groups: pa.Array, shared_tokens: pa.Array) -> pa.Array:
            prefixes = list(map(compute_prefix, groups, shared_tokens))
            offsets = np.cumsum([0, *map(len, prefixes)])
            return pa.ListArray.from_arrays(offsets, pa.concat_arrays(prefixes))

        matrix = self._groups.select("group_id", explode("own.union").alias("token"))
        # Checkpoint the counts to give them their own shuffle, so Spark can split a skewed token.
        group_counts = checkpoint(matrix.groupBy("token").count().where("count > 1"))
        shared_tokens = (
            matrix.join(group_counts, "token")
            .groupBy("group_id")
            .agg(collect_list(struct("token", "count")).alias("shared"))
        )
        prefix_udf = arrow_udf(
            compute_prefixes, from_arrow_type(_PREFIX_TYPE)
        ).asNondeterministic()
        return (
            self._groups.join(shared_tokens, "group_id")
            .select("group_id", "own", prefix_udf("own", "shared").alias("prefix"))
            .where("size(prefix) > 0")
        )

    def _postings(self) -> DataFrame:
        min_size = array_min("own.sizes").alias("least_size")
        return self._meeting_groups.select("group_id", min_size, inline("prefix"))

    def _opened(self, pairs: DataFrame | None, id_field: str) -> DataFrame:
        """Return verified ``node``-``other`` links across ``pairs``, or within each group if None.

        ``id_field`` identifies members by ``ids`` or by ``roots``, which yields far fewer links.
        """
        percent = self._percent

        def find_links(left: TokenGroup, right: TokenGroup) -> pa.RecordBatch:
            left_nodes, left_inverse = np.unique(
                getattr(left, id_field), return_inverse=True
            )
            right_nodes, right_inverse = np.unique(
                getattr(right, id_field), return_inverse=True
            )
            left_members, right_members = np.nonzero(left.linked(right, percent))
            adjacency = np.zeros((len(left_nodes), len(right_nodes)), bool)
            adjacency[left_inverse[left_members], right_inverse[right_members]] = True
            rows, columns = np.nonzero(adjacency)
            return pa.record_batch(
                {"node": left_nodes[rows], "other": right_nodes[columns]}
            )

        def verify_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in zip(*batch.columns):
                    groups = [TokenGroup.stored(row) for row in rows]
                    if len(links := find_links(groups[0], groups[-1])):
                        yield links

        candidates = self._groups.select("own")
        if pairs is not None:
            groups = self._meeting_groups.select("group_id", "own")
            right_groups = groups.toDF("other_id", "theirs")
            candidates = (
                pairs.join(groups, "group_id")
                .join(right_groups, "other_id")
                .select("own", "theirs")
            )
        return candidates.mapInArrow(verify_groups, "node long, other long")

    def membership(self) -> DataFrame:
        """Map each document with words to ``set_id``, the minimum ``doc_id`` with the same set."""
        aggregates = [F.min("doc_id").alias("set_id")]
        with_set_ids = with_group_aggregates(
            self._linkable, ["set_key", "set_check"], aggregates, "doc_id"
        )
        return with_set_ids.select("doc_id", "set_id")

    def links(self) -> DataFrame:
        """Return every link between distinct sets, with ``set_id`` less than ``other_set_id``.

        Thousands of near duplicates yield millions of links; :meth:`components` avoids that cost.
        """
        postings = self._postings()
        candidate_pairs = _find_candidate_group_pairs(
            postings.where("is_short"), postings
        )
        cross_group_links = self._opened(
            _distinct_unordered_pairs(candidate_pairs, "group_id", "other_id"), "ids"
        )
        links = (
            self._opened(None, "ids")
            .union(cross_group_links)
            .toDF("set_id", "other_set_id")
        )
        return _distinct_unordered_pairs(links, "set_id", "other_set_id")

    def _hub_pairs(self) -> DataFrame:
        """Pair groups with each token's hub: the short-prefix group with the smallest member."""
        hub = F.min(when(col("is_short"), struct("least_size", "group_id")))
        aggregates = [hub["group_id"].alias("other_id")]
        hubs = with_group_aggregates(
            self._postings(), ["token"], aggregates, spread="group_id"
        )
        return (
            hubs.where("group_id != other_id").select("group_id", "other_id").distinct()
        )

    def _unsettled_pairs(self, roots: DataFrame) -> DataFrame:
        """Return candidate group pairs not entirely within their token's most common component."""
        members = self._meeting_groups.select(
            "group_id", explode("own.roots").alias("node")
        )
        root = coalesce("root", "node")
        labels = (
            members.join(roots, "node", "left")
            .groupBy("group_id")
            .agg(when(F.min(root) == F.max(root), F.min(root)).alias("label"))
        )
        aggregates = [mode("label", deterministic=True).alias("main")]
        labelled = self._postings().join(labels, "group_id")
        postings = checkpoint(
            with_group_aggregates(labelled, ["token"], aggregates, spread="group_id")
        )
        unresolved = postings.where("label IS NULL OR label != main")
        long_prefix_pairs = _find_candidate_group_pairs(
            unresolved.where("NOT is_short"), postings.where("is_short")
        )
        short_prefix_pairs = _find_candidate_group_pairs(
            unresolved.where("is_short"), postings
        )
        return _distinct_unordered_pairs(
            long_prefix_pairs.union(short_prefix_pairs), "group_id", "other_id"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum reachable id) per row.

        Groups are first verified against one hub per token, which connects a large cluster of near
        duplicates in linear time. Then only pairs that could still merge components are verified.
        """
        hub_components = connected_components(
            self._opened(checkpoint(self._hub_pairs()), "roots")
        )
        remaining_links = self._opened(
            checkpoint(self._unsettled_pairs(hub_components)), "roots"
        )
        intra_group_links = self._groups.select(
            inline(arrays_zip("own.ids", "own.roots"))
        )
        known_links = _extend_links(
            self.membership(), _extend_links(intra_group_links, hub_components)
        )
        roots = connected_components(remaining_links.union(known_links))
        with_roots = self._sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        return with_roots.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the minimum id in each connected component, with all columns unchanged.

    If several rows share that id, keep one whose text sorts last. All rows with a null id are kept.
    """
    components = TokenGroupIndex(docs, width, percent).components()
    duplicate_flags = pinned(
        components.where(col("doc_id").isNotNull())
        .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
        .drop("count")
    )
    flagged_docs = lookup_join(
        docs.select("doc_id", struct("*").alias("row")), duplicate_flags, ["doc_id"]
    )
    passthrough_docs = flagged_docs.where(col("stays").isNull()).select("row.*")
    if duplicate_flags.rows.where("stays").isEmpty():
        return passthrough_docs
    canonical_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
    return passthrough_docs.union(
        flagged_docs.where("stays").groupBy("doc_id").agg(canonical_row).select("row.*")
    )
