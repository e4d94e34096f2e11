"""Test the distributed operators against pure Python reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from petrilake.operators import grids, joins
from petrilake.operators.components import connected_components
from petrilake.operators.keys import assign_surrogate_keys
from petrilake.operators.near_matches import find_one_edit_edges
from petrilake.operators.ordered import (
    Ordering,
    float_block,
    forward_fill,
    integer_block,
    running_sums,
)
from petrilake.operators.sessions import sessionize
from tests.brute_force import find_components, one_edit_apart
from tests.support import assert_same_rows, settings


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_lookup_join_preserves_all_rows_and_is_null_safe(spark, broadcast_bytes):
    entries = {None: "blank", 1: None} | {key: f"v{key}" for key in range(2, 12_000, 2)}
    keys = [None, None, *range(12_000), *[4] * 50]
    lookup_table = joins.measure_table(
        spark.createDataFrame(list(entries.items()), "key int, value string")
    )
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    with settings(spark, {joins.BROADCAST_BYTES_CONF: broadcast_bytes}):
        joined_df = joins.lookup_join(df, lookup_table, ["key"])
    assert_same_rows(joined_df, [(key, entries.get(key)) for key in keys])


@pytest.mark.usefixtures("without_broadcasts")
class TestWithOneKeyHoldingHalfOfAllRows:
    """Despite key skew, every partition must hold less than a third of the rows."""

    ROWS = 1_200_000

    @pytest.fixture
    def rows(self, spark):
        return spark.range(self.ROWS, numPartitions=64).selectExpr(
            "id", "id % 2 * id AS key"
        )

    def test_lookup_join(self, spark, rows):
        lookup_table = joins.measure_table(
            spark.range(self.ROWS).selectExpr("id AS key", "-id AS value")
        )
        assert (
            max_partition_size(joins.lookup_join(rows, lookup_table, ["key"]))
            < self.ROWS / 3
        )

    def test_group_aggregates(self, rows):
        counts_df = joins.with_group_aggregates(
            rows, ["key"], [count("*").alias("size")], "id"
        )
        assert max_partition_size(counts_df) < self.ROWS / 3

    def test_running_sums(self, rows):
        ordering = Ordering(("key",), integer_block(col("id")), "id")
        ranked_df = running_sums(rows, ordering, rank=lit(1))
        assert max_partition_size(ranked_df.filter("rank > 0")) < self.ROWS / 3
        assert ranked_df.filter("key = 0 AND rank != id / 2 + 1").isEmpty()


@pytest.mark.usefixtures("without_broadcasts")
def test_surrogate_keys_follow_code_point_order_across_partitions(spark):
    names = [
        "",
        " ",
        "Z",
        "a",
        "é",
        "\N{FULLWIDTH TILDE}",
        "\N{TEST TUBE}",
        *map(str, range(500)),
    ]
    members_df = spark.createDataFrame([(name,) for name in names], "name string")
    keyed_table = assign_surrogate_keys(members_df, "key", after=10)
    assert keyed_table.rows.rdd.getNumPartitions() > 1
    assert keyed_table.count == len(names)
    assert_same_rows(keyed_table.rows, enumerate(sorted(names), start=11))


def test_surrogate_key_overflow_raises(spark):
    with pytest.raises(OverflowError):
        assign_surrogate_keys(spark.range(2), "key", after=2**31 - 2)


def test_forward_fill_propagates_across_all_null_blocks(spark):
    rng, rows, expected = random.Random(1), [], []
    for group in ["a", "b", None]:
        positions = sorted(rng.sample(range(1000), 300))
        last_value = f"opening {positions[0]}"
        for position in positions:
            value = f"title {position}" if rng.random() < 0.02 else None
            last_value = value or last_value
            rows.append((group, position, value))
            expected.append((group, position, last_value))
    filled_df = forward_fill(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "part string, at int, value string"
        ),
        Ordering(("part",), expr("at div 10"), "at"),
        "filled",
        col("value"),
        opening=format_string("opening %d", "at"),
    )
    assert_same_rows(filled_df.select("part", "at", "filled"), expected)


def test_float_block_preserves_sort_order(spark):
    magnitudes = [0.0, 1e-45, 1e-30, 0.5, 0.99999, 1.0, 1.00001, 2.0, 100.0, 3e38]
    df = spark.createDataFrame(
        [(sign * x,) for x in magnitudes for sign in (1, -1)], "value float"
    )
    blocks = [
        row[1] for row in sorted(df.select("*", float_block(col("value"))).collect())
    ]
    assert blocks == sorted(blocks)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((700, leaf) for leaf in range(500, 600))]
    edges += [(900, 901), (901, 902), (902, 900), (901, 900), (950, 950)]
    expected = [
        (node, min(component))
        for component in find_components(edges)
        for node in sorted(component)[1:]
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert_same_rows(result_df, expected)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    words = (
        "".join(rng.choices("abc\N{TEST TUBE}", k=rng.randrange(8))) for _ in range(400)
    )
    texts = dict(enumerate(sorted(set(words))))
    pairs = itertools.combinations(texts, 2)
    expected = [
        (left, right)
        for left, right in pairs
        if one_edit_apart(texts[left], texts[right])
    ]
    edges_df = find_one_edit_edges(
        spark.createDataFrame(list(texts.items()), "node long, text string")
    )
    assert find_components(edges_df.collect()) == find_components(expected)


def test_gap_equal_to_timeout_continues_session(spark):
    """A daylight saving transition in the Spark session time zone must not affect the result."""
    start = datetime(2025, 3, 30, 1, 40)
    timeout = timedelta(minutes=30)
    next_start = start + 3 * timeout + timedelta(microseconds=1)
    timestamps = [start, start, start + timeout, start + 2 * timeout, next_start]
    events_df = spark.createDataFrame(
        [("n", ts) for ts in timestamps], "part string, at timestamp_ntz"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        sessions = sessionize(events_df, "part", "at", timeout, spread="at").collect()
    assert Counter(row.session_start for row in sessions) == {start: 4, next_start: 1}


def test_explode_key_range_repeats_rows_for_every_key_across_strides(spark):
    exploded_df = grids.explode_key_range(spark.range(2), "key", 0, 9000)
    assert_same_rows(exploded_df, itertools.product(range(2), range(9001)))
    assert grids.explode_key_range(spark.range(2), "key", 1, 0).isEmpty()
