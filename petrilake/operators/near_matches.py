"""Fuzzy matching of strings at edit distance one, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    left,
    lit,
    sequence,
    substr,
    xxhash64,
)


def find_one_edit_edges(df: DataFrame) -> DataFrame:
    """Return ``node``-``other`` edges that connect all distinct ``text`` values one edit apart.

    Each blocking key is the prefix and suffix around either one code point or an insertion point.
    Two strings differ by one insertion, deletion or substitution if and only if they share a key.
    All strings with the same key therefore match, so an edge from each to the minimum node is
    enough. The number of possible code points bounds the strings per key, and so the window size.
    Keys are shuffled as 128-bit hashes, so shuffle size is linear in string length, not quadratic.
    """
    text = col("text")
    position = col("cut")
    length = F.length("text")
    edit_positions = (
        df.withColumn("width", explode(array(lit(0), lit(1))))
        .filter(length >= col("width"))
        .withColumn("cut", explode(sequence(lit(0), length - col("width"))))
    )
    prefix = left(text, position)
    suffix = substr(text, position + col("width") + 1)
    blocking_keys = edit_positions.select(
        "node",
        xxhash64(prefix, suffix).alias("high"),
        xxhash64(position, suffix, prefix).alias("low"),
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return blocking_keys.select("node", min_node.alias("other")).filter(
        col("node") != col("other")
    )
