"""File-level landing audits: inventory, duplicate detection, header drift and release diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)

from petrilake.functions import names, text
from petrilake.operators.grids import union_by_name
from petrilake.operators.joins import (
    semi_join,
    measure_table,
    pinned,
    with_group_aggregates,
)
from petrilake.operators.ordered import running_sums
from petrilake.operators.parsing import file_order
from petrilake.plans.silver import parse_coverage
from petrilake.schemas import COVERAGE_METRICS
from petrilake.sources.deliveries import explode_delivery_lines, get_latest_deliveries
from petrilake.sources.families import MAPS, OTHER_FAMILY, filter_by_family, with_family
from petrilake.sources.workspace import checkpoint


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """List each file with its family, attributes parsed from its name, and line counts."""
    is_data = text.is_data_line(col("line_text"), col("header_token"))
    file_stats = (
        with_family(lines)
        .groupBy("file_path", "family")
        .agg(count("*").alias("line_count"), count_if(is_data).alias("data_lines"))
    )
    file_name = names.file_name("file_path")
    return file_stats.select(
        "file_path",
        coalesce("family", lit(OTHER_FAMILY)).alias("family"),
        names.year_from_file_name(file_name).alias("name_year"),
        nullif(names.specimen_from_file_name(file_name), lit("")).alias(
            "name_category"
        ),
        "line_count",
        when(col("family").isNotNull(), col("data_lines")).alias("data_lines"),
    )


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit fingerprint of each file's ordered lines, regardless of line numbering.

    Each line is hashed with its rank in the file. Combining the hashes is order-independent, so no
    task needs a whole file. The fingerprint detects accidental duplicates but is not cryptographic.
    Line numbers nearly always equal ranks, so only files with numbering gaps are sorted.
    """
    seeds = {"high": 1, "low": 2}
    hashes = {
        hash_col: xxhash64(lit(seed), "line_text") for hash_col, seed in seeds.items()
    }
    hashed = lines.withColumns(hashes).drop("line_text")

    def combine_hashes(df: DataFrame, rank_col: str) -> DataFrame:
        hash_parts = (bit_xor(xxhash64(rank_col, hash_col)) for hash_col in seeds)
        return df.groupBy("file_path").agg(
            count("*").alias("line_count"),
            format_string("%016x%016x", *hash_parts).alias("fingerprint"),
            ((F.min(rank_col) != 1) | (F.max(rank_col) != count("*"))).alias("skips"),
        )

    fingerprints = checkpoint(combine_hashes(hashed, "line_no"))
    files_with_gaps = measure_table(fingerprints.filter("skips").select("file_path"))
    if files_with_gaps.count:
        ranked = running_sums(
            semi_join(hashed, files_with_gaps), file_order(), rank=lit(1)
        )
        fingerprints = fingerprints.filter("NOT skips").union(
            combine_hashes(ranked, "rank")
        )
    return fingerprints.drop("skips")


def add_duplicate_stats(fingerprints: DataFrame) -> DataFrame:
    """Add the file count and the lexicographically first path for each fingerprint."""
    aggs = [count("*").alias("copies"), F.min("file_path").alias("first_copy")]
    with_stats = with_group_aggregates(
        fingerprints, ["fingerprint"], aggs, spread="file_path"
    )
    return with_stats.select(*fingerprints.columns, "copies", "first_copy")


def classify_headers(lines: DataFrame) -> DataFrame:
    """Classify each file's header by comparing it with its family's most frequent header.

    The loads read cells by position, so a ``reordered`` header puts values in the wrong columns.
    """
    line = col("line_text")
    header = col("clean_header")
    expected_header = col("usual")
    is_header_candidate = text.is_header(line, col("header_token"))
    first_header = min_by(line, when(line.isNotNull(), col("line_no")))
    headers = (
        with_family(lines)
        .filter(col("family").isNotNull())
        .groupBy(
            "file_path", "family", when(is_header_candidate, line).alias("line_text")
        )
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("file_path", "family")
        .agg(text.normalise_header(first_header).alias("clean_header"))
    )
    header_by_family = (
        headers.groupBy("family", "clean_header")
        .agg((-count(header)).alias("rarity"))
        .groupBy("family")
        .agg(F.min(struct("rarity", "clean_header"))["clean_header"].alias("usual"))
    )
    has_same_columns = sort_array(text.split_cells(header)) == sort_array(
        text.split_cells(expected_header)
    )
    header_status = (
        when(header.isNull(), "missing")
        .when(header == expected_header, "usual")
        .when(has_same_columns, "reordered")
        .otherwise("different")
    )
    joined = headers.join(broadcast(header_by_family), "family", "left")
    return joined.select(*headers.columns, header_status.alias("verdict"))


def diff_coverage_release(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the areas that a release adds, removes or revises in each delivered coverage file.

    Old and new rows are compared as multisets of parsed values, ignoring row order and quoting.
    """
    coverage_deliveries = filter_by_family(deliveries, MAPS)
    old_lines = semi_join(
        filter_by_family(lines, MAPS),
        pinned(coverage_deliveries.select("file_path").distinct()),
    )
    new_lines = explode_delivery_lines(get_latest_deliveries(coverage_deliveries))
    is_new = col("is_new")
    all_lines = union_by_name(
        old_lines.withColumn("is_new", lit(False)),
        new_lines.withColumn("is_new", lit(True)),
    )
    area_diffs = (
        parse_coverage(all_lines)
        .groupBy("file_path", "area_name", *COVERAGE_METRICS)
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
        .groupBy("file_path", "area_name")
        .agg(
            bool_or(col("old") != col("new")).alias("differs"),
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            expr("sum(nullif(old, 0) * total_isolates)").alias("old_isolates"),
            expr("sum(nullif(new, 0) * total_isolates)").alias("new_isolates"),
        )
    )
    change_kind = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("revised")
    )
    return area_diffs.filter("differs").select(
        "file_path",
        "area_name",
        change_kind.alias("change_kind"),
        "old_rows",
        "new_rows",
        "old_isolates",
        "new_isolates",
    )
