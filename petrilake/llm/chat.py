"""Chat formatting by prefix-target expansion: one training example per assistant turn.

A turn is formatted as ``<turn>role<says>text</turn>``. Marker-like sequences in roles and texts
are escaped with an extra backslash after the ``<``. Escaping is reversible, prevents turn
injection, and leaves all other text unchanged.

Each example repeats all earlier turns, so output size is quadratic in conversation length. Long
conversations are therefore distributed across tasks in chunks of 512 consecutive turns, indexed by
the ``volume`` column. Each chunk receives the text of all earlier chunks, so chunking affects only
where an example is built, not its content. A chunk collects no more of a conversation than an
example ending at its last turn would need anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from petrilake.llm.texts import sanitise_text
from petrilake.operators.joins import flag_matching_keys, pinned
from petrilake.operators.ordered import Ordering, running_sums
from petrilake.sources.workspace import checkpoint

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|says|/turn)>)"
_END_TURN_SENTINEL = 2**63 - 1


def escape_markers(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape_markers(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _format_turn(turn: Column) -> Column:
    role = escape_markers(turn["role"])
    text = escape_markers(turn["text"])
    return concat(lit(OPEN), role, lit(SAYS), text, lit(CLOSE))


def _chunk_turns_by_position(turns_df: DataFrame, volume_turns: int) -> DataFrame:
    """Return one row per chunk (``volume``) with its sorted ``turns``.

    ``volumes`` is the number of chunks in the conversation. Distinct turns are counted and evenly
    range-partitioned. Duplicates are shuffled as one row per chunk, so even extreme skew from a
    single repeated row is spread across many tasks.
    """
    counts_df = turns_df.groupBy("conv_id", "turn").count().orderBy("conv_id", "turn")
    # Range partition bounds are sampled, so checkpoint to keep them stable across retries.
    partitioned_df = checkpoint(counts_df.withColumn("part", spark_partition_id()))
    chunk_ids = expr(
        f"sequence((stop - count) div {volume_turns}, (stop - 1) div {volume_turns})"
    )
    start = col("volume") * volume_turns
    copies = least("stop", start + volume_turns) - greatest(expr("stop - count"), start)
    runs = sort_array(collect_list(struct("turn", copies.cast("int").alias("copies"))))
    expanded_runs = transform(
        runs, lambda run: array_repeat(run["turn"], run["copies"])
    )
    return (
        running_sums(
            partitioned_df, Ordering(("conv_id",), "part", "turn"), stop=col("count")
        )
        .withColumn("volume", explode(chunk_ids))
        .withColumn("volumes", expr(f"(stop_total - 1) div {volume_turns} + 1"))
        .groupBy("conv_id", "volume", "volumes")
        .agg(flatten(expanded_runs).alias("turns"))
    )


def _add_contexts(chunks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``context`` column with the formatted text of the conversation's earlier chunks."""
    is_current_chunk = col("volume") == col("reader")
    replicated_df = (
        chunks_df.withColumn("text", array_join(transform("turns", _format_turn), ""))
        .withColumn("reader", explode(sequence("volume", col("volumes") - 1)))
        .select(
            "conv_id",
            col("reader").alias("volume"),
            "volumes",
            when(is_current_chunk, col("turns")).alias("turns"),
            when(~is_current_chunk, struct("volume", "text")).alias("earlier"),
        )
    )
    context = array_join(sort_array(collect_list("earlier"))["text"], "")
    # Repartition explicitly: Spark would size tasks by input, which is far smaller than the output.
    return (
        replicated_df.repartition(num_partitions, "conv_id", "volume")
        .groupBy("conv_id", "volume", "volumes")
        .agg(first("turns", ignorenulls=True).alias("turns"), context.alias("context"))
    )


def _chunk_conversations(conversations_df: DataFrame, volume_turns: int) -> DataFrame:
    """Split conversations into chunks, each with its ``turns`` and preceding ``context``."""
    turn_number = coalesce(col("turn").cast("long"), lit(_END_TURN_SENTINEL)).alias(
        "number"
    )
    turns_df = conversations_df.select(
        col("conv_id").cast("long"),
        struct(turn_number, sanitise_text("role"), sanitise_text()).alias("turn"),
    )
    long_convs = pinned(
        turns_df.groupBy("conv_id").count().filter(col("count") > volume_turns)
    )
    turns_df = flag_matching_keys(turns_df, long_convs.only("conv_id"), "is_long")
    short_convs_df = (
        turns_df.filter("NOT is_long")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .selectExpr(
            "conv_id", "0L AS volume", "1L AS volumes", "turns", "'' AS context"
        )
    )
    if not long_convs.count:
        return short_convs_df
    (num_chunks,) = long_convs.rows.select(
        F.sum(ceil(col("count") / volume_turns))
    ).first()
    chunks_df = _chunk_turns_by_position(turns_df.filter("is_long"), volume_turns)
    return short_convs_df.unionByName(_add_contexts(chunks_df, num_chunks))


def expand_examples(
    conversations_df: DataFrame, target_role: str = "assistant", volume_turns: int = 512
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Each example has a ``conv_id`` and a ``text`` containing a reply and all preceding turns. Its
    loss mask, ``[loss_start, loss_end)`` in code points, covers only that reply's text.
    ``is_whole`` flags the example containing the full conversation. If it does not end in a reply,
    its mask is empty: a trainer may skip it, but no turn is lost. ``volume`` is the chunk in which
    the example ends and ``volumes`` is the chunk count; ``volume_turns`` affects only these two.

    Null roles and texts become empty strings, and long texts are not truncated. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept. Null ids form one
    conversation. Other columns are ignored, and empty input gives an empty result.
    """
    turns = col("turns")
    is_last_chunk = col("volume") + 1 == col("volumes")

    def build_boundary(turn: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("n_turns"),
            when(
                turn["role"] == target_role, length(escape_markers(turn["text"]))
            ).alias("reply"),
            (is_last_chunk & (index + 1 == size(turns))).alias("is_whole"),
        )

    boundaries = F.filter(
        transform(turns, build_boundary), lambda x: x.reply.isNotNull() | x.is_whole
    )
    return (
        _chunk_conversations(conversations_df, volume_turns)
        .withColumns(
            {"marked": transform(turns, _format_turn), "offset": length("context")}
        )
        .select(
            "conv_id",
            "volume",
            "volumes",
            "context",
            "offset",
            "marked",
            inline(boundaries),
        )
        .withColumn("own", array_join(F.slice("marked", 1, col("n_turns")), ""))
        .withColumn("text", concat("context", "own"))
        .withColumn("loss_end", col("offset") + length("own") - len(CLOSE))
        .withColumn("loss_start", expr("loss_end - coalesce(reply, 0)"))
        .select(
            "conv_id", "volume", "volumes", "text", "loss_start", "loss_end", "is_whole"
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted: Column) -> Column:
        parts = split(substr(formatted, lit(len(OPEN) + 1)), SAYS)
        return struct(
            unescape_markers(parts[0]).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return transform(array_remove(split(text, CLOSE), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape_markers(substr(col("text"), start + 1, end - start))


def compute_conversation_digests(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to verify that no text was lost or leaked.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` are the length and hash of all target text in order. ``formatted_chars`` is
    the total length of the example texts.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    # Drop the full texts before the aggregation, which may sort its input and spill to disk.
    parsed_df = examples_df.select(
        "conv_id",
        when(col("is_whole"), parse_turns(col("text"))).alias("turns"),
        struct("loss_end", extract_trained_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    return (
        parsed_df.groupBy("conv_id")
        .agg(
            F.max(array_size("turns")).cast("long").alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
        )
    )
