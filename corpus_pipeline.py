"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the document schema and pass through any extra columns, regardless
of name. Every stage processes texts without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from petrilake.llm import recipes
from petrilake.llm.near_duplicates import drop_near_duplicates
from petrilake.llm.packing import place_pieces
from petrilake.llm.quality import filter_by_quality
from petrilake.llm.recipes import read_corpus_table
from petrilake.llm.secret_scan import redact_secrets
from petrilake.sources.workspace import new_location

# Python workers are reused across tasks and retain the memory allocated for their largest batch.
_ARROW_BATCH_SIZE_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "2000000")


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from Spark's 64 MB default, unless explicitly set."""
    if spark.conf.get(_ARROW_BATCH_SIZE_CONFIG[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_SIZE_CONFIG)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive or dissimilar to those labelled as good.

    Null and empty texts are dropped; nulls in other columns have no effect. Scores equal to the
    threshold pass, and duplicate rows are kept or dropped together. As the first stage, this also
    lowers the session's default Arrow batch size.
    """
    _set_default_arrow_batch_size(spark)
    return filter_by_quality(
        docs,
        recipes.build_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    The similarity threshold is inclusive. Null and empty texts never match another text. All rows
    with a null id are kept; otherwise at most one row is kept per id.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text keeps its ``n_chars``, a null ``source`` is
    treated as empty, and candidates scoring at or above the threshold are redacted.
    """
    redacted_df = redact_secrets(
        docs, recipes.build_starter_secret_model(docs), path_column="source"
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample common languages and upsample rare ones. Upsampled rows keep their ``doc_id``.

    Languages are inferred from the text; non-null ``lang`` values serve only as training labels.
    Null and empty texts are assigned to all languages equally, and documents with equal language
    shares get the same sampling rate. Rows with the same id, including null, are sampled together.
    Without labels, every row is kept exactly once.
    """
    return recipes.build_language_mixture(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each chunk a position in a sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows and null ids are
    packed independently, ties in chunk length are broken by hash, and extra columns are dropped.
    """
    return place_pieces(recipes.build_training_pieces(docs), recipes.SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_corpus_table(spark, output_dir, name)
    return docs
