"""Production settings and builders shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from petrilake.llm.domains import fit_domain_model
from petrilake.llm.mixing import Mixture, fit_mixture
from petrilake.llm.packing import tokenize_into_pieces
from petrilake.llm.quality import QualityModel, fit_quality_model
from petrilake.llm.secret_examples import generate_synthetic_findings
from petrilake.llm.secret_scan import (
    SecretModel,
    build_common_word_dictionary,
    fit_secret_model,
)
from petrilake.operators.joins import semi_join, pinned
from petrilake.sources.storage import literal

SEQUENCE_LENGTH = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(literal(f"{folder}/{table_name}.parquet"))


def build_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model, trusting documents labelled high quality and not flagged as toxic."""
    trusted_ids = (
        labels.filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
        .dropna()
        .distinct()
    )
    return fit_quality_model(
        semi_join(docs.select("doc_id", "text"), pinned(trusted_ids)), docs
    )


def build_starter_secret_model(docs: DataFrame) -> SecretModel:
    """Fit a secret classifier on synthetic data, for a corpus with no reviewed findings yet."""
    dictionary = build_common_word_dictionary(docs)
    return fit_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def build_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Weight each language by the square root of its size, using a model of labelled documents."""
    languages = docs.select("doc_id", col("lang").alias("domain"))
    labelled = languages.join(labels.select("doc_id"), "doc_id", "left_semi")
    return fit_mixture(docs, fit_domain_model(docs, labelled))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with checksums, using ``$TOKENIZER_DIR`` by default."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
