"""Queries that run the corpus operators with production settings on a folder of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) for manually reviewed documents, ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    crc32,
    get,
    lit,
    map_from_arrays,
    to_json,
)

from petrilake.llm import recipes
from petrilake.llm.language import fit_language_model, predict_languages
from petrilake.llm.licenses import LicenseScan
from petrilake.llm.near_duplicates import TokenGroupIndex
from petrilake.llm.neighbours import find_nearest_neighbours
from petrilake.llm.packing import place_pieces
from petrilake.llm.quality import assess_quality
from petrilake.llm.recipes import read_corpus_table
from petrilake.llm.secret_scan import scan_secrets
from petrilake.llm.warc import WebArchive
from petrilake.sources.workspace import new_location


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back the record metadata."""
    archive = WebArchive(spark, output_path or new_location(spark, "web-archive"))
    archive.write(read_corpus_table(spark, folder, "pages"))
    columns = [
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    ]
    return archive.read().select("page_id", *columns)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licences whose phrases or notices it contains."""
    return LicenseScan(read_corpus_table(spark, folder, "documents")).summary()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a third (``held_out``) from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = predict_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate and secret counts per document, with secret locations as JSON."""
    docs = read_corpus_table(spark, folder, "documents")
    scan_results = scan_secrets(
        docs, recipes.build_starter_secret_model(docs), path_column="source"
    )
    return scan_results.withColumn("secrets", to_json("secrets"))


def document_sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target language mixture."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    mixture = recipes.build_language_mixture(docs, labels)
    domains = array(*map(lit, mixture.targets)).cast("array<string>")
    max_posterior = array_max("posteriors")
    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        get(domains, array_position("posteriors", max_posterior).cast("int") - 1).alias(
            "domain"
        ),
        max_posterior.alias("membership"),
        "rate",
        "copies",
        to_json(map_from_arrays(domains, "posteriors")).alias("posteriors"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's placement and checksum."""
    pieces = recipes.build_training_pieces(
        read_corpus_table(spark, folder, "documents"), tokenizer_dir
    )
    return place_pieces(pieces.drop("ids"), recipes.SEQUENCE_LENGTH)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents linked by five-word shingle similarity >= 0.75."""
    return TokenGroupIndex(read_corpus_table(spark, folder, "documents")).components()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics per document and flag those resembling the trusted documents."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return assess_quality(docs, recipes.build_quality_model(docs, labels))
