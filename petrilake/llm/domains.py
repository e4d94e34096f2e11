"""A naive Bayes classifier over hashed words that predicts domain probabilities per document.

Training and prediction use only joins and aggregations, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    pmod,
    split,
    when,
)

from petrilake.functions.arithmetic import or_zero
from petrilake.llm.bounds import sample_by_hash
from petrilake.sources.workspace import checkpoint

_NUM_BUCKETS = 1 << 16
_MAX_DOMAINS = 64

# Naive Bayes treats words as independent, which would collapse each posterior onto one domain.
# Logits are therefore the mean per-word log-likelihood times a word count capped at this value.
_EVIDENCE_WORDS = 8


@dataclass(frozen=True)
class DomainModel:
    """Log-likelihoods (``evidence``) of each word ``bucket``, in the order of ``domains``."""

    domains: tuple[str, ...]
    buckets: DataFrame


def _explode_word_buckets(docs_df: DataFrame, key: str) -> DataFrame:
    """Return one row per word and at least one per text. ``bucket`` is null if there is no word."""
    words = explode_outer(split(col("text").cast("string"), r"\s"))
    bucket = when(col("word") != "", pmod(F.hash("word"), lit(_NUM_BUCKETS)))
    return docs_df.select(key, words.alias("word")).select(key, bucket.alias("bucket"))


def fit_domain_model(
    docs_df: DataFrame, labels_df: DataFrame, max_labels: int = 20_000
) -> DomainModel:
    """Fit the model on ``docs_df``, joined on ``doc_id`` to the ``domain`` in ``labels_df``.

    At most ``max_labels`` labels are sampled by hash. Labels are deduplicated, and those with a
    null id or domain are dropped. The model is limited to 65,536 buckets by 64 domains.
    """
    valid_labels_df = labels_df.select("doc_id", col("domain").cast("string")).dropna()
    sample_df = sample_by_hash(valid_labels_df, max_labels)
    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    words_df = _explode_word_buckets(labelled_df, "domain").dropna()
    counts_df = checkpoint(words_df.groupBy("domain", "bucket").count())
    totals = dict(counts_df.groupBy("domain").sum("count").head(_MAX_DOMAINS + 1))
    if len(totals) > _MAX_DOMAINS:
        raise ValueError(f"the labels name more than {_MAX_DOMAINS} domains")

    def compute_log_likelihood(domain: str) -> Column:
        word_count = or_zero(F.sum(when(col("domain") == domain, col("count"))))
        # Use the same smoothing term for every domain, so an unseen word favours none of them.
        return log(word_count / totals[domain] + len(totals) / sum(totals.values()))

    domains = tuple(sorted(totals))
    log_likelihoods = (
        array(*map(compute_log_likelihood, domains))
        .cast("array<double>")
        .alias("evidence")
    )
    return DomainModel(domains, counts_df.groupBy("bucket").agg(log_likelihoods))


def predict_domain_posteriors(docs_df: DataFrame, model: DomainModel) -> DataFrame:
    """Return the word count (``n_tokens``) and domain ``posteriors`` for each ``doc_id``.

    Posteriors follow the order of ``model.domains``. The prior is uniform, so a text that is null
    or has no known words gets uniform posteriors. Rows with the same id, including null, are
    treated as one document.
    """
    num_known = count("evidence")
    sums = [
        or_zero(F.sum(col("evidence")[index])) for index in range(len(model.domains))
    ]
    logits = [
        total * _EVIDENCE_WORDS / greatest(num_known, lit(_EVIDENCE_WORDS))
        for total in sums
    ]
    return (
        _explode_word_buckets(docs_df, "doc_id")
        .join(broadcast(model.buckets), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            count("bucket").alias("n_tokens"),
            array(*logits).cast("array<double>").alias("logits"),
        )
        .withColumn(
            "odds", expr("transform(logits, logit -> exp(logit - array_max(logits)))")
        )
        .withColumn("total", expr("aggregate(odds, 0D, (total, own) -> total + own)"))
        .selectExpr(
            "doc_id", "n_tokens", "transform(odds, own -> own / total) AS posteriors"
        )
    )
