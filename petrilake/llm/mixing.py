"""Resample a corpus to target domain weights using soft domain assignments.

A document of ``n`` tokens, sampled at rate ``r``, is expected to add ``r * n * p`` tokens to a
domain in which its posterior is ``p``. Starting from a uniform rate, projected gradient descent
with Nesterov momentum fits the rates to minimise the squared error against the domain targets.

The rates stay in a DataFrame. Each step runs one aggregation with a map-side combine and collects
only one value per domain, so domain skew has no effect. No Python runs on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from petrilake.functions.arithmetic import or_zero
from petrilake.llm.domains import DomainModel, predict_domain_posteriors
from petrilake.operators.joins import lookup_join, measure_table
from petrilake.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_STEPS_PER_CHECKPOINT = 6
_RANDOM_DRAW_RANGE = 1 << 53


@dataclass(frozen=True)
class MixTarget:
    """The target domain mixture, with a total size of ``epochs`` times the corpus.

    ``weights`` are relative, and omitted domains get zero weight. By default, a domain's weight is
    its current token count to the power ``flattening``, which upsamples small domains.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    epochs: float = 1.0

    def tokens(self, token_counts: Mapping[str, float]) -> dict[str, float]:
        weights = self.weights or {
            name: size**self.flattening for name, size in token_counts.items()
        }
        if unknown := set(weights) - set(token_counts):
            raise ValueError(f"no document belongs to the domains {sorted(unknown)}")
        if min(weights.values()) < 0 or not any(weights.values()):
            raise ValueError("weights must not be negative, and one must be positive")
        tokens_per_weight = (
            self.epochs * sum(token_counts.values()) / sum(weights.values())
        )
        return {name: weights.get(name, 0) * tokens_per_weight for name in token_counts}


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling ``rates``, with the target and expected token counts per domain.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``. ``copies`` is
    the rate stochastically rounded using a hash of the id, so its expected value equals the rate.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of the fitted documents ``copies`` times, with all columns unchanged."""
        copy_counts = measure_table(
            self.rates.filter("copies != 1").select("doc_id", "copies")
        )
        joined = lookup_join(
            docs.select("doc_id", struct("*").alias("row")), copy_counts, ["doc_id"]
        )
        copies = array_repeat(lit(0), coalesce("copies", lit(1)).cast("int"))
        return joined.select("row", explode(copies)).select("row.*")


def _sum_tokens_by_domain(
    df: DataFrame, domains: tuple[str, ...], rate: Column
) -> dict[str, float]:
    tokens = col("n_tokens") * rate
    sums = [or_zero(F.sum(tokens * col("posteriors")[i])) for i in range(len(domains))]
    return dict(zip(domains, df.agg(*sums).first())) if domains else {}


def _descend(
    rates: DataFrame,
    token_counts: dict[str, float],
    targets: dict[str, float],
    tolerance: float,
    most_steps: int,
) -> tuple[DataFrame, dict[str, float]]:
    """Minimise the sum of squared residuals, each divided by its domain's original token count.

    With this scaling and a token-weighted distance between rates, the curvature is at most 1, so
    a step size of 1 is safe. Totals are linear in the rates, so the totals at the Nesterov
    look-ahead point can be derived from the last two iterations without another pass.
    """
    domains, rate = tuple(token_counts), col("rate")
    rates = rates.withColumn("before", rate)
    prev_totals = totals = _sum_tokens_by_domain(rates, domains, rate)
    abs_tolerances = {
        name: tolerance * (targets[name] or token_counts[name]) for name in domains
    }
    for step in range(most_steps):
        if all(
            abs(totals[name] - targets[name]) <= abs_tolerances[name]
            for name in domains
        ):
            break
        momentum, gradient = step / (step + 3), lit(0.0)
        for i, name in enumerate(domains):
            residual = (
                totals[name]
                + momentum * (totals[name] - prev_totals[name])
                - targets[name]
            )
            gradient += col("posteriors")[i] * (residual / max(token_counts[name], 1.0))
        updated_rate = rate + momentum * (rate - col("before")) - gradient
        rates = rates.withColumns(
            {"rate": greatest(updated_rate, lit(0.0)), "before": rate}
        )
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint(rates)
        prev_totals, totals = totals, _sum_tokens_by_domain(rates, domains, rate)
    else:
        log.warning(
            "the closest mixture found has %s tokens instead of %s", totals, targets
        )
    return rates.drop("before"), totals


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    target: MixTarget = MixTarget(),
    tolerance: float = 1e-3,
    most_steps: int = 60,
    seed: int = 0,
) -> Mixture:
    """Fit nonnegative sampling rates until every domain is within ``tolerance`` of its target.

    Tokens are words, counted over the full text. If the targets are infeasible, log a warning and
    return the closest mixture after ``most_steps`` iterations. Null or empty text has no tokens
    and uniform posteriors. Documents with equal posteriors get the same rate. Rows that share an
    id, including null, are treated as one document with one rate. If there are no domains or no
    tokens, every rate is ``target.epochs``. Other columns are ignored; empty input has no rates.
    """
    rates = checkpoint(predict_domain_posteriors(docs, model)).withColumn(
        "rate", lit(float(target.epochs))
    )
    token_counts = _sum_tokens_by_domain(rates, model.domains, lit(1.0))
    targets = expected = token_counts
    if any(token_counts.values()):
        targets = target.tokens(token_counts)
        rates, expected = _descend(rates, token_counts, targets, tolerance, most_steps)
    random_draw = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_RANDOM_DRAW_RANGE))
        / _RANDOM_DRAW_RANGE
    )
    return Mixture(
        rates.withColumn("copies", floor(col("rate") + random_draw)), targets, expected
    )
