"""Mix documents to target weights of domains they belong to only in part.

A classifier learned from a labelled table gives each document a probability of
every domain.  Projected gradient descent then finds a rate for each document,
how often it should appear in the mix, such that the expected tokens of each
domain meet their target.  Documents stay distributed: an iteration is one
aggregate over a table of token counts and probabilities, and only as many
numbers as there are domains travel back and forth.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.components import saved
from lucro.llm.linear_scorer import fit_scorer, score_text

TRAINING_ROWS = 4000


def domain_shares(rows: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text",
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(``id``, ``n_tokens``, ``p``) of each row: its words, and its probability of each domain.

    ``labelled`` has ``key`` and ``domain``.  At most ``training_rows`` of the rows
    that it names are used, chosen by a hash of the key before their texts are
    read; equal texts of one domain count once.  Rows without text or with another
    domain are left out.
    """
    labels = labelled.where(F.col("domain").isin(domains)).groupBy(F.col(key).alias("_id")).agg(F.min("domain").alias("_domain"))
    known = labels.join(rows.where(F.col(text).isNotNull()).select(F.col(key).alias("_id")), "_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(training_rows)
    sample = rows.join(F.broadcast(chosen), F.col(key) == F.col("_id")).select(F.col(text).alias("text"), "_domain").distinct().select(
        "text", F.array(*[(F.col("_domain") == d).cast("double") for d in domains]).alias("target"))
    scored = rows.select(F.col(key).alias("id"), score_text(F.col(text), fit_scorer(sample, len(domains))).alias("s"))
    return scored.select("id", F.col("s.n_words").alias("n_tokens"), "s.p")


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after the steps so far: each moves it against its domains' surplus, never below ``least``."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col("p")[k] * float(u) for k, u in enumerate(step)), F.lit(0.0))
        rate = F.greatest(rate - move, F.lit(float(least)))
    return rate


def fit_rates(shares: DataFrame, weights: dict[str, float], least: float = 0.0, tolerance: float = 1e-4,
              iterations: int = 100) -> DataFrame:
    """Add ``rate`` to the result of ``domain_shares``.

    ``weights`` gives each domain's target share of the tokens, in the order
    of the domains.  The mix has as many tokens as the documents; with a
    ``least`` rate above 0 it has as many as it takes for no domain to shrink.
    Targets that no rates can meet are approached until the projected gradient
    vanishes: no document's rate can move to bring them closer.  The surplus is
    weighted by the inverse of the domains' overlap in the documents whose rates
    can move, so neither shared documents nor rates at ``least`` slow the descent down.
    """
    target = np.array(list(weights.values()), float) / sum(weights.values())
    size, steps = len(target), []
    n, p = F.col("n_tokens"), F.col("p")

    def sums(rows: DataFrame, *terms: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in rows.agg(*map(F.sum, terms)).first()], float)

    held = sums(shares, *[n * p[k] for k in range(size)])
    total = (held / target.clip(1e-9)).max() if least > 0 else held.sum()
    for _ in range(iterations if held.sum() else 0):
        rated = shares.withColumn("r", _rate(steps, least))
        surplus = sums(rated, *[F.col("r") * n * p[k] for k in range(size)]) - total * target
        if np.abs(surplus).max() / total <= tolerance:
            break
        fall = sum((p[k] * float(x) for k, x in enumerate(surplus / total)), F.lit(0.0))
        movable = ((F.col("r") > least) | (fall < 0)).cast("double")
        gradient, *overlap = sums(rated, n * F.abs(F.col("r") - F.greatest(F.col("r") - fall, F.lit(float(least)))),
                                  *[movable * n * p[k] * p[j] for k in range(size) for j in range(size)])
        if gradient / total <= tolerance / 100:
            break
        steps.append(np.linalg.solve(np.reshape(overlap, (size, size)) + np.eye(size) * held.sum() * 1e-6, surplus))
    return shares.withColumn("rate", _rate(steps, least))


def repeated(rows: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each row as often as its rate says.

    The fraction of a rate is settled by a hash of the id, so a run can be
    repeated.  Rows without an id appear once.
    """
    draw = F.pmod(F.xxhash64("id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    other = rates.where("id is not null").groupBy("id").agg(F.max("rate").alias("rate")).select(
        F.col("id").alias("_mix_id"), F.floor(F.col("rate") + draw).cast("int").alias("_copies")).where("_copies <> 1")
    joined = rows.join(other, rows[key] == other["_mix_id"], "left")
    copies = F.coalesce("_copies", F.lit(1))
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*[rows[c] for c in rows.columns])


def mix(rows: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0, key: str = "doc_id") -> DataFrame:
    """(``id``, ``n_tokens``, ``p``, ``rate``) of each row, fitted to the target weights."""
    return fit_rates(saved(domain_shares(rows, labelled, list(weights), key), "shares"), weights, least)
