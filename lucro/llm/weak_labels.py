"""A quality classifier trained without hand-made labels.

Overlapping heuristics vote on each document: good, bad or no opinion.
Expectation-maximisation estimates how often each heuristic is right from how
they agree, using the counts of all vote patterns in the corpus.  The resulting
probabilities label a sample that trains a linear model over hashed words, and
that model scores every document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lucro.llm.components import saved
from lucro.llm.linear_scorer import fit_scorer, score_text
from lucro.llm.quality_rules import text_measures

TRAINING_ROWS = 4000
#: When each heuristic calls a document bad, and when good; in between it has no opinion.
HEURISTICS = {
    "length": ("n_words < 5", "n_words >= 50"),
    "symbols": ("n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"),
    "plain_words": ("n_plain < 0.7 * n_words", "n_plain >= 0.9 * n_words"),
    "lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    "phrases": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.15 * n_words"),
    "word_length": ("word_chars < 3 * n_words or word_chars > 12 * n_words", "word_chars between 4 * n_words and 9 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    "sentences": ("n_stops < 0.01 * n_words or n_stops > 0.5 * n_words", "n_stops between 0.02 * n_words and 0.3 * n_words"),
}
#: A word of letters, with usual punctuation around it.
PLAIN_WORD = r"(?<!\S)[(\"'“„]*+\p{L}[\p{L}\p{M}'’-]*+[.,;:!?)\"'”]*+(?!\S)"


def heuristic_votes(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``votes``: for each heuristic 0 (bad), 1 (no opinion) or 2 (good)."""
    counted = text_measures(rows.withColumn("n_capitals", F.regexp_count(text, F.lit("[A-Z]")))
                            .withColumn("n_stops", F.regexp_count(text, F.lit("[.!?]")))
                            .withColumn("n_plain", F.regexp_count(text, F.lit(PLAIN_WORD))), text)
    votes = [F.when(F.expr(bad), 0).when(F.expr(good), 2).otherwise(1) for bad, good in HEURISTICS.values()]
    return counted.withColumn("votes", F.array(*votes)).drop("n_capitals", "n_stops", "n_plain")


#: Votes (bad, good) expected on good and on bad documents before any are seen.
EXPECTED = ((0.002, 0.998), (0.2, 0.8))
#: As many documents of each kind stand behind that expectation, whatever the size of the corpus.
EXPECTED_DOCUMENTS = 10


def fit_votes(patterns: np.ndarray, counts: np.ndarray, iterations: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    Starts with documents that have a bad vote as likely bad, then alternates
    between estimating each heuristic's votes on good and bad documents and
    re-labelling.  No opinion counts neither way.
    """
    good = np.where((patterns == 0).any(axis=1), 0.05, 0.95)
    hot = patterns[:, :, None] == np.array([0, 2])
    for _ in range(iterations):
        logs = []
        for share, expected in zip((good, 1 - good), EXPECTED):
            weight = share * counts
            table = np.einsum("n,nhv->hv", weight, hot) + np.array(expected) * EXPECTED_DOCUMENTS
            logs.append(np.log(weight.sum() + 1) + np.einsum("nhv,hv->n", hot, np.log(table / table.sum(axis=1, keepdims=True))))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            return new
        good = new
    return good


def classify_quality(rows: DataFrame, key: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(``key``, ``label``, ``score``, ``kept``) of each row.

    ``label`` is the probability of being good by the votes alone, ``score`` by
    the trained model, and ``kept`` tells whether their mean reaches one half.
    A missing text counts as empty.
    """
    texts = rows.select(key, text)
    votes = saved(heuristic_votes(texts, text).select(key, "votes"), "votes")
    patterns = votes.groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** number of heuristics
    if not patterns:
        return votes.select(key, F.lit(0.0).alias("label"), F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    good = fit_votes(np.array([p["votes"] for p in patterns]), np.array([p["count"] for p in patterns], float))
    labels = rows.sparkSession.createDataFrame(
        [(p["votes"], float(g)) for p, g in zip(patterns, good)], "votes array<int>, label double")
    labelled = votes.join(F.broadcast(labels), "votes").select(F.col(key).alias("_id"), "label")
    chosen = labelled.where("_id is not null").orderBy(F.xxhash64("_id"), "label").limit(training_rows)
    sample = texts.join(F.broadcast(chosen), F.col(key) == F.col("_id")).select(
        F.col(text).alias("text"), F.array(1 - F.col("label"), "label").alias("target"))
    model = fit_scorer(sample, classes=2)
    scored = texts.select(key, score_text(F.col(text), model)["p"][1].alias("score"))
    joined = scored.join(labelled.groupBy("_id").agg(F.min("label").alias("label")), F.col(key).eqNullSafe(F.col("_id")))
    return joined.select(key, "label", "score", ((F.col("label") + F.col("score")) / 2 >= 0.5).alias("kept"))
