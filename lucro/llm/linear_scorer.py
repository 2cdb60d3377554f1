"""A softmax model over hashed words and word endings, trained on a bounded sample and applied to whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.bpe_codec import groups
from lucro.llm.text_hashing import word_hashes

BUCKETS = 1 << 15


def _buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of its ending, and where each text's buckets begin."""
    words, at = word_hashes(texts, endings=True)
    return (words >> np.uint64(49)).astype(np.int64), at


@dataclass
class LinearScorer:
    """``weights`` is (BUCKETS, classes); a text's score adds its words' weights over the root of their number."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
        sizes = np.diff(at)
        full = np.flatnonzero(sizes)
        scores = np.zeros((len(sizes), len(self.bias)))
        if len(full):
            scores[full] = np.add.reduceat(self.weights[buckets], at[:-1][full], axis=0) / np.sqrt(sizes[full])[:, None]
        scores += self.bias
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_scorer(sample: DataFrame, classes: int, epochs: int = 12, seed: int = 5) -> LinearScorer:
    """Train on a bounded sample: ``text`` and ``target``, an array with the probability of each class.

    Only the words' bucket numbers reach the driver, not the texts.
    """

    @F.arrow_udf("array<int>")
    def buckets_of(texts: pa.Array) -> pa.Array:
        parts = []
        for group in groups(texts):
            buckets, at = _buckets(group)
            parts.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(buckets.astype(np.int32))))
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    rows = sample.select(buckets_of("text").alias("b"), "target").toArrow().to_pylist()
    rows = sorted(((r["b"], r["target"]) for r in rows if r["b"]), key=lambda r: (len(r[0]), r))
    model, rng = LinearScorer(np.zeros((BUCKETS, classes), np.float32), np.zeros(classes)), np.random.default_rng(seed)
    if not rows:
        return model
    words, targets = [np.array(b) for b, _ in rows], np.array([t for _, t in rows])
    memory, bias_memory = np.full_like(model.weights, 1e-3), np.full(classes, 1e-3)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 32)):
            buckets = np.concatenate([words[i] for i in batch])
            sizes = np.array([len(words[i]) for i in batch])
            error = (model.probabilities(buckets, np.concatenate(([0], np.cumsum(sizes)))) - targets[batch]) / len(batch)
            spread = np.repeat(error / np.sqrt(sizes)[:, None], sizes, axis=0)
            touched, place = np.unique(buckets, return_inverse=True)
            step = np.stack([np.bincount(place, spread[:, k], len(touched)) for k in range(classes)], axis=1)
            memory[touched] += step * step
            model.weights[touched] -= 0.1 * step / np.sqrt(memory[touched])
            bias_memory += error.sum(axis=0) ** 2
            model.bias -= 0.1 * error.sum(axis=0) / np.sqrt(bias_memory)
    return model


def score_text(text: Column, model: LinearScorer) -> Column:
    """Struct of ``n_words`` and ``p``, the probability of each class; a text without words gets the model's prior."""

    @F.arrow_udf("n_words long, p array<double>")
    def score(texts: pa.Array) -> pa.Array:
        sizes, shares = [np.zeros(0, np.int64)], [np.zeros((0, len(model.bias)))]
        for group in groups(texts):
            buckets, at = _buckets(group)
            sizes.append(np.diff(at) // 2)
            shares.append(model.probabilities(buckets, at))
        p = np.concatenate(shares)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]), pa.array(p.ravel()))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), lists], ["n_words", "p"])

    return score(text)
