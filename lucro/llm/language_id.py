"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; each
filter keeps its strongest response in a window (max pooling) and a softmax
turns the responses into language probabilities.  The network is trained in
numpy on a bounded sample of labelled texts and then applied to every window
of every text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.llm.bpe_codec import groups

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
UNDETERMINED = "und"
#: Bytes that belong to letters: ASCII letters and every byte of a longer code point.
_LETTER = np.array([chr(b).isalpha() and b < 128 or b > 127 for b in range(256)], np.float32)


@dataclass
class ByteConvNet:
    """Weights: ``filters[w]`` is (width, 256, FILTERS), ``dense`` maps pooled responses to languages."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    pairs: list[np.ndarray] = field(default_factory=list)

    def prepare(self) -> None:
        """Sum each filter's weights over adjacent bytes, so a width costs half the lookups."""
        self.pairs = [(f[0::2, :, None] + f[1::2, None]).reshape(-1, 65536, FILTERS) for f in self.filters]

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each window of bytes."""
        if not self.pairs:
            self.prepare()
        out = np.empty((len(windows), len(self.filters) * FILTERS), np.float32)
        for at in range(0, len(windows), 64):
            block = windows[at:at + 64].astype(np.int32)
            pair = block[:, :-1] * 256 + block[:, 1:]
            for w, tables in enumerate(self.pairs):
                span = WINDOW - 2 * len(tables) + 1
                response = tables[0].take(pair[:, :span], axis=0)
                for k in range(1, len(tables)):
                    response += tables[k].take(pair[:, 2 * k:2 * k + span], axis=0)
                out[at:at + 64, w * FILTERS:(w + 1) * FILTERS] = response.max(axis=1)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.pooled(windows), 0) @ self.dense + self.bias)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the mean over its windows, weighted by their letters."""
        raw = [(text or "").encode() for text in texts]
        counts = np.array([-(-len(r) // WINDOW) for r in raw], np.int64)
        total = np.zeros((len(raw), len(self.languages) + 1), np.float64)
        if counts.sum() and self.languages:
            data = np.frombuffer(b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts)), np.uint8)
            windows = data.reshape(-1, WINDOW)
            letters = _LETTER[windows].sum(axis=1)
            owner = np.repeat(np.arange(len(raw)), counts)
            scores = self.probabilities(windows)
            for k in range(len(self.languages)):
                total[:, k] = np.bincount(owner, scores[:, k] * letters, len(raw))
            total[:, -1] = np.bincount(owner, letters, len(raw))
        has = np.array([any(map(str.isalpha, text or "")) for text in texts], bool) & (total[:, -1] > 0)
        shares = total[:, :-1] / np.maximum(total[:, -1:], 1e-9)
        best = shares.argmax(axis=1) if self.languages else np.zeros(len(raw), int)
        names = [self.languages[b] if h else UNDETERMINED for b, h in zip(best, has)]
        return names, np.where(has, shares.max(axis=1, initial=0).clip(0, 1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_windows(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, seed: int = 7) -> ByteConvNet:
    """Train the network by minibatch Adagrad on labelled windows, each language weighing the same."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    net = ByteConvNet(languages, filters, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weight = (len(labels) / len(languages)) / np.bincount(labels, minlength=len(languages)).clip(1)
    memory = [np.full_like(p, 1e-6) for p in (*filters, net.dense, net.bias)]
    each = np.arange(FILTERS)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            x, y = windows[batch], labels[batch]
            pooled, where = np.empty((len(x), len(WIDTHS) * FILTERS), np.float32), []
            for w, f in enumerate(filters):
                span = WINDOW - len(f) + 1
                response = sum(f[k].take(x[:, k:k + span], axis=0) for k in range(len(f)))
                where.append(response.argmax(axis=1))
                pooled[:, w * FILTERS:(w + 1) * FILTERS] = response.max(axis=1)
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ net.dense + net.bias)
            error[np.arange(len(y)), y] -= 1
            error *= (weight[y] / len(y))[:, None]
            back = (error @ net.dense.T) * (pooled > 0)
            steps = []
            for w, f in enumerate(filters):
                step = np.zeros_like(f)
                for k in range(len(f)):
                    spot = np.take_along_axis(x, where[w] + k, axis=1).astype(np.int64) * FILTERS + each
                    step[k] = np.bincount(spot.ravel(), back[:, w * FILTERS:(w + 1) * FILTERS].ravel(), 256 * FILTERS).reshape(256, FILTERS)
                steps.append(step)
            for p, step, m in zip((*filters, net.dense, net.bias), (*steps, hidden.T @ error, error.sum(axis=0)), memory):
                m += step * step
                p -= 0.05 * step / np.sqrt(m)
    return net


def train_language_model(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang",
                         texts_per_language: int = 300, windows_per_text: int = 3) -> ByteConvNet:
    """Fit the network on about ``texts_per_language`` labelled texts of each language.

    ``key`` only decides which rows are sampled.  Rows without text or language
    are left out.  Of each sampled text, ``windows_per_text`` windows spread over
    its whole length are used.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteConvNet([], [], np.zeros((0, 0)), np.zeros(0))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, texts_per_language / counts[name]).otherwise(share)
    spot = F.expr(f"greatest(length(text) - {WINDOW}, 0) * part / {max(1, windows_per_text - 1)}").cast("int")
    sample = (rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
              .limit(2 * texts_per_language * len(languages))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(windows_per_text - 1))))
              .select("lang", F.substring("text", spot + 1, F.lit(WINDOW)).alias("text")).distinct().orderBy("lang", "text").collect())
    windows = np.frombuffer(b"".join(r["text"].encode()[:WINDOW].ljust(WINDOW, b"\0") for r in sample), np.uint8)
    labels = np.array([languages.index(r["lang"]) for r in sample], np.int64)
    return fit_windows(windows.reshape(-1, WINDOW), labels, languages)


def predict_language(text: Column, model: ByteConvNet) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column.

    A missing text and a text without a letter give ``und`` with score 0.
    """
    model = ByteConvNet(model.languages, model.filters, model.dense, model.bias)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for group in groups(texts):
            got = model.predict(group)
            names += got[0]
            scores.append(got[1])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    # So marked, Spark runs the network once per text, however often the result is used.
    return predict.asNondeterministic()(text)
