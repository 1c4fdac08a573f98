"""Quality classifier: logistic regression on hashed word n-grams, trained by the FTRL-proximal method.

Tokens are words and runs of punctuation. A token that repeats one of the two before it is replaced by
a mark for repetition, so that the model learns repetition itself and not the repeated words. A text's
features are its tokens and pairs of neighbours, counted and divided by their number; its score is the
sparse dot product with the weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.hashing import mix, runs, token_hashes
from cardwise.llm.linear import DECISION, Model, fit, held_out, labelled_texts, probability, score_column

# Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 12_000

BITS = 20
EPOCHS = 4
# Features of a text sum to this value, whatever its length.
FEATURE_SUM = 100.0
# FTRL-proximal: learning rate, its smoothing, and the penalties on sums and squares of weights.
RATE, SMOOTHING, L1, L2 = 0.05, 1.0, 1e-3, 1e-3

_REPEATED, _ALTERNATING = np.uint64(1), np.uint64(2)


def features(text: str) -> np.ndarray:
    """Feature numbers of a text, with repetitions."""
    tokens = token_hashes(text, signs=True)
    marked = tokens.copy()
    marked[2:][tokens[2:] == tokens[:-2]] = _ALTERNATING
    marked[1:][tokens[1:] == tokens[:-1]] = _REPEATED
    hashes = np.concatenate((mix(marked), mix(runs(marked, 2))))
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def margin(text: str, weights: np.ndarray) -> float:
    """Sparse dot product of a text's features with the weights."""
    found = features(text)
    return float(weights[found].sum(dtype=np.float64)) * FEATURE_SUM / max(1, len(found))


def train(texts: list[str], labels: np.ndarray) -> Model:
    """Follow the regularized leader over shuffled texts, a few times."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0

    def weights(i: np.ndarray) -> np.ndarray:
        leader = -(z[i] - np.sign(z[i]) * L1) / ((SMOOTHING + np.sqrt(n[i])) / RATE + L2)
        return np.where(np.abs(z[i]) <= L1, 0.0, leader)

    rows = []
    for text in texts:
        found, counts = np.unique(features(text), return_counts=True)
        rows.append((found, (counts * FEATURE_SUM / max(1, counts.sum())).astype(np.float32)))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            error = probability(w @ x + bias) - labels[k]
            gradient = error * x
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / RATE * w
            n[i] += gradient**2
            bias_n += error**2
            bias -= 0.1 * error / (1 + bias_n**0.5)
    used = np.flatnonzero(n)
    return Model(BITS, bias, used, weights(used))


def score_quality(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, training_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: better) and ``predicted`` (1 from 0.7 on).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); ``learn`` is a condition on its rows. Only the
    text decides a score. Null texts count as empty; an empty text scores by the bias alone. Without any
    label every score is 0.5.
    """
    sample = labelled_texts(documents, labels, "quality", F.lit(True) if learn is None else learn, training_documents)
    score = score_column(documents, F.col("text"), fit(sample, train), margin)
    return documents.withColumn("score", score).withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def held_out_quality(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Quality of every document by a model that learned nothing from one fold: ``doc_id``, ``held_out``,
    ``score``, ``predicted``."""
    scored = score_quality(documents.select("doc_id", "text"), labels, ~held_out(F.col("doc_id"), folds, fold))
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score", "predicted")
