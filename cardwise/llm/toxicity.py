"""Toxicity classifier: a linear model on character n-grams, scaled by naive Bayes log-count ratios.

The feature of an n-gram that a text holds is the log ratio of its frequencies among toxic and other
training texts. Insults thus stand out before the linear model is fitted, and one is enough to tell,
however long the text. N-grams with a ratio near that of chance are left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.hashing import letter_runs
from cardwise.llm.linear import DECISION, Model, fit, held_out, labelled_texts, probability, score_column

# Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 12_000

BITS = 20
LENGTHS = range(4, 7)
EPOCHS = 30
RATE = 0.1
# Texts of each n-gram that are assumed to have been seen with the labels' usual ratio.
PRIOR_TEXTS = 2.0
# N-grams under e**2, or seven, times as frequent in one class as in the other say too little.
LEAST_RATIO = 2.0
RATIO_SCALE = 0.1


def features(text: str) -> np.ndarray:
    """Feature numbers of a text, with repetitions."""
    return (letter_runs(text, LENGTHS) >> np.uint64(64 - BITS)).astype(np.int32)


def margin(text: str, weights: np.ndarray) -> float:
    """Sum of the weights of the n-grams that a text holds, each counted once."""
    found = features(text)
    weighty = np.unique(found[weights[found] != 0])
    return float(weights[weighty].sum(dtype=np.float64))


def train(texts: list[str], labels: np.ndarray) -> Model:
    """Count ratios over all texts, then fit the linear model by gradient steps."""
    toxic = int(labels.sum())
    if not 0 < toxic < len(labels):
        bias = 0.0 if not len(labels) else 5.0 if toxic else -5.0
        return Model(BITS, bias, np.zeros(0, np.int32), np.zeros(0, np.float32))
    held = np.zeros((2, 1 << BITS))
    rows = [np.unique(features(text)) for text in texts]
    for row, label in zip(rows, labels, strict=True):
        held[int(label), row] += 1
    share = toxic / len(labels)
    seen = [
        (held[k] + PRIOR_TEXTS * part) / (count + PRIOR_TEXTS * part)
        for k, part, count in ((0, 1 - share, len(labels) - toxic), (1, share, toxic))
    ]
    ratio = np.log(seen[1] / seen[0])
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    ratio *= RATIO_SCALE
    rows = [row[ratio[row] != 0] for row in rows]

    weights, bias = np.zeros(1 << BITS), float(np.log(share / (1 - share)))
    # Toxic texts are rare; each counts for several others, so that both classes are learned.
    balance = min(5.0, (1 - share) / share)
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            i = rows[k]
            error = (probability(weights[i] @ ratio[i] + bias) - labels[k]) * (balance if labels[k] else 1.0)
            weights[i] -= RATE * error * ratio[i]
            bias -= 0.01 * error
    used = np.flatnonzero(weights)
    return Model(BITS, bias, used, (weights * ratio)[used])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn: Column | None = None, training_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.7 on).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``learn`` is a condition on its rows. Only the
    text decides a score. Null texts count as empty; an empty text scores by the bias alone. Without any
    label every score is 0.5.
    """
    sample = labelled_texts(documents, labels, "toxic", F.lit(True) if learn is None else learn, training_documents)
    score = score_column(documents, F.col("text"), fit(sample, train), margin)
    return documents.withColumn("score", score).withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def held_out_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Toxicity of every document by a model that learned nothing from one fold: ``doc_id``, ``held_out``,
    ``score``, ``predicted``."""
    scored = score_toxicity(documents.select("doc_id", "text"), labels, ~held_out(F.col("doc_id"), folds, fold))
    return scored.select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score", "predicted")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns."""
    scored = score_toxicity(documents.select(F.struct("*").alias("document"), "doc_id", "text"), labels)
    return scored.where(F.col("predicted") == 0).select("document.*")
