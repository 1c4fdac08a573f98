"""Linear text classifiers: a bounded labelled sample, one task that fits it, and scores everywhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text import batchwise, release_memory, stored

# A text counts as having the label from this score on.
DECISION = 0.7


@dataclass(frozen=True)
class Model:
    """Weights of hashed features; all others weigh nothing."""

    bits: int
    bias: float
    features: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        """The weights as one array that feature numbers index."""
        out = np.zeros(1 << self.bits, np.float32)
        out[self.features] = self.weights
        return out


def probability(margin: float) -> float:
    """The logistic function."""
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` of at most ``limit`` labelled documents, chosen by a hash of the id.

    ``learn`` says which labels may be used. Labels other than 0 and 1 are left out; of repeated labels
    the larger one counts.
    """
    usable = labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit), "labelled")
    # The limit bounds the broadcast.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(sample: DataFrame, train: Callable[[list[str], np.ndarray], Model]) -> Model:
    """Train in one task on the whole sample; only the model comes to the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "label": []}), *batches])
        rows = rows.sort_values(["doc_id", "text"], kind="stable")
        model = train(rows["text"].fillna("").tolist(), rows["label"].to_numpy(float))
        yield pd.DataFrame(
            {
                "bits": [model.bits],
                "bias": [float(model.bias)],
                "features": [model.features.astype(np.int32).tobytes()],
                "weights": [model.weights.astype(np.float32).tobytes()],
            }
        )
        del rows
        release_memory()

    row = sample.repartition(1).mapInPandas(run, "bits int, bias double, features binary, weights binary").first()
    if row is None:
        row = next(run(iter(()))).iloc[0]
    return Model(row["bits"], row["bias"], np.frombuffer(row["features"], np.int32), np.frombuffer(row["weights"], np.float32))


def score_column(documents: DataFrame, text: Column, model: Model, margin: Callable[[str, np.ndarray], float]) -> Column:
    """The model's probability for every whole text; ``margin`` sums a text's weights."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value.table(), shared.value.bias
        score = batchwise(lambda texts: pa.array([probability(margin(t.as_py(), weights) + bias) for t in texts], pa.float64()))
        return score(batches)

    return F.arrow_udf(scores, "double")(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
