"""Language identification with a string kernel.

Two texts are as alike as the letter n-grams of several lengths that both hold, each counted once and
divided by the geometric mean of what each holds. A text is compared with a few landmark texts, and one
kernel ridge regression for each language against all others weighs these comparisons (the Nyström
approximation). Kernel and regression are both matrix products, so the landmarks' n-grams are multiplied
with the weights once, and texts are then scored in batches by one sparse product each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.hashing import letter_runs
from cardwise.llm.linear import held_out
from cardwise.llm.text import broadcast_if_small, stored

LENGTHS = range(2, 5)
BITS = 17
# Bounds of the sample that the model is fitted on: labelled documents in all, about so many of each
# language, and those of them that serve as landmarks.
TRAINING_DOCUMENTS = 12_000
LANGUAGE_DOCUMENTS = 1_500
LANDMARKS = 256
RIDGE = 1e-4
# Numbers that one batch of a product may gather.
GATHERED = 1 << 22

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and a weight for each n-gram number and language."""

    languages: list[str]
    weights: np.ndarray


def ngrams(text: str, seen: np.ndarray) -> np.ndarray:
    """Numbers of the n-grams that a text holds, each once. ``seen`` is all false before and after."""
    seen[(letter_runs(text, LENGTHS) >> np.uint64(64 - BITS)).astype(np.int64)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def products(texts: Iterable[str], table: np.ndarray) -> Iterator[np.ndarray]:
    """One row for each text: the sum of its n-grams' rows in ``table``, over the root of their number."""
    seen = np.zeros(1 << BITS, bool)
    batch, size = [], 0

    def product() -> np.ndarray:
        counts = np.array([len(found) for found in batch])
        starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        return np.add.reduceat(table[np.concatenate(batch)], starts, dtype=np.float32) / np.sqrt(counts)[:, None]

    for text in texts:
        # Every text holds the blanks around it, so no row is empty.
        batch.append(ngrams(text, seen))
        size += len(batch[-1]) * table.shape[1]
        if size >= GATHERED:
            yield from product()
            batch, size = [], 0
    if batch:
        yield from product()


def training_sample(documents: DataFrame, learn: Column) -> DataFrame:
    """``chance``, ``text``, ``lang`` of about ``LANGUAGE_DOCUMENTS`` documents of each language, chosen by a
    hash of text and id, and at most ``TRAINING_DOCUMENTS`` in all."""
    labelled = documents.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        F.xxhash64(F.lit("order"), "doc_id", "text").alias("chance"),
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("share"),
        "text",
        "lang",
    )
    counts = stored(labelled.groupBy("lang").agg(F.count("*").alias("documents")), "language-counts")
    chosen = labelled.join(broadcast_if_small(counts), "lang").where(F.col("share") * F.col("documents") < LANGUAGE_DOCUMENTS)
    return stored(chosen.select("chance", "text", "lang").orderBy("chance").limit(TRAINING_DOCUMENTS), "languages")


def fit(documents: DataFrame, learn: Column) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample of the rows that ``learn`` selects.

    Kernel values are computed where the texts are; the driver gets one row of ``LANDMARKS`` numbers for
    each text of the sample.
    """
    sample = training_sample(documents, learn)

    @F.arrow_udf("binary")
    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(1 << BITS, bool)
        for texts in batches:
            out = []
            for text in texts:
                seen[found := ngrams(text.as_py(), seen)] = True
                out.append(np.packbits(seen).tobytes())
                seen[found] = False
            yield pa.array(out, pa.binary())

    landmarks = [r["held"] for r in sample.orderBy("chance").limit(LANDMARKS).select(held("text").alias("held")).collect()]
    if not landmarks:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    shared = documents.sparkSession.sparkContext.broadcast(landmarks)

    def landmark_table() -> np.ndarray:
        return np.stack([np.unpackbits(np.frombuffer(row, np.uint8)) for row in shared.value], axis=1)

    @F.arrow_udf("array<float>")
    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = landmark_table()
        for texts in batches:
            yield pa.array(list(products((t.as_py() for t in texts), table)), pa.list_(pa.float32()))

    rows = sample.select("lang", kernel("text").alias("kernel"), "chance").toPandas().sort_values(["chance", "lang"])
    table = landmark_table()
    norms = np.sqrt(table.sum(axis=0, dtype=float))
    to_landmarks = np.stack(rows["kernel"]).astype(float) / norms
    among_landmarks = np.stack([table[table[:, k] > 0].sum(axis=0, dtype=float) / norms[k] for k in range(len(norms))]) / norms
    languages = sorted(set(rows["lang"]))
    targets = (rows["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(float)
    normal = to_landmarks.T @ to_landmarks + RIDGE * len(rows) * among_landmarks
    solved = np.linalg.lstsq(normal, to_landmarks.T @ targets, rcond=1e-10)[0] / norms[:, None]
    weights = np.zeros((1 << BITS, len(languages)), np.float32)
    for k, share in enumerate(solved):
        weights[table[:, k] > 0] += share
    return LanguageModel(languages, weights)


def language_column(documents: DataFrame, text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (0 to 1) of every whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights = shared.value.languages, shared.value.weights
        for texts in batches:
            best = [(languages[k := int(row.argmax())], float(min(max(row[k], 0), 1))) for row in products((t.as_py() for t in texts), weights)]
            yield pa.StructArray.from_arrays([pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(F.coalesce(text, F.lit("")))).otherwise(unknown)


def identify_languages(documents: DataFrame, learn: Column | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    The model learns from ``text`` and ``lang`` of the documents that ``learn`` selects, those without a
    language or a letter left out; only the text decides a prediction. Texts that are null or have no
    letter get ``und`` and score 0, and so do all texts if there was nothing to learn from. Repeated rows
    stay; other columns are ignored.
    """
    model = fit(documents, F.lit(True) if learn is None else learn)
    found = documents.select("doc_id", language_column(documents, F.col("text"), model).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def held_out_languages(documents: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Languages by a model that learned nothing from one fold: ``doc_id``, ``held_out``, ``lang_pred``,
    ``score``."""
    outside = held_out(F.col("doc_id"), folds, fold)
    found = identify_languages(documents, F.coalesce(~outside, F.lit(False)))
    return found.select("doc_id", outside.alias("held_out"), "lang_pred", "score")
