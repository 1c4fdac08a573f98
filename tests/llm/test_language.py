"""Languages of held-out texts and of odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardwise.llm.language import BITS, held_out_languages, identify_languages, ngrams, products

SCHEMA = "doc_id long, text string, lang string, score string"


def invented(seed=2):
    """Made-up texts of three languages that differ in their syllables only."""
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["ka", "schi", "un", "ter"], "cc": ["ka", "lo", "ção", "nh"]}
    rows = []
    for k in range(400):
        lang = ("aa", "aa", "bb", "cc")[k % 4]
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.choice([3, 30, 300]))]
        rows.append((k, " ".join(words), lang, "clash"))
    return rows


def test_products_equal_kernel_sums():
    seen, table = np.zeros(1 << BITS, bool), np.random.default_rng(0).random((1 << BITS, 3)).astype(np.float32)
    texts = ["", "x", "the cat, the cat", "ä" * 5000]
    for text, row in zip(texts, products(texts, table), strict=True):
        found = ngrams(text, seen)
        assert not seen.any() and len(found) == len(set(found))
        assert np.allclose(row, table[found].sum(axis=0) / len(found) ** 0.5, rtol=1e-4)


def test_held_out_accuracy(spark):
    rows = invented()
    odd = [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "12 ... 34", None, None), (1003, "ka" * 50_000, None, None), (3, rows[3][1], "cc", None)]
    got = held_out_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == 405 and all(0 <= r.score <= 1 for r in got)
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[k].lang_pred == "und" and by_id[k].score == 0 for k in (1000, 1001, 1002))
    assert by_id[1003].lang_pred in ("aa", "bb", "cc")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(invented()[:4], SCHEMA)
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.where(F.lit(False))).count() == 0
    # One language only: every text gets it.
    assert {r.lang_pred for r in identify_languages(docs, F.col("lang") == "aa").collect()} == {"aa"}
