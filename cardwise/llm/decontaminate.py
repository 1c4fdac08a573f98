"""Benchmark decontamination: find short test items inside long documents.

A document counts as holding an item when it has at least ``threshold`` of the item's distinct
five-word shingles. The search keeps a MinHash sketch of each item: its smallest shingle hashes. Items
are partitioned by their number of shingles, and each size has its own sketch length: the number of
shingles that a match may lack, plus one. A document that holds the item therefore shares at least one
hash with the sketch, however long the document is, so no match is lost. Candidates are then verified
on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.text import SHINGLE_WORDS, broadcast_if_small, once, shingle_at, stored, words


def shingle_texts(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """The distinct runs of ``length`` words of a text as strings."""

    def runs(w: Column) -> Column:
        last = F.size(w) - (length - 1)
        every = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(w, i, length), " "))
        return F.when(last >= 1, every).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(once(words(text), runs))


def exploded_shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """A row with a ``shingle`` hash for each five-word run of ``words``, beside the columns kept."""
    last = F.size("words") - (SHINGLE_WORDS - 1)
    # The outer explode adds no filter on the array's size, which would split every text twice.
    positions = F.explode_outer(F.when(last >= 1, F.sequence(F.lit(1), last)))
    return (
        rows.select(*keep, "words", positions.alias("position"))
        .where(F.col("position").isNotNull())
        .select(*keep, shingle_at(F.col("words"), F.col("position")).alias("shingle"))
    )


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """``item_id``, ``shingle``: each item's smallest hashes, as many as its size class needs."""
    hashes = exploded_shingles(items.select("item_id", words(F.col("text")).alias("words")), "item_id").distinct()
    own = Window.partitionBy("item_id")
    sketch_length = F.floor(F.count("*").over(own) * F.lit(1 - threshold) + F.lit(1e-9)) + 1
    return (
        hashes.select(
            "item_id", "shingle", sketch_length.alias("sketch_length"), F.row_number().over(own.orderBy("shingle")).alias("rank")
        )
        .where(F.col("rank") <= F.col("sketch_length"))
        .select("item_id", "shingle")
    )


def short_item_matches(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """``doc_id``, ``item_id``, ``containment`` of documents that hold all words of a shorter item in a row.

    Items of fewer words than a shingle are looked up as they are; without such items there is no result, and the
    documents are not read.
    """
    item_words = items.select("item_id", words(F.col("text")).alias("words")).where(F.col("item_id").isNotNull())
    short = stored(
        item_words.where(F.size("words").between(1, SHINGLE_WORDS - 1))
        .select("item_id", F.size("words").alias("length"), F.array_join("words", " ").alias("run"))
        .distinct(),
        "short-items",
    )
    # At most one length for each number of words under a shingle's.
    lengths = sorted(row.length for row in short.select("length").distinct().collect())
    if not lengths:
        return None
    runs = F.explode(F.concat(*[shingle_texts(F.col("text"), length) for length in lengths]))
    found = documents.where(F.col("doc_id").isNotNull()).select("doc_id", runs.alias("run"))
    wanted = broadcast_if_small(short.select("item_id", "run"))
    return found.join(wanted, "run").select("doc_id", "item_id", F.lit(1.0).alias("containment"))


def find_contamination(documents: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment`` of every document that holds a test item.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. Case and punctuation do not count. An item under five words matches where all its words
    stand in a row. Rows without an id and texts without words (null and empty ones too) never match. A
    repeated row gives its pair once.
    """
    sketches = broadcast_if_small(stored(item_sketches(items, threshold), "item-sketches"))
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("words"))
    hits = exploded_shingles(texts, "doc_id").join(sketches, "shingle").select("doc_id", "item_id").distinct()
    candidates = broadcast_if_small(stored(hits, "contamination-candidates"))

    wanted = items.select("item_id", shingle_texts(F.col("text")).alias("item_shingles"))
    found = documents.select("doc_id", "text").join(candidates, "doc_id")
    shared = (
        found.select("doc_id", "item_id", shingle_texts(F.col("text")).alias("shingles"))
        .join(wanted, "item_id")
        .select(
            "doc_id",
            "item_id",
            (F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")).alias("containment"),
        )
    )
    short = short_item_matches(documents, items)
    if short is not None:
        shared = shared.unionByName(short)
    # A filter on the aggregate stays above it, so each pair is compared once.
    best = shared.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    return best.where(F.col("containment") >= threshold)


def without_contamination(documents: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no test item, with all their columns; rows without an id stay."""
    found = stored(find_contamination(documents, items, threshold).select("doc_id").distinct(), "contaminated")
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti").select(*documents.columns)
