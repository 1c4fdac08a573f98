"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text's elements are its five-word shingles. A shingle that recurs weighs up to a tenth more. Each element
sends arrivals to random registers as a Poisson process, the faster the heavier it is; a register keeps the
element that arrives first. Two texts agree in a register with a probability equal to their probability
Jaccard similarity. An element stops as soon as its next arrival is later than
all registers' first ones, so a signature takes little more than one step per element.

Signatures are cut into bands. Texts that agree in a band are candidates, and candidates are linked when
the Jaccard similarity of their shingle sets is at least the threshold, however often a text repeats a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.components import components
from cardwise.llm.hashing import mix, runs, token_hashes
from cardwise.llm.text import SHINGLE_WORDS, batchwise, broadcast_if_small, release_memory, stored

# At a similarity of 0.8, a pair agrees in none of the bands once in about 14,000 times; if only one of the texts
# repeats itself, which can lower their weighted similarity to 0.73, once in 230.
BANDS, BAND_ROWS = 24, 5
REPEATED_WEIGHT = 1.1
REGISTERS = BANDS * BAND_ROWS
# Shingles that are hashed at a time.
BATCH_SHINGLES = 400_000

# Texts of one bucket that are compared in one task.
BLOCK_TEXTS = 2_000
# A text with more copies than this is not shuffled together with them.
CROWD_COPIES = 100

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's five-word runs; a shorter text is one run."""
    hashes = token_hashes(text)
    return mix(runs(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else hashes


def weighted_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's different shingles and their weights: 1 for one that occurs once, towards 1.1 for frequent ones."""
    found, counts = np.unique(shingles(text), return_counts=True)
    return found, REPEATED_WEIGHT - (REPEATED_WEIGHT - 1) / counts


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """One row of registers for each of ``count`` texts; ``owners`` says whose each element is."""
    first = np.full(count * REGISTERS, np.inf)
    time = np.zeros(len(elements))
    arrivals = []
    state = elements.copy()
    active = np.arange(len(elements))
    while len(active):
        state[active] += _STEP
        draw = mix(state[active])
        # The high bits give the waiting time, the low ones the register.
        time[active] -= np.log(((draw >> np.uint64(12)) + 0.5) * 2.0**-52) / weights[active]
        at = owners[active] * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, at, time[active])
        arrivals.append((at, time[active], elements[active]))
        last = first.reshape(count, REGISTERS).max(axis=1)
        active = active[time[active] < last[owners[active]]]
    out = np.zeros(count * REGISTERS, np.uint64)
    for at, when, element in arrivals:
        kept = when == first[at]
        out[at[kept]] = element[kept]
    return out.reshape(count, REGISTERS)


def band_keys(texts: Iterable[str]) -> list[np.ndarray | None]:
    """A key per band for each text; none for a text without words."""
    out: list[np.ndarray | None] = []
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> None:
        sizes = [len(elements) for elements, _ in held]
        full = [k for k, size in enumerate(sizes) if size]
        if full:
            registers = signatures(
                np.concatenate([held[k][0] for k in full]),
                np.concatenate([held[k][1] for k in full]),
                np.repeat(np.arange(len(full)), [sizes[k] for k in full]),
                len(full),
            )
            keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for column in range(BAND_ROWS):
                keys = mix(keys * _STEP + registers[:, column::BAND_ROWS])
        rows = iter(keys.view(np.int64)) if full else iter(())
        out.extend(next(rows) if size else None for size in sizes)
        held.clear()

    size = 0
    for text in texts:
        held.append(weighted_shingles(text))
        size += len(held[-1][0])
        if size >= BATCH_SHINGLES:
            flush()
            size = 0
    flush()
    return out


def _lists(rows: list[np.ndarray | None]) -> pa.Array:
    """Rows of 64-bit integers as a list column; empty for none."""
    ends = np.cumsum([0, *(0 if r is None else len(r) for r in rows)], dtype=np.int32)
    full = [r for r in rows if r is not None]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(full) if full else np.zeros(0, np.int64)))


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar enough."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            both = np.sort(np.concatenate((a, b)))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / max(1, len(a) + len(b) - shared))
        release_memory()
        return pa.array(out, pa.float64())

    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    compared = pairs.join(a, "a").join(b, "b").select("a", "b", similarity("left", "right").alias("similarity"))
    return stored(compared.where(F.col("similarity") >= threshold).select("a", "b"), "similar")


def _links_left(texts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links of the texts that are outside the component of their bucket's hub.

    ``texts`` has ``bucket``, ``texts`` (its size), ``node``, ``component`` and ``of_hub``. These texts are
    compared with all of the bucket, in blocks that bound what a task holds; only links leave a task.
    """
    full = texts.join(sets, "node").withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["bucket", "node", "component", "shingles"]
    outside = full.where("component != of_hub").select(*columns, own.alias("row_block"), every.alias("column_block"))
    # New names for the same columns, so that both sides can be grouped side by side.
    others = full.select(*(F.col(c).alias(c) for c in columns), own.alias("column_block"), every.alias("row_block"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            nodes, names = right["node"].to_numpy(), right["component"].to_numpy()
            sizes = right["shingles"].map(len).to_numpy()
            values = np.concatenate(right["shingles"].to_numpy())
            order = np.argsort(values, kind="stable")
            values, owners = values[order], np.repeat(np.arange(len(right)), sizes)[order]
            for node, name, own_set in zip(left["node"], left["component"], left["shingles"], strict=True):
                starts, ends = np.searchsorted(values, own_set, "left"), np.searchsorted(values, own_set, "right")
                lengths = ends - starts
                places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
                shared = np.bincount(owners[places], minlength=len(right))
                similar = shared >= threshold * (sizes + len(own_set) - shared)
                found += [(min(node, n), max(node, n)) for n in nodes[similar & (names != name)]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    block = ["bucket", "row_block", "column_block"]
    return outside.groupBy(*block).cogroup(others.groupBy(*block)).applyInPandas(compare, "a long, b long")


def _connect(buckets: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``component`` of the texts that similar ones in their buckets (``bucket``, ``node``, ``texts``) join.

    All texts of a bucket are compared with its hub: the text that shares the most buckets with others,
    which in a group of copies is the one they were made from. What this leaves outside the hub's component
    is compared with the whole bucket, so no link is lost, and a large group of copies takes one
    comparison for each.
    """
    reach = buckets.groupBy("node").agg(F.sum("texts").alias("reach"))
    best = buckets.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("hub"))
    starred = stored(buckets.join(best, "bucket"), "starred")
    pairs = starred.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    links = _linked(pairs.distinct(), sets, threshold)
    named = stored(components(links), "named")

    hub_names = named.select(F.col("node").alias("hub"), F.col("component").alias("of_hub"))
    placed = stored(
        starred.where("texts > 2")
        .join(named, "node", "left")
        .join(hub_names, "hub", "left")
        .select("bucket", "texts", "node", F.coalesce("component", "node").alias("component"), F.coalesce("of_hub", "hub").alias("of_hub")),
        "placed",
    )
    split = placed.where("component != of_hub").select("bucket").distinct()
    more = stored(_links_left(placed.join(split, "bucket"), sets, threshold).distinct(), "links-left")
    return named if more.isEmpty() else components(links.union(more))


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` of every document; a class is named after its smallest ``doc_id``.

    Documents belong to one class when a chain of similar texts joins them. Equal texts are one node, so
    copies cost no comparisons. Case and punctuation do not count. Texts without words (null
    and empty ones too) are only alike when equal, a null text being empty. Rows without an id are left
    out; rows with the same id count as one document.
    """

    @F.arrow_udf("array<long>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batchwise(lambda texts: _lists(band_keys(t.as_py() for t in texts)))(batches)

    @F.arrow_udf("array<long>")
    def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batchwise(lambda texts: _lists([np.unique(shingles(t.as_py())).view(np.int64) for t in texts]))(batches)

    text = F.coalesce("text", F.lit(""))
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = stored(
        known.select("doc_id", F.xxhash64(text).alias("h1"), F.xxhash64(text, F.lit(1)).alias("h2"), bands(text).alias("bands")),
        "signatures",
    )
    nodes = signed.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("copies"))
    buckets = nodes.select(F.col("first.doc_id").alias("node"), F.explode("first.bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    crowded = stored(buckets.join(shared, "bucket"), "buckets")
    involved = stored(crowded.select("node").distinct(), "nodes")
    sets = stored(
        known.join(broadcast_if_small(involved), F.col("doc_id") == F.col("node")).select("node", shingle_set(text).alias("shingles")),
        "shingles",
    )
    named = _connect(crowded, sets, threshold)

    of_text = stored(
        nodes.select("h1", "h2", "copies", F.col("first.doc_id").alias("node"))
        .join(named, "node", "left")
        .select("h1", "h2", "copies", "node", F.coalesce("component", "node").alias("class_id")),
        "text-classes",
    )
    return _members(signed.select("doc_id", "h1", "h2"), of_text)


def _members(rows: DataFrame, of_text: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` of all ``rows``, given the class of each text (``h1``, ``h2``).

    A text that stands once is its own node. Texts with many copies are few, so their table goes to the rows,
    and no task gathers all copies of one text.
    """
    text = ["h1", "h2"]
    crowds = broadcast_if_small(of_text.where(F.col("copies") > CROWD_COPIES).select(*text, "class_id"))
    groups = of_text.where(F.col("copies").between(2, CROWD_COPIES)).select(*text, "class_id")
    single = of_text.where("copies = 1").select(F.col("node").alias("doc_id"), "class_id")
    in_crowds = rows.join(crowds, text).select("doc_id", "class_id")
    in_groups = rows.join(crowds, text, "left_anti").join(groups, text).select("doc_id", "class_id")
    return single.unionByName(in_crowds).unionByName(in_groups)


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class, the one with the smallest id, with all columns.

    Rows are compared by their texts alone: of equal rows one stays, a row without an id stays only if no row
    of its class has one, and an id that stands at two texts loses only the row that is a copy.
    """
    row = max(documents.columns, key=len) + "_row"
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "rows")
    classes = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), threshold)
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    named = stored(classes.withColumnRenamed("doc_id", "row").join(ids, "row"), "classes")
    first = named.groupBy("class_id").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row"))["row"].alias("row"))
    copies = stored(named.join(first.select("row"), "row", "left_anti").select(F.col("row").alias(row)), "copies")
    return rows.join(broadcast_if_small(copies), row, "left_anti").select(*documents.columns)
