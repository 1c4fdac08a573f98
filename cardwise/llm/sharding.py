"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash key. To cut the order into ranges of equal bytes, the exact bytes below
a set of probe keys are counted over all partitions; the probes around each cut are then refined until
the count is close enough. The rows move once, when the cuts are known.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.text import stored

# Probes between two known keys in one pass.
PROBES = 64
# A cut may be off by this part of a range's bytes.
TOLERANCE = 0.001
# Low bits of the key that tell documents with equal texts apart.
ID_BITS = 24
RANGE_BYTES = 256 * 1024**2


@dataclass
class Cut:
    """A key with the exact bytes and rows below it."""

    key: int
    bytes: int
    rows: int


def document_key(text: Column, doc_id: Column) -> Column:
    """A key that puts equal texts next to each other and orders them by a hash of their ids."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def range_of(key: Column, cuts: list[int]) -> Column:
    """The number of ``cuts`` at or below the key."""

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(np.array(cuts, np.int64), keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return place(key)


def counts_below(keys: DataFrame, probes: list[int], before: Cut) -> list[Cut]:
    """The exact bytes and rows below each probe, by one pass over ``keys``."""
    counted = keys.groupBy(range_of(F.col("key"), probes).alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    inside = {r["range"]: (r["bytes"], r["rows"]) for r in counted.collect()}
    out, total, rows = [], before.bytes, before.rows
    for k, probe in enumerate(probes):
        more = inside.get(k, (0, 0))
        total, rows = total + more[0], rows + more[1]
        out.append(Cut(probe, total, rows))
    return out


def find_cuts(keys: DataFrame, total: Cut, ranges: int, tolerance: float = TOLERANCE) -> list[Cut]:
    """The cuts between ``ranges`` ranges of near-equal bytes.

    A cut falls between groups of equal texts where that is close enough, and within a group otherwise.
    """
    known = [Cut(-(2**63), 0, 0), total]
    targets = [total.bytes * k / ranges for k in range(1, ranges)]
    allowed = tolerance * total.bytes / ranges
    while True:
        probes: set[int] = set()
        below = [c.bytes for c in known]
        for target in targets:
            k = bisect_right(below, target)
            low, high = known[k - 1], known[min(k, len(known) - 1)]
            near = min(abs(low.bytes - target), abs(high.bytes - target))
            if near > allowed and high.rows - low.rows > 1 and high.key - low.key > 1:
                gap = high.key - low.key
                for n in range(1, PROBES):
                    key = low.key + gap * n // PROBES
                    if gap >= PROBES << ID_BITS:
                        key &= ~((1 << ID_BITS) - 1)
                    if low.key < key < high.key:
                        probes.add(key)
        if not probes:
            return [min(known, key=lambda c: abs(c.bytes - target)) for target in targets]
        counted = counts_below(keys, sorted(probes), known[0])
        known = sorted([*known, *counted], key=lambda c: c.key)


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``documents`` with ``size``, ``shard`` (from 0) and ``slot`` (0, 1, ... within each shard).

    A document's size is its UTF-8 bytes plus one; a null text has none. Shards are near equal in bytes.
    Documents with equal texts are neighbours and share a shard unless a cut must fall between them.
    Rows that repeat text and id cannot be told apart and stay together.
    """
    sized = documents.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).withColumn(
        "key", document_key(F.col("text"), F.col("doc_id"))
    )
    keys = stored(sized.select("key", "size"), "shard-keys")
    sums = keys.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("rows")).first()
    # Shards are cut into equal ranges, each of which one task can number.
    per_shard = max(1, -(-sums["bytes"] // (shards * RANGE_BYTES)), -(-keys.rdd.getNumPartitions() // shards))
    cuts = find_cuts(keys, Cut(2**63, sums["bytes"], sums["rows"]), shards * per_shard)
    starts = [0, *(c.rows for c in cuts)]
    offsets = [rows - starts[k // per_shard * per_shard] for k, rows in enumerate(starts)]
    ranged = sized.withColumn("range", range_of(F.col("key"), [c.key for c in cuts]))
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    return (
        ranged.withColumn("slot", F.row_number().over(order) - 1 + F.get(F.lit(offsets), F.col("range")).cast("long"))
        .withColumn("shard", F.floor(F.col("range") / per_shard).cast("int"))
        .drop("key", "range")
    )


def shard_report(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``,
    ``grown_shard`` (null: only sharding by key keeps rows in place when shards are added)."""
    return shard_documents(documents.select("doc_id", "text"), shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
