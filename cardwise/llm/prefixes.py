"""The prefix trie of conversations: which openings many conversations share, and what sharing saves.

A node stands for one sequence of first turns; its members are the conversations that start with it. A
turn has an id, a digest of its role and text. One SQL ``ROLLUP`` over columns with the ids of the first
turns aggregates all prefixes together, and ``grouping_id`` tells how long each prefix is. A longer
conversation goes on in further rows of the same columns, grouped also by the node that the row before
ended in.

Sums over a node's subtree are sums over its members, because each node is named by its smallest member:
a conversation is the smallest member of all nodes from some depth on, and of none before. So each node
is counted in exactly one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text import stored

# Turn-id columns of a row.
BLOCK = 8
# Members of a node whose ids lie in one range of this length are joined before they are shuffled.
ID_RANGE = 4096
ROOT = ""

TURN = "struct<id:string,bytes:bigint>"
_NO_MEMBER = hashlib.sha256(b"").hexdigest()


def _digest(text: Column) -> Column:
    """132 bits of a SHA-256, as 22 characters."""
    return F.substring(F.base64(F.unhex(F.sha2(text, 256))), 1, 22)


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (``id``, ``bytes``) in order, of every conversation.

    ``turns`` holds ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. Turns are ordered
    by ``turn``, nulls first, and equal ones by id; repeated rows stay repeated turns. A null role or text
    counts as empty. Rows without a ``conv_id`` are left out. Only ids and lengths are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    identity = _digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", identity.alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    return (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("turns"))
    )


def _blocks(conversations: DataFrame) -> DataFrame:
    """``conversations`` with one row for every ``BLOCK`` turns, at least one, in place of ``turns``.

    ``start`` turns come before the row and hold ``bytes_before``; they end in node ``prior``. The row's
    turns are ``block``.
    """

    def following(done: Column, number: Column) -> Column:
        last = F.element_at(done, -1)
        block = F.slice("turns", number * BLOCK + 1, BLOCK)
        return F.concat(
            done,
            F.array(
                F.struct(
                    _digest(F.concat(last["prior"], F.array_join(last["block"]["id"], ""))).alias("prior"),
                    (last["bytes_before"] + F.aggregate(last["block"]["bytes"], F.lit(0).cast("long"), add)).alias("bytes_before"),
                    block.alias("block"),
                )
            ),
        )

    first = F.struct(F.lit(ROOT).alias("prior"), F.lit(0).cast("long").alias("bytes_before"), F.slice("turns", 1, BLOCK).alias("block"))
    count = F.ceil(F.size("turns") / BLOCK).cast("int")
    later = F.when(count > 1, F.sequence(F.lit(1), count - 1)).otherwise(F.array().cast("array<int>"))
    others = [c for c in conversations.columns if c != "turns"]
    return (
        conversations.withColumn("blocks", F.aggregate(later, F.array(first), following))
        .select(*others, F.posexplode("blocks").alias("number", "row"))
        .select(*others, (F.col("number") * BLOCK).alias("start"), "row.*")
    )


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """All nodes: ``start``, ``prior``, the turn ids ``t1``, ``t2``..., ``level`` (how many of them count)
    and the aggregates over the members."""
    ids = [f"t{i}" for i in range(1, BLOCK + 1)]
    rows = blocks.select("*", *[F.get(F.col("block.id"), F.lit(i)).alias(name) for i, name in enumerate(ids)])
    nodes = blocks.sparkSession.sql(
        f"""
        SELECT start, prior, {", ".join(ids)}, {BLOCK} - bit_count(grouping_id()) AS level, {aggregates}
        FROM {{rows}}
        GROUP BY start, prior, ROLLUP ({", ".join(ids)})
        """,
        rows=rows,
    )
    # Shorter conversations have no turn at the last places; a later row's first level is the node before it.
    last = F.get(F.array(*ids), F.col("level") - 1)
    return nodes.where(F.when(F.col("level") == 0, F.col("start") == 0).otherwise(last.isNotNull()))


def _node(turns: Column) -> Column:
    """Key of the node that the row's first ``turns`` turns end in."""
    ids = [F.when(turns >= i, F.col(f"t{i}")).otherwise("") for i in range(1, BLOCK + 1)]
    return F.when(turns == 0, F.col("prior")).otherwise(_digest(F.concat("prior", *ids)))


def _own_nodes(paths: DataFrame) -> DataFrame:
    """For every conversation that is the smallest member of some node: ``conv_id``, the least depth of such
    a node (``own_from``), and whether one of them has no children (``leaf``)."""
    nodes = _rolled_up(_blocks(paths), "min(conv_id) AS conv_id, max(n_turns) AS longest")
    depth = F.col("start") + F.col("level")
    return nodes.groupBy("conv_id").agg(
        F.min(depth).alias("own_from"), F.max((F.col("longest") == depth).cast("int")).alias("leaf")
    )


def _end_digests(paths: DataFrame) -> DataFrame:
    """``key`` of every node that a conversation ends in, and ``ends_sha256`` of those conversations' ids.

    The digest of a list can only be computed in order, so all ids of one node pass through one task, but
    joined in long strings and never held together.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if node == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        if key is not None:
            yield rows([(key, digest.hexdigest())])

    def rows(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], pa.string()) for i in (0, 1)], names=["key", "ends_sha256"])

    last = _blocks(paths).where(F.col("start") + F.size("block") == F.col("n_turns"))
    ends = last.select(
        "conv_id",
        F.when(F.size("block") == 0, F.col("prior"))
        .otherwise(_digest(F.concat("prior", F.array_join("block.id", ""))))
        .alias("key"),
    )
    joined = ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return joined.repartition("key").sortWithinPartitions("key", "range").select("key", "ids").mapInArrow(digests, "key string, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``conversations`` has ``conv_id`` (whole numbers, each once) and ``turns`` as ``turn_lists`` gives them;
    a conversation may have no turns (null or empty). The result, all of it whole numbers but the last:

    ``conv_id`` is the smallest member; ``depth`` the number of turns; ``parent_conv_id`` the ``conv_id`` of
    the node with one turn less (null for the empty sequence); ``n_convs`` counts members, ``n_children``
    the nodes with one turn more, ``n_leaves`` the nodes without children in the subtree, the node itself
    included; ``saved_tokens`` is what storing the subtree's texts once saves, in bytes of UTF-8;
    ``ends_sha256`` is the digest of the ids of the members that have no further turn, in order and joined
    by commas. Without conversations there are no rows.
    """
    turns = F.coalesce("turns", F.array().cast(f"array<{TURN}>"))
    paths = stored(conversations.select("conv_id", turns.alias("turns"), F.size(turns).alias("n_turns")), "paths")

    never = F.lit(2**31 - 1)
    own_from = F.coalesce("own_from", never)
    shared = F.when(own_from > 1, F.slice("turns", 1, own_from - 1)).otherwise(F.slice("turns", 1, 0))
    known = paths.join(_own_nodes(paths), "conv_id", "left").select(
        "conv_id",
        "turns",
        "n_turns",
        own_from.alias("own_from"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
        # Texts up to here are stored with a smaller conversation.
        F.aggregate(shared["bytes"], F.lit(0).cast("long"), add).alias("shared_bytes"),
    )
    blocks = _blocks(known)
    sizes = [F.coalesce(F.get(F.col("block.bytes"), F.lit(i)), F.lit(0)) for i in range(BLOCK)]
    saved = [F.greatest(F.col("shared_bytes") - reduce(add, sizes[:i], F.col("bytes_before")), F.lit(0)) for i in range(BLOCK)]
    child = [(F.col("start") + (i + 1)).between(F.col("own_from"), F.col("n_turns")).cast("long") for i in range(BLOCK + 1)]
    # The empty sequence has no text, so its subtree saves as much as those of all first turns.
    levels = {"saved": [saved[0], *saved], "child": child}
    measured = blocks.select("*", *[c.alias(f"{name}_{i}") for name, columns in levels.items() for i, c in enumerate(columns)])
    by_level = ", ".join(
        f"array({', '.join(f'sum({name}_{i})' for i in range(BLOCK + 1))}) AS {name}" for name in levels
    )
    nodes = _rolled_up(measured, f"min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, {by_level}")
    level = F.col("level").cast("int")
    nodes = stored(
        nodes.select(
            _node(level).alias("key"),
            F.when(level > 0, _node(level - 1)).alias("parent"),
            "conv_id",
            (F.col("start") + level).cast("long").alias("depth"),
            "n_convs",
            F.get("child", level).alias("n_children"),
            "n_leaves",
            F.get("saved", level).alias("saved_tokens"),
        ),
        "prefixes",
    )
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(_end_digests(paths), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NO_MEMBER)).alias("ends_sha256"),
        )
    )


def conversation_trie(turns: DataFrame) -> DataFrame:
    """The prefix trie of conversations given as rows of turns; see ``turn_lists`` and ``prefix_trie``."""
    return prefix_trie(turn_lists(turns))
