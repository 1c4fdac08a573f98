"""Token rows of fixed length for training, packed by best fit decreasing.

Each task encodes its documents, cuts those longer than a row into pieces, and places all pieces,
longest first, into the fullest row that still has room. A segment tree over free capacities finds that
row in as many steps as the row length has bits. Nothing is dropped: pieces carry their document and
place, so documents can be put together again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens that a task holds and packs at a time, 2 bytes each.
BLOCK_TOKENS = 8_000_000
CACHED_WORDS = 400_000

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PACKED = (
    "ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "segments array<struct<doc_id:long,first_token:long,n_tokens:int>>"
)
_ARROW = pa.schema(
    [
        ("ids", pa.binary()),
        ("n_tokens", pa.int32()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())),
        ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int32())]))),
    ]
)


class Encoder:
    """Byte-level token ids as 16-bit integers, from a file of ranks."""

    def __init__(self, ranks_text: str):
        lines = map(str.split, ranks_text.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end = len(ranks)
        if self.end >= 2**16:
            raise ValueError("ids of more than 16 bits are not supported")
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text and the token that ends a document."""
        first, *words = text.split(" ")
        out = [self._ids(first)]
        known = self._words
        for word in words:
            ids = known.get(word)
            if ids is None:
                # A single blank before a word belongs to it. Longer white space is cut by what follows.
                if not word or word[0].isspace() or word[-1].isspace():
                    out = [self._ids(text)]
                    break
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = self._ids(" " + word)
                if len(word) < 100:
                    known[word] = ids
            out.append(ids)
        else:
            if first[-1:].isspace():
                out = [self._ids(text)]
        return b"".join([*out, self.end.to_bytes(2, "little")])


@lru_cache(maxsize=1)
def _encoder(ranks_text: str) -> Encoder:
    return Encoder(ranks_text)


class OpenRows:
    """Rows by free capacity, under a segment tree that tells which capacities exist."""

    def __init__(self, width: int):
        self._size = 1 << width.bit_length()
        self._some = [False] * (2 * self._size)
        self._rows: list[list[int]] = [[] for _ in range(width + 1)]

    def add(self, row: int, free: int) -> None:
        """Record that ``row`` has ``free`` places."""
        self._rows[free].append(row)
        at = free + self._size
        while at and not self._some[at]:
            self._some[at] = True
            at //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest row with room for ``length``, and its free places."""
        at = length + self._size
        while not self._some[at]:
            # Go up while this is a right child, then to the neighbour on the right.
            while at % 2:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self._size:
            at = 2 * at if self._some[2 * at] else 2 * at + 1
        free = at - self._size
        row = self._rows[free].pop()
        if not self._rows[free]:
            self._some[at] = False
            while at > 1:
                at //= 2
                self._some[at] = self._some[2 * at] or self._some[2 * at + 1]
        return row, free


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Indices of pieces for each row; every piece is in one row, and no row is longer than ``width``."""
    rows: list[list[int]] = []
    open_rows = OpenRows(width)
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        fit = open_rows.take(lengths[k])
        if fit is None:
            rows.append([])
            fit = len(rows) - 1, width
        row, free = fit
        rows[row].append(k)
        if free > lengths[k]:
            open_rows.add(row, free - lengths[k])
    return rows


def _pack(documents: list[tuple[int | None, bytes]], width: int, fill: bytes) -> Iterator[pa.RecordBatch]:
    pieces = [
        (doc_id, start // 2, ids[start : start + 2 * width])
        for doc_id, ids in documents
        for start in range(0, len(ids), 2 * width)
    ]
    rows = best_fit([len(ids) // 2 for _, _, ids in pieces], width)
    for k in range(0, len(rows), 2048):
        out = []
        for row in rows[k : k + 2048]:
            inside = [pieces[p] for p in row]
            ends = np.cumsum([0, *(len(ids) // 2 for _, _, ids in inside)]).tolist()
            segments = [{"doc_id": d, "first_token": first, "n_tokens": len(ids) // 2} for d, first, ids in inside]
            data = b"".join(ids for _, _, ids in inside)
            # Padding, if any, starts its own positions.
            resets = ends if ends[-1] < width else ends[:-1]
            out.append((data + fill * (width - ends[-1]), ends[-1], ends, resets, segments))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _ARROW, strict=True)], schema=_ARROW)


def pack_documents(documents: DataFrame, ranks_path: str, width: int = 2048) -> DataFrame:
    """Rows of ``width`` token ids that hold all documents.

    ``ids``: one matrix row, 16-bit little-endian ids, padded with the end token. ``n_tokens``: ids
    before the padding. ``cu_seqlens``: cumulative lengths of the segments, from 0. ``position_resets``:
    places where position ids start again from 0. ``segments``: ``doc_id``, first token within the
    document and length of each segment. A document ends with the end token, so an empty or null text is
    that token alone. Documents are packed with others of the same task; no rows are exchanged.
    """
    with open(ranks_path, encoding="ascii") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        fill = encoder.end.to_bytes(2, "little")
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py())
                held.append((doc_id, ids))
                size += len(ids) // 2
                if size >= BLOCK_TOKENS:
                    yield from _pack(held, width, fill)
                    held, size = [], 0
        if held:
            yield from _pack(held, width, fill)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PACKED)
