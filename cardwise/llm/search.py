"""Exact top-k search by inner product with the threshold algorithm.

Candidates are split into blocks. Within a block, each dimension has a list of the candidates sorted by
that component. A query reads all lists from its better end, in steps: it scores every candidate it
meets, and the components at the lists' current places bound the score of all others. It stops as soon
as that bound is below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 2_048
# List places that a query reads in its first step; each later step reads four times as far.
FIRST_DEPTH = 16

RESULT = "query_id long, vec_id long, score long"


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query id, candidate id, score) of each query's ``k`` best candidates other than itself."""
    count, width = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    largest = max(1, int(np.abs(vectors).max(initial=0)), int(np.abs(queries).max(initial=0)))
    if largest**2 * width < 2**53:
        vectors, queries = vectors.astype(float), queries.astype(float)
    columns = np.arange(width)
    out = []
    for query, query_id in zip(queries, query_ids, strict=True):
        up = query > 0
        met = np.zeros(count, bool)
        scores, found = np.zeros(0, vectors.dtype), np.zeros(0, np.int64)
        done, depth = 0, min(FIRST_DEPTH, count)
        while True:
            places = order[done:depth]
            new = np.zeros(count, bool)
            new[places[:, ~up].ravel()] = True
            new[order[count - depth : count - done][:, up].ravel()] = True
            new &= ~met
            met |= new
            fresh = np.flatnonzero(new)
            fresh = fresh[ids[fresh] != query_id]
            scores, found = np.concatenate((scores, vectors[fresh] @ query)), np.concatenate((found, fresh))
            best = np.lexsort((ids[found], -scores))[:k]
            scores, found = scores[best], found[best]
            if depth == count:
                break
            # The next candidate of each list is the best that it can still offer.
            ahead = np.where(up, order[count - depth - 1], order[depth])
            if len(found) == k and vectors[ahead, columns] @ query < scores[-1]:
                break
            done, depth = depth, min(4 * depth, count)
        out += [(int(query_id), int(ids[f]), int(s)) for f, s in zip(found, scores, strict=True)]
    return out


def _integers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries among its rows. Each
    component x becomes the integer floor(``scale`` * x), and the score is the inner product. All rows but
    the query's own are candidates; ties go to the smaller id; repeated rows count once. Vectors that are
    null or empty, or that hold null or infinite components or NaN, take no part, and vectors of different lengths
    are not compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select("vec_id", _integers(F.col("embedding"), scale).alias("vector"), F.size("embedding").alias("width"), is_query.alias("asks"))
        .distinct()
    )
    sizes = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("queries")).first()
    candidate_blocks = max(1, -(-sizes["all"] // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-sizes["queries"] // QUERY_BLOCK))

    def placed(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.select(
            "vec_id",
            "vector",
            "width",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    candidates = placed(usable, "candidate_block", candidate_blocks, "query_block", query_blocks)
    queries = placed(usable.where("asks"), "query_block", query_blocks, "candidate_block", candidate_blocks)
    block = ["width", "candidate_block", "query_block"]

    def compare(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = best_in_block(
            np.stack(asking["vector"]), asking["vec_id"].to_numpy(), np.stack(offered["vector"]), offered["vec_id"].to_numpy(), k
        )
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    partial = queries.groupBy(*block).cogroup(candidates.groupBy(*block)).applyInPandas(compare, RESULT)
    # Per query there are k rows from each block; the best k of them are found by partial sorting.
    best = partial.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k).alias("best")
    )
    return best.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.order")).alias("score")
    )


def search_every(vectors: DataFrame, step: int = 50) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by ``step``."""
    return search(vectors, F.col("vec_id") % step == 0)
