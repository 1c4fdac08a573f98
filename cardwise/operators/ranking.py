"""Exact positions and quartiles within large groups, without one sort per group.

Ranking by ``Window.partitionBy(category)`` puts a whole category in one task: with a handful of
categories and one holding a third of all rows, that task is the job. Here a row's position is
the count of rows in higher weight ranges of its group (a tiny aggregate) plus its row number
inside its own range. Ranges are fixed slices of ``ln(weight)``, so they follow the weight order
and need no sampling; each range is sorted in its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weight ranges per unit of ln(weight); finer ranges mean smaller sorts.
RANGES_PER_LN_UNIT = 16

# A leading tie-break value (a merchant, say) with more rows than this has its ties numbered in ranges of
# the next tie-break column, so many of them, with cuts taken from so many sampled values.
HOT_ROWS = 1_000_000
KEY_RANGES = 64
SAMPLED_KEYS = 4_096


def _weight_range(weight: Column, per_unit: int) -> Column:
    return F.when(weight > 0, F.floor(F.ln(weight) * per_unit)).otherwise(F.lit(-(2**40))).cast("bigint")


def positions(
    df: DataFrame,
    group: str,
    weight: str,
    tiebreak: list[str],
    per_unit: int = RANGES_PER_LN_UNIT,
    split_ties: bool = False,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add ``id``: 0-based position in ``group`` by ``weight`` descending, then ``tiebreak`` ascending,
    and ``group_rows``: the group's row count.

    Weights must be non-negative. The per-range counts table has one row per group and range
    (ranges are bounded by the spread of ln(weight)), so it is broadcast. Each row is shuffled once,
    to be numbered in its range. With ``split_ties``, ranges of more than ``hot_rows`` rows are numbered
    per (weight, first tie-break) block and offset by the counts of the range's earlier blocks, so even
    one weight value shared by a huge number of rows is spread over its blocks (one per merchant, say)
    instead of one task; see :func:`numbered_by_blocks`.
    """
    rng = "__range"
    d = df.withColumn(rng, _weight_range(F.col(weight), per_unit))
    counts = d.groupBy(group, rng).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy(F.col(rng).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = counts.select(
        F.col(group).alias("__g"),
        F.col(rng).alias("__r"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(whole).alias("group_rows"),
    )
    inner = Window.partitionBy(group, rng).orderBy(F.col(weight).desc(), *[F.col(t).asc_nulls_last() for t in tiebreak])
    number = F.row_number().over(inner)
    if split_ties and len(tiebreak) > 1:
        large = F.broadcast(
            counts.where(F.col("__n") > hot_rows).select(F.col(group).alias("__lg"), F.col(rng).alias("__lr"))
        )
        in_large = F.col(group).eqNullSafe(F.col("__lg")) & (F.col(rng) == F.col("__lr"))
        blocks = numbered_by_blocks(d.join(large, in_large, "left_semi"), group, rng, weight, tiebreak, hot_rows)
        d = d.join(large, in_large, "left_anti").withColumn("__rn", number).unionByName(blocks)
    else:
        d = d.withColumn("__rn", number)
    j = d.join(
        F.broadcast(offsets),
        F.col(group).eqNullSafe(F.col("__g")) & (F.col(rng) == F.col("__r")),
        "inner",
    )
    return j.withColumn("id", (F.col("__offset") + F.col("__rn") - 1).cast("bigint")).drop(
        rng, "__rn", "__g", "__r", "__offset"
    )


def _key_range(d: DataFrame, lead: str, key: str, hot_rows: int) -> DataFrame:
    """``d`` with ``__part``: for rows whose ``lead`` has over ``hot_rows`` rows the range of ``key``, else 0.

    The cuts between ranges come from those rows' keys with the smallest hashes. They only balance the work:
    ranges follow the order of the keys wherever the cuts are. The few hot values are broadcast, so no row is
    shuffled to find them.
    """
    hot = d.groupBy(F.col(lead).alias("__hot")).agg(F.count("*").alias("__rows")).where(F.col("__rows") > hot_rows).select("__hot")
    marked = d.join(F.broadcast(hot), F.col(lead).eqNullSafe(F.col("__hot")), "left_semi")
    sample = marked.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(SAMPLED_KEYS)
    every = F.ceil(F.size("__keys") / KEY_RANGES)
    cuts = (
        sample.agg(F.sort_array(F.collect_list(key)).alias("__keys"))
        .select(F.filter("__keys", lambda _, i: i % every == every - 1))
        .scalar()
    )
    ranged = d.join(F.broadcast(hot.withColumn("__cuts", cuts)), F.col(lead).eqNullSafe(F.col("__hot")), "left")
    part = (
        F.when(F.col("__cuts").isNull(), F.lit(0))
        .when(F.col(key).isNull(), F.lit(KEY_RANGES + 1))
        .otherwise(F.size(F.filter("__cuts", lambda c: c < F.col(key))))
    )
    return ranged.withColumn("__part", part).drop("__hot", "__cuts")


def numbered_by_blocks(
    d: DataFrame, group: str, rng: str, weight: str, tiebreak: list[str], hot_rows: int = HOT_ROWS
) -> DataFrame:
    """``__rn``: 1-based position inside (group, range) by weight descending, then ``tiebreak`` ascending.

    Each block of one weight and one first tie-break value is numbered apart and offset by the counts of the
    blocks before it. Where that value has very many rows, its blocks are cut further, into ranges of the
    second tie-break column. So no task numbers all rows of one value.
    """
    lead, rest = tiebreak[0], tiebreak[1:]
    d = _key_range(d, lead, rest[0], hot_rows)
    blocks = d.groupBy(group, rng, weight, lead, "__part").agg(F.count(F.lit(1)).alias("__b"))
    earlier = Window.partitionBy(group, rng).orderBy(F.col(weight).desc(), F.col(lead).asc_nulls_last(), "__part")
    blocks = blocks.select(
        F.col(group).alias("__bg"),
        F.col(rng).alias("__br"),
        F.col(weight).alias("__bw"),
        F.col(lead).alias("__bl"),
        F.col("__part").alias("__bp"),
        (F.sum("__b").over(earlier) - F.col("__b")).alias("__boff"),
    )
    inner = Window.partitionBy(group, rng, weight, lead, "__part").orderBy(*[F.col(t).asc_nulls_last() for t in rest])
    d = d.withColumn("__rn0", F.row_number().over(inner))
    j = d.join(
        blocks,
        F.col(group).eqNullSafe(F.col("__bg"))
        & (F.col(rng) == F.col("__br"))
        & (F.col(weight) == F.col("__bw"))
        & F.col(lead).eqNullSafe(F.col("__bl"))
        & (F.col("__part") == F.col("__bp")),
        "inner",
    )
    return j.withColumn("__rn", F.col("__boff") + F.col("__rn0")).drop(
        "__bg", "__br", "__bw", "__bl", "__bp", "__boff", "__rn0", "__part"
    )


def quartile_of(id_col: Column, n: Column) -> Column:
    """Bucket of a 0-based position with c = floor(n/4): 1 below c, 2 below 2c, 3 below 3c, else 4.

    Not ``ntile(4)``: the remainder goes to the last bucket (seven rows split 1/1/1/4), and a
    group of fewer than four rows is all in bucket 4.
    """
    c = F.floor(n / 4)
    return (
        F.when(id_col < c, 1).when(id_col < 2 * c, 2).when(id_col < 3 * c, 3).otherwise(4).cast("int")
    )


def quartiles(df: DataFrame, group: str, score: str, tiebreak: list[str]) -> DataFrame:
    """Add ``id`` (0-based position by score descending, then ``tiebreak``) and ``quartile``."""
    ranked = positions(df, group, score, tiebreak)
    return ranked.withColumn("quartile", quartile_of(F.col("id"), F.col("group_rows"))).drop("group_rows")
