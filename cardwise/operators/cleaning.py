"""Cleaning steps shared by every feed: lookups, reject splits and latest-line selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.parsing import is_blank


def lookup_dedup(name_map: DataFrame) -> DataFrame:
    """One clean value per (kind, raw_value): the smallest non-null one, with the candidate count.

    A lookup reduced this way never multiplies the rows it cleans. Raw values compare exactly
    (case and spaces significant); null raw values are dropped.
    """
    return (
        name_map.where(F.col("raw_value").isNotNull())
        .groupBy("kind", "raw_value")
        .agg(
            F.min("clean_value").alias("clean_value"),
            F.count_distinct("clean_value").alias("candidates"),
        )
        .select("kind", "raw_value", "clean_value", F.col("candidates").cast("bigint"))
    )


def lookup_of(name_map: DataFrame, kind: str) -> DataFrame:
    """The deduplicated (raw_value, clean_value) pairs of one lookup kind.

    Lookups are reference tables. Catalyst broadcasts them when their estimated size (from
    the scanned files, an upper bound for this filtered aggregate) is under
    ``spark.sql.autoBroadcastJoinThreshold``; a larger lookup falls back to a shuffle join,
    whose skewed keys adaptive execution splits.
    """
    return lookup_dedup(name_map.where(F.col("kind") == kind)).select("raw_value", "clean_value")


def canonicalize(df: DataFrame, lookup: DataFrame, raw: str, clean: str, verify: str | None = "verify") -> DataFrame:
    """Add ``clean``: the mapped value of ``raw``, else ``raw`` itself.

    ``verify`` is 1 only when the value changed; unmapped and null values give 0. ``lookup``
    must hold one row per raw value (see :func:`lookup_dedup`).
    """
    lk = lookup.select(F.col("raw_value").alias(f"__raw_{clean}"), F.col("clean_value").alias(f"__clean_{clean}"))
    out = df.join(lk, df[raw] == lk[f"__raw_{clean}"], "left")
    cleaned = F.coalesce(F.col(f"__clean_{clean}"), F.col(raw))
    out = out.withColumn(clean, cleaned)
    if verify:
        out = out.withColumn(verify, F.when(F.col(clean).eqNullSafe(F.col(raw)), 0).otherwise(1).cast("int"))
    return out.drop(f"__raw_{clean}", f"__clean_{clean}")


def valid_condition(required: list[str]) -> Column:
    """True when every required column is non-blank."""
    ok = F.lit(True)
    for c in required:
        ok = ok & ~is_blank(F.col(c))
    return ok


def split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every required key set, and the rejected rest; together they partition ``df``."""
    ok = valid_condition(required)
    return df.where(ok), df.where(~ok)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str], columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    A hash aggregate of ``max(struct(order..., columns...))`` keeps map-side partial
    aggregation, so a key holding a third of all rows costs no more than any other: no
    per-key sort and no window over a hot key.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in columns],
    )
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return agg.select(*keys, *[F.col(f"__best.`{c}`").alias(c) for c in columns if c not in keys])
