"""Merchant and customer-merchant scores: recency-weighted popularity ranked into quartiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.scoring import recency_weight
from cardwise.operators.activity import customer_merchant_activity, merchant_activity
from cardwise.operators.ranking import numbered_by_blocks, positions, quartile_of

# Spend categories that are scored, compared case-sensitively after trimming.
SCORED_CATEGORIES = [
    "ECom",
    "Other Stores",
    "Electronic & Compute",
    "Auto",
    "Quasi- Cash",
    "Insurance",
    "Healthcare",
    "Airlines",
    "Dining & Bar",
    "Groceries & Supermar",
    "Telecom",
    "F & F",
    "Travel Agencies",
    "ATM",
    "Apparel",
    "Petrol",
    "Utilities",
    "Road",
    "Courier",
    "Jewellary",
    "Education",
    "Hotel",
    "Misc",
    "Entertainment",
    "Direct Mktg",
    "POS",
    "Cash",
    "Railways",
    "DTH",
    "Car Rental",
]

CATEGORY = "cleaned_merchant_category"
MERCHANT = "cleaned_merchant_name"


def scored_categories(df: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Keep rows of the scored categories (an allow-list, one filter)."""
    return df.where(F.col(CATEGORY).isin(SCORED_CATEGORIES if categories is None else categories))


def _weighted(activity: DataFrame) -> DataFrame:
    return activity.withColumn(
        "merchant_weight", recency_weight("txn_count", "days_from_last_txn", CATEGORY)
    )


def merchant_scores(scoring_txns: DataFrame, as_of: dt.date, categories: list[str] | None = None) -> DataFrame:
    """Per category and merchant: recency weight, position by weight and quartile.

    ``id`` is the 0-based position in the category by weight descending, then merchant.
    """
    act = _weighted(merchant_activity(scored_categories(scoring_txns, categories), as_of))
    ranked = positions(act, CATEGORY, "merchant_weight", [MERCHANT])
    return ranked.select(
        "id",
        CATEGORY,
        MERCHANT,
        "merchant_weight",
        quartile_of(F.col("id"), F.col("group_rows")).alias("quartile"),
    )


def customer_merchant_weights(
    scoring_txns: DataFrame, as_of: dt.date, categories: list[str] | None = None
) -> DataFrame:
    """Recency weight per customer, category and merchant of the scored categories."""
    return _weighted(customer_merchant_activity(scored_categories(scoring_txns, categories), as_of)).select(
        "ucic", CATEGORY, MERCHANT, "merchant_weight"
    )


def customer_merchant_scores(
    scoring_txns: DataFrame,
    as_of: dt.date,
    categories: list[str] | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per customer, category and merchant: weight, position and quartile.

    Positions span all customer-merchant pairs of a category (weight descending, then
    merchant, then ucic); quartiles do not restart per customer. The weights are read several times:
    ``keep`` may store them and return the stored rows, so that transactions are counted once.
    """
    w = customer_merchant_weights(scoring_txns, as_of, categories)
    if keep:
        w = keep(w)
    ranked = positions(w, CATEGORY, "merchant_weight", [MERCHANT, "ucic"], split_ties=True)
    return ranked.select(
        "id",
        "ucic",
        CATEGORY,
        MERCHANT,
        "merchant_weight",
        quartile_of(F.col("id"), F.col("group_rows")).alias("quartile"),
    )


def rank_in_category(scores: DataFrame) -> DataFrame:
    """1-based rank of each merchant in its category, best first (``id + 1``)."""
    return scores.select(CATEGORY, MERCHANT, "merchant_weight", (F.col("id") + 1).cast("int").alias("rank"))


def approx_pair_quartiles(weights: DataFrame) -> DataFrame:
    """Customer-merchant quartiles from the weights at the cutoffs, with no sort of a category.

    Pairs are counted per category and weight: a small table, as weights depend only on a count and a
    number of days. It gives the weight at each of the three cutoffs and the number of pairs above it. Pairs
    with other weights are placed by comparison. Those that share a cutoff's weight are numbered by
    merchant and ucic. ``weights`` is best stored, as it is read several times.
    """
    w = F.col("merchant_weight")
    counts = weights.groupBy(CATEGORY, w).agg(F.count("*").alias("__same"))
    category = Window.partitionBy(CATEGORY)
    placed = counts.select(
        F.col(CATEGORY).alias("__cat"),
        w.alias("__w"),
        (F.sum("__same").over(category.orderBy(w.desc())) - F.col("__same")).alias("__above"),
        "__same",
        F.sum("__same").over(category).alias("__n"),
    )
    start = {k: k * F.floor(F.col("__n") / 4) for k in (1, 2, 3)}
    at = {k: (F.col("__above") <= p) & (p < F.col("__above") + F.col("__same")) for k, p in start.items()}
    cuts = placed.groupBy("__cat", "__n").agg(
        *[F.max(F.when(here, F.col("__w"))).alias(f"__w{k}") for k, here in at.items()],
        *[F.max(F.when(here, F.col("__above"))).alias(f"__above{k}") for k, here in at.items()],
    )
    # One row per category.
    j = weights.join(F.broadcast(cuts), F.col(CATEGORY).eqNullSafe(F.col("__cat")))
    above = F.coalesce(*[F.when(w == F.col(f"__w{k}"), F.col(f"__above{k}")) for k in at])
    by_value = F.lit(1) + sum((w < F.col(f"__w{k}")).cast("int") for k in at)
    clear = j.where(above.isNull()).withColumn("quartile", by_value.cast("int"))
    tied = j.where(above.isNotNull()).withColumn("__above", above)
    # Order inside a tie is merchant, then ucic.
    tied = numbered_by_blocks(tied.withColumn("__tie", w), CATEGORY, "__tie", "merchant_weight", [MERCHANT, "ucic"])
    tied = tied.withColumn("quartile", quartile_of(F.col("__above") + F.col("__rn") - 1, F.col("__n")))
    cols = ["ucic", CATEGORY, MERCHANT, "merchant_weight", "quartile"]
    return clear.select(*cols).unionByName(tied.select(*cols))
