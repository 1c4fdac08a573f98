"""Scoring math: recency-weighted popularity and inverse document frequency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Categories whose activity decays fast (time constant 14 days); every other category uses 60.
FAST_DECAY_CATEGORIES = ["Dining & Bar", "Entertainment", "Groceries & Supermar", "Utilities", "Petrol"]
FAST_TAU_DAYS = 14.0
SLOW_TAU_DAYS = 60.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recency_weight(
    count: Column | str,
    days: Column | str,
    category: Column | str,
    fast_categories: list[str] | None = None,
    fast_tau: float = FAST_TAU_DAYS,
    slow_tau: float = SLOW_TAU_DAYS,
) -> Column:
    """``count * exp(-days / tau)``; tau is a time constant (not a half-life) chosen by category."""
    fast = FAST_DECAY_CATEGORIES if fast_categories is None else fast_categories
    tau = F.when(_col(category).isin(fast), F.lit(fast_tau)).otherwise(F.lit(slow_tau))
    return (_col(count).cast("double") * F.exp(-_col(days).cast("double") / tau)).cast("double")


def idf(total_docs: Column | str, doc_freq: Column | str) -> Column:
    """Unsmoothed ``ln(N / doc_freq)``: a term every document has scores 0."""
    return F.ln(_col(total_docs).cast("double") / _col(doc_freq).cast("double"))
