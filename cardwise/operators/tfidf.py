"""Customer affinity to merchant sub-categories by TF-IDF.

A customer is a document and a merchant sub-category (``range_subcat``) is a term. The data stays
in long form: one row per customer and term, never a vector per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.scoring import idf
from cardwise.operators.joins import attach_customer, card_transactions


def tagged_transactions(txns: DataFrame, accounts: DataFrame, tags: DataFrame) -> DataFrame:
    """Card transactions on known accounts, each paired with every tag of its clean merchant.

    A merchant with two tags yields two rows per transaction; untagged merchants drop out. The
    tag table is broadcast by Catalyst when its estimated size is under the broadcast threshold.
    """
    t = attach_customer(card_transactions(txns), accounts)
    return attach_tags(t, tags).select(
        "ucic", "account_no", "date_of_txn", "amount", "cleaned_merchant_name", "tid", "range_subcat"
    )


def attach_tags(txns: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``range_subcat`` where the clean merchant equals a tag's display name exactly.

    Tags may fan out (a merchant with two tags gives two rows); untagged merchants drop out.
    """
    tg = tags.select("display_merchant_name", "range_subcat")
    return txns.join(tg, txns["cleaned_merchant_name"] == tg["display_merchant_name"], "inner").drop(
        "display_merchant_name"
    )


def customer_terms(tagged: DataFrame) -> DataFrame:
    """Tagged transactions per customer and sub-category, the null sub-category included.

    Term frequency, document frequency and the document count all derive from this one
    aggregate, so the tagged transactions are scanned and shuffled once.
    """
    return tagged.groupBy("ucic", "range_subcat").agg(F.count(F.lit(1)).cast("bigint").alias("tf"))


def term_frequency(tagged: DataFrame) -> DataFrame:
    """``tf``: tagged transactions per customer and non-null sub-category."""
    return customer_terms(tagged).where(F.col("range_subcat").isNotNull())


def document_frequency(terms: DataFrame) -> DataFrame:
    """Distinct customers per sub-category, and ``total_docs``: distinct customers with any tag.

    Each customer-term pair is one row of ``terms`` (see :func:`customer_terms`), so counting rows per
    term counts distinct customers without a global distinct. ``total_docs`` is one value,
    computed once as a scalar subquery.
    """
    per_term = (
        terms.where(F.col("range_subcat").isNotNull())
        .groupBy("range_subcat")
        .agg(F.count("ucic").cast("bigint").alias("doc_freq"))
    )
    total = terms.select("ucic").distinct().agg(F.count(F.lit(1)).cast("bigint"))
    return per_term.select("range_subcat", "doc_freq", total.scalar().alias("total_docs"))


def tfidf_affinity(terms: DataFrame) -> DataFrame:
    """Per customer and sub-category: tf, doc_freq, unsmoothed idf and ``tf_idfscore = tf * idf``.

    Customers with only untagged-to-term rows still count in the number of documents, so the
    idf is never negative. ``terms`` is :func:`customer_terms`, best stored, as it is read three times.
    """
    tf = terms.where(F.col("range_subcat").isNotNull())
    # One row per sub-category: bounded by the merchant tag table, so it is broadcast and a
    # popular sub-category never gathers its customers in one shuffle partition.
    j = tf.join(F.broadcast(document_frequency(terms)), "range_subcat", "inner")
    score_idf = idf("total_docs", "doc_freq")
    return j.select(
        "ucic",
        "range_subcat",
        "tf",
        "doc_freq",
        score_idf.alias("idf"),
        (F.col("tf").cast("double") * score_idf).alias("tf_idfscore"),
    )


def approx_term_reach(tagged: DataFrame, precision: int = 15) -> DataFrame:
    """Estimated distinct customers per sub-category, and in total, by HyperLogLog sketches.

    ``2**precision`` registers keep the relative standard deviation near 0.6 %. There is one sketch per
    sub-category, merged map-side; the total is the union of these few sketches, so transactions are
    read once.
    """
    sketches = tagged.groupBy("range_subcat").agg(F.hll_sketch_agg("ucic", precision).alias("sketch"))
    everyone = F.hll_union_agg("sketch").over(Window.partitionBy())
    return (
        sketches.select("range_subcat", "sketch", everyone.alias("everyone"))
        .where(F.col("range_subcat").isNotNull())
        .select(
            "range_subcat",
            F.hll_sketch_estimate("sketch").alias("approx_customers"),
            F.hll_sketch_estimate("everyone").alias("approx_total"),
        )
    )
