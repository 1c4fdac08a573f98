"""Per-customer rotation through campaign offers, as a join against a transition table.

Each campaign track keeps one state per customer in a column of the rotation log. A state maps
to an offer rule, a text choice (1 or 2) and the next state. A missing row, a null or any state
not listed for the track acts as "no contact yet".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (track, state, offer rule, text number, next state); state None means any other state.
TRANSITIONS = [
    ("mandatory_spend", None, "Spend offer wall", 1, 1),
    ("mandatory_spend", 1, "Spend offer wall", 2, 2),
    ("mandatory_offer", None, "Credit card Feature offer", 2, 1),
    ("mandatory_offer", 1, "Bank offer wall", 2, 2),
    ("mandatory_offer", 2, "Program Update", 2, 3),
    ("cash_loan", None, "Cash loan", 1, 1),
    ("cash_loan", 1, "Cash loan", 2, 2),
    ("card_insurance", None, "Card insurance", 1, 1),
    ("card_insurance", 1, "Card insurance", 2, 2),
    ("limit_enhancement", None, "Limit enhancement", 1, 1),
    ("limit_enhancement", 1, "Limit enhancement", 2, 2),
    ("renewal_auto", None, "Auto Insurance renewal", 1, 1),
    ("renewal_auto", 1, "Auto Insurance renewal", 2, 2),
    ("renewal_health", None, "Health insurance renewal", 1, 1),
    ("renewal_health", 1, "Health insurance renewal", 2, 2),
    ("renewal_life", None, "Life insurance", 1, 1),
    ("renewal_life", 1, "Life insurance", 2, 2),
    ("credit_activation", None, "Bank offer wall", 1, 1),
    ("credit_activation", 1, "Spend offer wall", 2, 2),
    ("credit_activation", 2, "NUMP card replacement", 2, 3),
    ("credit_activation", 3, "Bank offer wall", 2, 1),
    ("credit_winback", None, "Bank offer wall", 1, 1),
    ("credit_winback", 1, "Spend offer wall", 2, 2),
    ("credit_winback", 2, "Bank offer wall", 2, 3),
    ("debit_activation", None, "Bank offer wall", 1, 1),
    ("debit_activation", 1, "Spend offer wall", 2, 2),
    ("debit_activation", 2, "NUNP Tax saving", 2, 3),
    ("debit_activation", 3, "Bank offer wall", 2, 1),
    ("debit_winback", None, "Trending offer", 1, 1),
    ("debit_winback", 1, "Trending offer", 2, 2),
]

# The rotation log column that stores each track's state.
TRACK_COLUMNS = {
    "mandatory_spend": "sms_text_rotation",
    "mandatory_offer": "offer_rotation",
    "cash_loan": "cash_loan",
    "card_insurance": "card_insurance",
    "limit_enhancement": "limit_enhancement",
    "renewal_auto": "auto",
    "renewal_health": "health",
    "renewal_life": "life",
    "credit_activation": "credit_nump",
    "credit_winback": "credit_inactive",
    "debit_activation": "debit_nump",
    "debit_winback": "debit_inactive",
}

STATE_COLUMNS = list(dict.fromkeys(TRACK_COLUMNS.values()))


def transitions_frame(spark: SparkSession, tracks: list[str] | None = None) -> DataFrame:
    """The transition table as a small DataFrame (optionally for some tracks only)."""
    rows = [t for t in TRANSITIONS if tracks is None or t[0] in tracks]
    return spark.createDataFrame(rows, "track string, state int, rule string, text_no int, next_state int")


def listed_states(track: str) -> list[int]:
    return [s for (t, s, _, _, _) in TRANSITIONS if t == track and s is not None]


def effective_state(track: str, state: str = "state"):
    """The stored state when the track lists it, else null ("no contact yet")."""
    return F.when(F.col(state).isin(listed_states(track)), F.col(state)).cast("int")


def track_states(rotation_log: DataFrame, track: str) -> DataFrame:
    """``(ucic, state)`` of one track from the rotation log."""
    return rotation_log.select("ucic", F.col(TRACK_COLUMNS[track]).cast("int").alias("state"))


def rotation_step(rotation_log: DataFrame, tracks: list[str] | None = None) -> DataFrame:
    """For every stored customer and track: the stored state, the rule, text and next state it leads to.

    The log is unpivoted to one row per customer and track, then joined to the broadcast
    transition table on the effective state (null-safe).
    """
    spark = rotation_log.sparkSession
    ts = list(TRACK_COLUMNS) if tracks is None else tracks
    long = rotation_log.select(
        "ucic",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).alias("track"), F.col(TRACK_COLUMNS[t]).cast("int").alias("state"))
                    for t in ts
                ]
            )
        ).alias("__s"),
    ).select("ucic", "__s.track", "__s.state")
    listed = F.lit(False)
    for t in ts:
        listed = listed | ((F.col("track") == t) & F.col("state").isin(listed_states(t)))
    long = long.withColumn("__eff", F.when(listed, F.col("state")))
    tr = transitions_frame(spark, ts).withColumnRenamed("track", "__track").withColumnRenamed("state", "__tstate")
    j = long.join(
        F.broadcast(tr),
        (F.col("track") == F.col("__track")) & F.col("__eff").eqNullSafe(F.col("__tstate")),
        "inner",
    )
    return j.select("ucic", "track", "state", "rule", "text_no", "next_state")
