"""Entry-point jobs: daily ingestion, monthly statements, scoring and campaign runs.

Jobs read a delivery folder and write to a :class:`~cardwise.sources.store.Store`. Each write
either replaces a whole table (so a rerun never appends twice) or lands under a run key (so a
retried run rewrites its own folders). Campaign runs store their decisions once and derive the
outbox, the next rotation states and the quota counts from that stored copy, so the three always
agree; a run is marked complete only after all of them are written. A separate job counts the delivered
outbox into the quota, each message once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import campaigns, ingest, insurance, quota, scores, tfidf
from cardwise.operators.activity import customer_merchant_activity, scoring_transactions
from cardwise.operators.audiences import account_mix, quota_allowance, restrict_to_cohort
from cardwise.operators.export import customer_export, transaction_export
from cardwise.operators.joins import attach_customer
from cardwise.operators.limits import account_limits
from cardwise.operators.outbox import OUTBOX_COLUMNS, RUN_KEY, run_messages, without_messages
from cardwise.operators.offers import DEFAULT_BANK_NAME
from cardwise.operators.profile import customer_profiles
from cardwise.operators.recommend import AUTO_RECO_TYPE, auto_recommendations
from cardwise.operators.rotation import STATE_COLUMNS, TRACK_COLUMNS
from cardwise.plans.inputs import DEFAULT_AS_OF, Inputs
from cardwise.sources.files import read_delimited, read_feed_inferred
from cardwise.sources.relational import MESSAGE_TABLE, ReportingDatabase, missing_rows
from cardwise.sources.store import Store
from cardwise.sources.tables import BANK_FEEDS


def _counts(spark: SparkSession, parts: list[tuple[str, DataFrame, DataFrame | None]], name: str) -> DataFrame:
    """One row per target with written and rejected line counts (computed by Spark, one job)."""
    frames = []
    for target, written, rejected in parts:
        r = F.lit(0).cast("bigint") if rejected is None else rejected.agg(F.count(F.lit(1)).cast("bigint")).scalar()
        frames.append(
            written.agg(F.count(F.lit(1)).cast("bigint").alias("written")).select(
                F.lit(target).alias(name), "written", r.alias("rejected")
            )
        )
    return reduce(DataFrame.unionByName, frames)


# Daily ingestion --------------------------------------------------------------------------------
def feed_ingest_run(spark: SparkSession, folder: str, store: Store, feeds: str | None = None) -> DataFrame:
    """Load customers, accounts, transactions and credit statements; write rejects per feed.

    Every table is replaced as a whole, so a rerun on the same inputs writes the same tables and
    counts. Errors propagate and fail the run. ``feeds`` is the folder of the bank feeds, where they are not
    in ``folder``.
    """
    inp = Inputs(spark, folder, feeds)
    credit, credit_rej = inp.credit_customers()
    debit, debit_rej = inp.debit_customers()
    customers = ingest.customer_master(credit, debit)
    accounts, account_rej = inp.accounts_and_rejects()
    card, card_rej = inp.card_transactions_and_rejects()
    savings, savings_rej = inp.savings_and_rejects()
    txns = ingest.unify_transactions(card, savings)
    stmts, stmt_rej = inp.statements_and_rejects()

    store.replace(customers, "ingest/customer")
    store.replace(accounts, "ingest/account")
    # Partitioned by type and month so date-bounded readers prune. Rebalancing gathers a month's rows into
    # files of a good size and splits large months over several tasks.
    store.replace(
        txns.withColumn("txn_month", F.date_format("date_of_txn", "yyyy-MM")).hint("rebalance", "type", "txn_month"),
        "ingest/transaction",
        partition_by=["type", "txn_month"],
    )
    store.replace(stmts, "ingest/credit_statement")
    store.replace(credit_rej.unionByName(debit_rej), "ingest/rejects/customer")
    store.replace(account_rej, "ingest/rejects/account")
    store.replace(
        card_rej.select("feed", "source_file", "account_no").unionByName(
            savings_rej.select(F.lit("savings").alias("feed"), "source_file", "account_no")
        ),
        "ingest/rejects/transaction",
    )
    store.replace(stmt_rej, "ingest/rejects/credit_statement")

    return _counts(
        spark,
        [
            ("customer", store.read("ingest/customer"), store.read("ingest/rejects/customer")),
            ("account", store.read("ingest/account"), store.read("ingest/rejects/account")),
            ("transaction", store.read("ingest/transaction"), store.read("ingest/rejects/transaction")),
            ("credit_statement", store.read("ingest/credit_statement"), store.read("ingest/rejects/credit_statement")),
        ],
        "target",
    )


def delimited_feed_run(spark: SparkSession, delivery: str, folder: str, store: Store) -> DataFrame:
    """Load a delivery of pipe-delimited feed files: all that :func:`feed_ingest_run` loads, and debit statements.

    ``delivery`` has a folder of files with header lines for each feed; the lookups come from
    ``folder``. The files are parsed once, into the store. A line without an account number is rejected.
    A rerun replaces all tables.
    """
    for feed in BANK_FEEDS:
        store.replace(read_delimited(spark, f"{delivery}/{feed}"), f"landed/{feed}.parquet")
    counts = feed_ingest_run(spark, folder, store, store.path("landed"))
    statements, rejects = ingest.debit_statements(read_feed_inferred(spark, f"{delivery}/debit_statement_feed"))
    store.replace(statements, "ingest/debit_statement")
    store.replace(rejects, "ingest/rejects/debit_statement")
    debit = ("debit_statement", store.read("ingest/debit_statement"), store.read("ingest/rejects/debit_statement"))
    return counts.unionByName(_counts(spark, [debit], "target"))


# Monthly statements -----------------------------------------------------------------------------
def monthly_statement_job(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Load the statement feed, then refresh the account limits table from the stored statements.

    Both tables and the rejects are replaced whole, so a second run leaves them unchanged.
    Returns the limits rows as stored.
    """
    inp = Inputs(spark, folder)
    stmts, rejects = inp.statements_and_rejects()
    store.replace(stmts, "monthly/credit_statement")
    store.replace(rejects, "monthly/rejects/credit_statement")
    limits = account_limits(inp.accounts(), store.read("monthly/credit_statement"))
    store.replace(limits, "monthly/account_limits")
    return store.read("monthly/account_limits")


# Scoring ----------------------------------------------------------------------------------------
# What scores and profiles read of a card transaction.
SCORING_COLUMNS = [
    "account_no",
    "type",
    "date_of_txn",
    "amount",
    "cleaned_merchant_name",
    "cleaned_merchant_category",
    "tid",
]


def _customer_transactions(inp: Inputs, accounts: DataFrame) -> DataFrame:
    """Card transactions on known accounts with their customer, to be stored for all scores of a run."""
    return attach_customer(inp.card_transactions().select(*SCORING_COLUMNS), accounts)


def scoring_run(spark: SparkSession, folder: str, store: Store, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the merchant, customer-merchant, TF-IDF and insurance profile snapshots.

    The card transactions are written once to the store, with their customers, and every score reads that
    copy, so the feeds are cleaned and joined to accounts once per run. Snapshots are replaced.
    """
    inp = Inputs(spark, folder)
    base = f"scoring/as_of={as_of}"
    accounts = store.replace(inp.accounts(), f"{base}/accounts")
    card = store.replace(_customer_transactions(inp, accounts), f"{base}/card_transactions")
    st = scoring_transactions(card, accounts, as_of)
    tagged = tfidf.tagged_transactions(card, accounts, inp.raw.merchant_tags)
    terms = store.replace(tfidf.customer_terms(tagged), f"{base}/terms")
    outputs = {
        "merchant_scores": scores.merchant_scores(st, as_of),
        "customer_merchant_scores": scores.customer_merchant_scores(
            st, as_of, keep=lambda weights: store.replace(weights, f"{base}/weights")
        ),
        "tfidf_affinity": tfidf.tfidf_affinity(terms),
        "insurance_profile": insurance.insurance_profile(insurance.classify_insurance(card, accounts)),
    }
    for name, df in outputs.items():
        store.replace(df, f"scores/{name}")
    frames = [
        store.read(f"scores/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("output"), "row_count"
        )
        for name in outputs
    ]
    return reduce(DataFrame.unionByName, frames)


def customer_profile_snapshot(spark: SparkSession, folder: str, store: Store, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write one profile per customer; a rerun replaces the snapshot.

    The card transactions, which three of its parts need, are cleaned and joined to accounts once.
    """
    inp = Inputs(spark, folder)
    accounts = store.replace(inp.accounts(), "profiles/inputs/accounts")
    card = store.replace(_customer_transactions(inp, accounts), "profiles/inputs/card_transactions")
    terms = store.replace(
        tfidf.customer_terms(tfidf.tagged_transactions(card, accounts, inp.raw.merchant_tags)), "profiles/inputs/terms"
    )
    profiles = customer_profiles(
        inp.customers(),
        account_mix(accounts),
        account_limits(accounts, inp.statements_and_rejects()[0]),
        customer_merchant_activity(scoring_transactions(card, accounts, as_of), as_of),
        tfidf.tfidf_affinity(terms),
        insurance.insurance_profile(insurance.classify_insurance(card, accounts)),
    )
    return store.replace(profiles, "profiles/customer_profile")


# Campaign runs ----------------------------------------------------------------------------------
# What can run by itself, and the tracks that it sends. Runs may overlap: a customer gets one message
# per track and date, whichever run comes first.
CAMPAIGN_GROUPS = {
    "mandatory": ["mandatory_spend", "mandatory_offer"],
    "cash_loan": ["cash_loan"],
    "card_insurance": ["card_insurance"],
    "limit_enhancement": ["limit_enhancement"],
    "soft_mandatory": ["cash_loan", "card_insurance", "limit_enhancement"],
    "renewal": list(campaigns.RENEWAL_TRACKS.values()),
    "credit_activation": ["credit_activation"],
    "credit_winback": ["credit_winback"],
    "debit_activation": ["debit_activation"],
    "debit_winback": ["debit_winback"],
    "dormancy": list(campaigns.DORMANCY_TRACKS),
    "daily": list(campaigns.TRACK_SCOPES),
}

# The derived table that the audiences of each track come from.
AUDIENCE_TABLES = {
    "accounts": CAMPAIGN_GROUPS["mandatory"],
    "eligibility": CAMPAIGN_GROUPS["soft_mandatory"],
    "insurance_profile": CAMPAIGN_GROUPS["renewal"],
    "customers": CAMPAIGN_GROUPS["dormancy"],
}


class CampaignInputs:
    """The tables campaign runs read: accounts, customers, audiences, offers, insurance profile.

    Built lazily from a delivery folder; :meth:`materialize` writes the ones a run needs to the
    store once and reads them back, so the decision plan starts from small stored tables and a
    backfill does not rescan the transaction history for every month.
    """

    def __init__(self, inp: Inputs, tables: dict[str, DataFrame] | None = None):
        self.inp = inp
        self.tables = tables or {}

    def _build(self, name: str) -> DataFrame:
        if name == "accounts":
            return self.inp.accounts()
        if name == "customers":
            return self.inp.customers()
        if name == "eligibility":
            return self.inp.eligibility()
        if name == "offers":
            return self.inp.offers()
        if name == "insurance_profile":
            return insurance.insurance_profile(
                insurance.classify_insurance(self.inp.card_transactions(), self.inp.accounts())
            )
        raise KeyError(name)

    def get(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self._build(name)

    @staticmethod
    def needed(tracks: list[str]) -> set[str]:
        """The derived tables that the audiences of ``tracks`` come from."""
        return {table for table, fed in AUDIENCE_TABLES.items() if set(fed) & set(tracks)}

    def materialize(self, store: Store, rel: str, names: set[str]) -> "CampaignInputs":
        """Write the named tables under ``rel`` and read them back from there.

        They are built anew each time, so a retry sees what the delivery holds by then.
        """
        tables = dict(self.tables)
        for name in sorted(set(names) - set(tables)):
            tables[name] = store.replace(self._build(name), f"{rel}/{name}")
        return CampaignInputs(self.inp, tables)


def campaign_audience(inputs: CampaignInputs, as_of: dt.date, tracks: list[str]) -> DataFrame:
    """Everyone the tracks are meant for on one date, one row per customer and track."""
    audience_of = {
        "accounts": campaigns.mandatory_audience,
        "eligibility": lambda listed: campaigns.product_audience(listed, as_of),
        "insurance_profile": lambda held: campaigns.renewal_audience(insurance.renewals_due(held, as_of)),
        "customers": lambda customers: campaigns.dormancy_audience(customers, as_of),
    }
    parts = [audience_of[name](inputs.get(name)) for name in sorted(CampaignInputs.needed(tracks))]
    return reduce(DataFrame.unionByName, parts).where(F.col("track").isin(tracks))


def campaign_decisions(
    inputs: Inputs,
    rotation_log: DataFrame,
    as_of: dt.date,
    bank_name: str = DEFAULT_BANK_NAME,
    group: str = "daily",
) -> campaigns.CampaignResult:
    """Outcomes of a campaign group for one date against the given rotation state, without writing."""
    audience = campaign_audience(CampaignInputs(inputs), as_of, CAMPAIGN_GROUPS[group])
    return campaigns.decide(audience, rotation_log, campaigns.campaign_offers(inputs.offers(), as_of), bank_name)


def next_rotation(rotation_log: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rotation log with each decided track's column set to its next state.

    Decisions are reduced to one row per customer (each track owns one column), then merged
    with the log in one full outer join: a decided column takes the next state, every other
    column keeps its stored value, and customers seen for the first time are added.
    """
    cols = list(STATE_COLUMNS)
    per_col = F.create_map(*[x for t, c in TRACK_COLUMNS.items() for x in (F.lit(t), F.lit(c))])
    d = decisions.select("ucic", per_col[F.col("track")].alias("__col"), "next_state")
    agg = d.groupBy("ucic").agg(
        *[F.max(F.when(F.col("__col") == c, F.col("next_state"))).alias(f"__n_{c}") for c in cols],
        *[F.max(F.when(F.col("__col") == c, F.lit(True))).alias(f"__d_{c}") for c in cols],
    )
    j = rotation_log.select("ucic", *cols, "updated_on").join(agg, "ucic", "full_outer")
    return j.select(
        "ucic",
        *[
            F.when(F.coalesce(F.col(f"__d_{c}"), F.lit(False)), F.col(f"__n_{c}")).otherwise(F.col(c)).cast("int").alias(c)
            for c in cols
        ],
        "updated_on",
    )


class CampaignRun(NamedTuple):
    """A completed run: its place in the order of runs, its name and date, and the tables it wrote a share of."""

    seq: int
    name: str
    as_of: dt.date
    tables: tuple[str, ...]


# After so many runs, the rotation log is stored as a whole again.
ROTATION_RUNS = 30


class CampaignStore:
    """Run bookkeeping of campaign runs and message counts in a :class:`Store`.

    Completed runs are numbered in order. Each has the tables it changed: its outcomes, its outbox messages,
    its month of the quota ledger, and the delivered messages it counted into that. The rotation log is the
    last stored one with the states that later outcomes lead to. What a failed run wrote is never read: its
    number goes to the next run, which writes the same folders anew.
    """

    def __init__(self, store: Store, inp: Inputs):
        self.store = store
        self.inp = inp
        self._completed: list[CampaignRun] | None = None

    def completed(self, table: str | None = None) -> list[CampaignRun]:
        """Completed runs in order, or those of them that wrote to ``table``.

        They are read once and kept until this store object marks a run.
        """
        if self._completed is None:
            if not self.store.children("_runs"):
                self._completed = []
            else:
                # One row per completed run: a bounded bookkeeping table, not customer data.
                rows = self.store.read("_runs").select("seq", "run", "as_of", "tables").collect()
                self._completed = sorted(CampaignRun(int(r["seq"]), r["run"], r["as_of"], tuple(r["tables"])) for r in rows)
        return [run for run in self._completed if table is None or table in run.tables]

    def seq_of(self, name: str) -> int | None:
        """Number of the completed run of this name, if there is one."""
        return next((run.seq for run in self.completed() if run.name == name), None)

    def last_seq(self, table: str | None = None) -> int:
        done = self.completed(table)
        return done[-1].seq if done else 0

    def _read_runs(self, table: str, seqs: list[int]) -> DataFrame:
        """What some runs wrote to a table, with their number as ``seq``."""
        paths = [self.store.path(f"{table}/seq={s}") for s in seqs]
        return self.store.spark.read.option("basePath", self.store.path(table)).parquet(*paths)

    def rotation_runs(self) -> list[int]:
        """The runs whose states the stored rotation log does not have yet."""
        return [run.seq for run in self.completed("outcomes") if run.seq > self.last_seq("rotation")]

    def rotation(self) -> DataFrame:
        """The rotation log as the last run left it."""
        stored = self.last_seq("rotation")
        log = self.store.read(f"rotation/seq={stored}") if stored else self.inp.raw.rotation_log
        since = self.rotation_runs()
        if not since:
            return log
        decided = self._read_runs("outcomes", since).where(F.col("reason").isNull())
        last = decided.groupBy("ucic", "track").agg(F.max_by("next_state", "seq").alias("next_state"))
        return next_rotation(log, last)

    def ledger_month(self, year: int, month: int) -> DataFrame:
        """One month of the quota ledger as the month's last run left it."""
        seqs = [run.seq for run in self.completed("ledger") if (run.as_of.year, run.as_of.month) == (year, month)]
        if seqs:
            return self.store.read(f"ledger/seq={seqs[-1]}")
        delivered = self.inp.raw.quota_ledger.where((F.col("year") == year) & (F.col("month") == month))
        return quota.ledger_rows(delivered)

    def ledger(self) -> DataFrame:
        """The whole quota ledger: months with runs as these left them, the others as delivered."""
        latest = {run.as_of.year * 12 + run.as_of.month: run.seq for run in self.completed("ledger")}
        delivered = quota.ledger_rows(self.inp.raw.quota_ledger).select(*quota.LEDGER_COLUMNS)
        if not latest:
            return delivered
        others = delivered.where(~(F.col("year") * 12 + F.col("month")).isin(list(latest)))
        return others.unionByName(self._read_runs("ledger", list(latest.values())).select(*quota.LEDGER_COLUMNS))

    def messages(self) -> DataFrame:
        """The messages of all runs, each identified by customer, track and run date."""
        return self.messages_of(self.completed("outbox"))

    def outbox(self) -> DataFrame:
        """The outbox as delivered, followed by the messages of all runs."""
        delivered = self.inp.raw.message_outbox.select(*OUTBOX_COLUMNS)
        return delivered.unionByName(self.messages().select(*OUTBOX_COLUMNS)) if self.completed("outbox") else delivered

    def unsent_on(self, audience: DataFrame, as_of: dt.date) -> DataFrame:
        """The rows of ``audience`` that no run has sent a message for this date."""
        seqs = [run.seq for run in self.completed("outbox") if run.as_of == as_of]
        if not seqs:
            return audience
        return audience.join(self._read_runs("outbox", seqs).select("ucic", "track"), ["ucic", "track"], "left_anti")

    def uncounted(self, year: int, month: int) -> DataFrame:
        """Delivered messages of a month that belong to a quota bucket and no count has added to the ledger yet.

        Runs count their own messages, so those that came back with the delivered outbox are left out.
        """
        raw = self.inp.raw
        outbox = without_messages(raw.message_outbox, self.messages()) if self.completed("outbox") else raw.message_outbox
        found = quota.outbox_buckets(outbox, raw.offer_catalog, year, month).where(F.col("bucket").isNotNull())
        seqs = [run.seq for run in self.completed("counted") if (run.as_of.year, run.as_of.month) == (year, month)]
        if not seqs:
            return found
        return found.join(self._read_runs("counted", seqs).select("msg_system_id"), "msg_system_id", "left_anti")

    def undelivered(self) -> list[CampaignRun]:
        """The runs whose messages no delivery has sent on yet."""
        return [run for run in self.completed("outbox") if run.seq > self.last_seq("delivered")]

    def messages_of(self, runs: list[CampaignRun]) -> DataFrame:
        return self._read_runs("outbox", [run.seq for run in runs]).drop("seq")

    def outcomes(self, seq: int) -> DataFrame:
        return self.store.read(f"outcomes/seq={seq}")

    def next_seq(self) -> int:
        return self.last_seq() + 1

    def record(self, name: str, as_of: dt.date, written: str, derived: dict[str, DataFrame]) -> None:
        """Complete the next run, of which the table ``written`` is stored: write its share of the tables that
        derive from that one, and mark the run complete. All of them count from then on."""
        seq = self.next_seq()
        for table, rows in derived.items():
            self.store.write_run(rows, f"{table}/seq={seq}")
        run = self.store.spark.createDataFrame(
            [(name, as_of, [written, *derived])], "run string, as_of date, tables array<string>"
        )
        self.store.write_run(run, f"_runs/seq={seq}")
        self._completed = None


def _with_messages(month: DataFrame, messages: DataFrame, as_of: dt.date) -> DataFrame:
    """A month of the quota ledger with a run's messages, which have ``ucic`` and ``track``, added."""
    buckets = F.create_map(*[x for t, b in campaigns.QUOTA_BUCKETS.items() for x in (F.lit(t), F.lit(b))])
    counts = quota.bucket_counts(messages.select("ucic", buckets[F.col("track")].alias("bucket")))
    return quota.count_messages(month, counts, as_of.year, as_of.month)


def run_campaigns(
    spark: SparkSession,
    folder: str,
    store: Store,
    as_of: dt.date = DEFAULT_AS_OF,
    group: str = "daily",
    bank_name: str = DEFAULT_BANK_NAME,
    run_ts: dt.datetime | None = None,
    inputs: CampaignInputs | None = None,
    cohort: tuple[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a campaign or a group of them for one date and return its decisions.

    Steps: store every audience member's outcome once under the run, then derive from that
    stored copy the outbox rows, the next rotation states and the month's quota (allowance refreshed
    first for the daily group), and mark the run complete. A completed run returns its stored decisions
    and changes nothing. Customers who already got a track's message for the date, from whichever
    run, are left out. A retry after a failure reads the delivery anew, recomputes from the last completed
    state and rewrites its own folders.

    ``cohort``, a name and a table of ``ucic``, limits the run to these customers (compared as exact
    text). A later run without it reaches the others.
    """
    inp = Inputs(spark, folder)
    cs = CampaignStore(store, inp)
    name = f"{group}/cohort={cohort[0]}/as_of={as_of}" if cohort else f"{group}/as_of={as_of}"
    done = cs.seq_of(name)
    if done is not None:
        return campaigns.decisions_of(cs.outcomes(done))
    tracks = CAMPAIGN_GROUPS[group]
    ci = inputs or CampaignInputs(inp)
    if group == "daily":
        # Stored once, so that the decision plan and the allowance start from small tables.
        ci = ci.materialize(store, f"inputs/{name}", CampaignInputs.needed(tracks))

    audience = cs.unsent_on(campaign_audience(ci, as_of, tracks), as_of)
    if cohort:
        audience = restrict_to_cohort(audience, cohort[1])
    scopes = sorted({campaigns.TRACK_SCOPES[track] for track in tracks})
    offers = campaigns.campaign_offers(inp.offers(), as_of, scopes)
    rotation = cs.rotation()
    decided = campaigns.decide(audience, rotation, offers, bank_name)
    decisions = campaigns.decisions_of(store.write_run(decided.outcomes, f"outcomes/seq={cs.next_seq()}"))

    derived = {"outbox": run_messages(decisions, as_of, run_ts or dt.datetime(as_of.year, as_of.month, as_of.day))}
    if group == "daily" or set(tracks) & set(campaigns.QUOTA_BUCKETS):
        month = cs.ledger_month(as_of.year, as_of.month)
        if group == "daily":
            accounts = ci.get("accounts")
            if cohort:
                accounts = restrict_to_cohort(accounts, cohort[1])
            month = quota.set_allowance(month, quota_allowance(account_mix(accounts), as_of))
        derived["ledger"] = _with_messages(month, decisions, as_of)
    if len(cs.rotation_runs()) + 1 >= ROTATION_RUNS:
        derived["rotation"] = next_rotation(rotation, decisions)
    cs.record(name, as_of, "outcomes", derived)
    return decisions


def count_outbox(spark: SparkSession, folder: str, store: Store, year: int, month: int) -> DataFrame:
    """Count a month's delivered outbox messages into the quota ledger and return the month's rows.

    Each message is counted once: the ids of counted ones are kept, and campaign runs have counted their own
    messages already. So a later count adds only messages that arrived since, and a repeated one nothing.
    Other months stay as they are.
    """
    cs = CampaignStore(store, Inputs(spark, folder))
    counted = store.write_run(cs.uncounted(year, month), f"counted/seq={cs.next_seq()}")
    ledger = quota.add_usage(cs.ledger_month(year, month), quota.bucket_counts(counted), year, month)
    cs.record(f"count/{year}-{month:02d}/{cs.next_seq()}", dt.date(year, month, 1), "counted", {"ledger": ledger})
    return cs.ledger_month(year, month)


def deliver_messages(spark: SparkSession, folder: str, store: Store, target: Store | ReportingDatabase) -> DataFrame | None:
    """Append the messages of all runs since the last delivery to the messaging system's table.

    That table has the outbox columns and ``ucic``, ``track`` and ``as_of``, which identify a message. If a
    delivery stops halfway, the next one adds only the messages that the table lacks. Returns the messages
    added, or none if there was no run to deliver.
    """
    cs = CampaignStore(store, Inputs(spark, folder))
    runs = cs.undelivered()
    if not runs:
        return None
    messages = cs.messages_of(runs)
    if target.has(MESSAGE_TABLE):
        dates = sorted({run.as_of for run in runs})
        there = target.read(MESSAGE_TABLE).where(F.col("as_of").isin(dates)).select(*RUN_KEY)
        messages = messages.join(there, RUN_KEY, "left_anti")
    # Stored first, as comparing again after the append would find none.
    added = store.write_run(messages, f"delivered/seq={cs.next_seq()}")
    target.append(added, MESSAGE_TABLE)
    cs.record(f"deliver/{cs.next_seq()}", runs[-1].as_of, "delivered", {})
    return added


def recommend_offers(
    spark: SparkSession, folder: str, store: Store, as_of: dt.date = DEFAULT_AS_OF, bank_name: str = DEFAULT_BANK_NAME
) -> DataFrame:
    """Queue each card user's best automatic offer, count it in the automatic bucket, and return the offers.

    A completed run returns what it stored and changes nothing.
    """
    inp = Inputs(spark, folder)
    cs = CampaignStore(store, inp)
    name = f"{AUTO_RECO_TYPE}/as_of={as_of}"
    done = cs.seq_of(name)
    if done is not None:
        return store.read(f"recommendations/seq={done}")
    month = cs.ledger_month(as_of.year, as_of.month)
    best = auto_recommendations(inp.scoring_transactions(as_of), inp.offers(), month, as_of, bank_name)
    stored = store.write_run(best, f"recommendations/seq={cs.next_seq()}")
    messages = stored.where(F.col("message_text").isNotNull()).withColumn("track", F.lit(AUTO_RECO_TYPE))
    run_ts = dt.datetime(as_of.year, as_of.month, as_of.day)
    derived = {"outbox": run_messages(messages, as_of, run_ts), "ledger": _with_messages(month, messages, as_of)}
    cs.record(name, as_of, "recommendations", derived)
    return stored


def campaign_backfill(
    spark: SparkSession,
    folder: str,
    store: Store,
    start: dt.date = DEFAULT_AS_OF,
    months: int = 6,
    bank_name: str = DEFAULT_BANK_NAME,
) -> DataFrame:
    """Replay the daily campaign run on the first of each month, each run reading the states the
    previous one wrote, and summarise per customer and track: messages, final state, last offer."""
    seqs = []
    inp = Inputs(spark, folder)
    # Inputs that do not depend on the run date are materialized once for all months.
    shared = CampaignInputs(inp).materialize(
        store, "inputs/backfill", CampaignInputs.needed(CAMPAIGN_GROUPS["daily"])
    )
    for k in range(months):
        y, m = divmod(start.month - 1 + k, 12)
        as_of = dt.date(start.year + y, m + 1, 1)
        run_campaigns(spark, folder, store, as_of, "daily", bank_name, inputs=shared)
        seqs.append(CampaignStore(store, inp).seq_of(f"daily/as_of={as_of}"))
    all_decisions = store.read("outcomes").where(F.col("reason").isNull() & F.col("seq").isin(seqs))
    return all_decisions.groupBy("ucic", "track").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.max(F.struct("seq", "next_state", "offer_id")).alias("__last"),
    ).select(
        "ucic",
        "track",
        "messages",
        F.col("__last.next_state").cast("int").alias("final_state"),
        F.col("__last.offer_id").cast("bigint").alias("last_offer_id"),
    )


# Reporting exports ------------------------------------------------------------------------------
def export_to_reporting_store(
    spark: SparkSession, folder: str, target: Store | ReportingDatabase, kept: Store
) -> dict[str, DataFrame]:
    """Append distinct credit transactions and debit customers to the reporting tables.

    Each export is compared with its table as it is now, and only the rows that it lacks are
    appended, so a retry after a stop between or within the tables adds no row twice. The new rows are first
    written to ``kept``, as comparing again after the append would find none. Returns them per table.
    """
    inp = Inputs(spark, folder)
    exports = {
        "transactions": transaction_export(inp.raw.txn_feed, inp.raw.name_map),
        "customer": customer_export(inp.debit_customers()[0]),
    }
    appended = {}
    for table, rows in exports.items():
        new = missing_rows(rows, target.read(table)) if target.has(table) else rows
        appended[table] = kept.replace(new, f"appended/{table}")
        target.append(appended[table], table)
    return appended
