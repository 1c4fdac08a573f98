"""Command-line entry point for the scheduled jobs.

    python -m cardwise ingest --folder /data/feeds/2016-07-01 --store /shared/cardwise
    python -m cardwise campaigns --folder ... --store ... --as-of 2016-07-01 --group daily
    spark-submit cardwise/__main__.py scoring --folder ... --store ...

Each job prints its small summary (counts or decisions per track); results stay in the store.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import functions as F

from cardwise.operators.offers import DEFAULT_BANK_NAME
from cardwise.plans import jobs
from cardwise.plans.inputs import DEFAULT_AS_OF, Inputs
from cardwise.session import build_session
from cardwise.sources.relational import ReportingDatabase
from cardwise.sources.store import Store


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cardwise", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=["ingest", "monthly", "scoring", "profiles", "campaigns", "backfill", "deliver", "export"])
    p.add_argument("--folder", required=True, help="delivery folder with one <table>.parquet per table")
    p.add_argument("--store", required=True, help="shared folder the jobs write to")
    p.add_argument("--as-of", type=_date, default=DEFAULT_AS_OF, help="run date (backfill: first month)")
    p.add_argument("--delivery", help="ingest: folder of pipe-delimited feed files to load instead of Parquet feeds")
    p.add_argument("--cohort", help="campaigns: limit the run to the customers of this cohort list")
    p.add_argument("--url", help="export, deliver: JDBC address of the relational store")
    p.add_argument("--group", default="daily", choices=sorted(jobs.CAMPAIGN_GROUPS), help="campaign group")
    p.add_argument("--months", type=int, default=6, help="backfill length in months")
    p.add_argument("--bank-name", default=DEFAULT_BANK_NAME)
    p.add_argument("--shuffle-partitions", type=int, default=None)
    args = p.parse_args(argv)

    spark = build_session(shuffle_partitions=args.shuffle_partitions)
    store = Store(spark, args.store)
    if args.job == "ingest" and args.delivery:
        jobs.delimited_feed_run(spark, args.delivery, args.folder, store).show(truncate=False)
    elif args.job == "ingest":
        jobs.feed_ingest_run(spark, args.folder, store).show(truncate=False)
    elif args.job == "monthly":
        limits = jobs.monthly_statement_job(spark, args.folder, store)
        limits.agg(F.count(F.lit(1)).alias("limits_rows")).show()
    elif args.job == "scoring":
        jobs.scoring_run(spark, args.folder, store, args.as_of).show(truncate=False)
    elif args.job == "profiles":
        jobs.customer_profile_snapshot(spark, args.folder, store, args.as_of).agg(F.count("*").alias("profiles")).show()
    elif args.job == "deliver":
        if not args.url:
            p.error("deliver needs --url")
        added = jobs.deliver_messages(spark, args.folder, store, ReportingDatabase(spark, args.url))
        print("messages", 0 if added is None else added.count())
    elif args.job == "export":
        if not args.url:
            p.error("export needs --url")
        target = ReportingDatabase(spark, args.url)
        for table, rows in jobs.export_to_reporting_store(spark, args.folder, target, store).items():
            print(table, rows.count())
    elif args.job == "campaigns":
        cohort = None
        if args.cohort:
            listed = Inputs(spark, args.folder).raw.cohort_list.where(F.col("cohort") == args.cohort)
            cohort = (args.cohort, listed)
        decisions = jobs.run_campaigns(
            spark, args.folder, store, args.as_of, args.group, args.bank_name, cohort=cohort
        )
        decisions.groupBy("track").count().orderBy("track").show(truncate=False)
    else:
        summary = jobs.campaign_backfill(spark, args.folder, store, args.as_of, args.months, args.bank_name)
        summary.groupBy("track").agg(F.sum("messages").alias("messages")).orderBy("track").show(truncate=False)


if __name__ == "__main__":
    main()
