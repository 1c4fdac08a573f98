"""cardwise: customer analytics and SMS campaign planning for card and account feeds, on Spark.

The library ingests raw bank feeds, scores merchants and customers, selects campaign audiences
and turns them into scheduled messages with per-customer rotation state and quota accounting.
Every operator is a DataFrame-to-DataFrame function; jobs in :mod:`cardwise.plans` wire them to
storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
