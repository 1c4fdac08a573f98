"""Relational stores reached through JDBC: the offer catalogue, the outbox and report exports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The table that the messaging system sends from.
MESSAGE_TABLE = "message_outbox"


def key_ranges(key: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """SQL conditions that cut a table into ranges of a whole-number key; each row meets exactly one.

    ``low`` and ``high`` are the smallest and largest key; rows outside of them, added since, belong to the
    first and last range, and rows without a key to the first.
    """
    if low is None or high is None:
        return ["1 = 1"]
    parts = max(1, min(parts, high - low + 1))
    cuts = [low + (high - low + 1) * k // parts for k in range(1, parts)]
    if not cuts:
        return ["1 = 1"]
    between = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(cuts, cuts[1:], strict=False)]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *between, f"{key} >= {cuts[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    key: str | None = None,
    parts: int = 32,
) -> DataFrame:
    """Scan a relational table. Zero dates are read as null by asking the driver to convert them.

    With ``key``, a whole-number column that is best indexed, up to ``parts`` tasks read a range of it each.
    """
    props = {"zeroDateTimeBehavior": "convertToNull"}
    props.update(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    ends = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends"
    low, high = spark.read.jdbc(url, ends, properties=props).first()
    ranges = key_ranges(key, None if low is None else int(low), None if high is None else int(high), parts)
    return spark.read.jdbc(url, table, predicates=ranges, properties=props)


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batchsize: int = 10000
) -> None:
    """Append ``df`` to a relational table in batched inserts, one write per output."""
    props = {"batchsize": str(batchsize)}
    props.update(properties or {})
    df.write.jdbc(url, table, mode="append", properties=props)


# Columns that the relational store fills in itself; they never tell rows apart.
ASSIGNED_COLUMNS = ["id", "customer_id", "created_on", "updated_on"]


def missing_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """The rows that ``existing`` lacks, counting equal rows, so a retried append adds nothing.

    Three equal rows of which the table holds one leave two. Columns that the store assigns are not compared
    and come back as 0, or null where they are no numbers.
    """
    compared = [c for c in rows.columns if c not in ASSIGNED_COLUMNS]
    missing = rows.select(*compared).exceptAll(existing.select(*compared))
    unassigned = {
        f.name: F.lit(0 if f.dataType.typeName() == "integer" else None).cast(f.dataType)
        for f in rows.schema
        if f.name in ASSIGNED_COLUMNS
    }
    return missing.withColumns(unassigned).select(*rows.columns)


@dataclass(frozen=True)
class ReportingDatabase:
    """Reporting tables in a relational database; the tables exist already."""

    spark: SparkSession
    url: str
    properties: dict[str, str] | None = None
    # The whole-number key of each table, by whose ranges it is read in parallel.
    keys: dict[str, str] = field(default_factory=lambda: {"transactions": "id", "customer": "id", MESSAGE_TABLE: "msg_system_id"})

    def has(self, table: str) -> bool:
        return True

    def read(self, table: str) -> DataFrame:
        return read_jdbc(self.spark, self.url, table, self.properties, self.keys.get(table))

    def append(self, rows: DataFrame, table: str) -> None:
        write_jdbc(rows, self.url, table, self.properties)
