"""Delimited feed files as banks deliver them, and the manifest of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StringType, StructField, StructType

from cardwise.sources.records import has_line_breaks, read_records

# Quoted values may hold separators, doubled quotes and line breaks.
QUOTING = {"quote": '"', "escape": '"'}


def _header(spark: SparkSession, path: str, sep: str) -> list[str]:
    """Column names from the header line of the first file."""
    return spark.read.options(header=True, sep=sep, multiLine=True, **QUOTING).csv(path).columns


def _parsed(records: DataFrame, schema: StructType, sep: str) -> DataFrame:
    """Records below the header lines as rows of ``schema``, and the name of the file that each is in."""
    fields = ", ".join(f"c{k} {f.dataType.simpleString()}" for k, f in enumerate(schema))
    row = F.from_csv("record", fields, {"sep": sep, **QUOTING}).alias("row")
    names = [F.col(f"row.c{k}").alias(f.name) for k, f in enumerate(schema)]
    return records.where("number > 1").select(row, F.col("source_file").alias("delivered_in")).select(*names, "delivered_in")


def _joined_records(spark: SparkSession, path: str, sep: str) -> DataFrame | None:
    """The records of files with line breaks inside quoted values, put together from their lines; else none.

    Spark splits large files over tasks at line ends, which suits all other files as they are.
    """
    return read_records(spark, path, sep) if has_line_breaks(spark, path, sep) else None


def _read(spark: SparkSession, path: str, schema: StructType, sep: str, records: DataFrame | None) -> DataFrame:
    """Rows of delimited files with header lines, bound by position, and ``delivered_in``, the file's name."""
    if records is not None:
        return _parsed(records, schema, sep)
    rows = spark.read.schema(schema).options(header=True, sep=sep, **QUOTING).csv(path)
    return rows.withColumn("delivered_in", F.col("_metadata.file_name"))


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read feed files whose header lines name their columns, all values as text."""
    schema = text_schema(_header(spark, path, sep))
    return _read(spark, path, schema, sep, _joined_records(spark, path, sep)).drop("delivered_in")


def text_schema(columns: list[str]) -> StructType:
    """All-text schema binding columns by position, as delivered."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_feed(
    spark: SparkSession, path: str, columns: list[str] | StructType, sep: str = "|", with_file: bool = True
) -> DataFrame:
    """Read a glob of delimited files with a header line, binding columns by position.

    Every value stays text; typing happens once in the cleaning step. With ``with_file`` the
    delivering file name is kept in ``source_file``, so lines can be traced to their delivery.
    """
    schema = columns if isinstance(columns, StructType) else text_schema(columns)
    df = _read(spark, path, schema, sep, _joined_records(spark, path, sep))
    return df.withColumnRenamed("delivered_in", "source_file") if with_file else df.drop("delivered_in")


def read_lookup(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a small comma-delimited mapping file with a header."""
    return read_feed(spark, path, columns, sep=",", with_file=False)


def read_feed_inferred(
    spark: SparkSession, path: str, sep: str = "|", text_columns: tuple[str, ...] = ("account_no", "customer_code")
) -> DataFrame:
    """Read a feed whose names come from its header and whose types are inferred from the data.

    ``text_columns`` stay text: keys that look like numbers would lose their leading zeros. A feed without a
    ``source_file`` column gets the name of the file that each line is in.
    """
    options = {"sep": sep, "inferSchema": True, **QUOTING}
    names = _header(spark, path, sep)
    records = _joined_records(spark, path, sep)
    if records is not None:
        # Spark infers types from files or from an RDD of records.
        below_header = records.where("number > 1").select("record").rdd.map(lambda r: r.record)
        inferred = spark.read.options(**options).csv(below_header).schema
    else:
        inferred = spark.read.options(header=True, **options).csv(path).schema
    types = [f.dataType for f in inferred] + [T.StringType()] * (len(names) - len(inferred))
    kept = [T.StructField(n, T.StringType() if n in text_columns else t) for n, t in zip(names, types, strict=False)]
    rows = _read(spark, path, T.StructType(kept), sep, records)
    return rows.drop("delivered_in") if "source_file" in names else rows.withColumnRenamed("delivered_in", "source_file")


def feed_manifest_of(df: DataFrame, feed_table: str, file_col: str = "source_file") -> DataFrame:
    """Distinct delivered files of one feed: name stem, date carried in the name, line count.

    The stem is the file name without its last extension. Its trailing 8 digits read as
    yyyyMMdd give the file date; 6 digits read as yyyyMM give the first of that month.
    """
    files = df.groupBy(F.col(file_col).alias("source_file")).agg(F.count(F.lit(1)).alias("lines"))
    stem = F.when(
        F.col("source_file").contains("."),
        F.regexp_extract(F.col("source_file"), r"^(.*)\.[^.]*$", 1),
    ).otherwise(F.col("source_file"))
    d8 = F.regexp_extract(stem, r"(?:^|[^0-9])([0-9]{8})$", 1)
    d6 = F.regexp_extract(stem, r"(?:^|[^0-9])([0-9]{6})$", 1)
    file_date = F.when(d8 != "", F.try_to_date(d8, "yyyyMMdd")).when(
        d6 != "", F.try_to_date(F.concat(d6, F.lit("01")), "yyyyMMdd")
    )
    return files.select(
        F.lit(feed_table).alias("feed_table"),
        "source_file",
        stem.alias("file_stem"),
        file_date.alias("file_date"),
        F.col("lines").cast("bigint").alias("lines"),
    )
