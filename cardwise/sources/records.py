"""Records of delimited files whose quoted values may hold line breaks, read by many tasks.

Spark splits a file at line ends, so a task does not know whether its first line continues a quoted value.
Each line is therefore read both ways: does it end inside a quoted value if it begins outside of one, and
if it begins inside? A line either fixes the state at its end, keeps it, or flips it. Such steps combine
line by line within a block of a file, and block by block within the file, which gives every line its true state.
Only records of several lines are then put together; all others stay where they are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Where a line stands in its file.
BLOCK = ["file", "block"]


def _open_at_end(value: Column, sep: str) -> tuple[Column, Column]:
    """Whether a line ends inside a quoted value: if it begins outside of one, and if it begins inside.

    A value is quoted if its first character is a quote; quotes elsewhere in a plain value are text. All
    repetitions are possessive, so long lines need no deep stack.
    """
    s = re.escape(sep)
    text = '[^"]*+(?:""[^"]*+)*+'
    rest = f"[^{s}]*+"
    opened = f'(?:(?:"{text}"{rest}|(?!"){rest}){s})*+"{text}\\z'
    has_quote = value.contains('"')
    outside = has_quote & value.rlike(f"\\A{opened}")
    inside = ~has_quote | value.rlike(f'\\A{text}(?:\\z|"{rest}{s}{opened})')
    return outside, inside


def read_lines(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """The lines of all files at ``path`` with their places, and the two states in which each may end."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.regexp_replace("value", r"\r\z", "").alias("value"),
    )
    outside, inside = _open_at_end(F.col("value"), sep)
    return lines.withColumns({"outside": outside.cast("int"), "inside": inside.cast("int")})


def has_line_breaks(spark: SparkSession, path: str, sep: str) -> bool:
    """True if a quoted value in these files goes on over a line end."""
    return not read_lines(spark, path, sep).where("outside = 1").isEmpty()


def _combined(steps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Combine ``steps`` in order: ``fixed`` is the state a step leads to, or null; ``flip`` is 1 if it turns the state.

    The state after a step is ``anchor + flips``, modulo 2, where a null anchor stands for the first state.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = steps.withColumn("flips", F.sum("flip").over(so_far) % 2)
    return counted.withColumn("anchor", F.last((F.col("fixed") + F.col("flips")) % 2, ignorenulls=True).over(so_far))


def _before(values: DataFrame, value: Column, name: str) -> DataFrame:
    """The blocks with the ``value`` that the block before in the same file has; 0 for the first."""
    return values.select(*BLOCK, F.lag(value, 1, 0).over(Window.partitionBy("file").orderBy("block")).alias(name))


def read_records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """``source_file``, ``number``, ``record`` of all records; each file's header line is its number 1.

    Line breaks inside values are ``\\n``, and blank lines between records are left out. No task holds more than
    a block of a file, apart from a single record that is longer. The lines are stored in the session's
    checkpoint folder first, so that all steps see the same blocks.
    """
    lines = read_lines(spark, path, sep).checkpoint()
    same = F.col("outside") == F.col("inside")
    steps = lines.withColumns(
        {"fixed": F.when(same, F.col("outside")), "flip": (F.col("outside") > F.col("inside")).cast("int")}
    )
    marked = _combined(steps, BLOCK, "line")

    last = marked.groupBy(*BLOCK).agg(F.max_by(F.struct("anchor", "flips"), "line").alias("last"))
    block_steps = last.select(
        *BLOCK,
        ((F.col("last.anchor") + F.col("last.flips")) % 2).alias("fixed"),
        F.when(F.col("last.anchor").isNull(), F.col("last.flips")).otherwise(0).alias("flip"),
    )
    after = (F.coalesce("anchor", F.lit(0)) + F.col("flips")) % 2
    first_state = _before(_combined(block_steps, ["file"], "block").withColumn("after", after), F.col("after"), "first")

    in_block = Window.partitionBy(*BLOCK).orderBy("line")
    placed = (
        marked.join(first_state, BLOCK)
        .withColumn("after", (F.coalesce("anchor", "first") + F.col("flips")) % 2)
        .withColumn("begins", F.coalesce(F.lag("after").over(in_block), "first") == 0)
        .where("not begins or trim(value) != ''")
        .withColumn("own", F.count_if("begins").over(in_block))
    )
    begun = placed.groupBy(*BLOCK).agg(F.count_if("begins").alias("begun"))
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = begun.select(*BLOCK, (F.sum("begun").over(in_file) - F.col("begun")).alias("earlier"))
    numbered = placed.join(earlier, BLOCK).withColumn("number", F.col("earlier") + F.col("own"))

    whole = F.col("begins") & (F.col("after") == 0)
    parts = numbered.where(~whole).groupBy("file", "source_file", "number")
    joined = parts.agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    return numbered.where(whole).select("source_file", "number", F.col("value").alias("record")).unionByName(
        joined.select("source_file", "number", F.array_join("parts.value", "\n").alias("record"))
    )
