"""Words, shingles and stored intermediate tables shared by the corpus operators."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A near-duplicate or a contaminated passage is judged on runs of this many words.
SHINGLE_WORDS = 5

# Everything between words: whatever is not a letter, a combining mark or a digit.
WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def words(text: Column) -> Column:
    """The lower-case words of a text, in order. A null or empty text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def shingle_at(words_column: Column, position: Column) -> Column:
    """64-bit hash of the run of words that starts at ``position`` (from 1)."""
    return F.xxhash64(*[F.get(words_column, position + (k - 1)) for k in range(SHINGLE_WORDS)])


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A lambda that refers to an outer expression computes it again for every element; here it refers to
    a variable that holds the result.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can read.

    A session without one (a local run) gets a new temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, survives the loss of executors, and gives the optimizer the table's true
    size, so that it broadcasts the table in later joins only when it is small.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows of a few numbers that may be broadcast: under 100 MB on an executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Ask for a broadcast of a stored table of a few numbers a row, if it has few enough rows.

    A larger one is joined by a shuffle, with the same result.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def release_memory() -> None:
    """Give memory that this Python process has freed back to the system.

    A process otherwise keeps it, and several idle ones of an executor together hold as much as a busy one.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def batchwise(function: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``function`` for one Arrow array as a function for all arrays of a task, which holds one at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            result = function(batch)
            del batch
            yield result
            del result
            release_memory()

    return run
