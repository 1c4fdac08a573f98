r"""Chat formatting: conversations become training texts that parse back to the same turns.

A turn is written as::

    <turn>assistant
    the text
    </turn>

``<turn>`` and ``</turn>`` are markers unless a backslash stands before them. A text that holds one of
them gets one more backslash before each, behind any backslashes that were there already, so reading
takes exactly one away again and no text is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A marker with all backslashes before it. The look-behind keeps long runs of backslashes linear.
ESCAPABLE = r"(?<!\\)(\\*+</?turn>)"
ESCAPED = r"(?<!\\)\\(\\*+</?turn>)"
MARKER = r"(?<!\\)</?turn>"


def escape(text: Column) -> Column:
    """Put one more backslash before every marker in ``text``."""
    return F.regexp_replace(text, ESCAPABLE, r"\\$1")


def unescape(text: Column) -> Column:
    """Take one backslash away from every escaped marker in ``text``."""
    return F.regexp_replace(text, ESCAPED, "$1")


def _role_line(role: Column) -> Column:
    """A role as one line: line breaks and backslashes are spelt out, markers escaped."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def render_turn(role_line: Column, body: Column) -> Column:
    """One turn between its markers."""
    return F.concat(F.lit("<turn>"), role_line, F.lit("\n"), body, F.lit("\n</turn>\n"))


def parse_turns(formatted: Column) -> Column:
    """Read a formatted text back: an array of (role, text), one element for each turn.

    Markers split the text into pieces; every second piece is the inside of a turn.
    """
    inside = F.filter(F.split(formatted, MARKER, -1), lambda _, i: i % 2 == 1)

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        start = F.length(line) + 2
        return F.struct(
            _role_of(line).alias("role"),
            unescape(F.substr(piece, start, F.length(piece) - start)).alias("text"),
        )

    return F.transform(inside, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``turns`` holds ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. Turns are
    ordered by ``turn`` (nulls first), then role and text; repeated rows stay repeated turns. A null
    role or text counts as empty, and null ids form one conversation. Each turn is first written as it
    is and parsed; only if that does not return the same turn, its markers are escaped. The whole text
    is then parsed again and compared with the source turns; a difference fails the job.

    ``loss_spans`` marks the assistant texts, which a model is trained to write, as ``start``,
    ``length`` (code points of ``formatted``) and ``first_byte``, ``bytes`` (the same in UTF-8).
    A conversation becomes one string, so it must fit into one (2 GB).
    """
    source = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    plain = render_turn(_role_line(F.col("role")), F.col("text"))
    same = F.array(F.struct("role", "text"))
    rendered = (
        source.withColumn("role_line", _role_line(F.col("role")))
        .withColumn("body", F.when(parse_turns(plain) == same, F.col("text")).otherwise(escape(F.col("text"))))
        .withColumn("rendered", render_turn(F.col("role_line"), F.col("body")))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.length("role_line") + F.lit(len("<turn>\n"))
    head_bytes = F.octet_length("role_line") + F.lit(len("<turn>\n"))
    placed = rendered.select(
        "conv_id",
        "role",
        "text",
        "rendered",
        F.row_number().over(order).alias("place"),
        F.when(
            F.col("role") == "assistant",
            F.struct(
                (F.coalesce(F.sum(F.length("rendered")).over(before), F.lit(0)) + head).alias("start"),
                F.length("body").cast("long").alias("length"),
                (F.coalesce(F.sum(F.octet_length("rendered")).over(before), F.lit(0)) + head_bytes).alias("first_byte"),
                F.octet_length("body").cast("long").alias("bytes"),
            ),
        ).alias("loss"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text", "rendered", "loss"))).alias("turns")
    )
    checked = whole.select(
        "conv_id",
        F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.filter(F.col("turns.loss"), lambda s: s.isNotNull()).alias("loss_spans"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    )
    return checked.select(
        "conv_id",
        F.when(parse_turns(F.col("formatted")) == F.col("source"), F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a formatted conversation does not parse back to its turns")))
        .alias("formatted"),
        "loss_spans",
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    data = F.encode(formatted, "UTF-8")
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(F.decode(F.substr(data, (s["first_byte"] + 1).cast("int"), s["bytes"].cast("int")), "UTF-8")),
        ),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text and its loss mask.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text and line break of every turn),
    ``loss_chars``, ``loss_sha256`` (the text under the mask) and ``formatted_chars``.
    """
    read = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        parse_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
