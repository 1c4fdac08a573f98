"""Secret scan: fixed patterns for known kinds, and compression novelty for all others.

A random string in a place that speaks of credentials is likely a secret. How random it is shows in how
many bytes it adds to a zstandard frame whose dictionary holds common identifiers and the code around
the string: names and words repeat parts of these and shrink, keys do not.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from math import ceil

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.text import batchwise

# Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
# Runs of a class are as long as they can be, so a least length finds the same ones as a later filter.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

# "=" is no part of it, or a name and its value would be one string.
LEAST_CANDIDATE = 12
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_CANDIDATE},}}")
_PADDING = re.compile("={0,2}")
_SENSITIVE = re.compile(
    r"(?i:auth|bearer|credential|private|signature|session|cookie|passphrase|pwd|key|secret|token|password|login)[^\n]*$"
)
# What may stand between a sensitive word and its value, or between the lines of one value, read backwards.
_LEAD = re.compile(r"\W*")
LEAD_BREAKS = 2
_MARKER = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]+-----")
# Characters before a candidate that are searched for a sensitive word, and on each side that prime the dictionary.
CONTEXT = 60
SURROUNDINGS = 400
# A candidate is reported when it adds at least this many compressed bytes per character.
LEAST_NOVELTY = 0.8
# Long strings are measured in pieces: zstandard codes many characters of a small alphabet in less than a byte each.
PIECE = 40

_IDENTIFIERS = (
    b"access account address application array authorization backend boolean bucket cache certificate character "
    b"class client config connection constant content context control cookie create current customer data database "
    b"default delete description device directory document domain element endpoint environment error example export "
    b"false file filter format function generate global group handler header host identifier image import index "
    b"input instance integer interface internal language length library license local location manager message "
    b"method model module name namespace network number object option order output package parameter password path "
    b"placeholder platform port private process production profile project properties protocol provider public "
    b"query record reference register remote repository request resource response result return route schema script "
    b"search secret select server service session setting signature source standard static status storage string "
    b"subscription system table target template test timestamp token transaction type undefined update username "
    b"value variable version 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)

_PAIRS = {a + b for a, b in pairwise(_IDENTIFIERS.decode().partition(" 0123")[0])}
# Short strings and those without a digit can be words that the dictionary lacks, which are as new as keys. They are
# measured when fewer of their neighbouring characters than this are pairs found in words.
WORD_PAIRS = 0.5
SURE_LENGTH = 20


def like_words(candidate: str) -> bool:
    """Whether a string is a number, or short or digit-free and put together like words and names."""
    if not any(c.isalpha() for c in candidate):
        return True
    if len(candidate) >= SURE_LENGTH and any(c.isdigit() for c in candidate):
        return False
    pairs = [a + b for a, b in pairwise(re.sub("[_/+-]", " ", candidate.lower()))]
    return sum(" " in p or p in _PAIRS for p in pairs) >= WORD_PAIRS * len(pairs)


def novelty(candidate: str, surroundings: str) -> float:
    """Compressed bytes that ``candidate`` adds for each of its characters, in the piece where they are most."""
    primed = zstandard.ZstdCompressionDict(
        _IDENTIFIERS + surroundings.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
    empty, count = len(compressor.compress(b"")), ceil(len(candidate) / PIECE)
    edges = [len(candidate) * k // count for k in range(count + 1)]
    return max((len(compressor.compress(candidate[a:b].encode())) - empty) / (b - a) for a, b in pairwise(edges))


def _surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a candidate. Its other copies are blanked, or each would hide how new the string is."""
    candidate, reach = text[start:end], SURROUNDINGS + end - start
    blank = " " * len(candidate)
    before = text[max(0, start - reach) : start].replace(candidate, blank)
    return before[-SURROUNDINGS:] + text[end : end + reach].replace(candidate, blank)[:SURROUNDINGS]


def _places(text: str, strings: set[str]) -> Iterator[tuple[int, int]]:
    """Start and end of every occurrence of the strings, the longest at each place, with base64 padding."""
    lengths = defaultdict(set)
    for string in strings:
        lengths[string[:LEAST_CANDIDATE]].add(len(string))
    for run in _CANDIDATE.finditer(text) if strings else ():
        at = run.start()
        while at <= run.end() - LEAST_CANDIDATE:
            fitting = lengths.get(text[at : at + LEAST_CANDIDATE], ())
            length = max((n for n in fitting if text[at : at + n] in strings), default=0)
            if length:
                yield at, _PADDING.match(text, at + length).end()
            at += length or 1


def _finder(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether any span starts at ``start`` or before and ends at ``end`` or after."""
    spans = sorted(spans, key=lambda s: s[1])
    starts, reach = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max))

    def found(start: int, end: int) -> bool:
        before = bisect_right(starts, start)
        return before > 0 and reach[before - 1] >= end

    return found


def _blocks(text: str) -> list[tuple[int, int]]:
    """Start and end of what stands between the BEGIN and END lines of keys and other sensitive PEM blocks."""
    markers = list(_MARKER.finditer(text))
    return [
        (a.end() + len(body) - len(body.lstrip()), a.end() + len(body.rstrip()))
        for a, b in pairwise(markers)
        if (a[1], b[1]) == ("BEGIN", "END") and _SENSITIVE.search(a[0]) and (body := text[a.end() : b.start()]).strip()
    ]


def _sensitive_candidates(text: str) -> Iterator[re.Match]:
    """Candidates that follow a sensitive word on their line or the one above, or adjoin such a candidate."""
    last, sensitive = 0, False
    for m in _CANDIDATE.finditer(text):
        lead = _LEAD.match(text[last : m.start()][::-1]).end()
        word_end = m.start() - lead
        near = text.count("\n", word_end, m.start()) <= LEAD_BREAKS
        adjoins = sensitive and word_end == last
        sensitive = near and (adjoins or bool(_SENSITIVE.search(text, max(0, word_end - CONTEXT), word_end)))
        last = _PADDING.match(text, m.end()).end()
        if sensitive:
            yield m


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text, in code points, by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    covered, assigned = _finder(found), _finder([s for s in found if s[0] == "assign"])
    novel = set()

    def is_novel(m: re.Match) -> bool:
        # A hex run may be a part of a longer secret; a string that reaches into an assignment is its name.
        known = covered(*m.span()) or assigned(m.end() - 1, m.start() + 1)
        if m[0] not in novel and not known and not like_words(m[0]):
            if novelty(m[0], _surroundings(text, *m.span())) >= LEAST_NOVELTY:
                novel.add(m[0])
        return m[0] in novel

    for m in _sensitive_candidates(text):
        is_novel(m)
    # A block is one secret, with its short last line.
    found += [("novel", a, b) for a, b in _blocks(text) if any([is_novel(m) for m in _CANDIDATE.finditer(text, a, b)])]
    covered = _finder(found)
    found += [("novel", *place) for place in _places(text, novel) if not covered(*place)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with each stretch of secrets replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def spans_column(text: Column) -> Column:
    """The secrets of a text column as an array of kind, start and end; a null text has none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)])

    return spans(F.coalesce(text, F.lit("")))


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per document: counts of the fixed kinds, a digest of their spans, and all spans.

    ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the fixed kinds' spans, written
    ``kind:start:end`` and joined by commas) and ``spans`` (all of them, written alike).
    """

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return documents.select("doc_id", spans_column(F.col("text")).alias("found")).select(
        "doc_id",
        number("assign"),
        number("access"),
        number("hex"),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def without_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with secrets replaced by ``[secret]``; null texts stay null.

    ``n_chars``, if there is such a column, is the length of the new text.
    """

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batchwise(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()))(batches)

    clean = documents.withColumn("text", F.when(F.col("text").isNotNull(), redacted(F.coalesce("text", F.lit("")))))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean
