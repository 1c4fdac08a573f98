"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has one property that makes it a path search: in the encoding of any prefix of a
word, the last token is unique, and what stands before it is the encoding of the shorter prefix. So
the encoder goes through a word once. At each position an automaton over the vocabulary gives all
tokens that end there; the one that is compatible with the last token of the prefix before it is
stored. Following the stored tokens back from the end gives the ids.

Two neighbouring tokens are compatible when the merge rules, run on their joined text, leave exactly
these two: no merge across the border comes before the merges that build the tokens.

Texts are normalized and split into words by the rules in the tokenizer file. Words recur, so each
Python worker keeps the ids of the last words it has seen. New words are encoded in alphabetical order: each
goes on from the prefix that it shares with the one before.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwise.llm.text import batchwise

# Words, and pieces between blanks, whose ids a worker keeps at least; up to twice as many, of about 150
# bytes each. Of pairs of tokens it keeps four times as many.
CACHED_WORDS = 150_000

# Longer pieces hardly recur and are not kept.
LONG_PIECE = 100

# Characters of text that are split at a time.
BATCH_LETTERS = 2_000_000

# Code points below this one are Latin letters and signs, without combining marks.
LATIN_END = "\u0250"

# Byte-level vocabularies write each byte as a letter: printable ones as themselves, others from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

# Stands for the end of a word inside the automaton; no vocabulary entry holds it.
WORD_END = "\x00"


class SuffixAutomaton:
    """Finds, at each position of a word, all tokens that end there, longest first.

    A state stands for the longest end of the text read so far that begins some token. Steps and token
    lists are worked out when a word first needs them.
    """

    def __init__(self, tokens: dict[str, int]):
        self._tokens = tokens
        self._beginnings = list({text[:k]: None for text in ["", *tokens] for k in range(len(text) + 1)})
        self._state = {text: k for k, text in enumerate(self._beginnings)}
        self.steps: list[dict[str, int]] = [{} for _ in self._beginnings]
        self.ending: list[list[tuple[int, int]] | None] = [None] * len(self._beginnings)

    def step(self, state: int, letter: str) -> int:
        """The state after one more letter; ``ending`` then holds its tokens with their lengths."""
        text = self._beginnings[state] + letter
        after = next(self._state[text[k:]] for k in range(len(text) + 1) if text[k:] in self._state)
        self.steps[state][letter] = after
        if self.ending[after] is None:
            text = self._beginnings[after]
            found = [(self._tokens.get(text[k:]), len(text) - k) for k in range(len(text))]
            self.ending[after] = [(token, length) for token, length in found if token is not None]
        return after


class Recent:
    """Values by key, of which the oldest go: ``young`` holds those of the last ``size`` new keys or more."""

    def __init__(self, size: int):
        self.size = size
        self.young: dict = {}
        self.old: dict = {}

    def missing(self, keys: set) -> set:
        """The keys without a value. All others are in ``young`` afterwards."""
        if len(self.young) >= self.size:
            self.old, self.young = self.young, {}
        new = keys - self.young.keys()
        known = new & self.old.keys()
        self.young.update((key, self.old[key]) for key in known)
        return new - known


class PrefixEncoder:
    """Encodes and decodes with the merge rules of one tokenizer file (given as its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # For a pair of tokens the place of its merge rule; for a merged token its rule and its halves.
        self._rank = {(vocab[a], vocab[b]): k for k, (a, b) in enumerate(merges)}
        self._built = {}
        for k, (a, b) in enumerate(merges):
            self._built.setdefault(vocab[a + b], (k, vocab[a], vocab[b]))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self._special, key=lambda text: (-len(text), text))
        self._marker = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if longest_first else None
        self._marker_letters = {text[0] for text in longest_first}
        self._suffixes = SuffixAutomaton(
            {
                text[: -len(self._suffix)] + WORD_END if self._suffix and text.endswith(self._suffix) else text: token
                for text, token in vocab.items()
            }
        )
        self._pairs: dict[int, bool] = {}
        self._words = Recent(CACHED_WORDS)
        self._pieces = Recent(CACHED_WORDS)

        rules = Tokenizer.from_str(tokenizer_json)
        self._normalize = rules.normalizer.normalize_str if rules.normalizer else lambda text: text
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._plain = _latin_words(spec)
        # Whether the pattern takes runs of letters as they are; it splits only where another sign stands.
        self._whole = bool(self._plain) and r"|[\p{L}]+|" in self._plain.pattern
        size = rules.get_vocab_size(with_added_tokens=True)
        self.token_texts = pa.array([rules.id_to_token(k) for k in range(size)], pa.string())

    def _stays_apart(self, left: int, right: int) -> bool:
        # Take the tokens apart, latest merge first. At any time, a and b are the pieces that touch at
        # the border; they would merge if their own rule came before the next merge of either.
        never = len(self._rank)
        a, b, until_a, until_b = left, right, never, never
        while True:
            rule = self._rank.get((a, b), never)
            # Of equal rules the leftmost is applied first: the border goes before b's, after a's.
            if rule < until_a and rule <= until_b and rule < never:
                return False
            made_a, made_b = self._built.get(a), self._built.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                until_a, a = made_a[0], made_a[2]
            else:
                until_b, b = made_b[0], made_b[1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` as they are when they stand together."""
        key = left << 32 | right
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) >= 4 * CACHED_WORDS:
                self._pairs.clear()
            known = self._pairs[key] = self._stays_apart(left, right)
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids, as 32-bit integers. Words are normalized and in the vocabulary's alphabet."""
        known, steps, ending = self._pairs.get, self._suffixes.steps, self._suffixes.ending
        # For each prefix its last token, where that token starts, and the automaton's state; none yet: -1.
        tokens, starts, states = [-1], [0], [0]
        last = ""
        for word in sorted(words):
            text = word + WORD_END if self._suffix else word
            end = 0
            for a, b in zip(last, text, strict=False):
                if a != b:
                    break
                end += 1
            del tokens[end + 1 :], starts[end + 1 :], states[end + 1 :]
            last, state = text, states[end]
            for letter in text[end:]:
                end += 1
                after = steps[state].get(letter)
                state = self._suffixes.step(state, letter) if after is None else after
                best, begins = -1, 0
                for token, length in ending[state]:
                    start = end - length
                    if start == 0:
                        best = token
                        break
                    before = tokens[start]
                    if before >= 0:
                        fits = known(before << 32 | token)
                        if fits or (fits is None and self.compatible(before, token)):
                            best, begins = token, start
                            break
                tokens.append(best)
                starts.append(begins)
                states.append(state)
            ids, at = [], len(text)
            while at:
                if tokens[at] < 0:
                    raise ValueError(f"the vocabulary cannot write {word!r}")
                ids.append(tokens[at])
                at = starts[at]
            ids.reverse()
            yield word, array("i", ids).tobytes()

    def _parts_of(self, piece: str) -> list[str | int]:
        """The words of a piece of text without blanks, and the ids of special tokens between them."""
        if self._marker_letters.isdisjoint(piece) or not self._marker.search(piece):
            return self._words_of(piece) if piece else []
        parts = self._marker.split(piece)
        return list(chain(*([self._special[p]] if k % 2 else self._words_of(p) for k, p in enumerate(parts) if p)))

    def _words_of(self, piece: str) -> list[str]:
        """The words of a piece, normalized and written in the vocabulary's alphabet."""
        if self._plain and piece.isprintable() and max(piece) < LATIN_END:
            if piece.isascii():
                return [piece.lower()] if self._whole and piece.isalpha() else self._plain.findall(piece.lower())
            words = self._plain.findall(piece.lower())
            return [word.encode().decode("latin-1").translate(BYTE_LETTERS) for word in words]
        return [word for word, _ in self._split(self._normalize(piece))]

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of whole texts, as 32-bit integers."""
        # Blanks and line breaks always separate words, and no rule looks across them.
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = {piece: self._parts_of(piece) for piece in self._pieces.missing(set(chain(*split)))}
        parts = set(chain(*new.values()))
        special = {part for part in parts if isinstance(part, int)}
        unseen = self._words.missing(parts - special)
        self._words.young.update(self.encode_words(unseen))
        ids = self._words.young | {token: array("i", [token]).tobytes() for token in special} if special else self._words.young
        pieces = self._pieces.young
        for piece, own in new.items():
            pieces[piece] = b"".join([ids[part] for part in own])
        out = [b"".join(map(pieces.__getitem__, row)) for row in split]
        for piece in new:
            if len(piece) >= LONG_PIECE:
                del pieces[piece]
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers."""
        return self.encode_all([text])[0]


def _latin_words(spec: dict) -> regex.Pattern | None:
    """The file's word pattern, if its rules do to Latin text no more than lower it and split it.

    Calling the library for each piece takes longer than encoding it; for these letters, which have no
    other normal form, the result is the same.
    """
    kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, level = steps
    if not split["invert"] or split["behavior"] != "Removed" or level["add_prefix_space"] or level["use_regex"]:
        return None
    return regex.compile(split["pattern"]["Regex"])


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PrefixEncoder:
    encoder = PrefixEncoder(tokenizer_json)
    # Its many small objects stay as long as the process; the collector need not look at them again.
    gc.freeze()
    return encoder


def _encoded(encoder: PrefixEncoder, texts: pa.Array) -> pa.Array:
    """Ids of an array of texts, of which only a bounded part is held as Python strings at a time."""
    parts, held, size = [], [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= BATCH_LETTERS:
            parts += encoder.encode_all(held)
            held, size = [], 0
    parts += encoder.encode_all(held)
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _decoded(encoder: PrefixEncoder, rows: pa.Array) -> pa.Array:
    """The tokens of an array of ids as the vocabulary writes them, with blanks between."""
    tokens = encoder.token_texts.take(rows.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(rows.offsets, rows.offsets[0]), tokens), " ")


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """The tokenizer file at ``path``, which the driver reads once and sends to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_column(spark: SparkSession, tokenizer_path: str, text: Column) -> Column:
    """Token ids of a text column; a null or empty text has none. Special tokens are not added."""
    shared = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return batchwise(lambda texts: _encoded(_encoder(shared.value), texts))(batches)

    return encode(F.coalesce(text, F.lit("")))


def decode_column(spark: SparkSession, tokenizer_path: str, ids: Column) -> Column:
    """The text of token ids: the tokens as the vocabulary writes them, with blanks between."""
    shared = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer_path))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _decoded(_encoder(shared.value), rows)

    return decode(ids)


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``documents`` with the ``ids`` of every whole text and the ``decoded`` text of these ids.

    One function gives both: Spark would run an encoder that feeds a decoder twice.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text(documents.sparkSession, tokenizer_path))

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)

        def both(texts: pa.Array) -> pa.Array:
            ids = _encoded(encoder, texts)
            return pa.StructArray.from_arrays([ids, _decoded(encoder, ids)], ["ids", "decoded"])

        return batchwise(both)(batches)

    found = round_trip(F.coalesce("text", F.lit("")))
    return documents.withColumns({"ids": found["ids"], "decoded": found["decoded"]})


def encoding_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids and of the decoded text of every document."""
    return encode_documents(documents.select("doc_id", "text"), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
