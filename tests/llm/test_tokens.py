"""Prefix encoding against the tokenizers library, and packed rows that give the documents back."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwise.llm.bpe import PrefixEncoder, encode_documents
from cardwise.llm.packing import Encoder, best_fit, pack_documents

ODD = ["", "  ", None, "a" * 3000, "I'll've 12345 <>:;!!! don't", "İSTANBUL ΣΑΣ ß ﬁ é x\x1cc\x85d", "日本語 中文", "👨‍👩‍👧\t\n ok ", "a<|endoftext|>b", "<|endoftext|>" * 3000, "<|ENDOFTEXT|>", " two  blanks\n\nx"]


def path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_the_librarys():
    with open(path("word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    own, library = PrefixEncoder(text), Tokenizer.from_str(text)
    rng = random.Random(1)
    letters = "abcdefghiABCthe 0123'!.,éßΣİ́ \n\t<|>日😀‍\x1c"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choice("aeiothns!") for _ in range(30)) for _ in range(2000)]
    for t in [*texts, *(t or "" for t in ODD)]:
        assert np.frombuffer(own.encode(t), np.int32).tolist() == library.encode(t, add_special_tokens=False).ids
    # Many texts at a time, with words that were dropped from memory in between.
    own._words.size = own._pieces.size = 50
    for start in range(0, len(texts), 100):
        for t, ids in zip(texts[start : start + 100], own.encode_all(texts[start : start + 100]), strict=True):
            assert np.frombuffer(ids, np.int32).tolist() == library.encode(t, add_special_tokens=False).ids


def test_decoded_column(spark):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD)], "doc_id long, text string, extra string")
    for r in encode_documents(df, path("word_bpe_49k.json")).collect():
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)
    assert encode_documents(df.limit(0), path("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    rows, free = best_fit(lengths, 64), []
    for length in sorted(lengths, reverse=True):
        room = [f for f in free if f >= length]
        if room:
            free.remove(min(room))
        free.append((min(room) if room else 64) - length)
    assert sorted(k for row in rows for k in row) == list(range(500))
    assert sorted(64 - sum(lengths[k] for k in row) for row in rows) == sorted(free)


def test_packed_rows_hold_all_documents(spark):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*ODD, "long text " * 400])], "doc_id long, text string, ids string")
    parts = defaultdict(dict)
    for row in pack_documents(df, path("byte_bpe_50k.tiktoken"), width=128).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 128 and row.cu_seqlens[-1] == row.n_tokens
        assert row.position_resets == [p for p in row.cu_seqlens if p < 128]
        for segment, start, end in zip(row.segments, row.cu_seqlens, row.cu_seqlens[1:]):
            parts[segment.doc_id][segment.first_token] = ids[start:end]
    with open(path("byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        encoder = Encoder(f.read())
    for r in df.collect():
        whole = np.concatenate([parts[r.doc_id][k] for k in sorted(parts[r.doc_id])]).tolist()
        assert whole == [*encoder._encoding.encode_ordinary(r.text or ""), encoder.end]
