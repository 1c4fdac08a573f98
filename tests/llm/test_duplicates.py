"""Near-duplicate classes and contaminated documents against comparisons of all pairs."""

import random

import regex
from pyspark.sql import functions as F

from cardwise.llm.components import components
from cardwise.llm.decontaminate import find_contamination, without_contamination
from cardwise.llm.neardup import CROWD_COPIES, band_keys, near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, class_id string, node int"


def runs_of(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def corpus():
    """Texts of random words, with groups that differ from their base in some words."""
    rng = random.Random(3)
    rows, base = [], None
    for k in range(160):
        if k % 8 == 0:
            base = [f"w{rng.randrange(9999)}" for _ in range(150)]
        words = list(base)
        for _ in range(k % 8):
            words[rng.randrange(150)] = f"x{rng.randrange(9999)}"
        rows.append((k, " ".join(words), None, None))
    return rows


def test_classes_equal_those_of_all_pairs(spark):
    rows = corpus()
    sets = {k: runs_of(t) for k, t, *_ in rows}
    name = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    odd = [(900, None, None, None), (901, "", None, None), (902, "one two", None, None), (903, "!?", None, None), (904, "ONE, two!", None, None)]
    df = spark.createDataFrame([*rows, *odd, (None, "no id", None, None)], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert {k: got[k] for k in name} == name
    assert [got[k] for k in range(900, 905)] == [900, 900, 902, 903, 902]
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {*got.values(), None}
    assert near_duplicates(df.limit(0)).count() == 0


def test_repeated_passages_do_not_hide_copies():
    rng = random.Random(8)
    for _ in range(40):
        words = [f"w{rng.randrange(99999)}" for _ in range(100)]
        passage = words[-30:]
        # Both texts have the same shingles.
        once, often = band_keys([" ".join(words + passage[:4]), " ".join(words + passage * 300)])
        assert (once == often).any()


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, without_near_duplicates(df).collect()))) == sorted(map(str, [(1, one), (2, two), (None, three)]))


def test_components_of_a_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(chain).collect()} == {0}


def test_items_inside_long_documents(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(99999)}"
    items = [(k, " ".join(word() for _ in range(20))) for k in range(12)] + [(50, None), (51, "too short"), (None, "a b c d e f")]
    long = [" ".join(word() for _ in range(5000)) for _ in range(6)]
    half = " ".join(items[1][1].split()[:10])
    docs = [
        (1, f"{long[0]} {items[0][1].upper().replace(' ', ', ')} {long[1]}"),
        (2, f"{long[2]} {half} {long[3]}"),
        (3, f"{items[2][1]}. {items[3][1]}"),
        (4, None),
        (5, ""),
        (None, items[4][1]),
        (3, f"{items[2][1]}. {items[3][1]}"),
    ]
    documents = spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.containment) for r in find_contamination(documents, benchmark).collect())
    # Words that meet at the border of two items make no shingle of either.
    assert found == [(1, 0, 1.0), (3, 2, 1.0), (3, 3, 1.0)]
    assert sorted(str(r.doc_id) for r in without_contamination(documents, benchmark).collect()) == ["2", "4", "5", "None"]
    assert find_contamination(documents, benchmark.limit(0)).count() == 0


def test_copies_in_large_and_small_groups_share_a_class(spark):
    base = " ".join(f"w{k}" for k in range(100))
    texts = {"large": base, "small": base.replace("w99", "x"), "other": "a text of its own that nothing else here resembles"}
    rows = [(k, texts["large"]) for k in range(10, CROWD_COPIES + 20)] + [(k, texts["small"]) for k in (3, 5)] + [(7, texts["other"])]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: 7 if k == 7 else 3 for k, _ in rows}


def test_contamination_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(400))) for _ in range(40)]
    items = []
    for _ in range(60):
        # Passages of the texts, some with a word changed, of one word up to thirty.
        source = rng.choice(texts).split() or ["w1"]
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randrange(1, 31)]
        if rng.random() < 0.5:
            passage[rng.randrange(len(passage))] = "changed"
        items.append(" ".join(passage))

    def containment(text, item):
        length = min(5, len(item))
        runs = [{tuple(w[k : k + length]) for k in range(len(w) - length + 1)} for w in (text, item)]
        return len(runs[0] & runs[1]) / len(runs[1])

    shares = {(d, i): containment(t.split(), item.split()) for d, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: share for pair, share in shares.items() if share >= 0.8}
    documents = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in find_contamination(documents, benchmark).collect()}
    assert found == expected
    lengths = {len(items[i].split()) for _, i in found}
    assert {1, 2, 3} <= lengths and max(lengths) > 5
