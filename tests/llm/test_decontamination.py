"""Planted passages are found where they are; clean texts are left alone."""

import random
import time
from collections import Counter

from flowpanel.llm.decontamination import leaked_items


def words(rng, n):
    return [f"w{rng.randrange(100_000)}" for _ in range(n)]


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_planted_passages(spark, texts):
    rng = random.Random(4)
    item_words = {i: words(rng, 12 + i) for i in range(40)}
    rows, expected = [], {}
    for i, own in item_words.items():
        before = rng.randrange(300)
        passage = " ".join(own).upper().replace(" ", ", ", 3)  # case and punctuation do not matter
        rows.append((i, " ".join([*words(rng, before), passage, *words(rng, 50)])))
        expected[i, i] = before
        rows.append((100 + i, " ".join([*words(rng, 90), *own[: len(own) // 2], *words(rng, 90)])))
    edited = [*item_words[39][:-1], "changed"]  # its last shingle differs
    rows += [(200, " ".join(edited)), (201, None), (202, ""), (203, " ".join(words(rng, 100_000)) + " " + " ".join(item_words[3]))]
    expected |= {(200, 39): 0, (203, 3): 100_000}
    bench = items(spark, [*((i, " ".join(w)) for i, w in item_words.items()), (90, None), (91, "..")])
    found = leaked_items(texts(rows), bench).collect()
    assert {(r.doc_id, r.item_id): r.first_word for r in found} == expected
    assert min(r.similarity for r in found) >= 0.8


def test_short_items_repeats_and_missing_ids(spark, texts):
    found = leaked_items(
        texts([(1, "Yes. No!"), (2, "yes no maybe"), (None, "a b c d e f g"), (4, "a b c d e f g"), (4, "a b c d e f g")]),
        items(spark, [(1, "yes no"), (2, "a b c d e f g"), (2, "a b c d e f g")]),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (None, 2), (4, 2)} and len(found) == 3


def test_empty_tables(spark, texts):
    assert leaked_items(texts([]), items(spark, [(1, "a b c d e f")])).count() == 0
    assert leaked_items(texts([(1, "a b c d e f")]), items(spark, [])).count() == 0


def test_equals_a_search_over_all_windows(spark, texts):
    rng = random.Random(8)

    def shingles(w):
        return [tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))]

    def similarity(a, b):
        a, b = Counter(a), Counter(b)
        return (a & b).total() / (a | b).total()

    known = {i: [f"w{rng.randrange(40)}" for _ in range(rng.randrange(5, 70))] for i in range(32)}
    known |= {32: ["a"] * 30, 36: ["a", "b"] * 12}
    held = {}
    for i, own in known.items():
        passage = list(own)
        for _ in range(i % 4 // 2):  # a changed word
            passage[rng.randrange(len(passage))] = "changed"
        held[i] = [*words(rng, rng.randrange(20)), *passage, *words(rng, rng.randrange(20))]

    def pairs(least_shingles):
        """Pairs with a similar window, of at least this share of the item's shingles."""
        return {
            (d, i)
            for d, text in held.items() for i, own in known.items()
            if any(
                similarity(window, shingles(own)) >= 0.8
                for start in range(len(shingles(text)))
                if len(window := shingles(text)[start : start + len(shingles(own))]) >= least_shingles * len(shingles(own))
            )
        }

    found = leaked_items(
        texts([(i, " ".join(w)) for i, w in held.items()]), items(spark, [(i, " ".join(w)) for i, w in known.items()])
    )
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    # A window cut off by the end of its text counts only where it lines up with the item.
    whole = pairs(1)
    assert whole <= found <= pairs(0) and len(whole) > 17  # also some with a changed word


def test_a_text_of_very_many_items(spark, texts):
    rng = random.Random(5)
    known = [" ".join(words(rng, 30)) for _ in range(4000)]
    began = time.monotonic()
    found = leaked_items(texts([(1, " ".join(known))]), items(spark, list(enumerate(known)))).collect()
    assert {r.item_id: r.first_word for r in found} == {i: 30 * i for i in range(4000)}
    assert time.monotonic() - began < 90
