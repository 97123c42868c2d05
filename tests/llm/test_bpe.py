"""Split encoding equals whole encoding, and decoding returns the bytes."""

import random

import pytest
from pyspark.sql import functions as F

from flowpanel.llm import bpe

ODD = ["", " ", "a\n\n\n b", "it's   we'll 12ab\t\t x", "é ü  z", "\x1c a\x1d \n", "x" * 500, "日本 語 😀!! ?"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_parts_give_the_tokens_of_the_whole_text(ranks):
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice(["a", "'s", " ", "\n", "7", "é", " ", "!", "\t", "\x1c", "  "]) for _ in range(80))
        whole = bpe.encoding(ranks).encode_ordinary(text)
        parts = bpe.split_long(text, part_chars=3)
        assert "".join(parts) == text
        assert [t for p in parts for t in bpe.encoding(ranks).encode_ordinary(p)] == whole


def test_round_trip(spark, texts, ranks):
    rows = [*enumerate(ODD), (98, None), (99, "long text, " * 50_000)]
    ids = bpe.encoded(F.col("text"), ranks)
    out = texts(rows).select("text", ids.alias("ids"), bpe.decoded(ids, ranks).alias("back")).collect()
    assert all(bytes(r.back).decode() == (r.text or "") for r in out)
    assert [r.ids for r in out if r.text is None] == [[]]


def test_part_of_a_character_decodes_to_its_bytes(ranks):
    ids = bpe.encode(ranks, "😀")
    assert len(ids) > 1
    assert bpe.decode(ranks, ids[:1]) == "😀".encode()[: len(bpe.decode(ranks, ids[:1]))]


@pytest.mark.parametrize("run", [" " * 70_000, "\n" * 70_001, "　\t " * 30_000])
def test_long_white_space_gives_the_tokens_of_the_whole_text(ranks, run):
    for text in (run, f"a{run}", f"{run}b", f"one{run}two{run}\x1c{run}", f"{run}\n!", f"it's{run}12"):
        assert bpe.encode(ranks, text).tolist() == bpe.encoding(ranks).encode_ordinary(text)


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_millions_of_blanks(ranks, blank):
    text = f"a{blank * 2_000_000}b"
    assert bpe.decode(ranks, bpe.encode(ranks, text)).decode() == text
