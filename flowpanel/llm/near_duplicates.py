"""Near-duplicate groups of texts by their word shingles.

Texts are sketched by SetSketch registers over their shingle sets. Texts with
equal sets form one class, and only one of each class goes on. Classes that
agree on a whole band of registers meet in a bucket.

The pairs of a small bucket are judged by the joint likelihood of their
registers and then confirmed on the full shingle sets. Crowded buckets hold
families of many similar texts, whose pairs are never listed: a family is cut
into blocks, every two blocks are compared as a whole on the full sets, and
only the links that join something come out. Groups are the connected
components of all confirmed links.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.llm.components import connected_components
from flowpanel.llm.set_sketch import SetSketcher, may_reach
from flowpanel.session import join_path, new_run_folder
from flowpanel.sources.sinks import write_table

# A link at a similarity of 0.8 escapes all bands with a chance of 2 in 10,000
# at most, one at 0.85 with 1 in a million; unrelated texts share no band.
BANDS = 36
BAND_REGISTERS = 7

# Classes in a bucket up to which its pairs are listed; larger ones are compared in blocks.
SMALL_BUCKET = 8
BLOCK_TEXTS = 128

_COLUMNS = 8192

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case. A text with fewer words than a shingle is one shingle; a text
    without a word has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    if not size:
        return hashes
    n = len(words) - size + 1
    rolled = hashes[:n]
    for k in range(1, size):
        rolled = rolled * _MULTIPLIER + hashes[k : k + n]
    mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _sketched(text: Column, shingle_words: int) -> Column:
    """Struct of set size, set digest and registers; a text without words has null registers."""

    def sketch_all(texts: pd.Series) -> pd.DataFrame:
        sketcher = SetSketcher(BANDS * BAND_REGISTERS)
        rows = []
        for text in texts:
            own = shingle_set(text, shingle_words)
            registers = sketcher.registers(own).tobytes() if len(own) else None
            rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), registers))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "registers"])

    return F.pandas_udf(sketch_all, "n_shingles long, digest binary, registers binary")(text)


def _buckets(sketches: DataFrame) -> DataFrame:
    """One row per class and band: the bucket it falls into."""
    width = 2 * BAND_REGISTERS
    band = F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width})))"
    ))
    return sketches.select("id", band.alias("bucket"))


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    """Rows of buckets that hold several classes, with the least class of the bucket and their number."""
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return buckets.join(shared, "bucket")


def _plausible(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose registers leave a similarity of ``threshold`` possible."""

    def judge(a: pd.Series, b: pd.Series, a_size: pd.Series, b_size: pd.Series) -> pd.Series:
        first, second = (
            np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b)
        )
        return pd.Series(may_reach(first, second, a_size.to_numpy(), b_size.to_numpy(), threshold))

    for side in ("a", "b"):
        pairs = pairs.join(
            sketches.select(F.col("id").alias(side), F.struct("registers", "n_shingles").alias(f"of_{side}")), side
        )
    kept = F.pandas_udf(judge, "boolean")(
        "of_a.registers", "of_b.registers", "of_a.n_shingles", "of_b.n_shingles"
    )
    return pairs.where(kept).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have a Jaccard similarity of ``percent`` or more."""

    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last, of_last = [], None, None
        for x, y in zip(a, b, strict=True):
            if y is not last:
                last, of_last = y, shingle_set(y, shingle_words)
            own = shingle_set(x, shingle_words)
            common = len(np.intersect1d(own, of_last, assume_unique=True))
            out.append(100 * common >= percent * (len(own) + len(of_last) - common))
        return pd.Series(out, dtype=bool)

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.where(F.pandas_udf(confirm, "boolean")("text_a", "text_b")).select("a", "b")


def _block_links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Similar pairs between two lists of sets, as positions in the joint list.

    Of the links within what is already joined, none comes out, so there are
    fewer links than sets.
    """
    sets = left + right
    sizes = np.array([len(x) for x in sets])
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, int(columns[-1]) + 1, _COLUMNS):
        own = slice(*np.searchsorted(columns, (start, start + _COLUMNS)))
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owners[own], columns[own] - start] = 1
        common += holds[: len(left)] @ holds[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common

    parents = list(range(len(sets)))

    def root(x: int) -> int:
        while parents[x] != x:
            parents[x] = x = parents[parents[x]]
        return x

    links = []
    for x, y in np.argwhere(100 * common >= percent * union).tolist():
        a, b = root(x), root(len(left) + y)
        if a != b:
            parents[a] = b
            links.append((x, len(left) + y))
    return links


def _family_links(families: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links within every family (``id``, ``family``), found block by block."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("own")
    dealt = families.join(sizes, "family").select("id", "family", own, other)
    dealt = dealt.join(texts, "id").select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "own", "text"
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        sets = [shingle_set(text, shingle_words) for text in rows["text"]]
        first, second = (np.flatnonzero(rows["own"].to_numpy() == k) for k in (i, j))
        links = []
        if len(first) and len(second):
            place = np.concatenate([first, second])
            links = _block_links([sets[k] for k in first], [sets[k] for k in second], percent)
        ids = rows["id"].tolist()
        return pd.DataFrame(
            [(ids[place[x]], ids[place[y]]) for x, y in links if place[x] != place[y]], columns=["a", "b"]
        )

    kind = texts.schema["id"].dataType.simpleString()
    return dealt.groupBy("family", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicate_groups(
    texts: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 5, percent: int = 80,
) -> DataFrame:
    """Group of every text: ``id``, ``n_shingles`` and ``component_id``.

    Two texts are linked if ``percent`` of their joint shingles are common to
    both; ``component_id`` is the least id reachable over links, so the text
    whose id equals it can stand for its group. Texts that are null or have no
    word are linked with nothing. Rows without an id get a null group; rows
    that repeat an id share one group by way of that id.
    """
    folder = new_run_folder(texts.sparkSession, "near-duplicates")
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = texts.select("id", _sketched(F.col("text"), shingle_words).alias("s")).select("id", "s.*")
    sketches = write_table(sketched, join_path(folder, "sketches"))

    with_words = sketches.where("registers is not null and id is not null")
    classes = with_words.groupBy("digest").agg(F.min("id").alias("class"))
    classed = write_table(
        with_words.join(classes, "digest").select("id", "class"), join_path(folder, "classes")
    )
    leaders = with_words.join(classed.where("id = class").select("id").distinct(), "id", "left_semi")
    shared = write_table(_shared_buckets(_buckets(leaders)), join_path(folder, "buckets"))
    # Stored, so that Spark knows the size of the ids when it plans their joins with the texts.
    met = write_table(shared.select("id").distinct(), join_path(folder, "met"))
    met_texts = write_table(
        texts.join(met, "id", "left_semi").dropDuplicates(["id"]), join_path(folder, "texts")
    )
    met_sketches = with_words.join(met, "id", "left_semi").dropDuplicates(["id"])

    to_least = shared.where(F.col("n") > SMALL_BUCKET).select(F.col("id").alias("a"), F.col("least").alias("b"))
    families = connected_components(to_least, join_path(folder, "families")).select(
        F.col("node").alias("id"), F.col("component").alias("family")
    )
    family_links = write_table(
        _family_links(families, met_texts, shingle_words, percent), join_path(folder, "family-links")
    )

    members = shared.where(F.col("n") <= SMALL_BUCKET).join(families, "id", "left").select("bucket", "id", "family")
    others = members.select("bucket", F.col("id").alias("b"), F.col("family").alias("other_family"))
    met_pairs = members.join(others, "bucket").where("id > b and (family = other_family) is not true")
    plausible = write_table(
        _plausible(met_pairs.select(F.col("id").alias("a"), "b").distinct(), met_sketches, percent / 100),
        join_path(folder, "plausible"),
    )
    pair_links = write_table(
        _confirmed(plausible, met_texts, shingle_words, percent), join_path(folder, "pair-links")
    )
    groups = connected_components(family_links.unionAll(pair_links), join_path(folder, "groups"))

    of_class = classed.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "id", F.coalesce("component", "class").alias("component")
    )
    by_id = of_class.groupBy("id").agg(F.min("component").alias("component"))
    return sketches.select("id", "n_shingles").join(by_id, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
