"""Search for benchmark items inside training texts, in SQL functions only.

Every text is read as overlapping word shingles. Where a shingle of the text
is also one of a benchmark item, a window of the item's size is laid over the
text so that the two line up, and gets a 64-bit SimHash fingerprint. Windows
and items of one size meet if any of the five blocks of their fingerprints
differs by at most three bits, which by the pigeonhole principle finds every
pair of fingerprints within ``RADIUS`` bits. The exact weighted similarity of
their shingles then decides; a shingle weighs as much as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.session import join_path, new_run_folder
from flowpanel.sources.sinks import write_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Fingerprints of sets at a similarity of 0.8 differ by 10 of 64 bits on
# average, and by more than 19 in fewer than one of 1,000 pairs.
RADIUS = 19
_BLOCKS = 5
_BLOCK_BITS = 13  # the last block has the 12 bits that are left
# What a block may be XORed with: the numbers with at most RADIUS // _BLOCKS bits.
_NEARBY = [m for m in range(1 << _BLOCK_BITS) if m.bit_count() <= RADIUS // _BLOCKS]

# Benchmark shingles up to this number (16 bytes each) are sent to every task.
BROADCAST_SHINGLES = 2_000_000


def _shingles(text: Column, stride: int = 1) -> Column:
    """Hashes of a text's word shingles in order, of every ``stride``-th one only.

    Words are runs of letters and digits in lower case. A text shorter than a
    shingle has one, a text without a word has null.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)) + 1
        starts = F.sequence(F.lit(1), last, F.lit(stride))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))

    # The outer array binds the words to a name, so they are split only once.
    return F.transform(F.array(words), hashed)[0]


def _safe_stride(items: DataFrame) -> int:
    """Distance at which text shingles may be looked up without missing a match.

    An item of n shingles that reaches the similarity has at most
    n * (1 - s) / (1 + s) foreign ones in its window, so the common ones form
    a run of a certain length, which shingles at this distance must hit.
    """
    breaks = F.floor(F.col("size") * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9)
    run = F.ceil(SIMILARITY * (F.col("size") + breaks) / (breaks + 1) - 1e-9)
    return max(1, items.agg(F.min(run)).first()[0] or 1)


def _fingerprint(shingles: str) -> Column:
    """SimHash: every bit is the majority of that bit over all shingle hashes."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, i) -> bits | if("
        f"2 * size(filter({shingles}, h -> getbit(h, i) = 1)) > size({shingles}), shiftleft(1L, i), 0L))"
    )


def _block(fingerprint: str, number: str) -> str:
    """SQL for the bits of one block of a fingerprint."""
    return f"(shiftrightunsigned({fingerprint}, {_BLOCK_BITS} * {number}) & {(1 << _BLOCK_BITS) - 1}L)"


def _near_pairs(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows with the items of their size whose fingerprint is within ``RADIUS`` bits.

    Each item is listed under all values near one of its blocks, 1,890 in
    all, so a window looks up just its own five. A pair that meets in several
    blocks is kept in the first only.
    """
    numbers = F.expr(f"explode(sequence(0, {_BLOCKS - 1}))").alias("number")
    probes = windows.select("*", numbers).withColumn("bits", F.expr(_block("fingerprint", "number")))
    nearby = F.expr(f"explode(array({', '.join(f'{m}L' for m in _NEARBY)}))")
    listed = (
        items.select("size", "item", F.col("fingerprint").alias("item_fingerprint"), numbers)
        .distinct()
        .select("*", nearby.alias("mask"))
        .withColumn("bits", F.expr(f"{_block('item_fingerprint', 'number')} ^ mask"))
        .drop("mask")
    )
    differing = "(fingerprint ^ item_fingerprint)"
    met_before = " or ".join(
        f"(number > {i} and bit_count({_block(differing, str(i))}) <= {RADIUS // _BLOCKS})" for i in range(_BLOCKS - 1)
    )
    # The list is far larger than the items that Spark would judge its size by, so it is never broadcast.
    pairs = probes.join(listed.hint("merge"), ["size", "number", "bits"])
    return pairs.where(f"bit_count({differing}) <= {RADIUS} and not ({met_before})").drop("number", "bits")


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists."""

    def weights(pick) -> Column:
        return F.aggregate(
            F.array_distinct(F.concat(a, b)),
            F.lit(0),
            lambda total, h: total
            + pick(F.size(F.filter(a, lambda x: x == h)), F.size(F.filter(b, lambda x: x == h))),
        )

    return weights(F.least) / weights(F.greatest)


def leaked_items(
    texts: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a text and a benchmark item that it holds, with the best place.

    Returns the text's id, the item's id, ``first_word`` (the position of the
    passage in the text, from 0) and ``similarity``. Null and wordless texts
    and items match nothing. Items shorter than a shingle match only texts of
    just these words. Rows that repeat an id count as one text with the best
    of their matches; a null id is an id like any other.
    """
    folder = new_run_folder(texts.sparkSession, "leaks")
    items = write_table(
        benchmark.select(F.col(item_column).alias("item"), _shingles(F.col(item_text_column)).alias("shingles"))
        .where("shingles is not null")
        .withColumn("size", F.size("shingles"))
        .withColumn("fingerprint", _fingerprint("shingles")),
        join_path(folder, "items"),
    )
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    known = items.select("size", F.posexplode("shingles").alias("place", "shingle")).distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    stride = _safe_stride(items)
    # The outer form keeps Spark from computing the shingles once more to filter on them.
    looked_up = texts.select("id", F.posexplode_outer(_shingles(F.col("text"), stride)).alias("at", "shingle"))
    start = F.greatest(F.col("at") * stride - F.col("place"), F.lit(0))
    windows = looked_up.join(known, "shingle").select(F.col("id").alias("own"), "size", start.alias("start"))
    # One row per text, so that a text is read and hashed once for all its windows.
    windows = windows.groupBy("own").agg(F.collect_set(F.struct("size", "start")).alias("windows"))
    windows = write_table(windows, join_path(folder, "windows"))

    held = texts.join(windows, F.col("id").eqNullSafe(F.col("own")))
    cut = (
        held.select("id", "windows", _shingles(F.col("text")).alias("all"))
        .select("id", "all", F.inline("windows"))
        .select("id", "size", "start", F.slice("all", F.col("start") + 1, F.col("size")).alias("shingles"))
    )
    cut = write_table(cut.withColumn("fingerprint", _fingerprint("shingles")), join_path(folder, "cut"))

    texts_of_items = items.select(
        F.col("item").alias("known_item"), F.col("fingerprint").alias("item_fingerprint"), "size",
        F.col("shingles").alias("item_shingles"),
    )
    near = _near_pairs(cut, items).join(texts_of_items, ["size", "item_fingerprint"]).where("item <=> known_item")
    matches = near.withColumn("similarity", _weighted_similarity(F.col("shingles"), F.col("item_shingles")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return matches.where(F.col("similarity") >= SIMILARITY).groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column),
        (-F.col("best.before")).alias("first_word"), F.col("best.similarity").alias("similarity"),
    )
