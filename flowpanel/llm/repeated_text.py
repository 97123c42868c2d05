"""Removes passages that occur more than once, anywhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else. Such strings are found by sorting suffixes and looking at the
prefixes that neighbours share (``string_sort``). Not all suffixes are sorted:

1. Every string of ``length`` bytes has an anchor: among the pieces of
   ``length - 63`` bytes in it, the one with the least hash. The strings of one
   anchor lie next to each other and form a fragment. Equal strings have equal
   anchors, so fragments whose anchor occurs nowhere else hold no repeat.
2. Of fragments that are equal as a whole, two take part in the sort; a third
   would tell nothing new. However often a passage is copied, it is sorted
   twice.
3. If all fragments around an anchor are equal, one string stands for the
   fragment. Otherwise every string of the fragment is sorted.

Sorted strings start at their anchor, followed by the bytes that precede it,
so that the strings of an anchor share a long prefix and front-coding makes
runs of them short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.llm.string_sort import cut, front_coded, merge_runs, sorted_order
from flowpanel.session import join_path, new_run_folder
from flowpanel.sources.sinks import write_table

# Anchors that a string can have, so the strings of a fragment fit the bits of a long.
PLACES = 64

RUN_STRINGS = 200_000
RANGE_STRINGS = 250_000
SAMPLES_PER_RANGE = 32
# Ranges after which they grow instead of becoming more: their limits are sent to every task.
MAX_RANGES = 50_000

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of every byte, and powers of the hash base and of its inverse."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    up, down = (np.full(_BLOCK + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return values, np.cumprod(up), np.cumprod(down)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _block_fragments(data: np.ndarray, usable: np.ndarray, breaks: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Fragments of one block: first string, number of strings, place of the anchor, two hashes.

    ``usable`` marks the strings that lie within one text, ``breaks`` those
    that must start a fragment.
    """
    values, up, down = _powers()
    piece = length - PLACES + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    hashes = _mixed((total[piece:] - total[:-piece]) * down[: len(data) - piece + 1])
    # The low bits hold the position, so the leftmost of equal pieces wins.
    low = np.uint64(_BLOCK - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-step], least[step:])
    changes = breaks.copy()
    changes[0] = True
    changes[1:] |= least[1:] != least[:-1]
    first = np.flatnonzero(changes)
    count = np.diff(first, append=len(least))
    kept = usable[first]
    first, count = first[kept], count[kept]
    anchor = (least[first] & low).astype(np.int64)
    end = first + count - 1 + length
    shape = ((anchor - first) * PLACES + count).astype(np.uint64)
    whole = _mixed((total[end] - total[first]) * down[first] + shape * np.uint64(_BASE))
    return first, count, anchor - first, hashes[anchor], whole


def fragments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Fragments of all texts: text number, start, number of strings, place of the anchor, hashes
    of the anchor and of the whole fragment."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    strings = len(data) - length + 1
    found = []
    for begin in range(0, max(strings, 0), _BLOCK - length):
        part = data[begin : begin + _BLOCK - 1]
        n = len(part) - length + 1
        if n <= 0:
            break
        # Strings that start in the last length - 1 bytes of a text run into the next one.
        edge = np.zeros(n + 1, np.int32)
        last = starts + np.maximum(sizes - length + 1, 0)
        np.add.at(edge, np.clip(last - begin, 0, n), 1)
        np.add.at(edge, np.clip(starts + sizes - begin, 0, n), -1)
        breaks = edge[:n] != 0
        breaks[(starts - begin)[(starts >= begin) & (starts < begin + n)]] = True
        usable = np.cumsum(edge[:n]) == 0
        breaks[1:] |= usable[1:] != usable[:-1]
        first, *others = _block_fragments(part, usable, breaks, length)
        found.append((first + begin, *others))
    if not found:
        return tuple(np.zeros(0, np.uint64 if i > 3 else np.int64) for i in range(6))
    first, count, place, anchor, whole = (np.concatenate(c) for c in zip(*found, strict=True))
    text = np.searchsorted(starts + sizes, first, side="right")
    return text, first - starts[text], count, place, anchor, whole


def _located(texts: DataFrame, length: int) -> DataFrame:
    """Every fragment: its ``row``, where it is in the text (``at``) and its two hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, count, place, anchor, whole = fragments(batch.column("data").to_pylist(), length)
            rows = batch.column("row").to_numpy()[text]
            at = (start * PLACES + place) * PLACES + count - 1
            columns = [rows, at, anchor.view(np.int64), whole.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "at", "anchor", "whole"])

    return texts.select("row", "data").mapInArrow(find, "row long, at long, anchor long, whole long")


def _strings(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The strings to sort, a part at a time, each with the hash of its fragment and its place in it.

    A string that stands for its whole fragment has the place ``PLACES``.
    """
    texts = batch.column("data").to_pylist()
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    data = np.frombuffer(b"".join([*texts, bytes(length)]), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    listed = batch.column("fragments")
    parts = listed.flatten()
    at, whole, uniform = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    begin = np.repeat(begins, listed.value_lengths().to_numpy())
    start = begin + at // PLACES**2
    anchor = start + at // PLACES % PLACES
    count = np.where(uniform, 1, at % PLACES + 1)
    owner = np.repeat(np.arange(len(at)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    piece = length - PLACES + 1
    for first in range(0, len(owner), RUN_STRINGS):
        own, places = owner[first : first + RUN_STRINGS], place[first : first + RUN_STRINGS]
        begins_at = start[own] + places
        before = anchor[own] - begins_at
        strings = np.empty((len(own), length + 1), np.uint8)
        strings[:, piece] = before
        for n in np.unique(before).tolist():
            rows = np.flatnonzero(before == n)
            string = windows[begins_at[rows]]
            strings[rows, :piece] = string[:, n : n + piece]
            strings[rows, piece + 1 : length + 1 - n] = string[:, n + piece :]
            strings[rows, length + 1 - n :] = string[:, :n]
        yield strings, whole[own], np.where(uniform[own], PLACES, places).astype(np.uint8)


def _runs(source: DataFrame, splitters: np.ndarray, length: int) -> DataFrame:
    """Sorted, front-coded runs, cut into the ranges between the splitters."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strings, whole, place in _strings(batch, length):
                order = sorted_order(strings)
                strings, whole, place = strings[order], whole[order], place[order]
                limits = [0, *cut(strings, splitters).tolist(), len(strings)]
                rows = []
                for k, (i, j) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
                    if i < j:
                        shared, rests = front_coded(strings[i:j])
                        packed = pa.compress(rests, "zstd", asbytes=True)
                        rows.append((k, shared.tobytes(), len(rests), packed, whole[i:j].tobytes(), place[i:j].tobytes()))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["range", "shared", "size", "rests", "wholes", "places"])

    return source.mapInArrow(
        sort, "range int, shared binary, size long, rests binary, wholes binary, places binary"
    )


def _repeated(runs: DataFrame, length: int) -> DataFrame:
    """Per fragment, a bit for every string in it that occurs more than once."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        coded = [
            (np.frombuffer(shared, np.uint16), pa.decompress(rests, size, "zstd", asbytes=True))
            for shared, size, rests in zip(rows["shared"], rows["size"], rows["rests"], strict=True)
        ]
        order, prefixes = merge_runs(coded, length + 1)
        equal = np.append(prefixes, 0) == length + 1
        found = order[equal[:-1] | equal[1:]]
        whole = np.frombuffer(b"".join(rows["wholes"]), np.int64)[found]
        place = np.frombuffer(b"".join(rows["places"]), np.uint8)[found]
        bits = np.where(place == PLACES, ~np.uint64(0), np.uint64(1) << (place % PLACES).astype(np.uint64))
        names, position = np.unique(whole, return_inverse=True)
        joined = np.zeros(len(names), np.uint64)
        np.bitwise_or.at(joined, position, bits)
        return pd.DataFrame({"whole": names, "bits": joined.view(np.int64)})

    merged = runs.groupBy("range").applyInPandas(merge, "whole long, bits long")
    return merged.groupBy("whole").agg(F.bit_or("bits").alias("bits"))


def _splitters(texts: DataFrame, chosen: DataFrame, strings: int, length: int) -> np.ndarray:
    """Strings that cut the sorted order into ranges of about equal size, from a sample."""
    ranges = min(-(-strings // RANGE_STRINGS), MAX_RANGES)
    if ranges < 2:
        return np.zeros((0, length + 1), np.uint8)
    sample = chosen.sample(min(1.0, ranges * SAMPLES_PER_RANGE / strings), seed=7)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _, _ in _strings(batch, length):
                yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in found])], ["string"])

    found = _with_fragments(texts, sample).mapInArrow(take, "string binary").toArrow().column("string").to_pylist()
    if not found:
        return np.zeros((0, length + 1), np.uint8)
    found.sort()
    limits = sorted({found[len(found) * k // ranges] for k in range(1, ranges)})
    return np.frombuffer(b"".join(limits), np.uint8).reshape(len(limits), length + 1)


def _with_fragments(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Texts with the list of their chosen fragments."""
    listed = chosen.groupBy("row").agg(F.collect_list(F.struct("at", "whole", "uniform")).alias("fragments"))
    return texts.join(listed, "row").select("data", "fragments")


def _removed(size: int, at: np.ndarray, bits: np.ndarray, length: int) -> np.ndarray:
    """Start and end of every run of bytes that the repeated strings of a text cover."""
    places = np.arange(PLACES, dtype=np.uint64)
    marked = (bits[:, None] >> places) & np.uint64(1) > 0
    marked &= places <= (at % PLACES)[:, None].astype(np.uint64)
    fragment, place = np.nonzero(marked)
    starts = at[fragment] // PLACES**2 + place
    change = np.zeros(size + 2, np.int32)
    np.add.at(change, starts + 1, 1)
    np.add.at(change, starts + length + 1, -1)
    covered = np.cumsum(change) > 0
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def _cut_out(texts: DataFrame, removed: DataFrame, length: int) -> DataFrame:
    """Texts with what is ``kept`` of them and the spans that were ``removed``."""

    def cut_texts(data: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        kept, spans = [], []
        for text, found in zip(data, repeats, strict=True):
            if found is None:
                kept.append(text)
                spans.append([])
                continue
            at = np.array([f["at"] for f in found], np.int64)
            bits = np.array([f["bits"] for f in found], np.int64).view(np.uint64)
            own = _removed(len(text), at, bits, length).tolist()
            ends = [0, *(p for span in own for p in span), len(text)]
            kept.append(b"".join(text[i:j] for i, j in zip(ends[::2], ends[1::2], strict=True)))
            spans.append([{"start": i, "end": j} for i, j in own])
        return pd.DataFrame({"kept": kept, "removed": spans})

    cut_all = F.pandas_udf(cut_texts, "kept binary, removed array<struct<start: long, end: long>>")
    return texts.join(removed, "row", "left").select("id", "data", cut_all("data", "repeats").alias("cut"))


def remove_repeated_text(
    texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200
) -> DataFrame:
    """What is left of every text without passages that occur more than once.

    One row per text: ``id``, its UTF-8 bytes (``data``), what is ``kept`` of
    them and the spans that were ``removed`` (start and end, in bytes). Every
    byte in a string of ``length`` bytes that also starts elsewhere is removed,
    in the same text or another; repeats are judged on the texts as given, and
    none crosses from one text to the next. Null texts count as empty. Rows
    may repeat an id or have none. ``length`` must be 80 or more.
    """
    if length < 80:
        raise ValueError("repeated strings must have 80 bytes or more")
    folder = new_run_folder(texts.sparkSession, "repeated-text")
    data = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    # Stored, so that row numbers stay the same when a task runs again.
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), data.alias("data"))
    numbered = write_table(numbered, join_path(folder, "texts"), compression="zstd")

    located = _located(numbered, length)
    anchors = located.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = write_table(located.join(anchors, "anchor"), join_path(folder, "fragments"))

    place = F.struct("row", "at")
    two = shared.groupBy("whole").agg(
        F.first("anchor").alias("anchor"), F.array_distinct(F.array(F.min(place), F.max(place))).alias("places")
    )
    uniform = shared.groupBy("anchor").agg((F.min("whole") == F.max("whole")).alias("uniform"))
    chosen = write_table(
        two.join(uniform, "anchor").select("whole", "uniform", F.explode("places").alias("p")).select(
            "whole", "uniform", "p.*"
        ),
        join_path(folder, "chosen"),
    )
    strings = chosen.agg(F.sum(F.when(F.col("uniform"), 1).otherwise(F.col("at") % PLACES + 1))).first()[0] or 0
    runs = _runs(_with_fragments(numbered, chosen), _splitters(numbered, chosen, strings, length), length)
    repeated = write_table(_repeated(runs, length), join_path(folder, "repeated"))

    removed = shared.join(repeated, "whole").groupBy("row").agg(
        F.collect_list(F.struct("at", "bits")).alias("repeats")
    )
    return _cut_out(numbered, removed, length).select("id", "data", "cut.*")
