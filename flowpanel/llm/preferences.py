"""Training pairs from chosen and rejected conversations, in SQL functions only.

The turns that both conversations of a pair start with are rendered once, as
the prompt. What follows is rendered for each side as a list of pieces with a
flag that says whether a piece is trained on: only the assistant's words are,
while the role marks and the other speakers' turns are masked.

Turns are sorted and compared in parts of ``PART_TURNS`` turn numbers, so that
no large set of turns is ever compared at once. The parts of a pair are then put
together, and every pair is one training example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
PART_TURNS = 256


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _pieces(turns: Column) -> Column:
    """Pieces of the rendered turns: text, and whether it is trained on."""
    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def rendered(turn: Column) -> Column:
        own = F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False))
        words = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))
        return F.array(piece(_opening(turn), F.lit(False)), piece(words, own))

    return F.flatten(F.transform(turns, rendered))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(_pieces(turns), lambda p: p["text"]), "")


def preference_pairs(
    chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id", part_turns: int = PART_TURNS
) -> DataFrame:
    """One row per pair of conversations with the same id.

    Both tables have the id, ``turn``, ``role`` and ``text``. Returns the id,
    ``n_prompt_turns``, ``prompt``, and ``chosen`` and ``rejected``:
    arrays of pieces (``text``, ``trained``). Turns follow their number, then
    role and text; rows without a number come first, and repeated rows count
    once. A conversation on one side only has an empty prompt and an empty
    other side, and equal conversations have only a prompt. Null texts and
    roles are rendered as empty. Other columns are ignored.
    """
    sides = [
        df.select(
            F.col(id_column).alias("id"),
            F.struct(F.col("turn").cast("long").alias("turn"), "role", "text").alias("key"),
            F.lit(side).alias("side"),
        )
        for side, df in (("chosen", chosen), ("rejected", rejected))
    ]
    part = F.coalesce(F.floor(F.col("key.turn") / part_turns), F.lit(-1)).cast("long").alias("part")

    def of(side: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("key")))).alias(side)

    parts = sides[0].unionAll(sides[1]).groupBy("id", part).agg(of("chosen"), of("rejected"))
    parted = F.array_sort(F.array_union(
        F.array_except("chosen", "rejected"), F.array_except("rejected", "chosen")
    ))
    parts = parts.withColumn("differs_at", F.get(parted, F.lit(0)))

    # Both sides are sorted alike, so they agree up to the first turn that only one has.
    first = parts.where("differs_at is not null").groupBy("id").agg(F.min("part").alias("first_part"))
    first = first.withColumnRenamed("id", "own")
    parts = parts.join(first, F.col("id").eqNullSafe(F.col("own")), "left")

    n_common = (
        F.when(F.col("first_part").isNull() | (F.col("part") < F.col("first_part")), F.size("chosen"))
        .when(F.col("part") > F.col("first_part"), 0)
        .otherwise(F.greatest(F.array_position("chosen", F.col("differs_at")),
                              F.array_position("rejected", F.col("differs_at"))).cast("int") - 1)
    )
    parts = parts.withColumn("n_prompt_turns", n_common)
    rest = {
        side: _pieces(F.slice(F.col(side), F.col("n_prompt_turns") + 1, F.size(side) + 1))
        for side in ("chosen", "rejected")
    }
    rendered = parts.select("id", F.struct(
        "part", "n_prompt_turns",
        _rendered(F.slice("chosen", 1, F.col("n_prompt_turns"))).alias("prompt"),
        rest["chosen"].alias("chosen"), rest["rejected"].alias("rejected"),
    ).alias("part"))
    pairs = rendered.groupBy("id").agg(
        F.sum("part.n_prompt_turns").cast("int").alias("n_prompt_turns"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    return pairs.select(
        F.col("id").alias(id_column), "n_prompt_turns",
        F.array_join("parts.prompt", "").alias("prompt"),
        F.flatten("parts.chosen").alias("chosen"), F.flatten("parts.rejected").alias("rejected"),
    )
