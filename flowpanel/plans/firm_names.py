"""Spellings of firm names that probably mean the same firm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.session import new_run_folder
from flowpanel.sources.sinks import write_table

# Characters of the longer name for every edit that two spellings may differ by.
CHARACTERS_PER_EDIT = 10


def firm_name_variants(quotes: DataFrame) -> DataFrame:
    """Pairs of firm names that are at most one edit per ten characters apart.

    Case and white space do not count. To find all such pairs without comparing
    every name with every other, a name that allows k edits is cut into k + 1
    parts. Whatever the edits are, they leave one part whole, so a variant holds
    that part, moved by no more places than edits allow. Names meet on such
    parts, and only those are compared.

    A long name has thousands of such parts, so the names are stored once with a
    number, and the parts carry only that. Both sides are shuffled to meet: from
    the few names Spark would guess that their parts are few, too, and copy all
    of them to every task.
    """
    cleaned = F.trim(F.regexp_replace(F.lower("firm_name"), r"(?U)\s+", " "))
    names = quotes.where("firm_name is not null").groupBy("firm_name").agg(F.count("*").alias("quotes"))
    names = names.select("firm_name", "quotes", cleaned.alias("name")).withColumn("length", F.length("name"))
    spark = quotes.sparkSession
    names = write_table(names.withColumn("id", F.monotonically_increasing_id()), new_run_folder(spark, "firm-names"))
    lengths = names.select("id", "name", "length").repartition(spark.sparkContext.defaultParallelism, "id")

    def part(index, length):
        """First character (from 0) and size of one part of a name of ``length``."""
        parts = F.floor(length / CHARACTERS_PER_EDIT) + 1
        start = F.floor(index * length / parts)
        return start, F.floor((index + 1) * length / parts) - start

    edits = F.floor(F.col("length") / CHARACTERS_PER_EDIT)
    longer = lengths.select("*", F.explode(F.sequence(F.lit(0).cast("long"), edits)).alias("part"))
    start, size = part(F.col("part"), F.col("length"))
    longer = longer.select(
        F.col("id").alias("a"), F.col("length").alias("longest"), "part",
        F.substring(F.col("name"), (start + 1).cast("int"), size.cast("int")).alias("piece"),
    )

    # A shorter name is looked up once for every length that the longer one can have.
    most = F.floor(F.col("length") * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)) + 1
    shorter = lengths.select("*", F.explode(F.sequence("length", most.cast("int"))).alias("longest"))
    allowed = F.floor(F.col("longest") / CHARACTERS_PER_EDIT)
    missing = F.col("longest") - F.col("length")
    shorter = shorter.where(missing <= allowed).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), allowed)).alias("part")
    )
    # The part moves by `moved`; the rest of the name must then make up for the missing characters.
    reach = F.floor((allowed - missing) / 2)
    shorter = shorter.select("*", F.explode(F.sequence(-missing - reach, reach)).alias("moved"))
    start, size = part(F.col("part"), F.col("longest"))
    at = start + F.col("moved")
    shorter = shorter.where((at >= 0) & (at + size <= F.col("length"))).select(
        F.col("id").alias("b"), "longest", "part",
        F.substring(F.col("name"), (at + 1).cast("int"), size.cast("int")).alias("piece"),
    )

    met = longer.hint("merge").join(shorter, ["longest", "part", "piece"]).where("a <> b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        named = names.select(F.col("id").alias(side), F.struct("firm_name", "quotes", "name", "length").alias(f"of_{side}"))
        pairs = pairs.join(named, side)
    allowed = F.floor(F.greatest("of_a.length", "of_b.length") / CHARACTERS_PER_EDIT)
    pairs = pairs.withColumn("edits", F.levenshtein("of_a.name", "of_b.name")).where(F.col("edits") <= allowed)
    in_order = F.array_sort(F.array("of_a", "of_b"))
    return pairs.select("edits", in_order[0].alias("a"), in_order[1].alias("b")).select(
        F.col("a.firm_name").alias("name_a"),
        F.col("b.firm_name").alias("name_b"),
        "edits",
        F.col("a.quotes").alias("quotes_a"),
        F.col("b.quotes").alias("quotes_b"),
    )
