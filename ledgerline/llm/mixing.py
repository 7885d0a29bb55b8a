"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings its share of all characters to its
target. Every document gets a hash-seeded uniform number, which the inverse of the
Poisson distribution with its source's rate turns into a number of copies; the copies
are then shuffled globally. Everything is plain DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

SEED = 20240229


def uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on nothing but the hashed values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def least_copies(rate: Column) -> Column:
    """A number of copies that next to no document of a source with this rate stays below."""
    return F.greatest(F.lit(0), F.floor(rate - 12 * F.sqrt(rate) - 20)).cast("long")


def poisson_terms(rate: Column) -> Column:
    """Array of the Poisson probabilities of :func:`least_copies`, the next number, ... up to the far tail.

    It grows with the root of the rate, so a tiny source in a large corpus is no problem.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("long")

    def term(k: Column) -> Column:
        few = k * F.log(rate) - rate - F.log(F.factorial(F.least(k, F.lit(20)).cast("int")))
        # Stirling's series for the factorial, with large numbers cancelled before they are rounded.
        many = k * F.log(rate / k) + (k - rate) - F.log(2 * math.pi * k) / 2 - 1 / (12 * k) + 1 / (360 * k * k * k)
        nothing = F.when(k == 0, 1.0).otherwise(0.0)
        return F.when(rate > 0, F.exp(F.when(k <= 20, few).otherwise(many))).otherwise(nothing)

    return F.transform(F.sequence(least_copies(rate), last), lambda k: term(k.cast("double")))


def poisson_inverse(u: Column, least: Column, terms: Column) -> Column:
    """The number of copies at which the Poisson distribution passes ``u``."""
    start = F.struct(F.lit(0.0).alias("total"), least.alias("n"))

    def add(state: Column, p: Column) -> Column:
        total = state["total"] + p
        return F.struct(total.alias("total"), (state["n"] + (total <= u).cast("long")).alias("n"))

    return F.aggregate(terms, start, add, lambda state: state["n"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None, volume: float, source_col: str, text_col: str) -> DataFrame:
    """One row per source: source, chars, rate (mean copies of each document) and the rate's Poisson terms.

    The table is stored, so the later join broadcasts it only if it is small.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.char_length(F.coalesce(F.col(text_col), F.lit("")))).alias("chars")
    )
    sizes = stored(sizes, "source-sizes")
    if weights is None:
        weight = F.lit(1.0)
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.when(F.col("source").isNotNull(), F.element_at(given, F.col("source"))), F.lit(0.0)).cast("double")
    weighted = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    totals = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight")).first()
    wanted = volume * (totals.all_chars or 0) / (totals.all_weight or 1.0)
    rate = F.when(F.col("weight") > 0, F.col("weight") * wanted / F.col("chars")).otherwise(0.0)
    rates = weighted.select("source", "chars", rate.alias("rate"))
    return stored(rates.withColumns({"least": least_copies(F.col("rate")), "terms": poisson_terms(F.col("rate"))}), "source-rates")


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    volume: float = 1.0,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str | None = None,
) -> DataFrame:
    """The documents of all sources, repeated to the target weights, in random order.

    ``weights`` maps a source to its share of the characters (any positive scale; a
    source not named gets none); without it every source, null included, gets the same
    share. ``volume`` is the wanted size as a multiple of the input. A document has
    0, 1, 2, ... copies, the same in every run with the same ``seed``; rows that repeat
    an id have equally many. All input columns come back unchanged, plus the copy's
    number (from 1) as ``copy_col`` if that is given, in place of an input column of that
    name. Sources whose texts are all empty have no characters to weigh and are left out.
    """
    rates = source_rates(docs, weights, volume, source_col, text_col)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("from"), F.col(id_col).alias("id"), uniform(F.lit(seed), F.col(id_col)).alias("u"))
    copies = poisson_inverse(F.col("u"), F.col("least"), F.col("terms"))
    drawn = (
        rows.join(rates, rows["from"].eqNullSafe(rates["source"]))
        .select("doc", "id", copies.alias("n"))
        .where("n > 0")
        .select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "id", "copy"))
    )
    mixed = drawn.repartition("place").sortWithinPartitions("place", "id", "copy")
    if copy_col is None:
        return mixed.select("doc.*")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != copy_col]
    return mixed.select(*kept, F.col("copy").alias(copy_col))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table with every source brought to an equal share of the characters."""
    return mix_sources(read_table(spark, root, "documents"), copy_col="copy")
