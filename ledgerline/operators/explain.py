"""Local explanations of a classifier's top class by perturbation around quartile bins.

A row is explained by ``samples`` cars: itself and perturbed copies. For a copy, each
feature draws a training quartile bin with the bin's training share, then a value inside
that bin (bin mean plus a normal deviate of the bin's deviation, clipped to the bin's
range). The class to explain is the model's first for the row. The model scores every copy
with column expressions; each copy is encoded as "same bin as the row" per feature and
weighted by an exponential kernel on the number of features in another bin. The weighted
ridge regression of the class's probability on that encoding is solved per row from a
handful of sums.

All that a copy's part in these sums takes from the row are the row's bins and its class.
Rows that agree in both are one neighbourhood and share its copies, so these are drawn,
scored and summed once per neighbourhood. There are at most four to the number of features
times the number of classes of them, however many rows are explained. Each row then adds
itself, and a ``mapInPandas`` step solves the small systems of a batch of rows at once.

Random numbers are hashes of (seed, neighbourhood, copy, feature), so results do not
depend on partitioning or retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = float(2**53)


def _uniform(*parts: Column) -> Column:
    """A uniform number in (0, 1) from a hash of the given columns."""
    h = F.pmod(F.xxhash64(*parts), F.lit(2**53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(_MANTISSA)


def _bin_of(x: Column, quartiles: tuple[float, float, float]) -> Column:
    q1, q2, q3 = quartiles
    return (x > q1).cast("int") + (x > q2).cast("int") + (x > q3).cast("int")


def _drawn(f: str, j: int, bins: Sequence[dict], seed: int) -> Column:
    """A value for feature ``f``, number ``j``: a training bin by its share, then a value inside it."""
    u_bin, u1, u2 = (_uniform(F.lit(seed), F.col("place"), F.col("s"), F.lit(j), F.lit(i)) for i in range(3))
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    stats = sorted(bins, key=lambda b: b["bin"])
    choice, cum = None, 0.0
    for i, b in enumerate(stats):
        cum += b["share"]
        value = F.least(F.greatest(F.lit(b["mean"]) + F.lit(b["stddev"] or 0.0) * normal, F.lit(b["min"])), F.lit(b["max"]))
        cond = u_bin <= F.lit(cum) if i < len(stats) - 1 else F.lit(True)
        choice = F.when(cond, value) if choice is None else choice.when(cond, value)
    return choice


def _probability(scores: dict[int, Column]) -> Column:
    """The model's probability of the label in ``class``."""
    best = F.greatest(*scores.values()) if len(scores) > 1 else next(iter(scores.values()))
    total = sum((F.exp(s - best) for s in scores.values()), F.lit(0.0))
    return F.exp(F.coalesce(*[F.when(F.col("class") == lab, scores[lab]) for lab in sorted(scores)]) - best) / total


def _classified(rows: DataFrame, features: Sequence[str], quartiles: dict, scores: dict[int, Column]) -> DataFrame:
    """row_id, class, own_bins and ``probability`` of the class for every row."""
    best = F.greatest(*scores.values()) if len(scores) > 1 else next(iter(scores.values()))
    top = F.coalesce(*[F.when(scores[lab] == best, F.lit(lab)) for lab in sorted(scores)])
    own_bins = F.array(*[_bin_of(F.col(f), quartiles[f]) for f in features])
    return rows.withColumn("class", top).select("row_id", "class", own_bins.alias("own_bins"), _probability(scores).alias("probability"))


def _drawn_copies(
    classified: DataFrame, features: Sequence[str], quartiles: dict, bins: dict[str, list[dict]], scores: dict[int, Column], samples: int, seed: int
) -> DataFrame:
    """``samples - 1`` drawn copies of every neighbourhood: class, own_bins, same, weight, probability."""
    tasks = int(classified.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = classified.select("class", "own_bins").distinct().repartition(tasks)
    numbers = F.sequence(F.lit(1), F.lit(samples - 1)) if samples > 1 else F.array().cast("array<int>")
    copies = places.withColumn("place", F.xxhash64("own_bins", "class")).withColumn("s", F.explode(numbers))
    copies = copies.withColumns({f: _drawn(f, j, bins[f], seed) for j, f in enumerate(features)})
    same = [(_bin_of(F.col(f), quartiles[f]) == F.col("own_bins")[j]).cast("double") for j, f in enumerate(features)]
    copies = copies.select("class", "own_bins", F.array(*same).alias("same"), _probability(scores).alias("probability"))
    width = 0.75 * math.sqrt(len(features))
    others = F.lit(float(len(features))) - sum((F.col("same")[j] for j in range(len(features))), F.lit(0.0))
    return copies.withColumn("weight", F.sqrt(F.exp(-others / F.lit(width**2))))


def _with_neighbourhood(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Each row with the columns that ``places`` has for its class and bins."""
    there = places.withColumnsRenamed({"class": "_class", "own_bins": "_bins"})
    return rows.join(there, F.col("class").eqNullSafe(F.col("_class")) & F.col("own_bins").eqNullSafe(F.col("_bins")), "left").drop("_class", "_bins")


def perturbed_copies(
    rows: DataFrame,
    features: Sequence[str],
    quartiles: dict[str, tuple[float, float, float]],
    bins: dict[str, list[dict]],
    score: Callable[[], dict[int, Column]],
    samples: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """The ``samples`` cars that explain each row, written out: row_id, class, own_bins, ``same``
    (1.0 per feature in the row's bin, else 0.0), ``weight`` of the copy and ``probability`` of the class."""
    classified = _classified(rows, features, quartiles, score())
    itself = classified.withColumns({"same": F.array_repeat(F.lit(1.0), len(features)), "weight": F.lit(1.0)})
    if samples == 1:
        return itself
    drawn = _drawn_copies(classified, features, quartiles, bins, score(), samples, seed)
    return itself.unionByName(_with_neighbourhood(classified.drop("probability"), drawn))


def explain_rows(
    rows: DataFrame,
    features: Sequence[str],
    quartiles: dict[str, tuple[float, float, float]],
    bins: dict[str, list[dict]],
    score: Callable[[], dict[int, Column]],
    samples: int = 5000,
    seed: int = 42,
    ridge_alpha: float = 1.0,
) -> DataFrame:
    """Per explained row and feature: ``(row_id, class, feature, bin, weight, intercept)``.

    ``rows`` has ``row_id`` and the feature columns. ``quartiles`` and ``bins``
    describe the training data (from ``features.quartile_bin_stats``); ``score``
    returns the model's per-label score expressions over the feature columns.
    ``class`` is the label the model ranks first for the row itself.
    """
    d, names = len(features), list(features)
    classified = _classified(rows, features, quartiles, score())
    copies = _drawn_copies(classified, features, quartiles, bins, score(), samples, seed)
    # With 1 in front for the intercept and the probability behind, all sums are products of two of these.
    terms = [F.lit(1.0), *[F.col("same")[j] for j in range(d)], F.col("probability")]
    pairs = [(i, j) for i in range(d + 2) for j in range(i, d + 2)]
    products = [F.sum(F.col("weight") * terms[i] * terms[j]) for i, j in pairs]
    drawn = copies.groupBy("class", "own_bins").agg(F.array(*products).alias("drawn"))
    # A row shares all its own bins and has weight 1, which leaves its number and probabilities to add.
    p = F.col("probability")
    own = classified.groupBy("row_id", "class", "own_bins").agg(F.count("*").cast("double").alias("n"), F.sum(p).alias("p"), F.sum(p * p).alias("pp"))
    itself = F.array(*[F.col("pp" if i == d + 1 else "p" if j == d + 1 else "n") for i, j in pairs])
    added = F.when(F.col("drawn").isNull(), itself).otherwise(F.zip_with(itself, "drawn", lambda x, y: x + F.col("n") * y))
    sums = _with_neighbourhood(own, drawn).select("row_id", "class", "own_bins", added.alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            moments = np.zeros((len(batch), d + 2, d + 2))
            for (i, j), sums in zip(pairs, np.stack(batch["sums"]).T, strict=True):
                moments[:, i, j] = moments[:, j, i] = sums
            total, means = moments[:, :1, :1], moments[:, 0, 1:] / moments[:, 0, :1]
            centred = moments[:, 1:, 1:] - total * means[:, :, None] * means[:, None, :]
            weights = np.linalg.solve(centred[:, :d, :d] + ridge_alpha * np.eye(d), centred[:, :d, d:])[:, :, 0]
            intercepts = means[:, d] - (weights * means[:, :d]).sum(axis=1)
            yield pd.DataFrame(
                {
                    "row_id": np.repeat(batch["row_id"].to_numpy(), d),
                    "class": np.repeat(batch["class"].to_numpy(), d),
                    "feature": names * len(batch),
                    "bin": np.concatenate(batch["own_bins"].to_numpy()),
                    "weight": weights.ravel(),
                    "intercept": np.repeat(intercepts, d),
                }
            )

    return sums.mapInPandas(solve, "row_id long, class int, feature string, bin int, weight double, intercept double")
