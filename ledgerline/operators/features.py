"""Feature preparation for the car-evaluation classifiers.

Category codes, the fixed class recoding, a seeded hash split, skewness and power
transforms, and quartile bins. Every statistic is one aggregation pass; only a
handful of numbers per column (a code book, a lambda, quartiles) ever reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import running_sum

CATEGORY_COLUMNS = ("buying", "maint", "doors", "lug_boot", "safety")
FEATURES = ("maint", "doors", "lug_boot", "safety", "class_value")

# Fixed codes of the car class, and the skew-reducing value that replaces each code.
CLASS_CODES = {"good": 1, "unacc": 2, "acc": 3, "vgood": 4}
CLASS_VALUES = {1: -2.8678881, 2: -0.36623292, 3: 1.25076241, 4: 2.47282076}

# Code books larger than this are joined with a shuffle instead of broadcast.
BROADCAST_CODES = 100_000
# Groups up to this many rows are ordered by one window task; larger ones by a
# range-partitioned running count.
WINDOW_ROWS = 1_000_000


def _long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows."""
    return df.unpivot(list(id_cols), list(cols), "column_name", "value")


def category_code_book(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``(column_name, value, code)``: each column's distinct non-NULL values numbered 1..k.

    Values are numbered in ascending order of their UTF-8 bytes, so codes do not
    depend on row order or partitioning. The distinct step deduplicates map-side.
    """
    values = (
        _long(df.select(*[F.col(c).cast("string") for c in cols]), cols)
        .where(F.col("value").isNotNull())
        .distinct()
        .withColumn("_bytes", F.col("value").cast("binary"))
        .withColumn("_one", F.lit(1))
    )
    # A column's categories are numbered by one window when they are few (checked
    # first); beyond that by a range-partitioned running count over (column,
    # value bytes) minus the counts of the earlier columns, so even a column with
    # very many categories is numbered by many tasks.
    per_column = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("_k"))
    sizes = per_column.collect()
    if max((r["_k"] for r in sizes), default=0) <= WINDOW_ROWS:
        w = Window.partitionBy("column_name").orderBy("_bytes")
        return values.select("column_name", "value", F.row_number().over(w).cast("int").alias("code"))
    earlier = Window.orderBy("column_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_column.withColumn("_before", F.coalesce(F.sum("_k").over(earlier), F.lit(0)))
    numbered = running_sum(values, ["column_name", "_bytes"], "_one", "_run").join(
        F.broadcast(offsets), "column_name"
    )
    return numbered.select("column_name", "value", (F.col("_run") - F.col("_before")).cast("int").alias("code"))


def encode_with_code_book(df: DataFrame, code_book: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each of ``cols`` by its code (``<col><suffix>``); values without a code become NULL.

    The code book is broadcast only after counting it: a code book is small for
    categorical columns, but one built from a high-cardinality column falls back
    to a shuffle join.
    """
    small = code_book.count() <= BROADCAST_CODES
    out = df
    for c in cols:
        codes = code_book.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}_code")
        )
        codes = F.broadcast(codes) if small else codes
        out = out.join(codes, F.col(c) == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out


def map_values(df: DataFrame, col: str, mapping: dict, out: str | None = None) -> DataFrame:
    """Recode ``col`` with a fixed ``mapping`` (a literal map); unmapped values become NULL."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out or col, F.try_element_at(lookup, F.col(col)))


def class_code(col: Column) -> Column:
    """The fixed class code of the stored value (exact match), else NULL."""
    mapping = F.create_map(*[x for k, v in CLASS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, col).cast("int")


def class_value(code: Column) -> Column:
    """The skew-reducing constant of a class code, else NULL."""
    mapping = F.create_map(*[x for k, v in CLASS_VALUES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code).cast("double")


def class_recode(df: DataFrame, col: str = "class") -> DataFrame:
    """Add ``class_code`` and ``class_value``."""
    return df.withColumn("class_code", class_code(F.col(col))).withColumn(
        "class_value", class_value(F.col("class_code"))
    )


def hash_bucket(key: Column, seed: int = 42) -> Column:
    """Unsigned value of the first 8 hex digits of MD5('<seed>:<key>'), in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_row(key: Column, seed: int = 42, test_fraction: float = 0.25) -> Column:
    """Seeded, partition-independent test-row flag from a hash of the row key."""
    return hash_bucket(key, seed) < F.lit(int(test_fraction * 2**32))


def car_model_features(df: DataFrame, code_book: DataFrame, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    """The numeric table the classifiers use: label, coded features, class value, split flag."""
    coded = encode_with_code_book(df, code_book, CATEGORY_COLUMNS)
    coded = class_recode(coded)
    out = coded.select(
        "eval_id",
        (F.col("buying_code") - 1).cast("int").alias("label"),
        *[F.col(f"{c}_code").cast("double").alias(c) for c in ("maint", "doors", "lug_boot", "safety")],
        "class_value",
        is_test_row(F.col("eval_id"), seed, test_fraction).alias("is_test"),
    )
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    return out.withColumn("complete", complete)


def adjusted_skewness(values: Column) -> tuple[Column, Column]:
    """``(n, skewness)`` aggregates: the adjusted sample skewness of the non-NULL values.

    Spark's ``skewness`` is the population form m3 / m2^1.5; multiplying by
    sqrt(n(n-1)) / (n-2) gives the sample form. NULL when n < 3 or m2 = 0.
    """
    n = F.count(values)
    pop = F.skewness(values)
    adj = F.when(
        (n >= 3) & (F.var_pop(values) > 0),
        pop * F.sqrt(n * (n - 1)) / (n - 2),
    )
    return n, adj


def column_skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n, skewness)`` for each column, from one aggregation pass."""
    aggs = []
    for c in cols:
        n, s = adjusted_skewness(F.col(c).cast("double"))
        aggs += [n.alias(f"n__{c}"), s.alias(f"s__{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"), F.col(f"s__{c}").alias("skewness"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def power_transforms(code: Column) -> dict[str, Column]:
    """The fixed transforms tried on the class codes."""
    x = code.cast("double")
    return {"log1p": F.log1p(x), "square": F.pow(x, 2), "cube": F.pow(x, 3)}


def box_cox(x: Column, lam) -> Column:
    """Box-Cox transform (x^lam - 1) / lam, or ln x at lam = 0 (``lam`` a number or a column)."""
    if not isinstance(lam, Column):
        if abs(lam) < 1e-12:
            return F.log(x)
        return (F.pow(x, F.lit(lam)) - 1.0) / lam
    return F.when(F.abs(lam) < 1e-12, F.log(x)).otherwise((F.pow(x, lam) - 1.0) / lam)


def yeo_johnson(x: Column, lam) -> Column:
    """Yeo-Johnson transform; accepts zero and negative values (``lam`` a number or a column)."""
    if not isinstance(lam, Column):
        pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1.0, F.lit(lam)) - 1.0) / lam
        neg = -F.log1p(-x) if abs(lam - 2.0) < 1e-12 else -(F.pow(1.0 - x, F.lit(2.0 - lam)) - 1.0) / (2.0 - lam)
        return F.when(x >= 0, pos).otherwise(neg)
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1.0, lam) - 1.0) / lam)
    neg = F.when(F.abs(lam - 2.0) < 1e-12, -F.log1p(-x)).otherwise(
        -(F.pow(1.0 - x, 2.0 - lam) - 1.0) / (2.0 - lam)
    )
    return F.when(x >= 0, pos).otherwise(neg)


def _moments(y: Column, usual: Column) -> tuple[Column, Column]:
    """Aggregates over ``(_x, _n)`` rows: mean and population variance of ``y``, each row counted ``_n`` times.

    ``y`` is measured from ``usual``, the transform of a value of the data: sums of squares then
    stay near the variance, and equal values give exactly zero.
    """
    n, off = F.sum("_n"), y - usual
    mean = F.sum(F.col("_n") * off) / n
    return F.first(usual) + mean, F.greatest(F.sum(F.col("_n") * off * off) / n - mean * mean, F.lit(0.0))


def _fit_power(df: DataFrame, x: Column, kind: str, lo: float = -5.0, hi: float = 5.0, tol: float = 1e-5):
    """``(lambda, mean, deviation)``: maximum-likelihood lambda on [lo, hi], and the moments at it.

    The table is read once, into a count per distinct value. Each pass pairs those values with
    the 41 lambdas of the grid and narrows the interval around the best one until the grid
    step is below ``tol``. Without values, lambda is NaN and the moments are None.
    """
    transform = box_cox if kind == "box_cox" else yeo_johnson
    counts = df.select(x.alias("_x")).where(F.col("_x").isNotNull()).groupBy("_x").agg(F.count("*").alias("_n")).persist()
    base = counts.agg(
        F.sum("_n").alias("n"),
        F.sum(F.col("_n") * _const_of(kind, F.col("_x"))).alias("c"),
        F.max(F.struct("_n", "_x"))["_x"].alias("usual"),
    ).first()
    n, c, usual = base["n"], base["c"], F.lit(base["usual"])
    if not n:
        counts.unpersist()
        return float("nan"), None, None
    points = 41
    lam = F.col("_lam")
    while True:
        step = (hi - lo) / (points - 1)
        grid = F.array(*[F.lit(lo + i * step) for i in range(points)])
        _, variance = _moments(transform(F.col("_x"), lam), transform(usual, lam))
        rows = counts.select("*", F.explode(grid).alias("_lam")).groupBy("_lam").agg(variance.alias("v")).collect()
        scores = []
        for r in rows:
            v = r["v"]
            score = (r["_lam"] - 1.0) * c - n / 2.0 * math.log(v) if v and v > 0 else -math.inf
            scores.append((score, -abs(r["_lam"]), r["_lam"]))
        best = max(scores)[2]
        if step < tol:
            break
        lo, hi = max(lo, best - step), min(hi, best + step)
    mean, variance = counts.agg(*_moments(transform(F.col("_x"), best), transform(usual, best))).first()
    counts.unpersist()
    return best, mean, math.sqrt(variance)


def _const_of(kind: str, x: Column) -> Column:
    """The lambda-free part of the log-likelihood's Jacobian term."""
    return F.log(x) if kind == "box_cox" else F.signum(x) * F.log1p(F.abs(x))


def fit_power_transform(df: DataFrame, col: str, kind: str, shift: float = 0.0) -> DataFrame:
    """Fit ``kind`` ('box_cox' or 'yeo_johnson') on ``col`` and add ``lambda`` and standardised ``value``.

    ``value`` is the transformed column minus its mean, over its population
    deviation; NULL where ``col`` is NULL.
    """
    x = F.col(col).cast("double") - F.lit(shift)
    lam, mean, deviation = _fit_power(df, x, kind)
    y = (box_cox if kind == "box_cox" else yeo_johnson)(x, lam)
    value = (y - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(None).cast("double")
    return df.withColumn("lambda", F.lit(lam)).withColumn("value", F.when(x.isNotNull(), value))


def quartile_bin_stats(train: DataFrame, features: Sequence[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """Exact quartiles of each feature and per-bin statistics.

    Quartiles use linear interpolation at position p(n - 1) of the sorted values.
    They are found from counts per distinct value and a running count over
    the sorted distinct values (range-partitioned when a feature has very many),
    so no task holds all values of a feature. Returns ``(quartiles, bins)``: quartiles is
    ``(feature, n, q1, q2, q3)``, bins is
    ``(feature, bin, rows, share, mean, stddev, min, max)``.
    """
    long = _long(train.select(*[F.col(f).cast("double") for f in features]), features).where(
        F.col("value").isNotNull()
    ).withColumnRenamed("column_name", "feature")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    # Positions of each distinct value within its feature's sorted values. With
    # few distinct values per feature (checked first) one window per feature
    # does it; otherwise a range-partitioned running count over (feature, value)
    # minus the counts of earlier features.
    per_feature = counts.groupBy("feature").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("_distinct"))
    sizes = per_feature.collect()
    if max((r["_distinct"] for r in sizes), default=0) <= WINDOW_ROWS:
        w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        ranked = (
            counts.withColumn("hi", F.sum("c").over(w) - 1)
            .join(F.broadcast(per_feature.select("feature", "n")), "feature")
            .withColumn("lo", F.col("hi") - F.col("c") + 1)
        )
    else:
        earlier = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
        feature_offsets = per_feature.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        ranked = (
            running_sum(counts, ["feature", "value"], "c", "_run")
            .join(F.broadcast(feature_offsets), "feature")
            .withColumn("hi", F.col("_run") - F.col("_before") - 1)
            .withColumn("lo", F.col("hi") - F.col("c") + 1)
        )

    def value_at(pos: Column) -> Column:
        return F.min(F.when((F.col("lo") <= pos) & (F.col("hi") >= pos), F.col("value")))

    quart_aggs = []
    for i, p in enumerate((0.25, 0.5, 0.75), start=1):
        pos = F.lit(p) * (F.col("n") - 1)
        below = value_at(F.floor(pos))
        above = value_at(F.ceil(pos))
        frac = F.max(pos - F.floor(pos))
        quart_aggs.append((below + (above - below) * frac).alias(f"q{i}"))
    quartiles = ranked.groupBy("feature").agg(F.max("n").alias("n"), *quart_aggs)
    binned = long.join(F.broadcast(quartiles), "feature").withColumn(
        "bin",
        ((F.col("value") > F.col("q1")).cast("int") + (F.col("value") > F.col("q2")).cast("int")
         + (F.col("value") > F.col("q3")).cast("int")),
    )
    bins = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) / F.max("n")).alias("share"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return quartiles, bins


def approx_quartiles(train: DataFrame, features: Sequence[str] = FEATURES, rank_error: float = 0.01) -> DataFrame:
    """``(feature, q1, q2, q3)`` from a quantile sketch with relative rank error below ``rank_error``.

    ``percentile_approx`` keeps a bounded summary per feature and task, so it
    scales to data that cannot be sorted in one place; its answers are values
    of the data.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    long = _long(train.select(*[F.col(f).cast("double") for f in features]), features).where(
        F.col("value").isNotNull()
    )
    q = long.groupBy(F.col("column_name").alias("feature")).agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select("feature", *[F.col("q")[i].alias(f"q{i + 1}") for i in range(3)])
