"""Local explanations recover the one feature a made-up model depends on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators.explain import explain_rows, perturbed_copies

FEATURES = ("a", "b", "c")


def test_only_relevant_feature_gets_weight(spark):
    quartiles = {f: (1.5, 2.5, 3.5) for f in FEATURES}
    bins = {
        f: [{"bin": i, "share": 0.25, "mean": i + 1.0, "stddev": 0.2, "min": i + 0.6, "max": i + 1.4} for i in range(4)]
        for f in FEATURES
    }
    rows = spark.createDataFrame([(1, 4.0, 1.0, 2.0), (2, 1.0, 4.0, 4.0)], "row_id long, a double, b double, c double")

    def score():
        high_a = (F.col("a") > 3.5).cast("double")
        return {0: F.lit(0.0), 1: F.lit(6.0) * high_a - F.lit(3.0)}

    out = explain_rows(rows, FEATURES, quartiles, bins, score, samples=2000, seed=7).collect()
    by_row = {}
    for r in out:
        by_row.setdefault(r.row_id, {})[r.feature] = r
    first = by_row[1]
    assert abs(first["a"].weight) > 5 * max(abs(first["b"].weight), abs(first["c"].weight))
    assert first["a"].weight > 0 and first["a"]["class"] == 1
    second = by_row[2]
    assert second["a"]["class"] == 0
    assert abs(second["a"].weight) > 5 * max(abs(second["b"].weight), abs(second["c"].weight))
    again = explain_rows(rows, FEATURES, quartiles, bins, score, samples=2000, seed=7).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_weights_equal_a_ridge_regression_in_numpy(spark):
    quartiles = {f: (1.5, 2.5, 3.5) for f in FEATURES}
    bins = {f: [{"bin": i, "share": 0.25, "mean": i + 1.0, "stddev": 0.2, "min": i + 0.6, "max": i + 1.4} for i in range(4)] for f in FEATURES}
    rows = spark.createDataFrame([(1, 4.0, 1.0, 2.0), (2, 1.0, 4.0, 4.0), (3, 2.0, 2.0, 2.0)], "row_id long, a double, b double, c double")

    def score():
        return {0: F.col("a") - F.col("b"), 1: F.col("c") / 2, 2: F.lit(0.3)}

    args = (rows, FEATURES, quartiles, bins, score)
    got = {(r.row_id, r.feature): r for r in explain_rows(*args, samples=400, ridge_alpha=0.7).collect()}
    copies = perturbed_copies(*args, samples=400).toPandas()
    assert dict(copies.groupby("row_id")["class"].first()) == {1: 0, 2: 1, 3: 1}
    for row_id, group in copies.groupby("row_id"):
        same, weight = np.stack(group["same"]), group["weight"].to_numpy()
        np.testing.assert_allclose(weight, np.sqrt(np.exp(-(3 - same.sum(axis=1)) / (0.75**2 * 3))))
        # Least squares with the penalty as further rows that leave the intercept free.
        root = np.sqrt(weight)[:, None]
        left = np.vstack([np.hstack([np.ones((len(same), 1)), same]) * root, np.hstack([np.zeros((3, 1)), np.sqrt(0.7) * np.eye(3)])])
        right = np.append(group["probability"] * root[:, 0], np.zeros(3))
        intercept, *weights = np.linalg.lstsq(left, right, rcond=None)[0]
        np.testing.assert_allclose([got[row_id, f].weight for f in FEATURES], weights, atol=1e-9)
        assert abs(got[row_id, "a"].intercept - intercept) < 1e-9


def test_copies_are_drawn_per_neighbourhood_not_per_row(spark):
    quartiles = {f: (1.5, 2.5, 3.5) for f in FEATURES}
    bins = {f: [{"bin": i, "share": 0.25, "mean": i + 1.0, "stddev": 0.2, "min": i + 0.6, "max": i + 1.4} for i in range(4)] for f in FEATURES}
    rows = spark.range(3000).selectExpr("id AS row_id", "1.0D + id % 4 AS a", "2.0D AS b", "3.0D + id / 1e6 AS c")
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def a_model(a):
        scored.add(1)
        return a

    out = explain_rows(rows, FEATURES, quartiles, bins, lambda: {0: a_model("a"), 1: F.lit(2.5)}, samples=1000)
    assert out.count() == 3000 * len(FEATURES)
    assert 0 < scored.value < 3000 * 100
