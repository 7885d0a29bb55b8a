"""Classifiers against small NumPy calculations and their stated laws.

All feature rows here are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.operators import classifiers as clf

SCHEMA = (
    "eval_id long, label int, maint double, doors double, lug_boot double, safety double, class_value double, "
    "is_test boolean, complete boolean"
)


def make(spark, n=400, seed=3, labels=4):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lab = int(rng.integers(0, labels))
        x = rng.integers(1, 5, size=4).astype(float) + (lab if i % 3 else 0)
        cv = float(rng.choice([-2.87, -0.37, 1.25, 2.47]))
        rows.append((i, lab, *map(float, x), cv, i % 4 == 0, True))
    rows.append((n, 0, None, 1.0, 1.0, 1.0, 1.0, True, False))
    return spark.createDataFrame(rows, SCHEMA), rows


def arrays(rows):
    tr = [r for r in rows if r[8] and not r[7]]
    te = [r for r in rows if r[8] and r[7]]

    def x(rs):
        return np.array([r[2:7] for r in rs], dtype=float)

    def y(rs):
        return np.array([r[1] for r in rs])

    return x(tr), y(tr), x(te), y(te), [r[0] for r in te]


def test_gaussian_nb_matches_numpy(spark):
    df, rows = make(spark)
    xtr, ytr, xte, yte, ids = arrays(rows)
    got = {r.eval_id: (r.prediction, r.probability) for r in clf.gaussian_nb(df).collect()}
    eps = 1e-9 * xtr.var(axis=0).max()
    labels = sorted(set(ytr))
    scores = []
    for c in labels:
        xc = xtr[ytr == c]
        mu, var = xc.mean(0), xc.var(0) + eps
        ll = -0.5 * np.log(2 * np.pi * var).sum() - ((xte - mu) ** 2 / (2 * var)).sum(1)
        scores.append(math.log(len(xc) / len(xtr)) + ll)
    scores = np.array(scores).T
    for i, eid in enumerate(ids):
        pred = labels[int(np.argmax(scores[i]))]
        p = 1 / np.exp(scores[i] - scores[i].max()).sum()
        assert got[eid][0] == pred
        assert got[eid][1] == pytest.approx(p, rel=1e-9)
    assert len(got) == len(ids)


def test_ridge_matches_numpy(spark):
    df, rows = make(spark)
    xtr, ytr, xte, yte, ids = arrays(rows)
    mu, sd = xtr.mean(0), xtr.std(0)
    z, zt = (xtr - mu) / sd, (xte - mu) / sd
    got = {r.eval_id: r.prediction for r in clf.ridge_classifier(df, alpha=1.0).collect()}
    labels = sorted(set(ytr))
    zc = z - z.mean(0)
    dec = []
    for c in labels:
        t = np.where(ytr == c, 1.0, -1.0)
        w = np.linalg.solve(zc.T @ zc + np.eye(z.shape[1]), zc.T @ (t - t.mean()))
        dec.append(t.mean() - w @ z.mean(0) + zt @ w)
    pred = np.array(labels)[np.argmax(np.array(dec).T, axis=1)]
    assert [got[i] for i in ids] == list(pred)


def test_ridge_cv_reports_alpha_and_matches_ridge(spark):
    df, _ = make(spark)
    cv = clf.ridge_classifier_cv(df).collect()
    alphas = {r.alpha for r in cv}
    assert len(alphas) == 1
    plain = {r.eval_id: r.prediction for r in clf.ridge_classifier(df, alpha=alphas.pop()).collect()}
    assert {r.eval_id: r.prediction for r in cv} == plain


def test_lda_matches_numpy(spark):
    df, rows = make(spark)
    xtr, ytr, xte, yte, ids = arrays(rows)
    labels = sorted(set(ytr))
    means = {c: xtr[ytr == c].mean(0) for c in labels}
    s = sum((xtr[ytr == c] - means[c]).T @ (xtr[ytr == c] - means[c]) for c in labels) / (len(xtr) - len(labels))
    inv = np.linalg.pinv(s)
    sc = np.array([xte @ inv @ means[c] - 0.5 * means[c] @ inv @ means[c] + math.log((ytr == c).mean())
                   for c in labels]).T
    got = {r.eval_id: r.prediction for r in clf.linear_discriminant(df).collect()}
    top2 = np.sort(sc, axis=1)[:, -2:]
    for i, eid in enumerate(ids):
        if top2[i, 1] - top2[i, 0] > 1e-6 * abs(top2[i, 1]):
            assert got[eid] == labels[int(np.argmax(sc[i]))]


def test_knn_matches_brute_force(spark):
    df, rows = make(spark, n=300, seed=11)
    xtr, ytr, xte, yte, ids = arrays(rows)
    mu, sd = xtr.mean(0), xtr.std(0)
    z, zt = (xtr - mu) / sd, (xte - mu) / sd
    got = {r.eval_id: r.prediction for r in clf.knn_classifier(df).collect()}
    for i, eid in enumerate(ids):
        d = np.sqrt(((z - zt[i]) ** 2).sum(1))
        # Equally distant rows are taken by ascending label.
        order = np.lexsort((ytr, d))[:5]
        assert got[eid] == int(np.argmax(np.bincount(ytr[order], minlength=4)))


@pytest.mark.parametrize(
    "model",
    [clf.majority_classifier, clf.bernoulli_nb, clf.nearest_centroid, clf.quadratic_discriminant,
     clf.decision_tree, clf.bagged_trees, clf.adaboost],
)
def test_laws(spark, model):
    df, rows = make(spark, n=200)
    out = model(df).collect()
    labels = {r[1] for r in rows if r[8] and not r[7]}
    assert len(out) == sum(1 for r in rows if r[8] and r[7])
    assert {r.prediction for r in out} <= labels
    again = model(df).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))
    if "probability" in out[0].asDict():
        assert all(0 <= r.probability <= 1 for r in out)


def test_scores(spark):
    preds = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 1, 1), (4, 2, 1)], "eval_id long, label int, prediction int")
    row = clf.classification_scores(preds, "m").first()
    assert row.accuracy == pytest.approx(0.5)
    assert row.balanced_accuracy == pytest.approx((0.5 + 1 + 0) / 3)
    f1_0 = 2 * 1 * 0.5 / 1.5
    f1_1 = 2 * (1 / 3) * 1 / (1 / 3 + 1)
    assert row.weighted_f1 == pytest.approx(0.5 * f1_0 + 0.25 * f1_1)


def test_adaboost_first_stump_is_best_gini_split(spark):
    # Made-up rows where maint alone separates two labels.
    rows = [(i, i % 2, float(1 + (i % 2) * 2), 1.0, 1.0, 1.0, 1.0, i % 5 == 0, True) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = clf.adaboost(df, rounds=3).collect()
    assert all(r.prediction == r.label for r in out)


def _softmax_newton(z, y, labels, iters=50):
    """Multinomial logistic regression by Newton steps: summed log loss + |W|^2 / 2, intercepts free."""
    n, d = z.shape
    k = len(labels)
    x = np.hstack([z, np.ones((n, 1))])
    w = np.zeros((k, d + 1))
    onehot = np.array([[1.0 if yy == c else 0.0 for c in labels] for yy in y])
    pen = np.ones(d + 1)
    pen[-1] = 0.0
    for _ in range(iters):
        s = x @ w.T
        s -= s.max(1, keepdims=True)
        p = np.exp(s)
        p /= p.sum(1, keepdims=True)
        grad = ((p - onehot).T @ x + w * pen).ravel()
        h = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                coef = p[:, a] * ((a == b) - p[:, b])
                h[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = (x * coef[:, None]).T @ x
        h += np.diag(np.tile(pen, k)) + 1e-9 * np.eye(k * (d + 1))
        w -= np.linalg.lstsq(h, grad, rcond=None)[0].reshape(k, d + 1)
    s = np.hstack([z, np.ones((len(z), 1))])
    return w, s


def test_logistic_regression_probabilities(spark):
    df, rows = make(spark, n=300, seed=5)
    xtr, ytr, xte, yte, ids = arrays(rows)
    mu, sd = xtr.mean(0), xtr.std(0)
    labels = sorted(set(ytr))
    w, _ = _softmax_newton((xtr - mu) / sd, ytr, labels)
    zt = np.hstack([(xte - mu) / sd, np.ones((len(xte), 1))])
    s = zt @ w.T
    p = np.exp(s - s.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    got = {r.eval_id: (r.prediction, r.probability) for r in clf.logistic_regression(df).collect()}
    for i, eid in enumerate(ids):
        top = np.sort(p[i])[-2:]
        assert got[eid][1] == pytest.approx(p[i].max(), abs=1e-3)
        if top[1] - top[0] >= 1e-3:
            assert got[eid][0] == labels[int(np.argmax(p[i]))]


def test_calibrated_probabilities(spark):
    df, rows = make(spark, n=240, seed=9)
    out = clf.calibrated_classifier(df).collect()
    k = len({r[1] for r in rows if r[8] and not r[7]})
    assert all(1.0 / k - 1e-9 <= r.probability <= 1.0 for r in out)
    assert len(out) == sum(1 for r in rows if r[8] and r[7])


def test_knn_predicts_a_row_far_from_all_others(spark):
    train = [(i, i % 2, *[float(i % 3)] * 5, False, True) for i in range(30)]
    far = (99, 1, *[1e15] * 5, True, True)
    assert [r.eval_id for r in clf.knn_classifier(spark.createDataFrame([*train, far], SCHEMA)).collect()] == [99]
    assert clf.knn_classifier(spark.createDataFrame([far], SCHEMA)).collect() == []


def test_adaboost_splits_at_a_rare_value_and_keeps_large_labels(spark):
    # Label 1500 goes with a value that two rows in a thousand have; no quantile falls on it.
    rows = [(i, 1500 if i < 2 else 0, 0.0 if i < 2 else float(1 + i % 3), 1.0, 1.0, 1.0, 1.0, False, True) for i in range(1000)]
    rows += [(2000, 1500, 0.0, 1.0, 1.0, 1.0, 1.0, True, True), (2001, 0, 2.0, 1.0, 1.0, 1.0, 1.0, True, True)]
    got = {r.eval_id: r.prediction for r in clf.adaboost(spark.createDataFrame(rows, SCHEMA), rounds=3).collect()}
    assert got == {2000: 1500, 2001: 0}


def test_bootstrapped_trees_do_not_depend_on_partitions(spark):
    df, _ = make(spark, n=400, seed=21)
    dealt = [df.coalesce(1), df.repartition(7, "eval_id")]
    one, many = ({r.eval_id: r.prediction for r in clf.bagged_trees(part, trees=3).collect()} for part in dealt)
    assert one == many


def test_equal_cars_are_fitted_once_and_drawn_as_often_as_their_rows(spark):
    rows = [(i, i % 2, float(i % 2), 1.0, 1.0, 1.0, 1.0, False, True) for i in range(3000)]
    cars = clf.distinct_cars(spark.createDataFrame(rows, SCHEMA), "label")
    assert cars.rdd.getNumPartitions() == 1
    assert [(r.label, r.cars) for r in cars.orderBy("label").collect()] == [(0, 1500.0), (1, 1500.0)]
    draws = np.array([r[-50:] for r in clf.bootstrap_draws(cars, 50, seed=4).collect()])
    # Poisson(1500): the mean of 100 draws stays within 5 of its deviations of 3.9, single draws within 6 of 38.7.
    assert abs(draws.mean() - 1500) < 20 and abs(draws - 1500).max() < 233 and draws.std() > 20
