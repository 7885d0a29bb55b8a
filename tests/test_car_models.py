"""What-if scores and the leaderboard against plain calculations; models on cases with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import classifiers as clf
from ledgerline.operators.features import CLASS_CODES, CLASS_VALUES
from ledgerline.plans import car_models as cm
from ledgerline.plans.car_reports import car_model_features
from ledgerline.sources.tables import read_table
from tests.conftest import sf_dir
from tests.test_classifiers import SCHEMA


def test_what_if_score_matches_numpy(spark):
    root = sf_dir("sf0.01")
    cars = read_table(spark, root, "car_evaluations").toPandas()
    codes = {c: sorted(cars[c].dropna().unique(), key=str.encode) for c in ("buying", "maint", "doors", "lug_boot", "safety")}
    car = cm.WHAT_IF_CAR
    x = [codes[c].index(car[c]) + 1.0 for c in ("maint", "doors", "lug_boot", "safety")] + [CLASS_VALUES[CLASS_CODES[car["class"]]]]

    train = car_model_features(spark, root).where("complete AND NOT is_test").toPandas()
    features = train[["maint", "doors", "lug_boot", "safety", "class_value"]].to_numpy()
    smoothing = 1e-9 * features.var(axis=0).max()
    scores = {}
    for label, rows in train.groupby("label"):
        f = features[rows.index]
        var = f.var(axis=0) + smoothing
        scores[label] = np.log(len(f) / len(train)) - 0.5 * (np.log(2 * np.pi * var) + (x - f.mean(axis=0)) ** 2 / var).sum()
    best = max(scores, key=scores.get)
    probability = 1 / sum(np.exp(s - scores[best]) for s in scores.values())

    [got] = cm.score_scenarios(spark, root).collect()
    assert (got.scenario_id, got.predicted_buying) == (1, codes["buying"][best])
    assert (got.probability, got.remainder) == pytest.approx((probability, 1 - probability), rel=1e-6)


def test_a_car_with_an_unknown_value_has_no_score(spark):
    feats, code_book = cm.car_features(spark, sf_dir("sf0.001"))
    cars = [cm.WHAT_IF_CAR, cm.WHAT_IF_CAR | {"safety": "unheard of"}]
    got = {r.scenario_id: r for r in cm.score_scenarios_with(spark, feats, code_book, cars).collect()}
    assert got[1].predicted_buying is not None
    assert (got[2].predicted_buying, got[2].probability, got[2].remainder) == (None, None, None)


def test_leaderboard_ranks_by_balanced_accuracy(spark):
    def always(label):
        return lambda feats: clf.split_complete(feats)[1].withColumn("prediction", label)

    models = {"never_right": always(F.lit(-1)), "one_label": always(F.lit(0)), "all_right": always(F.col("label"))}
    root = sf_dir("sf0.01")
    got = {r.model: r for r in cm.classifier_leaderboard(spark, root, models).collect()}
    labels = [r.label for r in car_model_features(spark, root).where("complete AND is_test").collect()]
    share, k = labels.count(0) / len(labels), len(set(labels))
    want = {
        "all_right": (1, 1.0, 1.0, 1.0),
        "one_label": (2, share, 1 / k, share * 2 * share / (1 + share)),
        "never_right": (3, 0.0, 0.0, 0.0),
    }
    for name, figures in want.items():
        row = got[name]
        assert (row.rank, row.accuracy, row.balanced_accuracy, row.weighted_f1) == pytest.approx(figures)
        assert row.seconds >= 0


def _labelled(spark, rule, n=600):
    values = np.random.default_rng(8).integers(1, 5, size=(n, 5)).astype(float)
    rows = [(i, rule(*v), *map(float, v), i % 4 == 0, True) for i, v in enumerate(values)]
    return spark.createDataFrame([r for r in rows if r[1] is not None], SCHEMA)


@pytest.mark.parametrize("model", [clf.decision_tree, clf.random_forest, clf.bagged_trees, clf.boosted_trees])
def test_trees_learn_nested_rules(spark, model):
    cars = _labelled(spark, lambda maint, doors, *_: 0 if maint <= 2 else 1 if doors <= 2 else 2)
    assert all(r.prediction == r.label for r in model(cars).collect())
