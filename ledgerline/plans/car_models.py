"""Car classifier jobs over the stored ``car_evaluations`` table under ``root``.

Each model function returns its test-row predictions. ``classifier_leaderboard``
fits them all on one split and ranks them; ``car_model_train_explain`` is the
whole train-score-explain job and writes its side outputs to a folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import classifiers as clf
from ledgerline.operators import features as fx
from ledgerline.operators.explain import explain_rows
from ledgerline.sources.tables import fresh_dir, read_table

# The what-if car to score: raw feature values as they appear in the table.
WHAT_IF_CAR = {"maint": "high", "doors": "4", "lug_boot": "big", "safety": "high", "class": "good"}


def car_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(features, code_book)``; the feature table is persisted because every model reads it often."""
    cars = read_table(spark, root, "car_evaluations")
    code_book = fx.category_code_book(cars).persist()
    feats = fx.car_model_features(cars, code_book).persist()
    return feats, code_book


def _model(fn: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        feats, _ = car_features(spark, root)
        return fn(feats)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


gaussian_nb_predict = _model(clf.gaussian_nb)
majority_classifier = _model(clf.majority_classifier)
bernoulli_nb = _model(clf.bernoulli_nb)
nearest_centroid = _model(clf.nearest_centroid)
ridge_classifier = _model(clf.ridge_classifier)
ridge_classifier_cv = _model(clf.ridge_classifier_cv)
linear_discriminant = _model(clf.linear_discriminant)
quadratic_discriminant = _model(clf.quadratic_discriminant)
logistic_regression = _model(clf.logistic_regression)
linear_svc = _model(clf.linear_svc)
decision_tree = _model(clf.decision_tree)
random_forest = _model(clf.random_forest)
bagged_trees = _model(clf.bagged_trees)
boosted_trees = _model(clf.boosted_trees)
adaboost = _model(clf.adaboost)
calibrated_classifier = _model(clf.calibrated_classifier)
knn_classifier = _model(clf.knn_classifier)

LEADERBOARD_MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gaussian_nb": clf.gaussian_nb,
    "majority_classifier": clf.majority_classifier,
    "bernoulli_nb": clf.bernoulli_nb,
    "logistic_regression": clf.logistic_regression,
    "linear_svc": clf.linear_svc,
    "decision_tree": clf.decision_tree,
    "random_forest": clf.random_forest,
    "bagged_trees": clf.bagged_trees,
    "boosted_trees": clf.boosted_trees,
    "nearest_centroid": clf.nearest_centroid,
    "linear_discriminant": clf.linear_discriminant,
    "quadratic_discriminant": clf.quadratic_discriminant,
    "ridge_classifier": clf.ridge_classifier,
    "ridge_classifier_cv": clf.ridge_classifier_cv,
    "calibrated_classifier": clf.calibrated_classifier,
    "adaboost": clf.adaboost,
    "knn_classifier": clf.knn_classifier,
}


def classification_scores(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, balanced accuracy and weighted F1 of Gaussian naive Bayes."""
    feats, _ = car_features(spark, root)
    return clf.classification_scores(clf.gaussian_nb(feats), "gaussian_nb")


def classifier_leaderboard(spark: SparkSession, root: str, models: dict | None = None) -> DataFrame:
    """Fit every model on one split, score its test predictions and rank by balanced accuracy.

    ``seconds`` is the wall time of the fit plus materialising the predictions.
    """
    feats, _ = car_features(spark, root)
    parts = []
    for name, fn in (models or LEADERBOARD_MODELS).items():
        start = time.perf_counter()
        preds = fn(feats).select("eval_id", "label", "prediction").persist()
        preds.count()
        seconds = time.perf_counter() - start
        scores = clf.classification_scores(preds, name).withColumn("seconds", F.lit(seconds))
        parts.append(scores.persist())
        scores.count()
        preds.unpersist()
    board = parts[0]
    for p in parts[1:]:
        board = board.unionByName(p)
    rank = F.row_number().over(Window.orderBy(F.col("balanced_accuracy").desc_nulls_last(), F.col("model")))
    return board.withColumn("rank", rank.cast("int")).select(
        "model", "accuracy", "balanced_accuracy", "weighted_f1", "seconds", "rank"
    )


def _scenario_frame(spark: SparkSession, code_book: DataFrame, scenarios: list[dict]) -> DataFrame:
    raw = spark.createDataFrame(
        [(i + 1, s["maint"], s["doors"], s["lug_boot"], s["safety"], s["class"]) for i, s in enumerate(scenarios)],
        "scenario_id int, maint string, doors string, lug_boot string, safety string, class string",
    )
    coded = fx.class_recode(fx.encode_with_code_book(raw, code_book, ("maint", "doors", "lug_boot", "safety")))
    return coded.select(
        "scenario_id",
        *[F.col(f"{c}_code").cast("double").alias(c) for c in ("maint", "doors", "lug_boot", "safety")],
        "class_value",
    )


def score_scenarios_with(spark, feats, code_book, scenarios=None) -> DataFrame:
    """Top buying class, its probability and the remainder for each what-if car."""
    train, _ = clf.split_complete(feats)
    scores = clf.gaussian_nb_scores(clf.gaussian_nb_params(train))
    rows = _scenario_frame(spark, code_book, scenarios or [WHAT_IF_CAR])
    complete = F.lit(True)
    for f in fx.FEATURES:
        complete = complete & F.col(f).isNotNull()
    names = code_book.where(F.col("column_name") == "buying").select(
        (F.col("code") - 1).alias("prediction"), F.col("value").alias("predicted_buying")
    )
    scored = rows.select(
        "scenario_id",
        F.when(complete, clf.argmax(scores)).alias("prediction"),
        F.when(complete, clf.softmax_top(scores)).alias("probability"),
    )
    return scored.join(F.broadcast(names), "prediction", "left").select(
        "scenario_id", "predicted_buying", "probability", (F.lit(1.0) - F.col("probability")).alias("remainder")
    )


def score_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """The fitted Gaussian naive Bayes model's answer for the what-if car."""
    feats, code_book = car_features(spark, root)
    return score_scenarios_with(spark, feats, code_book)


def _bin_tables(feats: DataFrame):
    train, _ = clf.split_complete(feats)
    quartiles, bins = fx.quartile_bin_stats(train)
    q = {r["feature"]: (r["q1"], r["q2"], r["q3"]) for r in quartiles.collect()}
    b: dict[str, list[dict]] = {}
    for r in bins.collect():
        b.setdefault(r["feature"], []).append(r.asDict())
    return q, b


def explain_with(feats: DataFrame, rows: DataFrame, samples: int = 5000, seed: int = 42) -> DataFrame:
    train, _ = clf.split_complete(feats)
    params = clf.gaussian_nb_params(train)
    q, b = _bin_tables(feats)
    return explain_rows(rows, fx.FEATURES, q, b, lambda: clf.gaussian_nb_scores(params), samples, seed)


def explain_predictions(spark: SparkSession, root: str, samples: int = 5000) -> DataFrame:
    """Feature weights explaining the Gaussian naive Bayes top class of every complete test car."""
    feats, _ = car_features(spark, root)
    _, test = clf.split_complete(feats)
    rows = test.select(F.col("eval_id").alias("row_id"), *fx.FEATURES)
    return explain_with(feats, rows, samples)


def train_and_explain(spark: SparkSession, root: str, out_dir: str, samples: int = 5000) -> DataFrame:
    """Encode, split, fit Gaussian naive Bayes, score test rows and the what-if car, explain it.

    Writes ``code_book``, ``model`` (priors, means, variances), ``predictions``
    and ``explanation`` as Parquet under ``out_dir`` and returns the one-row summary.
    """
    feats, code_book = car_features(spark, root)
    train, test = clf.split_complete(feats)
    params = clf.gaussian_nb_params(train)
    code_book.write.mode("overwrite").parquet(f"{out_dir}/code_book")
    model_rows = [
        (lab, fx.FEATURES[i], p["prior"], p["mean"][i], p["var"][i])
        for lab, p in sorted(params.items()) for i in range(len(fx.FEATURES))
    ]
    spark.createDataFrame(
        model_rows, "label int, feature string, prior double, mean double, variance double"
    ).write.mode("overwrite").parquet(f"{out_dir}/model")
    preds = clf.gaussian_nb(feats)
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    scenario = score_scenarios_with(spark, feats, code_book)
    what_if = _scenario_frame(spark, code_book, [WHAT_IF_CAR]).select(
        F.col("scenario_id").cast("long").alias("row_id"), *fx.FEATURES
    )
    explain_with(feats, what_if, samples).write.mode("overwrite").parquet(f"{out_dir}/explanation")
    counts = feats.where(F.col("complete")).agg(
        F.sum((~F.col("is_test")).cast("long")).alias("train_rows"),
        F.sum(F.col("is_test").cast("long")).alias("test_rows"),
    ).first()
    accuracy = preds.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    top = scenario.first()
    return spark.createDataFrame(
        [(counts["train_rows"] or 0, counts["test_rows"] or 0, accuracy, top["predicted_buying"], top["probability"])],
        "train_rows bigint, test_rows bigint, accuracy double, scenario_buying string, scenario_probability double",
    )


def car_model_train_explain(spark: SparkSession, root: str) -> DataFrame:
    """The whole car model job, writing side outputs to a fresh folder in the shared checkpoint area."""
    return train_and_explain(spark, root, fresh_dir(spark, "car-model"))
