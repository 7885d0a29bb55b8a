"""Classifiers for the car-evaluation table.

Models whose fit is a closed form over sums (naive Bayes, centroids,
discriminant analysis, ridge) are fitted with one grouped aggregation: Spark
reduces the rows to per-label sums, only those few numbers reach the driver,
and scoring is a column expression that stays inside whole-stage codegen.
Iterative models use MLlib estimators on an assembled vector column. They read their
input once per step, so they are fitted on distinct cars weighted by their number of rows.

Every function takes the feature table of ``features.car_model_features``
(complete rows only, ``is_test`` marking the held-out rows) and returns one row
per test row: ``eval_id, label, prediction`` and, where the model has one,
``probability`` of the predicted label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.features import FEATURES, hash_bucket
from ledgerline.sources.tables import ensure_checkpoint_dir


#: Distinct cars that one task handles in a step of an iterative fit.
CARS_PER_TASK = 50_000


# ---------------------------------------------------------------- helpers


def split_complete(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete training rows and complete test rows."""
    complete = features.where(F.col("complete"))
    return complete.where(~F.col("is_test")), complete.where(F.col("is_test"))


def training_labels(train: DataFrame) -> list[int]:
    """Labels present among training rows, ascending (a handful of values)."""
    return sorted(r[0] for r in train.select("label").distinct().collect())


def argmax(scores: dict[int, Column]) -> Column:
    """Label with the largest score; ties go to the smaller label."""
    labels = sorted(scores)
    best = scores[labels[0]]
    pred = F.lit(labels[0])
    for lab in labels[1:]:
        s = scores[lab]
        pred = F.when(s > best, F.lit(lab)).otherwise(pred)
        best = F.greatest(best, s)
    return pred.cast("int")


def softmax_top(scores: dict[int, Column]) -> Column:
    """Normalised posterior exp(s_top) / sum exp(s) of the best-scoring label."""
    top = F.greatest(*scores.values()) if len(scores) > 1 else next(iter(scores.values()))
    return F.lit(1.0) / sum((F.exp(s - top) for s in scores.values()), F.lit(0.0))


@dataclass
class Scaler:
    """Training means and population deviations; a constant feature maps to 0."""

    means: dict[str, float]
    stds: dict[str, float]

    def column(self, f: str) -> Column:
        s = self.stds[f]
        if not s:
            return F.lit(0.0)
        return (F.col(f) - F.lit(self.means[f])) / F.lit(s)

    def apply(self, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
        return df.select(*[c for c in df.columns if c not in features], *[self.column(f).alias(f) for f in features])


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    row = train.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    return Scaler({f: row[f"m_{f}"] for f in features}, {f: row[f"s_{f}"] or 0.0 for f in features})


def _result(test: DataFrame, prediction: Column, probability: Column | None = None) -> DataFrame:
    cols = [F.col("eval_id"), F.col("label"), prediction.alias("prediction")]
    if probability is not None:
        cols.append(probability.cast("double").alias("probability"))
    return test.select(*cols)


@dataclass
class Moments:
    """Per-label sums over training rows: counts, sums and cross-products of features."""

    labels: list[int]
    n: dict[int, float]
    sums: dict[int, np.ndarray]
    cross: dict[int, np.ndarray]
    features: tuple[str, ...] = field(default=FEATURES)

    @property
    def total(self) -> float:
        return float(sum(self.n.values()))

    def mean(self, lab: int) -> np.ndarray:
        return self.sums[lab] / self.n[lab]

    def all_sums(self) -> np.ndarray:
        return sum(self.sums.values())

    def all_cross(self) -> np.ndarray:
        return sum(self.cross.values())


def label_moments(train: DataFrame, features: Sequence[str] = FEATURES, by: str = "label") -> Moments:
    """One grouped aggregation: per label, n, sum of x and sum of x x'."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [
        F.sum(F.col(features[i]) * F.col(features[j])).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)
    ]
    rows = train.groupBy(by).agg(*aggs).collect()
    n, sums, cross = {}, {}, {}
    for r in rows:
        lab = r[by]
        n[lab] = float(r["n"])
        sums[lab] = np.array([r[f"s{i}"] for i in range(d)], dtype=float)
        c = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                c[i, j] = c[j, i] = r[f"c{i}_{j}"]
        cross[lab] = c
    return Moments(sorted(n), n, sums, cross, tuple(features))


def _dot(weights: np.ndarray, features: Sequence[str]) -> Column:
    return sum((F.lit(float(w)) * F.col(f) for w, f in zip(weights, features)), F.lit(0.0))


# ---------------------------------------------------------------- closed-form models


def gaussian_nb_params(train: DataFrame, features: Sequence[str] = FEATURES) -> dict:
    """Priors, means and smoothed population variances per label."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.var_pop(f).alias(f"v_{f}")]
    per_label = train.groupBy("label").agg(*aggs).collect()
    overall = train.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    eps = 1e-9 * max((overall[f] or 0.0) for f in features)
    total = sum(r["n"] for r in per_label)
    params = {}
    for r in per_label:
        params[r["label"]] = {
            "prior": r["n"] / total,
            "mean": [r[f"m_{f}"] for f in features],
            "var": [(r[f"v_{f}"] or 0.0) + eps for f in features],
        }
    return params


def gaussian_nb_scores(params: dict, features: Sequence[str] = FEATURES) -> dict[int, Column]:
    scores = {}
    for lab, p in params.items():
        s = F.lit(math.log(p["prior"]))
        for f, m, v in zip(features, p["mean"], p["var"]):
            s = s + F.lit(-0.5 * math.log(2 * math.pi * v)) - (F.col(f) - F.lit(m)) ** 2 / F.lit(2 * v)
        scores[lab] = s
    return scores


def gaussian_nb(features_df: DataFrame) -> DataFrame:
    """Gaussian naive Bayes with frequency priors and variance smoothing."""
    train, test = split_complete(features_df)
    scores = gaussian_nb_scores(gaussian_nb_params(train))
    return _result(test, argmax(scores), softmax_top(scores))


def majority_classifier(features_df: DataFrame) -> DataFrame:
    """Always the most frequent training label (ties to the smaller label)."""
    train, test = split_complete(features_df)
    top = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()
    return _result(test, F.lit(top["label"]).cast("int"))


def bernoulli_nb(features_df: DataFrame) -> DataFrame:
    """Naive Bayes on standardised features binarised at zero, Laplace-smoothed."""
    train, test = split_complete(features_df)
    scaler = fit_scaler(train)
    bits = [(scaler.column(f) > 0).cast("double").alias(f) for f in FEATURES]
    tb = train.select("label", *bits)
    rows = tb.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in FEATURES]).collect()
    total = sum(r["n"] for r in rows)
    scores = {}
    for r in rows:
        s = F.lit(math.log(r["n"] / total))
        for f in FEATURES:
            p = (r[f] + 1.0) / (r["n"] + 2.0)
            b = (scaler.column(f) > 0).cast("double")
            s = s + b * F.lit(math.log(p)) + (F.lit(1.0) - b) * F.lit(math.log(1.0 - p))
        scores[r["label"]] = s
    return _result(test, argmax(scores), softmax_top(scores))


def nearest_centroid(features_df: DataFrame) -> DataFrame:
    """Label whose standardised training centroid is closest (Euclidean)."""
    train, test = split_complete(features_df)
    scaler = fit_scaler(train)
    scaled_train = scaler.apply(train)
    rows = scaled_train.groupBy("label").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
    scaled_test = scaler.apply(test)
    scores = {
        r["label"]: -sum(((F.col(f) - F.lit(r[f])) ** 2 for f in FEATURES), F.lit(0.0)) for r in rows
    }
    return _result(scaled_test, argmax(scores))


def ridge_weights(m: Moments, alpha: float) -> dict[int, tuple[float, np.ndarray]]:
    """One-vs-rest ridge on +1/-1 targets with an unpenalised intercept, from sums."""
    n = m.total
    sx = m.all_sums()
    xtx = m.all_cross()
    mean = sx / n
    xc = xtx - n * np.outer(mean, mean)
    d = len(mean)
    out = {}
    for lab in m.labels:
        n_c = m.n[lab]
        xt = 2.0 * m.sums[lab] - sx
        t_mean = (2.0 * n_c - n) / n
        xct = xt - n * mean * t_mean
        w = np.linalg.solve(xc + alpha * np.eye(d), xct)
        out[lab] = (float(t_mean - w @ mean), w)
    return out


def _linear_scores(weights: dict[int, tuple[float, np.ndarray]], features: Sequence[str] = FEATURES) -> dict[int, Column]:
    return {lab: F.lit(b) + _dot(w, features) for lab, (b, w) in weights.items()}


def ridge_classifier(features_df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Penalised least squares per label on standardised features; the largest decision wins."""
    train, test = split_complete(features_df)
    scaler = fit_scaler(train)
    weights = ridge_weights(label_moments(scaler.apply(train)), alpha)
    return _result(scaler.apply(test), argmax(_linear_scores(weights)))


def ridge_classifier_cv(
    features_df: DataFrame, alphas: Sequence[float] = (0.1, 1.0, 10.0), folds: int = 5, seed: int = 42
) -> DataFrame:
    """Ridge classifier whose penalty is chosen by k-fold cross-validation on training rows.

    Per-fold sums come from one grouped aggregation; each fold's model is the
    total minus that fold. Held-out accuracy of every (fold, alpha) model is
    counted in one more pass. The chosen alpha (first best in ``alphas``) is then
    refitted on all training rows.
    """
    train, test = split_complete(features_df)
    scaler = fit_scaler(train)
    fold = F.pmod(hash_bucket(F.col("eval_id"), seed), F.lit(folds)).cast("int")
    scaled = scaler.apply(train).withColumn("fold", fold)
    labels = training_labels(train)
    per_fold = {}
    for k in range(folds):
        per_fold[k] = label_moments(scaled.where(F.col("fold") == k))
    full = label_moments(scaled)
    checks = []
    for a_idx, alpha in enumerate(alphas):
        correct = F.lit(0)
        for k in range(folds):
            held = per_fold[k]
            rest = Moments(
                full.labels,
                {lab: full.n[lab] - held.n.get(lab, 0.0) for lab in labels},
                {lab: full.sums[lab] - held.sums.get(lab, 0.0) for lab in labels},
                {lab: full.cross[lab] - held.cross.get(lab, 0.0) for lab in labels},
            )
            rest = Moments([lab for lab in labels if rest.n[lab] > 0], rest.n, rest.sums, rest.cross)
            pred = argmax(_linear_scores(ridge_weights(rest, alpha)))
            correct = F.when(F.col("fold") == k, (pred == F.col("label")).cast("int")).otherwise(correct)
        checks.append(F.sum(correct).alias(f"a{a_idx}"))
    acc = scaled.agg(*checks).first()
    best = max(range(len(alphas)), key=lambda i: (acc[f"a{i}"], -i))
    alpha = alphas[best]
    weights = ridge_weights(full, alpha)
    out = _result(scaler.apply(test), argmax(_linear_scores(weights)))
    return out.withColumn("alpha", F.lit(float(alpha)))


def linear_discriminant(features_df: DataFrame) -> DataFrame:
    """Gaussian classes with one pooled covariance (divided by n - k); pseudo-inverse if singular."""
    train, test = split_complete(features_df)
    m = label_moments(train)
    d = len(FEATURES)
    scatter = np.zeros((d, d))
    for lab in m.labels:
        mu = m.mean(lab)
        scatter += m.cross[lab] - m.n[lab] * np.outer(mu, mu)
    cov = scatter / max(m.total - len(m.labels), 1.0)
    inv = np.linalg.pinv(cov)
    scores = {}
    for lab in m.labels:
        mu = m.mean(lab)
        coef = inv @ mu
        const = -0.5 * mu @ inv @ mu + math.log(m.n[lab] / m.total)
        scores[lab] = F.lit(float(const)) + _dot(coef, FEATURES)
    return _result(test, argmax(scores))


def quadratic_discriminant(features_df: DataFrame, reg: float = 1e-6) -> DataFrame:
    """Gaussian classes with their own covariance (divided by n_c - 1).

    A label whose covariance is singular (a feature constant within the label)
    gets ``reg`` times the mean variance added to its diagonal; other labels are
    scored exactly.
    """
    train, test = split_complete(features_df)
    m = label_moments(train)
    d = len(FEATURES)
    scores = {}
    for lab in m.labels:
        mu = m.mean(lab)
        cov = (m.cross[lab] - m.n[lab] * np.outer(mu, mu)) / max(m.n[lab] - 1.0, 1.0)
        eig = np.linalg.eigvalsh(cov)
        if eig.min() <= 1e-10 * max(eig.max(), 1e-300):
            cov = cov + reg * max(np.trace(cov) / d, 1.0) * np.eye(d)
        inv = np.linalg.inv(cov)
        _, logdet = np.linalg.slogdet(cov)
        diff = [F.col(f) - F.lit(float(mu[i])) for i, f in enumerate(FEATURES)]
        quad = F.lit(0.0)
        for i in range(d):
            for j in range(d):
                if inv[i, j] != 0.0:
                    quad = quad + F.lit(float(inv[i, j])) * diff[i] * diff[j]
        scores[lab] = F.lit(math.log(m.n[lab] / m.total) - 0.5 * logdet) - 0.5 * quad
    return _result(test, argmax(scores))


# ---------------------------------------------------------------- MLlib models


def _vectors(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(features), outputCol="features_vec").transform(df)


def _assemble(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return _vectors(df, features).withColumn("label_d", F.col("label").cast("double"))


def distinct_cars(rows: DataFrame, *by: str) -> DataFrame:
    """Rows that agree in all features and in ``by`` as one row, with their number in ``cars``.

    A weight of ``cars`` gives a model the same loss or impurity as the rows themselves. Models
    run a job per step, so there are no more partitions than the number of distinct cars calls
    for. These are sorted, so that sums, and with them the fit, don't vary between runs.
    """
    keys = [*by, *FEATURES]
    cars = rows.groupBy(*keys).agg(F.count("*").cast("double").alias("cars")).persist()
    return cars.repartition(1 + cars.count() // CARS_PER_TASK, *keys).sortWithinPartitions(*keys)


def _predict_cars(test: DataFrame, predict: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Test rows with what ``predict`` adds (``prediction``, ``probability``) to each distinct feature vector."""
    scored = predict(_vectors(test.select(*FEATURES).distinct()))
    added = [c for c in ("prediction", "probability") if c in scored.columns]
    out = test.select("eval_id", "label", *FEATURES).join(scored.select(*FEATURES, *added), list(FEATURES))
    return _result(out, F.col("prediction").cast("int"), F.col("probability") if "probability" in added else None)


def _mllib_predict(model, test: DataFrame, with_probability: bool = False) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    def predict(cars: DataFrame) -> DataFrame:
        scored = model.transform(cars)
        if with_probability:
            return scored.withColumn("probability", F.array_max(vector_to_array("probability")))
        return scored.drop("probability")

    return _predict_cars(test, predict)


def _scaled_split(features_df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Distinct standardised training cars, standardised test rows and the number of training rows."""
    train, test = split_complete(features_df)
    scaler = fit_scaler(train)
    tr = _assemble(distinct_cars(scaler.apply(train), "label")).persist()
    return tr, scaler.apply(test), int(tr.agg(F.sum("cars")).first()[0] or 0)


def logistic_regression(features_df: DataFrame) -> DataFrame:
    """Multinomial logistic regression, L2 penalty one half of |w|^2 on the summed log loss.

    MLlib minimises the mean loss plus regParam/2 |w|^2, so regParam is 1/n.
    """
    from pyspark.ml.classification import LogisticRegression

    tr, te, n = _scaled_split(features_df)
    lr = LogisticRegression(
        featuresCol="features_vec", labelCol="label_d", weightCol="cars", family="multinomial", regParam=1.0 / n,
        elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10,
    )
    out = _mllib_predict(lr.fit(tr), te, with_probability=True)
    return out


def _svc_ovr(n: int, **weight: str):
    from pyspark.ml.classification import LinearSVC, OneVsRest

    svc = LinearSVC(featuresCol="features_vec", labelCol="label_d", regParam=1.0 / n, maxIter=100,
                    standardization=False, tol=1e-6)
    return OneVsRest(classifier=svc, featuresCol="features_vec", labelCol="label_d", parallelism=4, **weight)


def linear_svc(features_df: DataFrame) -> DataFrame:
    """One-vs-rest hinge-loss linear margins with an L2 penalty (C = 1)."""
    tr, te, n = _scaled_split(features_df)
    return _mllib_predict(_svc_ovr(n, weightCol="cars").fit(tr), te)


def decision_tree(features_df: DataFrame, max_depth: int = 20) -> DataFrame:
    """One Gini tree grown until pure or ``max_depth``."""
    from pyspark.ml.classification import DecisionTreeClassifier

    train, test = split_complete(features_df)
    dt = DecisionTreeClassifier(featuresCol="features_vec", labelCol="label_d", weightCol="cars", impurity="gini",
                                maxDepth=max_depth, maxBins=64, seed=42)
    return _mllib_predict(dt.fit(_assemble(distinct_cars(train, "label"))), test)


def bootstrap_draws(cars: DataFrame, samples: int, seed: int) -> DataFrame:
    """``cars`` with columns ``draws_<i>``: how often bootstrap sample i draws rows of each distinct car.

    A bootstrap draws each row a Poisson(1) number of times, so a car's n rows are drawn
    Poisson(n) times in all. The draws depend on the seed and the car only, not on partitions.
    """
    names = [f"draws_{i}" for i in range(samples)]

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            draws = np.empty((len(part), samples))
            for row, key, n in zip(draws, part["_key"].tolist(), part["cars"], strict=True):
                row[:] = np.random.default_rng([seed, key % 2**64]).poisson(n, samples)
            yield pd.concat([part.drop(columns="_key"), pd.DataFrame(draws, columns=names)], axis=1)

    kept = ", ".join(f"{name} {kind}" for name, kind in cars.dtypes)
    keyed = cars.withColumn("_key", F.xxhash64("label", *FEATURES))
    return keyed.mapInPandas(draw, ", ".join([kept, *(f"{name} double" for name in names)]))


def _bootstrapped_trees(features_df: DataFrame, trees: int, subset: str, seed: int, threads: int = 8) -> DataFrame:
    """Gini trees, each grown on its own bootstrap sample; the label with the largest mean leaf share wins."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    train, test = split_complete(features_df)
    labels = training_labels(train)
    samples = _assemble(bootstrap_draws(distinct_cars(train, "label"), trees, seed)).persist()
    samples.count()
    tree = RandomForestClassifier(featuresCol="features_vec", labelCol="label_d", numTrees=1, bootstrap=False,
                                  featureSubsetStrategy=subset, maxDepth=20, maxBins=64)
    tree.setPredictionCol("").setRawPredictionCol("")

    def grow(i: int) -> Callable:
        own = {tree.weightCol: f"draws_{i}", tree.seed: seed + i, tree.probabilityCol: f"shares_{i}"}
        return inheritable_thread_target(features_df.sparkSession)(lambda: tree.fit(samples, own))

    with ThreadPool(min(threads, trees)) as pool:
        models = pool.map(lambda fit: fit(), [grow(i) for i in range(trees)], chunksize=1)
    samples.unpersist()

    def votes_for(lab: int) -> Column:
        return F.aggregate("shares", F.lit(0.0), lambda total, share: total + share[lab]).alias(f"votes_{lab}")

    def vote(cars: DataFrame) -> DataFrame:
        for model in models:
            cars = model.transform(cars)
        shares = F.array(*[vector_to_array(f"shares_{i}") for i in range(trees)])
        votes = cars.select(*FEATURES, shares.alias("shares")).select(*FEATURES, *[votes_for(lab) for lab in labels])
        return votes.withColumn("prediction", argmax({lab: F.col(f"votes_{lab}") for lab in labels}))

    return _predict_cars(test, vote)


def random_forest(features_df: DataFrame, trees: int = 100, seed: int = 42) -> DataFrame:
    """Bootstrapped Gini trees considering sqrt(features) at each split."""
    return _bootstrapped_trees(features_df, trees, "sqrt", seed)


def bagged_trees(features_df: DataFrame, trees: int = 10, seed: int = 42) -> DataFrame:
    """Bootstrapped Gini trees using every feature at each split, combined by vote."""
    return _bootstrapped_trees(features_df, trees, "all", seed)


def boosted_trees(features_df: DataFrame, rounds: int = 20, seed: int = 42) -> DataFrame:
    """Gradient-boosted regression trees, one model per label against the rest."""
    from pyspark.ml.classification import GBTClassifier, OneVsRest

    train, test = split_complete(features_df)
    gbt = GBTClassifier(featuresCol="features_vec", labelCol="label_d", maxIter=rounds, maxDepth=3, seed=seed)
    ovr = OneVsRest(classifier=gbt, featuresCol="features_vec", labelCol="label_d", weightCol="cars", parallelism=4)
    tr = _assemble(distinct_cars(train, "label")).persist()
    return _mllib_predict(ovr.fit(tr), test)


def _split_candidates(train: DataFrame, features: Sequence[str], max_bins: int) -> dict[str, list[float]]:
    """Thresholds per feature: every value if there are at most ``max_bins``, else quantiles from a sketch."""
    from pyspark.sql import Window

    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    in_order = Window.partitionBy("feature").orderBy("value")
    few = (
        train.select(pairs.alias("pair")).select("pair.*").distinct()
        .withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= max_bins + 1)
    )
    cuts: dict[str, list[float]] = {f: [] for f in features}
    for r in few.orderBy("feature", "n").collect():
        cuts[r["feature"]].append(r["value"])
    many = [f for f in features if len(cuts[f]) > max_bins]
    if many:
        probs = [i / max_bins for i in range(1, max_bins)]
        row = train.agg(*[F.percentile_approx(f, probs, 10 * max_bins).alias(f) for f in many]).first()
        cuts |= {f: sorted(set(row[f])) for f in many}
    return cuts


def _bin_columns(features: Sequence[str], cuts: dict[str, list[float]]) -> list[Column]:
    """Per feature, the number of thresholds below the value (its bin)."""
    return [
        sum(((F.col(f) > F.lit(t)).cast("int") for t in cuts[f]), F.lit(0)).alias(f"_b{i}")
        for i, f in enumerate(features)
    ]


def _weighted_bins(data: DataFrame, features: Sequence[str], stumps: list):
    """Weighted label totals per (feature, bin) of distinct cars carrying ``_b<i>`` bin columns.

    Every task turns its cars into weights with NumPy (their number of rows times exp of the
    summed weights of the stumps that misclassify them) and returns a features x bins x labels
    histogram; the histograms are added up by a small aggregation.
    """
    d = len(features)
    rules = [(st[0], st[1], st[2], st[3], a) for st, a in stumps]

    def histograms(batches):
        for pdf in batches:
            y = pdf["label"].to_numpy()
            log_w = np.zeros(len(pdf))
            for index, threshold, left, right, a in rules:
                if index is None:
                    pred = np.full(len(pdf), left)
                else:
                    pred = np.where(pdf[features[index]].to_numpy() <= threshold, left, right)
                log_w += a * (pred != y)
            w = pdf["cars"].to_numpy() * np.exp(log_w)
            out = []
            for i in range(d):
                sums = pd.Series(w).groupby([pdf[f"_b{i}"].to_numpy(), y]).sum()
                out += [(i, int(b), int(lab), float(v)) for (b, lab), v in sums.items()]
            yield pd.DataFrame(out, columns=["f", "b", "label", "w"])

    # Task histograms are added up in Spark, so the driver receives one row per
    # (feature, bin, label) whatever the number of tasks.
    rows = (
        data.mapInPandas(histograms, "f int, b int, label int, w double")
        .groupBy("f", "b", "label")
        .agg(F.sum("w").alias("w"))
        .collect()
    )
    table: dict[tuple[int, int], dict[int, float]] = {}
    for r in rows:
        table.setdefault((r["f"], r["b"]), {})[r["label"]] = r["w"]
    return table


def _best_stump(table, features: Sequence[str], cuts: dict[str, list[float]], labels: list[int]):
    """The depth-one Gini split with the largest impurity decrease: (feature, threshold, left, right, error)."""

    def gini(counts):
        tot = sum(counts.values())
        return 0.0 if tot <= 0 else 1.0 - sum((c / tot) ** 2 for c in counts.values())

    def majority(counts):
        return max(labels, key=lambda lab: (counts.get(lab, 0.0), -lab))

    total: dict[int, float] = {}
    for (fi, _), cnt in table.items():
        if fi == 0:
            for lab, w in cnt.items():
                total[lab] = total.get(lab, 0.0) + w
    n = sum(total.values())
    best = None
    for fi, f in enumerate(features):
        left: dict[int, float] = {}
        for b in range(len(cuts[f])):
            for lab, w in table.get((fi, b), {}).items():
                left[lab] = left.get(lab, 0.0) + w
            right = {lab: total.get(lab, 0.0) - left.get(lab, 0.0) for lab in total}
            nl, nr = sum(left.values()), sum(right.values())
            if nl <= 0 or nr <= 0:
                continue
            impurity = (nl * gini(left) + nr * gini(right)) / n
            if best is None or impurity < best[0] - 1e-12:
                lp, rp = majority(left), majority(right)
                err = (nl - left.get(lp, 0.0) + nr - right.get(rp, 0.0)) / n
                best = (impurity, fi, cuts[f][b], lp, rp, err)
    if best is None:
        lab = majority(total)
        return None, 0.0, lab, lab, (n - total.get(lab, 0.0)) / n if n else 0.0
    return best[1:]


def _stump_prediction(stump, features: Sequence[str] = FEATURES) -> Column:
    index, threshold, left, right, _ = stump
    if index is None:
        return F.lit(left)
    return F.when(F.col(features[index]) <= F.lit(threshold), F.lit(left)).otherwise(F.lit(right))


def adaboost(features_df: DataFrame, rounds: int = 50, max_bins: int = 64) -> DataFrame:
    """Multiclass AdaBoost (SAMME) over weighted one-split Gini trees.

    Each round is one pass over the persisted distinct training cars: weighted label
    totals per (feature, bin between thresholds), at most features x bins x labels numbers,
    from which the best Gini split and its weighted error follow. Row weights are
    recomputed in each task from the stumps so far, so no lineage builds up.
    """
    train, test = split_complete(features_df)
    labels = training_labels(train)
    k = len(labels)
    cuts = _split_candidates(train, FEATURES, max_bins)
    base = distinct_cars(train, "label").select("*", *_bin_columns(FEATURES, cuts)).persist()
    stumps: list[tuple[tuple, float]] = []
    for _ in range(rounds):
        st = _best_stump(_weighted_bins(base, FEATURES, stumps), FEATURES, cuts, labels)
        err = st[4]
        if err <= 0:
            stumps.append((st, 1.0))
            break
        if err >= 1.0 - 1.0 / k:
            if not stumps:
                stumps.append((st, 1.0))
            break
        stumps.append((st, math.log((1.0 - err) / err) + math.log(k - 1.0)))
    base.unpersist()
    scores = {
        lab: sum(
            (F.when(_stump_prediction(st) == F.lit(lab), F.lit(a)).otherwise(F.lit(0.0)) for st, a in stumps),
            F.lit(0.0),
        )
        for lab in labels
    }
    return _result(test, argmax(scores))


def platt_sigmoids(margins: DataFrame, labels: list[int]) -> dict[int, tuple[float, float]]:
    """Per label, (a, b) of Platt's sigmoid 1 / (1 + exp(-(a m + b))) on that label's margin.

    ``margins`` has ``label`` and an array ``m`` of margins by label. Targets are
    Platt's smoothed ones ((N+ + 1) / (N+ + 2) for the label's rows, 1 / (N- + 2)
    for the others), given as row weights on a positive and a negative copy.
    All labels are fitted by one MLlib logistic regression: each (row, label)
    pair carries its margin and a 1 in that label's own slots only, so the loss
    splits into one independent sigmoid per label.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    counts = {r["label"]: r["count"] for r in margins.groupBy("label").count().collect()}
    n = sum(counts.values())
    k = len(labels)
    pairs = margins.select("label", F.posexplode("m").alias("c", "margin")).where(F.col("c").isin(labels))
    slot = {lab: i for i, lab in enumerate(labels)}
    vec = F.array(
        *[F.when(F.col("c") == lab, F.col("margin")).otherwise(F.lit(0.0)) for lab in labels],
        *[F.when(F.col("c") == lab, F.lit(1.0)).otherwise(F.lit(0.0)) for lab in labels],
    )
    hi = F.lit(0.0)
    lo = F.lit(0.0)
    for lab in labels:
        pos = counts.get(lab, 0)
        hi = F.when(F.col("c") == lab, F.lit((pos + 1.0) / (pos + 2.0))).otherwise(hi)
        lo = F.when(F.col("c") == lab, F.lit(1.0 / (n - pos + 2.0))).otherwise(lo)
    target = F.when(F.col("label") == F.col("c"), hi).otherwise(lo)
    rows = pairs.select(array_to_vector(vec).alias("features_vec"), target.alias("t"))
    weighted = rows.select("features_vec", F.lit(1.0).alias("y"), F.col("t").alias("w")).unionByName(
        rows.select("features_vec", F.lit(0.0).alias("y"), (F.lit(1.0) - F.col("t")).alias("w"))
    )
    model = LogisticRegression(featuresCol="features_vec", labelCol="y", weightCol="w", fitIntercept=False,
                               regParam=0.0, standardization=False, family="binomial", maxIter=200).fit(weighted)
    coef = model.coefficients.toArray()
    return {lab: (float(coef[slot[lab]]), float(coef[k + slot[lab]])) for lab in labels}


def calibrated_classifier(features_df: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Linear SVC margins turned into probabilities by per-label sigmoids fitted on held-out folds.

    For each fold, a one-vs-rest SVC is fitted on the other folds; on the held-out
    fold a sigmoid per label maps that label's margin to a probability (Platt
    scaling, fitted by Newton steps over aggregated sums). Test rows average the
    normalised probabilities of the fold models.
    """
    from pyspark.ml.functions import vector_to_array

    train, test = split_complete(features_df)
    labels = training_labels(train)
    scaler = fit_scaler(train)
    fold = F.pmod(hash_bucket(F.col("eval_id"), seed + 1), F.lit(folds)).cast("int")
    tr = _assemble(scaler.apply(train)).withColumn("fold", fold).persist()
    te = _assemble(scaler.apply(test))
    per_fold_probs = []
    for k in range(folds):
        fit_rows = tr.where(F.col("fold") != k)
        ovr = _svc_ovr(fit_rows.count()).fit(fit_rows)
        held = (
            ovr.transform(tr.where(F.col("fold") == k))
            .select("label", vector_to_array("rawPrediction").alias("m"))
            .persist()
        )
        sig = platt_sigmoids(held, labels)
        held.unpersist()
        scored_test = ovr.transform(te).withColumn("m", vector_to_array("rawPrediction"))
        probs = {
            lab: F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("m")[lab] + F.lit(b))))
            for lab, (a, b) in sig.items()
        }
        norm = sum(probs.values(), F.lit(0.0))
        cols = [F.col("eval_id")] + [
            F.coalesce(probs[lab] / norm, F.lit(1.0 / len(labels))).alias(f"p{lab}_{k}") for lab in labels
        ]
        per_fold_probs.append(scored_test.select(*cols))
    joined = per_fold_probs[0]
    for extra in per_fold_probs[1:]:
        joined = joined.join(extra, "eval_id")
    avg = {lab: sum((F.col(f"p{lab}_{k}") for k in range(folds)), F.lit(0.0)) / folds for lab in labels}
    result = test.select("eval_id", "label").join(joined, "eval_id")
    return _result(result, argmax(avg), F.greatest(*avg.values()) if len(avg) > 1 else next(iter(avg.values())))


def classification_scores(predictions: DataFrame, model: str) -> DataFrame:
    """``(model, n, accuracy, balanced_accuracy, weighted_f1)`` from a confusion matrix.

    Spark reduces the predictions to at most k x k counts; the metrics are then
    a few arithmetic steps on those counts.
    """
    spark = predictions.sparkSession
    cells = predictions.groupBy("label", "prediction").count().collect()
    n = sum(c["count"] for c in cells)
    support, predicted, correct = {}, {}, {}
    for c in cells:
        support[c["label"]] = support.get(c["label"], 0) + c["count"]
        predicted[c["prediction"]] = predicted.get(c["prediction"], 0) + c["count"]
        if c["label"] == c["prediction"]:
            correct[c["label"]] = c["count"]
    if n == 0:
        row = (model, 0, None, None, None)
    else:
        recalls, wf1 = [], 0.0
        for lab, sup in support.items():
            tp = correct.get(lab, 0)
            rec = tp / sup
            prec = tp / predicted[lab] if predicted.get(lab) else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec > 0 else 0.0
            recalls.append(rec)
            wf1 += sup / n * f1
        row = (model, n, sum(correct.values()) / n, sum(recalls) / len(recalls), wf1)
    return spark.createDataFrame(
        [row], "model string, n bigint, accuracy double, balanced_accuracy double, weighted_f1 double"
    )


def knn_classifier(features_df: DataFrame, k: int = 5, radius: float = 0.5) -> DataFrame:
    """Vote of the ``k`` nearest training rows (standardised Euclidean distance), exact.

    Pairs are never formed between all test and training rows. Training rows are
    reduced to distinct vectors with per-label counts, test rows to distinct
    vectors; both are placed on a grid of cell size ``radius``. Each test vector
    is joined (an equi-join on cell ids) with the training vectors of its own
    and the adjacent cells, which contain every training row within ``radius``.
    A test vector with at least ``k`` training rows within ``radius`` is done: its
    k nearest are among them. The others retry with the radius doubled until none is
    left, however far away a row lies. Without training rows nothing is predicted. Among
    equally distant rows the smaller label is taken first, which is one valid
    choice of neighbours; the vote's ties go to the smaller label.
    """
    from itertools import product

    from pyspark.sql import Window

    train, test = split_complete(features_df)
    scaler = fit_scaler(train)
    feats = list(FEATURES)
    ensure_checkpoint_dir(features_df.sparkSession)
    train_vecs = scaler.apply(train).groupBy(*feats, "label").agg(F.count(F.lit(1)).alias("cnt")).persist()
    total = train_vecs.agg(F.sum("cnt")).first()[0] or 0
    need = min(k, total)
    if need == 0:
        return test.limit(0).select("eval_id", "label", F.lit(0).alias("prediction"))
    queries = scaler.apply(test).select(*feats).distinct().withColumn(
        "qid", F.xxhash64(*[F.col(f) for f in feats])
    ).persist()
    offsets = F.explode(F.array(*[
        F.struct(*[F.lit(o).alias(f"o{i}") for i, o in enumerate(off)]) for off in product((-1, 0, 1), repeat=len(feats))
    ]))
    votes_parts = []
    done_ids = None
    r = radius
    while True:
        pending = queries if done_ids is None else queries.join(done_ids, "qid", "left_anti")
        cells_t = train_vecs.select(
            *[F.col(f).alias(f"t_{f}") for f in feats], "label", "cnt",
            *[F.floor(F.col(f) / r).alias(f"c{i}") for i, f in enumerate(feats)],
        )
        probe = pending.select("qid", *feats, offsets.alias("o")).select(
            "qid", *feats, *[(F.floor(F.col(f) / r) + F.col(f"o.o{i}")).alias(f"c{i}") for i, f in enumerate(feats)]
        )
        dist = F.sqrt(sum(((F.col(f) - F.col(f"t_{f}")) ** 2 for f in feats), F.lit(0.0)))
        cand = probe.join(cells_t, [f"c{i}" for i in range(len(feats))]).select("qid", "label", "cnt", dist.alias("d"))
        cand = cand.where(F.col("d") <= F.lit(r)).checkpoint(eager=True)
        done = cand.groupBy("qid").agg(F.sum("cnt").alias("n")).where(F.col("n") >= need).select("qid")
        w = Window.partitionBy("qid").orderBy("d", "label").rowsBetween(Window.unboundedPreceding, -1)
        picked = (
            cand.join(done, "qid", "left_semi")
            .withColumn("before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
            .withColumn("take", F.greatest(F.lit(0), F.least(F.col("cnt"), F.lit(need) - F.col("before"))))
            .groupBy("qid", "label").agg(F.sum("take").alias("votes"))
        )
        votes_parts.append(picked.checkpoint(eager=True))
        done_ids = (done if done_ids is None else done_ids.unionByName(done)).checkpoint(eager=True)
        if queries.join(done_ids, "qid", "left_anti").isEmpty():
            break
        r *= 2.0
    votes = votes_parts[0]
    for p in votes_parts[1:]:
        votes = votes.unionByName(p)
    best = Window.partitionBy("qid").orderBy(F.col("votes").desc(), F.col("label"))
    winners = votes.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
        "qid", F.col("label").alias("prediction")
    )
    scaled_test = scaler.apply(test).withColumn("qid", F.xxhash64(*[F.col(f) for f in feats]))
    return scaled_test.join(winners, "qid").select("eval_id", "label", F.col("prediction").cast("int"))
