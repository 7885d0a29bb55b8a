"""Car feature reports against SQL, and transforms against published figures."""

from __future__ import annotations

import pytest

from ledgerline.operators import features as fx
from ledgerline.plans import car_models as cm
from ledgerline.plans import car_reports as r
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

CASES = [
    (cm.majority_classifier, r.MAJORITY_CLASSIFIER_SQL),
    (cm.gaussian_nb_predict, r.GAUSSIAN_NB_PREDICT_SQL),
    (r.category_code_book, r.CATEGORY_CODE_BOOK_SQL),
    (r.class_recode, r.CLASS_RECODE_SQL),
    (r.hash_train_test_split, r.HASH_TRAIN_TEST_SPLIT_SQL),
    (r.car_model_features, r.CAR_MODEL_FEATURES_SQL),
    (r.fixed_power_transform, r.FIXED_POWER_TRANSFORM_SQL),
    (r.column_skewness, r.COLUMN_SKEWNESS_SQL),
    (r.quartile_bins, r.QUARTILE_BINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    got = query(spark, sf_dir(scale)).collect()
    want = duck(sf_dir(scale)).execute(sql).fetchall()
    same_rows(got, want, rel=1e-6, abs_=1e-9)


def class_rows(spark, counts):
    rows = []
    i = 0
    for code, count in enumerate(counts, start=1):
        for _ in range(count):
            i += 1
            rows.append((i, code))
    return spark.createDataFrame(rows, "eval_id long, class_code int")


def test_box_cox_matches_published_constants(spark):
    df = class_rows(spark, [69, 1210, 384, 65])
    out = fx.fit_power_transform(df, "class_code", "box_cox")
    got = {r.class_code: r.value for r in out.select("class_code", "value").distinct().collect()}
    lam = out.first()["lambda"]
    assert lam == pytest.approx(0.18253, abs=1e-4)
    for code, want in {1: -2.867888, 2: -0.366233, 3: 1.250762, 4: 2.472821}.items():
        assert got[code] == pytest.approx(want, abs=1e-4)


def test_yeo_johnson_lambda(spark):
    df = class_rows(spark, [69, 1210, 384, 65])
    lam = fx.fit_power_transform(df, "class_code", "yeo_johnson").first()["lambda"]
    assert lam == pytest.approx(-0.29537, abs=1e-4)


def test_skewness_of_transforms(spark):
    df = class_rows(spark, [69, 1210, 384, 65])
    t = fx.power_transforms(df["class_code"])
    wide = df.select(df["class_code"].alias("none"), *[t[k].alias(k) for k in ("log1p", "square", "cube")])
    got = {r.column_name: r.skewness for r in fx.column_skewness(wide, ["none", "log1p", "square", "cube"]).collect()}
    assert got["none"] == pytest.approx(0.9754, abs=1e-4)
    assert got["log1p"] == pytest.approx(0.2391, abs=1e-4)
    assert got["square"] == pytest.approx(1.7311, abs=1e-4)
    assert got["cube"] == pytest.approx(2.3577, abs=1e-4)


def test_skewness_null_for_short_or_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    rows = {r.column_name: r.skewness for r in fx.column_skewness(df, ["a", "b"]).collect()}
    assert rows == {"a": None, "b": None}


def test_approx_quartiles_within_rank_error(spark):
    feats = r.car_model_features(spark, sf_dir("sf0.01")).where("NOT is_test")
    approx = {row.feature: row for row in fx.approx_quartiles(feats).collect()}
    for f in fx.FEATURES:
        vals = sorted(v[0] for v in feats.select(f).where(f"{f} IS NOT NULL").collect())
        n = len(vals)
        row = approx[f]
        assert row.q1 <= row.q2 <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            below = sum(v < q for v in vals)
            at_or_below = sum(v <= q for v in vals)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_exact_quartiles_of_continuous_values(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    vals = rng.normal(size=501).round(3)
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals], "x double, y double")
    quartiles, _ = fx.quartile_bin_stats(df, ["x", "y"])
    got = {r.feature: (r.q1, r.q2, r.q3) for r in quartiles.collect()}
    for f, data in (("x", vals), ("y", vals * 2)):
        want = np.percentile(data, [25, 50, 75])
        assert got[f] == pytest.approx(tuple(want), abs=1e-9)


def test_quartiles_and_codes_on_the_range_partitioned_path(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(fx, "WINDOW_ROWS", 1)
    vals = np.arange(101, dtype=float) ** 1.5
    df = spark.createDataFrame([(float(v), str(int(v) % 7)) for v in vals], "x double, k string")
    quartiles, _ = fx.quartile_bin_stats(df, ["x"])
    [row] = quartiles.collect()
    assert (row.q1, row.q2, row.q3) == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))
    codes = {r.value: r.code for r in fx.category_code_book(df, ["k"]).collect()}
    assert codes == {str(i): i + 1 for i in range(7)}


@pytest.mark.parametrize("query", [r.car_model_features, r.column_skewness])
def test_cars_are_read_once_after_the_code_book(spark, query):
    plan = query(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [eval_id") == 1


def test_skew_report_matches_published_figures(spark, scratch_dir):
    counts = {"good": 69, "unacc": 1210, "acc": 384, "vgood": 65, "other": 3}
    names = [name for name, n in counts.items() for _ in range(n)]
    cars = spark.createDataFrame(
        [(i, "low", "low", "2", "2", "big", "low", name) for i, name in enumerate(names)],
        "eval_id long, buying string, maint string, doors string, persons string, lug_boot string, safety string, class string",
    )
    cars.write.parquet(f"{scratch_dir}/car_evaluations.parquet")
    got = {row.transform: row for row in r.skew_report(spark, scratch_dir).collect()}
    want = {"none": 0.9754, "log1p": 0.2391, "square": 1.7311, "cube": 2.3577, "box_cox": 0.0274, "yeo_johnson": -0.0269}
    assert {k: row.skewness for k, row in got.items()} == pytest.approx(want, abs=1e-4)
    assert sorted(got, key=lambda k: got[k].rank) == sorted(want, key=lambda k: abs(want[k]))


@pytest.mark.parametrize("kind", ["box_cox", "yeo_johnson"])
def test_power_transform_of_continuous_constant_and_missing_values(spark, kind):
    import numpy as np

    x = np.random.default_rng(4).lognormal(2, 0.5, 300)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    rows = fx.fit_power_transform(df, "x", kind).collect()
    base, lam = (x if kind == "box_cox" else x + 1), rows[0]["lambda"]

    def likelihood(power):
        return (power - 1) * np.log(base).sum() - len(x) / 2 * np.log(((base**power - 1) / power).var())

    assert likelihood(lam) >= max(likelihood(lam - 1e-3), likelihood(lam + 1e-3))
    y = (base**lam - 1) / lam
    got = {row.x: row.value for row in rows}
    assert got.pop(None) is None
    assert [got[float(v)] for v in x] == pytest.approx(list((y - y.mean()) / y.std()), abs=1e-9)
    for same in ([(3.3,)] * 7, [(None,)]):
        assert {row.value for row in fx.fit_power_transform(spark.createDataFrame(same, "x double"), "x", kind).collect()} == {None}
