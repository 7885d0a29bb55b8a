"""Car-evaluation feature reports over the stored ``car_evaluations`` table under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import features as fx
from ledgerline.sources.tables import read_table, written


def cars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_evaluations")


def category_code_book(spark: SparkSession, root: str) -> DataFrame:
    """Codes 1..k of each category column, in byte order of the values."""
    return fx.category_code_book(cars(spark, root))


def class_recode(spark: SparkSession, root: str) -> DataFrame:
    """Fixed class codes and their skew-reducing values."""
    return fx.class_recode(cars(spark, root)).select("eval_id", "class_code", "class_value")


def hash_train_test_split(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    """Seeded hash split flag per car."""
    return cars(spark, root).select(
        "eval_id", fx.is_test_row(F.col("eval_id"), seed, test_fraction).alias("is_test")
    )


def car_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Label, coded features, class value, split flag and completeness per car."""
    df = cars(spark, root)
    return fx.car_model_features(df, written(fx.category_code_book(df), "code-book"))


def column_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted sample skewness of every coded column."""
    df = cars(spark, root)
    code_book = written(fx.category_code_book(df), "code-book")
    coded = fx.class_recode(fx.encode_with_code_book(df, code_book, fx.CATEGORY_COLUMNS))
    renamed = coded.select(
        *[F.col(f"{c}_code").alias(c) for c in fx.CATEGORY_COLUMNS], "class_code", "class_value"
    )
    return fx.column_skewness(renamed, [*fx.CATEGORY_COLUMNS, "class_code", "class_value"])


def fixed_power_transform(spark: SparkSession, root: str) -> DataFrame:
    """log1p, square and cube of each class code."""
    coded = fx.class_recode(cars(spark, root))
    t = fx.power_transforms(F.col("class_code"))
    return coded.select("eval_id", "class_code", *[t[k].alias(k) for k in ("log1p", "square", "cube")])


def box_cox_transform(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood Box-Cox of the class codes, standardised."""
    coded = fx.class_recode(cars(spark, root)).select("eval_id", "class_code")
    return fx.fit_power_transform(coded, "class_code", "box_cox").select("eval_id", "lambda", "value")


def yeo_johnson_transform(spark: SparkSession, root: str, shift: float = 0.0) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson of the class codes (minus ``shift``), standardised."""
    coded = fx.class_recode(cars(spark, root)).select("eval_id", "class_code")
    return fx.fit_power_transform(coded, "class_code", "yeo_johnson", shift).select("eval_id", "lambda", "value")


def skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Skewness of the class codes before and after each transform, ranked by absolute value."""
    coded = fx.class_recode(cars(spark, root)).select("eval_id", "class_code")
    t = fx.power_transforms(F.col("class_code"))
    wide = coded.select("class_code", F.col("class_code").alias("none"), *[t[k].alias(k) for k in ("log1p", "square", "cube")])
    for kind in ("box_cox", "yeo_johnson"):
        wide = fx.fit_power_transform(wide, "class_code", kind).withColumnRenamed("value", kind).drop("lambda")
    names = ["none", "log1p", "square", "cube", "box_cox", "yeo_johnson"]
    skew = fx.column_skewness(wide, names).withColumnRenamed("column_name", "transform")
    ranked = skew.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.abs("skewness").asc_nulls_last(), F.col("transform"))).cast("int"),
    )
    return ranked.select("transform", "skewness", "rank")


def quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Per-bin statistics of each feature at its training quartiles."""
    feats = written(car_model_features(spark, root).where(~F.col("is_test")), "training-cars")
    _, bins = fx.quartile_bin_stats(feats)
    return bins.select(
        "feature", F.col("bin").cast("int").alias("bin"), "rows", "share", "mean", "stddev", "min", "max"
    )


def approx_quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles of each feature over training rows."""
    feats = car_model_features(spark, root).where(~F.col("is_test"))
    return fx.approx_quartiles(feats)


_CODE_BOOK_SQL = """
code_book AS (
  SELECT column_name, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY CAST(value AS BLOB)) AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM (
          UNPIVOT (SELECT buying, maint, doors, lug_boot, safety FROM car_evaluations)
          ON buying, maint, doors, lug_boot, safety INTO NAME column_name VALUE value)
        WHERE value IS NOT NULL)
)"""

_FEATURES_SQL = "WITH " + _CODE_BOOK_SQL + """,
features AS (
  SELECT c.eval_id,
         CAST(b.code - 1 AS INTEGER) AS label,
         CAST(m.code AS DOUBLE) AS maint, CAST(d.code AS DOUBLE) AS doors,
         CAST(l.code AS DOUBLE) AS lug_boot, CAST(s.code AS DOUBLE) AS safety,
         CASE c.class WHEN 'good' THEN -2.8678881 WHEN 'unacc' THEN -0.36623292
                      WHEN 'acc' THEN 1.25076241 WHEN 'vgood' THEN 2.47282076 END AS class_value,
         ('0x' || substr(md5('42:' || CAST(c.eval_id AS VARCHAR)), 1, 8))::BIGINT < 1073741824 AS is_test
  FROM car_evaluations c
  LEFT JOIN code_book b ON b.column_name = 'buying' AND b.value = c.buying
  LEFT JOIN code_book m ON m.column_name = 'maint' AND m.value = c.maint
  LEFT JOIN code_book d ON d.column_name = 'doors' AND d.value = c.doors
  LEFT JOIN code_book l ON l.column_name = 'lug_boot' AND l.value = c.lug_boot
  LEFT JOIN code_book s ON s.column_name = 'safety' AND s.value = c.safety
)"""

CATEGORY_CODE_BOOK_SQL = "WITH " + _CODE_BOOK_SQL + " SELECT column_name, value, code FROM code_book"

CLASS_RECODE_SQL = """
SELECT eval_id, code AS class_code,
       CASE code WHEN 1 THEN -2.8678881 WHEN 2 THEN -0.36623292 WHEN 3 THEN 1.25076241 WHEN 4 THEN 2.47282076 END
         AS class_value
FROM (SELECT eval_id, CASE class WHEN 'good' THEN 1 WHEN 'unacc' THEN 2 WHEN 'acc' THEN 3 WHEN 'vgood' THEN 4 END
        AS code FROM car_evaluations)
"""

HASH_TRAIN_TEST_SPLIT_SQL = """
SELECT eval_id, ('0x' || substr(md5('42:' || CAST(eval_id AS VARCHAR)), 1, 8))::BIGINT < 1073741824 AS is_test
FROM car_evaluations
"""

CAR_MODEL_FEATURES_SQL = _FEATURES_SQL + """
SELECT *, maint IS NOT NULL AND doors IS NOT NULL AND lug_boot IS NOT NULL AND safety IS NOT NULL
          AND class_value IS NOT NULL AS complete
FROM features
"""

FIXED_POWER_TRANSFORM_SQL = """
SELECT eval_id, code AS class_code, ln(1 + code) AS log1p, CAST(code * code AS DOUBLE) AS square,
       CAST(code * code * code AS DOUBLE) AS cube
FROM (SELECT eval_id, CAST(CASE class WHEN 'good' THEN 1 WHEN 'unacc' THEN 2 WHEN 'acc' THEN 3 WHEN 'vgood' THEN 4 END
        AS INTEGER) AS code FROM car_evaluations)
"""

COLUMN_SKEWNESS_SQL = "WITH " + _CODE_BOOK_SQL + """,
coded AS (
  SELECT CAST(b.code AS DOUBLE) AS buying, CAST(m.code AS DOUBLE) AS maint, CAST(d.code AS DOUBLE) AS doors,
         CAST(l.code AS DOUBLE) AS lug_boot, CAST(s.code AS DOUBLE) AS safety,
         CAST(CASE c.class WHEN 'good' THEN 1 WHEN 'unacc' THEN 2 WHEN 'acc' THEN 3 WHEN 'vgood' THEN 4 END AS DOUBLE)
           AS class_code,
         CASE c.class WHEN 'good' THEN -2.8678881 WHEN 'unacc' THEN -0.36623292
                      WHEN 'acc' THEN 1.25076241 WHEN 'vgood' THEN 2.47282076 END AS class_value
  FROM car_evaluations c
  LEFT JOIN code_book b ON b.column_name = 'buying' AND b.value = c.buying
  LEFT JOIN code_book m ON m.column_name = 'maint' AND m.value = c.maint
  LEFT JOIN code_book d ON d.column_name = 'doors' AND d.value = c.doors
  LEFT JOIN code_book l ON l.column_name = 'lug_boot' AND l.value = c.lug_boot
  LEFT JOIN code_book s ON s.column_name = 'safety' AND s.value = c.safety
)
SELECT column_name, COUNT(value) AS n,
       CASE WHEN COUNT(value) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skewness
FROM (UNPIVOT coded ON buying, maint, doors, lug_boot, safety, class_code, class_value
      INTO NAME column_name VALUE value)
GROUP BY column_name
"""

QUARTILE_BINS_SQL = _FEATURES_SQL + """,
long AS (
  SELECT feature, value FROM (UNPIVOT (SELECT maint, doors, lug_boot, safety, class_value FROM features
                                       WHERE NOT is_test)
                              ON maint, doors, lug_boot, safety, class_value INTO NAME feature VALUE value)
  WHERE value IS NOT NULL
), q AS (
  SELECT feature, COUNT(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature
)
SELECT long.feature,
       CAST((value > q1)::INT + (value > q2)::INT + (value > q3)::INT AS INTEGER) AS bin,
       COUNT(*) AS rows, COUNT(*) / MAX(n) AS share, AVG(value) AS mean, stddev_pop(value) AS stddev,
       MIN(value) AS min, MAX(value) AS max
FROM long JOIN q ON long.feature = q.feature
GROUP BY long.feature, bin
"""

_COMPLETE_SQL = _FEATURES_SQL + """,
complete AS (
  SELECT * FROM features
  WHERE maint IS NOT NULL AND doors IS NOT NULL AND lug_boot IS NOT NULL AND safety IS NOT NULL
        AND class_value IS NOT NULL
)"""

MAJORITY_CLASSIFIER_SQL = _COMPLETE_SQL + """
SELECT eval_id, label,
       (SELECT label FROM complete WHERE NOT is_test GROUP BY label ORDER BY COUNT(*) DESC, label LIMIT 1)
         AS prediction
FROM complete WHERE is_test
"""

GAUSSIAN_NB_PREDICT_SQL = _COMPLETE_SQL + """,
train AS (SELECT * FROM complete WHERE NOT is_test),
eps AS (
  SELECT 1e-9 * GREATEST(var_pop(maint), var_pop(doors), var_pop(lug_boot), var_pop(safety),
                         var_pop(class_value)) AS e FROM train
),
params AS (
  SELECT label, COUNT(*) / (SELECT COUNT(*) FROM train) AS prior,
         AVG(maint) AS m1, var_pop(maint) + (SELECT e FROM eps) AS v1,
         AVG(doors) AS m2, var_pop(doors) + (SELECT e FROM eps) AS v2,
         AVG(lug_boot) AS m3, var_pop(lug_boot) + (SELECT e FROM eps) AS v3,
         AVG(safety) AS m4, var_pop(safety) + (SELECT e FROM eps) AS v4,
         AVG(class_value) AS m5, var_pop(class_value) + (SELECT e FROM eps) AS v5
  FROM train GROUP BY label
),
scored AS (
  SELECT t.eval_id, t.label AS true_label, p.label,
         ln(p.prior)
         - 0.5 * ln(2 * pi() * p.v1) - (t.maint - p.m1) ^ 2 / (2 * p.v1)
         - 0.5 * ln(2 * pi() * p.v2) - (t.doors - p.m2) ^ 2 / (2 * p.v2)
         - 0.5 * ln(2 * pi() * p.v3) - (t.lug_boot - p.m3) ^ 2 / (2 * p.v3)
         - 0.5 * ln(2 * pi() * p.v4) - (t.safety - p.m4) ^ 2 / (2 * p.v4)
         - 0.5 * ln(2 * pi() * p.v5) - (t.class_value - p.m5) ^ 2 / (2 * p.v5) AS s
  FROM complete t CROSS JOIN params p WHERE t.is_test
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY eval_id ORDER BY s DESC, label) AS r,
         MAX(s) OVER (PARTITION BY eval_id) AS top
  FROM scored
)
SELECT eval_id, ANY_VALUE(true_label) AS label,
       CAST(MAX(CASE WHEN r = 1 THEN label END) AS INTEGER) AS prediction,
       1.0 / SUM(exp(s - top)) AS probability
FROM ranked GROUP BY eval_id
"""
