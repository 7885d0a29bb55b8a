"""Shop constraint checks against SQL, and the audit split."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.operators import constraints as cons
from ledgerline.plans import shop_constraints as r
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

CASES = [
    (r.not_null_violations, r.NOT_NULL_VIOLATIONS_SQL),
    (r.primary_key_violations, r.PRIMARY_KEY_VIOLATIONS_SQL),
    (r.foreign_key_violations, r.FOREIGN_KEY_VIOLATIONS_SQL),
    (r.commerce_table_conform, r.COMMERCE_TABLE_CONFORM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_constraint_matches_sql(spark, scale, query, sql):
    got = query(spark, sf_dir(scale)).collect()
    want = duck(sf_dir(scale)).execute(sql).fetchall()
    same_rows(got, want)


def test_audit_splits_every_row_once(spark, scratch_dir):
    root = sf_dir("odd")
    report = r.commerce_constraint_audit(spark, root, out_dir=scratch_dir)
    rules = {row.rule for row in report.select("rule").distinct().collect()}
    assert rules <= {"not null", "duplicate key", "missing parent", "too long", "out of range"}
    tables = r.shop_tables(spark, root)
    for spec in cons.SHOP_SPECS:
        q = spark.read.parquet(f"{scratch_dir}/quarantine/{spec.name}").count()
        c = spark.read.parquet(f"{scratch_dir}/clean/{spec.name}").count()
        assert q + c == tables[spec.name].count()
        bad_ids = report.where(f"table_name = '{spec.name}'").count()
        assert (q > 0) == (bad_ids > 0)


def test_planted_violations(spark):
    # Made-up rows: a NULL name, a repeated id, a missing parent and an over-long sku.
    users = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id long, name string")
    products = spark.createDataFrame(
        [(10, "p", "SKU123456789", 5, 1, 1, 1, 1, 1), (11, "q", "S1", 6, 1, 1, 1, 1, 9)],
        "id long, name string, sku string, category_id long, inventory_id long, discount_id long, "
        "created_by long, modified_by long, x long",
    )
    cats = spark.createDataFrame([(5, "c", 1, 1)], "id long, name string, created_by long, modified_by long")
    discounts = spark.createDataFrame(
        [(1, "d", Decimal("12.50"), True, 1, 1)],
        "id long, name string, discount_percent decimal(5,2), active boolean, created_by long, modified_by long",
    )
    tables = {"shop_users": users, "products": products, "product_categories": cats, "discounts": discounts}
    rows = {(v.table_name, v.row_id, v.column_name, v.rule, v.value, v.occurrences)
            for v in cons.all_violations(tables).collect()}
    assert ("shop_users", "2", "name", "not null", None, 2) in rows
    assert ("shop_users", "2", "id", "duplicate key", "2", 2) in rows
    assert ("products", "11", "category_id", "missing parent", "6", 1) in rows
    assert ("products", "10", "sku", "too long", "SKU123456789", 1) in rows
    assert ("discounts", "1", "discount_percent", "out of range", "12.50", 1) in rows


@pytest.mark.parametrize("query,reads", [(r.foreign_key_violations, 3), (r.primary_key_violations, 2)])
def test_tables_are_read_a_few_times_at_most(spark, query, reads):
    plan = query(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(cons.SHOP_SPECS) <= plan.count("Relation [") <= reads * len(cons.SHOP_SPECS)


def test_bad_rows_are_found_with_one_join(spark):
    # Made-up products: 1 is fine, 2 lacks a parent, 3 is there twice, one has no id.
    rows = [(1, 5, 5, 5), (2, 6, 5, 5), (3, 5, 5, 5), (3, 5, 5, 5), (None, 5, 5, 5)]
    products = spark.createDataFrame(rows, "id long, category_id long, created_by long, modified_by long")
    parents = spark.createDataFrame([(5, "p")], "id long, name string")
    spec = next(s for s in cons.SHOP_SPECS if s.name == "products")
    report = cons.all_violations({"products": products, "product_categories": parents, "shop_users": parents}).collect()
    report = spark.createDataFrame(report, "table_name string, row_id string, column_name string, rule string, value string, occurrences long")
    flagged = cons.flag_bad_rows(products, spec, report)
    assert flagged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert sorted((r.id or 0, r._violates) for r in flagged.collect()) == [(0, True), (1, False), (2, True), (3, True), (3, True)]
