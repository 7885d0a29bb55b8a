"""What orders contain: products bought together, and sales with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import top_k_per_group

#: Products of one order that meet those of another such part in one task.
PART_PRODUCTS = 500


def products_bought_together(order_lines: DataFrame, k: int = 3, part_products: int = PART_PRODUCTS) -> DataFrame:
    """For each product, the ``k`` others that share the most orders with it.

    An order counts once per pair. A large order is cut into parts of its products, and each
    pair of parts is joined by itself, so no order is one task's work. Each pair is counted
    once, for its smaller id, and turned around after counting.
    """
    bought = order_lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    parts = bought.groupBy("order_id").agg(F.ceil(F.count("*") / part_products).cast("int").alias("parts"), F.count("*").alias("n"))
    dealt = bought.join(parts.where("n > 1"), "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("order_id", F.col("own").alias("a"), every.alias("b"), F.col("product_id").alias("one"))
    right = dealt.select("order_id", every.alias("a"), F.col("own").alias("b"), F.col("product_id").alias("other"))
    pairs = left.join(right, ["order_id", "a", "b"]).where("one < other").groupBy("one", "other").agg(F.count("*").alias("orders"))
    ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id")) for a, b in (("one", "other"), ("other", "one"))]
    both = pairs.select("orders", F.inline(F.array(*ways)))
    ranked = top_k_per_group(both, ["product_id"], [F.desc("orders"), F.asc("other_product_id")], k)
    return ranked.select("product_id", "other_product_id", "orders", F.col("rank").cast("int").alias("rank"))


def category_month_sales(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, units and value per category and month, with subtotals, in one aggregation.

    ``level`` tells a subtotal from products without a category. Lines are first added up
    per order, so the four levels are computed from far fewer rows.
    """
    prices = products.select(F.col("id").alias("product_id"), "category_id", "cost_usd")
    month = F.trunc(F.col("created_at").cast("date"), "month")
    per_order = (
        order_lines.join(prices, "product_id")
        .groupBy("category_id", month.alias("month"), "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("cost_usd")).alias("value_usd"))
    )
    level = F.element_at(F.array(*map(F.lit, ("category and month", "category", "month", "all"))), (F.grouping_id() + 1).cast("int"))
    totals = per_order.cube("category_id", "month").agg(
        level.alias("level"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("value_usd").cast("decimal(38,2)").alias("value_usd"),
    )
    # The overall row exists only if there are sales at all.
    return totals.where("orders > 0").select("level", "category_id", "month", "orders", "units", "value_usd")
