"""Sales reports. Each purchase row counts once, and rows with unmatched join keys are dropped.

Purchases are by far the largest table, so the reports pre-aggregate them by order or item before
joining wherever possible. This limits skew by reducing a hot order, item or customer to one row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import json_text
from stowline.functions.numbers import round_to_cents
from stowline.functions.text import build_message
from stowline.operators.joins import salted_join
from stowline.operators.numbering import number_rows
from stowline.operators.sketches import find_frequent_values
from stowline.sources.tables import read_table


class ShopTables:
    """Reader for the four shop tables in a data directory, with columns renamed for reporting."""

    def __init__(
        self, spark: SparkSession, folder: str, spread_purchases: bool = False
    ):
        self._read = partial(read_table, spark, folder)
        self._spread_purchases = spread_purchases

    @property
    def customers(self) -> DataFrame:
        customer = self._read("customer")
        return customer.selectExpr(
            "c_custkey AS customer_id", "c_name AS customer_name"
        )

    @property
    def name_parts(self) -> DataFrame:
        """Each customer's first and last name; the market segment is used as the last name."""
        return self._read("customer").selectExpr(
            "c_custkey AS id", "c_name AS first_name", "c_mktsegment AS last_name"
        )

    @property
    def orders(self) -> DataFrame:
        return self._read("orders").selectExpr(
            "o_orderkey AS order_id", "o_custkey AS customer_id"
        )

    @property
    def items(self) -> DataFrame:
        part = self._read("part").withColumn(
            "price", round_to_cents(F.col("p_retailprice"))
        )
        return part.selectExpr("p_partkey AS item_id", "p_name AS item_name", "price")

    @property
    def purchases(self) -> DataFrame:
        return self._read("lineitem", self._spread_purchases).selectExpr(
            "l_orderkey AS order_id",
            "l_linenumber AS line_number",
            "l_partkey AS item_id",
            "l_quantity AS quantity",
        )

    def hot_orders(self) -> list[int]:
        """Return the order ids that each account for over 2% of purchases (about 50 at most)."""
        hot_keys = find_frequent_values(
            self._read("lineitem"), "l_orderkey", share=0.02, error=0.005
        )
        return [row.l_orderkey for row in hot_keys.collect()]


def get_purchase_details(shop: ShopTables, how: str = "inner") -> DataFrame:
    """Join each purchase to its customer and item. ``how='left'`` keeps unmatched purchases."""
    customer_orders = shop.orders.join(shop.customers, "customer_id", how)
    line_items = shop.purchases.join(shop.items, "item_id", how)
    salt_source = F.struct("item_id", "line_number")
    return salted_join(
        line_items, customer_orders, "order_id", shop.hot_orders(), salt_source, how
    )


def compute_spend_per_customer(shop: ShopTables) -> DataFrame:
    """Compute the item count and exact total spend for each customer.

    Prices are summed as two 64-bit integers, millions and remaining cents. This is as exact as
    Spark's wide decimal sum and takes about a third less time.
    """
    prices = shop.items.selectExpr(
        "item_id",
        "price div 1000000 AS millions",
        "bigint(price % 1000000 * 100) AS cents",
    )
    price_sums = [F.sum(column).alias(column) for column in ("millions", "cents")]
    totals = (
        shop.purchases.join(prices, "item_id")
        .groupBy("order_id")
        .agg(F.count("*").alias("items"), *price_sums)
        .join(shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("items").alias("items_bought"), *price_sums)
    )
    return shop.customers.join(totals, "customer_id").selectExpr(
        "customer_id",
        "customer_name",
        "items_bought",
        "CAST(millions * 1000000.0 + cents * 0.01 AS decimal(28,2)) AS total",
    )


def count_purchases_per_customer(shop: ShopTables) -> DataFrame:
    """Count purchases per customer, including those with no match in the item table."""
    counts = (
        shop.purchases.groupBy("order_id")
        .count()
        .join(shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("count").alias("purchase_count"))
    )
    return shop.customers.join(counts, "customer_id")


def compute_sales_per_item(shop: ShopTables) -> DataFrame:
    """Compute units and revenue per item sold, ranked by descending revenue with nulls first."""
    units = shop.purchases.groupBy("item_id").agg(F.count("*").alias("units"))
    ranked = (
        shop.items.join(units, "item_id")
        .withColumn("revenue", F.expr("CAST(price * units AS decimal(28,2))"))
        .orderBy(F.desc_nulls_first("revenue"), "item_id")
    )
    return number_rows(ranked, "sort_pos").rows


def get_top_customer(shop: ShopTables) -> DataFrame:
    """Return one row for the customer with the most purchases, with a JSON response envelope."""
    top_customer = (
        count_purchases_per_customer(shop)
        .orderBy(F.desc("purchase_count"), "customer_id")
        .limit(1)
    )
    # A global aggregation returns one row even when there are no purchases.
    return top_customer.agg(
        F.max("customer_id").alias("customer_id"),
        F.coalesce(F.max("purchase_count"), F.lit(0)).alias("purchase_count"),
        F.lit("success").alias("status"),
        build_message(F.max("customer_name")).alias("result"),
    ).withColumn("reply", json_text.document("status", "result"))
