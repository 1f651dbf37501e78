"""Shop reports and jobs, each run against the tables in one data directory."""

from __future__ import annotations

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators.changes import Delete, Update, apply_and_publish
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import number_rows
from stowline.plans.shop import customers, order_documents, reports
from stowline.plans.shop.reports import ShopTables
from stowline.sources.catalog import temporary_view
from stowline.sources.store import TableStore

logger = logging.getLogger(__name__)


def spend_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the item count and total spend for each customer."""
    return reports.compute_spend_per_customer(ShopTables(spark, sf_dir))


def purchases_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchase count for each customer."""
    return reports.count_purchases_per_customer(ShopTables(spark, sf_dir))


def sales_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all items sold, ranked by revenue."""
    return reports.compute_sales_per_item(ShopTables(spark, sf_dir))


def top_customer_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer with the most purchases, in a JSON envelope."""
    return reports.get_top_customer(ShopTables(spark, sf_dir))


def purchase_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases joined to their customer and item."""
    return reports.get_purchase_details(ShopTables(spark, sf_dir)).select(
        "order_id",
        "line_number",
        "customer_id",
        "customer_name",
        "item_id",
        "item_name",
        "price",
    )


def revenue_per_customer_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a temporary view of spend per customer, query it in id order, then drop it."""
    customer_spend = reports.compute_spend_per_customer(
        ShopTables(spark, sf_dir)
    ).selectExpr("customer_id", "customer_name", "total AS money_spent")
    with temporary_view("revenue_per_customer", customer_spend) as view:
        return number_rows(
            view.orderBy(F.asc_nulls_last("customer_id")), "sort_pos"
        ).rows


def item_update_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the price of item 3, delete item 4 and return the resulting item table."""
    store = TableStore.temporary(spark)
    statements = [
        Update(F.col("item_id") == 3, {"price": Decimal("3.50")}),
        Delete(F.col("item_id") == 4),
    ]
    updated_count, deleted_count = apply_and_publish(
        ShopTables(spark, sf_dir).items, statements, store, "items"
    )
    logger.info("Updated %d and deleted %d items", updated_count, deleted_count)
    return store.read("items")


def json_orders_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every purchase as a JSON document and return those with a quantity above one."""
    purchases = reports.get_purchase_details(
        ShopTables(spark, sf_dir, spread_purchases=True), how="left"
    )
    store = TableStore.temporary(
        spark, {"json_orders": order_documents.to_documents(purchases)}
    )
    return order_documents.filter_orders_above_quantity(
        store.read("json_orders"), pieces=1
    )


def customer_name_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every order with its customer's name and segment, from ``customer_full_name``.

    The function is called once per customer and joined back, to avoid skew from hot customer ids.
    """
    shop = ShopTables(spark, sf_dir)
    customers.register_full_name(shop.name_parts)
    orders = shop.orders
    full_names = (
        orders.select("customer_id")
        .distinct()
        .withColumn("full_name", F.expr("customer_full_name(customer_id)"))
    )
    return lookup_join(orders, full_names, "customer_id").select(
        "order_id", "customer_id", "full_name"
    )
