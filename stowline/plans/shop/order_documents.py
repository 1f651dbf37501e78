"""Orders stored as JSON: ``{"customer": ..., "items": {"product": ..., "qty": ...}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions import json_text
from stowline.functions.numbers import parse_int
from stowline.operators.columns import with_columns_evaluated_once


def to_documents(purchases: DataFrame) -> DataFrame:
    """Serialize ``(customer_name, item_name, quantity)`` rows to ``(id, info)`` JSON documents.

    The ids are unique but not consecutive, which lets the rows be written without a second pass.
    """
    items = F.expr(
        "struct(item_name AS product, try_cast(quantity AS int) AS qty) AS items"
    )
    info = json_text.document(F.col("customer_name").alias("customer"), items)
    return purchases.select(
        F.monotonically_increasing_id().alias("id"), info.alias("info")
    )


def filter_orders_above_quantity(documents: DataFrame, pieces: int) -> DataFrame:
    """Return the customer, product and quantity of orders whose quantity exceeds ``pieces``."""
    parsed = F.from_json(
        "info", "customer variant, items struct<product string, qty string>"
    )
    orders = with_columns_evaluated_once(documents, document=parsed).selectExpr(
        "string(document.customer) AS customer",
        "coalesce(to_json(document.customer), 'null') AS customer_json",
        "document.items.product",
        "document.items.qty AS quantity",
    )
    return orders.filter(parse_int(F.col("quantity")) > pieces)
