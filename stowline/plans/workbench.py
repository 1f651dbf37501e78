"""Expose a data directory as temporary views for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stowline.plans.accounts.users import register_add_integers
from stowline.plans.shop.customers import register_full_name
from stowline.plans.shop.reports import ShopTables
from stowline.plans.storage.name_check import register_name_holders
from stowline.sources.files import HadoopPath
from stowline.sources.tables import SCHEMAS, SHOP_SCHEMAS, read_tables, get_table_path


def register_folder_views(spark: SparkSession, folder: str) -> None:
    """Register the tables in ``folder`` as temporary views, along with their SQL functions.

    If all shop tables exist, also register ``customers``, ``items`` and ``purchases``.
    """
    present = [
        name
        for name in SCHEMAS
        if HadoopPath(spark, get_table_path(folder, name)).exists()
    ]
    views = read_tables(spark, folder, present)
    register_add_integers(spark)
    if "storage_inventory" in views:
        register_name_holders(views["storage_inventory"])
    if SHOP_SCHEMAS.keys() <= views.keys():
        shop = ShopTables(spark, folder)
        register_full_name(shop.name_parts)
        purchases_df = shop.purchases.join(shop.orders, "order_id", "left")
        views |= {
            "customers": shop.customers,
            "items": shop.items,
            "purchases": purchases_df,
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
