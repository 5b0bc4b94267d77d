"""Advertising payloads built from the product catalogue: text assets, feed item
attributes and price assets with nested offerings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import shaping
from lakeward.session import prepare
from lakeward.sources.tables import load

DEFAULT_FEED_ATTRIBUTES = ("product_name", "product_line", "final_url", "unit", "no_such_column")


def asset_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text asset per product: name, type TEXT, description, MIME type IMAGE_JPEG."""
    prepare(spark)
    products = load(spark, tables_dir, "products")
    return shaping.asset_records(products, name="product_name", text="description", keys=["product_id"])


def feed_item_attributes(spark: SparkSession, tables_dir: str,
                         feed_attributes: tuple[str, ...] = DEFAULT_FEED_ATTRIBUTES) -> DataFrame:
    """Products unpivoted into numbered feed attributes (absent columns skipped)."""
    prepare(spark)
    return shaping.feed_items(load(spark, tables_dir, "products"), list(feed_attributes), "product_id")


def price_offering_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price asset per product line with its offerings in integer micros."""
    prepare(spark)
    products = load(spark, tables_dir, "products")
    fields = {
        "header": F.col("product_name"),
        "description": F.col("description"),
        "final_url": F.col("final_url"),
        "final_mobile_url": F.col("final_mobile_url"),
        "currency_code": F.coalesce(F.col("currency_code"), F.lit("USD")),
        "unit": F.coalesce(F.col("unit"), F.lit("NONE")),
        "amount_micros": F.col("base_rate_micros").cast("bigint"),
    }
    return shaping.price_assets(products, "product_line", fields)


ASSET_PAYLOADS_SQL = """
SELECT product_id, product_name AS name, 'TEXT' AS type, description AS text,
       'IMAGE_JPEG' AS mime_type, NULL::BLOB AS data
FROM products
"""

FEED_ITEM_ATTRIBUTES_SQL = """
SELECT product_id, 1 AS attribute_id, 'product_name' AS attribute_name, product_name AS value FROM products
UNION ALL SELECT product_id, 2, 'product_line', product_line FROM products
UNION ALL SELECT product_id, 3, 'final_url', final_url FROM products
UNION ALL SELECT product_id, 4, 'unit', unit FROM products
"""

PRICE_OFFERING_ASSETS_SQL = """
SELECT product_line, 'SERVICES' AS type, 'en' AS language,
       list({'header': product_name, 'description': description, 'final_url': final_url,
             'final_mobile_url': final_mobile_url, 'currency_code': coalesce(currency_code, 'USD'),
             'unit': coalesce(unit, 'NONE'), 'amount_micros': base_rate_micros::BIGINT}
            ORDER BY product_name, final_url, description, final_mobile_url, coalesce(currency_code, 'USD'),
                     coalesce(unit, 'NONE'), base_rate_micros) AS offerings
FROM products GROUP BY product_line
"""
