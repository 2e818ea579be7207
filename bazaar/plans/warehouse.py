"""The marketplace warehouse assembled from its raw inputs.

:class:`Marketplace` wires the layer functions together lazily: each property
is a DataFrame plan over the raw tables in one folder, built on first use.
Nothing is computed until an action runs, so a report that needs the product
dimension and the orders fact is one Catalyst plan from the Parquet scans up,
with filters and column pruning pushed to the scans and repeated sub-plans
shared through exchange reuse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar import schemas
from bazaar.plans import bronze, cleaning, dimensions, facts, gold
from bazaar.session import configure, table_path
from bazaar.sources.messages import decode_click_messages, decode_order_messages


class Marketplace:
    """Lazy plans for every warehouse table, over the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(self.data_dir, name))

    # ---- decoded messages ---------------------------------------------------
    @cached_property
    def decoded_orders(self) -> DataFrame:
        return decode_order_messages(self.raw("order_messages"), with_customer_flag=True)

    @cached_property
    def decoded_clicks(self) -> DataFrame:
        return decode_click_messages(self.raw("click_messages"))

    # ---- bronze ---------------------------------------------------------------
    @cached_property
    def bronze_order_lines(self) -> DataFrame:
        return bronze.order_lines(self.decoded_orders)

    @cached_property
    def order_customers(self) -> DataFrame:
        return bronze.order_customers(self.decoded_orders)

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.bronze_customers(self.decoded_orders)

    @cached_property
    def bronze_clicks(self) -> DataFrame:
        return bronze.clicks(self.decoded_clicks)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.bronze_products(self.raw("product_feed"))

    @cached_property
    def bronze_sellers(self) -> DataFrame:
        return bronze.bronze_sellers(self.raw("seller_feed"))

    # ---- silver ---------------------------------------------------------------
    @cached_property
    def clean_order_lines(self) -> DataFrame:
        return cleaning.clean_order_lines(self.bronze_order_lines)

    @cached_property
    def clean_clicks(self) -> DataFrame:
        return cleaning.clean_clicks(self.bronze_clicks)

    @cached_property
    def clean_order_line_copies(self) -> DataFrame:
        """Valid lines with replayed copies kept: the silver loads pick one row per key anyway."""
        return cleaning.clean_order_lines(bronze.order_line_copies(self.decoded_orders))

    @cached_property
    def clean_click_copies(self) -> DataFrame:
        return cleaning.clean_clicks(bronze.click_copies(self.decoded_clicks))

    @cached_property
    def product_history(self) -> DataFrame:
        return dimensions.product_history(self.bronze_products)

    @cached_property
    def seller_history(self) -> DataFrame:
        return dimensions.seller_history(self.bronze_sellers)

    @cached_property
    def product_versions(self) -> DataFrame:
        """Product history without surrogate keys (for joins and gold)."""
        return dimensions.product_history(self.bronze_products, with_tech_id=False)

    @cached_property
    def seller_versions(self) -> DataFrame:
        return dimensions.seller_history(self.bronze_sellers, with_tech_id=False)

    @cached_property
    def customer_history(self) -> DataFrame:
        return dimensions.customer_history(bronze.order_customers(self.decoded_orders, keep_copies=True))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return facts.silver_orders(self.clean_order_line_copies)

    @cached_property
    def silver_order_lines(self) -> DataFrame:
        return facts.silver_order_lines(self.clean_order_line_copies)

    @cached_property
    def silver_clicks(self) -> DataFrame:
        return facts.silver_clicks(self.clean_click_copies)

    # ---- gold -----------------------------------------------------------------
    @cached_property
    def gold_product(self) -> DataFrame:
        return gold.gold_product(self.product_versions)

    @cached_property
    def gold_seller(self) -> DataFrame:
        return gold.gold_seller(self.seller_versions)

    @cached_property
    def gold_customer(self) -> DataFrame:
        return gold.gold_customer(self.customer_history)

    @cached_property
    def gold_orders(self) -> DataFrame:
        return gold.gold_orders(self.silver_orders, self.gold_product)

    @cached_property
    def gold_order_lines(self) -> DataFrame:
        return gold.gold_order_lines(self.silver_order_lines, self.gold_product)

    @cached_property
    def gold_clickstream(self) -> DataFrame:
        return gold.gold_clickstream(self.silver_clicks)
