"""Landing of catalog snapshots in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.validation import passes_all
from bazaar.plans import bronze
from bazaar.sources import tables

# Columns and widths of the bronze tables that are fed by snapshots.
FEEDS = {"product": (bronze.PRODUCT_COLUMNS, bronze.PRODUCT_WIDTHS), "seller": (bronze.SELLER_COLUMNS, bronze.SELLER_WIDTHS)}


def drops_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/bronze/_drops/{table}"


def land_feed(spark: SparkSession, root: str, feed: DataFrame, table: str) -> int:
    """Append the snapshots of a feed that bronze doesn't hold yet, each row as it came.

    Rows too wide for bronze are left out. The pass that writes the others
    counts them; the count is returned and, unless it is 0, also appended to the
    table's drop report.
    """
    if not tables.exists(spark, tables.path_of(root, "bronze", table)):
        tables.write_new_table(tables.empty_table(spark, tables.schema_of("bronze", table)), root, "bronze", table)
    columns, widths = FEEDS[table]
    rows = bronze.new_snapshots(feed.select(*columns, F.col("fetched_at").alias("load_datetime")), tables.read_table(spark, root, "bronze", table))
    rule = bronze.width_rule(widths)
    seen = Observation()
    counted = rows.observe(seen, F.count(F.when(rule[1], 1)).alias(rule[0]), F.max("load_datetime").alias("until"))
    tables.append_table(counted.filter(passes_all([rule])).select(*columns, "load_datetime"), root, "bronze", table)
    dropped = seen.get.get(rule[0], 0)
    if dropped:
        report = spark.range(1).select(F.lit(rule[0]).alias("rule"), F.lit(dropped).cast("long").alias("dropped_rows"), F.lit(seen.get["until"]).alias("until"))
        report.write.mode("append").parquet(drops_path(root, table))
    return dropped
