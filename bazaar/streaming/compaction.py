"""How many rows the bronze tables hold by day, the measure that merging their small files must not change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.streaming.ingest import LANDED, click_sinks, order_sinks, read_landed


def rows_by_load_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stream-fed bronze table under ``root`` by the UTC day they arrived."""
    sinks = order_sinks(root) | click_sinks(root)
    counts = (read_landed(spark, sinks[name], schema).groupBy(F.to_date("load_datetime").alias("load_date"))
              .agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "load_date", "row_count")
              for name, schema in LANDED.items())
    return reduce(DataFrame.unionByName, counts)
