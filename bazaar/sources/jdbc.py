"""Gold tables to and from a relational database for reporting tools (JDBC).

Writes are batched and use a bounded number of concurrent connections; reads
are split into parallel range queries on a numeric column so that a large
table is not pulled through one connection. Credentials come from the caller
(``properties``), never from this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources import tables

GOLD_TABLES = ("customer", "product", "seller", "orders", "order_lines", "clickstream")


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite",
                max_connections: int = 8, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``, truncating instead of dropping on overwrite to keep grants and indexes."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    (out.write.mode(mode).option("truncate", "true").option("batchsize", batch_size)
        .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` and bounds, as ``partitions`` parallel queries."""
    if partition_column is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def export_gold(spark: SparkSession, root: str, url: str, properties: dict[str, str], schema: str = "gold") -> dict:
    """Copy every stored gold table to ``<schema>.<table>`` and read each back; returns row counts per table."""
    counts = {}
    for name in GOLD_TABLES:
        target = f"{schema}.{name}"
        write_table(tables.read_table(spark, root, "gold", name), url, target, properties)
        counts[name] = read_table(spark, url, target, properties).count()
    return counts
