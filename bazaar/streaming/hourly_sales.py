"""Live hourly revenue per seller from the order stream.

Two streams work in a row:

* :func:`start_order_hours` takes each order line once, by its first delivery
  (re-sent copies and later status messages add nothing), and lands what every
  micro-batch adds to each product and hour as one file. A file appears whole
  or not at all and is never written again, so the second stream counts it once.
* :func:`start_hourly_totals` adds those up in event-time windows of an hour.
  Every micro-batch writes the totals it changed, so a dashboard sees the
  newest hours as well; the watermark only clears state of hours that are over.

An event time is at most as late as the order stream's tolerance and never
ahead of the message's arrival. With the same delay for the watermark no line
can come too late, as long as messages are read in order of arrival.

Totals are kept by product. Readers join them to the current catalog
(:func:`sales_by_seller_hourly`), so revenue follows a product to its new owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaar.functions.text import ci_key
from bazaar.operators.ranking import pick_per_key
from bazaar.plans import bronze, cleaning
from bazaar.plans.gold import line_total
from bazaar.sources import tables
from bazaar.sources.messages import decode_order_messages
from bazaar.streaming.ingest import read_landed, stream_batch_tag, write_batch
from bazaar.streaming.tolerance import LATE_TOLERANCE_S, adjust_late

MONEY = T.DecimalType(38, 2)
SEEN = T.StructType([T.StructField("order_key", T.StringType()), T.StructField("line_no", T.IntegerType())])
ADDED = T.StructType([T.StructField("event_time", T.TimestampType()), T.StructField("product_key", T.StringType()),
                      T.StructField("revenue", MONEY), T.StructField("lines", T.LongType())])
TOTALS = T.StructType([T.StructField("hour_start", T.TimestampType()), *ADDED.fields[1:]])


def event_times(clean_lines: DataFrame) -> DataFrame:
    """Lines with ``event_time``: their order time, kept within the stream's tolerance of their arrival."""
    adjusted = adjust_late(clean_lines, "order_ts", "load_datetime")
    return adjusted.withColumn("event_time", F.least("adjusted_ts", "load_datetime")).drop("adjusted_ts", "is_late")


def add_order_hours(decoded: DataFrame, tag: str, path: str) -> None:
    """Land what one micro-batch of decoded order messages adds to each product and hour.

    The file is the last thing that a batch writes. A batch that is repeated
    after a failure finds it and does nothing, or does all of its work again.
    """
    spark = decoded.sparkSession
    if tables.exists(spark, f"{path}/added/{tag}.parquet"):
        return
    lines = cleaning.clean_order_lines(bronze.order_line_copies(decoded)).withColumn("order_key", ci_key("order_id"))
    order = [F.col("load_datetime"), F.col("partition_id"), F.col("sequence_number")]
    first = pick_per_key(lines, ["order_key", "line_no"], order, largest=False,
                         columns=["product_id", "quantity", "unit_price", "order_ts", "load_datetime"])
    seen = read_landed(spark, f"{path}/seen", SEEN, tag).select("order_key", "line_no")
    new = first.join(seen, ["order_key", "line_no"], "left_anti").persist()
    try:
        write_batch(new.select("order_key", "line_no"), f"{path}/seen", tag)
        hours = event_times(new).groupBy(F.date_trunc("hour", "event_time"), ci_key("product_id").alias("product_key")).agg(
            F.max("event_time").alias("event_time"), F.sum(line_total()).cast(MONEY).alias("revenue"), F.count("*").alias("lines"))
        tables.write_one_file(hours.select(*ADDED.fieldNames()), f"{path}/added/{tag}.parquet")
    finally:
        new.unpersist()


def start_order_hours(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    decoded = decode_order_messages(messages)
    return (decoded.writeStream.foreachBatch(lambda df, i: add_order_hours(df, stream_batch_tag(df.sparkSession, checkpoint, i), path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_hourly_totals(spark: SparkSession, path: str, checkpoint: str) -> StreamingQuery:
    """Add up the landed hours in event-time windows; every micro-batch writes the totals that it changed."""
    added = spark.readStream.schema(ADDED).parquet(f"{path}/added")
    hour = F.window("event_time", "1 hour")
    totals = (added.withWatermark("event_time", f"{LATE_TOLERANCE_S} seconds").groupBy(hour, "product_key")
              .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines"))
              .select(F.col("window.start").alias("hour_start"), "product_key", "revenue", "lines"))
    return (totals.writeStream.outputMode("update")
            .foreachBatch(lambda df, i: write_batch(df, f"{path}/totals", stream_batch_tag(df.sparkSession, checkpoint, i)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def sales_by_seller_hourly(spark: SparkSession, path: str, gold_product: DataFrame) -> DataFrame:
    """Revenue and lines per current seller and clock hour, as far as the streams have come."""
    newest = F.max_by(F.struct("revenue", "lines"), "ingest_batch").alias("total")
    totals = read_landed(spark, f"{path}/totals", TOTALS).groupBy("hour_start", "product_key").agg(newest)
    owner = gold_product.select(ci_key("product_id").alias("product_key"), "seller_id")
    return (totals.join(owner, "product_key").groupBy("seller_id", "hour_start")
            .agg(F.sum("total.revenue").cast(MONEY).alias("revenue"), F.sum("total.lines").alias("lines")))


# ---- reference SQL (DuckDB) over ``clean_order_lines`` and ``gold_product`` ---------

STREAM_SALES_BY_SELLER_HOURLY_SQL = """
SELECT p.seller_id, timezone('UTC', date_trunc('hour', timezone('UTC', l.event_time))) AS hour_start,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM (SELECT *, least(greatest(order_ts, load_datetime - INTERVAL 60 SECOND), load_datetime) AS event_time,
             row_number() OVER (PARTITION BY lower(rtrim(order_id)), line_no
                                ORDER BY load_datetime, partition_id, sequence_number) AS rn
      FROM clean_order_lines) l
JOIN gold_product p ON lower(rtrim(p.product_id)) = lower(rtrim(l.product_id))
WHERE l.rn = 1 GROUP BY ALL
"""
