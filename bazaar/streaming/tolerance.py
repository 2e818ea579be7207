"""Event-time tolerance policies of the order and click streams.

Both policies adjust a time and keep the row; neither ever drops an event.

* Late arrival: an event time lagging its arrival by more than 60 seconds is
  raised to arrival minus 60 seconds.
* Out of order: per broker partition, in sequence order, an event time more
  than 50 seconds behind the highest time seen so far is raised to that
  highest time minus 50 seconds.

The out-of-order rule is a running maximum per partition. Broker partitions
are few and large, so a plain window per partition would put a whole
partition in one task. :func:`adjust_out_of_order` computes it as a two-level
prefix scan instead: sequence numbers are cut into blocks, each block's
maximum is a map-side combined aggregate, the running maximum over block
maxima is a window over the small block table, and the running maximum inside
a block is a window over that block only. The stream (:func:`start_out_of_order`)
keeps the blocks' highest times beside its rows, and readers raise each row by
those of the blocks before its own, whatever order the rows arrived in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaar.streaming.ingest import read_landed, stream_batch_tag, write_batch

LATE_TOLERANCE_S = 60
DISORDER_TOLERANCE_S = 50
DEFAULT_BLOCK = 1 << 16


def _minus_seconds(c: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(c) - F.lit(seconds * 1_000_000))


def adjust_late(df: DataFrame, event_ts: str, arrival_ts: str, seconds: int = LATE_TOLERANCE_S) -> DataFrame:
    adjusted = F.greatest(F.col(event_ts), _minus_seconds(F.col(arrival_ts), seconds))
    return df.withColumn("adjusted_ts", adjusted).withColumn("is_late", F.col("adjusted_ts") != F.col(event_ts))


def adjust_out_of_order(df: DataFrame, partition: str = "partition_id", seq: str = "sequence_number",
                        ts: str = "event_ts", seconds: int = DISORDER_TOLERANCE_S, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Batch form: ``adjusted_ts`` = max(ts, running max of ts in (partition, seq) order - seconds)."""
    staged = df.withColumn("_blk", _block(seq, block))
    return _raised(staged, staged.groupBy(partition, "_blk").agg(F.max(ts).alias("_bmax")), partition, seq, ts, seconds)


def _block(seq: str, size: int) -> Column:
    return F.floor(F.col(seq) / F.lit(size)).cast("long")


def _raised(staged: DataFrame, block_max: DataFrame, partition: str, seq: str, ts: str, seconds: int) -> DataFrame:
    before = Window.partitionBy(partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.withColumn("_carry", F.max("_bmax").over(before)).select(partition, "_blk", "_carry")
    inside = Window.partitionBy(partition, "_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    running = staged.withColumn("_run", F.max(ts).over(inside)).join(carried, [partition, "_blk"])
    high = F.greatest(F.col("_run"), F.col("_carry"))
    return running.select(partition, seq, ts, F.greatest(F.col(ts), _minus_seconds(high, seconds)).alias("adjusted_ts"))


ROWS = T.StructType([T.StructField("partition_id", T.IntegerType()), T.StructField("sequence_number", T.LongType()),
                     T.StructField("event_ts", T.TimestampType())])
HIGHS = T.StructType([T.StructField("partition_id", T.IntegerType()), T.StructField("_blk", T.LongType()), T.StructField("_bmax", T.TimestampType())])


def land_times(df: DataFrame, tag: str, path: str) -> None:
    """Land a micro-batch's event times, once per message, and the highest time of each sequence block."""
    spark = df.sparkSession
    rows = df.select(*ROWS.fieldNames()).distinct().persist()
    try:
        first, last = rows.agg(F.min("sequence_number"), F.max("sequence_number")).first()
        landed = read_landed(spark, f"{path}/rows", ROWS, tag).filter(F.col("sequence_number").between(F.lit(first), F.lit(last)))
        key = ["partition_id", "sequence_number"]
        write_batch(rows.join(landed.select(*key), key, "left_anti"), f"{path}/rows", tag)
        highs = rows.groupBy("partition_id", _block("sequence_number", DEFAULT_BLOCK).alias("_blk")).agg(F.max("event_ts").alias("_bmax"))
        write_batch(highs, f"{path}/highs", tag)
    finally:
        rows.unpersist()


def start_out_of_order(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Streaming form: read the result, at any time, with :func:`read_adjusted`."""
    return (stream.writeStream.foreachBatch(lambda df, i: land_times(df, stream_batch_tag(df.sparkSession, checkpoint, i), path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_adjusted(spark: SparkSession, path: str, seconds: int = DISORDER_TOLERANCE_S) -> DataFrame:
    """What the stream landed, adjusted: equal to the batch form over the same messages.

    A message that arrives after later ones of its partition raises those too,
    so times are raised when they are read, from the stored block maxima.
    """
    staged = read_landed(spark, f"{path}/rows", ROWS).withColumn("_blk", _block("sequence_number", DEFAULT_BLOCK))
    highs = read_landed(spark, f"{path}/highs", HIGHS).groupBy("partition_id", "_blk").agg(F.max("_bmax").alias("_bmax"))
    return _raised(staged, highs, "partition_id", "sequence_number", "event_ts", seconds)


# ---- reference SQL (DuckDB) over the ``decoded_clicks`` view -----------------------

ADJUST_LATE_EVENTS_SQL = """
SELECT partition_id, sequence_number, event_id, event_ts, enqueued_at,
       greatest(event_ts, enqueued_at - INTERVAL 60 SECOND) AS adjusted_ts,
       greatest(event_ts, enqueued_at - INTERVAL 60 SECOND) <> event_ts AS is_late
FROM decoded_clicks WHERE parse_ok AND event_ts IS NOT NULL
"""

ADJUST_OUT_OF_ORDER_EVENTS_SQL = """
SELECT partition_id, sequence_number, event_ts,
       greatest(event_ts, max(event_ts) OVER (PARTITION BY partition_id ORDER BY sequence_number
                                              ROWS UNBOUNDED PRECEDING) - INTERVAL 50 SECOND) AS adjusted_ts
FROM (SELECT DISTINCT partition_id, sequence_number, event_ts FROM decoded_clicks WHERE parse_ok AND event_ts IS NOT NULL)
"""
