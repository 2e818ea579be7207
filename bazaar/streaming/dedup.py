"""Streaming deduplication of click events by event id.

The first delivery of each event id wins, by (enqueued_at, partition_id,
sequence_number), whatever order the micro-batches bring the copies in.

The stream keeps, per event id, the least delivery seen so far as a
streaming aggregate (``min`` over an ordered struct) in the state store, so a
micro-batch only looks up the ids it carries; nothing rescans the output and
no watermark ever drops a late event (the state grows with the number of
distinct ids, which a RocksDB state store keeps on local disk and in the
checkpoint). In update mode each micro-batch emits the current first delivery
of every id it touched; batches write into their own partition with dynamic
overwrite, which makes a replayed batch idempotent, and readers take the least
row per id with :func:`deduplicated`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaar.operators.ranking import pick_per_key
from bazaar.sources.messages import decode_click_messages
from bazaar.streaming.ingest import stream_batch_tag, write_batch

DEDUP_COLUMNS = ["event_id", "partition_id", "sequence_number", "enqueued_at", "session_id", "user_id", "url",
                 "event_type", "event_ts"]
DEDUP_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("sequence_number", T.LongType()), T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
])


def first_deliveries(decoded_clicks: DataFrame) -> DataFrame:
    """Per event id the first delivery (batch definition, also used per micro-batch)."""
    rows = decoded_clicks.filter(F.col("parse_ok") & F.col("event_id").isNotNull())
    return pick_per_key(rows, ["event_id"], [F.col("enqueued_at"), F.col("partition_id"), F.col("sequence_number")],
                        columns=DEDUP_COLUMNS[1:], largest=False).select(*DEDUP_COLUMNS)


ORDER_NAMES = ["enqueued_at", "partition_id", "sequence_number"]


def _order() -> list:
    return [F.col(n) for n in ORDER_NAMES]


def first_delivery_stream(decoded_clicks: DataFrame) -> DataFrame:
    """Streaming aggregate: per event id the least delivery so far, as flat columns."""
    rows = decoded_clicks.filter(F.col("parse_ok") & F.col("event_id").isNotNull())
    least = F.min(F.struct(*[F.col(c) for c in [*ORDER_NAMES, *DEDUP_COLUMNS[4:]]])).alias("_first")
    return rows.groupBy("event_id").agg(least).select(
        "event_id", *[F.col(f"_first.{c}").alias(c) for c in DEDUP_COLUMNS[1:]])


def deduplicated(landed: DataFrame) -> DataFrame:
    """The first delivery per event id among the landed rows."""
    return pick_per_key(landed, ["event_id"], _order(), columns=DEDUP_COLUMNS[1:], largest=False).select(
        *DEDUP_COLUMNS)


def start_click_dedup(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    firsts = first_delivery_stream(decode_click_messages(messages))

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, stream_batch_tag(df.sparkSession, checkpoint, batch_id))
    writer = firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- reference SQL (DuckDB) over the ``decoded_clicks`` view -----------------------

STREAM_DEDUP_CLICKS_SQL = """
SELECT event_id, partition_id, sequence_number, enqueued_at, session_id, user_id, url, event_type, event_ts
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at, partition_id, sequence_number) AS rn
      FROM decoded_clicks WHERE parse_ok AND event_id IS NOT NULL)
WHERE rn = 1
"""
