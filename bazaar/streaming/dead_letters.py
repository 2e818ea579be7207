"""Messages that no job can use, set aside for repair before the broker deletes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaar import schemas
from bazaar.functions.text import is_present
from bazaar.sources.messages import broker_envelope, decode_click_messages, decode_order_messages
from bazaar.streaming.ingest import BATCH_COL, read_landed, stream_batch_tag, write_batch

# Each topic's decoder and the field that identifies its events.
TOPICS = {"orders": (decode_order_messages, "order_id"), "clickstream": (decode_click_messages, "event_id")}
KEY = ["topic", "partition_id", "sequence_number"]


def unusable_messages(records: DataFrame, topic: str) -> DataFrame:
    """The broker records that do not parse or lack an id or a time, with the first reason that applies."""
    decode, id_col = TOPICS[topic]
    reason = (F.when(~F.col("parse_ok"), "unparseable").when(~is_present(id_col), "no_id")
              .when(F.col("event_ts").isNull(), "no_time"))
    return (decode(broker_envelope(records), with_body=True).withColumns({"topic": F.lit(topic), "reason": reason})
            .filter(F.col("reason").isNotNull()).select(*schemas.DEAD_LETTER.fieldNames()))


def start_dead_letters(records: DataFrame, topic: str, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Add a topic's unusable messages to the table at ``path``, each broker message once."""
    def write(df: DataFrame, batch_id: int) -> None:
        tag = stream_batch_tag(df.sparkSession, checkpoint, batch_id)
        landed = read_landed(df.sparkSession, path, schemas.DEAD_LETTER, tag).select(*KEY)
        write_batch(df.dropDuplicates(KEY).join(landed, KEY, "left_anti"), path, tag)

    writer = unusable_messages(records, topic).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_landed(spark, path, schemas.DEAD_LETTER).drop(BATCH_COL)
