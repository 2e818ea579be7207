"""Declared schemas: message bodies, raw inputs and warehouse tables.

Inputs are read with explicit schemas; doubtful leaves are read as text and
typed later with guarded casts so that bad values land in bronze instead of
failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Broker envelope shared by both topics.
MESSAGE = _struct(
    ("partition_id", T.IntegerType()),
    ("sequence_number", T.LongType()),
    ("enqueued_at", TS),
    ("body", S),
)

DEAD_LETTER = _struct(("topic", S), *((f.name, f.dataType) for f in MESSAGE), ("reason", S))

ORDER_ITEM = _struct(
    ("product_id", S), ("seller_id", S), ("name", S), ("category", S),
    ("unit_price", S), ("stock", S), ("quantity", S),
)

# JSON body of an order message. Every value is read as text, so that numbers
# and words both survive; the decoders type the amount and the epoch seconds.
ORDER_EVENT = _struct(
    ("event_id", S),
    ("order_id", S),
    ("customer", _struct(("id", S), ("name", S), ("email", S), ("address", S), ("city", S), ("country", S))),
    ("items", T.ArrayType(ORDER_ITEM)),
    ("total_amount", S),
    ("currency", S),
    ("status", S),
    ("timestamp", S),
)

# JSON body of a click message.
CLICK_EVENT = _struct(
    ("event_id", S), ("session_id", S), ("user_id", S), ("url", S), ("event_type", S),
    ("user_agent", S), ("ip_address", S), ("timestamp", S),
)

SELLER_FEED = _struct(("seller_id", S), ("name", S), ("category", S), ("status", S), ("fetched_at", TS))
PRODUCT_FEED = _struct(
    ("product_id", S), ("seller_id", S), ("name", S), ("category", S), ("unit_price", S),
    ("stock", T.IntegerType()), ("fetched_at", TS),
)
METRIC_SAMPLES = _struct(("resource", S), ("metric_name", S), ("time_generated", TS), ("average", T.DoubleType()))
AUDIT_LOGS = _struct(
    ("time_generated", TS), ("resource", S), ("action_name", S), ("statement", S),
    ("principal_name", S), ("client_ip", S), ("succeeded", T.BooleanType()),
)
ERASURE_REQUESTS = _struct(("request_id", T.LongType()), ("customer_id", S), ("requested_at", TS), ("channel", S))
PURGE_AUDIT = _struct(("customer_id", S), ("action_date", TS), ("action_type", S))

RAW_TABLES = {
    "order_messages": MESSAGE,
    "click_messages": MESSAGE,
    "seller_feed": SELLER_FEED,
    "product_feed": PRODUCT_FEED,
    "metric_samples": METRIC_SAMPLES,
    "audit_logs": AUDIT_LOGS,
    "erasure_requests": ERASURE_REQUESTS,
    "purge_audit": PURGE_AUDIT,
}

# ---- warehouse tables -------------------------------------------------------

BRONZE_ORDER_LINES = _struct(
    ("partition_id", T.IntegerType()), ("sequence_number", T.LongType()), ("line_no", T.IntegerType()),
    ("order_id", S), ("product_id", S), ("customer_id", S), ("quantity", S), ("unit_price", S),
    ("status", S), ("order_ts", TS), ("load_datetime", TS),
)
BRONZE_CUSTOMER = _struct(
    ("customer_id", S), ("name", S), ("email", S), ("address", S), ("city", S), ("country", S),
    ("load_datetime", TS),
)
BRONZE_CLICKSTREAM = _struct(
    ("partition_id", T.IntegerType()), ("sequence_number", T.LongType()), ("event_id", S),
    ("session_id", S), ("user_id", S), ("url", S), ("event_type", S), ("event_ts", TS), ("load_datetime", TS),
)
BRONZE_PRODUCT = _struct(
    ("product_id", S), ("seller_id", S), ("name", S), ("category", S), ("unit_price", S),
    ("stock", T.IntegerType()), ("load_datetime", TS),
)
BRONZE_SELLER = _struct(("seller_id", S), ("name", S), ("category", S), ("status", S), ("load_datetime", TS))

HISTORY_COLUMNS = (("valid_from", TS), ("valid_to", TS), ("is_current", T.BooleanType()))

SILVER_PRODUCT = _struct(
    ("tech_id", T.LongType()), ("product_id", S), ("seller_id", S), ("name", S), ("category", S),
    ("unit_price", MONEY), ("stock", T.IntegerType()), *HISTORY_COLUMNS,
)
SILVER_SELLER = _struct(
    ("tech_id", T.LongType()), ("seller_id", S), ("name", S), ("category", S), ("status", S), *HISTORY_COLUMNS,
)
SILVER_CUSTOMER = _struct(
    ("customer_id", S), ("name", S), ("email", S), ("address", S), ("city", S), ("country", S), *HISTORY_COLUMNS,
)
SILVER_ORDERS = _struct(
    ("order_id", S), ("line_no", T.IntegerType()), ("product_id", S), ("customer_id", S),
    ("quantity", T.IntegerType()), ("unit_price", MONEY), ("status", S), ("order_ts", TS),
    ("silver_load_datetime", TS),
)
SILVER_CLICKSTREAM = _struct(
    ("event_id", S), ("session_id", S), ("user_id", S), ("url", S), ("event_type", S), ("event_ts", TS),
    ("silver_load_datetime", TS),
)
GOLD_CUSTOMER = _struct(("customer_id", S), ("name", S), ("email", S), ("country", S), ("city", S))
GOLD_PRODUCT = _struct(
    ("product_id", S), ("seller_id", S), ("name", S), ("category", S), ("unit_price", MONEY),
    ("stock", T.IntegerType()),
)
GOLD_SELLER = _struct(("seller_id", S), ("name", S), ("category", S), ("status", S))
GOLD_ORDERS = _struct(
    ("order_id", S), ("product_id", S), ("customer_id", S), ("quantity", T.IntegerType()),
    ("unit_price", MONEY), ("status", S), ("order_ts", TS), ("seller_id", S),
    ("total_price", T.DecimalType(29, 2)), ("order_year", T.IntegerType()), ("order_month", T.IntegerType()),
    ("order_day", T.IntegerType()),
)
GOLD_ORDER_LINES = _struct(
    ("order_id", S), ("line_no", T.IntegerType()), ("product_id", S), ("customer_id", S),
    ("quantity", T.IntegerType()), ("unit_price", MONEY), ("status", S), ("order_ts", TS), ("seller_id", S),
    ("total_price", T.DecimalType(29, 2)), ("order_year", T.IntegerType()), ("order_month", T.IntegerType()),
    ("order_day", T.IntegerType()),
)
GOLD_CLICKSTREAM = _struct(
    ("event_id", S), ("session_id", S), ("user_id", S), ("url", S), ("event_type", S), ("event_ts", TS),
    ("event_date", T.DateType()), ("event_time", S),
)
ORDER_LIFECYCLE = _struct(
    ("order_id", S), ("placed_ts", TS), ("shipped_ts", TS), ("cancelled_ts", TS), ("returned_ts", TS),
    ("current_status", S),
)
AUDIT_PURGE = _struct(("customer_id", S), ("action_date", TS), ("action_type", S))

# The warehouse tables by layer (the original fifteen plus line-grain silver
# and gold order lines); the purge audit is kept apart.
LAYERS = {
    "bronze": {
        "customer": BRONZE_CUSTOMER,
        "product": BRONZE_PRODUCT,
        "orders": BRONZE_ORDER_LINES,
        "seller": BRONZE_SELLER,
        "clickstream": BRONZE_CLICKSTREAM,
    },
    "silver": {
        "seller": SILVER_SELLER,
        "product": SILVER_PRODUCT,
        "customer": SILVER_CUSTOMER,
        "orders": SILVER_ORDERS,
        "order_lines": SILVER_ORDERS,
        "clickstream": SILVER_CLICKSTREAM,
    },
    "gold": {
        "customer": GOLD_CUSTOMER,
        "product": GOLD_PRODUCT,
        "seller": GOLD_SELLER,
        "orders": GOLD_ORDERS,
        "order_lines": GOLD_ORDER_LINES,
        "clickstream": GOLD_CLICKSTREAM,
    },
}

# Tables that a reset of the layers leaves alone.
KEPT_APART = {("audit", "purge"): AUDIT_PURGE, ("gold", "order_lifecycle"): ORDER_LIFECYCLE}
