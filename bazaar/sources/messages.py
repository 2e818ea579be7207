"""Decoding broker messages (order and click topics).

The same column expressions serve a batch read of landed messages and a
streaming read, so a stream and its batch replay produce identical rows.
Decoding is pure projection: it never shuffles and runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar import schemas
from bazaar.functions.times import epoch_seconds_floor

ENVELOPE = ["partition_id", "sequence_number", "enqueued_at"]
# Files that one micro-batch takes at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 256


CORRUPT = "_corrupt_record"
STRICT = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Unicode noncharacters, which no interchanged text holds, mark what a value was
# in the body: a bare number or boolean, or a string that begins like a structure.
BARE, QUOTED = "\uFDD0", "\uFDD1"
STRING_LIKE_STRUCTURE = r'"(?<!\\")(?=[{\[])'
# What precedes the next bare number or boolean: strings, punctuation and null.
JSON_STRING, BETWEEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', r"[\s:,{}\[\]nul]*+"
BEFORE_BARE = rf"\G({BETWEEN}(?:{JSON_STRING}{BETWEEN})*+)"
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9A-Za-z.+\-])"

BLANKS = " \t\n\x0b\f\r"


def is_one_object(body: Column) -> Column:
    """True when the whole text is one JSON object, with nothing behind it."""
    values = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    inner = F.trim(body, F.lit(BLANKS))
    return inner.startswith("{") & inner.endswith("}") & F.coalesce(values == 1, F.lit(False))


def is_strict(body: Column) -> Column:
    """True when a JSON object also keeps to double quotes and plain numbers."""
    return F.from_json(body, "map<string,string>", {k: v for k, v in STRICT.items() if k.startswith("allow")}).isNotNull()


def with_marked_values(body: Column) -> Column:
    """The body with bare numbers and booleans quoted and marked.

    The JSON parser rewrites a number that it reads as text (19.90 becomes
    19.9) and turns any other type into text; quoted values it leaves alone.
    """
    # Few bodies hold such strings; a plain search spares the others a pattern.
    may_hold = body.contains('"{') | body.contains('"[')
    quoted = F.when(may_hold, F.regexp_replace(body, STRING_LIKE_STRUCTURE, f'"{QUOTED}')).otherwise(body)
    return F.regexp_replace(quoted, f"{BEFORE_BARE}({NUMBER}|true\\b|false\\b)", f'$1"{BARE}$2"')


def json_text(value: Column) -> Column:
    """A string as it is and a number as written; null for any other JSON type."""
    marked = value.startswith(BARE) | value.startswith(QUOTED)
    plain = F.when(~(value.startswith("{") | value.startswith("[")), value)
    return F.when(marked, F.when(~value.isin(f"{BARE}true", f"{BARE}false"), F.ltrim(value, F.lit(BARE + QUOTED)))).otherwise(plain)


def _number(value: Column) -> Column:
    """A JSON number; null for any other type, numerals in quotes included."""
    return F.when(value.startswith(BARE), F.ltrim(value, F.lit(BARE)).try_cast("double"))


def _parsed(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Envelope plus the body parsed once into ``_ev`` and its ``parse_ok`` flag.

    The parsed struct is produced by a one-element generator. Catalyst pushes
    filters through projections by inlining their expressions, so a later
    ``filter(parse_ok)`` would otherwise re-run ``from_json`` inside the
    filter once per reference; a generator's output cannot be inlined, so the
    body is parsed exactly once whatever the job filters on afterwards.

    Spark flags a record as corrupt both for malformed text and for a field of
    an unexpected JSON type; only flagged rows are parsed again to tell the two
    apart, which keeps that off the common path.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    ev = F.from_json(with_marked_values(F.col("body")), with_corrupt, STRICT)
    once = F.struct(ev.alias("_ev"), is_one_object(F.col("body")).alias("_whole"))
    staged = messages.select(*ENVELOPE, "body", F.inline(F.array(once)))
    ok = F.col("_whole") & (F.col(f"_ev.{CORRUPT}").isNull() | is_strict(F.col("body")))
    return staged.select(*ENVELOPE, "body", "_ev", ok.alias("parse_ok"))


def _items_one_by_one(body: Column) -> Column:
    """The items of an order whose list holds something else than objects too; null in its place."""
    texts = F.from_json(with_marked_values(body), "items array<string>")["items"]
    return F.transform(texts, lambda text: F.when(text.startswith("{"), F.from_json(text, schemas.ORDER_ITEM)))


def decode_order_messages(messages: DataFrame, with_customer_flag: bool = False, with_body: bool = False) -> DataFrame:
    """Typed order events, one row per message (replays included).

    A body that is not a JSON object yields ``parse_ok = false`` and null
    event fields; fields of an unexpected JSON type are null, and so are items
    that are no objects, while the others of their order stay. With
    ``with_customer_flag`` a ``has_customer`` column tells whether the body
    carried a customer object at all (even an empty one); ``with_body`` keeps
    the original text.
    """
    parsed = _parsed(messages, schemas.ORDER_EVENT)
    ok = F.col("parse_ok")
    ev = F.col("_ev")
    cust = ev["customer"]

    def item(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*(json_text(value[n]).alias(n) for n in schemas.ORDER_ITEM.fieldNames())))

    def field(c: Column) -> Column:
        return F.when(ok, c)

    odd = ok & ev["items"].isNull() & ev[CORRUPT].isNotNull()
    items = F.when(odd, _items_one_by_one(F.col("body"))).otherwise(ev["items"])
    return parsed.select(
        *ENVELOPE,
        ok.alias("parse_ok"),
        *(field(json_text(ev[n])).alias(n) for n in ("event_id", "order_id")),
        *(field(json_text(cust[n])).alias(f"customer_{n}") for n in ("id", "name", "email", "address", "city", "country")),
        field(F.transform(items, item)).alias("items"),
        field(_number(ev["total_amount"])).alias("total_amount"),
        *(field(json_text(ev[n])).alias(n) for n in ("currency", "status")),
        field(epoch_seconds_floor(_number(ev["timestamp"]))).alias("event_ts"),
        *([(ok & cust.isNotNull()).alias("has_customer")] if with_customer_flag else []),
        *(["body"] if with_body else []),
    )


def decode_click_messages(messages: DataFrame, with_body: bool = False) -> DataFrame:
    """Typed click events, one row per message (replays included), optionally with the original ``body``."""
    parsed = _parsed(messages, schemas.CLICK_EVENT)
    ok = F.col("parse_ok")
    ev = F.col("_ev")
    return parsed.select(
        *ENVELOPE,
        ok.alias("parse_ok"),
        *(F.when(ok, json_text(ev[n])).alias(n)
          for n in ("event_id", "session_id", "user_id", "url", "event_type", "user_agent", "ip_address")),
        F.when(ok, epoch_seconds_floor(_number(ev["timestamp"]))).alias("event_ts"),
        *(["body"] if with_body else []),
    )


def broker_envelope(records: DataFrame) -> DataFrame:
    """The envelope columns from a broker connector's records (value, partition, offset, timestamp)."""
    return records.select(
        F.col("partition").cast("int").alias("partition_id"), F.col("offset").cast("long").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_at"), F.col("value").cast("string").alias("body"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed broker messages with the declared envelope schema."""
    return spark.read.schema(schemas.MESSAGE).parquet(path)


def read_messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of landed broker messages (a folder or file of Parquet).

    On a cluster with a broker connector the same decoders apply to
    ``spark.readStream.format("kafka")`` after :func:`broker_envelope`.
    """
    reader = spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A stream source watches a folder; a single landed file is read by
        # watching its folder for that file name only.
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


# ---- reference SQL (DuckDB): the same decoding over the raw message tables -------

def _sql_text(path: str) -> str:
    t = f"json_type(j, '{path}')"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '{path}') "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '{path}') AS VARCHAR) END")


_SQL_EVENT_TS = ("CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
                 "to_timestamp(floor(CAST(json_extract(j, '$.timestamp') AS DOUBLE))) END")
_SQL_PARSED = ("(SELECT *, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' "
               "THEN CAST(body AS JSON) END AS j FROM {table})")
_SQL_ITEMS = ("CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN from_json(json_extract(j, '$.items'), "
              "'[{\"product_id\":\"VARCHAR\",\"seller_id\":\"VARCHAR\",\"name\":\"VARCHAR\",\"category\":\"VARCHAR\","
              "\"unit_price\":\"VARCHAR\",\"stock\":\"VARCHAR\",\"quantity\":\"VARCHAR\"}]') END")

DECODE_ORDER_MESSAGES_SQL = f"""
SELECT partition_id, sequence_number, enqueued_at, j IS NOT NULL AS parse_ok,
  {_sql_text('$.event_id')} AS event_id, {_sql_text('$.order_id')} AS order_id,
  {_sql_text('$.customer.id')} AS customer_id, {_sql_text('$.customer.name')} AS customer_name,
  {_sql_text('$.customer.email')} AS customer_email, {_sql_text('$.customer.address')} AS customer_address,
  {_sql_text('$.customer.city')} AS customer_city, {_sql_text('$.customer.country')} AS customer_country,
  {_SQL_ITEMS} AS items,
  CASE WHEN json_type(j, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
  {_sql_text('$.currency')} AS currency, {_sql_text('$.status')} AS status, {_SQL_EVENT_TS} AS event_ts,
  coalesce(json_type(j, '$.customer') = 'OBJECT', false) AS has_customer
FROM {_SQL_PARSED.format(table='order_messages')}
"""

DECODE_CLICK_MESSAGES_SQL = f"""
SELECT partition_id, sequence_number, enqueued_at, j IS NOT NULL AS parse_ok,
  {_sql_text('$.event_id')} AS event_id, {_sql_text('$.session_id')} AS session_id,
  {_sql_text('$.user_id')} AS user_id, {_sql_text('$.url')} AS url, {_sql_text('$.event_type')} AS event_type,
  {_sql_text('$.user_agent')} AS user_agent, {_sql_text('$.ip_address')} AS ip_address, {_SQL_EVENT_TS} AS event_ts
FROM {_SQL_PARSED.format(table='click_messages')}
"""
