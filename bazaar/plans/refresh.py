"""The daily warehouse refresh.

Order of work, each step a Spark job over the stored tables:

1. land the catalog snapshots fetched up to ``as_of`` in bronze (snapshots
   already present are skipped, so a rerun adds nothing);
2. land order lines, first-seen customers and clicks received before
   ``as_of`` in bronze, when the stream has not already done so;
3. merge the product, seller and customer dimensions (type 2), once per
   snapshot and night since the last refresh;
4. append unseen orders, order lines and clicks to silver, after checking
   the silver constraints on the new rows;
5. rebuild gold from silver, the product dimension before the facts that
   take their seller from it.

Returns one row per table with its row count after the refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.functions.text import ci_key
from bazaar.functions.times import utc_midnight_after
from bazaar.operators.validation import passes_all
from bazaar.plans import bronze, cleaning, dimensions, facts, gold
from bazaar.plans.constraints import check_before_write, check_history
from bazaar.plans.feeds import land_feed
from bazaar.plans.privacy import anonymize, id_keys
from bazaar.sources import tables


def _before(df: DataFrame, col: str, as_of) -> DataFrame:
    return df.filter(F.col(col) < F.lit(as_of).cast("timestamp"))


def land_feeds(spark: SparkSession, root: str, product_feed: DataFrame, seller_feed: DataFrame, as_of) -> None:
    for feed, table in ((product_feed, "product"), (seller_feed, "seller")):
        land_feed(spark, root, feed.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp")), table)


def land_messages(spark: SparkSession, root: str, decoded_orders: DataFrame, decoded_clicks: DataFrame, as_of) -> None:
    """Batch landing of messages received before ``as_of`` that bronze does not hold yet."""
    key = bronze.MESSAGE_KEY
    tag = f"r{as_of:%Y%m%dT%H%M%S}" if hasattr(as_of, "strftime") else f"r{as_of}"
    lines = bronze.order_lines(_before(decoded_orders, "enqueued_at", as_of))
    have = tables.read_table(spark, root, "bronze", "orders").select(*key).distinct()
    tables.append_table(lines.join(have, key, "left_anti"), root, "bronze", "orders", tag)
    clicks = bronze.clicks(_before(decoded_clicks, "enqueued_at", as_of))
    have = tables.read_table(spark, root, "bronze", "clickstream").select(*key).distinct()
    tables.append_table(clicks.join(have, key, "left_anti"), root, "bronze", "clickstream", tag)
    custs = bronze.bronze_customers(_before(decoded_orders, "enqueued_at", as_of))
    known = tables.read_table(spark, root, "bronze", "customer").select(ci_key("customer_id").alias("_k"))
    fresh = custs.withColumn("_k", ci_key("customer_id")).join(known, "_k", "left_anti").drop("_k")
    tables.append_table(fresh, root, "bronze", "customer", tag)


def _last_change(history: DataFrame):
    """When the newest version of a dimension began or ended; None for an empty one."""
    return history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]


def merge_catalog(spark: SparkSession, root: str, table: str, rebuild, merge) -> None:
    """Bring a catalog dimension up to the last landed snapshot, one version at most per snapshot.

    An empty dimension takes the whole backlog in one pass; later refreshes
    merge each snapshot that is newer than the dimension's last change.
    """
    landed = tables.read_table(spark, root, "bronze", table)
    last = _last_change(tables.read_table(spark, root, "silver", table))
    if last is None:
        tables.replace_table(rebuild(landed), root, "silver", table, check=check_history(table))
        return
    waiting = landed.filter(F.col("load_datetime") > F.lit(last)).select("load_datetime").distinct()
    for snapshot in sorted(r[0] for r in waiting.collect()):  # one row per snapshot
        history = tables.read_table(spark, root, "silver", table)
        tables.replace_table(merge(history, landed, snapshot), root, "silver", table, check=check_history(table))


def merge_customers(spark: SparkSession, root: str, records: DataFrame, as_of) -> None:
    """Merge customer records night by night since the last refresh; erased customers stay erased.

    Records with text wider than the dimension's columns are left out, as bronze
    leaves them out; the customer keeps the values of the last record that fits.

    An empty dimension takes all complete days in one pass. The last merged
    night is noted with the table, so a refresh that stopped anywhere can run
    again without merging a night twice.
    """
    records = records.filter(passes_all([bronze.width_rule(bronze.CUSTOMER_WIDTHS)]))
    erased = tables.read_table(spark, root, *tables.AUDIT)
    noted = tables.note(spark, root, "silver", "customer")
    since = dt.datetime.fromisoformat(noted) if noted else None
    if _last_change(tables.read_table(spark, root, "silver", "customer")) is None:
        since = spark.range(1).select(F.date_trunc("day", F.lit(as_of).cast("timestamp"))).first()[0]
        days = dimensions.customer_history(_before(records, "load_datetime", since))
        tables.replace_table(anonymize(days, id_keys(erased)), root, "silver", "customer", since.isoformat(), check_history("customer"))
    night = F.least(utc_midnight_after("load_datetime"), F.lit(as_of).cast("timestamp"))
    waiting = records if since is None else records.filter(F.col("load_datetime") >= F.lit(since))
    for at in sorted(r[0] for r in waiting.select(night).distinct().collect()):  # one row per night missed
        history = tables.read_table(spark, root, "silver", "customer")
        merged = dimensions.refresh_customers(history, records, at, since, erased)
        tables.replace_table(merged, root, "silver", "customer", at.isoformat(), check_history("customer"))
        since = at


def refresh_warehouse(spark: SparkSession, root: str, sources, as_of, land_bronze: bool = True) -> DataFrame:
    """Run one refresh at ``as_of`` over the warehouse under ``root``.

    ``sources`` provides ``raw(name)``, ``decoded_orders``, ``decoded_clicks``
    and ``order_customers`` (see :class:`bazaar.plans.warehouse.Marketplace`).
    """
    land_feeds(spark, root, sources.raw("product_feed"), sources.raw("seller_feed"), as_of)
    if land_bronze:
        land_messages(spark, root, sources.decoded_orders, sources.decoded_clicks, as_of)

    def read(layer: str, table: str) -> DataFrame:
        return tables.read_table(spark, root, layer, table)

    merge_catalog(spark, root, "product", dimensions.product_history, dimensions.refresh_products)
    merge_catalog(spark, root, "seller", dimensions.seller_history, dimensions.refresh_sellers)
    merge_customers(spark, root, _before(sources.order_customers, "load_datetime", as_of), as_of)

    clean_lines = cleaning.clean_order_lines(read("bronze", "orders"))
    silver_orders = read("silver", "orders")
    new_orders = facts.load_new(silver_orders, clean_lines, facts.order_keys(), as_of, facts.order_tiebreak(),
                                facts.SILVER_ORDER_COLUMNS)
    new_lines = facts.load_new(read("silver", "order_lines"), clean_lines, facts.order_line_keys(), as_of,
                               facts.message_tiebreak(), facts.SILVER_ORDER_COLUMNS)
    clean_clicks = cleaning.clean_clicks(read("bronze", "clickstream"))
    new_clicks = facts.load_new(read("silver", "clickstream"), clean_clicks, facts.click_keys(), as_of,
                                facts.message_tiebreak(), facts.SILVER_CLICK_COLUMNS)
    for rows, table in ((new_orders, "orders"), (new_lines, "order_lines"), (new_clicks, "clickstream")):
        check_before_write(rows, table)
        tables.append_table(rows, root, "silver", table)

    tables.replace_table(gold.gold_product(read("silver", "product")), root, "gold", "product")
    tables.replace_table(gold.gold_seller(read("silver", "seller")), root, "gold", "seller")
    tables.replace_table(gold.gold_customer(read("silver", "customer")), root, "gold", "customer")
    gprod = read("gold", "product")
    tables.replace_table(gold.gold_orders(read("silver", "orders"), gprod), root, "gold", "orders")
    tables.replace_table(gold.gold_order_lines(read("silver", "order_lines"), gprod), root, "gold", "order_lines")
    tables.replace_table(gold.gold_clickstream(read("silver", "clickstream")), root, "gold", "clickstream")
    return table_counts(spark, root)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every layer table, as one job over all of them."""
    counts = [tables.read_table(spark, root, layer, name).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table"), "rows")
        for layer, names in schemas.LAYERS.items() for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return spark.createDataFrame(out.collect(), "layer string, table string, rows long")
