"""Row-level access for sellers.

An admin sees every row; any other principal sees the rows whose seller_id
equals its name (ignoring case and trailing spaces); a null principal sees
nothing, and rows without a seller are visible to admins only. The principal
is a literal, so Catalyst folds the predicate to one equality (or none) and
pushes it to the scan. A DataFrame filter is not a security boundary against
someone who can read the files themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key

DEFAULT_ADMINS = ("sqladmin",)


def filter_by_seller(df: DataFrame, principal: str | None, admins: Sequence[str] = DEFAULT_ADMINS,
                     seller_col: str = "seller_id") -> DataFrame:
    if principal is not None and principal in admins:
        return df
    if principal is None:
        return df.filter(F.lit(False))
    return df.filter(ci_key(seller_col) == F.lit(principal.rstrip(" ").lower()))


def view_name(table: str, principal: str | None) -> str:
    return f"{table}_of_{principal or 'nobody'}"


def secured_views(gold: dict[str, DataFrame], principal: str | None, admins: Sequence[str] = DEFAULT_ADMINS,
                  register: bool = False) -> dict[str, DataFrame]:
    """The seller-visible gold tables (seller, product, orders), optionally as temp views.

    A view's name ends in its principal, so that views of several exist side by side.
    """
    out = {name: filter_by_seller(gold[name], principal, admins) for name in ("seller", "product", "orders")}
    if register:
        for name, df in out.items():
            df.createOrReplaceTempView(f"`{view_name(name, principal)}`")
    return out


def visible_rows(gold: dict[str, DataFrame], admins: Sequence[str] = DEFAULT_ADMINS) -> DataFrame:
    """How many rows of each gold table every seller and admin can see: one grouped count per table, no view is read."""
    names = ["seller", "product", "orders"]
    counts = gold[names[0]].limit(0).select(F.lit("").alias("table_name"), F.lit("").alias("_sk"), F.lit(0).cast("long").alias("_n"))
    for name in names:
        counts = counts.union(gold[name].groupBy(ci_key("seller_id").alias("_sk")).agg(F.count("*").alias("_n"))
                              .select(F.lit(name), "_sk", "_n"))
    every = F.explode(F.array(*map(F.lit, names))).alias("table_name")
    sellers = gold["seller"].filter(~F.col("seller_id").isin(*admins)).select("seller_id", ci_key("seller_id").alias("_sk"), every)
    own = sellers.join(counts, ["table_name", "_sk"], "left").select(F.col("seller_id").alias("principal"), "table_name", "_n")
    spark = counts.sparkSession
    whole = (spark.createDataFrame([(a,) for a in dict.fromkeys(admins)], "principal string").select("principal", every)
             .join(counts.groupBy("table_name").agg(F.sum("_n").alias("_n")), "table_name", "left").select("principal", "table_name", "_n"))
    return own.union(whole).select("principal", "table_name", F.coalesce("_n", F.lit(0)).alias("visible_rows"))


def publish_views(gold: dict[str, DataFrame], admins: Sequence[str] = DEFAULT_ADMINS) -> DataFrame:
    """Give every current seller and admin views of its own (see :func:`view_name`) and return what each can see.

    ``gold`` should be stored tables: every view reads them anew.
    """
    sellers = [r["seller_id"] for r in gold["seller"].select("seller_id").toLocalIterator()]
    for principal in dict.fromkeys([*sellers, *admins]):
        secured_views(gold, principal, admins, register=True)
    return visible_rows(gold, admins)


def busiest_seller(gold_seller: DataFrame, gold_orders: DataFrame) -> str | None:
    """The seller with the most gold order rows (ties to the smallest id); collects one row."""
    counts = gold_orders.groupBy(ci_key("seller_id").alias("_sk")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = gold_seller.select("seller_id", ci_key("seller_id").alias("_sk")).join(counts, "_sk", "left").select(
        "seller_id", F.coalesce("_n", F.lit(0)).alias("_n"))
    top = ranked.orderBy(F.col("_n").desc(), F.col("seller_id").asc()).limit(1).collect()
    return top[0]["seller_id"] if top else None


# ---- reference SQL (DuckDB) over the gold reference views ---------------------------

BUSIEST_SELLER_SQL = """
SELECT s.seller_id FROM gold_seller s
LEFT JOIN (SELECT lower(rtrim(seller_id)) AS k, count(*) AS n FROM gold_orders GROUP BY 1) o
  ON o.k = lower(rtrim(s.seller_id))
ORDER BY coalesce(o.n, 0) DESC, s.seller_id LIMIT 1
"""

SELLER_ROW_FILTER_SQL = f"""
SELECT * FROM gold_orders WHERE lower(rtrim(seller_id)) = (SELECT lower(rtrim(seller_id)) FROM ({BUSIEST_SELLER_SQL}))
"""

PUBLISH_SELLER_VIEWS_SQL = """
SELECT * FROM (WITH seen AS (SELECT 'seller' AS table_name, seller_id FROM gold_seller UNION ALL SELECT 'product', seller_id FROM gold_product
              UNION ALL SELECT 'orders', seller_id FROM gold_orders),
 names AS (SELECT unnest(['seller', 'product', 'orders']) AS table_name)
SELECT s.seller_id AS principal, n.table_name,
       (SELECT count(*) FROM seen WHERE seen.table_name = n.table_name AND lower(rtrim(seen.seller_id)) = lower(rtrim(s.seller_id))) AS visible_rows
FROM gold_seller s CROSS JOIN names n WHERE s.seller_id <> 'sqladmin'
UNION ALL SELECT 'sqladmin', n.table_name, (SELECT count(*) FROM seen WHERE seen.table_name = n.table_name) FROM names n
)
"""
