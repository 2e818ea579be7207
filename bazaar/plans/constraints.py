"""Table constraints of the silver layer, checked before a load is written.

Parquet tables enforce no constraints, so each load counts the candidate rows
breaking each rule (NOT NULL, column width, CHECK, key uniqueness) in one
aggregate plus one grouped count for the key, and refuses to write when any
count is positive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import ci_key, longer_than
from bazaar.operators.validation import Rule, assert_no_violations, repeated_rows, rule_counts
from bazaar.plans.cleaning import CATEGORIES, CLICK_EVENT_TYPES, ORDER_STATUSES, SELLER_STATUSES, dec, one_of


@dataclass
class TableConstraints:
    not_null: list[str] = field(default_factory=list)
    max_len: dict[str, int] = field(default_factory=dict)
    checks: dict[str, object] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)


def _between(c: str, lo: Column, hi: Column) -> Column:
    return (F.col(c) >= lo) & (F.col(c) <= hi)


def silver_constraints(table: str) -> TableConstraints:
    """Constraints of a silver table (CHECK values are builders, evaluated lazily)."""
    history = ["valid_from", "is_current"]
    specs = {
        "product": TableConstraints(
            not_null=["tech_id", "seller_id", "name", "category", "unit_price", "stock", *history],
            max_len={"product_id": 100, "seller_id": 100, "name": 255, "category": 50},
            checks={"unit_price_range": lambda: _between("unit_price", dec("0.01"), dec("10000")),
                    "stock_range": lambda: _between("stock", F.lit(0), F.lit(10000)),
                    "category_allowed": lambda: one_of("category", CATEGORIES)},
            key=["tech_id"]),
        "seller": TableConstraints(
            not_null=["tech_id", "seller_id", "name", "category", "status", *history],
            max_len={"seller_id": 100, "name": 255, "category": 50, "status": 20},
            checks={"status_allowed": lambda: one_of("status", SELLER_STATUSES)},
            key=["tech_id"]),
        "customer": TableConstraints(
            not_null=["customer_id", *history],
            max_len={"customer_id": 50, "name": 255, "email": 255, "address": 500, "city": 100, "country": 100},
            key=["customer_id", "valid_from"]),
        "orders": TableConstraints(
            not_null=["order_id", "product_id", "customer_id", "quantity", "unit_price", "status", "order_ts"],
            max_len={"order_id": 50, "product_id": 50, "customer_id": 50, "status": 50},
            checks={"quantity_range": lambda: _between("quantity", F.lit(1), F.lit(999)),
                    "unit_price_range": lambda: _between("unit_price", dec("0"), dec("9999.99")),
                    "status_allowed": lambda: one_of("status", ORDER_STATUSES)},
            key=["order_id"]),
        "order_lines": TableConstraints(
            not_null=["order_id", "line_no", "product_id", "customer_id", "quantity", "unit_price", "status",
                      "order_ts"],
            max_len={"order_id": 50, "product_id": 50, "customer_id": 50, "status": 50},
            checks={"quantity_range": lambda: _between("quantity", F.lit(1), F.lit(999)),
                    "unit_price_range": lambda: _between("unit_price", dec("0"), dec("9999.99")),
                    "status_allowed": lambda: one_of("status", ORDER_STATUSES)},
            key=["order_id", "line_no"]),
        "clickstream": TableConstraints(
            not_null=["event_id", "session_id", "url", "event_type", "event_ts"],
            max_len={"event_id": 50, "session_id": 50, "user_id": 50, "url": 1000, "event_type": 20},
            checks={"event_type_allowed": lambda: one_of("event_type", CLICK_EVENT_TYPES)},
            key=["event_id"]),
    }
    return specs[table]


def constraint_violations(df: DataFrame, spec: TableConstraints) -> DataFrame:
    """One row per rule with the number of rows breaking it (CHECKs pass on null, as in SQL)."""
    key_cols = [ci_key(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in spec.key]
    rules: list[Rule] = [(f"{c}_null", F.col(c).isNull()) for c in spec.not_null]
    rules += [(f"{c}_too_long", longer_than(F.rtrim(c), n)) for c, n in spec.max_len.items()]
    rules += [(name, ~F.coalesce(build(), F.lit(True))) for name, build in spec.checks.items()]
    counts = rule_counts(df, rules)
    return counts.unionByName(repeated_rows(df, key_cols, "key_repeated")) if spec.key else counts


def check_before_write(df: DataFrame, table: str) -> None:
    """Raise :class:`~bazaar.operators.validation.ConstraintViolation` if a silver load breaks a rule."""
    assert_no_violations(constraint_violations(df, silver_constraints(table)))


# Columns of each dimension that its id and texts are held to.
DIMENSION_IDS = {"seller": "seller_id", "product": "product_id", "customer": "customer_id"}
DIMENSION_WIDTHS = {
    "seller": {"seller_id": 100, "name": 255, "category": 50, "status": 20},
    "product": {"product_id": 100, "seller_id": 100, "name": 255, "category": 50},
    "customer": {"customer_id": 50, "name": 255, "email": 255, "address": 500, "city": 100, "country": 100},
}


def history_violations(history: DataFrame, table: str) -> DataFrame:
    """Per rule, the rows of a dimension's history that break it; ids ignore case and trailing spaces."""
    key = ci_key(DIMENSION_IDS[table])
    too_long = F.lit(False)
    for c, width in DIMENSION_WIDTHS[table].items():
        too_long = too_long | F.coalesce(longer_than(c, width), F.lit(False))
    rules: list[Rule] = [("ends_before_start", F.col("valid_to") < F.col("valid_from")), ("too_long", too_long)]
    shared = [repeated_rows(history.filter("is_current"), [key], "current_repeated"),
              repeated_rows(history, [key, F.col("valid_from")], "version_repeated")]
    if table != "customer":
        missing = F.lit(False)
        for c in history.columns:
            missing = missing | F.col(c).isNull() if c != "valid_to" else missing
        rules.append(("value_null", missing))
        shared.append(repeated_rows(history, [F.col("tech_id")], "tech_id_repeated"))
    if table == "product":
        rules += [("price_range", ~_between("unit_price", dec("0.01"), dec("10000"))), ("stock_range", ~_between("stock", F.lit(0), F.lit(10000)))]
    out = rule_counts(history, rules)
    for counts in shared:
        out = out.unionByName(counts)
    return out


def check_history(table: str):
    """A check that refuses a damaged history of a dimension before it takes effect."""
    return lambda history: assert_no_violations(history_violations(history, table))


# ---- reference SQL (DuckDB) over a view ``history`` ---------------------------------

def history_violations_sql(table: str, history: str) -> str:
    key = f"lower(rtrim({DIMENSION_IDS[table]}))"
    wide = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in DIMENSION_WIDTHS[table].items())
    counts = {"ends_before_start": "valid_to < valid_from", "too_long": wide,
              "current_repeated": f"is_current AND (SELECT count(*) FROM {history} x WHERE x.is_current AND {key.replace('(rtrim(', '(rtrim(x.')} = {key.replace('(rtrim(', '(rtrim(h.')}) > 1",
              "version_repeated": f"(SELECT count(*) FROM {history} x WHERE x.valid_from = h.valid_from AND {key.replace('(rtrim(', '(rtrim(x.')} = {key.replace('(rtrim(', '(rtrim(h.')}) > 1"}
    if table != "customer":
        columns = ["tech_id", *DIMENSION_WIDTHS[table], "valid_from", "is_current", *(["unit_price", "stock"] if table == "product" else [])]
        counts["value_null"] = " OR ".join(f"{c} IS NULL" for c in columns)
        counts["tech_id_repeated"] = f"(SELECT count(*) FROM {history} x WHERE x.tech_id = h.tech_id) > 1"
    if table == "product":
        counts |= {"price_range": "unit_price NOT BETWEEN 0.01 AND 10000", "stock_range": "stock NOT BETWEEN 0 AND 10000"}
    return " UNION ALL ".join(f"SELECT '{rule}' AS rule, count(*) AS violations FROM {history} h WHERE {where}" for rule, where in counts.items())
