"""Erasure jobs that rewrite the stored customer tables.

Order of work: the ids are materialised once as audit rows (appended first,
so a crash after it is repaired by replaying the audit), then bronze, silver
and gold customer tables are each rewritten with the personal fields nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans import privacy
from bazaar.session import checkpoint_root
from bazaar.sources import tables

CUSTOMER_TABLES = (("bronze", "customer"), ("silver", "customer"), ("gold", "customer"))


def erase_in_layers(spark: SparkSession, root: str, ids: DataFrame, id_col: str = "customer_id") -> None:
    """Null personal fields of ``ids`` in bronze, silver (all versions) and gold customer.

    Earlier versions of the tables are emptied at once: they must not keep what
    was erased. A report that still reads one of them stops.
    """
    keys = privacy.id_keys(ids, id_col)
    for layer, table in CUSTOMER_TABLES:
        current = tables.read_stored(spark, root, layer, table)
        tables.replace_table(privacy.anonymize(current, keys), root, layer, table)
        tables.clear_superseded(spark, root, layer, table)


def _append_audit(spark: SparkSession, root: str, ids: DataFrame, action: str, as_of) -> DataFrame:
    """Append this run's audit rows and return them, fixed before any table they were chosen from changes."""
    checkpoint_root(spark)
    rows = privacy.audit_rows(ids, action, as_of).checkpoint()
    tables.append_table(rows, root, *tables.AUDIT)
    return rows


def purge_inactive(spark: SparkSession, root: str, order_lines: DataFrame, clicks: DataFrame, as_of) -> DataFrame:
    """Monthly purge: audit then erase every customer inactive for 30 months; returns the audit rows."""
    customers = tables.read_table(spark, root, "bronze", "customer")
    targets = privacy.inactive_customers(customers, order_lines, clicks, as_of)
    audited = _append_audit(spark, root, targets, privacy.PURGE_INACTIVE, as_of)
    erase_in_layers(spark, root, audited)
    return audited


def purge_on_request(spark: SparkSession, root: str, requests: DataFrame, as_of) -> DataFrame:
    """Erase requested customers; every requested id is audited, known or not."""
    ids = privacy.requested_ids(requests, as_of)
    audited = _append_audit(spark, root, ids, privacy.ON_REQUEST, as_of)
    erase_in_layers(spark, root, audited)
    return audited


def replay_after_restore(spark: SparkSession, root: str, purge_audit: DataFrame, restore_date) -> DataFrame:
    """After a restore, erase again ids audited after ``restore_date``; writes no audit row."""
    ids = privacy.replay_ids(purge_audit, restore_date)
    erase_in_layers(spark, root, ids)
    return ids
