"""Threshold alerts and summaries over database metrics and audit logs.

Each alert is evaluated over a whole log at once: a sample or event belongs
to exactly one evaluation tick, ``T`` with time in ``(T - window, T]``, so an
alert is a filter, a tick column and one aggregate per (resource, tick).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.times import tick_end

FAILED_LOGIN = "DATABASE AUTHENTICATION FAILED"
BATCH_COMPLETED = "BATCH COMPLETED"


def peak_alert(metrics: DataFrame, metric: str, every_min: int, lookback_min: int, above: float, value_name: str,
               severity: int) -> DataFrame:
    """Ticks every ``every_min`` minutes where the peak sample of the last ``lookback_min`` exceeds ``above``."""
    samples = metrics.filter((F.col("metric_name") == metric) & F.col("average").isNotNull())
    tick = tick_end("time_generated", every_min)
    in_window = (F.unix_micros(tick) - F.unix_micros("time_generated")) < F.lit(lookback_min * 60 * 1_000_000)
    tagged = samples.withColumn("alert_time", tick).filter(in_window)
    peaks = tagged.groupBy("resource", "alert_time").agg(F.max("average").alias(value_name))
    return peaks.filter(F.col(value_name) > F.lit(above)).withColumn("severity", F.lit(severity))


def cpu_alert(metrics: DataFrame) -> DataFrame:
    return peak_alert(metrics, "cpu_percent", 10, 5, 90.0, "max_cpu", 2)


def storage_alert(metrics: DataFrame) -> DataFrame:
    return peak_alert(metrics, "storage_percent", 15, 15, 95.0, "max_storage", 1)


def failed_login_alert(audit_logs: DataFrame, threshold: int = 10) -> DataFrame:
    failed = audit_logs.filter(F.col("action_name") == FAILED_LOGIN)
    counts = failed.groupBy("resource", F.date_trunc("hour", "time_generated").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("failed_logins"))
    return counts.filter(F.col("failed_logins") >= threshold).withColumn("severity", F.lit(2))


def dropped_table_alert(audit_logs: DataFrame) -> DataFrame:
    """Completed statements starting with DROP TABLE (any case, no leading spaces) per 15-minute tick."""
    drops = audit_logs.filter((F.col("action_name") == BATCH_COMPLETED)
                              & F.lower(F.col("statement")).startswith("drop table"))
    return drops.groupBy("resource", tick_end("time_generated", 15).alias("alert_time")).agg(
        F.count(F.lit(1)).alias("dropped_statements")).withColumn("severity", F.lit(2))


def failed_logins_by_principal_daily(audit_logs: DataFrame) -> DataFrame:
    failed = audit_logs.filter(F.col("action_name") == FAILED_LOGIN)
    return failed.groupBy(F.to_date("time_generated").alias("log_date"), "principal_name", "client_ip").agg(
        F.count(F.lit(1)).alias("failed_logins"), F.min("time_generated").alias("first_ts"),
        F.max("time_generated").alias("last_ts"))


def metric_hourly_peaks(metrics: DataFrame) -> DataFrame:
    """Hourly max and mean per metric; exact duplicate samples count once."""
    samples = metrics.filter(F.col("average").isNotNull()).select(
        "resource", "metric_name", "time_generated", "average").distinct()
    return samples.groupBy("resource", "metric_name", F.date_trunc("hour", "time_generated").alias("hour_start")).agg(
        F.max("average").alias("max_value"), F.avg("average").alias("mean_value"),
        F.count(F.lit(1)).alias("samples"))


# ---- reference SQL (DuckDB, over the raw tables as views) -------------------------

def _peak_alert_sql(metric: str, every_min: int, lookback_min: int, above: float, value_name: str, severity: int) -> str:
    tick = (f"to_timestamp(ceil(epoch_us(time_generated) / {every_min * 60_000_000}.0) "
            f"* {every_min * 60})")
    return f"""
SELECT resource, alert_time, max(average) AS {value_name}, {severity} AS severity
FROM (SELECT resource, average, time_generated, {tick} AS alert_time
      FROM metric_samples WHERE metric_name = '{metric}' AND average IS NOT NULL)
WHERE epoch_us(alert_time) - epoch_us(time_generated) < {lookback_min * 60_000_000}
GROUP BY resource, alert_time
HAVING max(average) > {above}
"""


CPU_ALERT_SQL = _peak_alert_sql("cpu_percent", 10, 5, 90, "max_cpu", 2)
STORAGE_ALERT_SQL = _peak_alert_sql("storage_percent", 15, 15, 95, "max_storage", 1)

FAILED_LOGIN_ALERT_SQL = """
SELECT resource, timezone('UTC', date_trunc('hour', timezone('UTC', time_generated))) AS hour_start,
       count(*) AS failed_logins, 2 AS severity
FROM audit_logs WHERE action_name = 'DATABASE AUTHENTICATION FAILED'
GROUP BY ALL HAVING count(*) >= 10
"""

DROPPED_TABLE_ALERT_SQL = """
SELECT resource, to_timestamp(ceil(epoch_us(time_generated) / 900000000.0) * 900) AS alert_time,
       count(*) AS dropped_statements, 2 AS severity
FROM audit_logs
WHERE action_name = 'BATCH COMPLETED' AND starts_with(lower(statement), 'drop table')
GROUP BY ALL
"""

FAILED_LOGINS_BY_PRINCIPAL_DAILY_SQL = """
SELECT CAST(timezone('UTC', time_generated) AS DATE) AS log_date, principal_name, client_ip, count(*) AS failed_logins,
       min(time_generated) AS first_ts, max(time_generated) AS last_ts
FROM audit_logs WHERE action_name = 'DATABASE AUTHENTICATION FAILED'
GROUP BY ALL
"""

METRIC_HOURLY_PEAKS_SQL = """
SELECT resource, metric_name, timezone('UTC', date_trunc('hour', timezone('UTC', time_generated))) AS hour_start,
       max(average) AS max_value,
       avg(average) AS mean_value, count(*) AS samples
FROM (SELECT DISTINCT resource, metric_name, time_generated, average FROM metric_samples WHERE average IS NOT NULL)
GROUP BY ALL
"""
