"""Named validation rules: split, quarantine and count failures.

A rule is ``(name, failing)`` where ``failing`` is a boolean Column that is
true when the row breaks the rule. All functions evaluate every rule in one
projection or one aggregate, so validating a table costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def _fails(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    tagged = F.array(*[F.when(_fails(cond), F.lit(name)) for name, cond in rules])
    return F.filter(tagged, lambda x: x.isNotNull())


def passes_all(rules: Sequence[Rule]) -> Column:
    out = F.lit(True)
    for _, cond in rules:
        out = out & ~_fails(cond)
    return out


def quarantine(df: DataFrame, rules: Sequence[Rule], reasons: str = "reasons") -> DataFrame:
    """Rows failing at least one rule, with the failed rule names."""
    return df.withColumn(reasons, failed_rules(rules)).filter(F.size(F.col(reasons)) > 0)


def rule_counts(df: DataFrame, rules: Sequence[Rule], name_col: str = "rule", count_col: str = "violations",
                keep_zero: bool = True) -> DataFrame:
    """One row per rule with the number of rows failing it (single aggregate)."""
    agg = df.agg(*[F.count(F.when(_fails(cond), F.lit(1))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    pairs = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    out = agg.selectExpr(f"stack({len(rules)}, {pairs}) as ({name_col}, {count_col})")
    out = out.withColumn(count_col, F.col(count_col).cast("bigint"))
    return out if keep_zero else out.filter(F.col(count_col) > 0)


def repeated_rows(df: DataFrame, key: Sequence[Column], rule: str) -> DataFrame:
    """One row like those of :func:`rule_counts`: the rows whose key, without nulls, others share."""
    names = [f"_key{i}" for i in range(len(key))]
    groups = df.select(*(k.alias(n) for k, n in zip(key, names))).dropna().groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    return groups.filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
        F.lit(rule).alias("rule"), "violations")


class ConstraintViolation(ValueError):
    """Raised when a load would break a table constraint."""


def assert_no_violations(counts: DataFrame, name_col: str = "rule", count_col: str = "violations") -> None:
    """Raise before writing when any rule count is positive (collects one row per rule)."""
    broken = [(r[name_col], r[count_col]) for r in counts.filter(F.col(count_col) > 0).collect()]
    if broken:
        raise ConstraintViolation(", ".join(f"{n}={c}" for n, c in broken))
