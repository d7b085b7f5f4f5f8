"""Data checks: each returns the offending rows, and reports count them.

A check is a query for rows that break a rule; an empty result means the rule holds.
Row-level rules on one table (not NULL, accepted values, ranges) are fused into a single
aggregation so a table is scanned once however many rules it has; rules that need a
shuffle (uniqueness, relationships, missing keys) are separate branches of one union,
so a whole report is still one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.dedup import deal_out

_FOUND = "__found_in_target"
REPORT_COLUMNS = ["model", "check_name", "kind", "column_name", "failing_rows", "status", "blocking"]


class DataCheckError(ValueError):
    """Raised when a blocking data check fails; the message names the failed checks."""


@dataclass(frozen=True)
class RowRule:
    """A per-row rule: ``failing`` is true on rows that break it (NULL counts as passing)."""

    name: str
    kind: str
    column: str
    failing: Column
    blocking: bool = False


def not_null_rule(column: str, blocking: bool = False) -> RowRule:
    return RowRule(f"not_null_{column}", "not_null", column, F.col(column).isNull(), blocking)


def accepted_values_rule(column: str, values: Sequence[object], blocking: bool = False) -> RowRule:
    failing = F.col(column).isNotNull() & ~F.col(column).isin(list(values))
    return RowRule(f"accepted_values_{column}", "accepted_values", column, failing, blocking)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` (NULL ignored) that occur more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples (NULL parts grouping as equal) that occur more than once."""
    return df.groupBy(*columns).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object] | DataFrame) -> DataFrame:
    """Rows whose non-NULL ``column`` is outside a literal list or a one-column table."""
    if isinstance(values, DataFrame):
        allowed = values.select(F.col(values.columns[0]).alias("__allowed")).distinct()
        return check_relationship(df, column, allowed, "__allowed")
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_between(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose non-NULL, non-NaN ``column`` lies outside the inclusive range."""
    value = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (value < low)
    if high is not None:
        outside = outside | (value > high)
    known = value.isNotNull()
    if dict(df.dtypes)[column] in ("double", "float"):
        known = known & ~F.isnan(value)
    return df.where(known & outside)


def check_pair_at_least(df: DataFrame, larger: str, smaller: str) -> DataFrame:
    """Rows where ``larger < smaller``, or exactly one side is NULL."""
    return df.where(pair_broken(F.col(larger) >= F.col(smaller), F.col(larger), F.col(smaller)))


def check_pair_equal(df: DataFrame, left: str, right: Column) -> DataFrame:
    """Rows where ``left`` differs from the expression, or exactly one side is NULL."""
    return df.where(pair_broken(F.col(left) == right, F.col(left), right))


def pair_broken(holds: Column, left: Column, right: Column) -> Column:
    """A two-sided rule is broken when it is false or exactly one side is NULL."""
    one_null = left.isNull() != right.isNull()
    return F.coalesce(~holds, F.lit(False)) | one_null


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with an equal ``field``."""
    parent_keys = parent.select(F.col(field).alias("__parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        parent_keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Values that break :func:`check_relationship`, with their number of child rows, ``n``.

    Rows are counted by value before the join, so a frequent value reaches it as one row.
    """
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return check_relationship(counted, column, parent, field)


def key_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples rendered as text, named ``key_1`` .. ``key_n``."""
    return df.select(*(F.col(c).cast("string").alias(f"key_{i}") for i, c in enumerate(columns, 1)))


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct key tuples rendered as text, named ``key_1`` .. ``key_n``."""
    return key_texts(df, columns).distinct()


def keys_on_both_sides(source: DataFrame, target: DataFrame, stored: bool = False) -> DataFrame:
    """Each distinct row of either table, matched by position (NULL matches NULL), and ``n``: how often the target has it.

    Both sides are dealt out by key and grouped together: every row is shuffled once, nothing
    is joined, and no task gathers the keys of a whole input file, nearly all of which differ.
    If both are ``stored``, so that counting them is cheap, more rows go to more tasks.
    """
    both = source.withColumn(_FOUND, F.lit(0)).union(target.withColumn(_FOUND, F.lit(1)))
    dealt = deal_out(both, source.columns, counted=both if stored else None)
    return dealt.groupBy(*source.columns).agg(F.sum(_FOUND).alias("n"))


def except_keys(source: DataFrame, target: DataFrame, stored: bool = False) -> DataFrame:
    """Distinct rows of ``source`` absent from ``target``; see :func:`keys_on_both_sides`."""
    return keys_on_both_sides(source, target, stored).where(F.col("n") == 0).drop("n")


def check_no_missing_keys(
    target: DataFrame, source: DataFrame, target_columns: Sequence[str], source_columns: Sequence[str], stored: bool = False
) -> DataFrame:
    """Source business keys that are missing from the target, compared as text."""
    return except_keys(key_texts(source, source_columns), key_texts(target, target_columns), stored)


def key_report(model: str, target: DataFrame, source: DataFrame, target_columns: Sequence[str], source_columns: Sequence[str]) -> DataFrame:
    """Two checks of a stored table's key in one pass: keys that repeat (which blocks), and source keys that are missing.

    The key's columns must be dates, numbers or text, which differ as text whenever they differ.
    """
    keys = keys_on_both_sides(key_texts(source, source_columns), key_texts(target, target_columns), stored=True)
    counts = keys.agg(F.count_if(F.col("n") > 1).alias("repeated"), F.count_if(F.col("n") == 0).alias("missing"))
    stacked = counts.selectExpr(
        "stack(2, 'unique_combination_of_columns', 'unique_combination', repeated, true,"
        " 'no_missing_business_keys', 'no_missing_keys', missing, false) as (check_name, kind, failing_rows, blocking)"
    )
    return _finish(stacked.withColumns({"model": F.lit(model), "column_name": F.lit(",".join(target_columns))}))


def row_rules_report(df: DataFrame, model: str, rules: Sequence[RowRule]) -> DataFrame:
    """Failing-row counts of many row rules over one table, in a single aggregation."""
    counts = df.agg(*(F.count(F.when(rule.failing, F.lit(1))).alias(f"r{i}") for i, rule in enumerate(rules)))
    entries = ", ".join(
        f"'{rule.name}', '{rule.kind}', '{rule.column}', r{i}, {str(rule.blocking).lower()}"
        for i, rule in enumerate(rules)
    )
    stacked = counts.selectExpr(f"stack({len(rules)}, {entries}) as (check_name, kind, column_name, failing_rows, blocking)")
    return _finish(stacked.withColumn("model", F.lit(model)))


def count_report(model: str, check_name: str, kind: str, column: str, violations: DataFrame, blocking: bool = False, rows: str = "count(1)") -> DataFrame:
    """A one-row report of how many rows a set-based check returned, or of the aggregate ``rows`` over them."""
    counted = violations.agg(F.expr(rows).alias("failing_rows"))
    return _finish(
        counted.select(
            F.lit(model).alias("model"),
            F.lit(check_name).alias("check_name"),
            F.lit(kind).alias("kind"),
            F.lit(column).alias("column_name"),
            "failing_rows",
            F.lit(blocking).alias("blocking"),
        )
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("failing_rows", F.col("failing_rows").cast("long")).withColumn(
        "status", F.when(F.col("failing_rows") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    ).select(*REPORT_COLUMNS)


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    reports = list(reports)
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def raise_on_blocking_failures(report_rows: Sequence) -> None:
    """Raise :class:`DataCheckError` naming every blocking check that failed."""
    failed = [f"{r['model']}.{r['check_name']} ({r['failing_rows']} rows)" for r in report_rows if r["blocking"] and r["failing_rows"]]
    if failed:
        raise DataCheckError("blocking data checks failed: " + ", ".join(failed))


def gate(report: DataFrame, path: str | None = None) -> DataFrame:
    """Evaluate a check report once, optionally store it, and stop on blocking failures.

    Only the report's rows (one per check) reach the driver.
    """
    if path is not None:
        report.write.mode("overwrite").parquet(path)
        report = report.sparkSession.read.parquet(path)
    rows = report.collect()
    raise_on_blocking_failures(rows)
    return report
