"""Data-quality checks. Each returns the offending rows (no rows means pass), except the
row-count comparisons, which return every group, and ``check_report``, which summarises.

Checks are plain DataFrames, so they compose, cache and explain like any other query; a check
over a large table is one scan plus at most one aggregation shuffle on its grouping keys.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmart.operators.ordering import with_row_index


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bound(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def check_not_null(df: DataFrame, column: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``column`` is NULL (NaN is a value)."""
    bad = df.where(F.col(column).isNull())
    return bad.select(*keep) if keep else bad


def check_unique_combination(df: DataFrame, columns: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Key tuples found on more than one row, with their row count; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows outside [min, max] (or the open range when not inclusive). Bounds may be columns.

    NULL passes; NaN lies above every number. No bounds means nothing fails.
    """
    c = F.col(column)
    conds = []
    if min_value is not None:
        conds.append(c < _bound(min_value) if inclusive else c <= _bound(min_value))
    if max_value is not None:
        conds.append(c > _bound(max_value) if inclusive else c >= _bound(max_value))
    if not conds:
        return df.limit(0)
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond | extra
    return df.where(cond)


def check_expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the predicate is false; a NULL result passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~expr)


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct forbidden values present in ``column``, as ``value_field``."""
    return df.where(F.col(column).isin(list(values))).select(F.col(column).alias("value_field")).distinct()


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming spaces when asked); NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == F.lit(""))


def check_at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with no non-NULL value (``non_null_count`` = 0). Ungrouped, an empty table fails."""
    agg = df.groupBy(*group_by).agg(F.count(F.col(column)).alias("non_null_count"))
    return agg.where(F.col("non_null_count") == 0)


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value; all-NULL passes."""
    agg = df.groupBy(*group_by).agg(F.count_distinct(F.col(column)).alias("distinct_values"))
    return agg.where(F.col("distinct_values") == 1)


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    prop = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    agg = df.groupBy(*group_by).agg(prop.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return agg.where((p < F.lit(at_least)) | (p > F.lit(at_most)))


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of,
    ignore_time_component: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Groups whose newest value is strictly before ``as_of`` minus the interval.

    ``as_of`` is a column or a 'YYYY-MM-DD HH:MM:SS' text read as a local (zone-less) timestamp,
    so results are repeatable. Empty or all-NULL groups pass. With ``ignore_time_component``
    dates are compared.
    """
    now = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    newest = F.max(F.col(field))
    threshold = F.timestamp_add(datepart.upper(), F.lit(-int(interval)), now)
    if ignore_time_component:
        newest, threshold = F.to_date(newest), F.to_date(threshold)
    agg = df.groupBy(*group_by).agg(newest.alias("most_recent")).withColumn("threshold", threshold)
    return agg.where(F.col("most_recent") < F.col("threshold"))


def check_relationships_where(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Non-NULL child keys with no parent after both filters, duplicates kept, as (id, right_id).

    Written as a left anti join (an outer join plus IS NULL is not rewritten by the optimizer).
    """
    c = child
    if from_condition is not None:
        c = c.where(from_condition)
    p = parent
    if to_condition is not None:
        p = p.where(to_condition)
    keys = p.select(F.col(field).alias("_parent_key"))
    orphans = c.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
    return orphans.select(F.col(column).alias("id"), F.lit(None).cast("string").alias("right_id"))


def _group_counts(df: DataFrame, group_by: Sequence[str], suffix: str) -> DataFrame:
    cols = [F.col(g).alias(f"{g}_{suffix}") for g in group_by]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(f"count_{suffix}"))


def _compare_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    ca, cb = _group_counts(a, group_by, "a"), _group_counts(b, group_by, "b")
    if not group_by:
        # Two one-row aggregates: the second comes in as a scalar subquery, not a join.
        return ca.withColumn("count_b", cb.select("count_b").scalar())
    cond = [ca[f"{g}_a"] == cb[f"{g}_b"] for g in group_by]
    return ca.join(cb, cond, "full")


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Row counts per group on both sides and their absolute difference.

    Groups are matched with '=', so a group on one side only (or a NULL key) gets a NULL
    ``diff_count`` and adds nothing to the failure count, which is the sum of ``diff_count``.
    """
    out = _compare_counts(a, b, group_by)
    keys = [c for g in group_by for c in (f"{g}_a", f"{g}_b")]
    return out.select(*keys, "count_a", "count_b", F.abs(F.col("count_a") - F.col("count_b")).alias("diff_count"))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Per group, ``row_count_delta``: count_a - count_b when a has more rows, 1 when equal, else 0.

    A group present on one side only gets NULL (and adds nothing to the failures, their sum).
    """
    out = _compare_counts(a, b, group_by)
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca.isNull() | cb.isNull(), F.lit(None)).when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
    keys = [c for g in group_by for c in (f"{g}_a", f"{g}_b")]
    return out.select(*keys, delta.cast("long").alias("row_count_delta"))


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: Sequence[str] | None = None,
    exclude_columns: Sequence[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Symmetric set difference tagged ``which_diff`` = 'a_minus_b' / 'b_minus_a'.

    Duplicate counts are ignored and NULLs compare equal (EXCEPT DISTINCT semantics). With a
    non-zero ``precision`` float and decimal columns are rounded through a decimal first.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    if compare_columns:
        cols = list(compare_columns)
    else:
        lower_a = {c.lower() for c in a.columns}
        lower_b = {c.lower() for c in b.columns}
        if lower_a != lower_b and not exclude_columns:
            raise ValueError("models have different columns; pass compare_columns")
        skip = {c.lower() for c in (exclude_columns or [])}
        cols = [c for c in a.columns if c.lower() not in skip]

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            col = F.col(c)
            if precision:
                dtype = dict(df.dtypes)[c] if c in dict(df.dtypes) else ""
                if dtype in ("double", "float") or dtype.startswith("decimal"):
                    col = F.round(col.cast(f"decimal(38,{min(int(precision), 18)})"), int(precision))
            out.append(col.alias(c))
        return df.select(*out)

    pa, pb = prep(a), prep(b)
    a_minus_b = pa.subtract(pb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
    b_minus_a = pb.subtract(pa).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    return a_minus_b.unionByName(b_minus_a)


def equality_failures(a_minus_b_rows: int, b_minus_a_rows: int) -> int:
    """Failure count of an equality check with a and b differing rows: a + b + |a - b|."""
    return a_minus_b_rows + b_minus_a_rows + abs(a_minus_b_rows - b_minus_a_rows)


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs present in only one of the two value histograms; NULL is a value."""
    ha = a.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    hb = b.groupBy(F.col(field).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return ha.subtract(hb).union(hb.subtract(ha))


def _with_previous(df: DataFrame, column: str, group_by: Sequence[str], prev: str) -> DataFrame:
    """Add the previous value of ``column`` in its order within each group.

    Without groups, rows get a skew-free global index and are matched to their predecessor by an
    equi-join, instead of an unpartitioned window that would run in one task.
    """
    if group_by:
        w = Window.partitionBy(*group_by).orderBy(F.col(column).asc_nulls_last())
        return df.withColumn(prev, F.lag(column).over(w))
    indexed = with_row_index(df, [F.col(column).asc_nulls_last()], "_idx")
    before = indexed.select((F.col("_idx") + 1).alias("_idx"), F.col(column).alias(prev))
    return indexed.join(before, "_idx", "left").drop("_idx")


def check_sequential_values(
    df: DataFrame, column: str, interval: int = 1, datepart: str | None = None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Values that do not equal their predecessor plus the step (the first passes; repeats fail).

    Output: the group columns, the value and ``previous_<column>``.
    """
    prev = f"previous_{column}"
    with_prev = _with_previous(df.where(F.col(column).isNotNull()), column, group_by, prev)
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev))
    else:
        expected = F.col(prev) + F.lit(interval)
    bad = with_prev.where(F.col(prev).isNotNull() & ~(F.col(column) == expected))
    return bad.select(*group_by, column, prev)


def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: Sequence[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Ranges that are malformed or break the gap rule against the next range in order.

    ``gaps``: 'not_allowed' needs upper == next lower, 'allowed' upper <= next lower,
    'required' upper < next lower. A NULL bound fails; the last range is exempt from the gap rule.
    Output: ``keep`` columns, both bounds and ``next_lower_bound``.
    """
    gap_ops = {"not_allowed": operator.eq, "allowed": operator.le, "required": operator.lt}
    if gaps not in gap_ops:
        raise ValueError(f"gaps must be one of {sorted(gap_ops)}")
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    base = df.select(*keep, *(partition_by or []), lo.alias("lower_bound"), hi.alias("upper_bound"))
    order = [F.col("lower_bound").asc_nulls_last(), F.col("upper_bound").asc_nulls_last()]
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        nxt = base.withColumn("next_lower_bound", F.lead("lower_bound").over(w)).withColumn(
            "_is_last", F.lead(F.lit(1)).over(w).isNull()
        )
    else:
        indexed = with_row_index(base, order, "_idx")
        following = indexed.select((F.col("_idx") - 1).alias("_idx"), F.col("lower_bound").alias("next_lower_bound"), F.lit(False).alias("_is_last"))
        nxt = indexed.join(following, "_idx", "left").withColumn("_is_last", F.coalesce("_is_last", F.lit(True))).drop("_idx")
    lower, upper, nl = F.col("lower_bound"), F.col("upper_bound"), F.col("next_lower_bound")
    well_formed = (lower <= upper) if zero_length_range_allowed else (lower < upper)
    gap_ok = F.col("_is_last") | gap_ops[gaps](upper, nl)
    ok = lower.isNotNull() & upper.isNotNull() & well_formed & gap_ok
    return nxt.where(~F.coalesce(ok, F.lit(False))).select(*keep, *(partition_by or []), "lower_bound", "upper_bound", "next_lower_bound")


_OPS = {"!=": operator.ne, "<>": operator.ne, "=": operator.eq, "==": operator.eq, ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def _threshold(rule: str) -> tuple[str, float]:
    rule = rule.strip()
    for sym in sorted(_OPS, key=len, reverse=True):
        if rule.startswith(sym):
            return sym, float(rule[len(sym):])
    raise ValueError(f"cannot read threshold rule {rule!r}")


@dataclass(frozen=True)
class DataTest:
    """A check with its own scope and way of counting, for ``check_report``.

    ``check`` gets the rows of ``table`` for which ``where`` holds. ``fail_calc`` is the aggregate
    that turns the rows it returns into a number of failures: comparisons that return every group
    need the sum of a column, such as ``sum(diff_count)``.
    """

    table: DataFrame
    check: Callable[[DataFrame], DataFrame]
    where: str | None = None
    fail_calc: str = "count(*)"

    def failures(self) -> DataFrame:
        rows = self.check(self.table.where(self.where) if self.where else self.table)
        return rows.agg(F.coalesce(F.expr(self.fail_calc), F.lit(0)).cast("long").alias("failures"))


def check_report(
    checks: Mapping[str, DataFrame | DataTest],
    error_if: str = "!= 0",
    warn_if: str = "!= 0",
) -> DataFrame:
    """One row per check: (check_name, failures, status).

    ``failures`` is the number of rows the check returns, or what the ``fail_calc`` of a
    ``DataTest`` gives. status is 'error' when ``error_if`` holds, else 'warn' when ``warn_if``
    holds, else 'pass'. All counts run as one Spark job.
    """
    err_op, err_v = _threshold(error_if)
    warn_op, warn_v = _threshold(warn_if)
    tests = {name: c if isinstance(c, DataTest) else DataTest(c, lambda rows: rows) for name, c in checks.items()}
    parts = [t.failures().select(F.lit(name).alias("check_name"), "failures") for name, t in tests.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    f = F.col("failures")
    status = F.when(_OPS[err_op](f, F.lit(err_v)), "error").when(_OPS[warn_op](f, F.lit(warn_v)), "warn").otherwise("pass")
    return out.withColumn("status", status)
