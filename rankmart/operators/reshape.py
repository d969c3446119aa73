"""Table reshaping: column selection, empty-string cleanup, unpivot/pivot, grouping, dedup,
value histograms and attaching a scalar looked up from another query."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankmart.operators.ordering import with_row_index


def filtered_columns(df: DataFrame, except_: Sequence[str] = ()) -> list[str]:
    """Columns of ``df`` in order, less a case-insensitive exclusion list."""
    skip = {c.lower() for c in except_}
    return [c for c in df.columns if c.lower() not in skip]


def star(df: DataFrame, except_: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but a case-insensitive list, in order, renamed prefix || name || suffix.

    Excluding every column is allowed and gives a table with no columns.
    """
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in filtered_columns(df, except_)])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Every '' in a string column becomes NULL; nothing is trimmed and other columns pass through."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(F.nullif(F.col(field.name), F.lit("")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: ``exclude`` columns are kept as IDs, ``remove`` columns dropped (both matched
    case-insensitively), every other column becomes a (field_name, value) row with the value cast
    to ``cast_to``. NULL values stay as rows. One scan: the plan is a single Expand."""
    keep = {c.lower() for c in exclude}
    drop = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in keep]
    values = [c for c in df.columns if c.lower() not in keep and c.lower() not in drop]
    if not values:
        raise ValueError("unpivot has no columns left to turn into rows")
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return casted.unpivot(ids, values, field_name, value_name)


def slug_name(text: str) -> str:
    """Identifier-safe name: lower-case, runs of spaces/dashes -> '_', keep [a-z0-9_], '_' before a digit."""
    s = re.sub(r"[ -]+", "_", (text or "").lower())
    s = re.sub(r"[^a-z0-9_]", "", s)
    return "_" + s if s[:1].isdigit() else s


_CMP = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    quote_identifiers: bool = True,
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per listed value: agg(CASE WHEN column cmp value THEN then ELSE else END).

    Non-matching rows feed ``else_value`` into the aggregate, so empty cells are 0 (not NULL, as
    ``GroupedData.pivot`` would give). Names are prefix||value||suffix, slugified unless quoted.
    """
    fn = getattr(F, {"count": "count", "sum": "sum", "avg": "avg", "min": "min", "max": "max"}[agg.lower()])
    out = []
    for v in values:
        cond = _CMP[cmp](F.col(column), F.lit(v))
        expr = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            aggregated = {"count": F.count_distinct, "sum": F.sum_distinct}[agg.lower()](expr)
        else:
            aggregated = fn(expr)
        name = f"{prefix}{v}{suffix}"
        out.append(aggregated.alias(name if quote_identifiers else slug_name(name)))
    return df.groupBy(*group_by).agg(*out)


def group_by_ordinal(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Group by the first ``n`` columns of ``df`` (its output order) and compute ``aggregates``."""
    return df.groupBy(*df.columns[:n]).agg(*aggregates)


def deduplicate(df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[Column]) -> DataFrame:
    """First row per key under ``order_by``, all columns unchanged; a winner holding NULLs is kept.

    ``row_number() = 1`` directly above the window is planned as a per-key limit on the map side,
    so a key with many rows is cut to one row per task before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_dedup_rn", F.row_number().over(w)).where(F.col("_dedup_rn") == 1).drop("_dedup_rn")


def column_values(
    df: DataFrame,
    column: str,
    where: Column | str | None = None,
    max_records: int | None = None,
    value_name: str = "value",
    count_name: str = "n_rows",
    position_name: str = "position",
    order_by: Column | None = None,
    ascending: bool = False,
    default: Sequence | None = None,
) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row counts and 1-based positions; optionally
    limited to the first ``max_records``.

    ``order_by`` is any aggregate over a value's rows, such as ``max(landedAt)``; the default is their
    number. Larger ones come first unless ``ascending``, then smaller values (NULL last). Where no row
    is left, the values of ``default`` are returned in their order, with a count of 0.

    Counts use map-side partial aggregation; positions come from a skew-free global index.
    """
    src = df.where(where) if where is not None else df
    rank = F.count(F.lit(1)) if order_by is None else order_by
    counts = src.groupBy(F.col(column).alias(value_name)).agg(F.count(F.lit(1)).alias(count_name), rank.alias("_rank"))
    order = [F.col("_rank").asc_nulls_last() if ascending else F.col("_rank").desc_nulls_last(), F.col(value_name).asc_nulls_last()]
    out = with_row_index(counts, order, "_idx")
    if default is not None and out.isEmpty():
        kind = src.schema[column].dataType.simpleString()
        given = [(value, 0, place) for place, value in enumerate(default)]
        out = df.sparkSession.createDataFrame(given, f"`{value_name}` {kind}, `{count_name}` long, _idx long")
    out = out.select(value_name, count_name, (F.col("_idx") + 1).cast("int").alias(position_name))
    if max_records is not None:
        out = out.where(F.col(position_name) <= int(max_records))
    return out


def attach_scalar(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Put the first cell of ``query`` on every row of ``df``; ``default`` when it has no rows.

    A NULL cell stays NULL. ``query`` should be ordered when more than one row may qualify. The
    value is a scalar subquery (evaluated once, then a constant of the projection), so no join
    is planned. The subquery returns a (present, value) pair so an empty query and a NULL cell
    can be told apart.
    """
    first = query.select(F.struct(F.lit(True).alias("present"), F.col(query.columns[0]).alias("value")).alias("s")).limit(1)
    cell = first.scalar()
    value = F.when(cell.isNull(), F.lit(default)).otherwise(cell["value"])
    return df.withColumn(name, value.cast(query.schema[0].dataType))
