"""Schema-aligning unions of several tables, and unions of tables found by name pattern."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_relations(
    relations: Mapping[str, DataFrame],
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "_dbt_source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """UNION ALL by column name over the superset of columns, tagged with each row's origin.

    Columns keep first-seen order and type (names matched case-insensitively, as Spark does);
    ``column_override`` types win. ``include``/``exclude`` (case-insensitive, not both) pick
    columns; a column a table lacks is NULL. ``where`` applies to each input. The origin column,
    when named, comes first.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    for df in relations.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if inc and key not in inc or key in exc:
                continue
            if key not in types:
                order.append(field.name)
                types[key] = overrides.get(key, field.dataType)
    if not order:
        raise ValueError("no columns left to union")
    parts = []
    for name, df in relations.items():
        present = {c.lower(): c for c in df.columns}
        src = df.where(where) if where is not None else df
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for col in order:
            dtype = types[col.lower()]
            if col.lower() in present:
                cols.append(F.col(present[col.lower()]).cast(dtype).alias(col))
            else:
                cols.append(F.lit(None).cast(dtype).alias(col))
        parts.append(src.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def like_to_regex(pattern: str) -> re.Pattern:
    """SQL LIKE pattern ('%' any run, '_' any one character) as a case-insensitive regex."""
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{body}$", re.IGNORECASE | re.DOTALL)


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "", database: str | None = None) -> list[str]:
    """Names of catalog tables and views matching ``table_pattern`` (ILIKE), less ``exclude``, sorted."""
    match, skip = like_to_regex(table_pattern), like_to_regex(exclude) if exclude else None
    names = [t.name for t in spark.catalog.listTables(database)] if database else [t.name for t in spark.catalog.listTables()]
    return sorted({n for n in names if match.match(n) and not (skip and skip.match(n))})


def union_by_pattern(
    spark: SparkSession,
    table_pattern: str,
    exclude: str = "",
    database: str | None = None,
    source_column_name: str = "_dbt_source_relation",
) -> DataFrame:
    """Read every catalog table matching the pattern as one tagged table (see ``union_relations``)."""
    names = relations_by_pattern(spark, table_pattern, exclude, database)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    return union_relations({n: spark.table(n) for n in names}, source_column_name=source_column_name)


def union_by_prefix(
    spark: SparkSession, prefix: str, exclude: str = "", database: str | None = None, source_column_name: str = "_dbt_source_relation"
) -> DataFrame:
    """``union_by_pattern`` with the pattern ``prefix%`` (an '_' in the prefix still matches any character)."""
    return union_by_pattern(spark, f"{prefix}%", exclude, database, source_column_name)
