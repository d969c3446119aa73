"""Data tests on the release tables, and the audit report that reduces them to failure counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators import checks, ranking
from rankmart.plans import CURRENT_RELEASE, refresh
from rankmart.plans.mart import mart_plan
from rankmart.sources.tables import read_associations, read_table

#: Fixed time the recency test measures from, so results are repeatable.
RECENCY_AS_OF = "2026-06-30 00:00:00"
#: Far-future upper bound standing in for "still current" in release windows.
OPEN_END = "9999-12-31 00:00:00"

CHECK_NOT_NULL_SQL = """
select diseaseId, targetId, release, sourceFile from associations where associationScore is null
"""
CHECK_UNIQUE_COMBINATION_SQL = """
select diseaseId, targetId, release, count(*) as n_rows from associations
group by diseaseId, targetId, release having count(*) > 1
"""
CHECK_ACCEPTED_RANGE_SQL = """
select diseaseId, targetId, release, associationScore from associations
where associationScore < 0 or associationScore > 1
"""
CHECK_EXPRESSION_IS_TRUE_SQL = """
select diseaseId, targetId, release, evidenceCount from associations where not (evidenceCount >= 1)
"""
CHECK_NOT_ACCEPTED_VALUES_SQL = """
select distinct status as value_field from gene_responses where status in (500, 503)
"""
CHECK_NOT_EMPTY_STRING_SQL = """
select ensembl_id, gene_symbol from gene_symbols where trim(gene_symbol, ' ') = ''
"""
CHECK_AT_LEAST_ONE_SQL = """
select release, count(currentNovelty) as non_null_count from associations
group by release having count(currentNovelty) = 0
"""
CHECK_NOT_CONSTANT_SQL = """
select diseaseId, count(distinct associationScore) as distinct_values from associations
group by diseaseId having count(distinct associationScore) = 1
"""
CHECK_NOT_NULL_PROPORTION_SQL = """
select release, count(currentNovelty) / count(*) as not_null_proportion from associations
group by release having count(currentNovelty) / count(*) < 0.5 or count(currentNovelty) / count(*) > 1
"""
CHECK_RECENCY_SQL = """
select release, max(landedAt) as most_recent,
       timestamp '2026-06-30 00:00:00' - interval 400 day as threshold
from associations group by release
having max(landedAt) < timestamp '2026-06-30 00:00:00' - interval 400 day
"""
CHECK_RELATIONSHIPS_WHERE_SQL = """
select a.targetId as id, cast(null as varchar) as right_id
from associations a
where a.release = '26.03' and a.targetId is not null
  and not exists (select 1 from gene_symbols g
                  where g.gene_symbol is not null and g.gene_symbol <> '' and g.ensembl_id = a.targetId)
"""
CHECK_EQUAL_ROWCOUNT_SQL = """
with a as (select run_id, count(*) as count_a from gene_responses group by run_id),
     b as (select run_id, count(*) as count_b from disease_responses group by run_id)
select a.run_id as run_id_a, b.run_id as run_id_b, count_a, count_b, abs(count_a - count_b) as diff_count
from a full join b on a.run_id = b.run_id
"""
CHECK_FEWER_ROWS_THAN_SQL = """
with kept as (
    select diseaseId as disease_id, associationScore as s from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), ranked as (select disease_id, rank() over (partition by disease_id order by s desc) as r from kept),
a as (select disease_id, count(*) as count_a from ranked where r <= 20 group by disease_id),
b as (select disease_id, count(*) as count_b from ranked group by disease_id)
select a.disease_id as disease_id_a, b.disease_id as disease_id_b,
       cast(case when count_a is null or count_b is null then null
                 when count_a > count_b then count_a - count_b
                 when count_a = count_b then 1 else 0 end as bigint) as row_count_delta
from a full join b on a.disease_id = b.disease_id
"""
CHECK_SEQUENTIAL_VALUES_SQL = """
with points as (
    select diseaseId, targetId, release, p.year as year
    from associations, unnest(timeseries) as t(p)
    where p.year is not null
), ordered as (
    select *, lag(year) over (partition by diseaseId, targetId, release order by year) as previous_year from points
)
select diseaseId, targetId, release, year, previous_year from ordered
where previous_year is not null and year <> previous_year + 1
"""
CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = """
with r as (
    select release, published_at as lower_bound,
           coalesce(superseded_at, timestamp '9999-12-31 00:00:00') as upper_bound
    from releases
), n as (
    select *, lead(lower_bound) over (order by lower_bound, upper_bound) as next_lower_bound,
           lead(1) over (order by lower_bound, upper_bound) is null as is_last
    from r
)
select release, lower_bound, upper_bound, next_lower_bound from n
where not coalesce(lower_bound is not null and upper_bound is not null and lower_bound < upper_bound
                   and (is_last or upper_bound <= next_lower_bound), false)
"""
CHECK_REPORT_SQL = """
with c as (
    select 'check_not_null' as check_name, count(*) as failures from (""" + CHECK_NOT_NULL_SQL + """)
    union all select 'check_unique_combination', count(*) from (""" + CHECK_UNIQUE_COMBINATION_SQL + """)
    union all select 'check_accepted_range', count(*) from (""" + CHECK_ACCEPTED_RANGE_SQL + """)
    union all select 'check_expression_is_true', count(*) from (""" + CHECK_EXPRESSION_IS_TRUE_SQL + """)
    union all select 'check_not_accepted_values', count(*) from (""" + CHECK_NOT_ACCEPTED_VALUES_SQL + """)
    union all select 'check_not_empty_string', count(*) from (""" + CHECK_NOT_EMPTY_STRING_SQL + """)
    union all select 'check_at_least_one', count(*) from (""" + CHECK_AT_LEAST_ONE_SQL + """)
    union all select 'check_not_constant', count(*) from (""" + CHECK_NOT_CONSTANT_SQL + """)
    union all select 'check_not_null_proportion', count(*) from (""" + CHECK_NOT_NULL_PROPORTION_SQL + """)
    union all select 'check_recency', count(*) from (""" + CHECK_RECENCY_SQL + """)
)
select check_name, failures, case when failures <> 0 then 'error' else 'pass' end as status from c
"""
_AUDITED_SQL = {
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION_SQL,
    "check_accepted_range": CHECK_ACCEPTED_RANGE_SQL,
    "check_expression_is_true": CHECK_EXPRESSION_IS_TRUE_SQL,
    "check_not_accepted_values": CHECK_NOT_ACCEPTED_VALUES_SQL,
    "check_not_empty_string": CHECK_NOT_EMPTY_STRING_SQL,
    "check_at_least_one": CHECK_AT_LEAST_ONE_SQL,
    "check_not_constant": CHECK_NOT_CONSTANT_SQL,
    "check_not_null_proportion": CHECK_NOT_NULL_PROPORTION_SQL,
    "check_recency": CHECK_RECENCY_SQL,
    "check_relationships_where": CHECK_RELATIONSHIPS_WHERE_SQL,
    "check_equal_rowcount": CHECK_EQUAL_ROWCOUNT_SQL,
    "check_fewer_rows_than": CHECK_FEWER_ROWS_THAN_SQL,
    "check_equality": refresh.CHECK_EQUALITY_SQL,
    "check_cardinality_equality": refresh.CHECK_CARDINALITY_EQUALITY_SQL,
    "check_sequential_values": CHECK_SEQUENTIAL_VALUES_SQL,
    "check_mutually_exclusive_ranges": CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL,
}
_AUDIT_COUNTS = {
    "check_equal_rowcount": "sum(diff_count)",
    "check_fewer_rows_than": "sum(row_count_delta)",
    "check_equality": "count(*) + abs(count(*) filter (where which_diff = 'a_minus_b') - count(*) filter (where which_diff = 'b_minus_a'))",
}
#: DuckDB statement of the release audit: every test's statement over the rows of one release.
RELEASE_AUDIT_SQL = (
    "with audited as (from associations where release = '26.03'), counts as ("
    + " union all ".join(
        f"select '{name}' as check_name, coalesce({_AUDIT_COUNTS.get(name, 'count(*)')}, 0) as failures from ({sql.replace('from associations', 'from audited')})"
        for name, sql in _AUDITED_SQL.items()
    )
    + ") select check_name, cast(failures as bigint) as failures, if(failures = 0, 'pass', 'error') as status from counts"
)


def _assoc(spark, data_dir, release=None):
    return read_associations(spark, data_dir, release)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rows whose score is NULL."""
    return checks.check_not_null(_assoc(spark, data_dir), "associationScore", ["diseaseId", "targetId", "release", "sourceFile"])


def check_unique_combination(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    """(disease, target, release) tuples on more than one association row."""
    return checks.check_unique_combination(_assoc(spark, data_dir, release), ["diseaseId", "targetId", "release"])


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rows whose score lies outside [0, 1] (NaN fails, NULL passes)."""
    rows = checks.check_accepted_range(_assoc(spark, data_dir), "associationScore", 0, 1)
    return rows.select("diseaseId", "targetId", "release", "associationScore")


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rows where evidenceCount >= 1 is false."""
    rows = checks.check_expression_is_true(_assoc(spark, data_dir), "evidenceCount >= 1")
    return rows.select("diseaseId", "targetId", "release", "evidenceCount")


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server-error statuses present among gene lookup responses."""
    return checks.check_not_accepted_values(read_table(spark, data_dir, "gene_responses"), "status", [500, 503])


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene symbols that are empty once surrounding spaces are trimmed."""
    rows = checks.check_not_empty_string(read_table(spark, data_dir, "gene_symbols"), "gene_symbol")
    return rows.select("ensembl_id", "gene_symbol")


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases in which no association row has a novelty value."""
    return checks.check_at_least_one(_assoc(spark, data_dir), "currentNovelty", ["release"])


def check_not_constant(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    """Diseases whose association scores take a single distinct value."""
    return checks.check_not_constant(_assoc(spark, data_dir, release), "associationScore", ["diseaseId"])


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases where fewer than half the rows carry a novelty value."""
    return checks.check_not_null_proportion(_assoc(spark, data_dir), "currentNovelty", 0.5, 1.0, ["release"])


def check_recency(spark: SparkSession, data_dir: str, as_of: str = RECENCY_AS_OF) -> DataFrame:
    """Releases whose newest landed row is older than 400 days before ``as_of``."""
    return checks.check_recency(_assoc(spark, data_dir), "landedAt", "day", 400, as_of, group_by=["release"])


def association_checks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The association data tests by name, as used by the audit report."""
    return {
        "check_not_null": check_not_null(spark, data_dir),
        "check_unique_combination": check_unique_combination(spark, data_dir),
        "check_accepted_range": check_accepted_range(spark, data_dir),
        "check_expression_is_true": check_expression_is_true(spark, data_dir),
        "check_not_accepted_values": check_not_accepted_values(spark, data_dir),
        "check_not_empty_string": check_not_empty_string(spark, data_dir),
        "check_at_least_one": check_at_least_one(spark, data_dir),
        "check_not_constant": check_not_constant(spark, data_dir),
        "check_not_null_proportion": check_not_null_proportion(spark, data_dir),
        "check_recency": check_recency(spark, data_dir),
    }


def association_failure_counts(spark: SparkSession, data_dir: str, as_of: str = RECENCY_AS_OF, release: str | None = None) -> DataFrame:
    """Failure counts of the association data tests, on one release or all, with three scans of the table.

    The row-level tests (not null, accepted range, expression) and the per-release tests (at
    least one, not-null proportion, recency) share one aggregation by release; not constant and
    unique combination need their own keys. Each count equals the number of rows the
    corresponding check returns.
    """
    a = _assoc(spark, data_dir, release)
    score, novelty = F.col("associationScore"), F.col("currentNovelty")
    per_release = a.groupBy("release").agg(
        F.count_if(score.isNull()).alias("null_scores"),
        F.count_if((score < 0) | (score > 1)).alias("out_of_range"),
        F.count_if(~(F.col("evidenceCount") >= 1)).alias("false_expr"),
        F.count(novelty).alias("nn"),
        F.count(F.lit(1)).alias("n"),
        F.max("landedAt").alias("newest"),
    )
    threshold = F.timestamp_add("DAY", F.lit(-400), F.lit(as_of).cast("timestamp_ntz"))
    proportion = F.col("nn").cast("double") / F.col("n").cast("double")
    shared = per_release.agg(
        F.sum("null_scores").alias("check_not_null"),
        F.sum("out_of_range").alias("check_accepted_range"),
        F.sum("false_expr").alias("check_expression_is_true"),
        F.count_if(F.col("nn") == 0).alias("check_at_least_one"),
        F.count_if((proportion < 0.5) | (proportion > 1.0)).alias("check_not_null_proportion"),
        F.count_if(F.col("newest") < threshold).alias("check_recency"),
    )
    names = [
        "check_not_null",
        "check_accepted_range",
        "check_expression_is_true",
        "check_at_least_one",
        "check_not_null_proportion",
        "check_recency",
    ]
    long = shared.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("failures")) for n in names])).alias("c")
    ).select("c.*")
    separate = {
        "check_unique_combination": check_unique_combination(spark, data_dir, release),
        "check_not_accepted_values": check_not_accepted_values(spark, data_dir),
        "check_not_empty_string": check_not_empty_string(spark, data_dir),
        "check_not_constant": check_not_constant(spark, data_dir, release),
    }
    for name, df in separate.items():
        long = long.unionByName(df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    return long


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per data test: failures and 'pass' or 'error' (error_if and warn_if '!= 0')."""
    counts = association_failure_counts(spark, data_dir)
    return counts.withColumn("status", F.when(F.col("failures") != 0, "error").otherwise("pass"))


def check_relationships_where(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Current-release target IDs with no usable gene symbol entry."""
    return checks.check_relationships_where(
        _assoc(spark, data_dir),
        "targetId",
        read_table(spark, data_dir, "gene_symbols"),
        "ensembl_id",
        from_condition=F.col("release") == F.lit(release),
        to_condition=F.col("gene_symbol").isNotNull() & (F.col("gene_symbol") != F.lit("")),
    )


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene versus disease lookup responses recorded per run."""
    return checks.check_equal_rowcount(
        read_table(spark, data_dir, "gene_responses"), read_table(spark, data_dir, "disease_responses"), ["run_id"]
    )


def check_fewer_rows_than(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Per disease, whether the top-20 mart has fewer rows than the full qualifying ranking."""
    mart = mart_plan(spark, data_dir, release).select("disease_id")
    staged = ranking.stage_associations(read_associations(spark, data_dir, release), keep_release=False)
    qualifying = ranking.filter_evidence(staged).select("disease_id")
    return checks.check_fewer_rows_than(mart, qualifying, ["disease_id"])


def check_sequential_values(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    """Yearly history points whose year does not follow the previous point by exactly one."""
    points = _assoc(spark, data_dir, release).select(
        "diseaseId", "targetId", "release", F.explode("timeseries").alias("p")
    ).select("diseaseId", "targetId", "release", F.col("p.year").alias("year"))
    return checks.check_sequential_values(points, "year", 1, group_by=["diseaseId", "targetId", "release"])


def check_mutually_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release validity windows that are malformed or overlap the next window."""
    rel = read_table(spark, data_dir, "releases").select(
        "release",
        F.col("published_at").alias("lower"),
        F.coalesce(F.col("superseded_at"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("upper"),
    )
    return checks.check_mutually_exclusive_ranges(rel, "lower", "upper", gaps="allowed", keep=["release"])


def release_audit(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, as_of: str = RECENCY_AS_OF) -> DataFrame:
    """Sign off a release: one row per data test with its failures and 'pass' or 'error'.

    Tests of association rows see the rows of the release only. Those that need no keys of their own share
    one scan. Comparisons count what differs: rows per lookup run, rows by which a mart is too long, and
    dictionary entries on one side only, a lopsided difference weighing more.
    """
    lopsided = "abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"
    others = {
        "check_relationships_where": (check_relationships_where(spark, data_dir, release), "count(*)"),
        "check_equal_rowcount": (check_equal_rowcount(spark, data_dir), "sum(diff_count)"),
        "check_fewer_rows_than": (check_fewer_rows_than(spark, data_dir, release), "sum(row_count_delta)"),
        "check_equality": (refresh.check_equality(spark, data_dir), f"count(*) + {lopsided}"),
        "check_cardinality_equality": (refresh.check_cardinality_equality(spark, data_dir), "count(*)"),
        "check_sequential_values": (check_sequential_values(spark, data_dir, release), "count(*)"),
        "check_mutually_exclusive_ranges": (check_mutually_exclusive_ranges(spark, data_dir), "count(*)"),
    }
    report = checks.check_report({name: checks.DataTest(rows, lambda r: r, fail_calc=calc) for name, (rows, calc) in others.items()})
    counts = association_failure_counts(spark, data_dir, as_of, release)
    return report.unionByName(counts.withColumn("status", F.when(F.col("failures") != 0, "error").otherwise("pass")))
