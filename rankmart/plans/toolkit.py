"""General table operations applied to the release tables: keys, NULL-safe arithmetic,
buckets, slugs, calendar arithmetic, URL parts, reshaping, dedup and unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions import scalar, urls
from rankmart.operators import reshape, unions
from rankmart.sources import series
from rankmart.sources.tables import TABLES, read_associations, read_table

#: Release versions of the calendar, oldest first (the pivot's columns).
RELEASES = ["24.06", "24.09", "24.12", "25.03", "25.06", "25.09", "25.12", "26.03"]

_IDS = ["diseaseId", "targetId", "release"]

SURROGATE_KEY_SQL = """
select diseaseId, targetId, release,
       md5(concat_ws('-', coalesce(diseaseId, ''), coalesce(targetId, ''), coalesce(release, ''),
                     coalesce(cast(evidenceCount as varchar), ''))) as pair_key
from associations
"""
SAFE_ADD_SQL = """
select diseaseId, targetId, release, coalesce(associationScore, 0) + coalesce(currentNovelty, 0) as score_plus_novelty
from associations
"""
SAFE_SUBTRACT_SQL = """
select diseaseId, targetId, release, coalesce(associationScore, 0) - coalesce(currentNovelty, 0) as score_minus_novelty
from associations
"""
SAFE_DIVIDE_SQL = """
select diseaseId, targetId, release,
       associationScore / cast(nullif(evidenceCount, 0) as double) as score_per_evidence
from associations
"""
WIDTH_BUCKET_SQL = """
select diseaseId, targetId, release,
       cast(case when associationScore is null then null
                 when associationScore < 0 then 0
                 when associationScore >= 1 then 11
                 else floor(associationScore * 10) + 1 end as bigint) as score_bucket
from associations
"""
SLUGIFY_SQL = """
select disease_id,
       regexp_replace(
           regexp_replace(regexp_replace(lower(coalesce(disease_name, '')), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g'),
           '^([0-9])', '_\\1') as slug
from disease_names
"""
INTERVALS_BETWEEN_SQL = """
select release, cast(date_diff('day', cast(published_at as date), cast(superseded_at as date)) as bigint) as days_current
from releases
"""
GENERATE_SERIES_SQL = """
select range as generated_number from range(1, (select count(*) from releases) + 1)
"""
DATE_SPINE_SQL = """
with b as (select date_trunc('month', min(published_at)) as s, date_trunc('month', max(published_at)) as e from releases)
select cast(g.generate_series as date) as date_month
from b, generate_series(b.s, b.e - interval 1 month, interval 1 month) as g
"""
URL_HOST_SQL = """
select path, url,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1)
       as url_host
from release_files
"""
URL_PATH_SQL = """
with s as (select path, url, replace(replace(url, 'http://', ''), 'https://', '') as u from release_files)
select path, url,
       case when instr(u, '/') > 0 then split_part(substr(u, instr(u, '/') + 1), '?', 1)
            when instr(u, '?') > 0 then ''
            else u end as url_path
from s
"""
URL_PARAMETER_SQL = """
select path, url,
       case when instr(url, 'id=') > 0 then nullif(split_part(substr(url, instr(url, 'id=') + 3), '&', 1), '') end
       as id_value
from release_files
"""
STAR_SQL = """
select diseaseId as raw_diseaseId, targetId as raw_targetId, associationScore as raw_associationScore,
       evidenceCount as raw_evidenceCount, currentNovelty as raw_currentNovelty, release as raw_release,
       landedAt as raw_landedAt
from associations
"""
NULLCHECK_TABLE_SQL = """
select nullif(disease_id, '') as disease_id, nullif(disease_name, '') as disease_name from disease_names
"""
UNPIVOT_SQL = """
select diseaseId, targetId, release, 'associationScore' as measure, cast(associationScore as double) as value from associations
union all select diseaseId, targetId, release, 'evidenceCount', cast(evidenceCount as double) from associations
union all select diseaseId, targetId, release, 'currentNovelty', cast(currentNovelty as double) from associations
"""
ATTACH_SCALAR_SQL = """
with cur as (select release from releases where superseded_at is null
             order by published_at desc, release desc limit 1)
select f.path, f.release, f.url, f.size_bytes, f.listed_at,
       case when (select count(*) from cur) = 0 then '' else (select release from cur) end as current_release
from release_files f
"""
COLUMN_VALUES_SQL = """
select release as value, count(*) as n_rows,
       cast(row_number() over (order by count(*) desc, release asc nulls last) as integer) as position
from associations group by release
"""
PIVOT_SQL = "select diseaseId, " + ", ".join(
    f"sum(case when release = '{v}' then 1 else 0 end) as rel_{v.replace('.', '')}" for v in RELEASES
) + " from associations group by diseaseId"
GROUP_BY_ORDINAL_SQL = """
select release, diseaseId as disease_id, count(*) as n_rows, avg(associationScore) as mean_score
from associations group by 1, 2
"""
DEDUPLICATE_SQL = """
select response_id, run_id, batch_no, attempt, requested_ids, status, body, fetched_at from (
    select *, row_number() over (partition by run_id, batch_no order by attempt desc, response_id desc) as rn
    from gene_responses) where rn = 1
"""
UNION_RELATIONS_SQL = """
select 'gene_symbols' as _source_relation, ensembl_id, gene_symbol,
       cast(null as varchar) as disease_id, cast(null as varchar) as disease_name from gene_symbols
union all
select 'disease_names', null, null, disease_id, disease_name from disease_names
"""
UNION_BY_PATTERN_SQL = """
select 'disease_responses' as _source_relation, * from disease_responses
union all select 'gene_responses', * from gene_responses
"""
UNION_BY_PREFIX_SQL = """
select 'release_files' as _source_relation, path, release, url, size_bytes, listed_at,
       cast(null as timestamp) as published_at, cast(null as timestamp) as superseded_at,
       cast(null as varchar) as schema_version, cast(null as varchar) as notes
from release_files
union all
select 'releases', null, release, null, null, null, published_at, superseded_at, schema_version, notes from releases
"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed key of (disease, target, release, evidence count) on every association row."""
    a = read_associations(spark, data_dir)
    key = scalar.surrogate_key(["diseaseId", "targetId", "release", "evidenceCount"], legacy_null=True)
    return a.select(*_IDS, key.alias("pair_key"))


def safe_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score plus novelty, NULL counted as zero."""
    a = read_associations(spark, data_dir)
    return a.select(*_IDS, scalar.safe_add(["associationScore", "currentNovelty"]).cast("double").alias("score_plus_novelty"))


def safe_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score minus novelty, NULL counted as zero."""
    a = read_associations(spark, data_dir)
    return a.select(
        *_IDS, scalar.safe_subtract(["associationScore", "currentNovelty"]).cast("double").alias("score_minus_novelty")
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per unit of evidence, NULL on a zero or NULL count."""
    a = read_associations(spark, data_dir)
    return a.select(*_IDS, scalar.safe_divide("associationScore", "evidenceCount").alias("score_per_evidence"))


def width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bucket over [0, 1] in ten steps, with underflow 0 and overflow 11."""
    a = read_associations(spark, data_dir)
    return a.select(*_IDS, scalar.width_bucket("associationScore", 0.0, 1.0, 10).alias("score_bucket"))


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier-safe slugs of disease names."""
    d = read_table(spark, data_dir, "disease_names")
    return d.select("disease_id", scalar.slugify("disease_name").alias("slug"))


def intervals_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, the calendar days it was current (day boundaries crossed)."""
    r = read_table(spark, data_dir, "releases")
    return r.select("release", scalar.intervals_between("published_at", "superseded_at", "day").alias("days_current"))


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integers 1..N, N the number of releases in the calendar."""
    n = read_table(spark, data_dir, "releases").count()
    return series.generate_series(spark, n)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month starts from the first release's month up to, not including, the latest release's month."""
    bounds = read_table(spark, data_dir, "releases").agg(
        F.date_trunc("month", F.min("published_at")).cast("timestamp_ntz").alias("s"),
        F.date_trunc("month", F.max("published_at")).cast("timestamp_ntz").alias("e"),
    ).first()
    return series.date_spine(spark, "month", bounds["s"], bounds["e"])


def _manifest(spark, data_dir):
    return read_table(spark, data_dir, "release_files")


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host part of each landing-manifest URL."""
    return _manifest(spark, data_dir).select("path", "url", urls.url_host("url").alias("url_host"))


def url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path part of each landing-manifest URL."""
    return _manifest(spark, data_dir).select("path", "url", urls.url_path("url").alias("url_path"))


def url_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the query parameter ``id`` of each landing-manifest URL."""
    return _manifest(spark, data_dir).select("path", "url", urls.url_parameter("url", "id").alias("id_value"))


def star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association columns but the history and source file, prefixed 'raw_'."""
    return reshape.star(read_associations(spark, data_dir), except_=["TIMESERIES", "sourcefile"], prefix="raw_")


def nullcheck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disease name dictionary with empty strings as NULL."""
    return reshape.nullcheck_table(read_table(spark, data_dir, "disease_names"))


def unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three association measures as (measure, value) rows."""
    return reshape.unpivot(
        read_associations(spark, data_dir),
        cast_to="double",
        exclude=["diseaseId", "targetId", "release"],
        remove=["timeseries", "sourceFile", "landedAt"],
        field_name="measure",
        value_name="value",
    )


def attach_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing manifest with the current release on every row."""
    current = (
        read_table(spark, data_dir, "releases")
        .where(F.col("superseded_at").isNull())
        .orderBy(F.desc("published_at"), F.desc("release"))
        .select("release")
    )
    return reshape.attach_scalar(_manifest(spark, data_dir), current, "current_release", default="")


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct release values by how many association rows carry each."""
    return reshape.column_values(read_associations(spark, data_dir).select("release"), "release")


def pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per disease, association rows in each release as one column per release."""
    out = reshape.pivot(
        read_associations(spark, data_dir), ["diseaseId"], "release", RELEASES, prefix="rel_", quote_identifiers=False
    )
    return out.select("diseaseId", *[F.col(c).cast("long").alias(c) for c in out.columns[1:]])


def group_by_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean score grouped by the first two output columns (release, disease)."""
    a = read_associations(spark, data_dir).select("release", F.col("diseaseId").alias("disease_id"), "associationScore")
    return reshape.group_by_ordinal(
        a, 2, F.count(F.lit(1)).alias("n_rows"), F.avg("associationScore").alias("mean_score")
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final attempt of every gene lookup batch."""
    return reshape.deduplicate(
        read_table(spark, data_dir, "gene_responses"),
        ["run_id", "batch_no"],
        [F.col("attempt").desc(), F.col("response_id").desc()],
    )


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both name dictionaries as one table over their column superset, tagged by source."""
    rels = {n: read_table(spark, data_dir, n) for n in ("gene_symbols", "disease_names")}
    return unions.union_relations(rels, source_column_name="_source_relation")


def union_by_pattern(spark: SparkSession, data_dir: str, pattern: str = "%_responses") -> DataFrame:
    """Every data-set table whose name matches the pattern, as one tagged table."""
    match = unions.like_to_regex(pattern)
    tables = {n: read_table(spark, data_dir, n) for n in sorted(TABLES) if match.match(n)}
    if not tables:
        raise ValueError(f"no table matches {pattern!r}")
    return unions.union_relations(tables, source_column_name="_source_relation")


def union_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "release") -> DataFrame:
    """Every data-set table whose name starts with the prefix, as one tagged table."""
    return union_by_pattern(spark, data_dir, f"{prefix}%")
