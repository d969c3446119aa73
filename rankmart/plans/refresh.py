"""Name refresh: request lists and batches from the mart, decoding of recorded lookup responses
into the two seed dictionaries, coverage reports, and an audit of the lookup runs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators import checks, lookups, resolve
from rankmart.plans.mart import top_ranking
from rankmart.session import work_path
from rankmart.sources.seeds import read_seed, write_seed
from rankmart.sources.tables import read_table

log = logging.getLogger(__name__)

#: Takes a request to a lookup service and gives the reply's status and body.
Sender = Callable[[dict], tuple[int, str | None]]

RESOLVER_BATCH_OUTCOMES_SQL = """
with r as (
    select 'gene' as kind, * from gene_responses
    union all select 'disease', * from disease_responses
), f as (
    select kind, run_id, batch_no, status, len(requested_ids) as n_ids,
           row_number() over (partition by kind, run_id, batch_no order by attempt desc, response_id desc) as rn
    from r
), g as (
    select kind, run_id, batch_no, count(*) as attempts, count(*) filter (where status = 429) as rate_limited,
           min(fetched_at) as first_fetched_at, max(fetched_at) as last_fetched_at
    from r group by kind, run_id, batch_no
)
select g.kind, g.run_id, g.batch_no, g.attempts, g.rate_limited, f.status as final_status,
       cast(f.n_ids as integer) as n_ids, f.status = 200 as resolved, g.first_fetched_at, g.last_fetched_at
from g join f on g.kind = f.kind and g.run_id = f.run_id and g.batch_no = f.batch_no and f.rn = 1
"""

#: DuckDB statement of the decoded gene dictionary (last attempt per batch, latest response per ID).
#: The strip class lists the characters Python counts as whitespace.
DECODED_GENE_SYMBOLS_SQL = r"""
with f as (
    select * from (
        select *, row_number() over (partition by run_id, batch_no order by attempt desc, response_id desc) as rn
        from gene_responses) where rn = 1
), p as (
    select f.*, coalesce(status = 200 and case when json_valid(body) then json_type(body) = 'OBJECT' end, false) as is_obj from f
), pairs as (
    select p.response_id, p.fetched_at, e.key as id, e.value as v from p, json_each(case when p.is_obj then p.body else '{}' end) as e where p.is_obj
), decoded as (
    select response_id, fetched_at, id,
           case when json_type(v) = 'NULL' then ''
                else coalesce(
                    nullif(regexp_replace(split_part(coalesce(v ->> 'display_name', ''), ' [', 1), '^[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), ''),
                    nullif(coalesce(v ->> 'external_name', ''), ''),
                    id) end as name
    from pairs
), blank as (
    select response_id, fetched_at, unnest(requested_ids) as id, '' as name from p where not is_obj
), entries as (select * from decoded union all select * from blank)
select id as ensembl_id, name as gene_symbol from (
    select *, row_number() over (partition by id order by fetched_at desc, response_id desc) as k from entries
) where k = 1
"""
REFRESH_GENE_SYMBOLS_SQL = DECODED_GENE_SYMBOLS_SQL
GENE_COVERAGE_SQL = """
with decoded as (""" + DECODED_GENE_SYMBOLS_SQL + """),
ranked as (
    select targetId as target_id,
           rank() over (partition by diseaseId order by associationScore desc) as r
    from associations where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), ids as (select distinct target_id from ranked where r <= 20)
select cast(count(*) filter (where d.gene_symbol <> '' and not starts_with(d.gene_symbol, 'ENSG')) as bigint) as found,
       cast(count(*) as bigint) as total
from ids left join decoded d on ids.target_id = d.ensembl_id
"""
CHECK_EQUALITY_SQL = """
with decoded as (""" + DECODED_GENE_SYMBOLS_SQL + """),
a as (select ensembl_id, gene_symbol from gene_symbols),
b as (select ensembl_id, gene_symbol from decoded)
(select 'a_minus_b' as which_diff, * from (select * from a except select * from b))
union all
(select 'b_minus_a', * from (select * from b except select * from a))
"""

#: DuckDB statement of the decoded disease dictionary (last attempt per batch, latest response per ID).
DECODED_DISEASE_NAMES_SQL = """
with f as (
    select * from (
        select *, row_number() over (partition by run_id, batch_no order by attempt desc, response_id desc) as rn
        from disease_responses) where rn = 1
), p as (
    select f.*, case when status = 200 and json_valid(body) then json_extract(body, '$.data.diseases') end as ds from f
), idx as (
    select p.response_id, p.fetched_at, p.requested_ids, p.status, p.ds, unnest(range(cast(coalesce(json_array_length(p.ds), 0) as bigint))) as pos from p
), items as (
    select response_id, fetched_at, pos, json_extract(ds, '$[' || pos || ']') as item from idx
), returned as (
    select response_id, fetched_at, pos, item ->> 'id' as id, coalesce(item ->> 'name', '') as name
    from items where json_type(item) = 'OBJECT' and item ->> 'id' is not null
), requested as (
    select response_id, fetched_at, status, unnest(requested_ids) as id from p
), missing as (
    select q.response_id, q.fetched_at, -1 as pos, q.id, '' as name from requested q
    where q.status <> 200 or not exists (select 1 from returned r where r.response_id = q.response_id and r.id = q.id)
), entries as (
    select response_id, fetched_at, pos, id, name from returned
    union all select response_id, fetched_at, pos, id, name from missing
)
select id as disease_id, name as disease_name from (
    select *, row_number() over (partition by id order by fetched_at desc, response_id desc, pos desc) as k from entries
) where k = 1
"""
REFRESH_DISEASE_NAMES_SQL = DECODED_DISEASE_NAMES_SQL
DISEASE_COVERAGE_SQL = """
with decoded as (""" + DECODED_DISEASE_NAMES_SQL + """),
ids as (
    select distinct diseaseId as disease_id from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
)
select cast(count(*) filter (where d.disease_name is not null and d.disease_name <> '') as bigint) as found,
       cast(count(*) as bigint) as total
from ids left join decoded d on ids.disease_id = d.disease_id
"""
CHECK_CARDINALITY_EQUALITY_SQL = """
with decoded as (""" + DECODED_DISEASE_NAMES_SQL + """),
a as (select disease_id as value, count(*) as num_rows from disease_names group by 1),
b as (select disease_id as value, count(*) as num_rows from decoded group by 1)
(select * from a except select * from b) union all (select * from b except select * from a)
"""

BATCH_IDS_SQL = """
with kept as (
    select diseaseId as disease_id, targetId as target_id, associationScore as s from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), mart as (
    select * from (select *, rank() over (partition by disease_id order by s desc) as r from kept) where r <= 20
), ids as (
    select distinct 'target' as kind, target_id as id from mart
    union select distinct 'disease', disease_id from mart
), idx as (
    select kind, id, row_number() over (partition by kind order by id) - 1 as i from ids
)
select kind, cast(floor(i / case when kind = 'target' then 1000 else 50 end) as bigint) as batch_no,
       list(id order by id) as ids
from idx group by 1, 2
"""


def gene_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded gene dictionary (not written)."""
    return resolve.decode_gene_symbols(read_table(spark, data_dir, "gene_responses"))


def disease_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded disease dictionary (not written)."""
    return resolve.decode_disease_names(read_table(spark, data_dir, "disease_responses"))


def _mart_ids(spark, data_dir, column):
    return top_ranking(spark, data_dir).select(column)


def gene_coverage(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """How many mart target IDs the refreshed dictionary (or ``names``) resolved to real gene symbols."""
    found = (F.col("gene_symbol") != F.lit("")) & ~F.col("gene_symbol").startswith("ENSG")
    names = gene_dictionary(spark, data_dir) if names is None else names
    return resolve.coverage(_mart_ids(spark, data_dir, "target_id"), names, "ensembl_id", "gene_symbol", found)


def disease_coverage(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """How many mart disease IDs the refreshed dictionary (or ``names``) resolved to non-empty names."""
    found = F.col("disease_name") != F.lit("")
    names = disease_dictionary(spark, data_dir) if names is None else names
    return resolve.coverage(_mart_ids(spark, data_dir, "disease_id"), names, "disease_id", "disease_name", found)


def _write_and_read(dictionary: DataFrame, path: str, id_col: str, name_col: str) -> DataFrame:
    write_seed(dictionary, path, id_col)
    seed = read_seed(dictionary.sparkSession, path, id_col, name_col)
    # The CSV round trip turns '' into NULL; decoded names are never NULL, so restore ''.
    return seed.select(id_col, F.coalesce(F.col(name_col), F.lit("")).alias(name_col))


def _log_coverage(what: str, coverage: DataFrame) -> None:
    row = coverage.first()
    log.info("%s refresh: resolved %d of %d requested mart IDs", what, row["found"], row["total"])


def refresh_gene_symbols(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decode gene responses, replace the gene seed CSV, log coverage, and return the seed."""
    seed = _write_and_read(gene_dictionary(spark, data_dir), output or work_path(spark, "gene_symbols_seed"), "ensembl_id", "gene_symbol")
    _log_coverage("gene", gene_coverage(spark, data_dir, seed))
    return seed


def refresh_disease_names(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decode disease responses, replace the disease seed CSV, log coverage, and return the seed."""
    seed = _write_and_read(disease_dictionary(spark, data_dir), output or work_path(spark, "disease_names_seed"), "disease_id", "disease_name")
    _log_coverage("disease", disease_coverage(spark, data_dir, seed))
    return seed


def batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's distinct IDs cut into lookup requests (1,000 genes or 50 diseases each)."""
    ids = lookups.distinct_ids(top_ranking(spark, data_dir))
    size = F.when(F.col("kind") == "target", F.lit(resolve.GENE_BATCH_SIZE)).otherwise(F.lit(resolve.DISEASE_BATCH_SIZE))
    return resolve.batch_ids(ids, size)


def _record_responses(requests: DataFrame, send: Sender, root: str, run_id: int, wave: int, **sending) -> tuple[DataFrame, DataFrame]:
    """Send the requests in waves, each stored before the next one starts; returns the stored requests and
    responses. What an earlier, interrupted call of the same run has stored is not asked for again."""
    spark = requests.sparkSession
    asked, answered = f"{root}/requests", f"{root}/responses"
    try:
        requests = spark.read.parquet(asked)
    except AnalysisException:
        requests.write.mode("overwrite").parquet(asked)
        requests = spark.read.parquet(asked)
    waves = max(1, -(-requests.count() // wave))
    for number in range(waves):
        due = requests.where(F.pmod(F.xxhash64("kind", "batch_no"), F.lit(waves)) == number)
        try:
            due = due.join(spark.read.parquet(answered).select("kind", "batch_no"), ["kind", "batch_no"], "left_anti")
        except AnalysisException:
            log.info("run %d: nothing recorded yet", run_id)
        resolve.resolve_batches(due, send, run_id, **sending).write.mode("append").parquet(answered)
    return requests, spark.read.parquet(answered)


def resolve_names(
    requests: DataFrame, send: Sender, output: str | None = None, run_id: int = 1, wave: int = 200, **sending
) -> DataFrame:
    """Look up the names of all requested IDs and write both dictionaries.

    ``requests`` are batches ``(kind, batch_no, ids)``; ``send`` and ``sending`` are those of
    ``operators.resolve.resolve_batches``. Every attempt is stored under ``output`` before anything is
    decoded, in waves of about ``wave`` batches, so a job that is started again with the same
    ``output`` and ``run_id`` goes on where it stopped. The dictionaries ``gene_symbols`` and
    ``disease_names`` are CSV seeds in the same folder, replaced in full. Found and requested IDs of
    each kind are logged. Output: ``(kind, id, name, attempts, status)`` for every requested ID, the
    name '' where the lookup failed or knew none.
    """
    root = output or work_path(requests.sparkSession, "names")
    requests, responses = _record_responses(requests, send, f"{root}/run-{run_id}", run_id, wave, **sending)
    genes = _write_and_read(resolve.decode_gene_symbols(responses.where("kind = 'target'")), f"{root}/gene_symbols", "ensembl_id", "gene_symbol")
    diseases = _write_and_read(resolve.decode_disease_names(responses.where("kind = 'disease'")), f"{root}/disease_names", "disease_id", "disease_name")
    names = genes.select(F.lit("target").alias("kind"), "*").union(diseases.select(F.lit("disease"), "*")).toDF("kind", "id", "name")
    outcome = responses.groupBy("kind", "batch_no").agg(F.max("attempt").alias("attempts"), F.max_by("status", "attempt").alias("status"))
    asked = requests.select("kind", "batch_no", F.explode("ids").alias("id")).join(outcome, ["kind", "batch_no"])
    resolved = asked.join(names, ["kind", "id"], "left").select("kind", "id", F.coalesce("name", F.lit("")).alias("name"), "attempts", "status")
    real = (F.col("name") != "") & ~((F.col("kind") == "target") & F.col("name").startswith("ENSG"))
    for row in resolved.groupBy("kind").agg(F.count_if(real).alias("found"), F.count(F.lit(1)).alias("total")).collect():
        log.info("%s names: found %d of %d requested IDs", row["kind"], row["found"], row["total"])
    return resolved


def resolve_mart_names(spark: SparkSession, data_dir: str, send: Sender, output: str | None = None, run_id: int = 1) -> DataFrame:
    """Look up names for every target and disease ID in the mart (see ``resolve_names``)."""
    return resolve_names(batch_ids(spark, data_dir), send, output, run_id)


def resolver_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, rate limiting and final status of every gene and disease lookup batch."""
    both = read_table(spark, data_dir, "gene_responses").withColumn("kind", F.lit("gene")).unionByName(
        read_table(spark, data_dir, "disease_responses").withColumn("kind", F.lit("disease"))
    )
    final = F.max_by(F.struct("status", F.size("requested_ids").alias("n")), F.struct("attempt", "response_id"))
    out = both.groupBy("kind", "run_id", "batch_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == 429).cast("long").alias("rate_limited"),
        final.alias("f"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return out.select(
        "kind",
        "run_id",
        "batch_no",
        "attempts",
        "rate_limited",
        F.col("f.status").alias("final_status"),
        F.col("f.n").cast("int").alias("n_ids"),
        (F.col("f.status") == 200).alias("resolved"),
        "first_fetched_at",
        "last_fetched_at",
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between the stored gene seed and the freshly decoded dictionary."""
    return checks.check_equality(
        read_table(spark, data_dir, "gene_symbols"), gene_dictionary(spark, data_dir), compare_columns=["ensembl_id", "gene_symbol"]
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease IDs whose occurrence counts differ between the stored seed and the decoded dictionary."""
    return checks.check_cardinality_equality(
        read_table(spark, data_dir, "disease_names"), "disease_id", disease_dictionary(spark, data_dir), "disease_id"
    )
