"""Mining the assistant's answers: structured parses, target mentions and a check of each
mentioned target against the mart of the disease the question was about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.functions.answers import answer_lines, parse_answers, targets
from rankmart.functions.scalar import round_half_away
from rankmart.operators.phrases import longest_phrase
from rankmart.operators.stats import hypergeometric_tail
from rankmart.plans.lookups import MART_CTE_SQL
from rankmart.plans.mart import TARGET_RANKINGS_SQL, mart_plan, qualifying_rows
from rankmart.plans.trends import release_calendar, top_k_per_release
from rankmart.session import stored
from rankmart.sources.tables import read_associations, read_table

#: DuckDB statements of the answer queries. DuckDB's regular expressions are ASCII by default,
#: so the Unicode classes are spelled out: digits are \p{Nd}, word characters [\p{L}\p{N}_], and
#: whitespace the characters Python counts as whitespace.
ANSWER_LINES_SQL = r"""
lines as (
    select answer_id, disease_id,
           list_filter(
               list_transform(string_split(coalesce(answer, ''), chr(10)), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')),
               lambda x: x <> '') as lines
    from agent_answers
), tagged as (
    select answer_id, disease_id, lines, list_transform(lines, lambda x: regexp_matches(x, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)')) as hits from lines
)"""
PARSE_AGENT_ANSWERS_SQL = r"""with 
lines as (
    select answer_id, disease_id,
           list_filter(
               list_transform(string_split(coalesce(answer, ''), chr(10)), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')),
               lambda x: x <> '') as lines
    from agent_answers
), tagged as (
    select answer_id, disease_id, lines, list_transform(lines, lambda x: regexp_matches(x, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)')) as hits from lines
), f as (
    select *, coalesce(list_position(hits, true), 0) as first from tagged
)
select answer_id,
       coalesce(list_filter(lines, lambda x, i: not hits[i] and (first = 0 or i < first) and length(x) > 20)[-1], '') as summary,
       list_transform(list_filter(lines, lambda x, i: hits[i]),
                      lambda x: {'gene': regexp_extract(x, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 1), 'ensembl_id': regexp_extract(x, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 2),
                                 'score': try_cast(regexp_extract(x, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 3) as double)}) as targets,
       list_filter(lines, lambda x, i: not hits[i] and (not (first = 0 or i < first) or length(x) <= 20)) as notes
from f
"""
EXTRACT_ANSWER_TARGETS_SQL = "with " + ANSWER_LINES_SQL + r""", targets as (
    select answer_id, disease_id, list_filter(lines, lambda x, i: hits[i]) as tl from tagged
), u as (
    select answer_id, disease_id, generate_subscripts(tl, 1) as pos, unnest(tl) as line from targets
)
select answer_id, cast(pos as integer) as target_pos, regexp_extract(line, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 1) as gene,
       regexp_extract(line, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 2) as ensembl_id, try_cast(regexp_extract(line, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 3) as double) as score
from u
"""
ANSWER_HALLUCINATION_AUDIT_SQL = MART_CTE_SQL + ", " + ANSWER_LINES_SQL + r""", targets as (
    select answer_id, disease_id, list_filter(lines, lambda x, i: hits[i]) as tl from tagged
), u as (
    select answer_id, disease_id, generate_subscripts(tl, 1) as pos, unnest(tl) as line from targets
), m as (
    select answer_id, disease_id, cast(pos as integer) as target_pos, regexp_extract(line, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 1) as gene,
           regexp_extract(line, '^\p{Nd}+[.)][\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+([\p{L}\p{N}_]+)[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]*\(?(ENSG\p{Nd}+)?\)?.*?(\p{Nd}+\.\p{Nd}+)', 2) as ensembl_id from u
), keys as (
    select disease_id, 'id:' || target_id as k, min(rank_within_disease) as r from mart group by 1, 2
    union all
    select disease_id, 'sym:' || gene_symbol, min(rank_within_disease) from mart group by 1, 2
)
select m.answer_id, m.target_pos, m.gene, m.ensembl_id,
       case when m.disease_id is null then null else k.r is not null end as in_mart, k.r as mart_rank
from m left join keys k
  on k.disease_id = m.disease_id
 and k.k = case when m.ensembl_id <> '' then 'id:' || m.ensembl_id else 'sym:' || m.gene end
"""

#: DuckDB statement of the stored questions with their top ten targets.
ANSWER_STORED_QUESTIONS_SQL = r"""
with mart as (""" + TARGET_RANKINGS_SQL + r"""),
names as (
    select disease_id, list_transform(regexp_extract_all(disease_name, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)) as w
    from (select distinct disease_id, disease_name from mart)
), asked as (
    select answer_id, disease_id, ' ' || array_to_string(list_transform(regexp_extract_all(question, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)), ' ') || ' ' as q
    from agent_answers
), named as (
    select answer_id, first(n.disease_id order by len(w) desc, n.disease_id) as disease_id
    from asked a join names n on a.disease_id is null and len(w) > 0 and contains(q, ' ' || array_to_string(w, ' ') || ' ')
    group by answer_id
), places as (
    select *, row_number() over (partition by disease_id order by rank_within_disease, target_id, evidence_count desc) as place from mart
), lists as (
    select disease_id, list(struct_pack(rank := rank_within_disease, gene_symbol := gene_symbol, target_id := target_id,
        association_score := case when isnan(association_score) then association_score else round(association_score * 10000) / 10000 end,
        evidence_count := evidence_count) order by place) as targets
    from places where place <= 10 group by disease_id
)
select a.answer_id, coalesce(a.disease_id, n.disease_id) as disease_id, coalesce(l.targets, []) as targets
from asked a left join named n on a.answer_id = n.answer_id
left join lists l on l.disease_id = coalesce(a.disease_id, n.disease_id)
"""

#: DuckDB statement of the answers that newer releases made outdated.
FIND_OUTDATED_ANSWERS_SQL = r"""
with about as (select answer_id, disease_id from (""" + ANSWER_STORED_QUESTIONS_SQL + r""")),
dated as (
    select answer_id, (select r.release from releases r where r.published_at <= a.asked_at order by r.published_at desc, r.release desc limit 1) as asked_release
    from agent_answers a
), ranked as (
    select release, diseaseId as disease_id, targetId as target_id, rank() over (partition by release, diseaseId order by associationScore desc) as r
    from associations where associationScore > 0.1 and evidenceCount > 2
), tops as (
    select release, disease_id, list(distinct target_id) as targets from ranked where r <= 10 group by all
), sides as (
    select answer_id, about.disease_id, asked_release, coalesce(o.targets, []) as old, coalesce(n.targets, []) as new
    from about join dated using (answer_id)
    left join tops o on o.disease_id = about.disease_id and o.release = asked_release
    left join tops n on n.disease_id = about.disease_id and n.release = (select release from releases order by published_at desc, release desc limit 1)
), moved as (
    select *, list_sort(list_filter(new, lambda x: not list_contains(old, x))) as targets_entered,
           list_sort(list_filter(old, lambda x: not list_contains(new, x))) as targets_left from sides
)
select answer_id, disease_id, asked_release, targets_entered, targets_left, len(targets_entered) + len(targets_left) > 0 as outdated from moved
"""

#: DuckDB statement of the diseases that the targets of an answer hit more often than chance would.
ENRICHED_DISEASES_SQL = r"""
with pairs as (
    select distinct diseaseId as disease_id, targetId as target_id from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), totals as (
    select count(distinct target_id) as t, count(distinct disease_id) as d from pairs
), sizes as (
    select disease_id, count(*) as m from pairs group by 1
), named as (
    select distinct answer_id, ensembl_id as target_id from (""" + EXTRACT_ANSWER_TARGETS_SQL + r""")
    where ensembl_id in (select target_id from pairs)
), sets as (
    select answer_id, count(*) as n from named group by 1
), hits as (
    select answer_id, disease_id, count(*) as k from named join pairs using (target_id) group by all
), tested as (
    select answer_id, disease_id, k, n, m, d, least(1.0, list_sum(list_transform(range(k, least(n, m) + 1), lambda i:
        case when n - i > t - m then 0 else exp(
            lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1) + lgamma(t - m + 1) - lgamma(n - i + 1) - lgamma(greatest(t - m - n + i, 0) + 1)
            - lgamma(t + 1) + lgamma(n + 1) + lgamma(t - n + 1)) end))) as p
    from hits join sets using (answer_id) join sizes using (disease_id), totals
), ratios as (
    select *, p * d / count(*) over (partition by answer_id order by p) as ratio from tested
)
select answer_id, disease_id, k as overlap, n as set_size, m as disease_size, p as p_value,
       least(1.0, min(ratio) over (partition by answer_id order by p desc)) as q_value
from ratios
"""


def parse_agent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per answer: summary line, numbered targets and remaining notes."""
    answers = read_table(spark, data_dir, "agent_answers").select("answer_id", "answer")
    return parse_answers(answers, "answer", "p").select("answer_id", "p.summary", "p.targets", "p.notes")


def answer_targets(answers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per numbered target line: answer_id, target_pos (1-based), gene, ensembl_id, score."""
    keep = keep or []
    exploded = answers.select("answer_id", *keep, F.posexplode(targets(answer_lines("answer"))).alias("pos", "t"))
    return exploded.select(
        "answer_id",
        (F.col("pos") + 1).cast("int").alias("target_pos"),
        "t.gene",
        "t.ensembl_id",
        "t.score",
        *keep,
    )


def extract_answer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked target mentions mined from the answers table."""
    return answer_targets(read_table(spark, data_dir, "agent_answers"))


def audit_mentions(mentions: DataFrame, mart: DataFrame) -> DataFrame:
    """Check target mentions ``(answer_id, target_pos, gene, ensembl_id, disease_id)`` against a mart.

    A mention matches a mart row of its disease by Ensembl ID when it has one, else by exact gene
    symbol. Both kinds of key are put in one column so the check is a single equi-join on
    (disease, key) against a table reduced to one row per key (so mentions are never multiplied).
    """
    mart_keys = mart.select(
        "disease_id",
        F.explode(F.array(F.concat(F.lit("id:"), "target_id"), F.concat(F.lit("sym:"), "gene_symbol"))).alias("_key"),
        "rank_within_disease",
    ).groupBy("disease_id", "_key").agg(F.min("rank_within_disease").alias("_rank"))
    key = F.when(F.col("ensembl_id") != "", F.concat(F.lit("id:"), "ensembl_id")).otherwise(F.concat(F.lit("sym:"), "gene"))
    m = mentions.withColumn("_key", key)
    joined = m.join(mart_keys, ["disease_id", "_key"], "left")
    return joined.select(
        "answer_id",
        "target_pos",
        "gene",
        "ensembl_id",
        F.when(F.col("disease_id").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_rank").isNotNull()).alias("in_mart"),
        F.col("_rank").cast("long").alias("mart_rank"),
    )


def answer_hallucination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target named in an answer, checked against the mart of the answer's disease."""
    mentions = answer_targets(read_table(spark, data_dir, "agent_answers"), keep=["disease_id"])
    return audit_mentions(mentions, mart_plan(spark, data_dir))


def top_target_lists(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """The first ``top_n`` mart rows of every disease as one array, ``(disease_id, targets)``.

    The cut is planned before the shuffle, so ties at the top of a large disease stay where they are.
    """
    first = Window.partitionBy("disease_id").orderBy("rank_within_disease", "target_id", F.desc("evidence_count"))
    top = mart.withColumn("place", F.row_number().over(first)).where(F.col("place") <= int(top_n))
    target = F.struct(
        F.col("rank_within_disease").alias("rank"), "gene_symbol", "target_id", round_half_away("association_score", 4).alias("association_score"), "evidence_count"
    )
    ordered = F.array_sort(F.collect_list(F.struct("place", target.alias("target"))))
    return top.groupBy("disease_id").agg(ordered["target"].alias("targets"))


def question_diseases(questions: DataFrame, mart: DataFrame) -> DataFrame:
    """The disease that each question ``(answer_id, question, disease_id)`` is about, as ``(answer_id, disease_id)``.

    A question without a ``disease_id`` is about the mart disease with the longest name in it, if any.
    """
    names = mart.select(F.col("disease_id").alias("named"), "disease_name").distinct()
    open_questions = questions.where(F.col("disease_id").isNull())
    named = longest_phrase(open_questions, names, "question", "disease_name", "named")
    told = open_questions.join(named, "question", "left").select("answer_id", F.col("named").alias("disease_id"))
    return questions.where(F.col("disease_id").isNotNull()).select("answer_id", "disease_id").unionByName(told)


def answer_questions(questions: DataFrame, mart: DataFrame, top_n: int = 10) -> DataFrame:
    """The top targets of the disease that each question ``(answer_id, question, disease_id)`` is about.

    Output, one row per question: ``(answer_id, disease_id, targets)``; without a disease, or without mart rows
    of it, the list is empty.
    """
    about = question_diseases(questions, mart)
    lists = top_target_lists(mart, top_n)
    return about.join(lists, "disease_id", "left").select("answer_id", "disease_id", F.coalesce("targets", F.array().cast(lists.schema["targets"].dataType)).alias("targets"))


def answer_stored_questions(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Run the ranking tool over all stored questions at once."""
    return answer_questions(read_table(spark, data_dir, "agent_answers"), mart_plan(spark, data_dir), top_n)


def outdated_answers(answers: DataFrame, about: DataFrame, rankings: DataFrame, releases: DataFrame) -> DataFrame:
    """Compare the top targets when each question was asked with those of the last release.

    ``about`` names the disease of each ``answer_id``; ``rankings`` holds the top rows of every release. The
    release of a question is the last one published by then; before the first one, nothing was ranked. Without
    a disease both lists are empty.
    """
    dated = answers.select("answer_id", "asked_at", release_calendar(releases).scalar().alias("calendar"))
    known = F.filter("calendar", lambda r: r["published_at"] <= F.col("asked_at"))
    dated = dated.select("answer_id", *[F.try_element_at(c, F.lit(-1))["release"].alias(name) for c, name in ((known, "asked_release"), (F.col("calendar"), "last_release"))])
    tops = rankings.groupBy("disease_id", "release").agg(F.collect_set("target_id").alias("targets"))
    # One row per disease, with the targets of each release: questions of all dates find it by one join.
    tops = tops.groupBy("disease_id").agg(F.map_from_entries(F.collect_list(F.struct("release", "targets"))).alias("tops"))
    both = about.join(dated, "answer_id").join(tops, "disease_id", "left")

    def top(release: str) -> Column:
        return F.coalesce(F.col("tops")[F.col(release)], F.array().cast("array<string>"))

    both = both.withColumns({"old": top("asked_release"), "new": top("last_release")})
    both = both.withColumns({"targets_entered": F.array_sort(F.array_except("new", "old")), "targets_left": F.array_sort(F.array_except("old", "new"))})
    moved = (F.size("targets_entered") > 0) | (F.size("targets_left") > 0)
    return both.select("answer_id", "disease_id", "asked_release", "targets_entered", "targets_left", moved.alias("outdated"))


def find_outdated_answers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Find stored answers whose disease has other top targets by now."""
    answers = read_table(spark, data_dir, "agent_answers")
    about = question_diseases(answers, mart_plan(spark, data_dir))
    return outdated_answers(answers, about, top_k_per_release(read_associations(spark, data_dir), top_n), read_table(spark, data_dir, "releases"))


def enrichment(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Diseases that share more targets with a set than chance would give it.

    ``sets`` has distinct rows ``(set_id, target_id)``, ``pairs`` distinct rows ``(disease_id, target_id)``; targets
    of no disease are left out of the sets. Output, for each set and disease with a common target: their sizes
    and ``overlap``, ``p_value`` (hypergeometric) and ``q_value`` (false discovery rate over all diseases).
    """
    sizes = pairs.groupBy("disease_id").agg(F.count(F.lit(1)).alias("disease_size"))
    targets = pairs.select("target_id").distinct()
    n_targets, n_diseases = targets.agg(F.count(F.lit(1))).scalar(), sizes.agg(F.count(F.lit(1))).scalar()
    known = sets.join(targets, "target_id", "left_semi")
    hits = known.join(pairs, "target_id").groupBy("set_id", "disease_id").agg(F.count(F.lit(1)).alias("overlap"))
    hits = hits.join(known.groupBy("set_id").agg(F.count(F.lit(1)).alias("set_size")), "set_id").join(sizes, "disease_id")
    # Few combinations of the three numbers occur, so each probability is computed once.
    numbers = ["overlap", "set_size", "disease_size"]
    chances = hits.select(*numbers).distinct().withColumn("total", n_targets)
    chances = chances.select(*numbers, hypergeometric_tail(F.col("overlap"), F.col("set_size"), F.col("disease_size"), F.col("total")).alias("p_value"))
    by_chance = Window.partitionBy("set_id").orderBy("p_value")
    ratio = F.col("p_value") * n_diseases / F.count(F.lit(1)).over(by_chance.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tested = hits.join(chances, numbers).withColumn("ratio", ratio)
    q_value = F.least(F.lit(1.0), F.min("ratio").over(by_chance.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
    return tested.select("set_id", "disease_id", *numbers, "p_value", q_value.alias("q_value"))


def enriched_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the diseases that stand out in the target set of each stored answer.

    Answers that name the same targets share one test.
    """
    pairs = stored(qualifying_rows(spark, data_dir).select("disease_id", "target_id").distinct(), "pairs")
    named = answer_targets(read_table(spark, data_dir, "agent_answers")).where("ensembl_id <> ''")
    per_answer = stored(named.groupBy("answer_id").agg(F.array_sort(F.collect_set("ensembl_id")).alias("set_id")), "sets")
    sets = per_answer.select("set_id").distinct().select("set_id", F.explode("set_id").alias("target_id"))
    return per_answer.join(enrichment(sets, pairs), "set_id").drop("set_id")
