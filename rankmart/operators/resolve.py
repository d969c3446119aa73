"""Name resolution: cut ID lists into lookup batches, call a lookup service per batch on the
executors, and decode the recorded responses into ID -> name dictionaries.

Responses are kept as rows ``(response_id, run_id, batch_no, attempt, requested_ids, status,
body, fetched_at)`` -- one per HTTP attempt -- so decoding is a pure, repeatable Spark job over
recorded data: JSON is parsed with ``from_json`` against a fixed schema, entries are expanded
with array functions inside each row, and the per-ID winner is picked by one aggregation.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rankmart.functions.scalar import strip_unicode
from rankmart.operators.ordering import with_row_index
from rankmart.sources.tables import RESPONSES_SCHEMA

#: Largest batch sent to the gene and disease lookup services.
GENE_BATCH_SIZE = 1000
DISEASE_BATCH_SIZE = 50

DISEASE_BODY_TYPE = "struct<data:struct<diseases:array<struct<id:string,name:string>>>>"

_ENTRY = "struct<id:string,name:string,pos:int>"

_RECORDED = to_arrow_schema(RESPONSES_SCHEMA).insert(0, pa.field("kind", pa.string()))


def batch_ids(ids: DataFrame, size: Column | int, kind_col: str = "kind", id_col: str = "id") -> DataFrame:
    """Cut IDs into batches: within a kind, the i-th ID in code-point order goes to batch i // size.

    Output ``(kind, batch_no, ids)`` with each batch's IDs ascending. Positions come from a
    skew-free global index, and each collected list is bounded by the batch size.
    """
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    indexed = with_row_index(ids.select(kind_col, id_col).distinct(), [F.col(id_col).asc()], "_i", group_cols=[kind_col])
    batched = indexed.withColumn("batch_no", F.floor(F.col("_i") / size_col).cast("long"))
    return batched.groupBy(kind_col, "batch_no").agg(F.sort_array(F.collect_list(id_col)).alias("ids"))


def final_attempts(responses: DataFrame) -> DataFrame:
    """The last attempt (highest attempt, then response_id) of every (run_id, batch_no).

    An aggregation with ``max_by`` rather than a window: partial aggregation keeps one candidate
    per batch per task before the shuffle.
    """
    cols = [c for c in responses.columns if c not in ("run_id", "batch_no")]
    winner = F.max_by(F.struct(*cols), F.struct("attempt", "response_id")).alias("w")
    return responses.groupBy("run_id", "batch_no").agg(winner).select("run_id", "batch_no", "w.*")


def _whole_body(kind: str) -> Column:
    """The response body as one JSON value of a type; NULL if it is none or text follows it. As the
    only item of an array, a value with text behind it does not parse."""
    items = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<{kind}>")
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def _gene_name(key: Column, value: Column) -> Column:
    given, value = value, F.from_json(value, "struct<display_name:string,external_name:string>")
    display = F.nullif(strip_unicode(F.substring_index(value["display_name"], " [", 1)), F.lit(""))
    external = F.nullif(value["external_name"], F.lit(""))
    return F.when(given.isNull(), F.lit("")).otherwise(F.coalesce(display, external, key))


def with_gene_entries(responses: DataFrame, out: str = "entries") -> DataFrame:
    """Add ``out``: the decoded ``array<struct<id, name, pos>>`` of each gene response row.

    A 200 with a JSON object body gives one entry per key (a JSON null entry gives ''); IDs absent
    from the body get none. A non-200, or a body that is not one JSON object and nothing else, gives
    '' to every requested ID. Each entry is parsed on its own: one of another type has no names and
    gets its ID, and the others keep theirs.
    """
    # Parse each body once, in its own projection, before the entries are derived from it.
    parsed_df = responses.withColumn("_parsed", _whole_body("map<string,string>"))
    parsed = F.col("_parsed")
    decoded = F.transform(
        F.map_entries(parsed), lambda e: F.struct(e["key"].alias("id"), _gene_name(e["key"], e["value"]).alias("name"), F.lit(0).alias("pos"))
    )
    blank = F.transform(F.col("requested_ids"), lambda i: F.struct(i.alias("id"), F.lit("").alias("name"), F.lit(0).alias("pos")))
    entries = F.when((F.col("status") == 200) & parsed.isNotNull(), decoded).otherwise(F.coalesce(blank, F.array().cast(f"array<{_ENTRY}>")))
    return parsed_df.withColumn(out, entries).drop("_parsed")


def gene_entries(final: DataFrame) -> DataFrame:
    """Decode final gene attempts into ``(ensembl_id, gene_symbol, fetched_at, response_id, pos)``
    (see ``with_gene_entries``)."""
    return explode_entries(with_gene_entries(final), "ensembl_id", "gene_symbol")


def explode_entries(df: DataFrame, id_col: str, name_col: str, entries: str = "entries") -> DataFrame:
    """One row per decoded entry: ``(id_col, name_col, fetched_at, response_id, pos)``."""
    return df.select("fetched_at", "response_id", F.inline(entries)).select(
        F.col("id").alias(id_col), F.col("name").alias(name_col), "fetched_at", "response_id", "pos"
    )


def disease_entries(final: DataFrame) -> DataFrame:
    """Decode final disease attempts into ``(disease_id, disease_name, fetched_at, response_id, pos)``.

    For a 200, items of ``data.diseases`` (NULL data, list or body count as empty; NULL items and
    items without an id are skipped) give (id, name) with a NULL name as ''; requested IDs not
    returned get ''; unrequested returned IDs are kept. ``pos`` is the item's place, so a later
    duplicate of an ID wins. A non-200 gives '' to every requested ID.
    """
    # Parse each body once, in its own projection, before the entries are derived from it.
    final = final.withColumn(
        "_items",
        F.filter(
            F.coalesce(
                _whole_body(DISEASE_BODY_TYPE)["data"]["diseases"], F.array().cast("array<struct<id:string,name:string>>")
            ),
            lambda x: x.isNotNull() & x["id"].isNotNull(),
        ),
    )
    items = F.col("_items")
    returned = F.transform(items, lambda x, i: F.struct(x["id"].alias("id"), F.coalesce(x["name"], F.lit("")).alias("name"), i.alias("pos")))
    requested = F.coalesce(F.col("requested_ids"), F.array().cast("array<string>"))
    missing = F.transform(
        F.array_except(requested, F.transform(items, lambda x: x["id"])),
        lambda i: F.struct(i.alias("id"), F.lit("").alias("name"), F.lit(-1).alias("pos")),
    )
    blank = F.transform(requested, lambda i: F.struct(i.alias("id"), F.lit("").alias("name"), F.lit(-1).alias("pos")))
    entries = F.when(F.col("status") == 200, F.concat(returned, missing)).otherwise(blank)
    return final.select("fetched_at", "response_id", F.inline(entries)).select(
        F.col("id").alias("disease_id"), F.col("name").alias("disease_name"), "fetched_at", "response_id", "pos"
    )


def latest_per_id(entries: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One row per ID: the name from the latest fetched_at, ties to the higher response_id, then
    the later item of the same response."""
    winner = F.max_by(F.col(name_col), F.struct("fetched_at", "response_id", "pos"))
    return entries.groupBy(id_col).agg(winner.alias(name_col))


def decode_gene_symbols(responses: DataFrame) -> DataFrame:
    """Gene ID -> symbol dictionary from raw gene lookup responses (latest response per ID wins)."""
    return latest_per_id(gene_entries(final_attempts(responses)), "ensembl_id", "gene_symbol")


def decode_disease_names(responses: DataFrame) -> DataFrame:
    """Disease ID -> name dictionary from raw disease lookup responses (latest response per ID wins)."""
    return latest_per_id(disease_entries(final_attempts(responses)), "disease_id", "disease_name")


def coverage(requested_ids: DataFrame, dictionary: DataFrame, id_col: str, name_col: str, found_if: Column) -> DataFrame:
    """One row ``(found, total)``: requested IDs, and those whose dictionary name satisfies ``found_if``.

    ``requested_ids`` has one column of IDs (duplicates are collapsed); IDs without a dictionary
    row are not found.
    """
    ids = requested_ids.select(F.col(requested_ids.columns[0]).alias(id_col)).distinct()
    joined = ids.join(dictionary.select(id_col, name_col), id_col, "left")
    return joined.agg(
        F.count_if(F.coalesce(found_if, F.lit(False))).cast("long").alias("found"), F.count(F.lit(1)).cast("long").alias("total")
    )


@dataclass(frozen=True)
class Pace:
    """How a lookup service wants to be called: at most ``attempts`` times per batch, waiting
    ``backoff_seconds`` times the attempt's number after a rate limit, and ``pause_seconds`` between batches."""

    backoff_seconds: float
    pause_seconds: float
    attempts: int = 3


PACES = {"target": Pace(30.0, 0.5), "disease": Pace(10.0, 0.3)}


def resolve_batches(
    batches: DataFrame,
    send: Callable[[dict], tuple[int, str | None]],
    run_id: int,
    paces: Mapping[str, Pace] = PACES,
    concurrency: int = 4,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send each batch ``(kind, batch_no, ids)`` to its lookup service and record every attempt.

    ``send(request) -> (status, body)`` is called on the executors, so it must be picklable. A request
    is the batch as a dict, further columns included, with the number of the ``attempt``. A 429 is
    tried again as the kind's pace allows; any other status ends the batch. Batches are spread over
    ``concurrency`` tasks, which bounds the request rate. Output rows are recorded responses with their
    ``kind``. Write them before decoding: computing them again would repeat the requests.
    """
    schema = f"kind string, {RESPONSES_SCHEMA.simpleString()[7:-1]}"

    def attempts(request: dict, pace: Pace) -> Iterator[dict]:
        for attempt in range(1, pace.attempts + 1):
            status, body = send({**request, "attempt": attempt})
            yield {
                "kind": request["kind"], "run_id": run_id, "batch_no": request["batch_no"], "attempt": attempt,
                "requested_ids": request["ids"], "status": int(status), "body": body, "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            }
            if status != 429:
                return
            sleep(pace.backoff_seconds * attempt)

    def call(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (r for batch in requests for r in batch.to_pylist()):
            pace = paces[request["kind"]]
            yield pa.RecordBatch.from_pylist(list(attempts(request, pace)), schema=_RECORDED)
            sleep(pace.pause_seconds)

    called = batches.repartition(concurrency, "kind", "batch_no").mapInArrow(call, schema)
    return called.withColumn("response_id", F.xxhash64("run_id", "kind", "batch_no", "attempt"))
