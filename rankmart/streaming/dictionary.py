"""Keeping the gene symbol dictionary current from a stream of lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmart.operators import resolve
from rankmart.session import work_path
from rankmart.sources.tables import RESPONSES_SCHEMA, landing_path
from rankmart.streaming.common import read_landing, run


def final_attempt_state(responses: DataFrame) -> DataFrame:
    """Streaming aggregation keeping, per (run_id, batch_no), the decoded entries of the attempt
    with the highest (attempt, response_id) -- so a late-arriving older attempt never replaces a
    newer one. Responses are decoded before the aggregation, so the state holds the compact
    (id, name) entries rather than raw response bodies."""
    decoded = resolve.with_gene_entries(responses).select("run_id", "batch_no", "attempt", "response_id", "fetched_at", "entries")
    return resolve.final_attempts(decoded)


def dictionary_stream(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, file_glob: str = "*.parquet", trigger: dict | None = None
):
    """Keep ``table`` equal to the dictionary decoded from the final attempts seen so far.

    Keyed state (one row per lookup batch) lives in the checkpoint. Each micro-batch decodes the
    complete set of final attempts and replaces the table, which is the upsert of every ID whose
    winning response changed, and stays correct when a batch's final attempt no longer names an
    ID that an earlier attempt did.
    """

    def publish(final: DataFrame, _epoch: int) -> None:
        entries = resolve.explode_entries(final, "ensembl_id", "gene_symbol")
        decoded = resolve.latest_per_id(entries, "ensembl_id", "gene_symbol")
        decoded.write.mode("overwrite").parquet(table)

    state = final_attempt_state(read_landing(spark, source_dir, RESPONSES_SCHEMA, file_glob))
    writer = state.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, trigger)


def stream_decode_gene_responses(spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the dictionary stream over the data folder's gene responses and return the table."""
    root = work_path(spark, "stream_gene_dictionary")
    table = table or f"{root}/gene_symbols"
    dictionary_stream(spark, landing_path(data_dir, "gene_responses"), table, checkpoint or f"{root}/checkpoint")
    return spark.read.parquet(table).select("ensembl_id", "gene_symbol")
