"""Exact duplicates, with frequent texts settled before the shuffle.

A text copied into a large share of all documents would send all its rows to one task. A Misra-Gries
summary of the digests therefore names every digest that may hold more than ``SUPPORT`` of the rows
(and never more than 1 / ``SUPPORT`` digests). One more pass finds the size and the winner of each of
them exactly; that table is small by construction, so it is broadcast and its digests never enter the
shuffle. All other digests are grouped by an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rankmart.session import stored
from rankmart.sources.tables import read_table

#: Share of all rows above which a digest counts as frequent; 1 / SUPPORT counters are kept.
SUPPORT = 0.001


def _group_facts(over: WindowSpec | None = None) -> list[Column]:
    """Size, largest id and a row that has it; ``last_row`` stands in where all ids of the group are NULL."""
    facts = {"size": F.count(F.lit(1)), "winner": F.max("id"), "winner_row": F.max_by("row", "id"), "last_row": F.max("row")}
    return [(fact.over(over) if over else fact).alias(name) for name, fact in facts.items()]


def frequent_digests(rows: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Size and winner of at most 1 / ``support`` digests, all those above that share of ``rows`` included.

    The summary may also name rarer digests. That is harmless, since sizes and winners are exact.
    """
    # The summary tells strings apart by value, but not binary values.
    summary = rows.select(F.hex("digest").alias("hex")).stat.freqItems(["hex"], support)
    found = summary.select(F.explode(F.transform("hex_freqItems", F.unhex)).alias("digest"))
    return rows.join(F.broadcast(found), "digest").groupBy("digest").agg(*_group_facts())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: Column | None = None, support: float = SUPPORT) -> DataFrame:
    """Group documents of identical text; of each group the row with the largest id stays.

    ``text`` is the text to compare (default: column ``text`` unchanged; pass an expression to fold case
    or spaces first). Output, one row per input row: ``(id_col, keep_id, group_size, kept, text_sha256)``.
    A NULL text equals an empty one. A NULL id is smaller than any other. Of repeated rows with one id,
    exactly one stays. An empty table gives no rows.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text") if text is None else text, F.lit("")), 256))
    # Written once, so the texts are read a single time and the row numbers hold.
    rows = stored(docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")
    frequent = F.broadcast(stored(frequent_digests(rows, support), "frequent-digests"))
    others = rows.join(frequent, "digest", "left_anti").select("*", *_group_facts(Window.partitionBy("digest")))
    return rows.join(frequent, "digest").unionByName(others).select(
        F.col("id").alias(id_col),
        F.col("winner").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.coalesce("winner_row", "last_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents whose text is identical to another one's, and the one that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
