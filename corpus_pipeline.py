"""Prepare a text corpus for training: filter, deduplicate, mask and pack its documents.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet and read
back as the next stage's documents, so a lost executor costs one stage at most. All stages but the
last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmart.llm.jaccard import keep_one_of_each_group
from rankmart.llm.packing import pack_kept_documents
from rankmart.llm.pii import mask_documents
from rankmart.llm.quality import keep_good_documents
from rankmart.llm.toxicity import drop_toxic_documents
from rankmart.session import work_path
from rankmart.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_documents),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns where each piece is packed."""
    docs, root = read_table(spark, data_dir, "documents"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
