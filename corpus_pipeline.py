"""From raw documents to packed training sequences.

Toxic documents, exact copies and near copies go; what stays is mixed by source
and packed into sequences of 1024 token ids.  Each stage takes the session, the
documents that the stage before it kept, and the folder of the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import exact_copies, mixing, near_copies, packing, toxicity
from ledgerloom.llm.tables import in_written_order, stored
from ledgerloom.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the stored labels, finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_on(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep one."""
    return near_copies.drop_near_copies(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the weight of their source, in the order of training."""
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences as pieces of documents with their token ids, numbered in the order of training."""
    return packing.pack_documents(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the stored documents; every result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
