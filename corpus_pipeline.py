"""Prepare a corpus for training: filter, deduplicate, clean and pack documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.credentials import find_secrets, redact_live_secrets
from tracelens.llm.decontamination import find_benchmark_passages, is_contaminated
from tracelens.llm.packing import TOKENIZER_FILE, pack_documents
from tracelens.llm.similarity_join import shingle_groups
from tracelens.llm.tables import free_name, number_rows, read_table
from tracelens.llm.toxicity import fit_toxicity, score_toxicity, training_rows
from tracelens.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the word models, learnt from `labels`, do not call toxic."""
    models, weights = fit_toxicity(training_rows(docs, read_table(spark, data_dir, "labels")))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, models, weights, name=score).where(
        F.col(score) < 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first row of each group of near copies, whatever the ids of its documents."""
    row = free_name(docs, "row_number")
    numbered = number_rows(docs, row)
    copies = shingle_groups(numbered, row).where(F.col("component_id") != F.col(row)).select(row)
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than the tolerated share."""
    row = free_name(docs, "row_number")
    numbered = number_rows(docs, row)
    found = find_benchmark_passages(numbered, read_table(spark, data_dir, "benchmark"), row)
    tainted = found.where(is_contaminated()).select(row)
    return numbered.join(tainted, row, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced by a mark."""
    clean = redact_live_secrets(docs, find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs.select("doc_id", "text"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
