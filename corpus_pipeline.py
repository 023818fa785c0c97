"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of the tables, and returns the documents it keeps; the last returns pieces of
packed sequences.  :func:`run` writes every stage's result to the shared checkpoint
folder and goes on from there, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm import decontamination, language_id, packing, secret_scan, simhash
from sparecast.llm.queries import WORD_TOKENIZER
from sparecast.llm.storage import read_table, stored
from sparecast.llm.tokens import tokenizer_path
from sparecast.session import work_dir


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return language_id.keep_known_languages(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand in the benchmark."""
    return _counted(decontamination.remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark")))


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials blacked out."""
    return _counted(secret_scan.redact_secrets(docs, f"{work_dir(spark, 'secrets')}/ledger"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("language identification", language_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("secret redaction", secret_stage),
    ("sequence packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
