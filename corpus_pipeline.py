"""From raw documents to token files: toxic documents and near duplicates go, benchmark passages are cut,
sources are mixed to their target shares, and the result is written as sequences of token ids.

Every stage is a function ``(spark, docs, folder)``; its result is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickshield.llm import contamination, mixing, queries, simhash, token_files, toxicity
from clickshield.session import cut_lineage, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go; the model is learned from the folder's labels."""
    model = queries.learned_toxicity(docs, queries.table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return simhash.keep_one(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of the folder's benchmark items are cut out; documents that are mostly such passages go."""
    return contamination.remove_contamination(docs, queries.table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources get their target shares; a document may be left out or repeated."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents as token files; returns each document's place, length and checksum in them."""
    files = token_files.write_token_files(docs, work_dir(spark, "token-files"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(files)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
