"""Named corpus queries: functions of ``(spark, folder)`` over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.llm import (contamination, hilbert, language, main_text, mixing, passages, simhash, token_files, topk,
                             toxicity, whitening)
from clickshield.session import work_dir


def id_share(column: str, parts: int) -> Column:
    """Which of ``parts`` shares a row belongs to, by the CRC-32 of its id; null ids are in none."""
    return F.crc32(F.encode(F.col(column).cast("string"), "UTF-8")) % parts


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents, cut from a Hilbert curve through source, language and size."""
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "source", "lang")
    placed = hilbert.hilbert_shards(rows, ["source", "lang", "size"], ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the component of near duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document occur in benchmark items, and in which."""
    found = contamination.find_contamination(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product with each hundredth one."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, read back: each document's place, length and checksum."""
    files = token_files.write_token_files(table(spark, folder, "documents"), work_dir(spark, "token-files"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                          remembered=350_000)
    return token_files.read_token_files(files)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with given shares of the sources takes from each document."""
    return mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words or more that occur elsewhere, and a digest of the rest."""
    return passages.cut_repeats(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents and held out for the others."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_share("doc_id", 4) == 2, F.lit(False))
    profiles = language.learn_languages(documents.where(~held_out))
    found = language.predict_language(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of the labels but a fifth, which stay for tests."""
    return toxicity.learn_toxicity(documents, labels.where(id_share("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, and the sentences that make it so."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = toxicity.score_toxicity(documents, learned_toxicity(documents, table(spark, folder, "labels")))
    return found.select("doc_id", F.coalesce(id_share("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every vector."""
    return whitening.whiten_embeddings(table(spark, folder, "embeddings"))
