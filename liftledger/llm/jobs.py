"""The corpus operators applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document with counts
and digests that show what the operator did. ``data_dir`` holds ``documents``
(doc_id, text, lang, source), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.llm import language, mixing, pieces, quality, vector_codes
from liftledger.llm.decontamination import find_test_texts, index_words, words_in
from liftledger.llm.near_duplicates import near_duplicate_classes
from liftledger.llm.personal_data import KINDS, find_personal_data, spans_text
from liftledger.llm.repeated_bytes import drop_repeated_bytes
from liftledger.llm.repeated_phrases import drop_repeated_phrases

PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_model_path() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    rows = mixing.with_copies(documents(spark, data_dir).select("doc_id", "text", "source"))
    return rows.select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "source")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality.judge(documents(spark, data_dir).select("doc_id", "text", "lang", "source"), ["doc_id"])


def piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them."""
    model_path = model_path or piece_model_path()
    ids = pieces.encode_texts(documents(spark, data_dir).select("doc_id", "text"), model_path)
    ids = ids.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(F.array_join("ids", ","), 256)})
    return pieces.decode_ids(ids, model_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, named by its least doc_id."""
    return near_duplicate_classes(documents(spark, data_dir)).select("doc_id", "class_id")


def language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text, learned from four fifths of the labelled documents."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    # A document without an id is never learned from.
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0)
    trees = language.learn(docs.where("not held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), trees)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data, by fixed patterns and by all means."""
    rows = find_personal_data(documents(spark, data_dir).select("doc_id", "text"), ["doc_id"])
    fixed = F.filter("spans", lambda s: s["fixed"])
    # A second parameter of the function would be the span's place in the array.
    number = lambda rank: F.size(F.filter(fixed, lambda s: s["rank"] == rank)).cast("long")
    counts = [number(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS, 1)]
    return rows.select("doc_id", *counts, F.sha2(spans_text(fixed), 256).alias("base_sha256"),
                       spans_text(F.col("spans")).alias("spans"))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the phrases that occur earlier."""
    rows = drop_repeated_phrases(documents(spark, data_dir))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the byte strings that occur more than once."""
    rows = drop_repeated_bytes(documents(spark, data_dir))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector and how far it is from the vector."""
    return vector_codes.code_report(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark texts, and of which texts."""
    tests = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    rows = find_test_texts(index_words(documents(spark, data_dir)), tests)
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"])))
    n_hit = words_in(F.col("passages"))
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
