"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage is a function (spark, docs, tables_dir) -> DataFrame. Its result is written as
Parquet and read back as the next stage's ``docs``. All but the last return the columns of
``documents``. A document with a null text has no language and leaves in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondflow.llm import byte_pair, decontamination, language_id, personal_data, simhash
from bondflow.llm.files import saved
from bondflow.operators.common import sized_broadcast

#: Words of the shortest benchmark question that documents are dropped for.
LEAST_WORDS = 5


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language the network recognises."""
    return language_id.keep_identified(docs, language_id.train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by a hash of id and text, so null and repeated ids do no harm; the row
    with the smallest hash stays, and of rows equal in both one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_groups(keyed, shingle_words=3, max_bits=2, id_col="_row")
    groups = saved(groups.select(F.col("doc_id").alias("_row"), "component_id"), "near-duplicates")
    kept = keyed.join(sized_broadcast(groups.where("_row <> component_id").select("_row").distinct()), "_row", "left_anti")
    repeated = saved(groups.where("_row = component_id").groupBy("_row").count().where("count > 1").select("_row"), "near-duplicates")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other numbers, names or units.

    Rows are told apart by a hash of id and text, so of rows with one id only those with a question
    go. Questions under ``LEAST_WORDS`` words are everyday phrases, which clean documents hold, too.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_contamination(keyed.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    leaked = saved(found.where(F.col("n_words") >= LEAST_WORDS).select(F.col("doc_id").alias("_row")).distinct(), "benchmark-questions")
    return keyed.join(sized_broadcast(leaked), "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_span_model(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    tokens = byte_pair.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark questions", drop_benchmark_questions),
    ("mask personal data", mask_personal_data),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
