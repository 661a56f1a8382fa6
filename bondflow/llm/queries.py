"""The corpus operators over stored tables: one function (spark, tables_dir) per job."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondflow.llm import (
    byte_pair, chat_format, compression_quality, conversation_repair, decontamination, language_id, personal_data, quality_rules, ranked_search,
    simhash, token_packing, url_filter, warc,
)
from bondflow.llm.conversations import in_batches, row_values
from bondflow.llm.files import saved
from bondflow.llm.sampling import sample_by_hash
from bondflow.session import run_dir

URL_RULES = [
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]
#: Labelled documents of each label from which the quality classifier takes its texts.
LABELS_CHOSEN = 3000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(of: int) -> Column:
    """Splits documents by their id into folds that don't change with the corpus."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base and learned quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, _table(spark, tables_dir, "labels")))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "dropped_by"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a network trained on two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), run_dir(spark, "archives"))
    return warc.read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokens = byte_pair.encode_texts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), with_decoded=True)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and by a list of the hosts that serve junk text."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_of_junk(pages))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, and where all of it lies.

    The four counts and ``base_sha256`` cover what the strict formats match; ``spans`` also
    lists what the model adds.
    """
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(docs))
    by_format = F.filter("spans", lambda s: s["by_format"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_format, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(by_format), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = _table(spark, tables_dir, "labels").where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    # A bounded number of ids goes to the texts, so that no text is shuffled.
    chosen = sample_by_hash(labels.withColumn("order", F.xxhash64("doc_id")), "quality", LABELS_CHOSEN).drop("order")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = compression_quality.train_compression_model(texts, label_counts=counts)
    return compression_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, each with the questions found in it."""
    return decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token-id matrices and list where each piece of them lies."""
    return token_packing.write_packed(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), run_dir(spark, "packed-tokens"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each conversation."""
    plans = saved(conversation_repair.plan_repairs(turns), "repair-plans")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

        def found() -> Iterator[tuple]:
            for conv_id, rows in groupby(row_values(batches), key=lambda r: r[0]):
                digest, between = hashlib.sha256(), ""
                for _, role, text in rows:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv_id, digest.hexdigest()

        return in_batches(found(), schema)

    repaired = conversation_repair.apply_repairs(turns, plans).select("conv_id", "role", "text")
    digested = repaired.mapInArrow(digests, "conv_id bigint, repaired_sha256 string")
    # A conversation of which nothing is left has no rows to digest.
    same = plans["conv_id"].eqNullSafe(digested["conv_id"])
    return plans.join(digested, same, "left").select(plans["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Chat records as formatted for training, with digests of the turns and of the learned texts as
    read back from the formatted text."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = ("conv_id", "n_turns", "loss_chars", "formatted_chars")
        schema = pa.schema([*((n, pa.int64()) for n in numbers), ("turns_sha256", pa.string()), ("loss_sha256", pa.string())])

        def found() -> Iterator[tuple]:
            for conv_id, rows in groupby(row_values(batches), key=lambda r: r[0]):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = length = 0
                for _, _, formatted, loss in rows:
                    length += len(formatted)
                    for role, text in chat_format.read_turns(formatted):
                        turns.update(f"{role}\n{text}\n".encode())
                        n_turns += 1
                    for span in loss:
                        said = chat_format.unescaped(formatted[span["start"] : span["end"]])
                        learned.update(said.encode())
                        loss_chars += len(said)
                yield conv_id, n_turns, loss_chars, length, turns.hexdigest(), learned.hexdigest()

        return in_batches(found(), schema)

    formatted = chat_format.format_turns(chat_format.canonical_turns(records))
    return formatted.mapInArrow(
        digests, "conv_id bigint, n_turns bigint, loss_chars bigint, formatted_chars bigint, turns_sha256 string, loss_sha256 string"
    )


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), most=50)
