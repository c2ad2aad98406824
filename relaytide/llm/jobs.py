"""Jobs over a folder of tables: each reads the whole table its operator is meant for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.llm import (
    code_length, credentials, decontamination, language, licenses, near_duplicates, packing, pages, quality, tokens, urls,
)
from relaytide.llm.text import bucket


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed-rule verdict and adaptive verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged, name = quality.judge(docs, keep_text=False)
    q = F.col(name)
    return judged.select("doc_id", *[q[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per credential pattern and the place of each span."""
    docs, name = credentials.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col(name)

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"] < credentials.KINDS.index("entropy"))
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(credentials.describe(base), 256).alias("base_sha256"), credentials.describe(spans).alias("spans"),
                       count("entropy"))


def count_document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, name = tokens.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                       F.col(name).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names, notices and identifier tags in every document."""
    docs, name = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", f"{name}.*")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = bucket(F.col("doc_id"), 5) == 0
    network = language.learn_languages(docs.where(~held_out))
    found, name = language.identify_languages(docs.drop("lang"), network)
    return found.select("doc_id", held_out.alias("held_out"), F.col(name)["lang"].alias("lang_pred"), F.col(name)["score"].alias("score"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in verbatim benchmark passages, and the items they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found, name = decontamination.find_benchmark(docs, _table(spark, folder, "benchmark"))
    hit, items = decontamination.hit_words(F.col(name)["spans"]), F.col(name)["items"]
    return found.select("doc_id", F.col(name)["n_words"].alias("n_words"), hit.alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size(items) > 0).alias("contaminated"), F.col(name)["longest"].alias("longest_match"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or of each of its pieces, in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to, and its links."""
    return near_duplicates.join_similar(_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under models learned from six sevenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = bucket(F.col("doc_id"), 7) == 2
    return code_length.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"),
        "score", "bits_per_byte")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    found, name = pages.extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col(name).alias("text"), F.length(name).cast("bigint").alias("n_chars"))


def judge_page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by its address."""
    found, name = urls.filter_urls(_table(spark, folder, "pages").select("page_id", "url"))
    return found.select("page_id", *[F.col(name)[c].alias(c) for c in ("host", "path", "rule", "verdict", "pattern")])
