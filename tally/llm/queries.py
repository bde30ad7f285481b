"""The operators applied to whole tables of a folder, with the settings used in production.

Every function takes a session and a folder of Parquet tables and returns one row for each
document or page, unless its text says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (collocations, common_lines, decontamination, html_text, mixing, ngram_join,
                       personal_data, quality_classifier, quality_rules, sharding, url_filter, warc)
from tally.workspace import fresh_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
SHARDS = 40
URL_RULES = (
    url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"), url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"))


def source_weight(position: int) -> float:
    return SOURCE_WEIGHTS[position % len(SOURCE_WEIGHTS)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of all sources takes from each document, copies counted."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return (mixing.plan_mixture(docs, source_weight, MIX_SHARE)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "places"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return (url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "template", "impurity"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more on five-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of the text rules, and whether a document passes them and its source does."""
    return quality_rules.judge_by_host(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives written from all pages hold of each: payload length and digest, and revisits."""
    archives = fresh_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    page = lambda record: F.split_part(record, F.lit(":"), F.lit(3)).try_cast("long")
    return warc.read_archives(spark, archives).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", F.substring_index("digest", ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and the benchmark items found in them; clean documents don't appear."""
    return decontamination.find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every document to be of bad quality or toxic, and whether it is kept."""
    return quality_classifier.classify_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them stand in ten or more documents, and the digest of the text without those."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return common_lines.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that go beyond chance the most."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))
