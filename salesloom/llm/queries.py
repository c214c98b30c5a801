"""Queries that run each corpus operator on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text). Queries return digests in place of large operator outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import (
    bpe,
    decontamination,
    importance,
    licenses,
    line_dedup,
    quality_rules,
    sharding,
    warc,
)
from salesloom.llm.columns import text_or_empty
from salesloom.llm.near_dedup import near_duplicate_groups
from salesloom.llm.packing import tokenize_and_split, pack_pieces
from salesloom.llm.sketches import MinHashConfig
from salesloom.llm.token_counts import build_length_histogram
from salesloom.llm.word_bpe import load_word_tokenizer
from salesloom.operators.keyed import project
from salesloom.sources.scratch import materialize, scratch_folder

SHARDS = 24
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item and report the largest overlap for each."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 1 of an earlier line."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length with its document count, quantile and the tokens retained at that context length."""
    return build_length_histogram(
        read_table(spark, folder, "documents"), bpe.load_tokenizer()
    )


def quality_by_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weights and whether resampling toward the clean labelled set keeps it."""
    return importance.classify_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHashConfig(shingle_words=4)
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def quality_by_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether both it and its host pass the quality rules."""
    results = quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, "failed_rules", "host", "host_failure_rate", "host_blocked"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count with digests of its token ids and decoded text."""
    encoded = bpe.encode_and_decode(
        read_table(spark, folder, "documents"), bpe.load_tokenizer()
    )
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return project(encoded, "doc_id", "n_tokens", **digests)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, returning each one's shard, slot and text checksum."""
    return project(
        sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS),
        "doc_id",
        "size",
        text_crc32=F.crc32(text_or_empty()),
        law=F.lit("bytes"),
        shard="shard",
        slot="slot",
        grown_shard=F.lit(None).cast("int"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back."""
    files = warc.write_archives(
        read_table(spark, folder, "pages"), scratch_folder(spark, "warc")
    )
    digests = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = project(
        warc.read_archives(files), "record_id", "record_type", "refers_to", **digests
    )
    resolved = warc.resolve_revisits(
        materialize(records, "warc-digests"), list(digests)
    )
    page_id = warc.extract_page_id("record_id").alias("page_id")
    refers_to = warc.extract_page_id("refers_to").alias("refers_to")
    return resolved.select(page_id, *digests, "record_type", refers_to)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"), load_word_tokenizer(), END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
