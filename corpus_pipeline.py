"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns.

Line deduplication removes the very lines that identify a near duplicate or benchmark contamination, so the next two
stages check both the current text and the original text from the input ``documents`` table.

Texts are never truncated, and empty input produces empty output. Filtering is keyed on ``doc_id``: rows with the same
id are kept or dropped together, and rows with a null id are kept.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
import logging
import zlib
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.bpe import encode_and_decode, load_tokenizer
from salesloom.llm.decontamination import search_index
from salesloom.llm.importance import classify_quality
from salesloom.llm.joins import broadcast_if_small, filter_by_keys
from salesloom.llm.leak_index import MatchConfig, index_benchmark
from salesloom.llm.line_dedup import remove_duplicate_lines
from salesloom.llm.near_dedup import near_duplicate_groups
from salesloom.llm.queries import read_table
from salesloom.operators.keyed import project
from salesloom.session import build_session
from salesloom.sources.files import Folder
from salesloom.sources.scratch import (
    materialize,
    save_parquet,
    scratch_folder,
    short_lived_scratch,
)

log = logging.getLogger("salesloom.llm.pipeline")

INPUT_TABLES = ("documents", "labels", "benchmark")
INPUT_FINGERPRINT_NAME = "_input"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled clean as the target distribution.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels")
    return _drop_rejected_docs(
        docs, lambda df: classify_quality(df, labels).filter("NOT kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left with null or blank text, and recompute ``n_chars`` if present."""
    cleaned = remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group, then deduplicate on ``doc_id`` and ``text``.

    Near duplicates share at least 80% of their five-word shingles. Texts without words never match and are kept.
    """
    filtered_docs = _drop_rejected_docs(
        docs,
        lambda df: near_duplicate_groups(df).filter("NOT kept"),
        _originals(docs, sf_dir),
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    deduplicated = filter_by_keys(filtered_docs, duplicate_ids).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_keys(filtered_docs, duplicate_ids, "left_anti").union(deduplicated)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a full benchmark item. Null and empty texts are kept."""
    benchmark_index = index_benchmark(
        read_table(spark, sf_dir, "benchmark"), MatchConfig(partial_share=1)
    )
    return _drop_rejected_docs(
        docs, lambda df: search_index(df, benchmark_index), _originals(docs, sf_dir)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, packed ``token_ids`` and a ``lossless`` round-trip flag.

    Null text is treated as empty and produces no tokens.
    """
    return encode_and_decode(docs, load_tokenizer()).drop("decoded")


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes Parquet under ``output`` or in scratch space, which the next stage reads. Rerunning with the same
    ``output`` resumes after the last completed stage. Raises ``FileExistsError`` if the input files or the tokenizer
    have changed since that output was written.
    """
    output_folder = (
        _init_output_folder(spark, output, sf_dir)
        if output
        else Folder(spark, scratch_folder(spark, "pipeline"))
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_name = _resolve_stage_table(output_folder, name)
        path = f"{output_folder.path}/{table_name}"
        if output_folder.exists(table_name):
            log.info("%s is finished already", path)
            docs = spark.read.parquet(path)
        else:
            log.info("writing %s", path)
            with short_lived_scratch():
                docs = save_parquet(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids. Run again to finish a stopped run."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    encoded = run(build_session(), options.tables, options.output)
    n_docs, n_tokens = encoded.agg(F.count("*"), F.sum("n_tokens")).first()
    log.info("%d documents remain, with %d tokens", n_docs, n_tokens or 0)


def _init_output_folder(spark: SparkSession, output: str, sf_dir: str) -> Folder:
    """Return the output folder after writing or validating a fingerprint of the input file metadata and tokenizer."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    (files_hash,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    tokenizer = load_tokenizer()
    fingerprint = f"{files_hash} {zlib.crc32(repr(tokenizer.tokens.to_pylist()).encode() + tokenizer.merged_ids.tobytes())}"
    folder = Folder(spark, output)
    if not any(map(folder.exists, [INPUT_FINGERPRINT_NAME, *dict(STAGES)])):
        folder.publish_text(INPUT_FINGERPRINT_NAME, fingerprint)
    if (
        not folder.exists(INPUT_FINGERPRINT_NAME)
        or folder.read_text(INPUT_FINGERPRINT_NAME) != fingerprint
    ):
        raise FileExistsError(
            f"{output} holds the results of other input files or another tokenizer"
        )
    return folder


def _resolve_stage_table(output_folder: Folder, stage: str) -> str:
    """Return a stage's output table name. Partial output from interrupted runs is skipped, never read or deleted."""
    names = chain([stage], (f"{stage}-{attempt}" for attempt in count(2)))
    return next(
        name
        for name in names
        if output_folder.exists(f"{name}/_SUCCESS") or not output_folder.exists(name)
    )


def _originals(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the original input documents for ``docs``, matched on ``doc_id`` and the hash of one remaining line."""
    lines = F.split("text", "\n")
    line_hashes = project(
        docs.filter("text != ''"), cut_id="doc_id", mark=F.xxhash64(F.array_max(lines))
    )
    join_condition = (F.col("doc_id") == F.col("cut_id")) & F.exists(
        lines, lambda line: F.xxhash64(line) == F.col("mark")
    )
    originals = read_table(docs.sparkSession, sf_dir, "documents").select(
        "doc_id", "text"
    )
    return originals.join(
        broadcast_if_small(materialize(line_hashes, "marks")),
        join_condition,
        "left_semi",
    )


def _drop_rejected_docs(
    docs: DataFrame,
    find_rejected: Callable[[DataFrame], DataFrame],
    *other_versions: DataFrame,
) -> DataFrame:
    """Drop documents rejected in any version. Only the rejected ids are persisted; intermediate tables are released."""
    folder = scratch_folder(docs.sparkSession, "rejected")
    rejected_id_dfs = []
    for index, version_df in enumerate([docs, *other_versions]):
        with short_lived_scratch():
            rejected_id_dfs.append(
                save_parquet(
                    find_rejected(version_df).select("doc_id"), f"{folder}/{index}"
                )
            )
    return filter_by_keys(docs, reduce(DataFrame.union, rejected_id_dfs), "left_anti")


if __name__ == "__main__":
    main()
