"""Corpus jobs over a folder of tables: each is a function of (spark, folder) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.boilerplate import drop_site_lines, host_of, html_lines
from viewrank.llm.columns import text_or_empty
from viewrank.llm.decontamination import find_benchmark_items
from viewrank.llm.fill_middle import fill_in_middle, restore_middle
from viewrank.llm.mixing import mix_sources
from viewrank.llm.quality import score_quality, train_quality_model
from viewrank.llm.secret_scan import find_secrets, span_labels
from viewrank.llm.sharding import kd_shards, number_slots
from viewrank.llm.simhash import near_duplicates
from viewrank.llm.spans import remove_repeated_spans
from viewrank.llm.substrings import find_repeated_bytes
from viewrank.llm.tokens import Vocabulary, decode_ids, encode_texts, packed_ids
from viewrank.session import materialize
from viewrank.sources.tables import table_path

SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest document id among its near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, distance=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), max_copies=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of near equal bytes, with a gapless slot number in each."""
    sharded = kd_shards(read_table(spark, folder, "documents"), shards=SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return number_slots(materialize(sharded, "sharded"), SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found inside a document, with the share of its shingles found there."""
    found = find_benchmark_items(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    return found.select("doc_id", F.explode("found_items").alias("item")).select("doc_id", "item.*")


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lose passages which another document, or an earlier place, already has."""
    return remove_repeated_spans(read_table(spark, folder, "documents"), run=3, min_words=0)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random-looking tokens in every document, by position."""
    found = read_table(spark, folder, "documents").select("doc_id", find_secrets().alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int):
        # F.filter passes an index to a function of two arguments, so ``kind`` must not be one.
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_labels(known), 256).alias("base_sha256"),
        span_labels(F.col("spans")).alias("spans"),
    )


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its host repeats."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text")
    )
    return drop_site_lines(pages)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when all strings of 200 bytes that occur twice are removed."""
    cut = find_repeated_bytes(read_table(spark, folder, "documents"), length=200)
    return cut.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at two line ends with its middle last, and what restoring it gives."""
    moved = read_table(spark, folder, "documents").select(
        "doc_id", fill_in_middle(F.col("text"), F.col("doc_id"), seed=7, percent=100, spm_percent=50).alias("moved")
    )
    return moved.select(
        "doc_id",
        F.col("moved.lines").alias("n"),
        "moved.form",
        "moved.prefix_chars",
        "moved.middle_chars",
        F.sha2("moved.text", 256).alias("output_sha256"),
        F.sha2(restore_middle(F.col("moved.text"), F.col("moved.form")), 256).alias("restored_sha256"),
    )


def token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, and the bytes that they decode to.

    ``tokenizer_dir`` holds the vocabulary; by default the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = Vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
