"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of (spark, docs, tables folder) returning a DataFrame.
:func:`run` writes every stage's result as Parquet in the checkpoint folder and
reads it back as the next stage's documents, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import jobs
from viewrank.llm.columns import whole_row
from viewrank.llm.decontamination import drop_contaminated
from viewrank.llm.mixing import mix_sources, take_copies
from viewrank.llm.quality import score_quality, train_quality_model
from viewrank.llm.sharding import kd_shards
from viewrank.llm.simhash import keep_one_of_each
from viewrank.session import materialize

# Text of a shard at most, near enough: what one training worker reads at a time.
SHARD_BYTES = 64 << 20


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = jobs.read_table(spark, folder, "labels").where(~jobs.is_held_out())
    scored = score_quality(docs.select("doc_id", "text", whole_row(docs)), train_quality_model(docs, labels))
    return scored.where(F.col("score") >= 0.5).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with near-equal fingerprints."""
    return keep_one_of_each(docs, shingle_words=4, distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, jobs.read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each copy that the mix of sources takes."""
    rows = docs.select("doc_id", "text", "source", whole_row(docs))
    return take_copies(mix_sources(rows, weights=(5, 2, 1), max_copies=3)).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard, of near equal bytes; more documents make more shards, not larger ones."""
    return kd_shards(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result has their columns and ``shard``."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
