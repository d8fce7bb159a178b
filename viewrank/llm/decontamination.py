"""Finding benchmark items inside documents by containment of their word shingles.

Items are partitioned by their number of shingles, and all items of a partition have MinHash sketches of one size: their
smallest shingle hashes. An item of n shingles that a document contains to the share t misses at most (1 - t) n of
them there, so with more than that many hashes in the sketch, the document must have one of them. A document is sketched for
every partition by the hashes as small as those of its items. Its sketch so grows with its length, and a
40-word item is found in a text of any length. What shares a hash is verified by all shingles of the two texts.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewrank.llm.columns import whole_row, without
from viewrank.session import materialize

_WORD = re.compile(r"\w+")
# Leading bits of a hash by which documents know the hashes of a partition: 65,536 flags for each, however many items it has.
FLAG_BITS = 16

_SKETCH = "array<struct<partition:int,hash:bigint>>"
_SKETCH_ARROW = pa.list_(pa.struct([("partition", pa.int32()), ("hash", pa.int64())]))


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*[words[i:] for i in range(width)]))


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A uniform 64-bit hash of every run of ``width`` words."""
    total = max(0, len(word_hashes) - width + 1)
    mixed = np.zeros(total, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ word_hashes[i : i + total]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def partition_of(shingles: int, width: int) -> int:
    """Partition of items with so many distinct shingles of ``width`` words: sizes up to the next power of two share one."""
    return width * 64 + shingles.bit_length()


def sketch_size(partition: int, threshold: float) -> int:
    """Hashes that no text with ``threshold`` of an item's shingles can all miss, for the largest items of a partition."""
    largest = (1 << partition % 64) - 1
    return largest - math.ceil(threshold * largest - 1e-9) + 1


def _item_sketch(text: Column, shingle_words: int, threshold: float) -> Column:
    def sketch(text: str) -> list[dict]:
        words = _words(text)
        if not words:
            return []
        width = min(shingle_words, len(words))
        hashes = np.unique(_shingle_hashes(np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64), width))
        partition = partition_of(len(hashes), width)
        smallest = hashes[: sketch_size(partition, threshold)].view(np.int64)
        return [{"partition": partition, "hash": h} for h in smallest.tolist()]

    @arrow_udf(_SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        return pa.array([sketch(t.as_py()) for t in texts], _SKETCH_ARROW)

    return sketches(text)


def _document_sketch(text: Column, flags: dict[int, np.ndarray]) -> Column:
    """The hashes of a text that can be in the sketch of an item, by partition."""

    @arrow_udf(_SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        known, out = _WordHashes(), []
        for text in texts:
            words = np.array([known[w] for w in _words(text.as_py())], dtype=np.uint64)
            found, hashes = [], {}
            for partition, flagged in flags.items():
                width = partition // 64
                if width not in hashes:
                    hashes[width] = _shingle_hashes(words, width)
                here = hashes[width]
                kept = np.unique(here[flagged[here >> np.uint64(64 - FLAG_BITS)]]).view(np.int64)
                found.extend({"partition": partition, "hash": h} for h in kept.tolist())
            out.append(found)
        return pa.array(out, _SKETCH_ARROW)

    return sketches(text)


def _containment(text: Column, item: Column, shingle_words: int) -> Column:
    """The share of an item's distinct shingles that a text has."""

    @arrow_udf("double")
    def shares(texts: pa.Array, items: pa.Array) -> pa.Array:
        last, by_width, out = None, {}, []
        for text, item in zip(texts, items):
            # A document's candidates follow one another.
            text, item_words = text.as_py(), _words(item.as_py())
            if text != last:
                last, by_width = text, {}
            width = min(shingle_words, len(item_words))
            if width not in by_width:
                by_width[width] = _shingles(_words(text), width)
            wanted = _shingles(item_words, width)
            out.append(len(wanted & by_width[width]) / len(wanted))
        return pa.array(out, pa.float64())

    return shares(text, item)


def _text_key(text: Column) -> Column:
    """16 bytes that stand for a text, so that the tables of what was found stay small beside the texts."""
    return F.unhex(F.md5(text.cast("string")))


def _found(docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """``text_key, found_items`` of every different text that contains an item."""
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("item"), _text_key(F.col("text")).alias("item_key")
    )
    item_texts = items.select("item_key", "item").distinct()
    sketches = materialize(
        item_texts.select("item_key", F.explode(_item_sketch(F.col("item"), shingle_words, threshold)).alias("s")).select("item_key", "s.*"),
        "item-sketches",
    )
    flags = {}
    heads = sketches.groupBy("partition").agg(F.collect_set(F.shiftrightunsigned("hash", 64 - FLAG_BITS)).alias("heads"))
    for row in heads.collect():
        flags[row["partition"]] = np.zeros(1 << FLAG_BITS, dtype=bool)
        flags[row["partition"]][row["heads"]] = True

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("string").alias("text"))
    hashes = texts.select(_text_key(F.col("text")).alias("text_key"), F.explode(_document_sketch(F.col("text"), flags)).alias("s"))
    candidates = materialize(
        hashes.select("text_key", "s.*").join(sketches, ["partition", "hash"]).select("text_key", "item_key").distinct(),
        "benchmark-candidates",
    )
    share = _containment(F.col("text"), F.col("item"), shingle_words)
    contained = (
        texts.withColumn("text_key", _text_key(F.col("text")))
        .join(candidates, "text_key")
        .join(item_texts, "item_key")
        .select("text_key", "item_key", share.alias("containment"))
        .where(F.col("containment") >= threshold - 1e-9)
        .distinct()
    )
    each = F.struct("item_id", "containment")
    return materialize(
        contained.join(items.select("item_key", "item_id"), "item_key")
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(each)).alias("found_items")),
        "benchmark-found",
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``docs`` with ``found_items``: the benchmark items (``item_id``, ``containment``) inside each text.

    An item counts as inside when the text has at least ``threshold`` of its distinct shingles of
    ``shingle_words`` words. Case, punctuation and white space do not matter. An item of fewer
    words is one shingle; one without words is never found. Null and empty texts contain
    nothing. Repeated items are each reported. An input column named ``found_items`` is replaced.

    ``docs`` is read three times. Item sketches are a table that is joined with the few document hashes that can match, so
    neither the driver nor a task holds the benchmark: only a fixed number of flags for each partition goes to all tasks.
    """
    found = _found(docs, benchmark, shingle_words, threshold)
    rows = without(docs, ("found_items",)).select(whole_row(without(docs, ("found_items",))), _text_key(F.col("text")).alias("text_key"))
    none = F.array().cast(found.schema["found_items"].dataType)
    return rows.join(found, "text_key", "left").select("row.*", F.coalesce("found_items", none).alias("found_items"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``docs`` without those that contain a benchmark item; columns are unchanged."""
    found = _found(docs, benchmark, shingle_words, threshold).select("text_key")
    rows = docs.select(whole_row(docs), _text_key(F.col("text")).alias("text_key"))
    return rows.join(found, "text_key", "left_anti").select("row.*")
