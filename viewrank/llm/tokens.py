"""Byte-level BPE encoding and decoding of whole documents, long ones in parallel pieces.

Texts are encoded in the task that reads them. A long text is first cut into overlapping chunks, which
are split into pre-tokens side by side. Where two neighbouring chunks both begin a pre-token at the same place of their
overlap, they agree from there on: the text can be cut there without changing a token. The pieces between
such cuts are encoded on their own and put together again.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewrank.llm.columns import let, text_or_empty, without
from viewrank.session import materialize

# How byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Takes a text as one pre-token.
WHOLE = r"[\s\S]+"
# Characters after a pre-token that the pattern may look at.
LOOK_AHEAD = 2
CHUNK_CHARS = 1 << 15
OVERLAP = 1 << 10
# Runs of white space from this length on would exhaust the encoder's stack.
LONG_SPACE = regex.compile(r"\s{10000,}")


class Vocabulary:
    """A rank file (base64 token and rank on each line), sent to the executors once.

    Rank files hold one line for each token, so their size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as ranks:
            self.ranks = spark.sparkContext.broadcast(ranks.read())


def _merges(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_merges(ranks), special_tokens={})


def encode(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of a text. Strings of special tokens are ordinary text."""
    split, found, at = _encoder(ranks, SPLIT), [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        # All of a run is one pre-token but for its last character, which goes with what follows.
        end = run.end() - (run.end() < len(text))
        whole = _encoder(ranks, WHOLE)
        found += [split.encode_to_numpy(text[at : run.start()]), whole.encode_to_numpy(text[run.start() : end])]
        at = end
    found.append(split.encode_to_numpy(text[at:]))
    return np.concatenate(found) if len(found) > 1 else found[0]


def _encoded(vocabulary: Vocabulary, text: Column) -> Column:
    ranks = vocabulary.ranks

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        rows = [encode(text.as_py(), ranks.value) for text in texts]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        flat = np.concatenate(rows).view(np.int32) if rows else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    # Spark runs a Python function again inside every Python function that takes its result directly.
    return F.coalesce(ids(text), F.array().cast("array<int>"))


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of every token, by id."""
    known = {rank: token for token, rank in _merges(ranks).items()}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for, joined. Null ids give null."""
    ranks = vocabulary.ranks

    @arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        # Looking up the tokens of a whole batch joins their bytes; only each row's end must be found.
        found = _token_bytes(ranks.value).take(rows.flatten())
        _, offsets, data = found.buffers()
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
        at = np.frombuffer(offsets, np.int64)[ends].astype(np.int32)
        joined = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at), data])
        return pc.if_else(rows.is_valid(), joined, None)

    return decoded(ids)


def packed_ids(ids: Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the form in which training data is stored."""

    @arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        return pa.array([None if row.values is None else row.values.to_numpy().astype("<u4").tobytes() for row in rows], pa.binary())

    return packed(ids)


def boundaries(chunk: str, chunk_chars: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where pre-tokens start in a chunk's first ``overlap`` characters, and in those after ``chunk_chars``.

    Both count from the start of their part. The second list leaves out places that text beyond the chunk might move, and
    those behind white space, which splits by what follows it.
    """
    head, tail = [], []
    for token in regex.finditer(SPLIT, chunk):
        at = token.start()
        if at < overlap:
            head.append(at)
        if chunk_chars <= at < chunk_chars + overlap - LOOK_AHEAD and not chunk[at - 1].isspace():
            tail.append(at - chunk_chars)
    return head, tail



def _bounds(chunk: Column, chunk_chars: int, overlap: int) -> Column:
    """:func:`boundaries` as a column, ``head, tail``."""

    @arrow_udf("struct<head:array<int>,tail:array<int>>")
    def found(chunks: pa.Array) -> pa.Array:
        rows = [boundaries(c.as_py(), chunk_chars, overlap) for c in chunks]
        return pa.array([{"head": h, "tail": t} for h, t in rows], pa.struct([(n, pa.list_(pa.int32())) for n in ("head", "tail")]))

    return found(chunk)


def _chunks(text: Column, chunk_chars: int, overlap: int) -> Column:
    """Chunks of ``chunk_chars`` characters, each with the first ``overlap`` of the next behind it."""

    def lengthen(parts: Column) -> Column:
        longer = F.transform(
            parts, lambda part, i: F.concat(part, F.coalesce(F.substring(F.get(parts, i + 1), 1, overlap), F.lit("")))
        )
        # A short last part already stands whole behind the one before it.
        return F.filter(longer, lambda chunk: F.length(chunk) > overlap)

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)), lengthen)


def _encode_long(rows: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int) -> DataFrame:
    """``key, ids`` of the long texts in ``rows`` (``key, text``)."""
    chunks = (
        rows.select("key", F.posexplode(_chunks(F.col("text"), chunk_chars, overlap)).alias("n", "chunk"))
        .repartition("key", "n")
        .withColumn("bounds", _bounds(F.col("chunk"), chunk_chars, overlap))
    )
    chunks = materialize(chunks.select("key", "n", "chunk", "bounds.head", "bounds.tail"), "token-chunks")
    # One short row for each chunk; the text stays where it is.
    inside = Window.partitionBy("key").orderBy("n")
    is_last = F.lead("n").over(inside).isNull()
    agreed = F.array_min(F.array_intersect("tail", F.lead("head").over(inside)))
    cuts = (
        chunks.select("key", "n", is_last.alias("is_last"), agreed.alias("until"))
        .withColumn("since", F.lag("until", 1, 0).over(inside))
        .withColumn("agreed", F.every(F.col("is_last") | F.col("until").isNotNull()).over(Window.partitionBy("key")))
    )
    cuts = materialize(cuts, "token-cuts")
    length = F.when(F.col("is_last"), chunk_chars + overlap).otherwise(chunk_chars + F.col("until") - F.col("since"))
    pieces = (
        chunks.select("key", "n", "chunk")
        .join(cuts.where("agreed"), ["key", "n"])
        .select("key", "n", F.substring(F.col("chunk"), F.col("since") + 1, length).alias("piece"))
    )
    # A pre-token as long as the overlap leaves no place to cut: such a text is one piece.
    unbroken = cuts.where(~F.col("agreed")).select("key").distinct()
    pieces = pieces.unionByName(
        rows.join(unbroken, "key", "left_semi").select("key", F.lit(0).alias("n"), F.col("text").alias("piece"))
    )
    return (
        pieces.select("key", "n", _encoded(vocabulary, F.col("piece")).alias("ids"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("pieces"))
        .select("key", F.flatten("pieces.ids").alias("ids"))
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    into: str = "ids",
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP,
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``into``, an array of integers.

    Each match of :data:`SPLIT` is encoded by itself, and special tokens in a text are ordinary text.
    Texts of more than ``chunk_chars`` and ``overlap`` characters together are encoded in pieces, with the same result.

    Null and empty texts have no ids. Repeated rows stay, each with its ids. Other columns pass
    unchanged, but one named like ``into`` is replaced.
    """
    if not LOOK_AHEAD < overlap <= chunk_chars:
        raise ValueError("the overlap must be longer than the look-ahead and no longer than a chunk")
    columns = [F.col(f"`{c}`") for c in without(docs, [into]).columns]
    rows = docs.select(F.struct(*columns).alias("row"), text_or_empty(text).alias("text"))
    is_long = F.length("text") > chunk_chars + overlap
    short = rows.where(~is_long).select("row", _encoded(vocabulary, F.col("text")).alias("ids"))
    # The key names a stored row, so it stays the same when a lost task is run again.
    long = materialize(rows.where(is_long).withColumn("key", F.monotonically_increasing_id()), "long-texts")
    encoded = _encode_long(long.select("key", "text"), vocabulary, chunk_chars, overlap)
    return short.unionByName(long.join(encoded, "key").select("row", "ids")).select("row.*", F.col("ids").alias(into))
