"""Removing long byte strings that occur more than once in a corpus.

The strings that start at successive bytes of a text are grouped by anchors: the
anchor of a string is its smallest hashed 32-byte gram, so equal strings have the same anchor
wherever they stand, and about 85 successive strings share one. Only strings whose
anchor gram occurs elsewhere can repeat. Most of those lie inside a longer repeat and are settled
together, by comparing the whole stretch that shares the anchor. At the edges of repeats, the suffixes of
all stretches with the same gram are sorted (:mod:`viewrank.llm.suffixes`), and equal neighbours are repeats.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewrank.llm.suffixes import equal_runs
from viewrank.session import materialize

GRAM = 32
# Bytes of a text whose anchors are found at a time, which bounds the memory a long text needs.
BLOCK = 1 << 20
# Different stretches with one gram whose suffixes one task sorts; if there are more, Spark groups them by hash, in pieces.
SORT_LIMIT = 64
# Successive starts in a piece: about the root of those in a stretch, so that there are as few pieces as starts in one.
PIECE = 13
_SEGMENTS = "text_key long, gram long, first int, last int, anchor int, stretch long"
_BODIES = "text_key long, gram long, first int, last int, anchor int, body binary"
_BODIES_ARROW = pa.schema(
    [("text_key", pa.int64()), ("gram", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]
    + [("anchor", pa.int32()), ("body", pa.binary())]
)
_STARTS_ARROW = pa.list_(pa.struct([("text_key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
_PIECES = "text_key long, gram long, first int, core long, piece long, strings array<bigint>"
_PIECES_ARROW = pa.schema(
    [("text_key", pa.int64()), ("gram", pa.int64()), ("first", pa.int32()), ("core", pa.int64())]
    + [("piece", pa.int64()), ("strings", pa.list_(pa.int64()))]
)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes at every position, built from those of 1, 2, 4, 8 and 16 bytes."""
    h, factor = data.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < GRAM:
        h = h[:-step] * factor + h[step:]
        factor = factor * factor
        step *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def anchored_stretches(data: bytes, length: int):
    """``(gram, first, last, anchor)``: starts ``first`` to ``last``, whose ``length``-byte strings share an anchor."""
    for offset in range(0, len(data) - length + 1, BLOCK):
        part = np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - offset), offset)
        with np.errstate(over="ignore"):
            grams = _gram_hashes(part)
        # The upper half of the hash decides, and among equal ones the leftmost position.
        low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width, reach = length - GRAM + 1, 1
        while reach * 2 <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if width > reach:
            low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
        anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        yield grams[anchor[first]].view(np.int64), first + offset, last + offset, anchor[first] + offset


def cut_pieces(first: int, last: int, anchor: int, length: int):
    """The starts ``first`` to ``last`` in pieces of up to ``PIECE``, bounded at equal distances from the anchor.

    Equal strings stand in the same piece of their stretches. Yields the first and last start of each piece, and
    the slice of bytes that all strings of such a piece share.
    """
    while first <= last:
        near = anchor - (anchor - first) // PIECE * PIECE
        yield first, min(last, near), slice(near, near - PIECE + 1 + length)
        first = near + 1


def shared_starts(members: list[dict], length: int) -> list[dict]:
    """The starts in each stretch whose strings another one of ``members`` has too, as ranges.

    Only pieces whose shared bytes another stretch has can repeat, and equal pieces repeat as a whole. The suffixes
    that start in the others are sorted by their first ``length`` bytes, which brings equal ones together.
    """
    alike = defaultdict(lambda: defaultdict(list))
    for m in members:
        body, offset = m["body"], m["first"]
        for first, last, core in cut_pieces(0, m["last"] - offset, m["anchor"] - offset, length):
            alike[body[core]][body[first : last + length]].append((m["text_key"], offset + first, offset + last))
    found, suffixes = [], []
    for pieces in alike.values():
        for piece, places in pieces.items():
            if len(places) > 1:
                found.extend(places)
            if len(pieces) > 1:
                key, first, last = places[0]
                suffixes.extend((piece[i : i + length], (key, first + i)) for i in range(last - first + 1))
    found.extend((key, at, at) for run in equal_runs(suffixes) if len(run) > 1 for _, (key, at) in run)
    return [{"text_key": key, "first": first, "last": last} for key, first, last in found]


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def cut_bytes(data: bytes, starts: list[tuple[int, int]], length: int) -> dict:
    """What is left of ``data`` without the strings that start in any of ``starts``, ranges of first and last."""
    spans: list[list[int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([first, last + length])
    kept, at = hashlib.sha256(), 0
    for start, end in spans:
        kept.update(data[at:start])
        at = end
    kept.update(data[at:])
    return {
        "n_bytes": len(data),
        "n_removed": sum(b - a for a, b in spans),
        "removed": [{"start": a, "end": b} for a, b in spans],
        "kept_sha256": kept.hexdigest(),
    }


_CUT = "struct<n_bytes:bigint,n_removed:bigint,removed:array<struct<start:bigint,end:bigint>>,kept_sha256:string>"
_CUT_ARROW = pa.struct(
    [
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_sha256", pa.string()),
    ]
)


def find_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, removed, kept_sha256`` for every row of ``docs``.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else, in the same
    text or another. All places lose the string, and strings are judged on the texts as they came.
    ``removed`` lists the maximal stretches in UTF-8 bytes; ``kept_sha256`` is the hash of what is left.

    A null text is empty; shorter texts lose nothing. Repeated rows and equal texts repeat each other.
    Other columns are not looked at.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )

    def stretches(batches):
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for gram, first, last, anchor in anchored_stretches(data, length):
                    whole = [_hash(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(gram), key, np.int64)),
                            pa.array(gram),
                            pa.array(first.astype(np.int32)),
                            pa.array(last.astype(np.int32)),
                            pa.array(anchor.astype(np.int32)),
                            pa.array(whole, pa.int64()),
                        ],
                        names=["text_key", "gram", "first", "last", "anchor", "stretch"],
                    )

    found = materialize(
        texts.where(F.octet_length("text") >= length).select("text_key", "text").mapInArrow(stretches, _SEGMENTS),
        "stretches",
    )
    # One row for each different stretch, where its gram has several.
    place = F.struct("text_key", "first", "last", "anchor")
    kinds = materialize(
        found.groupBy("gram", "stretch").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "stretch-kinds"
    )
    forms = kinds.groupBy("gram").agg(F.count("*").alias("forms")).where("forms > 1")
    wanted = (
        kinds.join(forms, "gram")
        .groupBy("place.text_key")
        .agg(F.collect_list(F.struct("gram", "forms", "place.first", "place.last", "place.anchor")).alias("ranges"))
    )
    edges = materialize(
        texts.join(wanted, "text_key").select("text_key", "text", "ranges").dropDuplicates(["text_key"]), "stretch-edges"
    )

    def bodies(batches):
        for batch in batches:
            for key, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode("utf-8", "surrogatepass")
                ranges = [r for r in ranges if r["forms"] <= SORT_LIMIT]
                rows = [r | {"text_key": key, "body": data[r["first"] : r["last"] + length]} for r in ranges]
                yield pa.RecordBatch.from_pylist(rows, _BODIES_ARROW)

    @arrow_udf("array<struct<text_key:bigint,first:int,last:int>>")
    def sort_suffixes(groups: pa.Array) -> pa.Array:
        return pa.array([shared_starts(g.as_py(), length) for g in groups], _STARTS_ARROW)

    paired = (
        edges.mapInArrow(bodies, _BODIES)
        .groupBy("gram")
        .agg(F.collect_list(F.struct("text_key", "first", "last", "anchor", "body")).alias("members"))
        .select(F.explode(sort_suffixes("members")).alias("found"))
        .select("found.*")
    )

    def pieces(batches):
        for batch in batches:
            for key, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_py().encode("utf-8", "surrogatepass")
                rows = [
                    {
                        "text_key": key,
                        "gram": r["gram"],
                        "first": first,
                        "core": _hash(data[core]),
                        "piece": _hash(data[first : last + length]),
                        "strings": [_hash(data[i : i + length]) for i in range(first, last + 1)],
                    }
                    for r in ranges
                    if r["forms"] > SORT_LIMIT
                    for first, last, core in cut_pieces(r["first"], r["last"], r["anchor"], length)
                ]
                yield pa.RecordBatch.from_pylist(rows, _PIECES_ARROW)

    crowded = materialize(edges.mapInArrow(pieces, _PIECES), "stretch-pieces")
    piece_kinds = materialize(
        crowded.groupBy("gram", "core", "piece").agg(
            F.count("*").alias("copies"), F.min(F.struct("text_key", "first", "strings")).alias("place")
        ),
        "piece-kinds",
    )
    several = piece_kinds.groupBy("gram", "core").agg(F.count("*").alias("forms")).where("forms > 1")
    single = materialize(
        piece_kinds.join(several, ["gram", "core"], "left_semi")
        .select("gram", "copies", "place.text_key", "place.first", F.posexplode("place.strings").alias("at", "string")),
        "edge-strings",
    )
    twice = single.groupBy("gram", "string").agg(F.count("*").alias("n")).where("n > 1").select("gram", "string")
    starts = (
        found.join(kinds.where("copies > 1").select("gram", "stretch"), ["gram", "stretch"], "left_semi")
        .select("text_key", "first", "last")
        .unionByName(paired)
        .unionByName(
            crowded.join(piece_kinds.where("copies > 1"), ["gram", "core", "piece"], "left_semi").select(
                "text_key", "first", (F.col("first") + F.size("strings") - 1).alias("last")
            )
        )
        .unionByName(
            single.where("copies = 1")
            .join(twice, ["gram", "string"], "left_semi")
            .select("text_key", (F.col("first") + F.col("at")).alias("first"), (F.col("first") + F.col("at")).alias("last"))
        )
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    )

    @arrow_udf(_CUT)
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(texts, starts):
            pairs = [(r["first"], r["last"]) for r in ranges.as_py() or ()]
            out.append(cut_bytes(text.as_py().encode("utf-8", "surrogatepass"), pairs, length))
        return pa.array(out, _CUT_ARROW)

    return (
        texts.join(materialize(starts, "repeated-starts"), "text_key", "left")
        .select("doc_id", cut("text", "starts").alias("cut"))
        .select("doc_id", "cut.*")
    )
