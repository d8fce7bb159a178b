"""Near-duplicate documents by SimHash fingerprints and an index on their bytes.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of
their eight bytes, so they agree on at least 8 - d bytes, each at its own
position. That count is the filter. At scale one byte at one position is
shared by 1/256 of all fingerprints, so tallying single postings would visit a
share of all pairs. The index therefore joins the postings of each set of 8 - d
positions into one key: whatever meets under a key has reached the count, and
the bit distance of such pairs is then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewrank.llm.components import component_roots
from viewrank.session import materialize

SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory than this.
BLOCK = 1 << 16
# Fingerprints under one index key that one task compares; beyond it they are linked through midpoints.
GATHER_LIMIT = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles (0 for a text without words).

    A bit is set if it is set in more than half of the shingles' hashes, repeated
    shingles counted each time. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : min(start + BLOCK, total) + width - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(width)]))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text, shingle_words: int):
    """:func:`fingerprint` as a column."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("string"))


def _position_masks(positions: int) -> list[int]:
    """Masks that keep each choice of ``positions`` of the eight bytes."""
    return [_signed(sum(0xFF << (8 * i) for i in chosen)) for chosen in combinations(range(8), positions)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def link_within(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect ``members`` just as all pairs within ``distance`` bits would.

    Grows each component from one member: whatever is near it is linked to it and
    leaves the rest, so dense groups cost little more than one comparison each.
    """
    rest, links = np.unique(members), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            found = rest[near]
            links.extend((int(at), int(x)) for x in found)
            queue.extend(found)
            rest = rest[~near]
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect distinct ``fingerprint`` values as all pairs within ``distance`` bits would.

    Postings are shuffled once, and only those whose key another fingerprint shares go on. The members of
    a key are gathered and linked by :func:`link_within`. A key with more than ``GATHER_LIMIT``
    members is not gathered but linked through midpoints, which loses no connection.
    """
    masks = F.array(*[F.lit(m) for m in _position_masks(8 - distance)])
    postings = (
        fingerprints.select("fingerprint", F.posexplode(masks).alias("positions", "mask"))
        .select("fingerprint", "positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
        .repartition("positions", "bytes")
    )
    # The lowest and highest member tell whether a key is shared and, unlike a bare count, read the same
    # columns as the join, so both use one shuffle.
    shared = (
        postings.groupBy("positions", "bytes")
        .agg(F.count("*").alias("members"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low != high")
        .select("positions", "bytes", "members")
    )
    members = materialize(postings.join(shared.hint("shuffle_hash"), ["positions", "bytes"]), "simhash-members")

    @arrow_udf("array<struct<a:long,b:long>>")
    def linked(groups: pa.Array) -> pa.Array:
        out = [
            [{"a": a, "b": b} for a, b in link_within(np.array(g.as_py(), dtype=np.int64), distance)] for g in groups
        ]
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    links = (
        members.where(F.col("members") <= GATHER_LIMIT)
        .groupBy("positions", "bytes")
        .agg(F.collect_list("fingerprint").alias("group"))
        .select(F.explode(linked("group")).alias("link"))
        .select("link.a", "link.b")
    )
    crowded = members.where(F.col("members") > GATHER_LIMIT).select("fingerprint").distinct()
    if not crowded.isEmpty():
        links = links.unionByName(_midpoint_links(crowded, distance))
    return links.distinct()


def _midpoint_links(members: DataFrame, distance: int) -> DataFrame:
    """Links of distinct fingerprints through the points between them.

    Two fingerprints within ``distance`` bits have a point within half of it of one
    and within the rest of the other. Everything around a point is linked to the
    smallest fingerprint in its inner half, never farther away than ``distance``.
    """
    inner = distance // 2
    flips = [sum(1 << b for b in bits) for r in range(distance - inner + 1) for bits in combinations(range(64), r)]
    around = members.select(
        "fingerprint", F.explode(F.array(*[F.lit(_signed(f)) for f in flips])).alias("flip")
    ).select("fingerprint", "flip", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    smallest = around.where(F.bit_count("flip") <= inner).groupBy("point").agg(F.min("fingerprint").alias("a"))
    return around.join(smallest, "point").where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id`` for every row; ``root`` names the component."""
    if not 0 <= distance <= 4:
        raise ValueError("distance must be 0 to 4")
    rows = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"),
        ),
        "simhash-rows",
    )
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = component_roots(fingerprint_links(distinct, distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = materialize(rooted.join(smallest, "root"), "simhash-members")
    return rows.join(members.drop("first_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits (0 to 4) are linked,
    and ``component_id`` is the smallest ``doc_id`` that links can reach, the row's own included.
    ``fingerprint`` has 16 lowercase hex digits.

    Null, empty and white-space texts share fingerprint zero and are linked like any other.
    A component whose ids are all null has a null id.
    Repeated rows are kept; other columns are not looked at. Equal fingerprints are
    reduced to one before they are compared, so copies cost no pairs.
    """
    return _grouped(docs, shingle_words, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Columns are unchanged. Ids that are null count as largest, equal ids are told apart
    by their texts, and of repeated rows one stays.
    """
    kept = materialize(
        _grouped(docs, shingle_words, distance)
        .groupBy("root", "doc_id", "text_key")
        .count()
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "count")).alias("kept"))
        .select(id_key_of("kept.doc_id").alias("kept_id"), "kept.text_key", "kept.count"),
        "simhash-kept",
    )

    def found_in(these: DataFrame) -> DataFrame:
        same = (id_key_of("doc_id") == these["kept_id"]) & (F.xxhash64("text") == these["text_key"])
        return docs.join(these, same, "left_semi")

    once = found_in(kept.where("count = 1"))
    return once.unionByName(found_in(kept.where("count > 1")).dropDuplicates(["doc_id", "text"]))


def id_key_of(name: str):
    """A hash of an id that tells null from every number, for joins on ids that may be null."""
    return F.xxhash64(F.col(name).isNull(), F.col(name))
