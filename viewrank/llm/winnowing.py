"""Document fingerprints by winnowing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.llm.columns import let, text_or_empty

# Tokens are words, and words longer than eight characters are cut into such pieces.
TOKEN = r"\S{1,8}"


def winnow(text: Column, gram: int = 4, window: int = 4) -> Column:
    """Fingerprint of a text: an array of ``hash, position`` in text order.

    Every run of ``gram`` tokens is hashed. Of each ``window`` successive hashes the smallest is
    kept, the rightmost of equal ones, with its position in tokens. Two texts that share
    ``gram + window - 1`` tokens in a row therefore share a hash, and shared runs shorter than
    ``gram`` tokens never count. A text with fewer tokens is one run; one without any has an
    empty fingerprint.
    """
    tokens = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))

    def grams(h: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(h) - (gram - 1))
        whole = F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(h)))
        rolled = F.transform(runs, lambda i: F.xxhash64(*[F.get(h, i + (j - 1)) for j in range(gram)]))
        return F.when(F.size(h) < gram, whole).otherwise(rolled)

    def smallest(h: Column) -> Column:
        def rightmost(i: Column) -> Column:
            # Positions past the end are null, which least() passes over.
            low = F.least(*[F.get(h, i + j) for j in range(window)])
            at = F.coalesce(*[F.when(F.get(h, i + j) == low, i + j) for j in reversed(range(window))])
            return F.struct(low.alias("hash"), at.alias("position"))

        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - window, F.lit(0)))
        none = F.array().cast("array<struct<hash:bigint,position:int>>")
        return F.when(F.size(h) == 0, none).otherwise(F.transform(starts, rightmost))

    def once(kept: Column) -> Column:
        # Successive windows often keep the same hash.
        return F.filter(
            kept, lambda x, i: (i == 0) | (F.get(kept, F.greatest(i - 1, F.lit(0)))["position"] != x["position"])
        )

    return let(let(let(tokens, grams), smallest), once)


def fingerprint_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, for comparing texts."""
    return F.array_distinct(F.transform(fingerprint, lambda f: f["hash"]))


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two sets of fingerprint hashes, 0 to 1; two empty ones are alike."""

    def share(both: Column) -> Column:
        every = F.size(a) + F.size(b) - both
        return F.when(every == 0, 1.0).otherwise(both / every)

    return let(F.size(F.array_intersect(a, b)), share)


def fingerprint_text(name: str = "text") -> Column:
    """:func:`winnow` of a text column; a null text counts as empty."""
    return winnow(text_or_empty(name))
