"""Finding passwords, keys and tokens in text by pattern and by entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.llm.columns import let, text_or_empty

# Known forms: a value assigned to a telling name, a cloud access key id, a long hexadecimal string.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE = 12
KINDS = ("assign", "access", "hex", "entropy")

# Characters per entropy window, and the bits per character above which a window looks random.
WINDOW = 24
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
HEX_BITS = 3.2
MIXED_BITS = 4.0
# Words that mark a placeholder, with the letters and digits around them. What separators join to them is judged by itself.
PLACEHOLDER = r"(?i)(?<![a-z0-9])[a-z0-9]*?(?:example|sample|placeholder)[a-z0-9]*+|your[_-]"
# Long strings that are no secrets: letters only, digits only, UUIDs, and words or numbers joined by separators.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^[0-9]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    # Possessive, as a repeated group would otherwise take stack for every part of a long string.
    r"^[/_=+-]*+([A-Za-z]++|[0-9]++)([/_=+-]++([A-Za-z]++|[0-9]++))*+[/_=+-]*$",
)

_SPAN = "array<struct<start:bigint,kind:int,end:bigint,found:string>>"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Every match with its position, from the lengths of the matches and of the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        last = first + F.length(pair["match"])
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), last.alias("end"), pair["match"].alias("found"))
        return F.struct(last.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def _weigh(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _gain(count: Column) -> Column:
    """What one more character adds to c log2 c, for a count of 0 to ``WINDOW`` - 1."""
    gains = [(c + 1) * math.log2(c + 1) - (c * math.log2(c) if c else 0.0) for c in range(WINDOW)]
    return F.element_at(F.array(*[F.lit(g) for g in gains]), count + 1)


def highest_entropy(candidate: Column) -> Column:
    """Bits per character of the most random window of an ASCII string of ``WINDOW`` characters or more.

    With counts c of its characters, a window of n has log2(n) - sum(c log2 c) / n bits. As it slides,
    only the counts of the character that leaves and the one that enters change the sum.
    """

    def over(chars: Column) -> Column:
        first = F.slice(chars, 1, WINDOW)
        begin = F.aggregate(
            F.array_distinct(first), F.lit(0.0), lambda s, c: s + _weigh(F.size(F.filter(first, lambda x: x == c)))
        )

        def slide(state: Column, enters: Column) -> Column:
            leaves, stay = F.element_at(state["window"], 1), F.slice(state["window"], 2, WINDOW - 1)
            left = F.size(F.filter(stay, lambda x: x == leaves))
            came = F.size(F.filter(stay, lambda x: x == enters))
            total = state["sum"] - _gain(left) + _gain(came)
            return let(
                total,
                lambda t: F.struct(
                    t.alias("sum"),
                    F.least(state["least"], t).alias("least"),
                    F.concat(stay, F.array(enters)).alias("window"),
                ),
            )

        return F.aggregate(
            F.slice(chars, WINDOW + 1, F.size(chars)),
            F.struct(begin.alias("sum"), begin.alias("least"), first.alias("window")),
            slide,
            lambda s: F.lit(math.log2(WINDOW)) - s["least"] / WINDOW,
        )

    return let(F.split(candidate, ""), over)


def _looks_random(span: Column) -> Column:
    def random(part: Column) -> Column:
        allowed = F.length(part) < WINDOW
        for pattern in ALLOWED:
            allowed = allowed | part.rlike(pattern)
        limit = F.when(part.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
        return F.when(allowed, F.lit(False)).otherwise(highest_entropy(part) >= limit)

    return F.exists(F.split(span["found"], PLACEHOLDER), random)


def find_secrets(name: str = "text") -> Column:
    """All secrets in a text column: an array of ``start, kind, end, found``, by start, then kind.

    ``kind`` indexes ``KINDS``; positions count code points, the end exclusive. Matches of a kind
    never overlap, but those of two kinds may. ``entropy`` marks long strings with a random-looking
    window that no other kind covers, unless the allow-list knows them for harmless. Null and empty texts have none.
    """
    text = text_or_empty(name)
    none = F.array().cast(_SPAN)
    assigned = F.filter(
        _spans(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["found"], "^" + ASSIGN, 2)) >= MIN_VALUE
    )
    known = F.concat(
        F.when(text.rlike(ASSIGN), assigned).otherwise(none),
        F.when(text.contains("AKIA"), _spans(text, ACCESS, 1)).otherwise(none),
        F.when(text.rlike(HEX), _spans(text, HEX, 2)).otherwise(none),
    )

    def with_random(known: Column) -> Column:
        def is_new(span: Column) -> Column:
            return ~F.exists(known, lambda k: (k["start"] <= span["start"]) & (k["end"] >= span["end"]))

        random = F.filter(_spans(text, CANDIDATE, 3), lambda s: is_new(s) & _looks_random(s))
        return F.array_sort(F.concat(known, F.when(text.rlike(CANDIDATE), random).otherwise(none)))

    return let(known, with_random)


def span_labels(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
