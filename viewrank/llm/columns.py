"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def without(df: DataFrame, names) -> DataFrame:
    """``df`` less any column that an operator is about to add under the same name."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, ``row``, so that no helper column can clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def row_key(bits: int, *parts) -> Column:
    """A uniform integer in ``[0, 2**bits)`` that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - bits)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda is otherwise computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
