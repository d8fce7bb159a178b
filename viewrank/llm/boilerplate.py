"""Removing lines that a web site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.columns import whole_row, without
from viewrank.session import materialize

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|tr|td|th|table|article|section|nav|header|footer|main|aside|br|hr|title|head|body|html|blockquote|pre)\b[^>]*>"


def host_of(url: Column) -> Column:
    """Lower-cased host name of a URL; null for a null URL and '' where there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def html_lines(html: Column) -> Column:
    """Visible text of a page, one line for each block element."""
    visible = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " ")
    return F.regexp_replace(F.regexp_replace(visible, _BREAKS, "\n"), r"<[^>]*>", "")


def drop_site_lines(pages: DataFrame, max_share: float = 0.1, min_pages: int = 2) -> DataFrame:
    """``pages`` (``host``, ``text``) without the lines that recur across their host.

    A line goes when more than ``max_share`` of the host's pages, and at least ``min_pages`` of
    them, contain it. So a line on a single page stays, however small its host. Lines are compared without surrounding white space; a page counts
    a line once. Blank lines are left out. ``text`` holds the kept lines, and ``n_lines``
    and ``n_dropped`` count the lines before and those dropped; input columns of these
    names are replaced.

    A null host is a host of its own. A null text has no lines. Repeated rows count as pages.
    A host can have at most ``1 / max_share`` times its average lines per page above the
    threshold, so the list of them that joins its pages stays short however large the host.
    """
    pages = without(pages, ("n_lines", "n_dropped"))
    lines = F.filter(
        F.transform(F.split(F.coalesce("text", F.lit("")), r"[\r\n]+"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")),
        lambda x: x != "",
    )
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    counts = (
        pages.select("host", F.explode(F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("holding"))
        .where(F.col("holding") >= min_pages)
    )
    common = materialize(
        counts.alias("c")
        .join(totals.alias("t"), F.expr("c.host <=> t.host"))
        .where(F.col("holding") > F.col("pages") * max_share)
        .groupBy("c.host")
        .agg(F.collect_list("line").alias("common"))
        .select(F.col("host").alias("common_host"), "common"),
        "site-lines",
    )
    split = pages.select(whole_row(pages.drop("text")), "host", lines.alias("lines"))
    joined = split.join(common, F.col("host").eqNullSafe(F.col("common_host")), "left")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x)))
    )
    own = [F.array_join("kept", "\n").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in pages.columns]
    return joined.withColumn("kept", kept).select(
        *own,
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
