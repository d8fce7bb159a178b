"""Key and label columns of the page-view job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_key(userid: Column | str = "userid") -> Column:
    """Key a view uses to look up its user: the view's userid, with null read as ``''``."""
    col = F.col(userid) if isinstance(userid, str) else userid
    return F.coalesce(col, F.lit(""))


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp as its UTC wall-clock time, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def output_key(window_start: Column | str = "window_start", gender: Column | str = "gender") -> Column:
    """``<UTC window start as yyyy-MM-ddTHH:mm:ss>:<gender>``, shared by a ranking's rows.

    A null gender prints as ``null``, as string formatting of the key does.
    """
    g = F.col(gender) if isinstance(gender, str) else gender
    stamp = F.date_format(utc_wall_clock(window_start), "yyyy-MM-dd'T'HH:mm:ss")
    return F.format_string("%s:%s", stamp, g)


def group_label(gender: Column | str = "gender", pageid: Column | str = "pageid") -> Column:
    """The ``gender:pageid`` label of a statistics row (a label only; grouping uses the columns)."""
    g = F.col(gender) if isinstance(gender, str) else gender
    p = F.col(pageid) if isinstance(pageid, str) else pageid
    return F.format_string("%s:%s", g, p)


def label_gender(label: Column | str) -> Column:
    """The gender in a label made by :func:`group_label`: what stands before its first colon."""
    return F.substring_index(F.col(label) if isinstance(label, str) else label, ":", 1)


def top_page_value() -> Column:
    """Compact JSON of the four-field output value, fields in schema order, nulls kept."""
    return F.to_json(
        F.struct("gender", "pageid", "total_viewtime", "unique_users"),
        {"ignoreNullFields": "false"},
    )
