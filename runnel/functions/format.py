"""Formatting records as text for text files, message logs and key/value values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c: Column | str) -> Column:
    """A value as base-10 / plain text, or the text ``null`` when it is missing."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT))


def tuple_text(*cols: Column | str) -> Column:
    """``(a,b,...)``: the text form of a tuple record, nulls written as ``null``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[text_or_null(c) for c in cols]), F.lit(")"))


def record_text(type_name: str, *cols: Column | str) -> Column:
    """``Name(a,b,...)``: the text form of a named record, nulls written as ``null``."""
    return F.concat(F.lit(type_name + "("), F.concat_ws(",", *[text_or_null(c) for c in cols]), F.lit(")"))
