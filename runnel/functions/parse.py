"""Strict parsing of delimited and JSON text into typed columns.

Parsing never throws on bad input: each parser returns typed columns plus a boolean that
says whether the text parsed, so a job can route rejected rows to a quarantine instead of
failing or silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A base-10 integer: optional minus sign, then digits only (no plus sign, no decimals).
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """A trimmed base-10 integer text cast to ``type_name``; NULL if it is not one or overflows."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def delimited_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of a line split at a literal separator, empty fields kept."""
    return F.split(_col(line), _escape(sep), -1)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def signal_reading(line: Column | str) -> dict[str, Column]:
    """Parse ``signal_id,cars,event_ms`` text.

    The line parses when it has at least three comma-separated fields and fields 2 and 3,
    with spaces trimmed, are base-10 integers fitting ``int`` and ``bigint``. Field 1 is
    the id exactly as written; fields after the third are ignored.
    """
    return _reading(delimited_fields(line))


def _reading(parts: Column) -> dict[str, Column]:
    cars = strict_int(F.get(parts, 1), "int")
    event_ms = strict_int(F.get(parts, 2), "bigint")
    ok = (F.size(parts) >= 3) & cars.isNotNull() & event_ms.isNotNull()
    return {
        "signal_id": F.get(parts, 0),
        "cars": cars,
        "event_ms": event_ms,
        "parsed": F.coalesce(ok, F.lit(False)),
    }


def signal_readings(feed: DataFrame) -> DataFrame:
    """The rows of ``feed`` whose ``line`` parses, with ``signal_id``, ``cars`` and ``event_ms``.

    A filter on a selected column works the column out a second time. Here every line is split and
    its numbers are read once, before rows are filtered.
    """

    def once(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
        return rows.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))

    split = once(feed, {"__parts": delimited_fields("line")})
    return once(split, _reading(F.col("__parts"))).where("parsed").drop("__parts", "parsed")


def split_first(line: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split text at the first separator: (head, rest). rest is NULL when there is none."""
    line = _col(line)
    pos = F.instr(line, sep)
    head = F.when(pos > 0, line.substr(F.lit(1), pos - 1))
    rest = F.when(pos > 0, line.substr(pos + len(sep), F.lit(2**31 - 1)))
    return head, rest


#: Only standard JSON: no single quotes, raw control characters or words such as NaN.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}


def json_object(text: Column | str, schema: str) -> Column:
    """The fields of ``schema`` if the whole text is one valid JSON object, else NULL.

    The JSON reader stops at the end of the first value. As the only element of an array, the
    text must also end there: anything after it breaks the array or adds an element. As the
    value of a field it must be one value with nothing that closes the wrapping early.
    """
    text = _col(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("\n]")), f"array<struct<{schema}>>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("\n}")), f"v struct<{schema}>", STRICT_JSON)
    whole = (F.size(listed) == 1) & listed[0].isNotNull() & field["v"].isNotNull() & text.rlike(r"\A[ \t\r\n]*\{")
    return F.when(whole, listed[0])


# User events: every field read as text so numbers given as strings survive.
EVENT_JSON_SCHEMA = "userID string, eventTime string, eventType string, productID string"


def user_event(payload: Column | str) -> dict[str, Column]:
    """Parse a user-event JSON object into typed fields.

    ``productID`` is an integer value or a string holding a base-10 integer; anything
    else (absent, null, decimals, words) reads as 0.
    """
    s = json_object(payload, EVENT_JSON_SCHEMA)
    product = F.coalesce(strict_int(s.getField("productID"), "int"), F.lit(0))
    return {
        "user_id": s.getField("userID"),
        "event_time": s.getField("eventTime"),
        "event_type": s.getField("eventType"),
        "product_id": product,
        "parsed": s.isNotNull(),
    }
