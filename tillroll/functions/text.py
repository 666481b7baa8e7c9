"""Parsing rules for receipt lines delivered as text.

Each parser is a pure column expression that yields NULL for text that does
not follow the rule; the cleaning job turns those NULLs into reject reasons.
White space around a value doesn't matter.

A parser uses its column only once: filters on parsed values repeat the whole
expression for every row, with each pattern that it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII tab to carriage return, next line (U+0085) and
# every space, line or paragraph separator (general category Z).
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NO_SPACE = r"[^\t\n\x0B\f\r\x{85}\p{Z}]"
_BLANK = rf"^{WHITE_SPACE}*$"
_STRIPPED = rf"(?s){_NO_SPACE}(?:.*{_NO_SPACE})?"


def _within_white_space(text: str) -> str:
    """A pattern for the whole of a field; its first group is the text without white space around it."""
    return rf"^{WHITE_SPACE}*({text}){WHITE_SPACE}*$"


INT_TEXT = _within_white_space(r"-?[0-9]+")
MONEY_TEXT = _within_white_space(r"-?[0-9]+(?:[.,][0-9]{1,2})?")
SALE_TIME_TEXT = _within_white_space(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")


def strip_text(c: Column) -> Column:
    """Trim leading and trailing Unicode white space; empty text becomes NULL."""
    return F.regexp_substr(c, F.lit(_STRIPPED))


def is_blank(c: Column) -> Column:
    """True for NULL, empty text and white space only."""
    return F.coalesce(c.rlike(_BLANK), F.lit(True))


def parse_int(c: Column) -> Column:
    """Optional minus and ASCII digits, within int range; otherwise NULL."""
    return F.regexp_extract(c, INT_TEXT, 1).try_cast("int")


def parse_money(c: Column) -> Column:
    """Optional minus, digits, then a point or comma and one or two digits.

    The value must fit decimal(10,2); anything else is NULL.
    """
    return F.translate(F.regexp_extract(c, MONEY_TEXT, 1), ",", ".").try_cast("decimal(10,2)")


def parse_sale_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or ``T``) naming a real date and time."""
    return F.regexp_extract(c, SALE_TIME_TEXT, 1).try_cast("timestamp_ntz")
