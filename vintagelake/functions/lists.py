"""Column expressions for list literals stored as text, such as ``['Beef', 'Lamb']``.

The feeds hold Python-style list literals. A valid literal is a pair of square
brackets around zero or more single- or double-quoted strings separated by
commas, with optional spaces and one optional trailing comma. An item's value
is the exact text between its quotes. Everything here is a built-in Spark
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted item: single quotes around anything but a single quote, or double
# quotes around anything but a double quote.
QUOTED_ITEM = r"""'[^']*'|"[^"]*\""""
_ITEM = r"""(?:'[^']*'|"[^"]*")"""
# A whole valid list literal (Java regular expression, anchored).
LIST_LITERAL = r"^\[\s*(?:" + _ITEM + r"\s*(?:,\s*" + _ITEM + r"\s*)*(?:,\s*)?)?\]$"


def is_list_literal(c: Column) -> Column:
    """True when the text is a valid list literal, false when it is not, null for null."""
    return c.rlike(LIST_LITERAL)


def list_items(c: Column) -> Column:
    """The items of a valid list literal as ``array<string>``, in order, repeats kept.

    Only meaningful for text that passes :func:`is_list_literal`; quoted items are
    then exactly the regular-expression matches, and each loses its two quotes.
    """
    quoted = F.regexp_extract_all(c, F.lit(QUOTED_ITEM), 0)
    return F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - F.lit(2)))


def strip_brackets(c: Column) -> Column:
    """Remove every ``[`` and ``]``; quotes, commas and spaces stay."""
    return F.translate(c, "[]", "")
