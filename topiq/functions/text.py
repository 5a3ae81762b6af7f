"""Text column functions.

Delimited text here is not CSV: there is no quoting, and empty fields
stay empty strings.  Splitting uses ``split`` with a quoted separator and
a negative limit, so trailing empty fields are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# White space as Python's str.isspace() knows it: Unicode White_Space
# plus the four information separators U+001C to U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"


def utf8_text(binary: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^﻿", "")


def is_blank(text: Column) -> Column:
    """True for the empty string and strings of JSON white space only."""
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*$"))


def is_blank_line(text: Column) -> Column:
    """True for lines of white space only, in any script."""
    return F.regexp_like(text, F.lit(r"(?U)^\s*$"))


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any script, like Python's ``str.strip``.

    ``trim`` removes only the space character, so tabs, carriage returns
    and no-break spaces need a Unicode-aware pattern.
    """
    return F.regexp_replace(text, rf"(?U)^{_SPACE}+|{_SPACE}+$", "")


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep``, keeping empty fields."""
    return F.split(text, re.escape(sep) if len(sep) > 1 else _quote_char(sep), -1)


def _quote_char(sep: str) -> str:
    return "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep


def field(parts: Column, index: int) -> Column:
    """Zero-based element of a split, null when the field does not exist."""
    return F.get(parts, index)


def words(text: Column) -> Column:
    """Tokens of a line split on the single space character only.

    Empty tokens count (double, leading and trailing spaces; an empty line
    gives one); tabs and punctuation stay inside tokens; no case folding.
    """
    return F.split(text, " ", -1)


def with_prefix(label: str, text: Column) -> Column:
    """``label`` followed by the text, e.g. ``Name: Justin``."""
    return F.concat(F.lit(label), text)
