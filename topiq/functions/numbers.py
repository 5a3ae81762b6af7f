"""Reading numbers out of text, with explicit rules instead of cast modes."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from topiq.functions.text import strip_space

# Optional sign, ASCII digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def decimal_or_null(text: Column) -> Column:
    """The text, trimmed of white space, as a double when it is a decimal
    number (``DECIMAL_PATTERN``); null otherwise."""
    trimmed = strip_space(text)
    return F.when(F.regexp_like(trimmed, F.lit(DECIMAL_PATTERN)), trimmed.cast("double"))


@lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value,
    generated from the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def is_integer_text(text: Column) -> Column:
    """True when the text is an integer: surrounding white space, an optional
    sign and decimal digits of any script, nothing else."""
    return F.regexp_like(strip_space(text), F.lit(r"(?U)^[+-]?\p{Nd}+$"))


def integer_value(text: Column) -> Column:
    """The integer an ``is_integer_text`` string spells, as decimal(38, 0).

    Digits of other scripts are mapped to ASCII first.  Values with more
    than 38 digits are null; they are out of any range a caller compares
    against.
    """
    src, dst = _decimal_digits()
    ascii_digits = F.translate(strip_space(text), src, dst)
    return F.when(is_integer_text(text), ascii_digits.try_cast("decimal(38,0)"))
