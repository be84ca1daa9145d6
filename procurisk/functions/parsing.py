"""Strict reading of texts that hold dates, whole numbers and amounts of money.

A text is read only if all of it, but for blanks around it, follows the pattern;
anything else, or a value too large for its type, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\r"
DIGITS = "([0-9]+|[0-9]{1,3}(,[0-9]{3})+)"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER = rf"\A-?{DIGITS}\z"
AMOUNT = rf"\A-?((\$|USD)[{BLANKS}]*)?{DIGITS}(\.[0-9]{{1,2}})?\z"


def without_blanks(text: Column) -> Column:
    """The text without blanks, tabs and line ends around it; NULL if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def _matching(text: Column, pattern: str) -> Column:
    bare = without_blanks(text)
    return F.when(bare.rlike(pattern), bare)


def read_date(text: Column) -> Column:
    """A calendar day written as 2025-01-31."""
    return _matching(text, DATE).try_cast("date")


def read_integer(text: Column, dtype: str = "int") -> Column:
    """A whole number such as 1250, 1,250 or -3."""
    return F.replace(_matching(text, INTEGER), F.lit(",")).try_cast(dtype)


def read_amount(text: Column, dtype: str = "decimal(18,2)") -> Column:
    """An amount such as 1250.00, $1,250, USD 1,250.5 or -$12.50."""
    return F.regexp_replace(_matching(text, AMOUNT), "[^0-9.-]", "").try_cast(dtype)
