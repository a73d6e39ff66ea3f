"""Typing rules for the text fields of a bar.

A price is a plain decimal number rounded half up to four places; a volume is an
optional minus sign and digits.  Absent (NULL) text stays NULL and is valid; present
text that does not follow the rule is invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.text import strip_quotes
from barflow.schemas import PRICE

PRICE_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
VOLUME_PATTERN = r"^-?\d+\z"


def parse_price(text: Column) -> Column:
    s = strip_quotes(text)
    return F.when(s.rlike(PRICE_PATTERN), s.try_cast(PRICE))


def parse_volume(text: Column) -> Column:
    s = strip_quotes(text)
    return F.when(s.rlike(VOLUME_PATTERN), s.try_cast("bigint"))


def invalid_when_present(text: Column, parsed: Column) -> Column:
    """True when the text is present but did not parse."""
    return text.isNotNull() & parsed.isNull()
