"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around symbols and names.
WHITESPACE = " \t\n\r\f\u000b"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def upper_ascii(c: Column) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(c, LOWER_ASCII, UPPER_ASCII)


def clean_symbol(c: Column) -> Column:
    """A ticker as written anywhere (request, document, message), trimmed and upper-cased."""
    return upper_ascii(F.btrim(c, F.lit(WHITESPACE)))


def strip_quotes(c: Column) -> Column:
    """Remove every leading and trailing double quote."""
    return F.btrim(c, F.lit('"'))


def strip_quotes_and_spaces(c: Column) -> Column:
    """Remove leading and trailing double quotes and spaces; an empty result is NULL."""
    s = F.btrim(c, F.lit('" '))
    return F.when(s != "", s)


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse runs of white space to one space; NULL stays NULL."""
    return F.regexp_replace(F.btrim(c, F.lit(WHITESPACE)), r"\s+", " ")


def btrim_brackets(c: Column) -> Column:
    """Remove every leading and trailing square bracket."""
    return F.btrim(c, F.lit("[]"))
