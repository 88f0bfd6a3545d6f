"""Parse prices, dates and fields from raw text. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from forecourt.functions.text import ASCII_WHITE_SPACE, WHITE_SPACE
from forecourt.layout import FIELDS, HEADERS, PRICE_TYPE

_PLAIN_NUMBER = r"\A *+[0-9]++\.?[0-9]*+ *+\z"
_ANY_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Numbers that round to zero at four decimal places, but whose exponent would make the cast fail or take minutes.
_UNDERFLOW_NUMBER = (
    r"\A[+-]?(?:[0.]++[eE].*|[0-9]{0,9000}+(?:\.[0-9]*+)?[eE]-0*+[0-9]{5,})\z"
)
_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"(?=;|\z)'


def parse_price(text: Column) -> Column:
    """Parse ``5,49``, ``5.49`` or ``R$ 5,499`` as a decimal, rounded half up to four places.

    Signs and exponents are accepted, with no range validation. Values with thousands separators, ``NaN`` and
    non-ASCII digits return null.
    """
    return _to_price(_replace(_replace(text, "R$", ""), ",", "."), WHITE_SPACE)


def parse_price_dot_only(text: Column) -> Column:
    """Parse a price for the detailed report: ignore every ``R`` and ``$``, and return null if there is a comma."""
    return when(
        ~text.contains(","),
        _to_price(_replace(_replace(text, "R", ""), "$", ""), ASCII_WHITE_SPACE),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``dd/MM/yyyy`` format, limited to the years 1900 to 2099."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}\z"),
        iso_date.try_cast("date"),
    )


def split_plain(line: Column) -> Column:
    """Split a line on every semicolon, treating quotes as literal characters."""
    return split(line, ";")


def split_quoted(line: Column) -> Column:
    """Split a line on semicolons. Fully double-quoted fields may contain semicolons and have their quotes removed."""
    # A line never contains a newline, so it is safe to use one as a temporary field delimiter.
    newline_delimited = regexp_replace(
        concat(lit(";"), line), rf";(?:{_QUOTED_FIELD}|([^;]*+))", "\n$1$2"
    )
    fields = split(substr(_replace(newline_delimited, '""', '"'), lit(2)), "\n")
    return when(line.contains('"'), fields).otherwise(split_plain(line))


def is_valid_header(line: Column) -> Column:
    """Return whether a line has every expected header, quoted or unquoted, in the correct position."""
    any_field_pattern = rf"(?>{_QUOTED_FIELD}|[^;]*+)"
    field_patterns = [
        (
            rf'(?:{HEADERS[name]}|"{HEADERS[name]}")'
            if name in HEADERS
            else any_field_pattern
        )
        for name in FIELDS
    ]
    return line.contains(HEADERS["sale_price"]) & line.rlike(
        rf"\A{';'.join(field_patterns)}(?:;|\z)"
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _to_price(text: Column, padding: str) -> Column:
    """Cast text to a price, ignoring surrounding ``padding``. Plain numbers, the usual case, skip the slow regexes."""
    padded_pattern = rf"\A{padding}*+({_ANY_NUMBER}){padding}*+\z"
    number = regexp_replace(
        regexp_extract(text, padded_pattern, 1), _UNDERFLOW_NUMBER, "0"
    )
    return (
        when(text.rlike(_PLAIN_NUMBER), text)
        .when(text.rlike(padded_pattern), number)
        .try_cast(PRICE_TYPE)
    )
