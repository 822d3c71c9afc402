"""Strict validation and parsing expressions for single lines of CSV text.

Spark's CSV reader repairs malformed quoting and accepts many date and number formats. Loads that
must account for every line validate the text with these expressions first. The patterns use possessive
quantifiers, so a field of any length is matched in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numeric import is_finite

# Field values that represent null in the sales exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PLAIN_NUMBER = r"-?[0-9]++(?:[.][0-9]++)?"
_ANY_NUMBER = r"\s*+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark (BOM) from ``text``."""
    return F.regexp_replace(text, "\\A\ufeff", "")


def has_fields(line: Column, n_fields: int) -> Column:
    """Return whether ``line`` has exactly ``n_fields`` fields, all with valid quoting."""
    return _full_match(line, rf"{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}")


def is_well_quoted(line: Column) -> Column:
    """Return whether ``line`` has valid CSV quoting, regardless of field count."""
    return ~line.contains('"') | _full_match(line, rf"{_FIELD}(?:,{_FIELD})*+")


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines on LF or CRLF."""
    return F.when(text.contains("\r"), F.split(text, "\r?\n")).otherwise(
        F.split(text, "\n")
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line with an unknown field count into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def quote(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting and escaping it only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace ``text`` with null when it matches one of the missing-value ``tokens``."""
    return F.when(~text.isin(*tokens), text)


def strict_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid. ``allow_time`` permits a trailing ``HH:mm:ss``."""
    pattern = rf"{_DATE}(?: {_TIME})?" if allow_time else _DATE
    return F.when(_full_match(text, pattern), text.substr(1, 10).try_cast("date"))


def is_plain_number(text: Column) -> Column:
    """Return whether ``text`` consists of digits with an optional minus sign and fractional part."""
    return _full_match(text, _PLAIN_NUMBER)


def finite_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null if it is malformed or not finite."""
    value = text.try_cast("double")
    return F.when(_full_match(text, _ANY_NUMBER) & is_finite(value), value)
