"""Strict parsing of a single CSV record and its field values.

Spark's ``from_csv`` repairs broken quoting and its casts trim whitespace, so neither can distinguish a
valid record from a malformed one. These expressions accept only RFC 4180 and plain ASCII numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from ledgerlens.schemas import ID, PRICE, QUANTITY, TEXT, TIME

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf',"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+'
# When detecting record boundaries, a carriage return within a line is treated as an ordinary character.
_LINE_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\n]*+)'

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TYPE_PATTERNS = {
    ID: _INTEGER_PATTERN,
    QUANTITY: _INTEGER_PATTERN,
    PRICE: r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
    TIME: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def split_record(text: Column) -> Column:
    """Split ``text`` into unquoted fields, or return null if it isn't exactly one valid record."""
    fields = regexp_extract_all(concat(lit(","), text), lit(_FIELD_CONTENT), 1)
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(text.rlike(_RECORD), unescaped)


def ends_with_complete_field(line: Column) -> Column:
    """Check whether the line is well-formed and ends with a complete field."""
    return line.rlike(rf"\A{_LINE_FIELD}(?:,{_LINE_FIELD})*+\z")


def ends_with_open_quote(line: Column) -> Column:
    """Check whether the line is well-formed up to a final, unterminated quoted field."""
    return line.rlike(rf'\A(?:{_LINE_FIELD},)*+"{_QUOTED_CONTENT}\z')


def as_continuation_line(line: Column) -> Column:
    """Prepend a quote so the line parses as the continuation of a quoted field."""
    return concat(lit('"'), line)


def count_delimiters(line: Column) -> Column:
    """Count the commas outside quotes."""
    return length(regexp_replace(line, '"[^"]*+"?|[^",]++', ""))


def matches_type_format(text: Column, value_type: str) -> Column:
    """Check whether ``text`` matches the format of ``value_type``, without checking its range."""
    return text.rlike(_TYPE_PATTERNS[value_type])


def parse_value(text: Column, value_type: str) -> Column:
    """Parse ``text`` as ``value_type``. For non-text types, return null if it is empty, malformed or out of range."""
    if value_type == TEXT:
        return text
    return when(matches_type_format(text, value_type), text.try_cast(value_type))
