"""Parse numbers and CSV fields from strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_integer_code(text: Column | str) -> Column:
    """Parse a string code as an integer, so ``'02'`` and ``' 2'`` both become 2."""
    return F.trim(text).try_cast("int")


def parse_strict_number(text: Column, data_type: str) -> Column:
    """Parse an optional minus sign and ASCII digits, with an optional fractional part for ``double``.

    The value must fit the type. Stricter than a cast, which also accepts spaces, exponents, ``NaN`` or ``1d``.
    """
    number = text.try_cast(data_type)
    if data_type == "double":
        return F.when(
            text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
            & (F.abs(number) <= sys.float_info.max),
            number,
        )
    return F.when(text.rlike(r"\A-?[0-9]+\z"), number)


def parse_record_id(text: Column) -> Column:
    """Parse a record ID of 1 to 18 ASCII digits as a long."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null for an empty line or malformed quoting.

    ``from_csv`` is unsuitable here: it repairs malformed quoting and requires the same schema for all rows.
    """
    line = as_column(line)
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
            F.regexp_extract_all(
                F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
            ),
        )
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_csv_fields`."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_csv_field(field: Column) -> Column:
    """Apply :func:`unquote`, returning null for an empty field or ``NA``, whether quoted or not."""
    return F.when(~field.isin("", '""', "NA", '"NA"'), unquote(field))
