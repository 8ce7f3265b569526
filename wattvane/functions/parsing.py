"""Strict parsers for feed text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.functions.columns import ColumnOrName, as_column

# Spark's casts also accept padding, partial dates, "NaN" and "1d", so validate the format first.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_HOUR_PATTERN = r"^(?!0000)\d{8}(?:[01]\d|2[0-3])\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def iso_to_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date from ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss``."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def parse_table_date(text: ColumnOrName) -> Column:
    """Parse a date like ``iso_to_date``, also accepting the space that many tools export in place of ``T``."""
    return iso_to_date(F.replace(as_column(text), F.lit(" "), F.lit("T")))


def parse_hour(text: ColumnOrName) -> Column:
    """Parse ``yyyyMMddHH`` into the ``timestamp_ntz`` at the start of that hour."""
    text = as_column(text)
    digits = text.try_cast("long")
    parts = (
        digits / 1_000_000,
        digits % 1_000_000 / 10_000,
        digits % 10_000 / 100,
        digits % 100,
    )
    hour_start = F.try_make_timestamp_ntz(
        *[part.try_cast("int") for part in parts], F.lit(0), F.lit(0)
    )
    return F.when(text.rlike(_HOUR_PATTERN), hour_start)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value. The result is never null.

    Spark's parsers ignore trailing content after the first value, so the text is wrapped in an object ending in a
    sentinel field that is reached only if everything before it is valid. Trailing content cannot be valid in both an
    object and an array, so the text must parse in both contexts. The body itself is scanned but not materialized.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"body":' + prefix),
            as_column(text),
            F.lit(suffix + ',"closed":true}'),
        )
        return F.from_json(wrapped, "closed boolean", _STRICT_JSON_OPTIONS)[
            "closed"
        ].isNotNull()

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")
