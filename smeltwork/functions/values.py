"""Strict parsing and type inference for string values.

Spark's casts are lenient: they accept `2024` as a date and `1e3` as a decimal. These functions validate
the format first and return null or false for invalid input instead of raising.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltwork.functions.columns import first_match

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps each type, narrowest first, to the types it can be widened to.
_WIDER_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "double": (),
    "boolean": (),
    "date": ("timestamp",),
    "timestamp": (),
}
_TYPE_BIT = {name: 1 << index for index, name in enumerate(_WIDER_TYPES)}


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(value: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace; null if invalid or out of range."""
    text = value.cast("string")
    return F.when(
        _matches_fully(text, rf"\s*{_INTEGER_PATTERN}\s*"), text.try_cast(data_type)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if invalid."""
    return F.when(_matches_fully(text, _DATE_PATTERN), text.try_cast("date"))


def fits_type(text: Column, type_name: str) -> Column:
    """Check whether a non-null `text`, in full and untrimmed, is a valid value of the given type."""
    match type_name:
        case "int" | "bigint":
            return (
                _matches_fully(text, _INTEGER_PATTERN)
                & text.try_cast(type_name).isNotNull()
            )
        case "decimal":
            return _matches_fully(text, _DECIMAL_PATTERN)
        case "double":
            return _matches_fully(text, rf"{_DECIMAL_PATTERN}([eE]{_INTEGER_PATTERN})?")
        case "boolean":
            return _matches_fully(text, "(?i)true|false")
        case "date":
            return parse_iso_date(text).isNotNull()
        case "timestamp":
            return (
                _matches_fully(text, f"{_DATE_PATTERN}( {_TIME_PATTERN})?")
                & text.try_cast("date").isNotNull()
            )
        case "string":
            return text.isNotNull()
    raise ValueError(f"unknown type {type_name!r}")


def parse_typed_value(text: Column, type_name: str) -> Column:
    """Parse `text` as the given type, ignoring surrounding whitespace; null if invalid or out of range."""
    if type_name == "string":
        return text
    trimmed = F.btrim(text, F.lit(ASCII_WHITE_SPACE))
    value = trimmed.try_cast(
        {"timestamp": "timestamp_ntz", "decimal": "decimal(38, 18)"}.get(
            type_name, type_name
        )
    )
    return F.when(
        fits_type(trimmed, type_name)
        & (F.abs(value) < math.inf if type_name == "double" else True),
        value,
    )


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with `text`. Masks can be intersected with `bit_and`."""
    cases = (
        (
            fits_type(text, name),
            sum(_TYPE_BIT[compatible_type] for compatible_type in (name, *wider_types)),
        )
        for name, wider_types in _WIDER_TYPES.items()
    )
    return first_match(cases, 0)


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask` result, falling back to `string`."""
    return first_match(
        ((type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BIT.items()),
        "string",
    )


def has_leading_zero(text: Column) -> Column:
    """Check whether `text` is a digit string that would lose a leading zero in a numeric cast."""
    return _matches_fully(text, "0[0-9]+")
