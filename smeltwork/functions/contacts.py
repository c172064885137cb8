"""Cleaning and masking of names, emails and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(name: Column) -> Column:
    """Trim spaces, preserving tabs and other whitespace."""
    return F.trim(name)


def normalize_email(email: Column) -> Column:
    """Trim spaces and convert to lowercase. The address is not validated."""
    return F.lower(F.trim(email))


def normalize_phone(phone: Column) -> Column:
    """Keep only ASCII digits, so `n/a` becomes an empty string."""
    return F.regexp_replace(phone, "[^0-9]+", "")


def mask_after_initial(text: Column) -> Column:
    """Keep the first character and append `***`, hiding the length. Empty strings are unchanged."""
    return F.when(
        text != "", F.concat(F.substring(text, 1, 1), F.lit("***"))
    ).otherwise(text)


def mask_all_but_last(text: Column, shown: int = 4) -> Column:
    """Mask all but the last `shown` characters. Values of that length or shorter are fully masked."""
    length = F.length(text)
    visible_suffix = F.when(length > shown, F.right(text, F.lit(shown))).otherwise("")
    return F.lpad(visible_suffix, length, F.lit("*"))


def salted_hash(text: Column, salt: str) -> Column:
    """Return the hex SHA-256 of `salt + text`, still usable as a join key. Empty strings are unchanged."""
    return F.when(text != "", F.sha2(F.concat(F.lit(salt), text), 256)).otherwise(text)
