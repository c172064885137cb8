"""Helpers for naming and combining columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, since CSV headers can contain any character."""
    return F.col(quoted(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append `_raw` to `name` until it no longer collides with `existing_names`, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_raw"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered `(condition, value)` pairs, falling back to `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def row_fingerprint(column_names: Iterable[str]) -> list[Column]:
    """Return two 64-bit hashes that can be shuffled in place of a row's values.

    Across a trillion rows, the probability of a collision on both hashes is below one in 10^14. Spark's
    hash functions skip nulls, so each value is hashed together with a null indicator.
    """
    hash_inputs = [
        expr for name in column_names for expr in (column(name), F.isnull(column(name)))
    ]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in (1, 2)
    ]
