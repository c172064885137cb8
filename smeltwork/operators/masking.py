"""PII masking with a per-column policy."""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import DataFrame

from smeltwork.functions.columns import column
from smeltwork.functions.contacts import (
    mask_after_initial,
    mask_all_but_last,
    salted_hash,
)


class Mask(Enum):
    """The masking action to apply to a column."""

    KEEP = "keep"
    DROP = "drop"
    INITIAL = "initial"
    LAST_FOUR = "last_four"
    HASH = "hash"


def mask_pii(
    df: DataFrame, policy: Mapping[str, Mask | str], salt: str = ""
) -> DataFrame:
    """Apply each column's masking action, returning columns in `policy` order.

    Unlisted columns are dropped, so columns added to the source later cannot leak PII.
    """
    actions = {name: Mask(action) for name, action in policy.items()}
    if Mask.HASH in actions.values() and not salt:
        raise ValueError(
            "hashing needs a salt; without one, known values can be looked up"
        )
    mask_funcs = {
        Mask.KEEP: lambda value: value,
        Mask.INITIAL: mask_after_initial,
        Mask.LAST_FOUR: mask_all_but_last,
        Mask.HASH: lambda value: salted_hash(value, salt),
    }
    return df.select(
        *[
            mask_funcs[action](
                column(name) if action is Mask.KEEP else column(name).cast("string")
            ).alias(name)
            for name, action in actions.items()
            if action is not Mask.DROP
        ]
    )
