"""Delete rows from the stored layers to roll back bad loads or fulfill customer erasure requests.

Bronze is rewritten first, then the downstream tables are rebuilt. Each table is replaced atomically, so
an interrupted repair leaves them all readable and can be completed by repeating the same call.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.customers.records import CUSTOMER_KEY
from smeltwork.functions.columns import null_if_empty
from smeltwork.functions.contacts import normalize_email
from smeltwork.functions.values import whole_number
from smeltwork.layers import BRONZE, LAYERS, SILVER
from smeltwork.plans.bronze import ACCEPTED_RECORDS
from smeltwork.plans.gold import publish_gold
from smeltwork.plans.silver import (
    CUSTOMER_HISTORY,
    DROPPED_ROWS,
    MASKED_SILVER,
    publish_history,
    quarantine_dropped_rows,
    rebuild_silver,
    seed_silver,
)
from smeltwork.run import Run
from smeltwork.sources.scratch import materialize, temporary_scratch
from smeltwork.sources.tables import Namespace

logger = logging.getLogger(__name__)

_BRONZE_DERIVED_PUBLISHERS = {
    CUSTOMER_HISTORY: publish_history,
    DROPPED_ROWS: quarantine_dropped_rows,
}


def withdraw_loads(namespace: Namespace, run_ids: Sequence[str], run: Run) -> None:
    """Roll back the given loads in every layer, restoring each customer's last good record.

    Files from an appended load remain marked as loaded, so the next incremental run does not reingest them.
    """
    bronze = namespace.read(BRONZE)
    is_bad_load = F.col("pipeline_run_id").isin(list(run_ids))
    if not bronze.filter(is_bad_load).isEmpty():
        namespace.rewrite(BRONZE, bronze.filter(~is_bad_load))
    _refresh_from_bronze(namespace, run)


@temporary_scratch()
def erase_customers(namespace: Namespace, requests: DataFrame, run: Run) -> list[str]:
    """Delete the customers whose `customer_id` is in `requests` from all layers and derived tables.

    Bronze rows without a valid ID are also deleted if their email is linked only to those customers.

    Superseded table versions written through this `namespace` object are deleted. Versions from earlier
    runs are returned as a list of folders. The erasure is complete only after the caller deletes those
    and handles the landed files and any quarantined lines, which are not linked to a known customer.
    """
    erasure_keys = materialize(
        requests.select(whole_number(F.col(CUSTOMER_KEY)).alias("_erased_key"))
        .dropna()
        .distinct()
    )

    def drop_erased_customers(
        df: DataFrame, key_column: str = CUSTOMER_KEY
    ) -> DataFrame:
        return df.join(
            erasure_keys,
            whole_number(F.col(key_column)) == F.col("_erased_key"),
            "left_anti",
        )

    bronze = namespace.read(BRONZE)
    customer_id = whole_number(F.col(CUSTOMER_KEY))
    email = null_if_empty(normalize_email(F.col("email")))
    customer_emails = (
        bronze.select(customer_id.alias(CUSTOMER_KEY), email.alias("_erased_email"))
        .dropna()
        .distinct()
    )
    erasure_emails = (
        customer_emails.join(
            erasure_keys, F.col(CUSTOMER_KEY) == F.col("_erased_key"), "left"
        )
        .groupBy("_erased_email")
        .agg(F.bool_and(F.isnotnull("_erased_key")).alias("is_theirs"))
        .filter("is_theirs")
    )
    matches_by_email = F.when(customer_id.isNull(), email) == F.col("_erased_email")
    namespace.rewrite(
        BRONZE,
        drop_erased_customers(bronze).join(
            materialize(erasure_emails), matches_by_email, "left_anti"
        ),
    )
    _refresh_from_bronze(namespace, run)
    key_column_by_table = {
        MASKED_SILVER: CUSTOMER_KEY,
        ACCEPTED_RECORDS: f"record.{CUSTOMER_KEY}",
    }
    for table in filter(namespace.exists, key_column_by_table):
        namespace.rewrite(
            table,
            drop_erased_customers(namespace.read(table), key_column_by_table[table]),
        )

    remaining_folders = []
    for table in filter(
        namespace.exists, (*LAYERS, *_BRONZE_DERIVED_PUBLISHERS, *key_column_by_table)
    ):
        namespace.remove_replaced(table)
        remaining_folders += namespace.retired_folders(table)
    if remaining_folders:
        logger.warning(
            "%d folders of earlier runs may still hold erased rows",
            len(remaining_folders),
        )
    return remaining_folders


def _refresh_from_bronze(namespace: Namespace, run: Run) -> None:
    if namespace.precedence(SILVER):
        seed_silver(namespace, namespace.read(BRONZE), run.as_of)
    else:
        rebuild_silver(namespace, run)
    publish_gold(namespace, run)
    for table, publish in _BRONZE_DERIVED_PUBLISHERS.items():
        if namespace.exists(table):
            publish(namespace)
