"""Identity resolution for duplicate customers that deduplication by id misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltwork.customers.records import CUSTOMER_KEY, keyed, get_latest_records
from smeltwork.functions.columns import null_if_empty
from smeltwork.functions.contacts import clean_name, normalize_email, normalize_phone
from smeltwork.operators.graph import connected_components
from smeltwork.operators.ranking import top_n_per_group
from smeltwork.operators.similarity import similar_pairs
from smeltwork.operators.skew import lookup_join
from smeltwork.sources.scratch import materialize

_CONTACT_COLUMNS = ("contact_type", "contact")


def find_shared_contacts(bronze: DataFrame) -> DataFrame:
    """Find emails and phone numbers shared by silver customers, which suggest duplicate accounts or placeholders."""
    return (
        _extract_contacts(get_latest_records(bronze, ["email", "phone"]))
        .groupBy(*_CONTACT_COLUMNS)
        .agg(
            F.count("*").alias("customer_count"),
            F.min(CUSTOMER_KEY).alias("first_customer_id"),
            F.max(CUSTOMER_KEY).alias("last_customer_id"),
        )
        .filter(F.col("customer_count") > 1)
    )


def find_similar_names(bronze: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find all silver customer pairs in the same postcode whose lowercased names are within `max_distance` edits."""
    customers = get_latest_records(bronze, ["customer_name", "postcode"]).select(
        CUSTOMER_KEY,
        null_if_empty(F.col("postcode")).alias("postcode"),
        null_if_empty(F.lower(clean_name(F.col("customer_name")))).alias("name"),
    )
    return similar_pairs(customers, CUSTOMER_KEY, "postcode", "name", max_distance)


def build_identity_clusters(
    bronze: DataFrame, max_customers_per_contact: int = 20
) -> DataFrame:
    """Cluster customers linked directly or transitively by a current or historical email or phone number.

    Contacts shared by more than `max_customers_per_contact` customers are ignored as placeholders.
    `cluster_id` is the minimum key in the cluster; an unlinked customer forms a singleton cluster.
    """
    records = keyed(bronze)
    members = materialize(
        connected_components(_build_contact_edges(records, max_customers_per_contact))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    linked_customers = lookup_join(
        members, clusters, ["component"], "inner"
    ).withColumnRenamed("node", CUSTOMER_KEY)
    return (
        records.select(CUSTOMER_KEY)
        .distinct()
        .join(linked_customers, CUSTOMER_KEY, "left")
        .select(
            CUSTOMER_KEY,
            F.coalesce("least", CUSTOMER_KEY).alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def _extract_contacts(df: DataFrame) -> DataFrame:
    normalized = df.select(
        CUSTOMER_KEY,
        normalize_email(F.col("email")).alias("email"),
        normalize_phone(F.col("phone")).alias("phone"),
    )
    contact_entries = F.explode(
        F.create_map(F.lit("email"), "email", F.lit("phone"), "phone")
    )
    return normalized.select(
        CUSTOMER_KEY, contact_entries.alias(*_CONTACT_COLUMNS)
    ).filter(F.col("contact") != "")


def _build_contact_edges(df: DataFrame, max_customers_per_contact: int) -> DataFrame:
    """Build edges from each contact's minimum customer id to the other customers that share it.

    At most `max_customers_per_contact + 1` ids are collected per contact, which is enough to detect a placeholder.
    """
    contact_customers = top_n_per_group(
        _extract_contacts(df).distinct(),
        _CONTACT_COLUMNS,
        [CUSTOMER_KEY],
        max_customers_per_contact + 1,
    )
    return (
        contact_customers.groupBy(*_CONTACT_COLUMNS)
        .agg(
            F.min(CUSTOMER_KEY).alias("least"),
            F.collect_list(CUSTOMER_KEY).alias("holders"),
        )
        .filter(F.size("holders").between(2, max_customers_per_contact))
        .select("least", F.explode(F.array_remove("holders", F.col("least"))))
    )
