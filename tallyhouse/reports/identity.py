"""Identity resolution: cluster customer records that belong to the same payer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    trim,
    when,
)

from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import HotKeys, with_group_aggregates
from tallyhouse.scratch import materialize

MIN_PHONE_DIGITS = 7


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Return each customer's valid email and phone number, normalized, as one row per contact.

    The two types cannot collide because only emails contain an ``@``.
    """
    email = ascii_lower(trim("email"))
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    return customers.select("id", explode(valid_contacts).alias("contact")).dropna()


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers into connected components over shared contacts.

    Returns each customer ID with its cluster's ID (the minimum customer ID) and size. Customers are linked
    only to the minimum ID for each contact, so even a placeholder shared by millions adds one edge per customer.
    """
    contacts = normalize_contacts(customers)
    contacts = with_group_aggregates(
        contacts, HotKeys(contacts, "contact"), first_holder=F.min("id")
    )
    edges = contacts.where("id != first_holder").select("id", "first_holder")
    components = materialize(
        connected_components(edges).toDF("id", "component"), "linked-customers"
    )
    clusters = with_group_aggregates(
        components,
        HotKeys(components, "component"),
        cluster_id=F.min("id"),
        size=count("*"),
    )
    return (
        customers.select("id")
        .dropna()
        .distinct()
        .join(clusters, "id", "left")
        .select(
            "id",
            coalesce("cluster_id", "id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
