"""Ledger account hierarchy rollups and duplicate customer clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    regexp_replace,
    zeroifnull,
)

from tallyhouse.functions.parsing import fold_name
from tallyhouse.operators.components import connected_components, link_by_shared_value
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize


def account_rollup(accounts: DataFrame) -> DataFrame:
    """Return each ledger account's root, depth, subtree size and subtree balance (itself included).

    Uses only parent ids and per-account balances because reported paths and totals are unreliable.
    """
    nodes = project(
        accounts, node="account_id", parent="parent_id", value=zeroifnull("balance")
    )
    return project(
        roll_up(nodes),
        account_id="node",
        root_id="root",
        depth=col("depth").cast("int"),
        subtree_size="subtree_size",
        subtree_balance=col("subtree_value").cast("double"),
    )


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a shared email address or phone number.

    Matching ignores email case and phone punctuation. A cluster's id is its minimum customer id.
    """
    contacts = materialize(
        project(
            customers,
            node="customer_id",
            email=fold_name("email"),
            phone=regexp_replace("phone", "[^0-9]", ""),
        )
    )
    match_keys = contacts.unpivot("node", ["email", "phone"], "kind", "detail").filter(
        "detail <> ''"
    )
    edges = link_by_shared_value(
        project(match_keys, "node", value=concat_ws(":", "kind", "detail"))
    )
    duplicates = connected_components(edges)

    members = project(
        contacts.join(duplicates, "node", "left"),
        customer_id="node",
        component=coalesce("component", "node"),
    )
    duplicate_counts = aggregate_by(duplicates, ["component"], doubles=count("*"))
    return project(
        lookup(members, duplicate_counts, ["component"], "left"),
        "customer_id",
        cluster_id="component",
        cluster_size=zeroifnull("doubles") + 1,
    )
