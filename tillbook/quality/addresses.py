"""Fuzzy matching of delivery address spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, regexp_replace, struct

from tillbook.operators.components import connected_components
from tillbook.operators.similarity import find_similar_pairs
from tillbook.operators.skew import lookup_join
from tillbook.sales.orders import with_clean_address
from tillbook.sources.scratch import materialize


def cluster_addresses(orders: DataFrame) -> DataFrame:
    """Assign each branch's normalized addresses to clusters of spelling variants.

    Two addresses in a branch match if they have the same digits and an edit distance of at most
    two. Each cluster is a connected component of matches, identified by its minimum address.
    """
    addresses = materialize(
        with_clean_address(orders.dropna(subset=["branch_id"]))
        .groupBy("branch_id", "address")
        .agg(count("*").alias("orders"))
    )
    with_digits = addresses.withColumn(
        "digits", regexp_replace("address", "[^0-9]+", "")
    )
    edges = find_similar_pairs(with_digits, ["branch_id", "digits"], "address").select(
        struct("branch_id", col("first").alias("address")).alias("first"),
        struct("branch_id", col("second").alias("address")).alias("second"),
    )
    members = connected_components(edges).select(
        "node.*", col("root.address").alias("cluster_address")
    )

    cluster_keys = ["branch_id", "cluster_address"]
    cluster_sizes = members.groupBy(*cluster_keys).agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = addresses.join(members, ["branch_id", "address"], "left").withColumn(
        "cluster_address", coalesce("cluster_address", "address")
    )
    return (
        lookup_join(clustered, cluster_sizes, cluster_keys, "left", keyed_like=members)
        .fillna(1, ["cluster_size"])
        .select("branch_id", "address", "orders", "cluster_address", "cluster_size")
    )
