"""Graph analysis: linked wallet groups, customer identity resolution and transfer PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, lower, when

from walletlake.functions.msisdn import is_valid_msisdn
from walletlake.functions.parsing import as_date, strip_whitespace
from walletlake.operators.graphs import (
    connected_components,
    build_shared_token_edges,
    page_rank,
)
from walletlake.plans.fraud.mirrors import build_mirror_edges
from walletlake.plans.vocabulary import has_real_device, has_type, succeeded
from walletlake.runtime import materialize, ensure_materialized


def find_wallet_groups(transactions: DataFrame) -> DataFrame:
    """Find the connected components of wallets linked by mirror transfers or shared devices."""
    transfer_columns = [
        "transaction_id",
        "transaction_type",
        "receiver_msisdn",
        "amount",
        "initiated_at",
    ]
    df = transactions.select("sender_msisdn", "device_imei_hash", *transfer_columns)
    df = ensure_materialized(df.filter(col("sender_msisdn").isNotNull()))
    mirror_edges = materialize(build_mirror_edges(df))
    wallet_devices = (
        df.filter(has_real_device())
        .select("sender_msisdn", "device_imei_hash")
        .distinct()
    )
    groups = connected_components(
        mirror_edges.unionByName(
            build_shared_token_edges(wallet_devices.toDF("node", "token"))
        )
    )
    mirror_nodes = mirror_edges.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    return groups.join(
        mirror_nodes.withColumn("mirrors", lit(True)), "node", "left"
    ).select(
        col("node").alias("msisdn"),
        "group_id",
        "group_size",
        col("mirrors").isNotNull().alias("has_mirror"),
    )


def find_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers transitively by a shared valid MSISDN or a shared full name and birth date."""
    first_name, last_name = (
        lower(strip_whitespace(col(name))) for name in ("first_name", "last_name")
    )
    dob = as_date(col("birth_date")).cast("string")
    tokens = array(
        when(is_valid_msisdn(col("msisdn")), array("msisdn")),
        when(
            (first_name != "") & (last_name != "") & dob.isNotNull(),
            array(first_name, last_name, dob),
        ),
    )
    nodes = ensure_materialized(
        customers.select(col("customer_id").alias("node"), tokens.alias("tokens"))
    )
    edges = build_shared_token_edges(
        nodes.select("node", explode("tokens").alias("token")).dropna()
    )
    return nodes.join(connected_components(edges), "node", "left").select(
        col("node").alias("customer_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def compute_wallet_pagerank(transactions: DataFrame) -> DataFrame:
    """Score wallets by PageRank over successful transfers, weighting edges by transfer count."""
    source = col("sender_msisdn")
    target = col("receiver_msisdn")
    edges = (
        transactions.filter(has_type("TRANSFER") & succeeded() & (source != target))
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).toDF("msisdn", "score", "payers", "payees")
