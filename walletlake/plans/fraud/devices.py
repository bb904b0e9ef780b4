"""Detect devices shared by multiple sender wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from walletlake.operators.joins import balanced_join
from walletlake.operators.ordered import with_previous
from walletlake.plans.vocabulary import has_real_device
from walletlake.runtime import ensure_materialized

_DEVICE = "device_imei_hash"
_SENDER = "sender_msisdn"
_ORDER = ["initiated_at", "transaction_id"]


def find_shared_devices(transactions: DataFrame) -> DataFrame:
    """Count the wallets, transactions and sender switches for each shared device.

    Most devices have a single wallet, so those are filtered out before sorting by time.
    """
    usage = ensure_materialized(
        transactions.filter(has_real_device())
        .select(_DEVICE, _SENDER, *_ORDER)
        .dropna()
    )
    shared_devices = (
        usage.groupBy(_DEVICE)
        .agg(count_distinct(_SENDER).alias("wallets"))
        .filter("wallets > 1")
    )
    return (
        with_previous(
            balanced_join(usage, shared_devices, [_DEVICE], "inner"),
            [_DEVICE],
            _ORDER,
            [_SENDER],
        )
        .groupBy(_DEVICE, "wallets")
        .agg(
            count("*").alias("transactions"),
            count_if(col(_SENDER) != col("previous")[_SENDER]).alias("switches"),
            F.min("initiated_at").alias("first_seen"),
            F.max("initiated_at").alias("last_seen"),
        )
    )
