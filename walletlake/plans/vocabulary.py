"""Source feed codes that jobs filter on. Matching is exact and case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT", "AIRTIME")
# Sentinel value reported by handsets that have no device ID.
PLACEHOLDER_DEVICE_ID = "0000000000000000"


def has_status(*statuses: str) -> Column:
    """Check whether the transaction status is one of ``statuses`` (SUCCESS, FAILED or PENDING)."""
    return col("transaction_status").isin(*statuses)


def has_type(*types: str) -> Column:
    """Check whether the transaction type is one of ``types`` (see ``TRANSACTION_TYPES``)."""
    return col("transaction_type").isin(*types)


def succeeded() -> Column:
    """Check whether the transaction succeeded."""
    return has_status("SUCCESS")


def has_real_device() -> Column:
    """Check that the device ID is not the placeholder; null if no device was reported."""
    return col("device_imei_hash") != PLACEHOLDER_DEVICE_ID


def counterparty() -> Column:
    """Return the sender's counterparty: the receiving wallet, agent or merchant."""
    return coalesce("receiver_msisdn", "agent_id", "partner_merchant_id")
