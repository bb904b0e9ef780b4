"""The anomaly fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from walletlake.functions.times import utc_date
from walletlake.operators.frames import union_all
from walletlake.operators.joins import balanced_join
from walletlake.plans.fraud.mirrors import filter_mirrored_transfers
from walletlake.plans.fraud.velocity import filter_burst_transactions
from walletlake.plans.lake import Lake
from walletlake.plans.silver.validation import QUARANTINE, REASONS_COLUMN, SILVER
from walletlake.runtime import ensure_materialized, scratch_scope

ANOMALY_FACT = "fact_anomaly"


def anomaly_fact(cleaned: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Return one row per transaction and anomaly type (a rejection reason, MIRROR or VELOCITY)."""
    base_columns = [
        "transaction_id",
        "initiated_at",
        "operator_code",
        "sender_msisdn",
        "amount",
    ]
    df = cleaned.select(
        *base_columns, "transaction_type", "receiver_msisdn", REASONS_COLUMN, "layer"
    )
    df = ensure_materialized(df.filter(col("transaction_id").isNotNull()))
    silver, quarantined = (
        df.filter(col("layer") == layer) for layer in (SILVER, QUARANTINE)
    )
    sources = [
        (quarantined, explode(REASONS_COLUMN)),
        (filter_mirrored_transfers(silver), lit("MIRROR")),
        (filter_burst_transactions(silver), lit("VELOCITY")),
    ]
    flagged = union_all(
        source.select(*base_columns, label.alias("anomaly_type"))
        for source, label in sources
    )
    operator_keys = dim_operator.select("operator_code", "operator_key")
    return balanced_join(flagged, operator_keys, ["operator_code"]).select(
        "transaction_id",
        "anomaly_type",
        utc_date("initiated_at").alias("transaction_date"),
        "operator_key",
        "sender_msisdn",
        "amount",
    )


def build_anomaly_fact(
    lake: Lake, cleaned: DataFrame, dim_operator: DataFrame
) -> DataFrame:
    """Overwrite the gold anomaly fact table and return its contents."""
    table = lake.gold(ANOMALY_FACT)
    with scratch_scope(lake.spark):
        table.replace(anomaly_fact(cleaned, dim_operator))
    return table.read()
