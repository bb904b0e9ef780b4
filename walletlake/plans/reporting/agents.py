"""Agent activity and liquidity reports. Windows run over daily or monthly aggregates, not transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    month,
    struct,
    year,
)

from walletlake.functions.measures import from_cents, to_cents, total
from walletlake.functions.times import utc_date, utc_month
from walletlake.operators.joins import balanced_join
from walletlake.plans.vocabulary import has_type, succeeded
from walletlake.runtime import materialize


def rank_agents_by_month(transactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Rank agents by monthly successful transaction count within each operator and region.

    One region may contain most agents. To avoid skew, ranks are computed over the small set of distinct
    transaction counts and then joined back.
    """
    txn_count = col("transactions")
    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("agent_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    monthly_activity = materialize(
        transactions.filter(succeeded())
        .dropna(subset=["agent_id", "initiated_at"])
        .groupBy("agent_id", utc_month("initiated_at").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            count_distinct("sender_msisdn").alias("wallets"),
        )
        .withColumn(
            "previous_transactions",
            coalesce(F.sum(txn_count).over(previous_month_window), lit(0)),
        )
        .join(agents.select("agent_id", "operator_code", "region"), "agent_id", "left")
    ).withColumn("peers", struct("month_start", "operator_code", "region"))
    peer_window = Window.partitionBy("peers")
    higher_ranked_count = F.sum("count").over(
        peer_window.orderBy(txn_count.desc())
    ) - col("count")
    rankings = (
        monthly_activity.groupBy("peers", txn_count)
        .count()
        .select(
            "peers",
            txn_count,
            (higher_ranked_count + 1).cast("int").alias("region_rank"),
            (txn_count / F.sum(txn_count * col("count")).over(peer_window)).alias(
                "region_share"
            ),
        )
    )
    return balanced_join(
        monthly_activity, rankings, ["peers", "transactions"], "inner"
    ).select(
        "agent_id",
        "peers.*",
        txn_count,
        "wallets",
        "region_rank",
        "region_share",
        "previous_transactions",
    )


def compute_cash_positions(transactions: DataFrame) -> DataFrame:
    """Return daily cash-in, cash-out, running net position and its running minimum per agent and currency."""
    amount_cents = to_cents(col("amount"))
    cumulative_window = Window.partitionBy("agent_id", "currency").orderBy(
        "transaction_date"
    )
    amount_columns = ("cash_in", "cash_out", "running_position", "lowest_position")
    return (
        transactions.filter(succeeded() & has_type("DEPOSIT", "WITHDRAWAL"))
        .dropna(subset=["agent_id", "amount", "initiated_at"])
        .groupBy(
            "agent_id", "currency", utc_date("initiated_at").alias("transaction_date")
        )
        .agg(
            total(amount_cents, has_type("DEPOSIT")).alias("cash_in"),
            total(amount_cents, has_type("WITHDRAWAL")).alias("cash_out"),
        )
        .withColumn(
            "running_position",
            F.sum(col("cash_in") - col("cash_out")).over(cumulative_window),
        )
        .withColumn(
            "lowest_position", F.min("running_position").over(cumulative_window)
        )
        .withColumns({name: from_cents(col(name)) for name in amount_columns})
    )
