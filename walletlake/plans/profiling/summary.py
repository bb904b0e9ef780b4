"""Compare anomaly metrics for the raw files with their expected baselines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from walletlake.datasets import AGENTS, CUSTOMERS, TRANSACTIONS
from walletlake.functions.measures import percent
from walletlake.functions.msisdn import is_valid_msisdn
from walletlake.functions.parsing import as_number, strip_whitespace
from walletlake.operators.frames import explode_records, union_with_label, union_all
from walletlake.plans.fraud.mirrors import count_mirror_pairs
from walletlake.plans.fraud.velocity import compute_peak_velocity
from walletlake.plans.profiling.values import (
    SUSPICIOUS_BIRTH_DATE_CLASSES,
    birth_class,
    lacks_coordinates,
)
from walletlake.plans.silver.cleaning import parse_columns
from walletlake.plans.silver.validation import ReferenceData, with_orphan_flag

# The known baseline for each anomaly in the feeds, as a percentage or a count.
EXPECTED_PERCENT = {
    "duplicate_transactions": 5.0,
    "bad_amounts": 3.0,
    "malformed_senders": 2.5,
    "orphan_agents": 1.0,
    "bad_birth_dates": 0.5,
    "agents_without_coordinates": None,
}
EXPECTED_COUNT = {
    "mirror_pairs": 150.0,
    "velocity_senders": 1.0,
    "duplicate_customers": 50.0,
    "duplicate_agents": 5.0,
}

# Maps each transaction anomaly to its rule in the daily quality gate.
GATE_RULES = {
    "duplicate_transactions": "duplicate_id",
    "bad_amounts": "bad_amount",
    "malformed_senders": "malformed_sender",
    "orphan_agents": "orphan_agent",
}


def _duplicate_count(key: str) -> Column:
    """Count duplicate rows, excluding the first occurrence of each key. Null keys are treated as equal."""
    return count("*") - count_distinct(struct(key))


def _count_transaction_anomalies(
    raw: DataFrame, reference_data: ReferenceData, *group_by: str
) -> DataFrame:
    """Count ``checked_rows`` and ``failed_rows`` for each row-level anomaly in a single pass."""
    columns = [
        *group_by,
        "transaction_id",
        "sender_msisdn",
        "agent_id",
        "amount",
        "operator_code",
    ]
    amount = col("amount")
    sender = col("sender_msisdn")
    is_invalid_amount = (amount < 0) | (amount > col("transaction_limit_daily"))
    metrics = {
        "duplicate_transactions": (count("*"), _duplicate_count(TRANSACTIONS.key)),
        "bad_amounts": (count("*"), count_if(is_invalid_amount)),
        "malformed_senders": (
            count(sender),
            count_if(~is_valid_msisdn(strip_whitespace(sender))),
        ),
        "orphan_agents": (count("agent_id"), count_if("is_orphan")),
    }
    counts = [
        struct(
            lit(name).alias("anomaly"),
            checked.alias("checked_rows"),
            failed.alias("failed_rows"),
        )
        for name, (checked, failed) in metrics.items()
    ]
    enriched = reference_data.annotate(parse_columns(raw.select(columns), TRANSACTIONS))
    return (
        enriched.groupBy(*group_by)
        .agg(array(*counts).alias("counts"))
        .select(*group_by, inline("counts"))
    )


def _expected_level(anomaly: Column) -> Column:
    baselines = {**EXPECTED_PERCENT, **EXPECTED_COUNT}
    return create_map(*[lit(item) for entry in baselines.items() for item in entry])[
        anomaly
    ]


def evaluate_quality_gate(
    transactions: DataFrame, reference_data: ReferenceData
) -> DataFrame:
    """Evaluate four data quality rules on each day's delivery. A rule with no rows to check passes."""
    rule_names = create_map(
        *[lit(item) for entry in GATE_RULES.items() for item in entry]
    )
    anomaly = col("anomaly")
    return _count_transaction_anomalies(
        transactions, reference_data, "delivery_date"
    ).select(
        "delivery_date",
        rule_names[anomaly].alias("rule_name"),
        "checked_rows",
        "failed_rows",
        _expected_level(anomaly).alias("allowed_pct"),
        (
            100 * col("failed_rows") <= _expected_level(anomaly) * col("checked_rows")
        ).alias("passed"),
    )


def build_anomaly_report(
    transactions: DataFrame,
    customers: DataFrame,
    reference_data: ReferenceData,
    run_date: date,
) -> DataFrame:
    """Compute ten anomaly metrics and their deviations from the expected baselines."""

    def compute_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        aggregated = df.agg(
            *[expr.cast("double").alias(name) for name, expr in metrics.items()]
        )
        return aggregated.select(
            explode_records({"anomaly": name, "found": col(name)} for name in metrics)
        )

    def percent_matching(condition: Column) -> Column:
        return percent(count_if(condition), count("*"))

    parsed_transactions = parse_columns(transactions, TRANSACTIONS)
    anomaly = col("anomaly")
    failure_pct = percent(col("failed_rows"), col("checked_rows"))
    metric_dfs = [
        _count_transaction_anomalies(transactions, reference_data).select(
            anomaly, failure_pct.alias("found")
        ),
        compute_metrics(
            count_mirror_pairs(parsed_transactions), mirror_pairs=F.sum("pairs")
        ),
        compute_metrics(
            compute_peak_velocity(parsed_transactions),
            velocity_senders=count_if("is_suspicious"),
        ),
        compute_metrics(
            customers,
            bad_birth_dates=percent_matching(
                birth_class(run_date).isin(*SUSPICIOUS_BIRTH_DATE_CLASSES)
            ),
            duplicate_customers=_duplicate_count(CUSTOMERS.key),
        ),
        compute_metrics(
            reference_data.agents,
            agents_without_coordinates=percent_matching(lacks_coordinates()),
            duplicate_agents=_duplicate_count(AGENTS.key),
        ),
    ]
    return union_all(metric_dfs).select(
        anomaly,
        when(anomaly.isin(*EXPECTED_COUNT), "count").otherwise("percent").alias("unit"),
        "found",
        _expected_level(anomaly).alias("expected"),
        (col("found") - _expected_level(anomaly)).alias("gap"),
    )


def select_anomaly_examples(
    transactions: DataFrame,
    customers: DataFrame,
    agents: DataFrame,
    run_date: date,
    max_examples: int = 10,
) -> DataFrame:
    """Return the first ``max_examples`` business keys per anomaly, selected in key order for determinism."""

    def select_first_keys(df: DataFrame, key: str, min_count: int = 1) -> DataFrame:
        return (
            df.filter(col(key).isNotNull())
            .groupBy(col(key).alias("record_id"))
            .agg(count("*").alias("row_count"))
            .filter(col("row_count") >= min_count)
            .orderBy("record_id")
            .limit(max_examples)
        )

    key = TRANSACTIONS.key
    orphans = with_orphan_flag(transactions.select(key, "agent_id"), agents).filter(
        "is_orphan"
    )
    invalid_birth_dates = customers.filter(
        birth_class(run_date).isin("UNREADABLE", "TOO_OLD")
    )
    examples = {
        "duplicate_transaction": select_first_keys(transactions, key, min_count=2),
        "negative_amount": select_first_keys(
            transactions.filter(as_number(col("amount")) < 0), key
        ),
        "orphan_agent": select_first_keys(orphans, key),
        "bad_birth_date": select_first_keys(invalid_birth_dates, CUSTOMERS.key),
        "missing_coordinates": select_first_keys(
            agents.filter(lacks_coordinates()), AGENTS.key
        ),
    }
    rank = row_number().over(Window.partitionBy("anomaly").orderBy("record_id"))
    return union_with_label("anomaly", examples).select(
        "anomaly", "record_id", rank.alias("example_rank"), "row_count"
    )
