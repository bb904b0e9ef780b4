"""Validation rules that route records to quarantine. They apply only to a record's latest version."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when, year

from walletlake.datasets import CUSTOMERS, OPERATORS, TRANSACTIONS, Dataset
from walletlake.functions.msisdn import is_valid_msisdn
from walletlake.functions.parsing import as_date
from walletlake.operators.joins import balanced_join
from walletlake.operators.rules import Rules, passes_rules, failure_reasons
from walletlake.plans.silver.cleaning import get_latest_versions
from walletlake.runtime import can_broadcast

SILVER = "silver"
QUARANTINE = "quarantine"
REASONS_COLUMN = "_rejection_reasons"

# Downstream consumers of the quarantine depend on these rejection codes.
NEGATIVE_AMOUNT = "MONTANT_NEGATIF"
OVER_LIMIT = "MONTANT_HORS_PLAFOND"
ORPHAN_AGENT = "AGENT_ID_ORPHELIN"
INVALID_SENDER = "MSISDN_EMETTEUR_INVALIDE"
INVALID_BIRTH_DATE = "DATE_NAISSANCE_INVALIDE"
ANCIENT_BIRTH_DATE = "DATE_NAISSANCE_TROP_ANCIENNE"
FUTURE_BIRTH_DATE = "DATE_NAISSANCE_FUTURE"
NULL_KEY = "CLE_NULLE"

EARLIEST_BIRTH_YEAR = 1920


def key_rules(dataset: Dataset) -> Rules:
    """Return the rule that rejects null business keys, for datasets that define a key."""
    return {NULL_KEY: col(dataset.key).isNull() if dataset.key else lit(False)}


def transaction_rules() -> Rules:
    """Return the rules for typed transactions enriched by ``ReferenceData.annotate``."""
    amount = col("amount")
    return {
        NEGATIVE_AMOUNT: amount < 0,
        OVER_LIMIT: amount > col("transaction_limit_daily"),
        ORPHAN_AGENT: col("is_orphan"),
        INVALID_SENDER: ~is_valid_msisdn(col("sender_msisdn")),
        **key_rules(TRANSACTIONS),
    }


def customer_rules(run_date: date) -> Rules:
    """Return the rules for typed customers: birth dates must parse and not be too old or after ``run_date``."""
    birth_date = as_date(col("birth_date"))
    return {
        INVALID_BIRTH_DATE: birth_date.isNull(),
        ANCIENT_BIRTH_DATE: year(birth_date) < EARLIEST_BIRTH_YEAR,
        FUTURE_BIRTH_DATE: birth_date > run_date,
        **key_rules(CUSTOMERS),
    }


def with_verdict(df: DataFrame, rules: Rules) -> DataFrame:
    """Add each row's rejection reasons and target ``layer``."""
    layer = when(size(REASONS_COLUMN) == 0, SILVER).otherwise(QUARANTINE)
    return df.withColumn(REASONS_COLUMN, failure_reasons(rules)).withColumn(
        "layer", layer
    )


def filter_known_operators(df: DataFrame, operators_df: DataFrame) -> DataFrame:
    """Drop rows with an unknown or null operator code, which no validation rule rejects."""
    return balanced_join(
        df, operators_df.select("operator_code"), ["operator_code"], "left_semi"
    )


def with_daily_limit(df: DataFrame, operators_df: DataFrame) -> DataFrame:
    """Add ``transaction_limit_daily`` from the current operators; null for an unknown operator."""
    limits_df = operators_df.select("operator_code", "transaction_limit_daily")
    return balanced_join(df, limits_df, ["operator_code"])


def with_orphan_flag(
    df: DataFrame, agents_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Add ``is_orphan``, which is true if the row references an agent missing from ``agents_df``.

    When there are too many agents to broadcast, join against the few unknown IDs instead. They are
    derived from the ID column of ``raw_df``, the source of ``df``, to avoid shuffling wide rows.
    """
    known_ids_df = (
        agents_df.select("agent_id").filter(col("agent_id").isNotNull()).distinct()
    )
    if can_broadcast(known_ids_df):
        flags_df = known_ids_df.withColumn("is_orphan", lit(False))
        default_flag = col("agent_id").isNotNull()
    else:
        referenced_ids_df = (
            (df if raw_df is None else raw_df).select("agent_id").distinct()
        )
        unknown_ids_df = referenced_ids_df.join(known_ids_df, "agent_id", "left_anti")
        flags_df = unknown_ids_df.withColumn("is_orphan", lit(True))
        default_flag = lit(False)
    flagged_df = balanced_join(df, flags_df, ["agent_id"], weigh=raw_df)
    return flagged_df.withColumn("is_orphan", coalesce("is_orphan", default_flag))


@dataclass(frozen=True)
class ReferenceData:
    """The known agents and current operators used to validate transactions."""

    agents: DataFrame
    operators: DataFrame

    @classmethod
    def from_raw(cls, agents_df: DataFrame, operators_df: DataFrame) -> ReferenceData:
        """Build from all deliveries of both files. An agent is known if it appears in any delivery."""
        return cls(agents_df, get_latest_versions(operators_df, OPERATORS))

    def annotate(
        self, transactions_df: DataFrame, raw_df: DataFrame | None = None
    ) -> DataFrame:
        """Add the columns ``transaction_rules`` requires. ``raw_df`` is the source of the transactions."""
        return with_daily_limit(
            with_orphan_flag(transactions_df, self.agents, raw_df), self.operators
        )

    def judge(
        self, transactions_df: DataFrame, raw_df: DataFrame | None = None
    ) -> DataFrame:
        """Validate transactions, adding the daily limit applied, the rejection reasons and the layer."""
        return with_verdict(
            self.annotate(transactions_df, raw_df), transaction_rules()
        ).drop("is_orphan")

    def accept(
        self, transactions_df: DataFrame, raw_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the transactions that pass every validation rule."""
        valid_df = self.annotate(transactions_df, raw_df).filter(
            passes_rules(transaction_rules())
        )
        return valid_df.select(transactions_df.columns)
