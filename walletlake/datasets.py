"""The five source datasets: their columns, business keys and logical column types."""

from __future__ import annotations

from dataclasses import dataclass


def build_string_schema(*columns: str) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


@dataclass(frozen=True)
class Dataset:
    """The definition of a source dataset.

    Every column arrives as a string; ``numbers``, ``dates``, ``times`` and ``phones`` list those that
    are parsed or normalized during cleaning. Among records with the same ``key``, the one with the
    latest ``dated_by`` is current. ``table`` is the raw table that holds all deliveries of the dataset.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    key: str | None = None
    dated_by: str | None = None
    numbers: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    phones: tuple[str, ...] = ()

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table: the source columns as strings, then ``delivery_date``."""
        return f"{build_string_schema(*self.columns)}, delivery_date date"

    @property
    def recency(self) -> tuple[str, ...]:
        """The sort columns that determine the latest version of a record, in order of precedence."""
        return (self.dated_by, "delivery_date") if self.dated_by else ("delivery_date",)


# Column names and order match the operators' CSV exports.
TRANSACTIONS = Dataset(
    name="transactions",
    table="wallet_transactions",
    columns=(
        "transaction_id",
        "transaction_ref",
        "transaction_type",
        "sender_msisdn",
        "receiver_msisdn",
        "agent_id",
        "amount",
        "currency",
        "fees",
        "operator_code",
        "country_code",
        "transaction_status",
        "initiated_at",
        "completed_at",
        "channel",
        "device_imei_hash",
        "error_code",
        "partner_merchant_id",
    ),
    key="transaction_id",
    dated_by="initiated_at",
    numbers=("amount",),
    times=("initiated_at", "completed_at"),
    phones=("sender_msisdn", "receiver_msisdn"),
)

CUSTOMERS = Dataset(
    name="customers",
    table="wallet_customers",
    columns=(
        "customer_id",
        "msisdn",
        "first_name",
        "last_name",
        "birth_date",
        "kyc_level",
        "registration_date",
        "country_code",
        "region",
        "customer_status",
        "account_balance",
    ),
    key="customer_id",
    dated_by="registration_date",
    numbers=("account_balance",),
    dates=("registration_date",),
    phones=("msisdn",),
)

AGENTS = Dataset(
    name="agents",
    table="wallet_agents",
    columns=(
        "agent_id",
        "agent_name",
        "operator_code",
        "country_code",
        "region",
        "city",
        "latitude",
        "longitude",
        "onboarding_date",
        "agent_status",
        "commission_tier",
    ),
    key="agent_id",
    dated_by="onboarding_date",
    numbers=("latitude", "longitude"),
    dates=("onboarding_date",),
)

OPERATORS = Dataset(
    name="operators",
    table="wallet_operators",
    columns=(
        "operator_code",
        "operator_name",
        "country_code",
        "license_number",
        "transaction_limit_daily",
        "transaction_limit_monthly",
        "service_start_date",
    ),
    key="operator_code",
    numbers=("transaction_limit_daily", "transaction_limit_monthly"),
    dates=("service_start_date",),
)

FX_RATES = Dataset(
    name="fx_rates",
    table="fx_rates",
    columns=("rate_date", "exchange_rate"),
    numbers=("exchange_rate",),
    dates=("rate_date",),
)

DATASETS = (TRANSACTIONS, CUSTOMERS, AGENTS, OPERATORS, FX_RATES)
