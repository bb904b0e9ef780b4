"""SCD Type 2 customer history: a new version is created whenever a tracked column changes."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    last,
    lit,
    md5,
    struct,
    when,
)

from walletlake.datasets import CUSTOMERS
from walletlake.functions.times import (
    day_start,
    utc_midnight,
    utc_date,
    format_utc_timestamp,
)
from walletlake.operators.frames import union_all
from walletlake.operators.history import mark_changes, to_versions
from walletlake.operators.rules import passes_rules
from walletlake.plans.lake import Lake
from walletlake.plans.silver.cleaning import get_latest_versions
from walletlake.plans.silver.validation import customer_rules

# Changes to these columns create a new version. Changes to other columns alone are ignored.
TRACKED_COLUMNS = ("kyc_level", "customer_status", "account_balance", "region")

_OPEN, _CLOSED = "open", "closed"


def clean_extracts(extracts: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate and validate each full extract separately, effective 00:00 UTC on its delivery date."""
    latest_df = get_latest_versions(extracts, CUSTOMERS, per=["delivery_date"])
    valid_df = latest_df.filter(passes_rules(customer_rules(run_date)))
    return valid_df.select(
        *CUSTOMERS.columns, day_start("delivery_date").alias("valid_from")
    )


def customer_versions(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from the customer states of any number of runs, in one pass."""
    scd_id = md5(concat_ws("|", CUSTOMERS.key, format_utc_timestamp("valid_from")))
    return to_versions(states, CUSTOMERS.key, TRACKED_COLUMNS).select(
        *CUSTOMERS.columns,
        scd_id.alias("scd_id"),
        col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )


def read_snapshot(lake: Lake) -> DataFrame:
    """Read all customer versions, both open and closed."""
    return lake.snapshot().read().drop("state")


def _format_utc_timestamp(run_at: datetime) -> str:
    return run_at.astimezone(timezone.utc).isoformat(timespec="microseconds")


def _identity() -> Column:
    """Return an order-independent checksum of the source rows: their count and the sum of their hashes."""
    return concat_ws(":", count("*"), F.sum(F.hash(*CUSTOMERS.columns)))


def _get_applied_runs(lake: Lake) -> dict[str, str]:
    """Map each run timestamp to the checksum of the last source merged for it."""
    return dict(label.partition("|")[::2] for label in lake.snapshot().labels())


def _get_pending_runs(
    applied_runs: Mapping[str, str], checksums: Mapping[datetime, str]
) -> dict[datetime, str]:
    """Return the labels of runs not yet applied, raising if any predates the last applied run."""
    pending_runs = sorted(
        run_at
        for run_at, checksum in checksums.items()
        if applied_runs.get(_format_utc_timestamp(run_at)) != checksum
    )
    if (
        pending_runs
        and applied_runs
        and _format_utc_timestamp(pending_runs[0]) < max(applied_runs)
    ):
        raise ValueError(
            f"The run of {pending_runs[0]} is older than the last run, of {max(applied_runs)}"
        )
    return {
        run_at: f"{_format_utc_timestamp(run_at)}|{checksums[run_at]}"
        for run_at in pending_runs
    }


def _with_state(states: DataFrame) -> DataFrame:
    version_state = when(col("valid_to").isNull(), _OPEN).otherwise(_CLOSED)
    return customer_versions(states).withColumn("state", version_state)


def _merge(lake: Lake, states: DataFrame, labels: Collection[str]) -> None:
    table = lake.snapshot()
    if table.exists():
        if not labels:
            return
        states = table.read([_OPEN]).select(states.columns).unionByName(states)
    table.replace_partitions(_with_state(states), [_OPEN], *labels)


def snapshot_customers(lake: Lake, customers: DataFrame, run_at: datetime) -> None:
    """Idempotently merge cleaned customers into the snapshot.

    Different data with the last run's timestamp revises that run, which also rewrites closed versions.
    """
    states = customers.select(*CUSTOMERS.columns, lit(run_at).alias("valid_from"))
    applied_runs = _get_applied_runs(lake)
    table = lake.snapshot()
    labels = _get_pending_runs(
        applied_runs, {run_at: customers.agg(_identity()).first()[0]}
    ).values()
    if not labels or _format_utc_timestamp(run_at) not in applied_runs:
        _merge(lake, states, labels)
        return
    retained_df = (
        table.read()
        .join(states, [CUSTOMERS.key, "valid_from"], "left_anti")
        .select(states.columns)
    )
    table.replace(
        _with_state(retained_df.unionByName(states)), *table.labels(), *labels
    )


def snapshot_extracts(
    lake: Lake,
    extracts: DataFrame,
    run_date: date,
    delivery_dates: Sequence[date] | None = None,
) -> None:
    """Merge the raw extracts for ``delivery_dates`` (all by default), skipping those already applied.

    Each extract is a separate run, but several can be backfilled in a single pass. An extract is
    cleaned as a whole, so different rows for an already applied date raise an error.
    """
    delivery_date = col("delivery_date")
    selected_df = (
        extracts
        if delivery_dates is None
        else extracts.filter(delivery_date.isin(list(delivery_dates)))
    )
    checksums = {
        utc_midnight(day): checksum
        for day, checksum in selected_df.groupBy(delivery_date)
        .agg(_identity())
        .collect()
    }
    applied_runs = _get_applied_runs(lake)
    for run_at, checksum in checksums.items():
        if applied_runs.get(_format_utc_timestamp(run_at), checksum) != checksum:
            raise ValueError(
                f"The extract of {run_at.date()} is in with other rows. Did it come in parts?"
            )
    pending_runs = _get_pending_runs(applied_runs, checksums)
    pending_df = extracts.filter(
        delivery_date.isin([run_at.date() for run_at in pending_runs])
    )
    _merge(lake, clean_extracts(pending_df, run_date), pending_runs.values())


def build_run_report(extracts: DataFrame, run_date: date) -> DataFrame:
    """Count the new, changed, unchanged, stale and absent customers for each extract.

    A customer is stale if untracked columns differ from the open version, a change the snapshot does
    not capture. The final, unpartitioned window runs over only one row per extract.
    """
    opens_version = col("opens_version")
    is_first = col("is_first")
    untracked = struct(
        *[name for name in CUSTOMERS.columns if name not in TRACKED_COLUMNS]
    )
    customer_window = Window.partitionBy(CUSTOMERS.key).orderBy("valid_from")
    stored_untracked = last(when(opens_version, untracked), ignorenulls=True).over(
        customer_window
    )
    change_flags = mark_changes(
        clean_extracts(extracts, run_date), CUSTOMERS.key, TRACKED_COLUMNS
    ).select(
        utc_date("valid_from").alias("run_date"),
        opens_version,
        is_first,
        (untracked != stored_untracked).alias("stale"),
    )
    run_dates = extracts.select(col("delivery_date").alias("run_date"))
    run_window = Window.orderBy("run_date")
    cumulative_customers = F.sum("new_customers").over(run_window)
    return (
        union_all([change_flags, run_dates])
        .groupBy("run_date")
        .agg(
            count(opens_version).alias("source_customers"),
            count_if(is_first).alias("new_customers"),
            count_if(opens_version & ~is_first).alias("changed_customers"),
            count_if(~opens_version).alias("unchanged_customers"),
            count_if("stale").alias("stale_customers"),
        )
        .withColumn("absent_customers", cumulative_customers - col("source_customers"))
        .withColumn(
            "total_versions",
            cumulative_customers + F.sum("changed_customers").over(run_window),
        )
    )
