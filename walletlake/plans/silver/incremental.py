"""Incrementally update the silver and quarantine transactions without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    datediff,
    isnull,
    last_day,
    lit,
    struct,
    trunc,
    when,
)

from walletlake.datasets import TRANSACTIONS
from walletlake.operators.dedup import keep_latest
from walletlake.operators.frames import collect_distinct_days, union_all
from walletlake.operators.joins import balanced_join
from walletlake.operators.sieve import split_by_bloom_filter, semi_join, anti_join
from walletlake.plans.lake import Lake
from walletlake.plans.silver.cleaning import deduplicate_records, drop_null_keys
from walletlake.plans.silver.tallies import TALLY, to_tallies, apply_tallies
from walletlake.plans.silver.validation import (
    ORPHAN_AGENT,
    QUARANTINE,
    REASONS_COLUMN,
    SILVER,
    ReferenceData,
    transaction_rules,
    with_daily_limit,
    with_verdict,
)
from walletlake.runtime import materialize, ensure_materialized, unsorted_writes
from walletlake.sources.tables import FILE_COLUMN, Table

_ID = [TRANSACTIONS.key]
_VALIDATED_COLUMNS = [*TRANSACTIONS.columns, "transaction_limit_daily", REASONS_COLUMN]


def merge_increment(
    lake: Lake, raw_df: DataFrame, reference_data: ReferenceData, *labels: str
) -> None:
    """Upsert raw transactions by ID, unless an increment with these labels is already merged.

    Rows are validated on arrival and not revalidated. New IDs are appended. A newer version with changed
    values rewrites only the file containing the stored version, and is routed to the appropriate layer.
    Duplicates and stale versions only append a tally. Only the ID column is read from all other files.

    Matches are detected from the IDs alone, so unmatched rows skip the shuffle that compares versions.
    """
    table = lake.cleaned(TRANSACTIONS)
    if labels and set(labels) <= set(table.labels()):
        return
    raw_df = ensure_materialized(raw_df)
    output_df = _deduplicate_and_validate(raw_df, reference_data)
    replaced_files = []
    if table.exists():
        table.lay_out()
        stored_ids_df = table.read_parts(table.parts([SILVER, QUARANTINE])).select(
            *_ID, FILE_COLUMN
        )
        matched_ids_df = materialize(
            stored_ids_df.join(raw_df.select(_ID).distinct(), _ID, "left_semi")
        )
        if matched_files := _collect_file_paths(matched_ids_df):
            candidates_df, _ = split_by_bloom_filter(
                raw_df, matched_ids_df, col(TRANSACTIONS.key)
            )
            _, inserts_df = split_by_bloom_filter(
                output_df, matched_ids_df, col(TRANSACTIONS.key)
            )
            incoming_df = materialize(
                _deduplicate_and_validate(materialize(candidates_df), reference_data)
            )
            upserts_df, replaced_files = _plan_upsert(table, incoming_df, matched_files)
            output_df = union_all([upserts_df, inserts_df])
    with unsorted_writes(output_df.sparkSession, len([SILVER, QUARANTINE, TALLY])):
        table.replace_files(output_df, replaced_files, *labels)


def _deduplicate_and_validate(
    raw_df: DataFrame, reference_data: ReferenceData
) -> DataFrame:
    return reference_data.judge(deduplicate_records(raw_df, TRANSACTIONS), raw_df)


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [path for (path,) in df.select(FILE_COLUMN).dropna().distinct().collect()]


def _plan_upsert(
    table: Table, incoming_df: DataFrame, matched_files: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows to write and the files to replace, given the stored versions in ``matched_files``."""
    compared_df = materialize(_compare_with_stored(table, incoming_df, matched_files))
    is_changed = col("wins") & ~struct(*_VALIDATED_COLUMNS).eqNullSafe(col("rival"))
    changed_df = compared_df.filter(is_changed).withColumn(
        "rows_seen", col("rows_seen") + col("rival_rows")
    )
    replaced_files = _collect_file_paths(changed_df)
    output_dfs = [
        anti_join(
            table.read_parts(replaced_files).drop(FILE_COLUMN),
            changed_df,
            TRANSACTIONS.key,
        ),
        changed_df.select(incoming_df.columns),
        to_tallies(compared_df.filter(~is_changed), col("wins")),
    ]
    return union_all(output_dfs), replaced_files


def _compare_with_stored(
    table: Table, incoming_df: DataFrame, matched_files: list[str]
) -> DataFrame:
    """Flag latest versions (``wins``) and add each stored version (``rival``), its file and ``rival_rows``."""
    stored_df = semi_join(
        table.read_parts(matched_files), incoming_df, TRANSACTIONS.key
    )
    stored_df = stored_df.withColumn("rival_rows", col("rows_seen"))
    tallies_df = table.read([TALLY]).join(incoming_df.select(_ID), _ID, "left_semi")
    current_df = materialize(apply_tallies(stored_df, tallies_df))
    # The file path is the final tiebreaker and nulls rank last, so an exact tie keeps the stored row.
    versions_df = union_all([current_df, incoming_df]).select(
        *TRANSACTIONS.columns, "delivery_date", FILE_COLUMN
    )
    latest_df = keep_latest(versions_df, _ID, TRANSACTIONS.recency).select(
        *_ID, isnull(FILE_COLUMN).alias("wins")
    )
    current_df = current_df.select(
        *_ID, struct(*_VALIDATED_COLUMNS).alias("rival"), "rival_rows", FILE_COLUMN
    )
    return (
        incoming_df.join(latest_df, _ID)
        .join(current_df, _ID, "left")
        .fillna({"rival_rows": 0})
    )


def merge_by_month(
    lake: Lake, raw_df: DataFrame, reference_data: ReferenceData
) -> None:
    """Merge complete months of deliveries in order, skipping months that are already merged."""
    month = trunc("delivery_date", "month")
    if not (months := collect_distinct_days(raw_df, month)):
        merge_increment(lake, raw_df, reference_data)
    for month_start in months:
        in_month = col("delivery_date").between(month_start, last_day(lit(month_start)))
        merge_increment(
            lake, raw_df.filter(in_month), reference_data, f"month-{month_start}"
        )


def _with_agent_arrival(df: DataFrame, raw_agents_df: DataFrame) -> DataFrame:
    arrivals_df = raw_agents_df.groupBy("agent_id").agg(
        F.min("delivery_date").alias("agent_known_on")
    )
    return balanced_join(df, arrivals_df, ["agent_id"])


def store_validated_as_of_delivery(
    lake: Lake, raw_df: DataFrame, reference_data: ReferenceData
) -> None:
    """Validate each transaction against the agents known as of its delivery date, and store the result."""
    deduplicated_df = deduplicate_records(raw_df, TRANSACTIONS)
    is_agent_known = coalesce(col("agent_known_on") <= col("delivery_date"), lit(False))
    enriched_df = _with_agent_arrival(
        with_daily_limit(deduplicated_df, reference_data.operators),
        reference_data.agents,
    )
    enriched_df = enriched_df.withColumn(
        "is_orphan", col("agent_id").isNotNull() & ~is_agent_known
    )
    validated_df = with_verdict(enriched_df, transaction_rules())
    lake.cleaned(TRANSACTIONS).replace(validated_df.drop("is_orphan", "agent_known_on"))


def replay_quarantine(lake: Lake, reference_data: ReferenceData) -> DataFrame:
    """Revalidate the transactions quarantined for an unknown agent, and return the outcome for each.

    In one commit, rows that now pass move to silver and the rest get updated rejection reasons. No
    silver file is read or rewritten. ``reference_data.agents`` contains every delivery of the agent file.
    """
    table = lake.cleaned(TRANSACTIONS)
    quarantine_df = table.read([QUARANTINE])
    is_orphan = array_contains(REASONS_COLUMN, ORPHAN_AGENT)
    orphans_df = quarantine_df.filter(is_orphan).drop(
        "transaction_limit_daily", REASONS_COLUMN, "layer"
    )
    validated_df = materialize(reference_data.judge(orphans_df))
    table.replace_partitions(
        quarantine_df.filter(~is_orphan).unionByName(validated_df), [QUARANTINE]
    )

    is_released = col("layer") == SILVER
    outcome = (
        when(is_released, "RELEASED").when(is_orphan, "ORPHAN").otherwise("REJECTED")
    )
    keyed_df = validated_df.filter(col("transaction_id").isNotNull())
    return _with_agent_arrival(keyed_df, reference_data.agents).select(
        "transaction_id",
        "agent_id",
        col("delivery_date").alias("held_on"),
        "agent_known_on",
        outcome.alias("outcome"),
        when(is_released, datediff("agent_known_on", "delivery_date")).alias(
            "days_held"
        ),
    )
