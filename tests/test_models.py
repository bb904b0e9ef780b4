"""Models outperform their baselines on holdout data, without leaking that data into training."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit

from tests.builders import make_silver_df, operator, transaction, transfer
from tests.compare import values_by_key, run_sql, run_spec, values
from walletlake.datasets import OPERATORS, TRANSACTIONS
from walletlake.plans.models import behaviour, forecast, queries, risk, segments
from walletlake.plans.periods import Period
from walletlake.runtime import create_small_dataframe

SCORING_START = Period().scoring_start
LATEST_VERDICTS_SQL = """
    SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, review_id) AS label
    FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY ALL
"""


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def later_transactions(data_dir: str) -> pd.DataFrame:
    silver_pdf = run_spec(data_dir, "silver_transactions").to_pandas()
    return silver_pdf[silver_pdf.initiated_at >= str(SCORING_START)]


def test_fraud_model_meets_holdout_auc_threshold(spark, large_tables):
    scored_pdf = queries.fraud_score_model(spark, large_tables).toArrow().to_pandas()
    labelled_pdf = scored_pdf.merge(
        run_sql(large_tables, LATEST_VERDICTS_SQL).to_pandas()
    )
    assert compute_roc_auc(labelled_pdf.fraud_score, labelled_pdf.label) >= 0.70


def test_failure_model_meets_holdout_auc_threshold(spark, sample_tables):
    scored_pdf = queries.failure_risk_model(spark, sample_tables).toArrow().to_pandas()
    labelled_pdf = scored_pdf.merge(later_transactions(sample_tables))
    labelled_pdf = labelled_pdf[
        labelled_pdf.transaction_status.isin(["FAILED", "SUCCESS"])
    ]
    assert (
        compute_roc_auc(
            labelled_pdf.failure_score, labelled_pdf.transaction_status == "FAILED"
        )
        >= 0.65
    )


@pytest.mark.parametrize(
    "query", [queries.fraud_score_model, queries.failure_risk_model]
)
def test_every_holdout_transaction_gets_a_probability(spark, awkward_tables, query):
    ids, scores = query(spark, awkward_tables).toArrow().to_pydict().values()
    assert sorted(ids) == sorted(later_transactions(awkward_tables).transaction_id)
    assert all(0 <= score <= 1 for score in scores)


def test_holdout_labels_do_not_leak_into_scores(spark):
    def compute_scores(holdout_status: str) -> dict:
        outcomes = {"USSD": "FAILED", "APP": "SUCCESS"}
        rows = [
            transaction(channel=channel, transaction_status=outcomes[channel])
            for channel in outcomes
        ] * 5
        holdout_fields = {
            "initiated_at": str(SCORING_START),
            "transaction_status": holdout_status,
        }
        rows += [
            transaction(channel, channel=channel, **holdout_fields)
            for channel in (*outcomes, "unseen")
        ]
        labelled_df = risk.with_failure_label(make_silver_df(spark, TRANSACTIONS, rows))
        return values_by_key(
            risk.score_later_transactions(labelled_df, SCORING_START),
            "transaction_id",
            "score",
        )

    scores = compute_scores("FAILED")
    assert scores["USSD"] > scores["unseen"] > scores["APP"]
    assert scores == pytest.approx(compute_scores("SUCCESS"))


def test_single_class_training_data_gives_constant_scores(spark):
    holdout_rows = [
        transaction(channel, channel=channel, initiated_at="2026-03-05")
        for channel in ("USSD", "APP")
    ]
    labelled_df = risk.with_failure_label(
        make_silver_df(spark, TRANSACTIONS, [transaction(), *holdout_rows])
    )
    first_score, second_score = values(
        risk.score_later_transactions(labelled_df, SCORING_START), "score"
    )
    assert first_score == second_score


def test_auc_counts_ties_as_half(spark):
    scored_rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    metrics_df = risk.quality(
        create_small_dataframe(spark, scored_rows, "score double, label boolean")
    )
    assert values(metrics_df, "positives", "negatives", "auc") == [(2, 2, 3.5 / 4)]


def test_segments_are_compact_and_assign_most_wallets_to_nearest_centroid(
    spark, sample_tables
):
    wallets_pdf = queries.wallet_segments(spark, sample_tables).toArrow().to_pandas()
    share_columns = list(segments.SHARE_COLUMNS.values())
    points = wallets_pdf[share_columns].to_numpy()
    centroids = wallets_pdf.groupby("segment")[share_columns].mean()
    assert list(centroids.index) == [0, 1, 2, 3] and wallets_pdf.msisdn.is_unique
    assert np.allclose(points.sum(axis=1), 1)
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), wallets_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_imbalanced_transaction_mixes_populate_all_four_segments(spark):
    txn_types = ["DEPOSIT", "PAYMENT", "AIRTIME", *["TRANSFER"] * 200]
    rows = [
        transfer("T", sender, 0, transaction_type=txn_type)
        for sender, txn_type in enumerate(txn_types)
    ]
    sizes_df = (
        segments.segment_wallets(make_silver_df(spark, TRANSACTIONS, rows))
        .groupBy("segment")
        .count()
    )
    assert values(sizes_df, "count") == [1, 1, 1, 200]


def test_kmeans_raises_on_empty_cluster(spark):
    identical_points_df = spark.range(3).select(
        array_to_vector(array(lit(1.0))), lit(1)
    )
    with pytest.raises(RuntimeError, match="fewer segments"):
        segments._fit_best_kmeans(identical_points_df.toDF("features", "count"), 2)


def test_forecast_outperforms_daily_mean_baseline(spark, sample_tables):
    daily_pdf = (
        queries.operator_volume_forecast(spark, sample_tables).toArrow().to_pandas()
    )
    silver_pdf = run_spec(sample_tables, "silver_transactions").to_pandas()
    counts = silver_pdf.groupby(
        ["operator_code", silver_pdf.initiated_at.dt.date]
    ).size()
    assert len(daily_pdf) == 14 * run_spec(sample_tables, "silver_operators").num_rows
    assert list(daily_pdf.actual) == [
        counts.get(key, 0)
        for key in zip(daily_pdf.operator_code, daily_pdf.forecast_date)
    ]
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() <= 0.8 * (
        daily_pdf.baseline - daily_pdf.actual
    ).abs().sum()


def test_forecast_uses_weekly_seasonality_and_ignores_holdout_days(spark):
    start = date(2026, 1, 5)
    day_offsets = [0, 7] * 3 + [14, 15] * 50
    rows = [
        transaction(initiated_at=str(start + timedelta(offset)))
        for offset in day_offsets
    ]
    forecast_df = forecast.forecast_volume(
        make_silver_df(spark, TRANSACTIONS, rows),
        make_silver_df(spark, OPERATORS, [operator()]),
        *(start + timedelta(offset) for offset in (0, 14, 15)),
    )
    assert values(forecast_df, "forecast_date", "actual", "forecast") == [
        (start + timedelta(14), 50, 3.0),
        (start + timedelta(15), 50, 0.0),
    ]


def test_anomaly_scores_use_per_wallet_baselines(spark):
    rng = random.Random(5)

    def make_typical_transfer(transaction_id: str, wallet: int) -> dict:
        seconds = 86_400 * rng.randrange(60) + 12 * 3600 * wallet
        amount = str(round(100**wallet * rng.uniform(0.8, 1.2)))
        return transfer(
            transaction_id,
            wallet,
            wallet + 10,
            seconds,
            amount=amount,
            device_imei_hash=f"d{wallet}",
        )

    features = {
        "amount": "amount",
        "hour": "initiated_at",
        "handset": "device_imei_hash",
        "counterparty": "receiver_msisdn",
    }
    rows = [
        make_typical_transfer(f"T{wallet}-{n}", wallet)
        for wallet in (1, 2)
        for n in range(60)
    ]
    rows += [
        {
            **make_typical_transfer(feature, 1),
            column: make_typical_transfer(feature, 2)[column],
        }
        for feature, column in features.items()
    ]
    rows.append(transfer("newcomer", 3, 1))
    rows.append(
        transaction("blank", amount=None, initiated_at=None, receiver_msisdn=None)
    )
    ranked_df = behaviour.compute_behaviour_scores(
        make_silver_df(spark, TRANSACTIONS, rows)
    )
    assert values(ranked_df, "anomaly_rank") == list(range(1, len(rows) + 1))
    for feature in features:
        anomalies_df = ranked_df.where(
            (col("anomaly_rank") <= len(features)) & (col(f"{feature}_surprise") > 3)
        )
        assert values(anomalies_df, "transaction_id") == [feature]


def test_auc_does_not_treat_close_scores_as_ties(spark):
    scored_df = create_small_dataframe(
        spark, [(0.5, False), (0.5000001, True)], "score double, label boolean"
    )
    assert risk.quality(scored_df).first().auc == 1.0


def test_model_metrics_are_queryable_as_table(spark, sample_tables):
    queries.failure_risk_model(spark, sample_tables)
    assert spark.table("failure_score_quality").first().auc > 0.65
