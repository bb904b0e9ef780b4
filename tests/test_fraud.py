"""Boundary tests for the fraud rules, using inputs small enough to verify by hand."""

from datetime import datetime

import pytest

from tests.builders import agent, at, make_silver_df, operator, make_msisdn, transfer
from tests.compare import values_by_key, values
from walletlake.datasets import AGENTS, OPERATORS, TRANSACTIONS
from walletlake.plans.fraud import circles, flows, limits, mirrors, travel, velocity

SECONDS_PER_HOUR = 3600


@pytest.fixture
def given(spark):
    return lambda *rows: make_silver_df(spark, TRANSACTIONS, rows)


def test_mirror_pairs_require_equal_opposite_transfers_within_one_minute(given):
    transactions_df = given(
        *[transfer("b out", 1, 2)] * 2,
        transfer("a back", 2, 1, 60, amount="100.00"),
        transfer("too late", 2, 1, 60.000001),
        transfer("too small", 2, 1, 1, amount="99"),
        transfer("no transfer", 2, 1, 1, transaction_type="AIRTIME"),
        transfer("self 1", 3, 3),
        transfer("self 2", 3, 3, -1.5),
    )
    pairs_df = mirrors.mirror_pairs(transactions_df)
    assert values(pairs_df, *pairs_df.columns) == [
        ("a back", "b out", make_msisdn(2), make_msisdn(1), 100.0, 60.0, 2),
        ("self 1", "self 2", make_msisdn(3), make_msisdn(3), 100.0, 1.5, 1),
    ]
    assert values(mirrors.count_mirror_pairs(transactions_df), "pairs") == [3]


def test_peak_velocity_window_bounds_are_inclusive(given):
    transactions_df = given(
        *[transfer("fast", 1, 9, 25 * n) for n in range(25)],
        *[transfer("slower", 2, 9, 25.000001 * n) for n in range(25)],
        transfer("alone", 3, 9),
    )
    assert values(
        velocity.compute_peak_velocity(transactions_df),
        "sender_msisdn",
        "max_in_window",
        "is_suspicious",
    ) == [
        (make_msisdn(1), 25, True),
        (make_msisdn(2), 24, False),
        (make_msisdn(3), 0, False),
    ]


def test_bursts_merge_only_if_they_share_a_transaction(given):
    seconds = [*[0] * 24, 600, *[1200] * 24, *[1801] * 25]
    episodes_df = velocity.summarize_episodes(
        given(*[transfer(f"T{n}", 1, n % 2, s) for n, s in enumerate(seconds)])
    )
    assert values(
        episodes_df, "started_at", "transactions", "peak_in_window", "receivers"
    ) == [
        (datetime.fromisoformat(at(0)), 49, 25, 2),
        (datetime.fromisoformat(at(1801)), 25, 25, 2),
    ]


def test_transfer_cycles_are_chronological_and_close_within_one_hour(given):
    transactions_df = given(
        transfer("first", 1, 2),
        transfer("same instant", 2, 3),
        transfer("second", 2, 3, 1),
        transfer("third", 3, 1, SECONDS_PER_HOUR),
        transfer("too late", 3, 1, SECONDS_PER_HOUR + 0.000001),
    )
    cycles_df = circles.find_transfer_cycles(transactions_df)
    assert values(cycles_df, "first_id", "second_id", "third_id") == [
        ("first", "second", "third")
    ]


def test_total_equal_to_daily_limit_is_not_a_breach(spark, given):
    amounts = {1: ["0.1"] * 3 + ["999.7"], 2: ["500", "500.005"]}
    transactions_df = given(
        *[
            transfer("T", sender, 9, amount=amount)
            for sender in amounts
            for amount in amounts[sender]
        ]
    )
    breaches_df = limits.find_daily_limit_breaches(
        transactions_df, make_silver_df(spark, OPERATORS, [operator()])
    )
    assert values_by_key(breaches_df, "sender_msisdn", "total_amount") == {
        make_msisdn(2): 1000.01
    }


def test_impossible_trips_exceed_both_distance_and_speed_thresholds(spark, given):
    longitudes = {
        "west": "179.5",
        "east": "-179.5",
        "next door": "-179.6",
        "off the map": "200",
    }
    agents = [
        agent(name, latitude="0", longitude=degrees)
        for name, degrees in longitudes.items()
    ]
    visits = [
        ("west", 0),
        ("off the map", 1),
        ("east", 444),
        ("next door", 444),
        ("west", SECONDS_PER_HOUR),
    ]
    rows = [
        transfer(name, 1, 2, seconds, agent_id=name, transaction_type="DEPOSIT")
        for name, seconds in visits
    ]
    trips_df = travel.find_impossible_trips(
        given(*rows), make_silver_df(spark, AGENTS, agents)
    )
    assert values(trips_df, "previous_agent_id", "agent_id", "distance_km") == [
        ("west", "east", 111.2)
    ]


def test_double_submissions_count_all_but_first_attempt_in_retry_chain(given):
    retries = [transfer("T", 1, 2, seconds) for seconds in (0, 0, 120, 240, 360.5)]
    non_duplicates = [
        transfer("T", 1, 3),
        transfer("T", 1, 2, 361, transaction_status="FAILED"),
    ]
    duplicates_df = flows.find_double_submissions(given(*retries, *non_duplicates))
    assert values(duplicates_df, "counterparty", "repeats") == [(make_msisdn(2), 3)]


def test_pass_through_requires_outflow_after_inflow(given):
    transactions_df = given(
        *[transfer("in", 0, wallet, SECONDS_PER_HOUR) for wallet in (1, 2, 3)],
        transfer(
            "cashed",
            1,
            9,
            2 * SECONDS_PER_HOUR,
            amount="90",
            transaction_type="WITHDRAWAL",
        ),
        transfer("too little", 2, 9, 2 * SECONDS_PER_HOUR, amount="89.99"),
        transfer("too early", 3, 9),
    )
    assert values(
        flows.find_pass_through_days(transactions_df), "msisdn", "received", "moved_on"
    ) == [(make_msisdn(1), 100, 90)]


def test_legs_without_closing_leg_in_window_are_pruned_before_pairing(
    given, monkeypatch
):
    row_counts = []
    original_join = circles.balanced_join

    def join_and_record_count(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(circles, "balanced_join", join_and_record_count)
    legs = [
        transfer(f"{leg}-{n}", leg, leg + 1, 300 * leg + n)
        for leg in (1, 2)
        for n in range(200)
    ]
    assert circles.find_transfer_cycles(
        given(*legs, transfer("too early", 3, 1, 550))
    ).isEmpty()
    assert max(row_counts) <= 2 * (len(legs) + 1)
