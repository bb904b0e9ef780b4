"""Detect impossible travel: a wallet used at two agent locations too far apart for the elapsed time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from walletlake.functions.places import distance_km, has_valid_coordinates
from walletlake.functions.times import seconds_between
from walletlake.operators.joins import balanced_join
from walletlake.operators.ordered import with_previous
from walletlake.plans.vocabulary import has_type
from walletlake.runtime import materialize

# The maximum is roughly airliner speed. Distances below the minimum may just be agent coordinate errors.
MAX_SPEED_KMH = 900
MIN_DISTANCE_KM = 50

_ORDER = ["initiated_at", "transaction_id"]


def find_impossible_trips(
    transactions: DataFrame,
    agents: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    min_distance_km: float = MIN_DISTANCE_KM,
) -> DataFrame:
    """Find deposits and withdrawals too far from the sender's previous one for the elapsed time.

    All statuses are included, since unsuccessful attempts are also made in person. Agents without valid
    coordinates are excluded.
    """
    location = col("place")
    previous = col("previous")
    outlets = agents.select("agent_id", struct("latitude", "longitude").alias("place"))
    visits = transactions.filter(has_type("DEPOSIT", "WITHDRAWAL"))
    visits = visits.select("sender_msisdn", "agent_id", *_ORDER).dropna()
    visits = materialize(
        balanced_join(
            visits,
            outlets.filter(has_valid_coordinates(location)),
            ["agent_id"],
            "inner",
        )
    )
    distance = col("distance_km")
    elapsed_seconds = col("seconds_apart")
    return (
        with_previous(visits, ["sender_msisdn"], _ORDER, [*_ORDER, "agent_id", "place"])
        .select(
            "transaction_id",
            "sender_msisdn",
            "initiated_at",
            "agent_id",
            previous["transaction_id"].alias("previous_transaction_id"),
            previous["agent_id"].alias("previous_agent_id"),
            F.round(distance_km(previous["place"], location), 1).alias("distance_km"),
            seconds_between(previous["initiated_at"], "initiated_at").alias(
                "seconds_apart"
            ),
        )
        .filter(
            (distance >= min_distance_km)
            & (3600 * distance > max_speed_kmh * elapsed_seconds)
        )
    )
