"""The core jobs agree with independent DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from tarmac.plans import cleaning, features
from tests.compare import assert_same_rows

CASES = [
    ("typed_legs", cleaning.typed_legs, cleaning.TYPED_LEGS_SQL),
    ("clean_flights", cleaning.clean_flights, cleaning.CLEAN_FLIGHTS_SQL),
    ("ingest_profile", cleaning.ingest_profile, cleaning.INGEST_PROFILE_SQL),
    ("cancelled_legs", cleaning.cancelled_legs, cleaning.CANCELLED_LEGS_SQL),
    ("diverted_legs", cleaning.diverted_legs, cleaning.DIVERTED_LEGS_SQL),
    ("flight_features", features.flight_features, features.FLIGHT_FEATURES_SQL),
    ("flights_per_day_origin", features.flights_per_day_origin, features.FLIGHTS_PER_DAY_ORIGIN_SQL),
    ("flights_per_day_dest", features.flights_per_day_dest, features.FLIGHTS_PER_DAY_DEST_SQL),
    ("flights_per_hour_origin", features.flights_per_hour_origin, features.FLIGHTS_PER_HOUR_ORIGIN_SQL),
    ("flights_per_hour_dest", features.flights_per_hour_dest, features.FLIGHTS_PER_HOUR_DEST_SQL),
    ("departure_queue_position", features.departure_queue_position, features.DEPARTURE_QUEUE_POSITION_SQL),
    ("arrival_queue_position", features.arrival_queue_position, features.ARRIVAL_QUEUE_POSITION_SQL),
    (
        "running_departure_delay_origin",
        features.running_departure_delay_origin,
        features.RUNNING_DEPARTURE_DELAY_ORIGIN_SQL,
    ),
    ("running_arrival_delay_dest", features.running_arrival_delay_dest, features.RUNNING_ARRIVAL_DELAY_DEST_SQL),
    ("previous_leg_arrival_late", features.previous_leg_arrival_late, features.PREVIOUS_LEG_ARRIVAL_LATE_SQL),
    (
        "previous_leg_departure_late_intended",
        features.previous_leg_departure_late_intended,
        features.PREVIOUS_LEG_DEPARTURE_LATE_INTENDED_SQL,
    ),
    (
        "previous_leg_departure_late_as_written",
        features.previous_leg_departure_late_as_written,
        features.PREVIOUS_LEG_DEPARTURE_LATE_AS_WRITTEN_SQL,
    ),
    (
        "flight_number_running_delays",
        features.flight_number_running_delays,
        features.FLIGHT_NUMBER_RUNNING_DELAYS_SQL,
    ),
    ("carrier_flight_sequences", features.carrier_flight_sequences, features.CARRIER_FLIGHT_SEQUENCES_SQL),
    ("prior_only_running_delays", features.prior_only_running_delays, features.PRIOR_ONLY_RUNNING_DELAYS_SQL),
    ("departures_sorted", features.departures_sorted, features.DEPARTURES_SORTED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, job, sql):
    for folder in (sf001, odd_dir):
        n = assert_same_rows(job(spark, folder), sql, folder)
        assert n > 0
