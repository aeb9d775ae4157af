"""Every query with a SQL statement of its answer agrees with DuckDB on the same tables."""

import pytest

from linkflow.plans import archive, events, traffic, trajectories, trips
from tests.conftest import tables
from tests.oracle import assert_same_rows, duck

PAIRS = {
    "archive_link_stats": (archive.archive_link_stats, archive.LINK_STATS_SQL),
    "stats_in_range": (archive.stats_in_range, archive.STATS_IN_RANGE_SQL),
    "positions_in_range": (archive.positions_in_range, archive.POSITIONS_IN_RANGE_SQL),
    "route_lengths": (archive.archive_route_lengths, archive.ROUTE_LENGTHS_SQL),
    "least_traffic": (archive.least_traffic, archive.LEAST_TRAFFIC_SQL),
    "highest_speed": (archive.highest_speed, archive.HIGHEST_SPEED_SQL),
    "longest_routes": (archive.longest_routes, archive.LONGEST_ROUTES_SQL),
    "highest_speed_top_k": (archive.highest_speed_top_k, archive.HIGHEST_SPEED_TOP_K_SQL),
    "least_traffic_top_k": (archive.least_traffic_top_k, archive.LEAST_TRAFFIC_TOP_K_SQL),
    "read_archive": (archive.read_archive, archive.READ_ARCHIVE_SQL),
    "moving_positions": (trajectories.moving_positions, trajectories.MOVING_POSITIONS_SQL),
    "trajectory_duration": (trajectories.trajectory_duration, trajectories.TRAJECTORY_DURATION_SQL),
    "time_slots": (trajectories.time_slots, trajectories.TIME_SLOTS_SQL),
    "horizon_positions": (trajectories.horizon_positions, trajectories.HORIZON_POSITIONS_SQL),
    "feed_rejects": (trajectories.feed_rejects, trajectories.FEED_REJECTS_SQL),
    "trajectory_link_stats": (trajectories.trajectory_link_stats, trajectories.TRAJECTORY_LINK_STATS_SQL),
    "trajectory_highest_speed": (trajectories.trajectory_highest_speed, trajectories.TRAJECTORY_HIGHEST_SPEED_SQL),
    "trajectory_least_traffic": (trajectories.trajectory_least_traffic, trajectories.TRAJECTORY_LEAST_TRAFFIC_SQL),
    "trajectory_longest_routes": (trajectories.trajectory_longest_routes, trajectories.TRAJECTORY_LONGEST_ROUTES_SQL),
    "link_stats_by_slot_width": (trajectories.link_stats_by_slot_width, trajectories.LINK_STATS_BY_SLOT_WIDTH_SQL),
    "events_trajectories": (events.events_trajectories, events.EVENTS_TRAJECTORIES_SQL),
    "events_link_stats": (events.events_link_stats, events.EVENTS_LINK_STATS_SQL),
    "events_highest_speed": (events.events_highest_speed, events.EVENTS_HIGHEST_SPEED_SQL),
    "events_least_traffic": (events.events_least_traffic, events.EVENTS_LEAST_TRAFFIC_SQL),
    "events_longest_routes": (events.events_longest_routes, events.EVENTS_LONGEST_ROUTES_SQL),
    "events_horizon_positions": (events.events_horizon_positions, events.EVENTS_HORIZON_POSITIONS_SQL),
    "link_totals": (traffic.link_totals, traffic.LINK_TOTALS_SQL),
    "least_used_links": (traffic.least_used_links, traffic.LEAST_USED_LINKS_SQL),
    "congested_links": (traffic.congested_links, traffic.CONGESTED_LINKS_SQL),
    "vehicle_summaries": (traffic.vehicle_summaries, traffic.VEHICLE_SUMMARIES_SQL),
    "duplicate_documents": (traffic.duplicate_documents, traffic.DUPLICATE_DOCUMENTS_SQL),
    "link_speed_profile": (traffic.link_speed_profile, traffic.LINK_SPEED_PROFILE_SQL),
    "trip_times": (trips.trip_times, trips.TRIP_TIMES_SQL),
    "od_travel_times": (trips.od_travel_times, trips.OD_TRAVEL_TIMES_SQL),
    "turning_movements": (trips.turning_movements, trips.TURNING_MOVEMENTS_SQL),
    "jam_episodes": (traffic.jam_episodes, traffic.JAM_EPISODES_SQL),
    "compact_archive": (archive.compact_archive, archive.COMPACT_ARCHIVE_SQL),
}

ORDERED = {
    "least_traffic", "highest_speed", "longest_routes", "highest_speed_top_k",
    "least_traffic_top_k", "trajectory_highest_speed", "trajectory_least_traffic",
    "trajectory_longest_routes", "events_highest_speed", "events_least_traffic",
    "events_longest_routes", "least_used_links", "congested_links",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, name, scale):
    job, sql = PAIRS[name]
    folder = tables(scale)
    got = job(spark, folder)
    if name in ORDERED:
        got = got.coalesce(1)
    assert_same_rows(got, duck(sql, folder), ordered=name in ORDERED)


EVENTS_FIGURES = {
    "sf0.001": (981, 107, ("2024-01-09 13:00:00", "click_3", 327.53), ("2024-01-08 01:00:00", "click_3"), ("5", 19)),
    "sf0.01": (8468, 1036, ("2024-01-08 10:00:00", "purchase_4", 370.71), ("2024-01-08 01:00:00", "click_2"), ("128", 21)),
    "sf0.1": (27875, 9958, ("2024-01-14 12:00:00", "signup_7", 383.0), ("2024-01-08 01:00:00", "signup_2"), ("557", 23)),
}


@pytest.mark.parametrize("scale", sorted(EVENTS_FIGURES))
def test_events_figures(spark, scale):
    """Known answers of the events week at each scale."""
    stats, horizon, fastest, fewest, longest = EVENTS_FIGURES[scale]
    folder = tables(scale)
    assert events.events_link_stats(spark, folder).count() == stats
    assert events.events_horizon_positions(spark, folder).count() == horizon
    best = events.events_highest_speed(spark, folder).collect()
    assert [(str(r.time), r.link, round(r.vspeed, 2)) for r in best] == [fastest]
    low = events.events_least_traffic(spark, folder).collect()
    assert [(str(r.time), r.link, r.vcount) for r in low] == [(*fewest, 1)]
    assert events.events_longest_routes(spark, folder).first()[:] == longest
