"""Every job by name, for schedulers and the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from linkflow.plans import application, archive, events, forecast, menu, messages, sketches, streams, traffic, trajectories, trips

JOBS: dict[str, Callable[..., DataFrame]] = {
    "link_stats": archive.archive_link_stats,
    "stats_in_range": archive.stats_in_range,
    "positions_in_range": archive.positions_in_range,
    "route_lengths": archive.archive_route_lengths,
    "least_traffic": archive.least_traffic,
    "highest_speed": archive.highest_speed,
    "longest_routes": archive.longest_routes,
    "least_traffic_top_k": archive.least_traffic_top_k,
    "highest_speed_top_k": archive.highest_speed_top_k,
    "approx_route_lengths": archive.approx_route_lengths,
    "approx_longest_routes": archive.approx_longest_routes,
    "read_archive": archive.read_archive,
    "compact_archive": archive.compact_archive,
    "link_totals": traffic.link_totals,
    "least_used_links": traffic.least_used_links,
    "congested_links": traffic.congested_links,
    "vehicle_summaries": traffic.vehicle_summaries,
    "duplicate_documents": traffic.duplicate_documents,
    "link_speed_profile": traffic.link_speed_profile,
    "jam_episodes": traffic.jam_episodes,
    "daily_link_vehicles": sketches.daily_link_vehicles,
    "speed_forecast": forecast.speed_forecast,
    "moving_positions": trajectories.moving_positions,
    "trajectory_duration": trajectories.trajectory_duration,
    "time_slots": trajectories.time_slots,
    "horizon_positions": trajectories.horizon_positions,
    "feed_rejects": trajectories.feed_rejects,
    "trajectory_link_stats": trajectories.trajectory_link_stats,
    "link_stats_by_slot_width": trajectories.link_stats_by_slot_width,
    "trajectory_highest_speed": trajectories.trajectory_highest_speed,
    "trajectory_least_traffic": trajectories.trajectory_least_traffic,
    "trajectory_longest_routes": trajectories.trajectory_longest_routes,
    "encode_messages": trajectories.encode_messages,
    "message_roundtrip": trajectories.message_roundtrip,
    "trip_times": trips.trip_times,
    "od_travel_times": trips.od_travel_times,
    "turning_movements": trips.turning_movements,
    "events_trajectories": events.events_trajectories,
    "events_link_stats": events.events_link_stats,
    "events_highest_speed": events.events_highest_speed,
    "events_least_traffic": events.events_least_traffic,
    "events_longest_routes": events.events_longest_routes,
    "events_horizon_positions": events.events_horizon_positions,
    "decode_messages": messages.decode_messages,
    "malformed_messages": messages.malformed_messages,
    "inspect_messages": messages.inspect_messages,
    "message_fields": messages.message_fields,
    "topic_roundtrip": messages.topic_roundtrip,
    "parse_time_bounds": menu.parse_time_bounds,
    "rejected_requests": menu.rejected_requests,
    "answer_menu_requests": menu.answer_menu_requests,
    "ingest_positions": streams.ingest_positions,
    "ingest_by_pattern": streams.ingest_by_pattern,
    "finalized_link_stats": streams.finalized_link_stats,
    "finish_link_stats": streams.finish_link_stats,
    "repair_link_stats": streams.repair_link_stats,
    "slow_link_alerts": streams.slow_link_alerts,
    "feed_to_answers": application.feed_to_answers,
    "running_link_stats": streams.running_link_stats,
    "stream_archive_and_stats": streams.stream_archive_and_stats,
    "late_rows": streams.late_rows,
    "backfill": streams.backfill,
    "backfill_running_stats": streams.backfill_running_stats,
    "stats_store_roundtrip": streams.stats_store_roundtrip,
}
