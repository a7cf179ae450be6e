"""Name -> job function, for the tests that compare jobs with their reference SQL."""

from fleetcube.plans import cube_reports, feed, logs, requests, serving
from fleetcube.streaming import jobs as streams

JOBS = {
    "build_cube": logs.build_cube,
    "rebuild_cube_after_stop": logs.rebuild_cube,
    "ingest_new_log_files": logs.ingest_new_log_files,
    "parse_log_lines": logs.parse_log_lines,
    "reject_log_lines": logs.reject_log_lines,
    "log_quality_report": logs.log_quality_report,
    "duplicate_log_files": logs.duplicate_log_files,
    "project_observations": feed.project_observations,
    "cube_from_pings": feed.cube_from_pings,
    "ping_speed_map": feed.ping_speed_map,
    "coarse_grid_map": feed.coarse_grid_map,
    "dedupe_pings": feed.dedupe_pings,
    "late_ping_report": feed.late_ping_report,
    "vehicle_report_share_top_k": feed.vehicle_report_share_top_k,
    "speed_histogram": feed.speed_histogram,
    "vehicle_daily_summary": feed.vehicle_daily_summary,
    "monthly_city_speed": feed.monthly_city_speed,
    "yearly_cell_trend": feed.yearly_cell_trend,
    "idle_share_by_cell": feed.idle_share_by_cell,
    "route_speed_by_hour": feed.route_speed_by_hour,
    "vehicle_trips": feed.vehicle_trips,
    "gps_jump_detection": feed.gps_jump_detection,
    "stuck_vehicle_detection": feed.stuck_vehicle_detection,
    "median_speed_by_cell": feed.median_speed_by_cell,
    "min_speed_sensitivity": feed.min_speed_sensitivity,
    "speed_map": serving.speed_map_for,
    "display_map": serving.display_map,
    "speed_map_contiguous_buckets": serving.speed_map_contiguous_buckets,
    "validate_map_requests": serving.validate_map_requests,
    "speed_maps_for_requests": serving.speed_maps_for_requests,
    "export_map_json": serving.export_map_json,
    "merge_cube_batches": cube_reports.merge_cube_batches,
    "cube_quality_report": cube_reports.cube_quality_report,
    "precompute_slot_maps": cube_reports.precompute_slot_maps,
    "weekday_weekend_diff": cube_reports.weekday_weekend_diff,
    "hourly_profile_by_cell": cube_reports.hourly_profile_by_cell,
    "citywide_slot_profile": cube_reports.citywide_slot_profile,
    "rush_hour_slowdown": cube_reports.rush_hour_slowdown,
    "slowest_cells_top_k": cube_reports.slowest_cells_top_k,
    "bucket_counts_by_day": cube_reports.bucket_counts_by_day,
    "cell_coverage": cube_reports.cell_coverage,
    "direction_split": cube_reports.direction_split,
    "cell_monthly_speed": cube_reports.cell_monthly_speed,
    "request_load_by_hour": requests.request_load_by_hour,
    "popular_requests_top_k": requests.popular_requests_top_k,
    "stream_cube_from_pings": streams.stream_cube_from_pings,
    "stream_hourly_cell_speed": streams.stream_hourly_cell_speed,
    "stream_late_pings": streams.stream_late_pings,
    "stream_vehicle_last_position": streams.stream_vehicle_last_position,
    "stream_dedupe_pings": streams.stream_dedupe_pings,
    "stream_feed_health": streams.stream_feed_health,
    "stream_requests_answered": streams.stream_requests_answered,
}
