"""Named jobs and a command-line runner.

    python -m martkit list
    python -m martkit run top_artists /data/inputs --show 10
    spark-submit --py-files martkit.zip martkit/__main__.py run listening_star_job /data/inputs --write /out/fact

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``--write`` stores that
DataFrame as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import (
    arrivals,
    arrivals_jobs,
    bike_loads,
    bike_summaries,
    bikes,
    checks,
    churn,
    listening,
    listening_jobs,
    profiles,
    recommendations,
    sessions,
    sql_transform,
    user_levels,
    user_loads,
)
from martkit.session import build_session
from martkit.sources import json_stage, raw_log

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "approx_daily_listeners": listening.approx_daily_listeners,
    "approx_trip_duration_quantiles": bikes.approx_trip_duration_quantiles,
    "arrival_date_parts": arrivals.arrival_date_parts,
    "arrival_orphan_keys": arrivals.arrival_orphan_keys,
    "arrivals_by_port_month": arrivals.arrivals_by_port_month,
    "arrivals_star_job": arrivals_jobs.arrivals_star_job,
    "arrivals_without_departure": arrivals.arrivals_without_departure,
    "artist_recommendations": recommendations.artist_recommendations,
    "artist_count": listening.artist_count,
    "bike_summary_tables_job": bike_summaries.bike_summary_tables_job,
    "busiest_bike": bikes.busiest_bike,
    "check_has_rows": checks.check_has_rows,
    "check_not_null": checks.check_not_null,
    "check_references": checks.check_references,
    "check_sql_equals": checks.check_sql_equals,
    "check_types": checks.check_types,
    "check_unique_key": checks.check_unique_key,
    "check_unique_rows": checks.check_unique_rows,
    "city_station_counts": bikes.city_station_counts,
    "city_with_most_stations": bikes.city_with_most_stations,
    "clean_airlines": arrivals.clean_airlines,
    "clean_airport_codes": arrivals.clean_airport_codes,
    "clean_airports": arrivals.clean_airports,
    "clean_arrivals": arrivals.clean_arrivals,
    "clean_cities": arrivals.clean_cities,
    "clean_countries": arrivals.clean_countries,
    "clean_demographics": arrivals.clean_demographics,
    "clean_entry_modes": arrivals.clean_entry_modes,
    "clean_states": arrivals.clean_states,
    "clean_visa_types": arrivals.clean_visa_types,
    "daily_activity": listening.daily_activity,
    "decode_arrival_codes": arrivals.decode_arrival_codes,
    "dim_artists": listening.dim_artists,
    "dim_songs": listening.dim_songs,
    "dim_time": listening.dim_time,
    "dim_time_per_play": listening.dim_time_per_play,
    "dim_users_first": listening.dim_users_first,
    "dim_users_latest": listening.dim_users_latest,
    "dim_users_versions": listening.dim_users_versions,
    "fact_arrivals": arrivals.fact_arrivals,
    "fact_plays_by_name": listening.fact_plays_by_name,
    "fact_plays_exact": listening.fact_plays_exact,
    "fact_plays_hashed": listening.fact_plays_hashed,
    "fact_plays_normalized": listening.fact_plays_normalized,
    "gap_free_play_ids": listening.gap_free_play_ids,
    "last_activity_per_user": listening.last_activity_per_user,
    "late_event_report": listening.late_event_report,
    "latest_per_key": profiles.latest_per_key,
    "level_changes": listening.level_changes,
    "lifetime_rides": bikes.lifetime_rides,
    "listening_checks_job": listening_jobs.listening_checks_job,
    "listening_star_job": listening_jobs.listening_star_job,
    "load_insert_new_users": user_loads.load_insert_new_users,
    "load_last_wins_users": user_loads.load_last_wins_users,
    "load_upsert_users": user_loads.load_upsert_users,
    "log_load_errors": raw_log.log_load_errors,
    "older_riders": bikes.older_riders,
    "oldest_rider": bikes.oldest_rider,
    "overstays_by_country": arrivals.overstays_by_country,
    "play_extract": sessions.play_extract,
    "plays_per_artist": listening.plays_per_artist,
    "popular_entry_modes": arrivals.popular_entry_modes,
    "popular_visa_types": arrivals.popular_visa_types,
    "raw_log_load": raw_log.raw_log_load,
    "session_lookup_job": sessions.session_lookup_job,
    "session_playlist": sessions.session_playlist,
    "session_summary": listening.session_summary,
    "sessions_per_user": listening.sessions_per_user,
    "song_artist_catalog": listening.song_artist_catalog,
    "song_at_session_item": sessions.song_at_session_item,
    "song_listeners": sessions.song_listeners,
    "sql_transform": sql_transform.sql_transform,
    "stage_json_auto": json_stage.stage_events_auto,
    "stage_json_paths": json_stage.stage_events_by_paths,
    "state_demographics": arrivals.state_demographics,
    "station_hourly_balance": bikes.station_hourly_balance,
    "station_trip_pairs": bikes.station_trip_pairs,
    "weekly_listener_retention": listening.weekly_listener_retention,
    "missing_catalog_songs": listening.missing_catalog_songs,
    "station_traffic": bikes.station_traffic,
    "top_airline_per_country": arrivals.top_airline_per_country,
    "top_artists": listening.top_artists,
    "trip_duration_facts": bikes.trip_duration_facts,
    "trips_monthly_backfill": bike_loads.trips_monthly_backfill,
    "user_churn_model": churn.user_churn_model,
    "user_count": listening.user_count,
    "user_level_history": user_levels.user_level_history,
    "validate_arrivals_model": arrivals_jobs.validate_arrivals_model,
    "younger_riders": bikes.younger_riders,
    "youngest_rider": bikes.youngest_rider,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martkit", description="Run a martkit job over a folder of input tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--write", help="store the result as Parquet at this path")
    run.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    run.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = JOBS[args.job](spark, args.data_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0
