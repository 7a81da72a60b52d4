"""Every job by name, for the command line and for checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nimbus.plans import fetching, history, layers, pipeline, recovery, streams, transform, upkeep, versions

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # transform step over landed observations
    "first_condition": transform.first_condition,
    "normalize_observations": transform.normalize_observations,
    "epoch_to_timestamp": transform.epoch_to_timestamp,
    "conform_raw": transform.conform_raw,
    "enforce_raw_constraints": transform.enforce_raw_constraints,
    "stamp_audit_columns": transform.stamp_audit_columns_query,
    "profile_columns": transform.profile_columns,
    "parquet_handoff": transform.parquet_handoff,
    "newer_than_mark": transform.newer_than_mark,
    "jdbc_roundtrip": transform.jdbc_roundtrip,
    # models and checks over the stored raw history
    "staging_observations": layers.staging_observations,
    "intermediate_observations": layers.intermediate_observations,
    "mart_readings": layers.mart_readings,
    "mart_daily_city": layers.mart_daily_city,
    "local_wall_clock": layers.local_wall_clock_query,
    "time_buckets": layers.time_buckets,
    "hour_of_day": layers.hour_of_day_query,
    "grain_key": layers.grain_key_query,
    "format_timestamp": layers.format_timestamp,
    "round_measures": layers.round_measures,
    "high_water_mark": layers.high_water_mark,
    "check_not_null": layers.check_not_null,
    "check_unique": layers.check_unique,
    "data_tests": layers.data_tests,
    # landing history replays and single cycles
    "raw_after_all_batches": history.raw_after_all_batches,
    "replay_landing": history.replay_landing,
    "incremental_history": history.incremental_history,
    "incremental_history_by_ingest": history.incremental_history_by_ingest,
    "batch_run_summary": history.batch_run_summary,
    "correction_versions": history.correction_versions,
    "city_identity_drift": history.city_identity_drift,
    "layer_counts": history.layer_counts,
    "latest_readings": history.latest_readings,
    "latest_intermediate": history.latest_intermediate,
    "latest_reading_times": history.latest_reading_times,
    "latest_daily": history.latest_daily,
    "latest_per_city": history.latest_per_city,
    "daily_city_all_batches": history.daily_city_all_batches,
    "grain_key_collisions": history.grain_key_collisions,
    "late_rows_dropped": history.late_rows_dropped,
    "daily_mark_loss": history.daily_mark_loss,
    "full_refresh_models": history.full_refresh_models,
    "replace_by_key": history.replace_by_key_query,
    "upsert_raw": history.upsert_raw,
    "etl_to_raw_run": history.etl_to_raw_run,
    "incremental_intermediate": history.incremental_intermediate,
    "incremental_readings": history.incremental_readings,
    "scheduled_batch_run": history.scheduled_batch_run,
    "fetch_batch_pipeline": pipeline.fetch_batch_pipeline,
    # fetched responses
    "accept_responses": fetching.accept_responses,
    "fetch_outcomes_by_city": fetching.fetch_outcomes_by_city,
    "land_payloads": fetching.land_payloads,
    "read_payloads": fetching.read_payloads,
    "payload_unknown_fields": fetching.payload_unknown_fields,
    # streams, run until caught up
    "stream_ingest": streams.stream_ingest,
    "stream_daily_city": streams.stream_daily_city,
    "stream_raw_upsert": streams.stream_raw_upsert,
    "stream_land_responses": streams.stream_land_responses,
    "catalog_after_run": history.catalog_after_run,
    # history of the layers, holes, retries and recovery
    "raw_row_versions": versions.raw_row_versions,
    "batch_replay_steps": versions.batch_replay_steps,
    "intermediate_by_city_zone": upkeep.intermediate_by_city_zone,
    "fetch_retry_outcomes": upkeep.fetch_retry_outcomes,
    "missing_days": upkeep.missing_days,
    "recover_failed_batches": upkeep.recover_failed_batches,
    "stream_ingest_by_ingest": streams.stream_ingest_by_ingest,
    "database_upsert": recovery.database_upsert,
    "fetch_log_to_warehouse": pipeline.fetch_log_to_warehouse,
    "repair_stale_days": recovery.repair_stale_days,
}
