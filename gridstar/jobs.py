"""Every job by name, for the command line and for tests.

Each job takes a SparkSession and the folder holding the raw tables, and
returns its result as a DataFrame; jobs that load data also write it under
the session's output root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridstar.plans import (append_runs, bulk_load, calendar, conform, customers, deliveries, history, incidents, increments,
                            landed_star, landing, losses, places, quality, readings, rekeying, star)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "clean_person_names": customers.clean_person_names,
    "normalize_place_spellings": places.normalize_place_spellings,
    "parse_date_texts": quality.parse_date_texts,
    "dedup_exact_readings": readings.dedup_exact_readings,
    "latest_reading_per_id": readings.latest_reading_per_id,
    "distinct_places_first_seen": places.distinct_places_first_seen,
    "find_new_locations": places.find_new_locations,
    "find_new_states": places.find_new_states,
    "lookup_location_keys": places.lookup_location_keys,
    "assign_serial_location_ids": places.assign_serial_location_ids,
    "legacy_composite_key_collisions": places.legacy_composite_key_collisions,
    "list_csv_folder": landing.list_csv_folder,
    "detect_csv_encoding": landing.detect_csv_encoding,
    "detect_csv_delimiter": landing.detect_csv_delimiter,
    "normalize_csv_headers": landing.normalize_csv_headers,
    "parse_csv_fields": landing.parse_csv_fields,
    "csv_malformed_lines": landing.csv_malformed_lines,
    "ingest_csv_folder": landing.ingest_csv_folder,
    "conform_landed_files": landing.conform_landed_files,
    "csv_file_profile": landing.csv_file_profile,
    "csv_folder_to_star": landed_star.csv_folder_to_star,
    "bulk_load_landed_files": bulk_load.bulk_load_landed_files,
    "append_batch_folders": append_runs.append_batch_folders,
    "monthly_losses_by_state": losses.monthly_losses_by_state,
    "losses_by_place_month": losses.losses_by_place_month,
    "dimension_snapshot_changes": history.dimension_snapshot_changes,
    "build_calendar_dim": calendar.build_calendar_dim,
    "loss_totals_by_state_year": losses.loss_totals_by_state_year,
    "consumption_by_customer_month": readings.consumption_by_customer_month,
    "consumption_by_place_month": readings.consumption_by_place_month,
    "consumption_by_customer_type_year": readings.consumption_by_customer_type_year,
    "top_consumers_per_state": readings.top_consumers_per_state,
    "consumption_moving_average_3m": readings.consumption_moving_average_3m,
    "consumption_yoy_by_state": readings.consumption_yoy_by_state,
    "reading_gaps_per_customer": readings.reading_gaps_per_customer,
    "estimated_reading_share": readings.estimated_reading_share,
    "late_readings_report": readings.late_readings_report,
    "new_customers_by_month": customers.new_customers_by_month,
    "losses_vs_consumption_by_state_month": losses.losses_vs_consumption_by_state_month,
    "customers_by_place": places.customers_by_place,
    "repair_hours_by_state": incidents.repair_hours_by_state,
    "repair_sla_by_state_month": incidents.repair_sla_by_state_month,
    "consumption_outlier_readings": readings.consumption_outlier_readings,
    "incidents_by_type_month": incidents.incidents_by_type_month,
    "top_cities_by_incidents": incidents.top_cities_by_incidents,
    "repair_time_by_place": incidents.repair_time_by_place,
    "incident_recurrence_30d": incidents.incident_recurrence_30d,
    "incidents_weekend_share": incidents.incidents_weekend_share,
    "repair_time_percentiles_by_type": incidents.repair_time_percentiles_by_type,
    "monthly_incident_rank_by_state": incidents.monthly_incident_rank_by_state,
    "incidents_at_new_places": places.incidents_at_new_places,
    "check_fact_location_keys": star.check_fact_location_keys,
    "write_readings_partitioned": readings.write_readings_partitioned,
    "incremental_load_readings": increments.incremental_load_readings,
    "merge_reading_corrections": increments.merge_reading_corrections,
    "extend_location_dim_batches": places.extend_location_dim_batches,
    "publish_location_dimension": places.publish_location_dimension,
    "merge_duplicate_places": rekeying.merge_duplicate_places,
    "migrate_legacy_location_keys": rekeying.migrate_legacy_location_keys,
    "approx_distinct_customers_by_place": readings.approx_distinct_customers_by_place,
    "approx_repair_time_quantiles": incidents.approx_repair_time_quantiles,
    "approx_consumption_quantiles_by_class": readings.approx_consumption_quantiles_by_class,
    "export_cleaned_csv": star.export_cleaned_csv,
    "export_dimension_legacy_keys": places.export_dimension_legacy_keys,
    "check_primary_keys": quality.check_primary_keys,
    "check_keys_by_delivery": deliveries.check_keys_by_delivery,
    "check_reading_customer_fk": quality.check_reading_customer_fk,
    "check_column_types": quality.check_column_types,
    "quarantine_bad_readings": readings.quarantine_bad_readings,
    "profile_columns": quality.profile_columns,
    "state_code_anomalies": quality.state_code_anomalies,
    "city_spelling_variants": quality.city_spelling_variants,
    "reconcile_raw_vs_cleaned": quality.reconcile_raw_vs_cleaned,
    "conflicting_customer_records": customers.conflicting_customer_records,
    "conform_incidents": conform.conform_incidents,
    "conform_customers": conform.conform_customers,
    "conform_losses": conform.conform_losses,
    "conform_readings": conform.conform_readings,
    "build_location_dim": places.build_location_dim,
    "extend_location_dim": places.extend_location_dim,
    "build_star_schema": star.build_star_schema,
    "load_star_tables": star.load_star_tables,
    "append_cleaned_to_database": star.append_cleaned_to_database,
    "load_audit": star.load_audit,
}
